"""Reports over the star schema and the cleaned staging tables.

Money results are summed exactly in decimal and rounded half away from zero to
cents only at the end (see ``starmart.functions.money``). Sorted reports put
NULLs last and always end on a total order, so limits are deterministic.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starmart.functions.money import (
    MONEY_SUM,
    round_money,
    round_money_mean,
    round_scaled_mean,
    round_score_mean,
    safe_ratio,
    score_parts,
)
from starmart.operators.measures import beside, distinct_count
from starmart.operators.star import DELAYED, ON_TIME, PENDING, translate_categories, with_purchase_calendar
from starmart.session import checkpoint_root


def monthly_revenue(fact: DataFrame, bounds: DataFrame) -> DataFrame:
    """Orders, items, revenue, mean payment per item row and profit per purchase
    month, newest first; rows outside the date dimension form a NULL month."""
    f = with_purchase_calendar(fact, bounds)
    agg = f.groupBy("year", "month", "month_name").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count(F.lit(1)).alias("total_items"),
        F.sum("total_payment_value").alias("_revenue"),
        F.count("total_payment_value").alias("_paid_rows"),
        F.sum("profit").alias("_profit"),
    )
    return agg.select(
        "year",
        "month",
        "month_name",
        "total_orders",
        "total_items",
        round_money(F.col("_revenue")).alias("total_revenue"),
        round_money_mean(F.col("_revenue"), F.col("_paid_rows")).alias("avg_order_value"),
        round_money(F.col("_profit")).alias("total_profit"),
    ).orderBy(F.desc_nulls_last("year"), F.desc_nulls_last("month"))


def fact_statistics(fact: DataFrame) -> DataFrame:
    """One row: rows, distinct keys, delivered and on-time item rows, revenue and profit."""
    out = fact.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.coalesce(F.sum("is_delivered"), F.lit(0)).cast("long").alias("delivered_orders"),
        F.coalesce(F.sum("is_on_time"), F.lit(0)).cast("long").alias("on_time_deliveries"),
        round_money(F.sum("total_payment_value")).alias("total_revenue"),
        round_money(F.sum("profit")).alias("total_profit"),
    )
    distinct = {"unique_orders": "order_id", "unique_customers": "customer_id", "unique_products": "product_id", "unique_sellers": "seller_id"}
    for name, column in distinct.items():
        out = beside(out, distinct_count(fact, column, name), ())
    return out.select("total_rows", *distinct, "delivered_orders", "on_time_deliveries", "total_revenue", "total_profit")


def null_profile(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """One row: NULL count per column, named by ``columns`` (output name -> column)."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(name) for name, c in columns.items()])


FACT_NULL_COLUMNS = {
    "null_customer_id": "customer_id",
    "null_seller_id": "seller_id",
    "null_product_id": "product_id",
    "null_payment_value": "total_payment_value",
    "null_review_score": "avg_review_score",
}


def delivery_status_counts(delivery_metrics: DataFrame) -> DataFrame:
    """One row: current orders, and how many are on time, delayed and pending."""
    flag = F.col("delivery_delay_flag")
    return delivery_metrics.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(flag == ON_TIME).alias("on_time"),
        F.count_if(flag == DELAYED).alias("delayed"),
        F.count_if(flag == PENDING).alias("pending"),
    )


def enrichment_gaps(dim_products: DataFrame, dim_customers: DataFrame, dim_sellers: DataFrame) -> DataFrame:
    """Dimension rows left without an enrichment, with each dimension's size."""

    def gap(name: str, df: DataFrame, column: str) -> DataFrame:
        return df.agg(
            F.count_if(F.col(column).isNull()).alias("missing_rows"), F.count(F.lit(1)).alias("total_rows")
        ).select(F.lit(name).alias("dimension"), "missing_rows", "total_rows")

    return (
        gap("dim_products", dim_products, "product_category_name_english")
        .unionByName(gap("dim_customers", dim_customers, "customer_city"))
        .unionByName(gap("dim_sellers", dim_sellers, "seller_city"))
    )


def customer_identity_counts(current_customers: DataFrame) -> DataFrame:
    """Distinct customer ids against distinct people."""
    return current_customers.agg(
        F.count_distinct("customer_id").alias("distinct_customer_ids"),
        F.count_distinct("customer_unique_id").alias("distinct_unique_customers"),
    )


def _with_customers(fact: DataFrame, dim_customers: DataFrame, columns: Sequence[str]) -> DataFrame:
    return fact.join(dim_customers.select("customer_id", *columns), "customer_id", "left")


def customer_statistics(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """People, orders, orders per person, lifetime value and payment range."""
    f = _with_customers(fact, dim_customers, ["customer_unique_id"])
    agg = f.agg(
        F.count_distinct("customer_unique_id").alias("total_unique_customers"),
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("total_payment_value").alias("_revenue"),
        F.count("total_payment_value").alias("_paid_rows"),
        F.min("total_payment_value").alias("_min"),
        F.max("total_payment_value").alias("_max"),
    )
    people = F.col("total_unique_customers")
    return agg.select(
        people,
        "total_orders",
        round_scaled_mean(F.col("total_orders").cast("decimal(38,0)"), people, scale=2).alias(
            "avg_orders_per_customer"
        ),
        round_money_mean(F.col("_revenue"), people).alias("avg_customer_lifetime_value"),
        round_money_mean(F.col("_revenue"), F.col("_paid_rows")).alias("avg_order_value"),
        round_money(F.col("_min")).alias("min_order_value"),
        round_money(F.col("_max")).alias("max_order_value"),
    )


def revenue_by_location(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Orders, revenue, mean payment and rating per customer state and city,
    highest revenue first. Fact rows are joined to customers and aggregated
    in one pass; cities are grouped exactly as written."""
    f = _with_customers(fact, dim_customers, ["customer_state", "customer_city"]).where(
        F.col("customer_state").isNotNull()
    )
    agg = f.groupBy("customer_state", "customer_city").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("total_payment_value").alias("_revenue"),
        F.count("total_payment_value").alias("_paid_rows"),
        F.sum(score_parts(F.col("avg_review_score"))).alias("_score"),
        F.count("avg_review_score").alias("_scored_rows"),
    )
    return agg.select(
        "customer_state",
        "customer_city",
        "orders",
        round_money(F.col("_revenue")).alias("revenue"),
        round_money_mean(F.col("_revenue"), F.col("_paid_rows")).alias("avg_order_value"),
        round_score_mean(F.col("_score"), F.col("_scored_rows")).alias("avg_rating"),
    ).orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("customer_state"), F.asc_nulls_last("customer_city"))


def most_reviewed_products(fact: DataFrame, dim_products: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` products by number of reviews, with purchases, rating, revenue
    and mean payment. A product that the dimension repeats with one category has its
    rows repeated, too. The fact is summed per product before it meets the products."""
    p = dim_products.groupBy("product_id", "product_category_name_english").agg(F.count(F.lit(1)).alias("_times"))
    per_product = fact.where(F.col("total_reviews") > 0).groupBy("product_id").agg(
        F.count_distinct("order_id").alias("times_purchased"),
        F.sum("total_reviews").alias("_reviews"),
        F.sum(score_parts(F.col("avg_review_score"))).alias("_score"),
        F.count("avg_review_score").alias("_scored_rows"),
        F.sum("total_payment_value").alias("_paid"),
        F.count("total_payment_value").alias("_paid_rows"),
    )
    repeated = {"total_reviews": F.col("_reviews") * F.col("_times"), "_revenue": F.col("_paid") * F.col("_times")}
    agg = per_product.join(p, "product_id").withColumns(repeated)
    return (
        agg.select(
            "product_id",
            "product_category_name_english",
            "times_purchased",
            "total_reviews",
            round_score_mean(F.col("_score"), F.col("_scored_rows")).alias("avg_rating"),
            round_money(F.col("_revenue")).alias("total_revenue"),
            round_money_mean(F.col("_paid"), F.col("_paid_rows")).alias("avg_price"),
        )
        .orderBy(
            F.desc_nulls_last("total_reviews"),
            F.asc_nulls_last("product_id"),
            F.asc_nulls_last("product_category_name_english"),
        )
        .limit(k)
    )


STAR_DETAIL_COLUMNS = [
    "order_id",
    "order_item_id",
    "customer_city",
    "customer_state",
    "seller_city",
    "seller_state",
    "product_category_name_english",
    "item_price",
    "item_freight_value",
    "total_item_amount",
    "total_payment_value",
    "avg_review_score",
    "order_status",
    "delivery_delay_flag",
    "day_name",
    "month_name",
    "year",
]


def only_keys(dim: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """``dim`` restricted to the keys that ``rows`` carries."""
    return dim.join(rows.select(key).distinct(), key, "left_semi")


def first_items(fact: DataFrame, n: int) -> DataFrame:
    """The fact rows of the first ``n`` pairs of order and item number (at most ``n`` pairs, broadcast)."""
    pair = [F.asc_nulls_last("order_id"), F.asc_nulls_last("order_item_id")]
    first = F.broadcast(fact.orderBy(*pair).limit(n).select(F.col("order_id").alias("_o"), F.col("order_item_id").alias("_i")))
    same = F.col("order_id").eqNullSafe(F.col("_o")) & F.col("order_item_id").eqNullSafe(F.col("_i"))
    return fact.join(first, same, "left_semi")


def star_detail(
    first: DataFrame,
    dim_customers: DataFrame,
    dim_sellers: DataFrame,
    dim_products: DataFrame,
    bounds: DataFrame,
    n: int = 10,
    current_products: DataFrame | None = None,
    live_translation: DataFrame | None = None,
) -> DataFrame:
    """The first ``n`` fact rows joined to all four dimensions, in a total order.

    The order starts with (order_id, order_item_id), so ``first`` has to hold the
    fact rows of the first ``n`` such pairs only, as ``first_items`` gives them. They
    are checkpointed; each dimension is then restricted to their keys before the joins,
    whose other columns only break ties among the few rows that remain.
    Given ``current_products`` and ``live_translation``, the product lookup
    is rebuilt from the products restricted first, so the restriction
    reaches the product log's scan rather than stopping at the category join.
    """
    checkpoint_root(first.sparkSession)
    head = first.checkpoint(eager=True)
    customers = only_keys(dim_customers.select("customer_id", "customer_city", "customer_state"), head, "customer_id")
    sellers = only_keys(dim_sellers.select("seller_id", "seller_city", "seller_state"), head, "seller_id")
    if current_products is not None and live_translation is not None:
        few = only_keys(current_products, head, "product_id")
        products = translate_categories(few, live_translation).select("product_id", "product_category_name_english")
    else:
        products = only_keys(dim_products.select("product_id", "product_category_name_english"), head, "product_id")
    joined = (
        with_purchase_calendar(head, bounds, ("day_name", "month_name", "year"))
        .join(customers, "customer_id", "left")
        .join(sellers, "seller_id", "left")
        .join(products, "product_id", "left")
    )
    return joined.select(*STAR_DETAIL_COLUMNS).orderBy(*[F.asc_nulls_last(c) for c in STAR_DETAIL_COLUMNS]).limit(n)


def table_preview(df: DataFrame, order_by: Sequence[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows of a table in the given order (NULLs last)."""
    return df.orderBy(*[F.asc_nulls_last(c) for c in order_by]).limit(n)


def star_row_counts(tables: Mapping[str, DataFrame], with_total: bool = False) -> DataFrame:
    """Row count of each star table, names upper-cased, largest first; with
    ``with_total`` a final ``TOTAL`` row sums them."""
    parts = [t.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n.upper()).alias("table_name"), "row_count")
             for n, t in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    ordered = out.withColumn("_total_last", F.lit(0))
    if with_total:
        total = out.agg(F.sum("row_count").cast("long").alias("row_count")).select(
            F.lit("TOTAL").alias("table_name"), "row_count", F.lit(1).alias("_total_last")
        )
        ordered = ordered.unionByName(total)
    return ordered.orderBy("_total_last", F.desc("row_count"), F.asc("table_name")).drop("_total_last")


def row_count_reconciliation(pairs: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Per star table: rows of its cleaned input, rows of the table, and the difference."""
    parts = []
    for name, (before, after) in pairs.items():
        for side, df in (("before_rows", before), ("after_rows", after)):
            parts.append(
                df.agg(F.count(F.lit(1)).alias("rows")).select(
                    F.lit(name).alias("table_name"), F.lit(side).alias("side"), "rows"
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    counts = out.groupBy("table_name").agg(
        *[F.sum(F.when(F.col("side") == s, F.col("rows"))).alias(s) for s in ("before_rows", "after_rows")]
    )
    return counts.withColumn("difference", F.col("after_rows") - F.col("before_rows"))


def value_distribution(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Count and share of each value of categorical columns.

    ``inputs`` maps a column name to the DataFrame it is read from. Each input
    is aggregated by value (map-side combined); shares divide by the column's
    total, a table of one row per column joined back as a broadcast.
    """
    parts = []
    for column, df in inputs.items():
        parts.append(
            df.groupBy(F.col(column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.lit(column).alias("column_name"), "value", "count")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    totals = out.groupBy("column_name").agg(F.sum("count").alias("_total"))
    return out.join(F.broadcast(totals), "column_name").select(
        "column_name", "value", "count", (F.col("count") / F.col("_total")).alias("share")
    )


def review_response_times(current_reviews: DataFrame) -> DataFrame:
    """Per review score: current reviews, how many were answered, and the mean
    hours from the review's creation to its answer over answered reviews."""
    micros = F.timestamp_diff("MICROSECOND", F.col("review_creation_date"), F.col("review_answer_timestamp"))
    hours = micros / F.lit(3_600_000_000)
    answered = F.col("review_answer_timestamp").isNotNull() & F.col("review_creation_date").isNotNull()
    return current_reviews.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(answered).alias("answered"),
        F.avg(F.when(answered, hours)).alias("avg_hours_to_answer"),
    )


def payment_mix_by_month(live_payments: DataFrame, current_orders: DataFrame) -> DataFrame:
    """Per purchase month and payment type: payment rows, amount paid and the
    type's share of the month's amount. Payments are summed per order and type
    before meeting the orders, and shares come from a window over the few
    aggregated rows of each month. Payments whose order is unknown form a NULL month."""
    per_order = live_payments.groupBy("order_id", "payment_type").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("payment_value").alias("_paid")
    )
    months = current_orders.select(
        "order_id",
        F.year("order_purchase_timestamp").alias("year"),
        F.month("order_purchase_timestamp").alias("month"),
    )
    monthly = (
        per_order.join(months, "order_id", "left")
        .groupBy("year", "month", "payment_type")
        .agg(F.sum("_rows").alias("payments"), F.sum("_paid").cast("decimal(28,2)").alias("amount"))
    )
    month_total = F.sum("amount").over(Window.partitionBy("year", "month"))
    return monthly.withColumn("amount_share", F.try_divide(F.col("amount").cast("double"), month_total.cast("double")))


def seller_activity_gaps(live_items: DataFrame, current_orders: DataFrame) -> DataFrame:
    """Per seller, each run of months without an item that follows a month with some.

    The latest month in which anyone sold ends the period: a gap that lasts through
    it has no ``next_active_month``. Items are counted per order before they meet
    the orders, so the window sees one row per seller and month. Items of unknown
    orders, or of orders without a purchase time, have no month and do not count.
    """
    per_order = live_items.groupBy("order_id", "seller_id").agg(F.count(F.lit(1)).alias("_rows"))
    months = current_orders.select("order_id", F.to_date(F.trunc("order_purchase_timestamp", "month")).alias("month"))
    active = (
        per_order.join(months.where("month is not null"), "order_id")
        .groupBy("seller_id", "month")
        .agg(F.sum("_rows").alias("item_rows"))
    )
    last = active.agg(F.max("month").alias("_last"))
    following = F.lead("month").over(Window.partitionBy("seller_id").orderBy("month"))
    runs = active.withColumn("next_active_month", following).join(F.broadcast(last))  # one row
    end = F.coalesce("next_active_month", F.add_months("_last", 1))
    gap = F.months_between(end, "month").cast("int") - 1
    return runs.withColumn("gap_months", gap).where("gap_months > 0").select(
        "seller_id", F.col("month").alias("last_active_month"), "item_rows", "gap_months", "next_active_month"
    )


def freight_share_by_category_month(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per English category and purchase month: item rows, freight, item amounts
    (price plus freight) and the freight's share of them.

    A product counts once in each of its distinct categories; items of unknown or
    uncategorised products form a NULL category, those of unknown orders a NULL
    month. The fact is summed per product and month before it meets the products.
    """
    day = F.col("order_purchase_date_id")
    per_product = fact.groupBy(
        "product_id", F.floor(day / 10_000).cast("int").alias("year"), (F.floor(day / 100) % 100).cast("int").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("item_freight_value").alias("_freight"),
        F.sum("total_item_amount").alias("_amount"),
    )
    categories = products.select("product_id", "product_category_name_english").distinct()
    return (
        per_product.join(categories, "product_id", "left")
        .groupBy("product_category_name_english", "year", "month")
        .agg(
            F.sum("_rows").alias("total_order_items"),
            F.sum("_freight").cast(MONEY_SUM).alias("freight_cost"),
            F.sum("_amount").cast(MONEY_SUM).alias("total_cost"),
        )
        .withColumn("freight_share", safe_ratio(F.col("freight_cost"), F.col("total_cost")))
    )
