"""Datasets behind the dashboard pages.

Each is an aggregate over the fact; dimension attributes are attached after
aggregating wherever the grain allows (sellers), so a hot key is combined
map-side before any join sees it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starmart.functions.labels import city_state
from starmart.functions.money import MONEY, MONEY_SUM, margin, safe_ratio
from starmart.operators import measures as m
from starmart.operators.star import with_purchase_calendar


def executive_summary(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """One row of headline KPIs, with on-time rate over delivered item rows."""
    names = [
        "total_revenue",
        "total_profit",
        "profit_margin",
        "total_orders",
        "total_customers",
        "total_sellers",
        "average_review_score",
    ]
    kpis = m.measure(fact, [*[n for n in names if n != "total_customers"], "on_time_rate"])
    people = dim_customers.agg(F.count_distinct("customer_unique_id").alias("total_customers"))
    return m.beside(kpis, people, ()).select(*names, "on_time_rate")


def revenue_growth(fact: DataFrame, bounds: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Monthly orders, revenue and profit with the change from the previous
    calendar month; months of the date dimension without sales give 0."""
    months = dim_date.select("year", "month").distinct()
    sales = (
        with_purchase_calendar(fact, bounds, ("year", "month"))
        .where(F.col("year").isNotNull())
        .groupBy("year", "month")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("total_payment_value").alias("total_revenue"),
            F.sum("profit").alias("total_profit"),
        )
    )
    monthly = months.join(sales, ["year", "month"], "left").select(
        "year",
        "month",
        F.coalesce("total_orders", F.lit(0)).cast("long").alias("total_orders"),
        F.coalesce("total_revenue", F.lit(0)).cast(MONEY_SUM).alias("total_revenue"),
        F.coalesce("total_profit", F.lit(0)).cast(MONEY_SUM).alias("total_profit"),
    )
    # The previous calendar month, joined by key rather than by a global window.
    prev = monthly.select(
        F.when(F.col("month") == 12, F.col("year") + 1).otherwise(F.col("year")).alias("year"),
        F.when(F.col("month") == 12, F.lit(1)).otherwise(F.col("month") + 1).alias("month"),
        F.col("total_revenue").alias("prev_revenue"),
    )
    out = monthly.join(prev, ["year", "month"], "left")
    change = (F.col("total_revenue") - F.col("prev_revenue")).cast(MONEY_SUM)
    return out.select(
        "year",
        "month",
        "total_orders",
        "total_revenue",
        "total_profit",
        "prev_revenue",
        change.alias("revenue_change"),
        F.when(F.col("prev_revenue") != 0, safe_ratio(change, F.col("prev_revenue"))).alias("revenue_growth"),
    ).orderBy("year", "month")


def product_profitability(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Revenue, cost, freight, profit and margin per English category.

    A row counts once for each distinct category its product has; unknown
    products and NULL categories form the NULL category. The fact is summed per
    product before it meets the categories.
    """
    pairs = dim_products.select("product_id", "product_category_name_english").distinct()
    names = ["total_order_items", "total_revenue", "total_cost", "freight_cost", "total_profit", "profit_margin"]
    per_product = fact.groupBy("product_id").agg(*m.partial_sums()).join(pairs, "product_id", "left")
    return per_product.groupBy("product_category_name_english").agg(*[m.FACT_MEASURES[n]().alias(n) for n in names])


def seller_performance(fact: DataFrame, dim_sellers: DataFrame) -> DataFrame:
    """Per seller in the fact: orders, items, revenue, rating and on-time rate,
    aggregated before the seller's location is attached."""
    names = ["total_orders", "total_order_items", "total_revenue", "average_review_score", "on_time_rate"]
    per_seller = m.measure(fact, names, by=["seller_id"])
    sellers = dim_sellers.select("seller_id", "seller_city", "seller_state")
    return per_seller.join(sellers, "seller_id", "left").select(
        "seller_id",
        "seller_city",
        "seller_state",
        "total_orders",
        "total_order_items",
        "total_revenue",
        "average_review_score",
        "on_time_rate",
    )


def geographic_distribution(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Orders and mean coordinates per 'city, state' label, weighted by item rows."""
    geo = dim_customers.select("customer_id", "customer_city", "customer_state", "geolocation_lat", "geolocation_lng")
    f = fact.select("customer_id", "order_id").join(geo, "customer_id", "left")
    return f.groupBy(city_state(F.col("customer_city"), F.col("customer_state")).alias("city_state")).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.avg("geolocation_lat").alias("avg_lat"),
        F.avg("geolocation_lng").alias("avg_lng"),
    )


def order_totals(fact: DataFrame) -> DataFrame:
    """One row per order of the fact: purchase year and month, payment counted
    once, item cost, and whether it was delivered."""
    day = F.to_date(F.col("order_purchase_date_id").cast("string"), "yyyyMMdd")
    return fact.groupBy("order_id").agg(
        F.max(F.year(day)).alias("year"),
        F.max(F.month(day)).alias("month"),
        F.max("total_payment_value").alias("payment"),
        F.sum("total_item_amount").alias("cost"),
        F.max("is_delivered").alias("delivered"),
    )


def allocated_monthly_revenue(fact: DataFrame) -> DataFrame:
    """Monthly revenue and profit with each order's payment counted once."""
    orders = order_totals(fact)
    paid_delivered = (F.col("delivered") == 1) & F.col("payment").isNotNull()
    return orders.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.coalesce(F.sum("payment"), F.lit(0)).cast(MONEY_SUM).alias("allocated_revenue"),
        F.coalesce(F.sum("cost"), F.lit(0)).cast(MONEY_SUM).alias("total_cost"),
        F.coalesce(F.sum(F.when(paid_delivered, F.col("payment") - F.col("cost"))), F.lit(0))
        .cast(MONEY_SUM)
        .alias("allocated_profit"),
    )


def allocate_payments(fact: DataFrame) -> DataFrame:
    """Share each order's payment over its item rows in proportion to the item
    amount, in whole cents; the cents left by rounding down go to the last row
    (by item id). Adds ``allocated_payment``; shares of an order sum to its payment.

    The window is partitioned by order, so each order is handled in one task.
    """
    w = Window.partitionBy("order_id")
    ordered = w.orderBy(F.col("order_item_id").desc(), F.col("total_item_amount").desc(), F.col("product_id").desc())
    pay = (F.col("total_payment_value") * 100).cast("long")
    amount = (F.col("total_item_amount") * 100).cast("long")
    order_amount = F.sum(amount).over(w)
    share = F.when(order_amount > 0, F.call_function("div", pay * amount, order_amount)).otherwise(
        F.when(F.row_number().over(ordered) == 1, pay).otherwise(F.lit(0).cast("long"))
    )
    with_share = fact.withColumn("_share", share)
    rest = pay - F.sum("_share").over(w)
    first = F.row_number().over(ordered) == 1
    cents_ = F.col("_share") + F.when(first, rest).otherwise(0)
    return with_share.withColumn("allocated_payment", (cents_.cast("decimal(38,0)") / 100).cast(MONEY)).drop("_share")


def cohort_repeat_purchases(orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Per month of a person's first purchase: people, how many bought again in
    a later month, and that share.

    Orders are reduced to one row per person first (first purchase month and
    number of purchase months), so the cohort table is an aggregate of people.
    """
    people = dim_customers.select("customer_id", "customer_unique_id").where(F.col("customer_unique_id").isNotNull())
    months = orders.select("customer_id", F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("m"))
    per_person = (
        months.join(people, "customer_id", "inner")
        .groupBy("customer_unique_id")
        .agg(F.min("m").alias("first_month"), F.count_distinct("m").alias("months"))
    )
    return per_person.groupBy(
        F.year("first_month").alias("cohort_year"), F.month("first_month").alias("cohort_month")
    ).agg(
        F.count(F.lit(1)).alias("people"),
        F.count_if(F.col("months") > 1).alias("repeat_people"),
        (F.count_if(F.col("months") > 1) / F.count(F.lit(1))).alias("repeat_rate"),
    )


def delivery_by_state_pair(fact: DataFrame, dim_customers: DataFrame, dim_sellers: DataFrame) -> DataFrame:
    """Delivered item rows, on-time rate and mean delivery days per seller state
    and customer state.

    Delivered items are first aggregated per seller and customer state, so the
    largest seller reaches the seller join as one row per customer state.
    """
    delivered = fact.where(F.col("is_delivered") == 1).select("seller_id", "customer_id", "is_on_time", "delivery_days")
    with_state = delivered.join(dim_customers.select("customer_id", "customer_state"), "customer_id", "left")
    per_seller = with_state.groupBy("seller_id", "customer_state").agg(
        F.count(F.lit(1)).alias("items"), F.sum("is_on_time").alias("on_time"), F.sum("delivery_days").alias("days")
    )
    located = per_seller.join(dim_sellers.select("seller_id", "seller_state"), "seller_id", "left")
    return located.groupBy("seller_state", "customer_state").agg(
        F.sum("items").alias("delivered_items"),
        (F.sum("on_time") / F.sum("items")).alias("on_time_rate"),
        (F.sum("days") / F.sum("items")).alias("avg_delivery_days"),
    )
