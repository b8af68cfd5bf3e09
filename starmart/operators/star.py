"""The star schema: one fact of order items and four dimensions.

Every join here is a left outer equi-join on the business key. The fact's
three lookups (order, payments, reviews) all key on ``order_id``; each lookup
is already hash-partitioned on ``order_id`` by its own aggregation, so the
items are shuffled once and the three joins run in one stage.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import calendar as cal
from starmart.functions.money import MONEY
from starmart.operators import cdc
from starmart.session import checkpoint_root
from starmart.sources.staging import Staging

PENDING, DELAYED, ON_TIME = "pending", "delayed", "on_time"


# --- order-level lookups -------------------------------------------------------


def delivery_days(purchased: Column, delivered: Column) -> Column:
    """Calendar days from purchase to delivery; -1 when undelivered."""
    return F.when(delivered.isNull(), F.lit(-1)).otherwise(
        F.datediff(F.to_date(delivered), F.to_date(purchased))
    )


def delivery_delay_flag(delivered: Column, estimated: Column) -> Column:
    """``pending`` when undelivered, ``delayed`` when delivered after the
    estimate (times of day compared), otherwise ``on_time`` (also with no estimate)."""
    return (
        F.when(delivered.isNull(), F.lit(PENDING))
        .when(delivered > estimated, F.lit(DELAYED))
        .otherwise(F.lit(ON_TIME))
    )


def order_delivery_metrics(current_orders: DataFrame) -> DataFrame:
    """Current orders plus ``delivery_days`` and ``delivery_delay_flag``; status is not consulted."""
    delivered = F.col("order_delivered_customer_date")
    return current_orders.withColumns(
        {
            "delivery_days": delivery_days(F.col("order_purchase_timestamp"), delivered),
            "delivery_delay_flag": delivery_delay_flag(
                delivered, F.col("order_estimated_delivery_date")
            ),
        }
    )


def payments_by_order(live_payments: DataFrame) -> DataFrame:
    """Per order: total paid, number of payment rows and most installments."""
    return live_payments.groupBy("order_id").agg(
        F.sum("payment_value").cast(MONEY).alias("total_payment_value"),
        F.count(F.lit(1)).alias("payment_count"),
        F.max("payment_installments").alias("max_installments"),
    )


def reviews_by_order(current_reviews: DataFrame) -> DataFrame:
    """Per order: mean of non-NULL scores and number of reviews, NULL scores included."""
    return current_reviews.groupBy("order_id").agg(
        F.avg("review_score").alias("avg_review_score"),
        F.count(F.lit(1)).alias("total_reviews"),
    )


# --- fact ------------------------------------------------------------------------


def fact_orders(
    live_items: DataFrame,
    delivery_metrics: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """One row per live item row (repeats kept) with its order's dates, status,
    delivery flags, payments, reviews and profit.

    Each item carries its whole order's payment; profit is that payment less
    the item's price and freight when delivered (NULL when unpaid), else 0.
    """
    orders = delivery_metrics.select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "delivery_days",
        "delivery_delay_flag",
    )
    joined = (
        live_items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
        .join(orders, "order_id", "left")
        .join(payments, "order_id", "left")
        .join(reviews, "order_id", "left")
    )
    delivered = F.col("order_delivered_customer_date").isNotNull()
    amount = (F.col("price") + F.col("freight_value")).cast(MONEY)
    return joined.select(
        "order_id",
        "order_item_id",
        "customer_id",
        "seller_id",
        "product_id",
        cal.date_id(F.col("order_purchase_timestamp")).alias("order_purchase_date_id"),
        cal.date_id(F.col("order_delivered_customer_date")).alias("order_delivery_date_id"),
        "order_status",
        "delivery_delay_flag",
        F.col("price").alias("item_price"),
        F.col("freight_value").alias("item_freight_value"),
        amount.alias("total_item_amount"),
        "total_payment_value",
        "payment_count",
        "max_installments",
        "avg_review_score",
        "total_reviews",
        "delivery_days",
        F.when(delivered, 1).otherwise(0).alias("is_delivered"),
        F.when(F.col("delivery_delay_flag") == ON_TIME, 1).otherwise(0).alias("is_on_time"),
        F.when(delivered, (F.col("total_payment_value") - F.col("price") - F.col("freight_value")).cast(MONEY))
        .otherwise(F.lit(0).cast(MONEY))
        .alias("profit"),
    )


# --- dimensions ------------------------------------------------------------------


def _locate(entities: DataFrame, zip_column: str, geolocation: DataFrame, prefix: str) -> DataFrame:
    geo = geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("_zip"),
        F.col("geolocation_city").alias(f"{prefix}_city"),
        F.col("geolocation_state").alias(f"{prefix}_state"),
        "geolocation_lat",
        "geolocation_lng",
    )
    own = [c for c in entities.columns if c not in (f"{prefix}_city", f"{prefix}_state")]
    return entities.select(*own).join(geo, F.col(zip_column) == F.col("_zip"), "left").drop("_zip")


def dim_customers(current_customers: DataFrame, current_geolocation: DataFrame) -> DataFrame:
    """Current customers with city, state and coordinates of their zip prefix.

    The customer's own city and state are replaced by the location's, so an
    unmatched (or NULL) prefix leaves all four NULL.
    """
    located = _locate(current_customers, "customer_zip_code_prefix", current_geolocation, "customer")
    return located.select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
        "geolocation_lat",
        "geolocation_lng",
    )


def dim_sellers(current_sellers: DataFrame, current_geolocation: DataFrame) -> DataFrame:
    """Current sellers with city, state and coordinates of their zip prefix."""
    located = _locate(current_sellers, "seller_zip_code_prefix", current_geolocation, "seller")
    return located.select(
        "seller_id",
        "seller_zip_code_prefix",
        "seller_city",
        "seller_state",
        "geolocation_lat",
        "geolocation_lng",
    )


def translate_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Add ``product_category_name_english``: every exact-match translation
    (so a category translated twice repeats its products), falling back to the
    original name when there is none or it is NULL."""
    t = translation.select(
        F.col("product_category_name").alias("_category"),
        F.col("product_category_name_english").alias("_english"),
    )
    joined = products.join(t, F.col("product_category_name") == F.col("_category"), "left")
    return joined.withColumn(
        "product_category_name_english", F.coalesce(F.col("_english"), F.col("product_category_name"))
    ).drop("_category", "_english")


def dim_products(current_products: DataFrame, live_translation: DataFrame) -> DataFrame:
    """Products with the English category third; the source spelling ``lenght`` is kept."""
    return translate_categories(current_products, live_translation).select(
        "product_id",
        "product_category_name",
        "product_category_name_english",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


def spine_bounds(current_orders: DataFrame, whole_days: bool = False) -> DataFrame:
    """One row: the date spine's first instant ``lo`` (earliest purchase), its
    last allowed instant ``hi`` (latest estimate), and the first and last
    calendar days it covers. No orders, or ``lo > hi``, give an empty spine.

    By default the spine keeps the first purchase's time of day, so the last
    estimate's own day is missing when the purchase was later in its day.
    ``whole_days`` starts at midnight instead, so that day is always covered.
    """
    b = current_orders.agg(
        F.min("order_purchase_timestamp").alias("lo"), F.max("order_estimated_delivery_date").alias("hi")
    )
    if whole_days:
        b = b.select(F.to_date("lo").cast("timestamp_ntz").alias("lo"), "hi")
    lo, hi = F.col("lo"), F.col("hi")
    # Days are added to lo with its time of day kept, so hi's own day is only
    # reached when lo is not later in its day than hi.
    later_in_day = F.date_format(lo, "HH:mm:ss.SSSSSS") > F.date_format(hi, "HH:mm:ss.SSSSSS")
    steps = F.datediff(F.to_date(hi), F.to_date(lo)) - F.when(later_in_day, 1).otherwise(0)
    return b.select(
        lo,
        hi,
        F.when(lo <= hi, F.to_date(lo)).alias("first_day"),
        F.when(lo <= hi, F.date_add(F.to_date(lo), steps)).alias("last_day"),
    )


def dim_date(bounds: DataFrame) -> DataFrame:
    """One row per day from the first purchase to the last estimated delivery,
    keeping the first purchase's time of day, with calendar attributes."""
    spine = bounds.where(F.col("lo") <= F.col("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    d = F.col("date")
    dow = F.dayofweek(d)
    return spine.select(
        d,
        cal.date_id(d).alias("date_id"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"),
        F.weekofyear(d).alias("week_of_year"),
        dow.alias("day_of_week"),
        cal.day_name(d).alias("day_name"),
        cal.month_name(d).alias("month_name"),
        F.when(dow.isin(1, 7), 1).otherwise(0).alias("is_weekend"),
    )


def covered_days(dates: DataFrame) -> DataFrame:
    """One row: the first and last day of a stored date dimension, as ``spine_bounds`` has them."""
    return dates.agg(F.min(F.to_date("date")).alias("first_day"), F.max(F.to_date("date")).alias("last_day"))


def with_purchase_calendar(fact: DataFrame, bounds: DataFrame, attributes=("year", "month", "month_name")) -> DataFrame:
    """Attach dim_date attributes of each fact row's purchase day.

    Equivalent to a left join with ``dim_date`` on ``date_id``: a purchase day
    matches exactly when it lies within the spine's first and last day. The
    spine bounds are a single aggregate row, so the join broadcasts one row
    and the fact is never shuffled for its calendar.
    """
    day = cal.date_of_id(F.col("order_purchase_date_id"))
    b = F.broadcast(bounds.select("first_day", "last_day"))
    joined = fact.join(b, (day >= F.col("first_day")) & (day <= F.col("last_day")), "left")
    inside = F.col("first_day").isNotNull()
    makers = {
        "date_id": lambda: F.col("order_purchase_date_id"),
        "year": lambda: F.year(day),
        "month": lambda: F.month(day),
        "day": lambda: F.dayofmonth(day),
        "quarter": lambda: F.quarter(day),
        "month_name": lambda: cal.month_name(day),
        "day_name": lambda: cal.day_name(day),
    }
    return joined.withColumns({a: F.when(inside, makers[a]()) for a in attributes}).drop(
        "first_day", "last_day"
    )


class Star:
    """The cleaned tables and the star schema of one staging folder, built lazily.

    Nothing runs until a result is consumed; each property is a DataFrame plan
    that Catalyst optimizes together with whatever reads it.
    """

    def __init__(self, staging: Staging):
        self.staging = staging

    def share(self, *names: str) -> "Star":
        """Materialize intermediate tables that several outputs read, once each.

        Each is written by ``DataFrame.checkpoint`` to the session's shared
        checkpoint folder, which also cuts its lineage; later outputs read it
        back instead of re-deduplicating the log. Call before reading outputs.
        """
        for name in names:
            self.__dict__[name] = getattr(self, name).checkpoint(eager=True)
        return self

    # cleaned inputs
    @cached_property
    def live_items(self) -> DataFrame:
        return cdc.live_rows(self.staging.stg_order_items)

    @cached_property
    def live_payments(self) -> DataFrame:
        return cdc.live_rows(self.staging.stg_payments)

    @cached_property
    def live_translation(self) -> DataFrame:
        return cdc.live_rows(self.staging.stg_category_translation)

    @cached_property
    def current_orders(self) -> DataFrame:
        return cdc.latest_by_key(self.staging.stg_orders, "order_id")

    @cached_property
    def current_customers(self) -> DataFrame:
        return cdc.latest_by_key(self.staging.stg_customers, "customer_id")

    @cached_property
    def current_products(self) -> DataFrame:
        return cdc.latest_by_key(self.staging.stg_products, "product_id")

    @cached_property
    def current_sellers(self) -> DataFrame:
        return cdc.latest_by_key(self.staging.stg_sellers, "seller_id")

    @cached_property
    def current_reviews(self) -> DataFrame:
        return cdc.latest_by_key(self.staging.stg_reviews, "review_id")

    @cached_property
    def current_geolocation(self) -> DataFrame:
        return cdc.latest_by_key(self.staging.stg_geolocation, "geolocation_zip_code_prefix")

    # order lookups
    @cached_property
    def delivery_metrics(self) -> DataFrame:
        return order_delivery_metrics(self.current_orders)

    @cached_property
    def payments_by_order(self) -> DataFrame:
        return payments_by_order(self.live_payments)

    @cached_property
    def scored_reviews(self) -> DataFrame:
        """Current reviews without their texts, which are never read from the log."""
        reviews = self.staging.stg_reviews.select("review_id", "order_id", "review_score", *cdc.CHANGE_COLUMNS)
        return cdc.latest_by_key(reviews, "review_id")

    @cached_property
    def reviews_by_order(self) -> DataFrame:
        return reviews_by_order(self.scored_reviews)

    # star
    @cached_property
    def fact_order_versions(self) -> DataFrame:
        """Current orders with only the columns the fact and the date spine read.

        The fact and the spine bounds share this one plan, so within a query
        the orders log is scanned, shuffled and deduplicated once.
        """
        orders = self.staging.stg_orders.select(
            "order_id",
            "customer_id",
            "order_status",
            "order_purchase_timestamp",
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
            *cdc.CHANGE_COLUMNS,
        )
        # The fact's join skips NULL keys; asking for it here keeps the two plans equal.
        return cdc.latest_by_key(orders.where("order_id is not null"), "order_id")

    @cached_property
    def fact_orders(self) -> DataFrame:
        return fact_orders(
            self.live_items,
            order_delivery_metrics(self.fact_order_versions),
            self.payments_by_order,
            self.reviews_by_order,
        )

    def fact_of_first_items(self, n: int) -> DataFrame:
        """The fact rows of the first ``n`` pairs of order and item number.

        Only the orders of these pairs are deduplicated, paid and rated.
        """
        pair = ["order_id", "order_item_id"]
        checkpoint_root(self.staging.spark)
        first = self.live_items.select(*pair).orderBy(*[F.asc_nulls_last(c) for c in pair]).limit(n).checkpoint(eager=True)
        named = F.broadcast(first.toDF("_order", "_item").distinct())  # at most n rows
        same = F.col("order_id").eqNullSafe(F.col("_order")) & F.col("order_item_id").eqNullSafe(F.col("_item"))
        orders = F.broadcast(first.select("order_id").distinct())
        return fact_orders(
            self.live_items.join(named, same, "left_semi"),
            order_delivery_metrics(self.fact_order_versions.join(orders, "order_id", "left_semi")),
            payments_by_order(self.live_payments.join(orders, "order_id", "left_semi")),
            reviews_by_order(self.scored_reviews.join(orders, "order_id", "left_semi")),
        )

    @cached_property
    def dim_customers(self) -> DataFrame:
        return dim_customers(self.current_customers, self.current_geolocation)

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return dim_sellers(self.current_sellers, self.current_geolocation)

    @cached_property
    def dim_products(self) -> DataFrame:
        return dim_products(self.current_products, self.live_translation)

    @cached_property
    def spine_bounds(self) -> DataFrame:
        return spine_bounds(self.fact_order_versions)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dim_date(self.spine_bounds)

    def tables(self) -> dict[str, DataFrame]:
        """The five star tables, dimensions first and the fact last."""
        return {
            "dim_customers": self.dim_customers,
            "dim_sellers": self.dim_sellers,
            "dim_products": self.dim_products,
            "dim_date": self.dim_date,
            "fact_orders": self.fact_orders,
        }


def orders_with_geolocation(
    current_orders: DataFrame, current_customers: DataFrame, current_geolocation: DataFrame
) -> DataFrame:
    """Each current order located through its customer's zip prefix."""
    customers = current_customers.select("customer_id", "customer_zip_code_prefix")
    geo = current_geolocation.withColumnRenamed("geolocation_zip_code_prefix", "_zip")
    return (
        current_orders.select("order_id", "customer_id", "order_purchase_timestamp")
        .join(customers, "customer_id", "left")
        .join(geo, F.col("customer_zip_code_prefix") == F.col("_zip"), "left")
        .select(
            "order_id",
            "customer_id",
            "order_purchase_timestamp",
            "customer_zip_code_prefix",
            "geolocation_lat",
            "geolocation_lng",
            "geolocation_city",
            "geolocation_state",
        )
    )
