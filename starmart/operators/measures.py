"""Dashboard measures: named aggregates evaluated at any grain.

Fact rows are summed per order of a group first, and a measure is an aggregate
``Column`` over those sums, so any set of them runs as one ``groupBy().agg()``.
Distinct counts and means are always those of the group's own fact rows.

``total_customers`` counts people in the customer dimension, buyers or not,
so it is aggregated from the dimension on its own and joined back on the
grouping columns.
"""

from __future__ import annotations

import re

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import MONEY_SUM, margin, safe_ratio
from starmart.operators.star import with_purchase_calendar


def _sum_money(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast(MONEY_SUM)


def _sum_whole(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast("long")


_SUMMED = ("total_payment_value", "total_item_amount", "profit", "item_freight_value", "avg_review_score", "delivery_days", "is_on_time", "is_delivered")


def partial_sums() -> list[Column]:
    """What all measures but the distinct counts of sellers and products need to know about some rows of the fact."""
    return [
        F.count(F.lit(1)).alias("item_rows"),
        F.max(F.col("is_delivered") == 1).alias("delivered"),
        F.max(F.col("is_delivered") == 0).alias("pending"),
        F.count("avg_review_score").alias("scored_rows"),
        F.count("delivery_days").alias("timed_rows"),
        *[F.sum(c).alias(c) for c in _SUMMED],
    ]


def _orders_where(condition: str) -> Column:
    return F.count_if(F.col(condition) & F.col("order_id").isNotNull())


# Fact measures by name, over rows of ``partial_sums``; those that count orders need one such row per order.
# Sums over nothing are 0, means over nothing NULL.
FACT_MEASURES: dict[str, Callable[[], Column]] = {
    "total_orders": lambda: F.count("order_id"),
    "total_order_items": lambda: _sum_whole("item_rows"),
    "delivered_orders": lambda: _orders_where("delivered"),
    "total_revenue": lambda: _sum_money("total_payment_value"),
    "total_cost": lambda: _sum_money("total_item_amount"),
    "total_profit": lambda: _sum_money("profit"),
    "profit_margin": lambda: margin(F.sum("profit"), F.sum("total_payment_value")),
    "freight_cost": lambda: _sum_money("item_freight_value"),
    "average_review_score": lambda: F.try_divide(F.sum("avg_review_score"), F.sum("scored_rows")),
    "average_delivery_days": lambda: F.try_divide(F.sum("delivery_days").cast("double"), F.sum("timed_rows")),
    "orders_not_yet_delivered": lambda: _orders_where("pending"),
    "on_time_delivery_count": lambda: _sum_whole("is_on_time"),
    "total_payment_value": lambda: _sum_money("total_payment_value"),
    "on_time_rate": lambda: safe_ratio(F.sum("is_on_time"), F.sum("is_delivered")),
}
DISTINCT_MEASURES = {"total_sellers": "seller_id", "total_products": "product_id"}
CUSTOMER_MEASURES = ("total_customers",)
ALL_MEASURES = (
    "total_orders",
    "total_order_items",
    "delivered_orders",
    "total_revenue",
    "total_cost",
    "total_profit",
    "profit_margin",
    "freight_cost",
    "total_customers",
    "total_sellers",
    "total_products",
    "average_review_score",
    "average_delivery_days",
    "orders_not_yet_delivered",
    "on_time_delivery_count",
    "total_payment_value",
)

# Value a measure takes for a group without fact rows.
EMPTY_VALUE = {
    "total_orders": 0,
    "total_order_items": 0,
    "delivered_orders": 0,
    "total_revenue": 0,
    "total_cost": 0,
    "total_profit": 0,
    "profit_margin": 0.0,
    "freight_cost": 0,
    "total_sellers": 0,
    "total_products": 0,
    "orders_not_yet_delivered": 0,
    "on_time_delivery_count": 0,
    "total_payment_value": 0,
}


def beside(left: DataFrame, right: DataFrame, by: Sequence[str]) -> DataFrame:
    """Two aggregates over the same groups as one: NULL groups match, and without ``by`` each is a single row."""
    if not by:
        return left.withColumn("_one", F.lit(1)).join(right.withColumn("_one", F.lit(1)), "_one").drop("_one")
    named = right.withColumnsRenamed({c: f"_{c}" for c in by})
    matching = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by]
    return left.join(named, matching, "left").drop(*[f"_{c}" for c in by])


def distinct_count(rows: DataFrame, column: str, name: str, by: Sequence[str] = ()) -> DataFrame:
    """``name``: the distinct values of ``column`` per group, NULL not counted.

    The only columns read are ``by`` and ``column``, so a lookup that supplied others is not joined.
    """
    return rows.select(*by, column).distinct().groupBy(*by).agg(F.count(column).alias(name))


def measure(rows: DataFrame, names: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Fact measures per group of fact rows.

    Rows are summed per order first, which turns distinct counts of orders into plain ones. Sellers and products are
    counted apart. So no row is copied for each distinct count.
    """
    per_order = rows.groupBy(*by, *(["order_id"] if "order_id" not in by else [])).agg(*partial_sums())
    out = per_order.groupBy(*by).agg(F.sum("item_rows").alias("_rows"), *[FACT_MEASURES[n]().alias(n) for n in names if n in FACT_MEASURES]).drop("_rows")
    for name in names:
        if name in DISTINCT_MEASURES:
            out = beside(out, distinct_count(rows, DISTINCT_MEASURES[name], name, by), by)
    return out.select(*by, *names)


def headline_measures(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """The sixteen measures once over the whole star: one row."""
    return sliced_measures(fact, ALL_MEASURES, dim_customers=dim_customers)


# Dimension attributes a slice can be grouped or filtered by, and where they live.
CUSTOMER_ATTRIBUTES = ("customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state")
SELLER_ATTRIBUTES = ("seller_zip_code_prefix", "seller_city", "seller_state")
PRODUCT_ATTRIBUTES = ("product_category_name", "product_category_name_english")
CALENDAR_ATTRIBUTES = ("year", "month", "quarter", "month_name", "day_name", "day")


def _referenced(columns: Sequence[str], where: Column | None) -> set[str]:
    """Dimension attributes named in the grouping columns or the filter."""
    names = set(columns)
    if where is not None:
        words = set(re.findall(r"[A-Za-z_][A-Za-z0-9_]*", str(where)))
        names |= words & set(CUSTOMER_ATTRIBUTES + SELLER_ATTRIBUTES + PRODUCT_ATTRIBUTES + CALENDAR_ATTRIBUTES)
    return names


def sliced_measures(
    fact: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
    where: Column | None = None,
    customers_where: Column | None = None,
    dim_customers: DataFrame | None = None,
    dim_sellers: DataFrame | None = None,
    dim_products: DataFrame | None = None,
    bounds: DataFrame | None = None,
) -> DataFrame:
    """Any measures grouped by ``by`` and filtered by ``where`` and ``customers_where``.

    Only the dimensions a grouping or filter column needs are joined. Product
    attributes come from distinct (product, attribute) pairs, so a product
    repeated in the dimension is counted once per attribute value.

    ``customers_where`` may name customer attributes only. It restricts the
    fact rows and the people that ``total_customers`` counts, buyers or not;
    ``where`` restricts the fact rows alone.
    """
    used = _referenced(by, where) | _referenced((), customers_where)
    f = fact
    if used & set(CALENDAR_ATTRIBUTES):
        f = with_purchase_calendar(f, bounds, tuple(a for a in CALENDAR_ATTRIBUTES if a in used))
    if used & set(CUSTOMER_ATTRIBUTES):
        f = f.join(dim_customers.select("customer_id", *CUSTOMER_ATTRIBUTES), "customer_id", "left")
    if used & set(SELLER_ATTRIBUTES):
        f = f.join(dim_sellers.select("seller_id", *SELLER_ATTRIBUTES), "seller_id", "left")
    product_cols = [a for a in PRODUCT_ATTRIBUTES if a in used]
    if product_cols:
        f = f.join(dim_products.select("product_id", *product_cols).distinct(), "product_id", "left")
    for condition in (where, customers_where):
        if condition is not None:
            f = f.where(condition)
    fact_names = [m for m in measures if m not in CUSTOMER_MEASURES]
    result = measure(f, fact_names, by) if fact_names else None
    if "total_customers" in measures:
        people = _customer_counts(dim_customers, by, customers_where)
        if result is None:
            result = people
        elif by:
            people = people.select(*[F.col(c).alias(f"_p_{c}") for c in by], "total_customers")
            on = [F.col(c).eqNullSafe(F.col(f"_p_{c}")) for c in by]
            joined = result.join(people, on, "full")
            result = joined.select(
                *[F.coalesce(F.col(c), F.col(f"_p_{c}")).alias(c) for c in by],
                *[F.coalesce(F.col(m), F.lit(EMPTY_VALUE[m])).alias(m) if m in EMPTY_VALUE else F.col(m) for m in fact_names],
                F.coalesce(F.col("total_customers"), F.lit(0)).alias("total_customers"),
            )
        else:
            result = beside(result, people, ())
    return result.select(*by, *measures)


def _customer_counts(dim_customers: DataFrame, by: Sequence[str], where: Column | None) -> DataFrame:
    """Distinct people per customer grouping, buyers or not."""
    groups = [c for c in by if c in CUSTOMER_ATTRIBUTES]
    if len(groups) != len(by):
        raise ValueError("total_customers can only be sliced by customer attributes")
    d = dim_customers if where is None else dim_customers.where(where)
    return d.groupBy(*groups).agg(F.count_distinct("customer_unique_id").alias("total_customers"))


def measures_by_month(fact: DataFrame, bounds: DataFrame) -> DataFrame:
    """Measures per purchase year and month; rows outside the calendar form a NULL group."""
    names = [
        "total_orders",
        "total_order_items",
        "total_revenue",
        "total_profit",
        "profit_margin",
        "average_review_score",
        "average_delivery_days",
        "on_time_delivery_count",
    ]
    return sliced_measures(fact, names, by=("year", "month"), bounds=bounds)


def measures_by_state(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Measures per customer state, with people per state whether or not they bought."""
    names = [
        "total_orders",
        "total_order_items",
        "total_revenue",
        "total_profit",
        "profit_margin",
        "average_review_score",
        "total_customers",
    ]
    return sliced_measures(fact, names, by=("customer_state",), dim_customers=dim_customers)
