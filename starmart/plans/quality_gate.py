"""A quality gate for current orders: clean rows on, failing rows quarantined.

Each order is tagged once with the names of the rules it fails. Orders that fail
none go to one table, the others to a quarantine table with those names, so
whoever opens the clean table finds clean rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.quality import failed_rules
from starmart.session import checkpoint_root
from starmart.sinks.tables import TableStore


def order_rules(known_customer: Column) -> dict[str, Column]:
    """The gate's rules; each fails when true."""
    return {
        "missing_customer": F.col("customer_id").isNull(),
        "missing_purchase": F.col("order_purchase_timestamp").isNull(),
        "delivered_before_purchase": F.col("order_delivered_customer_date") < F.col("order_purchase_timestamp"),
        "unknown_customer": F.col("customer_id").isNotNull() & known_customer.isNull(),
    }


def gate_orders(current_orders: DataFrame, current_customers: DataFrame, store: TableStore, name: str = "orders") -> DataFrame:
    """Write current orders to the tables ``<name>_clean`` and ``<name>_quarantine``;
    return rows failing each rule and rows passing."""
    customers = current_customers.select("customer_id").distinct().withColumn("_known", F.lit(True))
    rules = order_rules(F.col("_known"))
    tagged = current_orders.join(customers, "customer_id", "left").withColumn("failed_rules", failed_rules(rules))
    checkpoint_root(store.spark)
    tagged = tagged.select(*current_orders.columns, "failed_rules").checkpoint(eager=True)  # both tables read it
    passed = F.size("failed_rules") == 0
    for table, rows in {f"{name}_clean": tagged.where(passed).drop("failed_rules"), f"{name}_quarantine": tagged.where(~passed)}.items():
        result = store.write(table, rows)
        if result.status != "success":
            raise RuntimeError(f"writing {table} failed: {result.error}")
    counts = tagged.agg(*[F.count_if(F.array_contains("failed_rules", r)).alias(r) for r in rules], F.count_if(passed).alias("passed"))
    return counts.unpivot([], [*rules, "passed"], "rule", "rows")
