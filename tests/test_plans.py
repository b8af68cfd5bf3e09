"""Physical plans stay JVM-side, avoid cartesian products and push work into the scans."""

from __future__ import annotations

import pytest

from starmart import jobs
from tests.conftest import data_dir

BATCH_JOBS = [
    "fact_orders",
    "monthly_revenue",
    "headline_measures",
    "measures_by_state",
    "revenue_by_location",
    "most_reviewed_products",
    "star_detail",
    "seller_performance",
    "product_profitability",
    "geographic_distribution",
    "referential_integrity",
    "relationship_cardinality",
    "cdc_audit_counts",
    "customer_history",
    "approx_buyers_by_month",
    "payment_reconciliation",
    "revenue_growth",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_and_no_cartesian(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, data_dir("sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct"):
        assert node not in plan, f"{name} plans {node}"


def test_delete_filter_and_column_pruning_reach_the_scan(spark):
    plan = plan_text(jobs.fact_orders(spark, data_dir("sf0.01")))
    items_scan = [line for line in plan.splitlines() if "stg_order_items" in line and "FileScan" in line]
    assert items_scan, plan
    assert "_deleted" in items_scan[0] and "PushedFilters: [IsNotNull(_deleted)" in items_scan[0]
    assert "shipping_limit_date" not in items_scan[0]


def test_fact_joins_do_not_reshuffle_the_lookups(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_text(jobs.fact_orders(spark, data_dir("sf0.01")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # Items, orders, payments and reviews (by review, then by order): five shuffles, no more.
    assert plan.count("Exchange hashpartitioning") == 5
    assert plan.count("SortMergeJoin") == 3


def test_calendar_is_attached_without_shuffling_the_fact(spark):
    plan = plan_text(jobs.monthly_revenue(spark, data_dir("sf0.01")))
    assert "BroadcastNestedLoopJoin" in plan
    assert "Window" not in plan


def scans(df, table: str) -> int:
    """How often the finished plan reads a table; a reused stage counts once."""
    df.collect()
    final = plan_text(df).split("== Initial Plan ==")[0]
    return sum("FileScan" in line and f"/{table}.parquet" in line for line in final.splitlines())


@pytest.mark.parametrize("name", ["headline_measures", "fact_statistics", "executive_summary"])
def test_distinct_counts_copy_no_rows(spark, name):
    assert "Expand" not in plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))


def test_monthly_revenue_reads_the_order_log_once(spark):
    assert scans(jobs.monthly_revenue(spark, data_dir("sf0.001")), "stg_orders") == 1


def test_integrity_checks_read_each_log_once(spark):
    df = jobs.referential_integrity(spark, data_dir("sf0.001"))
    # Orders and products are deduplicated beforehand and not read again.
    wanted = {"stg_order_items": 1, "stg_payments": 1, "stg_reviews": 1, "stg_customers": 1, "stg_sellers": 1, "stg_geolocation": 1, "stg_orders": 0, "stg_products": 0}
    assert {t: scans(df, t) for t in wanted} == wanted
    # Every zip prefix has one location at most, so customers and sellers need not meet theirs to be counted.
    assert "[customer_zip_code_prefix" not in "".join(line for line in plan_text(df).splitlines() if "Join" in line)


@pytest.mark.parametrize("name", ["product_profitability", "most_reviewed_products"])
def test_fact_rows_are_summed_per_product_before_they_meet_products(spark, name):
    lines = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001"))).splitlines()
    join = next(i for i, line in enumerate(lines) if "Join" in line and "product_id" in line)
    assert "HashAggregate(keys=[product_id" in "".join(lines[join + 1 : join + 5]) or "SortAggregate(key=[product_id" in "".join(lines[join + 1 : join + 5])
