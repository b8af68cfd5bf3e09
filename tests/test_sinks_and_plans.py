"""Writes: versioned replacement, failure reports, incremental loads, the quality gate and the star build."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators.star import Star
from starmart.plans.incremental import Ledger, incremental_load, read_staging_copy
from starmart.plans.star_build import build_star
from starmart.sinks.tables import TableStore
from starmart.sources.staging import Staging
from tests.conftest import data_dir
from tests.staging_rows import SCHEMAS, sync


def test_failed_write_keeps_the_previous_version(spark, scratch):
    store = TableStore(spark, scratch)
    assert store.write("t", spark.range(5)).status == "success"
    broken = spark.range(3).select(F.raise_error(F.lit("boom")).alias("id"))
    result = store.write("t", broken)
    assert result.status == "failed" and "boom" in result.error
    assert store.read("t").count() == 5
    again = store.write("t", spark.range(7))
    assert (again.status, again.rows) == ("success", 7)
    assert store.read("t").count() == 7


def test_rewriting_a_version_supersedes_it(spark, scratch):
    store = TableStore(spark, scratch)
    store.write("t", spark.range(4), version="b000000000001")
    store.write("t", spark.range(6), version="b000000000001")
    assert store.versions("t") == ["b000000000001"]
    assert store.read("t").count() == 6
    assert store.read_since("t").count() == 6


def test_star_build_writes_all_tables_and_reruns_identically(spark, scratch):
    star = Star(Staging(spark, data_dir("sf0.001")))
    store = TableStore(spark, scratch)
    first = {r.table_name: (r.rows, r.status) for r in build_star(star, store).collect()}
    second = {r.table_name: (r.rows, r.status) for r in build_star(star, store).collect()}
    assert first == second
    assert list(first) == ["dim_customers", "dim_sellers", "dim_products", "dim_date", "fact_orders"]
    assert all(status == "success" for _, status in first.values())
    assert store.read("fact_orders").count() == first["fact_orders"][0] == star.fact_orders.count()


def orders(spark, rows):
    # Order change rows made up for the test.
    return spark.createDataFrame(
        [(oid, "c", "s", None, None, None, None, None, sync(n), False, f"{oid}{n}") for oid, n in rows],
        SCHEMAS["stg_orders"],
    )


def test_incremental_load_never_appends_a_row_twice(spark, scratch):
    ledger = Ledger(spark, f"{scratch}/ledger")
    first = orders(spark, [("a", 1), ("b", 2)])
    run = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    r1 = incremental_load(spark, {"stg_orders": first}, ledger, f"{scratch}/staging", run).first()
    assert (r1.previous_mark, r1.rows_extracted) == (None, 2)
    # A rerun with nothing new extracts nothing and keeps the mark.
    r2 = incremental_load(spark, {"stg_orders": first}, ledger, f"{scratch}/staging", run).first()
    assert r2.rows_extracted == 0 and r2.new_mark == r1.new_mark
    # New changes arrive; a stop before the ledger row is simulated by rerunning the same extract.
    grown = first.unionByName(orders(spark, [("a", 3)]))
    before = ledger.read().count()
    r3 = incremental_load(spark, {"stg_orders": grown}, ledger, f"{scratch}/staging", run)
    assert r3.first().rows_extracted == 1
    staged = read_staging_copy(spark, f"{scratch}/staging", "stg_orders")
    assert staged.count() == 3
    assert staged.select("_change_id").distinct().count() == 3
    assert ledger.read().count() == before + 1


def test_incremental_load_starts_after_the_last_successful_mark(spark, scratch):
    ledger = Ledger(spark, f"{scratch}/ledger")
    # A made-up ledger: one successful and one failed run.
    history = spark.createDataFrame(
        [("stg_orders", sync(1), sync(1), 10, "success"), ("stg_orders", sync(2), sync(2), 5, "failed")],
        SCHEMAS["pipeline_checkpoint"],
    )
    ledger.ensure(history)
    log = orders(spark, [("a", 1), ("b", 2), ("c", 3)])
    r = incremental_load(spark, {"stg_orders": log}, ledger, f"{scratch}/staging").first()
    assert r.rows_extracted == 2 and r.previous_mark == sync(1).replace(tzinfo=None)


def test_quality_gate_splits_every_order_once(spark, scratch):
    folder = data_dir("sf0.01")
    counts = {r.rule: r.rows for r in jobs.staging_quality_gate(spark, folder, target=scratch).collect()}
    store = TableStore(spark, scratch)
    clean, quarantined = store.read("orders_clean"), store.read("orders_quarantine")
    current = jobs.current_orders(spark, folder)
    assert clean.columns == current.columns
    assert clean.count() == counts["passed"]
    assert quarantined.where(F.size("failed_rules") == 0).count() == 0
    both = clean.select("order_id").union(quarantined.select("order_id"))
    assert both.count() == both.distinct().count() == current.count()


def test_table_overwrite_twice_leaves_one_copy(spark, scratch):
    folder = data_dir("sf0.001")
    jobs.table_overwrite(spark, folder, target=scratch)
    report = jobs.table_overwrite(spark, folder, target=scratch).first()
    assert report.status == "success"
    assert TableStore(spark, scratch).read("dim_sellers_copy").count() == report.rows


def test_a_failed_extract_is_not_reported_as_an_empty_one(spark, scratch):
    good = spark.createDataFrame([("o1", sync(1))], "order_id string, _synced_at timestamp")
    bad = good.withColumn("order_id", F.raise_error(F.lit("unreadable")).cast("string"))
    report = incremental_load(spark, {"good": good, "bad": bad}, Ledger(spark, f"{scratch}/ledger_bad"), f"{scratch}/staging_bad")
    assert {r.table_name: r.rows_extracted for r in report.collect()} == {"good": 1, "bad": None}
