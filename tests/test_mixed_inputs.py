"""Inputs whose files differ from each other, or come as folders of part files."""

from __future__ import annotations

import os

import pytest

from starmart import jobs
from starmart.operators.star import Star
from starmart.plans.star_build import build_star
from starmart.sinks.tables import TableStore
from starmart.sources import files
from starmart.sources.staging import STAGING_TABLES, Staging
from tests.conftest import data_dir


@pytest.mark.parametrize("names", [("a", "b"), ("b", "a")])
def test_files_with_different_line_ends_and_column_order_keep_every_row(spark, scratch, names):
    # Made-up exports: one with CR LF, one with LF and its columns swapped.
    with open(f"{scratch}/{names[0]}.csv", "wb") as f:
        f.write(b'id,v\r\n1,x\r\n2,"y\nz"\r\n')
    with open(f"{scratch}/{names[1]}.csv", "wb") as f:
        f.write(b"v,id\np,3\nq,4\nr,5\n")
    got = {(r.id, r.v) for r in files.csv_scan_raw(spark, scratch).collect()}
    assert got == {("1", "x"), ("2", "y\nz"), ("3", "p"), ("4", "q"), ("5", "r")}


@pytest.mark.parametrize(
    "job", [jobs.stream_changes_to_staging, jobs.stream_current_orders, jobs.stream_order_status_counts, jobs.stream_daily_change_counts, jobs.stream_seller_item_totals]
)
def test_streams_read_folders_of_part_files(spark, scratch, job):
    source = data_dir("sf0.001")
    for table in ("stg_orders", "stg_order_items", "stg_payments"):
        Staging(spark, source).table(table).repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    bag = lambda df: sorted(map(repr, df.collect()))
    assert bag(job(spark, scratch)) == bag(job(spark, source))


def test_an_unreadable_log_fails_only_the_tables_that_need_it(spark, scratch):
    source = data_dir("sf0.001")
    for table in STAGING_TABLES:
        os.makedirs(f"{scratch}/in/{table}.parquet")
        if table == "stg_geolocation":
            with open(f"{scratch}/in/{table}.parquet/part-0.parquet", "w") as f:
                f.write("no parquet")
        else:
            Staging(spark, source).table(table).write.mode("append").parquet(f"{scratch}/in/{table}.parquet")
    report = build_star(Star(Staging(spark, f"{scratch}/in")), TableStore(spark, f"{scratch}/out")).collect()
    assert {r.table_name: r.status for r in report} == {
        "dim_customers": "failed",
        "dim_sellers": "failed",
        "dim_products": "success",
        "dim_date": "success",
        "fact_orders": "success",
    }
