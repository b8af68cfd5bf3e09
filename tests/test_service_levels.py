"""Streamed service levels equal those of the whole logs, however the streams are cut, and after restarts."""

from __future__ import annotations

from starmart.operators.duckdb_sql import STREAM_SERVICE_LEVELS
from starmart.sinks.tables import TableStore
from starmart.sources.schemas import DECLARED
from starmart.streaming import changes as streams
from starmart.streaming import service_levels as levels
from tests.conftest import data_dir, duck
from tests.helpers import as_bag
from tests.staging_rows import money, sync, ts
from tests.test_streaming import arrive, split_into_files

LOGS = ("stg_orders", "stg_order_items", "stg_reviews")


def run(spark, root: str, compact_every: int = 20):
    """One run over the files that have arrived, one file of each log at a time."""
    orders, items, reviews = (streams.change_stream(spark, f"{root}/{t}", DECLARED[t], max_files=1) for t in LOGS)
    store = TableStore(spark, f"{root}/tables")
    streams.append_changes(levels.review_changes(reviews), f"{root}/latest", f"{root}/ck_reviews")
    latest = spark.readStream.schema(levels.REVIEW_CHANGES).parquet(f"{root}/latest")
    levels.maintain_service_levels(levels.service_level_changes(orders, items, latest), store, "levels", f"{root}/ck", compact_every)
    return levels.read_service_levels(store, "levels").collect()


def test_any_cut_and_a_restart_give_the_batch_result(spark, scratch):
    folder = data_dir("sf0.001")
    files = {t: split_into_files(spark, spark.read.parquet(f"{folder}/{t}.parquet").orderBy("_synced_at", ascending=False), f"{scratch}/{t}_all", 3) for t in LOGS}
    for some in (slice(0, 1), slice(1, 3)):
        for t in LOGS:
            arrive(files[t][some], f"{scratch}/{t}")
        got = run(spark, scratch, compact_every=2)
    expected = as_bag(duck(folder).execute(STREAM_SERVICE_LEVELS).fetchall())
    assert as_bag(got) == expected
    assert as_bag(run(spark, scratch)) == expected  # nothing new arrives


def test_newer_versions_take_back_what_older_ones_added(spark, scratch):
    """Made-up changes: an order is delivered late after all, and its review moves to another order."""

    def order(name, month, delivered, n):
        return (name, "c", "delivered", ts(month, 1), None, None, delivered, ts(month, 9), sync(n), False, f"{name}{n}")

    def review(order, score, n, deleted=False):
        return ("r", order, score, None, None, ts(5, 9), None, sync(n), deleted, f"r{n}")

    def arrives(table, *rows):
        spark.createDataFrame(list(rows), DECLARED[table]).coalesce(1).write.mode("append").parquet(f"{scratch}/{table}")

    item = lambda o, n: (o, 1, "p", "s", ts(5, 3), money(1), money(1), sync(1), False, f"{o}{n}")
    arrives("stg_order_items", item("A", 1), item("A", 2), item("B", 1), item("unknown", 1))
    arrives("stg_orders", order("A", 5, None, 2), order("B", 6, ts(6, 3), 2))
    arrives("stg_reviews", review("A", 5, 2))
    assert as_bag(run(spark, scratch)) == as_bag([(2017, 5, 2, 0, 0, None, 5.0), (2017, 6, 1, 1, 1, 1.0, None), (None, None, 1, 0, 0, None, None)])
    arrives("stg_orders", order("A", 5, ts(5, 20), 3), order("B", 7, None, 1))  # the second is older than what is known
    arrives("stg_reviews", review("B", 2, 3), review("A", 1, 4, deleted=True))
    assert as_bag(run(spark, scratch)) == as_bag([(2017, 5, 2, 2, 0, 0.0, None), (2017, 6, 1, 1, 1, 1.0, 2.0), (None, None, 1, 0, 0, None, None)])


def test_no_changes_give_no_months(spark, scratch):
    for t in LOGS:
        spark.createDataFrame([], DECLARED[t]).write.parquet(f"{scratch}/{t}")
    assert run(spark, scratch) == []


def test_no_python_function_runs_per_order(spark):
    logs = [streams.change_stream(spark, f"{data_dir('sf0.001')}/", DECLARED[t], f"{t}.parquet") for t in LOGS]
    changes = levels.service_level_changes(*logs[:2], levels.review_changes(logs[2]))
    assert changes.isStreaming
    assert "Pandas" not in changes._jdf.queryExecution().logical().toString()
