"""Streaming jobs: restart without loss or repeats, late changes, agreement with batch."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from starmart.operators import cdc
from starmart.sinks.tables import TableStore
from starmart.streaming import changes as streams
from tests.conftest import data_dir
from tests.helpers import as_bag


def split_into_files(spark, df, folder: str, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` Parquet files in arrival order; return their paths."""
    staging = f"{folder}/_split"
    df.repartition(parts).write.parquet(staging)
    names = sorted(n for n in os.listdir(staging) if n.endswith(".parquet"))
    return [os.path.join(staging, n) for n in names]


def arrive(paths, inbox: str) -> None:
    os.makedirs(inbox, exist_ok=True)
    for p in paths:
        shutil.copy(p, os.path.join(inbox, os.path.basename(p)))


def orders(spark):
    return spark.read.parquet(f"{data_dir('sf0.01')}/stg_orders.parquet")


def test_append_changes_resumes_without_repeats(spark, scratch):
    log = orders(spark)
    files = split_into_files(spark, log, scratch, 4)
    inbox = f"{scratch}/inbox"
    arrive(files[:2], inbox)
    stream = lambda: streams.change_stream(spark, inbox, log.schema, max_files=1)
    streams.append_changes(stream(), f"{scratch}/sink", f"{scratch}/ck")
    arrive(files[2:], inbox)
    streams.append_changes(stream(), f"{scratch}/sink", f"{scratch}/ck")
    streams.append_changes(stream(), f"{scratch}/sink", f"{scratch}/ck")
    assert as_bag(spark.read.parquet(f"{scratch}/sink").collect()) == as_bag(log.collect())


def test_replica_from_late_and_split_batches_equals_batch_replica(spark, scratch):
    log = orders(spark)
    # Newer changes arrive first and the oldest last, so every old version is late.
    newest_first = log.withColumn("_half", F.col("_synced_at") >= F.lit("2024-01-02").cast("timestamp"))
    early = split_into_files(spark, newest_first.where("_half").drop("_half"), f"{scratch}/a", 2)
    late = split_into_files(spark, newest_first.where("not _half").drop("_half"), f"{scratch}/b", 2)
    inbox = f"{scratch}/inbox"
    store = TableStore(spark, f"{scratch}/tables")

    def run():
        stream = streams.change_stream(spark, inbox, log.schema, max_files=1)
        streams.maintain_replica(stream, ["order_id"], store, "replica", f"{scratch}/ck", compact_every=3)

    arrive(early, inbox)
    run()
    arrive(late, inbox)
    run()
    replica = streams.read_replica(store, "replica", ["order_id"])
    expected = cdc.visible(cdc.winning_versions(log, "order_id"))
    assert as_bag(cdc.visible(replica).collect()) == as_bag(expected.collect())
    counts = expected.groupBy("order_status").count()
    assert as_bag(streams.status_counts(cdc.visible(replica)).collect()) == as_bag(counts.collect())
    versions = store.versions("replica")
    # Four batches, one compaction after the third.
    assert len([v for v in versions if not v.endswith("z")]) == 4 and versions[3].endswith("z")
    # Deltas hold only the keys each batch touched.
    assert store.read_since("replica", versions[0]).count() < 4 * expected.count()


def test_daily_counts_and_seller_totals_after_restart(spark, scratch):
    folder = data_dir("sf0.01")
    items = spark.read.parquet(f"{folder}/stg_order_items.parquet")
    files = split_into_files(spark, items, scratch, 3)
    inbox = f"{scratch}/inbox"
    store = TableStore(spark, f"{scratch}/tables")

    def run():
        s = streams.change_stream(spark, inbox, items.schema, max_files=1)
        streams.seller_item_totals(s, store, "sellers", f"{scratch}/ck_sellers")
        s = streams.change_stream(spark, inbox, items.schema, max_files=1)
        streams.daily_change_counts({"stg_order_items": s}, store, "daily", f"{scratch}/ck_daily")

    arrive(files[:1], inbox)
    run()
    arrive(files[1:], inbox)
    run()
    run()
    live = items.where(F.col("_deleted") == F.lit(False))
    expected = live.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("item_rows"), F.sum(F.col("price") + F.col("freight_value")).alias("item_value")
    )
    assert as_bag(streams.read_updates(store, "sellers", streams.SELLER_KEYS).collect()) == as_bag(expected.collect())
    daily = streams.read_updates(store, "daily", streams.DAILY_KEYS)
    assert daily.agg(F.sum("changes")).first()[0] == items.count()
    assert daily.agg(F.sum("deletes")).first()[0] == items.where(F.col("_deleted")).count()
    assert daily.agg(F.sum("unknown_flags")).first()[0] == items.where(F.col("_deleted").isNull()).count()
