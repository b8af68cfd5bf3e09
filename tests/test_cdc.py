"""Change-log semantics: newest wins, deletes, batches in any order, history, time travel."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from starmart.functions.calendar import utc_instant
from starmart.operators import cdc
from tests.conftest import data_dir
from tests.helpers import as_bag
from tests.staging_rows import SCHEMAS, sync


def orders_log(spark, rows):
    # Change rows made up for the test: key, status, sync day, delete flag, change id.
    return spark.createDataFrame(
        [(oid, "c", status, None, None, None, None, None, sync(n), deleted, cid) for oid, status, n, deleted, cid in rows],
        SCHEMAS["stg_orders"],
    )


def test_latest_by_key_drops_deletes_first(spark):
    log = orders_log(spark, [
        ("a", "old", 1, False, "a1"),
        ("a", "gone", 2, True, "a2"),
        ("b", "only", 1, None, "b1"),
        ("c", "x", 1, False, "c1"),
        ("c", "y", 1, False, "c2"),
    ])
    got = {r.order_id: r.order_status for r in cdc.latest_by_key(log, "order_id").collect()}
    # a's newest change is a delete, so its older live version shows; b has no live version;
    # c's two versions share a sync time and the greater change id wins.
    assert got == {"a": "old", "c": "y"}


def test_apply_changes_lets_a_delete_win(spark):
    log = orders_log(spark, [("a", "old", 1, False, "a1"), ("a", "gone", 2, True, "a2"), ("b", "v", 1, False, "b1")])
    assert {r.order_id for r in cdc.visible(cdc.apply_changes(None, log, ["order_id"])).collect()} == {"b"}


def test_any_split_and_order_of_batches_gives_the_same_replica(spark):
    log = spark.read.parquet(f"{data_dir('sf0.01')}/stg_orders.parquet")
    whole = as_bag(cdc.visible(cdc.apply_changes(None, log, ["order_id"])).collect())
    parts = log.randomSplit([1.0, 1.0, 1.0], seed=3)
    rng = random.Random(5)
    rng.shuffle(parts)
    state = None
    for part in parts:
        state = cdc.apply_changes(state, part, ["order_id"])
    assert as_bag(cdc.visible(state).collect()) == whole


def test_late_older_change_does_not_revive_a_deleted_key(spark):
    first = orders_log(spark, [("a", "v2", 2, False, "a2"), ("a", "del", 3, True, "a3")])
    late = orders_log(spark, [("a", "v1", 1, False, "a1")])
    state = cdc.apply_changes(cdc.apply_changes(None, first, ["order_id"]), late, ["order_id"])
    assert cdc.visible(state).count() == 0


def test_snapshot_at_the_end_equals_the_replica(spark):
    log = spark.read.parquet(f"{data_dir('sf0.01')}/stg_orders.parquet")
    end = log.agg(F.max("_synced_at")).first()[0]
    snap = cdc.snapshot_as_of(log, "order_id", F.lit(end))
    assert as_bag(snap.collect()) == as_bag(cdc.visible(cdc.winning_versions(log, "order_id")).collect())
    early = cdc.snapshot_as_of(log, "order_id", utc_instant("2024-01-01T00:00:00"))
    assert early.count() < snap.count()


def test_history_intervals_never_overlap(spark):
    log = spark.read.parquet(f"{data_dir('sf0.01')}/stg_customers.parquet")
    hist = cdc.scd2_history(log, "customer_id")
    bad = hist.alias("a").join(
        hist.alias("b"),
        (F.col("a.customer_id") == F.col("b.customer_id"))
        & (F.col("a.valid_from") < F.col("b.valid_from"))
        & (F.col("a.valid_to").isNull() | (F.col("a.valid_to") > F.col("b.valid_from"))),
    )
    assert bad.count() == 0
    current = hist.where("is_current").groupBy("customer_id").count().where("count > 1")
    assert current.count() == 0


def test_history_closes_a_version_at_a_delete(spark):
    # Three made-up versions of one customer: live, deleted, live again.
    log = spark.createDataFrame(
        [
            ("k", "u", "1", "a", "S", sync(1), False, "1"),
            ("k", "u", "2", "b", "S", sync(2), True, "2"),
            ("k", "u", "3", "c", "S", sync(3), False, "3"),
        ],
        SCHEMAS["stg_customers"],
    )
    rows = sorted(cdc.scd2_history(log, "customer_id").collect(), key=lambda r: r.valid_from)
    assert [(r.customer_city, r.valid_to, r.is_current) for r in rows] == [("a", sync(2).replace(tzinfo=None), False), ("c", None, True)]


def test_revived_deletes_are_exactly_keys_whose_delete_is_hidden(spark):
    log = orders_log(spark, [("a", "old", 1, False, "a1"), ("a", "gone", 2, True, "a2"), ("b", "x", 1, True, "b1")])
    got = cdc.revived_deletes(log, "order_id", ["order_status"]).collect()
    assert [(r.order_id, r.shown_order_status) for r in got] == [("a", "old")]


def test_audit_counts_add_up(spark):
    from starmart.sources.staging import STAGING_KEYS, Staging

    counts = cdc.audit_counts(Staging(spark, data_dir("sf0.01")).logs(), STAGING_KEYS).collect()
    for r in counts:
        assert r.final_rows == r.initial_rows - r.deleted_rows - r.duplicate_rows
        assert r.final_rows >= 0
