"""Stored histories under any split into batches, and the dashboards' copy of the star."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators.cdc import scd2_history
from starmart.operators.star import Star
from starmart.plans.histories import read_histories, update_histories
from starmart.plans.presentation import publish_presentation
from starmart.sinks.releases import ReleaseStore
from starmart.sinks.tables import TableStore
from starmart.sources.schemas import DECLARED
from starmart.sources.staging import STAGING_KEYS, Staging
from tests.conftest import data_dir
from tests.helpers import as_bag
from tests.staging_rows import sync


def seller_log() -> list[tuple]:
    """Made-up versions of a few sellers: equal sync times, deletes, unknown flags and exact repeats."""
    draw = random.Random(6)
    rows = [(f"s{draw.randrange(4)}", draw.choice(["01000", None]), draw.choice(["Aa", "Bb"]), "SP", sync(draw.randrange(1, 9)), draw.choice([False, False, True, None]), f"v{i % 20:02d}") for i in range(40)]
    return rows + rows[:5]


def expected(rows: list[tuple]) -> list[tuple]:
    lowest_null = lambda r: (r[4], r[6], *((v is not None, v) for v in (r[1], r[2], r[3], r[5])))
    out = []
    for key in {r[0] for r in rows}:
        versions, before = sorted({r for r in rows if r[0] == key}, key=lowest_null), None
        for r, following in zip(versions, [*versions[1:], None], strict=True):
            if r[5] is False:
                names = ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"]
                changed = None if before is None else [n for n, a, b in zip(names, before, r, strict=False) if a != b]
                out.append(("stg_sellers", key, r[4], following and following[4], following is None, changed))
                before = r
    return as_bag(out)


def test_histories_do_not_depend_on_batches(spark, scratch):
    rows = seller_log()
    shuffled = random.Random(1).sample(rows, len(rows))
    whole, parts = (ReleaseStore(spark, f"{scratch}/{n}") for n in ("whole", "parts"))
    batch = lambda some: {"stg_sellers": spark.createDataFrame(some, DECLARED["stg_sellers"])}
    update_histories(whole, batch(rows), STAGING_KEYS)
    for some in (shuffled[:15], shuffled[15:30], shuffled[10:20], shuffled[30:], []):
        update_histories(parts, batch(some), STAGING_KEYS)
    for store in (whole, parts):
        assert as_bag(read_histories(store, ["stg_sellers"]).collect()) == expected(rows)
        assert store.current().tables["stg_sellers"].rows == len(set(rows))


def test_a_stopped_batch_is_applied_again(spark, scratch, monkeypatch):
    rows, store = seller_log(), ReleaseStore(spark, scratch)
    batch = lambda some: {"stg_sellers": spark.createDataFrame(some, DECLARED["stg_sellers"])}
    update_histories(store, batch(rows[:20]), STAGING_KEYS)
    with monkeypatch.context() as stopped:
        stopped.setattr(store, "commit", lambda release: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            update_histories(store, batch(rows[20:]), STAGING_KEYS)
    assert as_bag(read_histories(store, ["stg_sellers"]).collect()) == expected(rows[:20])
    update_histories(store, batch(rows[20:]), STAGING_KEYS)
    assert as_bag(read_histories(store, ["stg_sellers"]).collect()) == expected(rows)


def test_customer_intervals_are_those_of_the_customer_history(spark, scratch):
    folder = data_dir("sf0.01")
    got = jobs.maintained_histories(spark, folder, scratch).where("table_name = 'stg_customers'")
    want = scd2_history(Staging(spark, folder).stg_customers, "customer_id").select(F.lit("stg_customers"), "customer_id", "valid_from", "valid_to", "is_current")
    assert as_bag(got.drop("changed_columns").collect()) == as_bag(want.collect())
    assert as_bag(jobs.maintained_histories(spark, folder, scratch).where("table_name = 'stg_customers'").collect()) == as_bag(got.collect())


def test_presentation_keeps_rows_and_missing_values(spark, scratch):
    star, store = Star(Staging(spark, data_dir("sf0.001"))), TableStore(spark, scratch)
    catalogue = publish_presentation(star, store).collect()
    for name, df in star.tables().items():
        rows = df.count()
        filled = df.agg(*[F.count(c).alias(c) for c in df.columns]).first().asDict()
        assert {r.source_column: r.filled for r in catalogue if r.table_name == name and r.source_column} == filled
        assert {r.rows for r in catalogue if r.table_name == name} == {rows}
    assert {(r.table_name, r.header) for r in catalogue if not r.source_column} == {("dim_customers", "City_State"), ("fact_orders", "Review Score Rating")}
    customers = store.read("dim_customers")
    assert as_bag(customers.select("Customer ID", "Customer State").collect()) == as_bag(star.dim_customers.select("customer_id", "customer_state").collect())
    assert customers.where("`Customer City` rlike '_|  ' or `Customer City` = lower(`Customer City`)").count() == 0
    label = F.concat(F.coalesce("Customer City", F.lit("")), F.lit(", "), F.coalesce("Customer State", F.lit("")))
    assert customers.where(F.col("City_State") != label).count() == 0
