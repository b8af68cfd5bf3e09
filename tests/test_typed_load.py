"""Typed loading of all-text tables: values, counts and rows that must not be lost."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from starmart.operators.quality import PRODUCT_TYPES
from starmart.plans.typed_load import TextTable, load_all_typed, load_typed
from starmart.sinks.tables import TableStore

TYPES = "id string, n int, price decimal(18,2), size double, at timestamp, day timestamp_ntz, gone boolean"


def test_written_values_come_back_and_bad_ones_are_counted(spark, scratch):
    good = ("a", "-3", "12.30", "1.0E-5", "2024-03-01 10:00:00.000001+00:00", "2017-01-01 00:00:00", "true")
    rows = [good, good, ("b", "3.5", "12.345", "x", "soon", "", "maybe"), (None,) * 7]
    text = spark.createDataFrame(rows, ", ".join(f"{c.split()[0]} string" for c in TYPES.split(", ")))
    store = TableStore(spark, scratch)
    report = load_all_typed(store, {"things": TextTable(text, TYPES)}).collect()
    assert [tuple(r) for r in report] == [("things", c, 2, 1, 1) for c in ("n", "price", "size", "at", "day", "gone")]
    typed = store.read("things")
    assert [f.dataType.simpleString() for f in typed.schema][1:] == ["int", "decimal(18,2)", "double", "timestamp", "timestamp_ntz", "boolean"]
    a = typed.where("id = 'a'").select("n", F.col("price").cast("string"), "size", F.unix_micros("at").alias("at"), "day", "gone").collect()
    assert [tuple(r) for r in a] == [(-3, "12.30", 1e-5, 1709287200000001, datetime.datetime(2017, 1, 1), True)] * 2
    assert typed.where("id = 'b' or id is null").select("n", "price", "size", "at", "day", "gone").distinct().collect() == [(None,) * 6]


def test_tables_kept_by_hand_have_words_for_missing_values(spark, scratch):
    rows = [("p", " 40.0 ", "NA"), ("q", "n/d", "1,25"), ("r", None, "7.5")]
    text = spark.createDataFrame(rows, "product_id string, product_photos_qty string, product_weight_g string")
    types = ", ".join(f"{c} {PRODUCT_TYPES.get(c, 'string')}" for c in text.columns)
    store = TableStore(spark, scratch)
    assert load_typed(store, "raw", TextTable(text, types, typed_by_hand=True)) == [("raw", "product_photos_qty", 1, 1, 1), ("raw", "product_weight_g", 1, 1, 1)]
    assert {tuple(r) for r in store.read("raw").collect()} == {("p", 40, None), ("q", None, None), ("r", None, 7.5)}


def test_an_empty_table_has_zero_counts_and_a_failed_write_is_raised(spark, scratch):
    empty = spark.createDataFrame([], "id string, n string")
    assert load_typed(TableStore(spark, scratch), "none", TextTable(empty, "id string, n int")) == [("none", "n", 0, 0, 0)]
    broken = empty.sparkSession.range(1).select(F.raise_error(F.lit("unreadable")).cast("string").alias("n"))
    with pytest.raises(RuntimeError, match="broken"):
        load_typed(TableStore(spark, scratch), "broken", TextTable(broken, "n int"))
