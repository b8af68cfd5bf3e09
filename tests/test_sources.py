"""Raw file loads: CSV text fidelity, encodings, table naming, folder loads and provenance."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from starmart.sinks.tables import TableStore
from starmart.sources import files


def write_bytes(path: str, data: bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_csv_keeps_text_as_written(spark, scratch):
    # Made-up export: an empty cell, a leading-zero zip, a decimal-looking int,
    # a quoted value with a comma, doubled quotes, CR/LF, an emoji and padding.
    body = (
        'id,zip,qty,note\r\n'
        'a,01037,40.0,"one, ""two""\r\nthree 😀"\r\n'
        'b,,7,  padded  \r\n'
        'c,00000,,""\r\n'
    ).encode("utf-8")
    write_bytes(f"{scratch}/x.csv", body)
    rows = {r.id: r for r in files.csv_scan_raw(spark, f"{scratch}/x.csv").collect()}
    assert rows["a"].zip == "01037" and rows["a"].qty == "40.0"
    assert rows["a"].note == 'one, "two"\r\nthree 😀'
    assert rows["b"].zip is None and rows["b"].note == "  padded  "
    assert rows["c"].qty is None and rows["c"].note == ""
    assert len(rows) == 3


def test_encoding_is_decided_per_file(spark, scratch):
    write_bytes(f"{scratch}/in/latin.csv", b"city\nS\xe3o Paulo\n")
    write_bytes(f"{scratch}/in/utf8.csv", "city\nSão Paulo\n".encode("utf-8"))
    got = sorted(r.city for r in files.csv_encoding_fallback(spark, f"{scratch}/in").collect())
    assert got == ["São Paulo", "São Paulo"]
    verdicts = {os.path.basename(r.path): r.is_utf8 for r in files.file_formats(spark, f"{scratch}/in").collect()}
    assert verdicts == {"latin.csv": False, "utf8.csv": True}


@pytest.mark.parametrize(
    "file_name, prefix, table",
    [
        ("shop_order_payments_dataset.csv", "shop_", "order_payments_table"),
        ("SHOP_Orders_Dataset.CSV", "shop_", "orders_table"),
        ("geolocation.csv", "", "geolocation_table"),
    ],
)
def test_table_names(file_name, prefix, table):
    assert files.table_name_for(file_name, prefix) == table


def test_loading_a_folder_twice_replaces_tables(spark, scratch):
    write_bytes(f"{scratch}/in/shop_order_payments_dataset.csv", b"order_id,value\no1,1.5\no2,\n")
    write_bytes(f"{scratch}/in/shop_sellers_dataset.csv", b"seller_id,zip\ns1,01037\n")
    write_bytes(f"{scratch}/in/notes.txt", b"not a table")
    store = TableStore(spark, f"{scratch}/tables")
    for _ in range(2):
        loaded = files.ingest_directory(spark, f"{scratch}/in", store, prefix="shop_")
    manifest = {r.table_name: (r.rows, r.columns) for r in files.loaded_manifest(spark, loaded).collect()}
    assert manifest == {"order_payments_table": (2, ["order_id", "value"]), "sellers_table": (1, ["seller_id", "zip"])}
    total = [r for r in files.loaded_manifest(spark, loaded, total=True).collect() if r.table_name == "total"]
    assert total[0].rows == 3 and total[0].columns == []
    assert store.read("order_payments_table").count() == 2
    assert store.read("sellers_table").first().zip == "01037"


def test_a_folder_without_csv_is_an_error(spark, scratch):
    write_bytes(f"{scratch}/in/readme.txt", b"nothing")
    with pytest.raises(FileNotFoundError):
        files.ingest_directory(spark, f"{scratch}/in", TableStore(spark, f"{scratch}/t"))


def test_manifest_has_a_total_row(spark):
    a = spark.range(3).withColumn("x", F.lit(1))
    b = spark.range(2)
    rows = {r.table_name: (r.rows, r.columns) for r in files.ingest_manifest({"a": a, "b": b}).collect()}
    assert rows == {"a": (3, ["id", "x"]), "b": (2, ["id"]), "total": (5, [])}


def test_provenance_tags_each_row_with_its_file(spark, scratch):
    spark.range(10).repartition(3).write.parquet(f"{scratch}/p")
    tagged = files.with_provenance(spark.read.parquet(f"{scratch}/p"), "b1")
    per_file = {r.source_file: r["count"] for r in tagged.groupBy("source_file").count().collect()}
    on_disk = [f for f in os.listdir(f"{scratch}/p") if f.endswith(".parquet")]
    assert sorted(per_file) == sorted(on_disk)
    assert sum(per_file.values()) == 10
    assert {r.load_batch for r in tagged.collect()} == {"b1"}


@pytest.mark.parametrize("sep", ["\n", "\r\n"])
@pytest.mark.parametrize("encoding", ["utf-8", "iso-8859-1"])
def test_large_files_are_read_by_several_tasks(spark, scratch, sep, encoding):
    draw = random.Random(2)
    cells = ["", '""', "01037", "40.0", '"a, b"', '"say ""hi"""', f'"two{sep}lines, São"', f'"{sep}{sep}"', f'"{"long " * 60}{sep}{"é" * 200}"']
    rows = [(str(i), draw.choice(cells), draw.choice(cells)) for i in range(300)]
    text = lambda cell: None if not cell else cell[1:-1].replace('""', '"') if cell[0] == '"' else cell
    plain = [r for r in rows if sep not in r[1] + r[2]]
    loose = [*plain, ("x", '5" pipe', '"two\nlines"')]
    for name, some in (("breaks", rows), ("plain", plain), ("loose", loose)):
        write_bytes(f"{scratch}/{name}/x.csv", sep.join(["id,a,b", *map(",".join, some), ""]).encode(encoding))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256b")
    try:
        got = {name: files.csv_encoding_fallback(spark, f"{scratch}/{name}") for name in ("breaks", "plain", "loose")}
        found = {name: sorted((tuple(r) for r in df.collect()), key=lambda r: r[0]) for name, df in got.items()}
        assert min(got[name].rdd.getNumPartitions() for name in ("breaks", "plain")) > 5
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    for name, some in (("breaks", rows), ("plain", plain)):
        assert found[name] == sorted((tuple(map(text, r)) for r in some), key=lambda r: r[0])
    assert found["loose"] == [*found["plain"], ("x", '5" pipe', "two\nlines")]


def test_a_large_file_with_line_breaks_is_read_twice_before_its_rows(spark, scratch):
    # Once for its format and quotes, once for the records that lie across blocks. The file without lines changes no block.
    write_bytes(f"{scratch}/in/x.csv", "\n".join(["id,a", *(f'{i},"two\nlines"' for i in range(600)), ""]).encode())
    write_bytes(f"{scratch}/in/empty.csv", b"")
    sc, before = spark.sparkContext, spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256b")
    sc.setJobGroup(scratch, "scan")
    try:
        rows = files.csv_scan_raw(spark, f"{scratch}/in")
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        jobs = [sc.statusTracker().getJobInfo(job) for job in sc.statusTracker().getJobIdsForGroup(scratch)]
        tasks = {k: sc.statusTracker().getStageInfo(k).numCompletedTasks for job in jobs for k in job.stageIds}
        assert sorted((r.id, r.a) for r in rows.collect()) == sorted((str(i), "two\nlines") for i in range(600))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sum(n > 20 for n in tasks.values()) == 2  # shuffles have 8 partitions here
