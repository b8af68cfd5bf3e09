"""Compress vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

The codebooks come from Lloyd's algorithm in whole numbers, so results do not depend
on the order in which rows are added up. Parts live with their owners: a table in
buckets by position, entry and a salt, which spreads a busy entry over many owners.
In each round the owners add up their resident parts, where they lie, and only the
parts whose nearest entry has changed move to another bucket.
"""

from __future__ import annotations

import hashlib
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Whole-number components from this size on are refused, as sums of their squares may not fit a long.
LARGEST = 1 << 25
#: Totals per label are copied so many times, so that a label with very many rows is dealt to as many tasks.
_SALTS = 32
_OWNER = ["position", "entry", "salt"]


def _usable(vectors: DataFrame) -> DataFrame:
    """Vectors that are not null and have neither null nor non-finite components."""
    finite = F.forall("embedding", lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    return vectors.where(F.col("embedding").isNotNull() & finite)


def _whole(column: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of whole numbers; a shorter vector counts as if filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), dtype=np.int64)
    value = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    if len(value) and np.abs(value).max() >= LARGEST:
        raise ValueError(f"Components have to be less than {LARGEST // SCALE} in size")
    out[np.arange(width) < sizes[:, None]] = value
    return out


def _nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the first of equally near ones, and its squared distance."""
    best, least = np.zeros(len(parts), dtype=np.int64), ((parts - entries[0]) ** 2).sum(axis=1)
    for e in range(1, len(entries)):
        distance = ((parts - entries[e]) ** 2).sum(axis=1)
        nearer = distance < least
        best[nearer], least[nearer] = e, distance[nearer]
    return best, least


def _updated(members: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The mean of each entry's parts, rounded down; entries without parts stay."""
    size = codebooks.shape[2]
    sums = [F.sum(F.col("values")[i]).alias(f"s{i}") for i in range(size)]
    owners = members.groupBy(*_OWNER).agg(F.count("*").alias("n"), *sums)  # in place: the buckets are the owners'
    exact = [F.sum(F.col(f"s{i}").cast("decimal(38,0)")).alias(f"s{i}") for i in range(size)]
    out = codebooks.copy()
    for row in owners.groupBy("position", "entry").agg(F.sum("n").alias("n"), *exact).collect():  # a row per entry
        out[row.position, row.entry] = [int(row[f"s{i}"]) // row.n for i in range(size)]
    return out


def _moved(members: DataFrame, codebooks: np.ndarray, buckets: int) -> DataFrame:
    """All parts with their nearest entries. Only those that leave their owner are shuffled."""

    @F.arrow_udf("int")
    def nearest(position: pa.Array, values: pa.Array) -> pa.Array:
        at, parts = position.to_numpy(), values.flatten().to_numpy().reshape(-1, codebooks.shape[2]).astype(np.int64)
        out = np.zeros(len(at), dtype=np.int32)
        for p in np.unique(at):
            out[at == p] = _nearest(parts[at == p], codebooks[p])[0]
        return pa.array(out)

    found = members.withColumn("found", nearest("position", "values"))
    stay = found.where("found = entry").drop("found")
    leave = found.where("found <> entry").withColumn("entry", F.col("found")).drop("found")
    return stay.union(leave.repartition(buckets, *_OWNER))


def learn_codebooks(vectors: DataFrame) -> np.ndarray:
    """The entries of each part's codebook, as an array by part, entry and component.

    They start as the parts of the vectors with the smallest vec_ids, and go through ``ROUNDS`` rounds.
    Without a usable vector there is no entry.
    """
    vectors, spark = _usable(vectors).select("vec_id", "embedding"), vectors.sparkSession
    width = -(-(vectors.agg(F.max(F.size("embedding"))).first()[0] or 1) // PARTS) * PARTS
    size = width // PARTS
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(ENTRIES).toArrow()
    start = _whole(first.column("embedding").combine_chunks(), width)
    codebooks = start.reshape(-1, PARTS, size).transpose(1, 0, 2)
    if not len(start):
        return codebooks
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def parts(batches):
        for batch in batches:
            rows = _whole(batch.column("embedding"), width).reshape(-1, PARTS, size)
            for p in range(PARTS):
                values = pa.FixedSizeListArray.from_arrays(pa.array(rows[:, p].ravel(), pa.int32()), size).cast(pa.list_(pa.int32()))
                columns = [pa.array(np.full(len(rows), p, np.int32)), pa.array(_nearest(rows[:, p], codebooks[p])[0], pa.int32()), batch.column("salt"), values]
                yield pa.RecordBatch.from_arrays(columns, names=[*_OWNER, "values"])

    salted = vectors.select("embedding", F.pmod(F.xxhash64("vec_id"), F.lit(buckets)).cast("int").alias("salt"))
    members = salted.mapInArrow(parts, "position int, entry int, salt int, values array<int>").repartition(buckets, *_OWNER)
    name, number = f"vector_parts_{uuid.uuid4().hex}", 0
    try:
        for number in range(ROUNDS):
            members.write.bucketBy(buckets, *_OWNER).saveAsTable(f"{name}_{number}")
            if number:
                spark.sql(f"DROP TABLE {name}_{number - 1}")
            members, before = spark.table(f"{name}_{number}"), codebooks
            codebooks = _updated(members, before)
            if (codebooks == before).all():  # nothing can change any more
                break
            members = _moved(members, codebooks, buckets)
    finally:
        for n in (number - 1, number):
            spark.sql(f"DROP TABLE IF EXISTS {name}_{n}") if n >= 0 else None
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hex digits for each part's entry) and ``error`` (squared distances, summed) of each usable vector."""
    width = PARTS * codebooks.shape[2]

    def run(batches):
        for batch in batches:
            rows = _whole(batch.column("embedding"), width).reshape(-1, PARTS, codebooks.shape[2])
            found = [_nearest(rows[:, p], codebooks[p]) for p in range(PARTS)] if len(rows) else []
            codes = np.stack([f[0] for f in found], axis=1).astype(np.uint8) if found else []
            error = sum(f[1] for f in found) if found else np.zeros(0, dtype=np.int64)
            columns = [batch.column("vec_id"), batch.column("label"), pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(error, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "code", "error"])

    rows = _usable(vectors).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), "embedding")
    return rows.mapInArrow(run, "vec_id long, label string, code string, error long")


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and place, as decimal numbers with commas between them."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, code, error, label_error and codebooks_sha256 of each usable vector of ``vec_id, embedding, label``.

    Components are multiplied by ``SCALE`` and rounded down first. Vectors that are null or hold null or non-finite
    components are left out; shorter ones count as if filled up with zeros. ``label_error`` is the error summed over
    equal labels, null ones together. Repeated rows and ids are each encoded by themselves. Other columns are not read.
    """
    codebooks = learn_codebooks(vectors)
    coded = encode(vectors, codebooks)
    label = F.coalesce(F.concat(F.lit("="), "label"), F.lit(""))
    totals = coded.groupBy(label.alias("of")).agg(F.sum("error").alias("label_error"))
    totals = totals.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    rows = coded.withColumns({"of": label, "part": F.pmod(F.xxhash64("vec_id", "code"), F.lit(_SALTS)).cast("int")})
    return rows.join(totals, ["of", "part"]).select("vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))
