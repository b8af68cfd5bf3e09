"""Draw the documents that look most like a target collection, by importance resampling.

Every word, or run of words, falls into one of a fixed number of buckets by its
CRC-32. A bucket's gain says how much more frequent it is in the target than in the
documents, and a document's weight is the sum of its gains. Random noise of the
right distribution is added, so that the highest scores are a draw without
replacement in proportion to the weights.

Checksums are computed for many strings at once: distinct strings of equal length
lie in one matrix, and each step updates the checksums of a whole column.
"""

from __future__ import annotations

import hashlib
import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import stored
from starmart.llm.text import NOT_ALPHANUMERIC, Words, mix, slices

BUCKETS = 10_000
#: Strings longer than this are few for each length, so each is passed to zlib by itself.
MATRIX_BYTES = 64


def _crc_table() -> np.ndarray:
    """What each value of a checksum's lowest byte turns into."""
    value = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        value = value >> np.uint32(1) ^ (value & np.uint32(1)) * np.uint32(0xEDB88320)
    return value


_TABLE = _crc_table()


def checksums(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The CRC-32 of each string ``data[start : start + length]``."""
    out = np.zeros(len(start), dtype=np.uint32)
    order = np.argsort(length, kind="stable")
    sizes, begins = np.unique(length[order], return_index=True)
    for size, rows in zip(sizes.tolist(), np.split(order, begins[1:]), strict=bool(len(sizes))):
        if size > MATRIX_BYTES:
            out[rows] = [zlib.crc32(data[a : a + size]) for a in start[rows].tolist()]
            continue
        matrix = data[start[rows] + np.arange(size)[:, None]]
        value = np.full(len(rows), 0xFFFFFFFF, dtype=np.uint32)
        for column in matrix:
            value = _TABLE[(value ^ column) & np.uint32(255)] ^ value >> np.uint32(8)
        out[rows] = ~value
    return out


class _Features:
    """The runs of 1 to ``longest`` words of several texts: each one's bucket, and the text it belongs to."""

    def __init__(self, texts: pa.Array, longest: int, buckets: int):
        words = Words(texts, NOT_ALPHANUMERIC)
        self.words = words.counts()
        owner = words.owner()
        # The words once more, with one blank after each, so that every run is one string.
        start = np.cumsum(words.length + 1) - (words.length + 1)
        data = np.full(int((words.length + 1).sum()), 32, dtype=np.uint8)
        at = np.arange(int(words.length.sum()))
        before = np.cumsum(words.length) - words.length
        data[at + np.repeat(start - before, words.length)] = words.data[at + np.repeat(words.start - before, words.length)]
        buckets_, owners, hashes = [], [], words.hash
        for size in range(1, longest + 1):
            last = np.arange(size - 1, len(start))
            first = last - size + 1
            if size > 1:
                hashes = mix(hashes[: len(last)]) + words.hash[last]
            inside = owner[first] == owner[last]
            first, last = first[inside], last[inside]
            _, sample, back = np.unique(hashes[inside], return_index=True, return_inverse=True)
            crc = checksums(data, start[first[sample]], start[last[sample]] + words.length[last[sample]] - start[first[sample]])
            buckets_.append((crc % np.uint32(buckets)).astype(np.int64)[back])
            owners.append(owner[first])
        self.bucket, self.owner = np.concatenate(buckets_), np.concatenate(owners)

    def per_text(self, gains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of features and sum of their gains for each text."""
        total = np.zeros(len(self.words), dtype=np.int64)
        np.add.at(total, self.owner, gains[self.bucket])
        return np.bincount(self.owner, minlength=len(self.words)), total


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all rows' ``text`` fall into each bucket."""

    def count(batches):
        total = np.zeros(buckets, dtype=np.int64)
        for batch in slices(batches):
            total += np.bincount(_Features(batch.column("text"), longest, buckets).bucket, minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "n"])

    # One row per bucket comes back, whatever the number of documents.
    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(buckets, dtype=np.int64)
    for row in rows:
        out[row.bucket] = row.n
    return out


def gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the logarithm of how much more frequent it is in the target, rounded down. Each bucket counts once more than seen."""
    n, m, k = int(own.sum()), int(target.sum()), len(own)
    return np.array([math.floor(1000 * math.log((t + 1.0) * (n + k) / ((s + 1.0) * (m + k)))) for s, t in zip(own.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def _noise(seed: int, doc_id: int | None) -> int:
    """A document's own draw from the Gumbel distribution, in thousandths."""
    h = int.from_bytes(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()[:4], "big")
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def _ranked(scored: DataFrame, least_words: int, percent: int) -> DataFrame:
    """``rank`` of the drawn rows, 1 for the highest score.

    Rows are dealt into ranges of scores; a row's rank is its place in its range after all rows of the ranges before.
    """
    order = [F.desc("takes_part"), F.desc("score"), F.asc_nulls_last("doc_id")]
    parts = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scored = scored.withColumn("takes_part", F.col("n_words") >= least_words)
    dealt = stored(scored.repartitionByRange(parts, *order).withColumn("range", F.spark_partition_id()), "score_ranges")
    sizes = dealt.groupBy("range").agg(F.count("*").alias("n"), F.count_if("takes_part").alias("m")).collect()  # a row per partition
    drawn, before, starts = sum(r.m for r in sizes) * percent // 100, 0, []
    for r in sorted(sizes):
        starts.append((r.range, before))
        before += r.n
    starts = dealt.sparkSession.createDataFrame(starts, "range int, before long")
    place = F.row_number().over(Window.partitionBy("range").orderBy(*order)) + F.col("before")
    rank = F.when(F.col("takes_part") & (F.col("place") <= drawn), F.col("place"))
    return dealt.join(F.broadcast(starts), "range").withColumn("place", place).withColumn("rank", rank.cast("long"))


def draw_like(documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1, buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """One row per document: doc_id, n_features, weight, score, rank (from 1; null if not drawn) and n_words.

    Of the documents with at least ``least_words`` words, ``percent`` of 100 are drawn, rounded down; ties go to the
    smaller doc_id. Both tables need a column ``text``; a null text is empty, has no features and weight 0. The noise
    depends on ``seed`` and doc_id alone, so rows that share an id share it, and those without an id do, too; each row
    is ranked by itself. A target without words gives all buckets almost equal gains. Other columns are not read.
    """
    gain = gains(bucket_counts(documents, longest, buckets), bucket_counts(target, longest, buckets))

    def score(batches):
        for batch in slices(batches):
            found = _Features(batch.column("text"), longest, buckets)
            n, weight = found.per_text(gain)
            total = weight + np.fromiter((_noise(seed, i) for i in batch.column("doc_id").to_pylist()), np.int64, len(weight))
            columns = [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in (n, weight, total, found.words))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_features", "weight", "score", "n_words"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scored = stored(rows.mapInArrow(score, "doc_id long, n_features long, weight long, score long, n_words long"), "scored")
    return _ranked(scored, least_words, percent).select("doc_id", "n_features", "weight", "score", "rank", "n_words")
