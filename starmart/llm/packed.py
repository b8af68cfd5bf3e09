"""Many small rows in few large ones: numbers dealt into buckets travel through a shuffle as packed columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PACKED = "bucket int, data binary"


def dealt(df: DataFrame, partitions: int) -> DataFrame:
    """Packed rows with each bucket in one partition, one bucket after another. All partitions have as many buckets."""
    return df.repartitionById(partitions, F.col("bucket") % partitions).sortWithinPartitions("bucket")


def pack(bucket: np.ndarray, columns: list[tuple[np.ndarray, int]], rising: int | None = None) -> pa.RecordBatch:
    """One row per bucket with the columns' values, each cut to its lowest bytes. Equal bytes lie together, as they compress well.

    Column number ``rising``, whose values mostly grow and have all their bytes, is kept as steps from one value to the next.
    """
    few = len(bucket) and 0 <= bucket.min() and bucket.max() < 1 << 16  # numpy sorts short integers several times as fast
    order = np.argsort(bucket.astype(np.uint16) if few else bucket, kind="stable")
    bucket = bucket[order]
    start = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else np.zeros(0, dtype=np.int64)
    values = [np.ascontiguousarray(c[order]) for c, _ in columns]
    if rising is not None:
        first = values[rising][start]
        values[rising] = np.diff(values[rising], prepend=0)
        values[rising][start] = first
    data = [v.view(np.uint8).reshape(-1, 8)[:, :size] for v, (_, size) in zip(values, columns, strict=True)]
    rows = [b"".join(d[a:b].T.tobytes() for d in data) for a, b in zip(start.tolist(), [*start[1:].tolist(), len(bucket)], strict=False)]
    return pa.RecordBatch.from_arrays([pa.array(bucket[start].astype(np.int32)), pa.array(rows, pa.binary())], names=["bucket", "data"])


def unpack(rows: list[bytes], sizes: tuple[int, ...], rising: int | None = None) -> list[np.ndarray]:
    parts = [[] for _ in sizes]
    for row in rows:
        flat, n, at = np.frombuffer(row, dtype=np.uint8), len(row) // sum(sizes), 0
        for i, (part, size) in enumerate(zip(parts, sizes, strict=True)):
            value = np.zeros((n, 8), dtype=np.uint8)
            value[:, :size] = flat[at : at + n * size].reshape(size, n).T
            value = value.view(np.int64).ravel()
            part.append(np.cumsum(value) if i == rising else value)
            at += n * size
    return [np.concatenate(p) for p in parts]


def buckets(batches):
    """The rows of each bucket, from batches sorted by bucket."""
    key, rows = None, []
    for batch in batches:
        for bucket, data in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if bucket != key:
                if rows:
                    yield rows
                key, rows = bucket, []
            rows.append(data.as_py())
    if rows:
        yield rows
