"""Exact top-k inner products through a bit-sliced index.

The index keeps, for each block of vectors and each component, one bitmap per
binary digit. A query's scores for all vectors of a block are then sums of
bitmaps, added digit by digit. The best rows are found from the most significant
digit of the sums downward. Only the leading digits of the components are
indexed, so sums can be too low by a known amount: every row that could still be
among the best is a boundary row, and its score is computed exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Leading binary digits of a component that are indexed.
DIGITS = 5
#: Vectors in a block of the index, about, and queries that are scored together.
BLOCK_ROWS = 8192
QUERY_ROWS = 1024
#: Vectors with a quantised component of this size or more are not indexed: each is a boundary row of every query.
LARGEST = 1 << 27
_DOUBLE = float(np.finfo(np.float64).max)
_LONG = np.iinfo(np.int64)
_AT_ONCE = 128


def quantise(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and q, the components times ``scale``, rounded down, as whole doubles.

    Vectors that are null or hold null or non-finite components are left out; an empty one stays.
    """

    def down(v):
        y = F.least(F.greatest(v.cast("double") * scale, F.lit(-_DOUBLE)), F.lit(_DOUBLE))
        return F.when(F.abs(y) < 2.0**52, F.floor(y).cast("double")).otherwise(y)  # larger doubles are whole

    finite = F.forall("embedding", lambda v: F.coalesce(~F.isnan(v) & (F.abs(v.cast("double")) <= _DOUBLE), F.lit(False)))
    return vectors.where(F.col("embedding").isNotNull() & finite).select("vec_id", F.transform("embedding", down).alias("q"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The lists as rows of a matrix; a shorter vector counts as if filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _exact(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products of any size; those that do not fit a long become the nearest long."""
    own = [int(v) for v in query]
    scores = [sum(a * int(b) for a, b in zip(own, row, strict=True)) for row in rows]
    return np.array([min(max(x, int(_LONG.min)), int(_LONG.max)) for x in scores], dtype=np.int64)


def _near_rows(queries: np.ndarray, rows: np.ndarray, k: int):
    """For each query, the rows that can be among its ``k`` best, and their exact scores."""
    large, wide = (np.abs(m).max(axis=1, initial=0) >= LARGEST for m in (rows, queries))
    indexed, beyond = np.flatnonzero(~large), np.flatnonzero(large)
    x, q = rows[indexed].astype(np.int64), queries[~wide].astype(np.int64)
    found = iter(zip(q, block_top(q, x, k), strict=True) if len(q) else ())
    for query, is_wide in zip(queries, wide, strict=True):
        if is_wide:
            yield np.arange(len(rows)), _exact(rows, query)
        else:
            own, near = next(found)
            yield np.concatenate([indexed[near], beyond]), np.concatenate([x[near] @ own, _exact(rows[beyond], query)])


def _add(waiting: list[list[np.ndarray]], digit: np.ndarray, place: int) -> None:
    """Add a bitmap, worth 2^place, to sums of which each place holds up to two bitmaps.

    Only what is beyond that is added up, so that no carry runs through all places each time.
    """
    while len(waiting) <= place:
        waiting.append([])
    waiting[place].append(digit)
    if len(waiting[place]) == 3:
        a, b, c = waiting[place]
        half = a ^ b
        waiting[place] = [half ^ c]
        _add(waiting, a & b | half & c, place + 1)


def _settle(waiting: list[list[np.ndarray]]) -> list[np.ndarray]:
    """The sums with one bitmap per place."""
    place = 0
    while place < len(waiting):
        if len(waiting[place]) == 2:
            a, b = waiting[place]
            waiting[place] = [a ^ b]
            _add(waiting, a & b, place + 1)
        place += 1
    zero = np.zeros_like(next(x[0] for x in waiting if x))
    return [x[0] if x else zero for x in waiting]


def _at_least(total: list[np.ndarray], least: np.ndarray) -> np.ndarray:
    """Rows whose sum is at least the query's value, compared from the highest digit down."""
    above, equal = np.zeros_like(total[0]), np.full_like(total[0], ~np.uint64(0))
    for place in reversed(range(len(total))):
        wanted = np.where(least >> place & 1, ~np.uint64(0), np.uint64(0))[:, None]
        above |= equal & total[place] & ~wanted
        equal &= ~(total[place] ^ wanted)
    return above | equal


def _kth_largest(total: list[np.ndarray], rows: np.ndarray, k: int) -> np.ndarray:
    """Each query's k-th largest sum, one digit at a time from the highest; ``rows`` marks the real rows."""
    value = np.zeros(len(total[0]), dtype=np.int64)
    missing = np.full(len(value), k)
    equal = np.broadcast_to(rows, total[0].shape)
    for place in reversed(range(len(total))):
        with_digit = equal & total[place]
        count = np.bitwise_count(with_digit).sum(axis=1, dtype=np.int64)
        has = count >= missing
        value |= has.astype(np.int64) << place
        missing = np.where(has, missing, missing - count)
        equal = np.where(has[:, None], with_digit, equal & ~total[place])
    return value


def block_top(queries: np.ndarray, rows: np.ndarray, k: int) -> list[np.ndarray]:
    """For each query, the rows of the block that can be among its ``k`` highest inner products."""
    if len(rows) <= k:
        return [np.arange(len(rows))] * len(queries)
    low = rows.min(axis=0)
    above = rows - low
    drop = max(0, int(above.max()).bit_length() - DIGITS)
    kept = above >> drop
    padded = np.zeros((-(-len(rows) // 64) * 64, rows.shape[1]), dtype=np.int64)
    padded[: len(rows)] = kept
    columns = np.ascontiguousarray(padded.T)
    bitmaps = [np.packbits(columns >> d & 1, axis=1, bitorder="little").view(np.uint64) for d in range(DIGITS)]
    real = np.packbits(np.arange(len(padded)) < len(rows), bitorder="little").view(np.uint64)
    found = []
    for at in range(0, len(queries), _AT_ONCE):
        some = queries[at : at + _AT_ONCE]
        weight = np.abs(some)
        # A negative weight counts how far the component is below its greatest value.
        turned = np.where(some < 0, ~np.uint64(0), np.uint64(0))
        waiting = [[np.zeros((len(some), len(real)), dtype=np.uint64)]]
        for c in range(rows.shape[1]):
            for d in range(DIGITS):
                digit = bitmaps[d][c] ^ turned[:, c, None]
                for w in range(int(weight[:, c].max()).bit_length()):
                    on = np.where(weight[:, c] >> w & 1, ~np.uint64(0), np.uint64(0))[:, None]
                    _add(waiting, digit & on, d + w)
        total = _settle(waiting)
        # What was dropped adds up to less than 2^drop times the weights, either way.
        least = np.maximum(_kth_largest(total, real, k) - weight.sum(axis=1), 0)
        marks = _at_least(total, least) & real
        found += [np.flatnonzero(np.unpackbits(m.view(np.uint8), bitorder="little")) for m in marks]
    return found


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner products for each query: query_id, rank, vec_id, score.

    Both tables have the columns of ``quantise``. A query is never its own candidate; ties go to the smaller
    vec_id; a query with fewer candidates gets them all. An empty vector scores 0 with every other, and a score
    beyond the range of a long counts as the nearest long. Every block of queries meets every block of vectors.
    """
    n, m, width = vectors.select(F.count("*"), F.lit(0), F.max(F.size("q"))).first()
    m = queries.count()
    blocks, groups = max(1, -(-n // BLOCK_ROWS)), max(1, -(-m // QUERY_ROWS))
    part = lambda count, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = queries.select(part(groups, 1).alias("g"), every(blocks).alias("b"), "vec_id", "q")
    right = vectors.select(part(blocks, 0).alias("b"), every(groups).alias("g"), "vec_id", "q")

    def search(asked: pa.Table, rows: pa.Table) -> pa.Table:
        ids, own = rows.column("vec_id").to_numpy(), asked.column("vec_id").to_numpy()
        out = []
        if asked.num_rows and rows.num_rows:
            q, x = (_matrix(t.column("q"), width) for t in (asked, rows))
            found = _near_rows(q, x, k + 1)  # one more: the query itself may be there
        else:
            found = ()
        for i, (near, score) in enumerate(found):
            others = ids[near] != own[i]
            near, score = near[others], score[others]
            best = np.lexsort((ids[near], ~score))[:k]  # the complement of the least long exists, its negative does not
            out.append((np.full(len(best), own[i]), ids[near][best], score[best]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] or [np.zeros(0, dtype=np.int64)] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    found = left.groupBy("g", "b").cogroup(right.groupBy("g", "b")).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_to_every_fiftieth(vectors: DataFrame, k: int = 5) -> DataFrame:
    """``top_k`` for the vectors whose id is divisible by 50, against all."""
    rows = quantise(vectors)
    return top_k(rows, rows.where(F.col("vec_id") % 50 == 0), k)
