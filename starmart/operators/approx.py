"""Approximate aggregates for data too large for exact distinct counts and quantiles.

All are mergeable sketches evaluated as ordinary aggregates, so each map task
builds a partial sketch and only sketches cross the shuffle; a key holding a
third of the rows costs one sketch per task, not a third of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import checkpoint_root

# HyperLogLog with 2^14 registers: about 0.8% relative standard error.
HLL_LG_K = 14
# Below this many distinct values the estimate is replaced by an exact count.
EXACT_BELOW = 1000


def approx_distinct(df: DataFrame, by: Sequence[str], column: str, alias: str = "approx_distinct") -> DataFrame:
    """Estimated distinct non-NULL values of ``column`` per group, plus exact row counts.

    Groups whose estimate is small are recounted exactly from their own rows;
    the recount only touches small groups, so its shuffle is bounded by
    ``EXACT_BELOW`` distinct values per group. The narrow (group, value) rows
    are checkpointed once to the shared checkpoint folder, so the recount
    re-reads them instead of recomputing whatever produced ``df``.
    """
    checkpoint_root(df.sparkSession)
    df = df.select(*by, column).checkpoint(eager=True)
    est = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), HLL_LG_K)).alias("_estimate"),
    )
    small = est.where(F.col("_estimate") < EXACT_BELOW).select(*by)
    exact = (
        df.join(small, [df[c].eqNullSafe(small[c]) for c in by], "left_semi")
        .groupBy(*by)
        .agg(F.count_distinct(column).alias("_exact"))
    )
    out = est.join(exact, [est[c].eqNullSafe(exact[c]) for c in by], "left")
    return out.select(
        *[est[c] for c in by],
        "rows",
        F.coalesce(F.col("_exact"), F.col("_estimate")).cast("long").alias(alias),
    )


def approx_quantiles(
    df: DataFrame, by: Sequence[str], column: str, probabilities: Sequence[float], names: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles per group (Greenwald-Khanna summaries, rank error
    at most ``1/accuracy`` of the group) plus exact row counts. Each returned
    value occurs in the group."""
    q = F.percentile_approx(column, list(probabilities), accuracy)
    agg = df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return agg.select(*by, "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def top_k_counts(df: DataFrame, column: str, k: int, alias: str = "rows") -> DataFrame:
    """The ``k`` most frequent values of ``column`` with their counts, in one
    pass: counts are combined map-side (the hot value becomes one row per
    task) and only the top ``k`` rows reach the driver's result."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(alias))
    return counts.orderBy(F.desc(alias), F.asc_nulls_last(column)).limit(k)
