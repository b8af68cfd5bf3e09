"""Exact money arithmetic.

Sums of ``decimal(18,2)`` are exact in Spark. Means and roundings are where
floating point sneaks in, so the helpers here work on whole cents held in
``long`` and round half away from zero with integer division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"
WHOLE = "decimal(38,0)"

# A multiple of every whole number up to 16: the mean of up to 16 scores is a
# whole number of these parts, so sums of such means are exact.
SCORE_PARTS = 720_720


def cents(amount: Column) -> Column:
    """Whole cents of an amount with at most two decimal places, as ``long``."""
    return (amount * F.lit(100)).cast("long")


def round_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` of two integral columns, rounded half away
    from zero to a whole number (``long``); NULL when the denominator is 0.

    Worked in 38-digit integers, so only the result has to fit a ``long``."""
    n = numerator.cast(WHOLE)
    d = denominator.cast(WHOLE)
    magnitude = F.call_function("div", F.abs(n) * 2 + d, d * 2)
    return F.when(d > 0, F.when(n < 0, -magnitude).otherwise(magnitude))


def round_money_mean(total: Column, count: Column) -> Column:
    """Mean of money values from their exact sum and count, rounded half away
    from zero to cents; ``double``, NULL when ``count`` is 0 or NULL."""
    return (round_ratio(total * F.lit(100), count).cast("decimal(38,0)") / F.lit(100)).cast(
        "decimal(38,2)"
    ).cast("double")


def round_money(amount: Column) -> Column:
    """An exact decimal amount rounded half away from zero to cents, as ``double``."""
    return F.round(amount, 2).cast("double")


def round_scaled_mean(total: Column, count: Column, scale: int = 10) -> Column:
    """Mean of non-money values from their decimal sum and count, rounded half
    away from zero to two places, as ``double``.

    ``total`` must be an exact decimal sum of values cast to ``scale`` places,
    so the mean is exact at that precision before the final rounding.
    """
    factor = 10**scale
    units = (total * F.lit(factor)).cast("decimal(38,0)")
    # Integer division of the scaled sum by 10^(scale-2) * count keeps it exact.
    hundredths = round_ratio(units, count * F.lit(factor // 100))
    return (hundredths.cast("decimal(38,0)") / F.lit(100)).cast("decimal(38,2)").cast("double")


def score_parts(mean_score: Column) -> Column:
    """A mean of whole scores in parts of 1/``SCORE_PARTS``, as ``long``; exact for means of up to 16 scores."""
    return F.round(mean_score * F.lit(float(SCORE_PARTS))).cast("long")


def round_score_mean(parts: Column, count: Column) -> Column:
    """Mean of scores from the sum of their ``score_parts`` and their count,
    rounded half away from zero to two places, as ``double``."""
    hundredths = round_ratio(parts.cast(WHOLE) * F.lit(100), count.cast(WHOLE) * F.lit(SCORE_PARTS))
    return (hundredths.cast(WHOLE) / F.lit(100)).cast("decimal(38,2)").cast("double")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as ``double``; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def margin(profit: Column, revenue: Column) -> Column:
    """Profit as a fraction of revenue; 0 when revenue is zero or NULL."""
    return F.coalesce(safe_ratio(profit, revenue), F.lit(0.0))
