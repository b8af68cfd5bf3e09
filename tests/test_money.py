"""Means are exact: ties round away from zero, and large groups do not overflow."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.functions.money import round_money_mean, round_score_mean, score_parts


def mean_of(df):
    return df.agg(round_score_mean(F.sum(score_parts(F.col("score"))), F.count("score")).alias("mean")).first().mean


def test_a_tie_made_of_thirds_stays_a_tie(spark):
    # 10/3, 11/3, 4 and 3.5 have a mean of exactly 3.625.
    df = spark.createDataFrame([(10 / 3,), (11 / 3,), (4.0,), (3.5,), (None,)], "score double")
    assert mean_of(df) == 3.63


def test_no_scores_have_no_mean(spark):
    assert mean_of(spark.createDataFrame([(None,)], "score double")) is None


def test_a_very_large_group_has_a_mean(spark):
    rows = 200_000_000_000
    total = spark.createDataFrame([(4 * 720_720 * rows, rows)], "parts long, n long")
    assert total.select(round_score_mean(F.col("parts"), F.col("n")).alias("m")).first().m == 4.0
    money = spark.range(1).select((F.lit("123456789012345678.90").cast("decimal(28,2)")).alias("t"), F.lit(100).alias("n"))
    assert money.select(round_money_mean(F.col("t"), F.col("n")).alias("m")).first().m == 1234567890123456.79
