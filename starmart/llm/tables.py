"""Intermediate tables and small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.session import work_dir


_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    Later steps read the files, so the work before them is neither repeated nor
    lost with an executor. The shuffle files of the write are deleted as soon as
    it ends: by default they stay until the driver's JVM happens to collect its
    garbage, and those of several steps fill the disks.
    """
    spark: SparkSession = df.sparkSession
    path = work_dir(spark, name)
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
