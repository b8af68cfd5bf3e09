"""Copying a table into a relational database over JDBC.

Spark's JDBC writer drops and recreates the target table (``overwrite``
without ``truncate``) and inserts each partition's rows in batches of
``batch_size`` statements, one connection per partition; ``num_partitions``
caps the connections the database sees. Values go through prepared
statements, so NULLs, apostrophes and non-ASCII text arrive unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def jdbc_batch_load(
    df: DataFrame,
    url: str,
    table: str,
    batch_size: int = 100,
    num_partitions: int | None = None,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Recreate ``table`` and fill it with ``df`` in batches of ``batch_size`` rows."""
    writer = (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_size)
        .option("truncate", False)
        .mode("overwrite")
    )
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def jdbc_read(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read a database table back; predicates are evaluated by Spark, not pushed."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("pushDownPredicate", False)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
