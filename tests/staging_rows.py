"""Small staging folders built from rows written in a test.

The rows are made up for the tests; they only follow the staging tables'
schemas.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from starmart.sources.schemas import DECLARED

SCHEMAS = DECLARED

UTC = dt.timezone.utc


def sync(n: int) -> dt.datetime:
    """The n-th replication instant of a test log."""
    return dt.datetime(2024, 1, n, tzinfo=UTC)


def ts(month: int, day: int, hour: int = 0, year: int = 2017) -> dt.datetime:
    return dt.datetime(year, month, day, hour)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def write_staging(spark: SparkSession, folder: str, rows: dict[str, list[tuple]]) -> str:
    """Write one Parquet table per staging name (missing names are empty)."""
    for name, schema in SCHEMAS.items():
        if name == "raw_products":
            continue
        spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet"
        )
    return folder
