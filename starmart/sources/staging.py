"""Binding the staging change logs and the load ledger.

Each table is one Parquet dataset ``<folder>/<name>.parquet`` (a file or a
directory of part files). Reading is lazy: Catalyst prunes columns and pushes
the delete-flag filter down into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.schemas import DECLARED

# Change columns the replication service appends to every staging row.
SYNCED_AT = "_synced_at"
DELETED = "_deleted"
CHANGE_ID = "_change_id"
CHANGE_COLUMNS = (SYNCED_AT, DELETED, CHANGE_ID)

# The nine staging change logs, with the key each is deduplicated on
# (None: the star build keeps every live row).
STAGING_KEYS = {
    "stg_orders": "order_id",
    "stg_order_items": None,
    "stg_payments": None,
    "stg_reviews": "review_id",
    "stg_customers": "customer_id",
    "stg_products": "product_id",
    "stg_sellers": "seller_id",
    "stg_geolocation": "geolocation_zip_code_prefix",
    "stg_category_translation": None,
}
STAGING_TABLES = tuple(STAGING_KEYS)
LEDGER_TABLE = "pipeline_checkpoint"
RAW_PRODUCTS = "raw_products"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, declared: bool = True) -> DataFrame:
    """Read one table of a folder, with its declared schema when it has one."""
    reader = spark.read
    if declared and name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(folder, name))


@dataclass
class Staging:
    """Lazily bound tables of one folder: ``Staging(spark, folder).stg_orders``."""

    spark: SparkSession
    folder: str
    declared: bool = True
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name, self.declared)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("stg_") or name in (LEDGER_TABLE, RAW_PRODUCTS):
            return self.table(name)
        raise AttributeError(name)

    def with_tables(self, **tables: DataFrame) -> Staging:
        """The same folder with some tables replaced, for example by a part of their rows."""
        return replace(self, _cache={**self._cache, **tables})

    def logs(self) -> dict[str, DataFrame]:
        """All nine staging change logs by name."""
        return {name: self.table(name) for name in STAGING_TABLES}


def append_batch(batch: DataFrame, path: str) -> None:
    """Append a change batch to a staging table folder; its schema may add columns."""
    batch.write.mode("append").parquet(path)


def read_evolved(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a staging table whose batches added columns over time.

    Parquet footers are merged, so rows of older batches read NULL for columns
    they lack. ``columns`` fixes the output order (default: merged order).
    """
    df = spark.read.option("mergeSchema", True).parquet(path)
    return df.select(*columns) if columns else df
