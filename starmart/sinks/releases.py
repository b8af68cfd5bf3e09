"""Tables that are published together and updated by key.

A release names, for each table, the layers that make it up. The first layer holds
all rows; each later one holds the current rows of some keys and replaces whatever
the layers before it have for those keys. An update therefore writes only what
changed. The release itself is one small table, written last: until it is committed,
readers see the former state of every table, and afterwards the new state of all.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sinks.tables import TableStore

RELEASES = "releases"
_SCHEMA = "table_name string, place int, key string, rows_path string, keys_path string, rows bigint, upto bigint"
_LAYER = "_layer"


@dataclass(frozen=True)
class Layer:
    rows_path: str
    keys_path: str | None = None


@dataclass(frozen=True)
class Published:
    """A table of a release: the column its layers are matched on, its layers and its number of rows."""

    key: str
    layers: tuple[Layer, ...]
    rows: int


@dataclass(frozen=True)
class Release:
    tables: Mapping[str, Published]
    #: The last instant, in microseconds since 1970, whose changes are in the tables.
    upto: int | None = None


def only(df: DataFrame, column: str, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose ``column`` is among the first column of ``keys`` (NULL is a key like any other), or not, with ``left_anti``."""
    return df.join(keys.toDF("_wanted"), F.col(column).eqNullSafe(F.col("_wanted")), how)


class ReleaseStore:
    """The releases under ``root``. One process at a time may update them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = TableStore(spark, root)

    def current(self) -> Release | None:
        """The latest release, or None before the first. It has a row per table and layer."""
        if not self.store.exists(RELEASES):
            return None
        rows = sorted(self.store.read(RELEASES).collect(), key=lambda r: (r.table_name, r.place))
        tables: dict[str, Published] = {}
        for r in rows:
            layers = tables[r.table_name].layers if r.table_name in tables else ()
            tables[r.table_name] = Published(r.key, (*layers, Layer(r.rows_path, r.keys_path)), r.rows)
        return Release(tables, rows[0].upto if rows else None)

    def commit(self, release: Release) -> None:
        """Make ``release`` the current one."""
        rows = [
            (name, i, t.key, layer.rows_path, layer.keys_path, t.rows, release.upto)
            for name, t in release.tables.items()
            for i, layer in enumerate(t.layers)
        ]
        self._written(RELEASES, self.spark.createDataFrame(rows, _SCHEMA).coalesce(1))

    def read(self, name: str, release: Release | None = None) -> DataFrame:
        """A table as of a release, by default the current one."""
        release = release or self.current()
        if release is None or name not in release.tables:
            raise FileNotFoundError(f"table {name} is in no release")
        table = release.tables[name]
        parts = [self.spark.read.parquet(layer.rows_path).withColumn(_LAYER, F.lit(i)) for i, layer in enumerate(table.layers)]
        rows = reduce(DataFrame.unionByName, parts)
        replaced = [self.spark.read.parquet(layer.keys_path).toDF("_key").withColumn("_from", F.lit(i)) for i, layer in enumerate(table.layers) if layer.keys_path]
        if replaced:
            newest = reduce(DataFrame.unionByName, replaced).groupBy("_key").agg(F.max("_from").alias("_from"))
            rows = rows.join(newest, F.col(table.key).eqNullSafe(F.col("_key")), "left")
            rows = rows.where(F.col("_from").isNull() | (F.col("_from") == F.col(_LAYER))).drop("_key", "_from")
        return rows.drop(_LAYER)

    def _written(self, name: str, df: DataFrame) -> tuple[str, int]:
        result = self.store.write(name, df)
        if result.status != "success":
            raise RuntimeError(f"{name} could not be written: {result.error}")
        return result.path, result.rows

    def whole(self, name: str, key: str, df: DataFrame) -> Published:
        """Write all rows of a table, for the next release."""
        path, rows = self._written(name, df)
        return Published(key, (Layer(path),), rows)

    def updated(self, name: str, table: Published, rows: DataFrame, keys: DataFrame, more: int) -> Published:
        """Write the current rows of changed keys, for the next release; the table grows by ``more`` rows."""
        layer = Layer(self._written(name, rows)[0], self._written(f"{name}_keys", keys)[0])
        return replace(table, layers=(*table.layers, layer), rows=table.rows + more)

    def compact(self, longest: int = 8) -> None:
        """Write tables of more than ``longest`` layers anew, as one layer each."""
        release = self.current()
        many = [n for n, t in release.tables.items() if len(t.layers) > longest] if release else []
        if many:
            merged = {n: self.whole(n, release.tables[n].key, self.read(n, release)) for n in many}
            self.commit(replace(release, tables={**release.tables, **merged}))


def differences(before: DataFrame, after: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows that one table holds more often than the other, compared as a whole, with ``_more``: how often ``after`` has it beyond ``before``."""
    signed = after.select(*columns, F.lit(1).alias("_more")).union(before.select(*columns, F.lit(-1).alias("_more")))
    return signed.groupBy(*columns).agg(F.sum("_more").alias("_more")).where("_more <> 0")
