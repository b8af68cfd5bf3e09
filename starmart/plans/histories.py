"""Stored type 2 histories, brought up to date batch by batch.

A batch touches the histories of its own keys only: their stored versions and the new
ones are put in order again, so a late change splits the interval that it falls into,
and a repeated one changes nothing. All tables of a batch switch together. A stopped
batch leaves no trace and is simply applied again.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.cdc import is_live, source_columns
from starmart.sinks.releases import Release, ReleaseStore, only
from starmart.sources.staging import CHANGE_ID, SYNCED_AT

_KEPT = ("valid_to", "changed_columns")


def with_intervals(versions: DataFrame, key: str) -> DataFrame:
    """Distinct versions with ``valid_to``, the sync time of the key's next version (delete or not), and ``changed_columns``.

    These are the source columns, in order, that differ from the key's previous version that is not a delete; NULL
    for its first such version and for deletes.
    """
    rest = [c for c in versions.columns if c not in (key, SYNCED_AT, CHANGE_ID)]
    in_order = [SYNCED_AT, CHANGE_ID, *rest]
    columns = source_columns(versions)
    alive = F.when(is_live(), F.struct(*columns))
    before = F.last(alive, ignorenulls=True).over(Window.partitionBy(key).orderBy(*in_order).rowsBetween(Window.unboundedPreceding, -1))
    differing = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("_before")[c]), F.lit(c)) for c in columns]))
    ordered = versions.repartition(key).dropDuplicates().withColumns({"valid_to": F.lead(SYNCED_AT).over(Window.partitionBy(key).orderBy(*in_order)), "_before": before})
    return ordered.withColumn("changed_columns", F.when(is_live() & F.col("_before").isNotNull(), differing)).drop("_before")


def update_histories(releases: ReleaseStore, batch: Mapping[str, DataFrame], keys: Mapping[str, str], upto: int | None = None) -> None:
    """Add a batch of change rows per table to the stored histories.

    ``upto`` is noted in the release: the last instant, in microseconds, that has been read from the logs.
    """
    release = releases.current() or Release({})
    tables = dict(release.tables)
    for name, changes in batch.items():
        key = keys[name]
        if name not in tables:
            tables[name] = releases.whole(name, key, with_intervals(changes, key))
            continue
        touched = changes.select(key).distinct().checkpoint()
        known = only(releases.read(name, release), key, touched).drop(*_KEPT).checkpoint()
        versions = with_intervals(known.unionByName(changes), key).checkpoint()
        more = versions.count() - known.count()
        if more:
            tables[name] = releases.updated(name, tables[name], versions, touched, more)
    releases.commit(Release(tables, upto if upto is not None else release.upto))
    releases.compact()


def read_histories(releases: ReleaseStore, names: Iterable[str]) -> DataFrame:
    """One row per version that is not a delete, over all tables: table_name, entity_id, valid_from, valid_to, is_current and changed_columns."""
    release = releases.current()
    parts = [
        releases.read(n, release).where(is_live()).select(
            F.lit(n).alias("table_name"),
            F.col(release.tables[n].key).alias("entity_id"),
            F.col(SYNCED_AT).alias("valid_from"),
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
            "changed_columns",
        )
        for n in names
    ]
    return reduce(DataFrame.union, parts)
