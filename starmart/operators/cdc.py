"""Change data capture over append-only change logs.

A change log holds every replicated version of a source row, followed by three
change columns: ``_synced_at`` (when the version was replicated), ``_deleted``
(true for a delete, sometimes NULL) and ``_change_id`` (names the version).

Versions are ordered by ``(_synced_at, _change_id)``. Picking the newest
version per key is an aggregation of ``max(struct(order, payload))`` rather
than a window: it is combined map-side before the shuffle, so a key holding a
third of the log still sends at most one row per map task, and it gives the
same answer whatever order the rows arrived in.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starmart.sources.staging import CHANGE_COLUMNS, CHANGE_ID, DELETED, SYNCED_AT

Keys = str | Sequence[str]


def _keys(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def is_live() -> Column:
    """True only for rows whose delete flag is false; NULL flags count as deleted."""
    return F.coalesce(F.col(DELETED) == F.lit(False), F.lit(False))


def is_delete() -> Column:
    """True for deletes and for rows with an unknown (NULL) delete flag."""
    return ~is_live()


def source_columns(log: DataFrame) -> list[str]:
    return [c for c in log.columns if c not in CHANGE_COLUMNS]


def live_rows(log: DataFrame) -> DataFrame:
    """Rows whose delete flag is false, repeats and old versions kept; change columns dropped."""
    return log.where(F.col(DELETED) == F.lit(False)).select(*source_columns(log))


def newest_per_key(log: DataFrame, keys: Keys, columns: Sequence[str] | None = None) -> DataFrame:
    """The newest row per key by ``(_synced_at, _change_id)``; exact repeats are one version.

    Returns ``keys`` plus ``columns`` (default: every other column, change
    columns included) in the log's column order.
    """
    key_cols = _keys(keys)
    wanted = [c for c in (columns or log.columns) if c not in key_cols]
    rest = [c for c in wanted if c not in (SYNCED_AT, CHANGE_ID)]
    # Remaining payload columns only break ties between rows sharing a change id.
    ordered = F.struct(F.col(SYNCED_AT), F.col(CHANGE_ID), *[F.col(c) for c in rest])
    picked = log.groupBy(*key_cols).agg(F.max(ordered).alias("_newest"))
    order = [c for c in log.columns if c in key_cols or c in wanted]
    return picked.select(*[F.col(c) if c in key_cols else F.col("_newest")[c].alias(c) for c in order])


def latest_by_key(log: DataFrame, keys: Keys) -> DataFrame:
    """The star build's deduplication: drop deletes first, then keep the newest
    live version per key. A key whose newest change is a delete therefore shows
    its newest live version; a key with no live version is absent."""
    live = log.where(F.col(DELETED) == F.lit(False))
    return newest_per_key(live, keys, source_columns(log))


def winning_versions(log: DataFrame, keys: Keys) -> DataFrame:
    """The newest version per key, deletes included, with its change columns.

    This is a replica's full state: tombstones stay so that a late, older
    change can never bring a deleted key back.
    """
    return newest_per_key(log, keys)


def visible(replica: DataFrame) -> DataFrame:
    """Rows of a replica state whose winning version is not a delete; change columns dropped."""
    return replica.where(is_live()).select(*source_columns(replica))


def apply_changes(replica: DataFrame | None, changes: DataFrame, keys: Keys) -> DataFrame:
    """Merge a batch of changes into a replica state (as ``winning_versions`` returns it).

    The newest change wins even when it is a delete. Merging is associative and
    commutative, so any split of a log into batches, applied in any order,
    yields the same state.
    """
    merged = changes if replica is None else replica.unionByName(changes)
    return winning_versions(merged, keys)


def snapshot_as_of(log: DataFrame, keys: Keys, as_of: Column) -> DataFrame:
    """The replica as it stood at instant ``as_of``: changes synced at or before it, newest wins."""
    return visible(winning_versions(log.where(F.col(SYNCED_AT) <= as_of), keys))


def scd2_history(log: DataFrame, keys: Keys, method: str = "window") -> DataFrame:
    """Type 2 history: each non-delete version with ``valid_from``, exclusive
    ``valid_to`` (the next version's sync time, delete or not) and ``is_current``.

    Exact repeats are one version. Versions of a key are ordered by sync time,
    change id, then payload.

    ``method="window"`` is one ``lead`` over a window per key: a single
    shuffle, but all versions of a key share one task. ``method="split"``
    never gathers a key in one task: a version's successor has the same sync
    time when another version shares it (an aggregation per key and sync
    time), and otherwise the key's next sync time, found within day buckets
    and, at a bucket's end, from a per-key table of bucket starts bounded by
    days rather than rows; it costs several shuffles. Choose it for keys with millions of versions.
    """
    key_cols = _keys(keys)
    rest = [c for c in log.columns if c not in key_cols and c not in (SYNCED_AT, CHANGE_ID)]
    if method == "window":
        by_key = log.repartition(*key_cols).dropDuplicates()
        w = Window.partitionBy(*key_cols).orderBy(F.col(SYNCED_AT), F.col(CHANGE_ID), *[F.col(c) for c in rest])
        versions = by_key.withColumn("valid_to", F.lead(SYNCED_AT).over(w))
    elif method == "split":
        versions = _versions_with_successor(log.dropDuplicates(), key_cols, rest)
    else:
        raise ValueError(method)
    return versions.where(is_live()).select(
        *source_columns(log),
        F.col(SYNCED_AT).alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def _versions_with_successor(versions: DataFrame, key_cols: list[str], rest: list[str]) -> DataFrame:
    """Add ``valid_to``, the sync time of each version's successor within its key."""
    order = F.struct(F.col(CHANGE_ID), *[F.col(c) for c in rest])
    # Per key and sync time: the last version there, by change id then payload.
    at_sync = versions.groupBy(*key_cols, SYNCED_AT).agg(F.max(order).alias("_last"))
    # The next distinct sync time of the key: within the day bucket by a window,
    # else the first sync time of the key's next non-empty bucket.
    bucket = F.floor(F.unix_micros(F.col(SYNCED_AT)) / F.lit(86_400_000_000)).alias("_b")
    syncs = at_sync.select(*key_cols, SYNCED_AT, bucket)
    within = Window.partitionBy(*key_cols, "_b").orderBy(SYNCED_AT)
    syncs = syncs.withColumn("_next_in_bucket", F.lead(SYNCED_AT).over(within))
    starts = syncs.groupBy(*key_cols, "_b").agg(F.min(SYNCED_AT).alias("_start"))
    following = Window.partitionBy(*key_cols).orderBy("_b")
    starts = starts.withColumn("_next_bucket_start", F.lead("_start").over(following)).drop("_start")
    next_sync = syncs.join(starts, [*key_cols, "_b"], "inner").select(
        *key_cols, SYNCED_AT, F.coalesce("_next_in_bucket", "_next_bucket_start").alias("_next_sync")
    )
    successor = at_sync.join(next_sync, [*key_cols, SYNCED_AT], "inner")
    joined = versions.join(successor, [*key_cols, SYNCED_AT], "inner")
    is_last_at_sync = order == F.col("_last")
    return joined.withColumn(
        "valid_to", F.when(is_last_at_sync, F.col("_next_sync")).otherwise(F.col(SYNCED_AT))
    ).drop("_last", "_next_sync")


def revived_deletes(log: DataFrame, keys: Keys, shown: Sequence[str] = ()) -> DataFrame:
    """Keys whose newest change is a delete but which still have a live version,
    so that ``latest_by_key`` shows them. One aggregation, one shuffle.

    Output: keys, ``deleted_at``, ``shown_synced_at`` and ``shown_<column>`` for
    each column in ``shown``.
    """
    key_cols = _keys(keys)
    newest = F.max(F.struct(F.col(SYNCED_AT), F.col(CHANGE_ID), is_delete().alias("gone")))
    newest_live = F.max(
        F.when(is_live(), F.struct(F.col(SYNCED_AT), F.col(CHANGE_ID), *[F.col(c) for c in shown]))
    )
    agg = log.groupBy(*key_cols).agg(newest.alias("n"), newest_live.alias("l"))
    return agg.where(F.col("n.gone") & F.col("l").isNotNull()).select(
        *key_cols,
        F.col(f"n.{SYNCED_AT}").alias("deleted_at"),
        F.col(f"l.{SYNCED_AT}").alias("shown_synced_at"),
        *[F.col(f"l.{c}").alias(f"shown_{c}") for c in shown],
    )


def audit_counts(logs: Mapping[str, DataFrame], keys: Mapping[str, str | None]) -> DataFrame:
    """Per log: rows read, deleted (true or NULL flag), duplicates removed by
    key (live rows less distinct live keys; 0 for keyless logs) and rows left."""
    parts = []
    for name, log in logs.items():
        key = keys.get(name)
        live = is_live()
        dup = (
            F.count_if(live) - F.count_distinct(F.when(live, F.col(key)))
            if key
            else F.lit(0).cast("long")
        )
        parts.append(
            log.agg(
                F.count(F.lit(1)).alias("initial_rows"),
                F.count_if(is_delete()).alias("deleted_rows"),
                dup.alias("duplicate_rows"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn(
        "final_rows", F.col("initial_rows") - F.col("deleted_rows") - F.col("duplicate_rows")
    )


def repeated_rows(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Per log: rows, distinct rows over all columns (NULLs equal) and exact repeats."""
    parts = [
        log.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(*log.columns)).alias("distinct_rows"),
        ).select(F.lit(name).alias("table_name"), "*")
        for name, log in logs.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))


def row_counts(tables: Mapping[str, DataFrame], column: str = "row_count") -> DataFrame:
    """One row per table: its name and row count, nothing removed."""
    parts = [t.agg(F.count(F.lit(1)).alias(column)).select(F.lit(n).alias("table_name"), column)
             for n, t in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def append_evolved(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Append a batch whose schema adds columns; earlier rows read NULL for them.
    Columns keep the batch's order, new ones placed as the batch places them."""
    merged = existing.unionByName(batch, allowMissingColumns=True)
    return merged.select(*batch.columns, *[c for c in existing.columns if c not in batch.columns])


def changes_since(log: DataFrame, mark: Column | None) -> DataFrame:
    """Rows synced strictly after ``mark`` (all rows without a mark), change
    columns and repeats kept. The comparison is pushed into the Parquet scan."""
    return log if mark is None else log.where(F.col(SYNCED_AT) > mark)
