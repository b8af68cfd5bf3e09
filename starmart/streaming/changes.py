"""Streaming jobs over change logs arriving as Parquet files.

Each job keeps its progress in a checkpoint folder, so a restart resumes
where it stopped and ``trigger(availableNow=True)`` processes exactly what has
arrived and then stops. Results are published per micro-batch as versions of
a ``TableStore`` table named after the batch id: replaying a batch after a
crash rewrites the same version, so every batch is applied once.

No watermark is set: change timestamps arrive late and out of order, and
every job must count late rows too. State is bounded by the grouping keys
(table and day; seller; one winning version per replicated key).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starmart.functions.calendar import utc_day
from starmart.functions.money import MONEY_SUM
from starmart.operators import cdc
from starmart.sinks.tables import TableStore
from starmart.sources.staging import DELETED, SYNCED_AT


def change_stream(
    spark: SparkSession, folder: str, schema: StructType, file_pattern: str = "*.parquet", max_files: int | None = None
) -> DataFrame:
    """Parquet change files of ``folder`` matching ``file_pattern`` as a stream."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def batch_version(batch_id: int) -> str:
    return f"b{batch_id:012d}"


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_changes(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Append every arriving change row to a Parquet sink exactly once.

    The file sink commits each batch in its own log, so readers of ``sink``
    see only committed batches and a restarted batch is never doubled.
    """
    q = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink)
    )
    run_available(q)


BATCH = "_batch"


def publish_updates(totals: DataFrame, store: TableStore, name: str, checkpoint: str) -> None:
    """Run a streaming aggregation in update mode and publish each micro-batch's
    changed groups (their running totals) as version ``b<batch>`` of ``name``.

    Only groups touched by a batch are written, and a replayed batch rewrites
    its own version.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        result = store.write(name, batch.withColumn(BATCH, F.lit(batch_id).cast("long")), version=batch_version(batch_id))
        if result.status != "success":
            raise RuntimeError(f"{name} write failed: {result.error}")

    run_available(
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    if not store.versions(name):  # nothing has arrived yet
        publish(totals.sparkSession.createDataFrame([], totals.schema), 0)


def read_updates(store: TableStore, name: str, keys: Sequence[str]) -> DataFrame:
    """Current totals: per group, the row of the latest batch that updated it."""
    deltas = store.read_since(name, store.versions(name)[0])
    values = [c for c in deltas.columns if c not in keys and c != BATCH]
    latest = deltas.groupBy(*keys).agg(F.max(F.struct(BATCH, *values)).alias("_u"))
    return latest.select(*keys, *[F.col(f"_u.{c}").alias(c) for c in values])


DAILY_KEYS = ("table_name", "day")


def daily_change_counts(streams: Mapping[str, DataFrame], store: TableStore, name: str, checkpoint: str) -> None:
    """Changes per table and UTC day of replication, split into deletes and
    unknown delete flags; read the result with ``read_updates(store, name, DAILY_KEYS)``."""
    tagged = [s.select(F.lit(t).alias("table_name"), SYNCED_AT, DELETED) for t, s in streams.items()]
    union = tagged[0]
    for s in tagged[1:]:
        union = union.unionByName(s)
    counts = union.groupBy("table_name", F.window(SYNCED_AT, "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col(DELETED)).alias("deletes"),
        F.count_if(F.col(DELETED).isNull()).alias("unknown_flags"),
    )
    out = counts.select("table_name", utc_day(F.col("w.start")).alias("day"), "changes", "deletes", "unknown_flags")
    publish_updates(out, store, name, checkpoint)


SELLER_KEYS = ("seller_id",)


def seller_item_totals(items: DataFrame, store: TableStore, name: str, checkpoint: str) -> None:
    """Running live item rows and item value per seller; read the result with
    ``read_updates(store, name, SELLER_KEYS)``. The aggregation is combined
    within each micro-batch before it reaches the state store, so the largest
    seller costs one state update per batch and task."""
    live = items.where(F.col(DELETED) == F.lit(False))
    totals = live.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.sum(F.col("price") + F.col("freight_value")).cast(MONEY_SUM).alias("item_value"),
    )
    publish_updates(totals, store, name, checkpoint)


COMPACTED = "z"


def maintain_replica(
    changes: DataFrame,
    keys: Sequence[str],
    store: TableStore,
    replica: str,
    checkpoint: str,
    compact_every: int = 20,
) -> None:
    """Keep a keyed replica current from a change stream.

    Spark's state store keeps each key's winning version (newest sync time,
    then greatest change id), tombstones included, so a late, older change
    never revives a deleted key and arrival order does not matter. Each
    micro-batch publishes only the winners of the keys it touched, as version
    ``b<batch>`` of ``replica``: work per batch grows with the batch, not with
    the replica, and replaying a batch after a restart rewrites the same
    version. Every ``compact_every`` batches the deltas are merged into one
    compacted version, which readers start from.
    """
    winners = cdc.winning_versions(changes, keys)

    def publish(batch: DataFrame, batch_id: int) -> None:
        version = batch_version(batch_id)
        result = store.write(replica, batch, version=version)
        if result.status != "success":
            raise RuntimeError(f"replica write failed: {result.error}")
        if (batch_id + 1) % compact_every == 0:
            compact_replica(store, replica, keys, version)

    run_available(
        winners.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )


def first_live_version(store: TableStore, replica: str) -> str:
    """The version that readers start from: the last compacted one, or else the first."""
    versions = store.versions(replica)
    compacted = [v for v in versions if v.endswith(COMPACTED)]
    return compacted[-1] if compacted else versions[0]


def read_replica(store: TableStore, replica: str, keys: Sequence[str]) -> DataFrame:
    """The replica's state: each key's winning version, tombstones included,
    merged from the last compacted version and the deltas after it."""
    deltas = store.read_since(replica, first_live_version(store, replica))
    return cdc.winning_versions(deltas, keys)


def compact_replica(store: TableStore, replica: str, keys: Sequence[str], upto: str) -> None:
    """Merge the replica's versions up to ``upto`` into one compacted version."""
    store.write(replica, read_replica(store, replica, keys), version=upto + COMPACTED)


def status_counts(current_orders: DataFrame) -> DataFrame:
    """Orders per status among visible replica rows; NULL is its own status."""
    return current_orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"))
