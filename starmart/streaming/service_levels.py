"""Customer satisfaction and on-time delivery per purchase month, kept up to date from three change streams.

An order's items count towards the month, delivery and reviews of the order, each of
which can still change. So the state store keeps the newest version of every order
and review and every order's number of items. Each micro-batch publishes those that
it touched, and then the months' figures, which are summed from the newest ones. So
they are the same however the streams are cut into batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import SCORE_PARTS
from starmart.operators.cdc import is_live
from starmart.operators.star import ON_TIME, delivery_delay_flag
from starmart.sinks.tables import TableStore
from starmart.sources.staging import CHANGE_ID, SYNCED_AT
from starmart.streaming.changes import BATCH, COMPACTED, batch_version, first_live_version, run_available

#: What an order adds to its month. ``parts`` is the mean score in whole parts, once per rated item.
FIGURES = ["items", "delivered", "on_time", "parts", "rated"]
REVIEW_CHANGES = "review_id string, version string, order_id string, score long, scored long"
#: The columns of an order's or a review's version; those of the other kind are NULL.
_NEWEST = {"version": "string", "order_id": "string", "month": "int", "delivered": "long", "on_time": "long", "score": "long", "scored": "long"}


def _version(*rest: str) -> Column:
    """A text by which versions of a key are in order: sync time, change id, then the other columns, NULL lowest."""
    parts = [F.lpad(F.unix_micros(SYNCED_AT).cast("string"), 20, "0"), *[F.coalesce(F.concat(F.lit("+"), F.col(c).cast("string")), F.lit("")) for c in (CHANGE_ID, *rest)]]
    return F.concat_ws("\x01", *parts)


def _events(df: DataFrame, kind: str, key: str, items: int = 0, **values: Column) -> DataFrame:
    """Versions of orders or reviews, or items without a version."""
    columns = [values.get(c, F.lit(None)).cast(t).alias(c) for c, t in _NEWEST.items()]
    newest = F.when(F.lit(bool(values)), F.struct(*columns))
    return df.select(F.lit(kind).alias("kind"), F.col(key).alias("id"), newest.alias("newest"), F.lit(items).cast("long").alias("items"))


def review_changes(reviews: DataFrame) -> DataFrame:
    """The live versions of reviews with the order and the score that each gives. Its schema is ``REVIEW_CHANGES``."""
    return reviews.where(is_live()).select(
        "review_id",
        _version("order_id", "review_score").alias("version"),
        "order_id",
        F.coalesce("review_score", F.lit(0)).cast("long").alias("score"),
        F.col("review_score").isNotNull().cast("long").alias("scored"),
    )


def service_level_changes(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """The newest version of each order and review, and each order's items, of two change logs and the stream of ``review_changes``.

    Month 0 is that of unknown orders.
    """
    purchased, delivered, estimated = (F.col(f"order_{c}") for c in ("purchase_timestamp", "delivered_customer_date", "estimated_delivery_date"))
    version = _version("customer_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date")
    on_time = F.coalesce(delivery_delay_flag(delivered, estimated) == ON_TIME, F.lit(False))
    month = F.coalesce(F.year(purchased) * 100 + F.month(purchased), F.lit(0))
    order = {"version": version, "order_id": F.col("order_id"), "month": month, "delivered": delivered.isNotNull(), "on_time": on_time}
    every = [
        _events(orders.where(is_live()), "order", "order_id", **order),
        _events(items.where(is_live()), "order", "order_id", items=1),
        _events(reviews, "review", "review_id", **{c: F.col(c) for c in ("version", "order_id", "score", "scored")}),
    ]
    events = every[0].union(every[1]).union(every[2])
    return events.groupBy("kind", "id").agg(F.max("newest").alias("newest"), F.sum("items").alias("items"))


def _current(store: TableStore, name: str) -> DataFrame:
    """The state of each order and review after the latest batch that touched it."""
    rows = store.read_since(name, first_live_version(store, name))
    return rows.groupBy("kind", "id").agg(F.max(F.struct(BATCH, "newest", "items")).alias("u")).select("kind", "id", "u.*")


def _months(current: DataFrame) -> DataFrame:
    order_id = F.when(F.col("kind") == "order", F.col("id")).otherwise(F.col("newest.order_id"))
    one = lambda c: F.coalesce(F.max(f"newest.{c}"), F.lit(0)).alias(c)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c.split(".")[-1])
    orders = current.groupBy(order_id.alias("order_id")).agg(*map(one, ("month", "delivered", "on_time")), *map(total, ("items", "newest.score", "newest.scored")))
    rated = F.when(F.col("scored") > 0, F.col("items")).otherwise(0)
    parts = F.coalesce(F.try_divide(F.col("score") * SCORE_PARTS, F.col("scored")), F.lit(0.0))
    values = [F.col("items"), F.col("items") * F.col("delivered"), F.col("items") * F.col("on_time"), rated * F.rint(parts).cast("long"), rated]
    return orders.groupBy("month").agg(*[F.sum(v).alias(f) for f, v in zip(FIGURES, values, strict=True)])


def maintain_service_levels(changes: DataFrame, store: TableStore, name: str, checkpoint: str, compact_every: int = 20) -> None:
    """Publish each month's figures after every micro-batch as a version of ``name``; a replayed batch rewrites its own version.

    The orders and reviews that a batch touched are a version of ``name`` with ``_state`` added. Every ``compact_every``
    batches these versions are merged into one, from which the next figures start.
    """
    state = f"{name}_state"

    def write(table: str, df: DataFrame, version: str) -> None:
        result = store.write(table, df, version=version)
        if result.status != "success":
            raise RuntimeError(f"{table} write failed: {result.error}")

    def publish(batch: DataFrame, batch_id: int) -> None:
        version = batch_version(batch_id)
        write(state, batch.withColumn(BATCH, F.lit(batch_id).cast("long")), version)
        if (batch_id + 1) % compact_every == 0:
            write(state, _current(store, state), version + COMPACTED)
        write(name, _months(_current(store, state)), version)

    run_available(changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish).trigger(availableNow=True).start())
    if not store.versions(name):  # nothing has arrived yet
        publish(changes.sparkSession.createDataFrame([], changes.schema), 0)


def read_service_levels(store: TableStore, name: str) -> DataFrame:
    """Per purchase month: item rows, how many were delivered and on time, the on-time rate and the items' mean review score."""
    t = store.read(name).where("items > 0")
    month = F.nullif("month", F.lit(0))
    return t.select(
        F.floor(month / 100).cast("int").alias("year"),
        (month % 100).cast("int").alias("month"),
        F.col("items").alias("total_order_items"),
        F.col("delivered").alias("delivered_items"),
        F.col("on_time").alias("on_time_items"),
        F.try_divide(F.col("on_time").cast("double"), F.col("delivered")).alias("on_time_rate"),
        F.try_divide(F.col("parts").cast("double"), F.col("rated") * SCORE_PARTS).alias("average_review_score"),
    )
