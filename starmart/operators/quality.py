"""Data-quality checks over the cleaned staging tables and the star schema.

Relationship checks aggregate the child side by key first, so a hot key (the
largest seller, the busiest zip prefix) is combined map-side and the join
that follows sees one row per distinct key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import MONEY, MONEY_SUM


@dataclass(frozen=True)
class Relationship:
    """``child.column -> parent.column``; ``name`` labels the result row."""

    name: str
    child: DataFrame
    child_column: str
    parent: DataFrame
    parent_column: str


def _key_counts(relationships: Sequence[Relationship]) -> DataFrame:
    """Per relationship ``_rel`` and key ``_k``: how many ``_children`` and ``_parents`` have it.

    Each DataFrame is read once, however many relationships use it and on whichever side. Columns that relationships
    connect hold the same kind of key, so they are counted side by side: each column's keys are exploded and shuffled
    once, not once per relationship. Keys compare as text.
    """
    frames = {id(df): df for r in relationships for df in (r.child, r.parent)}
    connected: list[set[tuple[int, str]]] = []
    for r in relationships:
        ends = {(id(r.child), r.child_column), (id(r.parent), r.parent_column)}
        joined = [columns for columns in connected if columns & ends]
        connected = [columns for columns in connected if not columns & ends] + [ends.union(*joined)]
    places = {end: (kind, place) for kind, columns in enumerate(connected) for place, end in enumerate(sorted(columns))}

    parts = []
    for frame, df in frames.items():
        keys = [(kind, F.col(c).cast("string"), place) for (f, c), (kind, place) in places.items() if f == frame]
        named = [F.struct(F.lit(kind).alias("_kind"), key.alias("_k"), F.lit(place).alias("_place")) for kind, key, place in keys]
        parts.append(df.select(F.explode(F.array(*named)).alias("_e")).select("_e.*"))
    counts = [F.count_if(F.col("_place") == place).alias(f"_{place}") for place in range(max(map(len, connected)))]
    by_key = reduce(DataFrame.union, parts).groupBy("_kind", "_k").agg(*counts)

    of_kind: dict[int, list[Column]] = {}
    for r in relationships:
        (kind, child), (_, parent) = places[id(r.child), r.child_column], places[id(r.parent), r.parent_column]
        both = F.struct(F.lit(r.name).alias("_rel"), F.col(f"_{child}").alias("_children"), F.col(f"_{parent}").alias("_parents"))
        of_kind.setdefault(kind, []).append(both)
    each = F.coalesce(*[F.when(F.col("_kind") == kind, F.array(*both)) for kind, both in of_kind.items()])
    return by_key.select("_k", F.explode(each).alias("_r")).select("_r.*", "_k")


def _all_relationships(spark, relationships: Sequence[Relationship]) -> DataFrame:
    return spark.createDataFrame([(r.name,) for r in relationships], "_rel string")


def referential_integrity(relationships: Sequence[Relationship]) -> DataFrame:
    """Per relationship: child rows, rows with a NULL key, and orphans (a
    non-NULL key no parent row has; exact match).

    All relationships run as one plan: the keys of all columns they connect are
    counted together, combined map-side.
    """
    n, known = F.col("_children"), F.col("_k").isNotNull()
    per_rel = _key_counts(relationships).groupBy("_rel").agg(
        F.sum(n).alias("child_rows"),
        F.sum(F.when(~known, n)).alias("null_keys"),
        F.sum(F.when(known & (F.col("_parents") == 0), n)).alias("orphan_rows"),
    )
    names = _all_relationships(relationships[0].child.sparkSession, relationships)
    return names.join(per_rel, "_rel", "left").select(
        F.col("_rel").alias("relationship"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("child_rows", "null_keys", "orphan_rows")],
    )


def relationship_cardinality(relationships: Sequence[Relationship]) -> DataFrame:
    """Per star relationship, named by the dimension: dimension keys repeated
    in it, dimension keys the fact never uses, and the most fact rows on one
    existing key. Both sides are counted per relationship and key in one go."""
    exists = F.col("_k").isNotNull() & (F.col("_parents") > 0)
    per_rel = _key_counts(relationships).groupBy("_rel").agg(
        F.count_if(F.col("_parents") > 1).alias("duplicate_keys"),
        F.count_if(exists & (F.col("_children") == 0)).alias("unused_keys"),
        F.max(F.when(exists, F.col("_children"))).alias("max_children"),
    )
    names = _all_relationships(relationships[0].child.sparkSession, relationships)
    return names.join(per_rel, "_rel", "left").select(
        F.col("_rel").alias("dimension"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("duplicate_keys", "unused_keys", "max_children")],
    )


@dataclass(frozen=True)
class Rule:
    """A named business rule: rows of ``df`` for which ``violated`` is true
    break it; a NULL outcome never does."""

    name: str
    table_name: str
    df: DataFrame
    violated: Column


def rule_violations(rules: Sequence[Rule]) -> DataFrame:
    """Per rule: rows checked and rows violating it; one aggregate per input."""
    parts = [
        r.df.agg(F.count(F.lit(1)).alias("checked_rows"), F.count_if(r.violated).alias("violations")).select(
            F.lit(r.name).alias("rule"), F.lit(r.table_name).alias("table_name"), "checked_rows", "violations"
        )
        for r in rules
    ]
    return _union(parts)


def drop_incomplete(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Rows having every required column; other NULLs (an undelivered order's dates) stay."""
    return df.dropna(how="any", subset=list(required))


# Text meaning "no value" in raw loads, compared after trimming and upper-casing.
MISSING_TEXT = ("", "NA")
INTEGER_TEXT = r"^[+-]?[0-9]+(\.0*)?$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def cast_text(raw: Column, kind: str) -> tuple[Column, Column]:
    """Typed value and a bad-value flag for one text column.

    Values are trimmed; NULL, empty text and NA (any case) are missing, not
    bad. ``int`` accepts whole decimal numbers (40 and 40.0); ``double``
    accepts decimal numbers with a point. Anything else is bad and NULL.
    """
    text = F.trim(raw)
    missing = text.isNull() | F.upper(text).isin(*MISSING_TEXT)
    if kind == "int":
        ok = text.rlike(INTEGER_TEXT)
        value = F.regexp_extract(text, r"^([+-]?[0-9]+)", 1).try_cast("int")
    elif kind == "double":
        ok = text.rlike(DECIMAL_TEXT)
        value = text.try_cast("double")
    else:
        raise ValueError(kind)
    good = ~missing & ok & value.isNotNull()
    return F.when(good, value), ~missing & ~good


def cast_columns(raw: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Convert the named text columns to ``int`` or ``double``; other columns
    stay. Adds ``bad_values``, the number of converted columns per row whose
    text was present but not a valid value."""
    converted = {}
    flags = []
    for column, kind in types.items():
        value, bad = cast_text(F.col(column), kind)
        converted[column] = value
        flags.append(F.when(bad, 1).otherwise(0))
    bad_values = sum(flags[1:], flags[0]).cast("int") if flags else F.lit(0)
    return raw.select(
        *[converted.get(c, F.col(c)).alias(c) for c in raw.columns], bad_values.alias("bad_values")
    )


PRODUCT_TYPES = {
    "product_name_lenght": "int",
    "product_description_lenght": "int",
    "product_photos_qty": "int",
    "product_weight_g": "double",
    "product_length_cm": "double",
    "product_height_cm": "double",
    "product_width_cm": "double",
}


def duplicate_item_versions(live_items: DataFrame) -> DataFrame:
    """Items occurring in more than one live row: copies, distinct versions and price spread."""
    return (
        live_items.groupBy("order_id", "order_item_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.struct(*live_items.columns)).alias("distinct_versions"),
            (F.max("price") - F.min("price")).cast(MONEY).alias("price_spread"),
        )
        .where(F.col("copies") > 1)
    )


def payment_reconciliation(current_orders: DataFrame, live_items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order known to the orders or the items: item cost, amount paid, the
    difference, and whether it is unpaid, balanced, overpaid or underpaid."""
    items = live_items.groupBy("order_id").agg(
        F.sum(F.col("price") + F.col("freight_value")).alias("_items")
    )
    orders = current_orders.select("order_id").withColumn("_known", F.lit(True))
    keys = items.join(orders, "order_id", "full")
    paid = payments.select("order_id", F.col("total_payment_value").alias("_paid"))
    r = keys.join(paid, "order_id", "left").select(
        "order_id",
        F.coalesce("_items", F.lit(0)).cast(MONEY_SUM).alias("item_total"),
        F.coalesce("_paid", F.lit(0)).cast(MONEY_SUM).alias("paid"),
    )
    diff = (F.col("paid") - F.col("item_total")).cast(MONEY_SUM)
    status = (
        F.when((F.col("paid") == 0) & (F.col("item_total") > 0), "unpaid")
        .when(diff == 0, "balanced")
        .when(diff > 0, "overpaid")
        .otherwise("underpaid")
    )
    return r.select("order_id", "item_total", "paid", diff.alias("difference"), status.alias("status"))


def failed_rules(rules: Mapping[str, Column]) -> Column:
    """Array of the names of rules that fail (are true) for a row."""
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()])
    return F.filter(flagged, lambda x: x.isNotNull())


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
