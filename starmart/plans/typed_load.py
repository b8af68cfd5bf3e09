"""From all-text tables to typed staging tables, with a report of what could not be converted.

A table is converted, written and judged in one pass: the counts of the report are
gathered while its rows are written. Only the final comparison of row counts reads
the tables again, without any column.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.operators.quality import cast_text
from starmart.sinks.tables import TableStore

REPORT_SCHEMA = "table_name string, column_name string, filled bigint, missing bigint, bad_values bigint"


class TextTable(NamedTuple):
    """An all-text table and the types it should have.

    ``typed_by_hand`` tells how to read it: tables kept by hand have padded values, words for missing ones
    and plain numbers only (see ``cast_text``); exported ones hold exactly what a typed value was written as.
    """

    rows: DataFrame
    types: str
    typed_by_hand: bool = False


def cast_written(text: Column, kind: str) -> tuple[Column, Column]:
    """The value that ``text`` was written from and a bad-value flag.

    Only NULL is missing. A decimal with more digits than its type holds is bad, not rounded.
    """
    value = text.try_cast(kind)
    good = value.isNotNull()
    if kind.startswith("decimal"):
        good = good & F.coalesce(text.try_cast("decimal(38,18)") == value, F.lit(False))
    return F.when(good, value), text.isNotNull() & ~good


def load_typed(store: TableStore, name: str, table: TextTable) -> list[tuple]:
    """Write one typed table; per non-text column: table, column, and its filled, missing and bad values.

    Every row is kept, repeats included. Text columns stay as they are, and columns without a declared type
    stay text. Raises if the table could not be written whole.
    """
    convert = cast_text if table.typed_by_hand else cast_written
    kinds = {f.name: f.dataType.simpleString() for f in StructType.fromDDL(table.types) if f.dataType.simpleString() != "string"}
    pairs = {c: convert(F.col(f"`{c}`"), kind) for c, kind in kinds.items()}
    values = [pairs[c][0].alias(c) if c in pairs else F.col(f"`{c}`") for c in table.rows.columns]
    flags = [pairs[c][1].alias(f"bad {i}") for i, c in enumerate(kinds)]
    counts = [x for i, c in enumerate(kinds) for x in (F.count(f"`{c}`").alias(f"filled {i}"), F.count_if(f"`bad {i}`").alias(f"bad {i}"))]
    seen = Observation(f"typed_{name}_{uuid.uuid4().hex[:8]}")
    typed = table.rows.select(*values, *flags).observe(seen, F.count(F.lit(1)).alias("rows"), *counts).select(*[F.col(f"`{c}`") for c in table.rows.columns])
    written = store.write(name, typed)
    if written.status != "success":
        raise RuntimeError(f"{name}: {written.error}")
    if (stored := store.read(name).count()) != (rows := table.rows.count()):
        raise RuntimeError(f"{name}: {stored} typed rows for {rows} text rows")
    n = seen.get
    return [(name, c, n[f"filled {i}"], n["rows"] - n[f"filled {i}"] - n[f"bad {i}"], n[f"bad {i}"]) for i, c in enumerate(kinds)]


def load_all_typed(store: TableStore, tables: Mapping[str, TextTable], parallel: int = 4) -> DataFrame:
    """``load_typed`` for several tables, a few at a time, as one report."""
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        reports = pool.map(lambda item: load_typed(store, *item), tables.items())
        return store.spark.createDataFrame([row for report in reports for row in report], REPORT_SCHEMA)
