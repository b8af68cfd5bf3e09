"""One preferred spelling for names that people type in many ways."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def tidy(text: Column) -> Column:
    """``text`` without white space at its ends and with single spaces inside. Tabs, line breaks and no-break spaces are white space."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def plain(text: str) -> str:
    """Small letters without accents: the canonical decomposition less its combining marks."""
    return "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M")).lower()


def _plain_texts(texts: pa.Array) -> pa.Array:
    return pa.array([None if t is None else plain(t) for t in texts.to_pylist()], pa.string())


def preferred_spellings(columns: Sequence[DataFrame], name: str = "city") -> DataFrame:
    """Each distinct text of some one-column tables: itself as ``name``, ``occurrences`` and ``preferred_<name>``.

    Texts that differ in case, accents and white space only are one name. Its preferred spelling is one of its tidied
    texts: those with both capital and small letters come first, then the most frequent, then the smallest. NULLs are
    left out. Texts are counted before anything else, so each distinct one is decomposed once.
    """
    typed = reduce(DataFrame.union, columns).toDF(name).where(F.col(name).isNotNull())
    texts = typed.groupBy(name).agg(F.count("*").alias("occurrences")).withColumn("_tidy", tidy(F.col(name)))
    key = F.arrow_udf(_plain_texts, "string")
    texts = texts.withColumn("_key", key("_tidy"))
    form = F.col("_tidy")
    one_case = (form == F.upper(form)) | (form == F.lower(form))
    frequency = F.sum("occurrences").over(Window.partitionBy("_key", "_tidy"))
    ranked = texts.withColumn("_rank", F.struct(one_case.alias("one_case"), (-frequency).alias("rarity"), form.alias("form")))
    best = F.min("_rank").over(Window.partitionBy("_key"))
    return ranked.select(name, "occurrences", best["form"].alias(f"preferred_{name}"))
