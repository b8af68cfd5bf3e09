"""Presentation copies of star tables for the dashboard.

Headers become readable (``customer_id`` -> ``Customer ID``), names and
categories are title-cased (``FURNITURE_DECOR`` -> ``Furniture Decor``,
``rio de janeiro`` -> ``Rio de Janeiro``), descriptions are lower-cased, and
a spelling table restores what casing rules cannot (``SAO PAULO`` ->
``São Paulo``). All of it is built-in string functions and one join.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words kept upper-case in headers.
HEADER_ACRONYMS = {"id": "ID"}
# Short words kept lower-case inside a title-cased name (Portuguese particles).
PARTICLES = ("de", "da", "do", "das", "dos", "e")


def readable_header(name: str) -> str:
    """``customer_id`` -> ``Customer ID``; ``avg_review_score`` -> ``Avg Review Score``."""
    words = [w for w in re.split(r"_+", name) if w]
    return " ".join(HEADER_ACRONYMS.get(w.lower(), w[:1].upper() + w[1:].lower()) for w in words)


def title_case(text: Column) -> Column:
    """Underscores to spaces, spaces collapsed, each word capitalised, particles
    inside the name lower-cased."""
    words = F.regexp_replace(F.trim(F.regexp_replace(text, "_", " ")), r"\s+", " ")
    titled = F.initcap(F.lower(words))
    for p in PARTICLES:
        cap = p[:1].upper() + p[1:]
        titled = F.regexp_replace(titled, rf"(?<= ){cap}(?= )", p)
    return titled


def display_table(
    df: DataFrame,
    title_columns: Sequence[str] = (),
    lower_columns: Sequence[str] = (),
    spellings: DataFrame | None = None,
    spelled_columns: Sequence[str] = (),
) -> DataFrame:
    """A presentation copy of ``df`` with the same rows.

    ``title_columns`` are title-cased. So are ``spelled_columns``, after the spelling
    table (a text and its preferred spelling, one row per text) has replaced the texts
    that it knows. ``lower_columns`` are lower-cased. Headers are then made readable.
    """
    out = df
    for c in spelled_columns:
        if spellings is None:
            raise ValueError("spelled_columns need a spelling table")
        known = spellings.toDF(f"_text_{c}", f"_spelling_{c}")
        out = out.join(known, F.col(c) == F.col(f"_text_{c}"), "left").withColumn(c, F.coalesce(f"_spelling_{c}", c))
    for c in (*spelled_columns, *title_columns):
        out = out.withColumn(c, title_case(F.col(c)))
    for c in lower_columns:
        out = out.withColumn(c, F.lower(F.col(c)))
    return out.select(*df.columns).toDF(*[readable_header(c) for c in df.columns])
