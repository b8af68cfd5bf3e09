"""Calendar attributes of dates and timestamps, all evaluated inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_id(ts: Column) -> Column:
    """``yyyyMMdd`` integer of a date or timestamp; NULL stays NULL."""
    return F.date_format(ts, "yyyyMMdd").cast("int")


def date_of_id(date_key: Column) -> Column:
    """The date a ``yyyyMMdd`` integer names."""
    return F.to_date(date_key.cast("string"), "yyyyMMdd")


def month_name(d: Column) -> Column:
    """Full English month name (January)."""
    return F.date_format(d, "MMMM")


def day_name(d: Column) -> Column:
    """Full English weekday name (Monday)."""
    return F.date_format(d, "EEEE")


def utc_day(instant: Column) -> Column:
    """The UTC calendar date of a ``timestamp`` instant, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.call_function(
        "date_from_unix_date", F.floor(F.unix_micros(instant) / F.lit(micros_per_day)).cast("int")
    )


def utc_instant(iso_text: str) -> Column:
    """A ``timestamp`` literal for an ISO-8601 text read as UTC, e.g. ``2024-07-01T00:00:00``."""
    return F.lit(iso_text.rstrip("Z") + "Z").cast("timestamp")
