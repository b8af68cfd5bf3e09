"""Comparison helpers for test results."""

from __future__ import annotations

import datetime as dt
import decimal


def normalize(value, places: int = 6):
    """A comparable form of a result value: numbers rounded, instants in naive UTC."""
    if isinstance(value, float):
        return round(value, places)
    if isinstance(value, decimal.Decimal):
        return round(float(value), places)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(value)
    return value


def as_bag(rows) -> list[tuple]:
    """Rows as a sorted list of normalized tuples (a multiset)."""
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)
