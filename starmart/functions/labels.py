"""Labels shown on the dashboard: rating bands and city, state captions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rating bands of the review-score column, by the whole part of the mean score.
RATING_BANDS = {
    5: "5 - Excellent",
    4: "4 - Good",
    3: "3 - Average",
    2: "2 - Poor",
    1: "1 - Very Poor",
}
NO_RATING = "No Rating"


def rating_band(score: Column) -> Column:
    """Band of a mean review score from its whole part; anything else is ``No Rating``."""
    whole = F.floor(score)
    expr = None
    for value, label in RATING_BANDS.items():
        expr = (F.when(whole == value, label) if expr is None else expr.when(whole == value, label))
    return expr.otherwise(NO_RATING)


def city_state(city: Column, state: Column) -> Column:
    """``"<city>, <state>"`` with a NULL part written as empty text."""
    return F.concat(F.coalesce(city, F.lit("")), F.lit(", "), F.coalesce(state, F.lit("")))
