"""Months without sales per seller, and freight shares per category, worked by hand on made-up rows."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from starmart.operators.reports import freight_share_by_category_month, seller_activity_gaps


def test_gaps_between_sales_and_up_to_the_last_month(spark):
    orders = [("jan", datetime(2018, 1, 31, 23)), ("apr", datetime(2018, 4, 1)), ("may", datetime(2018, 5, 9)), ("no time", None)]
    items = [
        ("jan", "pauses"), ("jan", "pauses"), ("apr", "pauses"), ("may", "pauses"),
        ("apr", "stops"), ("may", "new"), ("jan", "gone"), ("unknown", "gone"), ("no time", "gone"),
    ]
    got = seller_activity_gaps(
        spark.createDataFrame(items, "order_id string, seller_id string"),
        spark.createDataFrame(orders, "order_id string, order_purchase_timestamp timestamp_ntz"),
    )
    assert {tuple(r) for r in got.collect()} == {
        ("pauses", date(2018, 1, 1), 2, 2, date(2018, 4, 1)),
        ("stops", date(2018, 4, 1), 1, 1, None),
        ("gone", date(2018, 1, 1), 1, 4, None),
    }


def test_freight_counts_once_per_distinct_category(spark):
    fact = spark.createDataFrame(
        [("p", 20180131, Decimal("1.00"), Decimal("4.00")), ("p", 20180101, Decimal("1.00"), Decimal("4.00")),
         ("lost", 20180101, Decimal("0.00"), Decimal("0.00")), ("q", None, Decimal("3.00"), Decimal("4.00"))],
        "product_id string, order_purchase_date_id int, item_freight_value decimal(18,2), total_item_amount decimal(18,2)",
    )
    products = spark.createDataFrame(
        [("p", "toys"), ("p", "toys"), ("p", "games"), ("q", None)], "product_id string, product_category_name_english string"
    )
    got = {tuple(r) for r in freight_share_by_category_month(fact, products).collect()}
    two, eight = Decimal("2.00"), Decimal("8.00")
    assert got == {
        ("toys", 2018, 1, 2, two, eight, 0.25),
        ("games", 2018, 1, 2, two, eight, 0.25),
        (None, 2018, 1, 1, Decimal("0.00"), Decimal("0.00"), None),
        (None, None, None, 1, Decimal("3.00"), Decimal("4.00"), 0.75),
    }
