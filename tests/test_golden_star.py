"""The hand-worked star of six orders: fact rows, monthly revenue and measures.

Shows the newest version winning, a delete reviving the older version, a
NULL delete flag dropping a row, payments repeated on each item, late
delivery on the estimated day, an unpaid delivered order and a delivery
beyond the date spine.
"""

from __future__ import annotations

import pytest

from starmart import jobs
from tests.staging_rows import money, sync, ts, write_staging


def golden_rows():
    # Six made-up orders with their items, payments, reviews and customers.
    o = []
    # order, customer, status, purchased, delivered, estimated, sync, deleted
    for oid, cust, status, bought, delivered, est, n, deleted in [
        ("o1", "c1", "shipped", ts(1, 1, 10), None, ts(1, 5), 1, False),
        ("o1", "c1", "delivered", ts(1, 1, 10), ts(1, 4, 9), ts(1, 5), 2, False),
        ("o2", "c2", "delivered", ts(1, 2, 12), ts(1, 6, 15), ts(1, 6), 1, False),
        ("o3", "c3", "canceled", ts(2, 1, 8), None, ts(2, 10), 1, False),
        ("o3", "c3", "canceled", ts(2, 1, 8), None, ts(2, 10), 2, True),
        ("o4", "c1", "delivered", ts(2, 2, 8), ts(2, 12, 8), None, 1, False),
        ("o5", "c2", "shipped", ts(2, 3, 8), None, ts(2, 9), 1, False),
        ("o6", "c2", "shipped", ts(2, 4, 8), None, ts(3, 1), 1, None),
    ]:
        o.append((oid, cust, status, bought, None, None, delivered, est, sync(n), deleted, f"{oid}-{n}"))
    items = [
        (oid, item, prod, seller, ts(1, 1), money(price), money(freight), sync(1), False, f"{oid}-{item}")
        for oid, item, prod, seller, price, freight in [
            ("o1", 1, "p1", "s1", 100, 10),
            ("o1", 2, "p2", "s1", 50, 5),
            ("o2", 1, "p1", "s2", 100, 20),
            ("o3", 1, "p3", "s1", 30, 3),
            ("o4", 1, "p2", "s2", 50, 5),
            ("o6", 1, "p1", "s1", 10, 1),
        ]
    ]
    payments = [
        (oid, seq, "credit_card", 1, money(v), sync(1), False, f"{oid}-p{seq}")
        for oid, seq, v in [("o1", 1, 100), ("o1", 2, 65), ("o2", 1, 120), ("o3", 1, 33)]
    ]
    reviews = [
        (rid, oid, score, None, None, ts(1, 10), None, sync(n), False, f"{rid}-{n}")
        for rid, oid, score, n in [("r1", "o1", 5, 1), ("r2", "o1", 4, 1), ("r3", "o2", 1, 1), ("r3", "o2", 2, 2)]
    ]
    customers = [
        (cid, uid, "01000", "x", "XX", sync(1), False, f"{cid}-1")
        for cid, uid in [("c1", "u1"), ("c2", "u1"), ("c3", "u2"), ("c4", "u3")]
    ]
    return {
        "stg_orders": o,
        "stg_order_items": items,
        "stg_payments": payments,
        "stg_reviews": reviews,
        "stg_customers": customers,
    }


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_staging(spark, str(tmp_path_factory.mktemp("golden")), golden_rows())


def test_fact_rows(spark, golden):
    rows = jobs.fact_orders(spark, golden).collect()
    got = {
        (r.order_id, r.order_item_id): (
            None if r.total_payment_value is None else float(r.total_payment_value),
            None if r.profit is None else float(r.profit),
            r.avg_review_score,
            r.delivery_days,
            r.delivery_delay_flag,
        )
        for r in rows
    }
    assert got == {
        ("o1", 1): (165.0, 55.0, 4.5, 3, "on_time"),
        ("o1", 2): (165.0, 110.0, 4.5, 3, "on_time"),
        ("o2", 1): (120.0, 0.0, 2.0, 4, "delayed"),
        ("o3", 1): (33.0, 0.0, None, -1, "pending"),
        ("o4", 1): (None, None, None, 10, "on_time"),
        ("o6", 1): (None, 0.0, None, None, None),
    }
    assert len(rows) == 6


def test_date_dimension_spans_first_purchase_to_last_estimate(spark, golden):
    dates = jobs.dim_date(spark, golden).orderBy("date").collect()
    assert len(dates) == 40
    assert dates[0].date_id == 20170101 and dates[-1].date_id == 20170209
    assert dates[0].date.hour == 10


def test_monthly_revenue(spark, golden):
    got = [tuple(r)[:2] + tuple(r)[3:] for r in jobs.monthly_revenue(spark, golden).collect()]
    assert got == [
        (2017, 2, 2, 2, 33.0, 33.0, 0.0),
        (2017, 1, 2, 3, 450.0, 150.0, 165.0),
        (None, None, 1, 1, None, None, 0.0),
    ]


def test_headline_measures(spark, golden):
    m = jobs.headline_measures(spark, golden).collect()[0].asDict()
    assert (m["total_orders"], m["total_order_items"], m["delivered_orders"]) == (5, 6, 3)
    assert float(m["total_revenue"]) == 483 and float(m["total_payment_value"]) == 483
    assert float(m["total_cost"]) == 384 and float(m["total_profit"]) == 165 and float(m["freight_cost"]) == 44
    assert m["profit_margin"] == pytest.approx(165 / 483)
    assert (m["total_customers"], m["total_sellers"], m["total_products"]) == (3, 2, 3)
    assert m["average_review_score"] == pytest.approx(11 / 3)
    assert m["average_delivery_days"] == pytest.approx(3.8)
    assert (m["orders_not_yet_delivered"], m["on_time_delivery_count"]) == (2, 3)


def test_rating_band_of_golden_orders(spark, golden):
    got = {r.order_id: r.rating for r in jobs.review_score_rating(spark, golden).collect()}
    assert got == {"o1": "4 - Good", "o2": "2 - Poor", "o3": "No Rating", "o4": "No Rating", "o6": "No Rating"}


def test_allocated_revenue_counts_each_payment_once(spark, golden):
    got = {(r.year, r.month): (r.total_orders, float(r.allocated_revenue), float(r.total_cost), float(r.allocated_profit))
           for r in jobs.allocated_monthly_revenue(spark, golden).collect()}
    # o1 pays 165 for 165 of items; o2 pays 120 for 120; both delivered.
    assert got[(2017, 1)] == (2, 285.0, 285.0, 0.0)
    # o3 paid 33, undelivered; o4 delivered, unpaid.
    assert got[(2017, 2)] == (2, 33.0, 88.0, 0.0)
    assert got[(None, None)] == (1, 0.0, 11.0, 0.0)


def test_item_shares_sum_to_each_payment(spark, golden):
    rows = jobs.allocated_item_payments(spark, golden).collect()
    shares: dict = {}
    for r in rows:
        if r.total_payment_value is None:
            assert r.allocated_payment is None
            continue
        shares.setdefault(r.order_id, []).append(r)
    for oid, items in shares.items():
        assert sum(r.allocated_payment for r in items) == items[0].total_payment_value
    got = {(r.order_id, r.order_item_id): float(r.allocated_payment) for r in rows if r.allocated_payment is not None}
    # o1 pays 165 for items of 110 and 55.
    assert got[("o1", 1)] == 110.0 and got[("o1", 2)] == 55.0


def test_whole_day_spine_reaches_the_last_estimate(spark, golden):
    from starmart.operators.star import Star, dim_date, spine_bounds
    from starmart.sources.staging import Staging

    star = Star(Staging(spark, golden))
    days = dim_date(spine_bounds(star.current_orders, whole_days=True)).orderBy("date").collect()
    assert len(days) == 41
    assert days[0].date.hour == 0 and days[-1].date_id == 20170210


def test_row_counts_with_a_total(spark, golden):
    from starmart.operators.reports import star_row_counts
    from starmart.operators.star import Star
    from starmart.sources.staging import Staging

    rows = star_row_counts(Star(Staging(spark, golden)).tables(), with_total=True).collect()
    assert rows[-1].table_name == "TOTAL"
    assert rows[-1].row_count == sum(r.row_count for r in rows[:-1])
    assert [r.table_name for r in rows[:-1]][0] == "DIM_DATE"
