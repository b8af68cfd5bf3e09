"""Payment mix per month keeps every payment."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from starmart.operators.reports import payment_mix_by_month


def test_payments_of_unknown_orders_form_a_null_month(spark):
    payments = spark.createDataFrame(
        [("a", "card", Decimal("30.00")), ("a", "voucher", Decimal("10.00")), ("gone", "card", Decimal("5.00"))],
        "order_id string, payment_type string, payment_value decimal(18,2)",
    )
    orders = spark.createDataFrame([("a", datetime(2018, 3, 1))], "order_id string, order_purchase_timestamp timestamp_ntz")
    got = {tuple(r) for r in payment_mix_by_month(payments, orders).collect()}
    assert got == {
        (2018, 3, "card", 1, Decimal("30.00"), 0.75),
        (2018, 3, "voucher", 1, Decimal("10.00"), 0.25),
        (None, None, "card", 1, Decimal("5.00"), 1.0),
    }
