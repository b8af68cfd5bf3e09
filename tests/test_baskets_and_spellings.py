"""Products bought together, and preferred spellings, on small made-up rows."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

from starmart.operators.baskets import products_bought_together
from starmart.operators.spellings import preferred_spellings


@pytest.mark.parametrize("block", [1000, 7])
def test_pairs_equal_all_combinations(spark, block):
    orders = {f"o{i}": {f"p{j:02d}" for j in range(i % 5 + 1)} | {f"p{i % 60:02d}"} for i in range(80)}
    orders["large"] = {f"p{j:02d}" for j in range(60)}  # cut into blocks
    rows = [(o, p) for o, ps in orders.items() for p in ps] * 2  # every item repeated
    together = Counter(pair for ps in orders.values() for pair in combinations(sorted(ps), 2))
    alone = Counter(p for ps in orders.values() for p in ps)
    got = products_bought_together(spark.createDataFrame(rows, "order_id string, product_id string"), block).collect()
    assert {(r.product_a, r.product_b): r.orders_together for r in got} == together and len(got) == len(together)
    assert all(r.lift == pytest.approx(r.orders_together * len(orders) / (alone[r.product_a] * alone[r.product_b])) for r in got)


def test_single_products_make_no_pair(spark):
    assert products_bought_together(spark.createDataFrame([("o", "p"), ("o", "p"), ("q", "p")], "order_id string, product_id string")).collect() == []


def test_orders_without_a_known_product_count_for_lift_only(spark):
    rows = [("o", "p"), ("o", "q"), ("o", None), ("r", None), ("s", None), (None, "p"), (None, "q")]
    (pair,) = products_bought_together(spark.createDataFrame(rows, "order_id string, product_id string")).collect()
    assert tuple(pair) == ("p", "q", 1, 3.0)


def test_products_of_an_order_are_paired_without_a_further_shuffle(spark):
    pairs = products_bought_together(spark.createDataFrame([("o", "p"), ("o", "q"), ("r", "p")], "order_id string, product_id string"))
    assert len(pairs.collect()) == 1
    final = pairs._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "hashpartitioning(product_a" in final and "hashpartitioning(order_id" not in final


def test_spellings_ignore_case_accents_and_white_space(spark):
    typed = ["SÃO  XYZ"] * 5 + ["são xyz"] * 4 + ["São Xyz", "São Xyz ", "\tSao Xyz\n", "Sao Xyz"] + ["SANTOS", "santos", "santos", " ", None]
    got = {r.city: (r.occurrences, r.preferred_city) for r in preferred_spellings([spark.createDataFrame([(t,) for t in part], "x string") for part in (typed[:7], typed[7:])]).collect()}
    assert got == {
        "SÃO  XYZ": (5, "Sao Xyz"),
        "são xyz": (4, "Sao Xyz"),
        "São Xyz": (1, "Sao Xyz"),
        "São Xyz ": (1, "Sao Xyz"),
        "\tSao Xyz\n": (1, "Sao Xyz"),
        "Sao Xyz": (1, "Sao Xyz"),
        "SANTOS": (1, "santos"),
        "santos": (2, "santos"),
        " ": (1, ""),
    }
