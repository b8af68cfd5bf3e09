"""Typed conversion, relationship checks, payment status, labels and presentation copies."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.functions.labels import city_state, rating_band
from starmart.operators import display, quality
from starmart.operators.quality import Relationship


def test_text_to_declared_types(spark):
    # Made-up raw values as a text load might hold them.
    raw = spark.createDataFrame(
        [
            ("p1", "c", "40", "40.0", " 64 ", "1250.0", "12", "1,25", "NA"),
            ("p2", None, "4.5", "", "n/d", " na ", None, ".5", "-3"),
        ],
        "product_id string, product_category_name string, product_name_lenght string, "
        "product_description_lenght string, product_photos_qty string, product_weight_g string, "
        "product_length_cm string, product_height_cm string, product_width_cm string",
    )
    rows = {r.product_id: r for r in quality.cast_columns(raw, quality.PRODUCT_TYPES).collect()}
    p1, p2 = rows["p1"], rows["p2"]
    assert (p1.product_name_lenght, p1.product_description_lenght, p1.product_photos_qty) == (40, 40, 64)
    assert (p1.product_weight_g, p1.product_length_cm, p1.product_height_cm, p1.product_width_cm) == (1250.0, 12.0, None, None)
    assert p1.bad_values == 1
    assert (p2.product_name_lenght, p2.product_description_lenght, p2.product_photos_qty) == (None, None, None)
    assert (p2.product_weight_g, p2.product_height_cm, p2.product_width_cm) == (None, 0.5, -3.0)
    assert p2.bad_values == 2


def test_relationship_counts(spark):
    # Made-up keys: a repeated parent, a NULL child key and an orphan.
    child = spark.createDataFrame([("a",), ("a",), ("b",), (None,), ("z",)], "k string")
    parent = spark.createDataFrame([("a",), ("a",), ("b",), ("c",)], "k string")
    rel = Relationship("child.k", child, "k", parent, "k")
    (r,) = quality.referential_integrity([rel]).collect()
    assert (r.child_rows, r.null_keys, r.orphan_rows) == (5, 1, 1)
    (c,) = quality.relationship_cardinality([Relationship("parent", child, "k", parent, "k")]).collect()
    assert (c.duplicate_keys, c.unused_keys, c.max_children) == (1, 1, 2)


def test_connected_relationships_count_each_column_once(spark):
    # Made-up keys: NULLs, repeats and orphans on both sides; a table refers to itself; number keys meet text ones.
    people = spark.createDataFrame([("1", "2"), ("2", None), ("2", "9"), (None, "1")], "id string, boss string")
    orders = spark.createDataFrame([(1, "x"), (1, "y"), (3, None), (None, "x")], "person int, shop string")
    visits = spark.createDataFrame([("1",), ("4",), ("4",)], "person string")
    shops = spark.createDataFrame([], "id string")
    rels = [
        Relationship("orders", orders, "person", people, "id"),
        Relationship("visits", visits, "person", people, "id"),
        Relationship("visitors who ordered", visits, "person", orders, "person"),
        Relationship("boss", people, "boss", people, "id"),
        Relationship("shops", orders, "shop", shops, "id"),
        Relationship("unvisited", shops, "id", visits, "person"),
    ]
    found = quality.referential_integrity(rels)
    assert {tuple(r) for r in found.collect()} == {
        ("orders", 4, 1, 1),
        ("visits", 3, 0, 2),
        ("visitors who ordered", 3, 0, 2),
        ("boss", 4, 1, 1),
        ("shops", 4, 1, 3),
        ("unvisited", 0, 0, 0),
    }
    assert {tuple(r) for r in quality.relationship_cardinality(rels).collect()} == {
        ("orders", 1, 1, 2),
        ("visits", 1, 1, 1),
        ("visitors who ordered", 1, 1, 1),
        ("boss", 1, 0, 1),
        ("shops", 0, 0, 0),
        ("unvisited", 1, 2, 0),
    }
    (of_visits,) = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "explode" in line and "person" in line and "shop" not in line]
    assert of_visits.count("person#") == 1


def test_payment_status(spark):
    # Made-up orders, item amounts and payments covering every status.
    orders = spark.createDataFrame([("o1",), ("o2",), ("o3",), ("o4",)], "order_id string")
    items = spark.createDataFrame(
        [("o1", 10.0, 1.0), ("o2", 10.0, 0.0), ("o3", 5.0, 0.0), ("o5", 1.0, 0.0)],
        "order_id string, p double, f double",
    ).select("order_id", F.col("p").cast("decimal(18,2)").alias("price"), F.col("f").cast("decimal(18,2)").alias("freight_value"))
    paid = spark.createDataFrame([("o1", 11.0), ("o2", 12.0), ("o3", 4.0)], "order_id string, v double").select(
        "order_id", F.col("v").cast("decimal(18,2)").alias("total_payment_value")
    )
    got = {r.order_id: r.status for r in quality.payment_reconciliation(orders, items, paid).collect()}
    assert got == {"o1": "balanced", "o2": "overpaid", "o3": "underpaid", "o4": "balanced", "o5": "unpaid"}


@pytest.mark.parametrize(
    "score, band",
    [(5.0, "5 - Excellent"), (4.5, "4 - Good"), (3.0, "3 - Average"), (2.9, "2 - Poor"), (1.0, "1 - Very Poor"), (None, "No Rating"), (0.5, "No Rating")],
)
def test_rating_bands(spark, score, band):
    df = spark.createDataFrame([(score,)], "s double")
    assert df.select(rating_band(F.col("s"))).first()[0] == band


def test_city_state_caption(spark):
    # Made-up cities and states, NULLs included.
    df = spark.createDataFrame([("São Paulo", "SP"), (None, "AB"), (None, None), (" x ", None)], "c string, s string")
    assert [r[0] for r in df.select(city_state(F.col("c"), F.col("s"))).collect()] == ["São Paulo, SP", ", AB", ", ", " x , "]


def test_headers_and_title_case(spark):
    assert display.readable_header("customer_id") == "Customer ID"
    assert display.readable_header("avg_review_score") == "Avg Review Score"
    df = spark.createDataFrame([("FURNITURE_DECOR",), ("rio de janeiro",), ("  SAO   PAULO ",)], "v string")
    assert [r[0] for r in df.select(display.title_case(F.col("v"))).collect()] == ["Furniture Decor", "Rio de Janeiro", "Sao Paulo"]


def test_spelling_table_restores_accents(spark):
    spellings = spark.createDataFrame([("SAO PAULO", "São Paulo"), ("santos", "santos")], "typed string, best string")
    table = spark.createDataFrame([("SAO PAULO", "sp", "Lamp SHADE"), ("rio de janeiro", "rj", "X"), (None, None, None)], "city string, state string, description string")
    out = display.display_table(table, title_columns=["state"], lower_columns=["description"], spellings=spellings, spelled_columns=["city"])
    assert out.columns == ["City", "State", "Description"]
    assert {tuple(r) for r in out.collect()} == {("São Paulo", "Sp", "lamp shade"), ("Rio de Janeiro", "Rj", "x"), (None, None, None)}
