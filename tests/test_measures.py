"""Measures sliced by any grain agree with brute force over the fact."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.operators import measures
from starmart.operators.star import Star
from starmart.sources.staging import Staging
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def star(spark):
    return Star(Staging(spark, data_dir("sf0.01")))


def test_slices_add_up_to_the_headline(spark, star):
    whole = measures.headline_measures(star.fact_orders, star.dim_customers).first()
    by_state = measures.sliced_measures(
        star.fact_orders, ["total_order_items", "total_revenue", "total_profit"], by=("customer_state",), dim_customers=star.dim_customers
    ).collect()
    assert sum(r.total_order_items for r in by_state) == whole.total_order_items
    assert sum(r.total_revenue for r in by_state) == whole.total_revenue
    assert sum(r.total_profit for r in by_state) == whole.total_profit


def test_distinct_orders_are_not_summed_from_finer_groups(spark, star):
    by_month = measures.sliced_measures(star.fact_orders, ["total_orders"], by=("year", "month"), bounds=star.spine_bounds)
    whole = star.fact_orders.select("order_id").distinct().count()
    # Every order belongs to one purchase month, so here the parts do add up.
    assert sum(r.total_orders for r in by_month.collect()) == whole
    by_seller = measures.sliced_measures(star.fact_orders, ["total_orders"], by=("seller_id",)).collect()
    assert sum(r.total_orders for r in by_seller) >= whole


def test_filter_on_a_customer_attribute_restricts_people(spark, star):
    state = star.dim_customers.where("customer_state IS NOT NULL").first().customer_state
    got = measures.sliced_measures(
        star.fact_orders,
        ["total_orders", "total_customers"],
        by=("customer_state",),
        customers_where=F.col("customer_state") == state,
        dim_customers=star.dim_customers,
    ).collect()
    assert [r.customer_state for r in got] == [state]
    people = star.dim_customers.where(F.col("customer_state") == state).select("customer_unique_id").distinct().count()
    assert got[0].total_customers == people


def test_customer_and_fact_filters_act_apart(spark, star):
    state = star.dim_customers.where("customer_state IS NOT NULL").first().customer_state
    people = star.dim_customers.where(F.col("customer_state") == state).select("customer_unique_id").distinct().count()
    got = measures.sliced_measures(
        star.fact_orders,
        ["total_orders", "delivered_orders", "total_customers"],
        where=F.col("is_delivered") == 1,
        customers_where=F.col("customer_state") == state,
        dim_customers=star.dim_customers,
    ).first()
    assert got.total_customers == people
    assert got.total_orders == got.delivered_orders


def test_filter_on_fact_columns_leaves_people_alone(spark, star):
    got = {
        r.customer_state: r
        for r in measures.sliced_measures(
            star.fact_orders,
            ["total_orders", "total_customers"],
            by=("customer_state",),
            where=F.col("is_delivered") == 1,
            dim_customers=star.dim_customers,
        ).collect()
    }
    people = {r.customer_state: r.n for r in star.dim_customers.groupBy("customer_state").agg(F.count_distinct("customer_unique_id").alias("n")).collect()}
    for state, n in people.items():
        assert got[state].total_customers == n


def test_category_slice_counts_a_repeated_product_once_per_category(spark, star):
    got = measures.sliced_measures(
        star.fact_orders, ["total_order_items"], by=("product_category_name_english",), dim_products=star.dim_products
    )
    pairs = star.dim_products.select("product_id", "product_category_name_english").distinct()
    expected = star.fact_orders.join(pairs, "product_id", "left").groupBy("product_category_name_english").count()
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
