"""Sketches and models checked against brute force and their stated laws."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from starmart import jobs
from tests.conftest import data_dir


def test_buyers_estimate_within_five_percent_and_exact_when_small(spark):
    folder = data_dir("sf0.01")
    got = {(r.year, r.month): (r.rows, r.approx_buyers) for r in jobs.approx_buyers_by_month(spark, folder).collect()}
    fact = jobs.fact_orders(spark, folder)
    people = jobs.dim_customers(spark, folder).select("customer_id", "customer_unique_id")
    day = F.to_date(F.col("order_purchase_date_id").cast("string"), "yyyyMMdd")
    exact = (
        fact.join(people, "customer_id", "left")
        .groupBy(F.year(day).alias("y"), F.month(day).alias("m"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("customer_unique_id").alias("n"))
        .collect()
    )
    assert len(exact) == len(got)
    for r in exact:
        rows, est = got[(r.y, r.m)]
        assert rows == r.rows
        if r.n < 100:
            assert est == r.n
        else:
            assert abs(est - r.n) <= 0.05 * r.n


def test_quantiles_are_within_one_percent_of_rank(spark):
    folder = data_dir("sf0.01")
    got = jobs.approx_delivery_days_quantiles(spark, folder).collect()
    metrics = jobs.order_delivery_metrics(spark, folder).where("delivery_days >= 0")
    states = jobs.dim_customers(spark, folder).select("customer_id", "customer_state")
    rows = metrics.join(states, "customer_id", "left").select("customer_state", "delivery_days").collect()
    groups: dict = {}
    for r in rows:
        groups.setdefault(r.customer_state, []).append(r.delivery_days)
    assert {r.customer_state for r in got} == set(groups)
    for r in got:
        values = sorted(groups[r.customer_state])
        n = len(values)
        assert r.orders == n
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, r.p50_days), (0.9, r.p90_days)):
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = q * n
            assert lo - slack <= target <= hi + slack


def test_top_sellers_are_the_heaviest(spark):
    folder = data_dir("sf0.01")
    got = jobs.approx_top_sellers(spark, folder).collect()
    counts = {r.seller_id: r["count"] for r in jobs.live_order_items(spark, folder).groupBy("seller_id").count().collect()}
    n = sum(counts.values())
    assert len(got) == min(10, len(counts))
    for r in got:
        assert abs(r.approx_rows - counts[r.seller_id]) <= 0.001 * n
    kth = sorted(counts.values(), reverse=True)[len(got) - 1]
    must = {s for s, c in counts.items() if c > kth + 0.002 * n}
    assert must <= {r.seller_id for r in got}


def test_clusters_are_stable(spark):
    folder = data_dir("sf0.01")
    clusters = jobs.customer_location_clusters(spark, folder).collect()
    points = (
        jobs.dim_customers(spark, folder)
        .where("geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL")
        .select("geolocation_lat", "geolocation_lng")
        .collect()
    )
    centers = {c.cluster_id: (c.center_lat, c.center_lng) for c in clusters}
    assert len(clusters) == 8 and sorted(centers) == list(range(8))
    assert sum(c.customers for c in clusters) == len(points)
    assert all(c.customers > 0 for c in clusters)
    members: dict = {k: [] for k in centers}
    for p in points:
        d = {k: (p[0] - c[0]) ** 2 + (p[1] - c[1]) ** 2 for k, c in centers.items()}
        best = min(d.values())
        own = min(d, key=d.get)
        members[own].append(p)
        assert d[own] - best <= 1e-6
    for k, pts in members.items():
        lat = sum(p[0] for p in pts) / len(pts)
        lng = sum(p[1] for p in pts) / len(pts)
        assert abs(lat - centers[k][0]) <= 1e-6 and abs(lng - centers[k][1]) <= 1e-6


def auc(scores_labels) -> float:
    pos = [s for s, y in scores_labels if y == 1]
    neg = [s for s, y in scores_labels if y == 0]
    wins = 0.0
    for p in pos:
        for q in neg:
            wins += 1.0 if p > q else 0.5 if p == q else 0.0
    return wins / (len(pos) * len(neg))


def test_late_delivery_scores_rank_delayed_orders_first(spark):
    folder = data_dir("sf0.01")
    scores = jobs.late_delivery_risk(spark, folder)
    metrics = jobs.order_delivery_metrics(spark, folder)
    assert scores.count() == metrics.count()
    labelled = (
        scores.join(metrics.select("order_id", "delivery_delay_flag"), "order_id")
        .where(F.col("delivery_delay_flag").isin("on_time", "delayed"))
        .select("late_probability", (F.col("delivery_delay_flag") == "delayed").cast("int").alias("y"))
        .collect()
    )
    assert all(0.0 <= r.late_probability <= 1.0 for r in labelled)
    assert auc([(r.late_probability, r.y) for r in labelled]) >= 0.70
