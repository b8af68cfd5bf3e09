"""A published star that is refreshed equals one built anew, whatever changed and wherever a refresh stopped."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.operators.star import Star
from starmart.plans.star_refresh import publish_star, refresh_star
from starmart.sinks.releases import ReleaseStore
from starmart.sources.staging import SYNCED_AT, Staging
from tests.conftest import data_dir
from tests.helpers import as_bag
from tests.staging_rows import money, sync, ts, write_staging


def until(staging: Staging, instant: str) -> Staging:
    """The logs as they were at an instant."""
    return staging.with_tables(**{n: log.where(F.col(SYNCED_AT) <= F.lit(instant).cast("timestamp")) for n, log in staging.logs().items()})


def assert_equals_rebuild(releases: ReleaseStore, staging: Staging) -> None:
    for name, df in Star(staging).tables().items():
        assert as_bag(releases.read(name).select(df.columns).collect()) == as_bag(df.collect()), name


def test_refreshes_equal_a_rebuild(spark, scratch):
    staging, releases = Staging(spark, data_dir("sf0.001")), ReleaseStore(spark, scratch)
    publish_star(until(staging, "2024-03-01 00:00:00+00:00"), releases)
    for instant in ("2024-06-01 00:00:00+00:00", "2025-06-01 00:00:00+00:00"):
        part = until(staging, instant)
        report = refresh_star(part, releases).collect()
        assert any(r.rows_added for r in report)
        assert all(r.rows_after == r.rows_before + r.rows_added - r.rows_removed == releases.read(r.table_name).count() for r in report)
        assert_equals_rebuild(releases, part)
    assert len(releases.current().tables["fact_orders"].layers) > 1
    releases.compact(longest=1)
    assert {len(t.layers) for t in releases.current().tables.values()} == {1}
    assert_equals_rebuild(releases, staging)
    assert not any(r.rows_added or r.rows_removed for r in refresh_star(staging, releases).collect())


def shop(extra: dict | None = None) -> dict[str, list[tuple]]:
    """Made-up logs: two orders with an item, a payment and a review each. ``extra`` rows are replicated later."""
    rows = {
        "stg_orders": [(o, c, "delivered", ts(5, d), None, None, ts(5, d + 3), ts(5, d + 9), sync(1), False, f"o{d}") for o, c, d in (("A", "ca", 1), ("B", "cb", 2))],
        "stg_order_items": [(o, 1, p, "s", ts(5, 3), money(10), money(2), sync(1), False, f"i{o}") for o, p in (("A", "p"), ("B", "q"))],
        "stg_payments": [(o, 1, "boleto", 1, money(12), sync(1), False, f"y{o}") for o in "AB"],
        "stg_reviews": [(f"r{o}", o, 5, None, None, ts(5, 9), None, sync(1), False, f"v{o}") for o in "AB"],
        "stg_customers": [(f"c{o}", f"u{o}", z, "x", "SP", sync(1), False, f"c{o}") for o, z in (("a", "01000"), ("b", "02000"))],
        "stg_products": [(p, c, 1, 1, 1, 1.0, 1.0, 1.0, 1.0, sync(1), False, f"p{p}") for p, c in (("p", "casa"), ("q", "arte"))],
        "stg_sellers": [("s", "01000", "x", "SP", sync(1), False, "s1")],
        "stg_geolocation": [(z, 1.0, 2.0, city, "SP", sync(1), False, f"g{z}") for z, city in (("01000", "Aa"), ("02000", "Bb"))],
        "stg_category_translation": [("casa", "house", sync(1), False, "t1")],
    }
    return {n: r + (extra or {}).get(n, []) for n, r in rows.items()}


#: Change rows that arrive one after another, and how many rows each adds to and removes from the tables.
CHANGES = [
    ("stg_geolocation", ("01000", 1.0, 2.0, "Aa", "SP", sync(5), False, "g5"), {}),  # nothing new
    ("stg_geolocation", ("01000", 1.0, 2.0, "Cc", "SP", sync(6), False, "g6"), {"dim_customers": (1, 1), "dim_sellers": (1, 1)}),
    ("stg_reviews", ("rA", "B", 1, None, None, ts(5, 9), None, sync(7), False, "v7"), {"fact_orders": (2, 2)}),  # moves to another order
    ("stg_category_translation", ("casa", "home", sync(8), False, "t8"), {"dim_products": (1, 0)}),
    ("stg_order_items", ("A", 1, "p", "s", ts(5, 3), money(10), money(2), sync(9), False, "iA"), {"fact_orders": (1, 0)}),
    ("stg_orders", ("A", "ca", "delivered", ts(5, 4), None, None, ts(5, 6), ts(5, 10), sync(10), False, "o9"), {"fact_orders": (2, 2), "dim_date": (0, 1)}),
    ("stg_orders", ("A", "ca", "delivered", ts(5, 4), None, None, None, None, sync(11), True, "o10"), {}),  # deletes leave the last live version
]


def test_each_change_reaches_the_rows_it_affects(spark, scratch):
    releases, extra = ReleaseStore(spark, f"{scratch}/star"), {}
    publish_star(Staging(spark, write_staging(spark, f"{scratch}/0", shop())), releases)
    for i, (table, row, expected) in enumerate(CHANGES, 1):
        extra.setdefault(table, []).append(row)
        staging = Staging(spark, write_staging(spark, f"{scratch}/{i}", shop(extra)))
        report = {r.table_name: (r.rows_added, r.rows_removed) for r in refresh_star(staging, releases).collect()}
        assert {n: c for n, c in report.items() if c != (0, 0)} == expected, (table, row)
    assert_equals_rebuild(releases, staging)


def test_a_stopped_refresh_changes_nothing_and_can_be_repeated(spark, scratch, monkeypatch):
    table, row, _ = CHANGES[4]
    before = Staging(spark, write_staging(spark, f"{scratch}/old", shop()))
    after = Staging(spark, write_staging(spark, f"{scratch}/new", shop({table: [row]})))
    releases = ReleaseStore(spark, f"{scratch}/star")
    publish_star(before, releases)
    with monkeypatch.context() as stopped:
        stopped.setattr(releases, "commit", lambda release: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            refresh_star(after, releases)
    assert_equals_rebuild(releases, before)
    refresh_star(after, releases)
    assert_equals_rebuild(releases, after)


def test_a_refresh_needs_a_published_star(spark, scratch):
    with pytest.raises(FileNotFoundError):
        refresh_star(Staging(spark, data_dir("sf0.001")), ReleaseStore(spark, scratch))
