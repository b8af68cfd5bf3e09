"""Bring a published star schema up to date with the changes since it was built.

Only the keys that new change rows can affect are computed again, from all their
change rows: an order's fact rows when its items, payments, reviews or the order
itself changed; a customer or seller when it, or the location of its zip prefix,
changed; a product when it or its category's translation changed. Computing a key
twice gives the same rows, so a stopped refresh is simply run again.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators import cdc
from starmart.operators.star import Star, dim_date, spine_bounds
from starmart.session import checkpoint_root
from starmart.sinks.releases import Release, ReleaseStore, differences, only
from starmart.sources.staging import SYNCED_AT, Staging

KEYS = {
    "dim_customers": "customer_id",
    "dim_sellers": "seller_id",
    "dim_products": "product_id",
    "dim_date": "date_id",
    "fact_orders": "order_id",
}
#: Purchase time and estimate of every order, from which the first and last day of dim_date follow.
ORDER_DATES = "order_dates"
REPORT_SCHEMA = "table_name string, rows_before bigint, rows_added bigint, rows_removed bigint, rows_after bigint"


def _order_dates(star: Star) -> DataFrame:
    return star.fact_order_versions.select("order_id", "order_purchase_timestamp", "order_estimated_delivery_date")


def last_sync(logs: Iterable[DataFrame]) -> int | None:
    """The latest sync time of some logs, in microseconds."""
    latest = [log.agg(F.max(F.unix_micros(SYNCED_AT)).alias("t")) for log in logs]
    return reduce(DataFrame.union, latest).agg(F.max("t")).first()[0]


def publish_star(staging: Staging, releases: ReleaseStore) -> Release:
    """Publish all five tables, built from the whole logs, as one release."""
    star = Star(staging)
    tables = {n: releases.whole(n, KEYS[n], df) for n, df in star.tables().items()}
    tables[ORDER_DATES] = releases.whole(ORDER_DATES, "order_id", _order_dates(star))
    release = Release(tables, last_sync(staging.logs().values()))
    releases.commit(release)
    return release


def _keys(*parts: DataFrame) -> DataFrame:
    """The distinct values of the parts' only columns."""
    return reduce(DataFrame.union, parts).distinct()


def _affected(staging: Staging, new: dict[str, DataFrame], old_places: DataFrame) -> dict[str, DataFrame]:
    """Per table, the keys whose rows the new change rows can alter, and some more."""
    reviews = only(staging.stg_reviews, "review_id", new["stg_reviews"].select("review_id").distinct())
    orders = _keys(*[new[t].select("order_id") for t in ("stg_orders", "stg_order_items", "stg_payments")], reviews.select("order_id"))

    zip_code = "geolocation_zip_code_prefix"
    seen = new["stg_geolocation"].select(zip_code).distinct()
    places = cdc.latest_by_key(only(staging.stg_geolocation, zip_code, seen), zip_code)
    moved = places.subtract(cdc.latest_by_key(only(old_places, zip_code, seen), zip_code)).select(zip_code)
    categories = new["stg_category_translation"].select("product_category_name").distinct()

    def with_parents(log: str, key: str, column: str, parents: DataFrame) -> DataFrame:
        return _keys(new[log].select(key), only(staging.table(log), column, parents).select(key))

    return {
        "dim_customers": with_parents("stg_customers", "customer_id", "customer_zip_code_prefix", moved),
        "dim_sellers": with_parents("stg_sellers", "seller_id", "seller_zip_code_prefix", moved),
        "dim_products": with_parents("stg_products", "product_id", "product_category_name", categories),
        "fact_orders": orders,
    }


def _parts_of(staging: Staging, keys: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The rows that the tables have for ``keys``, computed from these keys' change rows alone."""
    orders = keys["fact_orders"]
    # A review can have moved from one order to another, so all versions of a review are needed.
    reviews = only(staging.stg_reviews, "order_id", orders).select("review_id").distinct()
    customers = only(staging.stg_customers, "customer_id", keys["dim_customers"])
    sellers = only(staging.stg_sellers, "seller_id", keys["dim_sellers"])
    zips = _keys(customers.select("customer_zip_code_prefix"), sellers.select("seller_zip_code_prefix"))
    star = Star(
        staging.with_tables(
            stg_orders=only(staging.stg_orders, "order_id", orders),
            stg_order_items=only(staging.stg_order_items, "order_id", orders),
            stg_payments=only(staging.stg_payments, "order_id", orders),
            stg_reviews=only(staging.stg_reviews, "review_id", reviews),
            stg_customers=customers,
            stg_sellers=sellers,
            stg_products=only(staging.stg_products, "product_id", keys["dim_products"]),
            stg_geolocation=only(staging.stg_geolocation, "geolocation_zip_code_prefix", zips),
        )
    )
    return {n: df for n, df in star.tables().items() if n in keys} | {ORDER_DATES: _order_dates(star)}


def refresh_star(staging: Staging, releases: ReleaseStore, late_seconds: int = 0, parallel: int = 4) -> DataFrame:
    """Update the published tables with the change rows after the release's last instant.

    Returns per star table the rows before, added, removed and after, comparing whole rows, so that a changed row
    counts as one added and one removed. All tables switch to their new state at once. Change rows that arrive up to
    ``late_seconds`` after later ones are looked at again; each affects the result once, however often it is seen.
    """
    checkpoint_root(releases.spark)
    release = releases.current()
    if release is None:
        raise FileNotFoundError("publish the star before refreshing it")
    since = F.timestamp_micros(F.lit((release.upto or 0) - late_seconds * 1_000_000))
    new = {n: log.where(F.col(SYNCED_AT) > since) for n, log in staging.logs().items()}
    old_places = staging.stg_geolocation.where(F.col(SYNCED_AT) <= since)
    keys = {n: k.checkpoint() for n, k in _affected(staging, new, old_places).items()}
    fresh = _parts_of(staging, keys)
    keys[ORDER_DATES] = keys["fact_orders"]

    def update(name: str, rows: DataFrame, wanted: DataFrame | None):
        """The table's next state, and how many rows it gains and loses."""
        table, before = release.tables[name], releases.read(name, release)
        rows = rows.checkpoint()
        before = before if wanted is None else only(before, table.key, wanted)
        changed = differences(before, rows, rows.columns).checkpoint()
        more, less = changed.agg(*[F.coalesce(F.sum(F.greatest(s * F.col("_more"), F.lit(0))), F.lit(0)) for s in (1, -1)]).first()
        if more or less:
            changed_keys = changed.select(table.key).distinct()
            table = releases.updated(name, table, only(rows, table.key, changed_keys), changed_keys, more - less)
        return table, more, less

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        done = dict(zip(fresh, pool.map(lambda n: update(n, fresh[n], keys[n]), fresh), strict=True))
    dates = releases.read(ORDER_DATES, Release({ORDER_DATES: done[ORDER_DATES][0]}))
    done["dim_date"] = update("dim_date", dim_date(spine_bounds(dates)), None)

    latest = max((t for t in (release.upto, last_sync(staging.logs().values())) if t is not None), default=None)
    releases.commit(Release({n: table for n, (table, _, _) in done.items()}, latest))
    releases.compact()
    report = [(n, release.tables[n].rows, more, less, table.rows) for n, (table, more, less) in done.items() if n in KEYS]
    return releases.spark.createDataFrame(report, REPORT_SCHEMA)
