"""Build the star schema from the staging change logs and publish it.

Dimensions are written first and the fact last; each table is replaced by a
new committed version, so readers see either the old or the new table and
never a missing one. A failed write is reported and the others continue.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from starmart.operators.star import Star
from starmart.session import checkpoint_root
from starmart.sinks.tables import TableStore, WriteResult, write_report

log = logging.getLogger(__name__)

# Deduplicated logs that more than one star table reads.
SHARED = ("current_geolocation", "fact_order_versions")


def build_star(star: Star, store: TableStore, share: bool = True, parallel: int = 4) -> DataFrame:
    """Write ``dim_customers``, ``dim_sellers``, ``dim_products``, ``dim_date``
    and then ``fact_orders``; return one report row per table.

    With ``share``, the geolocation and orders deduplications (each read by
    two tables) are checkpointed once to the shared checkpoint folder first.
    The four dimensions are independent and are written as up to
    ``parallel`` concurrent jobs; the fact starts only after all of them.
    """
    if share:
        checkpoint_root(store.spark)
        for name in SHARED:
            try:
                star.share(name)
            except Exception as error:  # the tables that need it will fail on their own and be reported
                log.warning("%s could not be shared: %s", name, error)
    tables = star.tables()
    fact = tables.pop("fact_orders")
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        results: list[WriteResult] = list(pool.map(lambda item: store.write(*item), tables.items()))
    results.append(store.write("fact_orders", fact))
    return write_report(store.spark, results)


def overwrite_table(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    """Replace one table's contents and report the outcome as one row."""
    return write_report(store.spark, [store.write(name, df)])
