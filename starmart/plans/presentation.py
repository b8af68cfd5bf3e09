"""The dashboards' copy of the star schema: same rows and keys, readable headers and names."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.labels import city_state, rating_band
from starmart.operators.cdc import live_rows
from starmart.operators.display import display_table, readable_header
from starmart.operators.spellings import preferred_spellings
from starmart.operators.star import Star
from starmart.sinks.tables import TableStore

CITIES = {"dim_customers": ["customer_city"], "dim_sellers": ["seller_city"]}
CATEGORIES = {"dim_products": ["product_category_name", "product_category_name_english"]}
#: Columns that the copies have beyond those of their tables.
ADDED = {"dim_customers": "City_State", "fact_orders": "Review Score Rating"}
CATALOGUE_SCHEMA = "table_name string, header string, source_column string, rows bigint, filled bigint"


def typed_cities(star: Star) -> DataFrame:
    """The preferred spelling of every city name that is typed in the change logs."""
    s = star.staging
    typed = ((s.stg_customers, "customer_city"), (s.stg_sellers, "seller_city"), (s.stg_geolocation, "geolocation_city"))
    return preferred_spellings([live_rows(log).select(c) for log, c in typed])


def presentation_copies(star: Star, cities: DataFrame) -> dict[str, DataFrame]:
    """Each star table as the dashboards show it; ``cities`` is the table of ``typed_cities``."""
    spellings = cities.select("city", "preferred_city")
    copies = {
        name: display_table(df, title_columns=CATEGORIES.get(name, ()), spellings=spellings, spelled_columns=CITIES.get(name, ()))
        for name, df in star.tables().items()
    }
    label = city_state(F.col("Customer City"), F.col("Customer State"))
    rating = rating_band(F.col("Avg Review Score"))
    for name, value in (("dim_customers", label), ("fact_orders", rating)):
        copies[name] = copies[name].withColumn(ADDED[name], value)
    return copies


def publish_presentation(star: Star, store: TableStore, parallel: int = 4) -> DataFrame:
    """Write all copies and return a row per column: its table, header, source column (NULL if added), rows and filled rows."""
    sources = {name: df.columns for name, df in star.tables().items()}

    def publish(item: tuple[str, DataFrame]) -> list[tuple]:
        name, copy = item
        written = store.write(name, copy)
        if written.status != "success":
            raise RuntimeError(f"{name}: {written.error}")
        source = {readable_header(c): c for c in sources[name]}
        filled = store.read(name).agg(*[F.count(F.col(f"`{c}`")) for c in copy.columns]).first()
        return [(name, c, source.get(c), written.rows, n) for c, n in zip(copy.columns, filled, strict=True)]

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        rows = [row for part in pool.map(publish, presentation_copies(star, typed_cities(star)).items()) for row in part]
    return store.spark.createDataFrame(rows, CATALOGUE_SCHEMA)
