"""Ready-to-run jobs: each takes a session and a folder of staging tables.

Every function here binds the tables of ``folder`` and returns the lazily
planned result of one job; nothing is computed until the caller acts on it.
They are the entry points a scheduler or notebook calls; the operators they
compose live in ``starmart.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import labels
from starmart.functions.calendar import utc_instant
from starmart.operators import approx, baskets, cdc, dashboards, measures, models, quality, reports
from starmart.operators.quality import Relationship, Rule
from starmart.operators.star import Star
from starmart.operators.star import orders_with_geolocation as locate_orders
from starmart.plans import presentation
from starmart.plans.incremental import Ledger, incremental_load
from starmart.plans.incremental import checkpoint_marks as ledger_marks
from starmart.plans.quality_gate import gate_orders
from starmart.plans.star_build import build_star, overwrite_table
from starmart.plans.histories import read_histories, update_histories
from starmart.plans.star_refresh import last_sync, publish_star, refresh_star
from starmart.plans.warehouse import Warehouse, run_reports
from starmart.session import checkpoint_root, work_dir
from starmart.sinks.releases import ReleaseStore
from starmart.sinks.tables import TableStore
from starmart.sources import files
from starmart.sources.staging import STAGING_KEYS, STAGING_TABLES, SYNCED_AT, Staging
from starmart.streaming import changes as streams
from starmart.streaming import service_levels


def _star(spark: SparkSession, folder: str) -> Star:
    return Star(Staging(spark, folder))


# --- cleaned staging tables ----------------------------------------------------


def live_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Order items without deleted change rows; repeats and versions kept."""
    return _star(spark, folder).live_items


def live_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments without deleted change rows; repeats and versions kept."""
    return _star(spark, folder).live_payments


def live_category_translation(spark: SparkSession, folder: str) -> DataFrame:
    """Category translations without deleted change rows; repeats kept."""
    return _star(spark, folder).live_translation


def current_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Newest live version of each order."""
    return _star(spark, folder).current_orders


def current_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Newest live version of each customer id."""
    return _star(spark, folder).current_customers


def current_products(spark: SparkSession, folder: str) -> DataFrame:
    """Newest live version of each product."""
    return _star(spark, folder).current_products


def current_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Newest live version of each seller."""
    return _star(spark, folder).current_sellers


def current_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Newest live version of each review."""
    return _star(spark, folder).current_reviews


def current_geolocation(spark: SparkSession, folder: str) -> DataFrame:
    """Newest live location row per zip prefix."""
    return _star(spark, folder).current_geolocation


# --- order lookups and the star -------------------------------------------------


def order_delivery_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders with delivery days and delay flag."""
    return _star(spark, folder).delivery_metrics


def payments_by_order(spark: SparkSession, folder: str) -> DataFrame:
    """Total paid, payment rows and most installments per order."""
    return _star(spark, folder).payments_by_order


def reviews_by_order(spark: SparkSession, folder: str) -> DataFrame:
    """Mean review score and number of reviews per order."""
    return _star(spark, folder).reviews_by_order


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The order-item fact."""
    return _star(spark, folder).fact_orders


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension."""
    return _star(spark, folder).dim_customers


def dim_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """The seller dimension."""
    return _star(spark, folder).dim_sellers


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension."""
    return _star(spark, folder).dim_products


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """The date dimension."""
    return _star(spark, folder).dim_date


# --- reports ---------------------------------------------------------------------


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, orders and profit per purchase month, newest first."""
    s = _star(spark, folder)
    return reports.monthly_revenue(s.fact_orders, s.spine_bounds)


def fact_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """One row of fact statistics."""
    return reports.fact_statistics(_star(spark, folder).fact_orders)


def fact_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of the fact's key and measure columns."""
    return reports.null_profile(_star(spark, folder).fact_orders, reports.FACT_NULL_COLUMNS)


def delivery_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders by delivery state."""
    return reports.delivery_status_counts(_star(spark, folder).delivery_metrics)


def enrichment_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension rows without an English category or a city."""
    s = _star(spark, folder)
    return reports.enrichment_gaps(s.dim_products, s.dim_customers, s.dim_sellers)


def customer_identity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customer ids against distinct people."""
    return reports.customer_identity_counts(_star(spark, folder).current_customers)


def customer_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Customer and order statistics over the fact."""
    s = _star(spark, folder)
    return reports.customer_statistics(s.fact_orders, s.dim_customers)


def revenue_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue and rating per customer state and city."""
    s = _star(spark, folder)
    return reports.revenue_by_location(s.fact_orders, s.dim_customers)


def most_reviewed_products(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten products by reviews."""
    s = _star(spark, folder)
    return reports.most_reviewed_products(s.fact_orders, s.dim_products, k=10)


def star_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Ten fact rows joined to all four dimensions."""
    s = _star(spark, folder)
    return reports.star_detail(
        s.fact_of_first_items(10),
        s.dim_customers,
        s.dim_sellers,
        s.dim_products,
        s.spine_bounds,
        n=10,
        current_products=s.current_products,
        live_translation=s.live_translation,
    )


def table_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The ten current customers with the smallest ids."""
    return reports.table_preview(_star(spark, folder).current_customers, ["customer_id"], n=10)


def star_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each star table, largest first."""
    return reports.star_row_counts(_star(spark, folder).tables())


def row_count_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Star table sizes against the cleaned inputs they come from."""
    s = _star(spark, folder)
    return reports.row_count_reconciliation(
        {
            "fact_orders": (s.live_items, s.fact_orders),
            "dim_customers": (s.current_customers, s.dim_customers),
            "dim_sellers": (s.current_sellers, s.dim_sellers),
            "dim_products": (s.current_products, s.dim_products),
        }
    )


def value_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Shares of order status, delivery flag and payment type values."""
    s = _star(spark, folder)
    return reports.value_distribution(
        {
            "order_status": s.delivery_metrics.select("order_status"),
            "delivery_delay_flag": s.delivery_metrics.select("delivery_delay_flag"),
            "payment_type": s.live_payments.select("payment_type"),
        }
    )


def review_score_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Rating band of each order's mean review score."""
    fact = _star(spark, folder).fact_orders
    orders = fact.groupBy("order_id").agg(F.max("avg_review_score").alias("avg_review_score"))
    return orders.withColumn("rating", labels.rating_band(F.col("avg_review_score")))


def city_state_label(spark: SparkSession, folder: str) -> DataFrame:
    """A 'city, state' caption per customer."""
    d = _star(spark, folder).dim_customers
    return d.select("customer_id", labels.city_state(F.col("customer_city"), F.col("customer_state")).alias("city_state"))


# --- change-log audits ------------------------------------------------------------


def cdc_audit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read, deleted, deduplicated and left, per staging table."""
    return cdc.audit_counts(Staging(spark, folder).logs(), STAGING_KEYS)


def repeated_change_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeats per staging table."""
    return cdc.repeated_rows(Staging(spark, folder).logs())


def staging_scan_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each staging change log, nothing removed."""
    return cdc.row_counts(Staging(spark, folder).logs())


# --- measures and dashboards --------------------------------------------------------



def headline_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The sixteen dashboard measures over the whole star."""
    s = _star(spark, folder)
    return measures.headline_measures(s.fact_orders, s.dim_customers)


def measures_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard measures per purchase year and month."""
    s = _star(spark, folder)
    return measures.measures_by_month(s.fact_orders, s.spine_bounds)


def measures_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard measures per customer state, with people per state."""
    s = _star(spark, folder)
    return measures.measures_by_state(s.fact_orders, s.dim_customers)


def sliced_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, profit, margin and rating of delivered orders by purchase year,
    customer state and English product category."""
    s = _star(spark, folder)
    return measures.sliced_measures(
        s.fact_orders,
        ["total_orders", "total_order_items", "total_revenue", "total_profit", "profit_margin", "average_review_score"],
        by=("year", "customer_state", "product_category_name_english"),
        where=F.col("is_delivered") == 1,
        dim_customers=s.dim_customers,
        dim_products=s.dim_products,
        bounds=s.spine_bounds,
    )


def executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row of headline KPIs."""
    s = _star(spark, folder)
    return dashboards.executive_summary(s.fact_orders, s.dim_customers)


def revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue with the change from the previous month."""
    s = _star(spark, folder)
    return dashboards.revenue_growth(s.fact_orders, s.spine_bounds, s.dim_date)


def product_profitability(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, cost, profit and margin per English category."""
    s = _star(spark, folder)
    return dashboards.product_profitability(s.fact_orders, s.dim_products)


def seller_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue, rating and on-time rate per seller."""
    s = _star(spark, folder)
    return dashboards.seller_performance(s.fact_orders, s.dim_sellers)


def geographic_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and mean coordinates per customer city label."""
    s = _star(spark, folder)
    return dashboards.geographic_distribution(s.fact_orders, s.dim_customers)


def allocated_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue and profit, each order's payment counted once."""
    return dashboards.allocated_monthly_revenue(_star(spark, folder).fact_orders)


def orders_with_geolocation(spark: SparkSession, folder: str) -> DataFrame:
    """Each current order located through its customer's zip prefix."""
    s = _star(spark, folder)
    return locate_orders(s.current_orders, s.current_customers, s.current_geolocation)


def display_table(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and products as a dashboard shows them: readable headers, cities in
    their preferred spelling, categories in title case. Columns of the other table are NULL."""
    s = _star(spark, folder)
    copies = presentation.presentation_copies(s, presentation.typed_cities(s))
    shown = [copies[f"dim_{t.lower()}"].withColumn("Table", F.lit(t)) for t in ("Customers", "Products")]
    both = shown[0].unionByName(shown[1], allowMissingColumns=True)
    return both.select("Table", *[c for c in both.columns if c != "Table"])


def allocated_item_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows with each order's payment shared over its items in whole cents."""
    f = _star(spark, folder).fact_orders
    return dashboards.allocate_payments(f).select(
        "order_id", "order_item_id", "product_id", "seller_id", "total_item_amount", "total_payment_value", "allocated_payment"
    )


def cohort_repeat_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """People per first-purchase month and the share who bought again later."""
    s = _star(spark, folder)
    return dashboards.cohort_repeat_purchases(s.current_orders, s.dim_customers)


def delivery_by_state_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery performance per seller state and customer state."""
    s = _star(spark, folder)
    return dashboards.delivery_by_state_pair(s.fact_orders, s.dim_customers, s.dim_sellers)


# --- quality ------------------------------------------------------------------------


def _staging_relationships(s: Star) -> list[Relationship]:
    # The fact has the keys of every live item, and the two dimensions those of every current row.
    o, c, p, se = s.fact_order_versions, s.dim_customers, s.current_products, s.dim_sellers
    g, t, i, pay, r = s.current_geolocation, s.live_translation, s.fact_orders, s.live_payments, s.scored_reviews
    return [
        Relationship("orders.customer_id", o, "customer_id", c, "customer_id"),
        Relationship("items.order_id", i, "order_id", o, "order_id"),
        Relationship("payments.order_id", pay, "order_id", o, "order_id"),
        Relationship("reviews.order_id", r, "order_id", o, "order_id"),
        Relationship("items.product_id", i, "product_id", p, "product_id"),
        Relationship("items.seller_id", i, "seller_id", se, "seller_id"),
        Relationship("customers.customer_zip_code_prefix", c, "customer_zip_code_prefix", g, "geolocation_zip_code_prefix"),
        Relationship("sellers.seller_zip_code_prefix", se, "seller_zip_code_prefix", g, "geolocation_zip_code_prefix"),
        Relationship("products.product_category_name", p, "product_category_name", t, "product_category_name"),
    ]


def _star_relationships(s: Star, named_by: str) -> list[Relationship]:
    f = s.fact_orders

    def name(dim: str, col: str) -> str:
        return dim if named_by == "dimension" else f"fact_orders.{col}"

    return [
        Relationship(name("dim_customers", "customer_id"), f, "customer_id", s.dim_customers, "customer_id"),
        Relationship(name("dim_sellers", "seller_id"), f, "seller_id", s.dim_sellers, "seller_id"),
        Relationship(name("dim_products", "product_id"), f, "product_id", s.dim_products, "product_id"),
        Relationship(name("dim_date", "order_purchase_date_id"), f, "order_purchase_date_id", s.dim_date, "date_id"),
    ]


def referential_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan and NULL-key counts of every declared relationship."""
    checkpoint_root(spark)
    s = _star(spark, folder).share("fact_order_versions", "current_products")
    return quality.referential_integrity(_staging_relationships(s) + _star_relationships(s, "child"))


def relationship_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate, unused and busiest keys of each star relationship."""
    s = _star(spark, folder)
    return quality.relationship_cardinality(_star_relationships(s, "dimension"))


def staging_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the business rules in the cleaned staging tables."""
    s = _star(spark, folder)
    i, p, r, o = s.live_items, s.live_payments, s.scored_reviews, s.fact_order_versions
    return quality.rule_violations(
        [
            Rule("item_price_negative", "items", i, F.col("price") < 0),
            Rule("item_freight_negative", "items", i, F.col("freight_value") < 0),
            Rule("payment_negative", "payments", p, F.col("payment_value") < 0),
            Rule("score_out_of_range", "reviews", r, ~F.col("review_score").between(1, 5)),
            Rule(
                "delivered_before_purchase",
                "orders",
                o,
                F.col("order_delivered_customer_date") < F.col("order_purchase_timestamp"),
            ),
        ]
    )


def complete_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders with customer and purchase time present."""
    return quality.drop_incomplete(
        _star(spark, folder).current_orders, ["order_id", "customer_id", "order_purchase_timestamp"]
    )


def typed_products(spark: SparkSession, folder: str) -> DataFrame:
    """The raw all-text products converted to declared types, bad values counted."""
    return quality.cast_columns(Staging(spark, folder).raw_products, quality.PRODUCT_TYPES)


def duplicate_item_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Order items repeated among live rows."""
    return quality.duplicate_item_versions(_star(spark, folder).live_items)


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Paid against item cost per order."""
    s = _star(spark, folder)
    return quality.payment_reconciliation(s.current_orders, s.live_items, s.payments_by_order)


# --- change-log history -----------------------------------------------------------------


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 history of customers."""
    return cdc.scd2_history(Staging(spark, folder).stg_customers, "customer_id")


HISTORIES = ("stg_customers", "stg_orders", "stg_products", "stg_sellers", "stg_reviews")


def maintained_histories(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Add what has been replicated since the last run to the stored histories of five tables; list every version.

    Where ``target`` has no histories yet, the changes until 2024-07-01 00:00 UTC come first, as a batch of their own.
    """
    releases = ReleaseStore(spark, target or work_dir(spark, "histories"))
    staging = Staging(spark, folder)
    logs = {t: staging.table(t) for t in HISTORIES}
    if releases.current() is None:
        past = {t: log.where(F.col(SYNCED_AT) <= utc_instant(AS_OF)) for t, log in logs.items()}
        update_histories(releases, past, STAGING_KEYS, last_sync(past.values()))
    since = F.timestamp_micros(F.lit(releases.current().upto or 0))
    new = {t: log.where(F.col(SYNCED_AT) > since) for t, log in logs.items()}
    update_histories(releases, new, STAGING_KEYS, last_sync(new.values()))
    return read_histories(releases, HISTORIES)


AS_OF = "2024-07-01T00:00:00Z"


def orders_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The orders replica as of 2024-07-01 00:00 UTC."""
    return cdc.snapshot_as_of(Staging(spark, folder).stg_orders, "order_id", utc_instant(AS_OF))


def revived_deleted_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders deleted last but still shown through an older live version."""
    r = cdc.revived_deletes(Staging(spark, folder).stg_orders, "order_id", shown=["order_status"])
    return r.select("order_id", "deleted_at", "shown_synced_at", F.col("shown_order_status").alias("shown_status"))


def checkpoint_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: the incremental load's starting mark and its latest run."""
    return ledger_marks(Staging(spark, folder).pipeline_checkpoint)


# --- approximate and learned -----------------------------------------------------------


def approx_buyers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buying people per purchase month."""
    s = _star(spark, folder)
    day = F.to_date(F.col("order_purchase_date_id").cast("string"), "yyyyMMdd")
    rows = s.fact_orders.join(s.dim_customers.select("customer_id", "customer_unique_id"), "customer_id", "left")
    rows = rows.select(F.year(day).alias("year"), F.month(day).alias("month"), "customer_unique_id")
    return approx.approx_distinct(rows, ["year", "month"], "customer_unique_id", alias="approx_buyers")


def approx_delivery_days_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per customer state."""
    s = _star(spark, folder)
    delivered = s.delivery_metrics.where(F.col("delivery_days") >= 0).select("customer_id", "delivery_days")
    rows = delivered.join(s.dim_customers.select("customer_id", "customer_state"), "customer_id", "left")
    q = approx.approx_quantiles(rows, ["customer_state"], "delivery_days", [0.5, 0.9], ["p50_days", "p90_days"])
    return q.select("customer_state", F.col("rows").alias("orders"), "p50_days", "p90_days")


def approx_top_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten sellers with the most live item rows."""
    return approx.top_k_counts(_star(spark, folder).live_items, "seller_id", 10, alias="approx_rows")


def customer_location_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight geographic clusters of customers."""
    d = _star(spark, folder).dim_customers
    points = d.where(F.col("geolocation_lat").isNotNull() & F.col("geolocation_lng").isNotNull()).select(
        F.col("geolocation_lat").alias("lat"), F.col("geolocation_lng").alias("lng")
    )
    return models.location_clusters(points, k=8)


def late_delivery_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of late delivery for every current order."""
    s = _star(spark, folder)
    features = models.order_features(
        s.delivery_metrics, s.live_items, s.current_products, s.dim_customers, s.dim_sellers
    )
    return models.late_delivery_risk(features)


# --- jobs that write ----------------------------------------------------------------------


def star_schema_build(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Build and publish the five star tables; report each write."""
    store = TableStore(spark, target or work_dir(spark, "star"))
    return build_star(_star(spark, folder), store)


def incremental_star_refresh(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Update the published star with the changes since it was built; report rows added and removed per table.

    Where ``target`` has no star yet, the one of 2024-07-01 00:00 UTC is published first.
    """
    releases = ReleaseStore(spark, target or work_dir(spark, "published_star"))
    staging = Staging(spark, folder)
    if releases.current() is None:
        past = {n: log.where(F.col(SYNCED_AT) <= utc_instant(AS_OF)) for n, log in staging.logs().items()}
        publish_star(staging.with_tables(**past), releases)
    return refresh_star(staging, releases)


def warehouse_reports(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Publish the star under its tables' names and answer the standing reports from it."""
    warehouse = Warehouse(spark, target or work_dir(spark, "warehouse"))
    warehouse.publish(_star(spark, folder))
    return run_reports(warehouse)


def table_overwrite(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Replace a copy of the current sellers and report the write."""
    store = TableStore(spark, target or work_dir(spark, "tables"))
    return overwrite_table(store, "dim_sellers_copy", _star(spark, folder).current_sellers)


def incremental_staging_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Extract each staging table's changes since its last successful checkpoint.

    The run's ledger starts as a copy of the folder's checkpoint ledger.
    """
    root = target or work_dir(spark, "incremental")
    staging = Staging(spark, folder)
    ledger = Ledger(spark, f"{root}/ledger")
    ledger.ensure(history=staging.pipeline_checkpoint)
    return incremental_load(spark, staging.logs(), ledger, f"{root}/staging")


def staging_quality_gate(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Split current orders into clean and quarantined rows; count rule failures."""
    s = _star(spark, folder)
    store = TableStore(spark, target or work_dir(spark, "gate"))
    return gate_orders(s.current_orders, s.current_customers, store)


def cdc_apply_changes_orders(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Apply the order change log to a replica, publish it, and read its visible rows."""
    store = TableStore(spark, target or work_dir(spark, "replica"))
    log = Staging(spark, folder).stg_orders
    previous = store.read("orders_replica") if store.exists("orders_replica") else None
    result = store.write("orders_replica", cdc.apply_changes(previous, log, ["order_id"]))
    if result.status != "success":
        raise RuntimeError(result.error)
    return cdc.visible(store.read("orders_replica"))


def ingest_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Each loaded table with its row count and columns, plus a total row."""
    staging = Staging(spark, folder)
    names = ["raw_products", *STAGING_TABLES, "pipeline_checkpoint"]
    return files.ingest_manifest({n: staging.table(n) for n in names})


# --- streaming --------------------------------------------------------------------------------


def _stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The change log as a stream, whether it is one file or a folder of part files."""
    schema = Staging(spark, folder).table(table).schema
    if files.is_folder(spark, f"{folder}/{table}.parquet"):
        return streams.change_stream(spark, f"{folder}/{table}.parquet", schema, file_pattern="*.parquet")
    return streams.change_stream(spark, folder, schema, file_pattern=f"{table}.parquet")


def stream_changes_to_staging(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stream the order change log into a staging sink exactly once."""
    root = target or work_dir(spark, "stream_staging")
    streams.append_changes(_stream(spark, folder, "stg_orders"), f"{root}/sink", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/sink")


def stream_daily_change_counts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Streaming counts of changes per table and UTC day."""
    root = target or work_dir(spark, "stream_daily")
    store = TableStore(spark, f"{root}/tables")
    sources = {t: _stream(spark, folder, t) for t in ("stg_orders", "stg_order_items", "stg_payments")}
    streams.daily_change_counts(sources, store, "daily_change_counts", f"{root}/checkpoint")
    return streams.read_updates(store, "daily_change_counts", streams.DAILY_KEYS)


def stream_seller_item_totals(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Streaming live item rows and value per seller."""
    root = target or work_dir(spark, "stream_sellers")
    store = TableStore(spark, f"{root}/tables")
    streams.seller_item_totals(_stream(spark, folder, "stg_order_items"), store, "seller_item_totals", f"{root}/checkpoint")
    return streams.read_updates(store, "seller_item_totals", streams.SELLER_KEYS)


def stream_current_orders(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """A current-state orders replica kept up to date from the change stream."""
    root = target or work_dir(spark, "stream_replica")
    store = TableStore(spark, f"{root}/tables")
    streams.maintain_replica(_stream(spark, folder, "stg_orders"), ["order_id"], store, "orders_replica", f"{root}/checkpoint")
    return cdc.visible(streams.read_replica(store, "orders_replica", ["order_id"]))


def stream_service_levels(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """On-time rate and review score per purchase month, kept current from three change streams."""
    root = target or work_dir(spark, "stream_service_levels")
    store = TableStore(spark, f"{root}/tables")
    orders, items, reviews = (_stream(spark, folder, t) for t in ("stg_orders", "stg_order_items", "stg_reviews"))
    streams.append_changes(service_levels.review_changes(reviews), f"{root}/reviews", f"{root}/checkpoint_reviews")
    latest = spark.readStream.schema(service_levels.REVIEW_CHANGES).parquet(f"{root}/reviews")
    changes = service_levels.service_level_changes(orders, items, latest)
    service_levels.maintain_service_levels(changes, store, "service_levels", f"{root}/checkpoint")
    return service_levels.read_service_levels(store, "service_levels")


def stream_order_status_counts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Orders per current status, from a streamed replica of the order log."""
    root = target or work_dir(spark, "stream_status")
    store = TableStore(spark, f"{root}/tables")
    streams.maintain_replica(_stream(spark, folder, "stg_orders"), ["order_id"], store, "orders_replica", f"{root}/checkpoint")
    return streams.status_counts(cdc.visible(streams.read_replica(store, "orders_replica", ["order_id"])))



def review_response_times(spark: SparkSession, folder: str) -> DataFrame:
    """Answer rate and mean hours to answer per review score."""
    return reports.review_response_times(_star(spark, folder).current_reviews)


def payment_mix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Payment rows, amount and share per purchase month and payment type."""
    s = _star(spark, folder)
    return reports.payment_mix_by_month(s.live_payments, s.current_orders)


def seller_activity_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of months in which a seller who sold before sells nothing."""
    s = _star(spark, folder)
    return reports.seller_activity_gaps(s.live_items, s.fact_order_versions)


def freight_share_by_category_month(spark: SparkSession, folder: str) -> DataFrame:
    """Freight as a share of item amounts per English category and purchase month."""
    s = _star(spark, folder)
    return reports.freight_share_by_category_month(s.fact_orders, s.dim_products)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products in the same order, and how much more often than by chance."""
    return baskets.products_bought_together(_star(spark, folder).live_items)


def city_spelling_table(spark: SparkSession, folder: str) -> DataFrame:
    """The preferred spelling of every city name typed by customers, sellers and in locations."""
    return presentation.typed_cities(_star(spark, folder))


def presentation_model(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the dashboards' copy of all five star tables; describe each column."""
    return presentation.publish_presentation(_star(spark, folder), TableStore(spark, target or work_dir(spark, "presentation")))
