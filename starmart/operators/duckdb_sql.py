"""Independent DuckDB statements of what the jobs compute.

Each constant is a self-contained SQL query over the staging tables
registered as views under their own names (``stg_orders`` ...). The tests
run them with DuckDB and compare the Spark jobs' results with them, so two
engines and two formulations have to agree. Rounding to cents is done on
whole cents, half away from zero, as the Spark side does.
"""

from __future__ import annotations


# Source columns of each log, in order. Rows sharing a sync time and change id
# but differing in payload are ordered by these columns, NULL lowest.
PAYLOAD = {
    "stg_orders": ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
                   "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"],
    "stg_customers": ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"],
    "stg_products": ["product_id", "product_category_name", "product_name_lenght", "product_description_lenght",
                     "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"],
    "stg_sellers": ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"],
    "stg_reviews": ["review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
                    "review_creation_date", "review_answer_timestamp"],
    "stg_geolocation": ["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city",
                        "geolocation_state"],
}


def _newest_first(table: str, key: str, with_flag: bool = False) -> str:
    cols = [c for c in PAYLOAD[table] if c != key] + (["_deleted"] if with_flag else [])
    return ", ".join(["_synced_at DESC", "_change_id DESC"] + [f"{c} DESC NULLS LAST" for c in cols])


def _latest(table: str, key: str) -> str:
    return (
        f"SELECT * EXCLUDE (_synced_at, _deleted, _change_id, _rn) FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {_newest_first(table, key)}) AS _rn "
        f"FROM {table} WHERE _deleted = false) WHERE _rn = 1"
    )


def _live(table: str) -> str:
    return f"SELECT * EXCLUDE (_synced_at, _deleted, _change_id) FROM {table} WHERE _deleted = false"


def _cents_mean(total: str, count: str) -> str:
    """Mean of money from an exact sum and a count, rounded half away from zero to cents."""
    c = f"CAST(({total}) * 100 AS HUGEINT)"
    n = f"CAST(({count}) AS HUGEINT)"
    return f"CASE WHEN {n} > 0 THEN CAST(sign({c}) * ((2 * abs({c}) + {n}) // (2 * {n})) AS DOUBLE) / 100 END"


def _score_mean(column: str) -> str:
    """Mean of mean scores, exact in parts of 1/720720, rounded half away from zero to 2 places."""
    total = f"CAST(sum(CAST(round({column} * 720720) AS HUGEINT)) AS HUGEINT)"
    return f"CAST((({total} * 200 + count({column}) * 720720) // NULLIF(count({column}) * 1441440, 0)) AS DOUBLE) / 100"


def _money(expr: str) -> str:
    return f"CAST(round({expr}, 2) AS DOUBLE)"


CLEAN = f"""
live_items AS ({_live('stg_order_items')}),
live_payments AS ({_live('stg_payments')}),
live_translation AS ({_live('stg_category_translation')}),
current_orders AS ({_latest('stg_orders', 'order_id')}),
current_customers AS ({_latest('stg_customers', 'customer_id')}),
current_products AS ({_latest('stg_products', 'product_id')}),
current_sellers AS ({_latest('stg_sellers', 'seller_id')}),
current_reviews AS ({_latest('stg_reviews', 'review_id')}),
current_geolocation AS ({_latest('stg_geolocation', 'geolocation_zip_code_prefix')}),
delivery AS (
  SELECT *,
    CASE WHEN order_delivered_customer_date IS NULL THEN -1
         ELSE CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS INTEGER) END AS delivery_days,
    CASE WHEN order_delivered_customer_date IS NULL THEN 'pending'
         WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 'delayed'
         ELSE 'on_time' END AS delivery_delay_flag
  FROM current_orders),
pay AS (
  SELECT order_id, CAST(sum(payment_value) AS DECIMAL(18,2)) AS total_payment_value,
         count(*) AS payment_count, max(payment_installments) AS max_installments
  FROM live_payments GROUP BY order_id),
rev AS (
  SELECT order_id, avg(review_score) AS avg_review_score, count(*) AS total_reviews
  FROM current_reviews GROUP BY order_id),
fact AS (
  SELECT i.order_id, i.order_item_id, d.customer_id, i.seller_id, i.product_id,
    CAST(strftime(d.order_purchase_timestamp, '%Y%m%d') AS INTEGER) AS order_purchase_date_id,
    CAST(strftime(d.order_delivered_customer_date, '%Y%m%d') AS INTEGER) AS order_delivery_date_id,
    d.order_status, d.delivery_delay_flag,
    i.price AS item_price, i.freight_value AS item_freight_value,
    CAST(i.price + i.freight_value AS DECIMAL(18,2)) AS total_item_amount,
    p.total_payment_value, p.payment_count, p.max_installments,
    r.avg_review_score, r.total_reviews, d.delivery_days,
    CASE WHEN d.order_delivered_customer_date IS NOT NULL THEN 1 ELSE 0 END AS is_delivered,
    CASE WHEN d.delivery_delay_flag = 'on_time' THEN 1 ELSE 0 END AS is_on_time,
    CASE WHEN d.order_delivered_customer_date IS NOT NULL
         THEN CAST(p.total_payment_value - i.price - i.freight_value AS DECIMAL(18,2))
         ELSE CAST(0 AS DECIMAL(18,2)) END AS profit
  FROM live_items i
  LEFT JOIN delivery d ON i.order_id = d.order_id
  LEFT JOIN pay p ON i.order_id = p.order_id
  LEFT JOIN rev r ON i.order_id = r.order_id),
dim_customers AS (
  SELECT c.customer_id, c.customer_unique_id, c.customer_zip_code_prefix,
         g.geolocation_city AS customer_city, g.geolocation_state AS customer_state,
         g.geolocation_lat, g.geolocation_lng
  FROM current_customers c LEFT JOIN current_geolocation g ON c.customer_zip_code_prefix = g.geolocation_zip_code_prefix),
dim_sellers AS (
  SELECT s.seller_id, s.seller_zip_code_prefix, g.geolocation_city AS seller_city, g.geolocation_state AS seller_state,
         g.geolocation_lat, g.geolocation_lng
  FROM current_sellers s LEFT JOIN current_geolocation g ON s.seller_zip_code_prefix = g.geolocation_zip_code_prefix),
dim_products AS (
  SELECT p.product_id, p.product_category_name,
         coalesce(t.product_category_name_english, p.product_category_name) AS product_category_name_english,
         p.product_name_lenght, p.product_description_lenght, p.product_photos_qty,
         p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm
  FROM current_products p LEFT JOIN live_translation t ON p.product_category_name = t.product_category_name),
bounds AS (SELECT min(order_purchase_timestamp) AS lo, max(order_estimated_delivery_date) AS hi FROM current_orders),
spine AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS date FROM bounds WHERE lo <= hi),
dim_date AS (
  SELECT date, CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_id,
    CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day,
    CAST(quarter(date) AS INTEGER) AS quarter, CAST(weekofyear(date) AS INTEGER) AS week_of_year,
    CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week, dayname(date) AS day_name, monthname(date) AS month_name,
    CASE WHEN dayofweek(date) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
  FROM spine)
"""


def _with(body: str, ctes: str = "") -> str:
    """``body`` over the cleaned tables and star, with optional further ``ctes``."""
    extra = f",\n{ctes.strip()}" if ctes else ""
    return f"WITH {CLEAN.strip()}{extra}\n{body.strip()}\n"


LIVE_ORDER_ITEMS = _with("SELECT * FROM live_items")
LIVE_PAYMENTS = _with("SELECT * FROM live_payments")
LIVE_CATEGORY_TRANSLATION = _with("SELECT * FROM live_translation")
CURRENT_ORDERS = _with("SELECT * FROM current_orders")
CURRENT_CUSTOMERS = _with("SELECT * FROM current_customers")
CURRENT_PRODUCTS = _with("SELECT * FROM current_products")
CURRENT_SELLERS = _with("SELECT * FROM current_sellers")
CURRENT_REVIEWS = _with("SELECT * FROM current_reviews")
CURRENT_GEOLOCATION = _with("SELECT * FROM current_geolocation")
ORDER_DELIVERY_METRICS = _with("SELECT * FROM delivery")
PAYMENTS_BY_ORDER = _with("SELECT * FROM pay")
REVIEWS_BY_ORDER = _with("SELECT * FROM rev")
FACT_ORDERS = _with("SELECT * FROM fact")
DIM_CUSTOMERS = _with("SELECT * FROM dim_customers")
DIM_SELLERS = _with("SELECT * FROM dim_sellers")
DIM_PRODUCTS = _with("SELECT * FROM dim_products")
DIM_DATE = _with("SELECT * FROM dim_date")

MONTHLY_REVENUE = _with(f"""
SELECT d.year, d.month, d.month_name,
  count(DISTINCT f.order_id) AS total_orders, count(*) AS total_items,
  {_money('sum(f.total_payment_value)')} AS total_revenue,
  {_cents_mean('sum(f.total_payment_value)', 'count(f.total_payment_value)')} AS avg_order_value,
  {_money('sum(f.profit)')} AS total_profit
FROM fact f LEFT JOIN dim_date d ON d.date_id = f.order_purchase_date_id
GROUP BY d.year, d.month, d.month_name
ORDER BY d.year DESC NULLS LAST, d.month DESC NULLS LAST
""")

FACT_STATISTICS = _with(f"""
SELECT count(*) AS total_rows, count(DISTINCT order_id) AS unique_orders,
  count(DISTINCT customer_id) AS unique_customers, count(DISTINCT product_id) AS unique_products,
  count(DISTINCT seller_id) AS unique_sellers,
  CAST(coalesce(sum(is_delivered), 0) AS BIGINT) AS delivered_orders,
  CAST(coalesce(sum(is_on_time), 0) AS BIGINT) AS on_time_deliveries,
  {_money('sum(total_payment_value)')} AS total_revenue, {_money('sum(profit)')} AS total_profit
FROM fact
""")

FACT_NULL_PROFILE = _with("""
SELECT count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_id,
  count(*) FILTER (WHERE seller_id IS NULL) AS null_seller_id,
  count(*) FILTER (WHERE product_id IS NULL) AS null_product_id,
  count(*) FILTER (WHERE total_payment_value IS NULL) AS null_payment_value,
  count(*) FILTER (WHERE avg_review_score IS NULL) AS null_review_score
FROM fact
""")

DELIVERY_STATUS_COUNTS = _with("""
SELECT count(*) AS total_orders,
  count(*) FILTER (WHERE delivery_delay_flag = 'on_time') AS on_time,
  count(*) FILTER (WHERE delivery_delay_flag = 'delayed') AS delayed,
  count(*) FILTER (WHERE delivery_delay_flag = 'pending') AS pending
FROM delivery
""")

ENRICHMENT_GAPS = _with("""
SELECT 'dim_products' AS dimension, count(*) FILTER (WHERE product_category_name_english IS NULL) AS missing_rows, count(*) AS total_rows FROM dim_products
UNION ALL SELECT 'dim_customers', count(*) FILTER (WHERE customer_city IS NULL), count(*) FROM dim_customers
UNION ALL SELECT 'dim_sellers', count(*) FILTER (WHERE seller_city IS NULL), count(*) FROM dim_sellers
""")

CUSTOMER_IDENTITY_COUNTS = _with("""
SELECT count(DISTINCT customer_id) AS distinct_customer_ids, count(DISTINCT customer_unique_id) AS distinct_unique_customers
FROM current_customers
""")

CUSTOMER_STATISTICS = _with(f"""
SELECT count(DISTINCT c.customer_unique_id) AS total_unique_customers,
  count(DISTINCT f.order_id) AS total_orders,
  {_cents_mean('count(DISTINCT f.order_id)', 'count(DISTINCT c.customer_unique_id)')} AS avg_orders_per_customer,
  {_cents_mean('sum(f.total_payment_value)', 'count(DISTINCT c.customer_unique_id)')} AS avg_customer_lifetime_value,
  {_cents_mean('sum(f.total_payment_value)', 'count(f.total_payment_value)')} AS avg_order_value,
  {_money('min(f.total_payment_value)')} AS min_order_value,
  {_money('max(f.total_payment_value)')} AS max_order_value
FROM fact f LEFT JOIN dim_customers c ON f.customer_id = c.customer_id
""")

REVENUE_BY_LOCATION = _with(f"""
SELECT c.customer_state, c.customer_city, count(DISTINCT f.order_id) AS orders,
  {_money('sum(f.total_payment_value)')} AS revenue,
  {_cents_mean('sum(f.total_payment_value)', 'count(f.total_payment_value)')} AS avg_order_value,
  {_score_mean('f.avg_review_score')} AS avg_rating
FROM fact f LEFT JOIN dim_customers c ON f.customer_id = c.customer_id
WHERE c.customer_state IS NOT NULL
GROUP BY c.customer_state, c.customer_city
ORDER BY revenue DESC NULLS LAST, c.customer_state, c.customer_city NULLS LAST
""")

MOST_REVIEWED_PRODUCTS = _with(f"""
SELECT f.product_id, p.product_category_name_english, count(DISTINCT f.order_id) AS times_purchased,
  CAST(sum(f.total_reviews) AS BIGINT) AS total_reviews,
  {_score_mean('f.avg_review_score')} AS avg_rating,
  {_money('sum(f.total_payment_value)')} AS total_revenue,
  {_cents_mean('sum(f.total_payment_value)', 'count(f.total_payment_value)')} AS avg_price
FROM fact f JOIN dim_products p ON f.product_id = p.product_id
WHERE f.total_reviews > 0
GROUP BY f.product_id, p.product_category_name_english
ORDER BY total_reviews DESC, f.product_id, p.product_category_name_english NULLS LAST
LIMIT 10
""")

STAR_DETAIL = _with("""
SELECT f.order_id, f.order_item_id, c.customer_city, c.customer_state, s.seller_city, s.seller_state,
  p.product_category_name_english, f.item_price, f.item_freight_value, f.total_item_amount,
  f.total_payment_value, f.avg_review_score, f.order_status, f.delivery_delay_flag,
  d.day_name, d.month_name, d.year
FROM fact f
LEFT JOIN dim_customers c ON f.customer_id = c.customer_id
LEFT JOIN dim_sellers s ON f.seller_id = s.seller_id
LEFT JOIN dim_products p ON f.product_id = p.product_id
LEFT JOIN dim_date d ON d.date_id = f.order_purchase_date_id
ORDER BY ALL NULLS LAST
LIMIT 10
""")

TABLE_PREVIEW = _with("SELECT * FROM current_customers ORDER BY customer_id LIMIT 10")

STAR_ROW_COUNTS = _with("""
SELECT * FROM (
  SELECT 'FACT_ORDERS' AS table_name, count(*) AS row_count FROM fact
  UNION ALL SELECT 'DIM_CUSTOMERS', count(*) FROM dim_customers
  UNION ALL SELECT 'DIM_SELLERS', count(*) FROM dim_sellers
  UNION ALL SELECT 'DIM_PRODUCTS', count(*) FROM dim_products
  UNION ALL SELECT 'DIM_DATE', count(*) FROM dim_date)
ORDER BY row_count DESC, table_name
""")

ROW_COUNT_RECONCILIATION = _with("""
SELECT table_name, before_rows, after_rows, after_rows - before_rows AS difference FROM (
  SELECT 'fact_orders' AS table_name, (SELECT count(*) FROM live_items) AS before_rows, (SELECT count(*) FROM fact) AS after_rows
  UNION ALL SELECT 'dim_customers', (SELECT count(*) FROM current_customers), (SELECT count(*) FROM dim_customers)
  UNION ALL SELECT 'dim_sellers', (SELECT count(*) FROM current_sellers), (SELECT count(*) FROM dim_sellers)
  UNION ALL SELECT 'dim_products', (SELECT count(*) FROM current_products), (SELECT count(*) FROM dim_products))
""")

VALUE_DISTRIBUTION = _with("""
SELECT column_name, value, count, count / sum(count) OVER (PARTITION BY column_name) AS share FROM (
  SELECT 'order_status' AS column_name, order_status AS value, count(*) AS count FROM delivery GROUP BY order_status
  UNION ALL SELECT 'delivery_delay_flag', delivery_delay_flag, count(*) FROM delivery GROUP BY delivery_delay_flag
  UNION ALL SELECT 'payment_type', payment_type, count(*) FROM live_payments GROUP BY payment_type)
""")

REVIEW_SCORE_RATING = _with("""
SELECT order_id, max(avg_review_score) AS avg_review_score,
  CASE CAST(floor(max(avg_review_score)) AS INTEGER)
    WHEN 5 THEN '5 - Excellent' WHEN 4 THEN '4 - Good' WHEN 3 THEN '3 - Average'
    WHEN 2 THEN '2 - Poor' WHEN 1 THEN '1 - Very Poor' ELSE 'No Rating' END AS rating
FROM fact GROUP BY order_id
""")

CITY_STATE_LABEL = _with("""
SELECT customer_id, coalesce(customer_city, '') || ', ' || coalesce(customer_state, '') AS city_state FROM dim_customers
""")


def _per_log(select: str) -> str:
    names = [
        "stg_orders", "stg_order_items", "stg_payments", "stg_reviews", "stg_customers",
        "stg_products", "stg_sellers", "stg_geolocation", "stg_category_translation",
    ]
    return "\nUNION ALL ".join(select.format(t=t) for t in names)


_KEYS = {
    "stg_orders": "order_id", "stg_reviews": "review_id", "stg_customers": "customer_id",
    "stg_products": "product_id", "stg_sellers": "seller_id", "stg_geolocation": "geolocation_zip_code_prefix",
}

CDC_AUDIT_COUNTS = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS initial_rows, count(*) FILTER (WHERE _deleted IS DISTINCT FROM false) AS deleted_rows, "
    + (
        f"count(*) FILTER (WHERE _deleted = false) - count(DISTINCT {_KEYS[t]}) FILTER (WHERE _deleted = false)"
        if t in _KEYS
        else "0"
    )
    + f" AS duplicate_rows, 0 AS final_rows FROM {t}"
    for t in [
        "stg_orders", "stg_order_items", "stg_payments", "stg_reviews", "stg_customers",
        "stg_products", "stg_sellers", "stg_geolocation", "stg_category_translation",
    ]
)
CDC_AUDIT_COUNTS = (
    "SELECT table_name, initial_rows, deleted_rows, CAST(duplicate_rows AS BIGINT) AS duplicate_rows, "
    "initial_rows - deleted_rows - duplicate_rows AS final_rows FROM (" + CDC_AUDIT_COUNTS + ")"
)

REPEATED_CHANGE_ROWS = (
    "SELECT table_name, rows, distinct_rows, rows - distinct_rows AS repeated_rows FROM ("
    + _per_log("SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows")
    + ")"
)

STAGING_SCAN_COUNTS = _per_log("SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}")

_MEASURES = """
  count(DISTINCT f.order_id) AS total_orders,
  count(*) AS total_order_items,
  count(DISTINCT f.order_id) FILTER (WHERE f.is_delivered = 1) AS delivered_orders,
  CAST(coalesce(sum(f.total_payment_value), 0) AS DECIMAL(28,2)) AS total_revenue,
  CAST(coalesce(sum(f.total_item_amount), 0) AS DECIMAL(28,2)) AS total_cost,
  CAST(coalesce(sum(f.profit), 0) AS DECIMAL(28,2)) AS total_profit,
  coalesce(CAST(sum(f.profit) AS DOUBLE) / nullif(CAST(sum(f.total_payment_value) AS DOUBLE), 0), 0) AS profit_margin,
  CAST(coalesce(sum(f.item_freight_value), 0) AS DECIMAL(28,2)) AS freight_cost,
  count(DISTINCT f.seller_id) AS total_sellers,
  count(DISTINCT f.product_id) AS total_products,
  avg(f.avg_review_score) AS average_review_score,
  avg(f.delivery_days) AS average_delivery_days,
  count(DISTINCT f.order_id) FILTER (WHERE f.is_delivered = 0) AS orders_not_yet_delivered,
  CAST(coalesce(sum(f.is_on_time), 0) AS BIGINT) AS on_time_delivery_count,
  CAST(coalesce(sum(f.total_payment_value), 0) AS DECIMAL(28,2)) AS total_payment_value
"""

HEADLINE_MEASURES = _with(f"""
SELECT m.total_orders, m.total_order_items, m.delivered_orders, m.total_revenue, m.total_cost, m.total_profit,
  m.profit_margin, m.freight_cost, p.total_customers, m.total_sellers, m.total_products, m.average_review_score,
  m.average_delivery_days, m.orders_not_yet_delivered, m.on_time_delivery_count, m.total_payment_value
FROM (SELECT {_MEASURES} FROM fact f) m,
     (SELECT count(DISTINCT customer_unique_id) AS total_customers FROM dim_customers) p
""")

MEASURES_BY_MONTH = _with(f"""
SELECT year, month, total_orders, total_order_items, total_revenue, total_profit, profit_margin,
  average_review_score, average_delivery_days, on_time_delivery_count
FROM (SELECT d.year, d.month, {_MEASURES}
      FROM fact f LEFT JOIN dim_date d ON d.date_id = f.order_purchase_date_id
      GROUP BY d.year, d.month)
""")

MEASURES_BY_STATE = _with(f"""
SELECT coalesce(s.customer_state, p.customer_state) AS customer_state,
  coalesce(s.total_orders, 0) AS total_orders, coalesce(s.total_order_items, 0) AS total_order_items,
  coalesce(s.total_revenue, 0) AS total_revenue, coalesce(s.total_profit, 0) AS total_profit,
  coalesce(s.profit_margin, 0) AS profit_margin, s.average_review_score,
  coalesce(p.total_customers, 0) AS total_customers
FROM sales s FULL OUTER JOIN people p ON s.customer_state IS NOT DISTINCT FROM p.customer_state
""", f"""
sales AS (
  SELECT c.customer_state, {_MEASURES}
  FROM fact f LEFT JOIN dim_customers c ON f.customer_id = c.customer_id
  GROUP BY c.customer_state),
people AS (SELECT customer_state, count(DISTINCT customer_unique_id) AS total_customers FROM dim_customers GROUP BY customer_state)
""")

EXECUTIVE_SUMMARY = _with(f"""
SELECT m.total_revenue, m.total_profit, m.profit_margin, m.total_orders, p.total_customers, m.total_sellers,
  m.average_review_score, m.on_time_rate
FROM (SELECT {_MEASURES}, CAST(sum(f.is_on_time) AS DOUBLE) / nullif(sum(f.is_delivered), 0) AS on_time_rate FROM fact f) m,
     (SELECT count(DISTINCT customer_unique_id) AS total_customers FROM dim_customers) p
""")

REVENUE_GROWTH = _with("""
SELECT a.year, a.month, a.total_orders, a.total_revenue, a.total_profit, b.total_revenue AS prev_revenue,
  CAST(a.total_revenue - b.total_revenue AS DECIMAL(28,2)) AS revenue_change,
  CAST(a.total_revenue - b.total_revenue AS DOUBLE) / nullif(CAST(b.total_revenue AS DOUBLE), 0) AS revenue_growth
FROM monthly a LEFT JOIN monthly b
  ON (a.month = 1 AND b.year = a.year - 1 AND b.month = 12) OR (a.month > 1 AND b.year = a.year AND b.month = a.month - 1)
ORDER BY a.year, a.month
""", """
months AS (SELECT DISTINCT year, month FROM dim_date),
sales AS (
  SELECT d.year, d.month, count(DISTINCT f.order_id) AS total_orders,
    sum(f.total_payment_value) AS total_revenue, sum(f.profit) AS total_profit
  FROM fact f JOIN dim_date d ON d.date_id = f.order_purchase_date_id GROUP BY d.year, d.month),
monthly AS (
  SELECT m.year, m.month, coalesce(s.total_orders, 0) AS total_orders,
    CAST(coalesce(s.total_revenue, 0) AS DECIMAL(28,2)) AS total_revenue,
    CAST(coalesce(s.total_profit, 0) AS DECIMAL(28,2)) AS total_profit
  FROM months m LEFT JOIN sales s ON m.year = s.year AND m.month = s.month)
""")

PRODUCT_PROFITABILITY = _with("""
SELECT p.product_category_name_english, count(*) AS total_order_items,
  CAST(coalesce(sum(f.total_payment_value), 0) AS DECIMAL(28,2)) AS total_revenue,
  CAST(coalesce(sum(f.total_item_amount), 0) AS DECIMAL(28,2)) AS total_cost,
  CAST(coalesce(sum(f.item_freight_value), 0) AS DECIMAL(28,2)) AS freight_cost,
  CAST(coalesce(sum(f.profit), 0) AS DECIMAL(28,2)) AS total_profit,
  coalesce(CAST(sum(f.profit) AS DOUBLE) / nullif(CAST(sum(f.total_payment_value) AS DOUBLE), 0), 0) AS profit_margin
FROM fact f LEFT JOIN (SELECT DISTINCT product_id, product_category_name_english FROM dim_products) p ON f.product_id = p.product_id
GROUP BY p.product_category_name_english
""")

SELLER_PERFORMANCE = _with("""
SELECT f.seller_id, s.seller_city, s.seller_state, count(DISTINCT f.order_id) AS total_orders, count(*) AS total_order_items,
  CAST(coalesce(sum(f.total_payment_value), 0) AS DECIMAL(28,2)) AS total_revenue,
  avg(f.avg_review_score) AS average_review_score,
  CAST(sum(f.is_on_time) AS DOUBLE) / nullif(sum(f.is_delivered), 0) AS on_time_rate
FROM fact f LEFT JOIN dim_sellers s ON f.seller_id = s.seller_id
GROUP BY f.seller_id, s.seller_city, s.seller_state
""")

GEOGRAPHIC_DISTRIBUTION = _with("""
SELECT coalesce(c.customer_city, '') || ', ' || coalesce(c.customer_state, '') AS city_state,
  count(DISTINCT f.order_id) AS total_orders, avg(c.geolocation_lat) AS avg_lat, avg(c.geolocation_lng) AS avg_lng
FROM fact f LEFT JOIN dim_customers c ON f.customer_id = c.customer_id
GROUP BY 1
""")

ALLOCATED_MONTHLY_REVENUE = _with("""
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, count(*) AS total_orders,
  CAST(coalesce(sum(payment), 0) AS DECIMAL(28,2)) AS allocated_revenue,
  CAST(coalesce(sum(cost), 0) AS DECIMAL(28,2)) AS total_cost,
  CAST(coalesce(sum(payment - cost) FILTER (WHERE delivered = 1 AND payment IS NOT NULL), 0) AS DECIMAL(28,2)) AS allocated_profit
FROM orders GROUP BY 1, 2
""", """
orders AS (
  SELECT order_id, max(order_purchase_date_id) // 10000 AS year, (max(order_purchase_date_id) // 100) % 100 AS month,
    max(total_payment_value) AS payment, sum(total_item_amount) AS cost, max(is_delivered) AS delivered
  FROM fact GROUP BY order_id)
""")

ORDERS_WITH_GEOLOCATION = _with("""
SELECT o.order_id, o.customer_id, o.order_purchase_timestamp, c.customer_zip_code_prefix,
  g.geolocation_lat, g.geolocation_lng, g.geolocation_city, g.geolocation_state
FROM current_orders o
LEFT JOIN current_customers c ON o.customer_id = c.customer_id
LEFT JOIN current_geolocation g ON c.customer_zip_code_prefix = g.geolocation_zip_code_prefix
""")


def _integrity(name: str, child: str, ccol: str, parent: str, pcol: str) -> str:
    return (
        f"SELECT '{name}' AS relationship, count(*) AS child_rows, count(*) FILTER (WHERE x.{ccol} IS NULL) AS null_keys, "
        f"count(*) FILTER (WHERE x.{ccol} IS NOT NULL AND x.{ccol} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)) AS orphan_rows "
        f"FROM {child} x"
    )


REFERENTIAL_INTEGRITY = _with("\nUNION ALL ".join([
    _integrity("orders.customer_id", "current_orders", "customer_id", "current_customers", "customer_id"),
    _integrity("items.order_id", "live_items", "order_id", "current_orders", "order_id"),
    _integrity("payments.order_id", "live_payments", "order_id", "current_orders", "order_id"),
    _integrity("reviews.order_id", "current_reviews", "order_id", "current_orders", "order_id"),
    _integrity("items.product_id", "live_items", "product_id", "current_products", "product_id"),
    _integrity("items.seller_id", "live_items", "seller_id", "current_sellers", "seller_id"),
    _integrity("customers.customer_zip_code_prefix", "current_customers", "customer_zip_code_prefix", "current_geolocation", "geolocation_zip_code_prefix"),
    _integrity("sellers.seller_zip_code_prefix", "current_sellers", "seller_zip_code_prefix", "current_geolocation", "geolocation_zip_code_prefix"),
    _integrity("products.product_category_name", "current_products", "product_category_name", "live_translation", "product_category_name"),
    _integrity("fact_orders.customer_id", "fact", "customer_id", "dim_customers", "customer_id"),
    _integrity("fact_orders.seller_id", "fact", "seller_id", "dim_sellers", "seller_id"),
    _integrity("fact_orders.product_id", "fact", "product_id", "dim_products", "product_id"),
    _integrity("fact_orders.order_purchase_date_id", "fact", "order_purchase_date_id", "dim_date", "date_id"),
]))


def _cardinality(name: str, fcol: str, dim: str, dcol: str) -> str:
    return f"""SELECT '{name}' AS dimension,
  (SELECT count(*) FROM (SELECT {dcol} FROM {dim} GROUP BY {dcol} HAVING count(*) > 1)) AS duplicate_keys,
  (SELECT count(DISTINCT {dcol}) FROM {dim} WHERE {dcol} IS NOT NULL AND {dcol} NOT IN (SELECT {fcol} FROM fact WHERE {fcol} IS NOT NULL)) AS unused_keys,
  coalesce((SELECT max(n) FROM (SELECT {fcol}, count(*) AS n FROM fact WHERE {fcol} IN (SELECT {dcol} FROM {dim}) GROUP BY {fcol})), 0) AS max_children"""


RELATIONSHIP_CARDINALITY = _with("\nUNION ALL ".join([
    _cardinality("dim_customers", "customer_id", "dim_customers", "customer_id"),
    _cardinality("dim_sellers", "seller_id", "dim_sellers", "seller_id"),
    _cardinality("dim_products", "product_id", "dim_products", "product_id"),
    _cardinality("dim_date", "order_purchase_date_id", "dim_date", "date_id"),
]))

STAGING_RULE_VIOLATIONS = _with("""
SELECT 'item_price_negative' AS rule, 'items' AS table_name, count(*) AS checked_rows, count(*) FILTER (WHERE price < 0) AS violations FROM live_items
UNION ALL SELECT 'item_freight_negative', 'items', count(*), count(*) FILTER (WHERE freight_value < 0) FROM live_items
UNION ALL SELECT 'payment_negative', 'payments', count(*), count(*) FILTER (WHERE payment_value < 0) FROM live_payments
UNION ALL SELECT 'score_out_of_range', 'reviews', count(*), count(*) FILTER (WHERE review_score NOT BETWEEN 1 AND 5) FROM current_reviews
UNION ALL SELECT 'delivered_before_purchase', 'orders', count(*), count(*) FILTER (WHERE order_delivered_customer_date < order_purchase_timestamp) FROM current_orders
""")

COMPLETE_ORDERS = _with("""
SELECT * FROM current_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
""")

DUPLICATE_ITEM_VERSIONS = _with("""
SELECT order_id, order_item_id, count(*) AS copies,
  count(DISTINCT (order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value)) AS distinct_versions,
  CAST(max(price) - min(price) AS DECIMAL(18,2)) AS price_spread
FROM live_items GROUP BY order_id, order_item_id HAVING count(*) > 1
""")

PAYMENT_RECONCILIATION = _with("""
SELECT order_id, item_total, paid, CAST(paid - item_total AS DECIMAL(28,2)) AS difference,
  CASE WHEN paid = 0 AND item_total > 0 THEN 'unpaid' WHEN paid = item_total THEN 'balanced'
       WHEN paid > item_total THEN 'overpaid' ELSE 'underpaid' END AS status
FROM r
""", """
items AS (SELECT order_id, sum(price + freight_value) AS item_total FROM live_items GROUP BY order_id),
keys AS (SELECT order_id FROM current_orders UNION SELECT order_id FROM items),
r AS (
  SELECT k.order_id, CAST(coalesce(i.item_total, 0) AS DECIMAL(28,2)) AS item_total,
    CAST(coalesce(p.total_payment_value, 0) AS DECIMAL(28,2)) AS paid
  FROM keys k LEFT JOIN items i ON k.order_id = i.order_id LEFT JOIN pay p ON k.order_id = p.order_id)
""")

CUSTOMER_HISTORY = """
WITH v AS (SELECT DISTINCT * FROM stg_customers),
w AS (SELECT *, lead(_synced_at) OVER (PARTITION BY customer_id ORDER BY _synced_at, _change_id,
        customer_unique_id NULLS FIRST, customer_zip_code_prefix NULLS FIRST, customer_city NULLS FIRST,
        customer_state NULLS FIRST, _deleted NULLS FIRST) AS valid_to FROM v)
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
  _synced_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM w WHERE _deleted = false
"""


def _winner(table: str, key: str, where: str = "true") -> str:
    return (
        f"SELECT * EXCLUDE (_synced_at, _deleted, _change_id, _rn) FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {_newest_first(table, key, with_flag=True)}) AS _rn "
        f"FROM {table} WHERE {where}) WHERE _rn = 1 AND _deleted = false"
    )


CDC_APPLY_CHANGES_ORDERS = _winner("stg_orders", "order_id")
ORDERS_AS_OF = _winner("stg_orders", "order_id", "_synced_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'")
STREAM_CURRENT_ORDERS = CDC_APPLY_CHANGES_ORDERS
STREAM_ORDER_STATUS_COUNTS = f"SELECT order_status, count(*) AS orders FROM ({CDC_APPLY_CHANGES_ORDERS}) GROUP BY order_status"

REVIVED_DELETED_ORDERS = """
WITH n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _synced_at DESC, _change_id DESC,
              (_deleted IS DISTINCT FROM false) DESC) AS rn FROM stg_orders) WHERE rn = 1),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _synced_at DESC, _change_id DESC) AS rn
              FROM stg_orders WHERE _deleted = false) WHERE rn = 1)
SELECT n.order_id, n._synced_at AS deleted_at, l._synced_at AS shown_synced_at, l.order_status AS shown_status
FROM n JOIN l ON n.order_id = l.order_id WHERE n._deleted IS DISTINCT FROM false
"""

CHECKPOINT_MARKS = """
SELECT table_name, max(last_sync_timestamp) FILTER (WHERE status = 'success') AS success_mark,
  max(last_run_time) AS last_run_time,
  arg_max(status, (last_run_time, status = 'failed')) AS last_status,
  count(*) FILTER (WHERE status = 'success') AS successful_runs,
  CAST(coalesce(sum(rows_processed) FILTER (WHERE status = 'success'), 0) AS BIGINT) AS rows_loaded
FROM pipeline_checkpoint GROUP BY table_name
"""

STREAM_DAILY_CHANGE_COUNTS = """
SELECT table_name, CAST(timezone('UTC', _synced_at) AS DATE) AS day, count(*) AS changes,
  count(*) FILTER (WHERE _deleted) AS deletes, count(*) FILTER (WHERE _deleted IS NULL) AS unknown_flags
FROM (SELECT 'stg_orders' AS table_name, _synced_at, _deleted FROM stg_orders
      UNION ALL SELECT 'stg_order_items', _synced_at, _deleted FROM stg_order_items
      UNION ALL SELECT 'stg_payments', _synced_at, _deleted FROM stg_payments)
GROUP BY 1, 2
"""

STREAM_SELLER_ITEM_TOTALS = """
SELECT seller_id, count(*) AS item_rows, CAST(sum(price + freight_value) AS DECIMAL(28,2)) AS item_value
FROM stg_order_items WHERE _deleted = false GROUP BY seller_id
"""

STREAM_CHANGES_TO_STAGING = "SELECT * FROM stg_orders"

STAR_SCHEMA_BUILD = _with("""
SELECT 'dim_customers' AS table_name, count(*) AS rows, 'success' AS status, CAST(NULL AS VARCHAR) AS error FROM dim_customers
UNION ALL SELECT 'dim_sellers', count(*), 'success', NULL FROM dim_sellers
UNION ALL SELECT 'dim_products', count(*), 'success', NULL FROM dim_products
UNION ALL SELECT 'dim_date', count(*), 'success', NULL FROM dim_date
UNION ALL SELECT 'fact_orders', count(*), 'success', NULL FROM fact
""")

TABLE_OVERWRITE = _with("""
SELECT 'dim_sellers_copy' AS table_name, count(*) AS rows, 'success' AS status, CAST(NULL AS VARCHAR) AS error FROM current_sellers
""")

STAGING_QUALITY_GATE = _with("""
SELECT 'missing_customer' AS rule, count(*) FILTER (WHERE missing_customer) AS rows FROM tagged
UNION ALL SELECT 'missing_purchase', count(*) FILTER (WHERE missing_purchase) FROM tagged
UNION ALL SELECT 'delivered_before_purchase', count(*) FILTER (WHERE delivered_before_purchase) FROM tagged
UNION ALL SELECT 'unknown_customer', count(*) FILTER (WHERE unknown_customer) FROM tagged
UNION ALL SELECT 'passed', count(*) FILTER (WHERE NOT (missing_customer OR missing_purchase OR delivered_before_purchase OR unknown_customer)) FROM tagged
""", """
tagged AS (
  SELECT o.*, (o.customer_id IS NULL) AS missing_customer, (o.order_purchase_timestamp IS NULL) AS missing_purchase,
    coalesce(o.order_delivered_customer_date < o.order_purchase_timestamp, false) AS delivered_before_purchase,
    (o.customer_id IS NOT NULL AND o.customer_id NOT IN (SELECT customer_id FROM current_customers)) AS unknown_customer
  FROM current_orders o)
""")

APPROX_TOP_SELLERS = """
SELECT seller_id, count(*) AS approx_rows FROM stg_order_items WHERE _deleted = false
GROUP BY seller_id ORDER BY approx_rows DESC, seller_id LIMIT 10
"""

INCREMENTAL_STAGING_LOAD = (
    "WITH marks AS (SELECT table_name, max(last_sync_timestamp) FILTER (WHERE status = 'success') AS mark "
    "FROM pipeline_checkpoint GROUP BY table_name)\n"
    + "\nUNION ALL ".join(
        f"SELECT '{t}' AS table_name, (SELECT mark FROM marks WHERE table_name = '{t}') AS previous_mark, "
        f"count(*) AS rows_extracted, coalesce(max(_synced_at), (SELECT mark FROM marks WHERE table_name = '{t}')) AS new_mark "
        f"FROM {t} WHERE (SELECT mark FROM marks WHERE table_name = '{t}') IS NULL OR _synced_at > (SELECT mark FROM marks WHERE table_name = '{t}')"
        for t in [
            "stg_orders", "stg_order_items", "stg_payments", "stg_reviews", "stg_customers",
            "stg_products", "stg_sellers", "stg_geolocation", "stg_category_translation",
        ]
    )
)

STAGING_SCHEMA_EVOLUTION = """
SELECT seller_id, seller_zip_code_prefix, seller_city,
  CASE WHEN _synced_at < TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN NULL ELSE seller_state END AS seller_state,
  _synced_at, _deleted, _change_id
FROM stg_sellers
"""

COHORT_REPEAT_PURCHASES = _with("""
SELECT CAST(year(first_month) AS INTEGER) AS cohort_year, CAST(month(first_month) AS INTEGER) AS cohort_month,
  count(*) AS people, count(*) FILTER (WHERE months > 1) AS repeat_people,
  count(*) FILTER (WHERE months > 1) / count(*) AS repeat_rate
FROM (
  SELECT c.customer_unique_id, min(date_trunc('month', o.order_purchase_timestamp)) AS first_month,
    count(DISTINCT date_trunc('month', o.order_purchase_timestamp)) AS months
  FROM current_orders o JOIN dim_customers c ON o.customer_id = c.customer_id
  WHERE c.customer_unique_id IS NOT NULL
  GROUP BY c.customer_unique_id)
GROUP BY 1, 2
""")

DELIVERY_BY_STATE_PAIR = _with("""
SELECT s.seller_state, c.customer_state, count(*) AS delivered_items,
  sum(f.is_on_time) / count(*) AS on_time_rate, sum(f.delivery_days) / count(*) AS avg_delivery_days
FROM fact f LEFT JOIN dim_customers c ON f.customer_id = c.customer_id LEFT JOIN dim_sellers s ON f.seller_id = s.seller_id
WHERE f.is_delivered = 1
GROUP BY 1, 2
""")

REVIEW_RESPONSE_TIMES = _with("""
SELECT review_score, count(*) AS reviews,
  count(*) FILTER (WHERE review_answer_timestamp IS NOT NULL AND review_creation_date IS NOT NULL) AS answered,
  avg(epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) / 3600000000.0 AS avg_hours_to_answer
FROM current_reviews GROUP BY review_score
""")

PAYMENT_MIX_BY_MONTH = _with("""
SELECT year, month, payment_type, payments, amount,
  CAST(amount AS DOUBLE) / nullif(CAST(sum(amount) OVER (PARTITION BY year, month) AS DOUBLE), 0) AS amount_share
FROM (
  SELECT CAST(year(o.order_purchase_timestamp) AS INTEGER) AS year, CAST(month(o.order_purchase_timestamp) AS INTEGER) AS month,
    p.payment_type, count(*) AS payments, CAST(sum(p.payment_value) AS DECIMAL(28,2)) AS amount
  FROM live_payments p LEFT JOIN current_orders o ON p.order_id = o.order_id
  GROUP BY 1, 2, 3)
""")

SELLER_ACTIVITY_GAPS = _with("""
SELECT seller_id, month AS last_active_month, item_rows,
  CAST(datediff('month', month, coalesce(following, last_month + INTERVAL 1 MONTH)) - 1 AS INTEGER) AS gap_months,
  following AS next_active_month
FROM (
  SELECT *, lead(month) OVER (PARTITION BY seller_id ORDER BY month) AS following, max(month) OVER () AS last_month
  FROM (
    SELECT i.seller_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month, count(*) AS item_rows
    FROM live_items i JOIN current_orders o ON i.order_id = o.order_id
    WHERE o.order_purchase_timestamp IS NOT NULL
    GROUP BY 1, 2))
WHERE datediff('month', month, coalesce(following, last_month + INTERVAL 1 MONTH)) > 1
""")

FREIGHT_SHARE_BY_CATEGORY_MONTH = _with("""
SELECT c.product_category_name_english, CAST(f.order_purchase_date_id // 10000 AS INTEGER) AS year,
  CAST(f.order_purchase_date_id // 100 % 100 AS INTEGER) AS month, count(*) AS total_order_items,
  CAST(sum(f.item_freight_value) AS DECIMAL(28,2)) AS freight_cost, CAST(sum(f.total_item_amount) AS DECIMAL(28,2)) AS total_cost,
  CAST(sum(f.item_freight_value) AS DOUBLE) / nullif(CAST(sum(f.total_item_amount) AS DOUBLE), 0) AS freight_share
FROM fact f LEFT JOIN (SELECT DISTINCT product_id, product_category_name_english FROM dim_products) c ON f.product_id = c.product_id
GROUP BY 1, 2, 3
""")

PRODUCTS_BOUGHT_TOGETHER = _with("""
SELECT product_a, product_b, orders_together,
  CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM live_items) / (a.orders * b.orders) AS lift
FROM (
  SELECT x.product_id AS product_a, y.product_id AS product_b, count(DISTINCT x.order_id) AS orders_together
  FROM live_items x JOIN live_items y ON x.order_id = y.order_id AND x.product_id < y.product_id
  GROUP BY 1, 2)
JOIN (SELECT product_id, count(DISTINCT order_id) AS orders FROM live_items GROUP BY 1) a ON a.product_id = product_a
JOIN (SELECT product_id, count(DISTINCT order_id) AS orders FROM live_items GROUP BY 1) b ON b.product_id = product_b
""")

CITY_SPELLING_TABLE = r"""
WITH typed AS (
  SELECT customer_city AS city FROM stg_customers WHERE _deleted = false
  UNION ALL SELECT seller_city FROM stg_sellers WHERE _deleted = false
  UNION ALL SELECT geolocation_city FROM stg_geolocation WHERE _deleted = false),
texts AS (
  SELECT city, count(*) AS occurrences, trim(regexp_replace(city, '[\s\x{00a0}]+', ' ', 'g')) AS tidy
  FROM typed WHERE city IS NOT NULL GROUP BY city),
named AS (SELECT *, lower(strip_accents(tidy)) AS name, sum(occurrences) OVER (PARTITION BY tidy) AS frequency FROM texts)
SELECT city, occurrences,
  first_value(tidy) OVER (PARTITION BY name ORDER BY tidy = upper(tidy) OR tidy = lower(tidy), frequency DESC, tidy) AS preferred_city
FROM named
"""

STREAM_SERVICE_LEVELS = _with("""
SELECT CAST(order_purchase_date_id // 10000 AS INTEGER) AS year, CAST(order_purchase_date_id // 100 % 100 AS INTEGER) AS month,
  count(*) AS total_order_items, CAST(sum(is_delivered) AS BIGINT) AS delivered_items, CAST(sum(is_on_time) AS BIGINT) AS on_time_items,
  CAST(sum(is_on_time) AS DOUBLE) / nullif(sum(is_delivered), 0) AS on_time_rate, avg(avg_review_score) AS average_review_score
FROM fact GROUP BY 1, 2
""")

# Query name -> statement, for every job whose result the statements state.
BY_QUERY = {
    name.lower(): value
    for name, value in dict(globals()).items()
    if name.isupper() and not name.startswith("_") and isinstance(value, str) and name not in ("CLEAN")
}
