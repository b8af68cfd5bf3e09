"""Declared schemas of the staging change logs, the load ledger and the raw load.

Reading with a declared schema skips Parquet schema inference (no footer
reads while binding a table) and pins the types the jobs rely on: ids and zip
prefixes as text, business times without a zone, replication times as UTC
instants, money as ``decimal(18,2)``.
"""

from __future__ import annotations

CHANGE = "_synced_at timestamp, _deleted boolean, _change_id string"

DECLARED = {
    "stg_orders": "order_id string, customer_id string, order_status string, "
    "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
    "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
    "order_estimated_delivery_date timestamp_ntz, " + CHANGE,
    "stg_order_items": "order_id string, order_item_id int, product_id string, seller_id string, "
    "shipping_limit_date timestamp_ntz, price decimal(18,2), freight_value decimal(18,2), " + CHANGE,
    "stg_payments": "order_id string, payment_sequential int, payment_type string, payment_installments int, "
    "payment_value decimal(18,2), " + CHANGE,
    "stg_reviews": "review_id string, order_id string, review_score int, review_comment_title string, "
    "review_comment_message string, review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz, " + CHANGE,
    "stg_customers": "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
    "customer_city string, customer_state string, " + CHANGE,
    "stg_products": "product_id string, product_category_name string, product_name_lenght int, "
    "product_description_lenght int, product_photos_qty int, product_weight_g double, product_length_cm double, "
    "product_height_cm double, product_width_cm double, " + CHANGE,
    "stg_sellers": "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string, " + CHANGE,
    "stg_geolocation": "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double, "
    "geolocation_city string, geolocation_state string, " + CHANGE,
    "stg_category_translation": "product_category_name string, product_category_name_english string, " + CHANGE,
    "pipeline_checkpoint": "table_name string, last_sync_timestamp timestamp, last_run_time timestamp, "
    "rows_processed bigint, status string",
    "raw_products": "product_id string, product_category_name string, product_name_lenght string, "
    "product_description_lenght string, product_photos_qty string, product_weight_g string, "
    "product_length_cm string, product_height_cm string, product_width_cm string",
}
