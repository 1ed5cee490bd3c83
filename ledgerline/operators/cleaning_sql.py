"""Reference SQL of the cleaning steps, for DuckDB over the raw tables.

``CLEAN_TABLES_CTE`` defines ``clean_orders``, ``clean_order_items``,
``clean_products``, ``clean_reviews``, ``clean_sellers``,
``clean_customers``, ``clean_translation`` and ``clean_geolocation`` as
common table expressions; the other reference queries start from it. File
order is the scan order of each view (``row_number() OVER ()``).
"""

from __future__ import annotations

from ledgerline.functions.sql_text import parse_ts, strip


def _first(table: str, key: str) -> str:
    return (
        f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY _ord) AS _k "
        f"FROM (SELECT *, row_number() OVER () AS _ord FROM {table})) WHERE _k = 1)"
    )


_DELIVERED = parse_ts("order_delivered_customer_date")
_PURCHASED = parse_ts("order_purchase_timestamp")

CLEAN_TABLES_CTE = f"""
clean_orders AS (
  SELECT order_id, customer_id,
         lower({strip('order_status')}) AS order_status,
         {_PURCHASED} AS order_purchase_timestamp,
         {parse_ts('order_approved_at')} AS order_approved_at,
         {parse_ts('order_delivered_carrier_date')} AS order_delivered_carrier_date,
         CASE WHEN {_DELIVERED} < {_PURCHASED} THEN NULL ELSE {_DELIVERED} END AS order_delivered_customer_date,
         {parse_ts('order_estimated_delivery_date')} AS order_estimated_delivery_date
  FROM {_first('order_headers', 'order_id')}
),
clean_order_items AS (
  SELECT order_id, order_item_id, product_id, seller_id,
         {parse_ts('shipping_limit_date')} AS shipping_limit_date,
         price, freight_value, price + freight_value AS total_item_value
  FROM {_first('order_items', 'order_id, order_item_id')}
),
clean_products AS (
  SELECT product_id,
         coalesce(lower({strip('product_category_name')}), 'unknown') AS product_category_name,
         product_name_lenght, product_description_lenght, product_photos_qty,
         product_weight_g, product_length_cm, product_height_cm, product_width_cm
  FROM {_first('products', 'product_id')}
),
clean_reviews AS (
  SELECT DISTINCT review_id, order_id, review_score,
         coalesce(review_comment_title, '') AS review_comment_title,
         coalesce(review_comment_message, '') AS review_comment_message,
         {parse_ts('review_creation_date')} AS review_creation_date,
         {parse_ts('review_answer_timestamp')} AS review_answer_timestamp
  FROM order_reviews
),
clean_sellers AS (
  SELECT seller_id, seller_zip_code_prefix,
         lower({strip('seller_city')}) AS seller_city,
         upper({strip('seller_state')}) AS seller_state
  FROM {_first('sellers', 'seller_id')}
),
clean_customers AS (
  SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
         lower({strip('customer_city')}) AS customer_city,
         upper({strip('customer_state')}) AS customer_state
  FROM {_first('buyers', 'customer_id')}
),
clean_translation AS (
  SELECT lower({strip('product_category_name')}) AS product_category_name, product_category_name_english
  FROM category_translation
),
clean_geolocation AS (
  SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng,
         lower({strip('geolocation_city')}) AS geolocation_city,
         upper(geolocation_state) AS geolocation_state
  FROM geolocation
)"""


def with_clean_tables(body: str, *extra_ctes: str) -> str:
    """A full query: the cleaning CTEs, any extra CTEs, then ``body``."""
    ctes = ",\n".join([CLEAN_TABLES_CTE, *extra_ctes])
    return f"WITH {ctes}\n{body}"


CLEAN_ORDERS_SQL = with_clean_tables("SELECT * FROM clean_orders")
CLEAN_ORDER_ITEMS_SQL = with_clean_tables("SELECT * FROM clean_order_items")
CLEAN_PRODUCTS_SQL = with_clean_tables("SELECT * FROM clean_products")
CLEAN_REVIEWS_SQL = with_clean_tables("SELECT * FROM clean_reviews")
CLEAN_SELLERS_SQL = with_clean_tables("SELECT * FROM clean_sellers")
CLEAN_CUSTOMERS_SQL = with_clean_tables("SELECT * FROM clean_customers")
CLEAN_TRANSLATION_SQL = with_clean_tables("SELECT * FROM clean_translation")
CLEAN_GEOLOCATION_SQL = with_clean_tables("SELECT * FROM clean_geolocation")
