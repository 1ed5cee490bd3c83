"""Declared schemas of the raw and the warehouse tables, with their keys.

Raw tables arrive as the marketplace delivers them: timestamps are text and
nothing is de-duplicated. Warehouse tables are typed and keyed. Schemas are
declared once here and never inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)

# Raw table names, in the order the warehouse loads their cleaned forms.
RAW_TABLES = (
    "buyers",
    "sellers",
    "products",
    "category_translation",
    "geolocation",
    "order_headers",
    "order_items",
    "order_payments",
    "order_reviews",
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, D, TS = StringType(), IntegerType(), DoubleType(), TimestampNTZType()

RAW_SCHEMAS: dict[str, StructType] = {
    "order_headers": _struct(
        ("order_id", S),
        ("customer_id", S),
        ("order_status", S),
        ("order_purchase_timestamp", S),
        ("order_approved_at", S),
        ("order_delivered_carrier_date", S),
        ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S),
    ),
    "order_items": _struct(
        ("order_id", S),
        ("order_item_id", I),
        ("product_id", S),
        ("seller_id", S),
        ("shipping_limit_date", S),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    "order_payments": _struct(
        ("order_id", S),
        ("payment_sequential", I),
        ("payment_type", S),
        ("payment_installments", I),
        ("payment_value", MONEY),
    ),
    "order_reviews": _struct(
        ("review_id", S),
        ("order_id", S),
        ("review_score", I),
        ("review_comment_title", S),
        ("review_comment_message", S),
        ("review_creation_date", S),
        ("review_answer_timestamp", S),
    ),
    "buyers": _struct(
        ("customer_id", S),
        ("customer_unique_id", S),
        ("customer_zip_code_prefix", I),
        ("customer_city", S),
        ("customer_state", S),
    ),
    "sellers": _struct(
        ("seller_id", S),
        ("seller_zip_code_prefix", I),
        ("seller_city", S),
        ("seller_state", S),
    ),
    "products": _struct(
        ("product_id", S),
        ("product_category_name", S),
        ("product_name_lenght", I),
        ("product_description_lenght", I),
        ("product_photos_qty", I),
        ("product_weight_g", D),
        ("product_length_cm", D),
        ("product_height_cm", D),
        ("product_width_cm", D),
    ),
    "geolocation": _struct(
        ("geolocation_zip_code_prefix", I),
        ("geolocation_lat", D),
        ("geolocation_lng", D),
        ("geolocation_city", S),
        ("geolocation_state", S),
    ),
    "category_translation": _struct(
        ("product_category_name", S),
        ("product_category_name_english", S),
    ),
}

# Primary key of each raw table; geolocation has none. review_id is profiled
# as a key although one review may legitimately sit on several orders.
RAW_KEYS: dict[str, tuple[str, ...] | None] = {
    "order_headers": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id",),
    "buyers": ("customer_id",),
    "sellers": ("seller_id",),
    "products": ("product_id",),
    "geolocation": None,
    "category_translation": ("product_category_name",),
}

# Declared relationships between raw tables:
# (child table, child column, parent table, parent column).
RAW_REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("order_headers", "customer_id", "buyers", "customer_id"),
    ("order_items", "order_id", "order_headers", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_payments", "order_id", "order_headers", "order_id"),
    ("order_reviews", "order_id", "order_headers", "order_id"),
)

# Text timestamp columns of the raw tables.
RAW_TIMESTAMPS: dict[str, tuple[str, ...]] = {
    "order_headers": (
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "order_items": ("shipping_limit_date",),
    "order_reviews": ("review_creation_date", "review_answer_timestamp"),
}

# Length limits of the warehouse: ids hold at most 40 characters, states 2.
ID_COLUMNS = ("order_id", "customer_id", "customer_unique_id", "product_id", "seller_id", "review_id")
ID_MAX_LENGTH = 40
STATE_COLUMNS = ("customer_state", "seller_state", "geolocation_state")
STATE_MAX_LENGTH = 2

WAREHOUSE_SCHEMAS: dict[str, StructType] = {
    "customers": RAW_SCHEMAS["buyers"],
    "sellers": RAW_SCHEMAS["sellers"],
    "products": RAW_SCHEMAS["products"],
    "category_translation": RAW_SCHEMAS["category_translation"],
    "geolocation": RAW_SCHEMAS["geolocation"],
    "orders": _struct(
        ("order_id", S),
        ("customer_id", S),
        ("order_status", S),
        ("order_purchase_timestamp", TS),
        ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS),
        ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ),
    "order_items": _struct(
        ("order_id", S),
        ("order_item_id", I),
        ("product_id", S),
        ("seller_id", S),
        ("shipping_limit_date", TS),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    "order_payments": RAW_SCHEMAS["order_payments"],
    "order_reviews": _struct(
        ("review_id", S),
        ("order_id", S),
        ("review_score", I),
        ("review_comment_title", S),
        ("review_comment_message", S),
        ("review_creation_date", TS),
        ("review_answer_timestamp", TS),
    ),
}

# Warehouse tables in load order (parents before children), with the raw
# table each one is built from.
WAREHOUSE_SOURCES: tuple[tuple[str, str], ...] = (
    ("customers", "buyers"),
    ("sellers", "sellers"),
    ("products", "products"),
    ("category_translation", "category_translation"),
    ("geolocation", "geolocation"),
    ("orders", "order_headers"),
    ("order_items", "order_items"),
    ("order_payments", "order_payments"),
    ("order_reviews", "order_reviews"),
)

WAREHOUSE_KEYS: dict[str, tuple[str, ...] | None] = {
    "customers": ("customer_id",),
    "sellers": ("seller_id",),
    "products": ("product_id",),
    "category_translation": ("product_category_name",),
    "geolocation": None,
    "orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": None,
}

WAREHOUSE_REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_payments", "order_id", "orders", "order_id"),
    ("order_reviews", "order_id", "orders", "order_id"),
)
