"""Cleaning of the raw marketplace tables.

Each ``clean_*`` function takes a raw table (as read by
``ledgerline.sources.raw.read_raw``, with its file-order columns) and returns
the cleaned table with exactly the warehouse columns. Step order matters and
follows the business rules:

* orders: keep the first row per ``order_id``, trim and lower-case the
  status, parse the five timestamps, blank a delivery strictly before the
  purchase;
* items: keep the first row per ``(order_id, order_item_id)``, parse the
  shipping limit, add ``total_item_value`` (price plus freight);
* products: keep the first row per product, normalise the category, a
  missing category becomes ``'unknown'``;
* reviews: parse dates, missing comment title and message become ``''``,
  then drop exact repeats (after the fill, so a NULL and an empty comment
  are the same row);
* sellers and buyers: keep the first row per id, trim and lower-case the
  city, trim and upper-case the state;
* translation: trim and lower-case the source name, nothing dropped;
* geolocation: trim and lower-case the city, upper-case the state *without*
  trimming it; every row is kept.

The checks that make a cleaning job fail are in
``ledgerline.operators.quality``; these functions only transform.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import (
    gross,
    normalize_lower,
    normalize_upper,
    parse_timestamp,
)
from ledgerline.operators.dedup import drop_exact, keep_first
from ledgerline.sources.raw import FILE_ORDER
from ledgerline.sources.schemas import RAW_SCHEMAS, RAW_TIMESTAMPS

UNKNOWN_CATEGORY = "unknown"
BLANKED_FLAG = "_delivery_blanked"


def _columns(table: str) -> list[str]:
    return RAW_SCHEMAS[table].fieldNames()


def clean_orders(raw: DataFrame, keep_flag: bool = False, order_by: Sequence[str] = FILE_ORDER) -> DataFrame:
    """First row per order, normalised status, parsed times, impossible deliveries blanked.

    With ``keep_flag`` the result also carries ``_delivery_blanked``, true
    where a delivery time was set to NULL, for reporting.
    """
    first = keep_first(raw, ["order_id"], order_by)
    stamps = RAW_TIMESTAMPS["order_headers"]
    parsed = first.select(
        "order_id",
        "customer_id",
        normalize_lower("order_status").alias("order_status"),
        *[parse_timestamp(c).alias(c) for c in stamps],
    )
    delivered, purchased = F.col("order_delivered_customer_date"), F.col("order_purchase_timestamp")
    impossible = F.coalesce(delivered < purchased, F.lit(False))
    out = parsed.withColumn(BLANKED_FLAG, impossible).withColumn(
        "order_delivered_customer_date", F.when(~F.col(BLANKED_FLAG), delivered)
    )
    cols = _columns("order_headers") + ([BLANKED_FLAG] if keep_flag else [])
    return out.select(*cols)


def clean_order_items(raw: DataFrame, order_by: Sequence[str] = FILE_ORDER) -> DataFrame:
    """First row per item key, parsed shipping limit, gross value added.

    Items are dealt by order before the first rows are chosen. Totals per order
    and joins with orders then find them in place, without a second shuffle.
    """
    first = keep_first(raw.repartition("order_id"), ["order_id", "order_item_id"], order_by)
    return first.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        parse_timestamp("shipping_limit_date").alias("shipping_limit_date"),
        "price",
        "freight_value",
        gross("price", "freight_value").alias("total_item_value"),
    )


def clean_products(raw: DataFrame, order_by: Sequence[str] = FILE_ORDER) -> DataFrame:
    """First row per product; category trimmed, lower-cased, NULL as 'unknown'."""
    first = keep_first(raw, ["product_id"], order_by)
    category = F.coalesce(normalize_lower("product_category_name"), F.lit(UNKNOWN_CATEGORY))
    return first.select(
        *[category.alias(c) if c == "product_category_name" else F.col(c) for c in _columns("products")]
    )


def prepare_reviews(raw: DataFrame) -> DataFrame:
    """Row-wise review cleaning: parsed dates and empty comments as ''."""
    stamps = RAW_TIMESTAMPS["order_reviews"]
    filled = {"review_comment_title", "review_comment_message"}

    def convert(c: str):
        if c in stamps:
            return parse_timestamp(c).alias(c)
        if c in filled:
            return F.coalesce(F.col(c), F.lit("")).alias(c)
        return F.col(c)

    return raw.select(*[convert(c) for c in _columns("order_reviews")])


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Parsed dates, empty comments as '', exact repeats dropped."""
    return drop_exact(prepare_reviews(raw), _columns("order_reviews"))


def _clean_places(
    raw: DataFrame, table: str, key: str, city: str, state: str, order_by: Sequence[str]
) -> DataFrame:
    first = keep_first(raw, [key], order_by)

    def convert(c: str):
        if c == city:
            return normalize_lower(c).alias(c)
        if c == state:
            return normalize_upper(c).alias(c)
        return F.col(c)

    return first.select(*[convert(c) for c in _columns(table)])


def clean_sellers(raw: DataFrame, order_by: Sequence[str] = FILE_ORDER) -> DataFrame:
    """First row per seller; city trimmed and lower-cased, state trimmed and upper-cased."""
    return _clean_places(raw, "sellers", "seller_id", "seller_city", "seller_state", order_by)


def clean_customers(raw: DataFrame, order_by: Sequence[str] = FILE_ORDER) -> DataFrame:
    """First row per customer id; same text rules as sellers."""
    return _clean_places(raw, "buyers", "customer_id", "customer_city", "customer_state", order_by)


def clean_translation(raw: DataFrame) -> DataFrame:
    """Source category trimmed and lower-cased; English name untouched; every row kept."""
    return raw.select(
        normalize_lower("product_category_name").alias("product_category_name"),
        "product_category_name_english",
    )


def clean_geolocation(raw: DataFrame) -> DataFrame:
    """City trimmed and lower-cased, state upper-cased but not trimmed; every row kept."""
    return raw.select(
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        normalize_lower("geolocation_city").alias("geolocation_city"),
        F.upper("geolocation_state").alias("geolocation_state"),
    )


CLEANERS = {
    "order_headers": clean_orders,
    "order_items": clean_order_items,
    "products": clean_products,
    "order_reviews": clean_reviews,
    "sellers": clean_sellers,
    "buyers": clean_customers,
    "category_translation": clean_translation,
    "geolocation": clean_geolocation,
}
