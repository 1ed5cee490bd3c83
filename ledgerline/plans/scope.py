"""Populations and order-grain building blocks shared by the reports.

Two ideas keep the report plans small and skew-safe at scale:

* **Order grain first.** Item rows are summed per order (``order_totals``)
  before any join, with partial aggregation on the map side. A report that
  needs distinct orders per month or state then counts order rows instead of
  running a distinct aggregate over item rows, and the joins move one row per
  order instead of one per item.
* **Review weights instead of fan-out.** The dashboard joins reviews to item
  rows, so an order with two reviews repeats each item twice. Reviews are
  reduced to one row per order (``review_weights``) holding the number of
  review rows and the score sum and count; a joined row's contribution is
  then its value times that weight. The result equals the fanned-out join
  exactly, but no rows are multiplied and a hot order cannot blow up a task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import (
    DELIVERED,
    WINDOW_END,
    WINDOW_START,
    gross,
    in_window,
)


def delivered(orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Orders whose cleaned status is ``status``."""
    return orders.where(F.col("order_status") == F.lit(status))


def in_scope(
    orders: DataFrame,
    status: str = DELIVERED,
    start: dt.datetime = WINDOW_START,
    end: dt.datetime = WINDOW_END,
) -> DataFrame:
    """Delivered orders purchased in ``[start, end)``: the dashboard population."""
    return delivered(orders, status).where(in_window("order_purchase_timestamp", start, end))


def order_totals(items: DataFrame) -> DataFrame:
    """One row per order with exact sums over its item rows.

    ``gross_sum`` is the sum of price plus freight (NULL gross skipped, NULL
    when every gross is NULL), ``gross_rows`` the item rows with a gross,
    ``price_sum``/``price_rows`` the same for price alone and ``item_rows``
    all item rows.
    """
    g = gross("price", "freight_value")
    return items.groupBy("order_id").agg(
        F.sum(g).alias("gross_sum"),
        F.count(g).alias("gross_rows"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("price_rows"),
        F.count(F.lit(1)).alias("item_rows"),
    )


def review_weights(reviews: DataFrame) -> DataFrame:
    """One row per reviewed order: review rows, score sum and non-NULL score count."""
    return reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.sum("review_score").alias("score_sum"),
        F.count("review_score").alias("score_rows"),
    )


def fanout(review_rows: Column | str = "review_rows") -> Column:
    """How many joined rows an item row becomes after a left join to reviews."""
    c = F.col(review_rows) if isinstance(review_rows, str) else review_rows
    return F.coalesce(c, F.lit(1))


def order_review_mean(reviews: DataFrame) -> DataFrame:
    """One row per reviewed order: the mean of its non-NULL scores, as double."""
    return reviews.groupBy("order_id").agg(F.avg("review_score").cast("double").alias("review_score"))


def category_label(
    english: Column | str = "product_category_name_english",
    source: Column | str = "product_category_name",
    fallback: str | None = None,
) -> Column:
    """English category name, else the cleaned source name, else ``fallback``."""
    e = F.col(english) if isinstance(english, str) else english
    s = F.col(source) if isinstance(source, str) else source
    parts = [e, s] + ([F.lit(fallback)] if fallback is not None else [])
    return F.coalesce(*parts)


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """All rows of several frames; a column that a frame lacks is NULL there."""
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    return stacked


def combine_rows(*frames: DataFrame) -> DataFrame:
    """Merge one-row aggregates with disjoint columns into one row.

    Each frame holds exactly one row. They are stacked by column name (a
    frame's missing columns are NULL) and collapsed with ``max``, which
    ignores the NULL fillers; no join is needed.
    """
    stacked = union_by_name(frames)
    return stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])
