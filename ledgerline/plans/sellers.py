"""The seller scorecard: sales, punctuality and reviews of every seller."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.plans.dashboard import DEFAULT_WINDOW, AnalysisWindow
from ledgerline.plans.scope import review_weights


def seller_scorecard(
    orders: DataFrame, items: DataFrame, sellers: DataFrame, reviews: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Per seller: orders, revenue, late handovers and deliveries in percent, and mean review score.

    An order counts once per seller, however many items it has. A handover is
    late when the carrier gets the order after the earliest limit of this
    seller's items. A measure that no order of the seller has is NULL.
    """
    handed, delivered, estimated = (
        F.col(f"order_{c}") for c in ("delivered_carrier_date", "delivered_customer_date", "estimated_delivery_date")
    )
    o = window.orders(orders).select("order_id", handed, (delivered > estimated).alias("late_delivery"))
    parts = items.where(F.col("seller_id").isNotNull()).groupBy("order_id", "seller_id").agg(
        F.sum("price").alias("price"), F.min("shipping_limit_date").alias("limit")
    )
    rows = o.join(parts, "order_id").join(review_weights(reviews), "order_id", "left")
    late_handover = handed > F.col("limit")
    rated = rows.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("price").cast("double").alias("seller_revenue"),
        F.try_divide(100.0 * F.count_if(late_handover), F.count(late_handover)).alias("late_handover_pct"),
        F.try_divide(100.0 * F.count_if("late_delivery"), F.count("late_delivery")).alias("late_delivery_pct"),
        F.try_divide(F.sum("score_sum").cast("double"), F.sum("score_rows")).alias("avg_review_score"),
    )
    return rated.join(sellers.select("seller_id", "seller_state"), "seller_id", "left").select(
        "seller_id", "seller_state", "total_orders", "seller_revenue", "late_handover_pct", "late_delivery_pct", "avg_review_score"
    )
