"""Approximate variants for fast refreshes at scale.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) and
quantiles use mergeable summaries (``percentile_approx``). Both aggregate
map-side into fixed-size buffers, so memory per task does not grow with the
data and no distinct-value shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import fractional_days, month_start
from ledgerline.plans.dashboard import DEFAULT_WINDOW, AnalysisWindow

# Relative standard deviation asked of the distinct-count sketches. Spark
# turns 0.0125 into 2^13 registers, a standard error of about 1.15%, so a 5%
# miss is about four standard errors; below a few thousand distinct values
# per group the sketch counts almost exactly. A smaller value doubles the
# registers (and the merge cost) for little gain.
DISTINCT_RSD = 0.0125

# Accuracy of the quantile summaries: rank error at most 1/accuracy of the
# rows, far below the 1% allowed.
QUANTILE_ACCURACY = 10000

MONETARY_QUANTILES = (0.2, 0.4, 0.6, 0.8, 0.99)


def monthly_customers_approx(
    orders: DataFrame, customers: DataFrame, items: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Approximate distinct orders and persons per purchase month of the dashboard scope."""
    c = customers.select("customer_id", "customer_unique_id")
    with_items = window.orders(orders).join(items.select("order_id"), "order_id", "left_semi")
    rows = with_items.join(c, "customer_id")
    return (
        rows.groupBy(month_start("order_purchase_timestamp").alias("order_month"))
        .agg(
            F.approx_count_distinct("order_id", DISTINCT_RSD).alias("approx_orders"),
            F.approx_count_distinct("customer_unique_id", DISTINCT_RSD).alias("approx_customers"),
        )
        .orderBy("order_month")
    )


def monetary_quantiles_approx(metrics: DataFrame, quantiles=MONETARY_QUANTILES) -> DataFrame:
    """Approximate quantiles of per-person monetary value, one row per quantile."""
    q = metrics.agg(
        F.percentile_approx("monetary", list(quantiles), QUANTILE_ACCURACY).alias("values")
    )
    spark = metrics.sparkSession
    levels = spark.createDataFrame([(i, float(v)) for i, v in enumerate(quantiles)], "i int, q double")
    picked = q.select(F.posexplode("values").alias("i", "monetary"))
    return levels.join(picked, "i").select("q", F.col("monetary").cast("double")).orderBy("q")


def delivery_days_quantiles_approx(
    orders: DataFrame, customers: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Per customer state: delivered orders and approximate median and 90th percentile delivery days."""
    days = fractional_days("order_purchase_timestamp", "order_delivered_customer_date")
    c = customers.select("customer_id", "customer_state")
    rows = (
        window.orders(orders)
        .where(F.col("order_delivered_customer_date").isNotNull())
        .join(c, "customer_id")
        .select("customer_state", days.alias("days"))
    )
    g = rows.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("days", [0.5, 0.9], QUANTILE_ACCURACY).alias("p"),
    )
    return g.select(
        "customer_state",
        "orders",
        F.col("p")[0].cast("double").alias("p50"),
        F.col("p")[1].cast("double").alias("p90"),
    )
