"""Cohort retention of delivered orders inside the analysis window.

A customer's cohort is the month of their first order *inside the window*
(earlier purchases are ignored). Each order gets a month index counted from
the cohort month, starting at 1. Counts per cohort and index become a matrix
and retention percentages relative to index 1.

The cohort month is a per-customer minimum computed with a grouped
aggregate and joined back, not a window over customers: a reseller holding
a large share of all orders would otherwise sit whole in one task, while
the aggregate combines map-side and the join is split by adaptive skew
handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import month_start
from ledgerline.plans.dashboard import DEFAULT_WINDOW, AnalysisWindow

def cohort_assign(
    orders: DataFrame, customers: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW
) -> DataFrame:
    """One row per scope order of a known person, with its cohort month and index."""
    c = customers.select("customer_id", "customer_unique_id")
    rows = (
        window.orders(orders)
        .join(c, "customer_id")
        .where(F.col("customer_unique_id").isNotNull())
        .select(
            "customer_unique_id",
            "order_id",
            "order_purchase_timestamp",
            month_start("order_purchase_timestamp").alias("order_month"),
        )
    )
    first = rows.groupBy("customer_unique_id").agg(F.min("order_month").alias("cohort_month"))
    months = (F.year("order_month") - F.year("cohort_month")) * 12 + (
        F.month("order_month") - F.month("cohort_month")
    )
    return rows.join(first, "customer_unique_id").select(
        "customer_unique_id",
        "order_id",
        "order_purchase_timestamp",
        "order_month",
        "cohort_month",
        (months + 1).cast("int").alias("cohort_index"),
    )


def cohort_counts(assigned: DataFrame) -> DataFrame:
    """Distinct customers per (cohort month, month index) that has orders."""
    return assigned.groupBy("cohort_month", "cohort_index").agg(
        F.count_distinct("customer_unique_id").alias("customers")
    )


def cohort_matrix(counts: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """Counts pivoted to one row per cohort and one column per month index that the window allows.

    The index values are passed explicitly, so every column exists even when
    no cohort reaches it and no pass over the data is needed to find them. An
    empty cell is NULL.
    """
    cells = [
        F.max(F.when(F.col("cohort_index") == k, F.col("customers"))).alias(f"index_{k}")
        for k in range(1, window.months() + 1)
    ]
    return counts.groupBy("cohort_month").agg(*cells).orderBy("cohort_month")


def cohort_retention(counts: DataFrame) -> DataFrame:
    """Retention percent of each cell against its cohort's index-1 customers, with a month label.

    The window is partitioned by cohort and runs over the aggregated cells
    (at most one per month index), so each partition is tiny.
    """
    first = F.max(F.when(F.col("cohort_index") == 1, F.col("customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return counts.select(
        "cohort_month",
        F.date_format("cohort_month", "MMM yyyy").alias("cohort_label"),
        "cohort_index",
        (F.col("customers") * F.lit(100.0) / first).cast("double").alias("retention_pct"),
    ).orderBy("cohort_month", "cohort_index")


def retention_heatmap(retention: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """The retention cells as a table: one row per cohort, one column per month index; NULL where nobody bought."""
    cells = [
        F.max(F.when(F.col("cohort_index") == k, F.col("retention_pct"))).alias(f"index_{k}")
        for k in range(1, window.months() + 1)
    ]
    return retention.groupBy("cohort_month", "cohort_label").agg(*cells).orderBy("cohort_month")


def retention_summary(retention: DataFrame) -> DataFrame:
    """Unweighted mean retention at indexes 2, 4 and 7 over the cohorts that reach them."""

    def at(index: int):
        return F.avg(F.when(F.col("cohort_index") == index, F.col("retention_pct")))

    return retention.agg(
        at(2).alias("month_1_retention"),
        at(4).alias("month_3_retention"),
        at(7).alias("month_6_retention"),
    )
