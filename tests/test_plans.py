"""Checks on physical plans: no Python in the hot path, pruning, and skew-safe steps."""

from __future__ import annotations

import contextlib
import io

import pytest

from pyspark.sql import functions as F
from rawdata import data_root

from ledgerline import jobs
from ledgerline.sources.raw import read_raw
from ledgerline.operators.cleaning import clean_order_items
from ledgerline.operators.dedup import keep_first


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


REPORTS = [
    jobs.revenue_overview,
    jobs.monthly_revenue,
    jobs.revenue_by_category,
    jobs.kpi_summary,
    jobs.orders_fact,
    jobs.cohort_assign,
    jobs.top_sellers,
    jobs.delivery_review_summary,
    jobs.rfm_metrics,
]


@pytest.mark.parametrize("job", REPORTS, ids=lambda j: j.__name__)
def test_no_python_udf_in_plans(spark, job):
    text = plan_text(job(spark, f"{data_root()}/sf0.001"))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_scans_read_only_needed_columns(spark):
    text = plan_text(jobs.revenue_overview(spark, f"{data_root()}/sf0.001"))
    items_scan = [line for line in text.splitlines() if "ReadSchema" in line and "freight_value" in line]
    assert items_scan, text
    assert all("product_id" not in line and "seller_id" not in line for line in items_scan)


def test_keep_first_limits_rows_before_the_shuffle(spark):
    raw = read_raw(spark, f"{data_root()}/sf0.001", "order_headers")
    text = plan_text(keep_first(raw, ["order_id"]))
    assert "WindowGroupLimit" in text


def test_items_are_shuffled_once_for_totals_per_order(spark):
    items = clean_order_items(read_raw(spark, f"{data_root()}/sf0.001", "order_items"))
    text = plan_text(items.groupBy("order_id").agg(F.sum("total_item_value")))
    assert text.count("\nArguments: hashpartitioning(") == 1


def test_cohort_minimum_is_an_aggregate_not_a_customer_window(spark):
    text = plan_text(jobs.cohort_assign(spark, f"{data_root()}/sf0.001"))
    assert "customer_unique_id" in text
    window_lines = [line for line in text.splitlines() if line.strip().startswith("Window ") or "Window [" in line]
    assert all("customer_unique_id" not in line for line in window_lines)
