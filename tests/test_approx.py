"""Approximate queries against brute-force counts and ranks on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from rawdata import data_root

from ledgerline import jobs
from ledgerline.functions.columns import fractional_days
from ledgerline.plans.dashboard import DEFAULT_WINDOW
from ledgerline.sources.marketplace import Marketplace


def _rank_ok(values, q, got, slack, extra=0):
    """At most q·n + slack·n + extra values lie below ``got`` and at least q·n - slack·n - extra at or below it."""
    n = len(values)
    below = sum(1 for v in values if v < got)
    at_or_below = sum(1 for v in values if v <= got)
    return below <= q * n + slack * n + extra and at_or_below >= q * n - slack * n - extra


def test_monthly_distinct_counts_within_five_percent(spark):
    folder = f"{data_root()}/sf0.01"
    exact = {r["order_month"]: r for r in jobs.monthly_revenue(spark, folder).collect()}
    approx = jobs.monthly_customers_approx(spark, folder).collect()
    assert {r["order_month"] for r in approx} == set(exact)
    for r in approx:
        e = exact[r["order_month"]]
        assert abs(r["approx_orders"] - e["total_orders"]) <= 0.05 * e["total_orders"]
        assert abs(r["approx_customers"] - e["total_customers"]) <= 0.05 * e["total_customers"]


def test_monetary_quantiles_within_rank_error(spark):
    folder = f"{data_root()}/sf0.01"
    values = [r[0] for r in jobs.rfm_metrics(spark, folder).select("monetary").collect()]
    got = jobs.rfm_monetary_quantiles_approx(spark, folder).collect()
    assert [r["q"] for r in got] == [0.2, 0.4, 0.6, 0.8, 0.99]
    for r in got:
        assert _rank_ok(values, r["q"], r["monetary"], 0.01)


def test_delivery_day_quantiles_per_state_within_rank_error(spark):
    folder = f"{data_root()}/sf0.01"
    m = Marketplace(spark, folder)
    rows = (
        DEFAULT_WINDOW.orders(m.orders)
        .where(F.col("order_delivered_customer_date").isNotNull())
        .join(m.customers.select("customer_id", "customer_state"), "customer_id")
        .select("customer_state", fractional_days("order_purchase_timestamp", "order_delivered_customer_date"))
        .collect()
    )
    per_state: dict = {}
    for state, days in rows:
        per_state.setdefault(state, []).append(days)
    got = jobs.delivery_days_quantiles_approx(spark, folder).collect()
    assert {r["customer_state"] for r in got} == set(per_state)
    for r in got:
        values = per_state[r["customer_state"]]
        assert r["orders"] == len(values)
        assert _rank_ok(values, 0.5, r["p50"], 0.01, extra=1)
        assert _rank_ok(values, 0.9, r["p90"], 0.01, extra=1)
