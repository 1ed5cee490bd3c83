"""Every deterministic query against its DuckDB reference SQL.

Runs on the sf0.01 tables and on the small "odd" copy, which holds NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest
from compare import compare, duck_connection

from rawdata import data_root

from ledgerline import jobs
from ledgerline.operators import cleaning_sql, quality_sql
from ledgerline.operators.quality import DataQualityError
from ledgerline.plans import cohorts_sql, dashboard_sql, reports_sql, rfm_sql

CASES = {
    "cohort_assign": (jobs.cohort_assign, cohorts_sql.COHORT_ASSIGN_SQL),
    "cohort_counts": (jobs.cohort_counts, cohorts_sql.COHORT_COUNTS_SQL),
    "cohort_matrix": (jobs.cohort_matrix, cohorts_sql.COHORT_MATRIX_SQL),
    "cohort_retention": (jobs.cohort_retention, cohorts_sql.COHORT_RETENTION_SQL),
    "retention_summary": (jobs.retention_summary, cohorts_sql.RETENTION_SUMMARY_SQL),
    "orders_fact": (jobs.orders_fact, dashboard_sql.ORDERS_FACT_SQL),
    "orders_fact_order_grain": (jobs.orders_fact_order_grain, dashboard_sql.ORDERS_FACT_ORDER_GRAIN_SQL),
    "monthly_revenue": (jobs.monthly_revenue, dashboard_sql.MONTHLY_REVENUE_SQL),
    "revenue_by_state": (jobs.revenue_by_state, dashboard_sql.REVENUE_BY_STATE_SQL),
    "revenue_by_category": (jobs.revenue_by_category, dashboard_sql.REVENUE_BY_CATEGORY_SQL),
    "delivery_review_summary": (jobs.delivery_review_summary, dashboard_sql.DELIVERY_REVIEW_SUMMARY_SQL),
    "kpi_summary": (jobs.kpi_summary, dashboard_sql.KPI_SUMMARY_SQL),
    "kpi_summary_order_grain": (jobs.kpi_summary_order_grain, dashboard_sql.KPI_SUMMARY_ORDER_GRAIN_SQL),
    "dashboard_export": (jobs.dashboard_export, dashboard_sql.DASHBOARD_EXPORT_SQL),
    "avg_delivery_days": (jobs.avg_delivery_days, dashboard_sql.AVG_DELIVERY_DAYS_SQL),
    "delivery_days_by_state": (jobs.delivery_days_by_state, dashboard_sql.DELIVERY_DAYS_BY_STATE_SQL),
    "review_by_delivery_delay": (jobs.review_by_delivery_delay, dashboard_sql.REVIEW_BY_DELIVERY_DELAY_SQL),
    "on_time_rate_by_state": (jobs.on_time_rate_by_state, dashboard_sql.ON_TIME_RATE_BY_STATE_SQL),
    "review_score_by_category": (jobs.review_score_by_category, dashboard_sql.REVIEW_SCORE_BY_CATEGORY_SQL),
    "eda_monthly_revenue": (jobs.eda_monthly_revenue, reports_sql.EDA_MONTHLY_REVENUE_SQL),
    "eda_top_states": (jobs.eda_top_states, reports_sql.EDA_TOP_STATES_SQL),
    "eda_top_categories": (jobs.eda_top_categories, reports_sql.EDA_TOP_CATEGORIES_SQL),
    "raw_profile": (jobs.raw_profile, quality_sql.RAW_PROFILE_SQL),
    "null_profile": (jobs.null_profile, quality_sql.NULL_PROFILE_SQL),
    "clean_orders": (jobs.clean_orders, cleaning_sql.CLEAN_ORDERS_SQL),
    "clean_order_items": (jobs.clean_order_items, cleaning_sql.CLEAN_ORDER_ITEMS_SQL),
    "clean_products": (jobs.clean_products, cleaning_sql.CLEAN_PRODUCTS_SQL),
    "clean_reviews": (jobs.clean_reviews, cleaning_sql.CLEAN_REVIEWS_SQL),
    "clean_sellers": (jobs.clean_sellers, cleaning_sql.CLEAN_SELLERS_SQL),
    "clean_customers": (jobs.clean_customers, cleaning_sql.CLEAN_CUSTOMERS_SQL),
    "clean_translation": (jobs.clean_translation, cleaning_sql.CLEAN_TRANSLATION_SQL),
    "clean_geolocation": (jobs.clean_geolocation, cleaning_sql.CLEAN_GEOLOCATION_SQL),
    "warehouse_load": (jobs.warehouse_load, quality_sql.WAREHOUSE_LOAD_SQL),
    "foreign_key_orphans": (jobs.foreign_key_orphans, quality_sql.FOREIGN_KEY_ORPHANS_SQL),
    "column_type_violations": (jobs.column_type_violations, quality_sql.COLUMN_TYPE_VIOLATIONS_SQL),
    "dedup_audit": (jobs.dedup_audit, quality_sql.DEDUP_AUDIT_SQL),
    "status_value_counts": (jobs.status_value_counts, quality_sql.STATUS_VALUE_COUNTS_SQL),
    "order_values": (jobs.order_values, rfm_sql.ORDER_VALUES_SQL),
    "rfm_metrics": (jobs.rfm_metrics, rfm_sql.RFM_METRICS_SQL),
    "rfm_scores": (jobs.rfm_scores, rfm_sql.RFM_SCORES_SQL),
    "rfm_score_distribution": (jobs.rfm_score_distribution, rfm_sql.RFM_SCORE_DISTRIBUTION_SQL),
    "rfm_segments": (jobs.rfm_segments, rfm_sql.RFM_SEGMENTS_SQL),
    "rfm_segment_summary": (jobs.rfm_segment_summary, rfm_sql.RFM_SEGMENT_SUMMARY_SQL),
    "rfm_segment_ranking": (jobs.rfm_segment_ranking, rfm_sql.RFM_SEGMENT_RANKING_SQL),
    "rfm_trim_outliers": (jobs.rfm_trim_outliers, rfm_sql.RFM_TRIM_OUTLIERS_SQL),
    "rfm_insights": (jobs.rfm_insights, rfm_sql.RFM_INSIGHTS_SQL),
    "rfm_metrics_describe": (jobs.rfm_metrics_describe, rfm_sql.RFM_METRICS_DESCRIBE_SQL),
    "rfm_extract_profile": (jobs.rfm_extract_profile, rfm_sql.RFM_EXTRACT_PROFILE_SQL),
    "rfm_export": (jobs.rfm_export, rfm_sql.RFM_EXPORT_SQL),
    "revenue_overview": (jobs.revenue_overview, reports_sql.REVENUE_OVERVIEW_SQL),
    "monthly_revenue_trend": (jobs.monthly_revenue_trend, reports_sql.MONTHLY_REVENUE_TREND_SQL),
    "state_revenue": (jobs.state_revenue, reports_sql.STATE_REVENUE_SQL),
    "top_categories": (jobs.top_categories, reports_sql.TOP_CATEGORIES_SQL),
    "review_distribution": (jobs.review_distribution, reports_sql.REVIEW_DISTRIBUTION_SQL),
    "review_by_delivery_status": (jobs.review_by_delivery_status, reports_sql.REVIEW_BY_DELIVERY_STATUS_SQL),
    "repeat_purchase_rate": (jobs.repeat_purchase_rate, reports_sql.REPEAT_PURCHASE_RATE_SQL),
    "top_customers": (jobs.top_customers, reports_sql.TOP_CUSTOMERS_SQL),
    "top_sellers": (jobs.top_sellers, reports_sql.TOP_SELLERS_SQL),
    "mom_revenue_growth": (jobs.mom_revenue_growth, reports_sql.MOM_REVENUE_GROWTH_SQL),
    "payment_type_summary": (jobs.payment_type_summary, reports_sql.PAYMENT_TYPE_SUMMARY_SQL),
}

# Queries whose row order is part of the result.
ORDERED = {
    "monthly_revenue",
    "revenue_by_state",
    "revenue_by_category",
    "delivery_review_summary",
    "eda_monthly_revenue",
    "eda_top_states",
    "eda_top_categories",
    "status_value_counts",
    "rfm_segment_summary",
    "monthly_revenue_trend",
    "state_revenue",
    "top_categories",
    "review_distribution",
    "top_customers",
    "top_sellers",
    "mom_revenue_growth",
    "payment_type_summary",
    "on_time_rate_by_state",
    "review_score_by_category",
}

# The odd tables break rules that these jobs must refuse.
REFUSED_ON_ODD = {"clean_reviews", "warehouse_load"}

_connections: dict[str, object] = {}


def _duck(folder: str):
    if folder not in _connections:
        _connections[folder] = duck_connection(folder)
    return _connections[folder]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, scale):
    folder = f"{data_root()}/{scale}"
    job, sql = CASES[name]
    if scale == "odd" and name in REFUSED_ON_ODD:
        with pytest.raises(DataQualityError):
            job(spark, folder).collect()
        return
    problems = compare(job(spark, folder), _duck(folder), sql, ordered=name in ORDERED)
    assert not problems, "\n".join(problems)
