"""One job per report: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the nine raw marketplace tables as Parquet
(``order_headers.parquet``, ``order_items.parquet``, ...). Report jobs return
a lazy DataFrame; nothing runs until the caller acts on it. Cleaning and
export jobs also write: they put their output in a fresh folder under the
session's ``spark.checkpoint.dir`` (or ``out_dir`` when given), check the
rules that must stop them, and return the written table read back, which
also cuts the lineage for whatever comes next.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import cleaning, quality
from ledgerline.plans import approx, cohorts, dashboard, fulfilment, geography, lateness, marketing, reports, rfm, sellers
from ledgerline.session import materialize, new_run_folder
from ledgerline.sources import csv as csv_io
from ledgerline.sources import warehouse
from ledgerline.sources.marketplace import Marketplace
from ledgerline.sources.raw import FILE_ORDER, read_delivered, read_raw
from ledgerline.sources.schemas import RAW_TABLES

log = logging.getLogger("ledgerline")


# Reports over all time ------------------------------------------------------


def revenue_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    return reports.revenue_overview(m.orders, m.items)


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    return reports.monthly_revenue_trend(m.orders, m.items)


def state_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    return reports.state_revenue(m.orders, m.customers, m.items)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    return reports.top_categories(m.orders, m.items, m.products, m.translation)


def review_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    return reports.review_distribution(m.reviews)


def review_by_delivery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    return reports.review_by_delivery_status(m.orders, m.reviews)


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    return reports.repeat_purchase_rate(m.orders, m.customers)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    return reports.top_customers(m.orders, m.customers, m.items)


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    return reports.top_sellers(m.orders, m.items, m.sellers)


def mom_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    return reports.mom_revenue_growth(m.orders, m.items)


def eda_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    return reports.eda_monthly_revenue(m.orders, m.items)


def eda_top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    return reports.eda_top_states(m.orders, m.customers, m.items)


def eda_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    return reports.eda_top_categories(m.items, m.products, m.translation)


def payment_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    return reports.payment_type_summary(m.orders, m.payments)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    return reports.payment_reconciliation(m.orders, m.items, m.payments)


# Operations and marketing ------------------------------------------------------


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    return sellers.seller_scorecard(m.orders, m.items, m.sellers, m.reviews)


def customer_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    return geography.customer_geography(m.customers, m.geolocation)


def delivery_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    return geography.delivery_by_distance(m.orders, m.items, m.customers, m.sellers, m.geolocation)


def late_delivery_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    return lateness.late_delivery_risk(m.orders, m.items, m.customers, m.products, m.sellers, m.geolocation)


def fulfilment_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return fulfilment.fulfilment_stage_times(Marketplace(spark, data_dir).orders)


def overdue_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    return fulfilment.overdue_orders(m.orders, m.items, m.customers)


def _category_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    return marketing.category_purchases(m.orders, m.customers, m.items, m.products, m.translation)


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return marketing.category_affinity(_category_purchases(spark, data_dir))


def campaign_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return marketing.campaign_list(rfm_segments(spark, data_dir), _category_purchases(spark, data_dir))


def review_complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return marketing.review_complaint_words(Marketplace(spark, data_dir).reviews)


# Warehouse updates -----------------------------------------------------------


def upsert_orders(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Bring the orders table ``table`` up to date with delivered raw orders; the last row of an order counts."""
    latest = [F.col(c).desc() for c in FILE_ORDER]
    return warehouse.upsert_table(spark, cleaning.clean_orders(read_raw(spark, data_dir, "order_headers"), order_by=latest), table, ["order_id"])


# Dashboard tables -----------------------------------------------------------


def orders_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    return dashboard.orders_fact(m.orders, m.customers, m.items, m.products, m.translation, m.sellers, m.reviews)


def orders_fact_order_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    return dashboard.orders_fact_order_grain(
        m.orders, m.customers, m.items, m.products, m.translation, m.sellers, m.reviews
    )


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    return dashboard.monthly_revenue(m.orders, m.customers, m.items)


def revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    return dashboard.revenue_by_state(m.orders, m.customers, m.items)


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    return dashboard.revenue_by_category(m.orders, m.items, m.products, m.translation, m.reviews)


def delivery_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    return dashboard.delivery_review_summary(m.orders, m.items, m.reviews)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    return dashboard.kpi_summary(m.orders, m.customers, m.items, m.reviews)


def kpi_summary_order_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    return dashboard.kpi_summary_order_grain(m.orders, m.customers, m.items, m.reviews)


def avg_delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    return dashboard.avg_delivery_days(m.orders)


def delivery_days_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    return dashboard.delivery_days_by_state(m.orders, m.customers)


def review_by_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    return dashboard.review_by_delivery_delay(m.orders, m.reviews)


def review_score_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    return dashboard.review_score_by_category(m.orders, m.items, m.products, m.translation, m.reviews)


def on_time_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    return dashboard.on_time_rate_by_state(m.orders, m.customers, m.reviews)


DASHBOARD_FILES = (
    "orders_fact.csv",
    "monthly_revenue.csv",
    "revenue_by_state.csv",
    "revenue_by_category.csv",
    "delivery_review_summary.csv",
    "kpi_summary.csv",
)


def stage_dashboard_inputs(spark: SparkSession, data_dir: str, folder: str) -> dict[str, DataFrame]:
    """Clean the inputs of the dashboard once and write the part its tables use.

    The scope orders (delivered, inside the window) are written first; their
    items, reviews and customers are then cut to the scope with semi joins
    against the written orders, and written alongside the small dimensions.
    Every dashboard table computed from these gives the same rows as from
    the raw tables, while the cleaning shuffles run once instead of once per
    table. ``order_rows`` joins the orders with all that four of the tables
    need, so that they share these joins as well.
    """
    m = Marketplace(spark, data_dir)
    times = ("order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date")
    orders = dashboard.DEFAULT_WINDOW.orders(m.orders).select("order_id", "customer_id", "order_status", *times)
    scope = materialize(orders, "dashboard_scope")
    order_ids = scope.select("order_id")
    items = m.items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
    customers = m.customers.select("customer_id", "customer_unique_id", "customer_city", "customer_state")
    parts = {
        "items": items.join(order_ids, "order_id", "left_semi"),
        "reviews": m.reviews.select("order_id", "review_score").join(order_ids, "order_id", "left_semi"),
        "customers": customers.join(scope.select("customer_id"), "customer_id", "left_semi"),
        "products": m.products.select("product_id", "product_category_name"),
        "sellers": m.sellers.select("seller_id", "seller_city", "seller_state"),
        "translation": m.translation,
    }
    with ThreadPoolExecutor(max_workers=len(parts)) as pool:
        for f in [pool.submit(df.write.parquet, f"{folder}/{name}") for name, df in parts.items()]:
            f.result()
    staged = {name: spark.read.parquet(f"{folder}/{name}") for name in parts}
    staged["orders"] = scope
    rows = dashboard.order_rows(scope, staged["customers"], staged["items"], staged["reviews"])
    staged["order_rows"] = materialize(rows, "dashboard_orders")
    return staged


def dashboard_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, replace: bool = False
) -> DataFrame:
    """Write the six dashboard tables as headered CSV and report rows per file.

    The inputs are cleaned and cut to the dashboard scope once
    (``stage_dashboard_inputs``); the six files are then independent Spark
    jobs over the staged tables, submitted together from a small thread pool
    so that their stages share the cluster. Without ``out_dir`` the files go
    to a fresh folder; with it, earlier files there are replaced only when
    ``replace`` is set.
    """
    folder = out_dir or new_run_folder(spark, "dashboard_export")
    t = stage_dashboard_inputs(spark, data_dir, new_run_folder(spark, "dashboard_inputs"))
    sold = dashboard.sold_to_customers(t["order_rows"])
    tables = {
        "orders_fact.csv": dashboard.orders_fact(
            t["orders"], t["customers"], t["items"], t["products"], t["translation"], t["sellers"], t["reviews"]
        ),
        "monthly_revenue.csv": dashboard.revenue_of_months(sold),
        "revenue_by_state.csv": dashboard.revenue_of_states(sold),
        "revenue_by_category.csv": dashboard.revenue_by_category(
            t["orders"], t["items"], t["products"], t["translation"], t["reviews"]
        ),
        "delivery_review_summary.csv": dashboard.summary_of_deliveries(t["order_rows"].where("item_rows is not null")),
        "kpi_summary.csv": dashboard.kpis_of_orders(t["order_rows"]),
    }
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        # Every table but the fact table is bounded (months, states,
        # categories, statuses, one KPI row) and is written as one file.
        counts = {
            name: pool.submit(csv_io.export_csv, df, f"{folder}/{name}", name != "orders_fact.csv", replace)
            for name, df in tables.items()
        }
        written = [(name, counts[name].result()) for name in DASHBOARD_FILES]
    log.info("dashboard tables written to %s: %s", folder, written)
    return spark.createDataFrame(written, "file_name string, rows bigint")


# Cohorts --------------------------------------------------------------------


def cohort_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    return cohorts.cohort_assign(m.orders, m.customers)


def cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_counts(cohort_assign(spark, data_dir))


def cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_matrix(cohort_counts(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_retention(cohort_counts(spark, data_dir))


def retention_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.retention_heatmap(cohort_retention(spark, data_dir))


def retention_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.retention_summary(cohort_retention(spark, data_dir))


# RFM ------------------------------------------------------------------------


def _order_values_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    return rfm.order_values_exact(m.orders, m.customers, m.items)


def order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.order_values(_order_values_exact(spark, data_dir))


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_metrics(_order_values_exact(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_scores(rfm_metrics(spark, data_dir))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_segments(rfm_scores(spark, data_dir))


def rfm_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_score_distribution(rfm_scores(spark, data_dir))


def rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_segment_summary(rfm_segments(spark, data_dir))


def rfm_segment_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_segment_ranking(rfm_segment_summary(spark, data_dir))


def rfm_trim_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_trim_outliers(rfm_segments(spark, data_dir))


def rfm_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_insights(rfm_segment_summary(spark, data_dir))


def rfm_metrics_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_metrics_describe(rfm_metrics(spark, data_dir))


def rfm_combined_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.describe_numeric(rfm_scores(spark, data_dir), ["rfm_combined"]).drop("metric")


def rfm_extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_extract_profile(order_values(spark, data_dir))


RFM_SEGMENT_COLUMNS = [
    "customer_unique_id",
    "last_purchase_date",
    "recency",
    "frequency",
    "monetary",
    "R_score",
    "F_score",
    "M_score",
    "rfm_score",
    "rfm_combined",
    "segment",
]


def rfm_export(spark: SparkSession, data_dir: str, out_dir: str | None = None, replace: bool = False) -> DataFrame:
    """Write the per-person RFM table and the segment summary as CSV; report rows per file.

    Both files read the per-person metrics that scoring already wrote out,
    so neither recomputes the order values. Without ``out_dir`` the files go
    to a fresh folder; with it, earlier files are replaced only when
    ``replace`` is set.
    """
    folder = out_dir or new_run_folder(spark, "rfm_export")
    segments = rfm_segments(spark, data_dir).select(*RFM_SEGMENT_COLUMNS)
    written = [
        ("rfm_segments.csv", csv_io.export_csv(segments, f"{folder}/rfm_segments.csv", replace=replace)),
        (
            "rfm_segment_summary.csv",
            csv_io.export_csv(
                rfm.rfm_segment_summary(segments), f"{folder}/rfm_segment_summary.csv", True, replace
            ),
        ),
    ]
    log.info("RFM tables written to %s: %s", folder, written)
    return spark.createDataFrame(written, "file_name string, rows bigint")


# Approximate variants -------------------------------------------------------


def monthly_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    # Whether an order has items does not depend on how repeated items are cleaned.
    return approx.monthly_customers_approx(m.orders, m.customers, read_raw(spark, data_dir, "order_items"))


def rfm_monetary_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.monetary_quantiles_approx(rfm_metrics(spark, data_dir))


def delivery_days_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    return approx.delivery_days_quantiles_approx(m.orders, m.customers)


# Profiles and checks of the raw tables ---------------------------------------


def _raw_tables(spark: SparkSession, data_dir: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    return {name: read_raw(spark, data_dir, name, with_order=False) for name in names}


def raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and surplus key rows of the nine raw tables; fails on a missing table."""
    return quality.table_profile(_raw_tables(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_profile(_raw_tables(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of the nine raw tables as delivered; fails on a missing table."""
    return quality.column_profile({name: read_delivered(spark, data_dir, name) for name in RAW_TABLES})


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.foreign_key_orphans(_raw_tables(spark, data_dir))


def column_type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    names = [n for n in RAW_TABLES if n != "category_translation"]
    return quality.column_type_violations(_raw_tables(spark, data_dir, names))


DEDUPLICATED = {
    "order_headers": "orders",
    "order_items": "items",
    "products": "products",
    "sellers": "sellers",
    "buyers": "customers",
    "order_reviews": "reviews",
}


def dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    before = {name: m.raw(name, with_order=False) for name in DEDUPLICATED}
    after = {name: getattr(m, attr) for name, attr in DEDUPLICATED.items()}
    return quality.dedup_audit(before, after)


def status_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    return quality.value_counts(m.orders, "order_status", "orders")


# Cleaning jobs ---------------------------------------------------------------


def _write_clean(
    spark: SparkSession,
    raw: DataFrame,
    clean: Callable[[DataFrame], DataFrame],
    label: str,
    out_dir: str | None,
    post_checks: Callable[[DataFrame], DataFrame] | None = None,
    extra_metrics: tuple = (),
    report: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Clean, check, write and read back a table, and write a report of its counts next to it.

    The report lies in the table's folder name plus ``-report`` and has the
    columns measure, value and n: rows read, kept and dropped as repeats,
    ``extra_metrics``, and what ``report`` finds in the written table. Row
    counts ride along the write as observed metrics, so they cost no extra
    pass. Checks that must hold after cleaning run on a persisted copy, which
    the write then reuses.
    """
    path = (out_dir or new_run_folder(spark, label)).rstrip("/")
    before, after = Observation(f"{label}_raw"), Observation(f"{label}_clean")
    data = clean(raw.observe(before, F.count(F.lit(1)).alias("rows")))
    if post_checks is not None:
        data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if post_checks is not None:
            quality.enforce(post_checks(data))
        flag_cols = [c for c in data.columns if c.startswith("_")]
        metrics = [F.count(F.lit(1)).alias("rows"), *extra_metrics]
        data.observe(after, *metrics).drop(*flag_cols).write.parquet(path)
    finally:
        if post_checks is not None:
            data.unpersist()
    read, kept = before.get.get("rows"), after.get
    dropped = None if read is None else read - kept["rows"]
    log.info("%s written to %s: %s rows read, %s kept, %s dropped as repeats", label, path, read, kept["rows"], dropped)
    written = spark.read.parquet(path)
    counts = {"rows read": read, "rows kept": kept["rows"], "rows dropped": dropped}
    counts |= {name: n for name, n in kept.items() if name != "rows"}
    rows = spark.createDataFrame([(measure, None, n) for measure, n in counts.items()], "measure string, value string, n long")
    (rows.union(report(written)) if report else rows).write.parquet(f"{path}-report")
    return written


def clean_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw orders and write them; fails on a NULL order_id."""
    raw = read_raw(spark, data_dir, "order_headers")
    quality.enforce(quality.check_not_null(raw, "order_headers", ["order_id"]))
    blanked = F.count_if(F.col(cleaning.BLANKED_FLAG)).alias("deliveries blanked")

    def statuses(out: DataFrame) -> DataFrame:
        return quality.value_counts(out, "order_status", "orders").select(F.lit("orders per status"), "order_status", "orders")

    return _write_clean(
        spark,
        raw,
        lambda df: cleaning.clean_orders(df, keep_flag=True),
        "clean_orders",
        out_dir,
        extra_metrics=(blanked,),
        report=statuses,
    )


def clean_order_items(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw items and write them; fails on a NULL key part or negative money."""
    raw = read_raw(spark, data_dir, "order_items")
    quality.enforce(quality.check_not_null(raw, "order_items", ["order_id", "order_item_id"]))

    def money(df: DataFrame) -> DataFrame:
        return quality.check_non_negative(df, "order_items", ["price", "freight_value"])

    return _write_clean(spark, raw, cleaning.clean_order_items, "clean_order_items", out_dir, post_checks=money)


def clean_products(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw products and write them; fails on a NULL product_id."""
    raw = read_raw(spark, data_dir, "products")
    quality.enforce(quality.check_not_null(raw, "products", ["product_id"]))

    def nulls(out: DataFrame) -> DataFrame:
        return quality.null_profile({"products": out}).select(F.lit("NULLs left"), "column_name", "null_count")

    return _write_clean(spark, raw, cleaning.clean_products, "clean_products", out_dir, report=nulls)


def clean_reviews(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw reviews and write them; fails on a bad score or a NULL order_id."""
    raw = read_raw(spark, data_dir, "order_reviews", with_order=False)
    quality.enforce(
        quality.combine_reports(
            [
                quality.check_range(raw, "order_reviews", "review_score", 1, 5),
                quality.check_not_null(raw, "order_reviews", ["order_id"]),
            ]
        )
    )

    def shared_ids(out: DataFrame) -> DataFrame:
        repeated = out.groupBy("review_id").count().where("count > 1")
        return repeated.agg(F.count("*").alias("n")).select(F.lit("review ids on several rows"), F.lit(None).cast("string"), "n")

    return _write_clean(spark, raw, cleaning.clean_reviews, "clean_reviews", out_dir, report=shared_ids)


def clean_sellers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw sellers and write them; fails on a NULL seller_id."""
    raw = read_raw(spark, data_dir, "sellers")
    quality.enforce(quality.check_not_null(raw, "sellers", ["seller_id"]))
    return _write_clean(spark, raw, cleaning.clean_sellers, "clean_sellers", out_dir)


def clean_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw buyers and write them; fails on a NULL customer_id."""
    raw = read_raw(spark, data_dir, "buyers")
    quality.enforce(quality.check_not_null(raw, "buyers", ["customer_id"]))
    return _write_clean(spark, raw, cleaning.clean_customers, "clean_customers", out_dir)


def clean_translation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the category translation and write it."""
    raw = read_raw(spark, data_dir, "category_translation", with_order=False)
    return _write_clean(spark, raw, cleaning.clean_translation, "clean_translation", out_dir)


def clean_geolocation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the geolocation rows and write them; every row is kept."""
    raw = read_raw(spark, data_dir, "geolocation", with_order=False)
    return _write_clean(spark, raw, cleaning.clean_geolocation, "clean_geolocation", out_dir)


# Warehouse -------------------------------------------------------------------


def warehouse_load(
    spark: SparkSession, data_dir: str, database: str | None = None, location: str | None = None
) -> DataFrame:
    """Clean, check and load the nine warehouse tables; report rows per table."""
    m = Marketplace(spark, data_dir)
    cleaned = {
        "customers": m.customers,
        "sellers": m.sellers,
        "products": m.products,
        "category_translation": m.translation,
        "geolocation": m.geolocation,
        "orders": m.orders,
        "order_items": m.items.drop("total_item_value"),
        "order_payments": m.payments,
        "order_reviews": warehouse.empty_comments_as_null(m.reviews),
    }
    return warehouse.load_warehouse(spark, cleaned, database=database, location=location)
