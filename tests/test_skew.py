"""Results stay exact when a few keys hold a large share of the rows.

The tables are derived from the sf0.01 set by Spark: one seller takes a third
of all item rows, one person a third of all buyer ids, and one order row is
repeated thousands of times. Adaptive execution is told to treat even small
partitions as skewed, so the split-join paths run. Every report is compared
with its DuckDB reference SQL over the same derived tables.
"""

from __future__ import annotations

import pytest
from compare import compare, duck_connection
from pyspark.sql import functions as F

from rawdata import data_root

from ledgerline import jobs
from ledgerline.plans import cohorts_sql, dashboard_sql, reports_sql, rfm_sql
from ledgerline.sources.raw import read_raw
from ledgerline.sources.schemas import RAW_SCHEMAS, RAW_TABLES

HOT_COPIES = 3000

CASES = {
    "top_sellers": (jobs.top_sellers, reports_sql.TOP_SELLERS_SQL),
    "orders_fact": (jobs.orders_fact, dashboard_sql.ORDERS_FACT_SQL),
    "revenue_by_category": (jobs.revenue_by_category, dashboard_sql.REVENUE_BY_CATEGORY_SQL),
    "kpi_summary": (jobs.kpi_summary, dashboard_sql.KPI_SUMMARY_SQL),
    "repeat_purchase_rate": (jobs.repeat_purchase_rate, reports_sql.REPEAT_PURCHASE_RATE_SQL),
    "top_customers": (jobs.top_customers, reports_sql.TOP_CUSTOMERS_SQL),
    "cohort_counts": (jobs.cohort_counts, cohorts_sql.COHORT_COUNTS_SQL),
    "rfm_segments": (jobs.rfm_segments, rfm_sql.RFM_SEGMENTS_SQL),
    "monthly_revenue": (jobs.monthly_revenue, dashboard_sql.MONTHLY_REVENUE_SQL),
}


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    src = f"{data_root()}/sf0.01"
    out = str(tmp_path_factory.mktemp("skewed"))
    tables = {t: read_raw(spark, src, t) for t in RAW_TABLES}

    items = tables["order_items"]
    hot_seller = items.select("seller_id").where(F.col("seller_id").isNotNull()).first()[0]
    items = items.withColumn(
        "seller_id", F.when(F.col("_source_row") % 3 == 0, F.lit(hot_seller)).otherwise(F.col("seller_id"))
    )

    buyers = tables["buyers"]
    hot_person = buyers.select("customer_unique_id").where(F.col("customer_unique_id").isNotNull()).first()[0]
    buyers = buyers.withColumn(
        "customer_unique_id",
        F.when(F.col("_source_row") % 3 == 1, F.lit(hot_person)).otherwise(F.col("customer_unique_id")),
    )

    orders = tables["order_headers"]
    first = orders.where(F.col("_source_row") == 0)
    copies = first.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(HOT_COPIES - 1)))).select(
        *[F.col(c) for c in RAW_SCHEMAS["order_headers"].fieldNames()],
        F.col("_source_file"),
        (F.col("_source_row") + 1_000_000 + F.col("_copy")).alias("_source_row"),
    )
    orders = orders.unionByName(copies)

    derived = {**tables, "order_items": items, "buyers": buyers, "order_headers": orders}
    for name, df in derived.items():
        cols = RAW_SCHEMAS[name].fieldNames()
        order_cols = [c for c in ("_source_file", "_source_row") if c in df.columns]
        ordered = df.repartition(1).sortWithinPartitions(*order_cols) if order_cols else df.repartition(1)
        ordered.select(*cols).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.fixture()
def skew_settings(spark):
    keys = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    before = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("name", sorted(CASES))
def test_skewed_keys_give_exact_results(spark, skewed, skew_settings, name):
    job, sql = CASES[name]
    problems = compare(job(spark, skewed), duck_connection(skewed), sql)
    assert not problems, "\n".join(problems)
