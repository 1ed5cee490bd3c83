"""Reference SQL of the cohort retention tables, for DuckDB over the raw tables."""

from __future__ import annotations

from ledgerline.functions.sql_text import month
from ledgerline.operators.cleaning_sql import with_clean_tables
from ledgerline.plans.dashboard_sql import SCOPE_CTE

_ASSIGNED = f"""assigned AS (
  SELECT customer_unique_id, order_id, order_purchase_timestamp, order_month,
         min(order_month) OVER (PARTITION BY customer_unique_id) AS cohort_month
  FROM (
    SELECT c.customer_unique_id, o.order_id, o.order_purchase_timestamp,
           {month('o.order_purchase_timestamp')} AS order_month
    FROM scope o JOIN clean_customers c ON o.customer_id = c.customer_id
    WHERE c.customer_unique_id IS NOT NULL
  )
), cohort_rows AS (
  SELECT *, CAST(12 * (year(order_month) - year(cohort_month)) + month(order_month) - month(cohort_month) + 1
                 AS INTEGER) AS cohort_index
  FROM assigned
), counts AS (
  SELECT cohort_month, cohort_index, count(DISTINCT customer_unique_id) AS customers
  FROM cohort_rows GROUP BY 1, 2
), retention AS (
  SELECT cohort_month, strftime(cohort_month, '%b %Y') AS cohort_label, cohort_index,
         100.0 * customers / max(CASE WHEN cohort_index = 1 THEN customers END) OVER (PARTITION BY cohort_month)
           AS retention_pct
  FROM counts
)"""

COHORT_ASSIGN_SQL = with_clean_tables(
    """SELECT customer_unique_id, order_id, order_purchase_timestamp, order_month, cohort_month, cohort_index
FROM cohort_rows""",
    SCOPE_CTE,
    _ASSIGNED,
)

COHORT_COUNTS_SQL = with_clean_tables(
    "SELECT cohort_month, cohort_index, customers FROM counts ORDER BY 1, 2", SCOPE_CTE, _ASSIGNED
)

_CELLS = ",\n       ".join(
    f"max(CASE WHEN cohort_index = {k} THEN customers END) AS index_{k}" for k in range(1, 21)
)
COHORT_MATRIX_SQL = with_clean_tables(
    f"SELECT cohort_month,\n       {_CELLS}\nFROM counts GROUP BY cohort_month ORDER BY cohort_month",
    SCOPE_CTE,
    _ASSIGNED,
)

COHORT_RETENTION_SQL = with_clean_tables(
    "SELECT cohort_month, cohort_label, cohort_index, retention_pct FROM retention ORDER BY 1, 3",
    SCOPE_CTE,
    _ASSIGNED,
)

RETENTION_SUMMARY_SQL = with_clean_tables(
    """SELECT avg(retention_pct) FILTER (WHERE cohort_index = 2) AS month_1_retention,
       avg(retention_pct) FILTER (WHERE cohort_index = 4) AS month_3_retention,
       avg(retention_pct) FILTER (WHERE cohort_index = 7) AS month_6_retention
FROM retention""",
    SCOPE_CTE,
    _ASSIGNED,
)
