"""Reference SQL of the RFM tables, for DuckDB over the raw tables.

Quintile edges use ``quantile_cont`` (linear interpolation at position
``(n-1)·q``), the definition the distributed order statistics of
``ledgerline.operators.quantiles`` reproduce.
"""

from __future__ import annotations

from ledgerline.operators.cleaning_sql import with_clean_tables
from ledgerline.plans.dashboard_sql import SCOPE_CTE

_RFM = """ov AS (
  SELECT c.customer_unique_id, o.order_id, o.order_purchase_timestamp,
         sum(i.price + i.freight_value) AS value_exact
  FROM scope o JOIN clean_customers c ON o.customer_id = c.customer_id
  JOIN clean_order_items i ON o.order_id = i.order_id
  GROUP BY c.customer_unique_id, o.order_id, o.order_purchase_timestamp
), anchor AS (
  SELECT max(order_purchase_timestamp) + INTERVAL 1 DAY AS t FROM ov
), metrics AS (
  SELECT ov.customer_unique_id, max(ov.order_purchase_timestamp) AS last_purchase_date,
         CAST(trunc((epoch(any_value(anchor.t)) - epoch(max(ov.order_purchase_timestamp))) / 86400) AS INTEGER)
           AS recency,
         count(DISTINCT ov.order_id) AS frequency,
         CAST(sum(coalesce(ov.value_exact, 0)) AS DOUBLE) AS monetary
  FROM ov CROSS JOIN anchor
  WHERE ov.customer_unique_id IS NOT NULL
  GROUP BY ov.customer_unique_id
), edges AS (
  SELECT quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) AS re,
         quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS me
  FROM metrics
), scores AS (
  SELECT m.*,
         CAST(6 - (1 + (m.recency > e.re[1])::INT + (m.recency > e.re[2])::INT
                     + (m.recency > e.re[3])::INT + (m.recency > e.re[4])::INT) AS INTEGER) AS R_score,
         CAST(CASE WHEN m.frequency <= 1 THEN 1 WHEN m.frequency = 2 THEN 3
                   WHEN m.frequency = 3 THEN 4 ELSE 5 END AS INTEGER) AS F_score,
         CAST(1 + (m.monetary > e.me[1])::INT + (m.monetary > e.me[2])::INT
                + (m.monetary > e.me[3])::INT + (m.monetary > e.me[4])::INT AS INTEGER) AS M_score
  FROM metrics m CROSS JOIN edges e
), scored AS (
  SELECT *, CAST(R_score AS VARCHAR) || CAST(F_score AS VARCHAR) || CAST(M_score AS VARCHAR) AS rfm_score,
         CAST(R_score + F_score + M_score AS INTEGER) AS rfm_combined
  FROM scores
), segments AS (
  SELECT *, CASE
      WHEN R_score >= 4 AND F_score >= 3 AND M_score >= 4 THEN 'Champions'
      WHEN R_score >= 3 AND F_score >= 3 THEN 'Loyal Customers'
      WHEN R_score >= 4 AND F_score = 1 AND M_score >= 3 THEN 'Potential Loyalists'
      WHEN R_score >= 4 AND F_score = 1 THEN 'Recent Customers'
      WHEN R_score = 3 AND F_score = 1 AND M_score >= 3 THEN 'Promising'
      WHEN R_score <= 2 AND F_score >= 3 AND M_score >= 3 THEN 'Can''t Lose Them'
      WHEN R_score <= 2 AND (F_score >= 3 OR M_score >= 4) THEN 'At Risk'
      WHEN R_score = 1 AND F_score = 1 AND M_score <= 2 THEN 'Lost'
      ELSE 'Needs Attention' END AS segment
  FROM scored
), summary AS (
  SELECT segment, count(*) AS customer_count,
         avg(recency) AS avg_recency, avg(frequency) AS avg_frequency,
         CAST(sum(CAST(monetary AS DECIMAL(38,2))) AS DOUBLE) / count(*) AS avg_monetary,
         CAST(sum(CAST(monetary AS DECIMAL(38,2))) AS DOUBLE) AS total_revenue
  FROM segments GROUP BY segment
), summary_shares AS (
  SELECT *, customer_count * 100.0 / sum(customer_count) OVER () AS customer_pct,
         total_revenue * 100.0 / sum(total_revenue) OVER () AS revenue_pct
  FROM summary
)"""

_SCORED_COLUMNS = (
    "customer_unique_id, last_purchase_date, recency, frequency, monetary, "
    "R_score, F_score, M_score, rfm_score, rfm_combined"
)


def _rfm(body: str) -> str:
    return with_clean_tables(body, SCOPE_CTE, _RFM)


ORDER_VALUES_SQL = _rfm(
    "SELECT customer_unique_id, order_id, order_purchase_timestamp, CAST(value_exact AS DOUBLE) AS order_value FROM ov"
)

RFM_METRICS_SQL = _rfm("SELECT * FROM metrics")

RFM_SCORES_SQL = _rfm(f"SELECT {_SCORED_COLUMNS} FROM scored")

RFM_SEGMENTS_SQL = _rfm(f"SELECT {_SCORED_COLUMNS}, segment FROM segments")

RFM_SCORE_DISTRIBUTION_SQL = _rfm(
    """SELECT dimension, score, count(*) AS customers FROM (
  SELECT 'R_score' AS dimension, R_score AS score FROM scored
  UNION ALL SELECT 'F_score', F_score FROM scored
  UNION ALL SELECT 'M_score', M_score FROM scored
) GROUP BY 1, 2 ORDER BY 1, 2"""
)

RFM_SEGMENT_SUMMARY_SQL = _rfm(
    """SELECT segment, customer_count, avg_recency, avg_frequency, avg_monetary, total_revenue,
       customer_pct, revenue_pct
FROM summary_shares ORDER BY total_revenue DESC, segment"""
)

RFM_SEGMENT_RANKING_SQL = _rfm(
    """SELECT segment, customer_count, total_revenue,
       CAST(row_number() OVER (ORDER BY customer_count DESC, segment) AS INTEGER) AS customers_rank,
       CAST(row_number() OVER (ORDER BY total_revenue DESC, segment) AS INTEGER) AS revenue_rank
FROM summary ORDER BY customers_rank"""
)

RFM_TRIM_OUTLIERS_SQL = _rfm(
    """SELECT customer_unique_id, recency, monetary, segment FROM segments
WHERE monetary <= (SELECT quantile_cont(monetary, 0.99) FROM segments)"""
)

RFM_INSIGHTS_SQL = _rfm(
    """SELECT (SELECT sum(customer_count) FROM summary_shares) AS total_customers,
       (SELECT sum(total_revenue) FROM summary_shares) AS total_revenue,
       s.segment AS top_segment_by_customers, s.customer_count AS top_segment_customer_count,
       s.customer_pct AS top_segment_customer_pct,
       r.segment AS top_segment_by_revenue, r.total_revenue AS top_segment_revenue,
       r.revenue_pct AS top_segment_revenue_pct,
       (SELECT customer_pct FROM summary_shares WHERE segment = 'Champions') AS champions_customer_pct,
       (SELECT revenue_pct FROM summary_shares WHERE segment = 'Champions') AS champions_revenue_pct,
       (SELECT sum(customer_count) FROM summary_shares WHERE segment IN ('At Risk', 'Can''t Lose Them'))
         AS at_risk_customers,
       (SELECT sum(total_revenue) FROM summary_shares WHERE segment IN ('At Risk', 'Can''t Lose Them'))
         AS at_risk_revenue
FROM (SELECT * FROM summary_shares ORDER BY customer_count DESC, segment LIMIT 1) s,
     (SELECT * FROM summary_shares ORDER BY total_revenue DESC, segment LIMIT 1) r"""
)


def _describe(metric: str) -> str:
    return f"""SELECT '{metric}' AS metric, count({metric}) AS count,
       round_even(avg({metric}), 2) AS mean, round_even(stddev_samp({metric}), 2) AS std,
       round_even(CAST(min({metric}) AS DOUBLE), 2) AS min,
       round_even(quantile_cont({metric}, 0.25), 2) AS p25,
       round_even(quantile_cont({metric}, 0.5), 2) AS p50,
       round_even(quantile_cont({metric}, 0.75), 2) AS p75,
       round_even(CAST(max({metric}) AS DOUBLE), 2) AS max
FROM metrics"""


RFM_METRICS_DESCRIBE_SQL = _rfm(
    "\nUNION ALL\n".join(_describe(m) for m in ("recency", "frequency", "monetary"))
)

RFM_EXTRACT_PROFILE_SQL = _rfm(
    """SELECT count(*) AS rows, count(DISTINCT customer_unique_id) AS customers,
       count(DISTINCT order_id) AS orders,
       min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase,
       count(*) FILTER (WHERE customer_unique_id IS NULL) AS null_customers,
       count(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS null_purchases,
       count(*) FILTER (WHERE value_exact IS NULL) AS null_order_values
FROM ov"""
)

RFM_EXPORT_SQL = _rfm(
    """SELECT * FROM (VALUES
  ('rfm_segments.csv', (SELECT count(*) FROM segments)),
  ('rfm_segment_summary.csv', (SELECT count(*) FROM summary))
) AS f(file_name, rows)"""
)
