"""Reference SQL of the dashboard tables, for DuckDB over the raw tables.

Joins are written literally, reviews multiplying item rows where the
dashboard does, so these queries also check the weighted plans in
``dashboard``.
"""

from __future__ import annotations

from ledgerline.functions.sql_text import (
    WINDOW_END_SQL,
    WINDOW_START_SQL,
    delivery_status,
    fractional_days,
    month,
    round_money,
    round_pct,
    round_ratio,
    whole_days,
)
from ledgerline.operators.cleaning_sql import with_clean_tables

SCOPE_CTE = f"""scope AS (
  SELECT * FROM clean_orders
  WHERE order_status = 'delivered'
    AND order_purchase_timestamp >= {WINDOW_START_SQL} AND order_purchase_timestamp < {WINDOW_END_SQL}
)"""

_FACT_SELECT = f"""SELECT o.order_id, o.order_purchase_timestamp, {month('o.order_purchase_timestamp')} AS order_month,
       o.order_status, o.customer_id, c.customer_unique_id, c.customer_city, c.customer_state,
       i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
       i.price + i.freight_value AS total_value,
       coalesce(t.product_category_name_english, p.product_category_name, 'unknown') AS category_name_english,
       s.seller_city, s.seller_state, r.review_score,
       o.order_delivered_customer_date, o.order_estimated_delivery_date,
       {whole_days('o.order_purchase_timestamp', 'o.order_delivered_customer_date')} AS delivery_days,
       {whole_days('o.order_estimated_delivery_date', 'o.order_delivered_customer_date')} AS delivery_delay_days,
       {delivery_status('o.order_delivered_customer_date', 'o.order_estimated_delivery_date')} AS delivery_status
FROM scope o
JOIN clean_customers c ON o.customer_id = c.customer_id
JOIN clean_order_items i ON o.order_id = i.order_id
LEFT JOIN clean_products p ON i.product_id = p.product_id
LEFT JOIN clean_translation t ON p.product_category_name = t.product_category_name
LEFT JOIN clean_sellers s ON i.seller_id = s.seller_id"""

ORDERS_FACT_BODY = _FACT_SELECT + "\nLEFT JOIN clean_reviews r ON o.order_id = r.order_id"
ORDERS_FACT_SQL = with_clean_tables(ORDERS_FACT_BODY, SCOPE_CTE)

_ORDER_MEANS = """order_means AS (
  SELECT order_id, avg(review_score) AS review_score FROM clean_reviews GROUP BY order_id
)"""

ORDERS_FACT_ORDER_GRAIN_SQL = with_clean_tables(
    _FACT_SELECT + "\nLEFT JOIN order_means r ON o.order_id = r.order_id", SCOPE_CTE, _ORDER_MEANS
)

_SCOPE_ITEMS = """scope_items AS (
  SELECT o.*, c.customer_unique_id, c.customer_state, i.order_item_id, i.product_id,
         i.price, i.freight_value, i.price + i.freight_value AS gross
  FROM scope o JOIN clean_customers c ON o.customer_id = c.customer_id
  JOIN clean_order_items i ON o.order_id = i.order_id
)"""


def _revenue_by(group: str, order: str) -> str:
    return f"""SELECT {group}, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_unique_id) AS total_customers,
       {round_money('sum(gross)')} AS total_revenue,
       {round_ratio('sum(gross)', 'count(gross)')} AS avg_item_value
FROM scope_items GROUP BY 1 ORDER BY {order}"""


MONTHLY_REVENUE_BODY = _revenue_by(f"{month('order_purchase_timestamp')} AS order_month", "order_month")
MONTHLY_REVENUE_SQL = with_clean_tables(MONTHLY_REVENUE_BODY, SCOPE_CTE, _SCOPE_ITEMS)

REVENUE_BY_STATE_BODY = _revenue_by("customer_state", "sum(gross) DESC NULLS FIRST, customer_state NULLS LAST")
REVENUE_BY_STATE_SQL = with_clean_tables(REVENUE_BY_STATE_BODY, SCOPE_CTE, _SCOPE_ITEMS)

REVENUE_BY_CATEGORY_BODY = f"""SELECT coalesce(t.product_category_name_english, p.product_category_name, 'unknown') AS category_name_english,
       count(DISTINCT o.order_id) AS total_orders,
       count(DISTINCT i.product_id) AS total_products,
       {round_money('sum(i.price + i.freight_value)')} AS total_revenue,
       {round_ratio('sum(i.price + i.freight_value)', 'count(i.price + i.freight_value)')} AS avg_item_value,
       {round_ratio('sum(r.review_score)', 'count(r.review_score)')} AS avg_review_score
FROM scope o
JOIN clean_order_items i ON o.order_id = i.order_id
LEFT JOIN clean_products p ON i.product_id = p.product_id
LEFT JOIN clean_translation t ON p.product_category_name = t.product_category_name
LEFT JOIN clean_reviews r ON o.order_id = r.order_id
GROUP BY 1 ORDER BY sum(i.price + i.freight_value) DESC NULLS FIRST, category_name_english NULLS LAST"""
REVENUE_BY_CATEGORY_SQL = with_clean_tables(REVENUE_BY_CATEGORY_BODY, SCOPE_CTE)

_DAYS = whole_days("o.order_purchase_timestamp", "o.order_delivered_customer_date")
DELIVERY_REVIEW_SUMMARY_BODY = f"""SELECT {delivery_status('o.order_delivered_customer_date', 'o.order_estimated_delivery_date')} AS delivery_status,
       count(DISTINCT o.order_id) AS total_orders,
       {round_ratio('sum(r.review_score)', 'count(r.review_score)')} AS avg_review_score,
       {round_ratio(f'sum({_DAYS})', f'count({_DAYS})')} AS avg_delivery_days,
       {round_money('sum(i.price + i.freight_value)')} AS total_revenue
FROM scope o
JOIN clean_order_items i ON o.order_id = i.order_id
LEFT JOIN clean_reviews r ON o.order_id = r.order_id
GROUP BY 1 ORDER BY total_orders DESC, delivery_status"""
DELIVERY_REVIEW_SUMMARY_SQL = with_clean_tables(DELIVERY_REVIEW_SUMMARY_BODY, SCOPE_CTE)

_RATES = f"""rates AS (
  SELECT
    (SELECT {round_pct("count(*) FILTER (WHERE order_delivered_customer_date <= order_estimated_delivery_date)", "count(*)")}
     FROM scope WHERE order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL)
      AS on_time_delivery_rate_pct,
    (SELECT {round_pct("count(*) FILTER (WHERE n >= 2)", "count(*)")}
     FROM (SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS n
           FROM scope o JOIN clean_customers c ON o.customer_id = c.customer_id
           GROUP BY c.customer_unique_id))
      AS repeat_purchase_rate_pct
)"""

KPI_SUMMARY_BODY = f"""SELECT count(DISTINCT o.order_id) AS total_orders,
       count(DISTINCT c.customer_unique_id) AS total_customers,
       {round_money('sum(i.price + i.freight_value)')} AS total_revenue,
       {round_ratio('sum(i.price + i.freight_value)', 'count(DISTINCT o.order_id)')} AS average_order_value,
       {round_ratio('sum(r.review_score)', 'count(r.review_score)')} AS avg_review_score,
       any_value(rates.on_time_delivery_rate_pct) AS on_time_delivery_rate_pct,
       any_value(rates.repeat_purchase_rate_pct) AS repeat_purchase_rate_pct
FROM scope o
JOIN clean_customers c ON o.customer_id = c.customer_id
JOIN clean_order_items i ON o.order_id = i.order_id
LEFT JOIN clean_reviews r ON o.order_id = r.order_id
CROSS JOIN rates"""
KPI_SUMMARY_SQL = with_clean_tables(KPI_SUMMARY_BODY, SCOPE_CTE, _RATES)

KPI_SUMMARY_ORDER_GRAIN_SQL = with_clean_tables(
    f"""SELECT count(DISTINCT o.order_id) AS total_orders,
       count(DISTINCT c.customer_unique_id) AS total_customers,
       {round_money('sum(i.price + i.freight_value)')} AS total_revenue,
       {round_ratio('sum(i.price + i.freight_value)', 'count(DISTINCT o.order_id)')} AS average_order_value,
       round(avg(r.review_score), 2) AS avg_review_score,
       any_value(rates.on_time_delivery_rate_pct) AS on_time_delivery_rate_pct,
       any_value(rates.repeat_purchase_rate_pct) AS repeat_purchase_rate_pct
FROM scope o
JOIN clean_customers c ON o.customer_id = c.customer_id
JOIN clean_order_items i ON o.order_id = i.order_id
LEFT JOIN order_means r ON o.order_id = r.order_id
CROSS JOIN rates""",
    SCOPE_CTE,
    _RATES,
    _ORDER_MEANS,
)

AVG_DELIVERY_DAYS_SQL = with_clean_tables(
    f"""SELECT avg({fractional_days('order_purchase_timestamp', 'order_delivered_customer_date')}) AS avg_delivery_days
FROM scope""",
    SCOPE_CTE,
)

DELIVERY_DAYS_BY_STATE_SQL = with_clean_tables(
    f"""SELECT c.customer_state, count(*) AS total_orders,
       avg({fractional_days('o.order_purchase_timestamp', 'o.order_delivered_customer_date')}) AS avg_delivery_days
FROM scope o JOIN clean_customers c ON o.customer_id = c.customer_id
GROUP BY c.customer_state ORDER BY c.customer_state NULLS LAST""",
    SCOPE_CTE,
)

_DELAY = whole_days("o.order_estimated_delivery_date", "o.order_delivered_customer_date")
REVIEW_BY_DELIVERY_DELAY_SQL = with_clean_tables(
    f"""SELECT {_DELAY} AS delivery_delay_days, count(*) AS review_count,
       {round_ratio('sum(r.review_score)', 'count(r.review_score)')} AS avg_review_score
FROM scope o JOIN clean_reviews r ON o.order_id = r.order_id
WHERE o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL
GROUP BY 1 ORDER BY 1""",
    SCOPE_CTE,
)

DASHBOARD_EXPORT_SQL = with_clean_tables(
    f"""SELECT * FROM (VALUES
  ('orders_fact.csv', (SELECT count(*) FROM ({ORDERS_FACT_BODY}))),
  ('monthly_revenue.csv', (SELECT count(*) FROM ({MONTHLY_REVENUE_BODY}))),
  ('revenue_by_state.csv', (SELECT count(*) FROM ({REVENUE_BY_STATE_BODY}))),
  ('revenue_by_category.csv', (SELECT count(*) FROM ({REVENUE_BY_CATEGORY_BODY}))),
  ('delivery_review_summary.csv', (SELECT count(*) FROM ({DELIVERY_REVIEW_SUMMARY_BODY}))),
  ('kpi_summary.csv', CAST(1 AS BIGINT))
) AS f(file_name, rows)""",
    SCOPE_CTE,
    _SCOPE_ITEMS,
)

ON_TIME_RATE_BY_STATE_SQL = with_clean_tables(
    f"""SELECT c.customer_state, count(*) AS total_orders,
       count(*) FILTER (WHERE o.order_delivered_customer_date IS NOT NULL
                          AND o.order_estimated_delivery_date IS NOT NULL) AS dated_orders,
       count(*) FILTER (WHERE o.order_delivered_customer_date <= o.order_estimated_delivery_date) AS on_time_orders,
       {round_pct("count(*) FILTER (WHERE o.order_delivered_customer_date <= o.order_estimated_delivery_date)",
                  "count(*) FILTER (WHERE o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL)")}
         AS on_time_rate_pct,
       {round_ratio('sum(r.score_sum)', 'sum(r.score_rows)')} AS avg_review_score
FROM scope o
JOIN clean_customers c ON o.customer_id = c.customer_id
LEFT JOIN (SELECT order_id, sum(review_score) AS score_sum, count(review_score) AS score_rows
           FROM clean_reviews GROUP BY order_id) r ON o.order_id = r.order_id
GROUP BY c.customer_state ORDER BY c.customer_state NULLS LAST""",
    SCOPE_CTE,
)

REVIEW_SCORE_BY_CATEGORY_SQL = with_clean_tables(
    f"""SELECT oc.category_name_english, count(*) AS reviewed_orders, sum(r.review_rows) AS review_count,
       {round_ratio('sum(r.score_sum)', 'sum(r.score_rows)')} AS avg_review_score
FROM (
  SELECT DISTINCT o.order_id,
         coalesce(t.product_category_name_english, p.product_category_name, 'unknown') AS category_name_english
  FROM scope o
  JOIN clean_order_items i ON o.order_id = i.order_id
  LEFT JOIN clean_products p ON i.product_id = p.product_id
  LEFT JOIN clean_translation t ON p.product_category_name = t.product_category_name
) oc
JOIN (SELECT order_id, count(*) AS review_rows, sum(review_score) AS score_sum, count(review_score) AS score_rows
      FROM clean_reviews GROUP BY order_id) r ON oc.order_id = r.order_id
GROUP BY oc.category_name_english
ORDER BY review_count DESC, oc.category_name_english NULLS LAST""",
    SCOPE_CTE,
)
