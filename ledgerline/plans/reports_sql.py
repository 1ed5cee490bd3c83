"""Reference SQL of the all-time reports, for DuckDB over the raw tables.

Written from the report definitions directly (item-level joins and
``count(DISTINCT ...)``), independent of the order-grain plans in
``reports``, so comparing the two checks the plans.
"""

from __future__ import annotations

from ledgerline.functions.sql_text import month, round_money, round_pct, round_ratio
from ledgerline.operators.cleaning_sql import with_clean_tables

_DELIVERED_ITEMS = """delivered_items AS (
  SELECT o.*, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
         i.price + i.freight_value AS gross
  FROM clean_orders o JOIN clean_order_items i ON o.order_id = i.order_id
  WHERE o.order_status = 'delivered'
)"""

REVENUE_OVERVIEW_SQL = with_clean_tables(
    f"""SELECT count(DISTINCT order_id) AS total_orders,
       {round_money('sum(gross)')} AS total_revenue,
       {round_ratio('sum(gross)', 'count(gross)')} AS avg_item_value
FROM delivered_items""",
    _DELIVERED_ITEMS,
)

MONTHLY_REVENUE_TREND_SQL = with_clean_tables(
    f"""SELECT {month('order_purchase_timestamp')} AS month,
       count(DISTINCT order_id) AS total_orders,
       {round_money('sum(gross)')} AS total_revenue
FROM delivered_items GROUP BY 1 ORDER BY 1 NULLS LAST""",
    _DELIVERED_ITEMS,
)

EDA_MONTHLY_REVENUE_SQL = with_clean_tables(
    f"""SELECT {month('order_purchase_timestamp')} AS month, CAST(sum(gross) AS DOUBLE) AS revenue
FROM delivered_items GROUP BY 1 ORDER BY 1 NULLS LAST""",
    _DELIVERED_ITEMS,
)

_MONTHLY = f"""monthly AS (
  SELECT {month('order_purchase_timestamp')} AS month, sum(gross) AS r
  FROM delivered_items GROUP BY 1
), ordered AS (
  SELECT month, r, lag(r) OVER (ORDER BY month NULLS LAST) AS p FROM monthly
)"""

MOM_REVENUE_GROWTH_SQL = with_clean_tables(
    f"""SELECT month, {round_money('r')} AS revenue, {round_money('p')} AS previous_month_revenue,
       {round_ratio('100 * (r - p)', 'p')} AS mom_growth_pct
FROM ordered ORDER BY month NULLS LAST""",
    _DELIVERED_ITEMS,
    _MONTHLY,
)

_STATE_ITEMS = """state_items AS (
  SELECT d.*, c.customer_state, c.customer_unique_id
  FROM delivered_items d JOIN clean_customers c ON d.customer_id = c.customer_id
)"""

STATE_REVENUE_SQL = with_clean_tables(
    f"""SELECT customer_state, count(DISTINCT order_id) AS total_orders,
       {round_money('sum(gross)')} AS total_revenue,
       {round_ratio('sum(gross)', 'count(gross)')} AS avg_item_value
FROM state_items GROUP BY customer_state
ORDER BY sum(gross) DESC NULLS FIRST, customer_state NULLS LAST""",
    _DELIVERED_ITEMS,
    _STATE_ITEMS,
)

EDA_TOP_STATES_SQL = with_clean_tables(
    """SELECT customer_state, CAST(sum(gross) AS DOUBLE) AS revenue
FROM state_items GROUP BY customer_state
ORDER BY sum(gross) DESC NULLS FIRST, customer_state NULLS LAST LIMIT 15""",
    _DELIVERED_ITEMS,
    _STATE_ITEMS,
)

TOP_CATEGORIES_SQL = with_clean_tables(
    f"""SELECT coalesce(t.product_category_name_english, p.product_category_name) AS category,
       count(DISTINCT d.order_id) AS total_orders,
       {round_money('sum(d.price)')} AS product_revenue,
       {round_ratio('sum(d.price)', 'count(d.price)')} AS avg_item_price
FROM delivered_items d
JOIN clean_products p ON d.product_id = p.product_id
LEFT JOIN clean_translation t ON p.product_category_name = t.product_category_name
GROUP BY 1 ORDER BY sum(d.price) DESC NULLS FIRST, category NULLS LAST LIMIT 20""",
    _DELIVERED_ITEMS,
)

EDA_TOP_CATEGORIES_SQL = with_clean_tables(
    """SELECT coalesce(any_value(t.product_category_name_english), p.product_category_name) AS category,
       CAST(sum(i.price) AS DOUBLE) AS revenue
FROM clean_order_items i
JOIN clean_products p ON i.product_id = p.product_id
LEFT JOIN clean_translation t ON p.product_category_name = t.product_category_name
GROUP BY p.product_category_name
ORDER BY sum(i.price) DESC NULLS FIRST, category NULLS LAST LIMIT 20"""
)

REVIEW_DISTRIBUTION_SQL = with_clean_tables(
    f"""SELECT review_score, count(*) AS review_count,
       {round_pct('count(*)', 'sum(count(*)) OVER ()')} AS pct_of_reviews
FROM clean_reviews GROUP BY review_score ORDER BY review_score NULLS LAST"""
)

REVIEW_BY_DELIVERY_STATUS_SQL = with_clean_tables(
    f"""SELECT CASE WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date
            THEN 'Late' ELSE 'On Time' END AS delivery_status,
       count(*) AS review_count,
       {round_ratio('sum(r.review_score)', 'count(r.review_score)')} AS avg_review_score
FROM clean_orders o JOIN clean_reviews r ON o.order_id = r.order_id
WHERE o.order_status = 'delivered'
  AND o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL
GROUP BY 1 ORDER BY avg_review_score DESC NULLS FIRST, delivery_status"""
)

REPEAT_PURCHASE_RATE_SQL = with_clean_tables(
    f"""SELECT count(*) AS total_customers,
       count(*) FILTER (WHERE n > 1) AS repeat_customers,
       {round_pct('count(*) FILTER (WHERE n > 1)', 'count(*)')} AS repeat_purchase_rate_pct
FROM (
  SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS n
  FROM clean_customers c JOIN clean_orders o ON c.customer_id = o.customer_id
  WHERE o.order_status = 'delivered'
  GROUP BY c.customer_unique_id
)"""
)

TOP_CUSTOMERS_SQL = with_clean_tables(
    f"""SELECT customer_unique_id, count(DISTINCT order_id) AS total_orders,
       {round_money('sum(gross)')} AS lifetime_revenue
FROM state_items GROUP BY customer_unique_id
ORDER BY sum(gross) DESC NULLS FIRST, customer_unique_id NULLS LAST LIMIT 10""",
    _DELIVERED_ITEMS,
    _STATE_ITEMS,
)

TOP_SELLERS_SQL = with_clean_tables(
    f"""SELECT s.seller_id, s.seller_state, count(DISTINCT d.order_id) AS total_orders,
       {round_money('sum(d.price)')} AS seller_revenue
FROM clean_sellers s JOIN delivered_items d ON s.seller_id = d.seller_id
GROUP BY s.seller_id, s.seller_state
ORDER BY sum(d.price) DESC NULLS FIRST, s.seller_id NULLS LAST LIMIT 20""",
    _DELIVERED_ITEMS,
)

PAYMENT_TYPE_SUMMARY_SQL = with_clean_tables(
    f"""SELECT p.payment_type, count(DISTINCT p.order_id) AS orders, count(*) AS payments,
       {round_money('sum(p.payment_value)')} AS total_value,
       {round_ratio('sum(p.payment_installments)', 'count(p.payment_installments)')} AS avg_installments,
       {round_ratio('100 * sum(p.payment_value)', 'sum(sum(p.payment_value)) OVER ()')} AS value_pct
FROM order_payments p JOIN clean_orders o ON p.order_id = o.order_id
WHERE o.order_status = 'delivered'
GROUP BY p.payment_type
ORDER BY total_value DESC NULLS FIRST, p.payment_type NULLS LAST"""
)
