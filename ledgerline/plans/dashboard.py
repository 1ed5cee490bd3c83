"""Dashboard tables: delivered orders inside the analysis window.

The published dashboard joins reviews to item rows, so an item row repeats
once per review of its order: revenue, item means and score means are taken
over those joined rows. ``orders_fact``, ``revenue_by_category``,
``delivery_review_summary`` and ``kpi_summary`` keep that definition, and
``orders_fact_order_grain`` and ``kpi_summary_order_grain`` average reviews
per order first so that an order's revenue is counted once.

Apart from ``orders_fact`` itself, no plan materialises the fan-out: each
item row carries its order's review count as a weight (see
``ledgerline.plans.scope``), which gives the same sums and means.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import (
    DELIVERED,
    UNKNOWN,
    WINDOW_END,
    WINDOW_START,
    delivery_status,
    fractional_days,
    gross,
    month_start,
    round_money,
    round_percent,
    round_ratio,
    whole_days,
)
from ledgerline.operators.cleaning import UNKNOWN_CATEGORY
from ledgerline.plans.scope import (
    category_label,
    combine_rows,
    fanout,
    in_scope,
    order_review_mean,
    order_totals,
    review_weights,
)

FACT_COLUMNS = [
    "order_id",
    "order_purchase_timestamp",
    "order_month",
    "order_status",
    "customer_id",
    "customer_unique_id",
    "customer_city",
    "customer_state",
    "order_item_id",
    "product_id",
    "seller_id",
    "price",
    "freight_value",
    "total_value",
    "category_name_english",
    "seller_city",
    "seller_state",
    "review_score",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "delivery_days",
    "delivery_delay_days",
    "delivery_status",
]


class AnalysisWindow:
    """The purchase-time window and order status that define the dashboard population."""

    def __init__(self, start: dt.datetime = WINDOW_START, end: dt.datetime = WINDOW_END, status: str = DELIVERED):
        self.start, self.end, self.status = start, end, status

    def orders(self, orders: DataFrame) -> DataFrame:
        return in_scope(orders, self.status, self.start, self.end)

    def months(self) -> int:
        """Calendar months that the window touches."""
        last = self.end - dt.timedelta(microseconds=1)
        return (last.year - self.start.year) * 12 + last.month - self.start.month + 1


DEFAULT_WINDOW = AnalysisWindow()


def _fact_rows(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    products: DataFrame,
    translation: DataFrame,
    sellers: DataFrame,
    reviews: DataFrame,
    window: AnalysisWindow,
) -> DataFrame:
    o = window.orders(orders)
    c = customers.select("customer_id", "customer_unique_id", "customer_city", "customer_state")
    i = items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
    p = products.select("product_id", "product_category_name")
    s = sellers.select("seller_id", "seller_city", "seller_state")
    # Items meet products and sellers while they are narrow; what then joins by order is shuffled once.
    described = (
        i.join(p, "product_id", "left").join(translation, "product_category_name", "left").join(s, "seller_id", "left")
    )
    return o.join(c, "customer_id").join(described, "order_id").join(reviews, "order_id", "left")


def _fact_select(rows: DataFrame) -> DataFrame:
    delivered_at, estimated = "order_delivered_customer_date", "order_estimated_delivery_date"
    return rows.select(
        "order_id",
        "order_purchase_timestamp",
        month_start("order_purchase_timestamp").alias("order_month"),
        "order_status",
        "customer_id",
        "customer_unique_id",
        "customer_city",
        "customer_state",
        "order_item_id",
        "product_id",
        "seller_id",
        "price",
        "freight_value",
        gross("price", "freight_value").alias("total_value"),
        category_label(fallback=UNKNOWN_CATEGORY).alias("category_name_english"),
        "seller_city",
        "seller_state",
        "review_score",
        delivered_at,
        estimated,
        whole_days("order_purchase_timestamp", delivered_at).alias("delivery_days"),
        whole_days(estimated, delivered_at).alias("delivery_delay_days"),
        delivery_status(delivered_at, estimated).alias("delivery_status"),
    )


def orders_fact(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    products: DataFrame,
    translation: DataFrame,
    sellers: DataFrame,
    reviews: DataFrame,
    window: AnalysisWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Wide fact table: one row per item row and review row of an order in scope.

    Two reviews give two rows for each item; no review gives one row with a
    NULL score. Rows are sorted by purchase time.
    """
    r = reviews.select("order_id", "review_score")
    rows = _fact_rows(orders, customers, items, products, translation, sellers, r, window)
    return _fact_select(rows).orderBy("order_purchase_timestamp", "order_id", "order_item_id")


def orders_fact_order_grain(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    products: DataFrame,
    translation: DataFrame,
    sellers: DataFrame,
    reviews: DataFrame,
    window: AnalysisWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """The fact table at one row per item row, with the order's mean review score."""
    r = order_review_mean(reviews)
    return _fact_select(_fact_rows(orders, customers, items, products, translation, sellers, r, window))


def _scope_order_totals(orders: DataFrame, customers: DataFrame, items: DataFrame, window: AnalysisWindow) -> DataFrame:
    """Scope orders with their customer and item totals, one row per order."""
    c = customers.select("customer_id", "customer_unique_id", "customer_state")
    return window.orders(orders).join(order_totals(items), "order_id").join(c, "customer_id")


def order_rows(
    orders: DataFrame, customers: DataFrame, items: DataFrame, reviews: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Every scope order once, with its customer, item totals and review weights.

    Several tables can then be computed from these rows alone. An order without
    items has no ``item_rows``, one without a customer no ``has_customer``.
    """
    c = customers.select("customer_id", "customer_unique_id", "customer_state", F.lit(True).alias("has_customer"))
    times = ("order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date")
    return (
        window.orders(orders)
        .select("order_id", "customer_id", *times)
        .join(order_totals(items).drop("price_sum", "price_rows"), "order_id", "left")
        .join(review_weights(reviews), "order_id", "left")
        .drop("order_id")
        .join(c, "customer_id", "left")
        .drop("customer_id")
    )


def sold_to_customers(rows: DataFrame) -> DataFrame:
    """Those of ``order_rows`` that have items and a customer."""
    return rows.where("item_rows is not null and has_customer")


def _revenue_measures(group: str, rows: DataFrame) -> DataFrame:
    g = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("customer_unique_id").alias("total_customers"),
        F.sum("gross_sum").alias("revenue_exact"),
        F.sum("gross_rows").alias("gross_rows"),
    )
    return g.select(
        group,
        "total_orders",
        "total_customers",
        round_money(F.col("revenue_exact")).alias("total_revenue"),
        round_ratio(F.col("revenue_exact"), F.col("gross_rows")).alias("avg_item_value"),
        "revenue_exact",
    )


def monthly_revenue(
    orders: DataFrame, customers: DataFrame, items: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Per purchase month: orders, customers, gross revenue and mean item value."""
    return revenue_of_months(_scope_order_totals(orders, customers, items, window))


def revenue_of_months(rows: DataFrame) -> DataFrame:
    """``monthly_revenue`` from one row per order."""
    rows = rows.withColumn("order_month", month_start("order_purchase_timestamp"))
    return _revenue_measures("order_month", rows).drop("revenue_exact").orderBy("order_month")


def revenue_by_state(
    orders: DataFrame, customers: DataFrame, items: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Per customer state: orders, customers, gross revenue and mean item value."""
    return revenue_of_states(_scope_order_totals(orders, customers, items, window))


def revenue_of_states(rows: DataFrame) -> DataFrame:
    """``revenue_by_state`` from one row per order."""
    return (
        _revenue_measures("customer_state", rows)
        .orderBy(F.col("revenue_exact").desc_nulls_first(), F.col("customer_state").asc_nulls_last())
        .drop("revenue_exact")
    )


def revenue_by_category(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    translation: DataFrame,
    reviews: DataFrame,
    window: AnalysisWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Per category: orders, products, revenue, item mean and score mean over review-joined rows."""
    o = window.orders(orders).select("order_id")
    i = items.select("order_id", "product_id", "price", "freight_value")
    p = products.select("product_id", "product_category_name")
    rows = (
        o.join(i, "order_id")
        .join(review_weights(reviews), "order_id", "left")
        .join(p, "product_id", "left")
        .join(translation, "product_category_name", "left")
    )
    w = fanout()
    g_value = gross("price", "freight_value")
    # Summed per (category, order, product) first, with map-side partial
    # aggregation: the two distinct counts then run over these pairs rather
    # than over every item row.
    pairs = rows.groupBy(
        category_label(fallback=UNKNOWN_CATEGORY).alias("category_name_english"), "order_id", "product_id"
    ).agg(
        F.sum(g_value * w).alias("revenue_exact"),
        F.sum(F.when(g_value.isNotNull(), w)).alias("gross_rows"),
        F.sum("score_sum").alias("score_sum"),
        F.sum("score_rows").alias("score_rows"),
    )
    g = pairs.groupBy("category_name_english").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("product_id").alias("total_products"),
        F.sum("revenue_exact").alias("revenue_exact"),
        F.sum("gross_rows").alias("gross_rows"),
        F.sum("score_sum").alias("score_sum"),
        F.sum("score_rows").alias("score_rows"),
    )
    return g.orderBy(
        F.col("revenue_exact").desc_nulls_first(), F.col("category_name_english").asc_nulls_last()
    ).select(
        "category_name_english",
        "total_orders",
        "total_products",
        round_money(F.col("revenue_exact")).alias("total_revenue"),
        round_ratio(F.col("revenue_exact"), F.col("gross_rows")).alias("avg_item_value"),
        round_ratio(F.col("score_sum"), F.col("score_rows")).alias("avg_review_score"),
    )


def delivery_review_summary(
    orders: DataFrame, items: DataFrame, reviews: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Per delivery status: orders, mean score, mean whole delivery days and revenue.

    Means are over review-joined item rows, as the dashboard defines them.
    """
    rows = window.orders(orders).join(order_totals(items), "order_id")
    return summary_of_deliveries(rows.join(review_weights(reviews), "order_id", "left"))


def summary_of_deliveries(rows: DataFrame) -> DataFrame:
    """``delivery_review_summary`` from one row per order with items."""
    delivered_at = "order_delivered_customer_date"
    rows = rows.withColumns(
        {
            "delivery_status": delivery_status(delivered_at, "order_estimated_delivery_date"),
            "delivery_days": whole_days("order_purchase_timestamp", delivered_at),
        }
    )
    w = fanout()
    g = rows.groupBy("delivery_status").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(F.col("score_sum") * F.col("item_rows")).alias("score_sum"),
        F.sum(F.col("score_rows") * F.col("item_rows")).alias("score_rows"),
        F.sum(F.col("delivery_days") * F.col("item_rows") * w).alias("days_sum"),
        F.sum(F.when(F.col("delivery_days").isNotNull(), F.col("item_rows") * w)).alias("days_rows"),
        F.sum(F.col("gross_sum") * w).alias("revenue_exact"),
    )
    return g.select(
        "delivery_status",
        "total_orders",
        round_ratio(F.col("score_sum"), F.col("score_rows")).alias("avg_review_score"),
        round_ratio(F.col("days_sum"), F.col("days_rows")).alias("avg_delivery_days"),
        round_money(F.col("revenue_exact")).alias("total_revenue"),
    ).orderBy(F.col("total_orders").desc(), F.col("delivery_status"))


def _on_time_and_repeat(orders: DataFrame, customers: DataFrame, window: AnalysisWindow) -> DataFrame:
    """One row: on-time delivery rate and repeat purchase rate of the scope."""
    o = window.orders(orders)
    persons = o.select("customer_id").join(customers.select("customer_id", "customer_unique_id"), "customer_id")
    return _rates(o, persons)


def _rates(orders: DataFrame, persons: DataFrame) -> DataFrame:
    """The two rates, from the scope orders and the ``customer_unique_id`` of each that has a customer."""
    dated = orders.where(
        F.col("order_delivered_customer_date").isNotNull() & F.col("order_estimated_delivery_date").isNotNull()
    )
    on_time = dated.agg(
        F.count_if(F.col("order_delivered_customer_date") <= F.col("order_estimated_delivery_date")).alias("on_time"),
        F.count(F.lit(1)).alias("dated"),
    )
    per_person = persons.groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("orders"))
    repeat = per_person.agg(
        F.count_if(F.col("orders") >= 2).alias("repeaters"), F.count(F.lit(1)).alias("persons")
    )
    return combine_rows(on_time, repeat).select(
        round_percent(F.col("on_time"), F.col("dated")).alias("on_time_delivery_rate_pct"),
        round_percent(F.col("repeaters"), F.col("persons")).alias("repeat_purchase_rate_pct"),
    )


def _kpi(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    reviews: DataFrame,
    window: AnalysisWindow,
    order_grain: bool,
) -> DataFrame:
    base = _scope_order_totals(orders, customers, items, window)
    if order_grain:
        # Each item row once; its score is its order's mean score.
        r = order_review_mean(reviews).withColumnRenamed("review_score", "order_mean")
        rows = base.join(r, "order_id", "left")
        score = F.round(
            F.sum(F.col("order_mean") * F.col("item_rows")) / F.sum(F.when(F.col("order_mean").isNotNull(), F.col("item_rows"))),
            2,
        )
        revenue = F.sum("gross_sum")
    else:
        rows = base.join(review_weights(reviews), "order_id", "left")
        score, revenue = _joined_measures()
    return _kpi_row(rows, score, revenue, _on_time_and_repeat(orders, customers, window))


def _joined_measures() -> tuple[Column, Column]:
    """Mean score and revenue over review-joined item rows, from one row per order."""
    score = round_ratio(F.sum(F.col("score_sum") * F.col("item_rows")), F.sum(F.col("score_rows") * F.col("item_rows")))
    return score, F.sum(F.col("gross_sum") * fanout())


def kpis_of_orders(rows: DataFrame) -> DataFrame:
    """``kpi_summary`` from ``order_rows``."""
    return _kpi_row(sold_to_customers(rows), *_joined_measures(), _rates(rows, rows.where("has_customer")))


def _kpi_row(rows: DataFrame, score: Column, revenue: Column, rates: DataFrame) -> DataFrame:
    a = rows.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("customer_unique_id").alias("total_customers"),
        revenue.alias("revenue_exact"),
        score.alias("avg_review_score"),
    )
    return combine_rows(a, rates).select(
        "total_orders",
        "total_customers",
        round_money(F.col("revenue_exact")).alias("total_revenue"),
        round_ratio(F.col("revenue_exact"), F.col("total_orders")).alias("average_order_value"),
        "avg_review_score",
        "on_time_delivery_rate_pct",
        "repeat_purchase_rate_pct",
    )


def kpi_summary(
    orders: DataFrame, customers: DataFrame, items: DataFrame, reviews: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW
) -> DataFrame:
    """One row of KPIs; revenue and score are over review-joined item rows."""
    return _kpi(orders, customers, items, reviews, window, order_grain=False)


def kpi_summary_order_grain(
    orders: DataFrame, customers: DataFrame, items: DataFrame, reviews: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW
) -> DataFrame:
    """One row of KPIs with reviews averaged per order first."""
    return _kpi(orders, customers, items, reviews, window, order_grain=True)


def avg_delivery_days(orders: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """Mean purchase-to-delivery time in fractional days, one value per order."""
    days = fractional_days("order_purchase_timestamp", "order_delivered_customer_date")
    return window.orders(orders).agg(F.avg(days).alias("avg_delivery_days"))


def delivery_days_by_state(
    orders: DataFrame, customers: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Per customer state: scope orders and their mean delivery time in fractional days."""
    days = fractional_days("order_purchase_timestamp", "order_delivered_customer_date")
    c = customers.select("customer_id", "customer_state")
    return (
        window.orders(orders)
        .join(c, "customer_id")
        .groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("total_orders"), F.avg(days).alias("avg_delivery_days"))
    )


def review_by_delivery_delay(
    orders: DataFrame, reviews: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Per whole-day delay against the estimate: review rows and mean score."""
    delivered_at, estimated = "order_delivered_customer_date", "order_estimated_delivery_date"
    o = window.orders(orders).where(F.col(delivered_at).isNotNull() & F.col(estimated).isNotNull())
    rows = o.select("order_id", whole_days(estimated, delivered_at).alias("delivery_delay_days")).join(
        review_weights(reviews), "order_id"
    )
    g = rows.groupBy("delivery_delay_days").agg(
        F.sum("review_rows").alias("review_count"),
        F.sum("score_sum").alias("score_sum"),
        F.sum("score_rows").alias("score_rows"),
    )
    return g.select(
        "delivery_delay_days",
        "review_count",
        round_ratio(F.col("score_sum"), F.col("score_rows")).alias("avg_review_score"),
    ).orderBy("delivery_delay_days")


def on_time_rate_by_state(
    orders: DataFrame, customers: DataFrame, reviews: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Per customer state: scope orders, on-time delivery rate and mean review score.

    ``dated_orders`` have both a delivery and an estimate; ``on_time_orders``
    were delivered at or before the estimate; the rate is their share of the
    dated orders. The review score is the mean over review rows of the
    state's scope orders, each review counted once (no item fan-out).
    """
    delivered_at, estimated = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    c = customers.select("customer_id", "customer_state")
    rows = window.orders(orders).join(c, "customer_id").join(review_weights(reviews), "order_id", "left")
    g = rows.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(delivered_at.isNotNull() & estimated.isNotNull()).alias("dated_orders"),
        F.count_if(delivered_at <= estimated).alias("on_time_orders"),
        F.sum("score_sum").alias("score_sum"),
        F.sum("score_rows").alias("score_rows"),
    )
    return g.select(
        "customer_state",
        "total_orders",
        "dated_orders",
        "on_time_orders",
        round_percent(F.col("on_time_orders"), F.col("dated_orders")).alias("on_time_rate_pct"),
        round_ratio(F.col("score_sum"), F.col("score_rows")).alias("avg_review_score"),
    ).orderBy(F.col("customer_state").asc_nulls_last())


def review_score_by_category(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    translation: DataFrame,
    reviews: DataFrame,
    window: AnalysisWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Per category: reviewed scope orders, review rows and mean score, without item fan-out.

    An order belongs to every category of its items (English name, else the
    cleaned name, else 'unknown'), once per category however many items it
    holds there; each of its review rows then counts once in each of those
    categories. Most reviewed categories first.
    """
    o = window.orders(orders).select("order_id")
    i = items.select("order_id", "product_id")
    p = products.select("product_id", "product_category_name")
    categories = (
        o.join(i, "order_id")
        .join(p, "product_id", "left")
        .join(translation, "product_category_name", "left")
        .select("order_id", category_label(fallback=UNKNOWN_CATEGORY).alias("category_name_english"))
        .distinct()
    )
    g = categories.join(review_weights(reviews), "order_id").groupBy("category_name_english").agg(
        F.count(F.lit(1)).alias("reviewed_orders"),
        F.sum("review_rows").alias("review_count"),
        F.sum("score_sum").alias("score_sum"),
        F.sum("score_rows").alias("score_rows"),
    )
    return g.select(
        "category_name_english",
        "reviewed_orders",
        "review_count",
        round_ratio(F.col("score_sum"), F.col("score_rows")).alias("avg_review_score"),
    ).orderBy(F.col("review_count").desc(), F.col("category_name_english").asc_nulls_last())


__all__ = [
    "DEFAULT_WINDOW",
    "FACT_COLUMNS",
    "UNKNOWN",
    "AnalysisWindow",
    "avg_delivery_days",
    "delivery_days_by_state",
    "delivery_review_summary",
    "kpi_summary",
    "kpi_summary_order_grain",
    "kpis_of_orders",
    "monthly_revenue",
    "on_time_rate_by_state",
    "order_rows",
    "orders_fact",
    "orders_fact_order_grain",
    "revenue_by_category",
    "revenue_by_state",
    "revenue_of_months",
    "revenue_of_states",
    "review_by_delivery_delay",
    "review_score_by_category",
    "sold_to_customers",
    "summary_of_deliveries",
]
