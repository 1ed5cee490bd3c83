"""Business reports over all time: revenue, categories, reviews, customers, sellers.

Every function takes cleaned tables (see ``ledgerline.operators.cleaning``)
and returns one DataFrame. None applies the dashboard's date window. Money
is summed exactly in decimals; rounded measures are rounded half away from
zero to two places from the exact value and returned as double, counts as
bigint. Sorted reports put NULL first in descending order and last in
ascending order, and break ties on the group key, so top-k results are
deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import (
    DELIVERED,
    LATE,
    ON_TIME,
    exact_double,
    month_start,
    round_money,
    round_percent,
    round_ratio,
)
from ledgerline.plans.scope import (
    category_label,
    delivered,
    order_totals,
    review_weights,
)


def _delivered_totals(orders: DataFrame, items: DataFrame, status: str) -> DataFrame:
    """Delivered orders with their item totals; orders without items drop out."""
    return delivered(orders, status).join(order_totals(items), "order_id")


def revenue_overview(orders: DataFrame, items: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Distinct delivered orders, gross revenue and mean gross per item row."""
    t = _delivered_totals(orders, items, status)
    return t.agg(
        F.count(F.lit(1)).alias("total_orders"),
        round_money(F.sum("gross_sum")).alias("total_revenue"),
        round_ratio(F.sum("gross_sum"), F.sum("gross_rows")).alias("avg_item_value"),
    )


def _monthly(orders: DataFrame, items: DataFrame, status: str) -> DataFrame:
    t = _delivered_totals(orders, items, status)
    return t.groupBy(month_start("order_purchase_timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("gross_sum").alias("revenue_exact"),
    )


def monthly_revenue_trend(orders: DataFrame, items: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Delivered orders and gross revenue per purchase month, ascending."""
    m = _monthly(orders, items, status)
    return m.select(
        "month", "total_orders", round_money(F.col("revenue_exact")).alias("total_revenue")
    ).orderBy(F.col("month").asc_nulls_last())


def eda_monthly_revenue(orders: DataFrame, items: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Unrounded delivered gross revenue per purchase month, ascending."""
    m = _monthly(orders, items, status)
    return m.select("month", exact_double(F.col("revenue_exact")).alias("revenue")).orderBy(
        F.col("month").asc_nulls_last()
    )


def mom_revenue_growth(orders: DataFrame, items: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Monthly gross revenue against the previous month present, with growth in percent.

    The previous month is the previous *row*, so a gap is skipped rather than
    counted as zero. The window runs over the monthly aggregate, one row per
    month, so its single partition is bounded by the number of months.
    """
    m = _monthly(orders, items, status)
    w = Window.orderBy(F.col("month").asc_nulls_last())
    r, prev = F.col("revenue_exact"), F.col("previous_exact")
    return (
        m.withColumn("previous_exact", F.lag("revenue_exact").over(w))
        .select(
            "month",
            round_money(r).alias("revenue"),
            round_money(prev).alias("previous_month_revenue"),
            round_ratio((r - prev) * F.lit(100), prev).alias("mom_growth_pct"),
        )
        .orderBy(F.col("month").asc_nulls_last())
    )


def _state_totals(orders: DataFrame, customers: DataFrame, items: DataFrame, status: str) -> DataFrame:
    t = _delivered_totals(orders, items, status)
    c = customers.select("customer_id", "customer_state")
    return t.join(c, "customer_id").groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("gross_sum").alias("revenue_exact"),
        F.sum("gross_rows").alias("gross_rows"),
    )


def state_revenue(
    orders: DataFrame, customers: DataFrame, items: DataFrame, status: str = DELIVERED
) -> DataFrame:
    """Delivered orders, gross revenue and mean item value per customer state."""
    s = _state_totals(orders, customers, items, status)
    return s.select(
        "customer_state",
        "total_orders",
        round_money(F.col("revenue_exact")).alias("total_revenue"),
        round_ratio(F.col("revenue_exact"), F.col("gross_rows")).alias("avg_item_value"),
    ).orderBy(F.col("total_revenue").desc_nulls_first(), F.col("customer_state").asc_nulls_last())


def eda_top_states(
    orders: DataFrame, customers: DataFrame, items: DataFrame, status: str = DELIVERED, k: int = 15
) -> DataFrame:
    """The ``k`` customer states with the highest unrounded delivered gross revenue."""
    s = _state_totals(orders, customers, items, status)
    return (
        s.orderBy(F.col("revenue_exact").desc_nulls_first(), F.col("customer_state").asc_nulls_last())
        .limit(k)
        .select("customer_state", exact_double(F.col("revenue_exact")).alias("revenue"))
    )


def _category_items(items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Item rows with their cleaned category and its English name, if any."""
    p = products.select("product_id", "product_category_name")
    return items.join(p, "product_id").join(translation, "product_category_name", "left")


def top_categories(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    translation: DataFrame,
    status: str = DELIVERED,
    k: int = 20,
) -> DataFrame:
    """The ``k`` categories with the highest delivered price revenue (freight excluded)."""
    d = delivered(orders, status).select("order_id")
    rows = _category_items(items.join(d, "order_id"), products, translation)
    # Summed per (category, order) first: the distinct-order count becomes a
    # row count and no row is duplicated for a distinct aggregate.
    per_order = rows.groupBy(category_label().alias("category"), "order_id").agg(
        F.sum("price").alias("price_sum"), F.count("price").alias("price_rows")
    )
    g = per_order.groupBy("category").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("price_sum").alias("revenue_exact"),
        F.sum("price_rows").alias("price_rows"),
    )
    return (
        g.orderBy(F.col("revenue_exact").desc_nulls_first(), F.col("category").asc_nulls_last())
        .limit(k)
        .select(
            "category",
            "total_orders",
            round_money(F.col("revenue_exact")).alias("product_revenue"),
            round_ratio(F.col("revenue_exact"), F.col("price_rows")).alias("avg_item_price"),
        )
    )


def eda_top_categories(
    items: DataFrame, products: DataFrame, translation: DataFrame, k: int = 20
) -> DataFrame:
    """The ``k`` categories with the highest price revenue over all items, any status."""
    rows = _category_items(items, products, translation)
    g = rows.groupBy("product_category_name", "product_category_name_english").agg(
        F.sum("price").alias("revenue_exact")
    )
    return (
        g.select(category_label().alias("category"), "revenue_exact")
        .orderBy(F.col("revenue_exact").desc_nulls_first(), F.col("category").asc_nulls_last())
        .limit(k)
        .select("category", exact_double(F.col("revenue_exact")).alias("revenue"))
    )


def review_distribution(reviews: DataFrame) -> DataFrame:
    """Review rows and their share per score, over every cleaned review."""
    counts = reviews.groupBy("review_score").agg(F.count(F.lit(1)).alias("review_count"))
    return review_shares(counts)


def review_shares(counts: DataFrame) -> DataFrame:
    """Add each score's share to per-score counts; the window spans only the score rows."""
    total = F.sum("review_count").over(Window.partitionBy())
    return counts.select(
        "review_score",
        "review_count",
        round_percent(F.col("review_count"), total).alias("pct_of_reviews"),
    ).orderBy(F.col("review_score").asc_nulls_last())


def review_by_delivery_status(
    orders: DataFrame, reviews: DataFrame, status: str = DELIVERED
) -> DataFrame:
    """Review rows and mean score of delivered orders, late against on time."""
    d = delivered(orders, status).where(
        F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    )
    label = F.when(
        F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"), F.lit(LATE)
    ).otherwise(F.lit(ON_TIME))
    joined = d.select("order_id", label.alias("delivery_status")).join(review_weights(reviews), "order_id")
    g = joined.groupBy("delivery_status").agg(
        F.sum("review_rows").alias("review_count"),
        F.sum("score_sum").alias("score_sum"),
        F.sum("score_rows").alias("score_rows"),
    )
    return g.select(
        "delivery_status",
        "review_count",
        round_ratio(F.col("score_sum"), F.col("score_rows")).alias("avg_review_score"),
    ).orderBy(F.col("avg_review_score").desc_nulls_first(), F.col("delivery_status"))


def repeat_purchase_rate(orders: DataFrame, customers: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Share of persons with more than one delivered order; orders without items count."""
    d = delivered(orders, status).select("order_id", "customer_id")
    per_person = (
        customers.select("customer_id", "customer_unique_id")
        .join(d, "customer_id")
        .groupBy("customer_unique_id")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    g = per_person.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("orders") > 1).alias("repeat_customers"),
    )
    return g.select(
        "total_customers",
        "repeat_customers",
        round_percent(F.col("repeat_customers"), F.col("total_customers")).alias("repeat_purchase_rate_pct"),
    )


def top_customers(
    orders: DataFrame, customers: DataFrame, items: DataFrame, status: str = DELIVERED, k: int = 10
) -> DataFrame:
    """The ``k`` persons with the highest delivered gross revenue over all time."""
    t = _delivered_totals(orders, items, status)
    c = customers.select("customer_id", "customer_unique_id")
    g = t.join(c, "customer_id").groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("gross_sum").alias("revenue_exact")
    )
    return (
        g.orderBy(F.col("revenue_exact").desc_nulls_first(), F.col("customer_unique_id").asc_nulls_last())
        .limit(k)
        .select(
            "customer_unique_id",
            "total_orders",
            round_money(F.col("revenue_exact")).alias("lifetime_revenue"),
        )
    )


def top_sellers(
    orders: DataFrame, items: DataFrame, sellers: DataFrame, status: str = DELIVERED, k: int = 20
) -> DataFrame:
    """The ``k`` sellers with the highest delivered price revenue, with their state.

    Items are first summed per (seller, order) and then per seller, so a
    seller holding a large share of all items reaches the join with the
    sellers as one row, and the distinct-order count becomes a plain count.
    """
    d = delivered(orders, status).select("order_id")
    per_order = (
        items.join(d, "order_id")
        .groupBy("seller_id", "order_id")
        .agg(F.sum("price").alias("price_sum"))
    )
    s = sellers.select("seller_id", "seller_state")
    per_seller = per_order.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("price_sum").alias("revenue_exact")
    )
    g = per_seller.join(s, "seller_id")
    return (
        g.orderBy(F.col("revenue_exact").desc_nulls_first(), F.col("seller_id").asc_nulls_last())
        .limit(k)
        .select(
            "seller_id",
            "seller_state",
            "total_orders",
            round_money(F.col("revenue_exact")).alias("seller_revenue"),
        )
    )



def payment_type_summary(orders: DataFrame, payments: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Payment mix of delivered orders: per payment type, orders, payments, value and instalments.

    ``total_value`` is the exact sum of payment values rounded to 2 places,
    ``avg_installments`` the mean instalment count per payment row and
    ``value_pct`` the type's share of all delivered payment value. Payments
    are already keyed by ``(order_id, payment_sequential)``; the share window
    runs over the aggregated types only.
    """
    d = delivered(orders, status).select("order_id")
    rows = payments.join(d, "order_id")
    per_order = rows.groupBy("payment_type", "order_id").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.sum("payment_value").alias("value_sum"),
        F.sum("payment_installments").alias("installments_sum"),
        F.count("payment_installments").alias("installments_rows"),
    )
    g = per_order.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("payment_rows").alias("payments"),
        F.sum("value_sum").alias("value_exact"),
        F.sum("installments_sum").alias("installments_sum"),
        F.sum("installments_rows").alias("installments_rows"),
    )
    everything = F.sum("value_exact").over(Window.partitionBy())
    return g.select(
        "payment_type",
        "orders",
        "payments",
        round_money(F.col("value_exact")).alias("total_value"),
        round_ratio(F.col("installments_sum"), F.col("installments_rows")).alias("avg_installments"),
        round_ratio(F.col("value_exact") * F.lit(100), everything).alias("value_pct"),
    ).orderBy(F.col("total_value").desc_nulls_first(), F.col("payment_type").asc_nulls_last())


def payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments do not add up to price plus freight of their items, over all time and statuses.

    NULL amounts count as 0. An order with items or payments only is listed with
    NULL for the side it lacks, even if the other adds up to 0. ``difference`` is
    what was paid beyond the items' value.
    """
    money = "decimal(38,2)"
    owed = F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0))
    # Both sides are stacked and summed in one shuffle, instead of a full outer join of two aggregates.
    sides = items.select("order_id", owed.cast(money).alias("items_value")).unionByName(
        payments.select("order_id", F.coalesce("payment_value", F.lit(0)).cast(money).alias("paid_value")), allowMissingColumns=True
    )
    sums = sides.groupBy("order_id").agg(*[F.sum(c).cast(money).alias(c) for c in ("items_value", "paid_value")])
    differing = sums.where(~F.coalesce(F.col("items_value") == F.col("paid_value"), F.lit(False)))
    difference = F.coalesce("paid_value", F.lit(0)) - F.coalesce("items_value", F.lit(0))
    return differing.join(orders.select("order_id", "order_status"), "order_id", "left").select(
        "order_id", "order_status", "items_value", "paid_value", difference.cast(money).alias("difference")
    )
