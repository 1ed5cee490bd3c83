"""Where orders lose their time, and which of them are overdue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import DELIVERED, SECONDS_PER_DAY, delivery_status, month_start, whole_days
from ledgerline.operators.medians import grouped_quantiles
from ledgerline.plans.dashboard import DEFAULT_WINDOW, AnalysisWindow
from ledgerline.session import materialize

# Each stage with the times at which it starts and ends.
STAGES = {
    "approval": ("order_purchase_timestamp", "order_approved_at"),
    "handover": ("order_approved_at", "order_delivered_carrier_date"),
    "transport": ("order_delivered_carrier_date", "order_delivered_customer_date"),
}
# Orders in these states wait for nothing.
CLOSED = (DELIVERED, "canceled", "unavailable")


def fulfilment_stage_times(orders: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """Per purchase month, delivery status and stage: orders, and mean, median and 90 % quantile of the days it took.

    A stage with an unknown time, or one that ends before it starts, is left
    out; the order's other stages still count.
    """
    keys = ["order_month", "delivery_status", "stage"]
    stages = [F.struct(F.lit(s).alias("stage"), F.timestamp_diff("SECOND", F.col(a), F.col(b)).alias("seconds")) for s, (a, b) in STAGES.items()]
    lasted = window.orders(orders).select(
        month_start("order_purchase_timestamp").alias("order_month"),
        delivery_status("order_delivered_customer_date", "order_estimated_delivery_date").alias("delivery_status"),
        F.inline(F.array(*stages)),
    )
    lasted = materialize(lasted.where("seconds >= 0"), "stage_times")
    means = lasted.groupBy(*keys).agg(F.count(F.lit(1)).alias("orders"), (F.avg("seconds") / SECONDS_PER_DAY).alias("avg_days"))
    quantiles = grouped_quantiles(lasted, keys, ["seconds"], {"median": 0.5, "p90": 0.9})
    days = [(F.col(f"seconds_{q}") / SECONDS_PER_DAY).alias(f"{q}_days") for q in ("median", "p90")]
    return means.join(quantiles, keys).select(*keys, "orders", "avg_days", *days)


def overdue_orders(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Undelivered orders past their estimate, one row per order and seller, with the step they wait for.

    The day of reference is one day after the latest purchase. An order without
    items has one row, without seller and value; items without a seller form one
    row, too. An unknown amount counts as 0, an unknown status as open.
    """
    estimate, status = F.col("order_estimated_delivery_date"), F.col("order_status")
    as_of = orders.agg((F.max("order_purchase_timestamp") + F.make_dt_interval(F.lit(1))).alias("as_of")).scalar()
    waiting_for = (
        F.when(F.col("order_delivered_carrier_date").isNotNull(), "delivery")
        .when(F.col("order_approved_at").isNotNull(), "handover")
        .otherwise("approval")
    )
    open_orders = orders.where(F.col("order_delivered_customer_date").isNull() & ~F.coalesce(status.isin(*CLOSED), F.lit(False)))
    late = open_orders.withColumn("as_of", as_of).where(estimate < F.col("as_of")).select(
        "order_id", "customer_id", waiting_for.alias("waiting_for"), whole_days(estimate, "as_of").alias("overdue_days")
    )
    value = F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0))
    rows = late.join(items.select("order_id", "seller_id", value.alias("value")), "order_id", "left")
    rows = rows.groupBy("order_id", "seller_id", "customer_id", "waiting_for", "overdue_days").agg(F.sum("value").alias("items_value"))
    return rows.join(customers.select("customer_id", "customer_state"), "customer_id", "left").select(
        "order_id", "seller_id", "customer_state", "waiting_for", "overdue_days", F.col("items_value").cast("decimal(38,2)").alias("items_value")
    )
