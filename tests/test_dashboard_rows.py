"""Tables computed from the shared order rows equal those computed from the cleaned tables."""

from __future__ import annotations

from ledgerline.plans import dashboard


def test_order_rows_give_the_same_tables(spark):
    times = "timestamp_ntz'2017-05-0{} 10:00:00'"
    rows = [("a", "x", 1, 3, 4), ("b", "y", 1, 6, 4), ("no items", "x", 2, 3, 4), ("no customer", "gone", 2, 3, 4), ("undated", "x", 2, None, 4)]
    orders = spark.sql(
        "select * from values "
        + ", ".join(f"('{o}', '{c}', 'delivered', " + ", ".join("null" if d is None else times.format(d) for d in days) + ")" for o, c, *days in rows)
        + " as t(order_id, customer_id, order_status, order_purchase_timestamp, order_delivered_customer_date, order_estimated_delivery_date)"
    )
    customers = spark.createDataFrame([("x", "p", "SP"), ("y", "p", None)], "customer_id string, customer_unique_id string, customer_state string")
    sold = [("a", 1.0), ("a", 2.5), ("b", 4.0), ("no customer", 8.0), ("undated", 16.0)]
    items = spark.createDataFrame(sold, "order_id string, price double").selectExpr(
        "order_id", "cast(price as decimal(10,2)) price", "cast(1 as decimal(10,2)) freight_value"
    )
    reviews = spark.createDataFrame([("a", 5), ("a", 2), ("no items", 1), ("b", None)], "order_id string, review_score int")
    each = dashboard.order_rows(orders, customers, items, reviews)
    sold = dashboard.sold_to_customers(each)
    assert each.count() == 5 and sold.count() == 3
    pairs = [
        (dashboard.revenue_of_months(sold), dashboard.monthly_revenue(orders, customers, items)),
        (dashboard.revenue_of_states(sold), dashboard.revenue_by_state(orders, customers, items)),
        (dashboard.summary_of_deliveries(each.where("item_rows is not null")), dashboard.delivery_review_summary(orders, items, reviews)),
        (dashboard.kpis_of_orders(each), dashboard.kpi_summary(orders, customers, items, reviews)),
    ]
    for shared, own in pairs:
        assert shared.columns == own.columns and shared.collect() == own.collect() != []
