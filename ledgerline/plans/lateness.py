"""How likely new orders are to arrive late, learned from past deliveries.

A logistic regression is fitted on the cluster. It sees only what is known when
an order is placed: the promised time, the seller's time to hand it over, the
distance, and what the items cost to ship and weigh.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import DELIVERED, WINDOW_END, WINDOW_START, fractional_days, in_window, ntz_literal
from ledgerline.plans.geography import order_distances
from ledgerline.session import materialize

# Orders placed from here on are scored; what was delivered before is learned from.
SCORE_START = dt.datetime(2018, 6, 1)
# Probabilities keep this many decimals, below which the order of summation in the fit shows.
DECIMALS = 6
MEASURES = ("promised_days", "handover_days", "distance_km", "freight", "price", "items", "weight_kg")


def known_at_purchase(
    orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame, sellers: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Per order the measures in ``MEASURES``, NULL where unknown; the distance is that of the farthest seller."""
    i = items.select("order_id", "seller_id", "product_id", "price", "freight_value", "shipping_limit_date")
    parts = i.join(products.select("product_id", "product_weight_g"), "product_id", "left").groupBy("order_id", "seller_id").agg(
        F.sum("price").cast("double").alias("price"),
        F.sum("freight_value").cast("double").alias("freight"),
        F.count(F.lit(1)).alias("items"),
        (F.sum("product_weight_g") / 1000).alias("weight_kg"),
        F.max("shipping_limit_date").alias("limit"),
    )
    placed = order_distances(orders.select("order_id", "customer_id").join(parts, "order_id"), customers, sellers, geolocation)
    whole = placed.groupBy("order_id").agg(
        *[F.sum(c).alias(c) for c in ("price", "freight", "items", "weight_kg")],
        F.max("distance_km").alias("distance_km"),
        F.max("limit").alias("limit"),
    )
    bought = "order_purchase_timestamp"
    return (
        orders.join(whole, "order_id", "left")
        .withColumn("promised_days", fractional_days(bought, "order_estimated_delivery_date"))
        .withColumn("handover_days", fractional_days(bought, "limit"))
    )


def late_delivery_risk(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    geolocation: DataFrame,
    learn_from: dt.datetime = WINDOW_START,
    score_from: dt.datetime = SCORE_START,
    score_to: dt.datetime = WINDOW_END,
) -> DataFrame:
    """Per order placed in ``[score_from, score_to)``: late_probability, and was_late once that is known.

    Learns from orders placed from ``learn_from`` on and delivered before
    ``score_from``. If none of these or all of them were late, every order gets
    that same probability; without any, 0.
    """
    delivered_at, estimated = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    late = F.when(F.col("order_status") == DELIVERED, delivered_at > estimated)
    past = in_window("order_purchase_timestamp", learn_from, score_from) & (delivered_at < ntz_literal(score_from))
    new = in_window("order_purchase_timestamp", score_from, score_to)
    rows = known_at_purchase(orders.where(past | new), items, customers, products, sellers, geolocation)
    # An unknown measure is 0, and a column of its own says so. Two curves let the promised time count most where it is short.
    unknown = [F.col(c).isNull().cast("double").alias(f"no_{c}") for c in MEASURES]
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in MEASURES]
    promised = F.greatest(F.coalesce("promised_days", F.lit(0.0)), F.lit(0.0))
    curves = [F.sqrt(promised).alias("promised_root"), F.exp(-promised / 10).alias("promised_short")]
    rows = materialize(rows.select("order_id", new.alias("new"), late.alias("was_late"), *filled, *unknown, *curves), "delivery_features")

    learned, scored = rows.where(~F.col("new") & F.col("was_late").isNotNull()), rows.where("new")
    seen = learned.agg(F.count_if("was_late").alias("late"), F.count(F.lit(1)).alias("all")).first()
    if seen["late"] in (0, seen["all"]):
        constant = 1.0 if seen["late"] else 0.0
        return scored.select("order_id", F.lit(constant).alias("late_probability"), "was_late")
    inputs = [c for c in rows.columns if c not in ("order_id", "new", "was_late")]
    labelled = learned.withColumn("label", F.col("was_late").cast("double"))
    model = LogisticRegression(regParam=1e-4).fit(VectorAssembler(inputCols=inputs, outputCol="features").transform(labelled))
    # Written as an expression, so that scoring stays within generated code.
    odds = F.lit(model.intercept)
    for weight, name in zip(model.coefficients.toArray().tolist(), inputs, strict=True):
        odds = odds + weight * F.col(name)
    return scored.select("order_id", F.round(1 / (1 + F.exp(-odds)), DECIMALS).alias("late_probability"), "was_late")
