"""Where customers and sellers are, from the known points of their zip prefixes.

A few delivered points lie far outside the country. They are left out, and the
median keeps those that are merely misplaced from moving a place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import SECONDS_PER_DAY
from ledgerline.operators.medians import grouped_medians
from ledgerline.plans.dashboard import DEFAULT_WINDOW, AnalysisWindow
from ledgerline.plans.scope import union_by_name

# The country's outermost latitudes and longitudes, ends included.
LATITUDES = (-34.0, 6.0)
LONGITUDES = (-74.0, -28.0)
EARTH_RADIUS_KM = 6371.0
DISTANCE_STEP_KM = 100


def known_points(geolocation: DataFrame) -> DataFrame:
    """Points inside the country: zip_prefix, lat and lng; repeated rows stay."""
    return geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("zip_prefix"),
        F.col("geolocation_lat").alias("lat"),
        F.col("geolocation_lng").alias("lng"),
    ).where(F.col("lat").between(*LATITUDES) & F.col("lng").between(*LONGITUDES))


def customer_geography(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Per state: persons, distinct zip prefixes and the median position of the prefixes' points.

    A prefix that lies in several states lends its points to each of them.
    """
    persons = customers.select("customer_state", "customer_unique_id").distinct()
    prefixes = customers.select("customer_state", F.col("customer_zip_code_prefix").alias("zip_prefix")).distinct()
    medians = grouped_medians(known_points(geolocation).join(prefixes, "zip_prefix"), ["customer_state"], ["lat", "lng"])
    counts = [
        persons.groupBy("customer_state").agg(F.count("customer_unique_id").alias("customers")),
        prefixes.groupBy("customer_state").agg(F.count("zip_prefix").alias("zip_prefixes")),
        medians.select("customer_state", F.col("lat").alias("median_lat"), F.col("lng").alias("median_lng")),
    ]
    # Stacked and grouped rather than joined, so that the row of customers without a state meets, too.
    measures = ["customers", "zip_prefixes", "median_lat", "median_lng"]
    return union_by_name(counts).groupBy("customer_state").agg(*[F.max(c).alias(c) for c in measures])


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Distance on a sphere by the haversine formula; NULL when a coordinate is."""
    a = (
        F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
        + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lng2 - lng1) / 2), 2)
    )
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.when(a > 1, 1.0).otherwise(a)))


def order_distances(shipments: DataFrame, customers: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Add ``distance_km`` from seller to customer; ``shipments`` has customer_id and seller_id.

    Rows without a known customer are dropped. The distance is NULL when the seller
    or the position of either prefix is unknown.
    """
    places = grouped_medians(known_points(geolocation), ["zip_prefix"], ["lat", "lng"])

    def located(table: DataFrame, key: str, prefix: str, side: str) -> DataFrame:
        at = places.select(F.col("zip_prefix").alias(prefix), F.col("lat").alias(f"{side}_lat"), F.col("lng").alias(f"{side}_lng"))
        return table.select(key, prefix).join(at, prefix, "left").drop(prefix)

    to = located(customers, "customer_id", "customer_zip_code_prefix", "to")
    start = located(sellers, "seller_id", "seller_zip_code_prefix", "from")
    distance = great_circle_km(F.col("from_lat"), F.col("from_lng"), F.col("to_lat"), F.col("to_lng"))
    joined = shipments.join(to, "customer_id").join(start, "seller_id", "left").withColumn("distance_km", distance)
    return joined.drop("from_lat", "from_lng", "to_lat", "to_lng")


def delivery_by_distance(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    geolocation: DataFrame,
    window: AnalysisWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Freight, delivery time and lateness of shipments, in steps of 100 km from seller to customer.

    A shipment is what one seller sends for one order.
    """
    delivered_at, estimated = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    freight = items.groupBy("order_id", "seller_id").agg(F.sum(F.coalesce("freight_value", F.lit(0))).alias("freight"))
    o = window.orders(orders).select(
        "order_id",
        "customer_id",
        F.timestamp_diff("SECOND", F.col("order_purchase_timestamp"), delivered_at).alias("seconds"),
        (delivered_at > estimated).alias("late"),
    )
    shipments = order_distances(o.join(freight, "order_id"), customers, sellers, geolocation)
    step = (F.floor(F.col("distance_km") / DISTANCE_STEP_KM) * DISTANCE_STEP_KM).cast("int")
    return shipments.groupBy(step.alias("distance_from_km")).agg(
        F.count(F.lit(1)).alias("shipments"),
        (F.sum("freight").cast("double") / F.count(F.lit(1))).alias("avg_freight"),
        (F.avg("seconds") / SECONDS_PER_DAY).alias("avg_delivery_days"),
        F.try_divide(100.0 * F.count_if("late"), F.count("late")).alias("late_pct"),
    )
