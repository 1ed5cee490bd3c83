"""The cleaned marketplace tables of one data folder, built lazily.

``Marketplace(spark, data_dir)`` reads each raw table on first use and
exposes its cleaned form. Nothing is computed until an action runs: every
report is one logical plan from the raw Parquet files to its result, so
Catalyst prunes columns and pushes filters down to the scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import cleaning
from ledgerline.sources.raw import read_raw


class Marketplace:
    """Raw and cleaned tables of a folder holding the nine raw Parquet tables."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, name: str, with_order: bool = True) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name, with_order=with_order)

    @cached_property
    def orders(self) -> DataFrame:
        return cleaning.clean_orders(self.raw("order_headers"))

    @cached_property
    def items(self) -> DataFrame:
        return cleaning.clean_order_items(self.raw("order_items"))

    @cached_property
    def customers(self) -> DataFrame:
        return cleaning.clean_customers(self.raw("buyers"))

    @cached_property
    def sellers(self) -> DataFrame:
        return cleaning.clean_sellers(self.raw("sellers"))

    @cached_property
    def products(self) -> DataFrame:
        return cleaning.clean_products(self.raw("products"))

    @cached_property
    def reviews(self) -> DataFrame:
        return cleaning.clean_reviews(self.raw("order_reviews", with_order=False))

    @cached_property
    def translation(self) -> DataFrame:
        return cleaning.clean_translation(self.raw("category_translation", with_order=False))

    @cached_property
    def geolocation(self) -> DataFrame:
        return cleaning.clean_geolocation(self.raw("geolocation", with_order=False))

    @cached_property
    def payments(self) -> DataFrame:
        return self.raw("order_payments", with_order=False)

    CLEANED = ("orders", "items", "customers", "sellers", "products", "reviews", "translation", "geolocation")

    def register_views(self, prefix: str = "clean_") -> list[str]:
        """Register the cleaned tables as temporary views for ``spark.sql``; returns their names.

        ``clean_orders``, ``clean_items``, ``clean_customers`` and so on, plus
        ``order_payments`` as delivered.
        """
        names = []
        for attr in self.CLEANED:
            name = f"{prefix}{attr}"
            getattr(self, attr).createOrReplaceTempView(name)
            names.append(name)
        self.payments.createOrReplaceTempView("order_payments")
        return names + ["order_payments"]
