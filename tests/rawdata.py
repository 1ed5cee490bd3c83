"""Where the test tables are, and small raw tables built by the tests, written as Parquet in file order."""

from __future__ import annotations

import os

from ledgerline.sources.schemas import RAW_SCHEMAS, RAW_TABLES

ORDER_COLUMNS = RAW_SCHEMAS["order_headers"].fieldNames()


def data_root() -> str:
    """The folder that holds the sf0.001, sf0.01, sf0.1 and odd table sets."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


def write_raw(spark, folder: str, table: str, rows: list[tuple]) -> None:
    """Write ``rows`` as the raw table ``table`` under ``folder``, keeping their order."""
    df = spark.createDataFrame(rows, RAW_SCHEMAS[table])
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{table}.parquet")


def write_all(spark, folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write every raw table, empty where ``tables`` gives no rows; returns the folder."""
    for t in RAW_TABLES:
        write_raw(spark, folder, t, tables.get(t, []))
    return folder


def order(order_id, customer_id, status="delivered", purchased="2017-03-10 10:00:00",
          delivered="2017-03-15 10:00:00", estimated="2017-03-20 00:00:00"):
    """An order_headers row; approval and carrier times are left NULL."""
    return (order_id, customer_id, status, purchased, None, None, delivered, estimated)


def item(order_id, n, price, freight="0.00", product="p1", seller="s1"):
    from decimal import Decimal

    return (
        order_id,
        n,
        product,
        seller,
        "2017-03-12 10:00:00",
        None if price is None else Decimal(price),
        None if freight is None else Decimal(freight),
    )


def buyer(customer_id, person, state="SP", city="sao paulo"):
    return (customer_id, person, 1000, city, state)


def review(review_id, order_id, score, title=None, message=None):
    return (review_id, order_id, score, title, message, "2017-03-21 00:00:00", "2017-03-22 10:00:00")
