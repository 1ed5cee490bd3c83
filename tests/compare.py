"""Comparison of a Spark result with a DuckDB reference result.

Rows are compared as multisets after sorting on every column; doubles match
within a relative tolerance, everything else exactly. ``ordered=True`` also
requires the same row order.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

RAW_TABLES = (
    "order_headers",
    "order_items",
    "order_payments",
    "order_reviews",
    "buyers",
    "sellers",
    "products",
    "geolocation",
    "category_translation",
)


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables of ``data_dir`` registered as views."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _same(a, b, rel_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel_tol, abs_tol=1e-9)
    return a == b


def mismatches(spark_rows, spark_cols, duck_rows, duck_cols, rel_tol=1e-9, ordered=False, limit=5):
    """Differences between two results, as readable strings (empty when they match)."""
    problems = []
    if list(spark_cols) != list(duck_cols):
        problems.append(f"columns differ: {list(spark_cols)} vs {list(duck_cols)}")
        return problems
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
    if not ordered:
        a, b = sorted(a, key=_sort_key), sorted(b, key=_sort_key)
    for x, y in zip(a, b):
        if not all(_same(p, q, rel_tol) for p, q in zip(x, y)):
            problems.append(f"spark {x}\n   duck {y}")
            if len(problems) >= limit:
                break
    return problems


def compare(df, con: duckdb.DuckDBPyConnection, sql: str, rel_tol=1e-9, ordered=False):
    rows = df.collect()
    rel = con.execute(sql)
    duck_cols = [d[0] for d in rel.description]
    duck_rows = rel.fetchall()
    return mismatches(rows, df.columns, duck_rows, duck_cols, rel_tol=rel_tol, ordered=ordered)
