"""Reference SQL of the raw-table profiles and of the cleaning audits, for DuckDB."""

from __future__ import annotations

from ledgerline.functions.sql_text import parse_ts
from ledgerline.operators.cleaning_sql import with_clean_tables
from ledgerline.sources.schemas import (
    ID_COLUMNS,
    RAW_KEYS,
    RAW_REFERENCES,
    RAW_SCHEMAS,
    RAW_TABLES,
    RAW_TIMESTAMPS,
    STATE_COLUMNS,
)


def _profile(table: str) -> str:
    cols = RAW_SCHEMAS[table].fieldNames()
    key = RAW_KEYS[table]
    surplus = (
        f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(key)} FROM {table}))" if key else "NULL"
    )
    return (
        f"SELECT '{table}' AS table_name, count(*) AS row_count, CAST({len(cols)} AS INTEGER) AS column_count, "
        f"CAST({surplus} AS BIGINT) AS duplicate_key_rows FROM {table}"
    )


RAW_PROFILE_SQL = "\nUNION ALL\n".join(_profile(t) for t in RAW_TABLES)


def _nulls(table: str) -> str:
    cols = RAW_SCHEMAS[table].fieldNames()
    counts = ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in cols)
    return (
        f"SELECT '{table}' AS table_name, column_name, null_count FROM "
        f"(UNPIVOT (SELECT {counts} FROM {table}) ON {', '.join(cols)} INTO NAME column_name VALUE null_count)"
    )


NULL_PROFILE_SQL = (
    "SELECT * FROM (\n" + "\nUNION ALL\n".join(_nulls(t) for t in RAW_TABLES) + "\n) WHERE null_count > 0"
)


def _orphans(child: str, column: str, parent: str, parent_column: str) -> str:
    return (
        f"SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table, "
        f"(SELECT count(*) FROM {child} c WHERE c.{column} IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM {parent} p WHERE p.{parent_column} = c.{column})) AS orphan_rows"
    )


FOREIGN_KEY_ORPHANS_SQL = "\nUNION ALL\n".join(_orphans(*r) for r in RAW_REFERENCES)


def _violations(table: str) -> list[str]:
    out = []
    for c in RAW_SCHEMAS[table].fieldNames():
        if c in RAW_TIMESTAMPS.get(table, ()):
            bad = f"{c} IS NOT NULL AND {parse_ts(c)} IS NULL"
        elif c in ID_COLUMNS:
            bad = f"length({c}) > 40"
        elif c in STATE_COLUMNS:
            bad = f"length({c}) > 2"
        else:
            continue
        out.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {bad}) AS bad_values FROM {table}"
        )
    return out


COLUMN_TYPE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    q for t in RAW_TABLES if t != "category_translation" for q in _violations(t)
)

_AUDITED = (
    ("order_headers", "clean_orders"),
    ("order_items", "clean_order_items"),
    ("products", "clean_products"),
    ("sellers", "clean_sellers"),
    ("buyers", "clean_customers"),
    ("order_reviews", "clean_reviews"),
)

DEDUP_AUDIT_SQL = with_clean_tables(
    "\nUNION ALL\n".join(
        f"SELECT '{raw}' AS table_name, (SELECT count(*) FROM {raw}) AS rows_before, "
        f"(SELECT count(*) FROM {clean}) AS rows_after, "
        f"(SELECT count(*) FROM {raw}) - (SELECT count(*) FROM {clean}) AS rows_removed"
        for raw, clean in _AUDITED
    )
)

STATUS_VALUE_COUNTS_SQL = with_clean_tables(
    """SELECT order_status, count(*) AS orders FROM clean_orders
WHERE order_status IS NOT NULL GROUP BY order_status ORDER BY orders DESC, order_status"""
)

_LOADED = (
    ("customers", "clean_customers"),
    ("sellers", "clean_sellers"),
    ("products", "clean_products"),
    ("category_translation", "clean_translation"),
    ("geolocation", "clean_geolocation"),
    ("orders", "clean_orders"),
    ("order_items", "clean_order_items"),
    ("order_payments", "order_payments"),
    ("order_reviews", "clean_reviews"),
)

WAREHOUSE_LOAD_SQL = with_clean_tables(
    "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {src}) AS rows_loaded" for table, src in _LOADED
    )
)

CSV_INGEST_ROUNDTRIP_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, CAST(0 AS BIGINT) AS differing_rows FROM {t}"
    for t in RAW_TABLES
)
