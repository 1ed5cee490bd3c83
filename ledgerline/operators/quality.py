"""Profiles and checks of the marketplace tables.

Profiles describe tables (rows, columns, NULLs, surplus key rows, orphans,
values that do not fit the warehouse types). Checks return a *violation
report*, one row per rule with the number of offending rows, and
``enforce`` turns a report into an exception. Each report is one Spark job
built from aggregates, unioned across tables, so nine tables are profiled in
one plan rather than nine driver-side loops over data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import TIMESTAMP_TEXT, parse_timestamp
from ledgerline.operators.quantiles import interpolated_quantiles_many
from ledgerline.sources.schemas import (
    ID_COLUMNS,
    ID_MAX_LENGTH,
    RAW_KEYS,
    RAW_REFERENCES,
    RAW_TIMESTAMPS,
    STATE_COLUMNS,
    STATE_MAX_LENGTH,
)


class DataQualityError(ValueError):
    """A table breaks a rule that a job must not continue past."""


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Profiles -------------------------------------------------------------------


def table_profile(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str] | None] = RAW_KEYS) -> DataFrame:
    """Per table: rows, columns and surplus rows per key (rows minus distinct keys).

    NULLs in a key column count as equal to each other. A table without a
    key gets a NULL surplus.
    """
    frames = []
    for name, df in tables.items():
        key = keys.get(name)
        aggs = [F.count(F.lit(1)).alias("row_count")]
        if key:
            aggs.append(F.count_distinct(F.struct(*key)).alias("distinct_keys"))
        a = df.agg(*aggs)
        surplus = (F.col("row_count") - F.col("distinct_keys")) if key else F.lit(None)
        frames.append(
            a.select(
                F.lit(name).alias("table_name"),
                F.col("row_count").cast("bigint"),
                F.lit(len(df.columns)).cast("int").alias("column_count"),
                surplus.cast("bigint").alias("duplicate_key_rows"),
            )
        )
    return _union(frames)


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column holding NULLs: the number of NULL rows."""
    frames = []
    for name, df in tables.items():
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        long = counts.unpivot([], df.columns, "column_name", "null_count")
        frames.append(long.select(F.lit(name).alias("table_name"), "column_name", F.col("null_count").cast("bigint")))
    return _union(frames).where(F.col("null_count") > 0)


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: position from 1, stored type and number of different non-NULL values.

    The values of all columns are laid under each other as text, so a table is
    read once and any number of columns is counted exactly with one shuffle.
    NaN is one value, and 0.0 and -0.0 are the same.
    """
    frames = []
    for name, df in tables.items():
        fields = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields, 1)]
        columns = [F.struct(F.lit(i).alias("column_position"), _as_text(df[f"`{c}`"], kind).alias("value")) for i, c, kind in fields]
        described = [
            F.struct(F.lit(i).alias("column_position"), F.lit(c).alias("column_name"), F.lit(kind).alias("data_type")) for i, c, kind in fields
        ]
        # A row of NULLs for each column keeps columns without values, and empty tables.
        one = df.sparkSession.range(1)
        none = one.select(F.inline(F.array(*[F.struct(F.lit(i).alias("column_position"), F.lit(None).cast("string").alias("value")) for i, _, _ in fields])))
        values = df.select(F.inline(F.array(*columns))).union(none).distinct()
        counted = values.groupBy("column_position").agg(F.count("value").alias("distinct_values"))
        named = one.select(F.inline(F.array(*described)))
        frames.append(
            counted.join(named, "column_position").select(
                F.lit(name).alias("table_name"), "column_name", "column_position", "data_type", "distinct_values"
            )
        )
    return _union(frames)


def _as_text(c: Column, kind: str) -> Column:
    """A value as text that differs for different values."""
    if kind in ("double", "float"):
        return (c + F.lit(0.0).cast(kind)).cast("string")
    if kind == "binary":
        return F.hex(c)
    return F.to_json(F.struct(c)) if kind.startswith(("array", "struct", "map")) else c.cast("string")


def foreign_key_orphans(
    tables: Mapping[str, DataFrame],
    references: Sequence[tuple[str, str, str, str]] = RAW_REFERENCES,
) -> DataFrame:
    """Per relationship: child rows whose non-NULL reference has no parent row.

    A left anti join against the parent's distinct keys; the parent side is
    de-duplicated first so a repeated parent key does not matter.
    """
    frames = []
    for child, column, parent, parent_column in references:
        refs = tables[child].select(F.col(column).alias("_ref")).where(F.col("_ref").isNotNull())
        parents = tables[parent].select(F.col(parent_column).alias("_ref")).distinct()
        orphans = refs.join(parents, "_ref", "left_anti").agg(F.count(F.lit(1)).alias("orphan_rows"))
        frames.append(
            orphans.select(
                F.lit(child).alias("child_table"),
                F.lit(column).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                F.col("orphan_rows").cast("bigint"),
            )
        )
    return _union(frames)


def bad_timestamp(c: Column | str) -> Column:
    """A non-NULL text that is not a real time written ``yyyy-MM-dd HH:mm:ss``."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & parse_timestamp(col).isNull()


def column_type_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per checked column: values that do not fit the warehouse type or length.

    Checked are the text timestamps, every id column (at most 40 characters)
    and the state columns (at most 2 characters, padding included).
    """
    frames = []
    for name, df in tables.items():
        checks: list[tuple[str, Column]] = []
        for c in df.columns:
            if c in RAW_TIMESTAMPS.get(name, ()):
                checks.append((c, bad_timestamp(c)))
            elif c in ID_COLUMNS:
                checks.append((c, F.length(c) > ID_MAX_LENGTH))
            elif c in STATE_COLUMNS:
                checks.append((c, F.length(c) > STATE_MAX_LENGTH))
        if not checks:
            continue
        counts = df.agg(*[F.count_if(F.coalesce(rule, F.lit(False))).alias(c) for c, rule in checks])
        long = counts.unpivot([], [c for c, _ in checks], "column_name", "bad_values")
        frames.append(long.select(F.lit(name).alias("table_name"), "column_name", F.col("bad_values").cast("bigint")))
    return _union(frames)


def dedup_audit(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows before and after its cleaning step, and the difference."""
    frames = []
    for name, raw in before.items():
        b = raw.agg(F.count(F.lit(1)).alias("rows_before"))
        a = after[name].agg(F.count(F.lit(1)).alias("rows_after"))
        frames.append(
            b.unionByName(a, allowMissingColumns=True)
            .agg(F.max("rows_before").alias("rows_before"), F.max("rows_after").alias("rows_after"))
            .select(
                F.lit(name).alias("table_name"),
                "rows_before",
                "rows_after",
                (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
            )
        )
    return _union(frames)


def value_counts(df: DataFrame, column: str, name: str = "count") -> DataFrame:
    """Rows per non-NULL value, most frequent first, ties by value."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(name))
        .orderBy(F.col(name).desc(), F.col(column))
    )


def describe_numeric(df: DataFrame, columns: Sequence[str], places: int = 2) -> DataFrame:
    """Per column: count, mean, sample deviation, min, interpolated quartiles and max.

    Quartiles are linearly interpolated at position ``q·(n-1)`` of the sorted
    values (``summary()`` would return data values instead) and come from the
    distributed order statistics of ``ledgerline.operators.quantiles``.
    Statistics are rounded to ``places`` decimals, ties to even.
    """
    quartiles = (Fraction(1, 4), Fraction(1, 2), Fraction(3, 4))
    q = interpolated_quantiles_many(df, {c: quartiles for c in columns})
    frames = []
    for name in columns:
        c = F.col(name).cast("double")
        stats = df.agg(
            F.count(c).alias("count"),
            F.avg(c).alias("mean"),
            F.stddev_samp(c).alias("std"),
            F.min(c).alias("min"),
            F.max(c).alias("max"),
        )
        frames.append(
            stats.select(
                F.lit(name).alias("metric"),
                "count",
                *[F.bround(F.col(k), places).alias(k) for k in ("mean", "std", "min")],
                *[
                    F.bround(F.lit(q[name][f]).cast("double"), places).alias(f"p{int(f * 100)}")
                    for f in quartiles
                ],
                F.bround(F.col("max"), places).alias("max"),
            )
        )
    return _union(frames)


# Checks ---------------------------------------------------------------------


def _report(table: str, checks: Sequence[tuple[str, str, Column]], df: DataFrame) -> DataFrame:
    """One row per (rule, column) with the count of rows where ``bad`` holds."""
    counts = df.agg(*[F.count_if(F.coalesce(bad, F.lit(False))).alias(f"c{i}") for i, (_, _, bad) in enumerate(checks)])
    # The single row of counts is unfolded, so the table is read once for all rules.
    rows = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(rule).alias("rule"),
            F.lit(column).alias("column_name"),
            F.col(f"c{i}").cast("bigint").alias("violations"),
        )
        for i, (rule, column, _) in enumerate(checks)
    ]
    return counts.select(F.inline(F.array(*rows)))


def check_not_null(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Violation report: rows where a required column is NULL."""
    return _report(table, [("not_null", c, F.col(c).isNull()) for c in columns], df)


def check_range(df: DataFrame, table: str, column: str, low: int, high: int) -> DataFrame:
    """Violation report: values outside ``[low, high]``; NULL is a violation too."""
    c = F.col(column)
    return _report(table, [("range", column, ~F.coalesce(c.between(low, high), F.lit(False)))], df)


def check_non_negative(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Violation report: negative values; zero and NULL pass."""
    return _report(table, [("non_negative", c, F.col(c) < 0) for c in columns], df)


def check_unique(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """Violation report: surplus rows per key value (NULL key values are equal)."""
    surplus = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("violations")
    )
    return surplus.select(
        F.lit(table).alias("table_name"),
        F.lit("unique").alias("rule"),
        F.lit(",".join(key)).alias("column_name"),
        "violations",
    )


def check_references(
    tables: Mapping[str, DataFrame], references: Sequence[tuple[str, str, str, str]]
) -> DataFrame:
    """Violation report: orphan references, one row per relationship."""
    orphans = foreign_key_orphans(tables, references)
    return orphans.select(
        F.col("child_table").alias("table_name"),
        F.concat(F.lit("references "), F.col("parent_table")).alias("rule"),
        F.col("child_column").alias("column_name"),
        F.col("orphan_rows").alias("violations"),
    )


def check_lengths(df: DataFrame, table: str) -> DataFrame | None:
    """Violation report: ids over 40 and states over 2 characters, or None if none apply."""
    checks = [("max_length", c, F.length(c) > ID_MAX_LENGTH) for c in df.columns if c in ID_COLUMNS]
    checks += [("max_length", c, F.length(c) > STATE_MAX_LENGTH) for c in df.columns if c in STATE_COLUMNS]
    return _report(table, checks, df) if checks else None


def combine_reports(reports: Sequence[DataFrame | None]) -> DataFrame:
    return _union([r for r in reports if r is not None])


def enforce(report: DataFrame) -> None:
    """Raise ``DataQualityError`` listing every rule with violations.

    The report holds one row per rule, so collecting its failing rows is
    bounded by the number of rules, not by the data.
    """
    failing = report.where(F.col("violations") > 0).collect()
    if failing:
        detail = "; ".join(
            f"{r['table_name']}.{r['column_name']} {r['rule']}: {r['violations']} rows" for r in failing
        )
        raise DataQualityError(detail)


__all__ = [
    "DataQualityError",
    "TIMESTAMP_TEXT",
    "bad_timestamp",
    "check_lengths",
    "check_non_negative",
    "check_not_null",
    "check_range",
    "check_references",
    "check_unique",
    "column_type_violations",
    "combine_reports",
    "dedup_audit",
    "describe_numeric",
    "enforce",
    "foreign_key_orphans",
    "null_profile",
    "table_profile",
    "value_counts",
]
