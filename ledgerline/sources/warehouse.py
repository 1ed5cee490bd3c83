"""The typed warehouse: nine catalog tables with keys and references checked.

``create_schema`` (re)creates the nine tables with their declared types.
``load_warehouse`` stages the cleaned tables, checks every key, reference and
length rule on all of them *before* writing any warehouse table, then loads
parents before children with ``INSERT OVERWRITE``, so a re-run (also after a
stop half-way) replaces the contents and ends with the same tables. ``append_table`` adds a batch to an
existing table by column name and refuses keys that repeat; ``upsert_table``
also replaces rows that have changed.

Tables are external Parquet tables under one location on shared storage,
by default a ``warehouse`` folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import quality
from ledgerline.session import materialize, new_run_folder, scratch_root
from ledgerline.sources.schemas import (
    WAREHOUSE_KEYS,
    WAREHOUSE_REFERENCES,
    WAREHOUSE_SCHEMAS,
    WAREHOUSE_SOURCES,
)

DEFAULT_DATABASE = "marketplace_warehouse"

# Rows per written file when appending, the batch size of the load.
APPEND_BATCH_ROWS = 5000


def default_location(spark: SparkSession, database: str) -> str:
    return f"{scratch_root(spark)}/ledgerline/warehouse/{database}"


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_schema(spark: SparkSession, database: str = DEFAULT_DATABASE, location: str | None = None) -> str:
    """Drop and recreate the nine typed tables; returns the database location.

    Dropping an external table keeps its files; the load that follows
    replaces them.
    """
    location = location or default_location(spark, database)
    for table, _ in WAREHOUSE_SOURCES:
        create_table(spark, database, table, location)
    return location


def create_table(spark: SparkSession, database: str, table: str, location: str) -> str:
    """Drop and recreate one typed table at ``location/table``; returns its qualified name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    name = f"`{database}`.`{table}`"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({_ddl(WAREHOUSE_SCHEMAS[table])}) USING parquet LOCATION '{location}/{table}'")
    return name


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select and cast ``df``'s columns by name into the table's declared order and types."""
    schema = WAREHOUSE_SCHEMAS[table]
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{table}: missing columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def warehouse_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One violation report for keys, references, lengths and the rules of the cleaning jobs.

    Reviews need an order and a score from 1 to 5, and items no negative
    money: what a cleaning job refuses never reaches the warehouse.
    """
    reports = []
    for table, df in tables.items():
        key = WAREHOUSE_KEYS.get(table)
        if key:
            reports.append(quality.check_not_null(df, table, list(key)))
            reports.append(quality.check_unique(df, table, list(key)))
        reports.append(quality.check_lengths(df, table))
    reports.append(quality.check_range(tables["order_reviews"], "order_reviews", "review_score", 1, 5))
    reports.append(quality.check_not_null(tables["order_reviews"], "order_reviews", ["order_id"]))
    reports.append(quality.check_non_negative(tables["order_items"], "order_items", ["price", "freight_value"]))
    reports.append(quality.check_references(tables, WAREHOUSE_REFERENCES))
    return quality.combine_reports(reports)


def empty_comments_as_null(reviews: DataFrame) -> DataFrame:
    """Cleaned reviews with empty comment title and message stored as NULL."""
    out = reviews
    for c in ("review_comment_title", "review_comment_message"):
        out = out.withColumn(c, F.when(F.col(c) != "", F.col(c)))
    return out


def load_warehouse(
    spark: SparkSession,
    cleaned: Mapping[str, DataFrame],
    database: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Check, then load the nine tables parents first; returns rows loaded per table.

    Each cleaned table is computed once: it is staged as Parquet in a fresh
    run folder (the nine stagings run as concurrent jobs), every key,
    reference and length rule is checked on the staged files in one job, and
    only then are the catalog tables replaced from the staged files, parents
    before children. A failed check leaves the catalog tables untouched.
    """
    database = database or DEFAULT_DATABASE
    staging = new_run_folder(spark, "warehouse_staging")
    conformed = {t: conform(cleaned[t], t) for t, _ in WAREHOUSE_SOURCES}
    with ThreadPoolExecutor(max_workers=len(conformed)) as pool:
        for f in [pool.submit(df.write.parquet, f"{staging}/{t}") for t, df in conformed.items()]:
            f.result()
    staged = {t: spark.read.parquet(f"{staging}/{t}") for t in conformed}
    quality.enforce(warehouse_checks(staged))
    create_schema(spark, database, location)
    loaded = []
    for table, _ in WAREHOUSE_SOURCES:
        obs = Observation(f"load_{table}")
        staged[table].observe(obs, F.count(F.lit(1)).alias("rows")).write.insertInto(
            f"`{database}`.`{table}`", overwrite=True
        )
        loaded.append((table, int(obs.get["rows"])))
    return spark.createDataFrame(loaded, "table_name string, rows_loaded bigint")


def _by_name(batch: DataFrame, target: DataFrame, table: str) -> DataFrame:
    """The columns of ``target``, taken from ``batch`` by name and cast to their types."""
    missing = [c for c in target.columns if c not in batch.columns]
    if missing:
        raise ValueError(f"batch lacks columns {missing} of {table}")
    return batch.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.schema])


def append_table(
    spark: SparkSession,
    batch: DataFrame,
    table: str,
    key: Sequence[str],
    batch_rows: int = APPEND_BATCH_ROWS,
) -> DataFrame:
    """Append ``batch`` to the catalog table ``table`` by column name; return the table.

    Fails, leaving the table unchanged, when a key of the batch is NULL,
    repeats inside the batch, or is already in the table. Files are written
    with at most ``batch_rows`` rows each.
    """
    target = spark.table(table)
    rows = _by_name(batch, target, table)
    present = rows.join(target.select(*key).distinct(), list(key), "left_semi")
    clash = present.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(table).alias("table_name"),
        F.lit("already present").alias("rule"),
        F.lit(",".join(key)).alias("column_name"),
        F.col("violations").cast("bigint"),
    )
    quality.enforce(
        quality.combine_reports(
            [quality.check_not_null(rows, table, list(key)), quality.check_unique(rows, table, list(key)), clash]
        )
    )
    previous = spark.conf.get("spark.sql.files.maxRecordsPerFile")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", str(batch_rows))
    try:
        rows.write.insertInto(table, overwrite=False)
    finally:
        spark.conf.set("spark.sql.files.maxRecordsPerFile", previous)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def upsert_table(spark: SparkSession, batch: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """Replace rows of the catalog table ``table`` that ``batch`` changes, and add those it lacks.

    Returns the table's rows with ``change``: inserted, updated or unchanged;
    two NULLs are equal. Rows that the batch does not name stay as they are.
    The new state is written to a folder of its own, and only then does the table
    point to it. A job that fails before, or for a NULL or repeated key, leaves the
    table as it was. The former files stay for readers that still use them.
    """
    target = spark.table(table)
    rows = materialize(_by_name(batch, target, table), "upsert_batch")
    keys = list(key)
    quality.enforce(quality.combine_reports([quality.check_not_null(rows, table, keys), quality.check_unique(rows, table, keys)]))
    new, old = rows.select(*keys, F.struct("*").alias("new")), target.select(*keys, F.struct("*").alias("old"))
    change = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull() | F.col("new").eqNullSafe(F.col("old")), "unchanged")
        .otherwise("updated")
    )
    merged = new.join(old, keys, "full").select(F.coalesce("new", "old").alias("row"), change.alias("change"))
    # The table shows its declared columns only, so the files may hold the changes as well.
    folder = new_run_folder(spark, "upserted")
    merged.select("row.*", "change").write.parquet(folder)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)
    return spark.read.parquet(folder)


def append_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
                batch_rows: int = APPEND_BATCH_ROWS) -> None:
    """Append to a table of an external database over JDBC in batches of ``batch_rows``."""
    opts = dict(properties or {})
    opts.setdefault("batchsize", str(batch_rows))
    df.write.mode("append").jdbc(url, table, properties=opts)
