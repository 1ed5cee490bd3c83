"""Headered CSV in and out.

Writing: comma-separated with a header; a field holding a comma, quote or
line break is double-quoted with inner quotes doubled; NULL is an empty
unquoted field and an empty string is ``""``; white space at the ends of a
field is kept; timestamps are written ``yyyy-MM-dd HH:mm:ss``. Spark writes
a folder of part files named after the target; the parts, read in name
order, hold the rows in the DataFrame's order.

Reading: always with a declared schema, never inferred. Files whose fields
may hold line breaks (review messages) need ``multi_line=True``; such a file
is read by one task, so only turn it on where it is needed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ledgerline.sources.raw import MissingTableError

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "lineSep": "\n",
}

# A quoted empty field ("") is an empty string and an unquoted empty field is
# NULL. The CSV reader compares every field with its NULL token after
# unquoting, so an empty string would come back as NULL; it is read as this
# marker instead and turned back into '' afterwards.
EMPTY_MARKER = "\u0000empty\u0000"

READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": EMPTY_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as headered CSV at ``path`` (a folder of part files).

    Existing output is never replaced unless the caller asks for it with
    ``mode="overwrite"``.
    """
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def export_csv(df: DataFrame, path: str, single_file: bool = False, replace: bool = False) -> int:
    """Write ``df`` as headered CSV and return its row count.

    The count is an observed metric of the write itself, so the data is
    computed once. ``single_file`` writes one part file, keeping the rows'
    order; use it only for results bounded in size (a summary table), never
    for a fact table. ``replace`` replaces earlier output at ``path``;
    without it an existing output is an error.
    """
    obs = Observation("csv_export")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    write_csv(observed.coalesce(1) if single_file else observed, path, "overwrite" if replace else "errorifexists")
    return int(obs.get["rows"])


def read_csv(spark: SparkSession, path: str, schema: StructType, multi_line: bool = False) -> DataFrame:
    """Read headered CSV with a declared schema; raise ``MissingTableError`` if absent."""
    try:
        df = (
            spark.read.schema(schema)
            .options(**READ_OPTIONS)
            .option("multiLine", "true" if multi_line else "false")
            .csv(path)
        )
    except AnalysisException as exc:
        raise MissingTableError(f"CSV input not found at {path}") from exc
    return df.select(
        *[
            F.when(F.col(f.name) == EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def multiset_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row: rows on either side without an equal partner on the other.

    Rows are compared as a multiset (a row twice on one side needs two
    partners); NULLs compare equal.
    """
    cols = left.columns
    # Both sides are grouped together, so each row is shuffled once at most.
    sides = left.select(*cols, F.lit(1).alias("_side")).union(right.select(*cols, F.lit(-1).alias("_side")))
    surplus = sides.groupBy(*cols).agg(F.abs(F.sum("_side")).alias("_surplus"))
    return surplus.agg(F.coalesce(F.sum("_surplus"), F.lit(0)).cast("bigint").alias("differing_rows"))
