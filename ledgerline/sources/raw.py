"""Reading the raw marketplace tables.

Every raw table is read with its declared schema (never inferred) and gets
two hidden columns that record file order: the source file and the row's
position inside it. Cleaning keeps "the first row in file order" per key, and
Spark has no row order of its own, so the position has to come from the scan.
Parquet exposes it as ``_metadata.row_index``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.schemas import RAW_SCHEMAS

# Hidden ordinal columns: file path, then the row's index in the file.
SOURCE_FILE = "_source_file"
SOURCE_ROW = "_source_row"
FILE_ORDER = (SOURCE_FILE, SOURCE_ROW)


class MissingTableError(FileNotFoundError):
    """A raw table that a job needs does not exist."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_delivered(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with the columns and types it was delivered with."""
    return _read(spark.read, data_dir, name)


def _read(reader: DataFrameReader, data_dir: str, name: str) -> DataFrame:
    path = table_path(data_dir, name)
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        raise MissingTableError(f"raw table {name!r} not found at {path}") from exc


def read_raw(spark: SparkSession, data_dir: str, name: str, with_order: bool = True) -> DataFrame:
    """Read one raw table as stored, with its declared schema.

    With ``with_order`` the result carries ``_source_file`` and
    ``_source_row``, which order rows as they appear in the files.
    Raises ``MissingTableError`` when the table does not exist.
    """
    schema = RAW_SCHEMAS[name]
    df = _read(spark.read.schema(schema), data_dir, name)
    if with_order:
        df = df.select(
            *schema.fieldNames(),
            F.col("_metadata.file_path").alias(SOURCE_FILE),
            F.col("_metadata.row_index").alias(SOURCE_ROW),
        )
    return df


def data_columns(df: DataFrame) -> list[str]:
    """Columns of ``df`` without the hidden file-order columns."""
    return [c for c in df.columns if c not in FILE_ORDER]
