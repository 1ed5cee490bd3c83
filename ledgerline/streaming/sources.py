"""Raw marketplace tables read as streams of Parquet files.

New files dropped into a folder arrive as micro-batches, oldest first. Each
row carries its file's modification time, its path and its index in the
file, which together give the arrival order: a row from an earlier file, or
earlier in the same file, came first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.schemas import RAW_SCHEMAS

# Arrival order of a streamed row.
ARRIVAL_ORDER = ("_source_time", "_source_file", "_source_row")


def read_raw_stream(
    spark: SparkSession, source_dir: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame of a raw table's files in ``source_dir``, with arrival-order columns."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(source_dir)
    return df.select(
        *RAW_SCHEMAS[table].fieldNames(),
        F.col("_metadata.file_modification_time").alias("_source_time"),
        F.col("_metadata.file_path").alias("_source_file"),
        F.col("_metadata.row_index").alias("_source_row"),
    )
