"""Small result tables kept as numbered snapshots instead of being rewritten.

A streaming job that maintains a small table (a few rows per score or per
month) writes each new version next to the earlier ones, under
``version=<n>``; readers take the highest version. Nothing is deleted or
overwritten. A snapshot is a single file, which appears whole or not at all:
what a crash leaves behind does not count, and the retry writes beside it.
"""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

VERSION = "version"
# Conditions under which a folder holds no table yet: it is absent, or no write into it was completed.
NO_TABLE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_table_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None before its first completed write."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() not in NO_TABLE:
            raise
        return None


def complete_snapshots(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """The folder of each complete snapshot under ``table_dir``; from the file listing, no snapshot is read."""
    table = read_table_or_none(spark, table_dir)
    found = [] if table is None else [re.search(rf"/({VERSION}=(\d+)/attempt=\w+)/[^/]+$", f) for f in table.inputFiles()]
    return {int(m[2]): f"{table_dir.rstrip('/')}/{m[1]}" for m in found}


def write_snapshot(df: DataFrame, table_dir: str, version: int) -> None:
    """Write the small table ``df`` as snapshot ``version``, unless that one is already complete."""
    if version not in complete_snapshots(df.sparkSession, table_dir):
        # Each attempt has a folder of its own: a write would take over task output that a crash left in its folder.
        df.coalesce(1).write.parquet(f"{table_dir.rstrip('/')}/{VERSION}={version:012d}/attempt={uuid4().hex}")


def latest_version(spark: SparkSession, table_dir: str) -> int | None:
    """The highest complete snapshot number under ``table_dir``, or None when there is none."""
    return max(complete_snapshots(spark, table_dir), default=None)


def latest_snapshot(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rows of the highest complete snapshot."""
    snapshots = complete_snapshots(spark, table_dir)
    if not snapshots:
        raise FileNotFoundError(f"no snapshot under {table_dir}")
    return spark.read.parquet(snapshots[max(snapshots)])
