"""Spark session settings and the shared scratch location.

Jobs that write (cleaned tables, CSV exports, streaming state) put their
output under the folder named by the session's ``spark.checkpoint.dir``.
On a cluster that setting names shared storage that every executor and the
driver can reach; a machine-local temporary folder would lose data when an
executor goes away. Each run writes into a fresh sub-folder of its own, so a
run never touches files that another run made.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts from measured sizes and splits skewed join partitions;
# timestamps carry no zone, so the session runs in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "ledgerline",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set: name a shared folder that all executors can reach"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A folder under the scratch root that no earlier run has used."""
    return f"{scratch_root(spark)}/ledgerline/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str = "materialized", observation=None, *metrics) -> DataFrame:
    """Write ``df`` once as Parquet under the shared scratch folder and continue from there.

    Used where a plan is read several times (quantile edges, then scoring):
    the write cuts the lineage, so a lost executor costs a re-read of the
    files rather than a recomputation from the raw tables, and the files give
    adaptive execution real sizes to plan the next joins with. Unlike
    ``checkpoint``, the data is computed by a single job. ``observation`` and
    ``metrics`` collect aggregates during that same write.
    """
    path = new_run_folder(df.sparkSession, label)
    (df.observe(observation, *metrics) if observation is not None else df).write.parquet(path)
    return df.sparkSession.read.parquet(path)
