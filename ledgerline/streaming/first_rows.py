"""Keep the first row per key across micro-batches, appending to a Parquet table.

Each micro-batch is cleaned on its own (the first row per key *within* the
batch wins, by arrival order), then a left anti join against the keys
already in the target drops keys that an earlier batch delivered. Only new
keys are appended.

The anti join reads only the key columns of the target. For a long-lived
target fed by small micro-batches, ``buckets`` partitions the target by a
hash bucket of the key so that the anti join reads only the buckets the
batch's keys fall into; it is off by default because every micro-batch then
writes one file per touched bucket, which costs more than it saves until the
target is much larger than a batch.

Restarts neither lose nor repeat rows: the stream's checkpoint records which
files were consumed, and if a batch is replayed after a failure that struck
between its write and its commit, the anti join finds its keys already in
the target and appends nothing. Spark's file commit protocol makes each
append all-or-nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import quality
from ledgerline.streaming.snapshots import read_table_or_none

BUCKET = "_key_bucket"


def read_first_rows(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path`` without its bucket column, or None before its first write."""
    df = read_table_or_none(spark, path)
    return None if df is None else df.drop(BUCKET)


def key_bucket(key: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(buckets)).cast("int")


class FirstRowAppender:
    """A ``foreachBatch`` handler that appends the first row of every new key to ``target``.

    ``clean`` turns a raw batch into cleaned rows, one per key; ``required``
    names columns that must never be NULL (the batch fails otherwise);
    ``on_batch`` is called with the batch's cleaned rows after the append,
    for downstream refreshes.
    """

    def __init__(
        self,
        table: str,
        target: str,
        key: Sequence[str],
        clean: Callable[[DataFrame], DataFrame],
        required: Sequence[str] = (),
        on_batch: Callable[[DataFrame], None] | None = None,
        buckets: int | None = None,
    ):
        self.table, self.target, self.key = table, target, list(key)
        self.clean, self.required, self.on_batch = clean, list(required), on_batch
        self.buckets = buckets

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Each step reads the few columns it needs from the source again, which is cheaper than caching whole rows.
        spark = batch.sparkSession
        if self.required:
            quality.enforce(quality.check_not_null(batch, self.table, self.required))
        cleaned = self.clean(batch)
        existing = read_table_or_none(spark, self.target)
        if self.buckets:
            rows = cleaned.withColumn(BUCKET, key_bucket(self.key, self.buckets))
            keys = [BUCKET, *self.key]
            if existing is not None:
                # At most one value per bucket comes back: a bounded list
                # that prunes the target's partitions before the anti join.
                touched = [r[0] for r in rows.select(BUCKET).distinct().collect()]
                existing = existing.where(F.col(BUCKET).isin(touched))
        else:
            rows, keys = cleaned, self.key
        new_rows = rows if existing is None else rows.join(existing.select(*keys), keys, "left_anti")
        writer = new_rows.write.mode("append")
        (writer.partitionBy(BUCKET) if self.buckets else writer).parquet(self.target)
        if self.on_batch is not None:
            # All keys of the batch, new or not: a replayed batch finds its
            # keys already appended but still refreshes what depends on them.
            self.on_batch(cleaned)
