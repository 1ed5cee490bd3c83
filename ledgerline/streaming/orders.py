"""Clean raw orders continuously as their files arrive.

The result table ends up equal to the batch ``clean_orders`` result: one row
per order, the first by arrival order, even when a later copy of an order
arrives in another batch. No row is dropped for arriving late; a NULL
``order_id`` fails the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators import cleaning
from ledgerline.sources.schemas import RAW_SCHEMAS
from ledgerline.streaming.first_rows import FirstRowAppender, read_first_rows
from ledgerline.streaming.sources import ARRIVAL_ORDER, read_raw_stream


def start_orders_cleaning(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    key_buckets: int | None = None,
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops once every present file is done.

    ``key_buckets`` partitions the cleaned table by a hash bucket of
    ``order_id`` (see ``FirstRowAppender``), for long-lived tables fed by
    small micro-batches.
    """
    stream = read_raw_stream(spark, source_dir, "order_headers", max_files_per_trigger)
    handler = FirstRowAppender(
        "order_headers",
        target_dir,
        ["order_id"],
        lambda batch: cleaning.clean_orders(batch, order_by=ARRIVAL_ORDER),
        required=["order_id"],
        buckets=key_buckets,
    )
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def read_clean_orders(spark: SparkSession, target_dir: str) -> DataFrame:
    """The cleaned orders written so far, with the columns of the batch cleaning."""
    df = read_first_rows(spark, target_dir)
    if df is None:
        raise FileNotFoundError(f"no cleaned orders at {target_dir} yet")
    return df.select(*RAW_SCHEMAS["order_headers"].fieldNames())
