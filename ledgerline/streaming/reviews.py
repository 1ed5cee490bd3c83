"""Keep the review score distribution current while reviews stream in.

Rows are cleaned as in batch (dates parsed, empty comments made ``''``), a
NULL or out-of-range score or a NULL ``order_id`` fails the stream, and a
cleaned row equal to one seen before (in this or an earlier batch) counts
once. Spark keeps the rows seen so far in the state store of a streaming
de-duplication, followed by a streaming count per score; each micro-batch
adds a snapshot of the small per-score table and readers take the latest.
Shares are computed when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators.cleaning import prepare_reviews
from ledgerline.plans.reports import review_shares
from ledgerline.sources.schemas import RAW_SCHEMAS
from ledgerline.streaming.snapshots import latest_snapshot, write_snapshot
from ledgerline.streaming.sources import read_raw_stream


def _validated(stream: DataFrame) -> DataFrame:
    """Fail the query on a NULL or out-of-range score or a NULL order_id."""
    score, order = F.col("review_score"), F.col("order_id")
    bad_score = ~F.coalesce(score.between(1, 5), F.lit(False))
    return stream.withColumns(
        {
            "review_score": F.when(bad_score, F.raise_error(F.lit("review_score is NULL or outside 1-5"))).otherwise(
                score
            ),
            "order_id": F.when(order.isNull(), F.raise_error(F.lit("order_id is NULL"))).otherwise(order),
        }
    )


def start_review_distribution(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream that maintains review counts per score in ``target_dir``."""
    raw = read_raw_stream(spark, source_dir, "order_reviews", max_files_per_trigger)
    cols = RAW_SCHEMAS["order_reviews"].fieldNames()
    rows = prepare_reviews(_validated(raw.select(*cols)))
    counts = rows.dropDuplicates(cols).groupBy("review_score").agg(F.count(F.lit(1)).alias("review_count"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Complete mode: the batch holds the whole table, a few rows per score.
        # Each micro-batch adds a snapshot; nothing earlier is replaced, and a
        # replayed batch finds its snapshot already written.
        write_snapshot(batch, target_dir, batch_id)

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def read_review_distribution(spark: SparkSession, target_dir: str) -> DataFrame:
    """The current distribution: count and rounded share per score, from the latest snapshot."""
    return review_shares(latest_snapshot(spark, target_dir))
