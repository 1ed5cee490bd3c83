"""Maintain the dashboard's monthly revenue table while orders, items and buyers stream in.

Three streams clean their table incrementally (first row per key across
batches, see ``first_rows``) into cleaned tables under ``state_dir``. After
each micro-batch the months it can change are recomputed from the cleaned
tables and merged into the result, which is kept as numbered snapshots
(see ``snapshots``):

* an orders batch changes the months of its orders;
* an items batch changes the months of the orders its items belong to;
* a buyers batch changes the months of the orders those customers placed.

Rows may arrive in any order and any time later: an item that comes before
its order is kept in the cleaned items and counted when the order arrives,
because the order's batch then refreshes that month. Only the touched months
are recomputed, and the purchase-time filter reaches the Parquet scan of the
cleaned orders. The handlers of the three streams run on driver threads and
refresh the result one at a time. A refresh covers all batches written before
it began, so batches that waited for the same turn share one.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.columns import month_start, ntz_literal
from ledgerline.operators import cleaning
from ledgerline.plans.dashboard import DEFAULT_WINDOW, AnalysisWindow, monthly_revenue
from ledgerline.streaming.first_rows import FirstRowAppender, read_first_rows
from ledgerline.streaming.snapshots import latest_snapshot, latest_version, write_snapshot
from ledgerline.streaming.sources import ARRIVAL_ORDER, read_raw_stream


def _next_month(m: dt.datetime) -> dt.datetime:
    return m.replace(year=m.year + 1, month=1) if m.month == 12 else m.replace(month=m.month + 1)


class MonthlyRevenueStream:
    """Three cleaning streams and the monthly revenue table they keep current."""

    def __init__(
        self,
        spark: SparkSession,
        orders_dir: str,
        items_dir: str,
        buyers_dir: str,
        state_dir: str,
        window: AnalysisWindow = DEFAULT_WINDOW,
        max_files_per_trigger: int | None = None,
    ):
        self.spark, self.window = spark, window
        self.sources = {"order_headers": orders_dir, "order_items": items_dir, "buyers": buyers_dir}
        self.state_dir = state_dir.rstrip("/")
        self.max_files = max_files_per_trigger
        self.result_dir = f"{self.state_dir}/monthly_revenue"
        self._lock = threading.Lock()
        # Months that batches have changed since the last refresh began.
        self._changed: set[dt.datetime] = set()
        self._changed_lock = threading.Lock()

    def table_dir(self, table: str) -> str:
        return f"{self.state_dir}/clean/{table}"

    # Cleaned tables -------------------------------------------------------

    def _orders(self) -> DataFrame | None:
        return read_first_rows(self.spark, self.table_dir("order_headers"))

    def _touched_months(self, table: str, rows: DataFrame) -> list[dt.datetime]:
        """Purchase months of the orders a batch's rows can change (a bounded, calendar-sized list)."""
        if table == "order_headers":
            orders = rows
        else:
            orders_all = self._orders()
            if orders_all is None:
                return []
            key = "order_id" if table == "order_items" else "customer_id"
            orders = orders_all.join(rows.select(key).distinct(), key, "left_semi")
        months = (
            orders.where(F.col("order_purchase_timestamp").isNotNull())
            .select(month_start("order_purchase_timestamp").alias("m"))
            .distinct()
            .collect()
        )
        return sorted(r["m"] for r in months)

    def _refresh(self, months: list[dt.datetime]) -> None:
        """Recompute the given months from the cleaned tables and merge them into the result."""
        if not months:
            return
        spark = self.spark
        orders = self._orders()
        items = read_first_rows(spark, self.table_dir("order_items"))
        buyers = read_first_rows(spark, self.table_dir("buyers"))
        version = latest_version(spark, self.result_dir)
        previous = None if version is None else latest_snapshot(spark, self.result_dir)
        touched = F.lit(False)
        for m in months:
            touched = touched | (
                (F.col("order_purchase_timestamp") >= ntz_literal(m))
                & (F.col("order_purchase_timestamp") < ntz_literal(_next_month(m)))
            )
        if orders is not None and items is not None and buyers is not None:
            fresh = monthly_revenue(orders.where(touched), buyers, items, self.window)
        else:
            fresh = None
        month_values = [ntz_literal(m) for m in months]
        kept = None if previous is None else previous.where(~F.col("order_month").isin(*month_values))
        parts = [p for p in (kept, fresh) if p is not None]
        if not parts:
            return
        merged = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        # A new snapshot next to the previous ones; readers take the latest.
        write_snapshot(merged.orderBy("order_month"), self.result_dir, 0 if version is None else version + 1)

    def _refresh_changed(self) -> None:
        """Refresh the months of all batches that wait; those that a failed refresh took wait on."""
        with self._changed_lock:
            months, self._changed = self._changed, set()
        try:
            self._refresh(sorted(months))
        except BaseException:
            with self._changed_lock:
                self._changed |= months
            raise

    def _on_batch(self, table: str):
        def handle(rows: DataFrame) -> None:
            months = self._touched_months(table, rows)
            with self._changed_lock:
                self._changed.update(months)
            with self._lock:
                self._refresh_changed()

        return handle

    # Streams ---------------------------------------------------------------

    def start(self, available_now: bool = True, processing_time: str | None = None) -> list[StreamingQuery]:
        specs = {
            "order_headers": (["order_id"], lambda b: cleaning.clean_orders(b, order_by=ARRIVAL_ORDER)),
            "order_items": (
                ["order_id", "order_item_id"],
                lambda b: cleaning.clean_order_items(b, order_by=ARRIVAL_ORDER),
            ),
            "buyers": (["customer_id"], lambda b: cleaning.clean_customers(b, order_by=ARRIVAL_ORDER)),
        }
        queries = []
        for table, (key, clean) in specs.items():
            handler = FirstRowAppender(
                table, self.table_dir(table), key, clean, required=key, on_batch=self._on_batch(table)
            )
            stream = read_raw_stream(self.spark, self.sources[table], table, self.max_files)
            writer = stream.writeStream.foreachBatch(handler).option(
                "checkpointLocation", f"{self.state_dir}/checkpoints/{table}"
            )
            if available_now:
                writer = writer.trigger(availableNow=True)
            else:
                writer = writer.trigger(processingTime=processing_time or "1 minute")
            queries.append(writer.start())
        return queries

    def result(self) -> DataFrame:
        """The monthly revenue table as of the last refresh."""
        return latest_snapshot(self.spark, self.result_dir).orderBy("order_month")
