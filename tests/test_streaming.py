"""Streaming jobs against their batch twins, with restarts and rows arriving late.

Every table here is built by the test; ids are short made-up strings.
"""

from __future__ import annotations

import datetime as dt
import threading
import time
from pathlib import Path

import pytest
from compare import mismatches
from rawdata import buyer, item, order, review, write_all

from ledgerline import jobs
from ledgerline.sources.schemas import RAW_SCHEMAS
from ledgerline.streaming.orders import read_clean_orders, start_orders_cleaning
from ledgerline.streaming.reviews import read_review_distribution, start_review_distribution
from ledgerline.streaming.revenue import MonthlyRevenueStream
from ledgerline.streaming.snapshots import latest_version


def arrive(spark, folder: str, table: str, rows: list[tuple]) -> None:
    """Drop one new file holding ``rows`` into a stream's source folder."""
    spark.createDataFrame(rows, RAW_SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)


def run(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def same(a, b) -> list[str]:
    return mismatches(a.collect(), a.columns, b.collect(), b.columns)


ORDER_BATCHES = [
    [order("o1", "c1", status=" Delivered"), order("o2", "c2"), order("o1", "cX", status="canceled")],
    [order("o3", "c3", purchased="2017-05-01 10:00:00", delivered="2017-04-30 10:00:00"), order("o2", "cY")],
    [order("o4", "c4"), order("o1", "cZ")],
]


@pytest.mark.parametrize("buckets", [None, 4])
def test_orders_stream_equals_batch_cleaning_across_restarts(spark, workdir, buckets):
    src, out, ckpt = f"{workdir}/src", f"{workdir}/out", f"{workdir}/ckpt"

    def start():
        return start_orders_cleaning(spark, src, out, ckpt, max_files_per_trigger=1, key_buckets=buckets)

    for batch in ORDER_BATCHES[:2]:
        arrive(spark, src, "order_headers", batch)
    run(start())
    arrive(spark, src, "order_headers", ORDER_BATCHES[2])
    run(start())
    # A third start finds nothing new and must not repeat anything.
    run(start())

    batch_dir = write_all(spark, f"{workdir}/batch", {"order_headers": [r for b in ORDER_BATCHES for r in b]})
    expected = jobs.clean_orders(spark, batch_dir)
    streamed = read_clean_orders(spark, out)
    assert streamed.count() == 4
    assert not same(streamed, expected)


def test_orders_stream_fails_on_null_id(spark, workdir):
    src = f"{workdir}/src"
    arrive(spark, src, "order_headers", [order("o1", "c1"), order(None, "c2")])
    with pytest.raises(Exception):
        run(start_orders_cleaning(spark, src, f"{workdir}/out", f"{workdir}/ckpt"))


def test_review_distribution_stream_counts_repeats_once(spark, workdir):
    src, out, ckpt = f"{workdir}/src", f"{workdir}/out", f"{workdir}/ckpt"
    batches = [
        [review("r1", "o1", 5), review("r2", "o2", 4), review("r1", "o1", 5)],
        [review("r1", "o1", 5, title=""), review("r3", "o3", 1)],
        [review("r4", "o4", 5), review("r2", "o2", 4)],
    ]
    arrive(spark, src, "order_reviews", batches[0])
    run(start_review_distribution(spark, src, out, ckpt, max_files_per_trigger=1))
    for b in batches[1:]:
        arrive(spark, src, "order_reviews", b)
    run(start_review_distribution(spark, src, out, ckpt, max_files_per_trigger=1))
    got = [tuple(r) for r in read_review_distribution(spark, out).collect()]
    assert got == [(1, 1, 25.0), (4, 1, 25.0), (5, 2, 50.0)]


def test_review_distribution_recovers_from_a_half_written_snapshot(spark, workdir):
    src, out = f"{workdir}/src", f"{workdir}/out"
    arrive(spark, src, "order_reviews", [review("r1", "o1", 5)])
    left_by_crash = Path(out, "version=000000000000", "attempt=1", "_temporary", "0", "task_1")
    left_by_crash.mkdir(parents=True)
    (left_by_crash / "part-00000.parquet").write_bytes(b"PAR1")
    assert latest_version(spark, out) is None
    run(start_review_distribution(spark, src, out, f"{workdir}/ckpt"))
    assert latest_version(spark, out) == 0
    assert [tuple(r) for r in read_review_distribution(spark, out).collect()] == [(5, 1, 100.0)]


def test_review_distribution_stream_fails_on_bad_score(spark, workdir):
    src = f"{workdir}/src"
    arrive(spark, src, "order_reviews", [review("r1", "o1", 7)])
    with pytest.raises(Exception):
        run(start_review_distribution(spark, src, f"{workdir}/out", f"{workdir}/ckpt"))


def test_monthly_revenue_stream_counts_late_rows(spark, workdir):
    dirs = {t: f"{workdir}/src/{t}" for t in ("order_headers", "order_items", "buyers")}
    orders = [
        order("o1", "c1", purchased="2017-02-10 10:00:00"),
        order("o2", "c2", purchased="2017-03-10 10:00:00"),
        order("o3", "c1", purchased="2017-03-20 10:00:00"),
        order("o2", "c9", purchased="2017-06-10 10:00:00"),
    ]
    items = [item("o1", 1, "10.00", "1.00"), item("o2", 1, "20.00"), item("o3", 1, "5.00"), item("o3", 2, "7.50")]
    buyers = [buyer("c1", "u1"), buyer("c2", "u2"), buyer("c9", "u9")]
    job = MonthlyRevenueStream(
        spark, dirs["order_headers"], dirs["order_items"], dirs["buyers"], f"{workdir}/state", max_files_per_trigger=1
    )
    # Items and a buyer arrive before their orders; the rest follows after a restart.
    arrive(spark, dirs["order_items"], "order_items", items[:3])
    arrive(spark, dirs["buyers"], "buyers", buyers[:1])
    arrive(spark, dirs["order_headers"], "order_headers", orders[:1])
    run(job.start())
    arrive(spark, dirs["order_headers"], "order_headers", orders[1:])
    arrive(spark, dirs["order_items"], "order_items", items[3:])
    arrive(spark, dirs["buyers"], "buyers", buyers[1:])
    run(job.start())

    batch_dir = write_all(
        spark, f"{workdir}/batch", {"order_headers": orders, "order_items": items, "buyers": buyers}
    )
    expected = jobs.monthly_revenue(spark, batch_dir)
    assert expected.count() == 2
    assert not same(job.result(), expected)


def test_waiting_batches_share_a_refresh(spark, workdir, monkeypatch):
    job = MonthlyRevenueStream(spark, "orders", "items", "buyers", workdir)
    months, refreshed = [dt.datetime(2017, m, 1) for m in (1, 2)], []
    fail = [True]

    def refresh(changed):
        if changed and fail.pop() if fail else False:
            raise RuntimeError("made up for the test")
        refreshed.extend([changed] if changed else [])

    monkeypatch.setattr(job, "_refresh", refresh)
    monkeypatch.setattr(job, "_touched_months", lambda table, rows: [months[rows]])
    with pytest.raises(RuntimeError):
        job._on_batch("order_items")(0)
    with job._lock:
        waiting = [threading.Thread(target=job._on_batch(t), args=(1,)) for t in ("order_headers", "buyers")]
        for t in waiting:
            t.start()
        while months[1] not in job._changed:
            time.sleep(0.01)
        time.sleep(0.1)
    for t in waiting:
        t.join()
    # The month of the failed refresh is made up for as well.
    assert refreshed == [months]
