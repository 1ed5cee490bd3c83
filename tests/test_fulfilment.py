"""Hand-worked rows for stage times and overdue orders. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest

from rawdata import buyer, item, write_all

from ledgerline import jobs
from ledgerline.operators.medians import grouped_quantiles


def timed(order_id, approved, carrier, delivered, status="delivered", purchased="2017-03-01 00:00:00", estimated="2017-03-20 00:00:00"):
    return (order_id, f"c-{order_id}", status, purchased, approved, carrier, delivered, estimated)


def test_grouped_quantiles_match_plain_ones(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["hot"] * 8 + ["a", None]), float(rng.randrange(40))) for _ in range(2000)] + [("one", 5.0)]
    df = spark.createDataFrame(rows, "k string, x double").repartition(7)
    got = {r.k: (r.x_low, r.x_p90) for r in grouped_quantiles(df, ["k"], ["x"], {"low": 0.05, "p90": 0.9}).collect()}
    assert got.keys() == {"hot", "a", None, "one"}
    for k, found in got.items():
        assert found == pytest.approx(np.quantile([x for key, x in rows if key == k], [0.05, 0.9]))


def test_stage_times(spark, workdir):
    folder = write_all(spark, workdir, {"order_headers": [
        timed("a", "2017-03-02 00:00:00", "2017-03-04 00:00:00", "2017-03-10 00:00:00"),
        # Handed over before it was approved: only that stage is left out.
        timed("b", "2017-03-05 00:00:00", "2017-03-03 00:00:00", "2017-03-05 00:00:00"),
        timed("late", None, "2017-03-03 00:00:00", "2017-03-23 12:00:00"),
        timed("open", "2017-03-02 00:00:00", None, None, "shipped"),
        timed("early", "2016-12-02 00:00:00", None, None, purchased="2016-12-01 00:00:00"),
    ]})
    rows = {(r.delivery_status, r.stage): tuple(r)[3:] for r in jobs.fulfilment_stage_times(spark, folder).collect() if r.order_month == dt.datetime(2017, 3, 1)}
    assert rows == {
        ("On Time", "approval"): (2, 2.5, 2.5, pytest.approx(3.7)),
        ("On Time", "handover"): (1, 2.0, 2.0, 2.0),
        ("On Time", "transport"): (2, 4.0, 4.0, pytest.approx(5.6)),
        ("Late", "transport"): (1, 20.5, 20.5, 20.5),
    }


def test_overdue_orders(spark, workdir):
    known = "2017-03-02 00:00:00"
    folder = write_all(spark, workdir, {
        "order_headers": [
            timed("sent", known, known, None, "shipped"), timed("paid", known, None, None, None), timed("new", None, None, None, "created"),
            timed("gone", known, None, None, " Canceled"), timed("there", known, known, known),
            # The latest purchase; one day later is the day of reference. An estimate at that moment is not overdue.
            timed("latest", None, None, None, "created", "2017-03-22 23:00:00", "2017-03-23 23:00:00"),
        ],
        "order_items": [
            item("sent", 1, "10.00", "1.00", seller="a"), item("sent", 2, None, "2.00", seller="a"), item("sent", 3, "5.00", seller="b"),
            item("paid", 1, "3.00", None, seller=None), item("paid", 2, "4.00", seller=None),
        ],
        "buyers": [buyer("c-sent", "p", " sp"), buyer("c-new", "q", "RJ")],
    })
    rows = {(r.order_id, r.seller_id): tuple(r)[2:] for r in jobs.overdue_orders(spark, folder).collect()}
    assert rows == {
        ("sent", "a"): ("SP", "delivery", 3, Decimal("13.00")),
        ("sent", "b"): ("SP", "delivery", 3, Decimal("5.00")),
        ("paid", None): (None, "handover", 3, Decimal("7.00")),
        ("new", None): ("RJ", "approval", 3, None),
    }
