"""Hand-worked rows for the reports on payments, sellers, places, lateness and marketing. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rawdata import buyer, data_root, item, order, review, write_all

from ledgerline import jobs
from ledgerline.operators.medians import grouped_medians
from ledgerline.operators.quality import column_profile
from ledgerline.plans import geography, lateness, marketing
from ledgerline.sources.raw import MissingTableError


def payment(order_id, n, value):
    return (order_id, n, "boleto", 1, None if value is None else Decimal(value))


def test_payments_that_differ_from_items(spark, workdir):
    folder = write_all(spark, workdir, {
        "order_headers": [order(o, "c") for o in ("equal", "cent", "unpaid")],
        "order_items": [
            item("equal", 1, "10.00", "1.50"), item("equal", 2, None, "0.50"),
            item("cent", 1, "5.00"), item("unpaid", 1, "0.00"), item("stranger", 1, "7.00", None),
        ],
        "order_payments": [
            payment("equal", 1, "4.00"), payment("equal", 2, "8.00"), payment("cent", 1, "5.01"), payment("paid", 1, None),
            payment("stranger", 1, "2.00"),
        ],
    })
    rows = {r.order_id: tuple(r)[1:] for r in jobs.payment_reconciliation(spark, folder).collect()}
    assert rows == {
        "cent": ("delivered", Decimal("5.00"), Decimal("5.01"), Decimal("0.01")),
        "unpaid": ("delivered", Decimal("0.00"), None, Decimal("0.00")),
        "paid": (None, None, Decimal("0.00"), Decimal("0.00")),
        "stranger": (None, Decimal("7.00"), Decimal("2.00"), Decimal("-5.00")),
    }


def test_seller_scorecard(spark, workdir):
    def handed(order_id, carrier, delivered="2017-03-15 10:00:00"):
        o = list(order(order_id, "c", delivered=delivered))
        o[5] = carrier
        return tuple(o)

    def limited(order_id, n, seller, limit, price="10.00"):
        i = list(item(order_id, n, price, seller=seller))
        i[4] = limit
        return tuple(i)

    folder = write_all(spark, workdir, {
        # o1 is handed over between two limits of seller a, o2 exactly at the limit, o3 without a known time.
        "order_headers": [
            handed("o1", "2017-03-12 00:00:00"), handed("o2", "2017-03-12 00:00:00", "2017-03-20 00:00:01"), handed("o3", None, None),
        ],
        "order_items": [
            limited("o1", 1, "a", "2017-03-13 00:00:00"), limited("o1", 2, "a", "2017-03-11 00:00:00"), limited("o1", 3, "b", "2017-03-13 00:00:00", None),
            limited("o2", 1, "a", "2017-03-12 00:00:00"), limited("o3", 1, "a", "2017-03-12 00:00:00"), limited("o3", 2, None, "2017-03-12 00:00:00"),
        ],
        "sellers": [("a", 1, "x", " sp")],
        "order_reviews": [review("r1", "o1", 5), review("r2", "o1", 2), review("r3", "o2", 2)],
    })
    rows = {r.seller_id: tuple(r)[1:] for r in jobs.seller_scorecard(spark, folder).collect()}
    assert rows == {"a": ("SP", 3, 40.0, 50.0, 50.0, 3.0), "b": (None, 1, None, 0.0, 0.0, 3.5)}


def test_grouped_medians_match_plain_ones(spark):
    rng = random.Random(6)
    rows = [(rng.choice(["hot"] * 8 + ["a", "b", None]), rng.choice([None, *map(float, range(9))]), rng.gauss(0, 9)) for _ in range(3000)]
    rows += [("two", 1.0, None), ("two", 4.0, None), ("none", None, None)]
    got = {r.k: (r.x, r.y) for r in grouped_medians(spark.createDataFrame(rows, "k string, x double, y double").repartition(7), ["k"], ["x", "y"]).collect()}

    def median(k, i):
        values = [r[i] for r in rows if r[0] == k and r[i] is not None]
        return statistics.median(values) if values else None

    assert got == {k: (median(k, 1), median(k, 2)) for k in ("hot", "a", "b", None, "two")}


def place(prefix, lat, lng):
    return (prefix, lat, lng, "city", "XX")


def test_customer_geography(spark, workdir):
    def living(customer, person, prefix, state):
        return (customer, person, prefix, "city", state)

    folder = write_all(spark, workdir, {
        "buyers": [
            living("1", "p", 10, "sp "), living("2", "p", 20, "SP"), living("3", "q", 10, "RJ"), living("4", None, None, None), living("5", "r", 99, "AC"),
        ],
        # Prefix 10 lies in two states; one point is repeated, one lies abroad.
        "geolocation": [place(10, -10.0, -50.0), place(10, -10.0, -50.0), place(10, 50.0, -50.0), place(20, -20.0, -40.0), place(20, -30.0, -30.0)],
    })
    rows = {r.customer_state: tuple(r)[1:] for r in jobs.customer_geography(spark, folder).collect()}
    assert rows == {"SP": (1, 2, -15.0, -45.0), "RJ": (1, 1, -10.0, -50.0), None: (0, 0, None, None), "AC": (1, 1, None, None)}


def test_delivery_by_distance(spark, workdir):
    # A degree of latitude is 111.19 km.
    folder = write_all(spark, workdir, {
        "order_headers": [order("o1", "c1"), order("o2", "c1", delivered="2017-03-25 10:00:00"), order("o3", "lost", delivered=None)],
        "buyers": [("c1", "p", 10, "city", "SP"), ("lost", "q", None, "city", "SP")],
        "sellers": [("near", 10, "city", "SP"), ("far", 20, "city", "SP")],
        "order_items": [
            item("o1", 1, "1.00", "2.00", seller="near"), item("o1", 2, "1.00", "3.00", seller="near"), item("o1", 3, "1.00", "8.00", seller="far"),
            item("o2", 1, "1.00", None, seller="far"), item("o3", 1, "1.00", "1.00", seller="near"), item("o3", 2, "1.00", "1.00", seller=None),
        ],
        "geolocation": [place(10, -10.0, -50.0), place(20, -12.0, -50.0), place(20, -11.0, -50.0)],
    })
    rows = {r.distance_from_km: tuple(r)[1:] for r in jobs.delivery_by_distance(spark, folder).collect()}
    assert rows == {0: (1, 5.0, 5.0, 0.0), 100: (2, 4.0, 10.0, 50.0), None: (2, 1.0, None, None)}


def test_great_circle(spark):
    sao_paulo, rio = (-23.55, -46.63), (-22.91, -43.17)
    km = spark.range(1).select(geography.great_circle_km(*[F.lit(x) for x in (*sao_paulo, *rio)])).first()[0]
    assert km == pytest.approx(361, abs=2)


def test_category_affinity(spark):
    # One person with very many orders, one without an id.
    bought = [("hot", c) for c in ("a", "b", "unknown")] * 500 + [("x", "a"), ("y", "a"), ("y", "b"), (None, "b"), (None, "c")]
    purchases = spark.createDataFrame(bought, "customer_unique_id string, category string")
    rows = {(r.category, r.other_category): tuple(r)[2:] for r in marketing.category_affinity(purchases).collect()}
    assert set(rows) == {(a, b) for a in ("a", "b", "unknown") for b in ("a", "b", "unknown") if a != b}
    assert rows["a", "b"] == (3, 2, pytest.approx(200 / 3), 1.0)
    assert rows["b", "a"] == (2, 2, 100.0, 1.0)
    assert rows["unknown", "b"] == (1, 1, 100.0, 1.5) and rows["b", "unknown"] == (2, 1, 50.0, 1.5)


def test_campaign_list(spark):
    now, before = dt.datetime(2018, 1, 2), dt.datetime(2018, 1, 1)
    purchases = [
        # The latest orders of p come at the same time; o9 has no city. Both categories add up to 3.
        ("p", "o1", now, "rio", "RJ", "toys", Decimal("3.00")), ("p", "o9", now, None, "SP", "books", Decimal("1.10")),
        ("p", "o5", before, "rio", "RJ", "books", Decimal("1.90")), ("p", "o5", before, "rio", "RJ", "arts", Decimal("2.99")),
        ("q", "o2", before, "natal", None, "arts", Decimal("0.00")),
    ]
    schema = (
        "customer_unique_id string, order_id string, order_purchase_timestamp timestamp_ntz, customer_city string, "
        "customer_state string, category string, value decimal(18,2)"
    )
    segments = spark.createDataFrame([("p", "At Risk", 6.0), ("q", "Promising", 0.0)], "customer_unique_id string, segment string, monetary double")
    rows = {r.customer_unique_id: tuple(r)[1:] for r in marketing.campaign_list(segments, spark.createDataFrame(purchases, schema)).collect()}
    assert rows == {"p": ("At Risk", "win-back", 6.0, None, "SP", "books"), "q": ("Promising", None, 0.0, "natal", None, "arts")}


def test_campaign_list_keeps_every_customer(spark):
    folder = f"{data_root()}/sf0.001"
    rows = jobs.campaign_list(spark, folder).collect()
    assert {r.customer_unique_id for r in rows} == {r[0] for r in jobs.rfm_metrics(spark, folder).select("customer_unique_id").collect()}
    assert all(r.favourite_category for r in rows)


def test_review_complaint_words(spark):
    texts = [
        (1, "Não", "NÃO gostei, não! 5x"), (2, None, "gostei😀muito"), (5, "gos", "tei muito\r\nmuito"), (None, "muito", ""), (5, "", ""),
    ]
    reviews = spark.createDataFrame(texts, "review_score int, review_comment_title string, review_comment_message string")
    rows = {r.word: tuple(r)[1:] for r in marketing.review_complaint_words(reviews).collect()}
    assert rows == {
        "não": (1, 1, 100.0), "não": (1, 1, 100.0), "x": (1, 1, 100.0), "gostei": (2, 2, 100.0), "muito": (2, 1, 50.0),
        "gos": (1, 0, 0.0), "tei": (1, 0, 0.0),
    }


def test_column_profile(spark):
    table = spark.createDataFrame(
        [("a", 0.0, None, b"x"), ("a ", -0.0, None, b"x"), ("", float("nan"), None, b"y"), (None, float("nan"), None, None)],
        "word string, `odd.name` double, empty int, raw binary",
    )
    rows = [tuple(r) for r in column_profile({"t": table, "none": table.limit(0).select("word")}).orderBy("table_name", "column_position").collect()]
    assert rows == [
        ("none", "word", 1, "string", 0),
        ("t", "word", 1, "string", 3), ("t", "odd.name", 2, "double", 2), ("t", "empty", 3, "int", 0), ("t", "raw", 4, "binary", 2),
    ]


def test_raw_column_profile_reads_columns_as_delivered(spark, workdir):
    folder = write_all(spark, workdir, {})
    spark.createDataFrame([(1, "s")], "surprise long, seller_id string").write.mode("overwrite").parquet(f"{folder}/sellers.parquet")
    rows = [tuple(r)[1:] for r in jobs.raw_column_profile(spark, folder).where("table_name = 'sellers'").orderBy("column_position").collect()]
    assert rows == [("surprise", 1, "bigint", 1), ("seller_id", 2, "string", 1)]
    with pytest.raises(MissingTableError):
        jobs.raw_column_profile(spark, folder + "/nowhere")


def test_lateness_is_told_from_what_is_known_at_purchase(spark, workdir):
    rng = random.Random(9)
    orders, later = [], []
    for i in range(1500):
        promised, taken = rng.randint(5, 40), rng.randint(3, 20)
        bought = dt.datetime(2018, 1, 1) + dt.timedelta(hours=3.8 * i)
        times = [str(bought + dt.timedelta(days=d)) for d in (0, taken, promised)]
        orders.append(order(f"o{i}", "c", "delivered", *times))
        new = bought >= lateness.SCORE_START
        later.append((*orders[-1][:2], "canceled", times[0], times[1], times[1], None, times[2]) if new else orders[-1])
    items = [item(f"o{i}", 1, "10.00") for i in range(0, 1500, 2)]
    found = []
    for name, rows in (("known", orders), ("unknown", later)):
        folder = write_all(spark, f"{workdir}/{name}", {"order_headers": rows, "order_items": items, "buyers": [buyer("c", "p")]})
        found.append({r.order_id: (r.late_probability, r.was_late) for r in jobs.late_delivery_risk(spark, folder).collect()})
    known, unknown = found
    assert {o: p for o, (p, _) in known.items()} == {o: p for o, (p, _) in unknown.items()}
    assert len(known) > 500 and all(late is None for _, late in unknown.values())
    late, punctual = ([p for p, was in known.values() if was is x] for x in (True, False))
    assert sum((a > b) + (a == b) / 2 for a in late for b in punctual) >= 0.75 * len(late) * len(punctual)


def test_lateness_without_two_outcomes(spark, workdir):
    rows = [order("past", "c"), order("new", "c", "shipped", "2018-06-01 00:00:00", None, None)]
    folder = write_all(spark, workdir, {"order_headers": rows})
    assert [tuple(r) for r in jobs.late_delivery_risk(spark, folder).collect()] == [("new", 0.0, None)]


def test_fact_table_is_sorted_by_purchase_time(spark):
    times = [r[0] for r in jobs.orders_fact(spark, f"{data_root()}/sf0.01").select("order_purchase_timestamp").collect()]
    assert times == sorted(times) and len(set(times)) > 1000


def test_time_followed_by_a_line_break_is_no_time(spark, workdir):
    rows = [order("o1", "c", purchased="2017-03-10 10:00:00\n"), order("o2", "c")]
    folder = write_all(spark, workdir, {"order_headers": rows})
    got = {r.order_id: r.order_purchase_timestamp for r in jobs.clean_orders(spark, folder).collect()}
    assert got == {"o1": None, "o2": dt.datetime(2017, 3, 10, 10)}
