"""Hand-made rows for the rules that the test tables exercise only partly.

Every table here is built by the test; ids are short made-up strings.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from rawdata import buyer, item, order, review, write_all, write_raw

from ledgerline import jobs
from ledgerline.functions.columns import round_ratio
from ledgerline.operators.quality import DataQualityError
from ledgerline.plans import cohorts
from ledgerline.plans.dashboard import AnalysisWindow


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


# Cleaning ---------------------------------------------------------------------


def test_first_row_in_file_order_wins(spark, workdir):
    write_raw(
        spark,
        workdir,
        "order_headers",
        [
            order("o1", "c1", status=" Delivered\t"),
            order("o1", "c2", status="canceled"),
            order("o1", "c3", status="shipped"),
        ],
    )
    out = jobs.clean_orders(spark, workdir)
    assert rows(out, "order_id", "customer_id", "order_status") == [("o1", "c1", "delivered")]


def test_surplus_key_rows_counted(spark, workdir):
    write_all(
        spark,
        workdir,
        {"order_headers": [order("o1", "c1"), order("o1", "c2"), order("o1", "c3"), order(None, "c4"), order(None, "c5")]},
    )
    got = {r["table_name"]: r["duplicate_key_rows"] for r in jobs.raw_profile(spark, workdir).collect()}
    assert got["order_headers"] == 3
    assert got["geolocation"] is None


def test_null_order_id_fails_cleaning(spark, workdir):
    write_raw(spark, workdir, "order_headers", [order("o1", "c1"), order(None, "c2")])
    with pytest.raises(DataQualityError):
        jobs.clean_orders(spark, workdir)


def test_impossible_delivery_blanked_equal_kept(spark, workdir):
    write_raw(
        spark,
        workdir,
        "order_headers",
        [
            order("o1", "c1", purchased="2017-03-10 10:00:00", delivered="2017-03-10 09:59:59"),
            order("o2", "c1", purchased="2017-03-10 10:00:00", delivered="2017-03-10 10:00:00"),
            order("o3", "c1", purchased="2017-02-30 10:00:00", delivered="2017-03-10 10:00:00"),
            order("o4", "c1", purchased="N/A", delivered="0000-00-00 00:00:00"),
        ],
    )
    got = dict(rows(jobs.clean_orders(spark, workdir), "order_id", "order_delivered_customer_date"))
    assert got["o1"] is None
    assert got["o2"] == dt.datetime(2017, 3, 10, 10, 0)
    assert got["o3"] == dt.datetime(2017, 3, 10, 10, 0)  # no purchase time: nothing to compare
    assert got["o4"] is None


def test_category_normalisation(spark, workdir):
    base = (None, None, None, None, None, None, None)
    write_raw(
        spark,
        workdir,
        "products",
        [("p1", None) + base, ("p2", " Toys ") + base, ("p3", " \t ") + base, ("p4", "Bebês") + base],
    )
    got = dict(rows(jobs.clean_products(spark, workdir), "product_id", "product_category_name"))
    assert got == {"p1": "unknown", "p2": "toys", "p3": "", "p4": "bebês"}


@pytest.mark.parametrize("score", [0, 6, None])
def test_bad_review_score_fails(spark, workdir, score):
    write_raw(spark, workdir, "order_reviews", [review("r1", "o1", 5), review("r2", "o2", score)])
    with pytest.raises(DataQualityError):
        jobs.clean_reviews(spark, workdir)


def test_reviews_exact_repeats_dropped_shared_ids_kept(spark, workdir):
    write_raw(
        spark,
        workdir,
        "order_reviews",
        [
            review("r1", "o1", 5, message="ótimo"),
            review("r1", "o2", 5, message="ótimo"),
            review("r2", "o3", 4),
            review("r2", "o3", 4, title=""),
        ],
    )
    out = jobs.clean_reviews(spark, workdir)
    assert sorted(rows(out, "review_id", "order_id", "review_comment_title")) == [
        ("r1", "o1", ""),
        ("r1", "o2", ""),
        ("r2", "o3", ""),
    ]


def test_cleaning_reports(spark, workdir):
    early = {"purchased": "2017-03-10 10:00:00", "delivered": "2017-03-10 09:59:59"}
    orders = [order("o1", "c1", **early), order("o1", "c2"), order("o2", "c1", status="shipped"), order("o3", "c1", status=" Shipped")]
    write_raw(spark, workdir, "order_headers", orders)
    write_raw(spark, workdir, "order_items", [item("o1", 1, "5.00"), item("o1", 1, "6.00"), item("o1", 2, "5.00")])
    write_raw(spark, workdir, "products", [("p1", None, 3, None, None, 1.0, 1.0, 1.0, 1.0), ("p2", "toys", 3, 1, None, 1.0, 1.0, 1.0, 1.0)])
    write_raw(spark, workdir, "order_reviews", [review("r1", "o1", 5), review("r1", "o1", 5), review("r1", "o2", 5), review("r2", "o2", 5)])

    def report(job, name):
        job(spark, workdir, f"{workdir}/{name}")
        return {(r.measure, r.value): r.n for r in spark.read.parquet(f"{workdir}/{name}-report").collect()}

    def counts(read, kept):
        return {("rows read", None): read, ("rows kept", None): kept, ("rows dropped", None): read - kept}

    statuses = {("orders per status", "delivered"): 1, ("orders per status", "shipped"): 2}
    assert report(jobs.clean_orders, "orders") == counts(4, 3) | {("deliveries blanked", None): 1} | statuses
    assert report(jobs.clean_order_items, "items") == counts(3, 2)
    products = report(jobs.clean_products, "goods")
    assert products.items() >= counts(2, 2).items()
    assert sorted(n for (measure, _), n in products.items() if measure == "NULLs left") == [1, 2]
    assert report(jobs.clean_reviews, "reviews") == counts(4, 3) | {("review ids on several rows", None): 1}


@pytest.mark.parametrize(
    ("prices", "fails"),
    [
        ([("o1", 1, "-0.01")], True),
        ([("o1", 1, "0.00"), ("o1", 2, None)], False),
        ([("o1", 1, "5.00"), ("o1", 1, "-5.00")], False),
    ],
)
def test_negative_money_after_dedup(spark, workdir, prices, fails):
    write_raw(spark, workdir, "order_items", [item(o, n, p) for o, n, p in prices])
    if fails:
        with pytest.raises(DataQualityError):
            jobs.clean_order_items(spark, workdir)
    else:
        assert jobs.clean_order_items(spark, workdir).count() == len({(o, n) for o, n, _ in prices})


def test_state_trimmed_for_sellers_not_geolocation(spark, workdir):
    write_raw(spark, workdir, "sellers", [("s1", 1000, " Campinas ", " sp")])
    write_raw(spark, workdir, "geolocation", [(1000, -22.9, -47.1, " Campinas ", " sp")])
    assert rows(jobs.clean_sellers(spark, workdir), "seller_city", "seller_state") == [("campinas", "SP")]
    assert rows(jobs.clean_geolocation(spark, workdir), "geolocation_city", "geolocation_state") == [
        ("campinas", " SP")
    ]


# Dashboard --------------------------------------------------------------------


def test_window_bounds_and_delivery_status(spark, workdir):
    write_all(
        spark,
        workdir,
        {
            "order_headers": [
                order("at", "c1", purchased="2017-01-01 00:00:00", delivered="2017-01-10 00:00:00",
                      estimated="2017-01-10 00:00:00"),
                order("late", "c1", purchased="2017-01-01 00:00:00", delivered="2017-01-10 10:00:00",
                      estimated="2017-01-10 00:00:00"),
                order("early", "c1", purchased="2017-01-01 00:00:00", delivered="2017-01-08 12:00:00",
                      estimated="2017-01-10 00:00:00"),
                order("never", "c1", purchased="2017-01-01 00:00:00", delivered=None),
                order("out", "c1", purchased="2018-09-01 00:00:00"),
            ],
            "order_items": [item(o, 1, "10.00") for o in ("at", "late", "early", "never", "out")],
            "buyers": [buyer("c1", "u1")],
        },
    )
    fact = jobs.orders_fact(spark, workdir)
    got = {r["order_id"]: (r["delivery_status"], r["delivery_delay_days"]) for r in fact.collect()}
    assert got == {
        "at": ("On Time", 0),
        "late": ("Late", 0),
        "early": ("On Time", -1),
        "never": ("Unknown", None),
    }


def _fanout_tables(spark, workdir):
    return write_all(
        spark,
        workdir,
        {
            "order_headers": [order("o1", "c1")],
            "order_items": [item("o1", 1, "10.00"), item("o1", 2, "20.00")],
            "buyers": [buyer("c1", "u1")],
            "order_reviews": [review("r1", "o1", 5), review("r2", "o1", 3)],
        },
    )


def test_review_fanout_multiplies_dashboard_rows(spark, workdir):
    _fanout_tables(spark, workdir)
    assert jobs.orders_fact(spark, workdir).count() == 4
    assert jobs.orders_fact_order_grain(spark, workdir).count() == 2
    kpi = jobs.kpi_summary(spark, workdir).collect()[0]
    assert kpi["total_revenue"] == 60.0 and kpi["avg_review_score"] == 4.0
    assert jobs.kpi_summary_order_grain(spark, workdir).collect()[0]["total_revenue"] == 30.0
    assert jobs.monthly_revenue(spark, workdir).collect()[0]["total_revenue"] == 30.0


def test_order_without_items(spark, workdir):
    write_all(
        spark,
        workdir,
        {
            "order_headers": [order("o1", "c1"), order("o2", "c1", purchased="2017-04-10 10:00:00")],
            "order_items": [item("o1", 1, "10.00")],
            "buyers": [buyer("c1", "u1")],
        },
    )
    assert jobs.revenue_overview(spark, workdir).collect()[0]["total_orders"] == 1
    assert jobs.repeat_purchase_rate(spark, workdir).collect()[0]["repeat_customers"] == 1
    assert jobs.cohort_assign(spark, workdir).count() == 2
    assert jobs.order_values(spark, workdir).count() == 1


def test_month_over_month_skips_gaps(spark, workdir):
    write_all(
        spark,
        workdir,
        {
            "order_headers": [
                order("jan", "c1", purchased="2017-01-10 10:00:00"),
                order("mar", "c1", purchased="2017-03-10 10:00:00"),
                order("apr", "c1", purchased="2017-04-10 10:00:00"),
            ],
            "order_items": [item("jan", 1, "100.00"), item("mar", 1, "0.00"), item("apr", 1, "50.00")],
        },
    )
    got = rows(jobs.mom_revenue_growth(spark, workdir), "revenue", "previous_month_revenue", "mom_growth_pct")
    assert got == [(100.0, None, None), (0.0, 100.0, -100.0), (50.0, 0.0, None)]


# Cohorts ----------------------------------------------------------------------


def test_cohort_index_across_year_end_and_summary(spark, workdir):
    write_all(
        spark,
        workdir,
        {
            "order_headers": [
                order("a1", "ca", purchased="2017-12-05 10:00:00"),
                order("a2", "ca", purchased="2018-01-05 10:00:00"),
                order("b1", "cb", purchased="2017-12-20 10:00:00"),
                order("d1", "cd", purchased="2018-02-01 10:00:00"),
            ],
            "buyers": [buyer("ca", "A"), buyer("cb", "B"), buyer("cd", "D")],
        },
    )
    idx = dict(rows(jobs.cohort_assign(spark, workdir), "order_id", "cohort_index"))
    assert idx == {"a1": 1, "a2": 2, "b1": 1, "d1": 1}
    summary = jobs.retention_summary(spark, workdir).collect()[0]
    # December cohort: 1 of 2 back in month 1; February cohort has no index 2.
    assert summary["month_1_retention"] == 50.0
    assert summary["month_3_retention"] is None
    matrix = jobs.cohort_matrix(spark, workdir)
    assert len(matrix.columns) == 21
    first = matrix.collect()[0]
    assert (first["index_1"], first["index_2"], first["index_3"]) == (2, 1, None)


# RFM --------------------------------------------------------------------------


def test_recency_counts_whole_days_from_one_day_after_latest(spark, workdir):
    write_all(
        spark,
        workdir,
        {
            "order_headers": [
                order("o1", "c1", purchased="2018-05-10 12:00:00"),
                order("o2", "c2", purchased="2018-05-09 13:00:00"),
                order("o3", "c3", purchased="2018-05-09 12:00:00"),
            ],
            "order_items": [item(o, 1, "10.00") for o in ("o1", "o2", "o3")],
            "buyers": [buyer("c1", "u1"), buyer("c2", "u2"), buyer("c3", "u3")],
        },
    )
    got = dict(rows(jobs.rfm_metrics(spark, workdir), "customer_unique_id", "recency"))
    assert got == {"u1": 1, "u2": 1, "u3": 2}


# Rounding ---------------------------------------------------------------------


@pytest.mark.parametrize(
    ("num", "den", "expected"),
    [
        ("2.01", 2, 1.01),
        ("-2.01", 2, -1.01),
        ("0.05", 2, 0.03),
        ("0.15", 2, 0.08),
        ("5.35", 2, 2.68),
        ("10.00", 3, 3.33),
        ("20.00", 3, 6.67),
        ("-20.00", 3, -6.67),
        ("0.00", 7, 0.0),
        ("5.00", 0, None),
    ],
)
def test_round_half_away_from_zero_is_exact(spark, num, den, expected):
    df = spark.createDataFrame([(Decimal(num), den)], "n decimal(18,2), d long")
    assert df.select(round_ratio(df.n, df.d)).collect()[0][0] == expected


def test_results_do_not_depend_on_time_zones(spark, workdir):
    import os
    import time

    write_all(
        spark,
        workdir,
        {
            "order_headers": [
                order("in", "c1", purchased="2017-01-01 00:00:00"),
                order("out", "c1", purchased="2016-12-31 23:59:59"),
                order("last", "c1", purchased="2018-08-31 23:59:59"),
            ],
            "order_items": [item(o, 1, "10.00") for o in ("in", "out", "last")],
            "buyers": [buyer("c1", "u1")],
        },
    )
    expected = rows(jobs.orders_fact(spark, workdir), "order_id", "order_month")
    before_tz, before_session = os.environ.get("TZ"), spark.conf.get("spark.sql.session.timeZone")
    try:
        os.environ["TZ"] = "America/Sao_Paulo"
        time.tzset()
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        shifted = rows(jobs.orders_fact(spark, workdir), "order_id", "order_month")
        recency = dict(rows(jobs.rfm_metrics(spark, workdir), "customer_unique_id", "recency"))
    finally:
        if before_tz is None:
            os.environ.pop("TZ", None)
        else:
            os.environ["TZ"] = before_tz
        time.tzset()
        spark.conf.set("spark.sql.session.timeZone", before_session)
    assert sorted(shifted) == sorted(expected) == [
        ("in", dt.datetime(2017, 1, 1)),
        ("last", dt.datetime(2018, 8, 1)),
    ]
    assert recency == {"u1": 1}


def test_long_windows_keep_every_month_index(spark):
    window = AnalysisWindow(dt.datetime(2016, 1, 1), dt.datetime(2018, 1, 1))
    counts = spark.createDataFrame(
        [(dt.datetime(2016, 1, 1), 1, 8), (dt.datetime(2016, 1, 1), 24, 2)],
        "cohort_month timestamp_ntz, cohort_index int, customers long",
    )
    row = cohorts.cohort_matrix(counts, window).first()
    assert (row.index_1, row.index_2, row.index_24) == (8, None, 2)
    heat = cohorts.retention_heatmap(cohorts.cohort_retention(counts), window).first()
    assert (heat.cohort_label, heat.index_1, heat.index_2, heat.index_24) == ("Jan 2016", 100.0, None, 25.0)
