"""CSV round trips of awkward text, the warehouse load and appends.

Every table here is built by the test; review texts are made up.
"""

from __future__ import annotations

import uuid

import pytest
from rawdata import buyer, data_root, item, order, review, write_all, write_raw

from ledgerline import jobs
from ledgerline.operators.quality import DataQualityError
from ledgerline.sources import warehouse
from ledgerline.sources.csv import export_csv, multiset_difference, read_csv, write_csv
from ledgerline.sources.marketplace import Marketplace
from ledgerline.sources.raw import MissingTableError, read_raw
from ledgerline.sources.schemas import RAW_SCHEMAS

AWKWARD = [
    review("r1", "o1", 5, title="Ótimo, recomendo", message='Chegou "antes", bem embalado; nota 10 😀'),
    review("r2", "o2", 1, title=None, message="Linha um\r\nLinha dois\nLinha três"),
    review("r3", "o3", 3, title="", message="   "),
    review("r4", "o4", 4, title="  padded  ", message="\ttab at both ends\t"),
    review("r5", "o5", 2, title=None, message=None),
    review("r5", "o5", 2, title=None, message=None),
]


def test_csv_round_trip_keeps_text_exactly(spark, workdir):
    original = spark.createDataFrame(AWKWARD, RAW_SCHEMAS["order_reviews"])
    path = f"{workdir}/reviews.csv"
    write_csv(original, path)
    back = read_csv(spark, path, RAW_SCHEMAS["order_reviews"], multi_line=True)
    assert back.count() == len(AWKWARD)
    assert multiset_difference(original, back).collect()[0][0] == 0


def test_csv_export_counts_rows_and_replaces(spark, workdir):
    df = spark.createDataFrame([(i,) for i in range(7)], "n int")
    path = f"{workdir}/numbers.csv"
    assert export_csv(df, path) == 7
    with pytest.raises(Exception):
        export_csv(df.limit(3), path)
    assert export_csv(df.limit(3), path, replace=True) == 3
    assert read_csv(spark, path, df.schema).count() == 3


def test_missing_table_is_an_error(spark, workdir):
    with pytest.raises(MissingTableError):
        read_raw(spark, workdir, "order_headers")
    with pytest.raises(MissingTableError):
        read_csv(spark, f"{workdir}/absent.csv", RAW_SCHEMAS["sellers"])


def _small_marketplace(spark, folder):
    return write_all(
        spark,
        folder,
        {
            "order_headers": [order("o1", "c1"), order("o2", "c2")],
            "order_items": [item("o1", 1, "10.00", product="p1", seller="s1")],
            "buyers": [buyer("c1", "u1"), buyer("c2", "u2")],
            "sellers": [("s1", 1000, "campinas", "SP")],
            "products": [("p1", "bebes", None, None, None, None, None, None, None)],
            "order_reviews": [review("r1", "o1", 5)],
            "order_payments": [("o1", 1, "credit_card", 1, None)],
        },
    )


def test_warehouse_load_and_rerun_replace(spark, workdir):
    folder = _small_marketplace(spark, f"{workdir}/raw")
    db = f"wh_{uuid.uuid4().hex[:8]}"
    location = f"{workdir}/warehouse"
    first = dict(jobs.warehouse_load(spark, folder, database=db, location=location).collect())
    second = dict(jobs.warehouse_load(spark, folder, database=db, location=location).collect())
    assert first == second
    assert first["orders"] == 2 and first["order_items"] == 1 and first["customers"] == 2
    assert spark.table(f"{db}.orders").count() == 2
    reviews = spark.table(f"{db}.order_reviews").collect()[0]
    assert reviews["review_comment_message"] is None


def test_warehouse_load_refuses_orphans(spark, workdir):
    folder = _small_marketplace(spark, f"{workdir}/raw")
    write_all(
        spark,
        folder,
        {
            "order_headers": [order("o1", "c1")],
            "order_items": [item("o9", 1, "10.00", product="p1", seller="s1")],
            "buyers": [buyer("c1", "u1")],
            "sellers": [("s1", 1000, "campinas", "SP")],
            "products": [("p1", "bebes", None, None, None, None, None, None, None)],
        },
    )
    with pytest.raises(DataQualityError):
        jobs.warehouse_load(spark, folder, database=f"wh_{uuid.uuid4().hex[:8]}", location=f"{workdir}/wh")


@pytest.mark.parametrize(
    "table, row",
    [
        ("order_reviews", review("r1", "o1", 6)),
        ("order_reviews", review("r1", None, 5)),
        ("order_items", item("o1", 1, "-10.00", product="p1", seller="s1")),
    ],
)
def test_warehouse_load_refuses_what_cleaning_refuses(spark, workdir, table, row):
    folder = _small_marketplace(spark, f"{workdir}/raw")
    db = f"wh_{uuid.uuid4().hex[:8]}"
    write_raw(spark, folder, table, [row])
    with pytest.raises(DataQualityError):
        jobs.warehouse_load(spark, folder, database=db, location=f"{workdir}/wh")
    assert not spark.catalog.databaseExists(db)


def test_append_by_name_and_refusal_leaves_table_unchanged(spark, workdir):
    folder = _small_marketplace(spark, f"{workdir}/raw")
    cleaned = jobs.clean_orders(spark, folder)
    db = f"ap_{uuid.uuid4().hex[:8]}"
    table = warehouse.create_table(spark, db, "orders", f"{workdir}/wh")
    warehouse.conform(cleaned.where("order_id = 'o1'"), "orders").write.insertInto(table)
    batch = cleaned.where("order_id = 'o2'")
    batch = batch.select(*reversed(batch.columns))
    after = warehouse.append_table(spark, batch, table, ["order_id"])
    assert sorted(r["order_id"] for r in after.collect()) == ["o1", "o2"]
    with pytest.raises(DataQualityError):
        warehouse.append_table(spark, batch, table, ["order_id"])
    assert spark.table(table).count() == 2


def test_cleaned_tables_can_be_queried_with_sql(spark, workdir):
    folder = _small_marketplace(spark, f"{workdir}/raw")
    names = Marketplace(spark, folder).register_views(prefix="t_")
    assert "t_orders" in names and "order_payments" in names
    got = spark.sql(
        "SELECT o.order_id, sum(i.price) AS p FROM t_orders o JOIN t_items i USING (order_id) GROUP BY o.order_id"
    ).collect()
    assert [(r["order_id"], float(r["p"])) for r in got] == [("o1", 10.0)]


def test_dashboard_files_hold_their_queries_rows(spark, workdir):
    folder = f"{data_root()}/sf0.001"
    report = dict(jobs.dashboard_export(spark, folder, out_dir=f"{workdir}/export").collect())
    queries = {
        "orders_fact.csv": jobs.orders_fact,
        "monthly_revenue.csv": jobs.monthly_revenue,
        "revenue_by_state.csv": jobs.revenue_by_state,
        "revenue_by_category.csv": jobs.revenue_by_category,
        "delivery_review_summary.csv": jobs.delivery_review_summary,
        "kpi_summary.csv": jobs.kpi_summary,
    }
    for name, job in queries.items():
        expected = job(spark, folder)
        back = read_csv(spark, f"{workdir}/export/{name}", expected.schema)
        assert report[name] == expected.count() == back.count()
        assert multiset_difference(expected, back).collect()[0][0] == 0, name
    ordered = read_csv(spark, f"{workdir}/export/revenue_by_state.csv", jobs.revenue_by_state(spark, folder).schema)
    assert [r[0] for r in ordered.collect()] == [r[0] for r in jobs.revenue_by_state(spark, folder).collect()]


def test_multiset_difference_shuffles_rows_once(spark):
    left = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "x string")
    right = spark.createDataFrame([("a",), ("b",), ("b",), (None,), ("c",)], "x string")
    diff = multiset_difference(left, right)
    assert diff.collect()[0][0] == 3
    assert multiset_difference(left.limit(0), right.limit(0)).collect()[0][0] == 0
    assert diff._jdf.queryExecution().sparkPlan().toString().count("Union") == 1
