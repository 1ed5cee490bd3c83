"""Updating the orders table with a delivery. All rows are made up."""

from __future__ import annotations

import uuid

import pytest

from rawdata import order, write_all

from ledgerline import jobs
from ledgerline.session import new_run_folder
from ledgerline.sources import warehouse
from ledgerline.sources.marketplace import Marketplace


def test_orders_are_updated_and_added(spark, workdir):
    first = write_all(spark, f"{workdir}/first", {"order_headers": [
        order("same", "c1", delivered=None), order("moved", "c2", "shipped", delivered=None), order("absent", "c3"),
    ]})
    second = write_all(spark, f"{workdir}/second", {"order_headers": [
        # The last row of an order counts.
        order("moved", "c2", "shipped", delivered=None), order("same", "c1", " Delivered", delivered=None), order("moved", "c2"),
        order("new", "c4", "created", delivered=None), order("new", "c4", "approved", delivered=None),
    ]})
    table = warehouse.create_table(spark, f"upsert_{uuid.uuid4().hex[:8]}", "orders", new_run_folder(spark, "upsert_test"))
    warehouse.conform(Marketplace(spark, first).orders, "orders").write.insertInto(table)

    changes = {r.order_id: (r.order_status, r.change) for r in jobs.upsert_orders(spark, second, table).collect()}
    assert changes == {
        "same": ("delivered", "unchanged"), "moved": ("delivered", "updated"), "absent": ("delivered", "unchanged"), "new": ("approved", "inserted"),
    }
    state = sorted(map(tuple, spark.table(table).collect()))
    assert [r[0] for r in state] == ["absent", "moved", "new", "same"] and "change" not in spark.table(table).columns

    again = jobs.upsert_orders(spark, second, table)
    assert {r.change for r in again.collect()} == {"unchanged"}
    assert sorted(map(tuple, spark.table(table).collect())) == state

    batch = spark.table(table).where("order_id = 'new'")
    with pytest.raises(Exception, match="order_id"):
        warehouse.upsert_table(spark, batch.union(batch), table, ["order_id"])
    assert sorted(map(tuple, spark.table(table).collect())) == state
