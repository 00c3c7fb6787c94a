"""Reports on successive orders and their deliveries, against answers worked out by hand or step by step."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from spendscope.functions import parse_created_date
from spendscope.operators import deliveries, orders
from spendscope.operators.lines import flatten_documents
from spendscope.plans import jobs
from tests.fixtures import item, landed_documents, order


def test_previous_price_skips_lines_of_the_same_time(spark):
    docs = landed_documents(spark, [
        order("1", "2024-01-01", "S1", [item("A", "x", 1, 10, 10), item("A", "x", 1, 11, 11)]),
        order("2", "2024-01-02", "S2", [item("A", "x", 3, 12, 36), item("A", "x", None, 9, 9)]),
        order("3", "2024-01-02T10:00:00", None, [item("A", "x", 2, 8, 16), item("A", "x", 2, None, 1), item(None, "x", 2, 8, 1)]),
        order("4", None, "S1", [item("A", "x", 2, 8, 16)]),
        order("5", "2023-01-01", "S1", [item("B", "x", 2, 8, 16)]),
    ])
    rows = orders.price_in_force(flatten_documents(docs)).collect()
    found = {(r.purchase_order_id, float(r.unit_price)): (r.previous_price and float(r.previous_price), r.previous_supplier_id, r.extra_cost) for r in rows}
    assert len(rows) == len(found) and found == {
        ("1", 10): (None, None, None), ("1", 11): (None, None, None), ("5", 8): (None, None, None),
        ("2", 12): (11, "S1", 3), ("2", 9): (11, "S1", None), ("3", 8): (9, "S2", -2),
    }


def test_mergeable_runs_equal_a_step_by_step_search(spark):
    rng = random.Random(2)
    placed = []
    for n in range(600):
        day = dt.datetime(2024, 1, 1) + dt.timedelta(days=rng.randrange(200), hours=rng.randrange(24))
        values = [rng.choice([None, 0, -5, 100, 240.5, 600]) for _ in range(rng.randrange(3))]
        placed.append((str(n), day, rng.choice(["S1", "S2", None]), rng.choice(["P1", "P2"]), values))
    docs = landed_documents(spark, [
        order(n, day.isoformat(), supplier, [item("A", "x", 1, 1, value) for value in values], plant=plant)
        for n, day, supplier, plant, values in placed
    ])
    found = sorted(tuple(row) for row in orders.mergeable_orders(flatten_documents(docs)).collect())

    runs = []
    for key in [("S1", "P1"), ("S1", "P2"), ("S2", "P1"), ("S2", "P2")]:
        own = sorted((day.date(), sum(v or 0 for v in values)) for _, day, *place, values in placed if tuple(place) == key)
        run = None
        for day, value in own:
            if not 0 < value < 500:
                continue
            if run is None or (day - run[2]).days > 7:
                run = [*key, day, day, 0, 0]
                runs.append(run)
            run[3], run[4], run[5] = day, run[4] + 1, run[5] + value
    assert found == sorted(tuple(run) for run in runs if run[4] > 1) and found


def test_received_quantities_are_in_a_row_or_in_quarantine(spark, odd):
    rows = jobs.order_fulfilment(spark, odd)
    received = deliveries.received_items(spark.read.parquet(f"{odd}/shipments.parquet"))
    total = lambda table, column: table.agg({column: "sum"}).first()[0] or 0
    rest = deliveries.unordered_items(rows, received)
    assert total(rows, "received_quantity") + total(rest, "quantity") == total(received, "quantity") > 0
    assert rest.count() and rows.where("open_quantity < 0").count() == 0


def test_overdue_shipments_count_as_late(spark):
    docs = landed_documents(spark, [
        order("1", "2024-01-01T23:00:00", "S1", None), order("2", "2024-01-05", "S1", [], status="Cancelled"), order("3", None, "S2", []),
    ])
    day = lambda n: dt.datetime(2024, 1, n, 1)
    rows = [
        (1, "1", day(4), day(3)), (2, "1", day(4), day(5)), (3, "1", day(6), None), (4, "1", day(30), None), (5, "2", day(6), None),
        (6, "2", None, day(9)), (7, "3", None, day(9)), (8, "9", day(1), day(20)), (9, None, day(1), day(2)),
    ]
    shipments = spark.createDataFrame(rows, "shipment_id long, purchase_order_id string, promised_at timestamp, received_at timestamp")
    found = {row.supplier_id: tuple(row)[1:] for row in deliveries.supplier_delivery(docs, shipments).collect()}
    assert found == {"S1": (5, pytest.approx((2 + 4 + 4) / 3), 3, pytest.approx(100 / 3)), "S2": (1, None, 0, None)}


def test_a_date_of_white_space_fails(spark):
    dates = lambda text: spark.createDataFrame([(text,)], "d string").select(parse_created_date(F.col("d")))
    assert dates("").first()[0] is None and dates(" 2024-01-02 ").first()[0] == dt.datetime(2024, 1, 2)
    with pytest.raises(Exception, match="unparseable created_date"):
        dates("  ").collect()
