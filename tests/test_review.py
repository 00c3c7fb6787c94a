"""Hand-worked answers for the checks on purchase data. All orders here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from spendscope.operators import forecast, review
from spendscope.plans import jobs
from spendscope.schema import LANDED_DOCUMENT_SCHEMA, LINE_NAMES, LINES_SCHEMA


def _lines(spark, rows):
    """Lines from dictionaries of the columns that matter; all others are null."""
    return spark.createDataFrame([tuple(row.get(name) for name in LINES_SCHEMA.names) for row in rows], LINES_SCHEMA)


def _order(number, day, *items, supplier="s"):
    created = dt.datetime(2023, 1, 1) + dt.timedelta(days=day)
    return [
        {"purchase_order_id": number, "supplier_id": supplier, "created_date": created, "product_id": sku,
         "quantity": quantity and Decimal(quantity), "unit_price": Decimal(2), "net_value": Decimal(5)}
        for sku, quantity in items
    ]


def test_orders_placed_twice(spark):
    rows = [
        *_order("1", 0, ("a", 1), ("b", 2)), *_order("2", 30, ("b", 2), ("a", 1)), *_order("3", 61, ("a", 1), ("b", 2)),
        *_order("4", 30, ("a", 1), ("b", 2), supplier="t"), *_order("5", 30, ("a", 1), ("a", 1), ("b", 2)),
        *_order("6", 31, ("a", None)), *_order("7", 31, ("a", None)),
        *_order("8", 5, ("c", 1)), *_order("9", 5, ("c", 1)), *_order("10", 5, ("c", 1)),
    ]
    found = {tuple(row) for row in review.possible_duplicate_orders(_lines(spark, rows)).collect()}
    assert found == {("2", "1", "s", 30, 10.0), ("8", "10", "s", 0, 5.0), ("9", "8", "s", 0, 5.0)}


def test_equal_orders_over_years_equal_a_plain_sort(spark):
    rng = random.Random(1)
    days = {str(n): rng.randint(0, 900) for n in range(80)}
    rows = [line for number, day in days.items() for line in _order(number, day, ("a", 1))]
    ordered = sorted(days, key=lambda number: (days[number], number))
    wanted = {(b, a, days[b] - days[a]) for a, b in zip(ordered, ordered[1:]) if days[b] - days[a] <= 30}
    found = review.possible_duplicate_orders(_lines(spark, rows)).collect()
    assert {(row.purchase_order_id, row.earlier_order_id, row.days_apart) for row in found} == wanted


def test_items_under_several_codes(spark):
    rows = [
        {"description": " Steel\n Bolt", "product_id": "a", "supplier_id": "s", "quantity": Decimal(2), "unit_price": Decimal(3)},
        {"description": "steel bolt", "product_id": "A", "supplier_id": None, "net_value": Decimal(7)},
        {"description": "nut", "product_id": "a"}, {"description": " ", "product_id": "a"}, {"description": "", "product_id": "b"},
    ]
    found = {row.product_id: row.asDict() for row in review.duplicate_skus(_lines(spark, rows)).collect()}
    shared = {"item": "steel bolt", "item_best_price": 3.0, "item_supplier_count": 1}
    assert found == {
        "a": shared | {"product_id": "a", "total_quantity": 2.0, "total_net_value": 0.0, "best_price": 3.0},
        "A": shared | {"product_id": "A", "total_quantity": 0.0, "total_net_value": 7.0, "best_price": None},
    }


def test_line_quality(spark, caplog):
    item = ("a", "d", "1,200", "EA", " ", "5", None)
    docs = [
        (str(n), "2023-01-02", "Open", "s", "1", group, [item], "f", n, None) for n, group in enumerate(["IT", "it", "IT ", "HR"])
    ]
    table = spark.createDataFrame(docs, LANDED_DOCUMENT_SCHEMA)
    found = {row[0]: tuple(row)[1:] for row in review.line_quality(table).collect()}
    assert set(found) == set(LINE_NAMES)
    assert found["purchasing_group"] == (4, 0, 0, 3) and found["quantity"] == (4, 4, 4, 0)
    assert found["unit_price"] == (4, 4, 0, 0) and found["net_value"] == found["month"] == (4, 0, 0, 0)
    assert "material_group is null in every line" in caplog.text
    assert {tuple(row)[1:] for row in review.line_quality(table.limit(0)).collect()} == {(0, 0, 0, 0)}


def test_backtest_sees_only_earlier_months(spark, sf001):
    rows = [
        {"product_id": "a", "created_date": dt.datetime(2023, month, 3), "quantity": Decimal(quantity)}
        for month, quantity in [(1, 10), (2, 20), (4, 10), (5, 50)]
    ]
    (row,) = forecast.forecast_backtest(_lines(spark, rows)).collect()
    assert tuple(row)[:3] == ("a", dt.date(2023, 5, 31), 50.0) and row[3] == pytest.approx(13.3333, abs=1e-3)
    assert jobs.forecast_backtest(spark, sf001).where("forecast_quantity is null").count() == 0
