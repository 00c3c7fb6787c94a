"""Saved report filters evaluated in one job agree with filtering the analysis one request at a time."""

from __future__ import annotations

import datetime as dt

import pytest

from spendscope.operators import savings
from spendscope.operators.lines import flatten_documents
from tests.fixtures import item, landed_documents, order

NOW = dt.datetime(2024, 6, 1)


@pytest.fixture(scope="module")
def analysis(spark):
    orders = []
    for i, (dept, sup, price) in enumerate([
        ("IT", "S1", 10), ("IT", "S2", 12), ("Ops", "S1", 15), ("Ops", "S3", 9), ("it", "S2", 30), ("Ops", "S2", 11),
    ]):
        orders.append(order(str(i), "2024-01-01", sup, [item("A", "a", 2 + i, price, 1), item("B", "b", 1, price * 2, 1)],
                            group=dept))
    orders.append(order("x", "2024-01-01", "S4", [item("C", "c", 1, None, 1)], group="IT"))
    return savings.sku_analysis(flatten_documents(landed_documents(spark, orders))).cache()


def brute(rows, departments, suppliers, threshold):
    d = departments or []
    s = suppliers or []
    t = 0 if threshold is None else threshold
    if not d and not s and t == 0:
        hit = rows
    else:
        hit = [r for r in rows if (not d or r.department in d) and (not s or r.supplier_id in s)
               and r.cost_above_best_price is not None and r.cost_above_best_price >= t]
    return len(hit), sum(r.cost_above_best_price or 0 for r in hit)


def test_requests_match_one_by_one_filtering(spark, analysis):
    # Made-up saved filters, including null lists, null elements, repeats and case variants.
    requests = [
        (1, [], [], 0), (2, None, None, None), (3, ["IT"], [], 0), (4, ["IT", "IT", None], None, 5),
        (5, [None], [], 0), (6, [], ["S2"], 0), (7, ["Ops", "it"], ["S1", "S2", "S9"], -100),
        (8, [], [], 10), (9, ["IT"], ["S2"], 1000), (10, [], [], -5), (11, ["ops"], [], 0),
    ]
    req = spark.createDataFrame(
        [(i, NOW, d, s, t, None) for i, d, s, t in requests],
        "request_id bigint, requested_at timestamp_ntz, departments array<string>, suppliers array<string>, "
        "cost_threshold bigint, selected_sku string",
    )
    got = {r.request_id: (r.record_count, r.total_cost) for r in savings.sku_analysis_for_requests(analysis, req).collect()}
    rows = analysis.collect()
    for i, d, s, t in requests:
        count, total = brute(rows, [x for x in (d or []) if x is not None] if d else d, s, t)
        if d == [None]:
            count, total = 0, 0
        assert got[i][0] == count, i
        assert got[i][1] == pytest.approx(total, rel=1e-9, abs=1e-9), i
