"""One test per semantic rule of the reports, on small invented documents."""

from __future__ import annotations

import json

import pytest


from spendscope.operators import forecast, kpis, risk, savings, spend
from spendscope.operators.lines import flatten_documents
from tests.fixtures import envelope_frame, item, landed_documents, order
from spendscope.sources.documents import envelope_documents


def lines_of(spark, orders):
    return flatten_documents(landed_documents(spark, orders))


def approx(x):
    return pytest.approx(x, rel=1e-6, abs=1e-6)


def test_null_group_keys_leave_groups_but_set_best_price(spark):
    lines = lines_of(spark, [
        order("1", "2024-01-01", None, [item("A", "a", 1, 5, 5)]),
        order("2", "2024-01-02", "S1", [item("A", "a", 1, 8, 8)]),
    ])
    analysis = savings.sku_analysis(lines).collect()
    assert [(r.supplier_id, r.best_available_price) for r in analysis] == [("S1", 5)]
    assert savings.best_supplier(lines).first().recommended_supplier is None
    assert kpis.spend_totals(lines).first().total_spend == 13


def test_all_null_sum_is_zero(spark):
    lines = lines_of(spark, [order("1", "2024-01-01", "S1", [item("A", "a", 1, 5, None)], plant="P9")])
    assert spend.spend_by_plant(lines).first().net_value == 0


def test_sku_without_price(spark):
    lines = lines_of(spark, [
        order("1", "2024-01-01", "S1", [item("TOP", "t", 100, None, 10000)]),
        order("2", "2024-01-02", "S2", [item("B", "b", 1, 3, 3)]),
    ])
    assert [r.product_id for r in savings.best_supplier(lines).collect()] == ["B"]
    assert "TOP" not in [r.product_id for r in savings.savings_recommendations(lines).collect()]
    card = {(r.product_id, r.supplier_id, r.best_price) for r in savings.supplier_scorecard(lines).collect()}
    assert ("TOP", "S1", None) in card


def test_three_savings_formulas_differ(spark):
    lines = lines_of(spark, [order("1", "2024-01-01", "S1", [item("A", "a", 1, 10, 10), item("A", "a", 9, 20, 180)])])
    assert kpis.potential_savings(lines).first().potential_savings == approx(90)
    assert savings.savings_recommendations(lines).first().estimated_saving == approx(50)
    assert savings.sku_analysis(lines).first().cost_above_best_price == approx(50)


def _spends(spark, spends):
    return lines_of(spark, [order(str(i), "2024-01-01", f"S{i}", [item(f"K{i}", "d", 1, 1, v)]) for i, v in enumerate(spends)])


def test_cut_is_inclusive_and_crossing_row_is_out(spark):
    big = _spends(spark, [90, 10])
    assert risk.critical_suppliers(big).count() == 0
    tied = lines_of(spark, [
        order("1", "2024-01-01", "S1", [item("K1", "d", 1, 1, 40)]),
        order("2", "2024-01-01", "S2", [item("K3", "d", 1, 1, 30)]),
        order("3", "2024-01-01", "S3", [item("K2", "d", 1, 1, 30)]),
    ])
    assert [r.product_id for r in risk.critical_suppliers(tied).collect()] == ["K1", "K2"]
    assert [round(r.cum_spend_pct, 6) for r in risk.sku_pareto(tied).collect()] == [40.0, 70.0, 100.0]


def test_mixed_sku_grains_fan_out(spark):
    lines = lines_of(spark, [
        order("1", "2024-01-01", "S1", [item("X", "x1", 1, 1, 50)]),
        order("2", "2024-01-01", "S2", [item("X", "x2", 1, 1, 10)]),
        order("3", "2024-01-01", "S3", [item("Y", "y", 1, 1, 40)]),
    ])
    rows = {(r.description, r.supplier_id) for r in risk.critical_suppliers(lines).collect()}
    assert rows == {("x1", "S1"), ("x1", "S2"), ("x2", "S1"), ("x2", "S2")}


def test_months_count_years_apart(spark):
    lines = lines_of(spark, [order(str(y), f"{y}-01-15", "S1", [item("A", "a", 1, 1, 1)]) for y in (2022, 2023, 2024)])
    assert risk.sku_summary(lines).first().purchase_frequency_months == 3


def test_no_lines_give_zeros(spark):
    lines = lines_of(spark, [order("1", "2024-01-01", "S1", [])])
    f = kpis.sku_fragmentation(lines).first()
    assert (f.fragmented_skus, f.single_sourced_skus, f.fragmentation_rate, f.fragmentation_rate_pct) == (0, 0, 0, 0)
    s = kpis.kpi_summary(lines).first()
    assert s.total_spend == 0 and s.pending_rate_pct == 0 and s.avg_po_value is None


def test_unfiltered_shortcut_keeps_null_and_negative_costs(spark):
    lines = lines_of(spark, [
        order("1", "2024-01-01", "S1", [item("A", "a", -5, 10, -50), item("B", "b", 1, None, 1)]),
        order("2", "2024-01-01", "S2", [item("A", "a", 1, 8, 8)]),
    ])
    analysis = savings.sku_analysis(lines)
    assert savings.filter_sku_analysis(analysis).count() == 3
    assert savings.filter_sku_analysis(analysis, departments=["PG1"]).count() == 1


def test_volatility_with_zero_mean(spark):
    lines = lines_of(spark, [order("1", "2024-01-01", "S1", [item("A", "a", 1, -1, 1), item("A", "a", 1, 1, 1)])])
    r = risk.price_volatility(lines).first()
    assert (r.mean, r.cv_pct) == (0, 0)


def test_top_sku_with_short_history_is_not_replaced(spark):
    orders = [order("big", "2024-01-01", "S1", [item("BIG", "b", 1000, 1, 1)]),
              order("big2", "2024-02-01", "S1", [item("BIG", "b", 1000, 1, 1)])]
    for k in range(5):
        for m in (1, 2, 3):
            orders.append(order(f"{k}-{m}", f"2024-0{m}-10", "S1", [item(f"K{k}", "k", 10 - k, 1, 1)]))
    fc = forecast.demand_forecast(lines_of(spark, orders))
    assert sorted({r.product_id for r in fc.collect()}) == ["K0", "K1", "K2", "K3"]


def test_envelope_first_key_and_missing_items(spark):
    body = json.dumps({
        "results": [
            {"purchase_order_id": "1", "created_date": "2024-01-01", "items": [{"product_id": "A", "quantity": 1}]},
            {"purchase_order_id": "2", "created_date": "2024-01-01"},
            {"purchase_order_id": "3", "created_date": "2024-01-01", "items": None},
            {"purchase_order_id": "4", "created_date": "2024-01-01", "items": []},
        ],
        "count": 99,
        "next": None,
    })
    lines = flatten_documents(envelope_documents(envelope_frame(spark, [body])))
    assert [(r.purchase_order_id, r.product_id) for r in lines.collect()] == [("1", "A")]


def test_dates_keep_clock_time_and_fail_on_junk(spark):
    # Made-up dates, one with an offset and one deliberately unparseable.
    lines = lines_of(spark, [
        order("1", "2024-01-31T23:30:00-05:00", "S1", [item("A", "a", 1, 1, 1)]),
        order("2", None, "S1", [item("A", "a", 1, 1, 1)]),
        order("3", "", "S1", [item("A", "a", 1, 1, 1)]),
    ])
    assert sorted((r.month or "") for r in lines.collect()) == ["", "", "2024-01"]
    shapes = ["2024-01-31", "2024-01-31 23:30:00", "2024-01-31T23:30:00.000Z", "2024-01-31T23:30+05:00",
              "2024-01-31T23:30Z", "2024-01-31T23:30:00+0530", "2024-01-31T23:30:00-05", " 2024-01-31T23:30 "]
    many = lines_of(spark, [order(str(i), d, "S1", [item("A", "a", 1, 1, 1)]) for i, d in enumerate(shapes)])
    assert [r.created_date.strftime("%Y-%m-%d") for r in many.collect()] == ["2024-01-31"] * len(shapes)
    assert sorted(r.created_date.strftime("%H:%M") for r in many.collect()) == ["00:00"] + ["23:30"] * 7
    bad = lines_of(spark, [order("1", "x", "S1", [item("A", "a", 1, 1, 1)])])
    with pytest.raises(Exception, match="unparseable created_date"):
        bad.collect()


def test_numbers_are_lenient(spark):
    # Made-up malformed number text, as it arrives from feeds.
    texts = [" 12 ", "1e3", "1,200", "N/A", "NaN", "12d", "-", "", "+5", ".5", "-7.125"]
    lines = lines_of(spark, [order("1", "2024-01-01", "S1", [item("A", "a", t, 1, 1) for t in texts])])
    got = [r.quantity for r in lines.orderBy("item_pos").collect()]
    assert [None if v is None else float(v) for v in got] == [12, 1000, None, None, None, None, None, None, 5, 0.5, -7.125]


def test_negative_money_text(spark):
    lines = lines_of(spark, [order("1", "2024-01-01", "S1", [item("A", "a", 1, 1, -1234.5)])])
    assert kpis.kpi_overview(lines).first().Value == "$-1,234.50"


def test_named_formats_for_non_iso_feeds(spark):
    # Made-up dates in a day-first feed format.
    docs = landed_documents(spark, [order("1", "31.01.2024", "S1", [item("A", "a", 1, 1, 1)]),
                                    order("2", "2024-02-01", "S1", [item("A", "a", 1, 1, 1)])])
    lines = flatten_documents(docs, date_formats=["dd.MM.yyyy"])
    assert sorted(r.month for r in lines.collect()) == ["2024-01", "2024-02"]
    with pytest.raises(Exception, match="unparseable created_date"):
        flatten_documents(docs).collect()
