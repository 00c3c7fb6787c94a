"""The nine-line fixture: every report against answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from spendscope.operators import forecast, kpis, risk, savings, spend
from spendscope.operators.lines import flatten_documents
from tests.fixtures import GOLDEN, documents_from_json


@pytest.fixture(scope="module")
def lines(spark):
    return flatten_documents(documents_from_json(spark, GOLDEN)).cache()


def approx(x):
    return pytest.approx(x, rel=1e-6, abs=1e-6)


def test_flatten(lines):
    assert lines.count() == 9
    assert lines.select("purchase_order_id").distinct().count() == 5
    assert lines.where("supplier_id = 'S4'").count() == 0


def test_spend_totals(lines):
    r = kpis.spend_totals(lines).first()
    assert (r.total_spend, r.total_quantity, r.total_skus, r.total_pos, r.active_suppliers) == (1000, 67, 4, 5, 3)


def test_potential_savings(lines):
    assert kpis.potential_savings(lines).first().potential_savings == approx(210)


def test_fragmentation(lines):
    r = kpis.sku_fragmentation(lines).first()
    assert (r.fragmented_skus, r.single_sourced_skus) == (2, 2)
    assert r.fragmentation_rate == approx(0.5) and r.fragmentation_rate_pct == approx(50)


def test_supplier_concentration(lines):
    assert kpis.supplier_concentration(lines).first().top_spend_pct == approx(100)
    one = kpis.supplier_concentration(lines, n=1).first()
    assert one.top_spend == approx(450) and one.top_spend_pct == approx(45)


def test_order_stats_and_pending(lines):
    s = kpis.order_stats(lines).first()
    assert s.avg_po_value == approx(200) and s.avg_line_items == approx(1.8)
    p = kpis.pending_rate(lines).first()
    assert p.pending_pos == 2 and p.pending_rate_pct == approx(40)


def test_kpi_overview(lines):
    rows = [(r.KPI, r.Value) for r in kpis.kpi_overview(lines).collect()]
    assert rows == [
        ("Total Spend", "$1,000.00"),
        ("Potential Savings", "$210.00"),
        ("Total Purchase Orders", "5"),
        ("Total Active Suppliers", "3"),
        ("Fragmented SKUs", "2"),
        ("Fragmentation Rate (%)", "50.00%"),
    ]


def test_kpi_summary_agrees_with_parts(lines):
    r = kpis.kpi_summary(lines).first()
    assert r.total_spend == approx(1000) and r.potential_savings == approx(210)
    assert (r.total_skus, r.total_pos, r.active_suppliers, r.fragmented_skus, r.pending_pos) == (4, 5, 3, 2, 2)
    assert r.top_spend_pct == approx(100) and r.avg_line_items == approx(1.8)


def test_breakdowns(lines):
    assert [(r.month, r.net_value) for r in spend.monthly_spend_trend(lines).collect()] == [
        ("2024-01", 200), ("2024-02", 250), ("2024-03", 430), ("2024-04", 120)]
    assert [(r.department, r.net_value) for r in spend.spend_by_department(lines).collect()] == [("PG1", 570), ("PG2", 430)]
    assert [(r.plant, r.net_value) for r in spend.spend_by_plant(lines).collect()] == [("PL1", 700), ("PL2", 300)]
    assert [(r.material_group, r.net_value) for r in spend.spend_by_material_group(lines).collect()] == [
        ("M1", 650), ("M2", 350)]
    both = {(r.dimension, r.value): r.net_value for r in spend.spend_breakdowns(lines).collect()}
    assert both[("plant", "PL2")] == 300 and both[("month", "2024-03")] == 430 and len(both) == 10


def test_price_volatility(lines):
    cv = [(r.product_id, round(r.cv_pct, 4)) for r in risk.price_volatility(lines).collect()]
    assert cv == [("C", 47.1405), ("A", 43.3013), ("B", 20.0), ("D", 0.0)]


def test_first_appearance(lines):
    assert [r.supplier_id for r in spend.distinct_suppliers(lines).collect()] == ["S2", "S1", "S3"]
    assert [(r.position, r.department) for r in spend.distinct_departments(lines).collect()] == [(1, "PG1"), (2, "PG2")]


def test_pareto(lines):
    assert [(r.product_id, round(r.cum_spend_pct, 6)) for r in risk.sku_pareto(lines).collect()] == [
        ("A", 50.0), ("B", 80.0), ("C", 95.0), ("D", 100.0)]


def test_best_supplier_breaks_ties_by_line_order(lines):
    got = {r.product_id: (r.recommended_supplier, r.best_price) for r in savings.best_supplier(lines).collect()}
    assert got == {"A": ("S2", 10), "B": ("S2", 40), "C": ("S1", 5), "D": ("S2", 50)}


def test_scorecard_keeps_every_tied_supplier(lines):
    got = {(r.product_id, r.supplier_id, r.best_price) for r in savings.supplier_scorecard(lines).collect()}
    assert got == {("A", "S2", 10), ("A", "S1", 10), ("B", "S2", 40), ("C", "S1", 5), ("D", "S2", 50)}


def test_savings_recommendations(lines):
    got = {r.product_id: r.estimated_saving for r in savings.savings_recommendations(lines).collect()}
    assert got == {"A": approx(133.333333), "B": approx(60), "C": approx(50), "D": approx(0)}


def test_contracts(lines):
    assert [r.product_id for r in risk.contract_candidates(lines).collect()] == ["A"]
    assert [r.product_id for r in risk.contract_recommendations(lines).collect()] == ["A"]


def test_sku_analysis_and_filter(lines):
    analysis = savings.sku_analysis(lines)
    assert analysis.count() == 8
    costs = sorted(r.cost_above_best_price for r in savings.filter_sku_analysis(analysis, cost_threshold=50).collect())
    assert costs == [approx(50), approx(60), approx(100)]


def test_critical_suppliers_on_the_boundary(lines):
    rows = [(r.product_id, r.description, r.supplier_id, r.total_net_value) for r in risk.critical_suppliers(lines).collect()]
    assert rows == [("B", "Pump", "S2", 300)]


def test_demand_series(lines):
    monthly = [r.quantity for r in forecast.monthly_demand(lines).where("product_id = 'B'").orderBy("created_date").collect()]
    history = [r.quantity for r in forecast.demand_history(lines, ["B"]).collect()]
    assert monthly == [2, 2, 2] and history == [2, 0, 2, 2]


def test_forecast(lines):
    rows = forecast.demand_forecast(lines).collect()
    got = {(r.product_id, r.Forecast_Date): r.Forecast_Quantity for r in rows}
    assert set(got) == {
        ("A", dt.date(2024, 4, 30)), ("A", dt.date(2024, 5, 31)), ("A", dt.date(2024, 6, 30)),
        ("B", dt.date(2024, 5, 31)), ("B", dt.date(2024, 6, 30)), ("B", dt.date(2024, 7, 31)),
    }
    assert all(v == approx(13.333333) for (p, _), v in got.items() if p == "A")
    assert all(v == approx(2) for (p, _), v in got.items() if p == "B")


def test_history_with_forecast(lines):
    rows = forecast.history_with_forecast(lines).collect()
    b = [(r.date.isoformat(), r.quantity, r.series) for r in rows if r.product_id == "B"]
    assert b == [
        ("2024-01-31", 2, "Historical Demand"), ("2024-02-29", 0, "Historical Demand"),
        ("2024-03-31", 2, "Historical Demand"), ("2024-04-30", 2, "Historical Demand"),
        ("2024-05-31", approx(2), "Forecasted Demand"), ("2024-06-30", approx(2), "Forecasted Demand"),
        ("2024-07-31", approx(2), "Forecasted Demand"),
    ]
    assert {r.product_id for r in rows} == {"A", "B"}
