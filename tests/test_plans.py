"""Plan shape: built-in expressions only, pruned scans, pushed filters, partition-independent results."""

from __future__ import annotations

import pytest

from spendscope.operators import forecast, kpis, risk, savings, spend
from spendscope.plans import inputs
from tests.compare import mismatches

REPORTS = {
    "spend_totals": kpis.spend_totals,
    "kpi_summary": kpis.kpi_summary,
    "spend_breakdowns": spend.spend_breakdowns,
    "sku_analysis": savings.sku_analysis,
    "savings_recommendations_all": savings.savings_recommendations_all,
    "supplier_scorecard_all_skus": savings.supplier_scorecard_all_skus,
    "price_volatility": risk.price_volatility,
    "sku_pareto": risk.sku_pareto,
    "demand_history": forecast.demand_history,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_no_python_in_report_plans(spark, sf01, name):
    plan = _plan(REPORTS[name](inputs.lines(spark, sf01)))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert node not in plan


def test_forecast_runs_python_only_for_the_fit(spark, sf01):
    plan = _plan(forecast.demand_forecast_all_skus(inputs.lines(spark, sf01)))
    assert "MapInPandas" in plan and "BatchEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf01):
    plan = _plan(spend.spend_by_plant(inputs.lines(spark, sf01)))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "plant" in scan and "items" in scan
    for unused in ("purchasing_group", "landed_at", "status"):
        assert unused not in scan.split("ReadSchema")[0]
    assert "PushedFilters: [IsNotNull(plant)" in scan


def test_a_date_is_typed_once_for_all_lines_of_a_document(spark, sf01):
    plan = inputs.lines(spark, sf01)._jdf.queryExecution().optimizedPlan().toString()
    lines, documents = plan.split("Generate ")
    for step in ("unparseable created_date", "yyyy-MM"):
        assert step in documents and step not in lines


def test_results_do_not_depend_on_partitioning(spark, sf01):
    lines = inputs.lines(spark, sf01)
    first = kpis.kpi_summary(lines).collect()
    pareto = risk.sku_pareto(lines).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert not mismatches(kpis.kpi_summary(lines.repartition(5)).collect(), first)
        assert not mismatches(risk.sku_pareto(lines.repartition(5)).collect(), pareto)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_breakdowns_add_up_to_total_spend(spark, sf01):
    lines = inputs.lines(spark, sf01).where("plant is not null and purchasing_group is not null")
    total = kpis.spend_totals(lines).first().total_spend
    by_plant = sum(r.net_value for r in spend.spend_by_plant(lines).collect())
    by_dept = sum(r.net_value for r in spend.spend_by_department(lines).collect())
    assert by_plant == pytest.approx(total, rel=1e-9) and by_dept == pytest.approx(total, rel=1e-9)


def test_join_free_savings_equal_the_line_savings(spark, sf01):
    lines = inputs.lines(spark, sf01)
    total = kpis.potential_savings(lines).first().potential_savings
    per_line = sum(r.potential_saving or 0 for r in savings.line_savings(lines).select("potential_saving").collect())
    assert total == pytest.approx(per_line, rel=1e-9)


def test_approximate_counts_within_five_percent(spark, sf01):
    lines = inputs.lines(spark, sf01)
    exact = kpis.spend_totals(lines).first()
    approx = kpis.approx_spend_totals(lines).first()
    for c in ("total_skus", "total_pos", "active_suppliers"):
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]
    assert approx.total_spend == exact.total_spend


def test_documents_are_only_dealt_out_anew_on_request(spark, sf01):
    from spendscope.sources.documents import read_landed_documents

    path = f"{sf01}/purchase_orders.parquet"
    assert "RoundRobinPartitioning" not in _plan(read_landed_documents(spark, path))
    assert read_landed_documents(spark, path, partitions=5).rdd.getNumPartitions() == 5
