"""Refreshing the served reports from one snapshot of the line table.

The cleaned line table is written once, as this refresh's snapshot, and every
report is computed from it, so all reports agree with each other even while
new documents land. Each report is published as a new version (see
sources.tables), so a report is only replaced once its new version is complete.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from spendscope.operators import forecast, kpis, risk, savings, spend
from spendscope.operators.lines import write_line_table
from spendscope.schema import LINES_NAMES
from spendscope.session import run_id
from spendscope.sources.tables import replace_table

SERVED_REPORTS = {
    "kpi_overview": kpis.kpi_overview,
    "monthly_spend_trend": spend.monthly_spend_trend,
    "spend_by_department": spend.spend_by_department,
    "spend_by_plant": spend.spend_by_plant,
    "spend_by_material_group": spend.spend_by_material_group,
    "top_skus_by_spend": spend.top_skus_by_spend,
    "savings_recommendations": savings.savings_recommendations,
    "contract_candidates": risk.contract_candidates,
    "sku_analysis": savings.sku_analysis,
    "critical_suppliers": risk.critical_suppliers,
    "price_volatility": risk.price_volatility,
    "demand_forecast": forecast.demand_forecast,
    "demand_lines": spend.demand_lines,
    "distinct_departments": spend.distinct_departments,
    "distinct_suppliers": spend.distinct_suppliers,
}


def refresh_reports(
    spark: SparkSession, lines: DataFrame, base: str, database: str = "reports", parallel: int = 8
) -> DataFrame:
    """Writes a line snapshot and all reports below ``base``; returns (report, row_count).

    Each report becomes the table of its name in ``database``. The reports are
    independent jobs over the same snapshot, so up to ``parallel`` of them are
    submitted at once; small reports would otherwise leave most of the cluster idle
    while each runs alone. Three of them start from the same groups of SKUs, which
    are summed up and ranked once.
    """
    run = f"{base}/{run_id()}"
    write_line_table(lines, f"{run}/lines")
    snapshot = spark.read.parquet(f"{run}/lines").select(*LINES_NAMES)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        ranked = pool.submit(risk.ranked_skus, snapshot)
        from_groups = {
            "top_skus_by_spend": lambda: spend.top_skus_by_spend(ranked.result()[0]),
            "contract_candidates": lambda: risk.contract_candidates(snapshot, ranked=ranked.result()),
            "critical_suppliers": lambda: risk.critical_suppliers(snapshot, ranked=ranked.result()),
        }

        def refresh(name: str) -> tuple[str, int]:
            report = from_groups[name]() if name in from_groups else SERVED_REPORTS[name](snapshot)
            return name, replace_table(report, f"{database}.{name}", f"{run}/{name}")

        # Reports that wait for the groups come last, so that they keep no other waiting.
        counts = sorted(pool.map(refresh, sorted(SERVED_REPORTS, key=from_groups.__contains__)))
    return spark.createDataFrame(counts, "report string, row_count long")
