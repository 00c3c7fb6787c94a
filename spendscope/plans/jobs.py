"""One job per report or table-writing job, each taking (spark, source_dir).

``source_dir`` holds the landed tables as ``<table>.parquet``. Report jobs
return lazy DataFrames; table-writing jobs write their tables below the session's
shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spendscope.operators import agreements, changes, deliveries, feeds, forecast, kpis, orders, review, risk, savings, spend, versions
from spendscope.functions import sum0
from spendscope.operators.lines import flatten_documents, write_line_table
from spendscope.plans import inputs
from spendscope.plans.upsert import merge_delivery, merged_lines
from spendscope.schema import LINE_NAMES, LINES_NAMES
from spendscope.session import materialize, new_run_dir
from spendscope.sources import files
from spendscope.sources.documents import envelope_documents, read_envelope_files

log = logging.getLogger(__name__)

# --- ingest -----------------------------------------------------------------


def _write_and_read(spark: SparkSession, lines: DataFrame, job: str) -> DataFrame:
    path = f"{new_run_dir(spark, job)}/lines"
    counts = write_line_table(lines, path)
    print(f"{job}: {counts['lines']} lines, {counts['columns']} columns", file=sys.stderr)
    return spark.read.parquet(path).select(*LINES_NAMES)


def clean_purchase_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flattens every landed document into typed lines and writes the line table."""
    return _write_and_read(spark, inputs.lines(spark, source_dir), "clean_purchase_orders")


def ingest_order_envelopes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parses raw JSON delivery files into typed lines and writes them."""
    docs = inputs.delivered_documents(spark, source_dir)
    return _write_and_read(spark, flatten_documents(docs), "ingest_order_envelopes")


def clean_order_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleans a folder of raw JSON delivery files into CSV lines and accounts for every file.

    ``source_dir`` is that folder. Returned per file: ``order_count``, the
    ``declared_count`` that the file itself states (null if it states none),
    ``line_count`` and the summed ``quantity`` and ``net_value``. Each body is parsed
    into documents once. A column without a value in any file gives a warning.
    """
    delivered = read_envelope_files(spark, source_dir)
    docs = materialize(envelope_documents(delivered), "order_file_documents")
    lines = flatten_documents(docs)
    counts = Observation("order_file_lines")
    seen = lines.observe(counts, F.count(F.lit(1)).alias("lines"), *[F.count(name).alias(f"n_{name}") for name in LINE_NAMES])
    files.write_lines_csv(seen, f"{new_run_dir(spark, 'clean_order_files')}/lines_csv")
    for name in LINE_NAMES:
        if counts.get["lines"] and not counts.get[f"n_{name}"]:
            log.warning("no delivery file has a value for %s", name)
    print(f"clean_order_files: {counts.get['lines']} lines, {len(LINE_NAMES)} columns", file=sys.stderr)

    declared = F.from_json("body", "count variant")["count"]
    is_whole = F.coalesce(F.schema_of_variant(declared) == "BIGINT", F.lit(False))
    number = F.when(is_whole, F.try_variant_get(declared, "$", "long"))
    stated = delivered.select("file_name", F.when(number >= 0, number).alias("declared_count"))
    order_counts = docs.groupBy(F.col("feed_file").alias("file_name")).agg(F.count(F.lit(1)).alias("order_count"))
    sums = lines.groupBy(F.col("feed_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("line_count"), *[sum0(name).alias(name) for name in ("quantity", "net_value")]
    )
    whole = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("order_count", "line_count")]
    return (
        stated.join(order_counts, "file_name", "left")
        .join(sums, "file_name", "left")
        .select(
            "file_name", whole[0], "declared_count", whole[1],
            *[F.coalesce(name, F.lit(0)).cast("double").alias(name) for name in ("quantity", "net_value")],
        )
    )


def latest_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of the latest landed version of each order, written as a line table."""
    docs = inputs.landed_documents(spark, source_dir)
    return _write_and_read(spark, versions.latest_order_lines(docs), "latest_order_lines")


def upsert_order_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds the line table from the landed documents, then merges the JSON deliveries into it."""
    table = f"{new_run_dir(spark, 'upsert_order_deliveries')}/orders"
    merge_delivery(inputs.landed_documents(spark, source_dir), table, "landed documents")
    merge_delivery(inputs.delivered_documents(spark, source_dir), table, "delivery files")
    return merged_lines(spark, table)


def write_lines_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exports the line table as CSV and returns the records read back as text."""
    path = f"{new_run_dir(spark, 'write_lines_csv')}/lines_csv"
    files.write_lines_csv(inputs.lines(spark, source_dir), path, mode="overwrite")
    return files.read_csv_text(spark, path, LINE_NAMES)


_REPORT_CSV_COLUMNS = [
    "product_id",
    "recommended_supplier",
    "best_price",
    "avg_unit_price",
    "total_quantity",
    "estimated_saving",
]


def export_report_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the savings recommendations as a CSV download and reads the records back as text."""
    path = f"{new_run_dir(spark, 'export_report_csv')}/savings_recommendations_csv"
    report = savings.savings_recommendations(inputs.lines(spark, source_dir))
    files.export_report_csv(report, path, mode="overwrite")
    return files.read_csv_text(spark, path, _REPORT_CSV_COLUMNS)


def export_report_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the price-volatility report as JSON records and reads them back."""
    path = f"{new_run_dir(spark, 'export_report_json')}/price_volatility_json"
    report = risk.price_volatility(inputs.lines(spark, source_dir))
    files.export_report_json(report, path, mode="overwrite")
    return files.read_report_json(spark, path, report.schema)


# --- reports over the lines ----------------------------------------------------


def _over_lines(operator):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return operator(inputs.lines(spark, source_dir))

    job.__name__ = operator.__name__
    job.__doc__ = operator.__doc__
    return job


master_view = _over_lines(spend.master_view)
demand_lines = _over_lines(spend.demand_lines)
spend_totals = _over_lines(kpis.spend_totals)
approx_spend_totals = _over_lines(kpis.approx_spend_totals)
potential_savings = _over_lines(kpis.potential_savings)
sku_fragmentation = _over_lines(kpis.sku_fragmentation)
sku_supplier_counts = _over_lines(kpis.sku_supplier_counts)
supplier_concentration = _over_lines(kpis.supplier_concentration)
supplier_spend = _over_lines(kpis.supplier_spend)
order_stats = _over_lines(kpis.order_stats)
order_values = _over_lines(kpis.order_values)
pending_rate = _over_lines(kpis.pending_rate)
kpi_overview = _over_lines(kpis.kpi_overview)
kpi_summary = _over_lines(kpis.kpi_summary)
monthly_spend_trend = _over_lines(spend.monthly_spend_trend)
spend_by_department = _over_lines(spend.spend_by_department)
spend_by_plant = _over_lines(spend.spend_by_plant)
spend_by_material_group = _over_lines(spend.spend_by_material_group)
spend_breakdowns = _over_lines(spend.spend_breakdowns)
top_skus_by_spend = _over_lines(spend.top_skus_by_spend)
top_skus_by_quantity = _over_lines(spend.top_skus_by_quantity)
distinct_departments = _over_lines(spend.distinct_departments)
distinct_suppliers = _over_lines(spend.distinct_suppliers)
best_price_per_sku = _over_lines(savings.best_price_per_sku)
line_savings = _over_lines(savings.line_savings)
best_supplier = _over_lines(savings.best_supplier)
savings_recommendations = _over_lines(savings.savings_recommendations)
savings_recommendations_all = _over_lines(savings.savings_recommendations_all)
supplier_scorecard = _over_lines(savings.supplier_scorecard)
supplier_scorecard_all_skus = _over_lines(savings.supplier_scorecard_all_skus)
sku_analysis = _over_lines(savings.sku_analysis)
sku_analysis_detailed = _over_lines(savings.sku_analysis_detailed)
sku_summary = _over_lines(risk.sku_summary)
sku_pareto = _over_lines(risk.sku_pareto)
contract_candidates = _over_lines(risk.contract_candidates)
contract_recommendations = _over_lines(risk.contract_recommendations)
critical_suppliers = _over_lines(risk.critical_suppliers)
price_volatility = _over_lines(risk.price_volatility)
monthly_demand = _over_lines(forecast.monthly_demand)
demand_history = _over_lines(forecast.demand_history)
demand_forecast = _over_lines(forecast.demand_forecast)
demand_forecast_all_skus = _over_lines(forecast.demand_forecast_all_skus)
history_with_forecast = _over_lines(forecast.history_with_forecast)


forecast_backtest = _over_lines(forecast.forecast_backtest)
duplicate_skus = _over_lines(review.duplicate_skus)
supplier_price_trend = _over_lines(feeds.supplier_price_trend)
spend_cube = _over_lines(changes.spend_cube)
spend_change_drivers = _over_lines(changes.spend_change_drivers)
supplier_exit_impact = _over_lines(changes.supplier_exit_impact)


def sku_price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of the latest order versions priced far above their SKU's median in the month."""
    latest = versions.latest_order_lines(inputs.landed_documents(spark, source_dir))
    return changes.sku_price_outliers(latest)


def possible_duplicate_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that repeat the supplier and lines of another order of the last 30 days."""
    return review.possible_duplicate_orders(versions.latest_order_lines(inputs.landed_documents(spark, source_dir)))


def price_in_force(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each line beside the last price paid for its SKU before it, to show what every price rise cost."""
    return orders.price_in_force(inputs.latest_lines(spark, source_dir))


def mergeable_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Small orders with one supplier for one plant within a week, which could have been a single order."""
    return orders.mergeable_orders(inputs.latest_lines(spark, source_dir))


def price_level_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """When a supplier's price for a SKU moved to a new lasting level, as opposed to single odd prices."""
    return agreements.price_level_shifts(inputs.latest_lines(spark, source_dir))


def skus_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of SKUs that are regularly ordered together and so are worth one joint contract."""
    return agreements.skus_bought_together(inputs.latest_lines(spark, source_dir))


def order_fulfilment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matches what arrived to what was ordered, and writes received items that nobody ordered to a table of their own."""
    received = deliveries.received_items(inputs.shipments(spark, source_dir))
    run = new_run_dir(spark, "order_fulfilment")
    deliveries.order_fulfilment(inputs.latest_lines(spark, source_dir), received).write.parquet(f"{run}/fulfilment")
    fulfilment = spark.read.parquet(f"{run}/fulfilment")
    deliveries.unordered_items(fulfilment, received).write.parquet(f"{run}/quarantine")
    log.info("items without an order line: %s/quarantine", run)
    return fulfilment


def supplier_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long each supplier takes from order to arrival, and what share of its shipments comes on time."""
    latest = versions.latest_documents(inputs.landed_documents(spark, source_dir))
    return deliveries.supplier_delivery(latest, inputs.shipments(spark, source_dir))


def line_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaps, rejected numbers and spelling variants in each column of the landed lines."""
    return review.line_quality(inputs.landed_documents(spark, source_dir))


def late_landing_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed documents that arrived 20 or more days after their order date."""
    return feeds.late_landing_orders(inputs.landed_documents(spark, source_dir))


def late_spend_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order month, the spend that landed 20 or more days late and its share."""
    return feeds.late_spend_by_month(inputs.landed_documents(spark, source_dir))


def correction_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed version of orders that landed more than once, with what each changed."""
    return feeds.correction_history(inputs.landed_documents(spark, source_dir))


def filter_sku_analysis(
    spark: SparkSession,
    source_dir: str,
    departments: Sequence[str] | None = None,
    suppliers: Sequence[str] | None = None,
    cost_threshold: float = 0,
) -> DataFrame:
    """The SKU analysis of some departments or suppliers, or from some cost on; every row by default."""
    analysis = savings.sku_analysis(inputs.lines(spark, source_dir))
    return savings.filter_sku_analysis(analysis, departments, suppliers, cost_threshold)


def sku_analysis_for_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Record count and total cost of every saved report filter."""
    analysis = savings.sku_analysis(inputs.lines(spark, source_dir))
    return savings.sku_analysis_for_requests(analysis, inputs.view_requests(spark, source_dir))


def demand_history_for_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demand history of the SKU selected in each saved report view."""
    return forecast.demand_history_for_requests(
        inputs.lines(spark, source_dir), inputs.view_requests(spark, source_dir)
    )


def report_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishes every served report from one snapshot of the line table."""
    from spendscope.plans.refresh import refresh_reports

    return refresh_reports(spark, inputs.lines(spark, source_dir), new_run_dir(spark, "report_refresh"))
