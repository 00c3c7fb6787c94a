"""Streaming jobs over a source folder, each run until the available input is processed.

Each job processes everything that has landed (availableNow) and returns the
resulting table. Its checkpoint and output go to ``work_dir``; a later run with
the same folder takes only what has landed since. Without ``work_dir`` a job
starts anew below the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.plans.upsert import merged_lines
from spendscope.schema import LINES_NAMES
from spendscope.session import new_run_dir
from spendscope.streaming import flows
from spendscope.streaming.sources import document_stream, envelope_stream, stream_landed_file


def _documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return document_stream(stream_landed_file(spark, source_dir, "purchase_orders.parquet"))


def _deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    return envelope_stream(stream_landed_file(spark, source_dir, "order_envelopes.parquet"))


def streaming_order_ingest(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Landing documents appended as typed lines to the line table."""
    run = work_dir or new_run_dir(spark, "streaming_order_ingest")
    flows.ingest_lines(_documents(spark, source_dir), f"{run}/checkpoint", f"{run}/lines")
    return spark.read.parquet(f"{run}/lines").select(*LINES_NAMES)


def streaming_envelope_ingest(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Landing delivery files parsed into typed lines and appended to the line table."""
    run = work_dir or new_run_dir(spark, "streaming_envelope_ingest")
    flows.ingest_lines(_deliveries(spark, source_dir), f"{run}/checkpoint", f"{run}/lines")
    return spark.read.parquet(f"{run}/lines").select(*LINES_NAMES)


def streaming_order_upsert(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Documents and delivery files merged as they land; each order keeps its latest version."""
    run = work_dir or new_run_dir(spark, "streaming_order_upsert")
    arriving = _documents(spark, source_dir).unionByName(_deliveries(spark, source_dir))
    flows.upsert_orders(arriving, f"{run}/checkpoint", f"{run}/orders")
    return merged_lines(spark, f"{run}/orders")


def streaming_monthly_spend(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Live spend and quantity per month, revised by late-landing orders."""
    run = work_dir or new_run_dir(spark, "streaming_monthly_spend")
    state = flows.monthly_spend_state(_documents(spark, source_dir))
    flows.revised_totals(state, f"{run}/checkpoint", f"{run}/months")
    return (
        flows.newest_totals(spark, f"{run}/months", "month")
        .select("month", F.col("net_value").cast("double"), F.col("quantity").cast("double"))
        .orderBy("month")
    )


def streaming_best_price(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Live lowest price ever paid per SKU."""
    run = work_dir or new_run_dir(spark, "streaming_best_price")
    state = flows.best_price_state(_documents(spark, source_dir))
    flows.lowered_prices(state, f"{run}/checkpoint", f"{run}/prices")
    return flows.current_best_prices(spark, f"{run}/prices").select(
        "product_id", F.col("best_available_price").cast("double")
    )


def _count_of(kind: str):
    """The number of distinct keys of one kind, from the per-kind counts (0 if none)."""
    return F.coalesce(F.max(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0)).cast("long")


def streaming_spend_totals(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Live total spend and quantity with exact distinct SKU, order and supplier counts."""
    run = work_dir or new_run_dir(spark, "streaming_spend_totals")
    flows.revised_totals(flows.spend_sums_state(_documents(spark, source_dir)), f"{run}/totals_checkpoint", f"{run}/totals")
    flows.seen_keys(flows.spend_keys(_documents(spark, source_dir)), f"{run}/keys_checkpoint", f"{run}/keys")
    counts = flows.distinct_key_counts(spark, f"{run}/keys")
    row = counts.agg(
        _count_of("sku").alias("total_skus"), _count_of("po").alias("total_pos"), _count_of("supplier").alias("active_suppliers")
    )
    sums = flows.newest_totals(spark, f"{run}/totals", "scope")
    # Both sides are single aggregate rows.
    return sums.crossJoin(row).select(
        F.col("total_spend").cast("double"),
        F.col("total_quantity").cast("double"),
        "total_skus",
        "total_pos",
        "active_suppliers",
    )


def streaming_pending_rate(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Live number and share of orders that have been pending."""
    run = work_dir or new_run_dir(spark, "streaming_pending_rate")
    flows.seen_keys(flows.pending_keys(_documents(spark, source_dir)), f"{run}/checkpoint", f"{run}/keys")
    counts = flows.distinct_key_counts(spark, f"{run}/keys")
    return counts.agg(_count_of("pending").alias("pending_pos"), _count_of("po").alias("_pos")).select(
        "pending_pos",
        F.coalesce(F.try_divide(F.col("pending_pos").cast("double") * 100, F.col("_pos").cast("double")), F.lit(0.0)).alias(
            "pending_rate_pct"
        ),
    )
