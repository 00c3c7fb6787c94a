"""The landed tables of a source folder and the lines derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendscope.operators.lines import flatten_documents
from spendscope.operators.versions import latest_order_lines
from spendscope.sources.documents import envelope_documents, read_landed_documents, read_order_envelopes


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def landed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_landed_documents(spark, table_path(source_dir, "purchase_orders"))


def envelopes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_order_envelopes(spark, table_path(source_dir, "order_envelopes"))


def delivered_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return envelope_documents(envelopes(spark, source_dir))


def view_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, "view_requests"))


def shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, "shipments"))


def latest_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed lines of only the latest landed version of each order."""
    return latest_order_lines(landed_documents(spark, source_dir))


def lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed lines of every landed document (re-deliveries included)."""
    return flatten_documents(landed_documents(spark, source_dir))
