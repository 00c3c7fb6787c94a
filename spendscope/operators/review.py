"""Checks on the purchase data itself: orders placed twice, items under several codes, gaps in columns."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions import sum0
from spendscope.functions.parsing import WHITESPACE
from spendscope.operators.lines import lines_with_items
from spendscope.schema import LINE_NAMES, MEASURES
from spendscope.session import materialize

log = logging.getLogger(__name__)

# The white space that spelling variants may differ in.
_BLANKS = " \t\r\n"


def possible_duplicate_orders(lines: DataFrame, max_days: int = 30) -> DataFrame:
    """Orders whose supplier and lines equal those of another order at most ``max_days`` days before.

    ``lines`` holds one version of each order. Lines are compared by SKU, quantity
    and price, in any order; orders with a gap in one of these are left out. Each
    order is compared with its direct predecessor among equal ones.

    Equal orders are sorted within spans of ``max_days`` + 1 days, each beginning
    with the last order of the span before. A standing order repeated for years
    is thus spread over many tasks.
    """
    line = F.struct("product_id", "quantity", "unit_price")
    complete = F.col("product_id").isNotNull() & F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
    # An order's lines come from one document, so the list is no longer than that.
    orders = (
        lines.where(
            F.col("purchase_order_id").isNotNull() & F.col("supplier_id").isNotNull() & F.col("created_date").isNotNull()
        )
        .groupBy("purchase_order_id", "supplier_id", "created_date")
        .agg(
            F.sha2(F.to_json(F.array_sort(F.collect_list(line))), 256).alias("_lines"),
            F.every(complete).alias("_complete"),
            sum0("net_value").cast("double").alias("order_value"),
        )
        .where("_complete")
        .drop("_complete")
    )
    span = F.floor(F.datediff("created_date", F.lit("1970-01-01").cast("date")) / (max_days + 1))
    orders = materialize(orders.withColumn("_span", span), "comparable_orders")
    last = orders.groupBy("supplier_id", "_lines", (F.col("_span") + 1).alias("_span")).agg(
        F.max(F.struct("created_date", "purchase_order_id")).alias("_last")
    )
    carried = last.select("supplier_id", "_lines", "_span", "_last.*", F.lit(True).alias("_carried"))
    alike = Window.partitionBy("supplier_id", "_lines", "_span").orderBy("created_date", "purchase_order_id")
    days = F.datediff("created_date", F.lag("created_date").over(alike))
    return (
        orders.withColumn("_carried", F.lit(False))
        .unionByName(carried, allowMissingColumns=True)
        .withColumn("earlier_order_id", F.lag("purchase_order_id").over(alike))
        .withColumn("days_apart", days)
        .where(~F.col("_carried") & (F.col("days_apart") <= max_days))
        .select("purchase_order_id", "earlier_order_id", "supplier_id", "days_apart", "order_value")
    )


def duplicate_skus(lines: DataFrame) -> DataFrame:
    """Items that are bought under two or more SKU codes, one row for each code.

    An item is a description without regard to case and extra white space.
    """
    item = F.trim(F.regexp_replace(F.lower("description"), f"[{_BLANKS}]+", " "))
    bought = (
        lines.where(F.col("product_id").isNotNull())
        .groupBy(item.alias("item"), "product_id", "supplier_id")
        .agg(F.sum("quantity").alias("quantity"), F.sum("net_value").alias("net"), F.min("unit_price").alias("price"))
        .where("item <> ''")
    )
    bought = materialize(bought, "items_bought")
    items = bought.groupBy("item").agg(
        F.min("price").cast("double").alias("item_best_price"),
        F.count_distinct("supplier_id").alias("item_supplier_count"),
        F.count_distinct("product_id").alias("_codes"),
    )
    codes = bought.groupBy("item", "product_id").agg(
        sum0("quantity").cast("double").alias("total_quantity"),
        sum0("net").cast("double").alias("total_net_value"),
        F.min("price").cast("double").alias("best_price"),
    )
    return codes.join(items.where("_codes > 1").drop("_codes"), "item")


def line_quality(docs: DataFrame) -> DataFrame:
    """For each report column: gaps, numbers that cleaning rejects, and spelling variants.

    Variants are values that differ only in case or outer white space. Columns
    that are null in every line are also logged as a warning.
    """
    cells = []
    for name in LINE_NAMES:
        value, rejected = F.col(name), F.lit(False)
        if name in MEASURES:
            rejected = value.isNull() & (F.trim(F.col(f"_item.{name}"), F.lit(WHITESPACE)) != "")
        if name in MEASURES or name in ("month", "created_date"):
            value = F.when(value.isNotNull(), F.lit(""))
        cells.append(
            F.struct(
                F.lit(name).alias("column_name"), value.alias("value"), F.coalesce(rejected, F.lit(False)).alias("rejected")
            )
        )
    values = (
        lines_with_items(docs)
        .select(F.explode(F.array(*cells)).alias("cell"))
        .groupBy("cell.column_name", "cell.value")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if("cell.rejected").alias("rejected"))
    )
    folded = values.groupBy("column_name", F.lower(F.trim("value", F.lit(_BLANKS))).alias("folded")).agg(
        F.sum("lines").alias("lines"), F.sum("rejected").alias("rejected"), F.count("value").alias("spellings")
    )
    measured = folded.groupBy("column_name").agg(
        F.sum("lines").alias("line_count"),
        F.sum(F.when(F.col("folded").isNull(), F.col("lines"))).alias("null_lines"),
        F.sum("rejected").alias("rejected_lines"),
        F.sum(F.when(F.col("spellings") > 1, F.col("spellings"))).alias("variant_values"),
    )
    names = docs.sparkSession.createDataFrame([(name,) for name in LINE_NAMES], "column_name string")
    report = materialize(names.join(measured, "column_name", "left").na.fill(0), "line_quality")
    for row in report.where("line_count > 0 and null_lines = line_count").collect():
        log.warning("line column %s is null in every line", row.column_name)
    return report
