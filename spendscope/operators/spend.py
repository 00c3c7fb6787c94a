"""Spend breakdowns, top SKUs, filter lists and the analysis views of the lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions import month_text, sum0
from spendscope.operators.running import running_totals
from spendscope.schema import LINE_NAMES


def _sums():
    return [sum0("net_value").alias("_net"), sum0("quantity").alias("_qty")]


def _spend_by(lines: DataFrame, key: Column, name: str) -> DataFrame:
    return (
        lines.select(key.alias(name), "net_value", "quantity")
        .where(F.col(name).isNotNull())
        .groupBy(name)
        .agg(*_sums())
    )


def _finish(grouped: DataFrame, name: str, order: list[Column]) -> DataFrame:
    return grouped.orderBy(*order).select(
        name, F.col("_net").cast("double").alias("net_value"), F.col("_qty").cast("double").alias("quantity")
    )


def monthly_spend_trend(lines: DataFrame) -> DataFrame:
    """Spend and quantity per observed calendar month of created_date, oldest first."""
    g = _spend_by(lines, month_text(F.col("created_date")), "month")
    return _finish(g, "month", [F.asc("month")])


def spend_by_department(lines: DataFrame) -> DataFrame:
    """Spend and quantity per purchasing group (exact text), largest spend first."""
    g = _spend_by(lines, F.col("purchasing_group"), "department")
    return _finish(g, "department", [F.desc("_net"), F.asc("department")])


def spend_by_plant(lines: DataFrame) -> DataFrame:
    """Spend and quantity per plant code (text), largest spend first."""
    g = _spend_by(lines, F.col("plant"), "plant")
    return _finish(g, "plant", [F.desc("_net"), F.asc("plant")])


def spend_by_material_group(lines: DataFrame) -> DataFrame:
    """Spend and quantity per material group, largest spend first."""
    g = _spend_by(lines, F.col("material_group"), "material_group")
    return _finish(g, "material_group", [F.desc("_net"), F.asc("material_group")])


# grouping_id() of each dimension when the four keys are (month, department, plant, material_group).
_DIMENSIONS = [("month", 7), ("department", 11), ("plant", 13), ("material_group", 14)]


def spend_breakdowns(lines: DataFrame) -> DataFrame:
    """The four breakdowns in one aggregation with grouping sets.

    One scan and one shuffle serve all four; each grouping drops only its own
    null keys, recognised by grouping_id() so real nulls and rolled-up nulls
    are not confused.
    """
    keyed = lines.select(
        month_text(F.col("created_date")).alias("month"),
        F.col("purchasing_group").alias("department"),
        "plant",
        "material_group",
        "net_value",
        "quantity",
    )
    names = [d for d, _ in _DIMENSIONS]
    grouped = keyed.groupingSets([[d] for d in names], *names).agg(*_sums(), F.grouping_id().alias("_gid"))
    dimension = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for name, gid in reversed(_DIMENSIONS):
        dimension = F.when(F.col("_gid") == gid, F.lit(name)).otherwise(dimension)
        value = F.when(F.col("_gid") == gid, F.col(name)).otherwise(value)
    return (
        grouped.select(
            dimension.alias("dimension"),
            value.alias("value"),
            F.col("_net").cast("double").alias("net_value"),
            F.col("_qty").cast("double").alias("quantity"),
        )
        .where(F.col("value").isNotNull())
        .orderBy("dimension", "value")
    )


def _sku_spend(lines: DataFrame) -> DataFrame:
    return (
        lines.where(F.col("product_id").isNotNull() & F.col("description").isNotNull())
        .groupBy("product_id", "description")
        .agg(*_sums())
    )


def top_skus_by_spend(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` (product_id, description) groups with the highest spend.

    Equal spends rank by product_id, then description, so the cut keeps the smaller keys.
    """
    return (
        _sku_spend(lines)
        .orderBy(F.desc("_net"), F.asc("product_id"), F.asc("description"))
        .limit(n)
        .select(
            "product_id",
            "description",
            F.col("_net").cast("double").alias("net_value"),
            F.col("_qty").cast("double").alias("quantity"),
        )
    )


def top_skus_by_quantity(lines: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` SKUs bought in the largest total quantity (descriptions do not split a SKU)."""
    return (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(sum0("quantity").alias("_qty"))
        .orderBy(F.desc("_qty"), F.asc("product_id"))
        .limit(n)
        .select("product_id", F.col("_qty").cast("double").alias("quantity"))
    )


def _first_appearance(lines: DataFrame, column: str, name: str, job: str) -> DataFrame:
    """Distinct values of ``column`` (null included) numbered by first appearance in line order."""
    firsts = lines.groupBy(F.col(column).alias(name)).agg(
        F.min(F.struct("feed_file", "feed_pos", "item_pos")).alias("_first")
    )
    numbered = running_totals(
        firsts.withColumn("_one", F.lit(1).cast("long")),
        order_by=[F.asc("_first")],
        values=["_one"],
        name=job,
    )
    return numbered.select(F.col("_one_running").alias("position"), name).orderBy("position")


def distinct_departments(lines: DataFrame) -> DataFrame:
    """Departments for the report filter, in order of first appearance."""
    return _first_appearance(lines, "purchasing_group", "department", "distinct_departments")


def distinct_suppliers(lines: DataFrame) -> DataFrame:
    """Suppliers for the report filter, in order of first appearance."""
    return _first_appearance(lines, "supplier_id", "supplier_id", "distinct_suppliers")


def master_view(lines: DataFrame) -> DataFrame:
    """The analysis table: report columns plus department, month as the English month name."""
    return lines.select(
        *[c for c in LINE_NAMES if c != "month"],
        F.date_format(F.col("created_date"), "MMMM").alias("month"),
        F.col("purchasing_group").alias("department"),
    ).select(*LINE_NAMES, "department")


def demand_lines(lines: DataFrame) -> DataFrame:
    """Product, order date and quantity of every line."""
    return lines.select("product_id", "created_date", "quantity")
