"""Feed and price monitoring: late-landing documents and monthly price trends.

Most documents land within two days of their order date, but some land
months later and silently revise months already reported; and a SKU's price
drifts per supplier over time, which is what volatility and best-price
figures summarise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.functions import month_text, parse_created_date, parse_measure, plain_mean, sum0
from spendscope.operators.lines import flatten_documents
from spendscope.operators.running import running_totals


def late_landing_orders(docs: DataFrame, min_days: int = 20) -> DataFrame:
    """Documents that landed at least ``min_days`` calendar days after their created_date.

    One row per landed document (copies included) with a non-null date: the
    month it revises, the lag in days between the order date and the landing
    date, and the document's net value (its lines' net_value, nulls skipped).
    The value is summed inside the row's own items array, so no shuffle is needed.
    """
    created = parse_created_date(F.col("created_date"))
    value = F.aggregate(
        F.coalesce(F.col("items"), F.array().cast(docs.schema["items"].dataType)),
        F.lit(0).cast("decimal(38,4)"),
        lambda acc, it: acc + F.coalesce(parse_measure(it["net_value"]), F.lit(0)).cast("decimal(38,4)"),
    )
    dated = docs.select(
        "purchase_order_id",
        "feed_file",
        "feed_pos",
        created.alias("created_date"),
        "landed_at",
        value.alias("_value"),
    ).where(F.col("created_date").isNotNull())
    lag = F.datediff(F.to_date("landed_at"), F.to_date("created_date"))
    return (
        dated.withColumn("lag_days", lag.cast("long"))
        .where(F.col("lag_days") >= min_days)
        .select(
            "purchase_order_id",
            "feed_file",
            "feed_pos",
            "created_date",
            "landed_at",
            "lag_days",
            month_text(F.col("created_date")).alias("month"),
            F.col("_value").cast("double").alias("net_value"),
        )
        .orderBy(F.desc("lag_days"), "feed_file", "feed_pos")
    )


def supplier_price_trend(lines: DataFrame) -> DataFrame:
    """Per SKU, supplier and calendar month: lines, mean, lowest and highest unit price."""
    return (
        lines.where(
            F.col("product_id").isNotNull() & F.col("supplier_id").isNotNull() & F.col("created_date").isNotNull()
        )
        .groupBy("product_id", "supplier_id", month_text(F.col("created_date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            plain_mean("unit_price").alias("mean_price"),
            F.min("unit_price").cast("double").alias("min_price"),
            F.max("unit_price").cast("double").alias("max_price"),
            sum0("quantity").cast("double").alias("quantity"),
        )
        .orderBy("product_id", "supplier_id", "month")
    )


def late_spend_by_month(docs: DataFrame, min_days: int = 20) -> DataFrame:
    """Per order month: all spend, spend whose document landed ``min_days`` or more days late, and its share.

    Lines carry their document's landing time; one aggregate per month gives
    both sums. late_spend_pct is null unless the month's spend is positive.
    """
    lines = flatten_documents(docs, keep=("landed_at",)).where(F.col("created_date").isNotNull())
    late = F.datediff(F.to_date("landed_at"), F.to_date("created_date")) >= min_days
    months = lines.groupBy(month_text(F.col("created_date")).alias("month")).agg(
        sum0("net_value").alias("_all"),
        sum0(F.when(late, F.col("net_value"))).alias("_late"),
        F.count_if(late).alias("late_lines"),
    )
    return months.orderBy("month").select(
        "month",
        F.col("_all").cast("double").alias("net_value"),
        F.col("_late").cast("double").alias("late_net_value"),
        "late_lines",
        F.when(F.col("_all") > 0, F.col("_late").cast("double") * 100 / F.col("_all").cast("double")).alias(
            "late_spend_pct"
        ),
    )


def correction_history(docs: DataFrame) -> DataFrame:
    """Every landed version of the orders that landed more than once, and what each one changed.

    Versions are an order's distinct documents (copies of one file position
    count once) in landing order (landed_at, feed_file, feed_pos). Each version
    is numbered with a distributed running count per order and compared with
    the version before it by an equi-join on (order, number - 1), so no order
    gathers all its versions in one task. status_changed and items_changed
    compare with the previous version (exact text, nulls equal); both are
    null for the first version. A redelivery changes neither.
    """
    versions = (
        docs.where(F.col("purchase_order_id").isNotNull())
        .select(
            "purchase_order_id",
            "feed_file",
            "feed_pos",
            "landed_at",
            "status",
            # As JSON text, a null, an empty array and values in other fields all differ.
            F.xxhash64(F.to_json(F.struct("items"))).alias("_items"),
            F.lit(1).cast("long").alias("_one"),
        )
        .dropDuplicates(["feed_file", "feed_pos"])
    )
    numbered = running_totals(
        versions,
        order_by=[F.asc("landed_at"), F.asc("feed_file"), F.asc("feed_pos")],
        values=["_one"],
        partition_by=["purchase_order_id"],
        name="correction_history",
    ).where(F.col("_one_total") > 1)
    current = numbered.select(
        "purchase_order_id", "feed_file", "feed_pos", "landed_at", "status", "_items",
        F.col("_one_running").alias("version"), F.col("_one_total").alias("versions"),
    )
    previous = numbered.select(
        "purchase_order_id",
        (F.col("_one_running") + 1).alias("version"),
        F.col("status").alias("previous_status"),
        F.col("_items").alias("_previous_items"),
    )
    first = F.col("version") == 1
    return (
        current.join(previous, ["purchase_order_id", "version"], "left")
        .select(
            "purchase_order_id",
            "version",
            "versions",
            "feed_file",
            "feed_pos",
            "landed_at",
            "status",
            "previous_status",
            F.when(~first, ~F.col("status").eqNullSafe(F.col("previous_status"))).alias("status_changed"),
            F.when(~first, ~F.col("_items").eqNullSafe(F.col("_previous_items"))).alias("items_changed"),
        )
        .orderBy("purchase_order_id", "version")
    )
