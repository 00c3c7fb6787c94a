"""Reports on how orders follow each other: the last price paid, and small orders that could have been one.

All take the lines of the latest order versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.session import materialize


def _latest_before(points: DataFrame, key: str, at: str, value: str) -> DataFrame:
    """Adds ``before``: ``at`` and ``value`` of the key's row before this one; ``at`` is unique in each key.

    The rows are sorted over the whole cluster and written. Each one looks back
    within its partition, and the first of a key there takes the last row of the
    partitions before. So no task ever holds all rows of a frequent key.
    """
    sorted_points = points.repartitionByRange(key, at).sortWithinPartitions(key, at)
    placed = materialize(sorted_points.withColumn("_part", F.spark_partition_id()), "ordered_points")
    own = F.struct(at, value)
    lasts = placed.groupBy("_part", key).agg(F.max_by(own, at).alias("_last"))
    parts = Window.partitionBy(key).orderBy("_part")
    carried = lasts.select("_part", key, F.lag("_last").over(parts).alias("_carried"))
    inside = Window.partitionBy("_part", key).orderBy(at)
    return (
        placed.withColumn("_inside", F.lag(own).over(inside))
        .join(carried, ["_part", key])
        .withColumn("before", F.coalesce("_inside", "_carried"))
        .drop("_part", "_inside", "_carried")
    )


def price_in_force(lines: DataFrame) -> DataFrame:
    """Each line beside the last price paid for its SKU before it, by any supplier, and what the change cost.

    The line before has the greatest earlier order date and time; of several,
    the last in landing order counts. Lines without SKU, date or price take no part.
    """
    priced = lines.dropna(subset=["product_id", "created_date", "unit_price"])
    line = F.struct("feed_file", "feed_pos", "item_pos", "unit_price", "supplier_id")
    points = priced.groupBy("product_id", "created_date").agg(F.max(line).alias("last"))
    before = _latest_before(points, "product_id", "created_date", "last").select(
        "product_id",
        "created_date",
        F.col("before.last.unit_price").alias("previous_price"),
        F.col("before.last.supplier_id").alias("previous_supplier_id"),
        F.col("before.created_date").alias("previous_date"),
    )
    before = materialize(before, "previous_prices")
    extra = (F.col("unit_price") - F.col("previous_price")) * F.col("quantity")
    return priced.join(before, ["product_id", "created_date"]).select(
        "purchase_order_id", "supplier_id", "product_id", "created_date", "quantity", "unit_price", "previous_price",
        "previous_supplier_id", "previous_date", extra.cast("double").alias("extra_cost"), "feed_file", "feed_pos", "item_pos",
    )


def mergeable_orders(lines: DataFrame, max_value: float = 500, max_days: int = 7) -> DataFrame:
    """Runs of small orders with one supplier for one plant that could have been a single order.

    An order is small if its value is above 0 and below ``max_value``. A run holds
    the small orders of up to ``max_days`` days after its first one. Orders are
    summed by day first, so what is gathered for a supplier and plant is bounded by
    the calendar.
    """
    keys = ["supplier_id", "plant"]
    orders = (
        lines.dropna(subset=["purchase_order_id", *keys, "created_date"])
        .groupBy("purchase_order_id", *keys, F.to_date("created_date").alias("day"))
        .agg(F.sum("net_value").alias("value"))
        .where((F.col("value") > 0) & (F.col("value") < max_value))
    )
    days = orders.groupBy(*keys, "day").agg(F.count(F.lit(1)).alias("orders"), F.sum("value").cast("decimal(38,4)").alias("value"))
    days = days.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("day", "orders", "value"))).alias("days"))

    def extend(runs, own):
        run = F.get(runs, F.size(runs) - 1)
        joined = F.struct(
            run["first_date"].alias("first_date"),
            own["day"].alias("last_date"),
            (run["order_count"] + own["orders"]).alias("order_count"),
            (run["total_value"] + own["value"]).cast("decimal(38,4)").alias("total_value"),
        )
        opened = F.struct(
            own["day"].alias("first_date"), own["day"].alias("last_date"),
            own["orders"].alias("order_count"), own["value"].alias("total_value"),
        )
        near = own["day"] <= F.date_add(run["first_date"], max_days)
        return F.when(near, F.concat(F.slice(runs, 1, F.size(runs) - 1), F.array(joined))).otherwise(
            F.concat(runs, F.array(opened))
        )

    none = F.array().cast("array<struct<first_date:date,last_date:date,order_count:bigint,total_value:decimal(38,4)>>")
    runs = days.select(*keys, F.inline(F.aggregate("days", none, extend)))
    return runs.where("order_count > 1").withColumn("total_value", F.col("total_value").cast("double"))
