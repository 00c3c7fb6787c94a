"""Reports that prepare contract talks: lasting price changes, and SKUs that are ordered together.

All take the lines of the latest order versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.functions import sum0
from spendscope.functions.largest_groups import groups_held
from spendscope.functions.price_levels import price_levels
from spendscope.session import materialize


def price_level_shifts(lines: DataFrame, penalty: float = 0.3, least_months: int = 3) -> DataFrame:
    """Each month's median price of a SKU at a supplier, with the lasting price level it belongs to.

    A level has at least ``least_months`` months with purchases. ``penalty`` is what a
    new level must save in distance from the level's price, as a share of the usual
    price. So a single odd price starts no level. Prices are reduced to one a month
    first, so a series is as long as the calendar and never as the lines.
    """
    keys = ["product_id", "supplier_id"]
    monthly = (
        lines.dropna(subset=[*keys, "created_date"])
        .where("unit_price > 0")
        .groupBy(*keys, "month")
        .agg(F.median("unit_price").cast("double").alias("month_price"))
    )
    series = monthly.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("month", "month_price"))).alias("points"))
    levels = price_levels(penalty, least_months)(F.col("points.month_price"))
    points = series.select(*keys, F.inline(F.arrays_zip("points", levels.alias("levels"))))
    return points.select(*keys, "points.month", "points.month_price", "levels.level_no", "levels.level_price")


def skus_bought_together(lines: DataFrame, min_orders: int = 20) -> DataFrame:
    """The largest groups of SKUs that at least ``min_orders`` orders hold completely, with their value there.

    SKUs are numbered from the rarest on. A group is sought among the orders of its
    rarest SKU, of which only the more common SKUs count. So the orders of a very
    common SKU shrink to the few different sets of even more common ones. What is
    found is the largest for its rarest SKU, and is dropped if it is part of a
    group with a rarer one.
    """
    items = lines.dropna(subset=["purchase_order_id", "product_id"])
    items = materialize(items.groupBy("purchase_order_id", "product_id").agg(sum0("net_value").alias("value")), "order_skus")
    numbered = items.groupBy("product_id").count().where(F.col("count") >= min_orders).orderBy("count", "product_id")
    numbered = materialize(numbered.select("product_id", F.monotonically_increasing_id().alias("sku")), "numbered_skus")
    orders = items.join(numbered, "product_id").groupBy("purchase_order_id").agg(
        F.array_sort(F.collect_list(F.struct("sku", "value"))).alias("held")
    )
    # Each SKU of an order, with itself and the more common ones.
    orders = orders.select("held", F.explode(F.sequence(F.lit(1), F.size("held"))).alias("n"))
    orders = materialize(orders.select(F.slice("held", F.col("n"), F.size("held")).alias("held")).where(F.size("held") > 1), "order_items")

    rarest = F.col("held")[0]["sku"].alias("rarest")
    sets = orders.groupBy(rarest, F.col("held.sku").alias("items")).agg(F.count(F.lit(1)).alias("n"))
    sets = sets.groupBy("rarest").agg(F.collect_list(F.struct("items", "n")).alias("sets")).where(
        F.aggregate("sets.n", F.lit(0).cast("long"), lambda sum_, n: sum_ + n) >= min_orders
    )
    found = sets.select("rarest", F.explode(groups_held(min_orders)(F.col("sets"))).alias("skus")).where(F.size("skus") > 1)
    found = materialize(found, "groups_by_rarest")
    parts = found.select("skus", F.explode(F.sequence(F.lit(2), F.size("skus"))).alias("n"))
    parts = parts.select(F.slice("skus", F.col("n"), F.size("skus")).alias("part")).distinct()
    within = (F.col("rarest") == F.col("part")[0]) & (F.size(F.array_except("skus", "part")) == 0)
    largest = materialize(found.join(parts, within, "left_anti"), "largest_groups")

    holding = orders.select("held", rarest).join(largest, "rarest").where(F.size(F.array_except("skus", "held.sku")) == 0)
    value = F.aggregate(
        F.filter("held", lambda own: F.array_contains("skus", own["sku"])), F.lit(0).cast("decimal(38,4)"),
        lambda sum_, own: (sum_ + own["value"]).cast("decimal(38,4)"),
    )
    sums = holding.groupBy("skus").agg(F.count(F.lit(1)).alias("order_count"), F.sum(value).cast("double").alias("total_net_value"))
    named = sums.select("*", F.explode("skus").alias("sku")).join(numbered, "sku").groupBy(F.col("skus").alias("group"))
    return named.agg(
        F.array_sort(F.collect_list("product_id")).alias("skus"), F.first("order_count").alias("order_count"),
        F.first("total_net_value").alias("total_net_value"),
    ).drop("group")
