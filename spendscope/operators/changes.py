"""What moves spend: drill-down totals, price and volume effects, outliers and supplier exits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions import plain_mean, sum0
from spendscope.session import materialize

_CUBE = ("year", "department", "material_group", "supplier_id")


def spend_cube(lines: DataFrame) -> DataFrame:
    """Spend, quantity and lines for every combination of year, department, material group and supplier.

    Null in a key means 'all'. A combination leaves out lines without a value in
    its own keys. The row for everything is there even without any line.
    """
    keyed = lines.select(
        F.year("created_date").alias("year"),
        F.col("purchasing_group").alias("department"),
        "material_group",
        "supplier_id",
        "net_value",
        "quantity",
    )
    # Cubing copies each row 16 times, so lines are summed by all four keys first.
    summed = keyed.groupBy(*_CUBE).agg(
        sum0("net_value").alias("net_value"), sum0("quantity").alias("quantity"), F.count(F.lit(1)).alias("line_count")
    )
    totals = summed.cube(*_CUBE).agg(
        sum0("net_value").alias("net_value"),
        sum0("quantity").alias("quantity"),
        F.sum("line_count").alias("line_count"),
        *[F.grouping(key).alias(f"_all_{key}") for key in _CUBE],
    )
    complete = reduce(lambda a, b: a & b, [(F.col(f"_all_{key}") == 1) | F.col(key).isNotNull() for key in _CUBE])
    everything = reduce(lambda a, b: a & b, [F.col(f"_all_{key}") == 1 for key in _CUBE])
    whole = totals.where(everything).agg(
        sum0("net_value").alias("net_value"),
        sum0("quantity").alias("quantity"),
        F.coalesce(F.sum("line_count"), F.lit(0)).alias("line_count"),
    )
    missing = [F.lit(None).cast("int").alias("year"), *[F.lit(None).cast("string").alias(key) for key in _CUBE[1:]]]
    measures = [F.col("net_value").cast("double"), F.col("quantity").cast("double"), F.col("line_count").cast("long")]
    return totals.where(complete & ~everything).select(*_CUBE, *measures).unionByName(whole.select(*missing, *measures))


def spend_change_drivers(lines: DataFrame) -> DataFrame:
    """Each SKU's change in spend from one year to the next, split into price, volume and range effects.

    Years run from the second to the last of the lines. A SKU has a row if it was
    bought in the year or the one before. Without a positive quantity in both
    years, the whole change is a range effect.
    """
    bought = lines.where(F.col("product_id").isNotNull() & F.col("created_date").isNotNull())
    yearly = bought.groupBy("product_id", F.year("created_date").alias("year")).agg(
        sum0("net_value").alias("net"), sum0("quantity").alias("quantity")
    )
    yearly = materialize(yearly, "yearly_spend")
    zero = F.lit(0).cast("decimal(38,4)")
    now = yearly.select("product_id", "year", "net", "quantity", zero.alias("net_before"), zero.alias("quantity_before"))
    then = yearly.select(
        "product_id",
        (F.col("year") + 1).alias("year"),
        zero.alias("net"),
        zero.alias("quantity"),
        F.col("net").alias("net_before"),
        F.col("quantity").alias("quantity_before"),
    )
    sums = [F.sum(name).cast("double").alias(name) for name in ("net", "quantity", "net_before", "quantity_before")]
    span = yearly.agg(F.min("year").alias("_first"), F.max("year").alias("_last"))
    both = (
        now.unionByName(then)
        .groupBy("product_id", "year")
        .agg(*sums)
        .join(F.broadcast(span), (F.col("year") > F.col("_first")) & (F.col("year") <= F.col("_last")))
    )
    kept = (F.col("quantity") > 0) & (F.col("quantity_before") > 0)
    price_before = F.try_divide("net_before", "quantity_before")
    none = F.lit(0.0)
    return both.select(
        "product_id",
        "year",
        F.col("net").alias("net_value"),
        F.col("net_before").alias("previous_net_value"),
        F.when(kept, F.col("net") - price_before * F.col("quantity")).otherwise(none).alias("price_effect"),
        F.when(kept, (F.col("quantity") - F.col("quantity_before")) * price_before).otherwise(none).alias("volume_effect"),
        F.when(kept, none).otherwise(F.col("net") - F.col("net_before")).alias("range_effect"),
    )


def supplier_exit_impact(lines: DataFrame) -> DataFrame:
    """Per supplier: spend on SKUs that nobody else has a price for, and the extra cost of moving the rest.

    A supplier's price for a SKU is its plain mean there. The windows run over one
    row for each SKU and supplier, not over lines.
    """
    pairs = (
        lines.where(F.col("supplier_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("supplier_id", "product_id")
        .agg(plain_mean("unit_price").alias("price"), sum0("quantity").alias("quantity"), sum0("net_value").alias("net"))
    )
    sku = Window.partitionBy("product_id")
    lowest = F.min(F.when(F.col("price").isNotNull(), F.struct("price", "supplier_id"))).over(sku)
    pairs = pairs.withColumn("_lowest", lowest)
    is_lowest = F.col("supplier_id") == F.col("_lowest.supplier_id")
    pairs = pairs.withColumn("_second", F.min(F.when(~is_lowest, F.col("price"))).over(sku))
    other = F.when(is_lowest, F.col("_second")).otherwise(F.col("_lowest.price"))
    pairs = pairs.withColumn("_other", other)
    stuck = F.col("_other").isNull()
    extra = (F.col("_other") - F.col("price")) * F.col("quantity").cast("double")
    return pairs.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("sku_count"),
        sum0("net").cast("double").alias("total_net_value"),
        F.count_if(stuck).alias("irreplaceable_skus"),
        sum0(F.when(stuck, F.col("net"))).cast("double").alias("irreplaceable_net_value"),
        F.coalesce(F.sum(extra), F.lit(0.0)).alias("switching_cost"),
    )


def sku_price_outliers(lines: DataFrame, ratio: float = 1.5) -> DataFrame:
    """Lines priced above ``ratio`` times the median price of their SKU in the same month.

    Prices are compared as whole ten-thousandths, so a line at exactly the ratio
    isn't listed because of rounding. A median of 0 or less flags nothing.
    """
    columns = ["purchase_order_id", "supplier_id", "product_id", "month", "quantity", "unit_price"]
    place = ["feed_file", "feed_pos", "item_pos"]
    priced = lines.where(
        F.col("product_id").isNotNull() & F.col("created_date").isNotNull() & F.col("unit_price").isNotNull()
    )
    priced = materialize(priced.select(*columns, *place), "priced_lines")
    units = (F.col("unit_price") * 10_000).cast("long")
    medians = priced.groupBy("product_id", "month").agg(F.median(units).alias("_median"))
    medians = materialize(medians.where("_median > 0"), "monthly_medians")
    above = (units - F.col("_median")) / 10_000 * F.col("quantity").cast("double")
    return (
        priced.join(medians, ["product_id", "month"])
        .where(units > F.col("_median") * ratio)
        .select(*columns, (F.col("_median") / 10_000).alias("median_price"), above.alias("overpayment"), *place)
    )
