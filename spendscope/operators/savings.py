"""Best prices, best suppliers, savings and the SKU cost analysis.

Three savings measures exist and differ on purpose: per line against the SKU's
lowest price (line_savings, potential_savings); per SKU from its unweighted
mean price (savings_recommendations); and per department, SKU, description and
supplier group (sku_analysis).

"First line at the lowest price" is taken as the minimum of
struct(price, feed_file, feed_pos, item_pos, supplier): an aggregate that
combines map-side, so a SKU holding a large share of all lines never lands in
one task the way a per-SKU window would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions import plain_mean, sum0
from spendscope.operators.running import running_totals
from spendscope.session import materialize
from spendscope.operators.spend import top_skus_by_spend
from spendscope.schema import LINES_NAMES


def _with_sku(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("product_id").isNotNull())


def best_price_per_sku(lines: DataFrame) -> DataFrame:
    """Lowest non-null unit_price per SKU, over every supplier, date and status."""
    return (
        _with_sku(lines)
        .groupBy("product_id")
        .agg(F.min("unit_price").cast("double").alias("best_available_price"))
    )


def line_savings(lines: DataFrame) -> DataFrame:
    """Every line with a SKU, its SKU's lowest price and the saving at that price.

    The per-SKU side is one row per SKU and written first. Adaptive execution
    can then broadcast it when small and otherwise split the lines of a frequent SKU.
    """
    best = _with_sku(lines).groupBy("product_id").agg(F.min("unit_price").alias("_min"))
    best = materialize(best, "best_prices")
    return (
        _with_sku(lines)
        .join(best, "product_id", "inner")
        .select(
            *LINES_NAMES,
            F.col("_min").cast("double").alias("min_price"),
            ((F.col("unit_price") - F.col("_min")) * F.col("quantity")).cast("double").alias("potential_saving"),
        )
    )


def first_at_best() -> Column:
    """The first line (in line order) at the lowest price of a group; null if it has no price."""
    return F.min(
        F.when(
            F.col("unit_price").isNotNull(),
            F.struct("unit_price", "feed_file", "feed_pos", "item_pos", "supplier_id"),
        )
    )


def best_supplier(lines: DataFrame) -> DataFrame:
    """Per SKU with a price: the supplier of the first line (in line order) at its lowest price."""
    return (
        _with_sku(lines)
        .where(F.col("unit_price").isNotNull())
        .groupBy("product_id")
        .agg(first_at_best().alias("_best"))
        .select(
            "product_id",
            F.col("_best.supplier_id").alias("recommended_supplier"),
            F.col("_best.unit_price").cast("double").alias("best_price"),
        )
    )


def savings_recommendations_all(lines: DataFrame) -> DataFrame:
    """Estimated saving per SKU from moving all purchases to its best-price supplier.

    One aggregate per SKU yields the best line, the plain mean price and the
    total quantity together, so there is no join.
    """
    stats = (
        _with_sku(lines)
        .groupBy("product_id")
        .agg(
            first_at_best().alias("_best"),
            plain_mean("unit_price").alias("avg_unit_price"),
            sum0("quantity").alias("_qty"),
        )
        .where(F.col("_best").isNotNull())
    )
    best_price = F.col("_best.unit_price").cast("double")
    total_qty = F.col("_qty").cast("double")
    return stats.select(
        "product_id",
        F.col("_best.supplier_id").alias("recommended_supplier"),
        best_price.alias("best_price"),
        "avg_unit_price",
        total_qty.alias("total_quantity"),
        ((F.col("avg_unit_price") - best_price) * total_qty).alias("estimated_saving"),
    ).orderBy(F.desc_nulls_last("estimated_saving"), F.asc("product_id"))


def savings_recommendations(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` SKUs with the largest estimated saving."""
    return savings_recommendations_all(lines).limit(n)


def _scorecard(groups: DataFrame) -> DataFrame:
    """Suppliers whose own lowest price equals their SKU's lowest price.

    A supplier has sold a SKU at its lowest price exactly when its own minimum
    equals the SKU's minimum; a SKU without any price matches all its suppliers
    with a null price (null-safe equality). ``groups`` holds lines, or their
    lowest ``unit_price`` at any grain that keeps SKU and supplier. The window runs
    over distinct (SKU, supplier) pairs.
    """
    pairs = _with_sku(groups).groupBy("product_id", "supplier_id").agg(F.min("unit_price").alias("_own"))
    sku = Window.partitionBy("product_id")
    return (
        pairs.withColumn("_best", F.min("_own").over(sku))
        .where(F.col("_own").eqNullSafe(F.col("_best")))
        .select("product_id", "supplier_id", F.col("_best").cast("double").alias("best_price"))
        .orderBy("product_id", F.asc_nulls_last("supplier_id"))
    )


def supplier_scorecard_all_skus(lines: DataFrame) -> DataFrame:
    """For every SKU, every supplier that sold it at its lowest price."""
    return _scorecard(lines)


def supplier_scorecard(lines: DataFrame, n: int = 10) -> DataFrame:
    """The best-price scorecard for the SKUs of the ``n`` highest-spend groups.

    The lines are summed up once per SKU, description and supplier; the choice and
    the scorecard both read these groups. The chosen SKUs are at most ``n`` rows, so
    broadcasting them is bounded.
    """
    groups = (
        _with_sku(lines)
        .groupBy("product_id", "description", "supplier_id")
        .agg(*[F.sum(c).alias(c) for c in ("net_value", "quantity")], F.min("unit_price").alias("unit_price"))
    )
    groups = materialize(groups, "sku_supplier_groups")
    chosen = top_skus_by_spend(groups, n).select("product_id").distinct()
    return _scorecard(groups.join(F.broadcast(chosen), "product_id", "left_semi"))


_GROUP = ["purchasing_group", "product_id", "description", "supplier_id"]


def _analysis_groups(lines: DataFrame) -> DataFrame:
    """Per (department, SKU, description, supplier), null keys kept, with SKU-wide context.

    The SKU's best price and total quantity are windows over the groups of
    that SKU, including groups with a null key, so lines without a supplier or
    department still count for the SKU while never forming a row of their own.
    """
    groups = (
        _with_sku(lines)
        .groupBy(*_GROUP)
        .agg(
            sum0("quantity").alias("_qty"),
            plain_mean("unit_price").alias("avg_price_paid"),
            F.min("unit_price").alias("_min"),
            F.sum("unit_price").alias("_paid"),
            F.count("unit_price").alias("_priced"),
        )
    )
    # Subtracted as decimals, so that a group bought only at the best price costs exactly 0 more.
    above = (F.col("_paid") - F.col("_best") * F.col("_priced")).cast("double")
    sku = Window.partitionBy("product_id")
    complete = F.col("purchasing_group").isNotNull() & F.col("description").isNotNull() & F.col("supplier_id").isNotNull()
    return (
        groups.withColumn("_best", F.min("_min").over(sku))
        .withColumn("_sku_qty", F.sum("_qty").over(sku))
        .where(complete)
        .select(
            *_GROUP,
            F.col("_qty").cast("double").alias("quantity_purchased"),
            "avg_price_paid",
            F.col("_best").cast("double").alias("best_available_price"),
            "_sku_qty",
            F.try_divide(above, F.col("_priced").cast("double")).alias("price_variance"),
        )
        .withColumn("cost_above_best_price", F.col("price_variance") * F.col("quantity_purchased"))
    )


def sku_analysis(lines: DataFrame) -> DataFrame:
    """Quantity, mean price paid, the SKU's best price and the cost above it per group."""
    return _analysis_groups(lines).select(
        F.col("purchasing_group").alias("department"),
        "product_id",
        "description",
        "supplier_id",
        "quantity_purchased",
        "avg_price_paid",
        "best_available_price",
        "cost_above_best_price",
    )


def sku_analysis_detailed(lines: DataFrame) -> DataFrame:
    """The SKU analysis with each group's share of the SKU's quantity and its price gap."""
    g = _analysis_groups(lines)
    share = F.try_divide(F.col("quantity_purchased") * 100, F.col("_sku_qty").cast("double"))
    return g.select(
        "purchasing_group",
        "product_id",
        "description",
        "supplier_id",
        "quantity_purchased",
        share.alias("contribution_to_total_qty_pct"),
        "avg_price_paid",
        "best_available_price",
        "price_variance",
        "cost_above_best_price",
    ).orderBy(F.desc_nulls_last("cost_above_best_price"), *_GROUP)


def filter_sku_analysis(
    analysis: DataFrame,
    departments: Sequence[str] | None = None,
    suppliers: Sequence[str] | None = None,
    cost_threshold: float = 0,
) -> DataFrame:
    """Narrows the SKU analysis to departments, suppliers and a minimum cost.

    With no lists and a zero threshold every row comes back unchanged, null and
    negative costs included; once any filter is set, rows need a cost at or
    above the threshold.
    """
    departments = list(departments or [])
    suppliers = list(suppliers or [])
    if not departments and not suppliers and cost_threshold == 0:
        return analysis
    cond = F.col("cost_above_best_price") >= F.lit(float(cost_threshold))
    if departments:
        cond = cond & F.col("department").isin(departments)
    if suppliers:
        cond = cond & F.col("supplier_id").isin(suppliers)
    return analysis.where(cond)


def sku_analysis_for_requests(analysis: DataFrame, requests: DataFrame) -> DataFrame:
    """Record count and total cost of every saved filter, in one job.

    A filter asks for rows whose key (department, supplier, both or neither)
    is in its lists and whose cost is at or above its threshold. Each request
    becomes probe rows, one per key it accepts; the analysis rows become data
    rows under each of the four key shapes. Sorting data and probes together by
    value (descending, data first on ties), a probe's running count and cost
    within its key are exactly the rows at or above its threshold. The running
    sums are distributed (see running_totals), so no key, however common,
    gathers into a single task, and no request is paired with rows one by one.
    A request naming both departments and suppliers gives one probe per
    (department, supplier) of its own lists, so its probes grow with the
    request, never with the data.
    """
    req = requests.select(
        "request_id",
        F.coalesce(F.col("departments"), F.array().cast("array<string>")).alias("_d"),
        F.coalesce(F.col("suppliers"), F.array().cast("array<string>")).alias("_s"),
        F.coalesce(F.col("cost_threshold"), F.lit(0)).cast("double").alias("_t"),
    )
    all_d = F.size("_d") == 0
    all_s = F.size("_s") == 0
    shortcut = all_d & all_s & (F.col("_t") == 0)
    shape = (
        F.when(all_d & all_s, F.lit("all"))
        .when(all_s, F.lit("department"))
        .when(all_d, F.lit("supplier"))
        .otherwise(F.lit("both"))
    )
    null_only = F.array(F.lit(None).cast("string"))
    probes = (
        req.where(~shortcut)
        .select(
            "request_id",
            shape.alias("_shape"),
            "_t",
            F.when(all_d, null_only).otherwise(F.array_distinct(F.filter("_d", lambda x: x.isNotNull()))).alias("_dl"),
            F.when(all_s, null_only).otherwise(F.array_distinct(F.filter("_s", lambda x: x.isNotNull()))).alias("_sl"),
        )
        .select("request_id", "_shape", "_t", F.explode("_dl").alias("_dk"), "_sl")
        .select(
            "request_id",
            "_shape",
            F.col("_dk"),
            F.explode("_sl").alias("_sk"),
            F.col("_t").alias("_value"),
            F.lit(1).alias("_kind"),
            F.lit(0).cast("long").alias("_n"),
            F.lit(0.0).alias("_cost"),
        )
    )
    # The analysis is read twice (data rows and the unfiltered totals); write it once.
    analysis = materialize(analysis.select("department", "supplier_id", "cost_above_best_price"), "sku_analysis_rows")
    costed = analysis.where(F.col("cost_above_best_price").isNotNull())
    shapes = F.array(
        F.struct(F.lit("all").alias("s"), F.lit(None).cast("string").alias("d"), F.lit(None).cast("string").alias("p")),
        F.struct(F.lit("department").alias("s"), F.col("department").alias("d"), F.lit(None).cast("string").alias("p")),
        F.struct(F.lit("supplier").alias("s"), F.lit(None).cast("string").alias("d"), F.col("supplier_id").alias("p")),
        F.struct(F.lit("both").alias("s"), F.col("department").alias("d"), F.col("supplier_id").alias("p")),
    )
    data = costed.select(F.explode(shapes).alias("_k"), "cost_above_best_price").select(
        F.lit(None).cast("long").alias("request_id"),
        F.col("_k.s").alias("_shape"),
        F.col("_k.d").alias("_dk"),
        F.col("_k.p").alias("_sk"),
        F.col("cost_above_best_price").alias("_value"),
        F.lit(0).alias("_kind"),
        F.lit(1).cast("long").alias("_n"),
        F.col("cost_above_best_price").alias("_cost"),
    )
    # Keyed data rows only matter for keys some request asks for; the probe keys are few.
    asked = probes.select("_shape", "_dk", "_sk").distinct()
    data = data.where(F.col("_shape") == "all").unionByName(
        data.where(F.col("_shape") != "all").join(
            asked,
            (data["_shape"] == asked["_shape"]) & data["_dk"].eqNullSafe(asked["_dk"]) & data["_sk"].eqNullSafe(asked["_sk"]),
            "left_semi",
        )
    )
    # Rows of equal cost are summed up first, so that a very common cost (0) doesn't fill one sorted partition.
    data = data.groupBy("request_id", "_shape", "_dk", "_sk", "_value", "_kind").agg(
        F.sum("_n").alias("_n"), F.sum("_cost").alias("_cost")
    )
    ran = running_totals(
        data.unionByName(probes),
        order_by=[F.desc("_value"), F.asc("_kind")],
        values=["_n", "_cost"],
        partition_by=["_shape", "_dk", "_sk"],
        name="sku_analysis_for_requests",
    )
    matched = (
        ran.where(F.col("_kind") == 1)
        .groupBy("request_id")
        .agg(F.sum("_n_running").alias("_count"), F.sum("_cost_running").alias("_total"))
    )
    everything = analysis.agg(
        F.count(F.lit(1)).alias("_all_count"), F.coalesce(F.sum("cost_above_best_price"), F.lit(0.0)).alias("_all_total")
    )
    # ``everything`` is a single aggregate row, so broadcasting it is bounded.
    whole = (
        req.where(shortcut)
        .select("request_id")
        .crossJoin(F.broadcast(everything))
        .select("request_id", F.col("_all_count").alias("_count"), F.col("_all_total").alias("_total"))
    )
    return (
        req.select("request_id")
        .join(matched.unionByName(whole), "request_id", "left")
        .select(
            "request_id",
            F.coalesce(F.col("_count"), F.lit(0)).cast("long").alias("record_count"),
            F.coalesce(F.col("_total"), F.lit(0.0)).cast("double").alias("total_cost"),
        )
        .orderBy("request_id")
    )
