"""Headline KPIs: totals, savings potential, fragmentation, concentration, orders.

Every KPI is one aggregate row. The combined summary reads the lines in three
keyed aggregations (per SKU, per purchase order, per supplier), each combined
map-side before its shuffle, and folds their union in one final aggregate, so
no KPI needs a join back to the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.functions import count_text, money_text, percent_text, sum0
from spendscope.session import materialize

PENDING = "Pending"


def _double(c):
    return c.cast("double")


def spend_totals(lines: DataFrame) -> DataFrame:
    """total_spend, total_quantity and exact distinct SKUs, orders and suppliers."""
    return lines.agg(
        _double(sum0("net_value")).alias("total_spend"),
        _double(sum0("quantity")).alias("total_quantity"),
        F.count_distinct("product_id").alias("total_skus"),
        F.count_distinct("purchase_order_id").alias("total_pos"),
        F.count_distinct("supplier_id").alias("active_suppliers"),
    )


def approx_spend_totals(lines: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Exact sums with distinct counts estimated from HyperLogLog sketches.

    Each count comes from a fixed-size sketch merged map-side, so no key set is
    shuffled. A sketch has ``2 ** sketch_bits`` registers. The default gives a
    standard error near 0.8%, so an error of 5% is six times as large.
    """

    def distinct(name: str):
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(name, sketch_bits)), F.lit(0))

    return lines.agg(
        _double(sum0("net_value")).alias("total_spend"),
        _double(sum0("quantity")).alias("total_quantity"),
        distinct("product_id").alias("total_skus"),
        distinct("purchase_order_id").alias("total_pos"),
        distinct("supplier_id").alias("active_suppliers"),
    )


def sku_price_stats(lines: DataFrame) -> DataFrame:
    """Per SKU: distinct suppliers, lowest price, and the sums behind its savings.

    Savings of one SKU are sum((price - min) * qty) over lines with a price and
    a quantity, which equals sum(price * qty) - min * sum(qty) over the same
    lines. In decimals this is exact and needs no join back to the lines.
    """
    priced = F.col("unit_price").isNotNull() & F.col("quantity").isNotNull()
    return (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count_distinct("supplier_id").alias("supplier_count"),
            F.min("unit_price").alias("min_price"),
            F.sum(F.when(priced, F.col("unit_price") * F.col("quantity"))).alias("_price_qty"),
            F.sum(F.when(priced, F.col("quantity"))).alias("_priced_qty"),
        )
    )


def _sku_saving():
    return F.col("_price_qty") - F.col("min_price") * F.col("_priced_qty")


def potential_savings(lines: DataFrame) -> DataFrame:
    """Savings had every line been bought at its SKU's lowest price ever paid."""
    return sku_price_stats(lines).agg(_double(sum0(_sku_saving())).alias("potential_savings"))


def sku_supplier_counts(lines: DataFrame) -> DataFrame:
    """Distinct non-null suppliers per SKU."""
    return (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count_distinct("supplier_id").alias("supplier_count"))
    )


def _fragmentation_columns(is_sku=None):
    sku = F.lit(True) if is_sku is None else is_sku
    fragmented = F.count_if(sku & (F.col("supplier_count") > 1))
    single = F.count_if(sku & (F.col("supplier_count") == 1))
    skus = F.count_if(sku)
    rate = F.coalesce(F.try_divide(fragmented.cast("double"), skus.cast("double")), F.lit(0.0))
    return [
        fragmented.alias("fragmented_skus"),
        single.alias("single_sourced_skus"),
        rate.alias("fragmentation_rate"),
        (rate * 100).alias("fragmentation_rate_pct"),
    ]


def sku_fragmentation(lines: DataFrame) -> DataFrame:
    """SKUs with several suppliers, with exactly one, and the fragmented share."""
    return sku_supplier_counts(lines).agg(*_fragmentation_columns())


def supplier_groups(lines: DataFrame) -> DataFrame:
    """Spend and quantity per supplier; lines without a supplier form one null group."""
    return lines.groupBy("supplier_id").agg(
        sum0("net_value").alias("net_value"), sum0("quantity").alias("quantity")
    )


def _top_suppliers(groups: DataFrame, n: int) -> DataFrame:
    return (
        groups.where(F.col("supplier_id").isNotNull())
        .orderBy(F.desc("net_value"), F.asc("supplier_id"))
        .limit(n)
    )


def supplier_concentration(lines: DataFrame, n: int = 5) -> DataFrame:
    """Spend with the ``n`` largest suppliers and its share of all spend."""
    groups = materialize(supplier_groups(lines), "supplier_groups")
    parts = groups.select(F.lit("all").alias("_kind"), "net_value").unionByName(
        _top_suppliers(groups, n).select(F.lit("top").alias("_kind"), "net_value")
    )
    total = sum0(F.when(F.col("_kind") == "all", F.col("net_value")))
    top = sum0(F.when(F.col("_kind") == "top", F.col("net_value")))
    return parts.agg(
        _double(top).alias("top_spend"),
        F.when(total > 0, _double(top) * 100 / _double(total)).otherwise(F.lit(0.0)).alias("top_spend_pct"),
    )


def supplier_spend(lines: DataFrame) -> DataFrame:
    """Spend per supplier and its share of all spend (lines without supplier included)."""
    groups = materialize(supplier_groups(lines), "supplier_groups")
    total = groups.agg(sum0("net_value").alias("_total"))
    # The total is a single aggregate row, so broadcasting it is bounded.
    return (
        groups.where(F.col("supplier_id").isNotNull())
        .crossJoin(F.broadcast(total))
        .select(
            "supplier_id",
            _double(F.col("net_value")).alias("net_value"),
            F.when(F.col("_total") > 0, _double(F.col("net_value")) * 100 / _double(F.col("_total"))).alias(
                "spend_pct"
            ),
            F.col("net_value").alias("_exact"),
        )
        .orderBy(F.desc("_exact"), F.asc("supplier_id"))
        .drop("_exact")
    )


def order_values(lines: DataFrame) -> DataFrame:
    """Value and line count per purchase order (all landed versions count)."""
    return (
        lines.where(F.col("purchase_order_id").isNotNull())
        .groupBy("purchase_order_id")
        .agg(_double(sum0("net_value")).alias("po_value"), F.count(F.lit(1)).alias("line_items"))
    )


def _order_groups(lines: DataFrame) -> DataFrame:
    return (
        lines.where(F.col("purchase_order_id").isNotNull())
        .groupBy("purchase_order_id")
        .agg(
            sum0("net_value").alias("po_value"),
            F.count(F.lit(1)).alias("line_items"),
            F.max(F.coalesce(F.col("status") == PENDING, F.lit(False))).alias("pending"),
        )
    )


def order_stats(lines: DataFrame) -> DataFrame:
    """Mean order value and mean lines per order; null with no orders."""
    return _order_groups(lines).agg(
        F.avg(_double(F.col("po_value"))).alias("avg_po_value"),
        F.avg(_double(F.col("line_items"))).alias("avg_line_items"),
    )


def pending_rate(lines: DataFrame) -> DataFrame:
    """Orders with any line whose status is exactly 'Pending', and their share."""
    orders = _order_groups(lines)
    pending = F.count_if(F.col("pending"))
    n = F.count(F.lit(1))
    return orders.agg(
        pending.alias("pending_pos"),
        F.coalesce(F.try_divide(pending.cast("double") * 100, n.cast("double")), F.lit(0.0)).alias(
            "pending_rate_pct"
        ),
    )


def _keyed_groups(lines: DataFrame) -> DataFrame:
    """Per (SKU, supplier), per order and per supplier sums from one scan, via grouping sets.

    grouping_id() tells the three sets apart: with keys (product_id,
    supplier_id, purchase_order_id) it is 1 for (SKU, supplier), 6 for the
    order and 5 for the supplier.
    """
    priced = F.col("unit_price").isNotNull() & F.col("quantity").isNotNull()
    keyed = lines.select(
        "product_id",
        "supplier_id",
        "purchase_order_id",
        "unit_price",
        "quantity",
        "net_value",
        F.when(priced, F.col("unit_price") * F.col("quantity")).alias("_pq"),
        F.when(priced, F.col("quantity")).alias("_pqty"),
        F.coalesce(F.col("status") == PENDING, F.lit(False)).alias("_pending"),
    )
    keys = ["product_id", "supplier_id", "purchase_order_id"]
    return keyed.groupingSets(
        [["product_id", "supplier_id"], ["purchase_order_id"], ["supplier_id"]], *keys
    ).agg(
        F.min("unit_price").alias("_min"),
        F.sum("_pq").alias("_price_qty"),
        F.sum("_pqty").alias("_priced_qty"),
        sum0("net_value").alias("net_value"),
        sum0("quantity").alias("quantity"),
        F.count(F.lit(1)).alias("line_items"),
        F.max("_pending").alias("pending"),
        F.grouping_id().alias("_gid"),
    )


def kpi_summary(lines: DataFrame, n: int = 5) -> DataFrame:
    """All numeric headline KPIs in one row, from a single scan of the lines.

    One grouping-sets aggregate yields the (SKU, supplier), order and supplier
    groups. SKU figures fold the (SKU, supplier) groups per SKU; the three
    levels and the top suppliers are then stacked with a kind tag and folded by
    one global aggregate.
    """
    groups = materialize(_keyed_groups(lines), "kpi_summary")
    skus = (
        groups.where((F.col("_gid") == 1) & F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count("supplier_id").alias("supplier_count"),
            F.min("_min").alias("min_price"),
            F.sum("_price_qty").alias("_price_qty"),
            F.sum("_priced_qty").alias("_priced_qty"),
        )
        .select(F.lit("sku").alias("_kind"), "supplier_count", _sku_saving().alias("_saving"))
    )
    orders = groups.where((F.col("_gid") == 6) & F.col("purchase_order_id").isNotNull()).select(
        F.lit("po").alias("_kind"), F.col("net_value").alias("po_value"), "line_items", "pending"
    )
    supplier_rows = groups.where(F.col("_gid") == 5).select("supplier_id", "net_value", "quantity")
    suppliers = supplier_rows.select(F.lit("sup").alias("_kind"), "supplier_id", "net_value", "quantity")
    top = _top_suppliers(supplier_rows, n).select(F.lit("top").alias("_kind"), "net_value")
    parts = (
        skus.unionByName(orders, allowMissingColumns=True)
        .unionByName(suppliers, allowMissingColumns=True)
        .unionByName(top, allowMissingColumns=True)
    )
    kind = F.col("_kind")
    is_sku, is_po, is_sup, is_top = (kind == "sku"), (kind == "po"), (kind == "sup"), (kind == "top")
    total_spend = sum0(F.when(is_sup, F.col("net_value")))
    top_spend = sum0(F.when(is_top, F.col("net_value")))
    n_pos = F.count_if(is_po)
    pending_pos = F.count_if(is_po & F.col("pending"))
    return parts.agg(
        _double(total_spend).alias("total_spend"),
        _double(sum0(F.when(is_sup, F.col("quantity")))).alias("total_quantity"),
        F.count_if(is_sku).alias("total_skus"),
        n_pos.alias("total_pos"),
        F.count_if(is_sup & F.col("supplier_id").isNotNull()).alias("active_suppliers"),
        _double(sum0(F.when(is_sku, F.col("_saving")))).alias("potential_savings"),
        *_fragmentation_columns(is_sku),
        _double(top_spend).alias("top_spend"),
        F.when(total_spend > 0, _double(top_spend) * 100 / _double(total_spend))
        .otherwise(F.lit(0.0))
        .alias("top_spend_pct"),
        F.avg(F.when(is_po, _double(F.col("po_value")))).alias("avg_po_value"),
        F.avg(F.when(is_po, _double(F.col("line_items")))).alias("avg_line_items"),
        pending_pos.alias("pending_pos"),
        F.coalesce(F.try_divide(pending_pos.cast("double") * 100, n_pos.cast("double")), F.lit(0.0)).alias(
            "pending_rate_pct"
        ),
    )


KPI_LABELS = [
    "Total Spend",
    "Potential Savings",
    "Total Purchase Orders",
    "Total Active Suppliers",
    "Fragmented SKUs",
    "Fragmentation Rate (%)",
]


def kpi_overview(lines: DataFrame) -> DataFrame:
    """The six dashboard KPIs as (KPI, Value) text, in dashboard order."""
    row = kpi_summary(lines)
    texts = row.select(
        money_text(F.col("total_spend")).alias("v0"),
        money_text(F.col("potential_savings")).alias("v1"),
        count_text(F.col("total_pos")).alias("v2"),
        count_text(F.col("active_suppliers")).alias("v3"),
        count_text(F.col("fragmented_skus")).alias("v4"),
        percent_text(F.col("fragmentation_rate_pct")).alias("v5"),
    )
    pairs = F.array(
        *[
            F.struct(F.lit(i).alias("_pos"), F.lit(label).alias("KPI"), F.col(f"v{i}").alias("Value"))
            for i, label in enumerate(KPI_LABELS)
        ]
    )
    return (
        texts.select(F.inline(pairs))
        .orderBy("_pos")
        .select("KPI", "Value")
    )
