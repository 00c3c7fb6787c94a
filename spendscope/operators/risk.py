"""SKU summary, the 80/20 spend cut, contract candidates, supply risk and price volatility.

The 80% cut is inclusive and exact: the running spend is compared with the
total in decimals (running * 100 <= total * cutoff), so a row exactly on the
boundary is in and the row that crosses it is out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.functions import month_text, plain_mean, sum0
from spendscope.operators.running import running_totals
from spendscope.operators.savings import first_at_best
from spendscope.session import materialize

SUMMARY_COLUMNS = [
    "product_id",
    "description",
    "total_quantity",
    "total_net_value",
    "avg_unit_price",
    "purchase_frequency_months",
    "supplier_count",
]


def _groups(lines: DataFrame) -> DataFrame:
    """What the reports need of each SKU, description, supplier and month, with the first line at the lowest price."""
    price = "unit_price"
    return (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id", "description", "supplier_id", month_text(F.col("created_date")).alias("month"))
        .agg(
            F.sum("quantity").alias("quantity"),
            F.sum("net_value").alias("net_value"),
            F.sum(price).alias("price_sum"),
            F.count(price).alias("price_count"),
            first_at_best().alias("best"),
        )
    )


def _summary_exact(groups: DataFrame) -> DataFrame:
    """Per (product_id, description), both non-null; total_net_value kept in decimal."""
    mean = F.try_divide(F.sum("price_sum").cast("double"), F.sum("price_count").cast("double"))
    return (
        groups.where(F.col("description").isNotNull())
        .groupBy("product_id", "description")
        .agg(
            sum0("quantity").alias("_qty"),
            sum0("net_value").cast("decimal(28,4)").alias("_net"),
            mean.alias("avg_unit_price"),
            F.count_distinct("month").alias("purchase_frequency_months"),
            F.count_distinct("supplier_id").alias("supplier_count"),
        )
    )


def _summary_columns():
    return [
        "product_id",
        "description",
        F.col("_qty").cast("double").alias("total_quantity"),
        F.col("_net").cast("double").alias("total_net_value"),
        "avg_unit_price",
        "purchase_frequency_months",
        "supplier_count",
    ]


def _rank():
    return [F.desc("_net"), F.asc("product_id"), F.asc("description")]


def sku_summary(lines: DataFrame) -> DataFrame:
    """Quantity, spend, mean price, months with purchases and suppliers per SKU and description."""
    return _summary_exact(_groups(lines)).orderBy(*_rank()).select(*_summary_columns())


def _pareto_exact(groups: DataFrame, cutoff_pct: float = 80) -> DataFrame:
    """The summary with its running spend, total and the exact head flag."""
    ran = running_totals(_summary_exact(groups), order_by=_rank(), values=["_net"], name="sku_pareto")
    running, total = F.col("_net_running"), F.col("_net_total")
    cutoff = F.lit(cutoff_pct).cast("decimal(10,4)")
    in_head = (
        F.when(total > 0, running * 100 <= total * cutoff)
        .when(total < 0, running * 100 >= total * cutoff)
        .otherwise(F.lit(False))
    )
    share = F.when(total != 0, running.cast("double") * 100 / total.cast("double"))
    return ran.withColumn("cum_spend_pct", share).withColumn("_in_head", in_head)


def sku_pareto(lines: DataFrame) -> DataFrame:
    """The SKU summary with each row's cumulative share of spend, largest first."""
    return _pareto_exact(_groups(lines)).orderBy(*_rank()).select(*_summary_columns(), "cum_spend_pct")


def ranked_skus(lines: DataFrame, cutoff_pct: float = 80) -> tuple[DataFrame, DataFrame]:
    """The groups of all SKUs and their running spend, each written once for all reports that read them."""
    groups = materialize(_groups(lines), "sku_groups")
    return groups, materialize(_pareto_exact(groups, cutoff_pct), "ranked_skus")


def _candidates(pareto: DataFrame, min_months: int) -> DataFrame:
    return pareto.where(
        (F.col("purchase_frequency_months") >= min_months) & (F.col("supplier_count") > 1) & F.col("_in_head")
    )


def contract_candidates(
    lines: DataFrame, min_months: int = 3, cutoff_pct: float = 80, ranked: tuple[DataFrame, DataFrame] | None = None
) -> DataFrame:
    """SKUs bought in at least ``min_months`` months, from several suppliers, inside the spend head.

    ``ranked`` is the result of :func:`ranked_skus` for these lines and this cutoff, if it is there already.
    """
    pareto = ranked[1] if ranked else _pareto_exact(_groups(lines), cutoff_pct)
    return _candidates(pareto, min_months).orderBy(*_rank()).select(*_summary_columns(), "cum_spend_pct")


def contract_recommendations(lines: DataFrame, min_months: int = 3, cutoff_pct: float = 80) -> DataFrame:
    """Contract candidates with their best-price supplier and estimated saving."""
    groups = materialize(_groups(lines), "sku_groups")
    cands = _candidates(_pareto_exact(groups, cutoff_pct), min_months).select(*_summary_columns())
    best = groups.groupBy("product_id").agg(F.min("best").alias("best")).where("best is not null")
    best = best.select(
        "product_id", F.col("best.supplier_id").alias("recommended_supplier"), F.col("best.unit_price").cast("double").alias("best_price")
    )
    saving = (F.col("avg_unit_price") - F.col("best_price")) * F.col("total_quantity")
    return (
        cands.join(best, "product_id", "inner")
        .select(
            "product_id",
            "description",
            "recommended_supplier",
            "best_price",
            "avg_unit_price",
            "total_quantity",
            saving.alias("estimated_saving"),
            "purchase_frequency_months",
            "supplier_count",
        )
        .orderBy(F.desc_nulls_last("estimated_saving"), "product_id", "description")
    )


def critical_suppliers(
    lines: DataFrame, cutoff_pct: float = 80, ranked: tuple[DataFrame, DataFrame] | None = None
) -> DataFrame:
    """Single-sourced rows of SKUs inside the spend head, paired with every supplier of the SKU.

    Head membership and the supplier pairing go by product_id alone, while the
    rows are per (product_id, description): a SKU whose two descriptions each
    have one different supplier gives four rows. ``ranked`` is as in :func:`contract_candidates`.
    """
    groups, pareto = ranked or ranked_skus(lines, cutoff_pct)
    head = pareto.where(F.col("_in_head")).select("product_id").distinct()
    single = pareto.where(F.col("supplier_count") == 1).join(head, "product_id", "left_semi")
    pairs = groups.select("product_id", "supplier_id").distinct()
    return (
        single.select("product_id", "description", "_net")
        .join(pairs, "product_id", "inner")
        .orderBy(F.desc("_net"), "product_id", "description", F.asc_nulls_last("supplier_id"))
        .select("product_id", "description", "supplier_id", F.col("_net").cast("double").alias("total_net_value"))
    )


def price_volatility(lines: DataFrame) -> DataFrame:
    """Mean, sample standard deviation and coefficient of variation of unit price.

    Sorted by CV descending with undefined values last, then undefined values
    are shown as 0.
    """
    price = F.col("unit_price").cast("double")
    stats = (
        lines.where(F.col("product_id").isNotNull() & F.col("description").isNotNull())
        .groupBy("product_id", "description")
        .agg(plain_mean("unit_price").alias("mean"), F.stddev_samp(price).alias("std"))
        .withColumn("cv_pct", F.try_divide(F.col("std"), F.col("mean")) * 100)
    )
    return stats.orderBy(F.desc_nulls_last("cv_pct"), "product_id", "description").select(
        "product_id",
        "description",
        F.coalesce(F.col("mean"), F.lit(0.0)).alias("mean"),
        F.coalesce(F.col("std"), F.lit(0.0)).alias("std"),
        F.coalesce(F.col("cv_pct"), F.lit(0.0)).alias("cv_pct"),
    )
