"""Monthly demand series, gap-free histories and smoothing forecasts per SKU.

Series are monthly sums per SKU, so collecting one SKU's series into an array
is bounded by the number of months, not by the number of lines. The fit runs
in Python workers on Arrow batches of many SKUs at a time (numpy, vectorised
across SKUs and candidate weights); everything else stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions import smoothing, sum0
from spendscope.operators.spend import top_skus_by_quantity
from spendscope.session import materialize

# The fitting code travels with the task, so executors need only numpy and pandas.
cloudpickle.register_pickle_by_value(smoothing)

HISTORICAL = "Historical Demand"
FORECASTED = "Forecasted Demand"


def _dated(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("product_id").isNotNull() & F.col("created_date").isNotNull())


def _monthly(lines: DataFrame) -> DataFrame:
    """Quantity per SKU and month end; lines without a date form a group with a null date."""
    return (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id", F.last_day("created_date").alias("created_date"))
        .agg(sum0("quantity").alias("quantity"))
    )


def _of_top_skus(monthly: DataFrame, top_n: int | None) -> DataFrame:
    """The months of the ``top_n`` SKUs by quantity; undated quantities count for the choice only."""
    if top_n is not None:
        # At most top_n SKUs, so the broadcast is bounded.
        top = top_skus_by_quantity(monthly, top_n).select("product_id")
        monthly = monthly.join(F.broadcast(top), "product_id", "left_semi")
    return monthly.where(F.col("created_date").isNotNull())


def monthly_demand(lines: DataFrame, top_n: int | None = 5) -> DataFrame:
    """Quantity per SKU and observed month (dated at month end) for the top SKUs by quantity.

    ``top_n=None`` takes every SKU. Months without lines are absent.
    """
    # The monthly sums are read twice where SKUs are chosen, so they are written once.
    monthly = _monthly(_dated(lines)) if top_n is None else materialize(_monthly(lines), "monthly_quantities")
    return _of_top_skus(monthly, top_n).withColumn("quantity", F.col("quantity").cast("double"))


def demand_history(lines: DataFrame, product_ids: Sequence[str] | DataFrame | None = None) -> DataFrame:
    """Monthly quantity per SKU from its first to its last month, 0 for months without lines."""
    dated = _dated(lines)
    if isinstance(product_ids, DataFrame):
        dated = dated.join(product_ids.select("product_id").distinct(), "product_id", "left_semi")
    elif product_ids is not None:
        dated = dated.where(F.col("product_id").isin(list(product_ids)))
    return _without_gaps(_monthly(dated)).orderBy("product_id", "created_date")


def _without_gaps(monthly: DataFrame) -> DataFrame:
    """Adds the months that a SKU lacks between two observed ones, with quantity 0.

    Each observed month is followed by the missing ones up to the SKU's next. The
    window holds one SKU's months, so its size doesn't grow with the lines.
    """
    following = F.lead("created_date").over(Window.partitionBy("product_id").orderBy("created_date"))
    gap = F.coalesce(F.months_between(following, "created_date").cast("int"), F.lit(1))
    return (
        monthly.withColumn("_gap", gap)
        .select("product_id", "created_date", "quantity", F.explode(F.sequence(F.lit(0), F.col("_gap") - 1)).alias("_n"))
        .select(
            "product_id",
            F.last_day(F.add_months("created_date", F.col("_n"))).alias("created_date"),
            F.when(F.col("_n") == 0, F.col("quantity")).otherwise(F.lit(0)).cast("double").alias("quantity"),
        )
    )


_FIT_SCHEMA = "product_id string, last_month date, forecast double"


def _series(monthly: DataFrame, min_points: int) -> DataFrame:
    """Each SKU's observed months in date order, for SKUs with at least ``min_points`` of them."""
    return (
        monthly.groupBy("product_id")
        .agg(F.array_sort(F.collect_list(F.struct("created_date", "quantity"))).alias("_s"))
        .where(F.size("_s") >= min_points)
        .select(
            "product_id",
            F.col("_s.quantity").alias("series"),
            F.element_at("_s", -1)["created_date"].alias("last_month"),
        )
    )


def forecast_series(monthly: DataFrame, horizon: int = 3, min_points: int = 3) -> DataFrame:
    """Fits each SKU's observed monthly series and dates ``horizon`` forecasts at month ends."""
    return _fit(_series(monthly, min_points), horizon)


def _fit(series: DataFrame, horizon: int) -> DataFrame:
    fits = series.mapInPandas(smoothing.fit_batches, _FIT_SCHEMA)
    return fits.select(
        "product_id",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h"),
        "last_month",
        "forecast",
    ).select(
        "product_id",
        F.last_day(F.add_months("last_month", F.col("_h"))).alias("Forecast_Date"),
        F.col("forecast").alias("Forecast_Quantity"),
    )


def demand_forecast(lines: DataFrame, top_n: int | None = 5, horizon: int = 3, min_points: int = 3) -> DataFrame:
    """Three-month smoothing forecast for the top SKUs by quantity (chosen before the length check)."""
    return forecast_series(monthly_demand(lines, top_n), horizon, min_points).orderBy(
        "product_id", "Forecast_Date"
    )


def demand_forecast_all_skus(lines: DataFrame, horizon: int = 3, min_points: int = 3) -> DataFrame:
    """The same forecast for every SKU with at least ``min_points`` observed months."""
    return demand_forecast(lines, None, horizon, min_points)


def forecast_backtest(lines: DataFrame, min_points: int = 3) -> DataFrame:
    """Every observed month with ``min_points`` earlier ones, beside its forecast from only those.

    The smoothing is fitted anew for each month, so later lines never change the
    rows of earlier months.
    """
    months = monthly_demand(lines, None).groupBy("product_id").agg(
        F.array_sort(F.collect_list(F.struct("created_date", "quantity"))).alias("_s")
    )
    tested = months.where(F.size("_s") > min_points).select(
        "product_id", "_s", F.explode(F.sequence(F.lit(min_points + 1), F.size("_s"))).alias("_n")
    )
    month = F.element_at("_s", F.col("_n"))
    series = tested.select(
        "product_id",
        month["created_date"].alias("created_date"),
        month["quantity"].alias("quantity"),
        F.slice("_s.quantity", F.lit(1), F.col("_n") - 1).alias("series"),
    )
    # The series are small but slow to fit, so they are dealt out by number and not by size.
    partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    series = series.repartition(partitions, "product_id", "created_date")
    schema = "product_id string, created_date date, quantity double, forecast double"
    return series.mapInPandas(smoothing.fit_batches, schema).withColumnRenamed("forecast", "forecast_quantity")


def history_with_forecast(lines: DataFrame, top_n: int | None = 5, horizon: int = 3, min_points: int = 3) -> DataFrame:
    """Zero-filled history and forecast stacked per forecast SKU, tagged by series.

    The forecast SKUs are those whose series are long enough, known before the
    fit, so the fit runs once.
    """
    monthly = materialize(monthly_demand(lines, top_n), "monthly_demand")
    series = _series(monthly, min_points)
    forecast = _fit(series, horizon)
    history = _without_gaps(monthly.join(series.select("product_id"), "product_id", "left_semi"))
    return (
        history.select(
            "product_id", F.col("created_date").alias("date"), "quantity", F.lit(HISTORICAL).alias("series")
        )
        .unionByName(
            forecast.select(
                "product_id",
                F.col("Forecast_Date").alias("date"),
                F.col("Forecast_Quantity").alias("quantity"),
                F.lit(FORECASTED).alias("series"),
            )
        )
        .orderBy("product_id", "date", "series")
    )


def demand_history_for_requests(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """The demand history of each saved view's selected SKU, tagged with the request."""
    chosen = requests.where(F.col("selected_sku").isNotNull()).select(
        "request_id", F.col("selected_sku").alias("product_id")
    )
    history = demand_history(lines, chosen)
    return (
        chosen.join(history, "product_id", "inner")
        .select("request_id", "product_id", "created_date", "quantity")
        .orderBy("request_id", "created_date")
    )
