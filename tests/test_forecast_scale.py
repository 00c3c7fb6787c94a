"""The all-SKU forecast against a brute-force search on real series."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendscope.operators import forecast
from spendscope.plans import inputs


def grid_fits(y: np.ndarray, points: int = 20001):
    """Least error and forecast for every weight on a fine grid, the initial level solved exactly."""
    a = np.linspace(0.0, 1.0, points)
    c = np.zeros_like(a)
    w = np.ones_like(a)
    rr = np.zeros_like(a)
    wr = np.zeros_like(a)
    ww = np.zeros_like(a)
    for v in y:
        r = v - c
        rr, wr, ww = rr + r * r, wr + w * r, ww + w * w
        c, w = a * v + (1 - a) * c, (1 - a) * w
    level0 = wr / ww
    return np.maximum(rr - wr * level0, 0.0), c + w * level0


def test_all_sku_forecasts_reach_the_least_error(spark, sf01):
    lines = inputs.lines(spark, sf01)
    fc = {r.product_id: r.Forecast_Quantity for r in forecast.demand_forecast_all_skus(lines).collect()}
    monthly = forecast.monthly_demand(lines, None)
    series = (
        monthly.groupBy("product_id")
        .agg(F.array_sort(F.collect_list(F.struct("created_date", "quantity"))).alias("s"))
        .where(F.size("s") >= 3)
        .select("product_id", F.col("s.quantity").alias("y"))
        .orderBy("product_id")
        .collect()
    )
    assert set(fc) == {r.product_id for r in series}
    # A deterministic spread of SKUs across the catalogue.
    for r in series[:: max(1, len(series) // 40)]:
        y = np.asarray(r.y, dtype=float) - r.y[0]
        sse, forecasts = grid_fits(y)
        best = sse.min()
        near = forecasts[sse <= best * (1 + 1e-6) + 1e-9] + r.y[0]
        ours = fc[r.product_id]
        assert near.min() - 1e-6 * max(1, abs(ours)) <= ours <= near.max() + 1e-6 * max(1, abs(ours)) or \
            ours == pytest.approx(near[np.argmin(np.abs(near - ours))], rel=1e-4), r.product_id
