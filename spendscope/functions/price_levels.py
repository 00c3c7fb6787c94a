"""Cuts a series of prices into lasting levels."""

from __future__ import annotations

from bisect import insort
from collections.abc import Sequence
from statistics import median

import pyarrow as pa
from pyspark.sql import functions as F

_LEVELS = "array<struct<level_no:int,level_price:double>>"


def cut_levels(prices: Sequence[float], penalty: float = 0.3, least_points: int = 3) -> list[int]:
    """Where the levels of the cheapest cut end: the places after their last prices.

    A cut costs the distance of each price from the median of its level, as a share
    of the median of the whole series, plus ``penalty`` for each level. Levels have
    at least ``least_points`` prices; a shorter series is one level.
    """
    n = len(prices)
    if n < 2 * least_points:
        return [n]
    scale = median(prices)
    cost, begins = [0.0] + [float("inf")] * n, [0] * (n + 1)
    for start in range(n - least_points + 1):
        if cost[start] == float("inf"):
            continue
        level, spread = [], 0.0
        for end, price in enumerate(prices[start:], start + 1):
            if level:
                # A new price adds its distance from the range of the medians so far.
                low, high = level[(len(level) - 1) // 2], level[len(level) // 2]
                spread += max(low - price, price - high, 0)
            insort(level, price)
            total = cost[start] + spread / scale + penalty
            if len(level) >= least_points and total < cost[end]:
                cost[end], begins[end] = total, start
    ends = [n]
    while begins[ends[-1]]:
        ends.append(begins[ends[-1]])
    return ends[::-1]


def price_levels(penalty: float, least_points: int):
    """A column function giving the number and median of the level of each price in an array."""

    @F.arrow_udf(_LEVELS)
    def levels(column: pa.Array) -> pa.Array:
        rows = []
        for prices in column.to_pylist():
            own, start = [], 0
            for number, end in enumerate(cut_levels(prices, penalty, least_points), 1):
                own += [{"level_no": number, "level_price": median(prices[start:end])}] * (end - start)
                start = end
            rows.append(own)
        return pa.array(rows, pa.list_(pa.struct([("level_no", pa.int32()), ("level_price", pa.float64())])))

    return levels
