"""Contiguous shards whose largest one is as small as whole groups allow."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CHUNKS = 256


def _farthest(ends: np.ndarray, start: int, capacity: int) -> int:
    """The position after the last group that still fits a shard beginning at ``start``."""
    before = ends[start - 1] if start else 0
    return int(np.searchsorted(ends, before + capacity, side="right"))


def _fits(ends: np.ndarray, start: int, shards: int, capacity: int) -> bool:
    """Whether filling shard after shard places every group from ``start`` on."""
    while start < len(ends) and shards:
        start, shards = _farthest(ends, start, capacity), shards - 1
    return start >= len(ends)


def cut_points(sizes: np.ndarray, shards: int) -> tuple[int, list[int]]:
    """The smallest feasible capacity for ordered groups, and the start of each shard after the first.

    The capacity is found by binary search with a greedy check. Within it, each
    cut is placed where the rest divides most evenly, so that one large group
    doesn't leave other shards empty.
    """
    ends = np.cumsum(sizes, dtype=np.int64)
    total = int(ends[-1]) if len(ends) else 0
    low, high = max(-(-total // shards), int(sizes.max(initial=0))), total
    while low < high:
        middle = (low + high) // 2
        if _fits(ends, 0, shards, middle):
            high = middle
        else:
            low = middle + 1
    cuts, start = [], 0
    for left in range(shards, 1, -1):
        before = int(ends[start - 1]) if start else 0
        goal = before + (total - before) / left
        stop = int(np.searchsorted(ends, goal))
        if stop < len(ends) and (stop == start or ends[stop] - goal <= goal - ends[stop - 1]):
            stop += 1
        last = _farthest(ends, start, low)
        stop = min(stop, last)
        if not _fits(ends, stop, left - 1, low):
            least = stop
            while least < last:  # the smallest cut from which the rest still fits
                middle = (least + last) // 2
                least, last = (least, middle) if _fits(ends, middle, left - 1, low) else (middle + 1, last)
            stop = least
        cuts.append(stop)
        start = stop
    return low, cuts


def assign_shards(
    rows: DataFrame, shards: int, size: str, group: Column, key: str = "doc_id", groups: int = 1 << 16
) -> DataFrame:
    """Adds ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard) to every row.

    Rows that agree in ``group`` stay in one shard. They are dealt by hash to
    ``groups`` ordered atomic groups, whose summed sizes alone reach the driver
    (16 bytes each, so 1 MB). Shards are contiguous runs of these groups, and the
    largest shard is as small as any such cut allows. A group of copies larger
    than an even share fills a shard of its own.

    Null sizes count as 0, and null groups belong together. Columns named
    ``shard`` or ``slot`` are replaced. An empty table gives an empty result.
    """
    placed = rows.withColumn("_group", F.pmod(F.xxhash64(group), F.lit(groups)).cast("int"))
    totals = placed.groupBy("_group").agg(F.sum(F.coalesce(F.col(size), F.lit(0))).alias("size")).toArrow()
    sizes = np.zeros(groups, np.int64)
    sizes[totals["_group"].to_numpy()] = totals["size"].to_numpy()
    cuts = cut_points(sizes, shards)[1]

    spark = rows.sparkSession
    starts = np.zeros(groups, np.int64)
    np.add.at(starts, [cut for cut in cuts if cut < groups], 1)
    shard_of = spark.createDataFrame(
        list(enumerate(np.cumsum(starts).tolist())), "_group int, shard int"
    )
    placed = (
        placed.drop("shard", "slot")
        .join(F.broadcast(shard_of), "_group")
        .withColumn("_chunk", F.pmod(F.xxhash64(F.col(key)), F.lit(_CHUNKS)))
    )
    # Rows are numbered in chunks of a shard, so that no task has to sort a whole shard.
    before = Window.partitionBy("shard").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("shard", "_chunk")
        .count()
        .select("shard", "_chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    )
    within = Window.partitionBy("shard", "_chunk").orderBy(key)
    return (
        placed.withColumn("_rank", F.row_number().over(within))
        .join(F.broadcast(offsets), ["shard", "_chunk"])
        .withColumn("slot", F.col("_offset") + F.col("_rank") - 1)
        .drop("_group", "_chunk", "_offset", "_rank")
    )
