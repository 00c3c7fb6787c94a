"""Running totals over a global order, computed on the whole cluster.

A window with an ORDER BY but no PARTITION BY runs in a single task. Here the
rows are instead range-partitioned and sorted once, and each row's position
(its range partition and its rank within it) is written with the rows to a
table in the shared checkpoint folder. That fixes the positions: a range
partitioner samples its bounds, so evaluating the sort twice could place rows
differently. The total of every partition is then small (one row per
partition and key), its exclusive running sum is the partition's offset, and
each row adds its running sum inside the partition. Rows with equal sort keys
still get distinct running sums, as in a ROWS frame.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.session import new_run_dir


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    values: Sequence[str],
    partition_by: Sequence[str] = (),
    name: str = "running_totals",
) -> DataFrame:
    """Adds ``<v>_running`` (this row and all before it) and ``<v>_total`` per value.

    ``order_by`` must be the order in which the sums run; ``partition_by``
    restarts them per key. Keys may hold nulls; a null key is one group.
    """
    spark = df.sparkSession
    keys = list(partition_by)
    path = new_run_dir(spark, name)
    positioned = df.orderBy(*[F.col(k).asc_nulls_first() for k in keys], *order_by).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    positioned.write.parquet(path)
    fixed = spark.read.parquet(path)

    part_totals = fixed.groupBy("_part", *keys).agg(*[F.sum(v).alias(f"_pt_{v}") for v in values])
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = part_totals.select(
        "_part",
        *keys,
        *[F.coalesce(F.sum(f"_pt_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in values],
        *[F.sum(f"_pt_{v}").over(whole).alias(f"{v}_total") for v in values],
    )
    cond = reduce(
        lambda a, b: a & b,
        [fixed["_part"] == offsets["_part"]] + [fixed[k].eqNullSafe(offsets[k]) for k in keys],
    )
    joined = fixed.join(offsets, cond, "inner").select(
        fixed["*"],
        *[offsets[f"_off_{v}"] for v in values],
        *[offsets[f"{v}_total"] for v in values],
    )
    inside = (
        Window.partitionBy("_part", *keys)
        .orderBy("_seq")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = joined.select(
        *df.columns,
        *[(F.col(f"_off_{v}") + F.sum(v).over(inside)).alias(f"{v}_running") for v in values],
        *[F.col(f"{v}_total") for v in values],
        "_part",
        "_seq",
    )
    return out
