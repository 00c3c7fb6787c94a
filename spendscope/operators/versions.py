"""Latest versions of purchase orders.

A purchase order can land several times: unchanged re-deliveries, corrections
with a new status, and later versions in JSON delivery files. The version that
counts is the latest document: greatest landed_at, then greatest file name,
then greatest position in the file. Documents without an order number are all
kept. Picking the latest document per order is a row_number() = 1 filter,
which Spark runs as a partial top-1 before the shuffle and a final top-1 after
it, so an order with many versions never gathers all of them in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.operators.lines import flatten_documents


def version_order():
    return [F.desc("landed_at"), F.desc("feed_file"), F.desc("feed_pos")]


def latest_documents(docs: DataFrame) -> DataFrame:
    """The latest document of each purchase_order_id, plus every document without one."""
    newest = Window.partitionBy("purchase_order_id").orderBy(*version_order())
    numbered = docs.where(F.col("purchase_order_id").isNotNull())
    winners = numbered.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") == 1).drop("_rank")
    return winners.unionByName(docs.where(F.col("purchase_order_id").isNull()))


def latest_order_lines(docs: DataFrame) -> DataFrame:
    """Typed lines of only the latest landed version of each order."""
    return flatten_documents(latest_documents(docs))
