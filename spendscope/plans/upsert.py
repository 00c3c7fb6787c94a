"""A table of purchase orders that takes deliveries: every order holds its latest version.

The table is a Parquet folder of documents, partitioned into clusters: orders
whose numbers share everything but the last five characters. Order numbers grow
over time, so a delivery touches the clusters of its new orders plus the few of
old orders that it corrects. Only these are merged and overwritten.

Documents without an order number are all kept, so each delivery has a
partition of its own for them. Merging a delivery again under the same name,
as after a restart, therefore leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.functions import parse_created_date
from spendscope.operators.lines import flatten_documents
from spendscope.operators.versions import latest_documents
from spendscope.session import materialize, run_id
from spendscope.sources.documents import DOCUMENT_COLUMNS

# Order numbers sharing all but this many trailing characters share a cluster.
CLUSTER_SUFFIX = 5


def cluster_of(order_id: Column, delivery: str, suffix: int = CLUSTER_SUFFIX) -> Column:
    """'k' and all but the last ``suffix`` characters of an order number; 'n' and the delivery without one.

    The characters are written in hexadecimal, as the name is also a folder's and
    may hold any character.
    """
    prefix = F.left(order_id, F.greatest(F.length(order_id) - suffix, F.lit(0)))
    return F.when(order_id.isNull(), F.lit(f"n{delivery.encode().hex()}")).otherwise(F.concat(F.lit("k"), F.hex(prefix)))


def _store(spark: SparkSession, path: str):
    """The file system of ``path``, and the path as it takes it."""
    own = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return own.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), own


def _latest_by_range(known: DataFrame, crowded: int = 1000) -> DataFrame:
    """The latest document of each order, in ranges of order numbers.

    A range brings together an order's versions and also the orders of a cluster. So
    the documents are shuffled once, and a cluster's files don't grow with the number
    of tasks. Orders with more than ``crowded`` versions are first reduced to their
    latest, so that no task gathers them all.
    """
    number = "purchase_order_id"
    often = F.broadcast(known.groupBy(number).count().where(F.col("count") > crowded).select(number))
    reduced = latest_documents(known.join(often, number, "left_semi"))
    return latest_documents(known.join(often, number, "left_anti").unionByName(reduced).repartitionByRange(number))


def merge_delivery(docs: DataFrame, table: str, delivery: str, suffix: int = CLUSTER_SUFFIX) -> None:
    """Merges the documents of one delivery (or many) into the folder ``table``.

    The merged clusters are first written beside a table that exists, and then replace
    their folders. If a run stops in between, the next one under the same ``delivery``
    name also takes in what was written, so that no order is lost. A created_date
    that can't be parsed fails the delivery before anything is merged.
    """
    spark = docs.sparkSession
    number = F.col("purchase_order_id")
    checked = docs.select(
        *DOCUMENT_COLUMNS, cluster_of(number, delivery, suffix).alias("cluster"),
        parse_created_date(F.col("created_date")).alias("_parsed_date"),
    )
    new = materialize(checked, "delivered_documents").drop("_parsed_date")

    # The condition is always true; with one, Spark can skip the folders of other clusters.
    touched = new.where(number.isNotNull() & (F.col("cluster") >= "k")).select("cluster").distinct()
    beside = f"{table.rstrip('/')}_merging/{delivery.encode().hex()}"
    known, merged = new.where(number.isNotNull()), None
    for folder in (table, beside):
        store, path = _store(spark, folder)
        if store.exists(path):
            held = spark.read.schema(new.schema).option("recursiveFileLookup", folder == beside).parquet(folder)
            known = known.unionByName(held.where(number.isNotNull()).join(touched, "cluster", "left_semi"))
            merged = f"{beside}/{run_id()}"

    latest = _latest_by_range(known).unionByName(new.where(number.isNull()))
    if merged:  # A new table holds nothing that a stopped run could lose.
        latest.write.parquet(merged)
        latest = spark.read.schema(new.schema).parquet(merged)
    latest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("cluster").parquet(table)
    if merged:
        store, path = _store(spark, merged)
        store.delete(path, True)


def merged_lines(spark: SparkSession, table: str) -> DataFrame:
    """Typed lines of every order's latest version."""
    return flatten_documents(spark.read.parquet(table))
