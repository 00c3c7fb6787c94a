"""Continuous ingest, upsert and live KPIs over streams of documents.

Every flow takes its streaming input, a checkpoint folder and an output
folder. Progress lives in the checkpoint, so stopping and starting a flow
again resumes after the last committed micro-batch:

* ingest appends lines through Spark's file sink, which commits each batch's
  files in its own log, so no line is lost or written twice;
* live totals keep their running state in Spark's state store (grouped sums
  and minimums, and first-seen keys for exact distinct counts) and append what
  each batch changed;
* upsert merges each batch into a table of orders; merging the same batch again
  changes nothing, so one that is run again after a failure is safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.functions import month_text, sum0
from spendscope.operators.lines import flatten_documents
from spendscope.plans.upsert import merge_delivery


def _run(writer, checkpoint: str, until_done: bool):
    query = writer.option("checkpointLocation", checkpoint)
    if until_done:
        query = query.trigger(availableNow=True)
    started = query.start()
    if until_done:
        started.awaitTermination()
    return started


def ingest_lines(documents: DataFrame, checkpoint: str, output: str, until_done: bool = True):
    """Appends the typed lines of arriving documents to the Parquet line table at ``output``."""
    writer = flatten_documents(documents).writeStream.format("parquet").outputMode("append").option("path", output)
    return _run(writer, checkpoint, until_done)


def lowered_prices(state: DataFrame, checkpoint: str, output: str, until_done: bool = True):
    """Appends, after each batch, only the SKUs whose lowest price changed.

    A lowest price can only fall, so the lowest value ever appended for a SKU
    is its current one: readers fold the appended rows with min(), and a
    batch appended twice (after a failure) changes nothing. Each batch writes
    the SKUs it touched, not the whole catalogue.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(output)

    writer = state.writeStream.outputMode("update").foreachBatch(append)
    return _run(writer, checkpoint, until_done)


def revised_totals(state: DataFrame, checkpoint: str, output: str, until_done: bool = True):
    """Appends, after each batch, the running totals of the groups that batch revised.

    Rows carry the id of their batch, which the checkpoint keeps counting over
    restarts, so readers keep each group's newest totals. A batch run again after
    a failure appends the same totals again, which changes nothing.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(output)

    writer = state.writeStream.outputMode("update").foreachBatch(append)
    return _run(writer, checkpoint, until_done)


def newest_totals(spark, output: str, key: str) -> DataFrame:
    """Each group's newest totals among everything ``revised_totals`` appended."""
    appended = spark.read.parquet(output)
    values = [c for c in appended.columns if c not in (key, "_batch")]
    newest = F.max_by(F.struct(*values), F.col("_batch"))
    return appended.groupBy(key).agg(newest.alias("_v")).select(key, *[F.col(f"_v.{c}").alias(c) for c in values])


def current_best_prices(spark, output: str) -> DataFrame:
    """The lowest price per SKU among everything ``lowered_prices`` appended."""
    return spark.read.parquet(output).groupBy("product_id").agg(
        F.min("best_available_price").alias("best_available_price")
    )


def seen_keys(keys: DataFrame, checkpoint: str, output: str, until_done: bool = True):
    """Records every (kind, key) that has arrived, for exact distinct counts.

    The keys are counted by a streaming aggregation, which combines them
    map-side before its shuffle, so a key carried by a large share of all
    lines (a dominant supplier) never sends all its events to one task. All
    events of a batch carry the batch's time, so a key whose first and last time
    are equal is new, and only new keys are appended. The distinct count over
    everything appended is exact, also when a batch is run again after a failure.
    """
    timed = keys.withColumn("seen", F.current_timestamp())
    counted = timed.groupBy("kind", "key").agg(F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"))

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.where("first_seen = last_seen").select("kind", "key").write.mode("append").parquet(output)

    writer = counted.writeStream.outputMode("update").foreachBatch(append)
    return _run(writer, checkpoint, until_done)


def distinct_key_counts(spark, output: str) -> DataFrame:
    """Distinct keys per kind among everything ``seen_keys`` recorded."""
    return spark.read.parquet(output).groupBy("kind").agg(F.count_distinct("key").alias("n"))


def monthly_spend_state(documents: DataFrame) -> DataFrame:
    """Running spend and quantity per calendar month; late documents add to their own month."""
    lines = flatten_documents(documents).where(F.col("created_date").isNotNull())
    return lines.groupBy(month_text(F.col("created_date")).alias("month")).agg(
        sum0("net_value").alias("net_value"), sum0("quantity").alias("quantity")
    )


def best_price_state(documents: DataFrame) -> DataFrame:
    """Running lowest price per SKU; a SKU shows a null price until a priced line arrives."""
    lines = flatten_documents(documents).where(F.col("product_id").isNotNull())
    return lines.groupBy("product_id").agg(F.min("unit_price").alias("best_available_price"))


def spend_sums_state(documents: DataFrame) -> DataFrame:
    """Running total spend and quantity, in one group."""
    return flatten_documents(documents).groupBy(F.lit("all").alias("scope")).agg(
        sum0("net_value").alias("total_spend"), sum0("quantity").alias("total_quantity")
    )


def _keys(lines: DataFrame, pairs: list[tuple[str, F.Column, F.Column]]) -> DataFrame:
    events = F.array(*[F.struct(F.lit(kind).alias("kind"), key.alias("key"), keep.alias("keep")) for kind, key, keep in pairs])
    return (
        lines.select(F.explode(events).alias("e"))
        .where(F.col("e.keep") & F.col("e.key").isNotNull())
        .select("e.kind", "e.key")
    )


def spend_keys(documents: DataFrame) -> DataFrame:
    """SKU, order and supplier keys of arriving lines, for exact distinct counts."""
    lines = flatten_documents(documents)
    yes = F.lit(True)
    return _keys(
        lines,
        [
            ("sku", F.col("product_id"), yes),
            ("po", F.col("purchase_order_id"), yes),
            ("supplier", F.col("supplier_id"), yes),
        ],
    )


def pending_keys(documents: DataFrame) -> DataFrame:
    """Order keys of arriving lines, and those of lines whose status is exactly 'Pending'."""
    lines = flatten_documents(documents)
    pending = F.coalesce(F.col("status") == "Pending", F.lit(False))
    return _keys(
        lines,
        [("po", F.col("purchase_order_id"), F.lit(True)), ("pending", F.col("purchase_order_id"), pending)],
    )


def upsert_orders(documents: DataFrame, checkpoint: str, table: str, until_done: bool = True):
    """Merges each batch of documents into the table of orders at ``table``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_delivery(batch, table, f"batch {batch_id}")

    writer = documents.writeStream.outputMode("append").foreachBatch(merge)
    return _run(writer, checkpoint, until_done)
