"""Streaming flows survive restarts and end equal to the batch reports."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spendscope.operators import kpis, spend
from spendscope.plans import inputs
from spendscope.plans.upsert import _latest_by_range, merge_delivery, merged_lines
from spendscope.operators import versions
from spendscope.schema import LINES_NAMES
from spendscope.streaming import flows
from spendscope.streaming.sources import document_stream, stream_folder
from tests.compare import mismatches

PARTS = 4


def _land(spark, docs, folder, part):
    """Lands one slice of the documents (by landing time) as one file in ``folder``."""
    # A test-sized table: one window over all rows is fine here.
    ranked = docs.withColumn("_slice", F.ntile(PARTS).over(Window.orderBy("landed_at", "feed_file", "feed_pos")))
    ranked.where(F.col("_slice") == part + 1).drop("_slice").coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture()
def landing(spark, sf001):
    folder = tempfile.mkdtemp(prefix="spendscope-landing-") + "/purchase_orders"
    raw = spark.read.parquet(f"{sf001}/purchase_orders.parquet").cache()
    return folder, raw


def test_ingest_resumes_without_loss_or_repeats(spark, landing, sf001):
    folder, raw = landing
    work = tempfile.mkdtemp(prefix="spendscope-stream-")
    for part in range(2):
        _land(spark, raw, folder, part)
    flows.ingest_lines(document_stream(stream_folder(spark, folder)), f"{work}/ck", f"{work}/lines")
    first = spark.read.parquet(f"{work}/lines").count()
    for part in range(2, PARTS):
        _land(spark, raw, folder, part)
    # A restart with the same checkpoint picks up only the files that landed since.
    flows.ingest_lines(document_stream(stream_folder(spark, folder)), f"{work}/ck", f"{work}/lines")
    flows.ingest_lines(document_stream(stream_folder(spark, folder)), f"{work}/ck", f"{work}/lines")
    result = spark.read.parquet(f"{work}/lines").select(*LINES_NAMES)
    expected = inputs.lines(spark, sf001)
    assert 0 < first < result.count()
    assert not mismatches(result.collect(), expected.collect())


def test_small_files_that_landed_together_share_a_batch(spark, landing, sf001):
    folder, raw = landing
    work = tempfile.mkdtemp(prefix="spendscope-batches-")
    for part in range(PARTS):
        _land(spark, raw, folder, part)
    flows.ingest_lines(document_stream(stream_folder(spark, folder)), f"{work}/whole", f"{work}/lines")
    flows.ingest_lines(document_stream(stream_folder(spark, folder, 1)), f"{work}/single", f"{work}/again")
    batches = [len([name for name in os.listdir(f"{work}/{run}/commits") if name.isdigit()]) for run in ("whole", "single")]
    assert batches == [1, PARTS]
    lines = [spark.read.parquet(f"{work}/{name}").select(*LINES_NAMES).collect() for name in ("lines", "again")]
    assert not mismatches(*lines)


def test_live_totals_count_each_key_once(spark, landing, sf001):
    folder, raw = landing
    work = tempfile.mkdtemp(prefix="spendscope-live-")
    for part in range(PARTS):
        _land(spark, raw, folder, part)
        stream = document_stream(stream_folder(spark, folder))
        flows.seen_keys(flows.spend_keys(stream), f"{work}/keys_ck", f"{work}/keys")
        flows.revised_totals(flows.monthly_spend_state(document_stream(stream_folder(spark, folder))),
                             f"{work}/revised_ck", f"{work}/revised")
    lines = inputs.lines(spark, sf001)
    counts = {r.kind: r.n for r in flows.distinct_key_counts(spark, f"{work}/keys").collect()}
    exact = kpis.spend_totals(lines).first()
    assert (counts["sku"], counts["po"], counts["supplier"]) == (exact.total_skus, exact.total_pos, exact.active_suppliers)
    revised = flows.newest_totals(spark, f"{work}/revised", "month").select(
        "month", F.col("net_value").cast("double"), F.col("quantity").cast("double"))
    assert not mismatches(revised.collect(), spend.monthly_spend_trend(lines).collect())


def test_upsert_order_does_not_matter(spark, odd):
    landed, deliveries = inputs.landed_documents(spark, odd), inputs.delivered_documents(spark, odd)
    # The same order without a number, in two files and twice in the first.
    nameless = landed.where("size(items) > 0").limit(1).withColumn("purchase_order_id", F.lit(None).cast("string"))
    landed, deliveries = landed.unionByName(nameless).unionByName(nameless), deliveries.unionByName(nameless)
    expected = versions.latest_order_lines(landed.unionByName(deliveries)).collect()
    table = tempfile.mkdtemp(prefix="spendscope-upsert-") + "/orders"
    merge_delivery(landed, table, "landed")
    parts = [deliveries.where(F.pmod(F.xxhash64("feed_file"), F.lit(3)) == n) for n in range(3)]
    for n, part in enumerate(parts):
        merge_delivery(part, table, f"part {n}")
    assert not mismatches(merged_lines(spark, table).collect(), expected)
    # Merging deliveries again, as after a restart, changes nothing.
    merge_delivery(parts[0], table, "part 0")
    merge_delivery(landed, table, "landed")
    assert not mismatches(merged_lines(spark, table).collect(), expected)


def test_latest_versions_hold_one_document_per_order(spark, sf001):
    lines = versions.latest_order_lines(inputs.landed_documents(spark, sf001))
    docs = lines.where(F.col("purchase_order_id").isNotNull()).groupBy("purchase_order_id").agg(
        F.count_distinct("feed_file", "feed_pos").alias("n"))
    assert docs.where("n > 1").count() == 0


def test_a_delivery_rewrites_only_the_clusters_it_touches(spark, sf001):
    table = tempfile.mkdtemp(prefix="spendscope-clusters-") + "/orders"
    files = lambda: {file.rsplit("/", 2)[1]: file for file in spark.read.parquet(table).inputFiles()}
    # Clusters of 100 order numbers, so the small table has several of them.
    merge_delivery(inputs.landed_documents(spark, sf001), table, "landed", suffix=2)
    before = files()
    deliveries = inputs.delivered_documents(spark, sf001)
    first_file = deliveries.select("feed_file", "landed_at").orderBy("landed_at").first().feed_file
    merge_delivery(deliveries.where(F.col("feed_file") == first_file), table, "first", suffix=2)
    assert 0 < sum(before.get(cluster) != file for cluster, file in files().items()) < len(before)


def test_a_merge_moves_documents_no_more_than_it_must(spark, sf001, monkeypatch):
    from pyspark.sql import DataFrameWriter

    table = tempfile.mkdtemp(prefix="spendscope-moves-") + "/orders"
    plans, write = {}, DataFrameWriter.parquet

    def watch(writer, path, *args, **kwargs):
        plans[path] = writer._df._jdf.queryExecution().executedPlan().toString()
        return write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", watch)
    merge_delivery(inputs.landed_documents(spark, sf001), table, "landed")
    # There is nothing yet that a copy beside the table could save.
    assert not [path for path in plans if "_merging" in path]
    merge_delivery(inputs.delivered_documents(spark, sf001), table, "delivered")
    # What was merged is already in the order of the table's folders.
    assert [path for path in plans if "_merging" in path] and "Exchange" not in plans[table]


def test_orders_with_many_versions_keep_their_latest(spark, odd):
    landed = inputs.landed_documents(spark, odd).where("purchase_order_id is not null")
    expected = versions.latest_documents(landed).collect()
    assert len(expected) < landed.count()
    assert not mismatches(_latest_by_range(landed, crowded=1).collect(), expected)


def test_a_stopped_merge_loses_no_order(spark, sf001, monkeypatch):
    from pyspark.sql import DataFrameWriter

    landed, deliveries = inputs.landed_documents(spark, sf001), inputs.delivered_documents(spark, sf001)
    folder = tempfile.mkdtemp(prefix="spendscope-stopped-")
    table, write = f"{folder}/orders", DataFrameWriter.parquet
    merge_delivery(landed, table, "landed")

    def stop(writer, path, *args, **kwargs):
        if path == table:  # the worst moment: an old folder is gone and the new one isn't there yet
            os.rename(next(entry.path for entry in os.scandir(table) if entry.name.startswith("cluster=k")), f"{folder}/gone")
            raise InterruptedError
        return write(writer, path, *args, **kwargs)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(DataFrameWriter, "parquet", stop)
        merge_delivery(landed.unionByName(deliveries), table, "all")
    merge_delivery(landed.unionByName(deliveries), table, "all")
    kept = merged_lines(spark, table).where("purchase_order_id is not null").collect()
    expected = versions.latest_order_lines(landed.unionByName(deliveries)).where("purchase_order_id is not null")
    assert not mismatches(kept, expected.collect())


def test_best_prices_append_only_changes_and_fold_to_the_batch_result(spark, landing, sf001):
    from spendscope.operators import savings

    folder, raw = landing
    work = tempfile.mkdtemp(prefix="spendscope-prices-")
    appended = []
    for part in range(PARTS):
        _land(spark, raw, folder, part)
        flows.lowered_prices(flows.best_price_state(document_stream(stream_folder(spark, folder))),
                             f"{work}/ck", f"{work}/prices")
        appended.append(spark.read.parquet(f"{work}/prices").count())
    result = flows.current_best_prices(spark, f"{work}/prices").select(
        "product_id", F.col("best_available_price").cast("double"))
    expected = savings.best_price_per_sku(inputs.lines(spark, sf001))
    assert not mismatches(result.collect(), expected.collect())
    # Later batches append only the SKUs they changed, fewer than the whole catalogue each time.
    assert appended[-1] - appended[-2] < expected.count()
