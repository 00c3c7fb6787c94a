"""Hand-worked answers for spend changes, outliers, delivery files and part-file streams.

All orders, names and broken files here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from spendscope.operators import changes, forecast, kpis, savings
from spendscope.operators.feeds import correction_history
from spendscope.plans import jobs
from spendscope.plans.upsert import merge_delivery, merged_lines
from spendscope.schema import DOCUMENT_TYPE, LINES_SCHEMA
from spendscope.session import materialize
from spendscope.sources.documents import envelope_documents
from spendscope.streaming import jobs as streaming_jobs
from spendscope.streaming.sources import stream_landed_file


def _lines(spark, rows):
    """Lines from (year, department, supplier, SKU, quantity, unit price); net value is their product."""
    full = []
    for n, (year, department, supplier, sku, quantity, price) in enumerate(rows):
        values = dict.fromkeys(LINES_SCHEMA.names)
        created = dt.datetime(year, 3, 1 + n % 20) if year else None
        values |= {
            "purchasing_group": department, "supplier_id": supplier, "product_id": sku, "description": "d",
            "material_group": "m", "quantity": quantity and Decimal(quantity), "unit_price": price and Decimal(price),
            "net_value": quantity and price and Decimal(quantity) * Decimal(price), "created_date": created,
            "month": created and created.strftime("%Y-%m"), "feed_file": "f", "feed_pos": n, "item_pos": 0,
        }
        full.append(tuple(values.values()))
    return spark.createDataFrame(full, LINES_SCHEMA)


def test_spend_cube_leaves_out_only_lines_without_their_own_keys(spark):
    rows = [(2020, "IT", "s1", "a", "2", "10"), (2020, "IT", None, "a", "1", "5"), (2021, "it", "s1", "a", None, None)]
    found = {tuple(row)[:4]: tuple(row)[4:] for row in changes.spend_cube(_lines(spark, rows)).collect()}
    assert found[None, None, None, None] == (25.0, 3.0, 3)
    assert found[None, "IT", None, None] == (25.0, 3.0, 2)
    assert found[None, None, None, "s1"] == (20.0, 2.0, 2)
    assert found[2021, "it", "m", "s1"] == (0.0, 0.0, 1)
    assert [tuple(row) for row in changes.spend_cube(_lines(spark, rows).limit(0)).collect()] == [
        (None, None, None, None, 0.0, 0.0, 0)
    ]


def test_change_drivers_add_up(spark):
    rows = [(2020, "d", "s", "a", "10", "2"), (2021, "d", "s", "a", "12", "3"), (2021, "d", "s", "b", "1", "7")]
    found = {tuple(row)[:2]: tuple(row)[2:] for row in changes.spend_change_drivers(_lines(spark, rows)).collect()}
    assert found == {("a", 2021): (36.0, 20.0, 12.0, 4.0, 0.0), ("b", 2021): (7.0, 0.0, 0.0, 0.0, 7.0)}


def test_supplier_exit(spark):
    rows = [(2020, "d", "s1", "a", "10", "2"), (2020, "d", "s2", "a", "1", "5"), (2020, "d", "s1", "b", "3", "1")]
    found = {row[0]: tuple(row)[1:] for row in changes.supplier_exit_impact(_lines(spark, rows)).collect()}
    assert found == {"s1": (2, 23.0, 1, 3.0, 30.0), "s2": (1, 5.0, 0, 0.0, -3.0)}


def test_price_outliers_exclude_the_exact_ratio(spark):
    rows = [(2020, "d", "s", "a", "2", price) for price in ("10.1", "10.1", "10.1", "15.15", "15.1501")]
    (found,) = changes.sku_price_outliers(_lines(spark, [*rows, (2020, "d", "s", "b", "1", "99")])).collect()
    assert (found.unit_price, found.median_price) == (Decimal("15.1501"), 10.1)
    assert found.overpayment == pytest.approx(10.1002)


def test_a_group_bought_at_the_best_price_costs_nothing_more(spark):
    rows = [(2020, "d", "s", "a", "7", "1.1")] * 3 + [(2020, "e", "s", "a", "1", "2")]
    analysis = savings.sku_analysis(_lines(spark, rows))
    assert analysis.where("department = 'd'").first().cost_above_best_price == 0.0
    assert savings.filter_sku_analysis(analysis, departments=["d"]).count() == 1


def _envelopes(spark, *bodies):
    rows = [(f"file{n}.json", dt.datetime(2024, 1, 1), body) for n, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp_ntz, body string")


def test_numbers_in_delivery_files_keep_their_written_value(spark):
    body = '{"z": [{"purchase_order_id": "1", "items": [{"quantity": 1.10, "unit_price": 12345678901234.5678}]}], "a": []}'
    (row,) = envelope_documents(_envelopes(spark, body, None)).collect()
    assert (Decimal(row["items"][0].quantity), row["items"][0].unit_price) == (Decimal("1.1"), "12345678901234.5678")


# Deliberately broken bodies, made up for the test.
@pytest.mark.parametrize(
    "body",
    ['{"orders": [{"purchase_order_id": "1"', '{"orders": {"a": 1}}', '{"n": 5}', "no json", "[1]", "", "{}",
     '{"orders": null}', '{"n": 5, "orders": []}', '{"orders": []} {"orders": []}', '{"orders": []} x'],
)
def test_unreadable_delivery_files_fail_by_name(spark, body):
    with pytest.raises(Exception, match="file0.json"):
        envelope_documents(_envelopes(spark, body)).collect()


def test_other_values_may_follow_the_orders(spark):
    body = '{"orders": [{"purchase_order_id": "1"}], "count": 1, "meta": {"a": [1]}, "text": "x"}'
    assert [row.purchase_order_id for row in envelope_documents(_envelopes(spark, body)).collect()] == ["1"]


def test_delivery_files_above_128_mib_give_all_lines(spark):
    order = json.dumps({"purchase_order_id": "1", "items": [{"description": "x" * 1000}]})
    count = 140_000
    table = spark.range(1).selectExpr(
        "'big.json' file_name", "timestamp_ntz'2024-01-01' landed_at",
        f"concat('{{\"orders\": [', repeat('{order},', {count - 1}), '{order}', ']}}') body",
    )
    assert envelope_documents(table).count() == count


def _documents(spark, rows):
    schema = StructType(DOCUMENT_TYPE.fields[:])
    schema = schema.add("feed_file", "string").add("feed_pos", "long").add("landed_at", TimestampNTZType())
    return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], schema)


def test_moved_values_and_nulls_count_as_changed_items(spark):
    names = DOCUMENT_TYPE["items"].dataType.elementType.names
    item = lambda **own: tuple(own.get(name) for name in names)
    versions = [None, [], [item(quantity="5")], [item(unit_price="5")], [item(unit_price="5")]]
    rows = [
        {"purchase_order_id": "1", "items": items, "feed_file": "f", "feed_pos": n, "landed_at": dt.datetime(2024, 1, 1 + n)}
        for n, items in enumerate(versions)
    ]
    found = [row.items_changed for row in correction_history(_documents(spark, rows)).collect()]
    assert found == [None, True, True, True, False]


def test_any_order_number_can_be_merged(spark, tmp_path):
    names = DOCUMENT_TYPE["items"].dataType.elementType.names
    rows = [
        {"purchase_order_id": number, "items": [tuple("1" if n == "quantity" else None for n in names)],
         "feed_file": "f", "feed_pos": n, "landed_at": dt.datetime(2024, 1, 1)}
        for n, number in enumerate(["PO/2024/000001", "a=b c%20 000002", None])
    ]
    table = str(tmp_path / "table")
    merge_delivery(_documents(spark, rows), table, "first/1 %")
    merge_delivery(_documents(spark, rows[:2]), table, "second")
    assert sorted(str(row.purchase_order_id) for row in merged_lines(spark, table).collect()) == ["None", "PO/2024/000001", "a=b c%20 000002"]


def test_tables_of_part_files_can_be_streamed(spark, sf01, tmp_path):
    docs = spark.read.parquet(f"{sf01}/purchase_orders.parquet")
    docs.repartition(3).write.parquet(str(tmp_path / "in" / "purchase_orders.parquet"))
    stream = stream_landed_file(spark, str(tmp_path / "in"), "purchase_orders.parquet")
    query = stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "c"))
    query.trigger(availableNow=True).start(str(tmp_path / "out")).awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == docs.count()


def test_streams_go_on_from_their_work_folder_and_record_a_key_once(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/purchase_orders.parquet")
    source, work = str(tmp_path / "in"), str(tmp_path / "work")
    for remainder in (0, 1):
        part = docs.where(f"pmod(xxhash64(feed_file, feed_pos), 2) = {remainder}")
        part.coalesce(1).write.mode("append").parquet(f"{source}/purchase_orders.parquet")
        (row,) = streaming_jobs.streaming_spend_totals(spark, source, work).collect()
    keys = spark.read.parquet(f"{work}/keys")
    assert keys.count() == keys.distinct().count()
    exact = jobs.spend_totals(spark, sf001).first()
    assert row[1:] == exact[1:] and row.total_spend == pytest.approx(exact.total_spend)
    months = [streaming_jobs.streaming_monthly_spend(spark, source, str(tmp_path / "months")).collect() for _ in range(2)]
    assert months[0] == months[1] and len(months[0]) > 1


@pytest.mark.parametrize("name", ["supplier_spend", "supplier_concentration", "supplier_scorecard", "demand_history",
                                  "monthly_demand", "demand_forecast", "history_with_forecast"])
def test_reports_read_the_landed_table_once(spark, sf001, name, monkeypatch):
    plans = []

    def recording(df, job):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, job)

    for module in (forecast, kpis, savings):
        monkeypatch.setattr(module, "materialize", recording)
    report = getattr(jobs, name)(spark, sf001)
    plans.append(report._jdf.queryExecution().executedPlan().toString())
    assert sum("purchase_orders.parquet" in line for plan in plans for line in plan.splitlines()) == 1


def test_undated_quantities_choose_top_skus_but_have_no_month(spark):
    lines = _lines(spark, [(2020, "d", "s", "a", "1", "1"), (2021, "d", "s", "a", "2", "1"), (2020, "d", "s", "b", "5", "1")])
    undated = lines.where("product_id = 'a'").withColumn("created_date", F.lit(None).cast("timestamp_ntz"))
    found = forecast.monthly_demand(lines.unionByName(undated), 1).collect()
    assert sorted((row.product_id, row.quantity) for row in found) == [("a", 1.0), ("a", 2.0)]
    history = forecast.demand_history(lines, ["a"]).collect()
    assert len(history) == 13 and sum(row.quantity for row in history) == 3.0
