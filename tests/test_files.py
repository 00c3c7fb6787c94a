"""CSV and JSON files read back to what was written."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from spendscope.operators import risk
from spendscope.operators.lines import flatten_documents
from spendscope.schema import LINE_NAMES
from spendscope.sources import files
from tests.compare import mismatches
from tests.fixtures import item, landed_documents, order


def _fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="spendscope-files-"), name)


@pytest.fixture(scope="module")
def tricky_lines(spark):
    # Invented text with quotes, commas, line breaks, leading zeros and the word NA.
    orders = [
        order("007", "2024-01-01T10:00:00", "NA", [
            item("A", 'Bolt "M6", zinc\nsecond line', 1, 2.5, 2.5),
            item(" A", "", 2, None, 4, material_group=None),
        ], plant="0100", group="IT "),
        order("008", None, "S1", [item("B", "Ünïcode µ", "1,200", 3, 3)]),
    ]
    return flatten_documents(landed_documents(spark, orders))


def test_lines_csv_round_trip(spark, tricky_lines):
    path = _fresh("lines_csv")
    files.write_lines_csv(tricky_lines, path)
    back = files.read_lines_csv(spark, path)
    assert back.columns == LINE_NAMES
    assert not mismatches(back.collect(), tricky_lines.select(*LINE_NAMES).collect())


def test_missing_csv_path_fails(spark):
    with pytest.raises(Exception):
        files.read_lines_csv(spark, _fresh("nothing_here")).collect()


def test_csv_header_and_quoting(spark, tricky_lines):
    path = _fresh("quoted")
    files.write_lines_csv(tricky_lines, path)
    parts = sorted(p for p in os.listdir(path) if p.endswith(".csv"))
    text = "".join(open(os.path.join(path, p), encoding="utf-8").read() for p in parts)
    assert text.splitlines()[0] == ",".join(LINE_NAMES)
    assert '"Bolt ""M6"", zinc\nsecond line"' in text
    assert "\nIT ,0100," in text


def test_json_records_keep_explicit_nulls(spark):
    df = spark.createDataFrame([("a", None, float("nan")), ("b", 1.5, float("inf"))], "k string, x double, y double")
    path = _fresh("json")
    files.export_report_json(df, path)
    records = [json.loads(line) for p in sorted(os.listdir(path)) if p.endswith(".json")
               for line in open(os.path.join(path, p), encoding="utf-8")]
    assert sorted(records, key=lambda r: r["k"]) == [{"k": "a", "x": None, "y": None}, {"k": "b", "x": 1.5, "y": None}]


def test_report_json_round_trip(spark, tricky_lines):
    report = risk.price_volatility(tricky_lines)
    path = _fresh("volatility")
    files.export_report_json(report, path)
    back = files.read_report_json(spark, path, report.schema)
    assert not mismatches(back.collect(), report.collect())


def test_envelope_files_from_storage(spark):
    from spendscope.operators.lines import flatten_documents
    from spendscope.sources.documents import envelope_documents, read_envelope_files

    folder = tempfile.mkdtemp(prefix="spendscope-json-")
    # Invented delivery files: one indented, one with escaped non-ASCII text and the key "data".
    bodies = {
        "po-export-1.json": json.dumps({"purchase_orders": [{"purchase_order_id": "460000000001", "created_date": "2024-07-01",
                                        "items": [{"product_id": "A", "quantity": 2, "unit_price": "1.50", "net_value": 3}]}],
                                        "count": 1}, indent=4),
        "po-export-2.json": json.dumps({"data": [{"purchase_order_id": "460000000002", "created_date": "2024-07-02",
                                        "items": [{"product_id": "B", "description": "Kühl", "quantity": 1.25}]}]},
                                       ensure_ascii=True),
    }
    for name, body in bodies.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(body)
    lines = flatten_documents(envelope_documents(read_envelope_files(spark, folder)))
    got = sorted((r.purchase_order_id, r.product_id, r.description, float(r.quantity)) for r in lines.collect())
    assert got == [("460000000001", "A", None, 2.0), ("460000000002", "B", "Kühl", 1.25)]
    with pytest.raises(Exception):
        read_envelope_files(spark, os.path.join(folder, "missing")).collect()


def test_no_delivery_file_is_passed_over(spark):
    from spendscope.sources.documents import read_envelope_files

    folder = tempfile.mkdtemp(prefix="spendscope-json-")
    os.makedirs(os.path.join(folder, "2024", "_late"))
    write = lambda name, text: open(os.path.join(folder, name), "w", encoding="utf-8").write(text)
    write("a.json", '{"data": []}'), write("_SUCCESS", ""), write(".a.json.crc", "x"), write("2024/part _1.json", '{"data": []}')
    assert {row.file_name for row in read_envelope_files(spark, folder).collect()} == {"a.json", "2024/part _1.json"}
    write("2024/empty.json", ""), write("_b.json", '{"data": []}'), write(".c.json", "{}"), write("2024/_late/d.json", "{}")
    with pytest.raises(ValueError, match=r": \.c\.json, 2024/_late/d\.json, 2024/empty\.json, _b\.json$"):
        read_envelope_files(spark, folder)


def test_large_body_with_other_keys_behind_its_orders(spark):
    from spendscope.sources.documents import envelope_documents, read_envelope_files

    folder = tempfile.mkdtemp(prefix="spendscope-json-")
    note = "n" * 4_000
    order = '{"purchase_order_id": "%d", "items": [{"product_id": "A", "quantity": 12345678901.2345, "description": "%s"}]}'
    n = (130 << 20) // len(note)
    with open(os.path.join(folder, "large.json"), "w", encoding="utf-8") as file:
        file.write('{ "a \\" key" : [')
        file.write(",".join(order % (k, note) for k in range(n)))
        file.write('], "count": 3, "next": {"purchase_orders": [null]}}')
    docs = envelope_documents(read_envelope_files(spark, folder))
    found = docs.agg(F.count("*"), F.max("feed_pos"), F.max(F.col("items")[0]["quantity"])).first()
    assert tuple(found) == (n, n - 1, "12345678901.2345")


@pytest.mark.parametrize("body", [
    '{"data": [{}]', '{"data": [{}]} {}', '{"data": [{}]},{"data": []}', '{"count": 1, "data": []}', "[]", "", " ", "{}", '{"data": null}', "data",
])
def test_unreadable_bodies_fail_by_name(spark, body):
    from tests.fixtures import envelope_frame
    from spendscope.sources.documents import envelope_documents

    with pytest.raises(Exception, match="orders: bad.json"):
        envelope_documents(envelope_frame(spark, [body], ["bad.json"])).collect()


def test_savings_download_reads_back_to_the_report(spark, sf001):
    from spendscope.operators import savings
    from spendscope.plans import inputs, jobs

    text = {r.product_id: r for r in jobs.export_report_csv(spark, sf001).collect()}
    report = {r.product_id: r for r in savings.savings_recommendations(inputs.lines(spark, sf001)).collect()}
    assert set(text) == set(report) and len(text) == 10
    for pid, row in report.items():
        got = text[pid]
        assert got.recommended_supplier == row.recommended_supplier
        for col in ("best_price", "avg_unit_price", "total_quantity", "estimated_saving"):
            assert float(getattr(got, col)) == pytest.approx(getattr(row, col), rel=1e-9)


def test_lines_download_reads_back_to_the_line_table(spark, sf001):
    from spendscope.plans import inputs, jobs

    text = jobs.write_lines_csv(spark, sf001)
    lines = inputs.lines(spark, sf001).select(*LINE_NAMES)
    back = text.select(
        *[F.col(c).cast(t).alias(c) for c, t in lines.dtypes]
    )
    assert not mismatches(back.collect(), lines.collect())


def test_command_line_runs_a_job(spark, sf001):
    from spendscope.__main__ import available, main

    assert "spend_totals" in available() and "streaming_best_price" in available()
    out = _fresh("cli_out")
    assert main(["spend_totals", sf001, out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_filters_and_work_folder_on_the_command_line(spark, sf001):
    from spendscope.__main__ import main
    from spendscope.plans import jobs

    analysis = jobs.filter_sku_analysis(spark, sf001)
    department = analysis.where("department is not null").first().department
    out = _fresh("cli_filtered")
    assert main(["filter_sku_analysis", sf001, out, "--department", department, "--cost-threshold", "5"]) == 0
    kept = spark.read.parquet(out).count()
    assert kept == analysis.where((F.col("department") == department) & (F.col("cost_above_best_price") >= 5)).count() > 0
    with pytest.raises(SystemExit):
        main(["spend_totals", sf001, _fresh("cli_wrong"), "--department", department])


def test_cleaning_a_folder_accounts_for_every_file(spark, caplog):
    from spendscope.plans import jobs

    # Made-up delivery files in nested folders; one declares a wrong count, one has no lines.
    item = {"product_id": "A", "quantity": 2, "net_value": "3.5"}
    bodies = {
        "in/a b.json": {"orders": [{"purchase_order_id": "1", "items": [item, item]}, {"purchase_order_id": "2"}], "count": 9},
        "in/2024/b+ü%20.json": {"data": [], "count": "0"},
        "c.json": {"data": [{"items": [{"quantity": None}]}], "count": 1.0},
    }
    folder = tempfile.mkdtemp(prefix="spendscope-json-")
    for name, body in bodies.items():
        os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            json.dump(body, f)
    found = {row[0]: row[1:] for row in jobs.clean_order_files(spark, folder).collect()}
    assert found == {
        "in/a b.json": (2, 9, 2, 4.0, 7.0), "in/2024/b+ü%20.json": (0, None, 0, 0.0, 0.0), "c.json": (1, None, 1, 0.0, 0.0)
    }
    assert "no delivery file has a value for plant" in caplog.text and "for quantity" not in caplog.text
