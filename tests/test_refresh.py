"""A refresh gives tables equal to the reports themselves."""

from __future__ import annotations

from spendscope.operators import risk
from spendscope.plans import inputs
from spendscope.plans.refresh import SERVED_REPORTS, refresh_reports
from tests.compare import mismatches


def test_every_table_equals_its_query(spark, sf001, tmp_path):
    lines = inputs.lines(spark, sf001)
    refresh_reports(spark, lines.where("plant = '1000'"), str(tmp_path), "refreshed")
    counts = {r.report: r.row_count for r in refresh_reports(spark, lines, str(tmp_path), "refreshed").collect()}
    assert set(counts) == set(SERVED_REPORTS)
    for name, build in SERVED_REPORTS.items():
        table = spark.table(f"refreshed.{name}").collect()
        direct = build(lines).collect()
        assert len(table) == counts[name] == len(direct)
        assert not mismatches(table, direct), name


def test_groups_of_skus_are_summed_up_once(spark, sf001, tmp_path, monkeypatch):
    summed, groups = [], risk._groups
    monkeypatch.setattr(risk, "_groups", lambda lines: summed.append(lines) or groups(lines))
    refresh_reports(spark, inputs.lines(spark, sf001), str(tmp_path), "summed_once")
    assert len(summed) == 1
