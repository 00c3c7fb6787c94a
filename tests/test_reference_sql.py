"""Every report with reference SQL agrees with DuckDB on the same tables."""

from __future__ import annotations

import pytest

from spendscope.operators.sql import reference_sql
from spendscope.plans import jobs
from spendscope.streaming import jobs as streaming_jobs
from tests.compare import duck, mismatches

REFERENCE = reference_sql()
NAMES = sorted(n for n in REFERENCE if hasattr(jobs, n) or hasattr(streaming_jobs, n))


def _job(name):
    return getattr(jobs, name, None) or getattr(streaming_jobs, name)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference(spark, request, folder, name):
    source = request.getfixturevalue(folder)
    result = _job(name)(spark, source)
    names, expected = duck(source, REFERENCE[name])
    assert [c.lower() for c in result.columns] == [c.lower() for c in names]
    rows = result.collect()
    assert rows or not expected
    problems = mismatches(rows, expected)
    assert not problems, "\n".join(problems)
