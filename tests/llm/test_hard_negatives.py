"""Hard negatives against a comparison of every anchor with every row."""

from __future__ import annotations

import math
import random

import pytest

from spendscope.llm.queries import hard_negatives

_SCHEMA = "vec_id long, embedding array<float>, label int, score string, id int"


def _expected(rows: list[tuple]) -> set[tuple]:
    own = []
    for vec_id, vector, label, *_ in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            own.append((vec_id, [math.floor(256 * x) for x in vector], (label + 1) % 10 if vec_id % 7 == 0 else label))
    result = set()
    for anchor, vector, label in own:
        if anchor % 50:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, other, strict=False)), key, own_label) for key, other, own_label in own)
        for minus, positive, _ in [row for row in ranked if row[2] == label and row[1] != anchor][:5]:
            fits = [row for row in ranked if row[2] != label and -50 * minus <= -100 * row[0] <= -95 * minus]
            for rank, (score, negative, _) in enumerate(fits[:3], 1):
                result.add((anchor, positive, rank, negative, -minus, -score))
    return result


def _tables():
    rng = random.Random(3)
    unit = lambda size: [rng.gauss(0, 0.3) for _ in range(size)]
    centres = [unit(8) for _ in range(10)]
    mixed = []
    for n in range(3000):
        label = rng.randrange(10)
        scale = rng.choice([0.1, 1, 1, 3])
        mixed.append((n, [scale * (c + x / 3) for c, x in zip(centres[label], unit(8), strict=True)], label, "clash", 1))
    same = unit(8)
    for n in range(0, 1000, 3):  # a third of some rows repeat one vector
        mixed[n] = (n, same, n % 4, None, None)
    mixed[50:56] = [
        (50, None, 1, None, None), (51, same, None, None, None), (52, [*same[:7], None], 1, None, None),
        (53, [*same[:7], float("nan")], 1, None, None), (54, [*same[:7], float("inf")], 1, None, None), (55, [], 1, None, None),
    ]
    yield mixed
    yield [(n, unit(3), n % 2, None, None) for n in range(0, 300, 50)]
    yield [(0, [0.0, 0.0], 1, None, None), (50, [1.0], 1, None, None)]
    yield []


@pytest.mark.parametrize("rows", list(_tables()))
def test_negatives_equal_a_full_comparison(spark, tmp_path, rows):
    random.Random(1).shuffle(rows)
    spark.createDataFrame(rows, _SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    stored = [tuple(row) for row in spark.read.parquet(f"{tmp_path}/embeddings.parquet").collect()]
    found = [tuple(row) for row in hard_negatives(spark, str(tmp_path)).collect()]
    assert len(found) == len(set(found))
    assert set(found) == _expected(stored)
