"""Groups of similar texts against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from spendscope.llm.queries import similar_documents
from spendscope.llm.set_sketch import registers_of, similarity

_SCHEMA = "doc_id long, text string, node long, component_id string"


def _shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(zip(words, words[1:], strict=False)) or frozenset([tuple(words)] if words else [])


def _expected(docs: list[tuple]) -> dict[int, tuple]:
    sets: dict[frozenset, list[int]] = {}
    for doc_id, text, *_ in docs:
        sets.setdefault(_shingles(text), []).append(doc_id)
    group = {own: own for own in sets}

    def top(own):
        while group[own] is not own:
            own = group[own]
        return own

    for a, b in combinations(filter(None, sets), 2):
        shared = len(a & b)
        if 100 * shared >= 80 * (len(a) + len(b) - shared):
            group[top(a)] = top(b)
    least: dict[frozenset, int] = {}
    for own, ids in sets.items():
        least[top(own)] = min(*ids, least.get(top(own), ids[0]))
    result = {}
    for own, ids in sets.items():
        for doc_id in ids:
            first = least[top(own)] if own else doc_id
            result[doc_id] = (len(own), first, doc_id == first)
    return result


def _documents(n: int) -> list[tuple]:
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(400)]
    write = lambda size: rng.choices(vocabulary, k=size)
    passage, base = write(60), write(150)
    texts = [None, "", " \t\n", "one", "One", "one two", "ONE  two", "Ä ä", "word " * 50_000]
    while len(texts) < n:
        kind = rng.randrange(4)
        if kind == 0:  # unlike texts around one shared passage
            texts.append(" ".join([*write(rng.randrange(60)), *passage, *write(rng.randrange(60))]))
        elif kind == 1:  # a large group around the limit
            own = list(base)
            for _ in range(rng.randrange(16)):
                own[rng.randrange(len(own))] = rng.choice(vocabulary)
            texts.append(" ".join(own))
        elif kind == 2:
            own = rng.choice(texts[5:]).split()
            own[rng.randrange(len(own))] = "new"
            texts.append("\n".join(own))
        else:
            texts.append(" ".join(write(rng.choice([1, 2, 5, 40, 300]))))
    rng.shuffle(texts)
    return [(3 * n, text, 1, "clash") for n, text in enumerate(texts)]


@pytest.mark.parametrize("docs", [_documents(1500), [(1, None, 1, None), (2, None, 1, None)], []], ids=len)
def test_groups_equal_a_comparison_of_all_pairs(spark, tmp_path, docs):
    spark.createDataFrame(docs, _SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = {row["doc_id"]: tuple(row)[1:] for row in similar_documents(spark, str(tmp_path)).collect()}
    assert found == _expected(docs)


def _crowd(n: int) -> list[tuple]:
    """Made-up texts that all share most of one passage, too little for a link; every tenth has one partner among them."""
    rng = random.Random(3)
    passage = [f"p{n}" for n in range(160)]
    texts = []
    for number in range(n):
        own = passage + [f"t{number}.{n}" for n in range(24)]
        texts.append(" ".join(own))
        if number % 10 == 0:
            texts.append(" ".join([*own[:-18], *[f"u{number}.{n}" for n in range(18)]]))
    rng.shuffle(texts)
    return [(n, text, 1, "clash") for n, text in enumerate(texts)]


def test_a_link_among_many_barely_similar_texts_is_found(spark, tmp_path):
    docs = _crowd(400)
    spark.createDataFrame(docs, _SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = {row["doc_id"]: tuple(row)[1:] for row in similar_documents(spark, str(tmp_path)).collect()}
    assert found == _expected(docs)


def test_likely_similarity_is_near_the_true_one():
    rng = np.random.default_rng(1)
    for n_a, n_b, shared in [(500, 500, 400), (1000, 800, 800), (300, 300, 0), (5000, 4000, 3500)]:
        own = np.unique(rng.integers(0, 1 << 63, 2 * (n_a + n_b), np.uint64))
        rng.shuffle(own)
        a, b = registers_of([own[:n_a], own[n_a - shared : n_a - shared + n_b]])
        true = shared / (n_a + n_b - shared)
        assert abs(similarity(a[None], b[None], np.array([n_a]), np.array([n_b]))[0] - true) < 0.12
        assert (registers_of([own[: n_a - shared + n_b]])[0] == np.maximum(a, b)).all()
