"""Hash trees against a plain construction in Python."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest

from spendscope.llm.queries import document_proofs

_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, subroot string, place int"


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(*values) -> str:
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of a tree, and for each leaf the digests left and right of it on every level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[n : n + 8] for n in range(0, len(nodes), 8)]
        for proof, place in zip(proofs, at, strict=True):
            run, slot = runs[place // 8], place % 8
            proof.append(("".join(run[:slot]), "".join(run[slot + 1 :])))
        nodes, at = [_hash(*run) for run in runs], [place // 8 for place in at]
    return nodes[0], proofs


def _expected(docs: list[tuple]) -> set[tuple]:
    order = sorted({doc[2] for doc in docs}, key=lambda lang: (lang is not None, (lang or "").encode()))
    own = {lang: sorted((doc for doc in docs if doc[2] == lang), key=lambda doc: doc[0]) for lang in order}
    trees = {lang: _tree([_leaf(d[0], d[3], d[2], d[4], d[1]) for d in rows]) for lang, rows in own.items()}
    root, upper = _tree([trees[lang][0] for lang in order])
    result = set()
    for lang, above in zip(order, upper, strict=True):
        subroot, proofs = trees[lang]
        for (doc_id, text, _, source, n_chars, *_), proof in zip(own[lang], proofs, strict=True):
            steps = proof + above
            leaf = node = _leaf(doc_id, source, lang, n_chars, text)
            if zlib.crc32(str(doc_id).encode()) % 3 == 0 and text is not None:
                lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
                node = _leaf(doc_id, source, lang, n_chars, lower)
            for left, right in steps:
                node = _hash(left, node, right)
            proof_sha256 = _hash(*(left + right for left, right in steps))
            result.add((doc_id, leaf, subroot, root, proof_sha256, node, node == root))
    return result


@pytest.mark.parametrize("langs", [["de"] * 3000 + ["fr"] * 65 + [None] * 8 + ["Ω"], [None] * 9, ["en"], []])
def test_proofs_equal_a_plain_tree(spark, tmp_path, langs):
    rng = random.Random(1)
    texts = [None, "", "same text", "Größe ÄÖ X", "long " * 20_000]
    docs = [
        (n * 7 - 50, rng.choice(texts), lang, rng.choice([None, "web"]), rng.choice([None, n]), "clash", n)
        for n, lang in enumerate(langs)
    ]
    rng.shuffle(docs)
    spark.createDataFrame(docs, _SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = [tuple(row) for row in document_proofs(spark, str(tmp_path)).collect()]
    assert len(found) == len(docs)
    assert set(found) == (_expected(docs) if docs else set())
    if len(docs) > 9:
        assert {row[-1] for row in found} == {True, False}
