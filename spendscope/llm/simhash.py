"""Near-duplicates by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm.bk_tree import BKForest
from spendscope.llm.components import components
from spendscope.llm.texts import byte_batches
from spendscope.session import materialize

_SEED = 42
_HASHES = 1 << 16
_BLOCKS = 8


def fingerprint_of(text: bytes, shingle: int) -> int:
    """The 64-bit SimHash of one text.

    Words are runs without ASCII white space, with A-Z lower-cased. A bit is set
    if it is set in more than half of the XXH64 hashes of all word shingles,
    repeats included. A text of fewer words is one shingle; one without words is 0.
    """
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[n:] for n in range(width)), strict=False))
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    left = total = len(words) - width + 1
    ones = np.zeros(64, np.int64)
    while left:
        part = np.fromiter(hashes, np.uint64, min(left, _HASHES))
        # Column sums of single bits: adding bytes in runs of 255 can't overflow them.
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += np.add.reduceat(bits, np.arange(0, len(part), 255), axis=0, dtype=np.uint8).sum(0, dtype=np.int64)
        left -= len(part)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def simhash(shingle: int):
    """A column function giving the fingerprint of a text as a long; null counts as empty."""

    @F.arrow_udf("long")
    def fingerprint(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            prints = [fingerprint_of(text, shingle) for texts in byte_batches(column) for text in texts]
            yield pa.array(np.array(prints, np.uint64).view(np.int64))

    return fingerprint


def _near_links(radius: int):
    """Links between near fingerprints of each shard, for rows sorted by shard."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards, codes = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in chain(batches, [None]):
            last = batch is None
            if not last:
                shards = np.r_[shards, batch["shard"].to_numpy()]
                codes = np.r_[codes, batch["fingerprint"].to_numpy().view(np.uint64)]
            # The last shard may go on in the next batch.
            whole = len(shards) if last else int(np.searchsorted(shards, shards[-1])) if len(shards) else 0
            yield from _shard_links(codes[:whole], shards[:whole], radius)
            shards, codes = shards[whole:], codes[whole:]

    return links


def _shard_links(codes: np.ndarray, shards: np.ndarray, radius: int) -> Iterator[pa.RecordBatch]:
    """Links every fingerprint to the least one it can reach through links in its shard."""
    several = np.zeros(len(shards), bool)
    same = shards[1:] == shards[:-1]
    several[1:] |= same
    several[:-1] |= same
    codes, shards = codes[several], shards[several]
    least = np.arange(len(codes))
    pairs = [(b, a) for b, a in BKForest(codes, shards).neighbours(radius) if len(b)]
    if not pairs:
        return
    b, a = (np.concatenate(side) for side in zip(*pairs, strict=True))
    while True:  # labels only fall, and each turn also follows the labels found so far
        low = np.minimum(least[a], least[b])
        fresh = least.copy()
        for side in (a, b, least[a], least[b]):
            np.minimum.at(fresh, side, low)
        fresh = fresh[fresh]
        if (fresh == least).all():
            break
        least = fresh
    linked = least != np.arange(len(least))
    signed = codes.view(np.int64)
    yield pa.record_batch({"a": signed[linked], "b": signed[least[linked]]})


def near_components(rows: DataFrame, fingerprint: str, key: str, radius: int) -> DataFrame:
    """Adds ``component_id``: the smallest key reachable over fingerprints that differ in ``radius`` bits or fewer.

    Equal fingerprints are one node. Two near ones agree in all but ``radius`` of
    their eight bytes, so each fingerprint goes to one shard for every choice of
    such bytes. A shard holds at most ``256 ** radius`` fingerprints, whatever
    the size of the corpus. The worker that has a shard builds its BK-tree and
    looks up each member, following only edges within the radius. It returns a
    link to the least member reached, never all pairs.

    ``rows`` should be a written table. Null fingerprints and keys are allowed; a
    component without any key has a null id.
    """
    if not 0 <= radius <= 3:
        raise ValueError("radius must be between 0 and 3 bits")
    rows = rows.drop("component_id")
    nodes = materialize(
        rows.groupBy(F.col(fingerprint).alias("fingerprint")).agg(F.min(key).alias("least_key")), "fingerprints"
    )
    masks = []
    for differing in combinations(range(_BLOCKS), radius):
        mask = sum(0xFF << (8 * block) for block in range(_BLOCKS) if block not in differing)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    code = F.col("fingerprint")
    shards = F.array(*[F.xxhash64(code.bitwiseAND(F.lit(mask)), F.lit(n)) for n, mask in enumerate(masks)])
    links = (
        nodes.where(code.isNotNull())
        .select(F.explode(shards).alias("shard"), "fingerprint")
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(_near_links(radius), "a long, b long")
    )
    found = components(links)
    named = nodes.join(found, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least_key", F.coalesce("component", "fingerprint").alias("component")
    )
    ids = named.groupBy(F.col("component").alias("root")).agg(F.min("least_key").alias("component_id"))
    named = named.join(ids, F.col("component").eqNullSafe(F.col("root"))).select(
        F.col("fingerprint").alias("_fingerprint"), "component_id"
    )
    # Only between plain tables does Spark split the partition of a very frequent fingerprint in a join.
    named = materialize(named, "named_fingerprints")
    return rows.join(named, F.col(fingerprint).eqNullSafe(F.col("_fingerprint"))).drop("_fingerprint")
