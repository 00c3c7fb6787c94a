"""Near-duplicates by the word shingles they share, found with SetSketch registers and confirmed on whole sets."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.llm.components import components
from spendscope.llm.texts import byte_batches, text_hash
from spendscope.session import materialize, new_run_dir

_BANDS, _STEP, _PLACE = 24, 8, 16
_REGISTERS = _BANDS * _STEP
_LEADING = 4
_BASE = 1.2
_NEIGHBOURS = 3
_CROWD, _BLOCK = 1 << 8, 1 << 10
_BITS = 128
_CHUNK = 1 << 16
_BATCH, _HELD = 1 << 12, 1 << 14
_ODD = np.random.default_rng(7).integers(0, 1 << 32, (_REGISTERS, 2), np.uint32) | np.uint32(1)
_SKETCH = "struct<n:long,digest:binary,registers:binary>"


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all word shingles of a text.

    Words are runs without ASCII white space, with A-Z lower-cased. A text of
    fewer words is one shingle; one without words has none.
    """
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    own = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for n in range(width):
        mixed = (mixed ^ own[n : n + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def registers_of(sets: list[np.ndarray]) -> np.ndarray:
    """The registers of non-empty sets, a row for each.

    A register is the smallest of one exponential variate for each element, on a
    scale of powers of 1.2 and cut off at both ends. So the registers of a union
    are the larger ones of its parts, and two sets agree in more registers the
    more elements they share.
    """
    flat = np.concatenate([own.astype(np.uint32) for own in sets])
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    least = np.full((_REGISTERS, len(sets)), 0xFFFFFFFF, np.uint32)
    for a in range(0, len(flat), _CHUNK):  # small enough for the processor's cache
        part = flat[a : a + _CHUNK]
        first = int(np.searchsorted(starts, a, side="right")) - 1
        last = int(np.searchsorted(starts, a + len(part)))
        cuts = np.maximum(starts[first:last] - a, 0)
        mixed = np.empty_like(part)
        for row, (flip, factor) in zip(least, _ODD, strict=True):
            np.bitwise_xor(part, flip, out=mixed)
            np.multiply(mixed, factor, out=mixed)
            np.minimum(row[first:last], np.minimum.reduceat(mixed, cuts), out=row[first:last])
    variate = -np.log1p(-(least.T + 0.5) / 2.0**32)
    return np.clip(18 - np.log(variate) / np.log(_BASE), 0, 255).astype(np.uint8)


def similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """The most likely Jaccard similarity of pairs of sets, from their registers and sizes.

    The likelihood is that of how many registers are larger in the one, larger in
    the other, and equal.
    """
    more, less = (a > b).sum(axis=1), (a < b).sum(axis=1)
    share = n_a / (n_a + n_b)
    other = 1 - share

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.maximum(x, 0) * (_BASE - 1) / _BASE) / np.log(_BASE)

    def likelihood(jaccard: np.ndarray) -> np.ndarray:
        up, down = chance(share - other * jaccard), chance(other - share * jaccard)
        parts = (more, up), (less, down), (a.shape[1] - more - less, 1 - up - down)
        return sum(count * np.log(np.maximum(own, 1e-12)) for count, own in parts)

    low, high = np.zeros(len(a)), np.minimum(share / other, other / share)
    for _ in range(30):
        left, right = low + (high - low) / 3, high - (high - low) / 3
        rises = likelihood(left) < likelihood(right)
        low, high = np.where(rises, left, low), np.where(rises, high, right)
    return (low + high) / 2


def _sketch(width: int):
    """A column function giving size, digest and registers of a text's set of shingles."""

    @F.arrow_udf(_SKETCH)
    def sketch(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from xxhash import xxh3_128_digest

        for column in columns:
            sizes, digests, registers = [], [], []
            for texts in byte_batches(column):
                sets = [shingle_hashes(text, width) for text in texts]
                full = [own for own in sets if len(own)]
                rows = iter(registers_of(full) if full else ())
                sizes += map(len, sets)
                digests += [xxh3_128_digest(own.tobytes()) for own in sets]
                registers += [next(rows).tobytes() if len(own) else b"" for own in sets]
            arrays = pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(registers, pa.binary())
            yield pa.StructArray.from_arrays(arrays, names=["n", "digest", "registers"])

    return sketch


def _neighbours(least_bits: float):
    """Candidate pairs ``a``, ``b`` among rows that are sorted by band and register values, and crowded rows.

    Rows with the same leading registers share a place. A row is crowded if it has
    a likely partner there that is no close neighbour, if the place holds very many
    rows, or if its other rows may be in another table. It comes as ``a`` with its
    ``place``.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _joined(batches):
            raw = [b"".join(table[name].to_pylist()) for name in ("place", "bits")]
            nodes, bits = table["node"].to_numpy(), np.frombuffer(raw[1], np.uint64).reshape(-1, _BITS // 64)
            places = np.zeros((len(nodes), 8), np.uint8)
            places[:, : _LEADING + 1] = np.frombuffer(raw[0], np.uint8).reshape(-1, _PLACE + 1)[:, : _LEADING + 1]
            places = places.view(np.int64).ravel()
            starts = np.flatnonzero(np.r_[True, places[1:] != places[:-1]])
            ends = np.r_[starts[1:], len(nodes)]
            open_ended = ends - starts > _CROWD
            open_ended[[0, -1]] = True
            last, crowded = np.repeat(ends, ends - starts), np.repeat(open_ended, ends - starts)
            a, gap = np.arange(len(nodes)), 1
            while len(a := a[a + gap < last[a]]):
                same = _BITS - np.bitwise_count(bits[a] ^ bits[a + gap]).sum(axis=1, dtype=np.int32)
                near = same >= least_bits * _BITS
                if gap <= _NEIGHBOURS:
                    one, two = nodes[a[near]], nodes[a[near] + gap]
                    yield _row_batch(np.minimum(one, two), b=np.maximum(one, two), same=same[near])
                else:
                    crowded[a[near]] = crowded[a[near] + gap] = True
                if gap == _NEIGHBOURS:
                    a = a[~crowded[a]]
                gap += 1
            yield _row_batch(nodes[crowded], place=places[crowded])

    return pairs


def _row_batch(a: np.ndarray, **others: np.ndarray) -> pa.RecordBatch:
    types = {"b": pa.int64(), "same": pa.int32(), "place": pa.int64()}
    rest = {name: pa.array(others[name], own) if name in others else pa.nulls(len(a), own) for name, own in types.items()}
    return pa.record_batch({"a": pa.array(a, pa.int64())} | rest)


def _confirmed(width: int, least: int, slack: float):
    """Whether each candidate pair shares at least ``least`` percent of its shingles."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            a, b = (np.frombuffer(b"".join(batch[name].to_pylist()), np.uint8).reshape(-1, _REGISTERS) for name in ("ra", "rb"))
            n_a, n_b = batch["na"].to_numpy(), batch["nb"].to_numpy()
            likely = similarity(a, b, n_a, n_b)
            linked = likely >= least / 100 - slack
            for n in np.flatnonzero(linked):
                both = [_unpacked(batch[name][n].as_py()) for name in ("sa", "sb")]
                shared = len(np.intersect1d(*both, assume_unique=True))
                likely[n] = shared / (int(n_a[n]) + int(n_b[n]) - shared)
                linked[n] = 100 * shared >= least * (int(n_a[n]) + int(n_b[n]) - shared)
            yield pa.record_batch({"a": batch["a"], "b": batch["b"], "linked": linked})

    return confirm


def _packed(hashes: np.ndarray) -> bytes:
    """The upper 48 bits of each hash, enough to tell the shingles of two texts apart."""
    return hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    whole = np.zeros((len(packed) // 6, 8), np.uint8)
    whole[:, 2:] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return whole.view(">u8").ravel().astype(np.uint64)


def _shingle_sets(width: int):
    @F.arrow_udf("binary")
    def sets(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            own = [_packed(shingle_hashes(text, width)) for texts in byte_batches(column) for text in texts]
            yield pa.array(own, pa.binary())

    return sets


def _candidates(nodes: DataFrame, least: int) -> DataFrame:
    """Pairs of sets that lie side by side when sorted by the registers of a band, and the sets of crowded places."""
    band = F.explode(F.sequence(F.lit(0), F.lit(_BANDS - 1))).alias("band")
    round_trip = F.concat("registers", F.substring("registers", 1, _PLACE - _STEP))
    start = F.col("band") * _STEP + 1
    place = F.concat(F.unhex(F.lpad(F.hex("band"), 2, "0")), F.substring("ring", start, F.lit(_PLACE)))
    placed = nodes.select("node", "bits", round_trip.alias("ring"), band).select("node", "bits", place.alias("place"))
    placed = placed.repartitionByRange("place", "node").sortWithinPartitions("place", "node")
    # Two differing registers agree in their last bit about half of the time. Five standard deviations are allowed.
    expected = least / 100 + (1 - least / 100) / 2
    least_bits = expected - 5 * (expected * (1 - expected) / _BITS) ** 0.5
    return placed.mapInArrow(_neighbours(least_bits), "a long, b long, same int, place long")


def _near_groups(crowded: DataFrame, grouped: DataFrame, sets: DataFrame, least: int) -> DataFrame:
    """Each ``node`` of a crowded place with the groups ``wanted`` there that may hold a set linked to it.

    All sets of a place are compared by their registers, except those of one group.
    Of two groups, the sets of the one with fewer rows there are named. Large places
    are cut into blocks, and each pair of blocks is compared on its own.
    """
    share = _least_share(least)

    def compare(table: pa.Table) -> pa.Table:
        nodes, groups, blocks = (table[name].to_numpy() for name in ("node", "component", "block"))
        registers = _matrix(table["registers"])
        _, own, counts = np.unique(groups, return_inverse=True, return_counts=True)
        rank = np.argsort(np.argsort(counts, kind="stable"))[own]
        across = blocks.min() != blocks.max()
        found_nodes, found_groups = [], []
        for n in np.flatnonzero(rank < rank.max()):
            others = rank > rank[n]
            if across:
                others &= blocks != blocks[n]
            others = np.flatnonzero(others)
            near = (registers[others] == registers[n]).sum(axis=1) >= share * _REGISTERS
            wanted = np.unique(groups[others[near]])
            found_nodes.append(np.full(len(wanted), nodes[n]))
            found_groups.append(wanted)
        none = [np.zeros(0, np.int64)]
        return pa.table({"node": np.concatenate(found_nodes or none), "wanted": np.concatenate(found_groups or none)})

    placed = materialize(crowded.join(grouped, "node"), "crowded_places")
    mixed = placed.groupBy("place").agg(
        F.ceil(F.count(F.lit(1)) / _BLOCK).alias("blocks"), F.min("component").alias("low"), F.max("component").alias("high")
    )
    mixed = materialize(mixed.where("low <> high").select("place", "blocks"), "mixed_places")
    rows = placed.join(mixed, "place").join(sets.select("node", "registers"), "node")
    rows = rows.withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pair = F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two")
    return rows.groupBy("place", *pair).applyInArrow(compare, "node long, wanted long").distinct()


def _seek(members: DataFrame, asked: DataFrame, least: int) -> DataFrame:
    """Links ``a``, ``b`` of each set of ``asked`` to the groups that it lists as ``wanted``, if there are any.

    ``members`` has the group of every set. Each task compares its share of them
    with all asked ones, which it reads block by block from the shared folder. It
    confirms the likeliest on their whole sets until it has found a link.
    """
    path = f"{new_run_dir(members.sparkSession, 'asked_sets')}/table"
    asked.write.option("maxRecordsPerFile", _BATCH).parquet(path)
    blocks = members.sparkSession.read.schema(asked.schema).parquet(path).inputFiles()
    share = _least_share(least)

    def seek(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _joined(batches):
            order = np.argsort(table["component"].to_numpy(), kind="stable")
            groups, nodes = (table[name].to_numpy()[order] for name in ("component", "node"))
            registers, shingles = _matrix(table["registers"])[order], table["shingles"]
            for block in blocks:
                store, file = fs.FileSystem.from_uri(block)
                own = pq.read_table(unquote(file), filesystem=store)
                lists, links = own["wanted"].combine_chunks(), []
                wanted, asking = lists.flatten().to_numpy(), pc.list_parent_indices(lists).to_numpy()
                first, last = (np.searchsorted(groups, wanted, side=side) for side in ("left", "right"))
                sketches = _matrix(own["registers"])
                for n in np.flatnonzero(first < last):
                    row = int(asking[n])
                    same = (registers[first[n] : last[n]] == sketches[row]).sum(axis=1)
                    near = np.flatnonzero(same >= share * _REGISTERS)
                    mine = _unpacked(own["shingles"][row].as_py()) if len(near) else None
                    for at in first[n] + near[np.argsort(-same[near], kind="stable")]:
                        other = _unpacked(shingles[int(order[at])].as_py())
                        shared = len(np.intersect1d(mine, other, assume_unique=True))
                        if 100 * shared >= least * (len(mine) + len(other) - shared):
                            links.append((own["node"][row].as_py(), int(nodes[at])))
                            break
                a, b = zip(*links, strict=True) if links else ((), ())
                yield pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return members.mapInArrow(seek, "a long, b long")


def _least_share(least: int) -> float:
    """The share of equal registers that sets sharing ``least`` percent have, less four standard deviations."""
    return least / 100 - 4 * (least / 100 * (1 - least / 100) / _REGISTERS) ** 0.5


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches put together to tables of a bounded number of rows."""
    held = []
    for batch in filter(len, batches):
        held.append(batch)
        if sum(map(len, held)) >= _HELD:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def _matrix(registers: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(registers.to_pylist()), np.uint8).reshape(-1, _REGISTERS)


def _parity(registers: str):
    @F.arrow_udf("binary")
    def parity(column: pa.Array) -> pa.Array:
        rows = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, _REGISTERS)
        return pa.array([row.tobytes() for row in np.packbits(rows[:, :_BITS] & 1, axis=1)], pa.binary())

    return parity(F.col(registers))


def _tried(sets: DataFrame, pairs: DataFrame, width: int, least: int) -> DataFrame:
    """Candidate pairs, each with whether it is ``linked``."""
    slack = 5 * (least / 100 * (1 - least / 100) / _REGISTERS) ** 0.5
    for end in ("a", "b"):
        own = {"node": end, "n": f"n{end}", "registers": f"r{end}", "shingles": f"s{end}"}
        pairs = pairs.join(sets.select(*[F.col(name).alias(new) for name, new in own.items()]), end)
    return materialize(pairs.mapInArrow(_confirmed(width, least, slack), "a long, b long, linked boolean"), "tried_links")


def _first_choices(pairs: DataFrame, most: int) -> DataFrame:
    """Up to ``most`` pairs of each node.

    Random choices among very likely links connect a large group at once, which
    those of the nearest ones would not.
    """
    likely = F.least("same", F.lit(int(0.93 * _BITS))).alias("likely")
    ends = pairs.select("a", "b", likely, F.explode(F.array("a", "b")).alias("node"))
    order = Window.partitionBy("node").orderBy(F.desc("likely"), F.xxhash64("a", "b"))
    return ends.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("a", "b").distinct()


def _grouped(sets: DataFrame, stars: DataFrame) -> DataFrame:
    """The group ``component`` of every set; one without links is a group of its own."""
    grouped = sets.select("node").join(stars, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
    return materialize(grouped, "grouped_sets")


def _between_groups(pairs: DataFrame, grouped: DataFrame) -> DataFrame:
    """The pairs whose ends are in different groups ``ca`` and ``cb``."""
    for end in ("a", "b"):
        pairs = pairs.join(grouped.select(F.col("node").alias(end), F.col("component").alias(f"c{end}")), end)
    return pairs.where("ca <> cb")


def similar_components(
    docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, least: int = 80
) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every row of a table of texts.

    Two texts are linked if their sets of ``width``-word shingles share at least
    ``least`` percent of all they have together. ``component_id`` is the smallest
    key that can be reached through links. Texts without words, and null texts, are
    linked with nothing.

    Equal sets count once. The registers of a set are cut into bands. For each
    band all sets are sorted by its registers, and neighbours that agree in the
    first four and in most of the others become candidates. Candidates whose likely
    similarity is high enough are confirmed on their whole sets. That starts with
    three for each set, as most others then turn out to join texts that are already
    connected.

    Where more than a few sets agree in the first four registers of a band, one can
    have its only link to a text that never lies beside it. All sets there that are
    still in different groups are therefore compared by their registers, and a set
    that comes near to another group is confirmed on its members.

    So a link between two texts that nothing else connects is found unless they
    differ in the first four registers of all 24 bands, by calculation less than
    once in a million at 80 percent.
    """
    own = docs.select(
        F.col(key).alias("key"), F.col(text).alias("text"), text_hash(F.col(text)).alias("text_hash")
    )
    sketched = own.select("key", "text_hash", _sketch(width)(F.col("text")).alias("own")).select("key", "text_hash", "own.*")
    sketched = materialize(sketched, "set_sketches")
    nodes = sketched.where("n > 0").groupBy("digest").agg(
        F.min(F.struct("key", "text_hash")).alias("copy"), F.min("key").alias("least_key"), F.first("n").alias("n"),
        F.first("registers").alias("registers"),
    )
    nodes = nodes.select("*", F.monotonically_increasing_id().alias("node"), _parity("registers").alias("bits"))
    nodes = materialize(nodes, "distinct_sets")
    placed = materialize(_candidates(nodes, least), "sorted_places")
    left = placed.where("b is not null").groupBy("a", "b").agg(F.max("same").alias("same"))
    left = materialize(left, "candidates")
    crowded = placed.where("b is null").select(F.col("a").alias("node"), "place")

    near = left.select(F.col("a").alias("node")).union(left.select("b")).union(crowded.select("node")).distinct()
    near = nodes.join(near, "node").select("node", "n", "registers", F.col("copy.key").alias("k"), F.col("copy.text_hash").alias("h"))
    sets = own.join(near, F.col("key").eqNullSafe(F.col("k")) & (F.col("text_hash") == F.col("h")))
    sets = sets.select("node", "n", "registers", _shingle_sets(width)(F.col("text")).alias("shingles")).dropDuplicates(["node"])
    sets = materialize(sets, "shingle_sets")

    first = _tried(sets, _first_choices(left, 3), width, least)
    stars = components(first.where("linked").select("a", "b"))
    grouped = _grouped(sets, stars)
    rest = _between_groups(left.join(first, ["a", "b"], "left_anti"), grouped).select("a", "b")
    tried = _tried(sets, rest, width, least)
    stars = components(tried.where("linked").select("a", "b").union(stars.select("node", "component")))
    grouped = _grouped(sets, stars)

    sets = sets.select("node", "registers", "shingles")
    asked = materialize(_near_groups(crowded, grouped, sets, least), "near_groups")
    members = grouped.join(asked.select(F.col("wanted").alias("component")).distinct(), "component", "left_semi").join(sets, "node")
    asked = asked.groupBy("node").agg(F.collect_list("wanted").alias("wanted")).join(sets, "node")
    stars = components(_seek(members, asked, least).union(stars.select("node", "component")))

    named = nodes.join(stars, "node", "left").select("digest", "least_key", F.coalesce("component", "node").alias("component"))
    ids = named.groupBy("component").agg(F.min("least_key").alias("component_id"))
    named = materialize(named.join(ids, "component").select(F.col("digest").alias("set"), "component_id"), "named_sets")
    found = sketched.join(named, (F.col("digest") == F.col("set")) & (F.col("n") > 0), "left")
    return found.select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id"),
    )
