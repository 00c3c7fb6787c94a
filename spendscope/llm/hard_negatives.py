"""Hard negatives for contrastive training, by exact inner-product search with coordinate pruning."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.session import materialize, new_run_dir

_BUCKET_ROWS = 2048
_ANCHORS = 1024
_HELD = 16
_FOCUS = 3
_SHRINK = 0.9
_NONE = np.iinfo(np.int64).min
_MOST = np.iinfo(np.int64).max
_BUCKET = "longest double, width int, ids binary, labels binary, vectors binary, orders binary"
_FOUND = "anchor long, part int, id long, score long"


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null if any component is null or not finite."""
    valid = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(valid, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _padded(vectors: pa.Array) -> np.ndarray:
    """Vectors as the rows of a matrix; shorter ones end in zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(vectors), int(lengths.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return matrix


def _unit(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of vectors, and the vectors with length 1 (0 for those without length)."""
    lengths = np.sqrt(np.square(vectors.astype(np.float64)).sum(axis=1))
    return lengths, vectors / np.maximum(lengths, 1e-300)[:, None]


def _products(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products; components that one vector lacks count as 0."""
    width = min(anchors.shape[1], vectors.shape[1])
    a, b = anchors[:, :width], vectors[:, :width].T
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs rows that come by falling length into buckets, with the order of their rows by each coordinate."""
    for batch in batches:
        vectors = _padded(batch["vector"])
        lengths, unit = _unit(vectors)
        ids, labels = batch["id"].to_numpy(), batch["label"].to_numpy()
        start = 0
        while start < len(ids):
            stop = int(np.searchsorted(-lengths, -_SHRINK * lengths[start], side="right"))
            stop = min(max(stop, start + 1), start + _BUCKET_ROWS)
            orders = np.argsort(unit[start:stop], axis=0, kind="stable").T.astype("<u2")
            arrays = ids[start:stop].astype("<i8"), labels[start:stop].astype("<i8"), vectors[start:stop].astype("<i8"), orders
            columns = [[lengths[start]], [vectors.shape[1]], *([array.tobytes()] for array in arrays)]
            types = [pa.float64(), pa.int32(), *[pa.binary()] * 4]
            yield pa.record_batch(
                [pa.array(own, kind) for own, kind in zip(columns, types, strict=True)],
                ["longest", "width", "ids", "labels", "vectors", "orders"],
            )
            start = stop


@dataclass
class _Bucket:
    """Vectors of similar length. ``orders`` lists them by each coordinate, ``values`` that coordinate of their unit vectors."""

    longest: float
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    orders: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, row: dict) -> _Bucket:
        ids, labels = (np.frombuffer(row[name], "<i8") for name in ("ids", "labels"))
        vectors = np.frombuffer(row["vectors"], "<i8").reshape(len(ids), row["width"])
        orders = np.frombuffer(row["orders"], "<u2").reshape(row["width"], len(ids))
        values = np.take_along_axis(_unit(vectors)[1].T, orders.astype(np.int64), axis=1)
        return cls(row["longest"], ids, labels, vectors, orders, values)


@dataclass
class _Anchors:
    """A block of anchors, each with ``low`` and ``high`` limits for the scores that every part of its search allows."""

    numbers: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def read(cls, address: str) -> _Anchors:
        store, path = fs.FileSystem.from_uri(address)
        table = pq.read_table(unquote(path), filesystem=store).combine_chunks()
        one = lambda name: table[name].to_numpy()
        parts = [table[name].combine_chunks() for name in ("low", "high")]
        width = int(parts[0].value_lengths().to_numpy(zero_copy_only=False).max(initial=0)) if len(table) else 0
        low, high = np.full((len(table), width), _MOST), np.full((len(table), width), _NONE)
        for limits, own in zip((low, high), parts, strict=True):
            used = np.arange(width) < own.value_lengths().to_numpy(zero_copy_only=False)[:, None]
            limits[used] = own.flatten().to_numpy(zero_copy_only=False)
        return cls(one("anchor"), one("id"), one("label"), _padded(table["vector"].combine_chunks()), low, high)


def _feasible(bucket: _Bucket, unit: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Which rows of a bucket can have a cosine of ``least`` or more with each anchor.

    A row within an angle of the anchor differs from it by no more than that in
    its angle to any axis. So on each of the anchor's largest coordinates only a
    range of values is feasible, and a row must lie in all of these ranges.
    """
    possible = np.ones((len(unit), len(bucket.ids)), bool)
    width = min(unit.shape[1], len(bucket.orders))
    bound = np.flatnonzero(least > 0)
    if not width or not len(bound):
        return possible
    focus = np.argsort(-np.abs(unit[bound, :width]), axis=1)[:, :_FOCUS]
    angle = np.arccos(np.clip(np.take_along_axis(unit[bound], focus, axis=1), -1, 1))
    most = np.arccos(np.clip(least[bound], -1, 1))[:, None]
    lowest = np.cos(np.minimum(angle + most, np.pi)) - 1e-9
    highest = np.cos(np.maximum(angle - most, 0)) + 1e-9
    for axis in np.unique(focus):
        row, column = np.nonzero(focus == axis)
        first = np.searchsorted(bucket.values[axis], lowest[row, column], side="left")
        last = np.searchsorted(bucket.values[axis], highest[row, column], side="right")
        for n in np.flatnonzero((first > 0) | (last < len(bucket.ids))):
            order = bucket.orders[axis]
            possible[bound[row[n]], order[: first[n]]] = False
            possible[bound[row[n]], order[last[n] :]] = False
    return possible


def _scores(bucket: _Bucket, anchors: np.ndarray, possible: np.ndarray) -> np.ndarray:
    """Scores of the possible rows. All are computed together unless few are left of them."""
    many = possible.sum(axis=1) * 8 > possible.shape[1]
    scores = np.full(possible.shape, _NONE)
    scores[many] = np.where(possible[many], _products(anchors[many], bucket.vectors), _NONE)
    for n in np.flatnonzero(~many & possible.any(axis=1)):
        scores[n, possible[n]] = _products(anchors[n : n + 1], bucket.vectors[possible[n]])[0]
    return scores


def _best(anchors: _Anchors, buckets: list[_Bucket], same_label: bool, k: int) -> pa.RecordBatch:
    """The ``k`` best rows of all buckets for every part of each anchor's search."""
    n, parts = anchors.low.shape
    lengths, unit = _unit(anchors.vectors)
    low = anchors.low.copy()  # rises to the worst score that still counts
    found = [[np.zeros(0, np.int64)] * 3 for _ in range(parts)]
    for bucket in buckets:
        with np.errstate(divide="ignore", invalid="ignore"):
            wanted = low.min(axis=1, initial=_MOST)
            least = np.where(wanted > 0, wanted / (lengths * bucket.longest) - 1e-9, -1.0)
        alive = np.flatnonzero(~(least > 1))
        if not len(alive):
            continue
        scores = _scores(bucket, anchors.vectors[alive], _feasible(bucket, unit[alive], least[alive]))
        same = anchors.labels[alive, None] == bucket.labels
        allowed = same & (anchors.ids[alive, None] != bucket.ids) if same_label else ~same
        scores[~allowed] = _NONE
        for part in range(parts):
            own = np.where(scores <= anchors.high[alive, part, None], scores, _NONE)
            if own.shape[1] > k:
                worst = np.partition(own, own.shape[1] - k, axis=1)[:, own.shape[1] - k]
                low[alive, part] = np.maximum(low[alive, part], worst)
            row, column = np.nonzero((own >= low[alive, part, None]) & (own > _NONE))
            kept = [alive[row], own[row, column], bucket.ids[column]]
            anchor, score, item = (np.concatenate(both) for both in zip(found[part], kept, strict=True))
            order = np.lexsort((item, -score, anchor))
            anchor, score, item = anchor[order], score[order], item[order]
            rank = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
            found[part] = [own[rank < k] for own in (anchor, score, item)]
            last = rank == k - 1
            low[anchor[last], part] = np.maximum(low[anchor[last], part], score[last])
    columns = [np.concatenate([own[n] for own in found] or [np.zeros(0, np.int64)]) for n in range(3)]
    part = np.repeat(np.arange(parts, dtype=np.int32), [len(own[0]) for own in found])
    arrays = anchors.numbers[columns[0]], part, columns[2], columns[1]
    return pa.record_batch([pa.array(own) for own in arrays], ["anchor", "part", "id", "score"])


def _search(buckets: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows for every part of each anchor's search, with their ``rank`` from 1."""
    path = f"{new_run_dir(anchors.sparkSession, 'anchors')}/table"
    anchors.write.option("maxRecordsPerFile", _ANCHORS).parquet(path)
    blocks = anchors.sparkSession.read.schema(anchors.schema).parquet(path).inputFiles()

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for row in batch.to_pylist():
                held.append(_Bucket.of(row))
                if len(held) == _HELD:
                    yield from (_best(_Anchors.read(block), held, same_label, k) for block in blocks)
                    held = []
        if held:
            yield from (_best(_Anchors.read(block), held, same_label, k) for block in blocks)

    order = Window.partitionBy("anchor", "part").orderBy(F.desc("score"), "id")
    found = buckets.mapInArrow(best, _FOUND)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(
    rows: DataFrame,
    is_anchor: Column,
    vector: str = "vector",
    label: str = "label",
    key: str = "vec_id",
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
) -> DataFrame:
    """Finds for each anchor its nearest rows of the same label, and for each of these the hardest negatives.

    A row's score is the inner product of its ``vector`` (an array of whole
    numbers) with the anchor's. Higher scores come first, and of equal ones the
    smaller key. A negative has another label and a score between the two
    ``percent`` of the positive's, so that near copies with a wrong label are left
    out. Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    All rows are compared with all anchors, exactly. Rows are packed into buckets
    of similar length, which hold the order of their rows by each coordinate.
    Every task has a few buckets and reads the anchors block by block from the
    shared folder. For a block it skips buckets that are too short, and rows
    outside the ranges of values that the anchor's largest coordinates allow for a
    score that still counts.

    Rows with a null key, label or vector take no part. Missing components of
    shorter vectors count as 0. Scores must fit into 64 bits.
    """
    own = rows.select(
        F.col(key).cast("long").alias("id"),
        F.col(label).cast("long").alias("label"),
        F.col(vector).cast("array<long>").alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    ).dropna()
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    own = materialize(own.withColumn("length", length), "vectors")
    ordered = own.repartitionByRange(F.desc("length"), F.col("id")).sortWithinPartitions(F.desc("length"), "id")
    buckets = materialize(ordered.select("id", "label", "vector").mapInArrow(_pack, _BUCKET), "length_buckets")

    anchors = own.where("is_anchor").select(F.monotonically_increasing_id().alias("anchor"), "id", "label", "vector")
    anchors = materialize(anchors, "anchors")
    limits = F.array(F.lit(_NONE + 1)).alias("low"), F.array(F.lit(_MOST)).alias("high")
    near = materialize(_search(buckets, anchors.select("*", *limits), True, positives), "positives")

    low = F.ceil(F.col("score").cast("decimal(38,0)") * percent[0] / 100).cast("long")
    high = F.floor(F.col("score").cast("decimal(38,0)") * percent[1] / 100).cast("long")
    limits = near.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("rank", low.alias("low"), high.alias("high")))).alias("own"))
    wanted = anchors.join(limits, "anchor").select("anchor", "id", "label", "vector", "own.low", "own.high")
    hard = _search(buckets, wanted, False, negatives)

    positive = near.select(
        "anchor", (F.col("rank") - 1).alias("part"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    named = positive.join(anchors.select("anchor", F.col("id").alias("anchor_id")), "anchor")
    return hard.join(named, ["anchor", "part"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
