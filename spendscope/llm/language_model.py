"""An interpolated modified Kneser-Ney bigram model, counted in Spark and mapped by its workers."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.llm.array_files import from_planes, map_array, summed, to_planes, write_array
from spendscope.llm.texts import byte_batches
from spendscope.session import materialize, new_run_dir

# Stands at both ends of a text. No word is empty, so none is mistaken for it.
END = b""
_BUCKET_BYTES = 1 << 26
_MOST_BITS = 13
_PENDING = 1 << 21
_REMEMBERED = 1 << 18
_COUNTED = 1 << 19
# Multiplying by an odd number mixes a pair of word numbers without ever mapping two pairs to one hash.
_MIX = 0x9E3779B97F4A7C15
_UNMIX = pow(_MIX, -1, 1 << 64)
_BLOCK = "bucket int, keys binary, counts binary"
SCORE = "struct<n_tokens:long,n_known:long,base_score:double,score:double>"


def tokens(text: bytes) -> list[bytes]:
    """Words without ASCII white space, A-Z lower-cased, then the end."""
    return [*text.lower().split(), END]


def _hashes(words: list[bytes]) -> np.ndarray:
    from xxhash import xxh64_intdigest

    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def _blocks(keys: np.ndarray, counts: np.ndarray, hashes: np.ndarray, bits: int) -> pa.RecordBatch:
    """Summed keys as one row for each bucket, which is given by the top bits of the hash."""
    buckets = (hashes >> np.uint64(64 - bits)).astype(np.int32) if bits else np.zeros(len(keys), np.int32)
    order = np.argsort(buckets, kind="stable")
    buckets, keys, counts = buckets[order], keys[order], counts[order].astype("<u8")
    starts = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]]) if len(keys) else np.zeros(0, np.int64)
    parts = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(keys)], strict=True)]
    return pa.record_batch(
        {
            "bucket": buckets[starts],
            "keys": pa.array([to_planes(keys[part]) for part in parts], pa.binary()),
            "counts": pa.array([to_planes(counts[part]) for part in parts], pa.binary()),
        }
    )


@dataclass(frozen=True)
class Shards:
    """Addresses of sorted hash arrays, split by the top ``bits`` of the hash, and arrays beside them."""

    bits: int
    hashes: tuple[str, ...]
    values: tuple[str, ...]
    sizes: tuple[int, ...]

    def find(self, wanted: np.ndarray, arrays: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """For each hash its bucket, and its place there or -1. ``arrays`` are the mapped hashes."""
        order = np.argsort(wanted)
        ordered = wanted[order]
        edges = np.arange(1, len(arrays), dtype=np.uint64) << np.uint64(64 - self.bits) if self.bits else []
        cuts = [0, *np.searchsorted(ordered, edges).tolist(), len(wanted)]
        bucket, place = np.zeros(len(wanted), np.int64), np.full(len(wanted), -1)
        for n, (own, a, b) in enumerate(zip(arrays, cuts[:-1], cuts[1:], strict=True)):
            if a < b and len(own):
                at = np.minimum(np.searchsorted(own, ordered[a:b]), len(own) - 1)
                place[order[a:b]] = np.where(own[at] == ordered[a:b], at, -1)
            bucket[order[a:b]] = n
        return bucket, place


def _discounts(counts: list[int]) -> np.ndarray:
    """What counts of 0, 1, 2 and 3 or more give up, from how many n-grams occur 1 to 4 times."""
    one, two, three, four = (max(int(n), 1) for n in counts)
    share = one / (one + 2 * two)
    own = [1 - 2 * share * two / one, 2 - 3 * share * three / two, 3 - 4 * share * four / three]
    return np.r_[0.0, np.clip(own, 0.05, [0.95, 1.9, 2.85])]


@dataclass(frozen=True)
class LanguageModel:
    """Addresses and totals of a trained model.

    ``words`` has the hashes and counts of words, ``follows`` beside them how many
    different words follow each one 1, 2 and more times, and precede it. ``pairs``
    has the hashes and counts of bigrams.
    """

    words: Shards
    follows: tuple[str, ...]
    pairs: Shards
    n_tokens: int
    n_words: int
    n_pairs: int
    pair_counts: tuple[int, ...]
    preceded_counts: tuple[int, ...]


def _manifest(rows: list, bits: int) -> Shards:
    found = {row["bucket"]: row for row in rows}
    get = lambda name, other: tuple(found[n][name] if n in found else other for n in range(1 << bits))
    return Shards(bits, get("hashes", ""), get("values", ""), get("size", 0))


def _mapped(addresses: tuple[str, ...], dtype: str, width: int = 0) -> list[np.ndarray]:
    empty = np.zeros((0, width) if width else 0, dtype)
    return [map_array(address, dtype, width) if address else empty for address in addresses]


class _Words:
    """Numbers and statistics of words, looked up once for each distinct word of a worker."""

    def __init__(self, words: Shards, follows: tuple[str, ...] = ()) -> None:
        self._words = words
        self._hashes, self._counts = _mapped(words.hashes, "<u8"), _mapped(words.values, "<u8")
        self._follows = _mapped(follows, "<u8", 4)
        self._starts = np.cumsum([0, *words.sizes])
        self._forget()

    def _forget(self) -> None:
        self._local: dict[bytes, int] = {}
        self.number, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.follows = np.zeros((0, 4), np.int64)

    def local(self, words: list[bytes]) -> np.ndarray:
        """Places of words in ``number`` (-1: unknown), ``count`` and ``follows``, valid until the next call."""
        if len(self._local) > _REMEMBERED:
            self._forget()
        new = list(set(words).difference(self._local))
        if new:
            bucket, place = self._words.find(_hashes(new), self._hashes)
            count, follows = np.zeros(len(new), np.int64), np.zeros((len(new), 4), np.int64)
            for n in np.unique(bucket[place >= 0]):
                own = (bucket == n) & (place >= 0)
                count[own] = self._counts[n][place[own]]
                if self._follows:
                    follows[own] = self._follows[n][place[own]]
            self._local.update(zip(new, range(len(self.number), len(self.number) + len(new)), strict=True))
            self.number = np.r_[self.number, np.where(place >= 0, self._starts[bucket] + place, -1)]
            self.count, self.follows = np.r_[self.count, count], np.r_[self.follows, follows]
        return np.fromiter(map(self._local.__getitem__, words), np.int64, len(words))


@lru_cache(maxsize=1)
def _held(kind: type, source: Shards | LanguageModel):
    """The one table of words or scorer that a worker process holds, shared by its tasks."""
    return kind(source)


def _pairs(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return before.astype(np.uint64) << np.uint64(32) | word.astype(np.uint64)


def train(docs: DataFrame, text: str = "text") -> LanguageModel:
    """Counts words and bigrams of all texts and writes the model to the shared folder.

    Tasks sum up what they count before it is shuffled, in blocks of sorted keys
    dealt out by hash. So no frequent word gathers in one task. The number of
    blocks grows with the corpus up to half a terabyte of text; from there on their
    size does, so that a worker never maps more than 41,000 files. Up to 4 billion
    distinct words can be numbered. Null texts count as empty; no texts at all give a model that
    knows no word.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "language_model")
    texts = docs.select(F.col(text).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max(3, (size // _BUCKET_BYTES).bit_length()), _MOST_BITS)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block() -> pa.RecordBatch:
            hashes = _hashes(list(counted))
            return _blocks(hashes, np.fromiter(counted.values(), np.int64, len(counted)), hashes, bits)

        counted: Counter[bytes] = Counter()
        for batch in batches:
            for part in byte_batches(batch["text"]):
                for one in part:
                    counted.update(tokens(one))
                if len(counted) > _COUNTED:
                    yield block()
                    counted.clear()
        if counted:
            yield block()

    def merge_words(blocks: pd.DataFrame) -> pd.DataFrame:
        hashes, counts = summed(from_planes(blocks["keys"], "<u8"), from_planes(blocks["counts"], "<u8"))
        paths = write_array(folder, hashes), write_array(folder, counts.astype("<u8"))
        return pd.DataFrame([(blocks["bucket"].iloc[0], *paths, len(hashes), counts.sum(dtype=np.int64))])

    merged = "bucket int, hashes string, values string, size long, total long"
    word_rows = texts.mapInArrow(count_words, _BLOCK).groupBy("bucket").applyInPandas(merge_words, merged).collect()
    words = _manifest(word_rows, bits)
    starts = np.cumsum([0, *words.sizes])
    if starts[-1] >= 1 << 32:
        raise ValueError("more than 4 billion distinct words")

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(pending), return_counts=True)
            return _blocks(keys, counts, keys * np.uint64(_MIX), bits)

        known, pending = _held(_Words, words), []
        for batch in batches:
            for part in byte_batches(batch["text"]):
                # A text starts after the end of the one before it.
                run = [END, *(token for one in part for token in tokens(one))]
                local = known.local(run)
                number = known.number[local]
                pending.append(_pairs(number[:-1], number[1:]))
                if sum(map(len, pending)) > _PENDING:
                    yield block()
                    pending = []
        if pending:
            yield block()

    def merge_pairs(blocks: pd.DataFrame) -> pd.DataFrame:
        keys = from_planes(blocks["keys"], "<u8") * np.uint64(_MIX)
        hashes, counts = summed(keys, from_planes(blocks["counts"], "<u8"))
        paths = write_array(folder, hashes), write_array(folder, counts.astype("<u8"))
        bucket = blocks["bucket"].iloc[0]
        often = [int((counts == n).sum()) for n in (1, 2, 3, 4)]
        rows = [(bucket, *paths, len(hashes), often, None, None, None)]
        keys = hashes * np.uint64(_UNMIX)
        # How often each word has followers seen 1, 2 and more times, and how many words precede it.
        kinds = [(keys >> np.uint64(32), np.minimum(counts, 3) - 1), (keys & np.uint64(0xFFFFFFFF), 3)]
        slots = np.concatenate([word * np.uint64(4) + np.asarray(kind, np.uint64) for word, kind in kinds])
        slots, sums = np.unique(slots, return_counts=True)
        cuts = np.searchsorted(slots, (starts * 4).astype(np.uint64))
        for n, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            if a < b:
                own = to_planes(slots[a:b]), to_planes(sums[a:b].astype("<u8"))
                rows.append((None, None, None, None, None, n, *own))
        return pd.DataFrame(rows, columns=["bucket", "hashes", "values", "size", "often", "words", "keys", "counts"])

    merged = (
        "bucket int, hashes string, values string, size long, often array<long>, words int, keys binary, counts binary"
    )
    blocks = texts.mapInArrow(count_pairs, _BLOCK).groupBy("bucket").applyInPandas(merge_pairs, merged)
    blocks = materialize(blocks, "bigrams")

    def merge_follows(own: pd.DataFrame) -> pd.DataFrame:
        bucket = int(own["words"].iloc[0])
        slots, sums = summed(from_planes(own["keys"], "<u8"), from_planes(own["counts"], "<u8"))
        table = np.zeros((words.sizes[bucket], 4), "<u8")
        table.ravel()[(slots - np.uint64(4 * starts[bucket])).astype(np.int64)] = sums
        often = [int((table[:, 3] == n).sum()) for n in (1, 2, 3, 4)]
        return pd.DataFrame([(bucket, write_array(folder, table), often)])

    pair_rows = blocks.where("bucket is not null").select("bucket", "hashes", "values", "size", "often").collect()
    follows = blocks.where("words is not null").select("words", "keys", "counts").groupBy("words")
    follow_rows = follows.applyInPandas(merge_follows, "bucket int, address string, often array<long>").collect()
    addresses = {row["bucket"]: row["address"] for row in follow_rows}
    often = lambda rows: tuple(int(sum(row["often"][n] for row in rows)) for n in range(4))
    return LanguageModel(
        words=words,
        follows=tuple(addresses.get(n, "") for n in range(1 << bits)),
        pairs=_manifest(pair_rows, bits),
        n_tokens=sum(row["total"] for row in word_rows),
        n_words=int(starts[-1]),
        n_pairs=sum(row["size"] for row in pair_rows),
        pair_counts=often(pair_rows),
        preceded_counts=often(follow_rows),
    )


class _Scorer:
    """Scores texts with the mapped arrays of a model."""

    def __init__(self, model: LanguageModel) -> None:
        self._model = model
        self._words = _Words(model.words, model.follows)
        self._pair_hashes, self._pair_counts = _mapped(model.pairs.hashes, "<u8"), _mapped(model.pairs.values, "<u8")
        self._cut, self._low_cut = _discounts(list(model.pair_counts)), _discounts(list(model.preceded_counts))
        one, two, *_ = model.preceded_counts
        more = model.n_words - one - two
        given_up = self._low_cut[1:] @ [one, two, more]
        self._unseen = given_up / model.n_pairs / (model.n_words + 1) if model.n_pairs else 1 / (model.n_words + 1)

    def score(self, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        model, words = self._model, self._words
        runs = [tokens(text) for text in texts]
        local = words.local([END, *(token for run in runs for token in run)])
        count, number = words.count[local], words.number[local]
        base = np.log10((count[1:] + 1) / (model.n_tokens + model.n_words + 1))

        preceded = words.follows[local[1:], 3]
        low = (preceded - self._low_cut[np.minimum(preceded, 3)]) / max(model.n_pairs, 1) + self._unseen
        before = np.maximum(count[:-1], 1)
        rest = np.where(count[:-1] > 0, words.follows[local[:-1], :3] @ self._cut[1:] / before, 1.0)
        together = np.zeros(len(low))
        both = np.flatnonzero((number[:-1] >= 0) & (number[1:] >= 0))
        wanted = _pairs(number[both], number[both + 1]) * np.uint64(_MIX)
        bucket, place = model.pairs.find(wanted, self._pair_hashes)
        for n in np.unique(bucket[place >= 0]):
            own = (bucket == n) & (place >= 0)
            together[both[own]] = self._pair_counts[n][place[own]]
        seen = (together - self._cut[np.minimum(together, 3).astype(int)]) / before
        score = np.log10(seen + rest * low)

        lengths = np.array([len(run) for run in runs])
        first = np.cumsum(lengths) - lengths
        known = (count[1:] > 0).astype(np.int64)
        return lengths, *(np.add.reduceat(values, first) for values in (known, base, score))


def text_score(model: LanguageModel):
    """A column function scoring a whole text with ``model``.

    It returns a struct of ``n_tokens``, ``n_known`` (tokens seen in training),
    ``base_score`` (add-one unigram model) and ``score``, both as log10
    probabilities of the text with its end. The perplexity is
    ``10 ** (-score / n_tokens)``. Null counts as empty: the end alone.
    """

    @F.arrow_udf(SCORE)
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _held(_Scorer, model)
        for column in columns:
            parts = [scorer.score(texts) for texts in byte_batches(column, 1 << 22)]
            values = [np.concatenate(part) for part in zip(*parts, strict=True)] or [np.zeros(0)] * 4
            types = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
            yield pa.StructArray.from_arrays(
                [pa.array(one, kind) for one, kind in zip(values, types, strict=True)],
                names=["n_tokens", "n_known", "base_score", "score"],
            )

    def apply(text: Column) -> Column:
        return score(text)

    return apply
