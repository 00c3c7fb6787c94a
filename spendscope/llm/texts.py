"""Shared rules for reading texts: white space, ASCII case and byte-balanced batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ENTRY_BYTES = 160


class Memory:
    """What is known of pieces of text, within about ``max_bytes``; pieces not used lately are forgotten first."""

    def __init__(self, max_bytes: int) -> None:
        self.known: dict = {}
        self._before: dict = {}
        self._most, self._size = max_bytes // 2, 0

    def make_room(self) -> None:
        """Forgets what was not asked for since the memory was last half full, if it is so again."""
        if self._size > self._most:
            self._before, self.known, self._size = self.known, {}, 0

    def unknown(self, pieces: set) -> set:
        """Those of ``pieces`` that are not remembered. All others are in ``known`` until room is made."""
        new = pieces.difference(self.known)
        if self._before:
            again = list(new.intersection(self._before))
            self.learn(again, map(self._before.__getitem__, again))
            new.difference_update(again)
        return new

    def learn(self, pieces: Sequence, values: Iterable) -> None:
        self.known.update(zip(pieces, values, strict=True))
        self._size += _ENTRY_BYTES * len(pieces) + sum(map(len, pieces))


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z only.

    ``lower`` also changes letters such as É. It is used where a text is pure
    ASCII, because it is much faster there and gives the same result.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower())
    )


def byte_batches(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[list[bytes]]:
    """Cuts a column into runs of whole texts of about ``max_bytes`` UTF-8 bytes.

    Nulls become empty texts. A single longer text is a run of its own.
    """
    raw = texts.cast(pa.binary()).fill_null(b"")
    ends = np.cumsum(pc.binary_length(raw).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(raw):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield raw.slice(start, stop - start).to_pylist()
        start = stop


def without_rows(docs: DataFrame, dropped: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the rows that ``dropped`` names by ``key`` and ``text_hash``.

    ``text_hash`` is :func:`text_hash` of the text, so that a repeated key only
    removes rows that also carry the dropped text. Nulls match nulls.
    """
    gone = dropped.select(F.col(key).alias("_gone_key"), F.col("text_hash").alias("_gone_hash"))
    same_row = F.col(key).eqNullSafe(F.col("_gone_key")) & (text_hash(F.col(text)) == F.col("_gone_hash"))
    return docs.join(gone, same_row, "left_anti")


def text_hash(text: Column) -> Column:
    """A 64-bit hash of the text; null and empty texts have different ones."""
    return F.xxhash64(text, text.isNull())
