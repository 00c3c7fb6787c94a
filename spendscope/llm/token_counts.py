"""Token counts of whole texts with a byte-level BPE tokenizer."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from spendscope.llm.texts import Memory, byte_batches

# The white space of the tokenizer's own split pattern.
_SPACE = "\t-\r " + "".join(
    map(chr, (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)
# The tokenizer never joins a character with white space that follows it, and what it does
# from there on depends only on what comes later. Such places are therefore safe to cut at.
_PIECE = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_REMEMBERED_BYTES = 1 << 28


class PieceCounter:
    """Counts tokens by encoding each distinct piece of text once and remembering its length."""

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._lengths = Memory(_REMEMBERED_BYTES)

    def count(self, texts: list[str]) -> list[int]:
        pieces = [_PIECE.findall(text) for text in texts]
        self._lengths.make_room()
        new = list(self._lengths.unknown(set(chain.from_iterable(pieces))))
        encoded = self._tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self._lengths.learn(new, map(len, encoded))
        return [sum(map(self._lengths.known.__getitem__, own)) for own in pieces]


@lru_cache(maxsize=2)
def _counter(tokenizer_json: str) -> PieceCounter:
    """One counter for each tokenizer and worker process, shared by its tasks."""
    return PieceCounter(tokenizer_json)


def token_counter(spark: SparkSession, tokenizer_path: str):
    """A column function giving the number of tokens of a text.

    ``tokenizer_path`` names a ``tokenizers`` JSON file of a byte-level BPE that
    the driver can read; its content (a few MB) is broadcast. No begin, end or
    other special tokens are added; a special token's own string inside a text
    counts as that token. Null and empty texts have 0 tokens. Texts are read in
    batches of about 1 MB and only lengths leave the Python workers.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def n_tokens(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(shared.value)
        for column in columns:
            counts: list[int] = []
            for texts in byte_batches(column):
                counts += counter.count([text.decode() for text in texts])
            yield pa.array(counts, pa.int64())

    def apply(text: Column) -> Column:
        return n_tokens(text)

    return apply
