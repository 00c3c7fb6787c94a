"""Token sequences of equal length with balanced attention cost."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from spendscope.llm.texts import Memory, byte_batches

_REMEMBERED_BYTES = 5 << 27
_TOGETHER = 200
_BLOCK_TOKENS = 1 << 20
_MARKS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


class WordEncoder:
    """Token ids of texts for tokenizers that lower-case words and drop white space.

    Such a tokenizer treats each word by itself, so every distinct word is
    encoded once and its ids are remembered as little-endian 32-bit bytes.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        # Lower-case ASCII letters need no normalising, which takes longer than the encoding itself.
        self._plain = Tokenizer(self._tokenizer.model)
        self._plain.pre_tokenizer = WhitespaceSplit()
        self._memory = Memory(_REMEMBERED_BYTES)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[n for token, n in vocabulary.items() if token.endswith("</w>")]] = True

    def encode(self, texts: list[bytes]) -> list[bytes]:
        # Special tokens count only as written, so their words keep upper case for the tokenizer to see.
        texts = [(text if b"<|" in text else text.lower()).split() for text in texts]
        self._memory.make_room()
        known = self._memory.known
        found = [list(map(known.get, words)) for words in texts]
        gaps = [[n for n, ids in enumerate(own) if ids is None] for own in found]
        new = self._memory.unknown({words[n] for words, own in zip(texts, gaps, strict=True) for n in own})
        if new:
            self._learn(list(new))
        for words, ids, own in zip(texts, found, gaps, strict=True):
            for n in own:
                ids[n] = known[words[n]]
        return list(map(b"".join, found))

    def _learn(self, words: list[bytes]) -> None:
        """Punctuation behind a letter or digit is encoded apart, as the tokenizer does."""
        heads = list(map(_head, words))
        tails = [word[len(head) :] for word, head in zip(words, heads, strict=True)]
        new = self._memory.unknown(set(heads).union(filter(None, tails)))
        ascii_letters = [part for part in new if part.isalpha() and part.islower()]
        letters = [part for part in new.difference(ascii_letters) if part.decode().lower().isalpha()]
        for tokenizer, own in ((self._plain, ascii_letters), (self._tokenizer, letters)):
            for start in range(0, len(own), _TOGETHER):
                self._learn_together(own[start : start + _TOGETHER], tokenizer)
        self._learn_apart(list(new.difference(ascii_letters, letters)))
        ids, longer = self._memory.known, [n for n, tail in enumerate(tails) if tail]
        self._memory.learn([words[n] for n in longer], [ids[heads[n]] + ids[tails[n]] for n in longer])

    def _learn_apart(self, words: list[bytes]) -> None:
        encoded = self._tokenizer.encode_batch_fast([word.decode() for word in words], add_special_tokens=False)
        self._memory.learn(words, [np.array(one.ids, "<u4").tobytes() for one in encoded])

    def _learn_together(self, words: list[bytes], tokenizer) -> None:
        """Encodes letters-only words in one go, unless their ends can't be told apart."""
        (one,) = tokenizer.encode_batch_fast([b" ".join(words).decode()], add_special_tokens=False)
        ids = np.array(one.ids, "<u4")
        stops = np.flatnonzero(self._ends_word[ids]) + 1
        if len(stops) != len(words):
            return self._learn_apart(words)
        raw, stops = ids.tobytes(), [0, *(4 * stops).tolist()]
        self._memory.learn(words, [raw[a:b] for a, b in zip(stops, stops[1:], strict=False)])


def _head(word: bytes) -> bytes:
    """The word without ASCII punctuation that follows a letter or digit.

    What counts is the last character in lower case, where a letter can become a letter and a mark.
    Special tokens stay whole.
    """
    head = word if b"<|" in word else word.rstrip(_MARKS)
    last = head[-1:]
    return head if last.isalnum() or last > b"\x7F" and head.decode()[-1].lower()[-1].isalnum() else word


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for each tokenizer and worker process, shared by its tasks."""
    return WordEncoder(tokenizer_json)


def attention_cost(length: np.ndarray | float, quadratic: float) -> np.ndarray | float:
    """The work for one piece: linear layers, plus attention between all its tokens."""
    return length + quadratic * length * length


def pack(lengths: np.ndarray, capacity: int, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that fill as few sequences as possible.

    Full sequences are cut off long documents first. What remains is taken in
    descending order, and each piece goes to the sequence of the lowest cost that
    has room for it. Only if none has, the piece is cut to fill the emptiest one.
    """
    pieces, rest = [], lengths % capacity
    n = 0
    for document in np.flatnonzero(lengths >= capacity):
        for start in range(0, int(lengths[document] - rest[document]), capacity):
            pieces.append((int(document), start, capacity, n, 0))
            n += 1
    count = -(-int(rest.sum()) // capacity)
    room, cost = np.full(count, capacity), np.zeros(count)
    for document in np.argsort(-rest, kind="stable"):
        left, start = int(rest[document]), int(lengths[document] - rest[document])
        while left:
            fits = room >= left
            to = int(np.argmin(np.where(fits, cost, np.inf)) if fits.any() else np.argmax(room))
            length = min(left, int(room[to]))
            pieces.append((int(document), start, length, n + to, int(capacity - room[to])))
            room[to] -= length
            cost[to] += attention_cost(length, quadratic)
            start, left = start + length, left - length
    return pieces


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    capacity: int = 2048,
    quadratic: float = 1 / 24_576,
) -> DataFrame:
    """Encodes every text, adds ``end_id`` and packs the ids into sequences of ``capacity`` tokens.

    Returns one row for each piece of a document: its key, ``start`` (its
    document's ids before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence. Null and empty
    texts are the end id alone.

    Each task packs blocks of about a million tokens of its own documents, so
    nothing is shuffled, and at most one sequence of a block is not full.
    ``quadratic`` weighs attention against the linear layers; the default suits a
    model width of 4,096. ``tokenizer_path`` names a ``tokenizers`` JSON file that
    the driver can read; it must be one that lower-cases and drops white space.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())
    own = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    key_type = own.schema["key"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def packed(keys: list, ids: list[bytes], first: int) -> tuple[pa.RecordBatch, int]:
        lengths = np.array([len(one) // 4 for one in ids])
        pieces = pack(lengths, capacity, quadratic)
        document, start, length, sequence, offset = np.array(pieces, np.int64).T
        columns = {
            key: pa.concat_arrays(keys).take(pa.array(document)),
            "start": start,
            "length": length,
            "ids": pa.array([ids[d][4 * a : 4 * (a + n)] for d, a, n, _, _ in pieces], pa.binary()),
            "doc_tokens": lengths[document],
            "sequence_id": first + sequence,
            "offset": offset,
        }
        return pa.record_batch(columns), first + int(sequence.max()) + 1

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        first = TaskContext.get().partitionId() << 33
        keys, ids, tokens = [], [], 0
        for batch in batches:
            place = 0
            for texts in byte_batches(batch["text"]):
                ids += [one + end for one in encoder.encode(texts)]
                keys.append(batch["key"].slice(place, len(texts)))
                place += len(texts)
                tokens += sum(map(len, ids[-len(texts) :])) // 4
                if tokens >= _BLOCK_TOKENS:
                    block, first = packed(keys, ids, first)
                    yield block
                    keys, ids, tokens = [], [], 0
        if ids:
            yield packed(keys, ids, first)[0]

    schema = f"`{key}` {key_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return own.mapInArrow(sequences, schema)
