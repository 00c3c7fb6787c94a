"""Document quality from statistics of the whole text."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from spendscope.llm.boosting import BoostedTrees, fit
from spendscope.llm.texts import byte_batches

# Bytes are counted in these classes; all others are letters of longer characters.
_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"abcdefghijklmnopqrstuvwxyz",
    b"0123456789",
    b" \t\r",
    b"\n",
    b".,;:'\"()-",
    b"!?",
    b"|<>{}[]=/\\_",
    b"#$%&*@^~+`",
)
_CLASS_OF = np.zeros((256, len(_CLASSES)))
for _n, _members in enumerate(_CLASSES):
    _CLASS_OF[list(_members), _n] = 1


def statistics(text: bytes) -> list[float]:
    """Length, shares of character classes, word lengths, and how much words and lines repeat."""
    size = max(len(text), 1)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASS_OF
    words = text.split()
    distinct = Counter(words)
    n_words = max(len(words), 1)
    lines = [line for line in text.split(b"\n") if line]
    return [
        np.log1p(len(text)),
        *(counts / size),
        sum(map(len, words)) / n_words,
        len(distinct) / n_words,
        max(distinct.values(), default=0) / n_words,
        len(set(lines)) / max(len(lines), 1),
        len(lines) / n_words,
        np.log1p(len(distinct)),
    ]


_WIDTH = len(statistics(b""))


@F.arrow_udf(ArrayType(DoubleType()))
def text_statistics(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """:func:`statistics` of each text; null counts as empty."""
    for column in columns:
        rows = [statistics(text) for texts in byte_batches(column) for text in texts]
        yield pa.array(rows, pa.list_(pa.float64()))


def train_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text",
    sample: int = 20_000,
) -> BoostedTrees:
    """Trains on at most ``sample`` labelled documents, picked by a hash of their key.

    ``labels`` holds ``key`` and a ``label`` of 0 or 1; rows with a null in either
    are left out, and of documents that share a key only one counts. Only the
    sample's statistics (17 numbers a row) reach the driver.
    """
    chosen = (
        labels.select(F.col(key).alias("_key"), F.col(label).cast("double").alias("_label"))
        .dropna()
        .orderBy(F.xxhash64("_key"), "_key")
        .limit(sample)
    )
    rows = docs.join(F.broadcast(chosen), F.col(key) == F.col("_key")).select(
        "_key", F.struct("_label", text_statistics(F.col(text)).alias("statistics")).alias("row")
    )
    table = rows.groupBy("_key").agg(F.min("row").alias("row")).orderBy("_key").select("row.*").toArrow()
    features = np.array(table["statistics"].to_pylist(), float).reshape(-1, _WIDTH)
    return fit(features, table["_label"].to_numpy())


def quality_score(model: BoostedTrees):
    """A column function giving the probability, 0 to 1, that a text is of good quality."""

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            rows = [statistics(text) for texts in byte_batches(column) for text in texts]
            yield pa.array(model.probability(np.array(rows, float).reshape(-1, _WIDTH)))

    def apply(text: Column) -> Column:
        return score(text)

    return apply
