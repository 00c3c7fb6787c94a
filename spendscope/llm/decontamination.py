"""Benchmark passages in documents, found by winnowed fingerprints and extended word by word."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.llm.texts import ascii_lower
from spendscope.session import materialize

# Everything in ASCII but digits and letters separates words; A-Z is lower-cased before.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BROADCAST_ROWS = 1_000_000
_MARK = "struct<start:int,length:int,mark:long,spans:array<long>>"


def _with_word_hashes(rows: DataFrame, text: str) -> DataFrame:
    words = F.array_remove(F.split(ascii_lower(F.coalesce(F.col(text), F.lit(""))), _SEPARATORS), "")
    return rows.withColumn("_words", F.transform(words, lambda word: F.xxhash64(word)))


def _following(values: str, index: Column, count: int) -> list[Column]:
    return [F.get(F.col(values), index + F.lit(n)) for n in range(count)]


def _winnowed(rows: DataFrame, length: int) -> DataFrame:
    """Adds ``_marks_<length>``: the winnowed fingerprints of all spans of ``length`` words.

    A span holds ``w`` k-grams, and its fingerprint is the least of their hashes.
    Two texts that share the span share this fingerprint too. Spans that follow
    each other mostly have the same one, so only its first place is marked, with
    the hashes of up to ``w`` whole spans that it stands for.
    """
    k = (length + 1) // 2
    w = length - k + 1
    spans = F.size("_words") - F.lit(length - 1)
    grams, least, whole = f"_grams_{length}", f"_least_{length}", f"_whole_{length}"
    firsts = F.slice(F.col(grams), 1, F.greatest(spans, F.lit(0)))
    rows = rows.withColumn(grams, F.transform("_words", lambda _, i: F.xxhash64(*_following("_words", i, k))))
    rows = rows.withColumns(
        {
            least: F.transform(firsts, lambda gram, i: _least(gram, grams, i, w)),
            whole: F.transform(
                firsts,
                lambda gram, i: F.xxhash64(gram, F.get(F.col(grams), i + F.lit(length - k)), F.lit(length)),
            ),
        }
    )
    starts = f"_starts_{length}"
    places = F.transform(F.col(least), lambda _, i: i)
    rows = rows.withColumn(
        starts,
        F.filter(
            places, lambda i: (i % F.lit(w) == 0) | (F.get(F.col(least), i) != F.get(F.col(least), i - F.lit(1)))
        ),
    )
    # Each array is used at least twice here. Otherwise the optimizer would put its whole
    # expression inside the lambda, to be worked out again for every element.
    stop = lambda n: F.coalesce(F.get(F.col(starts), n + F.lit(1)), F.size(least))
    marks = F.transform(
        F.when(F.size(whole) > 0, F.col(starts)),
        lambda start, n: F.struct(
            start.alias("start"),
            F.lit(length).alias("length"),
            F.get(F.col(least), start).alias("mark"),
            F.slice(F.col(whole), start + F.lit(1), stop(n) - start).alias("spans"),
        ),
    )
    marks = F.coalesce(marks, F.array().cast(f"array<{_MARK}>"))
    return rows.withColumn(f"_marks_{length}", marks).drop(grams, least, whole, starts)


def _least(gram: Column, grams: str, index: Column, count: int) -> Column:
    return F.least(*_following(grams, index, count)) if count > 1 else gram


def _sized(table: DataFrame, rows: int) -> DataFrame:
    """Broadcasts a table that was counted and is small; a larger one is joined by shuffling."""
    return F.broadcast(table) if rows <= _BROADCAST_ROWS else table


def find_benchmark_spans(
    docs: DataFrame,
    items: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    length: int = 10,
) -> DataFrame:
    """For every document: its words covered by passages of the benchmark ``items``.

    A passage is ``length`` consecutive words of an item, or a whole item of
    fewer words. Every occurrence is found: the least k-gram hash of each passage
    joins the documents' marks with the benchmark's, and around each hit whole
    passages are compared by 64-bit hash. Returns one row for each row of
    ``docs``: its ``keep`` columns, ``n_words``, ``spans`` (word positions, end
    exclusive, not touching each other) and ``item_ids`` of the passages, sorted.

    Null and empty texts have no words. Items without words are never found, and
    a null item id isn't listed, though its passages count. All work is done by
    built-in expressions.
    """
    items = _with_word_hashes(items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("_text")), "_text")
    items = materialize(items.where(F.size("_words") > 0).select("item_id", "_words"), "benchmark_words")
    shortest = F.least(F.size("_words"), F.lit(length))
    lengths = sorted(row[0] for row in items.select(shortest).distinct().collect())

    # The outer form keeps Spark from filtering by the marks first, which would work them out twice.
    passages = None
    for own in lengths:
        marked = _winnowed(items.where(shortest == own), own).select("item_id", F.inline_outer(f"_marks_{own}"))
        passages = marked if passages is None else passages.union(marked)
    rows = _with_word_hashes(docs.select(*keep, F.col(text).alias("_text")), "_text").drop("_text")
    rows = rows.withColumn("n_words", F.size("_words").cast("long"))
    if passages is None:
        id_type = items.schema["item_id"].dataType.simpleString()
        return rows.select(
            *keep,
            "n_words",
            F.array().cast("array<struct<start:int,stop:int>>").alias("spans"),
            F.array().cast(f"array<{id_type}>").alias("item_ids"),
        )
    passages = materialize(passages, "benchmark_marks")
    marks = passages.select("mark", F.lit(True).alias("known")).distinct()
    whole = passages.select("item_id", F.explode("spans").alias("span"))
    n_spans = whole.count()
    whole = whole.groupBy("span").agg(F.array_sort(F.collect_set("item_id")).alias("items"))

    # One more mark without a place keeps each document's row through the joins.
    rows = rows.withColumn("_row", F.monotonically_increasing_id())
    for own in lengths:
        rows = _winnowed(rows, own)
    itself = F.struct(
        F.lit(-1).alias("start"), F.lit(0).alias("length"), F.col("_row").alias("mark"),
        F.lit(None).cast("array<long>").alias("spans"),
    )
    rows = rows.withColumn("_marks", F.concat(F.array(itself), *[F.col(f"_marks_{own}") for own in lengths]))
    found = rows.select("_row", *keep, "n_words", F.inline_outer("_marks")).join(_sized(marks, n_spans), "mark", "left")
    found = found.where("start = -1 or known").select(
        "_row", *keep, "n_words", "start", "length", F.posexplode_outer("spans").alias("step", "span")
    )
    found = found.join(_sized(whole, n_spans), "span", "left").where("start = -1 or items is not null")
    hit = F.when(F.col("start") >= 0, F.struct((F.col("start") + F.col("step")).alias("start"), "length"))
    found = found.groupBy("_row").agg(
        *[F.first(name).alias(name) for name in (*keep, "n_words")],
        F.collect_set(hit).alias("_hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"),
    )
    covered = F.flatten(F.transform("_hits", lambda hit: F.sequence(hit["start"], hit["start"] + hit["length"] - 1)))
    found = found.withColumn("_covered", F.array_sort(F.array_distinct(covered)))
    before, after = (lambda i: F.get("_covered", i - F.lit(1))), (lambda i: F.get("_covered", i + F.lit(1)))
    starts = F.filter("_covered", lambda word, i: F.coalesce(word - before(i) > 1, F.lit(True)))
    stops = F.filter("_covered", lambda word, i: F.coalesce(after(i) - word > 1, F.lit(True)))
    spans = F.zip_with(starts, stops, lambda a, b: F.struct(a.alias("start"), (b + F.lit(1)).alias("stop")))
    return found.select(*keep, "n_words", spans.alias("spans"), "item_ids")
