"""Jobs that apply one corpus operator to a whole table of a source folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm.decontamination import find_benchmark_spans
from spendscope.llm.exact_dedup import label_copies, normal_text
from spendscope.llm.hard_negatives import mine_negatives, whole_numbers
from spendscope.llm.language_model import text_score, train
from spendscope.llm.merkle import folded_root, proof_hash, prove_rows, row_hash
from spendscope.llm.packing import pack_documents
from spendscope.llm.personal_data import KINDS, personal_spans, train_tagger
from spendscope.llm.quality import quality_score, train_quality
from spendscope.llm.set_sketch import similar_components
from spendscope.llm.sharding import assign_shards
from spendscope.llm.simhash import near_components, simhash
from spendscope.llm.texts import ascii_lower
from spendscope.llm.token_counts import token_counter
from spendscope.llm.url_filter import url_decider
from spendscope.session import materialize

SHARDS = 40
ALLOWED_URLS = ("example.net/en/", "org/fr/")
BLOCKED_URLS = ("net/", "example.com/de/")
QUALITY_THRESHOLD = 0.7
TOKEN_LIMIT = 1024
END_ID = 1


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _key_remainder(divisor: int) -> Column:
    """A fixed part of the documents, by the CRC-32 of their id as text; null ids are in no such part."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor, F.lit(-1))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's shard among 40 of nearly equal bytes, copies of a text staying together."""
    text = F.col("text")
    rows = _table(spark, source_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
        F.xxhash64(text, text.isNull()).alias("text_hash"),
    )
    rows = assign_shards(materialize(rows, "shard_sizes"), SHARDS, "size", F.col("text_hash"))
    return rows.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and of which items."""
    found = find_benchmark_spans(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    ids = F.array_sort(F.transform("item_ids", lambda item: item.cast("string")))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["stop"] - span["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
    ).withColumn("contaminated", F.col("n_hit") > 0)


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language-model score of every document, from a model of six sevenths of them."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text", (_key_remainder(7) == 2).alias("held_out"))
    model = train(docs.where(~F.col("held_out")))
    scored = docs.select("doc_id", "held_out", text_score(model)(F.col("text")).alias("own"))
    return scored.select(
        "doc_id", "held_out", "own.n_tokens", "own.n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "own.base_score", "own.score",
    )


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts by pattern, and all spans as text."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", personal_spans(train_tagger(docs))(F.col("text")).alias("found"))
    fixed = F.filter("found", lambda span: span["by_pattern"])

    def count(kind: str) -> Column:
        return F.size(F.filter(fixed, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("found")).alias("spans")
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality score of every document, from a classifier that never sees a quarter of the labels."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text", (_key_remainder(4) == 2).alias("held_out"))
    model = train_quality(docs, _table(spark, source_dir, "labels").where(_key_remainder(4) != 2))
    scored = docs.select("doc_id", "held_out", quality_score(model)(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as token sequences of 2,048, one row for each piece, with a checksum of its ids."""
    packed = pack_documents(_table(spark, source_dir, "documents"), _tokenizer("word_bpe_49k.json"), END_ID)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, the one that stays of those with the same text apart from white space."""
    digest = F.unhex(F.sha2(normal_text(F.col("text")), 256))
    rows = materialize(_table(spark, source_dir, "documents").select("doc_id", digest.alias("digest")), "text_digests")
    return label_copies(rows, "digest").select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and its group over fingerprints within 2 bits."""
    docs = _table(spark, source_dir, "documents")
    rows = materialize(docs.select("doc_id", simhash(3)(F.col("text")).alias("code")), "document_fingerprints")
    return near_components(rows, "code", "doc_id", 2).select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule; no rule means allowed."""
    decide = url_decider(ALLOWED_URLS, BLOCKED_URLS)
    pages = _table(spark, source_dir, "pages")
    return pages.select("page_id", decide(F.col("url")).alias("own")).select("page_id", "own.*")


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of 1,024 tokens."""
    count = token_counter(spark, _tokenizer("byte_bpe_50k.json"))
    docs = _table(spark, source_dir, "documents")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = docs.select("doc_id", n_bytes.alias("n_bytes"), count(F.col("text")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_proofs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every document in a hash tree over all, and whether its text is still the one that was hashed.

    To show that a changed text is noticed, a third of the documents is checked with its letters A-Z lower-cased.
    """
    docs = _table(spark, source_dir, "documents")
    head = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaf = row_hash(*head, F.col("text"))
    seen = F.when(changed, row_hash(*head, ascii_lower(F.col("text")))).otherwise(leaf)
    rows = docs.select("doc_id", "lang", leaf.alias("leaf"), seen.alias("seen"))
    return (
        prove_rows(rows, "leaf", "lang", "doc_id")
        .withColumn("folded_root", folded_root(F.col("seen"), F.col("steps")))
        .select(
            "doc_id", "leaf", "subroot", "root", proof_hash(F.col("steps")).alias("proof_sha256"), "folded_root",
            (F.col("folded_root") == F.col("root")).alias("verified"),
        )
    )


def hard_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every 50th vector and its five nearest of the same label, the three hardest negatives.

    So that some labels are wrong, as in real data, every seventh vector first takes the next label.
    """
    rows = _table(spark, source_dir, "embeddings").select(
        "vec_id",
        F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        whole_numbers(F.col("embedding"), 256).alias("vector"),
    )
    return mine_negatives(rows, F.col("vec_id") % 50 == 0)


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of every document over texts that share four fifths of their word pairs; one of each group is kept."""
    found = similar_components(_table(spark, source_dir, "documents"), width=2, least=80)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
