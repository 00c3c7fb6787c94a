"""From raw documents to packed training sequences, stage by stage.

    python corpus_pipeline.py <source_dir>

``source_dir`` holds the tables ``documents``, ``labels`` and ``benchmark`` as
Parquet. TOKENIZER_DIR names the folder of the tokenizer files.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm.decontamination import find_benchmark_spans
from spendscope.llm.exact_dedup import drop_copies
from spendscope.llm.packing import pack_documents
from spendscope.llm.quality import quality_score, train_quality
from spendscope.llm.queries import END_ID, QUALITY_THRESHOLD
from spendscope.llm.simhash import near_components, simhash
from spendscope.llm.texts import text_hash, without_rows
from spendscope.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from all labelled ones."""
    model = train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality_score(model)(F.col("text")) >= QUALITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text that is the same apart from white space."""
    return drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by SimHash fingerprints (3-word shingles, 2 bits)."""
    text = F.col("text")
    prints = docs.select("doc_id", text_hash(text).alias("text_hash"), simhash(3)(text).alias("code"))
    groups = near_components(materialize(prints, "document_fingerprints"), "code", "doc_id", 2)
    return without_rows(docs, groups.where("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of ten words from the benchmark."""
    rows = docs.withColumn("text_hash", text_hash(F.col("text")))
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = find_benchmark_spans(rows, items, keep=("doc_id", "text_hash"))
    return without_rows(docs, found.where(F.size("spans") > 0))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 2,048, one row for each piece of a document."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), END_ID)


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents; each result is written and read again as the next one's input."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus_{name.replace(' ', '_')}")
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(session, sys.argv[1]).groupBy().agg(F.count_distinct("sequence_id"), F.sum("length")).show()
