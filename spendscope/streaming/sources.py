"""Streaming reads of landing tables.

A landing table is either one Parquet file named ``<table>.parquet`` inside a
folder or a folder of landing files. Files are taken in the order they landed,
and the file source records which files each micro-batch took, so a restarted
query resumes after the last committed batch. A batch takes files up to a size
and not up to a number, as each one costs a pass over all partitions of the
running state, however little has landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendscope.sources.documents import conform_documents, envelope_documents

BATCH_BYTES = 1 << 30


def stream_landed_file(spark: SparkSession, folder: str, file_name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A stream of the table ``file_name`` in ``folder``: one Parquet file, or a folder of part files."""
    path = f"{folder.rstrip('/')}/{file_name}"
    table = spark.read.parquet(path)
    if [file.rsplit("/", 1)[-1] for file in table.inputFiles()] != [file_name]:
        return stream_folder(spark, path, batch_bytes)
    return (
        spark.readStream.schema(table.schema)
        .option("pathGlobFilter", file_name)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(folder)
    )


def stream_folder(spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A stream of a folder of Parquet landing files, oldest file first."""
    schema = spark.read.parquet(folder).schema
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .option("latestFirst", False)
        .parquet(folder)
    )


def document_stream(rows: DataFrame) -> DataFrame:
    """Landed-document rows as documents."""
    return conform_documents(rows)


def envelope_stream(rows: DataFrame) -> DataFrame:
    """Delivery-file rows (file_name, landed_at, body) as documents."""
    return envelope_documents(rows.select("file_name", "landed_at", "body"))
