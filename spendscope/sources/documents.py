"""Landed purchase-order documents.

Two inputs carry documents: the landed table (one row per document) and raw
JSON delivery files (one row per file, orders under the body's first key).
Both are turned into the same document shape: the six header fields, items,
and the landing position (feed_file, feed_pos, landed_at) that orders
versions and lines.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.schema import DOCUMENT_TYPE, HEADER_FIELDS, ITEM_FIELDS

log = logging.getLogger(__name__)

DOCUMENT_COLUMNS = HEADER_FIELDS + ["items", "feed_file", "feed_pos", "landed_at"]


def read_landed_documents(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """The landed-document table at ``path`` (Parquet); a missing path fails.

    ``partitions`` deals the documents out anew. It only helps for a small table
    whose few row groups would keep most cores idle, and costs a shuffle of all rows.
    """
    docs = spark.read.parquet(path)
    return conform_documents(docs.repartition(partitions) if partitions else docs)


def read_envelope_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw JSON delivery files under ``path`` as (file_name, landed_at, body) rows.

    Each file is read whole as UTF-8 text (one JSON object per file, which
    cannot be split), so parallelism comes from the number of files. Files in
    subfolders are read too, and a file's name is its path below ``path``. The
    landing time is the file's modification time. A missing path fails, and so do
    files that Spark would pass over (see :func:`overlooked_files`).
    """
    if overlooked := overlooked_files(spark, path):
        raise ValueError(f"delivery files that are empty or have hidden names: {', '.join(overlooked)}")
    folder = f"{path.rstrip('/')}/".split("://")[-1]
    # Spark writes a space or percent sign in a path as %20 or %25, but leaves a plus sign.
    address = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        F.substring(address, F.locate(folder, address) + len(folder), F.length(address)).alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.col("value").alias("body"),
    )


def overlooked_files(spark: SparkSession, path: str) -> list[str]:
    """Files below ``path`` that no scan returns: those without content, and those with hidden names.

    Spark hides names that begin with a dot or underscore. Success marks and
    checksums that writers leave beside their files are no deliveries. The files
    are only listed one by one if the folder holds more than a scan would return.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    seen = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path").count()
    if store.getContentSummary(root).getFileCount() == seen:
        return []
    found, files = [], store.listFiles(root, True)
    start = len(store.getFileStatus(root).getPath().toString().rstrip("/")) + 1
    while files.hasNext():
        file = files.next()
        name = file.getPath().toString()[start:]
        last = name.rsplit("/", 1)[-1]
        hidden = any(part[:1] == "." or (part[:1] == "_" and "=" not in part) for part in name.split("/"))
        mark = last == "_SUCCESS" or (last.startswith(".") and last.endswith(".crc"))
        if not mark and (hidden or not file.getLen()):
            found.append(name)
    return sorted(found)


def read_order_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """The raw delivery-file table at ``path``: file_name, landed_at, body."""
    return spark.read.parquet(path).select("file_name", "landed_at", "body")


def conform_documents(docs: DataFrame) -> DataFrame:
    """Fixes the document columns: missing fields become null with a warning, extras are dropped."""
    present = set(docs.columns)
    for name in DOCUMENT_COLUMNS:
        if name not in present:
            log.warning("document column %s is missing; adding it as null", name)
    cols = []
    for name in HEADER_FIELDS + ["feed_file"]:
        cols.append(F.col(name).cast("string") if name in present else F.lit(None).cast("string").alias(name))
    if "items" in present:
        item_type = docs.schema["items"].dataType
        fields = set(item_type.elementType.fieldNames()) if hasattr(item_type, "elementType") else set()
        for name in ITEM_FIELDS:
            if name not in fields:
                log.warning("item field %s is missing; adding it as null", name)
        if fields == set(ITEM_FIELDS):
            cols.append(F.col("items").cast(DOCUMENT_TYPE["items"].dataType).alias("items"))
        else:
            cols.append(
                F.transform(
                    "items",
                    lambda it: F.struct(
                        *[
                            (it[f].cast("string") if f in fields else F.lit(None).cast("string")).alias(f)
                            for f in ITEM_FIELDS
                        ]
                    ),
                ).alias("items")
            )
    else:
        cols.append(F.lit(None).cast(DOCUMENT_TYPE["items"].dataType).alias("items"))
    cols.append(F.col("feed_pos").cast("long") if "feed_pos" in present else F.lit(None).cast("long").alias("feed_pos"))
    cols.append(
        F.col("landed_at").cast("timestamp_ntz") if "landed_at" in present
        else F.lit(None).cast("timestamp_ntz").alias("landed_at")
    )
    return docs.select(*cols)


# One order of an envelope, as typed text leaves. Numbers keep their written value.
_ORDER_TYPE = "struct<{}, items: array<struct<{}>>>".format(
    ", ".join(f"{f}: string" for f in HEADER_FIELDS),
    ", ".join(f"{f}: string" for f in ITEM_FIELDS),
)


# The start of a body up to the colon after its first key.
_FIRST_KEY = r'^\s*+\{\s*+"(?:[^"\\]|\\.)*+"\s*+:'
# No key of a delivery is called this.
_ORDERS = "the first value of this body"


def _first_value() -> Column:
    """The array under the body's first key; null if there is none or if the body isn't one complete JSON object.

    The first key gets a fixed name, so that only its value is parsed, however
    large the others are. Spark ignores what follows a complete object. Read as the
    list of all that the body holds, such a rest is an error or a second element.
    """
    key = F.regexp_extract("body", _FIRST_KEY, 0)
    named = F.concat(F.lit(f'[{{"{_ORDERS}":'), F.substr("body", F.length(key) + 1), F.lit("]"))
    found = F.from_json(F.when(key != "", named), f"array<struct<`{_ORDERS}`: array<variant>>>")
    whole = F.get(F.filter(F.array(found), lambda values: F.size(values) == 1), F.lit(0))
    return F.get(whole, F.lit(0))[_ORDERS]


def envelope_documents(envelopes: DataFrame) -> DataFrame:
    """One document per order in each envelope body.

    The orders are the array under the body's first key in document order,
    whatever the key is called and whatever keys follow. Each order is parsed into a
    variant of its own, which keeps the exact written decimals of JSON numbers.
    feed_file is the file name, feed_pos the order's index.

    A body that is cut off or isn't a JSON object, and one without an array as its
    first value, fail the job with the file's name. A null body has no orders.
    """
    first = envelopes.select(
        "file_name", "landed_at", _first_value().alias("_orders"), F.col("body").isNotNull().alias("_delivered")
    )
    without_orders = F.col("_delivered") & F.col("_orders").isNull()
    unreadable = F.raise_error(F.concat(F.lit("no readable JSON object of orders: "), F.col("file_name")))
    # The outer form keeps Spark from filtering empty arrays first, which would parse every body twice.
    docs = first.select(
        F.col("file_name").alias("feed_file"),
        "landed_at",
        F.posexplode_outer(F.when(without_orders, unreadable).otherwise(F.col("_orders"))).alias(
            "feed_pos", "_order"
        ),
    ).where(F.col("feed_pos").isNotNull())
    docs = docs.select(
        "feed_file", "landed_at", "feed_pos", F.try_variant_get("_order", "$", _ORDER_TYPE).alias("_doc")
    )
    return docs.select(
        *[F.col(f"_doc.{f}").alias(f) for f in HEADER_FIELDS],
        F.col("_doc.items").alias("items"),
        "feed_file",
        F.col("feed_pos").cast("long").alias("feed_pos"),
        F.col("landed_at").cast("timestamp_ntz").alias("landed_at"),
    )
