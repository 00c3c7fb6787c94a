"""From landed documents to the typed line table.

One line per element of a document's items; documents with null or empty
items give none. Header text is copied as given (no trimming or case folding),
measures are typed leniently and created_date strictly. Every line keeps its
landing position (feed_file, feed_pos, item_pos), which orders ties in the
reports that pick a "first" line.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from spendscope.functions import month_text, parse_created_date, parse_measure
from spendscope.schema import LINES_NAMES, LINE_COLUMNS, LINE_NAMES, MEASURES, ORDER_COLUMNS

log = logging.getLogger(__name__)


def flatten_documents(
    docs: DataFrame, keep: tuple[str, ...] = (), date_formats: list[str] | None = None
) -> DataFrame:
    """Typed lines of the given documents, in the fixed column order.

    The created_date of a document is typed once, before its items become
    lines. ``keep`` names further document columns to carry onto every line;
    ``date_formats`` adds datetime patterns for feeds that are not ISO 8601.
    """
    created = parse_created_date(F.col("created_date"), date_formats)
    return _typed(_explode(docs, created, keep), keep)


def lines_with_items(docs: DataFrame) -> DataFrame:
    """Typed lines, each followed by the landed text of its item in ``_item``."""
    return _typed(_explode(docs, parse_created_date(F.col("created_date"))), ("_item",))


def _explode(docs: DataFrame, created: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    # Spark evaluates what stands beside an explode for every line, so the date has a step of its own.
    dated = docs.withColumn("created_date", created).withColumn("month", month_text(F.col("created_date")))
    return dated.select(
        *keep,
        "purchase_order_id",
        "created_date",
        "month",
        "status",
        "supplier_id",
        "plant",
        "purchasing_group",
        "feed_file",
        "feed_pos",
        F.posexplode("items").alias("item_pos", "_item"),
    )


def _typed(exploded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    typed = exploded.select(
        *keep,
        F.col("purchasing_group"),
        F.col("plant"),
        F.col("_item.material_group").alias("material_group"),
        F.col("_item.description").alias("description"),
        F.col("supplier_id"),
        F.col("_item.product_id").alias("product_id"),
        *[parse_measure(F.col(f"_item.{m}")).alias(m) for m in MEASURES],
        F.col("_item.unit").alias("unit"),
        F.col("purchase_order_id"),
        F.col("created_date"),
        F.col("month"),
        F.col("status"),
        F.col("feed_file"),
        F.col("feed_pos"),
        F.col("item_pos").cast("int").alias("item_pos"),
    )
    return conform_lines(typed, keep)


def conform_lines(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Adds missing line columns as null (with a warning), drops extras, fixes the order.

    Columns named in ``keep`` follow the line columns.
    """
    present = set(df.columns)
    cols = []
    for name, dtype in LINE_COLUMNS + ORDER_COLUMNS:
        if name in present:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            log.warning("line column %s is missing; adding it as null", name)
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols, *keep)


def report_lines(lines: DataFrame) -> DataFrame:
    """The fourteen report columns only."""
    return lines.select(*LINE_NAMES)


def write_line_table(lines: DataFrame, path: str, mode: str = "errorifexists") -> dict:
    """Writes the line table as Parquet and returns its line and column counts.

    The count is observed while writing, so the table is produced in one pass.
    """
    obs = Observation("line_table")
    lines.select(*LINES_NAMES).observe(obs, F.count(F.lit(1)).alias("lines")).write.mode(mode).parquet(path)
    counts = {"lines": int(obs.get["lines"]), "columns": len(LINES_NAMES)}
    log.info("line table %s: %d lines, %d columns", path, counts["lines"], counts["columns"])
    return counts
