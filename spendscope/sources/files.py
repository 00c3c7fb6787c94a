"""CSV and JSON files for other tools: the line table and finished reports.

CSV follows the common dialect: a header row, fields holding a comma, quote
or line break are quoted with quotes doubled, text is not trimmed, and null is
an empty field (an empty string is written as ""). Spark writes a folder of
part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.schema import CSV_LINES_SCHEMA, LINE_COLUMNS, LINE_NAMES

# Read back with a null marker that never occurs, so an unquoted empty field
# (null) and a quoted empty field ("") stay apart.
_NO_NULL_TEXT = "\u0000"


def _csv_writer(df: DataFrame, mode: str):
    return (
        df.write.mode(mode)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
    )


def _csv_reader(spark: SparkSession, schema: T.StructType):
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("encoding", "UTF-8")
        .option("nullValue", _NO_NULL_TEXT)
        .option("mode", "FAILFAST")
    )


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes any DataFrame as a CSV folder with a header row."""
    _csv_writer(df, mode).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Reads a CSV folder back as text columns; a missing path fails."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return _csv_reader(spark, schema).csv(path)


def write_lines_csv(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes the fourteen report columns of the line table as CSV."""
    write_csv(lines.select(*LINE_NAMES), path, mode)


def read_lines_csv(spark: SparkSession, path: str) -> DataFrame:
    """Loads a cleaned-lines CSV folder into typed lines; identifiers stay text.

    A missing path fails at once.
    """
    text = _csv_reader(spark, CSV_LINES_SCHEMA).csv(path)
    return text.select(*[F.col(n).cast(t).alias(n) if not isinstance(t, T.StringType) else F.col(n) for n, t in LINE_COLUMNS])


def export_report_csv(report: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes a finished report as a UTF-8 CSV download with a header."""
    write_csv(report, path, mode)


def export_report_json(report: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes one JSON object per report row; null, NaN and infinite values become explicit nulls."""
    cleaned = report.select(
        *[
            F.when(F.isnan(F.col(f.name)) | (F.abs(F.col(f.name)) == float("inf")), F.lit(None))
            .otherwise(F.col(f.name))
            .alias(f.name)
            if isinstance(f.dataType, (T.DoubleType, T.FloatType))
            else F.col(f.name)
            for f in report.schema.fields
        ]
    )
    cleaned.write.mode(mode).option("ignoreNullFields", False).option("encoding", "UTF-8").json(path)


def read_report_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads JSON records written by export_report_json."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
