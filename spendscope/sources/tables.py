"""Replacing a table that others read while it is refreshed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def replace_table(df: DataFrame, table: str, path: str) -> int:
    """Writes ``df`` to the new folder ``path``, then points the catalog's ``table`` there; returns its rows.

    Until the data is complete, readers of the table keep the previous one.
    """
    catalog, rows = df.sparkSession.catalog, Observation()
    df.observe(rows, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    if catalog.tableExists(table):
        quoted = path.replace("\\", "\\\\").replace("'", "\\'")
        df.sparkSession.sql(f"ALTER TABLE {table} SET LOCATION '{quoted}'")
        catalog.refreshTable(table)
    else:
        catalog.createTable(table, path=path, source="parquet")
    return int(rows.get["rows"])
