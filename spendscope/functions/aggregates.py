"""Aggregate helpers with the reports' null rules.

Sums run in decimal so totals do not depend on how rows are partitioned, and
an empty or all-null sum is 0. Means are plain (unweighted) means of the
non-null values, null when there are none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum0(c: Column | str) -> Column:
    """Sum skipping nulls; 0 for no rows or only nulls."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(0))


def plain_mean(c: Column | str) -> Column:
    """Mean of the non-null values as a double: exact decimal sum over the count."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))


def as_double(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("double")
