"""Dashboard text for KPI values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_text(c: Column) -> Column:
    """'$' and the amount with thousands separators and two decimals: '$-1,234.50'."""
    return F.concat(F.lit("$"), F.format_number(c.cast("double"), 2))


def count_text(c: Column) -> Column:
    """An integer with thousands separators: '1,234'."""
    return F.format_number(c.cast("long"), 0)


def percent_text(c: Column) -> Column:
    """A percentage with two decimals and a trailing '%': '12.50%'."""
    return F.concat(F.format_number(c.cast("double"), 2), F.lit("%"))
