"""Column expressions shared by the operators: parsing, null-safe sums, formatting."""

from spendscope.functions.parsing import parse_created_date, parse_measure, month_text
from spendscope.functions.aggregates import sum0, plain_mean, as_double
from spendscope.functions.formatting import money_text, count_text, percent_text

__all__ = [
    "parse_created_date",
    "parse_measure",
    "month_text",
    "sum0",
    "plain_mean",
    "as_double",
    "money_text",
    "count_text",
    "percent_text",
]
