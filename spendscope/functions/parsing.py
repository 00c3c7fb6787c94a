"""Typing of raw document text: strict dates, lenient numbers.

Dates are strict: a non-empty created_date that is not ISO 8601 fails the job,
because a silently dropped date would move spend out of its month. Numbers are
lenient: anything that is not a plain decimal becomes null and the line stays.

Both checks avoid regular expressions on the hot path: the text's "shape"
(every ASCII digit mapped to 9) is looked up in a set, or its characters are
checked with a translation, and Spark's own casts do the parsing.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendscope.schema import MONEY

# White space removed around values, as Python's str.strip() does for ASCII text.
WHITESPACE = " \t\n\r\f\u000b"

# A plain decimal has an optional sign, digits with an optional fraction and an
# optional exponent; these are the only characters it holds, outer white space included.
_MEASURE_CHARACTERS = "0123456789+-.eE" + WHITESPACE


def iso_datetime_shapes() -> list[str]:
    """Digit shapes (digits written as 9) of the accepted ISO 8601 date-times.

    A date, optionally followed by 'T' or a space and a time of hours and
    minutes, optional seconds and an optional fraction of 1 to 9 digits, and
    then optionally Z or a numeric offset (+hh:mm, +hhmm or +hh, either sign).
    """
    date = "9999-99-99"
    times = ["99:99", "99:99:99"] + ["99:99:99." + "9" * n for n in range(1, 10)]
    zones = ["", "Z"] + [sign + z for sign, z in product("+-", ["99:99", "9999", "99"])]
    shapes = [date] + [date + sep + t + z for sep, t, z in product("T ", times, zones)]
    return shapes


_SHAPES = iso_datetime_shapes()


def _shape(text: Column) -> Column:
    return F.translate(text, "0123456789", "9999999999")


def parse_measure(c: Column) -> Column:
    """Text to decimal(18,4); anything but a plain decimal below 10^14 gives null.

    The decimal cast removes outer white space and accepts the plain-decimal
    syntax (sign, fraction, exponent); the character check first keeps out
    anything else Java's decimal parser would take, such as other digit scripts.
    """
    plain = F.translate(c, _MEASURE_CHARACTERS, "") == ""
    return F.when(plain, c.try_cast(MONEY)).cast(MONEY)


def parse_created_date(c: Column, formats: list[str] | None = None) -> Column:
    """ISO 8601 text to a local timestamp, keeping the written clock time.

    Any offset or Z is dropped before the cast. ``formats`` adds Spark datetime
    patterns (such as ``dd.MM.yyyy``) tried, in order, for text that is not
    ISO 8601. Null or empty text gives null; any other text that does not
    parse, white space included, raises an error when the row is evaluated, which fails the job.
    """
    text = F.trim(c, F.lit(WHITESPACE))
    # A zone sign can only follow the date (after character 10); drop the zone before casting.
    zone_at = F.greatest(F.locate("+", text, 11), F.locate("-", text, 11))
    local = (
        F.when(zone_at > 0, F.left(text, zone_at - 1))
        .when(text.endswith("Z"), F.left(text, F.length(text) - 1))
        .otherwise(text)
    )
    parsed = F.when(_shape(text).isin(_SHAPES), local.try_cast("timestamp_ntz"))
    if formats:
        parsed = F.coalesce(parsed, *[F.try_to_timestamp(text, F.lit(f)).cast("timestamp_ntz") for f in formats])
    return (
        F.when(c.isNull() | (c == ""), F.lit(None).cast("timestamp_ntz"))
        .when(parsed.isNotNull(), parsed)
        .otherwise(F.raise_error(F.concat(F.lit("unparseable created_date: "), c)))
        .cast("timestamp_ntz")
    )


def month_text(ts: Column) -> Column:
    """Calendar month of a timestamp as yyyy-MM; null stays null."""
    return F.date_format(ts, "yyyy-MM")
