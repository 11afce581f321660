"""Cleaning and typing rules for single registry columns, as native Spark expressions.

Each function maps a text column to its cleaned value. None of them calls Python per row, so
the whole cleaning step stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from facstar.functions.text import WHITE_SPACE_CLASS, col_of, strip_ws

# An integer, optionally signed and padded, optionally followed by a fractional part that is
# dropped: '007' -> 7, '12.7' -> 12, '-3.9' -> -3, ' 45 ' -> 45.
LENIENT_INT_PATTERN = (
    "^" + WHITE_SPACE_CLASS + r"*([+-]?[0-9]+)(\.[0-9]*)?" + WHITE_SPACE_CLASS + "*$"
)

# A plain decimal number with '.' as the point and an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# 'YYYY-MM-DD', optionally followed by ' HH:MM:SS'. Year 0000 is not a calendar year.
DATE_TIME_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def format_phone(c: Column | str) -> Column:
    """Dash a phone number as 4-3-rest unless it already holds a dash.

    There is no digit or length check: '08031234567' -> '0803-123-4567', '123' -> '123--'.
    Null stays null. Positions count Unicode characters.
    """
    c = col_of(c)
    dashed = F.concat(
        F.substring(c, 1, 4), F.lit("-"), F.substring(c, 5, 3), F.lit("-"),
        c.substr(8, 2**31 - 1),
    )
    return F.when(c.contains("-"), c).otherwise(dashed)


def null_sentinels(c: Column | str, sentinels: Sequence[str]) -> Column:
    """Null a cell whose whole text equals one of the placeholder values (case-sensitive)."""
    c = col_of(c)
    return F.when(~c.isin(list(sentinels)) | c.isNull(), c)


def lenient_int(c: Column | str) -> Column:
    """Read text as a 32-bit int, dropping a fractional part; anything else gives null."""
    digits = F.regexp_extract(col_of(c), LENIENT_INT_PATTERN, 1)
    return F.nullif(digits, F.lit("")).try_cast(T.IntegerType())


def parse_decimal(c: Column | str) -> Column:
    """Trimmed text read as a double when it is a plain decimal number, else null."""
    s = strip_ws(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast(T.DoubleType()))


def parse_date_time(c: Column | str) -> Column:
    """'YYYY-MM-DD[ HH:MM:SS]' as a zone-less timestamp when it is a real date and time."""
    c = col_of(c)
    return F.when(c.rlike(DATE_TIME_PATTERN), c.try_cast(T.TimestampNTZType()))
