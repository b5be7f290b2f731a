"""Validation rules for numbers written as text in telemetry lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters ignored around a number: space, tab and carriage return.
_SURROUNDING_BLANKS = "^[ \\t\\r]+|[ \\t\\r]+\\z"
# An optionally signed run of ASCII digits.
INTEGER_PATTERN = "^[+-]?[0-9]+\\z"
# An optionally signed decimal number with an optional exponent.
DECIMAL_PATTERN = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\\z"

INT16_MIN = -32768
INT16_MAX = 32767


def strip_blanks(text: Column) -> Column:
    return F.regexp_replace(text, _SURROUNDING_BLANKS, "")


def parse_long(text: Column) -> Column:
    """An integer in 64-bit range, else null."""
    t = strip_blanks(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def is_finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def parse_finite_double(text: Column) -> Column:
    """A finite decimal number, else null (NaN, Infinity and overflow are refused)."""
    t = strip_blanks(text)
    d = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(is_finite(d), d)


def parse_short(text: Column) -> Column:
    """An integer from -32768 to 32767, else null."""
    n = parse_long(text)
    return F.when(n.between(INT16_MIN, INT16_MAX), n.cast("smallint"))
