"""Epoch-millisecond bucketing that stays in exact integer arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def window_start(ms: Column, size_ms: int) -> Column:
    """Start of the aligned window [k*size, (k+1)*size) holding ``ms``."""
    return ms - F.pmod(ms, F.lit(size_ms))


def window_end(ms: Column, size_ms: int) -> Column:
    """Exclusive end of the aligned window holding ``ms``."""
    return window_start(ms, size_ms) + F.lit(size_ms)


def utc_day(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond time, independent of session zone."""
    days = ((ms - F.pmod(ms, F.lit(MS_PER_DAY))) / F.lit(MS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)
