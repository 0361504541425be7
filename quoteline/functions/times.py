"""Differences between TIMESTAMP_NTZ values, computed on the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quoteline.functions.predicates import col_of

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000
EPOCH = "1970-01-01 00:00:00"


def micros_between(start, end) -> Column:
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end))


def hours_between(start, end) -> Column:
    return micros_between(start, end) / F.lit(MICROS_PER_HOUR)


def days_between(start, end) -> Column:
    return micros_between(start, end) / F.lit(MICROS_PER_DAY)


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp."""
    return micros_between(F.lit(EPOCH).cast("timestamp_ntz"), ts)


def month_start(ts) -> Column:
    return F.trunc(F.to_date(col_of(ts)), "month")
