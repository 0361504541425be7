"""Column predicates shared by the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and the simple ones push down to the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Current statuses that make a consultation a contract.
CONTRACT_STATUSES = ("ACCUMULATE_PENDING", "JOIN_COMPLETED")
PENDING = "ACCUMULATE_PENDING"
COMPLETED = "JOIN_COMPLETED"
CANCELLED = "JOIN_CANCELLED"

# Marker of a staff test account in a manager's name.
TEST_MARKER = "테스트"

DEFAULT_START = dt.datetime(2000, 1, 1)
DEFAULT_END = dt.datetime(2100, 1, 1)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_live(flag: str | Column) -> Column:
    """Not soft-deleted; a NULL flag counts as live. Pushes down as ``NOT (flag <=> true)``."""
    return ~col_of(flag).eqNullSafe(True)


def is_false(flag: str | Column) -> Column:
    """Flag exactly false; NULL and true both fail (the strict legacy test)."""
    return col_of(flag).eqNullSafe(False)


def is_true(flag: str | Column) -> Column:
    """Flag exactly true; NULL fails."""
    return col_of(flag).eqNullSafe(True)


def ntz(value) -> Column:
    """A TIMESTAMP_NTZ literal of a wall-clock value, independent of the session time zone."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = f"{value.isoformat()} 00:00:00"
    return F.lit(value).cast("timestamp_ntz")


def in_period(ts: str | Column, start, end) -> Column:
    """Half-open period ``[start, end)``; a NULL time drops out."""
    c = col_of(ts)
    return (c >= ntz(start)) & (c < ntz(end))


def not_test_name(name: str | Column) -> Column:
    """True when the name is NULL or does not contain the test marker."""
    c = col_of(name)
    return c.isNull() | ~c.contains(TEST_MARKER)


def same_insurer(prior: str | Column, new: str | Column) -> Column:
    """True only when both insurer codes are non-NULL and equal."""
    return F.coalesce(col_of(prior) == col_of(new), F.lit(False))


def yn(cond: Column) -> Column:
    """'Y' when the condition is true, else 'N' (NULL included)."""
    return F.when(cond, "Y").otherwise("N")


def like_escape(text: str) -> str:
    """Escape a user string for use inside a LIKE pattern as a literal substring."""
    return text.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")


def ilike_substring(c: str | Column, text: str) -> Column:
    """Case-insensitive substring match of a literal string."""
    return col_of(c).ilike(f"%{like_escape(text)}%")
