"""Scalar column helpers.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Calendar differences count boundaries crossed (midnights, month starts, new
years), not elapsed time: a stay from 14:00 to 11:00 two days later is two
nights, and someone born on 31 December is a year older on 1 January.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgemart.schema import MONEY


def money(col: Column) -> Column:
    """Cast a money expression back to ``decimal(19,4)``.

    Spark widens decimal precision on every multiplication and sum; the
    stored type is restored here.  Under ANSI mode an overflow raises.
    """
    return col.cast(MONEY)


def as_of_literal(as_of: str | _dt.datetime | Column) -> Column:
    """The job clock as a zone-free timestamp literal.

    Every time-dependent job takes ``as_of`` explicitly, so a rerun sees the
    same clock.  Strings are ``YYYY-MM-DD HH:MM:SS``.
    """
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(as_of)).cast("timestamp_ntz")


def date_literal(day: str | _dt.date | Column) -> Column:
    if isinstance(day, Column):
        return day
    return F.lit(str(day)).cast("date")


def calendar_days(start: Column, end: Column) -> Column:
    """Midnights crossed from ``start`` to ``end`` (negative if reversed)."""
    return F.datediff(F.to_date(end), F.to_date(start))


def year_boundaries(start: Column, end: Column) -> Column:
    """New years crossed from ``start`` to ``end``."""
    return F.year(end) - F.year(start)


def month_boundaries(start: Column, end: Column) -> Column:
    """Month starts crossed from ``start`` to ``end``."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def add_years(ts: Column, n: int) -> Column:
    """Add calendar years, keeping the time of day; 29 February becomes 28."""
    return F.timestamp_add("YEAR", F.lit(n), ts)


def add_weeks(ts: Column, n: int) -> Column:
    return F.timestamp_add("WEEK", F.lit(n), ts)


def concat_text(*cols: Column) -> Column:
    """Concatenate values as text, treating NULL as empty text."""
    return F.concat_ws("", *[c.cast("string") for c in cols])


def text_key(col: Column) -> Column:
    """Comparison key for text columns: case and trailing blanks ignored,
    leading blanks kept (the usual case-insensitive SQL collation)."""
    return F.lower(F.rtrim(col))


def text_length(col: Column) -> Column:
    """Declared-length measure: characters after dropping trailing blanks."""
    return F.length(F.rtrim(col))


def norm_label(col: Column) -> Column:
    """Grouping label: surrounding blanks removed, lower case."""
    return F.lower(F.trim(col))


def month_start(ts: Column) -> Column:
    """First day of the month of ``ts``, as a date."""
    return F.trunc(F.to_date(ts), "month")
