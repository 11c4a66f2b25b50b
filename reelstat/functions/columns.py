"""Column expressions shared by the jobs.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rating times are valid from 2000-01-01 00:00:00 UTC (inclusive) to
# 2100-01-01 00:00:00 UTC (exclusive), in Unix seconds.
VALID_TIME_START = 946_684_800
VALID_TIME_END = 4_102_444_800


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(c: str | Column) -> Column:
    """Unix seconds to a timestamp instant (the same as a long-to-timestamp cast)."""
    return F.timestamp_seconds(col_of(c))


def utc_date(c: str | Column) -> Column:
    """UTC calendar date of Unix seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(col_of(c) / F.lit(86_400)).cast("int"))


def utc_month(c: str | Column) -> Column:
    """First day of the UTC calendar month of Unix seconds."""
    return F.trunc(utc_date(c), "month")


def utc_year(c: str | Column) -> Column:
    return F.year(utc_date(c))


def in_valid_time_range(c: str | Column) -> Column:
    """True for non-NULL seconds within 2000-01-01 .. 2099-12-31 UTC."""
    ts = col_of(c)
    return ts.isNotNull() & (ts >= F.lit(VALID_TIME_START)) & (ts < F.lit(VALID_TIME_END))


def round_half_up(c: str | Column, precision: int) -> Column:
    """Round to `precision` decimals, half away from zero; the type stays double."""
    return F.round(col_of(c), precision)


def age_band(c: str | Column) -> Column:
    """Age rounded down to a multiple of ten: 34 -> 30, -1 -> -10, NULL -> NULL."""
    age = col_of(c)
    return (F.floor(age / F.lit(10)) * F.lit(10)).cast("int")

