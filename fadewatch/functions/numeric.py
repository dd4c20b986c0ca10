"""Null-safe numeric column expressions (all JVM-side, codegen friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_count(c: str | Column) -> Column:
    """Traffic count with missing treated as 0 and negatives floored at 0."""
    return F.greatest(F.coalesce(col(c), F.lit(0)), F.lit(0))


def clip(c: Column, lo: float | None = None, hi: float | None = None) -> Column:
    """Clip a value; a null input stays null (``greatest``/``least`` alone would skip it)."""
    out = c
    if lo is not None:
        out = F.greatest(out, F.lit(float(lo)))
    if hi is not None:
        out = F.least(out, F.lit(float(hi)))
    return F.when(c.isNotNull(), out)


def round_half_up(c: Column, digits: int) -> Column:
    """Round half away from zero (``F.round`` is HALF_UP), as a double."""
    return F.round(c.cast("double"), digits)


def safe_div(num: Column, den: Column) -> Column:
    """Division that yields null instead of failing on a zero divisor."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def finite_or_null(c: Column) -> Column:
    """NaN and infinities become null."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def unix_day(c: str | Column) -> Column:
    """Days since 1970-01-01 of a date column."""
    return F.unix_date(col(c))


def utc_day_of_timestamp(c: str | Column) -> Column:
    """Calendar day (UTC) of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(c)) / F.lit(86_400_000_000)).cast("int"))


def is_late(report_date: str | Column, loaded_at: str | Column, lag_days: int) -> Column:
    """True when a row arrived at or after ``report_date 00:00 UTC + lag_days``."""
    limit_micros = (unix_day(report_date).cast("long") + F.lit(lag_days)) * F.lit(86_400_000_000)
    return F.unix_micros(col(loaded_at)) >= limit_micros
