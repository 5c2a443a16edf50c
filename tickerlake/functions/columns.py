"""Column expressions shared by the operators (all JVM-side, no UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def local_trading_day(text: Column | str) -> Column:
    """The calendar day written in the first ten characters of a bar timestamp.

    ``2024-01-01 00:00:00+09:00`` gives 2024-01-01: the exchange-local day, never
    the UTC one.  Anything that does not start with a real ``yyyy-MM-dd`` day
    (``''``, ``NaT``, ``0000-00-00``, ``31/12/2018``, Feb 30) gives NULL.
    """
    head = F.substring(F.col(text) if isinstance(text, str) else text, 1, 10)
    return F.when(head.rlike(_DAY_PATTERN), F.try_to_date(head, "yyyy-MM-dd"))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL so that window aggregates skip it like a missing value."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def weekday_monday0(d: Column | str) -> Column:
    """Weekday with Monday = 0 .. Sunday = 6."""
    return F.weekday(F.col(d) if isinstance(d, str) else d)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``, NULL when the denominator is 0 or NULL."""
    return F.when(den != 0, num / den)


def is_missing(c: Column | str) -> Column:
    """True when a double is NULL or NaN."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | F.isnan(c)


def utc_instant(text: str) -> Column:
    """The instant of a ``yyyy-MM-dd HH:mm:ss`` wall-clock time read as UTC, whatever the session zone."""
    return F.to_timestamp(F.lit(text + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX")


def utc_midnight(d: Column) -> Column:
    """The instant of a date's midnight in UTC, whatever the session zone."""
    return F.timestamp_seconds(F.unix_date(d).cast("long") * 86400)
