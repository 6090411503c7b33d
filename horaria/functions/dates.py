"""Run-date arithmetic.

Periods are computed once from the run date and used as integer literals on the
``YYYYMMDD`` date key, so the comparison reaches the Parquet scan as a pushed
filter instead of being evaluated per row.
"""

from __future__ import annotations

import calendar
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: date) -> int:
    """A date as the ``YYYYMMDD`` integer the time entries carry."""
    return d.year * 10000 + d.month * 100 + d.day


def add_months(d: date, n: int) -> date:
    """First day of the month ``n`` months after the month of ``d``."""
    idx = d.year * 12 + (d.month - 1) + n
    return date(idx // 12, idx % 12 + 1, 1)


def trailing_months(as_of: date, months: int = 3) -> tuple[int, int]:
    """Date-key bounds of the last ``months`` complete months before ``as_of``.

    The current month is never included: a run on 2026-05-04 covers
    2026-02-01 to 2026-04-30.
    """
    first = as_of.replace(day=1)
    lo = add_months(first, -months)
    hi = first - timedelta(days=1)
    return date_key(lo), date_key(hi)


def current_month(as_of: date) -> tuple[int, int]:
    """Date-key bounds of the whole month of ``as_of``, future days included."""
    last = calendar.monthrange(as_of.year, as_of.month)[1]
    return date_key(as_of.replace(day=1)), date_key(as_of.replace(day=last))


def month_key(as_of: date) -> str:
    """The ``YYYYMM`` key of the month of ``as_of``."""
    return f"{as_of.year:04d}{as_of.month:02d}"


def month_index(yyyymm: Column) -> Column:
    """Months since year 0 of a ``YYYYMM`` integer column."""
    return (yyyymm / 100).cast("int") * 12 + (yyyymm % 100) - 1


def month_from_index(idx: Column) -> Column:
    """Inverse of :func:`month_index`, as a ``YYYYMM`` integer."""
    return (F.floor(idx / 12) * 100 + (idx % 12) + 1).cast("int")


def month_start_key(idx: Column) -> Column:
    """Date key of the first day of the month with index ``idx``."""
    return month_from_index(idx) * 100 + 1


def month_end_key(idx: Column) -> Column:
    """Date key of the last day of the month with index ``idx``."""
    first = F.make_date(F.floor(idx / 12).cast("int"), (idx % 12 + 1).cast("int"), F.lit(1))
    return month_from_index(idx) * 100 + F.dayofmonth(F.last_day(first))


def utc_day(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def is_calendar_key(key: Column) -> Column:
    """True when a ``YYYYMMDD`` integer names a real calendar day."""
    y = (key / 10000).cast("int")
    m = ((key / 100).cast("int") % 100).cast("int")
    d = (key % 100).cast("int")
    in_range = key.between(10000101, 99991231) & m.between(1, 12)
    last = F.when(in_range, F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1)))))
    return F.coalesce(in_range & d.between(F.lit(1), last), F.lit(False))
