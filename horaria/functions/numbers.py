"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_one_decimal(x: Column) -> Column:
    """Round a double to one decimal judging its exact binary value.

    Ties that are exact in binary go to the even digit; values whose decimal
    spelling looks like a tie are rounded by which side of it the binary value
    lies on.  ``s = 8a + 2a`` is ``10a`` rounded once, and ``e`` is the exact
    error of that rounding (a fast two-sum), so a computed ``.5`` fraction can
    be resolved to the true side.  0.75 / 3 gives 0.2 and 1.35 / 3 gives 0.5,
    where Spark's round() and bround() each get one of them wrong.
    """
    a = F.abs(x)
    s = a * 8.0 + a * 2.0
    e = a * 2.0 - (s - a * 8.0)
    fl = F.floor(s).cast("double")
    tie = (s - fl) == 0.5
    r = F.when(tie & (e > 0), fl + 1.0).when(tie & (e < 0), fl).otherwise(F.rint(s))
    return F.signum(x) * r / 10.0


def monthly_average(total: Column, months: int = 3) -> Column:
    """Total hours over a fixed number of months, rounded to one decimal.

    The divisor is the window length, however many months had hours.
    """
    return round_one_decimal(total.cast("double") / float(months))


def exact_sum(col: Column) -> Column:
    """Exact decimal sum, NULLs adding nothing (NULL when all are NULL)."""
    return F.sum(col)


def hours_double(col: Column) -> Column:
    """A decimal hour sum as double, 0.0 when there was nothing to add."""
    return F.coalesce(col.cast("double"), F.lit(0.0))
