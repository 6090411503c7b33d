"""Work days on which staff logged no hours."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from horaria.config import JobConfig
from horaria.functions.dates import date_key, is_calendar_key
from horaria.sources.tables import Tables

_FIRST_MONDAY = 4  # 1970-01-05, in days since 1970-01-01


def work_day_number(day: Column) -> Column:
    """Work days (Monday to Friday) up to and including a date; a weekend has the number of its Friday."""
    days = F.unix_date(day) - _FIRST_MONDAY
    week = F.floor(days / 7)
    return week * 5 + F.least(days - week * 7, F.lit(4))


def numbered_work_day(number: Column) -> Column:
    """The work day with a number of :func:`work_day_number`."""
    week = F.floor(number / 5)
    return F.date_from_unix_date((week * 7 + number - week * 5 + _FIRST_MONDAY).cast("int"))


def missing_timesheets(t: Tables, cfg: JobConfig, as_of: date) -> DataFrame:
    """Each staff member's runs of work days without logged hours, from their first logged day until ``as_of``.

    Entries shrink to one row per staff member and day before anything else, so nobody has more rows
    than the calendar has days.
    """
    logged = t.time_entries.where((F.col("date_key") < date_key(as_of)) & (F.col("scenario") == cfg.scenario) & (F.col("hours") > 0))
    days = logged.select("staff_id", "date_key").distinct().where(is_calendar_key(F.col("date_key"))).select(
        "staff_id", F.to_date(F.col("date_key").cast("string"), "yyyyMMdd").alias("day"))
    each = Window.partitionBy("staff_id")
    # Weekends count only as someone's first day.
    days = days.withColumn("first", F.min("day").over(each)).where((F.weekday("day") < 5) | (F.col("day") == F.col("first")))
    end = work_day_number(F.date_sub(F.lit(as_of), 1)) + 1
    gaps = days.select("staff_id", work_day_number(F.col("day")).alias("n"), "day").select(
        "staff_id", "n", F.coalesce(F.lead("n").over(each.orderBy("day")), end).alias("next")).where("next - n > 1")
    roster = t.roster.select(F.col("initials").alias("_listed")).distinct()
    return (gaps.join(t.staff.select("staff_id", "initials"), "staff_id")
            .join(roster, F.col("initials") == F.col("_listed"), "left")
            .select("staff_id", numbered_work_day(F.col("n") + 1).alias("gap_from"),
                    numbered_work_day(F.col("next") - 1).alias("gap_to"),
                    (F.col("next") - F.col("n") - 1).cast("int").alias("work_days"),
                    "initials", F.col("_listed").isNotNull().alias("on_roster")))
