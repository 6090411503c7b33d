"""Contracted hours against the hours used so far."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from horaria.config import JobConfig
from horaria.functions.classify import PACKAGE
from horaria.functions.dates import date_key, is_calendar_key, month_from_index, month_index
from horaria.operators.eligibility import counted_entries, counted_status_projects, eligible_pairs, pair_rollup
from horaria.operators.rollups import contract_profile
from horaria.sources.tables import Tables


def contract_burn_down(t: Tables, cfg: JobConfig, as_of: date) -> DataFrame:
    """Hours used and left of each package client's contract, for every month from its start to the run's.

    A contract starts on the earliest known start of the projects that carry its hours, or else with the client's first
    counted entry.  Entries are summed by day before they meet the start dates; the months of each client are then
    filled up, so the running total has a row for months without hours too.
    """
    packages = contract_profile(t.projects, cfg).where((F.col("client_type") == PACKAGE) & F.col("contract_hours").isNotNull()) \
                                                .select("client", F.col("contract_hours").cast("decimal(12,2)").alias("contracted"))
    starts = (counted_status_projects(t.projects, cfg.statuses).join(t.contract_starts, "project_id").join(packages, "client")
              .where(F.col("contract_hours") == F.col("contracted")).groupBy("client").agg(F.min("start_date").alias("start_date")))
    e = counted_entries(t, 10000101, date_key(as_of), [cfg.scenario], ["project_id", "staff_id", "hours", "date_key"])
    pairs = pair_rollup(t, e.where(is_calendar_key(F.col("date_key"))), ["date_key"])
    days = eligible_pairs(t, cfg, pairs).select("client", "date_key", "hours").join(packages.select("client"), "client", "left_semi") \
                                        .groupBy("client", "date_key").agg(F.sum("hours").alias("hours"))
    day = F.to_date(F.lpad(F.col("date_key").cast("string"), 8, "0"), "yyyyMMdd")
    # One row for each client: its days stay together with its start, which may come from them.
    clients = packages.join(starts, "client", "left").join(
        days.groupBy("client").agg(F.min(day).alias("first_day")), "client", "left").select(
        "client", "contracted", F.coalesce("start_date", "first_day").alias("contract_start")).where(F.col("contract_start") <= F.lit(as_of))
    index = lambda d: F.year(d) * 12 + F.month(d) - 1
    months = clients.select("*", F.explode(F.sequence(index("contract_start"), F.lit(as_of.year * 12 + as_of.month - 1))).alias("month"))
    used = days.join(clients.select("client", "contract_start"), "client").where(day >= F.col("contract_start")).groupBy(
        "client", month_index((F.col("date_key") / 100).cast("int")).alias("month")).agg(F.sum("hours").alias("hours"))
    so_far = F.sum("hours").over(Window.partitionBy("client").orderBy("month"))
    return months.join(used, ["client", "month"], "left").fillna(0, ["hours"]).withColumn("used", so_far).select(
        "client", month_from_index(F.col("month")).alias("work_month"), "contract_start", F.col("contracted").cast("double").alias("contract_hours"),
        F.col("hours").cast("double").alias("hours"), F.col("used").cast("double").alias("used_hours"),
        (F.col("contracted") - F.col("used")).cast("double").alias("remaining_hours"))
