"""Reports over the whole history: monthly series, backfills, late hours and drift."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from horaria.config import JobConfig
from horaria.functions.dates import (
    is_calendar_key, month_end_key, month_from_index, month_index, month_start_key, trailing_months, utc_day)
from horaria.functions.numbers import hours_double
from horaria.operators import progress as P
from horaria.operators.eligibility import (
    counted_entries, dealt, eligible_pairs, eligible_projects, job_projects, pair_rollup, roster_staff,
    rule_failing_projects)
from horaria.operators.rollups import summarize_clients
from horaria.sources.tables import Tables

_COLS = ["project_id", "staff_id", "hours", "date_key"]


def work_month(key: Column) -> Column:
    """``date_key div 100`` as INT: the month the integer shows, valid or not."""
    return (key / 100).cast("int")


def _history_pairs(t: Tables, cfg: JobConfig, scenarios=None, bounds=(None, None)) -> DataFrame:
    e = counted_entries(t, *bounds, scenarios or [cfg.scenario], _COLS + ["scenario"] if scenarios else _COLS)
    return e.withColumn("work_month", work_month(F.col("date_key")))


def monthly_hours_history(t: Tables, cfg: JobConfig, bounds=(None, None)) -> DataFrame:
    """Counted hours and entries per client and work month, over all dates or those between two date keys."""
    pairs = pair_rollup(t, _history_pairs(t, cfg, bounds=bounds), ["work_month"])
    return eligible_pairs(t, cfg, pairs).groupBy("client", "work_month").agg(
        hours_double(F.sum("hours")).alias("hours"), F.sum("entries").cast("bigint").alias("entries"))


def analyst_client_months(t: Tables, cfg: JobConfig) -> DataFrame:
    """Counted hours and entries per staff initials, work month and client."""
    pairs = eligible_pairs(t, cfg, pair_rollup(t, _history_pairs(t, cfg), ["work_month"]))
    keys = ["initials", "work_month", "client"]
    return dealt(t, pairs, keys).groupBy(*keys).agg(F.sum("hours").alias("hours"), F.sum("entries").alias("entries"))


def analyst_monthly_hours(t: Tables, cfg: JobConfig) -> DataFrame:
    """Counted hours, entries and distinct clients per staff initials and work month."""
    return analyst_client_months(t, cfg).groupBy("initials", "work_month").agg(
        hours_double(F.sum("hours")).alias("hours"), F.sum("entries").cast("bigint").alias("entries"),
        F.count("client").cast("bigint").alias("clients"))


def forecast_vs_actual(t: Tables, cfg: JobConfig) -> DataFrame:
    """Planned against logged hours per client and work month, under the same rules."""
    e = _history_pairs(t, cfg, [cfg.scenario, cfg.planned_scenario])
    pairs = pair_rollup(t, e, ["work_month", "scenario"])
    g = eligible_pairs(t, cfg, pairs)
    return g.groupBy("client", "work_month").agg(
        hours_double(F.sum(F.when(F.col("scenario") == cfg.scenario, F.col("hours")))).alias("actual_hours"),
        hours_double(F.sum(F.when(F.col("scenario") == cfg.planned_scenario, F.col("hours")))).alias("planned_hours"))


def staff_hours_off_roster(t: Tables, cfg: JobConfig, as_of: date) -> DataFrame:
    """Period hours that only the roster excludes, per stored initials."""
    lo, hi = trailing_months(as_of, cfg.months)
    pairs = pair_rollup(t, counted_entries(t, lo, hi, [cfg.scenario], _COLS))
    g = pairs.join(eligible_projects(t, cfg).select("project_id"), "project_id", "inner").join(
        t.staff.select("staff_id", "initials"), "staff_id", "inner")
    off = g.join(t.roster.select("initials"), "initials", "left_anti")
    return off.groupBy("initials").agg(hours_double(F.sum("hours")).alias("hours"),
                                       F.sum("entries").cast("bigint").alias("entries"))


def rule_excluded_hours(t: Tables, cfg: JobConfig, as_of: date) -> DataFrame:
    """Period hours the client exception rules remove, per listed client."""
    lo, hi = trailing_months(as_of, cfg.months)
    pairs = pair_rollup(t, counted_entries(t, lo, hi, [cfg.scenario], _COLS))
    failing = rule_failing_projects(job_projects(t, cfg).where(F.col("client").isNotNull()), t.client_rules)
    g = pairs.join(failing.select("project_id", "client"), "project_id", "inner").join(
        roster_staff(t.staff, t.roster).select("staff_id"), "staff_id", "left_semi")
    return g.groupBy("client").agg(
        hours_double(F.sum("hours")).alias("hours"), F.sum("entries").cast("bigint").alias("entries"),
        F.count_distinct("project_id").cast("bigint").alias("projects"))


def late_entries(t: Tables, cfg: JobConfig) -> DataFrame:
    """Counted hours logged on a later UTC day than their month's snapshot ran.

    Copies of an entry are equal, so only late ones are shuffled to drop their copies.
    """
    e = t.time_entries.where(F.col("date_key").isNotNull() & (F.col("scenario") == cfg.scenario) & F.col("logged_at").isNotNull())
    e = e.select("entry_id", *_COLS, "logged_at", work_month(F.col("date_key")).cast("string").alias("month"))
    snaps = t.month_snapshots.where(F.col("snapshot_date").isNotNull()).select("month", "snapshot_date")
    late = e.join(snaps, "month", "inner").where(utc_day(F.col("logged_at")) > F.col("snapshot_date")).dropDuplicates(["entry_id"])
    pairs = pair_rollup(t, late, ["month"])
    return eligible_pairs(t, cfg, pairs).groupBy("month", "client").agg(
        F.sum("entries").cast("bigint").alias("late_entries"), hours_double(F.sum("hours")).alias("late_hours"))


def _month_range(first: str, last: str) -> tuple[int, int]:
    def idx(m: str) -> int:
        return int(m[:4]) * 12 + int(m[4:]) - 1
    return idx(first), idx(last)


def _key_bounds(first_idx: int, last_idx: int) -> tuple[int, int]:
    """Integer date keys that enclose the months, so that the scan can skip all others."""
    def key(idx: int, day: int) -> int:
        return (idx // 12 * 100 + idx % 12 + 1) * 100 + day
    return key(first_idx, 1), key(last_idx, 31)


def trailing_average_backfill(t: Tables, cfg: JobConfig, first_run: str, last_run: str) -> DataFrame:
    """Every run month's client summary, as the monthly job would have computed it then.

    Entries are summed once per month before the run months are looked at.  Each sum is then offered to the few run
    months whose window can contain it, and kept for those whose integer bounds do; no join against the list of months
    is needed.
    """
    lo_idx, hi_idx = _month_range(first_run, last_run)
    n = cfg.months
    e = counted_entries(t, *_key_bounds(lo_idx - n, hi_idx - 1), [cfg.scenario], _COLS)
    # Every month has the days 1 to 28, so the same windows contain them and the 1st stands for all; other days stay apart.
    day = F.col("date_key") % 100
    e = e.withColumn("date_key", F.when(day.between(1, 28), F.col("date_key") - day + 1).otherwise(F.col("date_key")))
    pairs = eligible_pairs(t, cfg, pair_rollup(t, e, ["date_key"])).groupBy(
        "client", "contract_hours", "kind", "modality", "date_key").agg(F.sum("hours").alias("hours"))
    pairs = dealt(t, pairs, ["client"])  # a few rows a month each, for all further steps
    yyyymm = (F.col("date_key") / 100).cast("int")
    clamped = (yyyymm / 100).cast("int") * 100 + F.least(F.greatest(yyyymm % 100, F.lit(1)), F.lit(12))
    nominal = month_index(clamped)
    # A key lies in run month R's window only when its (clamped) month is one
    # of the n months before R, whatever its day, so n candidates suffice.
    pairs = pairs.withColumn("run_idx", F.explode(F.sequence(nominal + 1, nominal + n)))
    pairs = pairs.where(F.col("run_idx").between(lo_idx, hi_idx) &
                        (F.col("date_key") >= month_start_key(F.col("run_idx") - n)) &
                        (F.col("date_key") <= month_end_key(F.col("run_idx") - 1)))
    pairs = pairs.withColumn("run_month", month_from_index(F.col("run_idx")).cast("string"))
    return summarize_clients(pairs, n, ["run_month"]).select(
        "run_month", "client", "total_hours", "contract_hours", "avg_hours", "client_type")


def monthly_progress_backfill(t: Tables, cfg: JobConfig, first: str, last: str,
                              registry: DataFrame | None = None) -> DataFrame:
    """Every month's weekly-job progress, recomputed with the registry as given."""
    lo_idx, hi_idx = _month_range(first, last)
    e = counted_entries(t, *_key_bounds(lo_idx, hi_idx), [cfg.scenario], _COLS)
    e = e.where(is_calendar_key(F.col("date_key"))).withColumn("month_i", (F.col("date_key") / 100).cast("int"))
    e = e.where(month_index(F.col("month_i")).between(lo_idx, hi_idx))
    pairs = pair_rollup(t, e, ["month_i"])
    groups = eligible_pairs(t, cfg, pairs).groupBy("month_i", "client", "initials").agg(
        F.sum("hours").alias("hours_dec"))
    resolved = P.resolve_groups(groups, t.registry if registry is None else registry, t.analyst_map)
    return (resolved.where(F.col("client_id").isNotNull() & (F.col("client_id") != "") &
                           F.col("analyst_id").isNotNull())
            .groupBy(F.col("month_i").cast("string").alias("month"), "client_id", "analyst_id")
            .agg(hours_double(F.sum("hours_dec")).alias("hours")))


def weekly_run_history(t: Tables, cfg: JobConfig, first: date, last: date) -> DataFrame:
    """What the weekly job would have stored on each Monday from ``first`` to ``last``, from the hours logged by then.

    An entry counts from the first Monday of its work month on or after the day it was logged, and in the month's later
    runs. So entries are summed once by that first run, and only those small sums are repeated for later runs.
    ``added_hours`` are what a pair gained since the month's previous run.
    """
    lo, hi = (day.year * 12 + day.month - 1 for day in (first, last))
    e = counted_entries(t, *_key_bounds(lo, hi), [cfg.scenario], [*_COLS, "logged_at"])
    month = F.to_date((F.col("date_key") / 100).cast("int").cast("string"), "yyyyMM")
    e = e.where(is_calendar_key(F.col("date_key"))).withColumn("month_start", month)

    def monday_from(day: Column) -> Column:
        return F.next_day(F.date_sub(day, 1), "MON")

    last_run = F.least(F.date_sub(monday_from(F.add_months("month_start", 1)), 7), F.lit(last))
    since = monday_from(F.greatest("month_start", utc_day(F.col("logged_at")), F.lit(first)))
    pairs = pair_rollup(t, e.withColumn("since", since).where(F.col("since") <= last_run), ["month_start", "since"])
    groups = eligible_pairs(t, cfg, pairs).groupBy("month_start", "since", "client", "initials").agg(
        F.sum("hours").alias("hours_dec"))
    resolved = P.resolve_groups(groups, t.registry, t.analyst_map).where(
        F.col("client_id").isNotNull() & (F.col("client_id") != "") & F.col("analyst_id").isNotNull())
    runs = F.explode(F.sequence("since", last_run, F.expr("interval 7 days")))
    return (resolved.withColumn("run_date", runs)
            .groupBy("run_date", F.date_format("run_date", "yyyyMM").alias("month"), "client_id", "analyst_id")
            .agg(hours_double(F.sum("hours_dec")).alias("hours"),
                 hours_double(F.sum(F.when(F.col("since") == F.col("run_date"), F.col("hours_dec")))).alias("added_hours")))


def snapshot_drift(t: Tables, recomputed: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Stored progress that no longer matches what the entries now give."""
    months = t.month_snapshots.select("month").distinct()
    keys = ["month", "client_id", "analyst_id"]
    stored = t.month_progress.join(months, "month", "left_semi").select(*keys, F.col("hours").alias("stored_hours"))
    now = recomputed.join(months, "month", "left_semi").select(*keys, F.col("hours").alias("recomputed_hours"))
    j = stored.join(now, keys, "full_outer")
    differs = (F.col("stored_hours").isNull() | F.col("recomputed_hours").isNull() |
               (F.abs(F.col("stored_hours") - F.col("recomputed_hours")) > tolerance))
    return j.where(differs).select(*keys, "stored_hours", "recomputed_hours")


def hours_reconciliation(resolved: DataFrame, registry: DataFrame) -> DataFrame:
    """This month's hours split into credited, unknown-analyst, empty-id and new-client parts.

    A group's client id depends only on its name, so each resolved group row
    decides its own bucket and the month's groups are read once.  An
    unresolved name is a new client when no record carries it, else a record
    with an empty id holds it.
    """
    spark = resolved.sparkSession
    names = registry.select(F.coalesce("name", F.lit("")).alias("_name")).distinct().withColumn("_has", F.lit(True))
    g = resolved.join(names, resolved["client"] == names["_name"], "left")
    known = F.col("client_id").isNotNull() & (F.col("client_id") != "")
    bucket = (F.when(~known & F.col("_has").isNull(), F.lit("new_client"))
              .when(~known, F.lit("empty_id"))
              .when(F.col("analyst_id").isNotNull(), F.lit("credited"))
              .otherwise(F.lit("unknown_analyst")))
    agg = g.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("_g"), F.sum("hours_dec").alias("_h"))
    names = spark.createDataFrame([(b,) for b in ("credited", "unknown_analyst", "empty_id", "new_client")],
                                  "bucket string")
    return names.join(agg, "bucket", "left").select(
        "bucket", F.coalesce("_g", F.lit(0)).cast("bigint").alias("groups"),
        hours_double(F.col("_h")).alias("hours"))


def approx_distinct_staff_per_client(t: Tables, cfg: JobConfig, as_of: date, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct staff per client in the period (HyperLogLog++)."""
    lo, hi = trailing_months(as_of, cfg.months)
    pairs = pair_rollup(t, counted_entries(t, lo, hi, [cfg.scenario], _COLS))
    return eligible_pairs(t, cfg, pairs).groupBy("client").agg(
        F.approx_count_distinct("staff_id", rsd).cast("bigint").alias("distinct_staff"))


def approx_hours_quantiles(entries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of single-entry hours per client."""
    v = entries.where(F.col("hours").isNotNull()).select("client", F.col("hours").cast("double").alias("h"))
    q = v.groupBy("client").agg(F.count(F.lit(1)).alias("n"),
                                F.percentile_approx("h", [0.5, 0.9], accuracy).alias("_q"))
    return q.select("client", F.col("n").cast("bigint"), F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
