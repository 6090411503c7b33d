"""Per-client rollups the two jobs and their reports read."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horaria.config import JobConfig
from horaria.functions.classify import classify_client
from horaria.functions.dates import current_month, date_key, trailing_months
from horaria.functions.numbers import hours_double, monthly_average
from horaria.operators.eligibility import (
    collated, counted_entries, counted_status_projects, eligible_pairs, pair_rollup)
from horaria.sources.tables import Tables


def _profile(df: DataFrame, collation: str | None = None) -> list:
    """Independent maxima of contract hours, kind and modality."""
    def top(c):
        return F.max(collated(F.col(c), collation)).cast("string") if collation else F.max(c)
    return [
        F.nullif(F.max("contract_hours"), F.lit(0)).cast("double").alias("contract_hours"),
        F.coalesce(top("kind"), F.lit("")).alias("kind"),
        F.coalesce(top("modality"), F.lit("")).alias("modality"),
    ]


def group_by_client(df: DataFrame, keys, collation: str | None, *aggs):
    """Group by keys and client; under a collation, spell each group by its binary smallest name."""
    if not collation:
        return df.groupBy(*keys, "client").agg(*aggs)
    g = df.groupBy(*keys, collated(F.col("client"), collation).alias("_client_key"))
    return g.agg(F.min("client").alias("client"), *aggs).drop("_client_key")


def summarize_clients(pairs: DataFrame, months: int = 3, keys=(), collation: str | None = None) -> DataFrame:
    """Total, contract hours, kind, modality, average and type per client (and keys)."""
    agg = group_by_client(pairs, keys, collation, F.sum("hours").alias("_total"), *_profile(pairs, collation))
    return agg.select(
        *keys, "client",
        hours_double(F.col("_total")).alias("total_hours"),
        "contract_hours", "kind", "modality",
        monthly_average(hours_double(F.col("_total")), months).alias("avg_hours"),
        classify_client(F.col("kind"), F.col("modality")).alias("client_type"),
    )


def client_summary(t: Tables, cfg: JobConfig, as_of: date) -> DataFrame:
    """Each client's logged hours over the trailing window and what the monthly job writes."""
    lo, hi = trailing_months(as_of, cfg.months)
    pairs = pair_rollup(t, counted_entries(t, lo, hi, [cfg.scenario], ["project_id", "staff_id", "hours"], cfg.collation))
    return summarize_clients(eligible_pairs(t, cfg, pairs), cfg.months, collation=cfg.collation)


def hours_by_client(t: Tables, cfg: JobConfig, as_of: date) -> DataFrame:
    """The simpler documented rollup: period, scenario and status only.

    No staff, roster or client-rule condition; NULL clients form their own row.
    """
    lo, hi = trailing_months(as_of, cfg.months)
    e = counted_entries(t, lo, hi, [cfg.scenario], ["project_id", "hours"])
    per_project = e.groupBy("project_id").agg(F.sum("hours").alias("hours"))
    p = counted_status_projects(t.projects, cfg.statuses).select("project_id", "client")
    return (per_project.join(p, "project_id", "inner").groupBy("client")
            .agg(hours_double(F.sum("hours")).alias("total_hours")))


def month_groups(t: Tables, cfg: JobConfig, lo: int, hi: int) -> DataFrame:
    """Hours per exact (client, initials) for a date-key range, with entry counts."""
    return groups_of_pairs(t, cfg, month_pairs(t, cfg, lo, hi))


def month_pairs(t: Tables, cfg: JobConfig, lo: int, hi: int) -> DataFrame:
    """Logged hours per project and staff member for a date-key range, before any rule."""
    return pair_rollup(
        t, counted_entries(t, lo, hi, [cfg.scenario], ["project_id", "staff_id", "hours"], cfg.collation))


def groups_of_pairs(t: Tables, cfg: JobConfig, pairs: DataFrame) -> DataFrame:
    """Hours per exact (client, initials) from sums per project and staff member."""
    g = eligible_pairs(t, cfg, pairs)
    sums = [F.sum("hours").alias("hours_dec"), F.sum("entries").alias("entries")]
    if not cfg.collation:
        return g.groupBy("client", "initials").agg(*sums)
    # Under a collation each client and each initials value is spelled by its
    # binary smallest form over all its rows, so a name reads the same in every group.
    g = g.select("*", *[collated(F.col(c), cfg.collation).alias(f"_{c}_key") for c in ("client", "initials")])
    per = g.groupBy("_client_key", "_initials_key").agg(*sums)
    for c in ("client", "initials"):
        spelling = g.groupBy(f"_{c}_key").agg(F.min(c).alias(c))
        per = per.join(spelling, f"_{c}_key", "inner")
    return per.select("client", "initials", "hours_dec", "entries")


def hours_by_client_analyst(t: Tables, cfg: JobConfig, as_of: date) -> DataFrame:
    """This month's hours per client and staff initials: the weekly job's first rollup."""
    lo, hi = current_month(as_of)
    g = month_groups(t, cfg, lo, hi)
    return g.select("client", "initials", hours_double(F.col("hours_dec")).alias("hours"))


def future_dated_hours(t: Tables, cfg: JobConfig, as_of: date) -> DataFrame:
    """Hours dated after the run day but inside its month, which the weekly job counts."""
    _, hi = current_month(as_of)
    lo = date_key(as_of + timedelta(days=1))
    if lo > hi:
        lo = hi + 1
    pairs = pair_rollup(t, counted_entries(t, lo, hi, [cfg.scenario], ["project_id", "staff_id", "hours"]))
    return eligible_pairs(t, cfg, pairs).groupBy("client").agg(
        hours_double(F.sum("hours")).alias("hours"), F.sum("entries").cast("bigint").alias("entries"))


def contract_profile(projects: DataFrame, cfg: JobConfig) -> DataFrame:
    """Contract hours, kind, modality and type over all of a client's counted projects."""
    p = counted_status_projects(projects, cfg.statuses).where(F.col("client").isNotNull())
    agg = p.groupBy("client").agg(*_profile(p))
    return agg.select("client", "contract_hours", "kind", "modality",
                      classify_client(F.col("kind"), F.col("modality")).alias("client_type"))


def preview_summary(summary: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` summary rows by client, the sample the monthly job prints."""
    return summary.orderBy("client").limit(n).select("client", "total_hours", "contract_hours")


def classify_projects(projects: DataFrame) -> DataFrame:
    """Each project's own inferred type, with the normalised inputs."""
    from horaria.functions.text import normalize_text
    return projects.select(
        "project_id", "client",
        normalize_text(F.col("kind"), lower=True).alias("kind_norm"),
        normalize_text(F.col("modality"), lower=True).alias("modality_norm"),
        classify_client(F.col("kind"), F.col("modality")).alias("project_type"),
    )


def contract_utilization(summary: DataFrame) -> DataFrame:
    """Monthly average against contract hours, flagging clients above contract."""
    return summary.where(F.col("contract_hours").isNotNull()).select(
        "client", "client_type", "avg_hours", "contract_hours",
        (F.col("avg_hours") / F.col("contract_hours")).alias("utilization"),
        (F.col("avg_hours") > F.col("contract_hours")).alias("over_contract"),
    )
