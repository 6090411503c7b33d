"""Which time entries count: period, scenario, roster, project status and client rules.

Every comparison is exact on code points, as in the source database with a
binary collation: case, padding, accents and Unicode composition all matter.

Deduplication is by ``entry_id`` (copies of an entry are identical rows) and
runs after the row filters, so only the rows that can count are shuffled.  The
shuffle is hashed on ``entry_id``, which spreads evenly even when one project
carries a large share of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from horaria.config import JobConfig
from horaria.schemas import ENTRY_COLUMNS, PROJECT_COLUMNS
from horaria.sources.tables import Tables

TASK_ENTRIES = 500_000  # that a task holds in memory at once


def collated(col: Column, collation: str | None) -> Column:
    """A string column compared under ``collation``, or as is when None."""
    return F.collate(col, collation) if collation else col


def period_entries(entries: DataFrame, lo: int, hi: int) -> DataFrame:
    """Entries whose integer date key lies in ``[lo, hi]``; NULL keys are out."""
    return entries.where(F.col("date_key").between(lo, hi))


def logged_hours_entries(entries: DataFrame, scenario: str, collation: str | None = None) -> DataFrame:
    """Entries of exactly one scenario, by default booked (worked) hours."""
    return entries.where(collated(F.col("scenario"), collation) == scenario)


def roster_staff(staff: DataFrame, roster: DataFrame, collation: str | None = None) -> DataFrame:
    """Staff whose initials equal a roster value exactly.  NULL never matches."""
    if collation:
        r = roster.select(F.col("initials").alias("_roster"))
        cond = collated(staff["initials"], collation) == collated(r["_roster"], collation)
        return staff.join(r, cond, "left_semi").select("staff_id", "initials", "team")
    return staff.join(roster.select("initials"), "initials", "left_semi").select("staff_id", "initials", "team")


def counted_status_projects(projects: DataFrame, statuses: Sequence[str], collation: str | None = None) -> DataFrame:
    """Projects whose status is one of ``statuses`` (running and closed by default)."""
    return projects.where(collated(F.col("status"), collation).isin(list(statuses)))


def rule_passes(project_name: Column, status: Column, rule_client: Column,
                project_contains: Column, required_status: Column, collation: str | None = None) -> Column:
    """Unlisted clients pass; a listed client needs its name text or its status."""
    name, text = collated(project_name, collation), collated(project_contains, collation)
    by_name = project_contains.isNotNull() & F.coalesce(F.contains(name, text), F.lit(False))
    by_status = required_status.isNotNull() & F.coalesce(
        collated(status, collation) == collated(required_status, collation), F.lit(False))
    return rule_client.isNull() | by_name | by_status


def _with_rules(projects: DataFrame, rules: DataFrame, collation: str | None = None) -> DataFrame:
    r = rules.select(F.col("client").alias("_rule_client"), "project_contains", "required_status")
    cond = collated(projects["client"], collation) == collated(r["_rule_client"], collation)
    return projects.join(r, cond, "left")


def _rule_args(collation):
    return (F.col("project_name"), F.col("status"), F.col("_rule_client"), F.col("project_contains"),
            F.col("required_status"), collation)


def rule_eligible_projects(projects: DataFrame, rules: DataFrame, collation: str | None = None) -> DataFrame:
    """Projects with a non-NULL client that pass the per-client exception rules."""
    j = _with_rules(projects, rules, collation)
    keep = F.col("client").isNotNull() & rule_passes(*_rule_args(collation))
    return j.where(keep).select(*PROJECT_COLUMNS)


def rule_failing_projects(projects: DataFrame, rules: DataFrame, collation: str | None = None) -> DataFrame:
    """Projects of a listed client that fail that client's rule."""
    j = _with_rules(projects, rules, collation)
    fails = F.col("_rule_client").isNotNull() & ~rule_passes(*_rule_args(collation))
    return j.where(fails).select(*PROJECT_COLUMNS)


def alias_resolved_projects(projects: DataFrame, closure: DataFrame) -> DataFrame:
    """Projects with aliased client spellings replaced by their final canonical name."""
    c = closure.select(F.col("client").alias("_alias"), F.col("canonical_final"))
    j = projects.join(c, projects["client"] == c["_alias"], "left")
    return j.select(*[F.coalesce("canonical_final", "client").alias("client") if n == "client" else F.col(n)
                      for n in PROJECT_COLUMNS])


def entries_with_projects(entries: DataFrame, projects: DataFrame) -> DataFrame:
    """Entries with their project's attributes; unknown projects drop out."""
    p = projects.select(*PROJECT_COLUMNS)
    return entries.join(p, "project_id", "inner").select(*ENTRY_COLUMNS, *PROJECT_COLUMNS[1:])


def entries_with_staff(entries: DataFrame, staff: DataFrame) -> DataFrame:
    """Entries with the initials and team of who logged them; unknown staff drop out."""
    return entries.join(staff.select("staff_id", "initials", "team"), "staff_id", "inner").select(
        *ENTRY_COLUMNS, "initials", "team")


def named_projects(t: Tables, cfg: JobConfig) -> DataFrame:
    """Projects under the client names that the jobs use: as they are, or with aliases resolved."""
    if not cfg.resolve_aliases:
        return t.projects
    from horaria.operators.aliases import alias_closure
    return alias_resolved_projects(t.projects, alias_closure(t.client_aliases))


def job_projects(t: Tables, cfg: JobConfig) -> DataFrame:
    """Projects as the jobs see them: optionally alias-resolved, then status-filtered."""
    return counted_status_projects(named_projects(t, cfg), cfg.statuses, cfg.collation)


def eligible_projects(t: Tables, cfg: JobConfig) -> DataFrame:
    """Projects whose hours count: counted status and passing the client rules."""
    return rule_eligible_projects(job_projects(t, cfg), t.client_rules, cfg.collation)


def entry_partitions(t: Tables) -> int:
    """Partitions for work that keeps a row for nearly every entry in memory: the session's, or more for a longer history."""
    session = int(t.spark.conf.get("spark.sql.shuffle.partitions"))
    return max(session, ceil(t.count("time_entries") / TASK_ENTRIES))


def dealt(t: Tables, sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows that are nearly as many as the entries, dealt out by ``keys`` if they are too many for one task.

    The number of partitions is stated even where the session has enough of them, as adaptive execution would merge those.
    """
    many = t.count("time_entries") > TASK_ENTRIES
    return sums.repartition(entry_partitions(t), *keys) if many else sums


def one_per_entry(t: Tables, entries: DataFrame) -> DataFrame:
    """One row per ``entry_id``.

    Nearly every entry is the only one of its id, so a task keeps all its rows in memory to find the copies.  The number of
    partitions is therefore stated: adaptive execution would merge them up to a size on disk that takes over ten times as
    much memory here.
    """
    return entries.repartition(entry_partitions(t), "entry_id").dropDuplicates(["entry_id"])


def counted_entries(t: Tables, lo: int | None = None, hi: int | None = None,
                    scenarios: Sequence[str] | None = None, columns: Sequence[str] = ENTRY_COLUMNS,
                    collation: str | None = None) -> DataFrame:
    """Entries in a date-key range and scenario set, one row per ``entry_id``.

    With no range, every non-NULL date key is kept.
    """
    e = t.time_entries
    e = e.where(F.col("date_key").isNotNull()) if lo is None else period_entries(e, lo, hi)
    if scenarios is not None:
        e = e.where(collated(F.col("scenario"), collation).isin(list(scenarios)))
    cols = list(dict.fromkeys(["entry_id", *columns]))
    return one_per_entry(t, e.select(*cols))


def eligible_entries(t: Tables, cfg: JobConfig, lo: int | None, hi: int | None) -> DataFrame:
    """Entry rows whose hours count for a job, with project attributes and initials."""
    e = counted_entries(t, lo, hi, [cfg.scenario], collation=cfg.collation)
    p = eligible_projects(t, cfg)
    s = roster_staff(t.staff, t.roster, cfg.collation).select("staff_id", "initials")
    return (e.join(p, "project_id", "inner").join(s, "staff_id", "inner")
            .select(*ENTRY_COLUMNS, *PROJECT_COLUMNS[1:], "initials"))


def pair_rollup(t: Tables, entries: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Hours and entry counts per (project, staff, keys) before any dimension join.

    Deduplicated entries collapse to one row per pair here, so the joins that
    follow see a few rows per project instead of every booking, and a project
    holding a large share of the rows costs no more than any other.  With
    months or days among the keys, most entries are the only one of their pair.
    """
    if keys:
        entries = dealt(t, entries, ["project_id", "staff_id", *keys])
    return entries.groupBy("project_id", "staff_id", *keys).agg(
        F.sum("hours").alias("hours"), F.count(F.lit(1)).alias("entries"))


def eligible_pairs(t: Tables, cfg: JobConfig, pairs: DataFrame, roster_only: bool = True) -> DataFrame:
    """Pre-aggregated pairs joined to eligible projects and (roster) staff."""
    p = eligible_projects(t, cfg)
    s = (roster_staff(t.staff, t.roster, cfg.collation) if roster_only else t.staff).select("staff_id", "initials")
    return dealt(t, pairs, ["project_id"]).join(p, "project_id", "inner").join(s, "staff_id", "inner")
