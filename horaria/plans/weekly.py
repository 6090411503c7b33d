"""The weekly job: this month's hours per client id and analyst id, and onboarding."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horaria.config import JobConfig
from horaria.functions.dates import current_month, month_key
from horaria.operators import progress as P
from horaria.operators.eligibility import named_projects
from horaria.operators.rollups import groups_of_pairs, month_groups, month_pairs
from horaria.plans.monthly import check_rules
from horaria.plans.state import State, StateStore
from horaria.session import checkpoint_root
from horaria.sources.tables import Tables


@dataclass
class WeeklyResult:
    month: str
    groups: DataFrame          # client, initials, hours_dec, entries
    resolved: DataFrame        # groups with client_id and analyst_id
    unresolved: DataFrame      # client, has_record
    new_names: DataFrame       # client
    enriched: DataFrame        # client, contract_hours, client_type
    state_before: State
    as_of: date

    @property
    def progress_pairs(self) -> DataFrame:
        return P.progress_by_ids(self.resolved)

    @property
    def progress(self) -> DataFrame:
        """Stored progress after the run."""
        return P.replace_month(self.state_before.progress, self.month, self.progress_pairs)

    @property
    def snapshots(self) -> DataFrame:
        """The snapshot list after the run."""
        return P.stamp_snapshot(self.state_before.snapshots, self.month, self.as_of)

    @cached_property
    def new_records(self) -> DataFrame:
        """Appended registry rows.  Numbering them runs a job, so it waits until someone asks."""
        return P.weekly_new_records(self.state_before.registry, self.enriched, self.as_of)

    @property
    def state(self) -> State:
        """Registry, snapshots and progress after the run."""
        return State(self.state_before.registry.unionByName(self.new_records), self.snapshots, self.progress)


def weekly_groups(t: Tables, cfg: JobConfig, as_of: date) -> DataFrame:
    lo, hi = current_month(as_of)
    return month_groups(t, cfg, lo, hi)


def weekly_progress(t: Tables, cfg: JobConfig, as_of: date, state: State | None = None,
                    groups: DataFrame | None = None) -> WeeklyResult:
    """Plan the weekly job lazily.

    Ids are resolved against the registry as it was before the run, so names
    this run registers are credited only by the next run.
    """
    st = state or State(t.registry, t.month_snapshots, t.month_progress)
    month = month_key(as_of)
    g = groups if groups is not None else weekly_groups(t, cfg, as_of)
    resolved = P.resolve_groups(g, st.registry, t.analyst_map)
    unresolved = P.unresolved_clients(resolved, st.registry)
    new_names = P.new_client_names(unresolved)
    enriched = P.enrich_new_clients(new_names, named_projects(t, cfg), cfg)
    return WeeklyResult(month, g, resolved, unresolved, new_names, enriched, st, as_of)


def weekly_run_summary(result: WeeklyResult) -> DataFrame:
    """The counts the job reports, one row per metric.

    Every count but the registry's comes from one aggregation over the
    resolved groups, so the month's entries are read once.  A group's client
    id depends only on its name, so unresolved and new names follow from the
    group rows and the registry's names.
    """
    names = result.state_before.registry.select(F.coalesce("name", F.lit("")).alias("_name")).distinct()
    registry_names = names.agg(F.count(F.lit(1))).scalar()
    r = result.resolved.join(names.withColumn("_has", F.lit(True)), F.col("client") == F.col("_name"), "left")
    known = F.col("client_id").isNotNull() & (F.col("client_id") != "")
    mapped = F.col("analyst_id").isNotNull()
    counts = r.agg(
        F.count(F.lit(1)).alias("b"),
        F.count_distinct(F.when(known & mapped, F.struct("client_id", "analyst_id"))).alias("c"),
        F.count_distinct(F.when(~known, F.col("client"))).alias("d"),
        F.count_if(known & ~mapped).alias("e"),
        F.count_distinct(F.when(~known & F.col("_has").isNull(), F.col("client"))).alias("f"))
    return counts.select(registry_names.alias("a"), "b", "c", "d", "e", "f").selectExpr(
        "stack(6, 'registry_names', a, 'groups', b, 'progress_pairs', c, 'unresolved_names', d, "
        "'unknown_analyst_groups', e, 'inserts', f) as (metric, value)").select(
        "metric", F.col("value").cast("bigint"))


def run_weekly(t: Tables, store: StateStore, as_of: date, cfg: JobConfig = JobConfig(), initial: State | None = None,
               attempts: int = 3, groups: DataFrame | None = None, batch: str | None = None) -> tuple[int, WeeklyResult]:
    """Run the weekly job against the store's latest version and publish a new one.

    The month's groups are written out once, and everything the run stores follows from them.  If another run publishes
    first, this one starts again from its version.  A stream passes the ``groups`` it has summed and the name of its ``batch``.
    """
    check_rules(t)
    checkpoint_root(t.spark)
    groups = (weekly_groups(t, cfg, as_of) if groups is None else groups).checkpoint()

    def attempt(state: State) -> tuple[State, tuple[str, ...], dict[str, DataFrame], WeeklyResult]:
        result = weekly_progress(t, cfg, as_of, state, groups)
        side = {"unknown_analysts": P.unknown_analysts(result.resolved), "run_summary": weekly_run_summary(result),
                "groups": groups, "credited": P.credited_clients(result.resolved)}
        return result.state, ("registry", "snapshots", "progress"), side, result

    return store.update(attempt, initial or State(t.registry, t.month_snapshots, t.month_progress), attempts, batch)


def run_weekly_aliased(t: Tables, store: StateStore, as_of: date, cfg: JobConfig = JobConfig()) -> DataFrame:
    """Run the weekly job with client aliases resolved, and set what it stored beside what a plain run would have.

    ``hours`` are those of the stored run, ``plain_hours`` those of the plain one, null where a run lacks the row.
    ``gained_hours`` is negative where a client rule now binds a variant's hours, or they moved to another id. Both runs
    follow from the same sums per project and staff member, so the entries are read once.
    """
    checkpoint_root(t.spark)
    pairs = month_pairs(t, cfg, *current_month(as_of)).checkpoint()
    aliased, plain = (replace(cfg, resolve_aliases=on) for on in (True, False))
    version, result = run_weekly(t, store, as_of, aliased, groups=groups_of_pairs(t, aliased, pairs))
    without = weekly_progress(t, plain, as_of, result.state_before, groups_of_pairs(t, plain, pairs)).progress
    keys = ["month", "client_id", "analyst_id"]
    both = store.read(version).progress.join(without.withColumnRenamed("hours", "plain_hours"), keys, "full_outer")
    gained = F.coalesce("hours", F.lit(0.0)) - F.coalesce("plain_hours", F.lit(0.0))
    return both.select(*keys, "hours", "plain_hours", F.round(gained, 2).alias("gained_hours"))
