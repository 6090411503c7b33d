"""The monthly job: trailing averages, contract hours and types upserted into the registry."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horaria.config import JobConfig
from horaria.operators.quality import validate_client_rules
from horaria.operators.registry import MonthlyUpsert, monthly_upsert
from horaria.operators.rollups import client_summary
from horaria.plans.state import State, StateError, StateStore
from horaria.session import checkpoint_root
from horaria.sources.tables import Tables


@dataclass
class MonthlyResult:
    summary: DataFrame
    upsert: MonthlyUpsert
    registry_before: DataFrame

    @property
    def registry(self) -> DataFrame:
        return self.upsert.registry


def monthly_refresh(t: Tables, cfg: JobConfig, as_of: date, registry: DataFrame | None = None) -> MonthlyResult:
    """Plan the monthly refresh lazily against ``registry`` (default: the table)."""
    before = t.registry if registry is None else registry
    summary = client_summary(t, cfg, as_of)
    return MonthlyResult(summary, monthly_upsert(summary, before, as_of), before)


def monthly_run_summary(result: MonthlyResult) -> DataFrame:
    """The counts the job reports, one row per metric."""
    spark = result.summary.sparkSession
    n_src = result.upsert.updates.agg(F.coalesce(F.sum("sources"), F.lit(0))).scalar()
    n_new = result.upsert.new_records.agg(F.count(F.lit(1))).scalar()
    n_reg = result.registry_before.agg(F.count(F.lit(1))).scalar()
    row = spark.range(1).select(n_src.alias("s"), n_new.alias("i"), n_reg.alias("r"))
    return row.selectExpr(
        "stack(5, 'source_clients', s, 'updates', s, 'inserts', i, 'registry_before', r, "
        "'registry_after', r + i) as (metric, value)").select("metric", F.col("value").cast("bigint"))


def check_rules(t: Tables) -> None:
    """Refuse to run when the client rules list a client twice."""
    dup = validate_client_rules(t.client_rules)
    if dup.limit(1).count() > 0:
        raise StateError("client rules list a client more than once; nothing was written")


def run_monthly(t: Tables, store: StateStore, as_of: date, cfg: JobConfig = JobConfig(), initial: State | None = None,
                attempts: int = 3) -> tuple[int, DataFrame]:
    """Run the monthly job against the store's latest version and publish a new one.

    With an empty store, ``initial`` (or the input tables) is the starting
    state.  Progress and snapshots are carried over unchanged.  If another run
    publishes first, this one starts again from its version.
    """
    check_rules(t)
    checkpoint_root(t.spark)
    summary = client_summary(t, cfg, as_of).checkpoint()

    def attempt(state: State) -> tuple[State, tuple[str, ...], dict[str, DataFrame], None]:
        result = MonthlyResult(summary, monthly_upsert(summary, state.registry, as_of), state.registry)
        after = State(result.registry, state.snapshots, state.progress)
        return after, ("registry",), {"run_summary": monthly_run_summary(result)}, None

    version, _ = store.update(attempt, initial or State(t.registry, t.month_snapshots, t.month_progress), attempts)
    return version, store.side_table("run_summary", version)
