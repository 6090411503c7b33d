"""Named queries: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is the folder holding the input tables as ``<name>.parquet``.  Queries
that depend on a run date use :data:`horaria.config.DEFAULT_AS_OF`; the jobs
themselves (``horaria.plans``) take the run date as an argument.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from horaria.config import DEFAULT_AS_OF, JobConfig
from horaria.functions.dates import trailing_months
from horaria.operators import changes as L
from horaria.operators import eligibility as E
from horaria.operators import history as H
from horaria.operators import progress as P
from horaria.operators import quality as Q
from horaria.operators import registry as R
from horaria.operators import repair as X
from horaria.operators import rollups as U
from horaria.operators.aliases import alias_closure as _alias_closure
from horaria.operators.contracts import contract_burn_down as _burn_down
from horaria.operators.requests import link_requests
from horaria.operators.terms import hours_by_terms
from horaria.operators.timesheets import missing_timesheets as _missing_timesheets
from horaria.plans import documents as D
from horaria.plans.monthly import monthly_refresh as _monthly, monthly_run_summary as _monthly_summary, run_monthly
from horaria.plans.restatement import SumStore
from horaria.plans.state import StaleStateError, State, StateStore
from horaria.plans.weekly import (
    run_weekly, run_weekly_aliased, weekly_groups, weekly_progress as _weekly, weekly_run_summary as _weekly_summary)
from horaria.schemas import REGISTRY_COLUMNS
from horaria.sources import state_docs as S
from horaria.sources.ingest import ingest_time_entries as _ingest
from horaria.sources.tables import Tables, load_tables
from horaria.session import scratch_path

CFG = JobConfig()
AS_OF: date = DEFAULT_AS_OF
BOTH_DUE = date(2026, 6, 1)  # a Monday and the first of a month
HISTORY_FIRST, HISTORY_LAST = "202401", "202607"
FIRST_RUN, LAST_RUN = date(2024, 1, 1), date(2026, 6, 29)  # Mondays


def _t(spark: SparkSession, root: str) -> Tables:
    return load_tables(spark, root)


# Eligibility -----------------------------------------------------------------

def period_entries(spark, root):
    lo, hi = trailing_months(AS_OF, CFG.months)
    return E.period_entries(_t(spark, root).time_entries, lo, hi)


def logged_hours_entries(spark, root):
    return E.logged_hours_entries(_t(spark, root).time_entries, CFG.scenario)


def roster_staff(spark, root):
    t = _t(spark, root)
    return E.roster_staff(t.staff, t.roster)


def counted_status_projects(spark, root):
    return E.counted_status_projects(_t(spark, root).projects, CFG.statuses)


def rule_eligible_projects(spark, root):
    t = _t(spark, root)
    return E.rule_eligible_projects(t.projects, t.client_rules)


def entries_with_projects(spark, root):
    t = _t(spark, root)
    return E.entries_with_projects(t.time_entries, t.projects)


def entries_with_staff(spark, root):
    t = _t(spark, root)
    return E.entries_with_staff(t.time_entries, t.staff)


def alias_closure(spark, root):
    return _alias_closure(_t(spark, root).client_aliases)


def alias_resolved_projects(spark, root):
    t = _t(spark, root)
    return E.alias_resolved_projects(t.projects, _alias_closure(t.client_aliases))


def eligible_entries(spark, root):
    lo, hi = trailing_months(AS_OF, CFG.months)
    return E.eligible_entries(_t(spark, root), CFG, lo, hi)


# Rollups ---------------------------------------------------------------------

def client_summary(spark, root):
    return U.client_summary(_t(spark, root), CFG, AS_OF)


def hours_by_client(spark, root):
    return U.hours_by_client(_t(spark, root), CFG, AS_OF)


def hours_by_client_analyst(spark, root):
    return U.hours_by_client_analyst(_t(spark, root), CFG, AS_OF)


def contract_profile(spark, root):
    return U.contract_profile(_t(spark, root).projects, CFG)


def preview_summary(spark, root):
    return U.preview_summary(client_summary(spark, root))


def classify_projects(spark, root):
    return U.classify_projects(_t(spark, root).projects)


def contract_utilization(spark, root):
    return U.contract_utilization(client_summary(spark, root))


def future_dated_hours(spark, root):
    return U.future_dated_hours(_t(spark, root), CFG, AS_OF)


# Monthly job -----------------------------------------------------------------

def _monthly_result(spark, root):
    return _monthly(_t(spark, root), CFG, AS_OF)


def _new_store(spark) -> StateStore:
    return StateStore(spark, scratch_path(spark, "state"))


def monthly_refresh(spark, root):
    """The registry that the job stored."""
    store = _new_store(spark)
    run_monthly(_t(spark, root), store, AS_OF, CFG)
    return store.read().registry


def monthly_refresh_rerun(spark, root):
    store = _new_store(spark)
    for _ in range(2):
        run_monthly(_t(spark, root), store, AS_OF, CFG)
    return store.read().registry


def registry_rebuild(spark, root):
    """The rebuilt registry, stored as the first version of a new store without progress."""
    t = _t(spark, root)
    store = _new_store(spark)
    rebuilt = X.rebuild_registry(H.trailing_average_backfill(t, CFG, HISTORY_FIRST, HISTORY_LAST))
    store.write(State(rebuilt, t.month_snapshots.limit(0), t.month_progress.limit(0)))
    return store.read().registry


def monthly_document_run(spark, root):
    t = _t(spark, root)
    return D.run_monthly_document(t, t.state_docs, AS_OF, scratch_path(spark, "monthly-document"), CFG)


def same_day_runs(spark, root):
    """Both jobs from one stored state on a day when both are due; the one that publishes second starts again."""
    t = _t(spark, root)
    store = _new_store(spark)
    start = store.write(State(t.registry, t.month_snapshots, t.month_progress))
    planned = _weekly(t, CFG, BOTH_DUE, store.read(start))
    after_monthly, _ = run_monthly(t, store, BOTH_DUE, CFG)
    try:
        store.write(planned.state, based_on=start)
    except StaleStateError:
        run_weekly(t, store, BOTH_DUE, CFG)
    before, monthly = (store.read(version).registry.select("pos", F.lit(True).alias(name))
                       for version, name in ((start, "_before"), (after_monthly, "_monthly")))
    by = F.when(F.col("_before"), None).when(F.col("_monthly"), "monthly").otherwise("weekly")
    return store.read().registry.join(before, "pos", "left").join(monthly, "pos", "left").select(
        *REGISTRY_COLUMNS, by.alias("created_by"))


def match_registry_trimmed(spark, root):
    t = _t(spark, root)
    return R.match_registry_trimmed(U.client_summary(t, CFG, AS_OF), t.registry)


def max_client_number_strict(spark, root):
    return R.max_client_number_strict(_t(spark, root).registry)


def max_client_number_digits(spark, root):
    return R.max_client_number_digits(_t(spark, root).registry)


def registry_id_numbers(spark, root):
    return R.registry_id_numbers(_t(spark, root).registry)


def monthly_new_records(spark, root):
    return _monthly_result(spark, root).upsert.new_records.select("pos", "id", "name")


def colliding_client_names(spark, root):
    return R.colliding_client_names(_monthly_result(spark, root).upsert.updates)


def registry_changes(spark, root):
    res = _monthly_result(spark, root)
    return R.registry_changes(res.registry_before, res.registry)


def stale_registry_averages(spark, root):
    res = _monthly_result(spark, root)
    return R.stale_registry_averages(res.registry_before, res.upsert.matches)


def monthly_run_summary(spark, root):
    return _monthly_summary(_monthly_result(spark, root))


def registry_quality_report(spark, root):
    return R.registry_quality_report(_t(spark, root).registry)


# Weekly job ------------------------------------------------------------------

def _weekly_result(spark, root):
    return _weekly(_t(spark, root), CFG, AS_OF)


def weekly_progress(spark, root):
    """The progress that the job stored."""
    store = _new_store(spark)
    run_weekly(_t(spark, root), store, AS_OF, CFG)
    return store.read().progress


def weekly_progress_rerun(spark, root):
    store = _new_store(spark)
    for _ in range(2):
        run_weekly(_t(spark, root), store, AS_OF, CFG)
    return store.read().progress


def weekly_progress_aliased(spark, root):
    return run_weekly_aliased(_t(spark, root), _new_store(spark), AS_OF, CFG)


def weekly_document_run(spark, root):
    t = _t(spark, root)
    return D.run_weekly_document(t, t.state_docs, AS_OF, scratch_path(spark, "weekly-document"), CFG)


def weekly_onboarding(spark, root):
    return _weekly_result(spark, root).state.registry


def weekly_snapshot_dates(spark, root):
    return _weekly_result(spark, root).snapshots


def weekly_new_records(spark, root):
    return _weekly_result(spark, root).new_records.select("pos", "id", "name", "type", "contract_hrs")


def match_registry_exact(spark, root):
    t = _t(spark, root)
    return P.match_registry_exact(weekly_groups(t, CFG, AS_OF), t.registry)


def map_analysts(spark, root):
    t = _t(spark, root)
    return P.map_analysts(weekly_groups(t, CFG, AS_OF), t.analyst_map)


def resolved_weekly_groups(spark, root):
    return P.resolved_weekly_groups(_weekly_result(spark, root).resolved)


def unresolved_clients(spark, root):
    return _weekly_result(spark, root).unresolved


def unknown_analysts(spark, root):
    return P.unknown_analysts(_weekly_result(spark, root).resolved)


def new_client_names(spark, root):
    return _weekly_result(spark, root).new_names


def enrich_new_clients(spark, root):
    return _weekly_result(spark, root).enriched


def projects_for_new_clients(spark, root):
    res = _weekly_result(spark, root)
    return P.projects_for_clients(_t(spark, root).projects, res.new_names, CFG)


def progress_by_ids(spark, root):
    return _weekly_result(spark, root).progress_pairs


def weekly_run_summary(spark, root):
    return _weekly_summary(_weekly_result(spark, root))


def hours_reconciliation(spark, root):
    res = _weekly_result(spark, root)
    return H.hours_reconciliation(res.resolved, res.state_before.registry)


def month_progress_maps(spark, root):
    t = _t(spark, root)
    return P.month_progress_maps(t.month_progress, t.month_snapshots)


# History and audits ----------------------------------------------------------

def monthly_hours_history(spark, root):
    return H.monthly_hours_history(_t(spark, root), CFG)


def analyst_monthly_hours(spark, root):
    return H.analyst_monthly_hours(_t(spark, root), CFG)


def forecast_vs_actual(spark, root):
    return H.forecast_vs_actual(_t(spark, root), CFG)


def staff_hours_off_roster(spark, root):
    return H.staff_hours_off_roster(_t(spark, root), CFG, AS_OF)


def rule_excluded_hours(spark, root):
    return H.rule_excluded_hours(_t(spark, root), CFG, AS_OF)


def late_entries(spark, root):
    return H.late_entries(_t(spark, root), CFG)


def trailing_average_backfill(spark, root):
    return H.trailing_average_backfill(_t(spark, root), CFG, HISTORY_FIRST, HISTORY_LAST)


def monthly_progress_backfill(spark, root):
    return H.monthly_progress_backfill(_t(spark, root), CFG, HISTORY_FIRST, HISTORY_LAST)


def weekly_run_history(spark, root):
    return H.weekly_run_history(_t(spark, root), CFG, FIRST_RUN, LAST_RUN)


def snapshot_drift(spark, root):
    t = _t(spark, root)
    return H.snapshot_drift(t, H.monthly_progress_backfill(t, CFG, HISTORY_FIRST, HISTORY_LAST))


def approx_distinct_staff_per_client(spark, root):
    return H.approx_distinct_staff_per_client(_t(spark, root), CFG, AS_OF)


def approx_hours_quantiles(spark, root):
    lo, hi = trailing_months(AS_OF, CFG.months)
    return H.approx_hours_quantiles(E.eligible_entries(_t(spark, root), CFG, lo, hi))


# Quality and curation --------------------------------------------------------

def merge_duplicate_clients(spark, root):
    """Stored progress after the repair, which is published with the registry and the list of removed records."""
    t = _t(spark, root)
    store = _new_store(spark)
    merged = X.merge_duplicate_clients(t.registry, _alias_closure(t.client_aliases), t.month_progress)
    store.write(State(merged.registry, t.month_snapshots, merged.progress), side={"removed_records": merged.removed})
    return store.read().progress


def registry_version_diff(spark, root):
    return S.version_differences(_t(spark, root).state_docs)


def apply_entry_changes(spark, root):
    """Entries as they are now, from a stored ledger that takes further deliveries."""
    t = _t(spark, root)
    path = scratch_path(spark, "entry-ledger")
    L.latest_rows(L.as_ledger(t.time_entries), t.entry_changes).write.parquet(path)
    return L.current_entries(spark.read.parquet(path))


def restated_month_progress(spark, root):
    """Month sums before and after the changes, which are taken in two steps of half the deliveries each."""
    t = _t(spark, root)
    sums = SumStore(t, scratch_path(spark, "month-sums"), CFG, HISTORY_FIRST, HISTORY_LAST)
    state = start = sums.start()
    first, last = t.entry_changes.agg(F.min("delivery_id"), F.max("delivery_id")).first()
    after = None
    for until in sorted({(first + last) // 2, last}) if last is not None else []:
        state, after = sums.take(state, t.entry_changes, after, until), until
    return L.restated_progress(start.sums, state.sums)


def link_project_requests(spark, root):
    t = _t(spark, root)
    return link_requests(t.project_requests, t.registry)


def contract_burn_down(spark, root):
    return _burn_down(_t(spark, root), CFG, AS_OF)


def hours_by_terms_in_force(spark, root):
    return hours_by_terms(_t(spark, root), CFG)


def missing_timesheets(spark, root):
    return _missing_timesheets(_t(spark, root), CFG, AS_OF)


def validate_client_rules(spark, root):
    return Q.validate_client_rules(_t(spark, root).client_rules)


def duplicate_entries(spark, root):
    return Q.duplicate_entries(_t(spark, root).time_entries)


def quarantine_time_entries(spark, root):
    t = _t(spark, root)
    out = scratch_path(spark, "quarantine")
    labelled = Q.label_time_entries(t.time_entries, t.projects, t.staff).checkpoint()
    Q.write_quarantine(labelled, f"{out}/clean", f"{out}/quarantine")
    return labelled


def client_name_variants(spark, root):
    return Q.client_name_variants(_t(spark, root).projects)


def unmatched_project_clients(spark, root):
    t = _t(spark, root)
    return Q.unmatched_project_clients(t.projects, t.registry)


# State documents and loads ---------------------------------------------------

def import_state_docs(spark, root):
    return S.import_state_docs(_t(spark, root).state_docs)


def import_progress_docs(spark, root):
    return S.import_progress_docs(_t(spark, root).state_docs)


def validate_state_docs(spark, root):
    return S.validate_state_docs(_t(spark, root).state_docs)


def export_state_doc(spark, root):
    t = _t(spark, root)
    return S.export_state_doc(t.registry, t.month_snapshots, t.month_progress)


def ingest_time_entries(spark, root):
    return _ingest(spark, f"{root.rstrip('/')}/time_entries.parquet", scratch_path(spark, "time_entries"))


# Streaming -------------------------------------------------------------------

def _stream_folder(spark, name):
    from horaria.session import scratch_path
    base = scratch_path(spark, name)
    return f"{base}/checkpoint", f"{base}/result"


def streaming_month_progress(spark, root):
    from horaria.streaming import jobs as J
    t = _t(spark, root)
    ck, out = _stream_folder(spark, "stream-progress")
    stream = J.entry_stream(spark, f"{root}/time_entries.parque[t]")
    run = J.start_complete(J.month_progress_stream(stream, t, CFG, AS_OF), ck, out)
    return J.run_to_end(run, spark).select("client_id", "analyst_id", "hours")


def continuous_weekly_job(spark, root):
    """What the last run credited, with the clients that are not in the registry the job began with."""
    from horaria.streaming import jobs as J
    from horaria.streaming.weekly import WeeklyStream
    t = _t(spark, root)
    store = _new_store(spark)
    start = store.write(State(t.registry, t.month_snapshots, t.month_progress))
    job = WeeklyStream(t, store, AS_OF, scratch_path(spark, "stream-weekly"), CFG)
    job.run_available(J.entry_stream(spark, f"{root}/time_entries.parque[t]"))
    last = job.settle()
    before = store.read(start).registry.select(F.coalesce("name", F.lit("")).alias("_name")).distinct()
    return store.side_table("credited", last).join(before, F.col("client") == F.col("_name"), "left").select(
        "client", "analyst_id", "client_id", F.col("_name").isNull().alias("is_new"), "hours")


def streaming_entry_dedup(spark, root):
    from horaria.schemas import TIME_ENTRIES
    from horaria.streaming import jobs as J
    ck, out = _stream_folder(spark, "stream-dedup")
    run = J.start_dedup(J.entry_stream(spark, f"{root}/time_entries.parque[t]"), ck, out)
    return J.run_to_end(run, spark, TIME_ENTRIES)


def streaming_late_entries(spark, root):
    from horaria.streaming import jobs as J
    t = _t(spark, root)
    ck, out = _stream_folder(spark, "stream-late")
    stream = J.entry_stream(spark, f"{root}/time_entries.parque[t]")
    run = J.start_complete(J.late_entries_stream(stream, t, CFG), ck, out)
    return J.run_to_end(run, spark).select("month", "client", "late_entries", "late_hours")


# Models ----------------------------------------------------------------------

def client_type_model(spark, root):
    from horaria.operators.model import client_type_model as _model
    return _model(_t(spark, root), CFG)


def hours_forecast(spark, root):
    from horaria.operators.model import hours_forecast as _forecast
    return _forecast(_t(spark, root), CFG, AS_OF)
