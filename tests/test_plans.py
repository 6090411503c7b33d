"""Physical plans stay inside the JVM and prune the scan."""

import pytest

from compare import data_root
from horaria import catalog

HEADLINE = ["client_summary", "monthly_refresh", "weekly_progress", "weekly_onboarding", "trailing_average_backfill",
            "monthly_progress_backfill", "late_entries", "hours_reconciliation"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", HEADLINE)
def test_no_python_and_no_cartesian(spark, name):
    plan = _plan(getattr(catalog, name)(spark, data_root("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_period_filter_reaches_scan(spark):
    plan = _plan(catalog.client_summary(spark, data_root("sf0.001")))
    assert "PushedFilters: [IsNotNull(date_key), IsNotNull(scenario), GreaterThanOrEqual(date_key,20260201)" in plan
    assert "logged_at" not in plan.split("ReadSchema")[1].split("\n")[0]


@pytest.mark.parametrize("name", ["trailing_average_backfill", "monthly_progress_backfill", "snapshot_drift"])
def test_month_range_reaches_scan(spark, name):
    # A plan's text shows only the first of the pushed filters.
    pushed = _plan(getattr(catalog, name)(spark, data_root("sf0.001"))).split("PushedFilters: ")[1:]
    assert any("GreaterThanOrEqual(date_key," in part.split("ReadSchema")[0] for part in pushed)


ONE_PASS = HEADLINE + ["registry_changes", "weekly_run_summary", "enrich_new_clients", "hours_forecast",
                       "monthly_hours_history", "snapshot_drift", "quarantine_time_entries", "weekly_run_history"]


@pytest.mark.parametrize("name", ONE_PASS)
def test_entries_are_scanned_at_most_once(spark, name):
    # Results that feed several branches (numbering, counts, buckets) are
    # derived from one reading of the entries, not recomputed per branch.
    plan = _plan(getattr(catalog, name)(spark, data_root("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "time_entries" in line]
    assert len(scans) <= 1, name


def test_alias_plan_stays_small(spark):
    plan = _plan(catalog.alias_closure(spark, data_root("sf0.01")))
    assert plan.count("Exchange") <= 12
