"""Backfill windows on odd date keys against a direct check of the integer bounds."""

import datetime as dt

import pytest

from builders import entry, project, tables
from horaria.config import JobConfig
from horaria.functions.dates import add_months, date_key
from horaria.operators import eligibility
from horaria.operators.eligibility import counted_entries, pair_rollup
from horaria.operators.history import (
    analyst_client_months, analyst_monthly_hours, monthly_hours_history, monthly_progress_backfill, trailing_average_backfill)
from horaria.operators.repair import rebuild_registry
from horaria.operators.terms import hours_by_terms

KEYS = [20260232, 20260200, 20261301, 20260000, 20269901, 20260229, 20260131, 20260101, 20261231, 20270100, 0]


def _runs(first, last):
    d = first
    while d <= last:
        yield d
        d = add_months(d, 1)


def test_trailing_windows_follow_integer_bounds(spark):
    t = tables(spark, projects=[project(10, "Acme")],
               time_entries=[entry(i, 10, 1, k, i) for i, k in enumerate(KEYS, start=1)])
    got = {(r["run_month"], r["total_hours"]) for r in
           trailing_average_backfill(t, JobConfig(), "202501", "202712").collect()}
    exp = set()
    for r in _runs(dt.date(2025, 1, 1), dt.date(2027, 12, 1)):
        lo, hi = date_key(add_months(r, -3)), date_key(r - dt.timedelta(days=1))
        total = sum(i for i, k in enumerate(KEYS, start=1) if lo <= k <= hi)
        if any(lo <= k <= hi for k in KEYS):
            exp.add((f"{r.year}{r.month:02d}", float(total)))
    assert got == exp


def test_monthly_windows_keep_only_real_days(spark):
    t = tables(spark, projects=[project(10, "Acme")], registry=[(0, "c1", "Acme", 0.0, None, None, None, None, None, None)],
               time_entries=[entry(i, 10, 1, k, i) for i, k in enumerate(KEYS, start=1)])
    got = {(r["month"], r["hours"]) for r in monthly_progress_backfill(t, JobConfig(), "202501", "202712").collect()}
    assert got == {("202601", 15.0), ("202612", 9.0)}


def test_copies_are_sought_in_all_partitions_of_the_session(spark):
    t = tables(spark, time_entries=[entry(i // 2, 1, 1, 20260401, 1) for i in range(100)])
    found = counted_entries(t)
    assert found.count() == 50
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_partitions_grow_with_the_entries(spark, monkeypatch):
    monkeypatch.setattr(eligibility, "TASK_ENTRIES", 5)
    t = tables(spark, time_entries=[entry(i // 2, 1, 1, 20260401, 1) for i in range(100)])
    found = counted_entries(t)
    assert found.count() == 50
    assert found.rdd.getNumPartitions() == 20


def test_many_sums_are_not_merged_into_few_partitions(spark, monkeypatch):
    """The session has enough partitions here, but adaptive execution would leave one."""
    monkeypatch.setattr(eligibility, "TASK_ENTRIES", 50)
    t = tables(spark, time_entries=[entry(i, i, 1, 20260401, 1) for i in range(100)])
    pairs = pair_rollup(t, counted_entries(t), ["date_key"])
    assert pairs.count() == 100
    assert pairs.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_many_clients_of_an_analyst_are_not_merged_into_few_partitions(spark, monkeypatch):
    monkeypatch.setattr(eligibility, "TASK_ENTRIES", 50)
    t = tables(spark, projects=[project(i, f"Client {i}") for i in range(100)],
               time_entries=[entry(i, i, 1, 20260401, 1) for i in range(100)])
    found = analyst_client_months(t, JobConfig())
    assert found.count() == 100
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert [(row.entries, row.clients) for row in analyst_monthly_hours(t, JobConfig()).collect()] == [(100, 100)]


LONG = {
    "registry_rebuild": lambda t: rebuild_registry(trailing_average_backfill(t, JobConfig(), "202501", "202712")),
    "monthly_hours_history": lambda t: monthly_hours_history(t, JobConfig()),
    "analyst_monthly_hours": lambda t: analyst_monthly_hours(t, JobConfig()),
    "hours_by_terms_in_force": lambda t: hours_by_terms(t, JobConfig()),
}


@pytest.mark.parametrize("name", LONG)
def test_long_histories_give_the_same_rows(spark, monkeypatch, name):
    def rows():
        t = tables(
            spark, projects=[project(i, f"Client {i // 2}", contract=i) for i in range(12)],
            state_docs=[(1, dt.datetime(2026, 2, 10, tzinfo=dt.timezone.utc),
                         '{"clients": [{"name": "Client 1", "type": "package", "contractHrs": 5}]}')],
            time_entries=[entry(i // 2, i // 2 % 12, i // 2 % 3 + 1, 20260101 + i // 2 % 5 * 100 + i // 2 % 31, i // 2 % 7)
                          for i in range(400)])
        return sorted(map(tuple, LONG[name](t).collect()), key=repr)

    expected = rows()
    monkeypatch.setattr(eligibility, "TASK_ENTRIES", 20)
    assert expected and rows() == expected
