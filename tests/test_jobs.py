"""The jobs end to end against a versioned state store."""

import datetime as dt
from pathlib import Path

import pytest

from builders import entry, project, record, tables
from horaria.plans.monthly import run_monthly
from horaria.plans.state import StaleStateError, State, StateError, StateStore
from horaria.plans.weekly import run_weekly

AS_OF = dt.date(2026, 5, 4)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _inputs(spark, **over):
    base = dict(
        projects=[project(10, "Acme"), project(11, "Nuevo", kind="mantencion", contract=40),
                  project(12, "Otro", status="Cerrado")],
        time_entries=[entry(1, 10, 1, 20260301, 3), entry(2, 11, 2, 20260302, 4.5), entry(3, 11, 1, 20260505, 2),
                      entry(3, 11, 1, 20260505, 2), entry(4, 10, 2, 20260520, 1.25), entry(5, 12, 1, 20260506, 6)],
        registry=[record(0, "c3", "Acme"), record(1, "c4", "Otro ")],
        month_progress=[("202604", "c3", "u0", 2.0), ("202605", "c3", "u1", 9.0)],
        month_snapshots=[("202604", dt.date(2026, 4, 27), '{"runner": "manual"}'), ("202605", None, None)],
    )
    base.update(over)
    return tables(spark, **base)


def test_monthly_rerun_changes_nothing(spark, workdir):
    t = _inputs(spark)
    store = StateStore(spark, workdir)
    v1, summary = run_monthly(t, store, AS_OF)
    first = _rows(store.read().registry)
    v2, _ = run_monthly(t, store, AS_OF)
    assert (v1, v2) == (1, 2)
    assert _rows(store.read().registry) == first
    assert _rows(store.read(1).registry) == first
    metrics = {r["metric"]: r["value"] for r in summary.collect()}
    assert metrics == {"source_clients": 2, "updates": 2, "inserts": 1, "registry_before": 2, "registry_after": 3}
    # Progress and snapshots are carried over untouched.
    assert _rows(store.read().progress) == _rows(t.month_progress)


def test_weekly_is_stable_from_second_run(spark, workdir):
    t = _inputs(spark)
    store = StateStore(spark, workdir)
    _, r1 = run_weekly(t, store, AS_OF)
    s1 = store.read()
    names = {r["name"] for r in s1.registry.collect()}
    assert {"Nuevo", "Otro"} <= names and len(names) == 4
    p1 = {(r["client_id"], r["analyst_id"]) for r in s1.progress.collect() if r["month"] == "202605"}
    assert p1 == {("c3", "u1")}
    _, r2 = run_weekly(t, store, AS_OF)
    s2 = store.read()
    p2 = {(r["client_id"], r["analyst_id"]): r["hours"] for r in s2.progress.collect() if r["month"] == "202605"}
    assert p2 == {("c3", "u1"): 1.25, ("c5", "u0"): 2.0, ("c6", "u0"): 6.0}
    assert s2.registry.count() == s1.registry.count()
    _, r3 = run_weekly(t, store, AS_OF)
    s3 = store.read()
    assert _rows(s3.progress) == _rows(s2.progress) and _rows(s3.registry) == _rows(s2.registry)
    snaps = {r["month"]: (r["snapshot_date"], r["extras_json"]) for r in s3.snapshots.collect()}
    assert snaps == {"202604": (dt.date(2026, 4, 27), '{"runner": "manual"}'), "202605": (AS_OF, None)}
    assert {r["metric"]: r["value"] for r in __import__("horaria.plans.weekly", fromlist=["x"])
            .weekly_run_summary(r3).collect()}["inserts"] == 0


def test_repeated_rule_stops_before_writing(spark, workdir):
    t = _inputs(spark, client_rules=[("Acme", "x", None), ("Acme", None, "Cerrado")])
    store = StateStore(spark, workdir)
    with pytest.raises(StateError):
        run_monthly(t, store, AS_OF)
    with pytest.raises(StateError):
        run_weekly(t, store, AS_OF)
    assert store.latest() is None


def test_unfinished_version_is_not_read(spark, workdir):
    t = _inputs(spark)
    store = StateStore(spark, workdir)
    run_monthly(t, store, AS_OF)
    before = _rows(store.read().registry)
    # A run that wrote its tables but stopped before committing leaves no trace for readers.
    t.registry.limit(0).write.parquet(f"{workdir}/v000002-stopped/registry")
    assert store.latest()["version"] == 1 and _rows(store.read().registry) == before


def test_of_two_runs_from_one_version_only_one_publishes(spark, workdir):
    t = _inputs(spark)
    store = StateStore(spark, workdir)
    start = store.write(State(t.registry, t.month_snapshots, t.month_progress))
    mine = store.read(start)
    run_monthly(t, store, AS_OF)
    with pytest.raises(StaleStateError):
        store.write(mine, based_on=start)
    assert store.latest()["version"] == 2
    # A refused job starts again from the new version and loses nothing of it.
    tried = []

    def attempt(state):
        if not tried:
            run_weekly(t, store, AS_OF)
        tried.append(state.registry.count())
        return state, ("progress",), {}, "done"

    assert store.update(attempt, mine) == (4, "done")
    assert tried == [3, store.read(3).registry.count()]


def test_stopped_commits_block_nobody(spark, workdir):
    t = _inputs(spark)
    store = StateStore(spark, workdir)
    run_monthly(t, store, AS_OF)
    # What runs leave behind that stop while they publish: a hidden file, or the folder of an unfinished record.
    (Path(workdir) / "_commits" / ".v000002-stopped").write_text('{"version": 2, "regis')
    (Path(workdir) / "_commits" / "v000002" / "_temporary").mkdir(parents=True)
    assert run_weekly(t, store, AS_OF)[0] == 2
    assert store.latest()["version"] == 2 and store.read(1).registry.count() == 3
