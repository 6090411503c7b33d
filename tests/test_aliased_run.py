"""The weekly job with client aliases resolved, on small tables made up for the test."""

import datetime as dt

from builders import entry, project, record, tables
from horaria.plans.state import StateStore
from horaria.plans.weekly import run_weekly_aliased

AS_OF = dt.date(2026, 5, 4)


def _run(spark, workdir, aliases):
    t = tables(spark, client_aliases=aliases, registry=[record(0, "c1", "Acme")], month_progress=[("202604", "c1", "u0", 4.0)],
               projects=[project(1, "Acme"), project(2, "ACME Inc"), project(3, "Nova S.A.", contract=None),
                         project(4, "Nova", contract=20, kind="paquete")],
               time_entries=[entry(1, 1, 1, 20260502, 2), entry(2, 2, 1, 20260503, 1.25), entry(3, 3, 2, 20260503, 5)])
    store = StateStore(spark, f"{workdir}/state")
    rows = run_weekly_aliased(t, store, AS_OF).collect()
    return {tuple(r[:3]): tuple(r[3:]) for r in rows}, store


def test_variants_are_credited_and_new_clients_have_all_their_projects(spark, workdir):
    rows, store = _run(spark, workdir, [("ACME Inc", "Acme"), ("Nova S.A.", "Nova")])
    assert rows == {("202604", "c1", "u0"): (4.0, 4.0, 0.0), ("202605", "c1", "u0"): (3.25, 2.0, 1.25)}
    assert store.latest()["version"] == 1
    new = store.read().registry.where("pos > 0").collect()
    # Only the project under the canonical name has contract hours.
    assert [(r["name"], r["contract_hrs"]) for r in new] == [("Nova", 20.0)]


def test_without_aliases_both_runs_are_equal(spark, workdir):
    rows, _ = _run(spark, workdir, [])
    assert rows == {("202604", "c1", "u0"): (4.0, 4.0, 0.0), ("202605", "c1", "u0"): (2.0, 2.0, 0.0)}
