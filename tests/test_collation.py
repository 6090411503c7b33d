"""The optional collation: case- and accent-insensitive source comparisons."""

import datetime as dt

from builders import entry, project, tables
from horaria.config import JobConfig
from horaria.operators.rollups import client_summary, hours_by_client_analyst

AS_OF = dt.date(2026, 5, 4)
CI_AI = JobConfig(collation="UNICODE_CI_AI")


def _inputs(spark):
    # Made-up spelling variants of scenario, status, client, rule and initials.
    return tables(
        spark,
        projects=[project(10, "Acme"), project(11, "ACMÉ", status="en ejecucion"),
                  project(12, "Birch", name="Soporte mensual", status="Cerrado"), project(13, "Birch", name="otro")],
        client_rules=[("BIRCH", "SOPORTE", None)],
        staff=[(1, "AAA", "t"), (2, "bbb", "t")],
        time_entries=[entry(1, 10, 1, 20260301, 1), entry(2, 11, 2, 20260302, 2, scenario="registro horas"),
                      entry(3, 12, 1, 20260303, 4), entry(4, 13, 1, 20260303, 8),
                      entry(5, 10, 2, 20260505, 1), entry(6, 11, 1, 20260506, 2)],
    )


def test_collation_merges_variants(spark):
    t = _inputs(spark)
    got = {r["client"]: r["total_hours"] for r in client_summary(t, CI_AI, AS_OF).collect()}
    assert got == {"ACMÉ": 3.0, "Birch": 4.0}
    groups = {(r["client"], r["initials"]): r["hours"] for r in hours_by_client_analyst(t, CI_AI, AS_OF).collect()}
    assert groups == {("ACMÉ", "AAA"): 2.0, ("ACMÉ", "bbb"): 1.0}


def test_binary_by_default(spark):
    t = _inputs(spark)
    got = {r["client"]: r["total_hours"] for r in client_summary(t, JobConfig(), AS_OF).collect()}
    assert got == {"Acme": 1.0, "Birch": 12.0}
