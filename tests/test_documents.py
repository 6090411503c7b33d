"""Both jobs on a stored JSON document: everything they don't own stays."""

import datetime as dt
import json
import os

import pytest

from builders import entry, project, tables
from horaria.plans.documents import run_monthly_document, run_weekly_document

AS_OF = dt.date(2026, 5, 4)
SCHEMA = "doc_id bigint, saved_at timestamp, body string"

# Made-up documents. This one has keys that no job knows at every level, a repeated key, and an element that is no record.
ODD = ('{"version": 7, "dup": 1, "dup": {"x": null}, "clients": [{"id": "c3", "name": "Acme", "avgHrs": 1, "color": "red", '
       '"type": "", "tags": {"k": [1, 2.5, "\\u00e9\\"}"]}}, {"id": "c8", "name": "Otro ", "note": null}, 5], '
       '"weeklyProgress": {"202604": {"date": "2026-04-27", "progress": {"c3:u0": 2.5}, "runner": {"by": "hand"}}, '
       '"202605": {"date": null, "progress": {"c3:u9": 1}, "old": true}}, "texto": "a\\nb"}')


@pytest.fixture(scope="module")
def t(spark):
    return tables(spark, projects=[project(10, "Acme"), project(11, "Nuevo", kind="mantencion", contract=40)],
                  time_entries=[entry(1, 10, 1, 20260301, 3), entry(2, 11, 2, 20260302, 4.5), entry(3, 11, 1, 20260505, 2),
                                entry(4, 10, 2, 20260520, 1.25), entry(4, 10, 2, 20260520, 1.25), entry(5, 10, 3, 20260506, 6)])


def docs(spark, *bodies):
    """Each body saved a day after the one before it."""
    return spark.createDataFrame([(i, dt.datetime(2026, 5, 1 + i), body) for i, body in enumerate(bodies)], SCHEMA)


def test_monthly_run_changes_only_its_own_fields(spark, t, workdir):
    row = run_monthly_document(t, docs(spark, '{"clients": []}', ODD), AS_OF, f"{workdir}/new").collect()[0]
    assert (row.doc_id, row.clients, row.new_clients, row.updates) == (1, 4, 1, 2)
    expected = json.loads(ODD)
    expected["clients"][0] |= {"avgHrs": 1.0, "type": "other"}
    expected["clients"].append({"id": "c9", "name": "Nuevo", "avgHrs": 0.0, "monthlyHrs": 1.5, "contractHrs": 40.0, "type": "monthly",
                                "autoAdded": True, "addedDate": "2026-05-04"})
    assert json.loads(row.body) == expected


def test_weekly_run_replaces_its_month_whole(spark, t, workdir):
    row = run_weekly_document(t, docs(spark, ODD), AS_OF, f"{workdir}/new").collect()[0]
    assert (row.clients, row.new_clients, row.pairs, row.hours) == (4, 1, 1, 1.25)
    expected = json.loads(ODD)
    expected["weeklyProgress"]["202605"] = {"date": "2026-05-04", "progress": {"c3:u1": 1.25}}
    expected["clients"].append({"id": "c9", "name": "Nuevo", "avgHrs": 0.0, "contractHrs": 40.0, "type": "monthly",
                                "autoAdded": True, "addedDate": "2026-05-04"})
    assert json.loads(row.body) == expected
    small = run_weekly_document(t, docs(spark, '{"clients": []}'), AS_OF, f"{workdir}/small").collect()[0]
    assert set(json.loads(small.body)) == {"clients", "weeklyProgress"}


@pytest.mark.parametrize("body", ['{"clients": [', '{"clients": {"id": "c1"}}', '{"weeklyProgress": {}}', "[]", '{"clients": []} x'])
def test_unusable_document_stops_the_job(spark, t, workdir, body):
    for run in (run_monthly_document, run_weekly_document):
        assert run(t, docs(spark, ODD, body), AS_OF, f"{workdir}/new").collect() == []
    assert not os.path.exists(f"{workdir}/new")
