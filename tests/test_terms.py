"""Terms in force on the work day, and work days without hours, on small made-up tables."""

import datetime as dt

from builders import entry, project, tables
from horaria.config import JobConfig
from horaria.operators.terms import hours_by_terms
from horaria.operators.timesheets import missing_timesheets

D = dt.date


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _doc(number, day, hour, clients):
    return number, dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone.utc), clients


def test_stretches_of_equal_terms(spark):
    acme = '{"name": "Acme", "type": "%s", "contractHrs": %s}'
    t = tables(
        spark, projects=[project(10, "Acme"), project(11, ""), project(12, "Nuevo")],
        state_docs=[
            _doc(1, 5, 8, '{"clients": [%s, {"name": null}]}' % (acme % ("monthly", 10))),
            _doc(2, 6, 8, '{"clients": []}'),                                                  # replaced on the same day
            _doc(3, 6, 23, '{"clients": [%s, %s]}' % (acme % ("package", 5), acme % ("monthly", "10.0"))),
            _doc(4, 8, 0, '{"clients": {}}'), _doc(5, 8, 1, '{"clients": ['),                  # no versions
            _doc(6, 9, 0, '{"clients": []}'),                                                  # nobody has a record
            _doc(8, 12, 7, '{"clients": [%s]}' % (acme % ("monthly", 10))),                    # tie: the larger id holds
            _doc(7, 12, 7, '{"clients": [%s]}' % (acme % ("other", "null"))),
        ],
        time_entries=[entry(1, 10, 1, 20260104, 1), entry(2, 10, 1, 20260105, 2), entry(2, 10, 1, 20260105, 2),
                      entry(3, 10, 2, 20260108, "0.5"), entry(4, 10, 1, 20260109, 4), entry(5, 10, 1, 20260111, None),
                      entry(6, 10, 1, 20260232, 9), entry(7, 11, 1, 20260105, 3), entry(8, 12, 1, 20260105, None)])
    assert _rows(hours_by_terms(t, JobConfig())) == sorted([
        ("Acme", D(2026, 1, 5), D(2026, 1, 8), "monthly", 10.0, 2.5),
        ("Acme", D(2026, 1, 12), None, "monthly", 10.0, 0.0),
        ("Acme", None, None, None, None, 5.0),
        ("", D(2026, 1, 5), D(2026, 1, 5), None, None, 3.0),
        ("Nuevo", None, None, None, None, 0.0),
    ], key=repr)


def test_no_documents_or_entries(spark):
    assert hours_by_terms(tables(spark), JobConfig()).count() == 0
    assert missing_timesheets(tables(spark), JobConfig(), D(2026, 5, 4)).count() == 0


def test_runs_of_work_days_without_hours(spark):
    days = {1: [20260417, 20260420, 20260425, 20260428],  # Friday, Monday, a Saturday, Tuesday
            2: [20260425],                                # only a Saturday
            3: [20260501, 20260504],                      # the last work day, and the day of the run
            4: [20260401]}                                # not in the staff table
    rows = [entry(s * 10 + i, None, s, key, 1) for s, keys in days.items() for i, key in enumerate(keys)]
    rows += [entry(90, 1, 1, 20260421, 0), entry(91, 1, 1, 20260422, 5, "Forecast"), entry(92, 1, 1, 20260431, 5)]
    t = tables(spark, time_entries=rows, staff=[(1, "AAA", "t"), (2, None, "t"), (3, "BBB", "t"), (5, "BBB", "t")])
    assert _rows(missing_timesheets(t, JobConfig(), D(2026, 5, 4))) == sorted([
        (1, D(2026, 4, 21), D(2026, 4, 27), 5, "AAA", True),
        (1, D(2026, 4, 29), D(2026, 5, 1), 3, "AAA", True),
        (2, D(2026, 4, 27), D(2026, 5, 1), 5, None, False),
    ], key=repr)
