"""Corrected entries and month sums against full recounts; linked names against brute force."""

import random

import pytest

from builders import entry, project, record, tables
from compare import data_root
from horaria import catalog
from horaria.functions.text import fold_name
from horaria.operators.changes import as_ledger, corrected, current_entries, first_sums, latest_rows, restated_progress
from horaria.operators.history import monthly_progress_backfill
from horaria.operators.requests import link_requests
from horaria.schemas import TABLE_SCHEMAS
from horaria.sources.tables import load_tables


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_corrected_sums_equal_a_full_recount(spark, scale):
    t = load_tables(spark, data_root(scale))
    months = (catalog.HISTORY_FIRST, catalog.HISTORY_LAST)
    now = t.replace(time_entries=current_entries(latest_rows(as_ledger(t.time_entries), t.entry_changes)))
    expected = {tuple(r)[:3]: pytest.approx(r.hours) for r in monthly_progress_backfill(now, catalog.CFG, *months).collect()}
    start = {tuple(r)[:3]: pytest.approx(r.hours) for r in monthly_progress_backfill(t, catalog.CFG, *months).collect()}
    found = catalog.restated_month_progress(spark, data_root(scale)).collect()
    assert {tuple(r)[:3]: r.hours for r in found if r.hours is not None} == expected
    assert {tuple(r)[:3]: r.previous_hours for r in found if r.previous_hours is not None} == start
    assert all((r.entries > 0) == (r.hours is not None) for r in found)


def test_order_and_repeats_of_deliveries_change_nothing(spark):
    t = load_tables(spark, data_root("sf0.001"))
    arguments = (catalog.HISTORY_FIRST, catalog.HISTORY_LAST)
    start = first_sums(t, catalog.CFG, *arguments)
    late, early = (t.entry_changes.where(f"delivery_id % 2 = {n}") for n in (0, 1))
    state = start
    for some in (late, early, late):
        state = corrected(t, catalog.CFG, state, some, *arguments)
        state.sums, state.ledger = state.sums.checkpoint(), state.ledger.checkpoint()
    at_once = corrected(t, catalog.CFG, start, t.entry_changes, *arguments)
    assert rows(state.sums) == rows(at_once.sums)
    assert rows(restated_progress(state.sums, state.sums)) == rows(restated_progress(at_once.sums, at_once.sums))


def test_sums_are_corrected_when_no_table_is_small_enough_to_broadcast(spark):
    t = tables(spark, projects=[project(1, "A"), project(2, "B")], registry=[record(1, "c1", "A"), record(2, "c2", "B")],
               time_entries=[entry(i, 1, 1, 20260401, 1) for i in range(4)])
    rows = [(0, 1, 1, False, *entry(0, 2, 1, 20260401, 5)[1:]), (1, 1, 1, True, *entry(1, 1, 1, 20260401, 1)[1:]),
            (9, 1, 1, None, *entry(9, 2, 1, 20260401, 2)[1:])]
    changes = spark.createDataFrame(rows, TABLE_SCHEMAS["entry_changes"])
    months = ("202604", "202604")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        state = corrected(t, catalog.CFG, first_sums(t, catalog.CFG, *months), changes, *months)
        found = {(r.client_id, float(r.hours_dec), r.entries) for r in state.sums.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert found == {("c1", 2.0, 2), ("c2", 7.0, 2)}


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_linked_names_equal_brute_force(spark):
    """Made-up names of all lengths with up to four typing errors."""
    rng = random.Random(2)
    names = ["".join(rng.choices("abc ñ", k=rng.choice([1, 2, 3, 4, 6, 9, 20]))) for _ in range(150)] + [None, " ", "Ábc  d"]
    typed = [None, "", "ABC D", "zzzzzzzz"]
    for name in rng.choices(names[:150], k=250):
        letters = list(name)
        for _ in range(rng.randint(0, 4)):
            at = rng.randint(0, len(letters))
            letters[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "b", "é"])
        typed.append("".join(letters))
    t = tables(spark, registry=[record(i, f"c{i}", name) for i, name in enumerate(names)])
    requests = spark.createDataFrame(list(enumerate(typed)), "request_id long, client string")
    folded = lambda df, col: dict(df.select(df.columns[0], fold_name(df[col])).collect())
    known, asked = folded(t.registry, "name"), folded(requests, "client")
    for r in link_requests(requests, t.registry).collect():
        near = sorted((edit_distance(asked[r.request_id], name), pos, name) for pos, name in known.items() if name and asked[r.request_id])
        if near and near[0][0] <= 2:
            best = near[0]
            expected = (best[1], f"c{best[1]}", names[best[1]], best[0], len({n for d, _, n in near if d == best[0]}))
        else:
            expected = (None, None, None, None, 0)
        assert tuple(r)[2:] == expected, r
