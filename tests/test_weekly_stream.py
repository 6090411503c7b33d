"""The continuous weekly job publishes each batch once, wherever it is stopped."""

import datetime as dt

import pytest
from pyspark.errors.exceptions.base import StreamingQueryException

from builders import entry, project, record, tables
from compare import data_root
from horaria import catalog
from horaria.plans.state import State, StateStore
from horaria.schemas import TIME_ENTRIES
from horaria.sources.tables import load_tables
from horaria.streaming.jobs import entry_stream
from horaria.streaming.weekly import WeeklyStream

AS_OF = dt.date(2026, 5, 4)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


class Stopping(WeeklyStream):
    """Stops before or after its first batch is published."""

    when = None

    def publish(self, sums, batch_id):
        if self.when == "before":
            raise RuntimeError("stopped")
        super().publish(sums, batch_id)
        if self.when == "after":
            raise RuntimeError("stopped")


def _deliver(spark, inbox, number, rows):
    spark.createDataFrame(rows, TIME_ENTRIES).coalesce(1).write.parquet(f"{inbox}/delivery{number}")


@pytest.mark.parametrize("when", ["before", "after"])
def test_every_batch_has_one_version(spark, workdir, when):
    t = tables(spark, projects=[project(10, "Acme"), project(11, "Nuevo"), project(12, "Otro"), project(13, "Vacío")],
               registry=[record(0, "c3", "Acme"), record(1, "", "Vacío")],
               month_progress=[("202604", "c3", "u0", 2.0), ("202605", "c3", "u1", 9.0)])
    store = StateStore(spark, f"{workdir}/state")
    start = store.write(State(t.registry, t.month_snapshots, t.month_progress))
    inbox, folder = f"{workdir}/inbox", f"{workdir}/stream"
    stream = lambda: entry_stream(spark, f"{inbox}/*")
    job = Stopping(t, store, AS_OF, folder)

    _deliver(spark, inbox, 0, [entry(1, 10, 1, 20260505, 3), entry(2, 11, 2, 20260506, "1.25"), entry(3, 13, 1, 20260506, 8)])
    job.when = when
    with pytest.raises(StreamingQueryException):
        job.run_available(stream())
    assert store.latest()["version"] == start + (when == "after")
    job.when = None
    job.run_available(stream())
    assert store.latest()["version"] == start + 1
    assert _rows(store.side_table("credited")) == [("Acme", "u0", "c3", 3.0)]

    # The second delivery repeats an entry of the first.
    _deliver(spark, inbox, 1, [entry(2, 11, 2, 20260506, "1.25"), entry(4, 12, 1, 20260531, None), entry(5, 10, 1, 20260401, 7),
                               entry(6, 10, 3, 20260505, 7)])
    WeeklyStream(t, store, AS_OF, folder).run_available(stream())
    assert store.latest()["version"] == start + 2
    assert _rows(store.side_table("credited")) == [("Acme", "u0", "c3", 3.0), ("Nuevo", "u1", "c4", 1.25)]

    again = WeeklyStream(t, store, AS_OF, folder)
    last = again.settle()
    assert last == again.settle() == start + 3 == store.latest()["version"]
    credited = [("Acme", "u0", "c3", 3.0), ("Nuevo", "u1", "c4", 1.25), ("Otro", "u0", "c5", 0.0)]
    assert _rows(store.side_table("credited", last)) == credited
    assert _rows(store.read().progress) == [("202604", "c3", "u0", 2.0)] + [("202605", i, a, h) for _, a, i, h in credited]
    assert [tuple(r) for r in store.read().snapshots.select("month", "snapshot_date").collect()] == [("202605", AS_OF)]


def test_nothing_delivered(spark, workdir):
    job = WeeklyStream(tables(spark), StateStore(spark, f"{workdir}/state"), AS_OF, f"{workdir}/stream")
    assert job.settle() is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_two_runs_over_all_entries(spark, scale):
    root = data_root(scale)
    got = {(r["client"], r["analyst_id"]): r for r in catalog.continuous_weekly_job(spark, root).collect()}
    t = load_tables(spark, root)
    known = {r["client"]: r["client_id"] for r in catalog.match_registry_exact(spark, root).collect()}
    new = {r["client"] for r in catalog.new_client_names(spark, root).collect()}
    analysts = dict(map(tuple, t.analyst_map.collect()))
    hours = {}
    for r in catalog.hours_by_client_analyst(spark, root).collect():
        if r["initials"] in analysts and (known[r["client"]] or r["client"] in new):
            key = r["client"], analysts[r["initials"]]
            hours[key] = hours.get(key, 0.0) + r["hours"]
    assert hours and {k: r["hours"] for k, r in got.items()} == pytest.approx(hours)
    assert {c for c, _ in got if c in new} == {r["client"] for r in got.values() if r["is_new"]}
    assert all(r["client_id"] == known[c] for (c, _), r in got.items() if c not in new)
    highest = catalog.max_client_number_digits(spark, root).first()[0]
    ids = {r["client"]: r["client_id"] for r in got.values() if r["is_new"]}
    assert len(set(ids.values())) == len(ids)
    assert set(ids.values()) <= {f"c{highest + i}" for i in range(1, len(new) + 1)}
