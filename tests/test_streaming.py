"""Streaming jobs fed in several batches, stopped and resumed, equal the batch answers."""

import os

from pyspark.sql import functions as F

from compare import data_root
from horaria.catalog import AS_OF, CFG
from horaria.operators import history as H
from horaria.plans.weekly import weekly_progress
from horaria.schemas import TIME_ENTRIES
from horaria.sources.tables import load_tables
from horaria.streaming import jobs as J


def _split(spark, t, folder, parts=6):
    """Write the entries as several files, copies of an entry in different files."""
    e = t.time_entries.withColumn("_b", F.abs(F.hash("entry_id", F.rand(7))) % parts)
    for b in range(parts):
        e.where(F.col("_b") == b).drop("_b").write.parquet(os.path.join(folder, f"part{b}"))
    return [os.path.join(folder, f"part{b}") for b in range(parts)]


def _feed(spark, parts, inbox, upto):
    for i, src in enumerate(parts[:upto]):
        dst = os.path.join(inbox, f"batch{i}")
        if not os.path.exists(dst):
            spark.read.schema(TIME_ENTRIES).parquet(src).write.parquet(dst)


def _rows(df, cols):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.select(*cols).collect()),
                  key=repr)


def test_month_progress_and_late_entries_resume(spark, workdir):
    t = load_tables(spark, data_root("sf0.01"))
    parts = _split(spark, t, os.path.join(workdir, "parts"))
    inbox = os.path.join(workdir, "inbox")
    os.makedirs(inbox)
    _feed(spark, parts, inbox, 3)
    ck, out = os.path.join(workdir, "ck"), os.path.join(workdir, "out")
    ck2, out2 = os.path.join(workdir, "ck2"), os.path.join(workdir, "out2")

    def start():
        s = J.entry_stream(spark, inbox + "/*", max_files_per_trigger=1)
        return (J.start_complete(J.month_progress_stream(s, t, CFG, AS_OF), ck, out),
                J.start_complete(J.late_entries_stream(s, t, CFG), ck2, out2))
    runs = start()
    for r in runs:
        r.query.processAllAvailable()
        r.query.stop()
    _feed(spark, parts, inbox, len(parts))
    runs = start()
    got = J.run_to_end(runs[0], spark)
    late = J.run_to_end(runs[1], spark)
    expected = weekly_progress(t, CFG, AS_OF).progress_pairs
    assert _rows(got, ["client_id", "analyst_id", "hours"]) == _rows(expected, ["client_id", "analyst_id", "hours"])
    cols = ["month", "client", "late_entries", "late_hours"]
    assert _rows(late, cols) == _rows(H.late_entries(t, CFG), cols)


def test_dedup_emits_each_entry_once_across_restart(spark, workdir):
    t = load_tables(spark, data_root("odd"))
    parts = _split(spark, t, os.path.join(workdir, "parts"), parts=4)
    inbox = os.path.join(workdir, "inbox")
    os.makedirs(inbox)
    ck, out = os.path.join(workdir, "ck"), os.path.join(workdir, "out")
    _feed(spark, parts, inbox, 2)
    r = J.start_dedup(J.entry_stream(spark, inbox + "/*", max_files_per_trigger=1), ck, out)
    r.query.processAllAvailable()
    r.query.stop()
    _feed(spark, parts, inbox, 4)
    r = J.start_dedup(J.entry_stream(spark, inbox + "/*", max_files_per_trigger=1), ck, out)
    got = J.run_to_end(r, spark, TIME_ENTRIES)
    assert got.count() == got.select("entry_id").distinct().count() == t.time_entries.select("entry_id").distinct().count()
