"""Ingest and quarantine keep every row and survive a restart."""

import os

from pyspark.sql import functions as F

from compare import data_root
from horaria.operators.quality import label_time_entries, write_quarantine
from horaria.sources.ingest import ingest_time_entries
from horaria.sources.tables import load_tables


def test_ingest_twice_is_not_doubled(spark, workdir):
    src = os.path.join(data_root("odd"), "time_entries.parquet")
    target = os.path.join(workdir, "entries")
    first = ingest_time_entries(spark, src, target)
    n = first.count()
    again = ingest_time_entries(spark, src, target)
    raw = spark.read.parquet(src)
    assert again.count() == n == raw.count()
    assert again.drop("work_month").exceptAll(raw).count() == 0
    assert again.where(F.col("date_key") == 0).where(F.col("work_month") != 0).count() == 0
    assert os.path.isdir(os.path.join(target, "work_month=202605"))


def test_quarantine_tables(spark, workdir):
    t = load_tables(spark, data_root("odd"))
    labelled = label_time_entries(t.time_entries, t.projects, t.staff)
    write_quarantine(labelled, os.path.join(workdir, "clean"), os.path.join(workdir, "quarantine"))
    clean = spark.read.parquet(os.path.join(workdir, "clean"))
    bad = spark.read.parquet(os.path.join(workdir, "quarantine"))
    distinct = t.time_entries.select("entry_id").distinct().count()
    assert clean.count() + bad.count() == distinct
    assert bad.where(F.col("reason").isNull()).count() == 0
    assert {r[0] for r in bad.select("reason").distinct().collect()} <= {
        "no_project", "no_staff", "bad_date", "no_hours", "no_scenario"}
