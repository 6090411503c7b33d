"""Streaming month progress, entry de-duplication and late-entry audit."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from horaria.config import JobConfig
from horaria.functions.dates import current_month, utc_day
from horaria.functions.numbers import hours_double
from horaria.operators.eligibility import eligible_projects, roster_staff
from horaria.operators.progress import last_record_by_exact_name
from horaria.schemas import ENTRY_COLUMNS, TIME_ENTRIES
from horaria.sources.tables import Tables


def entry_stream(spark: SparkSession, source: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Time entries read as a stream of Parquet files with the declared schema."""
    reader = spark.readStream.schema(TIME_ENTRIES)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _overwrite_sink(path: str):
    """A batch writer that replaces the result table with the batch's complete result.

    Rewriting the same batch after a restart writes the same rows, so the
    table never double counts.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


@dataclass
class StreamRun:
    query: StreamingQuery
    sink: str


def _counted(stream: DataFrame, t: Tables, cfg: JobConfig) -> DataFrame:
    """Stream rows joined to eligible projects and roster staff."""
    p = eligible_projects(t, cfg).select("project_id", "client")
    s = roster_staff(t.staff, t.roster).select("staff_id", "initials")
    return stream.join(p, "project_id", "inner").join(s, "staff_id", "inner")


def month_progress_stream(stream: DataFrame, t: Tables, cfg: JobConfig, as_of: date) -> DataFrame:
    """Running hours per (client id, analyst id) for the month of ``as_of``.

    Other months are filtered out before de-duplication, so the state holds
    only this month's entry ids.
    """
    lo, hi = current_month(as_of)
    e = (stream.where(F.col("date_key").between(lo, hi) & (F.col("scenario") == cfg.scenario))
         .dropDuplicates(["entry_id"]))
    g = _counted(e, t, cfg)
    ids = last_record_by_exact_name(t.registry)
    g = g.join(ids, g["client"] == ids["name"], "inner").join(t.analyst_map.select("initials", "analyst_id"),
                                                              "initials", "inner")
    g = g.where(F.col("client_id").isNotNull() & (F.col("client_id") != ""))
    return g.groupBy("client_id", "analyst_id").agg(hours_double(F.sum("hours")).alias("hours"))


def late_entries_stream(stream: DataFrame, t: Tables, cfg: JobConfig) -> DataFrame:
    """Running count and hours of late entries per (month, client)."""
    e = (stream.where(F.col("date_key").isNotNull() & (F.col("scenario") == cfg.scenario))
         .dropDuplicates(["entry_id"]))
    e = e.withColumn("month", (F.col("date_key") / 100).cast("int").cast("string"))
    snaps = t.month_snapshots.where(F.col("snapshot_date").isNotNull()).select("month", "snapshot_date")
    late = e.join(snaps, "month", "inner").where(
        F.col("logged_at").isNotNull() & (utc_day(F.col("logged_at")) > F.col("snapshot_date")))
    g = _counted(late, t, cfg)
    return g.groupBy("month", "client").agg(F.count(F.lit(1)).cast("bigint").alias("late_entries"),
                                            hours_double(F.sum("hours")).alias("late_hours"))


def start_complete(result: DataFrame, checkpoint: str, sink: str, trigger_once: bool = False) -> StreamRun:
    """Run an aggregating stream in complete mode into a result table."""
    w = result.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(
        _overwrite_sink(sink))
    if trigger_once:
        w = w.trigger(availableNow=True)
    return StreamRun(w.start(), sink)


def start_dedup(stream: DataFrame, checkpoint: str, sink: str, trigger_once: bool = False) -> StreamRun:
    """Append each entry id once to a Parquet table, across restarts."""
    out = stream.dropDuplicates(["entry_id"]).select(*ENTRY_COLUMNS)
    w = out.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    if trigger_once:
        w = w.trigger(availableNow=True)
    return StreamRun(w.start(sink), sink)


def run_to_end(run: StreamRun, spark: SparkSession, schema=None) -> DataFrame:
    """Process everything available, stop, and read the result table."""
    run.query.processAllAvailable()
    run.query.stop()
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(run.sink)
