"""The weekly job kept running while time entries stream in."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from horaria.config import JobConfig
from horaria.functions.dates import current_month, month_key
from horaria.operators.rollups import groups_of_pairs
from horaria.plans.state import StateStore
from horaria.plans.weekly import run_weekly
from horaria.session import scratch_path
from horaria.sources.tables import Tables


class WeeklyStream:
    """One month's weekly job on a stream of entries; every batch publishes one version of the state.

    Spark keeps the month's entry ids and its sums per project and staff member in checkpointed state,
    so a batch costs what its new entries cost, and each run still sees all hours so far.  After a stop
    Spark hands out the unfinished batch again, with the same number; the commit record of its version
    tells whether it was published.  ``folder`` holds the stream's checkpoints, one for each month, and
    belongs to one stream alone.
    """

    def __init__(self, t: Tables, store: StateStore, as_of: date, folder: str, cfg: JobConfig = JobConfig()):
        self.t, self.store, self.as_of, self.cfg = t, store, as_of, cfg
        self.checkpoint = f"{folder.rstrip('/')}/{month_key(as_of)}"

    def sums(self, stream: DataFrame) -> DataFrame:
        """Running hours per project and staff member of the month, each entry id counted once."""
        lo, hi = current_month(self.as_of)
        counted = stream.where(F.col("date_key").between(lo, hi) & (F.col("scenario") == self.cfg.scenario))
        return counted.dropDuplicates(["entry_id"]).groupBy("project_id", "staff_id").agg(
            F.sum("hours").alias("hours"), F.count(F.lit(1)).alias("entries"))

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the job; ``trigger`` is that of ``DataStreamWriter.trigger``."""
        writer = self.sums(stream).writeStream.outputMode("complete").option("checkpointLocation", self.checkpoint)
        return (writer.trigger(**trigger) if trigger else writer).foreachBatch(self.publish).start()

    def run_available(self, stream: DataFrame) -> None:
        """Work through the entries that are there now, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    def publish(self, sums: DataFrame, batch_id: int) -> None:
        """Run the weekly job on a batch's sums; a batch that has a version gets no second one."""
        # Written first in any case: that is what makes Spark save the state of the batch.
        path = scratch_path(self.t.spark, "weekly-sums")
        sums.write.parquet(path)
        self._run(groups_of_pairs(self.t, self.cfg, self.t.spark.read.schema(sums.schema).parquet(path)), self._name(batch_id))

    def settle(self) -> int | None:
        """Run once more on the hours of the last batch, which credits the clients it registered.

        Returns the version, or None if no batch has been published.  Calling it again changes nothing.
        """
        last = self.store.last_batch(self._name(""))
        if last is None:
            return None
        return self._run(self.store.side_table("groups", last["version"]), f"{last['batch']} settled")

    def _name(self, batch_id: int | str) -> str:
        return f"{self.checkpoint} batch {batch_id}"

    def _run(self, groups: DataFrame, batch: str) -> int:
        return run_weekly(self.t, self.store, self.as_of, self.cfg, groups=groups, batch=batch)[0]
