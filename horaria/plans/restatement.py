"""Month sums kept up to date from deliveries of changed entries, step by step and across restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horaria.config import JobConfig
from horaria.operators.changes import MonthSums, corrected, first_sums
from horaria.sources.tables import Tables


class SumStore:
    """Steps below one folder.  A step is complete once its ``sums`` are, which are written last."""

    def __init__(self, t: Tables, root: str, cfg: JobConfig, first: str, last: str):
        self.t, self.root, self.cfg, self.first, self.last = t, root.rstrip("/"), cfg, first, last

    def _save(self, name: str, state: MonthSums) -> MonthSums:
        for part in ("ledger", "sums"):
            getattr(state, part).write.mode("overwrite").parquet(f"{self.root}/{name}/{part}")
        return self.read(name)

    def read(self, name: str) -> MonthSums:
        return MonthSums(*[self.t.spark.read.parquet(f"{self.root}/{name}/{part}") for part in ("sums", "ledger")])

    def start(self) -> MonthSums:
        """The sums over the loaded entries, stored as step ``start``."""
        return self._save("start", first_sums(self.t, self.cfg, self.first, self.last))

    def take(self, state: MonthSums, changes: DataFrame, after: int | None, until: int) -> MonthSums:
        """Correct ``state`` by the deliveries above ``after`` up to ``until`` and store it as a step of that name.

        A step that is repeated after a stop gives the same sums, because known revisions change nothing.
        """
        some = changes.where(F.col("delivery_id") <= until)
        if after is not None:
            some = some.where(F.col("delivery_id") > after)
        return self._save(f"until-{until}", corrected(self.t, self.cfg, state, some, self.first, self.last))
