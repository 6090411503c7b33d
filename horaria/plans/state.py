"""Versioned job state: registry, snapshot list and monthly progress.

Each run writes its changed tables to a new version folder and then publishes
one commit record naming the folder of every table.  Readers take the highest
committed version, so a run stopped before its commit leaves the previous
version readable, and no run ever writes over the version it read.  Tables a
run does not change are referenced, not copied.

Publishing renames a finished file to the version's name, which fails if that
name is taken.  So of several runs that start from one version, one publishes and
the others are told to start again; a run that stops while it publishes leaves
at most a hidden file, which blocks nobody.  The shared folder must be on a file
system with atomic renames, as HDFS and local disks are.

A version made from a batch of a stream names that batch in its commit record, so a batch that
is processed again after a restart is recognised and not published twice.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from horaria.schemas import MONTH_PROGRESS, MONTH_SNAPSHOTS, REGISTRY

STATE_TABLES = {"registry": REGISTRY, "snapshots": MONTH_SNAPSHOTS, "progress": MONTH_PROGRESS}

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("registry", T.StringType()),
    T.StructField("snapshots", T.StringType()),
    T.StructField("progress", T.StringType()),
    T.StructField("batch", T.StringType()),
])


class StateError(RuntimeError):
    """The stored state or the rules are unusable; nothing was written."""


class StaleStateError(StateError):
    """Another run published a version first; nothing was published."""


@dataclass
class State:
    registry: DataFrame
    snapshots: DataFrame
    progress: DataFrame


class StateStore:
    """State versions below one root folder (local, HDFS or object store)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> DataFrame | None:
        try:
            df = (self.spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true")
                  .json(f"{self.root}/_commits"))
            df.limit(1).count()
            return df
        except AnalysisException:
            return None

    def latest(self) -> dict | None:
        """The newest commit record, or None when nothing is committed."""
        commits = self._commits()
        if commits is None:
            return None
        row = commits.orderBy(F.col("version").desc()).limit(1).collect()
        return row[0].asDict() if row else None

    def read(self, version: int | None = None) -> State:
        commit = self.latest() if version is None else self._commit(version)
        if commit is None:
            raise StateError(f"no committed state under {self.root}")
        return State(*[self.spark.read.schema(s).parquet(commit[n]) for n, s in STATE_TABLES.items()])

    def side_table(self, name: str, version: int | None = None) -> DataFrame:
        """A report table written with a committed version."""
        commit = self.latest() if version is None else self._commit(version)
        if commit is None:
            raise StateError(f"no committed state under {self.root}")
        folder = commit["registry"].rsplit("/", 1)[0]
        return self.spark.read.parquet(f"{folder}/{name}")

    def version_of(self, batch: str) -> int | None:
        """The version that was made from a stream's batch, None if there is none."""
        commits = self._commits()
        row = commits and commits.where(F.col("batch") == batch).first()
        return row["version"] if row else None

    def last_batch(self, prefix: str) -> dict | None:
        """The newest commit record whose batch name is the prefix and a number."""
        commits = self._commits()
        row = commits and commits.where(
            F.startswith("batch", F.lit(prefix)) & F.substr("batch", F.lit(len(prefix) + 1)).rlike("^[0-9]+$")
        ).orderBy(F.col("version").desc()).first()
        return row.asDict() if row else None

    def _commit(self, version: int) -> dict | None:
        commits = self._commits()
        if commits is None:
            return None
        row = commits.where(F.col("version") == version).limit(1).collect()
        return row[0].asDict() if row else None

    def write(self, state: State, changed: tuple[str, ...] = ("registry", "snapshots", "progress"),
              side: dict[str, DataFrame] | None = None, based_on: int | None = None, batch: str | None = None) -> int:
        """Write the changed tables to a new version and publish it; returns the version.

        ``based_on`` is the version that ``state`` was made from (0: none); the next one is refused if it exists by then.
        By default that is the latest version now.  ``side`` tables (run reports such as warnings and counts) are
        written into the same version folder before the commit, so a run's reports are published with its state.
        ``batch`` names the batch of a stream that the version is made from.
        """
        if based_on is None:
            based_on = (self.latest() or {"version": 0})["version"]
        prev = self._commit(based_on) if based_on else None
        version = based_on + 1
        folder = f"{self.root}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        for name, df in (side or {}).items():
            df.write.mode("errorifexists").parquet(f"{folder}/{name}")
        paths = {}
        for name in STATE_TABLES:
            if prev is None or name in changed:
                path = f"{folder}/{name}"
                getattr(state, name).write.mode("errorifexists").parquet(path)
                paths[name] = path
            else:
                paths[name] = prev[name]
        self._publish(version, {"version": version, "committed_at": datetime.now(timezone.utc).isoformat(),
                                "batch": batch, **paths})
        return version

    def _publish(self, version: int, record: dict) -> None:
        """Give the finished commit record the version's name, unless that is taken."""
        if (self.latest() or {"version": 0})["version"] >= version:
            raise StaleStateError(f"version {version} exists already")
        jvm = self.spark._jvm
        hadoop = jvm.org.apache.hadoop.fs
        target = hadoop.Path(f"{self.root}/_commits/v{version:06d}.json")
        hidden = hadoop.Path(f"{self.root}/_commits/.v{version:06d}-{uuid.uuid4().hex}")
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        out = target.getFileSystem(conf).create(hidden, False)
        out.write(bytearray(json.dumps(record).encode()))
        out.close()
        files = hadoop.FileContext.getFileContext(target.toUri(), conf)
        # Without the option to overwrite, a rename fails if the name is taken.
        options = self.spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
        try:
            files.rename(hidden, target, options)
        except Py4JJavaError as error:
            if "FileAlreadyExists" not in str(error.java_exception):
                raise
            raise StaleStateError(f"version {version} was published by another run") from None

    def update(self, attempt: Callable, initial: State, attempts: int = 3, batch: str | None = None) -> tuple[int, object]:
        """Publish what ``attempt`` makes of the latest state (of ``initial`` in an empty store).

        ``attempt(state)`` returns the new state, the names of its changed tables, side tables, and a value to hand back
        beside the version.  It is called again on the new latest state if another run publishes first.  If the stream's
        ``batch`` has a version already, that one is returned, without a value.
        """
        for left in reversed(range(attempts)):
            if batch and (published := self.version_of(batch)):
                return published, None
            latest = self.latest()
            based_on = latest["version"] if latest else 0
            state, changed, side, value = attempt(self.read(based_on) if latest else initial)
            try:
                return self.write(state, changed, side, based_on, batch), value
            except StaleStateError:
                if not left:
                    raise
