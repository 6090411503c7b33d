"""Lazy, declared-schema access to the input tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from horaria.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read ``<root>/<name>.<fmt>`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).format(fmt).load(f"{root.rstrip('/')}/{name}.{fmt}")


def read_jdbc(spark: SparkSession, url: str, table: str, name: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int | None = None) -> DataFrame:
    """Read a source-database table and cast it to the declared schema.

    With ``partition_column`` the scan is split into ``partitions`` parallel
    range queries; filters and column pruning applied later reach the database.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    df = reader.load()
    schema = TABLE_SCHEMAS[name]
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass
class Tables:
    """The inputs of both jobs, as lazy DataFrames."""

    spark: SparkSession
    root: str
    fmt: str = "parquet"
    _cache: dict = field(default_factory=dict)
    _counts: dict = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name, self.fmt)
        return self._cache[name]

    def count(self, name: str) -> int:
        """Rows of a table, counted once; Parquet files say it without being read."""
        if name not in self._counts:
            self._counts[name] = getattr(self, name).count()
        return self._counts[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        """A copy with some tables swapped for other DataFrames."""
        out = Tables(self.spark, self.root, self.fmt, dict(self._cache))
        out._cache.update(frames)
        return out


def load_tables(spark: SparkSession, root: str, fmt: str = "parquet") -> Tables:
    return Tables(spark, root, fmt)
