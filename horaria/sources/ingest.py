"""Loading delivered time entries into a month-partitioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from horaria.schemas import ENTRY_COLUMNS, TIME_ENTRIES

INGESTED = T.StructType(TIME_ENTRIES.fields + [T.StructField("work_month", T.IntegerType())])


def with_work_month(entries: DataFrame) -> DataFrame:
    """Entries with ``work_month = date_key div 100``, no value changed."""
    return entries.select(*ENTRY_COLUMNS, (F.col("date_key") / 100).cast("int").alias("work_month"))


def ingest_time_entries(spark: SparkSession, source: str, target: str, fmt: str = "parquet") -> DataFrame:
    """Read a delivery with the declared schema and write it partitioned by work month.

    Every row is kept, repeated deliveries included.  The write replaces the
    target, and the commit protocol publishes files only when the job
    succeeds, so a restarted load never leaves a doubled table.
    """
    delivered = spark.read.schema(TIME_ENTRIES).format(fmt).load(source)
    with_work_month(delivered).write.mode("overwrite").partitionBy("work_month").parquet(target)
    return spark.read.schema(INGESTED).parquet(target).select(*INGESTED.fieldNames())
