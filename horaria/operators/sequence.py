"""Dense, ordered numbering of a DataFrame without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from horaria.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def dense_sequence(df: DataFrame, order_col, name: str = "seq", partitions: int | None = None) -> DataFrame:
    """Number the rows 1, 2, 3, ... in ascending ``order_col`` (unique, non-NULL).

    ``order_col`` is a column name or a list of columns sorted together.

    The rows are range-partitioned on the order column and sorted inside each
    partition; a row's number is its index in its partition plus the sizes of
    all earlier partitions.  Only the per-partition counts (one row per
    partition) go through a single task, so the numbering scales with the
    input.

    The counts and the indices must come from one and the same partitioning.
    Range bounds are sampled from rows whose order after a shuffle is not
    fixed, so two executions of the exchange may cut the range differently.
    The tagged rows are therefore checkpointed once to the shared checkpoint
    folder, and both the counts and the numbering read those files.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c) if isinstance(c, str) else c for c in (order_col if isinstance(order_col, list) else [order_col])]
    tagged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id())).checkpoint()
    tagged = tagged.select("*", F.shiftright("_mid", _LOCAL_BITS).alias("_part"),
                           F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1).alias("_local"))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # ``offsets`` has at most ``n`` rows, one per range partition.
    out = tagged.join(F.broadcast(offsets), "_part", "inner")
    return out.withColumn(name, F.col("_offset") + F.col("_local") + 1).drop("_mid", "_part", "_local", "_offset")
