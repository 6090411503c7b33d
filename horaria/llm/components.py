"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horaria.llm.tables import saved


def _smallest(links: DataFrame) -> DataFrame:
    """For each node ``a`` with links, the smallest of it and its partners ``b``."""
    return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")) \
                .select("node", F.least("node", "low").alias("low"))


def _moved(links: DataFrame, low: DataFrame) -> DataFrame:
    """Each link (a, b) as a link from b to the smallest partner of a, larger node first."""
    return links.join(low, links["a"] == low["node"]) \
                .select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node reachable) for every node of links ``a``, ``b``.

    Each round ties the larger neighbours of a node to its smallest one, then the
    smaller ones; after a few rounds each component is a star around its smallest node.
    A round is two joins on single nodes and ends in a saved table. Nodes may be of any
    orderable type; links with a null end are ignored, repeated ones count once.
    """
    ends = links.where("a is not null and b is not null and a <> b")
    stars = saved(ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _moved(both.where("b > a"), _smallest(both))
        low = _smallest(large)
        small = _moved(large, low).union(low.where("node > low")).distinct()
        stars = saved(small, "links")
        after = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")) \
                .union(stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
