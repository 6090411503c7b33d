"""Hand-typed client names linked to the registry despite typing errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from horaria.functions.text import fold_name

MOST = 2  # errors


def _segment(size: Column, number: Column) -> tuple[Column, Column]:
    """Start (from 0) and length of one of the ``MOST + 1`` parts that a name of ``size`` characters is cut into."""
    edge = lambda n: F.floor(size * n / (MOST + 1)).cast("int")
    return edge(number), edge(number + 1) - edge(number)


def link_requests(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """The registry record that each request's client name means: the nearest one within two typing errors.

    Names are compared folded (white space, accents, case).  Registry names are cut into three parts; two errors leave one
    of them intact and move it by two characters at most.  So names meet on equal parts of equal place, and only
    those that do are compared in full.  Of equally near records the first one is linked, and ``candidates`` tells how many
    different names are as near.
    """
    named = F.nullif(fold_name(F.col("name")), F.lit(""))
    known = registry.select(named.alias("known"), F.struct("pos", F.col("id").alias("client_id"), F.col("name").alias("registry_name")).alias("record")) \
                    .where("known is not null").groupBy("known").agg(F.min("record").alias("record"))
    typed = requests.select("request_id", "client", F.nullif(fold_name(F.col("client")), F.lit("")).alias("typed"))

    parts = F.explode(F.sequence(F.lit(0), F.lit(MOST))).alias("part")
    index = known.select("known", F.length("known").alias("size"), parts)
    start, length = _segment(F.col("size"), F.col("part"))
    index = index.select("known", "size", "part", F.substring(F.col("known"), start + 1, length).alias("text"))

    around = F.sequence(F.lit(-MOST), F.lit(MOST))
    probes = typed.select("typed").where("typed is not null").distinct().select(
        "typed", F.explode(F.transform(around, lambda d: F.length("typed") + d)).alias("size")).where("size > 0")
    probes = probes.select("typed", "size", parts).select("*", F.explode(around).alias("moved"))
    start, length = _segment(F.col("size"), F.col("part"))
    probes = probes.where(start + F.col("moved") >= 0).select(
        "typed", "size", "part", F.substring(F.col("typed"), start + F.col("moved") + 1, length).alias("text")).distinct()

    met = probes.join(index, ["size", "part", "text"]).select("typed", "known").distinct()
    near = met.withColumn("distance", F.levenshtein("typed", "known", MOST)).where("distance >= 0").join(known, "known")
    best = near.groupBy("typed").agg(
        F.min(F.struct("distance", "record")).alias("best"),
        F.array(*[F.count_if(F.col("distance") == d) for d in range(MOST + 1)]).alias("counts"))
    return typed.join(best, "typed", "left").select(
        "request_id", "client", "best.record.pos", "best.record.client_id", "best.record.registry_name", "best.distance",
        F.coalesce(F.get("counts", F.col("best.distance")), F.lit(0)).alias("candidates"))
