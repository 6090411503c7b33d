"""Captures judged by the URL lists as they were when each page was fetched.

Lists change: an address is added, taken off, added again. Dated entries become intervals in which a rule
holds, and each capture is joined with the rules that could match it and held at its time. All
steps are Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from horaria.llm.tables import saved

ADDRESS = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)(?::\d*)?([^?#]*)"


def normal(address: Column) -> Column:
    """Host in lower case without ``www.``, and the path without its last slash; no scheme, port or query."""
    host = F.regexp_replace(F.lower(F.regexp_extract(F.trim(address), ADDRESS, 1)), r"^www\.|\.$", "")
    return F.concat(host, F.regexp_replace(F.regexp_extract(F.trim(address), ADDRESS, 2), "/+$", ""))


def rules_for(address: Column) -> Column:
    """All rules that match a normalized address: its host, the domains above it, and each leading path."""
    host = F.split(F.substring_index(address, "/", 1), r"\.")
    steps = F.split(address, "/")
    domains = F.transform(F.sequence(F.lit(1), F.size(host)), lambda i: F.array_join(F.slice(host, i, F.size(host)), "."))
    paths = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda i: F.array_join(F.slice(steps, F.lit(1), i), "/"))
    return F.array_distinct(F.concat(domains, paths))


def intervals(entries: DataFrame, rule: str = "rule", since: str = "listed_at", listed: str = "listed") -> DataFrame:
    """When each rule held: ``rule``, ``since`` and ``until`` (null: still).

    An entry puts its address on the list or, where ``listed`` is false, takes it off. If both happen at one
    time, the address is on it. Repeated entries count once; entries with a null in any column are ignored.
    """
    dated = entries.select(normal(F.col(rule)).alias("rule"), F.col(since).alias("since"), F.col(listed).alias("listed"))
    dated = dated.where("rule <> '' and since is not null and listed is not null")
    dated = dated.groupBy("rule", "since").agg(F.max("listed").alias("listed"))
    order = Window.partitionBy("rule").orderBy("since")
    turns = dated.withColumn("before", F.lag("listed", 1, False).over(order)).where("listed <> before")
    return turns.withColumn("until", F.lead("since").over(order)).where("listed").select("rule", "since", "until")


def judge(captures: DataFrame, entries: DataFrame, url: str = "url", at: str = "fetched_at", **columns) -> DataFrame:
    """Each capture as a struct ``capture``, with ``blocked``, the longest ``rule`` that held then, and its ``since``.

    A rule for a host covers its subdomains and paths, one with a path covers all below it. A capture with a null
    address or time is not blocked. Repeated captures are judged each.
    """
    held = saved(intervals(entries, **columns), "list-intervals")
    rows = saved(captures.select(F.struct(*[F.col(f"`{name}`") for name in captures.columns]).alias("capture"),
                                 F.monotonically_increasing_id().alias("row")), "captures")
    asked = rows.select("row", F.col("capture")[at].alias("at"), normal(F.col("capture")[url]).alias("address"))
    asked = asked.select("row", "at", F.explode(rules_for(F.col("address"))).alias("rule"))
    found = asked.join(held, (asked["rule"] == held["rule"]) & (asked["at"] >= held["since"])
                       & (held["until"].isNull() | (asked["at"] < held["until"])))
    best = found.groupBy("row").agg(F.max_by(F.struct(held["rule"], "since"), F.struct(F.length(held["rule"]), held["rule"]))
                                    .alias("best"))
    return rows.join(best, "row", "left").select(
        "capture", F.col("best").isNotNull().alias("blocked"), "best.rule", "best.since")
