"""Client registry: matching source names to records, numbering and upserting.

The registry is an ordered list; ``pos`` carries the order and is the only
reliable key, because neither names nor ids are unique.  Every lookup first
reduces the registry to one row per lookup key and then joins, so a name held
by many records cannot multiply rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from horaria.functions.classify import MONTHLY
from horaria.functions.ids import client_id, id_number_digits, id_number_strict
from horaria.functions.text import strip_ws
from horaria.operators.sequence import dense_sequence
from horaria.schemas import REGISTRY_COLUMNS


def name_key(name: Column) -> Column:
    """A registry name as the monthly job compares it: NULL as '', stripped."""
    return strip_ws(F.coalesce(name, F.lit("")))


def first_record_by_stripped_name(registry: DataFrame) -> DataFrame:
    """``key, pos``: the lowest-pos record for each stripped name."""
    return registry.groupBy(name_key(F.col("name")).alias("key")).agg(F.min("pos").alias("pos"))


def match_registry_trimmed(summary: DataFrame, registry: DataFrame) -> DataFrame:
    """The registry record each source client updates (NULL pos: none)."""
    src = summary.select("client", strip_ws(F.col("client")).alias("key"))
    return src.join(first_record_by_stripped_name(registry), "key", "left").select("client", "pos")


def max_client_number(registry: DataFrame, reading: str) -> DataFrame:
    """One row ``n``: the highest client number among ids, never below 0."""
    parse = id_number_strict if reading == "strict" else id_number_digits
    n = parse(F.col("id"))
    return registry.agg(F.coalesce(F.max(F.when(n >= 0, n)), F.lit(0)).cast("bigint").alias("n"))


def max_client_number_strict(registry: DataFrame) -> DataFrame:
    return max_client_number(registry, "strict")


def max_client_number_digits(registry: DataFrame) -> DataFrame:
    return max_client_number(registry, "digits")


def registry_id_numbers(registry: DataFrame) -> DataFrame:
    """Each record's client number under both readings."""
    strict = id_number_strict(F.col("id"))
    return registry.select("pos", "id", F.when(strict >= 0, strict).alias("strict_number"),
                           id_number_digits(F.col("id")).alias("digits_number"))


def _scalar(df: DataFrame) -> Column:
    """A one-row, one-column DataFrame as a scalar subquery."""
    return df.scalar()


def append_records(registry: DataFrame, new: DataFrame, reading: str, as_of: date,
                   order_col: str = "name") -> DataFrame:
    """Give new records consecutive ids and positions after the registry's.

    ``new`` carries ``name`` and any registry columns to set.  Records are
    numbered in ascending ``order_col``; ids continue from the highest client
    number under ``reading`` and gaps are never filled.
    """
    base = _scalar(max_client_number(registry, reading))
    top = _scalar(registry.agg(F.coalesce(F.max("pos"), F.lit(-1)).alias("p")))
    numbered = dense_sequence(new, order_col)
    cols = {
        "pos": top + F.col("seq"),
        "id": client_id(base + F.col("seq")),
        "avg_hrs": F.lit(0.0),
        "auto_added": F.lit(True),
        "added_date": F.lit(as_of),
    }
    out = []
    for f in REGISTRY_COLUMNS:
        if f in cols:
            out.append(cols[f].cast(registry.schema[f].dataType).alias(f))
        elif f in new.columns:
            out.append(F.col(f).cast(registry.schema[f].dataType).alias(f))
        else:
            out.append(F.lit(None).cast(registry.schema[f].dataType).alias(f))
    return numbered.select(*out)


@dataclass
class MonthlyUpsert:
    """The monthly merge and the frames its reports are built from."""

    registry: DataFrame       # the whole registry after the run
    updates: DataFrame        # one row per stripped source name, with its record's final pos
    matches: DataFrame        # client -> pos of the existing record, NULL when new

    @property
    def new_records(self) -> DataFrame:
        """``pos, id, name`` of the records the run appends."""
        return self.updates.where(F.col("is_new")).select("pos", F.col("new_id").alias("id"),
                                                         F.col("first_client").alias("name"))


def collapse_updates(matched: DataFrame) -> DataFrame:
    """Fold the source rows that reach one record into the values that survive.

    Rows apply one at a time in ascending client order, so per field the last
    row that writes it wins; hours of names that strip alike are not added.  A
    manual record with an empty type takes the first row's type, because after
    that write it is no longer empty.
    """
    client = F.col("client")
    is_monthly = F.col("client_type") == MONTHLY
    return matched.groupBy("key").agg(
        F.min("pos").alias("pos"),
        F.min("client").alias("first_client"),
        F.max("client").alias("last_client"),
        F.count(F.lit(1)).alias("sources"),
        F.max_by("avg_hours", F.when(is_monthly, client)).alias("u_monthly"),
        F.max_by("avg_hours", F.when(~is_monthly, client)).alias("u_avg"),
        F.max_by("client_type", client).alias("u_last_type"),
        F.min_by("client_type", client).alias("u_first_type"),
        F.max_by("contract_hours", F.when(F.col("contract_hours").isNotNull(), client)).alias("u_contract"),
        F.max_by("avg_hours", client).alias("final_avg_hours"),
    )


def _updated(col: str, hit: Column, new: Column, old: Column) -> Column:
    return F.when(hit & new.isNotNull(), new).otherwise(old).alias(col)


def monthly_upsert(summary: DataFrame, registry: DataFrame, as_of: date) -> MonthlyUpsert:
    """Update matched records, append the rest, delete nothing.

    Matching strips white space on both sides and takes the first record in
    registry order.  Of source names that strip alike and match nothing, only
    the first in code-point order creates a record, with its unstripped name;
    new records get consecutive positions and ids (strict reading) in that
    order.  Records no source reaches keep their stale values.

    The collapsed updates are numbered once, new keys first, and a single full
    outer join on ``pos`` yields both the updated and the appended records, so
    the summary feeding it is computed once.
    """
    keyed = first_record_by_stripped_name(registry)
    src = summary.withColumn("key", strip_ws(F.col("client")))
    matched = src.join(keyed, "key", "left")
    collapsed = collapse_updates(matched).withColumn("is_new", F.col("pos").isNull())
    numbered = dense_sequence(collapsed, [F.col("pos").isNotNull(), F.col("first_client")])
    base = _scalar(max_client_number(registry, "strict"))
    top = _scalar(registry.agg(F.coalesce(F.max("pos"), F.lit(-1)).alias("p")))
    updates = numbered.select(
        "key", "first_client", "last_client", "sources", "final_avg_hours", "is_new",
        F.when(F.col("is_new"), top + F.col("seq")).otherwise(F.col("pos")).alias("pos"),
        F.when(F.col("is_new"), client_id(base + F.col("seq"))).alias("new_id"),
        "u_monthly", "u_avg", "u_last_type", "u_first_type", "u_contract")
    j = registry.withColumn("_old", F.lit(True)).join(
        updates.select(F.col("pos").alias("_upos"), "is_new", "new_id", "first_client", "u_monthly", "u_avg",
                       "u_last_type", "u_first_type", "u_contract"),
        F.col("pos") == F.col("_upos"), "full_outer")
    new = F.coalesce(F.col("is_new"), F.lit(False))
    hit = F.col("_upos").isNotNull()
    auto = F.when(new, F.lit(True)).otherwise(F.col("auto_added"))
    old_type = F.when(new, F.lit(None).cast("string")).otherwise(F.col("type"))
    empty_type = old_type.isNull() | (old_type == "")
    after = j.select(
        F.when(new, F.col("_upos")).otherwise(F.col("pos")).alias("pos"),
        F.when(new, F.col("new_id")).otherwise(F.col("id")).alias("id"),
        F.when(new, F.col("first_client")).otherwise(F.col("name")).alias("name"),
        _updated("avg_hrs", hit, F.col("u_avg"), F.when(new, F.lit(0.0)).otherwise(F.col("avg_hrs"))),
        _updated("monthly_hrs", hit, F.col("u_monthly"), F.col("monthly_hrs")),
        _updated("contract_hrs", hit, F.col("u_contract"), F.col("contract_hrs")),
        F.when(hit & F.coalesce(auto, F.lit(False)), F.col("u_last_type"))
         .when(hit & empty_type, F.col("u_first_type")).otherwise(old_type).alias("type"),
        auto.alias("auto_added"),
        F.when(new, F.lit(as_of)).otherwise(F.col("added_date")).alias("added_date"),
        "extras_json",
    )
    return MonthlyUpsert(after, updates, matched.select("client", "pos"))


def registry_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Records created, or whose averages, contract hours or type changed."""
    fields = ["avg_hrs", "monthly_hrs", "contract_hrs", "type"]
    b = before.select("pos", *[F.col(f).alias(f"old_{f}") for f in fields], F.lit(True).alias("_old"))
    j = after.select("pos", "id", *[F.col(f).alias(f"new_{f}") for f in fields]).join(b, "pos", "left")
    is_new = F.col("_old").isNull()
    changed = is_new
    for f in fields:
        changed = changed | ~F.col(f"old_{f}").eqNullSafe(F.col(f"new_{f}"))
    cols = ["pos", "id", is_new.alias("is_new")]
    for f in fields:
        cols += [F.col(f"old_{f}"), F.col(f"new_{f}")]
    return j.where(changed).select(*cols)


def stale_registry_averages(registry: DataFrame, matches: DataFrame) -> DataFrame:
    """Records no source client reaches, whose stored averages stay as they were."""
    hit = matches.where(F.col("pos").isNotNull()).select("pos")
    return registry.join(hit, "pos", "left_anti").select("pos", "id", "name", "avg_hrs", "monthly_hrs", "type")


def colliding_client_names(updates: DataFrame) -> DataFrame:
    """Records reached by several source names that strip alike; the last write wins."""
    return updates.where(F.col("sources") >= 2).select(
        "pos", F.col("sources").cast("bigint").alias("sources"), "first_client", "last_client", "final_avg_hours")


def registry_quality_report(registry: DataFrame) -> DataFrame:
    """One row per (record, problem) that makes the jobs match, number or insert wrongly."""
    key = strip_ws(F.col("name"))
    name_counts = (registry.where(F.col("name").isNotNull()).groupBy(key.alias("_key"))
                   .agg(F.count(F.lit(1)).alias("_names")))
    id_counts = (registry.where(F.col("id").isNotNull() & (F.col("id") != "")).groupBy(F.col("id").alias("_id"))
                 .agg(F.count(F.lit(1)).alias("_ids")))
    r = (registry.select("pos", "id", "name", key.alias("_key"))
         .join(name_counts, "_key", "left").join(id_counts, F.col("id") == F.col("_id"), "left"))
    empty_id = F.col("id").isNull() | (F.col("id") == "")
    problems = F.array(
        F.when(F.col("name").isNull(), F.lit("null_name")),
        F.when(F.col("name") != F.col("_key"), F.lit("padded_name")),
        F.when(F.col("_names") > 1, F.lit("duplicate_name")),
        F.when(empty_id, F.lit("empty_id")),
        F.when(~empty_id & ~F.col("id").rlike(r"^c[1-9][0-9]*\z"), F.lit("odd_id")),
        F.when(F.col("_ids") > 1, F.lit("duplicate_id")),
    )
    return (r.select("pos", "id", "name", F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem")))
