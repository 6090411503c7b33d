"""Input checks and curation reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horaria.functions.dates import is_calendar_key
from horaria.functions.text import fold_name, strip_ws
from horaria.operators.registry import name_key
from horaria.schemas import ENTRY_COLUMNS


def validate_client_rules(rules: DataFrame) -> DataFrame:
    """Clients listed on more than one rule row; empty means the rules are valid."""
    return (rules.groupBy("client").agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1).select("client", F.col("rows").cast("bigint")))


def duplicate_entries(entries: DataFrame) -> DataFrame:
    """Entry ids delivered more than once, with their number of copies."""
    return (entries.groupBy("entry_id").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1).select("entry_id", F.col("copies").cast("bigint")))


def label_time_entries(entries: DataFrame, projects: DataFrame, staff: DataFrame) -> DataFrame:
    """One row per distinct entry with the first reason it cannot be used, or NULL."""
    e = entries.dropDuplicates(["entry_id"])
    p = projects.select(F.col("project_id").alias("_p")).withColumn("_has_p", F.lit(True))
    s = staff.select(F.col("staff_id").alias("_s")).withColumn("_has_s", F.lit(True))
    j = e.join(p, e["project_id"] == p["_p"], "left").join(s, F.col("staff_id") == s["_s"], "left")
    reason = (F.when(F.col("_has_p").isNull(), F.lit("no_project"))
              .when(F.col("_has_s").isNull(), F.lit("no_staff"))
              .when(~is_calendar_key(F.col("date_key")), F.lit("bad_date"))
              .when(F.col("hours").isNull(), F.lit("no_hours"))
              .when(F.col("scenario").isNull(), F.lit("no_scenario")))
    return j.select(*ENTRY_COLUMNS, reason.alias("reason"))


def write_quarantine(labelled: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write usable rows and quarantined rows (with their reason) to two tables.

    Both writes replace their target, so a restarted run never appends twice.
    Pass a checkpointed ``labelled`` so the two writes do not label twice.
    """
    labelled.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(clean_path)
    labelled.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)


def client_name_variants(projects: DataFrame) -> DataFrame:
    """Raw client spellings that share a folded form with another spelling."""
    per_client = (projects.where(F.col("client").isNotNull()).groupBy("client")
                  .agg(F.count(F.lit(1)).alias("projects")).withColumn("folded", fold_name(F.col("client"))))
    shared = per_client.groupBy("folded").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return per_client.join(shared.select("folded"), "folded", "left_semi").select(
        "folded", "client", F.col("projects").cast("bigint"))


def unmatched_project_clients(projects: DataFrame, registry: DataFrame) -> DataFrame:
    """Project clients no registry name carries after stripping, with a folded hint."""
    per_client = (projects.where(F.col("client").isNotNull()).groupBy("client")
                  .agg(F.count(F.lit(1)).cast("bigint").alias("projects")))
    stripped = registry.select(name_key(F.col("name")).alias("_key")).distinct()
    folded = (registry.select(fold_name(F.coalesce("name", F.lit(""))).alias("_fold")).distinct()
              .withColumn("_hit", F.lit(True)))
    unmatched = per_client.join(stripped, strip_ws(per_client["client"]) == stripped["_key"], "left_anti")
    return unmatched.join(folded, fold_name(unmatched["client"]) == folded["_fold"], "left").select(
        "client", "projects", F.coalesce("_hit", F.lit(False)).alias("folded_match"))
