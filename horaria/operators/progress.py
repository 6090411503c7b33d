"""Weekly progress: resolving this month's groups to registry and analyst ids."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horaria.config import JobConfig
from horaria.functions.numbers import hours_double
from horaria.operators.registry import append_records
from horaria.operators.rollups import contract_profile
from horaria.schemas import PROJECT_COLUMNS


def last_record_by_exact_name(registry: DataFrame) -> DataFrame:
    """``name, client_id``: the id of the highest-pos record for each exact name."""
    return (registry.select(F.coalesce("name", F.lit("")).alias("name"), "id", "pos")
            .groupBy("name").agg(F.max_by("id", "pos").alias("client_id")))


def resolve_groups(groups: DataFrame, registry: DataFrame, analyst_map: DataFrame) -> DataFrame:
    """Groups ``client, initials, hours_dec`` with ``client_id`` and ``analyst_id``."""
    ids = last_record_by_exact_name(registry)
    g = groups.join(ids, groups["client"] == ids["name"], "left").drop("name")
    return g.join(analyst_map.select("initials", "analyst_id"), "initials", "left")


def _known(col: str = "client_id"):
    return F.col(col).isNotNull() & (F.col(col) != "")


def match_registry_exact(groups: DataFrame, registry: DataFrame) -> DataFrame:
    ids = last_record_by_exact_name(registry)
    clients = groups.select("client").distinct()
    return clients.join(ids, clients["client"] == ids["name"], "left").select("client", "client_id")


def map_analysts(groups: DataFrame, analyst_map: DataFrame) -> DataFrame:
    return groups.join(analyst_map.select("initials", "analyst_id"), "initials", "left").select(
        "client", "initials", hours_double(F.col("hours_dec")).alias("hours"), "analyst_id")


def resolved_weekly_groups(resolved: DataFrame) -> DataFrame:
    """Groups with a non-empty client id and a mapped analyst, not yet summed."""
    return resolved.where(_known() & F.col("analyst_id").isNotNull()).select(
        "client", "initials", "client_id", "analyst_id", hours_double(F.col("hours_dec")).alias("hours"))


def credited_clients(resolved: DataFrame) -> DataFrame:
    """Credited hours per exact client name and analyst id."""
    return (resolved.where(_known() & F.col("analyst_id").isNotNull())
            .groupBy("client", "analyst_id", "client_id").agg(hours_double(F.sum("hours_dec")).alias("hours")))


def unknown_analysts(resolved: DataFrame) -> DataFrame:
    """Groups of known clients whose initials have no analyst id."""
    return resolved.where(_known() & F.col("analyst_id").isNull()).select(
        "client", "initials", "client_id", hours_double(F.col("hours_dec")).alias("hours"))


def unresolved_clients(resolved: DataFrame, registry: DataFrame) -> DataFrame:
    """Names the job cannot credit, and whether a record already carries the name."""
    names = registry.select(F.coalesce("name", F.lit("")).alias("_name")).distinct().withColumn("_has", F.lit(True))
    u = resolved.where(~_known()).select("client").distinct()
    return u.join(names, u["client"] == names["_name"], "left").select(
        "client", F.coalesce("_has", F.lit(False)).alias("has_record"))


def new_client_names(unresolved: DataFrame) -> DataFrame:
    """Unresolved names that no record carries: the names the job registers."""
    return unresolved.where(~F.col("has_record")).select("client")


def progress_by_ids(resolved: DataFrame) -> DataFrame:
    """Hours per (client id, analyst id), names and initials sharing an id added up."""
    return (resolved.where(_known() & F.col("analyst_id").isNotNull())
            .groupBy("client_id", "analyst_id").agg(hours_double(F.sum("hours_dec")).alias("hours")))


def projects_for_clients(projects: DataFrame, names: DataFrame, cfg: JobConfig) -> DataFrame:
    """Counted-status projects of a set of client names, whatever their hours."""
    p = projects.where(F.col("status").isin(list(cfg.statuses)))
    return p.join(names.select("client"), "client", "left_semi").select(*PROJECT_COLUMNS)


def enrich_new_clients(names: DataFrame, projects: DataFrame, cfg: JobConfig) -> DataFrame:
    """Contract hours and type of each new name, from all its counted projects.

    The names come from this month's entries, so they are read once: every
    client's profile is joined to them, rather than first narrowing the
    projects to the names and then joining the names again.
    """
    profile = contract_profile(projects, cfg)
    return names.join(profile, "client", "left").select(
        "client", "contract_hours", F.coalesce("client_type", F.lit("other")).alias("client_type"))


def weekly_new_records(registry: DataFrame, enriched: DataFrame, as_of: date) -> DataFrame:
    """Records for the new names, numbered by the joined-digits reading."""
    new = enriched.select(F.col("client").alias("name"), F.col("client_type").alias("type"),
                          F.col("contract_hours").alias("contract_hrs"))
    return append_records(registry, new, "digits", as_of)


def replace_month(progress: DataFrame, month: str, rows: DataFrame) -> DataFrame:
    """Stored progress with one month's rows replaced whole, even by nothing."""
    new = rows.select(F.lit(month).alias("month"), "client_id", "analyst_id", "hours")
    return progress.where(F.col("month") != month).unionByName(new)


def stamp_snapshot(snapshots: DataFrame, month: str, as_of: date) -> DataFrame:
    """Snapshot list with the month stamped with the run date, extras kept."""
    extras = snapshots.where(F.col("month") == month).agg(F.max("extras_json").alias("e")).scalar()
    row = snapshots.sparkSession.range(1).select(
        F.lit(month).alias("month"), F.lit(as_of).alias("snapshot_date"), extras.alias("extras_json"))
    return snapshots.where(F.col("month") != month).unionByName(row)


def month_progress_maps(progress: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each month's progress as a 'client:analyst' to hours map, with its snapshot date."""
    entries = progress.groupBy("month").agg(F.map_from_entries(F.collect_list(F.struct(
        F.concat_ws(":", "client_id", "analyst_id"), F.col("hours")))).alias("_progress"))
    months = progress.select("month").unionByName(snapshots.select("month")).distinct()
    snap = snapshots.select("month", "snapshot_date")
    return (months.join(snap, "month", "left").join(entries, "month", "left")
            .select("month", "snapshot_date",
                    F.coalesce("_progress", F.create_map().cast("map<string,double>")).alias("progress")))
