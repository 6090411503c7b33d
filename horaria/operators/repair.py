"""Repairing and comparing registries: rebuilds from history, merged duplicates, differences between versions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from horaria.functions.classify import MONTHLY
from horaria.functions.ids import client_id
from horaria.functions.text import strip_ws
from horaria.operators.sequence import dense_sequence
from horaria.schemas import REGISTRY_COLUMNS


def rebuild_registry(history: DataFrame) -> DataFrame:
    """The registry that monthly runs leave behind when they start from nothing.

    ``history`` has each run's client summary (``run_month, client, avg_hours, contract_hours, client_type``).  Runs apply in
    order, and within a run clients in code-point order; every write is to a field of the client's one record, so the
    last writer of each field decides, and one aggregation replaces the runs.  Ids follow first appearance.
    """
    at = F.struct("run_month", "client")
    is_monthly = F.col("client_type") == MONTHLY
    records = history.groupBy(strip_ws(F.col("client")).alias("key")).agg(
        F.min(at).alias("first"),
        F.max_by("avg_hours", F.when(~is_monthly, at)).alias("avg_hrs"),
        F.max_by("avg_hours", F.when(is_monthly, at)).alias("monthly_hrs"),
        F.max_by("contract_hours", F.when(F.col("contract_hours").isNotNull(), at)).alias("contract_hrs"),
        F.max_by("client_type", at).alias("type"))
    numbered = dense_sequence(records, [F.col("first.run_month"), F.col("first.client")])
    return numbered.select(
        (F.col("seq") - 1).cast("long").alias("pos"), client_id(F.col("seq")).alias("id"), F.col("first.client").alias("name"),
        F.coalesce("avg_hrs", F.lit(0.0)).alias("avg_hrs"), "monthly_hrs", "contract_hrs", "type", F.lit(True).alias("auto_added"),
        F.to_date(F.concat("first.run_month", F.lit("01")), "yyyyMMdd").alias("added_date"),
        F.lit(None).cast("string").alias("extras_json"))


@dataclass
class MergedClients:
    registry: DataFrame   # one record for each group, all others unchanged
    removed: DataFrame    # removed records with their surviving_id
    progress: DataFrame   # stored progress under the surviving ids


def merge_duplicate_clients(registry: DataFrame, closure: DataFrame, progress: DataFrame) -> MergedClients:
    """Merge records of one client and move their stored progress to the id that stays.

    Records belong together if their names are equal after stripping white space and following aliases (``closure``).
    Records without a name stay as they are, and so do those whose id another client's record or a nameless one
    carries too, because that id's progress can't be told apart.  The first record with an id survives.
    """
    aliases = closure.select(F.col("client").alias("_alias"), "canonical_final")
    name = F.nullif(strip_ws(F.col("name")), F.lit(""))
    own_id = F.nullif(F.col("id"), F.lit(""))
    r = registry.select("pos", own_id.alias("own_id"), name.alias("_name")).join(aliases, F.col("_name") == F.col("_alias"), "left") \
                .select("pos", "own_id", F.coalesce("canonical_final", "_name").alias("owner"))
    shared = r.where("own_id is not null").groupBy("own_id").agg(
        ((F.min("owner") != F.max("owner")) | (F.count("owner") < F.count("*"))).alias("shared")).where("shared")
    clear = r.where("owner is not null").join(shared, "own_id", "left_anti")
    groups = clear.where("own_id is not null").groupBy("owner").agg(
        F.min(F.struct("pos", F.col("own_id").alias("id"))).alias("survivor"))
    members = clear.join(groups, "owner").select("pos", "own_id", F.col("survivor.pos").alias("survivor_pos"),
                                                 F.col("survivor.id").alias("surviving_id"))
    gone = members.where("pos <> survivor_pos").select("pos", "surviving_id")
    moved = members.where("own_id is not null").select(F.col("own_id").alias("client_id"), "surviving_id").distinct()
    merged = progress.join(moved, "client_id", "left").groupBy(
        "month", F.coalesce("surviving_id", "client_id").alias("client_id"), "analyst_id").agg(F.sum("hours").alias("hours"))
    return MergedClients(
        registry.join(gone, "pos", "left_anti").select(*REGISTRY_COLUMNS),
        registry.join(gone, "pos").select(*REGISTRY_COLUMNS, "surviving_id"), merged)


COMPARED = ["added_date", "auto_added", "avg_hrs", "contract_hrs", "extras_json", "monthly_hrs", "name", "type"]
REPORTED = ["name", "avg_hrs", "monthly_hrs", "contract_hrs", "type"]


def record_differences(before: DataFrame, after: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Records added, removed or changed between two registries, or for several pairs of them told apart by ``keys``.

    The n-th record with an id, in registry order, is compared with the other side's n-th; a null id is an id of its own.
    Both sides go through one aggregation, so that repeated and null ids need no join.
    """
    before.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    order = Window.partitionBy("side", *keys, "id").orderBy("pos")
    extras = F.to_json(F.try_parse_json("extras_json"))  # sorts the keys
    both = None
    for side, records in (("old", before), ("new", after)):
        some = records.select(*keys, "id", "pos", F.lit(side).alias("side"), F.struct(
            *[F.coalesce(extras, "extras_json").alias(c) if c == "extras_json" else F.col(c) for c in COMPARED]).alias("record"))
        both = some if both is None else both.union(some)
    pairs = both.withColumn("occurrence", F.row_number().over(order)).groupBy(*keys, "id", "occurrence").agg(
        *[F.first(F.when(F.col("side") == side, F.col("record")), ignorenulls=True).alias(side) for side in ("old", "new")])
    fields = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in COMPARED]))
    change = (F.when(F.col("old").isNull(), F.lit("added")).when(F.col("new").isNull(), F.lit("removed"))
              .when(F.size(fields) > 0, F.lit("changed")))
    return pairs.withColumn("change", change).where("change is not null").select(
        *keys, "id", F.col("occurrence").cast("int").alias("occurrence"), "change",
        F.when(F.col("change") == "changed", F.array_join(fields, ",")).alias("changed_fields"),
        *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in REPORTED for side in ("old", "new")])
