"""Both jobs on the stored JSON document: read the latest one, change what the job owns, write a new version.

A document is patched, not rebuilt: client records, months and top-level keys that a job does not
write go into the new version as they were, keys unknown to the jobs included.  Client records are patched one per
row and put together at the end, because the document itself is a single value.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from horaria.config import JobConfig
from horaria.functions.dates import month_key
from horaria.operators.progress import unknown_analysts
from horaria.plans.monthly import check_rules, monthly_refresh
from horaria.plans.state import State
from horaria.plans.weekly import weekly_groups, weekly_progress
from horaria.schemas import MONTH_PROGRESS, MONTH_SNAPSHOTS, REGISTRY_COLUMNS
from horaria.session import checkpoint_root
from horaria.sources import state_docs as S
from horaria.sources.tables import Tables

# Document keys that the monthly job writes on existing records, with their registry columns.
MONTHLY_FIELDS = {"avgHrs": "avg_hrs", "monthlyHrs": "monthly_hrs", "contractHrs": "contract_hrs", "type": "type"}


def latest_document(docs: DataFrame) -> DataFrame | None:
    """The document saved last (of several, the one with the largest id), or None if a job must refuse it."""
    checkpoint_root(docs.sparkSession)
    one = docs.orderBy(F.col("saved_at").desc(), F.col("doc_id").desc()).limit(1).select("doc_id", "body").checkpoint()
    usable = S.readable(one).where(F.array_contains("keys", "clients") & S.client_list(F.col("body")).isNotNull())
    return one if usable.count() else None


def _other_keys(one: DataFrame, owned: set[str]) -> Column:
    """The members of the document besides ``owned``, as the text of a JSON object."""
    keys = [k for k in dict.fromkeys(S.readable(one).select("keys").first()["keys"]) if k not in owned]
    if not keys:
        return F.lit("{}")
    return F.to_json(F.from_json("body", T.StructType([T.StructField(k, T.VariantType()) for k in keys])))


def _client_texts(one: DataFrame, before: DataFrame, after: DataFrame, fields: dict[str, str]) -> DataFrame:
    """``clients`` (JSON text of the list), ``n`` and ``n_new``, with changed ``fields`` of old records and new records added."""
    old = before.select("pos", *[F.col(c).alias(f"_{c}") for c in fields.values()], F.lit(True).alias("_old"))
    rows = after.join(old, "pos", "left").join(S.client_elements(one).select(F.col("pos").cast("long").alias("pos"), "e"), "pos", "left")
    changed = {k: ~F.col(c).eqNullSafe(F.col(f"_{c}")) for k, c in fields.items()}
    names = F.array_compact(F.array(*[F.when(hit, F.lit(k)) for k, hit in changed.items()], F.lit(None).cast("string")))
    written = F.to_json(F.struct(F.lit(None).cast("string").alias("-"), *[F.when(changed[k], F.col(c)).alias(k) for k, c in fields.items()]))
    kept = F.map_filter(F.try_variant_get("e", "$", "map<string,variant>"), lambda k, _: ~F.array_contains(names, k))
    text = (F.when(F.col("_old").isNull(), S.record_json())
            .when((F.size(names) == 0) | kept.isNull(), F.to_json("e"))
            .otherwise(S.merged(F.to_json(kept), written)))
    ordered = F.array_sort(F.collect_list(F.struct("pos", text.alias("text"))))
    return rows.agg(F.concat(F.lit('{"clients":['), F.array_join(F.transform(ordered, lambda x: x["text"]), ","), F.lit("]}"))
                    .alias("clients"), F.count("*").alias("n"), F.count_if(F.col("_old").isNull()).alias("n_new"))


def _stored(result: DataFrame, target: str) -> DataFrame:
    """The one-row result written to a new folder and read back."""
    result.coalesce(1).write.mode("errorifexists").parquet(target)
    return result.sparkSession.read.schema(result.schema).parquet(target)


def run_monthly_document(t: Tables, docs: DataFrame, as_of: date, target: str, cfg: JobConfig = JobConfig()) -> DataFrame:
    """The monthly job on the latest document; the new one is written to the folder ``target``, which must not exist.

    One row: ``doc_id`` read, ``body`` written, its number of ``clients``, the ``new_clients`` among them and the source
    clients applied (``updates``).  A document that cannot be used gives no row and writes nothing.
    """
    check_rules(t)
    one = latest_document(docs)
    if one is None:
        return t.spark.createDataFrame([], "doc_id long, body string, clients long, new_clients long, updates long")
    registry = S.import_state_docs(one).select(*REGISTRY_COLUMNS).checkpoint()
    result = monthly_refresh(t, cfg, as_of, registry)
    texts = _client_texts(one, registry, result.registry, MONTHLY_FIELDS)
    updates = result.upsert.updates.agg(F.coalesce(F.sum("sources"), F.lit(0)).alias("updates"))
    body = S.merged(_other_keys(one, {"clients"}), F.col("clients"))
    return _stored(one.join(texts).join(updates).select(
        "doc_id", body.alias("body"), F.col("n").alias("clients"), F.col("n_new").alias("new_clients"), "updates"), target)


def run_weekly_document(t: Tables, docs: DataFrame, as_of: date, target: str, cfg: JobConfig = JobConfig()) -> DataFrame:
    """The weekly job on the latest document; the new one is written to ``<target>/document``, unknown analysts beside it.

    One row: ``doc_id`` read, ``body`` written, its number of ``clients``, the ``new_clients`` among them, and the number of
    this month's progress values (``pairs``) with their sum (``hours``).  A document that cannot be used gives no row and
    writes nothing.
    """
    check_rules(t)
    one = latest_document(docs)
    if one is None:
        return t.spark.createDataFrame([], "doc_id long, body string, clients long, new_clients long, pairs long, hours double")
    registry = S.import_state_docs(one).select(*REGISTRY_COLUMNS).checkpoint()
    nothing = [t.spark.createDataFrame([], schema) for schema in (MONTH_SNAPSHOTS, MONTH_PROGRESS)]
    result = weekly_progress(t, cfg, as_of, State(registry, *nothing), weekly_groups(t, cfg, as_of).checkpoint())
    texts = _client_texts(one, registry, result.state.registry, {})
    month = month_key(as_of)
    pairs = F.map_from_entries(F.collect_list(F.struct(F.concat_ws(":", "client_id", "analyst_id"), "hours")))
    progress = result.progress_pairs.agg(
        F.to_json(F.struct(F.lit(as_of.isoformat()).alias("date"), pairs.alias("progress"))).alias("of_month"),
        F.count("*").alias("pairs"), F.coalesce(F.sum("hours"), F.lit(0.0)).alias("hours"))
    others = F.filter(F.coalesce(S.months(F.col("body")), F.array().cast("array<struct<month:string,value:variant>>")),
                      lambda m: m["month"] != month)
    texts_of = F.transform(others, lambda m: F.concat(S.quoted(m["month"]), F.lit(":"), F.to_json(m["value"])))
    weekly = F.concat(F.lit('{"weeklyProgress":{'), F.array_join(F.concat(texts_of, F.array(
        F.concat(F.lit(f'"{month}":'), F.col("of_month")))), ","), F.lit("}}"))
    body = S.merged(S.merged(_other_keys(one, {"clients", "weeklyProgress"}), F.col("clients")), weekly)
    unknown_analysts(result.resolved).write.mode("errorifexists").parquet(f"{target}/unknown_analysts")
    return _stored(one.join(texts).join(progress).select(
        "doc_id", body.alias("body"), F.col("n").alias("clients"), F.col("n_new").alias("new_clients"), "pairs", "hours"),
        f"{target}/document")
