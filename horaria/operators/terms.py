"""Hours under the contract terms that were in force when the work was done."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from horaria.config import JobConfig
from horaria.functions.dates import is_calendar_key, utc_day
from horaria.functions.numbers import hours_double
from horaria.operators.eligibility import counted_entries, dealt, eligible_pairs, pair_rollup
from horaria.sources.state_docs import import_state_docs, versions
from horaria.sources.tables import Tables

_TERMS = ["type", "contract_hrs"]


def terms_in_force(docs: DataFrame) -> DataFrame:
    """``client, valid_from, valid_to, type, contract_hrs``: the longest stretches of days with equal terms.

    A day has the version saved last by its end in UTC.  A client has the terms of the last record that
    carries exactly its name; a version without one ends the stretch.  ``valid_to`` is NULL while it lasts.
    """
    per_day = versions(docs).groupBy(utc_day(F.col("saved_at")).alias("day")).agg(
        F.max_by("doc_id", F.struct("saved_at", "doc_id")).alias("doc_id"))
    order = Window.orderBy("day")  # one row a day with a saved version
    spans = per_day.select("doc_id", F.col("day").alias("valid_from"), F.row_number().over(order).alias("version"),
                           F.date_sub(F.lead("day").over(order), 1).alias("valid_to"))
    records = import_state_docs(docs).groupBy("doc_id", F.coalesce("name", F.lit("")).alias("client")).agg(
        F.max_by(F.struct(*_TERMS), "pos").alias("terms")).join(spans, "doc_id")
    history = Window.partitionBy("client").orderBy("version")
    goes_on = (F.lag("version").over(history) == F.col("version") - 1) & F.lag("terms").over(history).eqNullSafe(F.col("terms"))
    starts = records.withColumn("starts", F.when(goes_on, 0).otherwise(1))
    return starts.withColumn("stretch", F.sum("starts").over(history)).groupBy("client", "stretch").agg(
        F.min("valid_from").alias("valid_from"), F.max_by("valid_to", "version").alias("valid_to"),
        F.first("terms").alias("terms")).select("client", "valid_from", "valid_to", "terms.*")


def hours_by_terms(t: Tables, cfg: JobConfig) -> DataFrame:
    """Each client's counted hours for every stretch of equal terms, and those of days without a record.

    Entries are summed by client and day before the stretches are looked up, so a large client brings
    one row a day to that join.
    """
    entries = counted_entries(t, scenarios=[cfg.scenario], columns=["project_id", "staff_id", "hours", "date_key"])
    pairs = pair_rollup(t, entries.where(is_calendar_key(F.col("date_key"))), ["date_key"])
    days = eligible_pairs(t, cfg, pairs).groupBy("client", "date_key").agg(F.sum("hours").alias("hours")).select(
        F.col("client").alias("_client"), F.to_date(F.col("date_key").cast("string"), "yyyyMMdd").alias("day"), "hours")
    terms = terms_in_force(t.state_docs)
    then = (F.col("_client") == F.col("client")) & (F.col("day") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("day") <= F.col("valid_to")))
    columns = ["valid_from", "valid_to", *_TERMS]
    # Both sides are dealt out, or Spark would take over the number of partitions of the other.
    both = dealt(t, days, ["_client"]).join(dealt(t, terms, ["client"]), then, "full_outer")
    sums = both.groupBy(F.coalesce("_client", "client").alias("client"), *columns).agg(
        hours_double(F.sum("hours")).alias("hours"), F.count("day").alias("_days"))
    worked = F.sum("_days").over(Window.partitionBy("client")) > 0
    return sums.withColumn("_worked", worked).where("_worked").select("client", *columns, "hours")
