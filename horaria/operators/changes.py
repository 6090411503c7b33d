"""Entries that are corrected or withdrawn after they were loaded, and stored month sums that follow them.

The ledger keeps, for every changed entry, the whole row of its highest revision, withdrawn ones too.  So deliveries may come
late, twice or in any grouping: a row counts only if its revision is higher than what is known.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horaria.config import JobConfig
from horaria.functions.dates import is_calendar_key
from horaria.functions.numbers import hours_double
from horaria.operators.eligibility import eligible_pairs, one_per_entry
from horaria.operators.progress import resolve_groups
from horaria.schemas import ENTRY_COLUMNS
from horaria.sources.tables import Tables

LEDGER_COLUMNS = ["entry_id", "revision", "withdrawn", *ENTRY_COLUMNS[1:]]
SUM_KEYS = ["month", "client_id", "analyst_id"]


def as_ledger(entries: DataFrame) -> DataFrame:
    """Loaded entries as rows older than any change."""
    return entries.select("entry_id", F.lit(None).cast("int").alias("revision"), F.lit(False).alias("withdrawn"), *ENTRY_COLUMNS[1:])


def latest_rows(*ledgers: DataFrame) -> DataFrame:
    """Each entry's row of the highest revision in any of the ledgers."""
    rows = ledgers[0].select(*LEDGER_COLUMNS)
    for more in ledgers[1:]:
        rows = rows.unionByName(more.select(*LEDGER_COLUMNS))
    # A null revision is lower than any other.
    whole = F.struct("revision", *LEDGER_COLUMNS[2:])
    return rows.groupBy("entry_id").agg(F.max_by(whole, F.struct("revision")).alias("row")).select("entry_id", "row.*")


def current_entries(ledger: DataFrame) -> DataFrame:
    """Entries as they are now, without withdrawn ones."""
    return ledger.where(~F.coalesce("withdrawn", F.lit(False))).select(*ENTRY_COLUMNS)


@dataclass
class MonthSums:
    """Stored hours per month, client id and analyst id, and what the next delivery needs to correct them."""

    sums: DataFrame     # month, client_id, analyst_id, hours_dec, entries
    ledger: DataFrame   # latest rows of all entries changed so far


def _summed(t: Tables, cfg: JobConfig, entries: DataFrame, first: str, last: str) -> DataFrame:
    """What entries add to the sums; ``weight`` is 1, or -1 for rows that no longer count."""
    counted = entries.where((F.col("scenario") == cfg.scenario) & F.col("date_key").between(int(first) * 100 + 1, int(last) * 100 + 31)
                            & is_calendar_key(F.col("date_key")))
    month = (F.col("date_key") / 100).cast("int").cast("string").alias("month")
    pairs = counted.groupBy("project_id", "staff_id", month).agg(
        F.sum(F.col("hours") * F.col("weight")).alias("hours_dec"), F.sum("weight").alias("entries"))
    groups = eligible_pairs(t, cfg, pairs).select("month", "client", "initials", "hours_dec", "entries")
    resolved = resolve_groups(groups, t.registry, t.analyst_map)
    return resolved.where("client_id <> '' and analyst_id is not null").select(*SUM_KEYS, "hours_dec", "entries")


def _added_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*SUM_KEYS).agg(F.sum("hours_dec").cast("decimal(38,2)").alias("hours_dec"), F.sum("entries").alias("entries")) \
               .where("entries > 0")


def first_sums(t: Tables, cfg: JobConfig, first: str, last: str) -> MonthSums:
    """Sums over the loaded entries, before any change."""
    entries = one_per_entry(t, t.time_entries).withColumn("weight", F.lit(1))
    return MonthSums(_added_up(_summed(t, cfg, entries, first, last)), as_ledger(t.time_entries).limit(0))


def corrected(t: Tables, cfg: JobConfig, stored: MonthSums, delivered: DataFrame, first: str, last: str) -> MonthSums:
    """Stored sums after more deliveries.

    Only the delivered entries are looked up, in the ledger or among the loaded entries: their former rows leave the sums and
    their new ones join.  Sums that no delivered entry touches are carried over.  One aggregation finds both rows of an entry.
    """
    ids = delivered.select("entry_id")
    known = [rows.select(*LEDGER_COLUMNS, F.lit(False).alias("is_new")).join(ids, "entry_id", "left_semi")
             for rows in (as_ledger(t.time_entries), stored.ledger)]
    rows = delivered.select(*LEDGER_COLUMNS, F.lit(True).alias("is_new")).unionByName(known[0]).unionByName(known[1])
    whole = F.struct(*LEDGER_COLUMNS[1:])
    changed = rows.groupBy("entry_id").agg(
        F.max_by(whole, F.when(F.col("is_new"), F.struct("revision"))).alias("new"),
        F.max_by(whole, F.when(~F.col("is_new"), F.struct("revision"))).alias("former"),
    ).where(F.col("former").isNull() | (F.col("new.revision") > F.coalesce("former.revision", F.lit(-2 ** 31))))
    news = changed.select("entry_id", "new.*")
    both = F.array(F.struct(F.col("new").alias("row"), F.lit(1).alias("weight")),
                   F.struct(F.col("former").alias("row"), F.lit(-1).alias("weight")))
    moved = changed.select("entry_id", F.inline(both)).where("row is not null").select("entry_id", "row.*", "weight")
    moved = moved.where(~F.coalesce("withdrawn", F.lit(False)))
    sums = _added_up(stored.sums.select(*SUM_KEYS, "hours_dec", "entries").unionByName(_summed(t, cfg, moved, first, last)))
    return MonthSums(sums, latest_rows(stored.ledger, news))


def restated_progress(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each stored sum as it was and as it is."""
    old = before.select(*SUM_KEYS, hours_double(F.col("hours_dec")).alias("previous_hours"))
    new = after.select(*SUM_KEYS, hours_double(F.col("hours_dec")).alias("hours"), "entries")
    return old.join(new, SUM_KEYS, "full_outer").select(*SUM_KEYS, "previous_hours", "hours", F.coalesce("entries", F.lit(0)).alias("entries"))
