"""Declared schemas of every input and state table.  Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

HOURS = T.DecimalType(10, 2)

TIME_ENTRIES = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("project_id", T.LongType()),
    T.StructField("staff_id", T.LongType()),
    T.StructField("date_key", T.IntegerType()),
    T.StructField("hours", HOURS),
    T.StructField("scenario", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
])

PROJECTS = T.StructType([
    T.StructField("project_id", T.LongType()),
    T.StructField("client", T.StringType()),
    T.StructField("project_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("contract_hours", HOURS),
    T.StructField("kind", T.StringType()),
    T.StructField("modality", T.StringType()),
])

STAFF = T.StructType([
    T.StructField("staff_id", T.LongType()),
    T.StructField("initials", T.StringType()),
    T.StructField("team", T.StringType()),
])

ROSTER = T.StructType([T.StructField("initials", T.StringType())])

ANALYST_MAP = T.StructType([
    T.StructField("initials", T.StringType()),
    T.StructField("analyst_id", T.StringType()),
])

CLIENT_RULES = T.StructType([
    T.StructField("client", T.StringType()),
    T.StructField("project_contains", T.StringType()),
    T.StructField("required_status", T.StringType()),
])

CLIENT_ALIASES = T.StructType([
    T.StructField("client", T.StringType()),
    T.StructField("canonical", T.StringType()),
])

REGISTRY = T.StructType([
    T.StructField("pos", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("avg_hrs", T.DoubleType()),
    T.StructField("monthly_hrs", T.DoubleType()),
    T.StructField("contract_hrs", T.DoubleType()),
    T.StructField("type", T.StringType()),
    T.StructField("auto_added", T.BooleanType()),
    T.StructField("added_date", T.DateType()),
    T.StructField("extras_json", T.StringType()),
])

MONTH_SNAPSHOTS = T.StructType([
    T.StructField("month", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("extras_json", T.StringType()),
])

MONTH_PROGRESS = T.StructType([
    T.StructField("month", T.StringType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("analyst_id", T.StringType()),
    T.StructField("hours", T.DoubleType()),
])

STATE_DOCS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("saved_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

CONTRACT_STARTS = T.StructType([
    T.StructField("project_id", T.LongType()),
    T.StructField("start_date", T.DateType()),
])

ENTRY_CHANGES = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("revision", T.IntegerType()),
    T.StructField("delivery_id", T.LongType()),
    T.StructField("withdrawn", T.BooleanType()),
    *TIME_ENTRIES.fields[1:],
])

PROJECT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("client", T.StringType()),
])

TABLE_SCHEMAS = {
    "time_entries": TIME_ENTRIES,
    "projects": PROJECTS,
    "staff": STAFF,
    "roster": ROSTER,
    "analyst_map": ANALYST_MAP,
    "client_rules": CLIENT_RULES,
    "client_aliases": CLIENT_ALIASES,
    "registry": REGISTRY,
    "month_snapshots": MONTH_SNAPSHOTS,
    "month_progress": MONTH_PROGRESS,
    "state_docs": STATE_DOCS,
    "contract_starts": CONTRACT_STARTS,
    "entry_changes": ENTRY_CHANGES,
    "project_requests": PROJECT_REQUESTS,
}

REGISTRY_COLUMNS = [f.name for f in REGISTRY.fields]
ENTRY_COLUMNS = [f.name for f in TIME_ENTRIES.fields]
PROJECT_COLUMNS = [f.name for f in PROJECTS.fields]
