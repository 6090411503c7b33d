"""Small made-up input tables for edge-case tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from horaria.schemas import TABLE_SCHEMAS
from horaria.sources.tables import Tables

RUN = "En Ejecución"


def entry(eid, project, staff, key, hours, scenario="Registro Horas", logged=None):
    return (eid, project, staff, key, None if hours is None else Decimal(str(hours)), scenario,
            logged or dt.datetime(2026, 5, 1, 12, tzinfo=dt.timezone.utc))


def project(pid, client, name="Build", status=RUN, contract=None, kind="proyecto", modality=None):
    return (pid, client, name, status, None if contract is None else Decimal(str(contract)), kind, modality)


def record(pos, id_, name, avg=1.0, monthly=None, contract=None, type_="package", auto=None, added=None, extras=None):
    return (pos, id_, name, avg, monthly, contract, type_, auto, added, extras)


def tables(spark, **rows) -> Tables:
    """Tables from row lists; staff, roster and the analyst map default to one analyst."""
    defaults = {
        "staff": [(1, "AAA", "t"), (2, "BBB", "t"), (3, "ZZZ", "t")],
        "roster": [("AAA",), ("BBB",)],
        "analyst_map": [("AAA", "u0"), ("BBB", "u1")],
        "client_rules": [],
        "client_aliases": [],
        "registry": [],
        "month_snapshots": [],
        "month_progress": [],
        "state_docs": [],
        "time_entries": [],
        "projects": [],
    }
    defaults.update(rows)
    frames = {n: spark.createDataFrame(v, TABLE_SCHEMAS[n]) for n, v in defaults.items()}
    return Tables(spark, "", "parquet", frames)
