"""Rebuilt, merged and compared registries on small made-up tables."""

import datetime as dt

from builders import entry, project, record, tables
from horaria.config import JobConfig
from horaria.operators.history import trailing_average_backfill
from horaria.operators.repair import merge_duplicate_clients, rebuild_registry, record_differences
from horaria.plans.monthly import monthly_refresh
from horaria.schemas import MONTH_PROGRESS, REGISTRY


def rows(df, key="pos"):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_rebuild_equals_one_run_after_another(spark):
    """Names that strip alike, a client that changes its type, one that comes late, and one with hours once."""
    t = tables(spark, projects=[
        project(1, "Acme"), project(2, " Acme", kind="mantencion", contract=40), project(3, "Beta", kind="mantencion"),
        project(4, "Zeta", modality="paquete", contract=10), project(5, "Alfa")],
        time_entries=[entry(1, 1, 1, 20240110, 3), entry(2, 2, 1, 20240215, 7.5), entry(3, 3, 2, 20240120, 1),
                      entry(4, 4, 1, 20240320, 2), entry(5, 5, 2, 20240401, 4.25), entry(5, 5, 2, 20240401, 4.25),
                      entry(6, 1, 1, 20240502, None), entry(7, 3, 1, 20240430, 8)])
    registry = spark.createDataFrame([], REGISTRY)
    for month in range(1, 8):
        registry = monthly_refresh(t, JobConfig(), dt.date(2024, month, 1), registry).registry.checkpoint()
    rebuilt = rebuild_registry(trailing_average_backfill(t, JobConfig(), "202401", "202407"))
    assert rebuilt.columns == registry.columns
    assert rows(rebuilt) == rows(registry) and rebuilt.count() == 4


def test_merged_clients_keep_their_hours(spark):
    registry = spark.createDataFrame([
        record(0, None, "Acme"), record(1, "c1", "Acme "), record(2, "c2", " Acme"), record(3, "c3", "ACME Ltd"),
        record(4, "c4", "acme"), record(5, "c5", "Beta"), record(6, "c5", "Gamma"), record(7, "c6", "Gamma"), record(8, "c7", "Gamma"),
        record(9, "c8", None), record(10, "c8", "Delta"), record(11, "c9", "Delta"), record(12, "", "Eta"), record(13, None, "Eta")], REGISTRY)
    closure = spark.createDataFrame([("ACME Ltd", "Acme", 1)], "client string, canonical_final string, hops int")
    progress = spark.createDataFrame([
        ("202601", "c1", "u0", 1.5), ("202601", "c2", "u0", 2.0), ("202601", "c3", "u1", 4.0), ("202602", "c2", "u0", None),
        ("202601", "c4", "u0", 8.0), ("202601", "c5", "u0", 16.0), ("202601", "c7", "u0", 32.0), ("202601", "gone", "u0", 64.0)], MONTH_PROGRESS)
    merged = merge_duplicate_clients(registry, closure, progress)
    assert {r.pos: r.surviving_id for r in merged.removed.collect()} == {0: "c1", 2: "c1", 3: "c1", 8: "c6"}
    assert rows(merged.registry) == [r for r in rows(registry) if r[0] not in (0, 2, 3, 8)]
    assert rows(merged.progress) == [
        ("202601", "c1", "u0", 3.5), ("202601", "c1", "u1", 4.0), ("202601", "c4", "u0", 8.0), ("202601", "c5", "u0", 16.0),
        ("202601", "c6", "u0", 32.0), ("202601", "gone", "u0", 64.0), ("202602", "c1", "u0", None)]
    again = merge_duplicate_clients(merged.registry, closure, merged.progress)
    assert again.removed.count() == 0 and rows(again.progress) == rows(merged.progress)


def test_differences_pair_repeated_and_missing_ids(spark):
    before = spark.createDataFrame([
        record(0, "c1", "Acme", extras='{"a": 1, "b": [2]}'), record(1, "c2", "Beta"), record(2, "c2", "Beta 2"),
        record(3, None, "Gamma"), record(4, "c4", "Delta", monthly=2.0)], REGISTRY)
    after = spark.createDataFrame([
        record(0, None, "Gamma", type_=None), record(1, "c1", "Acme", extras='{"b":[2],"a":1}'), record(2, "c2", "Beta"),
        record(3, "c4", "Delta!", auto=True), record(4, "c9", "New"), record(5, None, "Eta")], REGISTRY)
    found = {(r.id, r.occurrence): (r.change, r.changed_fields) for r in record_differences(before, after).collect()}
    assert found == {("c2", 2): ("removed", None), (None, 1): ("changed", "type"), (None, 2): ("added", None),
                     ("c4", 1): ("changed", "auto_added,monthly_hrs,name"), ("c9", 1): ("added", None)}
    assert record_differences(before, before).count() == 0
