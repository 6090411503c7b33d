"""Monthly upsert and weekly onboarding on hand-made cases."""

import datetime as dt

from pyspark.sql import functions as F

from builders import entry, project, record, tables
from horaria.config import JobConfig
from horaria.operators.sequence import dense_sequence
from horaria.plans.monthly import monthly_refresh
from horaria.plans.weekly import weekly_progress

AS_OF = dt.date(2026, 5, 4)
CFG = JobConfig()


def _by_pos(df):
    return {r["pos"]: r.asDict() for r in df.collect()}


def test_monthly_merge_rules(spark):
    t = tables(
        spark,
        projects=[project(10, "Acme", kind="mantencion"), project(11, "Birch", kind="proyecto", modality="Paquete x",
                                                                 contract=20),
                  project(12, "Cedar", kind="mantencion", contract=0), project(13, "Nuevo", kind="mantencion")],
        time_entries=[entry(1, 10, 1, 20260301, 9), entry(2, 11, 1, 20260302, 3), entry(3, 12, 1, 20260303, 0.75),
                      entry(4, 13, 2, 20260304, 9), entry(4, 13, 2, 20260304, 9)],
        registry=[record(0, "c1", "Acme", type_="package"),
                  record(1, "c2", "Acme", type_="package", auto=True),
                  record(2, "c7", "Birch ", type_=""),
                  record(3, "c12_v2", "Cedar", contract=99.0, type_="monthly", auto=True),
                  record(4, "c5", "Idle", avg=4.0)],
    )
    after = _by_pos(monthly_refresh(t, CFG, AS_OF).registry)
    # Manual package record inferred monthly: average to monthly_hrs, type kept.
    assert after[0]["monthly_hrs"] == 3.0 and after[0]["avg_hrs"] == 1.0 and after[0]["type"] == "package"
    # The later duplicate name is never matched.
    assert after[1]["monthly_hrs"] is None and after[1]["type"] == "package"
    # Stripped match, empty type takes the inferred one, contract overwritten.
    assert after[2]["avg_hrs"] == 1.0 and after[2]["type"] == "package" and after[2]["contract_hrs"] == 20.0
    # Zero contract never overwrites; auto-added record takes the inferred type.
    assert after[3]["contract_hrs"] == 99.0 and after[3]["monthly_hrs"] == 0.2
    assert after[4]["avg_hrs"] == 4.0
    # New client: next strict number after c7 (c12_v2 is not a number), duplicate delivery counted once.
    assert after[5]["id"] == "c8" and after[5]["name"] == "Nuevo" and after[5]["monthly_hrs"] == 3.0
    assert after[5]["avg_hrs"] == 0.0 and after[5]["auto_added"] is True and after[5]["added_date"] == AS_OF
    assert len(after) == 6


def test_names_that_strip_alike_collapse(spark):
    t = tables(
        spark,
        projects=[project(10, "Acme"), project(11, "Acme ")],
        time_entries=[entry(1, 10, 1, 20260301, 3), entry(2, 11, 1, 20260301, 9)],
    )
    res = monthly_refresh(t, CFG, AS_OF)
    rows = res.registry.collect()
    assert len(rows) == 1
    assert (rows[0]["id"], rows[0]["name"], rows[0]["avg_hrs"], rows[0]["type"]) == ("c1", "Acme", 3.0, "other")


def test_monthly_is_idempotent(spark):
    t = tables(
        spark,
        projects=[project(10, "Acme"), project(11, " Nuevo", kind="mantencion")],
        time_entries=[entry(1, 10, 1, 20260301, 3), entry(2, 11, 2, 20260302, 4.5)],
        registry=[record(0, "c3", "Acme")],
    )
    first = monthly_refresh(t, CFG, AS_OF).registry
    second = monthly_refresh(t, CFG, AS_OF, first).registry
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))


def test_weekly_resolution_and_onboarding(spark):
    t = tables(
        spark,
        projects=[project(10, "Acme"), project(11, "Birch"), project(12, "Dup"),
                  project(13, "Nuevo", kind="mantencion"), project(14, "Nuevo", status="Cerrado", contract=80),
                  project(15, "Empty")],
        time_entries=[entry(1, 10, 1, 20260502, 2), entry(2, 10, 1, 20260520, 3), entry(3, 11, 3, 20260502, 1),
                      entry(4, 12, 1, 20260503, 1), entry(5, 12, 2, 20260503, 1), entry(6, 13, 1, 20260503, 5),
                      entry(7, 15, 1, 20260503, 7), entry(8, 11, 2, 20260503, None)],
        staff=[(1, "AAA", "t"), (2, "BBB", "t"), (3, "CCC", "t")],
        roster=[("AAA",), ("BBB",), ("CCC",)],
        analyst_map=[("AAA", "u0"), ("BBB", "u0")],
        registry=[record(0, "c1", "Acme"), record(1, "c2", "Birch "), record(2, "c3", "Birch"),
                  record(3, "c12_v2", "Dup"), record(4, "", "Empty")],
        month_progress=[("202605", "c9", "u9", 1.0), ("202604", "c1", "u0", 2.0)],
        month_snapshots=[("202604", dt.date(2026, 4, 27), None)],
    )
    res = weekly_progress(t, CFG, AS_OF)
    prog = {(r["month"], r["client_id"], r["analyst_id"]): r["hours"] for r in res.state.progress.collect()}
    # Future-dated day counts; shared analyst ids add up; the old month-row is replaced.
    assert prog == {("202604", "c1", "u0"): 2.0, ("202605", "c1", "u0"): 5.0, ("202605", "c12_v2", "u0"): 2.0,
                    ("202605", "c3", "u0"): 0.0}
    unknown = [tuple(r) for r in res.resolved.where(F.col("analyst_id").isNull()).select("client", "initials").collect()]
    assert unknown == [("Birch", "CCC")]
    unresolved = {r["client"]: r["has_record"] for r in res.unresolved.collect()}
    assert unresolved == {"Nuevo": False, "Empty": True}
    new = res.new_records.collect()
    # Kind and modality maxima are independent: 'proyecto' sorts after
    # 'mantencion', so a client with both kinds is never 'monthly'.  Contract
    # hours come from the idle closed project too.
    assert [(r["pos"], r["id"], r["name"], r["type"], r["contract_hrs"]) for r in new] == [
        (5, "c123", "Nuevo", "other", 80.0)]
    snaps = {r["month"]: r["snapshot_date"] for r in res.state.snapshots.collect()}
    assert snaps == {"202604": dt.date(2026, 4, 27), "202605": AS_OF}


def test_dense_sequence_matches_row_number(spark):
    names = [f"n{(i * 7919) % 1000:04d}" for i in range(1000)]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    for parts in (1, 3, 16):
        got = {r["name"]: r["seq"] for r in dense_sequence(df, "name", partitions=parts).collect()}
        assert got == {n: i + 1 for i, n in enumerate(sorted(set(names)))}


def test_dense_sequence_is_consistent_after_a_shuffle(spark):
    # Far more rows than the range sampler keeps, arriving from a shuffle in no
    # fixed order: the counts and the indices must still share one partitioning.
    n = 20000
    df = (spark.range(0, 2 * n, numPartitions=7)
          .select((F.col("id") % n).alias("k"))
          .groupBy("k").agg(F.count(F.lit(1)).alias("c"))
          .select(F.format_string("k%06d", (F.col("k") * 7919) % n).alias("name")))
    rows = dense_sequence(df, "name", partitions=8).select("name", "seq").collect()
    assert len(rows) == n
    assert sorted(r["seq"] for r in rows) == list(range(1, n + 1))
    assert [r["name"] for r in sorted(rows, key=lambda r: r["seq"])] == sorted(r["name"] for r in rows)
