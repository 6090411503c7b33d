"""Laws the jobs must keep, checked on the small and the odd tables."""

import pytest
from pyspark.sql import functions as F

from compare import data_root
from horaria import catalog as C


def _total(df, col="hours"):
    return df.agg(F.coalesce(F.sum(col), F.lit(0.0))).collect()[0][0]


def _rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_weekly_hours_are_all_accounted_for(spark, scale):
    root = data_root(scale)
    buckets = {r["bucket"]: r["hours"] for r in C.hours_reconciliation(spark, root).collect()}
    assert set(buckets) == {"credited", "unknown_analyst", "empty_id", "new_client"}
    month = _total(C.hours_by_client_analyst(spark, root))
    assert sum(buckets.values()) == pytest.approx(month)
    assert buckets["credited"] == pytest.approx(_total(C.progress_by_ids(spark, root)))
    future = C.future_dated_hours(spark, root).select("client")
    assert future.exceptAll(C.hours_by_client_analyst(spark, root).select("client").distinct()).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backfills_agree_with_the_live_rollups(spark, scale):
    root = data_root(scale)
    live = C.client_summary(spark, root).select("client", "total_hours", "contract_hours", "avg_hours", "client_type")
    back = C.trailing_average_backfill(spark, root).where(F.col("run_month") == "202605").drop("run_month")
    assert _rows(back) == _rows(live)
    prog = C.monthly_progress_backfill(spark, root).where(F.col("month") == "202605").drop("month")
    assert _rows(prog) == _rows(C.progress_by_ids(spark, root))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_registry_keeps_records_and_ids_are_new(spark, scale):
    root = data_root(scale)
    before = C._t(spark, root).registry
    for after, new in ((C.monthly_refresh(spark, root), C.monthly_new_records(spark, root)),
                       (C.weekly_onboarding(spark, root), C.weekly_new_records(spark, root))):
        assert before.select("pos").exceptAll(after.select("pos")).count() == 0
        assert after.count() == before.count() + new.count()
        assert new.select("id").distinct().count() == new.count()
        assert new.join(before, "id", "left_semi").count() == 0
    # Records the weekly job did not create are unchanged.
    kept = C.weekly_onboarding(spark, root).join(before.select("pos"), "pos", "left_semi")
    assert _rows(kept) == _rows(before)


def test_results_do_not_depend_on_partitioning(spark):
    root = data_root("odd")
    names = ["client_summary", "monthly_refresh", "weekly_progress", "weekly_onboarding", "alias_closure"]
    first = {n: _rows(getattr(C, n)(spark, root)) for n in names}
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert {n: _rows(getattr(C, n)(spark, root)) for n in names} == first
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
