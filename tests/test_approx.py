"""Approximate aggregates stay within their stated error of the exact answers."""

from pyspark.sql import functions as F

from compare import data_root
from horaria import catalog


def test_distinct_staff_within_bound(spark):
    root = data_root("sf0.01")
    approx = {r["client"]: r["distinct_staff"] for r in catalog.approx_distinct_staff_per_client(spark, root).collect()}
    exact = {r["client"]: r["d"] for r in catalog.eligible_entries(spark, root).groupBy("client")
             .agg(F.count_distinct("staff_id").alias("d")).collect()}
    assert approx.keys() == exact.keys()
    for c, d in exact.items():
        assert abs(approx[c] - d) <= max(1, 0.05 * d)


def test_quantiles_within_rank_bound(spark):
    root = data_root("sf0.01")
    values = {}
    for r in catalog.eligible_entries(spark, root).where(F.col("hours").isNotNull()).select("client", "hours").collect():
        values.setdefault(r["client"], []).append(float(r["hours"]))
    got = catalog.approx_hours_quantiles(spark, root).collect()
    assert {r["client"] for r in got} == set(values)
    for r in got:
        v = sorted(values[r["client"]])
        n = len(v)
        assert r["n"] == n
        for q, x in ((0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i + 1 for i, y in enumerate(v) if y == x]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
