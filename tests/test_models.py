"""Models: the forecast against a direct least-squares fit, the type model on held-out records."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from builders import project, record, tables
from compare import data_root
from horaria import catalog as C
from horaria.config import JobConfig
from horaria.operators.model import TYPES, client_type_model, labelled_clients, suggested_types, type_pipeline


def _month_index(yyyymm: int) -> int:
    return (yyyymm // 100) * 12 + yyyymm % 100 - 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_is_the_least_squares_line(spark, scale):
    root = data_root(scale)
    as_of = C.AS_OF
    last = _month_index(as_of.year * 100 + as_of.month) - 1
    first = last - 11
    series = {}
    for r in C.monthly_hours_history(spark, root).collect():
        i = _month_index(r["work_month"])
        if first <= i <= last:
            series.setdefault(r["client"], np.zeros(12))[i - first] += r["hours"]
    expected = {}
    x = np.arange(12, dtype=float)
    for client, y in series.items():
        slope, intercept = np.polyfit(x, y, 1)
        for h in (1, 2, 3):
            i = last + h
            expected[(client, (i // 12) * 100 + i % 12 + 1)] = (max(0.0, intercept + slope * (11 + h)), y.mean())
    got = {(r["client"], r["forecast_month"]): (r["forecast_hours"], r["trailing_mean_hours"])
           for r in C.hours_forecast(spark, root).collect()}
    assert expected, "the history window holds no hours"
    assert got.keys() == expected.keys()
    for k, (hours, mean) in expected.items():
        assert got[k][0] == pytest.approx(hours, rel=1e-9, abs=1e-6), k
        assert got[k][1] == pytest.approx(mean, rel=1e-9, abs=1e-9), k


def _client(i, kind, modality, name):
    # Made-up clients whose hand-set type follows their projects.
    return [project(10 * i + j, f"Client {i:03d}", name, kind=kind, modality=modality, contract=20 + j)
            for j in range(1 + i % 3)]


def test_type_model_predicts_held_out_types(spark):
    shapes = {"monthly": ("mantencion", "Mensual", "Soporte"), "package": ("proyecto", "Paquete 30 HRS", "Paquete"),
              "other": ("proyecto", "Cerrado", "Desarrollo")}
    projects, registry = [], []
    for i in range(90):
        kind = TYPES[i % 3]
        projects += _client(i, *shapes[kind])
        registry.append(record(i, f"c{i}", f"Client {i:03d}", type_=kind, auto=False))
    t = tables(spark, projects=projects, registry=registry)
    data = labelled_clients(t, JobConfig())
    # Every third block of three records is held out, so each type is in both parts.
    block = (F.col("pos") / 3).cast("int") % 3 == 0
    held_out = data.where(block)
    model = type_pipeline().fit(data.where(~block))
    rows = suggested_types(model, held_out).collect()
    assert len(rows) == 30
    accuracy = sum(r["suggested_type"] == r["stored_type"] for r in rows) / len(rows)
    assert accuracy >= 0.9
    assert all(0.0 < r["confidence"] <= 1.0 for r in rows)


def test_every_record_that_a_job_added_gets_a_type(spark):
    # Made-up clients; the last one has no project.
    projects = [p for i in range(12) for p in _client(i, "mantencion" if i % 2 else "proyecto", None, "Soporte")]
    registry = [record(i, f"c{i}", f"Client {i:03d}", type_="monthly" if i % 2 else "other", auto=i > 9) for i in range(13)]
    rows = {r["id"]: r for r in client_type_model(tables(spark, projects=projects, registry=registry), JobConfig()).collect()}
    assert {id_: r["suggested_type"] for id_, r in rows.items() if id_ != "c12"} == {"c10": "other", "c11": "monthly"}
    assert rows["c12"]["rule_type"] == "other" and rows["c12"]["suggested_type"] in TYPES
