"""Column expressions against plain-Python statements of the same rules."""

import datetime as dt
import unicodedata
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from horaria.functions.classify import classify_client
from horaria.functions.dates import current_month, is_calendar_key, trailing_months
from horaria.functions.ids import id_number_digits, id_number_strict
from horaria.functions.numbers import monthly_average
from horaria.functions.text import WHITESPACE, fold_name, strip_ws


def test_trailing_months():
    assert trailing_months(dt.date(2026, 5, 4)) == (20260201, 20260430)
    assert trailing_months(dt.date(2026, 1, 1)) == (20251001, 20251231)
    assert trailing_months(dt.date(2024, 3, 15)) == (20231201, 20240229)


def test_current_month():
    assert current_month(dt.date(2026, 12, 31)) == (20261201, 20261231)
    assert current_month(dt.date(2024, 2, 10)) == (20240201, 20240229)


def test_average_rounding_cases(spark):
    totals = [0.45, 0.75, 1.35, 1.95, 3.75, 30.0, -0.15, 0.0]
    df = spark.createDataFrame([(t,) for t in totals], "t double")
    got = [r[0] for r in df.select(monthly_average(F.col("t"))).collect()]
    assert got == [0.1, 0.2, 0.5, 0.7, 1.2, 10.0, round(-0.15 / 3, 1), 0.0]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(min_value=-100000, max_value=2000000), min_size=1, max_size=200))
def test_average_matches_python_round(spark, cents):
    totals = [float(Decimal(c) / 100) for c in cents]
    df = spark.createDataFrame([(t,) for t in totals], "t double")
    got = [r[0] for r in df.select(monthly_average(F.col("t"))).collect()]
    assert got == [round(t / 3, 1) for t in totals]


def test_strip_matches_python(spark):
    # Made-up names padded with every white-space character Python strips.
    samples = [WHITESPACE + "Acme" + WHITESPACE, " Birch　", " a b ", "", "​zero"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    assert [r[0] for r in df.select(strip_ws(F.col("s"))).collect()] == [s.strip() for s in samples]


def _py_fold(s):
    s = " ".join(s.split())
    s = "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c))
    return s.lower()


def test_fold_matches_unicode_decomposition(spark):
    samples = ["  Fundación  Ñandú Verde ", "FUNDACION NANDU VERDE", "Cooperativa Áurea", "Ça  Va"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    assert [r[0] for r in df.select(fold_name(F.col("s"))).collect()] == [_py_fold(s) for s in samples]


def test_classify(spark):
    rows = [(" MANTENCION ", None), ("mantención", "x"), (None, None), ("proyecto", None),
            ("proyecto", " Paquete de horas"), ("Proyecto ", "bolsa paquete"), ("otro", "paquete")]
    df = spark.createDataFrame(rows, "k string, m string")
    got = [r[0] for r in df.select(classify_client(F.col("k"), F.col("m"))).collect()]
    assert got == ["monthly", "other", "other", "other", "package", "package", "other"]


def _py_strict(i):
    if i is None or not i.startswith("c"):
        return None
    try:
        v = int(i[1:])
    except ValueError:
        return None
    if not i[1:].strip().lstrip("+").replace("_", "").isascii():
        return None
    return v if 0 <= v < 2**63 else None


def _py_digits(i):
    if i is None or not i.startswith("c"):
        return None
    d = "".join(ch for ch in i[1:] if "0" <= ch <= "9")
    return int(d) if d and int(d) < 2**63 else None


IDS = ["c7", "c12_v2", "x99", "C50", "c", "c007", "c1_0", "c-3", "c1.5", "c 7", "c+7", "", None,
       "c99999999999999999999", "c1__2", "c_1", "c 12　", "c+-3", "c 1 2"]


def test_id_numbers_match_python(spark):
    df = spark.createDataFrame([(i,) for i in IDS], "id string")
    got = df.select(id_number_strict(F.col("id")).alias("s"), id_number_digits(F.col("id")).alias("d")).collect()
    for i, r in zip(IDS, got):
        exp = _py_strict(i)
        assert (r["s"] if r["s"] is None or r["s"] >= 0 else None) == exp, i
        assert r["d"] == _py_digits(i), i


def test_calendar_keys(spark):
    keys = [20260230, 20260332, 0, 20240229, 20250229, 20261231, 20261301, 19991231, 99991231, None, -20260101]

    def ok(k):
        try:
            return k is not None and k > 0 and dt.date(k // 10000, k // 100 % 100, k % 100) is not None
        except ValueError:
            return False
    df = spark.createDataFrame([(k,) for k in keys], "k int")
    got = [r[0] for r in df.select(is_calendar_key(F.col("k"))).collect()]
    assert got == [ok(k) for k in keys]
