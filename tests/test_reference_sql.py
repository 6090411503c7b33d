"""Every query with reference SQL equals it on the small and the odd tables."""

import pytest

from compare import compare, data_root, duck
from horaria import catalog
from horaria.sql import reference_sql

SQL = reference_sql()


@pytest.fixture(scope="module")
def cons():
    return {s: duck(data_root(s)) for s in ("sf0.01", "odd")}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, cons, name, scale):
    result = getattr(catalog, name)(spark, data_root(scale))
    assert compare(result, cons[scale], SQL[name]) is None
