"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file reads the raw tables registered as views under their
own names and computes the query for the default run date.  Tests compare the
Spark result with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    out = {}
    for f in sorted(resources.files(__package__).iterdir()):
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text(encoding="utf-8")
    return out
