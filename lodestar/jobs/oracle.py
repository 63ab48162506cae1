"""Reference SQL for checking jobs: DuckDB statements over the input tables as views.

Each ``sql/<query>.sql`` file states in plain SQL what the job of the same
name returns, for the jobs whose result SQL can state exactly.  Tests run
them with DuckDB over the same parquet tables and compare.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def reference_sql() -> dict:
    """{query name: SQL text} for every reference statement shipped with the jobs."""
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
