"""End-to-end jobs: read the telemetry tables from a folder and run one operator chain.

Reference SQL for a job, where its result can be stated in plain SQL, lives in
``plans/sql/<job>.sql`` (DuckDB dialect over the tables registered under their names);
the test suite compares each job with it.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql(name: str) -> str:
    """The reference SQL text of job ``name``."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
