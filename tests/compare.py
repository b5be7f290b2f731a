"""Compare a Spark result with expected rows as multisets, floats with tolerance."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["battery_readings", "telemetry_lines", "telemetry_messages", "voltage_store", "voltage_hash"]


def duckdb_rows(sql: str, folder: str):
    """Rows of a DuckDB query as an Arrow table (nulls stay nulls, NaN stays NaN)."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).to_arrow_table()


def spark_rows(df):
    """A Spark result as an Arrow table."""
    return df.toArrow()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (1, v)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return (3, tuple(_norm(x) for x in v))
    if isinstance(v, pd.Timestamp):
        return (1, v.value)
    try:
        if pd.isna(v):
            return (0, "")
    except (TypeError, ValueError):
        pass
    return (1, v)


def _close(a, b, rel):
    if a[0] != b[0]:
        return False
    if a[0] == 3:
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
    x, y = a[1], b[1]
    if isinstance(x, float) or isinstance(y, float):
        try:
            return math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    return x == y


def rows_of(table, cols: list[str]):
    if hasattr(table, "read_all"):
        table = table.read_all()
    data = {c: table.column(c).to_pylist() for c in cols}
    n = table.num_rows
    return [tuple(_norm(data[c][i]) for c in cols) for i in range(n)]


def assert_same_rows(actual, expected, rel: float = 1e-9,
                     columns: list[str] | None = None) -> None:
    if hasattr(expected, "read_all"):
        expected = expected.read_all()
    cols = columns or list(expected.column_names)
    assert list(actual.column_names) == cols, (
        f"columns differ: {list(actual.column_names)} vs {cols}"
    )
    a = rows_of(actual, cols)
    e = rows_of(expected, cols)
    assert len(a) == len(e), f"row count {len(a)} != expected {len(e)}"
    a.sort(key=_sort_key)
    e.sort(key=_sort_key)
    for i, (x, y) in enumerate(zip(a, e)):
        if not all(_close(p, q, rel) for p, q in zip(x, y)):
            raise AssertionError(f"row {i} differs:\n actual   {x}\n expected {y}")


def _sort_key(row):
    return tuple((k, repr(v) if not isinstance(v, (int, float)) else v) for k, v in row)
