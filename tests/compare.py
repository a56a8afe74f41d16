"""Comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "ledger_bronze",
    "extract_lines",
    "landing_objects",
    "file_notices",
    "silver_snapshot",
    "reject_log",
]


class Result:
    """Column names and rows of a query, NULL and NaN kept apart."""

    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows


def duckdb_rows(tables_dir: str, sql: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return Result(columns, cur.fetchall())


def spark_rows(df) -> Result:
    return Result(df.columns, [tuple(r) for r in df.collect()])


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return v
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, dt.date):
        return v
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(res: Result, columns: list[str]) -> list[tuple]:
    idx = [res.columns.index(c) for c in columns]
    return [tuple(_norm(row[i]) for i in idx) for row in res.rows]


def _key_part(x):
    if isinstance(x, dt.datetime) and x.time() == dt.time(0):
        x = x.date()
    if isinstance(x, float) and not math.isnan(x):
        x = float(f"{x:.6g}")
    if isinstance(x, int) and not isinstance(x, bool):
        x = float(x)
    return (x is None, type(x).__name__ if not isinstance(x, dt.date) else "date", repr(x))


def _sort_key(row):
    return tuple(_key_part(x) for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dt.date) and isinstance(b, dt.date) and (isinstance(a, dt.datetime) != isinstance(b, dt.datetime)):
        a = a.date() if isinstance(a, dt.datetime) else a
        b = b.date() if isinstance(b, dt.datetime) else b
        return a == b
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, expected: Result, ignore: tuple[str, ...] = ()):
    """Same columns and the same multiset of rows, floats within tolerance."""
    got = spark_rows(spark_df)
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    columns = [c for c in got.columns if c not in ignore]
    assert got.columns == expected.columns
    g = sorted(_rows(got, columns), key=_sort_key)
    e = sorted(_rows(expected, columns), key=_sort_key)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(g, e)):
        assert _close(x, y), f"row {i} differs:\n got      {x}\n expected {y}"
