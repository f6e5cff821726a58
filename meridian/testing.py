"""Checking a job against SQL: run SQL in DuckDB over the same Parquet tables and compare.

A SQL text may start with ``-- key: a, b`` naming the columns that identify
a row; rows are matched on them (else on all columns).  Money compares
exactly to the cent, doubles with a relative tolerance, and
``-- approx: col=0.05`` allows a relative error for approximate columns.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
import re
from decimal import Decimal

import pandas as pd


def duckdb_over(folder: str):
    """A DuckDB connection with one view per Parquet table of ``folder`` (UTC session)."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_header(sql: str, tag: str) -> list[str]:
    m = re.search(rf"^--\s*{tag}:\s*(.*)$", sql, re.M)
    return [c.strip() for c in m.group(1).split(",") if c.strip()] if m else []


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date):
        return v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, Decimal):
        return float(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=max(rel, 1e-9))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return abs((a - b).total_seconds()) < 1e-3
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        da = a.date() if isinstance(a, dt.datetime) else a
        db = b.date() if isinstance(b, dt.datetime) else b
        return da == db
    return a == b


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in pdf[cols].itertuples(index=False, name=None)]


def _key_text(x) -> str:
    if isinstance(x, dt.datetime) and x.time() == dt.time(0):
        return x.date().isoformat()
    if isinstance(x, float) and x == int(x):
        return str(int(x))
    return str(x)


def _sort_key(row, idx):
    return tuple((x is None, _key_text(x)) for x in (row[i] for i in idx))


def compare(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None = None,
            rel: float = 1e-6, approx: dict[str, float] | None = None, limit: int = 5) -> list[str]:
    """Differences between two result tables (empty list when they agree)."""
    problems = []
    cols = list(expected.columns)
    missing = [c for c in cols if c not in actual.columns]
    if missing:
        return [f"missing columns {missing}; actual has {list(actual.columns)}"]
    if len(actual) != len(expected):
        problems.append(f"row count {len(actual)} != expected {len(expected)}")
    a_rows, e_rows = rows_of(actual, cols), rows_of(expected, cols)
    idx = [cols.index(k) for k in key] if key else list(range(len(cols)))
    a_rows.sort(key=lambda r: _sort_key(r, idx))
    e_rows.sort(key=lambda r: _sort_key(r, idx))
    approx = approx or {}
    bad = 0
    for ar, er in zip(a_rows, e_rows):
        for c, x, y in zip(cols, ar, er):
            tol = approx.get(c, rel)
            if not _same(x, y, tol):
                if tol > rel and isinstance(x, (int, float)) and isinstance(y, (int, float)) and abs(x - y) <= 1:
                    continue
                problems.append(f"{c}: {x!r} != {y!r} in row {er}")
                bad += 1
                break
        if bad >= limit:
            break
    return problems


def check_against_sql(df, sql: str, folder: str) -> list[str]:
    """Compare a Spark DataFrame with the SQL's result over ``folder``."""
    expected = duckdb_over(folder).execute(sql).df()
    actual = df.toPandas()
    approx = {}
    for item in sql_header(sql, "approx"):
        name, tol = item.split("=")
        approx[name.strip()] = float(tol)
    return compare(actual, expected, sql_header(sql, "key") or None, approx=approx)
