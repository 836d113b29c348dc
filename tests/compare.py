"""Comparison of a Spark result with a reference result, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("preprints", "preprint_batches", "month_tallies", "snapshot_lines")


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.date()
    if isinstance(v, dt.datetime):
        return v.date()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            a, b = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if rel == 0.0:
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row: tuple):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(v)) for v in row)


def mismatches(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> list[str]:
    """Differences between two results, compared as multisets with float tolerance
    (``rel=0.0``: floats must be equal)."""
    cols = list(expected.columns)
    if list(actual.columns) != cols:
        return [f"columns differ: {list(actual.columns)} vs {cols}"]
    a = sorted(rows_of(actual, cols), key=_key)
    e = sorted(rows_of(expected, cols), key=_key)
    if len(a) != len(e):
        return [f"row count {len(a)} vs {len(e)}"]
    problems = []
    for x, y in zip(a, e):
        if not all(_close(p, q, rel) for p, q in zip(x, y)):
            problems.append(f"{x} != {y}")
            if len(problems) > 5:
                break
    return problems
