"""Comparison helpers: run reference SQL in DuckDB over the Parquet tables
of a folder and compare a Spark result with it row by row."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, f)}')")
    return con.execute(sql).df()


def _norm(v):
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating, float)):
        f = float(v)
        return int(f) if f.is_integer() and abs(f) < 2 ** 53 else f
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _close(a, b, tol: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], tol: float = 1e-9) -> None:
    """Same columns (by name), same keys, values equal (floats within ``tol``)."""
    cols = list(expected.columns)
    assert set(cols) <= set(actual.columns), f"missing columns {set(cols) - set(actual.columns)}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"

    def keyed(df):
        out = {}
        for r in rows(df, cols):
            k = tuple(r[cols.index(c)] for c in key)
            assert k not in out, f"duplicate key {k}"
            out[k] = r
        return out

    a, e = keyed(actual), keyed(expected)
    assert set(a) == set(e), f"keys differ, e.g. {list(set(a) ^ set(e))[:5]}"
    bad = [(k, a[k], e[k]) for k in e if not _close(a[k], e[k], tol)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
