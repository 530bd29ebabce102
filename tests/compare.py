"""Comparing a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif s.dtype == object:
            out[c] = s.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else v)
    return out


def _sort_key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    if isinstance(v, float):
        return (1, round(v, 6))
    if isinstance(v, (list, tuple)):
        return (2, tuple(_sort_key(x) for x in v))
    return (1, v)


def rows_of(df: pd.DataFrame) -> list[tuple]:
    df = _normalise(df)
    rows = [tuple(None if (isinstance(v, float) and math.isnan(v)) or v is pd.NaT else v
                  for v in r) for r in df.itertuples(index=False, name=None)]
    rows = [tuple(v.to_pydatetime() if isinstance(v, pd.Timestamp) else v for v in r) for r in rows]
    return sorted(rows, key=lambda r: tuple(_sort_key(v) for v in r))


def _close(va, ve, rel: float, abs_tol: float) -> bool:
    if hasattr(va, "item") and not isinstance(va, (list, tuple)):
        va = va.item()
    if hasattr(ve, "item") and not isinstance(ve, (list, tuple)):
        ve = ve.item()
    if isinstance(va, float) and math.isnan(va):
        va = None
    if isinstance(ve, float) and math.isnan(ve):
        ve = None
    if va is None or ve is None:
        return va is None and ve is None
    if isinstance(va, (list, tuple)) or isinstance(ve, (list, tuple)):
        return (isinstance(va, (list, tuple)) and isinstance(ve, (list, tuple)) and len(va) == len(ve)
                and all(_close(x, y, rel, abs_tol) for x, y in zip(va, ve)))
    if isinstance(va, dt.date) and isinstance(ve, dt.date):
        if not isinstance(va, dt.datetime) or not isinstance(ve, dt.datetime):
            va = va.date() if isinstance(va, dt.datetime) else va
            ve = ve.date() if isinstance(ve, dt.datetime) else ve
        return va == ve
    if isinstance(va, float) or isinstance(ve, float):
        return math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=abs_tol)
    return va == ve


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9,
                     abs_tol: float = 1e-6) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = rows_of(actual), rows_of(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        assert all(_close(va, ve, rel, abs_tol) for va, ve in zip(ra, re_)), (ra, re_)


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()
