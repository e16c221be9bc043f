"""Compare a Spark result with DuckDB SQL over the same landed tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = ("snapshots", "teams", "elements", "fixtures", "element_types")


def duckdb_frame(data_dir: Path, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None).to_pydatetime()
    return v


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[list(columns)].itertuples(index=False, name=None)]


def assert_same_rows(spark_df, expected: pd.DataFrame, key) -> None:
    """Same columns, same number of rows, and equal rows when both sides are sorted by ``key``."""
    cols = spark_df.columns
    assert cols == list(expected.columns), (cols, list(expected.columns))
    g = [tuple(_norm(v) for v in row) for row in spark_df.collect()]
    assert len(g) == len(expected), (len(g), len(expected))
    e = rows_of(expected, cols)
    idx = [cols.index(k) for k in key]

    def k(row):
        return tuple((x is None, x) for x in (row[i] for i in idx))

    g.sort(key=k)
    e.sort(key=k)
    for gr, er in zip(g, e):
        assert all(_close(a, b) for a, b in zip(gr, er)), (gr, er)
