"""Run a query and its reference SQL (DuckDB over the same Parquet tables) and compare."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in glob.glob(os.path.join(data_dir, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM '{f}'")
    return con


def _cell(v):
    if isinstance(v, dict):
        return tuple(_cell(x) for x in v.values())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_cell(x) for x in v)
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None if v is None else "NaN"
    if isinstance(v, (float, np.floating)):
        return round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert(None).isoformat() if v.tzinfo else v.isoformat()
    return v


def rows(df: pd.DataFrame, columns) -> list:
    out = []
    for rec in df[list(columns)].itertuples(index=False):
        out.append(tuple(_cell(None if (not isinstance(v, (list, tuple, dict, np.ndarray)) and pd.isna(v)) else v) for v in rec))
    return sorted(out, key=repr)


def assert_same(spark_df, con, sql: str) -> None:
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns) or set(got.columns) == set(want.columns), (got.columns, want.columns)
    a, b = rows(got, got.columns), rows(want, got.columns)
    assert len(a) == len(b), (len(a), len(b))
    assert a == b, [x for x in zip(a, b) if x[0] != x[1]][:3]
