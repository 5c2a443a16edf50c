"""Compare a Spark job's rows with the rows of reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["bars_raw", "fetch_runs", "tickers"]


def duckdb_rows(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, np.ndarray):
        return tuple(v.tolist())
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, (dt.date, dt.datetime, pd.Timestamp)):
        v = pd.Timestamp(v)
        return v.tz_convert(None) if v.tzinfo else v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-6, abs_tol: float = 1e-6):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    cols = list(got.columns)
    g_rows = [tuple(_norm(v) for v in r) for r in got.itertuples(index=False)]
    e_rows = [tuple(_norm(v) for v in r) for r in expected.itertuples(index=False)]
    floats = {c for c in cols if pd.api.types.is_float_dtype(got[c]) or pd.api.types.is_float_dtype(expected[c])}
    exact_idx = [i for i, c in enumerate(cols) if c not in floats]

    def exact_key(r):
        return _key([r[i] for i in exact_idx]) + _key([None if r[i] is None else round(r[i], 3)
                                                      for i in range(len(cols)) if i not in exact_idx])

    g_rows.sort(key=exact_key)
    e_rows.sort(key=exact_key)
    for g, e in zip(g_rows, e_rows):
        for i, c in enumerate(cols):
            a, b = g[i], e[i]
            if c in floats:
                if a is None or b is None:
                    assert a is None and b is None, (c, g, e)
                else:
                    assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), (c, a, b, g, e)
            else:
                assert a == b, (c, a, b, g, e)
