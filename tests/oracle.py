"""Compare a Spark result with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("price_bars", "trading_sessions", "membership_intervals", "index_pages", "prediction_files")


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(df: pd.DataFrame, columns, date_cols=()) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False):
        vals = [_norm(x) for x in rec]
        for i, c in enumerate(columns):
            if c in date_cols and vals[i] is not None:
                vals[i] = str(vals[i])[:10]
        out.append(tuple(vals))
    return out


def _key(t):
    def one(x):
        if x is None:
            return (0, 0.0, "")
        if isinstance(x, (int, float)) and not isinstance(x, bool):
            return (1, round(float(x), 6), "")
        return (2, 0.0, str(x))

    return tuple(one(x) for x in t)


def same(a, b, rel=1e-6, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return str(a) == str(b)


def assert_same(spark_df, root: str, sql: str, rel=1e-6, abs_=1e-9):
    cols = spark_df.columns
    date_cols = {f.name for f in spark_df.schema.fields if f.dataType.typeName() == "date"}
    got = rows(spark_df.toPandas(), cols, date_cols)
    want = rows(duck(root, sql), cols, date_cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        assert all(same(x, y, rel, abs_) for x, y in zip(g, w)), f"{g} != {w}"
