"""Comparison helpers: run expected-result SQL in DuckDB and compare unordered results."""

from __future__ import annotations

import datetime
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("flight_records", "flight_feed", "delay_updates", "carriers", "airports")


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con.execute(sql).df()


def _norm(v, digits: int):
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        text = str(v)
        return text[:10] if text.endswith("00:00:00") else text
    if isinstance(v, datetime.datetime):
        return str(pd.Timestamp(v))
    if isinstance(v, datetime.date):
        return str(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    try:
        if v is None or pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(frame: pd.DataFrame, digits: int = 6) -> list:
    out = [tuple(_norm(x, digits) for x in r) for r in frame.itertuples(index=False)]
    return sorted(out, key=repr)


def assert_same_rows(spark_df, sql: str, data_dir: str, digits: int = 6) -> None:
    got = spark_df.toPandas()
    want = duck(sql, data_dir)
    assert list(got.columns) == list(want.columns)
    a, b = rows_of(got, digits), rows_of(want, digits)
    assert len(a) == len(b)
    assert a == b, (sorted(set(a) - set(b), key=repr)[:3], sorted(set(b) - set(a), key=repr)[:3])
