"""Compare a Spark job's result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ["page_clicks", "landing_lines", "sensor_messages", "sensor_readings", "login_events",
          "user_actions", "action_rules", "shop_orders", "app_payments", "provider_payments"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        return v.tz_localize(None) if v.tzinfo else v
    if isinstance(v, datetime.date):
        return pd.Timestamp(v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> Counter:
    out = Counter()
    for rec in pdf[columns].itertuples(index=False, name=None):
        out[tuple(_norm(x) for x in rec)] += 1
    return out


def spark_rows(df) -> tuple[list[str], Counter]:
    pdf = df.toPandas()
    for c in pdf.columns:
        if pd.api.types.is_datetime64_any_dtype(pdf[c]):
            pdf[c] = pd.to_datetime(pdf[c])
    return list(pdf.columns), rows_of(pdf, list(pdf.columns))


def duck_rows(con, sql: str, columns: list[str]) -> Counter:
    pdf = con.execute(sql).df()
    assert list(pdf.columns) == columns, (list(pdf.columns), columns)
    return rows_of(pdf, columns)


def assert_matches(df, con, sql: str, nonempty: bool = True):
    columns, got = spark_rows(df)
    want = duck_rows(con, sql, columns)
    if nonempty:
        assert sum(want.values()) > 0, "reference result is empty"
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}")


def assert_same(df, expected, nonempty: bool = True):
    """Two Spark results hold the same rows, as multisets, in ``expected``'s column order."""
    columns, want = spark_rows(expected)
    _, got = spark_rows(df.select(*columns))
    if nonempty:
        assert sum(want.values()) > 0, "expected result is empty"
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}")
