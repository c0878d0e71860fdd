"""Jobs showing the user-extension points on the event tables, each with an example function."""

from __future__ import annotations

import re
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import window_start_ms
from tidewater.operators import custom
from tidewater.session import prepare
from tidewater.sources import landing
from tidewater.sources.tables import read_table


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return read_table(prepare(spark), tables, name)


# --- scalar function ------------------------------------------------------------------------

def _url_pattern():
    """Setup run once per task: the pattern that strips query strings and fragments."""
    return re.compile(r"[?#].*$")


def url_path(urls: pd.Series, pattern) -> pd.Series:
    """An example scalar function: the lower-cased path of a URL, without query or fragment."""
    return urls.str.strip().str.replace(pattern, "", regex=True).str.lower()


def custom_scalar_udf(spark: SparkSession, tables: str) -> DataFrame:
    """Every click with ``url_path`` computed by a user scalar function with one-time setup."""
    fn = custom.scalar_function(url_path, "string", setup=_url_pattern)
    return _table(spark, tables, "page_clicks").select("seq", "url", fn(F.col("url")).alias("url_path"))


# --- table function -------------------------------------------------------------------------

def whitespace_tokens(batch: pd.DataFrame) -> pd.DataFrame:
    """An example table function: one row per whitespace-separated token of each line."""
    toks = batch["line"].fillna("").str.split()
    out = batch[["file_name", "line_no"]].assign(token=toks).explode("token").dropna(subset=["token"])
    out["pos"] = out.groupby(level=0).cumcount().astype("int32") + 1
    return out[["file_name", "line_no", "pos", "token"]].reset_index(drop=True)


def custom_table_function(spark: SparkSession, tables: str) -> DataFrame:
    """Word-file lines turned into any number of token rows each by a user table function."""
    lines = landing.lines_under(_table(spark, tables, "landing_lines"), landing.WORDS_PREFIX)
    return custom.table_function(lines, whitespace_tokens,
                                 "file_name string, line_no long, pos int, token string")


# --- aggregate ------------------------------------------------------------------------------

class MeanTemperature(custom.Accumulator):
    """An example accumulator: count and sum of temperatures, merged across tasks."""

    def create(self) -> tuple[int, float, int]:
        return (0, 0.0, 0)

    def add(self, acc, rows):
        temps = rows["temperature"].astype(float)
        known = temps[~np.isnan(temps)]
        return (acc[0] + len(temps), acc[1] + float(known.sum()), acc[2] + len(known))

    def merge(self, a, b):
        return (a[0] + b[0], a[1] + b[1], a[2] + b[2])

    def result(self, acc) -> dict[str, Any]:
        return {"readings": acc[0], "mean_temperature": acc[1] / acc[2] if acc[2] else None}


def custom_aggregate(spark: SparkSession, tables: str) -> DataFrame:
    """Readings and mean temperature per sensor and 15-second window, by a user accumulator."""
    readings = _table(spark, tables, "sensor_readings").where(F.col("ts").isNotNull())
    windowed = readings.withColumn("window_start", window_start_ms("ts", 15_000))
    return custom.aggregate_with(windowed, ["sensor_id", "window_start"], MeanTemperature(), ["temperature"],
                                 "sensor_id string, window_start long, readings long, mean_temperature double")


# --- keyed process ----------------------------------------------------------------------------

PROCESS_SCHEMA = "stream string, key string, kind string, at_time long, value long"


class ClickTimers(custom.KeyedProcess):
    """Per user: each click sets a timer 10 s later; a firing reports the user's clicks so far."""

    def process(self, key, row, ctx):
        ctx.state["clicks"] = ctx.state.get("clicks", 0) + 1
        ctx.register_timer(row["ts"] + 10_000)
        return []

    def on_timer(self, key, time, ctx):
        return [{"stream": "clicks", "key": key, "kind": "timer", "at_time": time,
                 "value": ctx.state.get("clicks", 0)}]


class PaymentWatch(custom.KeyedProcess):
    """Per order over both payment logs: match app records to provider records within 5 s.

    An app record waits 5 s for a provider record (a timer); a provider
    record matches a waiting app record at once.
    """

    def process(self, key, row, ctx):
        waiting = ctx.state.setdefault("waiting", [])
        if row["side"] == "app":
            waiting.append(int(row["ts"]))
            ctx.register_timer(int(row["ts"]) + 5_001)
            return []
        hits = [t for t in waiting if t <= row["ts"] <= t + 5_000]
        for t in hits:
            waiting.remove(t)
        return [{"stream": "payments", "key": key, "kind": "matched", "at_time": t,
                 "value": int(row["ts"])} for t in hits]

    def on_timer(self, key, time, ctx):
        waiting = ctx.state.get("waiting", [])
        expired = [t for t in waiting if t + 5_001 <= time]
        for t in expired:
            waiting.remove(t)
        return [{"stream": "payments", "key": key, "kind": "provider_missing", "at_time": t,
                 "value": None} for t in expired]


def custom_keyed_process(spark: SparkSession, tables: str) -> DataFrame:
    """Two user keyed processes: click timers per user, and payment matching over both logs per order."""
    clicks = _table(spark, tables, "page_clicks").select("user_name", "ts", "seq")
    timers = custom.keyed_process(clicks, "user_name", "ts", ["seq"], ClickTimers, PROCESS_SCHEMA)
    app = _table(spark, tables, "app_payments").select("order_id", "ts")
    provider = _table(spark, tables, "provider_payments").select("order_id", "ts")
    both = custom.connect(app, provider, "order_id", "ts", "app", "provider")
    both = both.withColumn("__side_order", F.when(F.col("side") == "app", 0).otherwise(1))
    watch = custom.keyed_process(both, "order_id", "ts", ["__side_order"], PaymentWatch, PROCESS_SCHEMA)
    return timers.unionByName(watch)


CUSTOM_AGGREGATE_SQL = """
SELECT sensor_id, ts - ts % 15000 AS window_start, count(*) AS readings, avg(temperature) AS mean_temperature
FROM sensor_readings WHERE ts IS NOT NULL GROUP BY 1, 2
"""

CLICK_TIMERS_SQL = """
WITH c AS (SELECT user_name, ts FROM page_clicks WHERE user_name IS NOT NULL AND ts IS NOT NULL),
f AS (SELECT DISTINCT user_name, ts + 10000 AS t FROM c)
SELECT 'clicks' AS stream, f.user_name AS key, 'timer' AS kind, f.t AS at_time,
       (SELECT count(*) FROM c WHERE c.user_name = f.user_name AND c.ts <= f.t) AS value FROM f
"""
