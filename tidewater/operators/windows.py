"""Time windows over event-time columns: tumbling, offset, hopping, cumulating, session.

Windows are half-open ``[start, end)``, aligned to the epoch (plus an optional
offset), and emit nothing when empty. Counting is a ``groupBy`` with partial
aggregation, so a hot key is combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.time import duration, epoch_to_timestamp, window_start_ms
from tidewater.operators.custom import map_groups
from tidewater.operators.scan import DEFAULT_ROWS_PER_BUCKET, found_hot_keys, keyed_scan, last_of, max_of


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def window_counts(df: DataFrame, key: str | Sequence[str], ts_ms: str, size_ms: int,
                  slide_ms: int | None = None, offset_ms: int = 0,
                  counted: Column | None = None, cnt: str = "cnt") -> DataFrame:
    """Count rows per key and event-time window of ``ts_ms`` (epoch ms).

    ``slide_ms`` makes the windows hop (each row lies in ``size / slide``
    windows); ``offset_ms`` shifts their alignment. ``counted`` counts only
    non-null values of that expression (default: every row). Rows with a null
    key or time are left out. Output: keys, ``window_start``, ``window_end``,
    ``cnt``.
    """
    keys = _keys(key)
    et = epoch_to_timestamp(ts_ms)
    slide = duration(slide_ms or size_ms)
    win = F.window(et, duration(size_ms), slide, duration(offset_ms))
    rows = df.where(F.col(ts_ms).isNotNull())
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    agg = F.count(counted) if counted is not None else F.count(F.lit(1))
    return (rows.groupBy(*keys, win.alias("w")).agg(agg.alias(cnt))
            .select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), cnt))


def cumulating_counts(df: DataFrame, key: str | Sequence[str], ts_ms: str, step_ms: int,
                      size_ms: int, cnt: str = "cnt") -> DataFrame:
    """Count rows in windows sharing a period start and growing by ``step_ms``.

    Each period ``[s, s + size)`` has windows ``[s, s + step)``, ``[s, s + 2 step)``
    up to the whole period; a row counts in every window of its period whose
    end is after it. Rows are first counted per step of their period (partial
    aggregation), then each step's count is added to the windows that end
    after it.
    """
    keys = _keys(key)
    if size_ms % step_ms:
        raise ValueError("size_ms must be a multiple of step_ms")
    t = F.col(ts_ms)
    rows = df.where(t.isNotNull())
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    period = window_start_ms(t, size_ms)
    steps = (rows.groupBy(*keys, period.alias("p"), F.floor((t - period) / step_ms).cast("int").alias("s"))
             .agg(F.count(F.lit(1)).alias("n")))
    expanded = steps.select(*keys, "p", "n", F.explode(F.sequence(F.col("s") + 1, F.lit(size_ms // step_ms)))
                            .alias("e"))
    return (expanded.groupBy(*keys, "p", "e").agg(F.sum("n").alias(cnt))
            .select(*keys, epoch_to_timestamp("p").alias("window_start"),
                    epoch_to_timestamp(F.col("p") + F.col("e") * step_ms).alias("window_end"),
                    F.col(cnt).cast("long").alias(cnt)))


def with_sessions(df: DataFrame, key: str, ts_ms: str, gap_ms: int, tiebreak: str,
                  session: str = "session_start", rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """``df`` with the first event time of every row's session; rows without key or time are left out.

    A row more than ``gap_ms`` after the key's previous one starts a session;
    rows exactly one gap apart stay together. Computed as two running scans
    (previous time, then latest session start), which split hot keys.
    """
    t = F.col(ts_ms)
    rows = df.where(t.isNotNull() & F.col(key).isNotNull())
    hot = found_hot_keys(rows, [key], ts_ms, rows_per_bucket)
    order = [ts_ms, tiebreak]
    prev = keyed_scan(rows, [key], order, {"__prev": last_of(ts_ms)}, split_on=ts_ms, exclusive=True, hot=hot)
    starts = prev.withColumn("__start", F.when(F.col("__prev").isNull() | (t - F.col("__prev") > gap_ms), t))
    return (keyed_scan(starts, [key], order, {session: max_of("__start")}, split_on=ts_ms, hot=hot)
            .drop("__prev", "__start"))


def session_counts(df: DataFrame, key: str, ts_ms: str, gap_ms: int, tiebreak: str,
                   cnt: str = "cnt", rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Count rows per key and session (see ``with_sessions``).

    ``window_start`` is the first event time, ``window_end`` the last plus the gap.
    """
    sessions = with_sessions(df.select(key, ts_ms, tiebreak), key, ts_ms, gap_ms, tiebreak, "__session", rows_per_bucket)
    return (sessions.groupBy(key, "__session").agg(F.max(ts_ms).alias("__hi"), F.count(F.lit(1)).alias(cnt))
            .select(key, epoch_to_timestamp("__session").alias("window_start"),
                    epoch_to_timestamp(F.col("__hi") + gap_ms).alias("window_end"), cnt))


def processing_time_counts(df: DataFrame, key: str, clock: str, size_ms: int,
                           cnt: str = "cnt") -> DataFrame:
    """Count records per key in tumbling windows of a processing-time column (a timestamp)."""
    rows = df.where(F.col(key).isNotNull() & F.col(clock).isNotNull())
    return (rows.groupBy(key, F.window(clock, duration(size_ms)).alias("w"))
            .agg(F.count(F.lit(1)).alias(cnt))
            .select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), cnt))


def window_apply(df: DataFrame, key: str, ts_ms: str, size_ms: int,
                 fn: Callable[[pd.DataFrame], Any], schema: T.StructType | str) -> DataFrame:
    """Run ``fn`` on all rows of each key and tumbling window at once.

    ``fn`` gets a pandas DataFrame of the group's rows plus ``window_start``
    and ``window_end`` (epoch ms) and returns rows of ``schema``: a DataFrame,
    or a dict for one row, or a list of dicts. A group is bounded by the
    window, so even a hot key's group stays small; many small groups share
    one Arrow batch (see ``map_groups``).
    """
    start = window_start_ms(ts_ms, size_ms)
    rows = (df.where(F.col(key).isNotNull() & F.col(ts_ms).isNotNull())
            .withColumn("window_start", start).withColumn("window_end", start + size_ms))
    names = [f.name for f in (T._parse_datatype_string(schema) if isinstance(schema, str) else schema).fields]

    def per_batch(pdf: pd.DataFrame) -> pd.DataFrame:
        records: list[dict] = []
        frames: list[pd.DataFrame] = []
        for _, group in pdf.groupby([key, "window_start"], sort=False):
            out = fn(group)
            if isinstance(out, pd.DataFrame):
                frames.append(out)
            elif isinstance(out, dict):
                records.append(out)
            else:
                records.extend(out)
        if records:
            frames.append(pd.DataFrame.from_records(records, columns=names))
        return pd.concat(frames, ignore_index=True) if frames else pd.DataFrame(columns=names)

    return map_groups(rows, [key, "window_start"], [ts_ms], per_batch, schema)
