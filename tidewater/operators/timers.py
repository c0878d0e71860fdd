"""Per-key timers in batch form: timer firings, processing-time totals, periodic counts."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.custom import map_groups
from tidewater.operators.scan import DEFAULT_ROWS_PER_BUCKET, keyed_scan, sum_of


def event_time_timer_rows(df: DataFrame, key: str, ts: str, seq: str, delay_ms: int) -> DataFrame:
    """An ``arrival`` row per event and a ``timer`` row per distinct key and fire time ``ts + delay``.

    Output: ``kind, <key>, at_time, seq`` (seq null on timers). Timers are
    deduplicated per key and time with a partial aggregation.
    """
    rows = df.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    arrivals = rows.select(F.lit("arrival").alias("kind"), key, F.col(ts).alias("at_time"), seq)
    timers = (rows.select(key, (F.col(ts) + delay_ms).alias("at_time")).distinct()
              .select(F.lit("timer").alias("kind"), key, "at_time", F.lit(None).cast("long").alias(seq)))
    return arrivals.unionByName(timers)


def processing_time_totals(df: DataFrame, key: str, clock: str, delay_ms: int,
                           tiebreak: list[str], rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Arrival rows, and per distinct key and fire time ``clock + delay`` the key's record count by then.

    ``clock`` is a timestamp column. Fire times are merged into the key's
    records in time order (records first at equal times), and a running count
    of records gives each timer's total. Output: ``kind, <key>, at_time, total``.
    """
    rows = df.where(F.col(key).isNotNull() & F.col(clock).isNotNull())
    micros = F.unix_micros(F.col(clock))
    records = rows.select(key, micros.alias("__t"), F.lit(0).alias("__kind"),
                          *[F.col(c).cast("long").alias(f"__o{i}") for i, c in enumerate(tiebreak)])
    fires = (rows.select(key, (micros + F.lit(delay_ms * 1000)).alias("__t")).distinct()
             .select(key, "__t", F.lit(1).alias("__kind"),
                     *[F.lit(None).cast("long").alias(f"__o{i}") for i in range(len(tiebreak))]))
    merged = records.unionByName(fires)
    order = ["__t", "__kind", *[f"__o{i}" for i in range(len(tiebreak))]]
    counted = keyed_scan(merged, [key], order, {"__total": sum_of(1 - F.col("__kind"))},
                         split_on="__t", rows_per_bucket=rows_per_bucket)
    timers = counted.where(F.col("__kind") == 1).select(
        F.lit("timer").alias("kind"), key, F.timestamp_micros("__t").alias("at_time"),
        F.col("__total").cast("long").alias("total"))
    arrivals = rows.select(F.lit("arrival").alias("kind"), key, F.col(clock).alias("at_time"),
                           F.lit(None).cast("long").alias("total"))
    return arrivals.unionByName(timers)


#: Time ranges of a key that are worked on apart, in periods.
PERIODS_PER_RANGE = 6
_NO_PERIOD = -(1 << 62)


def periodic_counts(df: DataFrame, key: str, ts: str, period_ms: int) -> DataFrame:
    """Per key, the cumulative row count at the end of each period a row opens.

    In time order, a row opens a period ending at ``ts + period`` when no
    period is open; rows at or before the end belong to it. Output: ``<key>,
    fire_ts, cnt`` where ``cnt`` counts the key's rows with ``ts <= fire_ts``.

    A key's rows are counted per millisecond and cut into time ranges of a few
    periods, so a range is small however busy the key is. Each range first
    works out which period leaves it for every period that could enter it.
    Only these short tables meet per key, where following them from range to
    range gives the period that does enter each one. With it, all ranges fire
    their timers independently.
    """
    width = PERIODS_PER_RANGE * period_ms
    moments = df.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).groupBy(
        F.floor(F.col(ts) / width).alias("part"), F.col(key).alias("who"), F.col(ts).alias("at")).agg(F.count("*").alias("n"))
    ranges = moments.groupBy("who", "part").agg(
        F.sum("n").alias("total"), F.array_sort(F.collect_list(F.struct("at", "n"))).alias("moments")).select(
        "who", "part", "total", F.col("moments.at").alias("at"), F.col("moments.n").alias("n"))

    kind = df.schema[key].dataType.simpleString()

    def crossings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = [_crossings(at, part * width, period_ms) for at, part in zip(pdf["at"], pdf["part"])]
            yield pdf[["who", "part", "total"]].assign(until=[u for u, _ in found], leaves=[e for _, e in found])

    steps = ranges.mapInPandas(
        crossings, f"who {kind}, part long, total long, until array<long>, leaves array<long>")
    entered = map_groups(steps, ["who"], ["part"], _follow,
                         f"who {kind}, part long, enters long, before long, followed boolean")

    def fire(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            fired = [_firings(*row, width, period_ms) for row in zip(
                pdf["at"], pdf["n"], pdf["part"], pdf["enters"], pdf["before"], pdf["followed"])]
            sizes = [len(times) for times, _ in fired]
            yield pd.DataFrame({key: pdf["who"].repeat(sizes).to_numpy(),
                                "fire_ts": [t for times, _ in fired for t in times],
                                "cnt": [c for _, counts in fired for c in counts]})

    return ranges.join(entered, ["who", "part"]).mapInPandas(fire, f"{key} {kind}, fire_ts long, cnt long")


def _crossings(at: np.ndarray, start: int, period_ms: int) -> tuple[list[int], list[int]]:
    """The period that leaves a range, by the period that enters it.

    A period that ends before ``until[i]``, and not before ``until[i - 1]``,
    leads to the one that ends at ``leaves[i]``.
    """
    at = at.tolist()
    leaves, following = [0] * len(at), len(at)
    for i in reversed(range(len(at))):
        while at[following - 1] > at[i] + period_ms:
            following -= 1
        leaves[i] = leaves[following] if following < len(at) else at[i] + period_ms
    # A period that enters ends within one period of the range's start.
    last = min(bisect_left(at, start + period_ms), len(at) - 1)
    ends = [i for i in range(last + 1) if i == last or leaves[i] != leaves[i + 1]]
    return [at[i] for i in ends], [leaves[i] for i in ends]


def _follow(pdf: pd.DataFrame) -> pd.DataFrame:
    """For whole keys with their ranges in order: the period entering each range and the rows before it."""
    enters, before, followed = [], [], []
    who, part, end, count = None, None, _NO_PERIOD, 0
    for key, number, total, until, leaves in zip(pdf["who"], pdf["part"], pdf["total"], pdf["until"], pdf["leaves"]):
        if key != who:
            who, part, end, count = key, None, _NO_PERIOD, 0
        elif number == part + 1:
            followed[-1] = True
        else:
            end = _NO_PERIOD
        enters.append(end)
        before.append(count)
        followed.append(False)
        at = bisect_right(until, end)
        end = leaves[at] if at < len(leaves) else _NO_PERIOD
        part, count = number, count + total
    return pdf[["who", "part"]].assign(enters=enters, before=before, followed=followed)


def _firings(at: np.ndarray, n: np.ndarray, part: int, enters: int, before: int, followed: bool,
             width: int, period_ms: int) -> tuple[list[int], list[int]]:
    """End and count of the periods that end in a range, or after it if no range follows."""
    at, stop = at.tolist(), (part + 1) * width
    counts = list(accumulate(n.tolist(), initial=before))
    fired = [enters] if enters >= part * width else []
    end = enters
    while (first := bisect_right(at, end)) < len(at):
        end = at[first] + period_ms
        if end < stop or not followed:
            fired.append(end)
    return fired, [counts[bisect_right(at, end)] for end in fired]
