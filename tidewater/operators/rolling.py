"""Rolling, per-row aggregates per key: one output row for every input row.

These are the batch forms of keyed running state: running counts and maxima,
the previous row, first values, count windows and short moving frames. All go
through ``keyed_scan`` or ``keyed_lookback``, so a hot key is split into
buckets instead of being sorted in one task. ``order`` must be unique per key
(an arrival number, or event time with the arrival number as tie-break).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.scan import (DEFAULT_ROWS_PER_BUCKET, count_rows, first_of, keyed_lookback,
                                      keyed_scan, last_of, max_of)


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def running_count(df: DataFrame, key: str | Sequence[str], order: Sequence[str], cnt: str = "cnt",
                  rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Number of the key's rows up to and including each row."""
    return keyed_scan(df, _keys(key), order, {cnt: count_rows()}, split_on=order[0],
                      rows_per_bucket=rows_per_bucket)


def rolling_max(df: DataFrame, key: str, order: Sequence[str], value: str,
                keep_first: Sequence[str] = (), rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Running maximum of ``value`` (nulls ignored); ``keep_first`` columns take the key's first row's values."""
    aggs = {f"__max_{value}": max_of(value)}
    aggs.update({f"__first_{c}": first_of(c) for c in keep_first})
    out = keyed_scan(df, [key], order, aggs, split_on=order[0], rows_per_bucket=rows_per_bucket)
    for c in keep_first:
        out = out.withColumn(c, F.col(f"__first_{c}")).drop(f"__first_{c}")
    return out.withColumn(value, F.col(f"__max_{value}")).drop(f"__max_{value}")


def rolling_max_by(df: DataFrame, key: str, order: Sequence[str], value: str,
                   carry: Sequence[str], prefix: str = "max_",
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The earliest row, so far, holding the key's largest non-null ``value``.

    Adds ``<prefix><c>`` for ``value`` and each ``carry`` column; ties go to the
    earlier row in ``order``. ``order[0]`` must be numeric.
    """
    first = order[0]
    best = F.when(F.col(value).isNotNull(),
                  F.struct(F.col(value).alias("v"), (-F.col(first)).alias("o"),
                           *[F.col(c).alias(f"c{i}") for i, c in enumerate(carry)]))
    out = keyed_scan(df, [key], order, {"__best": max_of(best)}, split_on=first,
                     rows_per_bucket=rows_per_bucket)
    cols = {f"{prefix}{c}": F.col(f"__best.c{i}") for i, c in enumerate(carry)}
    cols[f"{prefix}{value}"] = F.col("__best.v")
    return out.withColumns(cols).drop("__best")


def previous_row(df: DataFrame, key: str | Sequence[str], order: Sequence[str], columns: Sequence[str],
                 prefix: str = "prev_", rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Copy ``columns`` of the key's previous row in ``order`` as ``<prefix><c>``; null for the first row."""
    aggs = {f"{prefix}{c}": last_of(c) for c in columns}
    return keyed_scan(df, _keys(key), order, aggs, split_on=order[0], exclusive=True,
                      rows_per_bucket=rows_per_bucket)


def expiring_previous(df: DataFrame, key: str, order: Sequence[str], ts: str, columns: Sequence[str],
                      ttl_ms: int, prefix: str = "prev_",
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The previous row as keyed state with a time to live refreshed on every row.

    The previous values are returned only when this row's ``ts`` is less than
    ``ttl_ms`` after the previous row's; expired state is never returned.
    """
    cols = list(dict.fromkeys([*columns, ts]))
    prev = previous_row(df, key, order, cols, prefix="__p_", rows_per_bucket=rows_per_bucket)
    alive = (F.col(ts) - F.col(f"__p_{ts}")) < ttl_ms
    out = prev.withColumns({f"{prefix}{c}": F.when(alive, F.col(f"__p_{c}")) for c in columns})
    return out.drop(*[f"__p_{c}" for c in cols])


def count_groups(df: DataFrame, key: str, order: Sequence[str], n: int,
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Number the key's rows in ``order`` and cut them into consecutive groups of ``n``.

    Adds ``r`` (from 1) and ``group_no`` (from 1). Aggregate by
    ``(key, group_no)`` and keep groups of exactly ``n`` rows for a tumbling
    count window.
    """
    numbered = keyed_scan(df, [key], order, {"r": count_rows()}, split_on=order[0],
                          rows_per_bucket=rows_per_bucket)
    return numbered.withColumn("group_no", F.floor((F.col("r") - 1) / n).cast("long") + 1)


def sliding_count_mean(df: DataFrame, key: str, order: Sequence[str], value: str, size: int,
                       every: int, out: str = "avg_value",
                       rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """On every ``every``-th row of a key, the mean of ``value`` over its last ``size`` rows.

    Rows are numbered ``r`` from 1; at the start fewer rows are averaged.
    """
    numbered = keyed_scan(df, [key], order, {"r": count_rows()}, split_on=order[0],
                          rows_per_bucket=rows_per_bucket)
    framed = keyed_lookback(numbered, [key], order, size - 1,
                            lambda w: {out: F.avg(value).over(w.rowsBetween(-(size - 1), 0))},
                            split_on=order[0], rows_per_bucket=rows_per_bucket)
    return framed.where(F.col("r") % every == 0)


def moving_integer_mean(df: DataFrame, key: str, order: Sequence[str], value: str, preceding: int,
                        out: str = "avg_value",
                        rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Integer mean of ``value`` over this row and up to ``preceding`` rows before it.

    Sum div count, truncating toward zero like integer division in the JVM;
    at a key's start fewer rows are averaged.
    """
    def frame_sums(w):
        frame = w.rowsBetween(-preceding, 0)
        return {"__s": F.sum(value).over(frame), "__n": F.count(value).over(frame)}

    framed = keyed_lookback(df, [key], order, preceding, frame_sums, split_on=order[0],
                            rows_per_bucket=rows_per_bucket)
    return framed.withColumn(out, F.expr("__s div __n")).drop("__s", "__n")


def recent_rows(df: DataFrame, key: str, order: Sequence[str], columns: Sequence[str], size: int, out: str = "recent",
                rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add ``out``, the ``columns`` of the key's latest ``size`` rows up to this one, oldest first."""
    return keyed_lookback(df, [key], order, max(size - 1, 1), lambda w: {
        out: F.collect_list(F.struct(*columns)).over(w.rowsBetween(-(size - 1), 0))}, split_on=order[0], rows_per_bucket=rows_per_bucket)


def first_value(df: DataFrame, key: str, order: Sequence[str], value: str, out: str,
                rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The value of ``value`` at the key's first row in ``order``, on every row."""
    return keyed_scan(df, [key], order, {out: first_of(value)}, split_on=order[0],
                      rows_per_bucket=rows_per_bucket)
