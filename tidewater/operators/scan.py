"""Skew-safe ordered computations per key: running aggregates and lookbacks.

A plain ``Window.partitionBy(key).orderBy(...)`` sorts every row of a key in
one task. When one user or sensor holds a third of a 100 TB table, that task
never finishes. The two operators here cut each *hot* key into buckets of
consecutive rows (by ranges of its leading order column), do the ordered work
inside each bucket, and stitch the buckets together through a small table of
per-bucket summaries:

* ``keyed_scan``: running (prefix) aggregates, inclusive or exclusive of the
  current row. Each bucket's rows get the combined aggregate of all earlier
  buckets of the same key added to their local running value.
* ``keyed_lookback``: window expressions that look back at most ``k`` rows
  (``lag``, ``rowsBetween(-k, 0)``). Each bucket receives a halo of the last
  ``k`` rows of the buckets before it, so frames crossing a bucket boundary
  see the right rows.

Keys are hot when they hold at least ``rows_per_bucket`` rows. They are found
by a count per key (partial aggregation, one small shuffle). Other keys stay in
one bucket, which is correct for any key and cheap for small ones. A hot key's
bucket width adapts to its own density: ``span * rows_per_bucket / count``.
The hot-key table is computed once (it has at most one row for every
``rows_per_bucket`` rows of the input) and can be passed on to later scans of
the same rows. Only hot keys have summaries, so both tables are small enough to
broadcast and every row is shuffled once. Without hot keys Spark drops the
empty joins from the plan by itself.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

#: A task sorts one bucket at a time and holds it in memory, a few hundred MB at this size.
DEFAULT_ROWS_PER_BUCKET = 1 << 20

_B = "__bucket"
_N = "__n"
_HOT = "__hot"


@dataclass(frozen=True)
class Agg:
    """A running aggregate: ``kind`` is count, sum, max, min, first or last.

    ``first`` and ``last`` take the value at the earliest or latest row of the
    frame in scan order, nulls included.
    """

    kind: str
    expr: Column | str | None = None

    def column(self) -> Column | None:
        return None if self.expr is None else _col(self.expr)


def count_rows() -> Agg:
    return Agg("count")


def sum_of(c: Column | str) -> Agg:
    return Agg("sum", c)


def max_of(c: Column | str) -> Agg:
    return Agg("max", c)


def min_of(c: Column | str) -> Agg:
    return Agg("min", c)


def first_of(c: Column | str) -> Agg:
    return Agg("first", c)


def last_of(c: Column | str) -> Agg:
    return Agg("last", c)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hot_keys(df: DataFrame, keys: Sequence[str], split_on: str,
             rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Keys holding at least ``rows_per_bucket`` rows, with bucket widths.

    Found by one count per key with partial aggregation; there are at most as
    many as the table has times ``rows_per_bucket`` rows.
    """
    split = F.col(split_on).cast("long")
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("__cnt"),
                 F.min(split).alias("__lo"), F.max(split).alias("__hi"))
            .where(F.col("__cnt") >= F.lit(rows_per_bucket))
            .select(*keys, "__lo",
                    F.greatest(F.lit(1).cast("long"),
                               F.ceil((F.col("__hi") - F.col("__lo") + 1)
                                      * F.lit(rows_per_bucket) / F.col("__cnt"))
                               .cast("long")).alias("__width")))


def found_hot_keys(df: DataFrame, keys: Sequence[str], split_on: str, rows_per_bucket: int) -> DataFrame:
    """The hot-key table, computed now; it has one row per ``rows_per_bucket`` rows of ``df`` at most."""
    stats = hot_keys(df, keys, split_on, rows_per_bucket)
    rows = stats.collect()
    # The constant filter tells the optimizer when the table is empty.
    return F.broadcast(df.sparkSession.createDataFrame(rows, stats.schema).where(F.lit(bool(rows))))


def assign_buckets(df: DataFrame, keys: Sequence[str], split_on: str,
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, stats: DataFrame | None = None) -> DataFrame:
    """Add ``__bucket``: a long that never decreases along ``split_on`` within a key, and ``__hot``.

    Without keys the whole table is one ordered sequence, cut into fixed
    ranges of ``rows_per_bucket`` values of ``split_on`` (a unique arrival
    number keeps every bucket at most that size).
    """
    split = F.col(split_on).cast("long")
    if not keys:
        return df.withColumns({_B: F.coalesce(F.floor(split / F.lit(rows_per_bucket)), F.lit(0)).cast("long"),
                               _HOT: F.lit(True)})
    if stats is None:
        stats = hot_keys(df, keys, split_on, rows_per_bucket)
    renamed = stats.select(*[F.col(k).alias(f"__hk{i}") for i, k in enumerate(keys)], "__lo", "__width")
    same = F.lit(True)
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"__hk{i}"))
    bucket = F.when(F.col("__width").isNull() | split.isNull(), F.lit(0)).otherwise(
        F.floor((split - F.col("__lo")) / F.col("__width")))
    return df.join(renamed, same, "left").select(
        *[F.col(c) for c in df.columns], bucket.cast("long").alias(_B), F.col("__width").isNotNull().alias(_HOT))


def _local(kind: str, e: Column | None, frame: WindowSpec) -> Column:
    if kind == "count":
        return F.count(F.lit(1)).over(frame)
    if kind == "sum":
        return F.sum(e).over(frame)
    if kind == "max":
        return F.max(e).over(frame)
    if kind == "min":
        return F.min(e).over(frame)
    if kind == "first":
        return F.first(e, ignorenulls=False).over(frame)
    if kind == "last":
        return F.last(e, ignorenulls=False).over(frame)
    raise ValueError(f"unknown aggregate kind {kind!r}")


def _total(kind: str, e: Column | None, order: Sequence[Column]) -> Column:
    if kind == "count":
        return F.count(F.lit(1))
    if kind == "sum":
        return F.sum(e)
    if kind == "max":
        return F.max(e)
    if kind == "min":
        return F.min(e)
    pos = F.struct(*order)
    if kind == "first":
        return F.min_by(e, pos)
    if kind == "last":
        return F.max_by(e, pos)
    raise ValueError(f"unknown aggregate kind {kind!r}")


def _carry(kind: str, c: Column, frame: WindowSpec) -> Column:
    """Combine bucket totals of the buckets before the current one."""
    if kind in ("count", "sum"):
        return F.sum(c).over(frame)
    if kind == "max":
        return F.max(c).over(frame)
    if kind == "min":
        return F.min(c).over(frame)
    if kind == "first":
        return F.first(c, ignorenulls=False).over(frame)
    if kind == "last":
        return F.last(c, ignorenulls=False).over(frame)
    raise ValueError(kind)


def _combine(kind: str, local: Column, carried: Column, n_local: Column,
             n_carried: Column) -> Column:
    if kind == "count":
        return F.coalesce(local, F.lit(0)) + F.coalesce(carried, F.lit(0))
    if kind == "sum":
        return F.when(local.isNull(), carried).when(carried.isNull(), local).otherwise(local + carried)
    if kind == "max":
        return F.greatest(local, carried)
    if kind == "min":
        return F.least(local, carried)
    if kind == "first":
        return F.when(F.coalesce(n_carried, F.lit(0)) > 0, carried).otherwise(local)
    if kind == "last":
        return F.when(n_local > 0, local).otherwise(carried)
    raise ValueError(kind)


def keyed_scan(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
               aggs: dict[str, Agg], *, split_on: str, exclusive: bool = False,
               rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
               initial: DataFrame | None = None, hot: DataFrame | None = None) -> DataFrame:
    """Add running aggregates per key in ``order`` (which must be unique per key).

    ``aggs`` maps output column names to aggregates. With ``exclusive`` the
    current row is left out of its own frame (an empty frame counts 0 and
    gives null for the other kinds). ``split_on`` names the leading, numeric
    order column that buckets are cut along.

    ``initial`` optionally holds state that precedes every row: ``keys`` plus
    one column per aggregate name and ``__n`` (its row count), as produced by
    ``scan_totals``. Streams use it to carry state between micro-batches.

    ``hot`` is the table ``found_hot_keys`` gave for these rows, if a caller
    scans them more than once.
    """
    keys = list(keys)
    order = [_col(o) for o in order]
    if keys and initial is None and hot is None:
        hot = found_hot_keys(df, keys, split_on, rows_per_bucket)
    d = assign_buckets(df, keys, split_on, rows_per_bucket, hot)
    w = Window.partitionBy(*keys, _B).orderBy(*order)
    frame = w.rowsBetween(Window.unboundedPreceding, -1 if exclusive else 0)
    local = d.select("*", F.count(F.lit(1)).over(frame).alias("__ln"),
                     *[_local(a.kind, a.column(), frame).alias(f"__l_{n}") for n, a in aggs.items()])

    # Only hot keys have earlier buckets; with initial state every key has something to carry.
    totals = (d.where(_HOT) if initial is None else d).groupBy(*keys, _B).agg(
        F.count(F.lit(1)).alias(_N),
        *[_total(a.kind, a.column(), order).alias(n) for n, a in aggs.items()])
    if initial is not None:
        seed = initial.select(*keys, F.lit(-(1 << 62)).cast("long").alias(_B), F.col(_N).cast("long"),
                              *[F.col(n) for n in aggs])
        totals = totals.unionByName(seed)
    tw = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*[F.col(k).alias(f"__ck{i}") for i, k in enumerate(keys)],
                            F.col(_B).alias("__cb"), F.sum(_N).over(tw).alias("__cn"),
                            *[_carry(a.kind, F.col(n), tw).alias(f"__c_{n}") for n, a in aggs.items()])

    cond = F.col(_B) == F.col("__cb")
    for i, k in enumerate(keys):
        cond = cond & F.col(k).eqNullSafe(F.col(f"__ck{i}"))
    joined = local.join(F.broadcast(carried) if keys and initial is None else carried, cond, "left")
    out_cols = [F.col(c) for c in df.columns]
    for n, a in aggs.items():
        out_cols.append(_combine(a.kind, F.col(f"__l_{n}"), F.col(f"__c_{n}"),
                                 F.col("__ln"), F.col("__cn")).alias(n))
    return joined.select(*out_cols)


def scan_totals(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                aggs: dict[str, Agg], initial: DataFrame | None = None) -> DataFrame:
    """Per-key aggregates over all rows (plus ``initial``), in ``keyed_scan``'s state shape."""
    keys = list(keys)
    order = [_col(o) for o in order]
    totals = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(_N), *[_total(a.kind, a.column(), order).alias(n) for n, a in aggs.items()])
    if initial is None:
        return totals
    both = totals.select(*keys, F.lit(1).alias("__side"), _N, *aggs).unionByName(
        initial.select(*keys, F.lit(0).alias("__side"), _N, *aggs))
    merged = []
    for n, a in aggs.items():
        if a.kind in ("count", "sum"):
            merged.append(F.sum(n).alias(n))
        elif a.kind == "max":
            merged.append(F.max(n).alias(n))
        elif a.kind == "min":
            merged.append(F.min(n).alias(n))
        elif a.kind == "first":
            merged.append(F.min_by(n, "__side").alias(n))
        else:
            merged.append(F.max_by(n, "__side").alias(n))
    return both.groupBy(*keys).agg(F.sum(_N).alias(_N), *merged)


def keyed_lookback(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                   k: int, columns: Callable[[WindowSpec], dict[str, Column]], *,
                   split_on: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add window expressions that reach at most ``k`` rows back within a key.

    ``columns(w)`` gets the ordered window ``w`` and returns new columns such
    as ``{"prev": F.lag("x", 1).over(w)}``; frames must not reach more than
    ``k`` rows before, or any row after, the current one.
    """
    keys = list(keys)
    order = [_col(o) for o in order]
    hot = found_hot_keys(df, keys, split_on, rows_per_bucket) if keys else None
    d = assign_buckets(df, keys, split_on, rows_per_bucket, hot).withColumn("__halo", F.lit(False))
    payload = list(df.columns)
    row = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)],
                   F.struct(*payload).alias("__row"))

    last_first = Window.partitionBy(*keys, _B).orderBy(*[o.desc() for o in order])
    tails = (d.where(_HOT).select(*keys, _B, row.alias("__r"), F.row_number().over(last_first).alias("__rn"))
             .where(F.col("__rn") <= k)
             .groupBy(*keys, _B).agg(F.collect_list("__r").alias("__tail")))
    tw = Window.partitionBy(*keys).orderBy(_B).rowsBetween(-k, -1)
    before = F.array_sort(F.flatten(F.collect_list("__tail").over(tw)))
    halos = (tails.select(*keys, _B, before.alias("__h"))
             .select(_B, F.explode(F.slice("__h", F.greatest(F.size("__h") - k + 1, F.lit(1)), k)).alias("__x"))
             .select(*[F.col(f"__x.__row.{c}").alias(c) for c in payload], _B,
                     F.lit(True).alias("__halo")))

    both = d.drop(_HOT).unionByName(halos)
    w = Window.partitionBy(*keys, _B).orderBy(*order)
    added = columns(w)
    return (both.select(*payload, "__halo", *[c.alias(n) for n, c in added.items()])
            .where(~F.col("__halo")).drop("__halo"))
