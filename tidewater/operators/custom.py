"""User-supplied logic: scalar functions, table functions, aggregates and keyed processes.

Everything crosses into Python as Arrow batches (pandas), never row by row
through Spark's row-at-a-time UDFs:

* ``scalar_function``: a vectorized pandas UDF; optional setup runs once per task.
* ``table_function``: a batch -> batch function over ``mapInPandas``; one
  input row may give any number of output rows.
* ``aggregate_with``: an accumulator (create, add, merge, result) run in two
  phases, a partial accumulator per key and task, then a merge per key, so a
  hot key is combined map-side like a built-in aggregate.
* ``keyed_process``: per-key logic with state and event-time timers over one
  input, or two inputs connected on a key. Rows are hash-partitioned by key
  and streamed in key and time order through the handler, so memory holds
  the handler's state, not a key's rows. A key's rows run in one task, as in
  any keyed stream processor; associative per-key logic should use
  ``operators.scan`` instead, which splits hot keys.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scalar_function(fn: Callable[[pd.Series, Any], pd.Series], return_type: T.DataType | str,
                    setup: Callable[[], Any] | None = None) -> Callable[..., Column]:
    """Wrap ``fn(values, resource)`` as a pandas UDF; ``setup()`` makes ``resource`` once per task."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        resource = setup() if setup else None
        for batch in batches:
            yield fn(batch, resource)

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(run, return_type)


def table_function(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
                   schema: T.StructType | str) -> DataFrame:
    """Apply ``fn`` to each Arrow batch of rows; it returns any number of rows of ``schema``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = fn(batch)
            if len(out):
                yield out

    return df.mapInPandas(run, schema)


def map_groups(df: DataFrame, keys: Sequence[str], order: Sequence[str],
               batch_fn: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType | str) -> DataFrame:
    """Call ``batch_fn`` on pandas frames holding one or more *whole* groups of ``keys``.

    Rows are hash-partitioned by ``keys`` and sorted by ``keys`` then
    ``order`` within each partition, then streamed as Arrow batches; a group
    cut by a batch boundary is carried into the next call, so every call sees
    complete groups, in order. Unlike a per-group ``applyInPandas`` this pays
    the Python round trip per batch, not per group, which matters when groups
    are many and small.

    The partition count is fixed to ``spark.sql.shuffle.partitions`` so that
    adaptive execution cannot merge the Python work into a few tasks when the
    shuffled bytes happen to be small.
    """
    keys = list(keys)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartition(parts, *keys).sortWithinPartitions(*keys, *order)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry: pd.DataFrame | None = None
        for batch in batches:
            if carry is not None:
                batch = pd.concat([carry, batch], ignore_index=True)
            if not len(batch):
                carry = None
                continue
            # The last group may continue in the next batch: hold it back.
            cut = _start_of_last_group(_same_group_as_last(batch, keys))
            carry = batch.iloc[cut:].reset_index(drop=True)
            if cut:
                out = batch_fn(batch.iloc[:cut].reset_index(drop=True))
                if len(out):
                    yield out
        if carry is not None and len(carry):
            out = batch_fn(carry)
            if len(out):
                yield out

    return ordered.mapInPandas(run, schema)


def _same_group_as_last(batch: pd.DataFrame, keys: list[str]):
    """Per row, whether its keys equal the last row's (nulls equal to nulls)."""
    same = None
    for k in keys:
        col, last = batch[k], batch[k].iloc[-1]
        eq = col.isna().to_numpy() if pd.isna(last) else (col == last).fillna(False).to_numpy(dtype=bool)
        same = eq if same is None else same & eq
    return same


def _start_of_last_group(same) -> int:
    """Index where the trailing run of True values starts."""
    differs = (~same).nonzero()[0]
    return int(differs[-1]) + 1 if len(differs) else 0


#: Accumulators that a task holds before it passes them on to be merged.
HELD_ACCUMULATORS = 50_000


class Accumulator:
    """The four steps of a user aggregate.

    ``add`` gets the accumulator and one group's rows of a batch as a mapping
    from input column name to a numpy array; it may be called several times
    per group and task. ``merge`` combines two accumulators, ``result`` turns
    one into a dict of output fields.
    """

    def create(self) -> Any:
        raise NotImplementedError

    def add(self, acc: Any, rows: dict[str, np.ndarray]) -> Any:
        raise NotImplementedError

    def merge(self, a: Any, b: Any) -> Any:
        raise NotImplementedError

    def result(self, acc: Any) -> dict[str, Any]:
        raise NotImplementedError


def _groups(pdf: pd.DataFrame, keys: list[str]) -> tuple[np.ndarray, np.ndarray, list[tuple]]:
    """Row order that puts each group together, group bounds in that order, and each group's key."""
    codes = pdf.groupby(keys, dropna=False, sort=False).ngroup().to_numpy()
    order = np.argsort(codes, kind="stable")
    bounds = np.r_[0, np.flatnonzero(np.diff(codes[order])) + 1, len(codes)]
    firsts = order[bounds[:-1]]
    cols = [pdf[k].to_numpy(dtype=object)[firsts] for k in keys]
    return order, bounds, list(zip(*cols))


def aggregate_with(df: DataFrame, keys: Sequence[str], acc: Accumulator, inputs: Sequence[str],
                   result_schema: str) -> DataFrame:
    """Aggregate ``inputs`` per ``keys`` with a user accumulator, partially per task, then merged.

    The partial phase keeps one accumulator per key seen by a task, so a hot
    key sends few rows per task to the shuffle, not all of its own. Beyond
    ``HELD_ACCUMULATORS`` keys a task passes on what it has and starts anew, so
    its memory doesn't grow with the number of keys. Within a batch,
    groups are found with one vectorized coding and handed to ``add`` as
    numpy slices. ``result_schema`` lists the key columns followed by the
    fields ``result`` returns.
    """
    keys = list(keys)
    inputs = list(inputs)
    key_types = ", ".join(f"{k} {df.schema[k].dataType.simpleString()}" for k in keys)
    partial_schema = f"{key_types}, __acc binary"

    def packed(state: dict[tuple, Any]) -> pd.DataFrame:
        out = pd.DataFrame([list(k) for k in state], columns=keys)
        out["__acc"] = [pickle.dumps(v) for v in state.values()]
        return out

    most = HELD_ACCUMULATORS

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state: dict[tuple, Any] = {}
        for batch in batches:
            if not len(batch):
                continue
            order, bounds, group_keys = _groups(batch, keys)
            values = {c: batch[c].to_numpy()[order] for c in inputs}
            for g, k in enumerate(group_keys):
                lo, hi = bounds[g], bounds[g + 1]
                state[k] = acc.add(state[k] if k in state else acc.create(),
                                   {c: v[lo:hi] for c, v in values.items()})
            if len(state) >= most:
                yield packed(state)
                state.clear()
        if state:
            yield packed(state)

    out_names = [f.name for f in T._parse_datatype_string(result_schema).fields]

    def final(pdf: pd.DataFrame) -> pd.DataFrame:
        order, bounds, group_keys = _groups(pdf, keys)
        blobs = pdf["__acc"].to_numpy()[order]
        rows = []
        for g, k in enumerate(group_keys):
            total = acc.create()
            for blob in blobs[bounds[g]:bounds[g + 1]]:
                total = acc.merge(total, pickle.loads(blob))
            row = dict(zip(keys, k))
            row.update(acc.result(total))
            rows.append(row)
        return pd.DataFrame(rows, columns=out_names)

    partials = df.select(*keys, *inputs).mapInPandas(partial, partial_schema)
    return map_groups(partials, keys, [], final, result_schema)


class KeyedProcess:
    """Per-key event logic. Subclass and override ``process`` and, for timers, ``on_timer``.

    ``ctx.state`` is a dict private to the current key; ``ctx.register_timer(t)``
    asks for ``on_timer`` at event time ``t``. Timers fire in time order once the
    key's event time passes them, those set while firing included. At the end of
    the key's input, time moves to the last timer then pending, so a timer that
    keeps renewing itself ends there.
    """

    def process(self, key: Any, row: dict[str, Any], ctx: Context) -> list[dict[str, Any]]:
        return []

    def on_timer(self, key: Any, time: int, ctx: Context) -> list[dict[str, Any]]:
        return []


class Context:
    def __init__(self) -> None:
        self.state: dict[str, Any] = {}
        self.timers: list[int] = []  # a heap

    def register_timer(self, time: int) -> None:
        """Ask for a firing at ``time``; one firing answers all requests for the same time."""
        heapq.heappush(self.timers, int(time))

    def due(self, upto: int, inclusive: bool = False) -> Iterator[int]:
        """Take the pending timers before (or at) ``upto`` in time order, new ones included."""
        last = None
        while self.timers and (self.timers[0] < upto or inclusive and self.timers[0] == upto):
            time = heapq.heappop(self.timers)
            if time != last:
                yield time
            last = time


def keyed_process(df: DataFrame, key: str, time: str, order: Sequence[str],
                  handler: Callable[[], KeyedProcess], schema: T.StructType | str) -> DataFrame:
    """Run a ``KeyedProcess`` over each key's rows in ``(time, *order)`` order.

    ``handler`` builds the process object once per task. Rows with a null key
    or time are left out. Output rows follow ``schema``.
    """
    out_schema = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    names = [f.name for f in out_schema.fields]
    rows = df.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    n_parts = rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ordered = rows.repartition(int(n_parts), key).sortWithinPartitions(key, time, *order)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        proc = handler()
        current, ctx, pending = None, Context(), []

        def fire(upto: int | None) -> None:
            last = max(ctx.timers, default=0) if upto is None else upto
            for t in ctx.due(last, inclusive=upto is None):
                pending.extend(proc.on_timer(current, t, ctx))

        for batch in batches:
            for rec in batch.to_dict("records"):
                k = rec[key]
                if k != current:
                    if current is not None:
                        fire(None)
                    current, ctx = k, Context()
                fire(int(rec[time]))
                pending.extend(proc.process(k, rec, ctx))
            if pending:
                yield pd.DataFrame(pending, columns=names)
                pending.clear()
        if current is not None:
            fire(None)
        if pending:
            yield pd.DataFrame(pending, columns=names)

    return ordered.mapInPandas(run, out_schema)


def connect(left: DataFrame, right: DataFrame, key: str, time: str,
            left_label: str = "left", right_label: str = "right") -> DataFrame:
    """Two differently shaped inputs as one, tagged by ``side``, for ``keyed_process``."""
    return (left.withColumn("side", F.lit(left_label))
            .unionByName(right.withColumn("side", F.lit(right_label)), allowMissingColumns=True))
