"""Row-level transforms: fan-out, routing, two-input mapping, nesting, unions, changelogs, tokens."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import code_point_length
from tidewater.functions.time import epoch_to_timestamp, format_timestamp, truncate_to_second
from tidewater.operators.scan import DEFAULT_ROWS_PER_BUCKET, count_rows, keyed_scan
from tidewater.sources.landing import tokens_with_position


def fan_out(df: DataFrame, keep: Sequence[str], cases: Sequence[tuple[Column, Sequence[Column]]],
            n: str = "n", out: str = "text") -> DataFrame:
    """Zero or more output rows per input row.

    ``cases`` is a list of ``(condition, outputs)``: the first matching
    condition emits one row per output expression, numbered ``n`` from 1;
    rows matching none emit nothing.
    """
    expr = F.array().cast("array<struct<n:int,v:string>>")
    for cond, outputs in reversed(list(cases)):
        arr = F.array(*[F.struct(F.lit(i + 1).alias("n"), o.cast("string").alias("v"))
                        for i, o in enumerate(outputs)])
        expr = F.when(cond, arr).otherwise(expr)
    return (df.select(*keep, F.explode(expr).alias("__o"))
            .select(*keep, F.col("__o.n").alias(n), F.col("__o.v").alias(out)))


def route_by_value(df: DataFrame, column: str, routes: Sequence[str], default: str = "main",
                   out: str = "route") -> DataFrame:
    """Tag each row with the first route equal to ``column``, else ``default`` (null values too)."""
    expr = F.lit(default)
    for r in reversed(list(routes)):
        expr = F.when(F.col(column) == F.lit(r), F.lit(r)).otherwise(expr)
    return df.withColumn(out, expr)


def co_map(left: DataFrame, right: DataFrame, left_fn: Column, right_fn: Column, out: str) -> DataFrame:
    """Map two differently shaped inputs to one column and union them, duplicates kept."""
    return left.select(left_fn.alias(out)).unionByName(right.select(right_fn.alias(out)))


def labelled_text(label: str, *fields: Column | str, sep: str = ", ") -> Column:
    """``label`` followed by the fields as text, separated by ``sep``."""
    parts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    pieces: list[Column] = [F.lit(label)]
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(p)
    return F.concat(*pieces)


def nest_record(df: DataFrame, fields: Sequence[str], record: str, key_field: str) -> DataFrame:
    """Wrap ``fields`` into one struct column ``record`` beside a copy of its ``key_field``."""
    nested = df.select(F.struct(*fields).alias(record))
    return nested.select(record, F.col(f"{record}.{key_field}").alias(key_field))


def event_time_columns(df: DataFrame, ts_ms: str) -> dict[str, Column]:
    """Timestamp, truncated-to-second timestamp and UTC text of an epoch-millisecond column."""
    et = epoch_to_timestamp(ts_ms)
    return {"et": et, "et_second": truncate_to_second(et), "et_text": format_timestamp(et)}


def changelog(df: DataFrame, key: str, order: Sequence[str], cnt: str = "cnt",
              rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The running count per key as changelog rows: ``+I`` for a first count, else ``-U`` then ``+U``."""
    counted = keyed_scan(df, [key], order, {"__c": count_rows()}, split_on=order[0],
                         rows_per_bucket=rows_per_bucket)
    c = F.col("__c")
    ops = F.when(c == 1, F.array(F.struct(F.lit("+I").alias("op"), c.alias("v")))).otherwise(
        F.array(F.struct(F.lit("-U").alias("op"), (c - 1).alias("v")), F.struct(F.lit("+U").alias("op"), c.alias("v"))))
    keep = [o for o in order] + [key]
    return (counted.select(*dict.fromkeys(keep), F.explode(ops).alias("__e"))
            .select(*dict.fromkeys(keep), F.col("__e.op").alias("op"), F.col("__e.v").alias(cnt)))


def table_changes(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The changes that turn the keyed table ``old`` into ``new``, which has the same columns.

    A row only in ``new`` gives ``+I``, one only in ``old`` gives ``-D``; a
    changed row gives ``-U`` with its old and ``+U`` with its new values. Null
    keys match each other, and ``keys`` must be unique in both tables.
    """
    columns = old.columns
    before = old.select(F.struct(*columns).alias("before"))
    after = new.select(F.struct(*columns).alias("after"))
    same_key = reduce(lambda a, b: a & b, [F.col(f"before.{k}").eqNullSafe(F.col(f"after.{k}")) for k in keys])

    def change(op: str, row: str) -> Column:
        return F.struct(F.lit(op).alias("op"), F.col(row).alias("row"))

    changes = (F.when(F.col("before").isNull(), F.array(change("+I", "after")))
               .when(F.col("after").isNull(), F.array(change("-D", "before")))
               .when(~F.col("before").eqNullSafe(F.col("after")), F.array(change("-U", "before"), change("+U", "after"))))
    return before.join(after, same_key, "full").select(F.explode(changes).alias("change")).select("change.op", "change.row.*")


def word_counts(lines: DataFrame, sep: str = " ") -> DataFrame:
    """Occurrences of every token, split like Java's ``String.split`` (see ``java_split``)."""
    return tokens_with_position(lines, sep).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def running_word_counts(lines: DataFrame, sep: str = " ", rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                        initial: DataFrame | None = None) -> DataFrame:
    """Per token occurrence, the count of the same word so far in ``(file_name, line_no, pos)`` order.

    Files get numbers that increase with their names (a distributed sort,
    then ids that grow along the sorted partitions; not consecutive), so a
    frequent word can be split across tasks by ranges of file numbers.
    """
    tokens = tokens_with_position(lines, sep)
    files = (tokens.select("file_name").distinct().orderBy("file_name")
             .withColumn("__file", F.monotonically_increasing_id()))
    located = tokens.join(files, "file_name")
    counted = keyed_scan(located, ["word"], ["__file", "line_no", "pos"], {"running_count": count_rows()},
                         split_on="__file", rows_per_bucket=rows_per_bucket, initial=initial)
    return counted.drop("__file")


def line_lengths(lines: DataFrame) -> DataFrame:
    return lines.select("file_name", "line_no", code_point_length("line").alias("length"))
