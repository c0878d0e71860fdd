"""The bucketed scan and lookback must equal a plain per-key window, whatever the bucket size."""

import os
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewater.operators.scan import (count_rows, first_of, hot_keys, keyed_lookback, keyed_scan, last_of,
                                      max_of, min_of, scan_totals, sum_of)
from tidewater.session import prepare
from tidewater.sources.tables import read_table


def _rows(n, seed):
    rnd = random.Random(seed)
    keys = ["hot"] * 6 + ["a", "b", "c", None]
    out = []
    for seq in range(n):
        val = None if rnd.random() < 0.15 else rnd.randint(-50, 50)
        out.append((seq * 3 + rnd.randint(0, 2), rnd.choice(keys), val, rnd.randint(0, 40)))
    return out


def _df(spark, n=400, seed=1):
    return spark.createDataFrame(_rows(n, seed), "seq long, k string, v long, ts long")


AGGS = {"c": count_rows(), "s": sum_of("v"), "mx": max_of("v"), "mn": min_of("v"),
        "f": first_of("v"), "l": last_of("v")}


def _plain(df, exclusive):
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding,
                                                           -1 if exclusive else 0)
    return df.select("seq", "k", "v", "ts",
                     F.count(F.lit(1)).over(w).alias("c"), F.sum("v").over(w).alias("s"),
                     F.max("v").over(w).alias("mx"), F.min("v").over(w).alias("mn"),
                     F.first("v").over(w).alias("f"), F.last("v").over(w).alias("l"))


@pytest.mark.parametrize("rows_per_bucket", [3, 17, 1 << 20])
@pytest.mark.parametrize("exclusive", [False, True])
def test_scan_matches_window(spark, rows_per_bucket, exclusive):
    df = _df(spark)
    got = keyed_scan(df, ["k"], ["seq"], AGGS, split_on="seq", exclusive=exclusive,
                     rows_per_bucket=rows_per_bucket)
    cols = ["seq", "k", "v", "ts", "c", "s", "mx", "mn", "f", "l"]
    assert sorted(got.select(cols).collect()) == sorted(_plain(df, exclusive).select(cols).collect())


def test_scan_without_keys(spark):
    df = _df(spark, seed=2)
    got = keyed_scan(df, [], ["seq"], {"m": max_of("ts")}, split_on="seq", exclusive=True,
                     rows_per_bucket=7)
    w = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("seq", F.max("ts").over(w).alias("m"))
    assert sorted(got.select("seq", "m").collect()) == sorted(want.collect())


def test_scan_with_initial_state(spark):
    df = _df(spark, seed=3)
    first, second = df.where("seq < 600"), df.where("seq >= 600")
    state = scan_totals(first, ["k"], ["seq"], AGGS)
    got = keyed_scan(second, ["k"], ["seq"], AGGS, split_on="seq", rows_per_bucket=5, initial=state)
    cols = ["seq", "c", "s", "mx", "mn", "f", "l"]
    want = _plain(df, False).where("seq >= 600")
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())
    merged = scan_totals(second, ["k"], ["seq"], AGGS, initial=state)
    whole = scan_totals(df, ["k"], ["seq"], AGGS)
    assert sorted(merged.collect(), key=repr) == sorted(whole.select(merged.columns).collect(), key=repr)


@pytest.mark.parametrize("rows_per_bucket", [2, 9, 1 << 20])
def test_lookback_matches_window(spark, rows_per_bucket):
    df = _df(spark, seed=4)

    def cols(w):
        return {"p1": F.lag("v", 1).over(w), "p3": F.lag("ts", 3).over(w),
                "a": F.sum("ts").over(w.rowsBetween(-3, 0)),
                "n": F.count(F.lit(1)).over(w.rowsBetween(-3, 0))}

    got = keyed_lookback(df, ["k"], ["ts", "seq"], 3, cols, split_on="ts",
                         rows_per_bucket=rows_per_bucket)
    w = Window.partitionBy("k").orderBy("ts", "seq")
    want = df.select("seq", "k", "v", "ts", *[c.alias(n) for n, c in cols(w).items()])
    assert sorted(got.collect(), key=repr) == sorted(want.select(got.columns).collect(), key=repr)


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]),
              st.one_of(st.none(), st.integers(-5, 5)),
              st.integers(0, 30)),
    min_size=0, max_size=60)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, rows_per_bucket=st.integers(1, 8), exclusive=st.booleans(), parts=st.integers(1, 4))
def test_scan_equals_window_for_any_rows(spark, rows, rows_per_bucket, exclusive, parts):
    # Arrival numbers are unique; keys, values and times repeat and may be null.
    df = spark.createDataFrame([(i, k, v, t) for i, (k, v, t) in enumerate(rows)],
                               "seq long, k string, v long, ts long").repartition(parts)
    got = keyed_scan(df, ["k"], ["seq"], AGGS, split_on="seq", exclusive=exclusive,
                     rows_per_bucket=rows_per_bucket)
    cols = ["seq", "k", "v", "ts", "c", "s", "mx", "mn", "f", "l"]
    assert sorted(got.select(cols).collect()) == sorted(_plain(df, exclusive).select(cols).collect())


def test_shuffles_start_with_enough_partitions(spark):
    """Spark merges small partitions, but never splits large ones."""
    assert int(prepare(spark).conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")) >= 400


def test_key_of_two_million_rows_is_split(spark):
    rows = spark.range(1 << 21).selectExpr("'busy' as k", "id as seq")
    assert [r.k for r in hot_keys(rows, ["k"], "seq").collect()] == ["busy"]
