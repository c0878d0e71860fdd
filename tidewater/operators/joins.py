"""Two-input joins: interval, tumbling-window, unbounded history, reconciliation, co-group.

Time-bounded joins never join on the key alone. The right side is cut into
time buckets as wide as the interval, and each left row is sent to the (at
most two) buckets its interval touches, so the equi-join runs on
``(key, bucket)``. A key holding a third of all rows is then spread over its
buckets instead of pairing every left row with every right row in one task.

Both inputs must share only the join key's column name; rename other
columns first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.time import epoch_to_timestamp, window_start_ms

_B = "__tb"


def _bucket(ts: str, width: int):
    return F.floor(F.col(ts) / F.lit(width)).cast("long")


def _buckets_touched(ts: str, lower: int, upper: int, width: int):
    lo = F.floor((F.col(ts) + F.lit(lower)) / F.lit(width)).cast("long")
    hi = F.floor((F.col(ts) + F.lit(upper)) / F.lit(width)).cast("long")
    return F.explode(F.sequence(lo, hi))


def interval_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                  lower_ms: int, upper_ms: int, how: str = "inner",
                  bucket_ms: int | None = None) -> DataFrame:
    """Pair rows with equal ``key`` where ``right_ts`` lies in ``[left_ts + lower, left_ts + upper]``.

    Both bounds are inclusive. Null keys or times never pair. ``how`` is
    ``inner`` or ``left`` (left rows without a partner kept once, with nulls)
    or ``left_anti`` (only left rows without a partner).
    """
    width = bucket_ms or max(upper_ms - lower_ms, 1)
    r = right.where(F.col(key).isNotNull() & F.col(right_ts).isNotNull()).withColumn(_B, _bucket(right_ts, width))
    rk = f"__r_{key}"
    r = r.withColumnRenamed(key, rk)
    in_range = F.col(right_ts).between(F.col(left_ts) + lower_ms, F.col(left_ts) + upper_ms)
    if how == "inner":
        lft = left.where(F.col(key).isNotNull() & F.col(left_ts).isNotNull())
        lft = lft.withColumn(_B, _buckets_touched(left_ts, lower_ms, upper_ms, width))
        cond = (F.col(key) == F.col(rk)) & (lft[_B] == r[_B]) & in_range
        return lft.join(r, cond, "inner").drop(_B, rk)
    # One copy per left row: send the right rows to the left buckets instead.
    lft = left.withColumn(_B, _bucket(left_ts, width))
    rr = r.drop(_B).withColumn(_B, _buckets_touched(right_ts, -upper_ms, -lower_ms, width))
    cond = (F.col(key) == F.col(rk)) & (lft[_B] == rr[_B]) & in_range
    return lft.join(rr, cond, how).drop(_B, rk)


def window_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                size_ms: int) -> DataFrame:
    """Pair rows with equal ``key`` whose times fall in the same tumbling window; adds ``window_start``."""
    lw = left.where(F.col(left_ts).isNotNull()).withColumn("__w", window_start_ms(left_ts, size_ms))
    rw = right.where(F.col(right_ts).isNotNull()).withColumn("__w", window_start_ms(right_ts, size_ms))
    return (lw.join(rw, [key, "__w"], "inner")
            .withColumn("window_start", epoch_to_timestamp("__w")).drop("__w"))


def reconcile(app: DataFrame, provider: DataFrame, key: str, app_ts: str, provider_ts: str,
              wait_ms: int) -> DataFrame:
    """Match each app record with provider records in ``[app_ts, app_ts + wait]``; flag the rest.

    Returns the app and provider columns plus ``status``: ``matched`` (one row
    per pair), ``provider_missing`` (an app record with no partner; provider
    columns null) or ``app_missing`` (a provider record with no partner; app
    columns null). Repeated records take part separately.
    """
    with_partner = interval_join(app, provider, key, app_ts, provider_ts, 0, wait_ms, how="left")
    pk = provider.columns
    matched = with_partner.withColumn(
        "status", F.when(F.col(provider_ts).isNull(), F.lit("provider_missing")).otherwise(F.lit("matched")))
    lonely = interval_join(provider, app, key, provider_ts, app_ts, -wait_ms, 0, how="left_anti")
    app_only = [c for c in app.columns if c != key]
    missing = lonely.select(*[F.lit(None).cast(app.schema[c].dataType).alias(c) for c in app_only],
                            *pk, F.lit("app_missing").alias("status"))
    return matched.select(*app.columns, *[c for c in pk if c != key], "status").unionByName(missing)


def window_cogroup(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                   size_ms: int, left_out: str, right_out: str) -> DataFrame:
    """Per key and tumbling window, the sorted times of each side; either list may be empty."""
    tagged = (left.select(key, F.col(left_ts).alias("__t"), F.lit(0).alias("__side"))
              .unionByName(right.select(key, F.col(right_ts).alias("__t"), F.lit(1).alias("__side")))
              .where(F.col("__t").isNotNull()))
    start = window_start_ms("__t", size_ms)
    grouped = tagged.groupBy(key, start.alias("__w")).agg(
        F.array_sort(F.collect_list(F.when(F.col("__side") == 0, F.col("__t")))).alias(left_out),
        F.array_sort(F.collect_list(F.when(F.col("__side") == 1, F.col("__t")))).alias(right_out))
    return grouped.select(key, epoch_to_timestamp("__w").alias("window_start"),
                          epoch_to_timestamp(F.col("__w") + size_ms).alias("window_end"), left_out, right_out)


def latest_per_key_left_join(left: DataFrame, right: DataFrame, key: str, right_value: str,
                             out: str) -> DataFrame:
    """Every left row with the largest ``right_value`` of its key (null when the key has none).

    The right side is reduced to one row per key first (partial aggregation),
    so the join is many-to-one; AQE splits a skewed left partition.
    """
    latest = right.groupBy(key).agg(F.max(right_value).alias(out))
    return left.join(latest, key, "left")
