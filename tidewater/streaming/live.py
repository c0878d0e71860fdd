"""Stream jobs whose state is kept by Spark: merged inputs, joins, memories that expire, reordering, silence alarms.

State lives in Spark's state store and offsets in the query checkpoint, so a
restart goes on where the last run stopped. Jobs take the same arguments:
``root`` is the job's durable folder, and ``files_per_batch`` limits a micro-batch.

Some jobs judge each row by the *clock*, the highest event time that arrived
before it or with it. Spark's watermark moves only between micro-batches, so
these jobs run two queries. The first adds the clock to every row and appends
it to a table; a single number is carried from batch to batch. The second
reads that table as its stream, with the clock as event time. The clock
never falls, so this query drops nothing as late, and its result doesn't
depend on how the input is cut.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewater.functions.time import epoch_to_timestamp, window_end_ms
from tidewater.operators import ranking, rolling, windows
from tidewater.operators.lateness import high_water_mark
from tidewater.operators.scan import keyed_scan, max_of, scan_totals, sum_of
from tidewater.plans import clicks as click_jobs
from tidewater.plans import landing as landing_jobs
from tidewater.plans import payments as payment_jobs
from tidewater.plans import sensors as sensor_jobs
from tidewater.session import prepare, run_folder
from tidewater.sinks.tables import path_exists
from tidewater.sources import landing
from tidewater.sources.kafka import parse_sensor_records
from tidewater.sources.tables import SCHEMAS, stream_table
from tidewater.streaming.jobs import over_kept
from tidewater.streaming.keyed import run_to_table
from tidewater.streaming.microbatch import MicroBatchJob

#: The year 2250, after all events, which closes what is still open when the input has ended.
END_OF_TIME_MS = 8_836_128_000_000
#: Rows whose event time equals the watermark count as late in Spark, so the watermark stays this far behind.
BEHIND = "1 millisecond"


def _appended(spark: SparkSession, rows: DataFrame, root: str, schema: str) -> DataFrame:
    """Run ``rows`` into the table under ``root`` and return the table."""
    run_to_table(rows, f"{root}/table", f"{root}/checkpoint")
    if not path_exists(spark, f"{root}/table"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/table")


def published(changes: DataFrame, root: str, mode: str, schema: str | T.StructType,
              finish: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> DataFrame:
    """Write what each micro-batch of ``changes`` puts out as one version, which a retry replaces; return all versions.

    ``finish`` is applied to each batch first. The result has the number of its ``version`` beside the columns of ``schema``.
    """
    def publish(batch: DataFrame, number: int) -> None:
        finish(batch).write.mode("overwrite").parquet(f"{root}/versions/version={number}")

    (changes.writeStream.outputMode(mode).foreachBatch(publish).option("checkpointLocation", f"{root}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    spark = changes.sparkSession
    columns = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    columns = T.StructType([*columns.fields, T.StructField("version", T.LongType())])
    if not path_exists(spark, f"{root}/versions"):
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).parquet(f"{root}/versions")


def upserted(changes: DataFrame, root: str, keys: Sequence[str]) -> DataFrame:
    """Keep a table of one row per key up to date with a streaming aggregation, and return it.

    Every micro-batch writes the keys it changed. A key's row is the one of its newest version.
    """
    versions = published(changes, root, "update", changes.schema)
    newest = versions.groupBy(*keys).agg(F.max_by(F.struct(*changes.columns), "version").alias("row"))
    return newest.select("row.*")


# --- tables kept up to date --------------------------------------------------------------------

def user_counts_upsert(spark: SparkSession, tables: str, root: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """A table of every user's number of clicks, updated by every micro-batch; clicks without a user count as one."""
    spark = prepare(spark)
    clicks = stream_table(spark, tables, "page_clicks", files_per_batch)
    return upserted(clicks.groupBy("user_name").agg(F.count(F.lit(1)).alias("cnt")),
                    root or run_folder(spark, "user_counts_upsert"), ["user_name"])


def order_status_upsert(spark: SparkSession, tables: str, root: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """One row per order from the order and both payment streams: who ordered, and how far the payment has come.

    An order's first record, its first shop payment and its latest provider
    report count. Smallest and largest values don't depend on the order in
    which records arrive, and a repeated record changes nothing.
    """
    spark = prepare(spark)

    def stream(name: str, **columns: F.Column) -> DataFrame:
        shape = {"ordered": "struct<ts:bigint,user_name:string>", "app_ts": "bigint", "reported": "struct<ts:bigint,status:string>"}
        return stream_table(spark, tables, name, files_per_batch).select(
            "order_id", *(columns.get(c, F.lit(None)).cast(t).alias(c) for c, t in shape.items()))

    records = reduce(DataFrame.unionByName, [
        stream("shop_orders", ordered=F.struct("ts", "user_name")), stream("app_payments", app_ts=F.col("ts")),
        stream("provider_payments", reported=F.struct("ts", "status"))])
    orders = upserted(records.groupBy("order_id").agg(F.min("ordered").alias("ordered"), F.min("app_ts").alias("app_ts"),
                                                      F.max("reported").alias("reported")),
                      root or run_folder(spark, "order_status_upsert"), ["order_id"])
    return orders.select("order_id", "ordered.user_name", F.col("ordered.ts").alias("order_ts"), "app_ts",
                         F.col("reported.ts").alias("provider_ts"), F.col("reported.status").alias("provider_status"))


USER_COUNTS_UPSERT_SQL = click_jobs.USER_CLICK_COUNTS_SQL

ORDER_STATUS_UPSERT_SQL = """
WITH ids AS (SELECT order_id FROM shop_orders UNION SELECT order_id FROM app_payments
             UNION SELECT order_id FROM provider_payments),
o AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts, user_name) = 1),
a AS (SELECT order_id, min(ts) AS app_ts FROM app_payments GROUP BY 1),
p AS (SELECT * FROM provider_payments QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts DESC, status DESC) = 1)
SELECT order_id, o.user_name, o.ts AS order_ts, app_ts, p.ts AS provider_ts, p.status AS provider_status
FROM ids LEFT JOIN o USING (order_id) LEFT JOIN a USING (order_id) LEFT JOIN p USING (order_id)
"""


def page_audience_to_date(spark: SparkSession, tables: str, root: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Views and distinct visitors of every page from midnight to each full hour, corrected when late clicks arrive.

    The stream counts clicks by page, day, user and hour. A user counts as a
    visitor from the first of their hours on, so adding up hours gives every
    window without counting anyone twice. Clicks never are too late, so
    state grows with the pages' daily users.
    """
    spark = prepare(spark)
    at = epoch_to_timestamp("ts")
    clicks = stream_table(spark, tables, "page_clicks", files_per_batch).where("ts is not null and url is not null").select(
        "url", "user_name", F.date_trunc("day", at).alias("window_start"), F.hour(at).alias("hour"))
    keys = ["url", "window_start", "user_name", "hour"]
    hours = upserted(clicks.groupBy(*keys).agg(F.count(F.lit(1)).alias("clicks")),
                     root or run_folder(spark, "page_audience_to_date"), keys)
    visits = hours.groupBy("url", "window_start", "user_name").agg(
        F.min("hour").alias("first"), F.collect_list(F.struct("hour", "clicks")).alias("hours"))
    new = F.when((F.col("at.hour") == F.col("first")) & F.col("user_name").isNotNull(), 1).otherwise(0)
    added = visits.select("*", F.explode("hours").alias("at")).groupBy("url", "window_start", "at.hour").agg(
        F.sum("at.clicks").alias("clicks"), F.sum(new).alias("visitors"))
    windows = added.select("url", "window_start", F.explode(F.sequence(F.col("hour") + 1, F.lit(24))).alias("until"),
                           "clicks", "visitors")
    return windows.groupBy("url", "window_start", "until").agg(
        F.sum("clicks").alias("views"), F.sum("visitors").cast("long").alias("visitors")).select(
        "url", "window_start", (F.col("window_start") + F.make_dt_interval(hours=F.col("until"))).alias("window_end"),
        "views", "visitors")


PAGE_AUDIENCE_TO_DATE_SQL = """
WITH c AS (SELECT url, user_name, ts, epoch_ms(ts - ts % 86400000) AS day FROM page_clicks WHERE ts IS NOT NULL AND url IS NOT NULL),
w AS (SELECT day, day + INTERVAL 1 HOUR * h AS window_end FROM (SELECT DISTINCT day FROM c), range(1, 25) r(h))
SELECT url, c.day AS window_start, window_end, count(*) AS views, count(DISTINCT user_name) AS visitors
FROM c JOIN w ON c.day = w.day AND epoch_ms(ts) < window_end GROUP BY ALL
"""


# --- two inputs ----------------------------------------------------------------------------------

def merged_clicks(table_clicks: DataFrame, file_clicks: DataFrame, table_delay: str = "2 seconds",
                  file_delay: str = "0 seconds") -> DataFrame:
    """Both click streams as one, with ``event_time`` and a watermark each.

    A query over the result has one watermark. Spark takes the lower of the two
    unless ``spark.sql.streaming.multipleWatermarkPolicy`` says otherwise, so rows of the slower stream aren't late.
    """
    timed = [clicks.withColumn("event_time", epoch_to_timestamp("ts")).withWatermark("event_time", delay)
             for clicks, delay in ((table_clicks, table_delay), (file_clicks, file_delay))]
    table, file = (clicks.select(F.lit(source).alias("source"), "user_name", "url", "ts", "event_time")
                   for source, clicks in zip(("table", "file"), timed))
    return table.unionByName(file)


def click_union_stream(spark: SparkSession, tables: str, root: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """The click feed and the click files as one table that grows as they arrive; no row is dropped, however late."""
    spark = prepare(spark)
    lines = landing.lines_under(stream_table(spark, tables, "landing_lines", files_per_batch), landing.CLICKS_PREFIX)
    merged = merged_clicks(stream_table(spark, tables, "page_clicks", files_per_batch), landing.parse_click_lines(lines).valid)
    return _appended(spark, merged.drop("event_time"), root or run_folder(spark, "click_union_stream"),
                     "source string, user_name string, url string, ts bigint")


def order_click_join_stream(spark: SparkSession, tables: str, root: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """Orders paired with the same user's clicks from 5 s before to 10 s after them, late clicks dropped.

    A click that isn't late sets the clock, so the clock is its time. Spark joins the two streams and, by the time range, knows when a held row can find no further partner.
    Rows meet by user and 15-second span, of which an order's time range touches two, so an order isn't compared with all clicks of a busy user.
    """
    spark = prepare(spark)
    root = root or run_folder(spark, "order_click_join_stream")
    clicks = clocked(spark, tables, "page_clicks", f"{root}/clicks", files_per_batch).where("ts >= before or before is null").select(
        F.col("user_name").alias("clicked_by"), F.col("seq").alias("click_seq"), "url", F.col("ts").alias("click_ts"), "clock",
        F.floor(F.col("ts") / 15_000).alias("clicked_in")).withWatermark("clock", BEHIND)
    orders = stream_table(spark, tables, "shop_orders", files_per_batch).select(
        "order_id", "user_name", F.col("ts").alias("order_ts"), epoch_to_timestamp("ts").alias("order_time")).withWatermark("order_time", BEHIND)
    spans = F.sequence(F.floor((F.col("order_ts") - 5_000) / 15_000), F.floor((F.col("order_ts") + 10_000) / 15_000))
    pairs = orders.withColumn("span", F.explode(spans)).join(clicks, F.expr("user_name = clicked_by and span = clicked_in and clock between order_time - interval 5 seconds "
                                       "and order_time + interval 10 seconds"))
    schema = "order_id string, user_name string, order_ts bigint, click_seq bigint, url string, click_ts bigint"
    return _appended(spark, pairs.select("order_id", "user_name", "order_ts", "click_seq", "url", "click_ts"), root, schema)


CLICK_UNION_STREAM_SQL = landing_jobs.CLICK_UNION_SOURCES_SQL
ORDER_CLICK_JOIN_STREAM_SQL = over_kept("page_clicks", "TRUE", "ts >= hwm", payment_jobs.ORDER_CLICK_INTERVAL_JOIN_SQL)


# --- rows judged by the clock ------------------------------------------------------------------

def clocked(spark: SparkSession, tables: str, name: str, root: str, files_per_batch: int | None,
            input_ended: bool = False, only: str = "true", until: bool = False) -> DataFrame:
    """Table ``name``, or ``only`` some of its rows, as a stream in which every row knows the clock.

    Adds ``before``, the highest ``ts`` of all rows with a smaller ``seq``, and
    ``clock``, a timestamp that also takes in the row's own ``ts``. ``input_ended``
    appends a row of nulls with a clock beyond all others. With ``until``, a column of that
    name has the milliseconds that the clock had reached when the row's micro-batch ended.
    """
    def step(batch: DataFrame, state: dict[str, DataFrame | None], number: int):
        rows = high_water_mark(batch, "seq", "ts", "before", initial=state["clock"])
        rows = rows.withColumn("clock", epoch_to_timestamp(F.coalesce(F.greatest("before", "ts"), F.lit(0))))
        reached = scan_totals(batch, [], ["seq"], {"before": max_of("ts")}, initial=state["clock"])
        if until:
            reached = job.hold(reached)
            rows = rows.withColumn("until", F.lit(reached.first()["before"]).cast("long"))
        return {"rows": rows}, {"clock": reached}

    def close(state: dict[str, DataFrame | None]) -> dict[str, DataFrame]:
        columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS[name]]
        return {"rows": spark.range(1).select(*columns, F.lit(END_OF_TIME_MS).alias("before"),
                                              epoch_to_timestamp(F.lit(END_OF_TIME_MS)).alias("clock"))}

    job = MicroBatchJob(spark, root, step, ["clock"], ["rows"], finish=close)
    job.run(stream_table(spark, tables, name, files_per_batch).where(only), input_ended)
    schema = T.StructType([*SCHEMAS[name].fields, T.StructField("before", T.LongType()), T.StructField("clock", T.TimestampType()),
                           *([T.StructField("until", T.LongType())] if until else [])])
    return spark.readStream.schema(schema).parquet(f"{root}/out/rows")


def keyed_memory(rows: DataFrame, keys: Sequence[str], state: str, schema: str,
                 on_rows: Callable, on_timeout: Callable | None = None) -> DataFrame:
    """Handle each key's rows with a state of its own in Spark's store.

    ``on_rows(key, frame, state)`` and ``on_timeout(key, state)`` return a frame
    of output rows, the next state (None forgets the key) and the time in
    milliseconds at which the key wants to be woken, or None. With
    ``on_timeout``, the rows need a watermark; without it, keys are never woken.
    """
    def run(key: tuple, frames: Iterator[pd.DataFrame], held: GroupState) -> Iterator[pd.DataFrame]:
        before = held.get if held.exists else None
        if held.hasTimedOut:
            out, after, wake = on_timeout(key, before)
        else:
            out, after, wake = on_rows(key, pd.concat(list(frames), ignore_index=True), before)
        if after is None:
            if held.exists:
                held.remove()
        else:
            held.update(after)
            if wake is not None:
                held.setTimeoutTimestamp(max(int(wake), held.getCurrentWatermarkMs() + 1))
        yield out

    return rows.groupBy(*keys).applyInPandasWithState(
        run, schema, state, "append", GroupStateTimeout.EventTimeTimeout if on_timeout else GroupStateTimeout.NoTimeout)


def timely(spark: SparkSession, tables: str, name: str, key: str, root: str, files_per_batch: int | None,
           input_ended: bool, last_time: F.Column, delay_ms: int) -> DataFrame:
    """Rows of ``name`` with a key and a time that arrive before the clock is ``delay_ms`` past their ``last_time``.

    They have an ``event_time`` with a watermark. As that never passes a kept row's window, Spark drops none of them.
    The closing row has no key.
    """
    rows = clocked(spark, tables, name, root, files_per_batch, input_ended, f"ts is not null and {key} is not null")
    in_time = F.col("before").isNull() | (F.col("before") - delay_ms < last_time)
    event_time = F.when(F.col("seq").isNull(), F.col("clock")).otherwise(epoch_to_timestamp("ts"))
    return rows.where(F.col("seq").isNull() | in_time).withColumn("event_time", event_time).withWatermark(
        "event_time", f"{delay_ms} milliseconds")


def _ranked_windows(spark: SparkSession, tables: str, job: str, root: str | None, files_per_batch: int | None,
                    input_ended: bool | None, key: str, offset_ms: int, delay_ms: int, counted: F.Column,
                    group: str, rank: str, schema: str) -> DataFrame:
    """The top two keys of every 10-second window, ranked once, when the watermark closes the window."""
    spark = prepare(spark)
    ended, root = root is None if input_ended is None else input_ended, root or run_folder(spark, job)
    rows = timely(spark, tables, "page_clicks", key, f"{root}/clicks", files_per_batch, ended,
                  window_end_ms("ts", 10_000, offset_ms), delay_ms)
    counts = rows.groupBy(key, F.window("event_time", "10 seconds", startTime=f"{offset_ms} milliseconds").alias("w")).agg(
        F.count(counted).alias("cnt")).select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt")
    columns = T._parse_datatype_string(schema).fieldNames()
    # A window closes for all its keys at once, so a batch holds all of its counts.
    return published(counts, root, "append", schema, lambda batch: ranking.top_n_per_group(
        batch, [group], key, 2, rank=rank).select(*columns)).drop("version")


def window_top_users_stream(spark: SparkSession, tables: str, root: str | None = None, files_per_batch: int | None = None,
                            input_ended: bool | None = None) -> DataFrame:
    """The two most active users of every 10-second window, written once per window (1 s watermark)."""
    return _ranked_windows(spark, tables, "window_top_users_stream", root, files_per_batch, input_ended, "user_name", 0, 1_000,
                           F.col("url"), "window_end", "row_num", "user_name string, cnt bigint, row_num bigint, window_end timestamp")


def hot_urls_stream(spark: SparkSession, tables: str, root: str | None = None, files_per_batch: int | None = None,
                    input_ended: bool | None = None) -> DataFrame:
    """The two most viewed URLs of every 10-second window offset by 5 s, written once per window."""
    return _ranked_windows(spark, tables, "hot_urls_stream", root, files_per_batch, input_ended, "url", 5_000, 0, F.lit(1),
                           "window_start", "rank", "window_start timestamp, window_end timestamp, url string, cnt bigint, rank bigint")


def session_user_counts_stream(spark: SparkSession, tables: str, root: str | None = None, files_per_batch: int | None = None,
                               gap_ms: int = 15_000, input_ended: bool | None = None) -> DataFrame:
    """Clicks per user session (a gap of more than 15 s ends one), late clicks dropped, each session written once."""
    spark = prepare(spark)
    ended, root = root is None if input_ended is None else input_ended, root or run_folder(spark, "session_user_counts_stream")
    clicks = timely(spark, tables, "page_clicks", "user_name", f"{root}/clicks", files_per_batch, ended, F.col("ts") + 1, 0)
    sessions = clicks.groupBy("user_name", F.session_window("event_time", f"{gap_ms} milliseconds").alias("w")).agg(
        F.count(F.lit(1)).alias("cnt"))
    return _appended(spark, sessions.select("user_name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt"),
                     root, "user_name string, window_start timestamp, window_end timestamp, cnt bigint")


def sensor_window_apply_stream(spark: SparkSession, tables: str, root: str | None = None, files_per_batch: int | None = None,
                               size_ms: int = 15_000, fn: Callable = sensor_jobs.summarize_window,
                               schema: str = sensor_jobs.WINDOW_SUMMARY_SCHEMA, delay_ms: int = 0,
                               input_ended: bool | None = None) -> DataFrame:
    """Apply a user function once to all readings of each sensor and 15-second window, when the watermark closes it.

    Spark's state holds the readings of open windows, as the function needs them all.
    """
    spark = prepare(spark)
    ended, root = root is None if input_ended is None else input_ended, root or run_folder(spark, "sensor_window_apply_stream")
    readings = timely(spark, tables, "sensor_readings", "sensor_id", f"{root}/readings", files_per_batch, ended,
                      window_end_ms("ts", size_ms), delay_ms)
    held = readings.groupBy("sensor_id", F.window("event_time", f"{size_ms} milliseconds")).agg(
        F.collect_list(F.struct("seq", "ts", "temperature")).alias("readings"))
    return published(held, root, "append", schema, lambda batch: windows.window_apply(
        batch.select("sensor_id", F.inline("readings")), "sensor_id", "ts", size_ms, fn, schema)).drop("version")


WINDOW_TOP_USERS_STREAM_SQL = over_kept("page_clicks", "ts IS NOT NULL AND user_name IS NOT NULL",
                                        "hwm - 1000 < ts - ts % 10000 + 10000", click_jobs.WINDOW_TOP_USERS_SQL)
HOT_URLS_STREAM_SQL = over_kept("page_clicks", "ts IS NOT NULL AND url IS NOT NULL",
                                "hwm < (ts - (((ts - 5000) % 10000) + 10000) % 10000) + 10000", click_jobs.HOT_URLS_SQL)
SESSION_USER_COUNTS_STREAM_SQL = over_kept("page_clicks", "ts IS NOT NULL AND user_name IS NOT NULL", "ts >= hwm",
                                           click_jobs.SESSION_USER_COUNTS_SQL)
SENSOR_WINDOW_APPLY_STREAM_SQL = over_kept("sensor_readings", "sensor_id IS NOT NULL AND ts IS NOT NULL",
                                           "hwm < ts - ts % 15000 + 15000", sensor_jobs.SENSOR_WINDOW_APPLY_SQL)


def click_dedup_stream(spark: SparkSession, tables: str, root: str | None = None, files_per_batch: int | None = None,
                       remember_ms: int = 3_600_000, spread: int = 16) -> DataFrame:
    """The click stream without repeated deliveries; a click is forgotten an hour after its last one.

    Rows equal in user, URL and time are deliveries of one click. Each delivery, dropped ones too,
    renews the hour on the clock. Rows with a null among the three always pass.
    Clicks of the same hour share ``spread`` states, of which a batch only touches those of its own clicks.
    What the clock has passed by the end of a batch is not put into a state at all.
    """
    spark = prepare(spark)
    root = root or run_folder(spark, "click_dedup_stream")
    click, schema = ["user_name", "url", "ts"], "seq bigint, user_name string, url string, ts bigint"
    rows = clocked(spark, tables, "page_clicks", f"{root}/clicks", files_per_batch, until=True).withWatermark("clock", BEHIND)
    whole = F.col("user_name").isNotNull() & F.col("url").isNotNull() & F.col("ts").isNotNull()
    spread_out = rows.where(whole).select(
        "seq", *click, "clock", F.unix_millis("clock").alias("now"), F.coalesce("until", F.lit(0)).alias("until"), F.expr("ts div 3600000").alias("hour"),
        F.pmod(F.xxhash64("user_name", "url"), F.lit(spread)).alias("share"))

    def deliver(key, frame, state):
        known = pd.DataFrame(dict(zip([*click, "now"], state or ([], [], [], [])))).assign(seq=-1)
        new = frame[["seq", *click, "now"]]
        both = (pd.concat([known, new]) if len(known) else new).sort_values("seq", ignore_index=True)
        deliveries = both.groupby(click, sort=False)["now"]
        passed = both[(both["seq"] >= 0) & ~(both["now"] - deliveries.shift() < remember_ms)]
        last = both.drop_duplicates(click, keep="last")
        last = last[last["now"] + remember_ms > max(both["now"].max(), frame["until"].max())]
        if last.empty:
            return passed[["seq", *click]], None, None
        return passed[["seq", *click]], tuple(last[c].tolist() for c in [*click, "now"]), last["now"].max() + remember_ms

    def forget(key, state):
        return pd.DataFrame({"seq": [], "user_name": [], "url": [], "ts": []}), None, None

    once = keyed_memory(spread_out, ["hour", "share"], "users array<string>, urls array<string>, times array<bigint>, last array<bigint>",
                        schema, deliver, forget)
    return _appended(spark, once.unionByName(rows.where(~whole).select("seq", *click)), root, schema)


def recent_clicks_stream(spark: SparkSession, tables: str, root: str | None = None, files_per_batch: int | None = None,
                         size: int = 5) -> DataFrame:
    """Each click with its user's latest ``size`` clicks in arrival order; the state holds only those a next click needs.

    A batch's clicks are ordered in ranges, so no task has to hold all clicks of a busy user.
    """
    spark = prepare(spark)
    root = root or run_folder(spark, "recent_clicks_stream")
    columns = ["seq", "user_name", "url", "ts"]

    def step(batch: DataFrame, state: dict[str, DataFrame | None], number: int):
        rows = batch.select(*columns, F.lit(True).alias("new"))
        if state["latest"] is not None:
            held = state["latest"].join(batch.select("user_name").distinct(), "user_name", "left_semi")
            rows = rows.unionByName(held.select(*columns, F.lit(False).alias("new")))
        recent = rolling.recent_rows(rows, "user_name", ["seq"], ["seq", "url", "ts"], size)
        newest_first = Window.partitionBy("user_name").orderBy(F.col("seq").desc())
        latest = rows.withColumn("place", F.row_number().over(newest_first)).where(F.col("place") < size)
        return {"clicks": recent.where("new").select("seq", "user_name", "recent")}, {"latest": latest.select(*columns)}

    job = MicroBatchJob(spark, root, step, ["latest"], ["clicks"], keyed={"latest": "user_name"})
    job.run(stream_table(spark, tables, "page_clicks", files_per_batch).where("user_name is not null"))
    return job.output("clicks", "seq bigint, user_name string, recent array<struct<seq:bigint,url:string,ts:bigint>>")


def leaderboard_changes(spark: SparkSession, tables: str, root: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Who took first or second place among all users from whom, with which click, and with how many clicks.

    Users rank by their clicks with a URL, ties by name; clicks without a user
    are left out. From batch to batch the job carries every user's count, which
    it adds to their clicks, and the last clicks of those who hold the two places.
    """
    spark = prepare(spark)
    root = root or run_folder(spark, "leaderboard_changes")
    clicks = stream_table(spark, tables, "page_clicks", files_per_batch).where("user_name is not null").select(
        "user_name", "seq", F.col("url").isNotNull().cast("long").alias("counted"))

    def follow(batch: DataFrame, state: dict[str, DataFrame | None], number: int):
        # Without this, even small results that are held keep as many partitions as their shuffle began with.
        batch.sparkSession.conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")
        rows = keyed_scan(batch, ["user_name"], ["seq"], {"cnt": sum_of("counted")}, split_on="seq").select("seq", "user_name", "cnt")
        if state["counts"] is not None:
            rows = rows.join(state["counts"].withColumnRenamed("cnt", "earlier"), "user_name", "left").select(
                "seq", "user_name", (F.col("cnt") + F.coalesce("earlier", F.lit(0))).alias("cnt"))
        rows = job.hold(rows)
        # The holders' own last clicks come before all new ones, and bring the ranking back to where it was.
        known = rows if state["places"] is None else rows.unionByName(state["places"])
        # No other click changes a place, so just these are put in order.
        known = job.hold(ranking.contenders(known, "seq", "user_name"))
        changes = ranking.top_two_changes(known, "seq", "user_name", hold=job.hold)
        if state["places"] is not None:
            changes = changes.join(F.broadcast(state["places"].select("seq")), "seq", "left_anti")
        latest = known.groupBy("user_name").agg(F.max("seq").alias("seq"), F.max("cnt").alias("cnt"))
        return {"changes": changes}, {
            "counts": rows.groupBy("user_name").agg(F.max("cnt").alias("cnt")),
            "places": ranking.global_top_n(latest, "user_name", 2).select("seq", "user_name", "cnt")}

    job = MicroBatchJob(spark, f"{root}/board", follow, ["counts", "places"], ["changes"], keyed={"counts": "user_name"})
    job.run(clicks)
    return job.output("changes", "seq bigint, row_num bigint, user_name string, previous_user_name string, cnt bigint")


def with_running_max(readings: DataFrame, order: Sequence[str]) -> DataFrame:
    """Each reading, which ``order`` identifies, with its sensor's ``first_ts`` and ``highest`` temperature so far.

    Nulls are passed over, and NaN is above every number. A sensor's readings of
    one micro-batch are ordered in one task, as a few numbers each.
    """
    def update(key, frame, state):
        new = frame.sort_values(list(order))
        first, highest, nan = state or (int(new["ts"].iloc[0]), None, False)
        so_far = np.fmax.accumulate(np.append(np.nan if highest is None else highest, new["temperature"].to_numpy(float)))[1:]
        nans = np.logical_or.accumulate(np.append(nan, new["is_nan"].to_numpy(bool)))[1:]
        out = new[[*order, "ts"]].assign(sensor_id=key[0], first_ts=first, highest=so_far, is_nan=nans)
        return out, (first, None if np.isnan(so_far[-1]) else float(so_far[-1]), bool(nans[-1])), None

    rows = readings.select("sensor_id", *order, "ts", "temperature", F.isnan("temperature").alias("is_nan"))
    schema = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in (*order, "ts", "sensor_id"))
    found = keyed_memory(rows, ["sensor_id"], "first_ts bigint, highest double, nan boolean",
                         f"{schema}, first_ts bigint, highest double, is_nan boolean", update)
    return found.withColumn("highest", F.when(F.col("is_nan"), F.lit(math.nan)).otherwise(F.col("highest"))).drop("is_nan")


def rolling_max_temperature_stream(spark: SparkSession, tables: str, root: str | None = None,
                                   files_per_batch: int | None = None) -> DataFrame:
    """Each reading with its sensor's running maximum temperature and first ts, across batches."""
    spark = prepare(spark)
    highest = with_running_max(stream_table(spark, tables, "sensor_readings", files_per_batch), ["seq"])
    return _appended(spark, highest.select("seq", "sensor_id", F.col("first_ts").alias("ts"), F.col("highest").alias("temperature")),
                     root or run_folder(spark, "rolling_max_temperature_stream"),
                     "seq bigint, sensor_id string, ts bigint, temperature double")


def sensor_topic_rolling_max_stream(spark: SparkSession, tables: str, root: str | None = None,
                                    files_per_batch: int | None = None, records: DataFrame | None = None) -> DataFrame:
    """Each valid record of the sensor topic with its sensor's running maximum temperature, across batches.

    Records follow broker time, then partition and offset. A second query puts those that don't
    parse into the table ``quarantine/table`` under ``root``. ``records`` may be a live topic
    (``kafka.kafka_stream``); by default the recorded topic table is replayed.
    """
    spark = prepare(spark)
    root = root or run_folder(spark, "sensor_topic_rolling_max_stream")
    parsed = parse_sensor_records(records if records is not None else stream_table(spark, tables, "sensor_messages", files_per_batch))
    run_to_table(parsed.rejected, f"{root}/quarantine/table", f"{root}/quarantine/checkpoint")
    highest = with_running_max(parsed.valid.withColumn("at", F.unix_micros("publish_ts")), ["at", "topic_partition", "msg_offset"])
    return _appended(spark, highest.select("topic_partition", "msg_offset", "sensor_id", "ts", F.col("highest").alias("max_temperature")),
                     root, "topic_partition int, msg_offset bigint, sensor_id string, ts bigint, max_temperature double")


ROLLING_MAX_TEMPERATURE_STREAM_SQL = sensor_jobs.ROLLING_MAX_TEMPERATURE_SQL


def streaming_word_count(spark: SparkSession, tables: str, root: str | None = None,
                         files_per_batch: int | None = None, lines: DataFrame | None = None) -> DataFrame:
    """Per token occurrence in the word files, the word's running count across micro-batches.

    ``lines`` may give another stream of ``(file_name, line_no, line)`` rows,
    such as ``landing.read_landing_files(..., stream=True)`` over a folder.
    """
    spark = prepare(spark)
    source = lines if lines is not None else stream_table(spark, tables, "landing_lines", files_per_batch)
    place = ["file_name", "line_no", "pos"]

    def count(key, frame, state):
        before = state[0] if state else 0
        out = frame.sort_values(place)[place].assign(word=key[0], running_count=np.arange(before + 1, before + 1 + len(frame)))
        return out, (before + len(frame),), None

    schema = "file_name string, line_no bigint, pos int, word string, running_count bigint"
    counted = keyed_memory(landing.tokens_with_position(landing.lines_under(source, landing.WORDS_PREFIX)), ["word"],
                           "running_count bigint", schema, count)
    return _appended(spark, counted, root or run_folder(spark, "streaming_word_count"), schema)


def sensor_smoothing_stream(spark: SparkSession, tables: str, root: str | None = None, files_per_batch: int | None = None,
                            disorder_ms: int = 1_000, rows: int = 4, input_ended: bool | None = None) -> DataFrame:
    """Readings in time order with the mean of each sensor's latest four temperatures; late readings are dropped.

    A reading waits in the state until the clock is ``disorder_ms`` past it, when none can come before it any more.
    """
    spark = prepare(spark)
    ended = root is None if input_ended is None else input_ended
    root = root or run_folder(spark, "sensor_smoothing_stream")
    readings = clocked(spark, tables, "sensor_readings", f"{root}/readings", files_per_batch, ended).withWatermark("clock", BEHIND)
    # The closing row has no temperature, but must reach the watermark.
    kept = readings.where(f"sensor_id is null or before is null or ts >= before - {int(disorder_ms)}").select(
        "sensor_id", "seq", "ts", "temperature", "clock", F.unix_millis("clock").alias("now"))

    def release(sensor: str, held: pd.DataFrame, latest: list[float], now: int):
        held = held.sort_values(["ts", "seq"], ignore_index=True)
        ready = int((held["ts"] + disorder_ms <= now).sum())
        out, waiting = held.iloc[:ready], held.iloc[ready:]
        series = np.concatenate([latest, out["temperature"].to_numpy(float)])
        smooth = pd.Series(series).rolling(rows, min_periods=1).apply(np.mean, raw=True).to_numpy()[len(latest):]
        out = out.assign(sensor_id=sensor, smoothed_temperature=smooth)[["seq", "sensor_id", "ts", "temperature", "smoothed_temperature"]]
        state = (series[-(rows - 1):].tolist(), *(waiting[c].tolist() for c in ("seq", "ts", "temperature")))
        return out, state, waiting["ts"].min() + disorder_ms if len(waiting) else None

    def waiting_rows(state) -> pd.DataFrame:
        return pd.DataFrame({"seq": np.array(state[1], np.int64), "ts": np.array(state[2], np.int64), "temperature": np.array(state[3], float)})

    def arrive(key, frame, state):
        now = int(frame["now"].max())
        usable = frame.loc[np.isfinite(frame["temperature"].to_numpy(float)), ["seq", "ts", "temperature"]]
        held = pd.concat([waiting_rows(state), usable]) if state else usable
        return release(key[0], held, state[0] if state else [], now)

    def overdue(key, state):
        return release(key[0], waiting_rows(state), state[0], END_OF_TIME_MS)

    schema = "seq bigint, sensor_id string, ts bigint, temperature double, smoothed_temperature double"
    smoothed = keyed_memory(kept, ["sensor_id"], "latest array<double>, seq array<bigint>, ts array<bigint>, "
                            "temperature array<double>", schema, arrive, overdue)
    return _appended(spark, smoothed, root, schema)


SENSOR_SMOOTHING_STREAM_SQL = over_kept("sensor_readings", "TRUE", "ts >= hwm - 1000", """
SELECT seq, sensor_id, ts, temperature,
       avg(temperature) OVER (PARTITION BY sensor_id ORDER BY ts, seq ROWS 3 PRECEDING) AS smoothed_temperature
FROM sensor_readings WHERE isfinite(temperature)
""")


def silent_sensor_alerts(spark: SparkSession, tables: str, root: str | None = None, files_per_batch: int | None = None,
                         patience_ms: int = 3_600_000, records: DataFrame | None = None) -> DataFrame:
    """An alert for every sensor that has sent no readable record for an hour of broker time.

    Each record sets the sensor's alarm anew. An alarm rings once the clock of
    the whole topic has passed it, without waiting for the sensor's next record.
    ``records`` may be a live topic (``kafka.kafka_stream``), in broker time order.
    """
    spark = prepare(spark)
    topic = records if records is not None else stream_table(spark, tables, "sensor_messages", files_per_batch)
    topic = topic.withWatermark("publish_ts", BEHIND)
    # Unreadable records stay, as a sensor without a name, since a filter could keep them from the watermark.
    read = topic.select("publish_ts", *(c.alias(name) for name, c in landing.sensor_fields("msg_value").items()))
    signs = read.select("publish_ts", F.unix_micros("publish_ts").alias("at"), F.when(
        landing.sensor_reason().isNull(), F.regexp_replace("sensor_id", r'(?s)^"(.*)"$', "$1")).alias("sensor_id"))
    patience = patience_ms * 1_000

    def alerts(sensor: str | None, last: np.ndarray, total: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"sensor_id": [sensor] * len(last), "last": last, "total": total})

    def hear(key, frame, state):
        if pd.isna(key[0]):
            return alerts(None, np.array([], int), np.array([], int)), None, None
        at = np.sort(frame["at"].to_numpy())
        last, total, alarmed = state or (at[0], 0, True)
        times = np.concatenate([[last], at])
        silent = np.diff(times) > patience
        silent[0] &= not alarmed
        totals = total + np.arange(len(at))
        return alerts(key[0], times[:-1][silent], totals[silent]), (int(at[-1]), int(total + len(at)), False), (at[-1] + patience) // 1_000

    def ring(key, state):
        last, total, _ = state
        return alerts(key[0], np.array([last]), np.array([total])), (last, total, True), None

    found = keyed_memory(signs, ["sensor_id"], "last bigint, total bigint, alarmed boolean",
                         "sensor_id string, last bigint, total bigint", hear, ring)
    rows = found.select("sensor_id", F.timestamp_micros("last").alias("last_seen"),
                        F.timestamp_micros(F.col("last") + patience).alias("alert_time"), "total")
    return _appended(spark, rows, root or run_folder(spark, "silent_sensor_alerts"),
                     "sensor_id string, last_seen timestamp, alert_time timestamp, total bigint")
