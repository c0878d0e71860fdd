"""Streaming versions of the event jobs, each a micro-batch step with carried state.

Every job reads its tables as streams (``stream_table``: parquet files picked
up as they land, ``files_per_batch`` at a time), runs until the available
input is consumed, and returns its output table. ``root`` is the job's
durable folder (checkpoint, state, outputs); calling again with the same
``root`` resumes where the last run stopped, and files that landed since are
processed exactly once.

Lateness follows the batch jobs: a row is judged against the highest event
time of the rows that arrived before it, a high-water mark carried from
batch to batch, so neither batch sizes nor restarts change which rows are
dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import epoch_to_timestamp
from tidewater.operators import joins, lateness, timers
from tidewater.operators.scan import max_of, scan_totals
from tidewater.plans import clicks as click_jobs
from tidewater.plans import custom as custom_jobs
from tidewater.plans import landing as landing_jobs
from tidewater.plans import logins as login_jobs
from tidewater.plans import payments as payment_jobs
from tidewater.session import prepare, run_folder
from tidewater.sinks.buffered import JsonFolderWriter, committed_rows, write_buffered
from tidewater.sinks.tables import path_exists
from tidewater.sources import landing
from tidewater.sources.tables import read_table, stream_table
from tidewater.streaming.keyed import keyed_process_stream, run_to_table
from tidewater.streaming.microbatch import MicroBatchJob

HWM = "__hwm"


def _root(spark: SparkSession, job: str, root: str | None) -> str:
    return root or run_folder(spark, job)


def _ended(input_ended: bool | None, root: str | None) -> bool:
    """A job without a root of its own can't go on later, so its input ends with the run."""
    return root is None if input_ended is None else input_ended


def mark_and_advance(batch: DataFrame, seq: str, ts: str, hwm: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Add ``__hwm`` (highest ``ts`` before each row, earlier batches included) and return the next mark."""
    marked = lateness.high_water_mark(batch, seq, ts, HWM, initial=hwm)
    advanced = scan_totals(batch, [], [seq], {HWM: max_of(ts)}, initial=hwm)
    return marked, advanced


def watermark_value(hwm: DataFrame, delay_ms: int) -> int | None:
    """The stream's watermark, ``high-water mark - delay``, as one number on the driver."""
    row = hwm.first()
    return None if row is None or row[HWM] is None else int(row[HWM]) - delay_ms


def not_late(marked: DataFrame, deadline: F.Column, delay_ms: int) -> DataFrame:
    """Rows whose ``deadline`` is still ahead of the watermark they arrived under."""
    return marked.where(F.col(HWM).isNull() | (F.col(HWM) - delay_ms < deadline))


def of_keys(state: DataFrame | None, key: str, rows: DataFrame) -> DataFrame | None:
    """The state of the keys that ``rows`` hold (a null key included); all that a batch has to read and rewrite."""
    if state is None:
        return None
    present = rows.select(F.col(key).alias("__key")).distinct()
    return state.join(present, F.col(key).eqNullSafe(F.col("__key")), "left_semi")


# --- late routing -----------------------------------------------------------------------------

ROUTE_COLUMNS = "seq bigint, user_name string, ts bigint, window_end timestamp, route string"


def late_click_routing_stream(spark: SparkSession, tables: str, root: str | None = None,
                              files_per_batch: int | None = None) -> DataFrame:
    """Route clicks on time, late or too late as they stream in; each route goes to its own folder."""
    spark = prepare(spark)

    def step(batch, state, batch_id):
        routed = lateness.route_late_rows(batch, "seq", "ts", 10_000, 2_000, 2_000, initial=state["hwm"])
        advanced = scan_totals(batch, [], ["seq"], {HWM: max_of("ts")}, initial=state["hwm"])
        return ({"routes": routed.select("seq", "user_name", "ts", "window_end", "route")},
                {"hwm": advanced})

    job = MicroBatchJob(spark, _root(spark, "late_click_routing_stream", root), step, ["hwm"], ["routes"],
                        partition_by={"routes": ["route"]})
    job.run(stream_table(spark, tables, "page_clicks", files_per_batch))
    return job.output("routes", ROUTE_COLUMNS)


# --- running per-key state --------------------------------------------------------------------

# --- landing records exactly once -------------------------------------------------------------

TOPIC_COLUMNS = ["topic_partition", "msg_offset", "msg_key", "msg_value", "publish_ts"]


def land_topic(records: DataFrame, table: str, checkpoint: str) -> None:
    """Append every topic record, as text, to the parquet table at ``table``, exactly once.

    Spark's file sink logs each committed batch next to the data and the
    checkpoint logs consumed offsets, so a restart resumes after the last
    committed offsets and readers never see a half-written batch.
    """
    out = records.select(F.col("topic_partition").cast("int"), F.col("msg_offset").cast("long"),
                         F.col("msg_key").cast("string"), F.col("msg_value").cast("string"), "publish_ts")
    query = (out.writeStream.format("parquet").option("path", table)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def sensor_topic_ingest(spark: SparkSession, tables: str, root: str | None = None,
                        files_per_batch: int | None = None, records: DataFrame | None = None) -> DataFrame:
    """Land the sensor topic in an append-only table, every record exactly once; returns the table.

    ``records`` may be a live topic (``kafka.kafka_stream``); by default the
    recorded topic table is replayed as a stream.
    """
    spark = prepare(spark)
    root = _root(spark, "sensor_topic_ingest", root)
    land_topic(records if records is not None else stream_table(spark, tables, "sensor_messages", files_per_batch),
               f"{root}/records", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/records").select(*TOPIC_COLUMNS)


def click_landing_stream_ingest(spark: SparkSession, tables: str, root: str | None = None,
                                files_per_batch: int | None = None, lines: DataFrame | None = None) -> DataFrame:
    """Parse click files as they land: valid rows to the click table, bad lines to a quarantine.

    ``lines`` may be ``landing.read_landing_files(spark, folder, 'clicks/',
    stream=True)`` to watch a folder; by default the landing-lines table is
    replayed as a stream. The query checkpoint records which files were
    read, so each file is parsed once across restarts.
    """
    spark = prepare(spark)

    def step(batch, state, batch_id):
        parsed = landing.parse_click_lines(landing.lines_under(batch, landing.CLICKS_PREFIX))
        return {"clicks": parsed.valid, "quarantine": parsed.rejected}, {}

    job = MicroBatchJob(spark, _root(spark, "click_landing_stream_ingest", root), step, [],
                        ["clicks", "quarantine"])
    job.run(lines if lines is not None else stream_table(spark, tables, "landing_lines", files_per_batch))
    return job.output("clicks", "file_name string, line_no bigint, user_name string, url string, ts bigint")


# --- per-key timers and sequences -------------------------------------------------------------

def _kept_in_order(batch: DataFrame, hwm: DataFrame | None, delay_ms: int) -> tuple[DataFrame, DataFrame]:
    """Rows not below the watermark they arrived under, and the advanced high-water mark."""
    marked, advanced = mark_and_advance(batch, "seq", "ts", hwm)
    return not_late(marked, F.col("ts") + 1, delay_ms).drop(HWM), advanced


def periodic_page_views_stream(spark: SparkSession, tables: str, root: str | None = None,
                               files_per_batch: int | None = None,
                               input_ended: bool | None = None) -> DataFrame:
    """Each user's cumulative click count when their 10-second event-time timer fires.

    State per user: the clicks kept so far and the pending timer, if any. A
    pending period enters the next batch as one seed row at its opening time,
    so the batch's period chaining (``timers.periodic_counts``) continues it.
    A timer fires once the high-water mark is past it: no later click can
    then fall into its period.
    """
    spark = prepare(spark)
    period = 10_000

    def step(batch, state, batch_id):
        # Clicks without a user aren't counted, but other clicks can be late because of them.
        kept, hwm = _kept_in_order(batch, state["hwm"], 0)
        kept = kept.where(F.col("ts").isNotNull() & F.col("user_name").isNotNull())
        kept, hwm = job.hold(kept.select("user_name", "ts", "seq")), job.hold(hwm)
        users = state["users"]
        if users is None:
            users = spark.createDataFrame([], "user_name string, n bigint, pending bigint")
        mark = watermark_value(hwm, 0)
        # Only users with new clicks or a timer that is due change.
        clicked = kept.select("user_name").distinct().withColumn("__clicked", F.lit(True))
        due = F.lit(False) if mark is None else F.coalesce(F.col("pending") < mark, F.lit(False))
        users = job.hold(users.join(clicked, "user_name", "left").where(F.col("__clicked").isNotNull() | due).drop("__clicked"))
        seeds = users.where(F.col("pending").isNotNull()).select(
            "user_name", (F.col("pending") - period).alias("ts"), F.lit(-1).cast("long").alias("seq"))
        periods = timers.periodic_counts(kept.unionByName(seeds), "user_name", "ts", period)
        before = users.select("user_name", "n", F.col("pending").isNotNull().cast("long").alias("__seeded"))
        periods = job.hold(periods.join(before, "user_name", "left")
                           .select("user_name", "fire_ts",
                                   (F.col("cnt") + F.coalesce("n", F.lit(0)) - F.coalesce("__seeded", F.lit(0)))
                                   .alias("cnt")))
        fired = periods.where(F.col("fire_ts") < F.lit(mark)) if mark is not None else periods.limit(0)
        waiting = periods.where(F.col("fire_ts") >= F.lit(mark)) if mark is not None else periods
        added = kept.groupBy("user_name").agg(F.count(F.lit(1)).alias("__added"))
        new_users = (users.select("user_name", "n").join(added, "user_name", "full")
                     .select("user_name", (F.coalesce("n", F.lit(0)) + F.coalesce("__added", F.lit(0))).alias("n"))
                     .join(waiting.select("user_name", F.col("fire_ts").alias("pending")), "user_name", "left"))
        return {"firings": fired}, {"hwm": hwm, "users": new_users}

    def finish(state):
        users = state["users"]
        if users is None:
            return {}
        return {"firings": users.where(F.col("pending").isNotNull())
                .select("user_name", F.col("pending").alias("fire_ts"), F.col("n").alias("cnt"))}

    job = MicroBatchJob(spark, _root(spark, "periodic_page_views_stream", root), step, ["hwm", "users"],
                        ["firings"], finish=finish, keyed={"users": "user_name"})
    job.run(stream_table(spark, tables, "page_clicks", files_per_batch), _ended(input_ended, root))
    return job.output("firings", "user_name string, fire_ts bigint, cnt bigint")


def last_rows(rows: DataFrame, key: str, order: list[str], columns: list[str], k: int) -> DataFrame:
    """The last ``k`` rows of every key in ``order``, found by ``k`` partial aggregations.

    Each round takes the greatest ``(order, columns)`` struct per key and
    removes it, so a hot key is reduced map-side instead of sorted in one task.
    """
    rec = F.struct(*[F.col(c) for c in dict.fromkeys([*order, *columns])])
    rest = rows.select(key, rec.alias("__r"))
    picked = []
    for _ in range(k):
        top = rest.groupBy(key).agg(F.max("__r").alias("__r"))
        picked.append(top)
        rest = rest.join(top.select(key, F.col("__r").alias("__top")), key, "left").where(
            F.col("__top").isNull() | (F.col("__r") != F.col("__top"))).drop("__top")
    out = picked[0]
    for p in picked[1:]:
        out = out.unionByName(p)
    return out.select(key, "__r.*")


def login_alerts_stream(spark: SparkSession, tables: str, root: str | None = None,
                        files_per_batch: int | None = None, input_ended: bool | None = None) -> DataFrame:
    """Three failures in a row per user, on the login stream, late events dropped.

    With no allowed disorder the kept events of a user arrive in time order,
    so a user's last two kept events are all the context a new event needs;
    they are carried as state and put in front of the next batch's events. An
    alert is written once the high-water mark is past its third event.
    """
    spark = prepare(spark)
    cols = ["user_id", "seq", "ts", "event_type"]

    def step(batch, state, batch_id):
        kept, hwm = _kept_in_order(batch, state["hwm"], 0)
        events = kept.select(*cols)
        if state["tail"] is not None:
            events = events.unionByName(of_keys(state["tail"], "user_id", events).select(*cols))
        events = job.hold(events)
        alerts = login_jobs.consecutive_failures(events)
        alerts = job.hold(alerts if state["waiting"] is None else alerts.unionByName(state["waiting"]))
        hwm = job.hold(hwm)
        mark = watermark_value(hwm, 0)
        certain = F.lit(False) if mark is None else F.col("third_ts") < mark
        tail = last_rows(events, "user_id", ["ts", "seq"], ["event_type"], 2)
        return {"alerts": alerts.where(certain)}, {"hwm": hwm, "tail": tail, "waiting": alerts.where(~certain)}

    def finish(state):
        return {"alerts": state["waiting"]} if state["waiting"] is not None else {}

    job = MicroBatchJob(spark, _root(spark, "login_alerts_stream", root), step, ["hwm", "tail", "waiting"], ["alerts"],
                        finish=finish, keyed={"tail": "user_id"})
    job.run(stream_table(spark, tables, "login_events", files_per_batch), _ended(input_ended, root))
    return job.output("alerts", "user_id string, first_seq bigint, first_ts bigint, second_ts bigint, third_ts bigint")


def action_rule_match_stream(spark: SparkSession, tables: str, root: str | None = None,
                             files_per_batch: int | None = None, rules_folder: str | None = None) -> DataFrame:
    """Actions matched against the rule in force at their time, with rules re-read every micro-batch.

    State: each user's last action. ``rules_folder`` holds the rule table
    (default: ``tables``); rows added to it are seen by the next batch.
    """
    spark = prepare(spark)
    cols = ["seq", "user_id", "action", "ts"]

    def step(batch, state, batch_id):
        rules = read_table(spark, rules_folder or tables, "action_rules")
        actions = batch.select(*cols)
        if state["last"] is not None:
            actions = actions.unionByName(of_keys(state["last"], "user_id", actions).select(*cols))
        matches = login_jobs.matched_rules(actions, rules)
        last = last_rows(actions, "user_id", ["seq"], ["action", "ts"], 1)
        return {"matches": matches}, {"last": last}

    job = MicroBatchJob(spark, _root(spark, "action_rule_match_stream", root), step, ["last"], ["matches"],
                        keyed={"last": "user_id"})
    job.run(stream_table(spark, tables, "user_actions", files_per_batch))
    return job.output("matches", "seq bigint, user_id string, rule_id bigint, action1 string, action2 string")


# --- two streams ------------------------------------------------------------------------------

def _tagged(df: DataFrame, side: str, columns: dict[str, str]) -> DataFrame:
    """One stream's rows in the shared shape of a two-stream union (``side`` plus all columns)."""
    return df.select(F.lit(side).alias("side"),
                     *[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in columns.items()])


def _max_so_far(rows: DataFrame, ts: str, previous: DataFrame | None) -> DataFrame:
    top = rows.agg(F.max(ts).alias(HWM))
    return top if previous is None else top.unionByName(previous).agg(F.max(HWM).alias(HWM))


RECONCILED = "order_id string, app_ts bigint, provider_ts bigint, provider_status string, status string"


def payment_reconciliation_stream(spark: SparkSession, tables: str, root: str | None = None,
                                  files_per_batch: int | None = None, wait_ms: int = 5_000,
                                  input_ended: bool | None = None) -> DataFrame:
    """Reconcile the app and provider payment streams: matches at once, missing partners at deadline.

    A pair (provider time in ``[app ts, app ts + wait]``) is emitted in the
    batch where its second record arrives. Held records carry a ``matched``
    flag; an app record is final once the providers' mark passes
    ``ts + wait``, a provider record once the apps' mark passes its ts (each
    side arrives in time order). Final unmatched records are emitted as
    ``provider_missing`` / ``app_missing`` and dropped from state; at the end
    of input every remaining unmatched record is.
    """
    spark = prepare(spark)
    shape = {"order_id": "string", "ts": "bigint", "status": "string"}

    def pairs_of(apps: DataFrame, provs: DataFrame) -> DataFrame:
        return joins.interval_join(apps.select("order_id", "app_ts"),
                                   provs.select("order_id", "provider_ts", "provider_status"),
                                   "order_id", "app_ts", "provider_ts", 0, wait_ms)

    def flag(held: DataFrame, pairs: DataFrame, ts: str) -> DataFrame:
        hit = pairs.select("order_id", F.col(ts).alias("__t")).distinct().withColumn("__hit", F.lit(True))
        return (held.join(hit, (held["order_id"] == hit["order_id"]) & (held[ts] == hit["__t"]), "left")
                .select(held["*"], F.coalesce("__hit", F.lit(False)).alias("__now"))
                .withColumn("matched", F.col("matched") | F.col("__now")).drop("__now"))

    def missing_app(apps: DataFrame) -> DataFrame:
        return apps.select("order_id", "app_ts", F.lit(None).cast("bigint").alias("provider_ts"),
                           F.lit(None).cast("string").alias("provider_status"), F.lit("provider_missing").alias("status"))

    def missing_provider(provs: DataFrame) -> DataFrame:
        return provs.select("order_id", F.lit(None).cast("bigint").alias("app_ts"), "provider_ts",
                            "provider_status", F.lit("app_missing").alias("status"))

    def step(batch, state, batch_id):
        new_apps = batch.where(F.col("side") == "app").select(
            "order_id", F.col("ts").alias("app_ts"), F.lit(False).alias("matched"))
        new_provs = batch.where(F.col("side") == "provider").select(
            "order_id", F.col("ts").alias("provider_ts"), F.col("status").alias("provider_status"),
            F.lit(False).alias("matched"))
        held_apps, held_provs = state["apps"], state["providers"]
        pairs = pairs_of(new_apps, new_provs)
        if held_provs is not None:
            pairs = pairs.unionByName(pairs_of(new_apps, held_provs))
        if held_apps is not None:
            pairs = pairs.unionByName(pairs_of(held_apps, new_provs))
        apps = new_apps if held_apps is None else held_apps.unionByName(new_apps)
        provs = new_provs if held_provs is None else held_provs.unionByName(new_provs)
        pairs = job.hold(pairs)
        apps, provs = job.hold(flag(apps, pairs, "app_ts")), job.hold(flag(provs, pairs, "provider_ts"))
        app_mark = _max_so_far(new_apps, "app_ts", state["app_mark"])
        prov_mark = _max_so_far(new_provs, "provider_ts", state["provider_mark"])
        am, pm = watermark_value(app_mark, 0), watermark_value(prov_mark, 0)
        app_final = F.lit(False) if pm is None else F.col("app_ts") + wait_ms < F.lit(pm)
        prov_final = F.lit(False) if am is None else F.col("provider_ts") < F.lit(am)
        matched = pairs.select("order_id", "app_ts", "provider_ts", "provider_status",
                               F.lit("matched").alias("status"))
        out = (matched.unionByName(missing_app(apps.where(app_final & ~F.col("matched"))))
               .unionByName(missing_provider(provs.where(prov_final & ~F.col("matched")))))
        return ({"reconciled": out},
                {"apps": apps.where(~app_final), "providers": provs.where(~prov_final),
                 "app_mark": app_mark, "provider_mark": prov_mark})

    def finish(state):
        out = []
        if state["apps"] is not None:
            out.append(missing_app(state["apps"].where(~F.col("matched"))))
        if state["providers"] is not None:
            out.append(missing_provider(state["providers"].where(~F.col("matched"))))
        if not out:
            return {}
        return {"reconciled": out[0] if len(out) == 1 else out[0].unionByName(out[1])}

    stream = _tagged(stream_table(spark, tables, "app_payments", files_per_batch), "app", shape).unionByName(
        _tagged(stream_table(spark, tables, "provider_payments", files_per_batch), "provider", shape))
    job = MicroBatchJob(spark, _root(spark, "payment_reconciliation_stream", root), step,
                        ["apps", "providers", "app_mark", "provider_mark"], ["reconciled"], finish=finish)
    job.run(stream, _ended(input_ended, root))
    return job.output("reconciled", RECONCILED)


# --- buffered external sink -------------------------------------------------------------------

def buffered_click_sink(spark: SparkSession, tables: str, root: str | None = None,
                        files_per_batch: int | None = None, group_size: int = 10) -> DataFrame:
    """Write the click stream to a folder sink in groups of ten rows per task; returns the sink's rows."""
    spark = prepare(spark)
    root = _root(spark, "buffered_click_sink", root)
    clicks = stream_table(spark, tables, "page_clicks", files_per_batch).select("seq", "user_name", "url", "ts")
    write_buffered(clicks, JsonFolderWriter(f"{root}/sink", group_size), f"{root}/checkpoint", f"{root}/commits")
    schema = "seq bigint, user_name string, url string, ts bigint"
    if not path_exists(spark, f"{root}/sink"):
        return spark.createDataFrame([], schema)
    return committed_rows(spark, f"{root}/sink", f"{root}/commits", schema)



COGROUP_COLUMNS = ("order_id string, window_start timestamp, window_end timestamp, app_ts array<bigint>, "
                   "provider_ts array<bigint>")


def payment_window_cogroup_stream(spark: SparkSession, tables: str, root: str | None = None,
                                  files_per_batch: int | None = None, size_ms: int = 5_000,
                                  input_ended: bool | None = None) -> DataFrame:
    """Both payment streams' record times per order and 5-second window, each window written once.

    Open windows carry their partial time lists as state; a batch's groups
    are merged into them. Each side arrives in time order, so a window is
    complete once both sides' high-water marks reach its end; then it is
    written and dropped from state. Windows still open at the end of input
    are written too.
    """
    spark = prepare(spark)
    shape = {"order_id": "string", "ts": "bigint", "status": "string"}
    key = ["order_id", "window_start", "window_end"]

    def step(batch, state, batch_id):
        apps = batch.where(F.col("side") == "app").select("order_id", "ts")
        provs = batch.where(F.col("side") == "provider").select("order_id", "ts")
        groups = joins.window_cogroup(apps, provs, "order_id", "ts", "ts", size_ms, "app_ts", "provider_ts")
        if state["windows"] is not None:
            groups = (state["windows"].unionByName(groups).groupBy(*key)
                      .agg(F.array_sort(F.flatten(F.collect_list("app_ts"))).alias("app_ts"),
                           F.array_sort(F.flatten(F.collect_list("provider_ts"))).alias("provider_ts")))
        groups = job.hold(groups)
        app_mark = job.hold(_max_so_far(apps, "ts", state["app_mark"]))
        prov_mark = job.hold(_max_so_far(provs, "ts", state["provider_mark"]))
        am, pm = watermark_value(app_mark, 0), watermark_value(prov_mark, 0)
        closed = (F.lit(False) if am is None or pm is None
                  else F.col("window_end") <= epoch_to_timestamp(F.lit(min(am, pm))))
        return ({"windows": groups.where(closed)},
                {"windows": groups.where(~closed), "app_mark": app_mark, "provider_mark": prov_mark})

    def finish(state):
        return {"windows": state["windows"]} if state["windows"] is not None else {}

    stream = _tagged(stream_table(spark, tables, "app_payments", files_per_batch), "app", shape).unionByName(
        _tagged(stream_table(spark, tables, "provider_payments", files_per_batch), "provider", shape))
    job = MicroBatchJob(spark, _root(spark, "payment_window_cogroup_stream", root), step,
                        ["windows", "app_mark", "provider_mark"], ["windows"], finish=finish)
    job.run(stream, _ended(input_ended, root))
    return job.output("windows", COGROUP_COLUMNS)


# --- reference SQL --------------------------------------------------------------------------
# Each stream job's final output stated over the whole tables: the batch job's SQL over the
# rows the stream keeps. ``hwm`` is the highest event time among rows that arrived earlier.


def over_kept(table: str, where: str, keep: str, batch_sql: str) -> str:
    """``batch_sql`` over the rows of ``table`` for which ``keep`` holds; ``where`` says which rows set the high-water mark."""
    return f"""
WITH {table} AS (
  SELECT * EXCLUDE (hwm) FROM (
    SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hwm
    FROM {table} WHERE {where})
  WHERE hwm IS NULL OR {keep})
SELECT * FROM ({batch_sql})
"""

LATE_CLICK_ROUTING_STREAM_SQL = click_jobs.LATE_CLICK_ROUTING_SQL
CLICK_LANDING_STREAM_INGEST_SQL = landing_jobs.CLICK_CSV_INGEST_SQL
ACTION_RULE_MATCH_STREAM_SQL = login_jobs.ACTION_RULE_MATCH_SQL
PAYMENT_RECONCILIATION_STREAM_SQL = payment_jobs.PAYMENT_RECONCILIATION_SQL
PAYMENT_WINDOW_COGROUP_STREAM_SQL = payment_jobs.PAYMENT_WINDOW_COGROUP_SQL
SENSOR_TOPIC_INGEST_SQL = "SELECT topic_partition, msg_offset, msg_key, msg_value, publish_ts FROM sensor_messages"
BUFFERED_CLICK_SINK_SQL = "SELECT seq, user_name, url, ts FROM page_clicks"

LOGIN_ALERTS_STREAM_SQL = over_kept("login_events", "TRUE", "ts >= hwm",
                                     login_jobs.THREE_CONSECUTIVE_FAILURES_SQL)
PERIODIC_PAGE_VIEWS_STREAM_SQL = over_kept("page_clicks", "TRUE", "ts >= hwm",
                                            click_jobs.PERIODIC_PAGE_VIEWS_SQL)


# --- user keyed process on a stream -----------------------------------------------------------

def custom_keyed_process_stream(spark: SparkSession, tables: str, root: str | None = None,
                                files_per_batch: int | None = None, delay_ms: int = 0) -> DataFrame:
    """The click-timer keyed process on the click stream, state and timers in Spark's state store.

    Each click sets a timer 10 s later; a firing reports the user's clicks so
    far. Timers fire when the user's own event time passes them, or when the
    stream's watermark does.
    """
    spark = prepare(spark)
    root = _root(spark, "custom_keyed_process_stream", root)
    clicks = stream_table(spark, tables, "page_clicks", files_per_batch).select("user_name", "ts", "seq")
    out = keyed_process_stream(clicks, "user_name", "ts", ["seq"], custom_jobs.ClickTimers,
                               custom_jobs.PROCESS_SCHEMA, delay_ms)
    run_to_table(out, f"{root}/firings", f"{root}/checkpoint")
    if not path_exists(spark, f"{root}/firings"):
        return spark.createDataFrame([], custom_jobs.PROCESS_SCHEMA)
    return spark.read.parquet(f"{root}/firings")


# --- Spark's own watermark ------------------------------------------------------------------

def tumbling_user_counts_stream(spark: SparkSession, tables: str, root: str | None = None,
                                files_per_batch: int | None = None, delay_ms: int = 0) -> DataFrame:
    """Per-user click counts in 10-second windows with Spark's watermark and append output.

    Spark keeps each open window's count in its state store and writes a
    window once the watermark (largest event time of earlier micro-batches
    minus ``delay_ms``) passes its end, then drops its state; rows for a
    window already written are dropped as late. Windows still open when the
    input ends stay in state until later input moves the watermark.
    """
    spark = prepare(spark)
    root = _root(spark, "tumbling_user_counts_stream", root)
    clicks = (stream_table(spark, tables, "page_clicks", files_per_batch)
              .where(F.col("ts").isNotNull() & F.col("user_name").isNotNull())
              .withColumn("event_time", epoch_to_timestamp("ts"))
              .withWatermark("event_time", f"{int(delay_ms)} milliseconds"))
    counts = (clicks.groupBy("user_name", F.window("event_time", "10 seconds").alias("w"))
              .agg(F.count(F.lit(1)).alias("cnt"))
              .select("user_name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt"))
    run_to_table(counts, f"{root}/counts", f"{root}/checkpoint")
    if not path_exists(spark, f"{root}/counts"):
        return spark.createDataFrame([], "user_name string, window_start timestamp, window_end timestamp, cnt bigint")
    return spark.read.parquet(f"{root}/counts")
