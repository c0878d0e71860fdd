"""Reports over several event tables: conversions, related pages, the merged click table, hourly temperatures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import strip_one_quote_pair
from tidewater.functions.time import epoch_to_timestamp
from tidewater.operators import ranking, transforms, windows
from tidewater.operators.scan import keyed_scan, last_of, max_of
from tidewater.plans.landing import CLICK_CSV_INGEST_SQL
from tidewater.session import prepare, run_folder
from tidewater.sinks.tables import path_exists
from tidewater.sources import landing
from tidewater.sources.kafka import parse_sensor_records
from tidewater.sources.tables import read_table

SESSION_GAP_MS = 15_000
HOUR_MS = 3_600_000


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return read_table(prepare(spark), tables, name)


def conversions(clicks: DataFrame, orders: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions per entry page, and how many of them had an order until ``gap_ms`` after their last click.

    A user's sessions, extended by the gap, never overlap. So an order belongs to
    the latest session that started before it or to none, which one running
    scan over sessions and orders finds without a join.
    """
    sessions = (windows.with_sessions(clicks, "user_name", "ts", gap_ms, "seq")
                .groupBy("user_name", "session_start")
                .agg(F.max("ts").alias("session_end"), F.min_by("url", F.struct("ts", "seq")).alias("entry_url")))
    starts = sessions.select("user_name", F.col("session_start").alias("at"), F.lit(0).alias("ordered"),
                             F.col("session_end").alias("end"), "entry_url")
    ordered = orders.where("user_name is not null and ts is not null").select(
        "user_name", F.col("ts").alias("at"), F.lit(1).alias("ordered"),
        F.lit(None).cast("long").alias("end"), F.lit(None).cast("string").alias("entry_url"))
    # Later sessions start and end later, so both maxima belong to the latest one.
    merged = keyed_scan(starts.unionByName(ordered), ["user_name"], ["at", "ordered"],
                        {"session": max_of(F.when(F.col("ordered") == 0, F.col("at"))), "until": max_of("end")}, split_on="at")
    per_session = (merged.where(F.col("at") <= F.col("until") + gap_ms).groupBy("user_name", "session")
                   .agg(F.max("entry_url").alias("entry_url"), F.max("ordered").alias("ordered")))
    return (per_session.groupBy("entry_url")
            .agg(F.count("*").alias("sessions"), F.sum("ordered").alias("ordering_sessions"))
            .withColumn("conversion_rate", F.col("ordering_sessions") / F.col("sessions")))


def session_conversion_report(spark: SparkSession, tables: str) -> DataFrame:
    """For each page on which sessions begin, the share of sessions that led to an order."""
    return conversions(_table(spark, tables, "page_clicks"), _table(spark, tables, "shop_orders"))


_SESSIONS = """
WITH r AS (SELECT user_name, url, ts, seq, lag(ts) OVER (PARTITION BY user_name ORDER BY ts, seq) AS prev
           FROM page_clicks WHERE ts IS NOT NULL AND user_name IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > 15000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_name ORDER BY ts, seq) AS sid FROM r)
"""

SESSION_CONVERSION_REPORT_SQL = _SESSIONS + """,
e AS (SELECT user_name, sid, min(ts) AS lo, max(ts) AS hi, first(url ORDER BY ts, seq) AS entry_url
      FROM s GROUP BY user_name, sid),
o AS (SELECT e.*, EXISTS (SELECT 1 FROM shop_orders w WHERE w.user_name = e.user_name
                          AND w.ts BETWEEN e.lo AND e.hi + 15000) AS ordering FROM e)
SELECT entry_url, count(*) AS sessions, count(*) FILTER (ordering) AS ordering_sessions,
       count(*) FILTER (ordering) / count(*) AS conversion_rate
FROM o GROUP BY entry_url
"""


def viewed_together(clicks: DataFrame, n: int = 2, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """For every URL, the ``n`` others that share the most sessions with it.

    Each session's distinct URLs are paired once and counted for both sides.
    The pairs of a session grow with the square of its distinct URLs.
    """
    views = (windows.with_sessions(clicks, "user_name", "ts", gap_ms, "seq").where("url is not null")
             .select("user_name", "session_start", "url").distinct())
    others = views.withColumnRenamed("url", "other_url")
    pairs = (views.join(others, ["user_name", "session_start"]).where("url < other_url")
             .groupBy("url", "other_url").agg(F.count("*").alias("sessions")))
    both = pairs.unionByName(pairs.select(F.col("other_url").alias("url"), F.col("url").alias("other_url"), "sessions"))
    return (ranking.top_n_per_group(both.withColumnRenamed("sessions", "cnt"), ["url"], "other_url", n, rank="rank")
            .select("url", "rank", "other_url", F.col("cnt").alias("sessions")))


def also_viewed_urls(spark: SparkSession, tables: str) -> DataFrame:
    """The two URLs most often viewed in the same session as each URL."""
    return viewed_together(_table(spark, tables, "page_clicks"))


ALSO_VIEWED_URLS_SQL = _SESSIONS + """,
v AS (SELECT DISTINCT user_name, sid, url FROM s WHERE url IS NOT NULL),
p AS (SELECT a.url, b.url AS other_url, count(*) AS sessions
      FROM v a JOIN v b ON a.user_name = b.user_name AND a.sid = b.sid AND a.url <> b.url GROUP BY 1, 2)
SELECT url, row_number() OVER (PARTITION BY url ORDER BY sessions DESC, other_url) AS rank, other_url, sessions
FROM p QUALIFY rank <= 2
"""


def page_moves(clicks: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """How often visitors went from each page to each other one within a session, and each move's share of its page.

    A null ``from_url`` stands for the start of a session, a null ``to_url`` for its end. Repeated deliveries are one view.
    """
    session, order = ["user_name", "session_start"], ["ts", "seq"]
    views = (windows.with_sessions(clicks, "user_name", "ts", gap_ms, "seq").where("url is not null")
             .groupBy(*session, "url", "ts").agg(F.min("seq").alias("seq")))
    into = keyed_scan(views, session, order, {"from_url": last_of("url")}, split_on="ts", exclusive=True).select(
        "from_url", F.col("url").alias("to_url"))
    out = views.groupBy(*session).agg(F.max_by("url", F.struct(*order)).alias("from_url")).select(
        "from_url", F.lit(None).cast("string").alias("to_url"))
    moves = into.unionByName(out).groupBy("from_url", "to_url").agg(F.count("*").alias("moves"))
    left = moves.groupBy(F.col("from_url").alias("page")).agg(F.sum("moves").alias("all_moves"))
    return moves.join(left, F.col("from_url").eqNullSafe(F.col("page"))).select(
        "from_url", "to_url", "moves", (F.col("moves") / F.col("all_moves")).alias("share"))


def page_flow_report(spark: SparkSession, tables: str) -> DataFrame:
    """How visitors move through the shop: which page follows which, where sessions begin and where they end."""
    return page_moves(_table(spark, tables, "page_clicks"))


PAGE_FLOW_REPORT_SQL = _SESSIONS + """,
v AS (SELECT user_name, sid, url, ts, min(seq) AS seq FROM s WHERE url IS NOT NULL GROUP BY ALL),
m AS (SELECT lag(url) OVER w AS from_url, url AS to_url FROM v WINDOW w AS (PARTITION BY user_name, sid ORDER BY ts, seq)
      UNION ALL SELECT last(url ORDER BY ts, seq), NULL FROM v GROUP BY user_name, sid)
SELECT from_url, to_url, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_url) AS share
FROM m GROUP BY from_url, to_url
"""


def daily_user_changelog(spark: SparkSession, tables: str) -> DataFrame:
    """The inserts, updates and deletes that turn each day's table of active users and their clicks into the next day's."""
    clicks = _table(spark, tables, "page_clicks").where("ts is not null and user_name is not null").select(
        "user_name", F.to_date(epoch_to_timestamp("ts")).alias("change_day"))
    daily = clicks.groupBy("change_day", "user_name").agg(F.count("*").alias("clicks"))
    last_day = clicks.agg(F.max("change_day")).first()[0]
    day_before = daily.withColumn("change_day", F.date_add("change_day", 1)).where(F.col("change_day") <= F.lit(last_day))
    return transforms.table_changes(day_before, daily, ["change_day", "user_name"]).select(
        "change_day", "op", "user_name", "clicks")


DAILY_USER_CHANGELOG_SQL = """
WITH d AS (SELECT CAST(epoch_ms(ts) AS DATE) AS day, user_name, count(*) AS clicks FROM page_clicks
           WHERE ts IS NOT NULL AND user_name IS NOT NULL GROUP BY ALL),
b AS (SELECT CAST(coalesce(n.day, o.day + 1) AS DATE) AS change_day, coalesce(n.user_name, o.user_name) AS user_name,
             o.clicks AS old, n.clicks AS new
      FROM d n FULL JOIN d o ON n.user_name = o.user_name AND n.day = o.day + 1)
SELECT change_day, '-U' AS op, user_name, old AS clicks FROM b WHERE old <> new
UNION ALL SELECT change_day, '+U', user_name, new FROM b WHERE old <> new
UNION ALL SELECT change_day, '+I', user_name, new FROM b WHERE old IS NULL
UNION ALL SELECT change_day, '-D', user_name, old FROM b WHERE new IS NULL AND change_day <= (SELECT max(day) FROM d)
"""


def read_click_table(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete build of the click table in ``folder``."""
    number = _next_build(spark, folder) - 1
    while number >= 0 and not path_exists(spark, f"{folder}/build={number}/clicks/_SUCCESS"):
        number -= 1
    if number < 0:
        raise FileNotFoundError(f"no click table in {folder}")
    return (spark.read.schema("user_name string, url string, ts long, deliveries long, click_day date")
            .parquet(f"{folder}/build={number}/clicks").select("click_day", "user_name", "url", "ts", "deliveries"))


def _next_build(spark: SparkSession, folder: str) -> int:
    number = 0
    while path_exists(spark, f"{folder}/build={number}"):
        number += 1
    return number


def build_click_table(clicks: DataFrame, lines: DataFrame, folder: str, files_per_day: int = 16) -> DataFrame:
    """Merge the click feed and the landing files' click lines into one table, one row per click.

    Rows equal in user, URL and time are deliveries of one click. Every build
    is whole and gets a numbered folder of its own under ``folder``, with the
    table (``clicks``, partitioned by day) and the rejected rows
    (``quarantine``, with a reason). So a rerun replaces the table that
    ``read_click_table`` finds and adds no rows to it.
    """
    spark = clicks.sparkSession
    build = f"{folder}/build={_next_build(spark, folder)}"
    reason = (F.when(F.col("ts").isNull(), "no ts").when(F.coalesce("user_name", F.lit("")) == "", "no user_name")
              .when(F.coalesce("url", F.lit("")) == "", "no url"))
    feed = clicks.select("seq", "user_name", "url", "ts", reason.alias("reason"))
    parsed = landing.parse_click_lines(landing.lines_under(lines, landing.CLICKS_PREFIX))
    feed.where("reason is not null").unionByName(parsed.rejected, allowMissingColumns=True).write.parquet(
        f"{build}/quarantine")

    columns = ["user_name", "url", "ts"]
    day = F.expr("date_from_unix_date(try_cast(floor(ts / 86400000) as int))")
    merged = (feed.where("reason is null").select(*columns).unionByName(parsed.valid.select(*columns))
              .groupBy(*columns).agg(F.count("*").alias("deliveries")).withColumn("click_day", day))
    # Otherwise every task would write a file for every day.
    merged.repartition("click_day", F.pmod(F.hash("url"), F.lit(files_per_day))).write.partitionBy("click_day").parquet(
        f"{build}/clicks")
    return read_click_table(spark, folder)


CLICK_TABLE_BUILD_SQL = f"""
WITH every AS (SELECT user_name, url, ts FROM page_clicks WHERE ts IS NOT NULL AND user_name <> '' AND url <> ''
               UNION ALL SELECT user_name, url, ts FROM ({CLICK_CSV_INGEST_SQL}))
SELECT CAST(epoch_ms(ts) AS DATE) AS click_day, user_name, url, ts, count(*) AS deliveries FROM every GROUP BY ALL
"""


def click_table_build(spark: SparkSession, tables: str) -> DataFrame:
    """One day-partitioned click table from both sources, repeated deliveries merged, unusable rows set aside."""
    clicks, lines = _table(spark, tables, "page_clicks"), _table(spark, tables, "landing_lines")
    return build_click_table(clicks, lines, run_folder(spark, "click_table_build"))


def hourly_temperatures(readings: DataFrame, lines: DataFrame, records: DataFrame, quarantine: str) -> DataFrame:
    """Temperature statistics per sensor and UTC hour over three sources, each reading counted once.

    Lines and records that fail to parse are appended to ``quarantine``, lines
    under ``lines`` and records under ``records``. Readings without a finite
    temperature, or with a time that no timestamp can hold, are left out.
    """
    from_lines = landing.parse_sensor_lines(landing.lines_under(lines, landing.SENSORS_PREFIX))
    from_topic = parse_sensor_records(records)
    from_lines.rejected.write.mode("append").parquet(f"{quarantine}/lines")
    from_topic.rejected.write.mode("append").parquet(f"{quarantine}/records")
    columns = ["sensor_id", "ts", "temperature"]
    parsed = from_lines.valid.select(*columns).unionByName(from_topic.valid.select(*columns)).select(
        strip_one_quote_pair("sensor_id").alias("sensor_id"), F.try_multiply("ts", F.lit(1000)).alias("ts"), "temperature")
    every = readings.select(*columns).unionByName(parsed).where(
        "abs(temperature) < double('infinity') and try_multiply(ts, 1000) is not null").distinct()
    hour = F.timestamp_millis(F.col("ts") - F.pmod("ts", F.lit(HOUR_MS)))
    return every.groupBy("sensor_id", hour.alias("hour_start")).agg(
        F.count("*").alias("cnt"), F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"), F.avg("temperature").alias("avg_temperature"))


def sensor_hourly_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly temperature statistics per sensor from readings, sensor files and the sensor topic."""
    return hourly_temperatures(*(_table(spark, tables, t) for t in ("sensor_readings", "landing_lines", "sensor_messages")),
                               f"{run_folder(spark, 'sensor_hourly_rollup')}/quarantine")


SENSOR_HOURLY_ROLLUP_SQL = r"""
WITH raw AS (SELECT line FROM landing_lines WHERE starts_with(file_name, 'sensors/')
             UNION ALL SELECT msg_value FROM sensor_messages),
f AS (SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS p FROM raw),
g AS (SELECT regexp_replace(p[1], '^"(.*)"$', '\1') AS sensor_id, TRY_CAST(p[2] AS BIGINT) * 1000 AS ts,
             TRY_CAST(p[3] AS DOUBLE) AS temperature
      FROM f WHERE len(p) = 3 AND regexp_full_match(p[2], '[+-]?[0-9]+')
               AND regexp_full_match(p[3], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')),
d AS (SELECT * FROM g UNION SELECT sensor_id, ts, temperature FROM sensor_readings)
SELECT sensor_id, epoch_ms(ts - ts % 3600000) AS hour_start, count(*) AS cnt, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, avg(temperature) AS avg_temperature
FROM d WHERE temperature IS NOT NULL AND isfinite(temperature) GROUP BY 1, 2
"""
