"""Jobs over the click table: counts, windows, rankings, rolling state, timers and lateness.

Each job takes the session and the folder holding the event tables, and
returns its result as a DataFrame with flat, named columns. The ``*_SQL``
constants state the same results in plain SQL over the tables as views, for
checking a job against an independent engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import lateness, ranking, rolling, timers, transforms, windows
from tidewater.operators.scan import count_rows, first_of, keyed_scan, last_of
from tidewater.session import prepare, run_folder
from tidewater.sinks.tables import write_routes
from tidewater.sources.tables import read_table

TOP_N = 2


def _clicks(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(prepare(spark), tables, "page_clicks")


# --- counts and windows -------------------------------------------------------------------

def user_click_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Clicks per user name, exact names, null names as one group."""
    return _clicks(spark, tables).groupBy("user_name").agg(F.count(F.lit(1)).alias("cnt"))


USER_CLICK_COUNTS_SQL = "SELECT user_name, count(*) AS cnt FROM page_clicks GROUP BY user_name"


def global_top_users(spark: SparkSession, tables: str) -> DataFrame:
    """The two users with most clicks that have a URL, ranked."""
    clicks = _clicks(spark, tables).where(F.col("user_name").isNotNull())
    counts = clicks.groupBy("user_name").agg(F.count("url").alias("cnt"))
    return ranking.global_top_n(counts, "user_name", TOP_N).select("user_name", "cnt", "row_num")


GLOBAL_TOP_USERS_SQL = """
SELECT user_name, cnt, row_num FROM (
  SELECT user_name, cnt, row_number() OVER (ORDER BY cnt DESC, user_name) AS row_num
  FROM (SELECT user_name, count(url) AS cnt FROM page_clicks WHERE user_name IS NOT NULL GROUP BY user_name))
WHERE row_num <= 2
"""


def tumbling_user_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Clicks per user in 10-second tumbling windows."""
    return windows.window_counts(_clicks(spark, tables), "user_name", "ts", 10_000)


TUMBLING_USER_COUNTS_SQL = """
SELECT user_name, epoch_ms(ts - ts % 10000) AS window_start, epoch_ms(ts - ts % 10000 + 10000) AS window_end,
       count(*) AS cnt
FROM page_clicks WHERE ts IS NOT NULL AND user_name IS NOT NULL GROUP BY 1, 2, 3
"""


def window_top_users(spark: SparkSession, tables: str) -> DataFrame:
    """The two users with most URL clicks in each 10-second window."""
    counts = windows.window_counts(_clicks(spark, tables), "user_name", "ts", 10_000, counted=F.col("url"))
    top = ranking.top_n_per_group(counts, ["window_end"], "user_name", TOP_N, rank="row_num")
    return top.select("user_name", "cnt", "row_num", "window_end")


WINDOW_TOP_USERS_SQL = """
SELECT user_name, cnt, row_num, window_end FROM (
  SELECT user_name, cnt, window_end,
         row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, user_name) AS row_num
  FROM (SELECT user_name, epoch_ms(ts - ts % 10000 + 10000) AS window_end, count(url) AS cnt
        FROM page_clicks WHERE ts IS NOT NULL AND user_name IS NOT NULL GROUP BY 1, 2))
WHERE row_num <= 2
"""


def offset_url_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Views per URL in 10-second windows offset by 5 seconds."""
    return windows.window_counts(_clicks(spark, tables), "url", "ts", 10_000, offset_ms=5_000)


_OFFSET_START = "(ts - (((ts - 5000) % 10000) + 10000) % 10000)"

OFFSET_URL_COUNTS_SQL = f"""
SELECT url, epoch_ms({_OFFSET_START}) AS window_start, epoch_ms({_OFFSET_START} + 10000) AS window_end,
       count(*) AS cnt
FROM page_clicks WHERE ts IS NOT NULL AND url IS NOT NULL GROUP BY 1, 2, 3
"""


def hot_urls(spark: SparkSession, tables: str) -> DataFrame:
    """The two most viewed URLs per 10-second window offset by 5 seconds."""
    counts = offset_url_counts(spark, tables)
    top = ranking.top_n_per_group(counts, ["window_start"], "url", TOP_N)
    return top.select("window_start", "window_end", "url", "cnt", "rank")


HOT_URLS_SQL = f"""
SELECT window_start, window_end, url, cnt, rank FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, url) AS rank
  FROM ({OFFSET_URL_COUNTS_SQL}))
WHERE rank <= 2
"""


def hot_urls_report(spark: SparkSession, tables: str) -> DataFrame:
    """The hot-URL ranking of each window as one text block."""
    return ranking.ranking_report(hot_urls(spark, tables), "window_end", "url", "url", "views")


HOT_URLS_REPORT_SQL = f"""
SELECT window_end,
       'window end: ' || strftime(window_end, '%Y-%m-%d %H:%M:%S.%g') || chr(10) ||
       string_agg('No.' || rank || ' url: ' || url || ' views: ' || cnt, chr(10) ORDER BY rank) AS report
FROM ({HOT_URLS_SQL}) GROUP BY window_end
"""


def hopping_user_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Clicks per user in 10-second windows starting every 5 seconds."""
    return windows.window_counts(_clicks(spark, tables), "user_name", "ts", 10_000, slide_ms=5_000)


HOPPING_USER_COUNTS_SQL = """
WITH starts AS (
  SELECT user_name, ts - ts % 5000 AS s FROM page_clicks WHERE ts IS NOT NULL AND user_name IS NOT NULL
  UNION ALL
  SELECT user_name, ts - ts % 5000 - 5000 FROM page_clicks WHERE ts IS NOT NULL AND user_name IS NOT NULL)
SELECT user_name, epoch_ms(s) AS window_start, epoch_ms(s + 10000) AS window_end, count(*) AS cnt
FROM starts GROUP BY 1, 2, 3
"""


def sliding_top_users(spark: SparkSession, tables: str) -> DataFrame:
    """The two most active users in each 10-second window sliding every 5 seconds."""
    counts = hopping_user_counts(spark, tables)
    top = ranking.top_n_per_group(counts, ["window_start"], "user_name", TOP_N)
    return top.select("window_start", "window_end", "user_name", "cnt", "rank")


SLIDING_TOP_USERS_SQL = f"""
SELECT window_start, window_end, user_name, cnt, rank FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, user_name) AS rank
  FROM ({HOPPING_USER_COUNTS_SQL}))
WHERE rank <= 2
"""


def cumulating_user_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Clicks per user in windows of a 10-second period growing in 5-second steps."""
    return windows.cumulating_counts(_clicks(spark, tables), "user_name", "ts", 5_000, 10_000)


CUMULATING_USER_COUNTS_SQL = """
WITH r AS (SELECT user_name, ts - ts % 10000 AS p, ts % 10000 AS o FROM page_clicks
           WHERE ts IS NOT NULL AND user_name IS NOT NULL),
e AS (SELECT user_name, p, 5000 AS len FROM r WHERE o < 5000
      UNION ALL SELECT user_name, p, 10000 FROM r)
SELECT user_name, epoch_ms(p) AS window_start, epoch_ms(p + len) AS window_end, count(*) AS cnt
FROM e GROUP BY 1, 2, 3
"""


def session_user_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Clicks per user session; a session ends after 15 seconds without a click."""
    return windows.session_counts(_clicks(spark, tables), "user_name", "ts", 15_000, tiebreak="seq")


SESSION_USER_COUNTS_SQL = """
WITH r AS (SELECT user_name, ts, seq,
                  lag(ts) OVER (PARTITION BY user_name ORDER BY ts, seq) AS prev
           FROM page_clicks WHERE ts IS NOT NULL AND user_name IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > 15000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_name ORDER BY ts, seq) AS sid FROM r)
SELECT user_name, epoch_ms(min(ts)) AS window_start, epoch_ms(max(ts) + 15000) AS window_end, count(*) AS cnt
FROM s GROUP BY user_name, sid
"""


def url_window_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Views per URL in 10-second tumbling windows, each window once with its full count."""
    return windows.window_counts(_clicks(spark, tables), "url", "ts", 10_000)


URL_WINDOW_COUNTS_SQL = """
SELECT url, epoch_ms(ts - ts % 10000) AS window_start, epoch_ms(ts - ts % 10000 + 10000) AS window_end,
       count(*) AS cnt
FROM page_clicks WHERE ts IS NOT NULL AND url IS NOT NULL GROUP BY 1, 2, 3
"""


# --- projections, routing, SQL views -----------------------------------------------------

CLICK_VIEW = "clicks"


def click_view_sql(spark: SparkSession, tables: str, user: str = "marlow") -> DataFrame:
    """One user's clicks, answered through SQL on the click table registered as a view."""
    _clicks(spark, tables).createOrReplaceTempView(CLICK_VIEW)
    return spark.sql(f"SELECT seq, user_name, url, ts FROM {CLICK_VIEW} WHERE user_name = :user",
                     args={"user": user})


CLICK_VIEW_SQL = "SELECT seq, user_name, url, ts FROM page_clicks WHERE user_name = 'marlow'"


def click_fanout(spark: SparkSession, tables: str, user_a: str = "marlow",
                 user_b: str = "Marlow") -> DataFrame:
    """One row per click of user_a (name, 'clicks', url), two rows per click of user_b, none for others."""
    clicks = _clicks(spark, tables)
    u = F.col("user_name")
    cases = [(u == user_a, [F.concat(u, F.lit("clicks"), F.col("url"))]), (u == user_b, [u, u])]
    return transforms.fan_out(clicks, ["seq"], cases)


CLICK_FANOUT_SQL = """
SELECT seq, 1 AS n, user_name || 'clicks' || url AS text FROM page_clicks WHERE user_name = 'marlow'
UNION ALL SELECT seq, 1, user_name FROM page_clicks WHERE user_name = 'Marlow'
UNION ALL SELECT seq, 2, user_name FROM page_clicks WHERE user_name = 'Marlow'
"""


def click_split_routes(spark: SparkSession, tables: str,
                       users: tuple[str, ...] = ("marlow", "Marlow")) -> DataFrame:
    """Every click in the output of its route: the first listed user it equals, else 'main'.

    The clicks are read once and written to one folder per route; the result
    is all of them read back.
    """
    routed = transforms.route_by_value(_clicks(spark, tables), "user_name", users)
    routes = f"{run_folder(spark, 'click_split_routes')}/routes"
    columns = routed.select("seq", "route", "user_name", "url", "ts")
    write_routes(columns, routes)
    return spark.read.schema(columns.schema).parquet(routes).select(columns.columns)


CLICK_SPLIT_ROUTES_SQL = """
SELECT seq, CASE WHEN user_name = 'marlow' THEN 'marlow' WHEN user_name = 'Marlow' THEN 'Marlow' ELSE 'main' END
       AS route, user_name, url, ts FROM page_clicks
"""


def click_event_time_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Event-time timestamp, its second, and its UTC text, from the epoch-millisecond time."""
    clicks = _clicks(spark, tables)
    return clicks.select("seq", "ts", *[c.alias(n) for n, c in transforms.event_time_columns(clicks, "ts").items()])


CLICK_EVENT_TIME_COLUMNS_SQL = """
SELECT seq, ts, epoch_ms(ts) AS et, date_trunc('second', epoch_ms(ts)) AS et_second,
       strftime(epoch_ms(ts), '%Y-%m-%d %H:%M:%S.%g') AS et_text FROM page_clicks
"""


# --- rolling state per user ---------------------------------------------------------------

def _named_clicks(spark: SparkSession, tables: str) -> DataFrame:
    return _clicks(spark, tables).where(F.col("user_name").isNotNull())


def every_five_average_ts(spark: SparkSession, tables: str) -> DataFrame:
    """Integer mean timestamp of every complete group of five clicks per user, in arrival order."""
    clicks = _named_clicks(spark, tables).where(F.col("ts").isNotNull())
    grouped = rolling.count_groups(clicks, "user_name", ["seq"], 5)
    return (grouped.groupBy("user_name", "group_no")
            .agg(F.count(F.lit(1)).alias("__n"), F.max("seq").alias("last_seq"), F.sum("ts").alias("__s"))
            .where(F.col("__n") == 5)
            .select("user_name", "group_no", "last_seq", F.expr("__s div 5").alias("avg_ts")))


EVERY_FIVE_AVERAGE_TS_SQL = """
SELECT user_name, g + 1 AS group_no, max(seq) AS last_seq, sum(ts) // 5 AS avg_ts FROM (
  SELECT user_name, seq, ts, (row_number() OVER (PARTITION BY user_name ORDER BY seq) - 1) // 5 AS g
  FROM page_clicks WHERE user_name IS NOT NULL AND ts IS NOT NULL)
GROUP BY user_name, g HAVING count(*) = 5
"""


def moving_average_ts(spark: SparkSession, tables: str) -> DataFrame:
    """Integer mean timestamp over each click and the user's three before it in event time."""
    clicks = _named_clicks(spark, tables).where(F.col("ts").isNotNull()).select("seq", "user_name", "ts")
    return rolling.moving_integer_mean(clicks, "user_name", ["ts", "seq"], "ts", 3, out="avg_ts")


MOVING_AVERAGE_TS_SQL = """
SELECT seq, user_name, ts,
       (sum(ts) OVER w) // (count(*) OVER w) AS avg_ts
FROM page_clicks WHERE user_name IS NOT NULL AND ts IS NOT NULL
WINDOW w AS (PARTITION BY user_name ORDER BY ts, seq ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
"""


def previous_click(spark: SparkSession, tables: str) -> DataFrame:
    """Each click with the same user's previous click in arrival order."""
    clicks = _named_clicks(spark, tables)
    prev = rolling.previous_row(clicks, "user_name", ["seq"], ["seq", "url", "ts"])
    return prev.select("seq", "user_name", "prev_seq", "prev_url", "prev_ts")


PREVIOUS_CLICK_SQL = """
SELECT seq, user_name, lag(seq) OVER w AS prev_seq, lag(url) OVER w AS prev_url, lag(ts) OVER w AS prev_ts
FROM page_clicks WHERE user_name IS NOT NULL WINDOW w AS (PARTITION BY user_name ORDER BY seq)
"""


def click_history(spark: SparkSession, tables: str) -> DataFrame:
    """Each click with the user's history so far, as a position and a link to the previous click.

    A full list per click grows quadratically with a user's clicks, so the
    history is kept as a linked list: ``position`` is the click's place in the
    user's history (1 = first), ``history_start_seq`` its first click and
    ``prev_seq`` the click before; following ``prev_seq`` walks the whole list.
    """
    clicks = _named_clicks(spark, tables)
    before = keyed_scan(clicks, ["user_name"], ["seq"],
                        {"prev_seq": last_of("seq"), "before": count_rows(), "start": first_of("seq")},
                        split_on="seq", exclusive=True)
    return before.select("seq", "user_name", "url", "ts", (F.col("before") + 1).alias("position"),
                         F.coalesce("start", "seq").alias("history_start_seq"), "prev_seq")


def recent_clicks(spark: SparkSession, tables: str, size: int = 5) -> DataFrame:
    """Each click with its user's latest ``size`` clicks in arrival order, itself included."""
    recent = rolling.recent_rows(_named_clicks(spark, tables), "user_name", ["seq"], ["seq", "url", "ts"], size)
    return recent.select("seq", "user_name", "recent")


def user_url_running_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Running count of each user's clicks on the same URL."""
    clicks = _named_clicks(spark, tables).where(F.col("url").isNotNull())
    return rolling.running_count(clicks, ["user_name", "url"], ["seq"]).select("seq", "user_name", "url", "cnt")


USER_URL_RUNNING_COUNTS_SQL = """
SELECT seq, user_name, url, row_number() OVER (PARTITION BY user_name, url ORDER BY seq) AS cnt
FROM page_clicks WHERE user_name IS NOT NULL AND url IS NOT NULL
"""


def first_url_latest_ts(spark: SparkSession, tables: str) -> DataFrame:
    """Each click reduced with the user's history to its first URL and the latest arrival's time."""
    clicks = _named_clicks(spark, tables)
    out = rolling.first_value(clicks, "user_name", ["seq"], "url", "first_url")
    return out.select("seq", "user_name", "first_url", F.col("ts").alias("latest_ts"))


FIRST_URL_LATEST_TS_SQL = """
SELECT seq, user_name, first_value(url) OVER (PARTITION BY user_name ORDER BY seq) AS first_url, ts AS latest_ts
FROM page_clicks WHERE user_name IS NOT NULL
"""


def running_click_count(spark: SparkSession, tables: str) -> DataFrame:
    """Running number of each user's clicks in arrival order."""
    return rolling.running_count(_named_clicks(spark, tables), "user_name", ["seq"]).select("seq", "user_name", "cnt")


RUNNING_CLICK_COUNT_SQL = """
SELECT seq, user_name, row_number() OVER (PARTITION BY user_name ORDER BY seq) AS cnt
FROM page_clicks WHERE user_name IS NOT NULL
"""


def expiring_previous_click(spark: SparkSession, tables: str) -> DataFrame:
    """Each click with the user's previous click, unless that is an hour or more older."""
    clicks = _named_clicks(spark, tables).where(F.col("ts").isNotNull())
    out = rolling.expiring_previous(clicks, "user_name", ["seq"], "ts", ["url", "ts"], 3_600_000)
    return out.select("seq", "user_name", "prev_url", "prev_ts")


EXPIRING_PREVIOUS_CLICK_SQL = """
SELECT seq, user_name,
       CASE WHEN ts - lag(ts) OVER w < 3600000 THEN lag(url) OVER w END AS prev_url,
       CASE WHEN ts - lag(ts) OVER w < 3600000 THEN lag(ts) OVER w END AS prev_ts
FROM page_clicks WHERE user_name IS NOT NULL AND ts IS NOT NULL
WINDOW w AS (PARTITION BY user_name ORDER BY seq)
"""


def user_count_changelog(spark: SparkSession, tables: str) -> DataFrame:
    """Each user's running click count as a changelog of inserts and update pairs."""
    out = transforms.changelog(_named_clicks(spark, tables), "user_name", ["seq"])
    return out.select("seq", "op", "user_name", "cnt")


USER_COUNT_CHANGELOG_SQL = """
WITH c AS (SELECT seq, user_name, row_number() OVER (PARTITION BY user_name ORDER BY seq) AS c
           FROM page_clicks WHERE user_name IS NOT NULL)
SELECT seq, '+I' AS op, user_name, c AS cnt FROM c WHERE c = 1
UNION ALL SELECT seq, '-U', user_name, c - 1 FROM c WHERE c > 1
UNION ALL SELECT seq, '+U', user_name, c FROM c WHERE c > 1
"""


# --- timers -----------------------------------------------------------------------------

def event_time_timer_firings(spark: SparkSession, tables: str) -> DataFrame:
    """Click arrivals, and one event-time timer per user and distinct time 10 seconds after a click."""
    return timers.event_time_timer_rows(_clicks(spark, tables), "user_name", "ts", "seq", 10_000)


EVENT_TIME_TIMER_FIRINGS_SQL = """
SELECT 'arrival' AS kind, user_name, ts AS at_time, seq FROM page_clicks
WHERE user_name IS NOT NULL AND ts IS NOT NULL
UNION ALL
SELECT DISTINCT 'timer', user_name, ts + 10000, CAST(NULL AS BIGINT) FROM page_clicks
WHERE user_name IS NOT NULL AND ts IS NOT NULL
"""


def periodic_page_views(spark: SparkSession, tables: str) -> DataFrame:
    """Each user's cumulative click count at the end of every 10-second period a click opens."""
    return timers.periodic_counts(_clicks(spark, tables), "user_name", "ts", 10_000)


PERIODIC_PAGE_VIEWS_SQL = """
WITH RECURSIVE r AS (
  SELECT user_name, ts, row_number() OVER (PARTITION BY user_name ORDER BY ts, seq) AS rn
  FROM page_clicks WHERE user_name IS NOT NULL AND ts IS NOT NULL),
firsts AS (SELECT user_name, min(ts) + 10000 AS fire FROM r GROUP BY user_name),
chain(user_name, fire) AS (
  SELECT user_name, fire FROM firsts
  UNION ALL
  SELECT c.user_name, (SELECT min(r.ts) FROM r WHERE r.user_name = c.user_name AND r.ts > c.fire) + 10000
  FROM chain c
  WHERE EXISTS (SELECT 1 FROM r WHERE r.user_name = c.user_name AND r.ts > c.fire))
SELECT c.user_name, c.fire AS fire_ts, (SELECT count(*) FROM r WHERE r.user_name = c.user_name AND r.ts <= c.fire)
       AS cnt
FROM chain c
"""


# --- arrival disorder and late data ---------------------------------------------------------

def click_disorder_audit(spark: SparkSession, tables: str) -> DataFrame:
    """How far each click's time lies below the highest time seen before it."""
    return lateness.disorder_lag(_clicks(spark, tables), "seq", "ts").select("seq", "ts", "prev_max", "lag_ms")


CLICK_DISORDER_AUDIT_SQL = """
SELECT seq, ts, prev_max, CASE WHEN ts IS NULL OR prev_max IS NULL THEN NULL ELSE greatest(prev_max - ts, 0) END
       AS lag_ms
FROM (SELECT seq, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
      FROM page_clicks)
"""

LATE_SIZE_MS, LATE_DELAY_MS, LATE_LATENESS_MS = 10_000, 2_000, 2_000


def late_click_routing(spark: SparkSession, tables: str) -> DataFrame:
    """Each click routed on time, late within the allowed lateness, or too late for its window."""
    routed = lateness.route_late_rows(_clicks(spark, tables), "seq", "ts", LATE_SIZE_MS, LATE_DELAY_MS,
                                      LATE_LATENESS_MS)
    return routed.select("seq", "user_name", "ts", "window_end", "route")


LATE_CLICK_ROUTING_SQL = """
WITH m AS (SELECT seq, user_name, ts,
                  max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS m
           FROM page_clicks),
r AS (SELECT *, ts - ts % 10000 + 10000 AS we FROM m WHERE ts IS NOT NULL)
SELECT seq, user_name, ts, epoch_ms(we) AS window_end,
       CASE WHEN m IS NULL THEN 'on_time' WHEN m >= we + 2000 THEN 'too_late' WHEN m >= we THEN 'late'
            ELSE 'on_time' END AS route
FROM r
"""


def late_tolerant_window_counts(spark: SparkSession, tables: str, late_output: str | None = None) -> DataFrame:
    """Per-user 10-second window counts that accept late clicks within the allowed lateness.

    Clicks too late for their window are left out of the counts and written
    unchanged to the side output, ``late_output`` or a folder of the run.
    """
    clicks = _clicks(spark, tables)
    routed = lateness.route_late_rows(clicks, "seq", "ts", LATE_SIZE_MS, LATE_DELAY_MS, LATE_LATENESS_MS)
    late_output = late_output or f"{run_folder(spark, 'late_tolerant_window_counts')}/too_late"
    lateness.too_late_rows(routed, clicks.columns).write.mode("append").parquet(late_output)
    return lateness.late_tolerant_counts(routed, "user_name", "ts", LATE_SIZE_MS)


LATE_TOLERANT_WINDOW_COUNTS_SQL = f"""
SELECT user_name, epoch_ms(ts - ts % 10000) AS window_start, epoch_ms(ts - ts % 10000 + 10000) AS window_end,
       count(*) AS cnt
FROM ({LATE_CLICK_ROUTING_SQL}) WHERE route <> 'too_late' AND user_name IS NOT NULL GROUP BY 1, 2, 3
"""
