"""Stream jobs on Spark's own state equal plain loops or reference SQL, however the input is cut, and across restarts."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tidewater.plans import clicks as C
from tidewater.plans import reports as R
from tidewater.sources.kafka import parse_sensor_records
from tidewater.sources.tables import read_table
from tidewater.streaming import live as L

from oracle import assert_matches, duck
from streams import run_in_pieces

FOLDERS = ["sf0.001", "odd"]
HOUR = 3_600_000
BY_SQL = [
    (L.user_counts_upsert, [("page_clicks", ["seq"])], L.USER_COUNTS_UPSERT_SQL),
    (L.page_audience_to_date, [("page_clicks", ["seq"])], L.PAGE_AUDIENCE_TO_DATE_SQL),
    (L.order_status_upsert, [(t, ["ts"]) for t in ("shop_orders", "app_payments", "provider_payments")], L.ORDER_STATUS_UPSERT_SQL),
    (L.click_union_stream, [("page_clicks", ["seq"]), ("landing_lines", ["file_name", "line_no"])], L.CLICK_UNION_STREAM_SQL),
    (L.order_click_join_stream, [("shop_orders", ["ts"]), ("page_clicks", ["seq"])], L.ORDER_CLICK_JOIN_STREAM_SQL),
    (L.sensor_smoothing_stream, [("sensor_readings", ["seq"])], L.SENSOR_SMOOTHING_STREAM_SQL),
    (L.window_top_users_stream, [("page_clicks", ["seq"])], L.WINDOW_TOP_USERS_STREAM_SQL),
    (L.hot_urls_stream, [("page_clicks", ["seq"])], L.HOT_URLS_STREAM_SQL),
    (L.session_user_counts_stream, [("page_clicks", ["seq"])], L.SESSION_USER_COUNTS_STREAM_SQL),
    (L.sensor_window_apply_stream, [("sensor_readings", ["seq"])], L.SENSOR_WINDOW_APPLY_STREAM_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job, inputs, sql", BY_SQL, ids=[job.__name__ for job, _, _ in BY_SQL])
def test_stream_equals_reference_sql(spark, data_dir, scratch, folder, job, inputs, sql):
    assert_matches(run_in_pieces(spark, data_dir, folder, scratch, job, inputs), duck(os.path.join(data_dir, folder)), sql)


@pytest.mark.parametrize("folder", FOLDERS)
def test_click_dedup_stream(spark, data_dir, scratch, folder):
    out = run_in_pieces(spark, data_dir, folder, scratch, L.click_dedup_stream, [("page_clicks", ["seq"])])
    clock, last, passed = 0, {}, []
    for r in read_table(spark, os.path.join(data_dir, folder), "page_clicks").orderBy("seq").collect():
        clock, click = max(clock, r.ts or 0), (r.user_name, r.url, r.ts)
        if None in click or clock - last.get(click, -HOUR) >= HOUR:
            passed.append(r.seq)
        last[click] = clock
    assert sorted(r.seq for r in out.collect()) == passed


@pytest.mark.parametrize("folder", FOLDERS)
def test_recent_clicks(spark, data_dir, scratch, folder):
    """The batch job and the stream, both compared with a plain loop."""
    source, held, expected = os.path.join(data_dir, folder), {}, {}
    for r in read_table(spark, source, "page_clicks").where("user_name is not null").orderBy("seq").collect():
        held[r.user_name] = [*held.get(r.user_name, []), (r.seq, r.url, r.ts)][-5:]
        expected[r.seq] = held[r.user_name]
    out = run_in_pieces(spark, data_dir, folder, scratch, L.recent_clicks_stream, [("page_clicks", ["seq"])])
    for result in (C.recent_clicks(spark, source), out):
        rows = result.collect()
        assert len(rows) == len(expected) and {r.seq: [tuple(x) for x in r.recent] for r in rows} == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_leaderboard_changes(spark, data_dir, scratch, folder):
    counts, board, expected = {}, [None, None], []
    for r in read_table(spark, os.path.join(data_dir, folder), "page_clicks").where("user_name is not null").orderBy("seq").collect():
        counts[r.user_name] = counts.get(r.user_name, 0) + (r.url is not None)
        top = sorted(counts, key=lambda u: (-counts[u], u.encode()))[:2]
        now = top + [None] * (2 - len(top))
        expected += [(r.seq, i + 1, now[i], board[i], counts[now[i]]) for i in range(2) if now[i] != board[i]]
        board = now
    out = run_in_pieces(spark, data_dir, folder, scratch, L.leaderboard_changes, [("page_clicks", ["seq"])])
    assert sorted(map(tuple, out.collect())) == expected and len(expected) > 2


def _clicks(spark, folder, rows):
    spark.createDataFrame(rows, "seq long, user_name string, url string, ts long").coalesce(1).write.mode("append").parquet(
        os.path.join(folder, "page_clicks.parquet"))


def test_click_is_forgotten_an_hour_after_its_last_delivery(spark, scratch):
    root, again = os.path.join(scratch, "job"), ("ann", "/a", 5)
    batches = [[(0, *again), (1, "bob", "/", HOUR), (2, *again)], [(3, "bob", "/", 2 * HOUR - 1), (4, *again)],
               [(5, "bob", "/", 3 * HOUR - 1), (6, *again)], [(7, "bob", "/", 9 * HOUR)], [(8, "bob", "/", 9 * HOUR)]]
    for rows in batches:
        _clicks(spark, scratch, rows)
        passed = {r.seq for r in L.click_dedup_stream(spark, scratch, root=root).collect()}
    assert passed == {0, 1, 3, 5, 6, 7}
    held = spark.read.format("statestore").load(f"{root}/checkpoint")
    assert [r[0] for r in held.select("key.hour").collect()] == [9]


def test_click_that_expires_within_its_batch_is_never_stored(spark, scratch):
    """Only clicks of the batch's last hour need a state; nulls and a late repeat change nothing."""
    root = os.path.join(scratch, "job")
    _clicks(spark, scratch, [(i, "ann", "/", i * HOUR) for i in range(1, 12)] + [(12, "ann", "/", 2 * HOUR), (13, None, "/", None), (14, "bob", "/", 11 * HOUR)])
    assert {r.seq for r in L.click_dedup_stream(spark, scratch, root=root).collect()} == set(range(1, 15))
    stored = spark.read.format("statestore").option("batchId", 0).load(f"{root}/checkpoint")
    assert {r[0] for r in stored.select("key.hour").collect()} == {2, 11}
    _clicks(spark, scratch, [(15, "ann", "/", 2 * HOUR), (16, "ann", "/", 11 * HOUR), (17, "ann", "/", HOUR), (18, None, "/", None)])
    assert {r.seq for r in L.click_dedup_stream(spark, scratch, root=root).collect()} == {*range(1, 15), 17, 18}


def test_order_meets_only_clicks_near_it(spark, scratch):
    """A busy user's clicks are held by time span, not all under the user's name."""
    _clicks(spark, scratch, [(i, "ann", "/", 1_000_000 + i * 1_000) for i in range(40)])
    spark.createDataFrame([("o1", "ann", 1_005_000)], "order_id string, user_name string, ts long").write.parquet(f"{scratch}/shop_orders.parquet")
    pairs = L.order_click_join_stream(spark, scratch, root=f"{scratch}/job").collect()
    assert sorted(r.click_seq for r in pairs) == list(range(16))
    held = spark.read.format("statestore").option("joinSide", "right").load(f"{scratch}/job/checkpoint")
    assert held.select("key").distinct().count() > 1


def test_counting_and_remembering_clicks_needs_no_task_per_user(spark, scratch, monkeypatch):
    """A user's clicks of one batch are handled in ranges by Spark, so no Python function gets them all."""
    def refuse(*args, **kwargs):
        raise AssertionError("a user's clicks were handed over as one frame")

    monkeypatch.setattr(L, "keyed_memory", refuse)
    _clicks(spark, scratch, [(i, "ann", "/", i) for i in range(6)])
    recent = L.recent_clicks_stream(spark, scratch, root=f"{scratch}/recent").collect()
    assert {r.seq: len(r.recent) for r in recent} == {0: 1, 1: 2, 2: 3, 3: 4, 4: 5, 5: 5}
    changes = L.leaderboard_changes(spark, scratch, root=f"{scratch}/board").collect()
    assert [tuple(r) for r in changes] == [(0, 1, "ann", None, 1)]


def test_only_contenders_for_a_place_are_put_in_order(spark, scratch, monkeypatch):
    """Clicks are read once, and those of users far behind only counted; also with empty input and nulls."""
    follow, ordered = L.ranking.top_two_changes, []

    def counted(rows, *args, **kwargs):
        ordered.append(rows.count())
        return follow(rows, *args, **kwargs)

    monkeypatch.setattr(L.ranking, "top_two_changes", counted)
    root, crowd = os.path.join(scratch, "job"), [(i, f"user {i}", "/", i) for i in range(20, 2_000)]
    batches = [[], [(i, "ann" if i < 10 else "eve", "/", i) for i in range(18)] + [(18, None, "/", 18), (19, "cat", None, 19), *crowd],
               [(2_000 + i, "eve", "/" if i else None, i) for i in range(4)]]
    for rows in batches:
        _clicks(spark, scratch, rows)
        changes = L.leaderboard_changes(spark, scratch, root=root).collect()
    assert sorted(map(tuple, changes)) == [(0, 1, "ann", None, 1), (10, 2, "eve", None, 1), (2_003, 1, "eve", "ann", 11), (2_003, 2, "ann", "eve", 10)]
    assert len(ordered) == 3 and max(ordered) < 100
    assert os.listdir(f"{root}/board/out") == ["changes"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_silent_sensor_alerts(spark, data_dir, scratch, folder):
    out = run_in_pieces(spark, data_dir, folder, scratch, L.silent_sensor_alerts, [("sensor_messages", ["publish_ts"])])
    messages = read_table(spark, os.path.join(data_dir, folder), "sensor_messages")
    valid = parse_sensor_records(messages).valid.select("sensor_id", F.unix_micros("publish_ts").alias("at")).orderBy("at").collect()
    end = messages.agg(F.max(F.unix_micros("publish_ts"))).first()[0]
    heard, expected = {}, []
    for r in valid:
        name = r.sensor_id[1:-1] if len(r.sensor_id) > 1 and r.sensor_id[0] == r.sensor_id[-1] == '"' else r.sensor_id
        heard.setdefault(name, []).append(r.at)
    for sensor, times in heard.items():
        expected += [(sensor, at, i + 1) for i, (at, later) in enumerate(zip(times, [*times[1:], end])) if later - at > HOUR * 1000]
    got = out.select("sensor_id", F.unix_micros("last_seen"), "total", F.unix_micros("alert_time") - F.unix_micros("last_seen")).collect()
    assert sorted(tuple(r)[:3] for r in got) == sorted(expected) and {r[3] for r in got} <= {HOUR * 1000}


def test_smoothing_releases_a_reading_once_its_place_is_certain(spark, scratch):
    root = os.path.join(scratch, "job")
    rows = [[(0, "a", 10_000, 1.0), (1, "a", 9_500, 3.0), (2, "a", 8_000, 99.0)], [(3, "b", 10_600, 5.0), (4, "a", 10_700, math.nan)],
            [(5, "a", 12_000, 8.0)]]
    seen = []
    for i, part in enumerate(rows):
        spark.createDataFrame(part, "seq long, sensor_id string, ts long, temperature double").coalesce(1).write.mode(
            "append").parquet(os.path.join(scratch, "sensor_readings.parquet"))
        out = L.sensor_smoothing_stream(spark, scratch, root=root, input_ended=i == 2)
        seen.append(sorted((r.seq, r.smoothed_temperature) for r in out.collect()))
    assert seen == [[], [(1, 3.0)], [(0, 2.0), (1, 3.0), (3, 5.0), (5, 4.0)]]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("report, sql", [(R.page_flow_report, R.PAGE_FLOW_REPORT_SQL), (R.daily_user_changelog, R.DAILY_USER_CHANGELOG_SQL)])
def test_reports(spark, data_dir, folder, report, sql):
    assert_matches(report(spark, os.path.join(data_dir, folder)), duck(os.path.join(data_dir, folder)), sql)


def test_rebuilt_click_table_has_no_more_rows(spark, data_dir, scratch):
    clicks, lines = (read_table(spark, os.path.join(data_dir, "odd"), t) for t in ("page_clicks", "landing_lines"))
    first = R.build_click_table(clicks, lines, scratch).count()
    assert R.build_click_table(clicks, lines, scratch).count() == R.read_click_table(spark, scratch).count() == first > 0
    rejected = spark.read.parquet(f"{scratch}/build=1/quarantine").count()
    delivered = R.read_click_table(spark, scratch).agg(F.sum("deliveries")).first()[0]
    assert delivered + rejected == clicks.count() + lines.where("file_name like 'clicks/%'").count()


def test_daily_changes_rebuild_the_next_day(spark, scratch):
    day = 86_400_000
    _clicks(spark, scratch, [(i, user, "/", d * day + i) for i, (user, d) in enumerate(
        [("ann", 0), ("bob", 0), ("ann", 1), ("ann", 1), ("cat", 4), ("ann", 4), (None, 4)])])
    changes = sorted((r.change_day.day, r.op, r.user_name, r.clicks) for r in R.daily_user_changelog(spark, scratch).collect())
    assert changes == [(1, "+I", "ann", 1), (1, "+I", "bob", 1), (2, "+U", "ann", 2), (2, "-D", "bob", 1), (2, "-U", "ann", 1),
                       (3, "-D", "ann", 2), (5, "+I", "ann", 1), (5, "+I", "cat", 1)]
