"""Stream jobs equal their batch counterparts however the input is cut, and across restarts."""

import os
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from tidewater.operators.custom import keyed_process
from tidewater.operators.scan import keyed_scan, max_of, scan_totals
from tidewater.plans import clicks as C
from tidewater.plans import custom as U
from tidewater.plans import landing as LD
from tidewater.plans import logins as L
from tidewater.plans import payments as P
from tidewater.plans import sensors as S
from tidewater.sinks.buffered import JsonFolderWriter, committed_rows, write_buffered, write_epoch
from tidewater.sources.tables import read_table, stream_table
from tidewater.streaming import jobs as J
from tidewater.streaming import live, microbatch

from oracle import assert_matches, assert_same, duck
from streams import run_in_pieces

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_late_click_routing_stream(spark, data_dir, scratch, folder):
    out = run_in_pieces(spark, data_dir, folder, scratch, J.late_click_routing_stream, [("page_clicks", ["seq"])])
    assert_same(out, C.late_click_routing(spark, os.path.join(data_dir, folder)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_rolling_max_temperature_stream(spark, data_dir, scratch, folder):
    out = run_in_pieces(spark, data_dir, folder, scratch, live.rolling_max_temperature_stream,
                         [("sensor_readings", ["seq"])])
    assert_same(out, S.rolling_max_temperature(spark, os.path.join(data_dir, folder)))


def _kept_view(folder, table, filter_sql, key_filter="TRUE"):
    """Tables of ``folder``, with ``table`` cut to the rows a stream keeps: ``filter_sql`` over ``hwm``."""
    con = duck(folder)
    con.execute(f"CREATE VIEW raw_{table} AS SELECT * FROM read_parquet('{os.path.join(folder, table)}.parquet')")
    con.execute(f"""CREATE OR REPLACE VIEW {table} AS SELECT * EXCLUDE (hwm) FROM (
        SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hwm
        FROM raw_{table} WHERE {key_filter}) WHERE hwm IS NULL OR {filter_sql}""")
    return con


@pytest.mark.parametrize("folder", FOLDERS)
def test_login_alerts_stream(spark, data_dir, scratch, folder):
    out = run_in_pieces(spark, data_dir, folder, scratch, J.login_alerts_stream, [("login_events", ["seq"])])
    con = _kept_view(os.path.join(data_dir, folder), "login_events", "ts >= hwm")
    assert_matches(out, con, L.THREE_CONSECUTIVE_FAILURES_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_periodic_page_views_stream(spark, data_dir, scratch, folder):
    out = run_in_pieces(spark, data_dir, folder, scratch, J.periodic_page_views_stream, [("page_clicks", ["seq"])])
    clicks = read_table(spark, os.path.join(data_dir, folder), "page_clicks").orderBy("seq").collect()
    mark, kept, expected = None, {}, []
    for click in clicks:
        if click.ts is None:
            continue
        if mark is None or click.ts >= mark:
            mark = click.ts
            if click.user_name is not None:
                kept.setdefault(click.user_name, []).append(click.ts)
    for user, times in kept.items():
        fire = None
        for i, ts in enumerate(times):
            if fire is None or ts > fire:
                fire = ts + 10_000
                expected.append((user, fire, sum(t <= fire for t in times[i:]) + i))
    assert sorted(map(tuple, out.collect())) == sorted(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_action_rule_match_stream(spark, data_dir, scratch, folder):
    out = run_in_pieces(spark, data_dir, folder, scratch,
                         lambda s, t, **kw: J.action_rule_match_stream(
                             s, t, rules_folder=os.path.join(data_dir, folder), **kw),
                         [("user_actions", ["seq"])])
    assert_matches(out, duck(os.path.join(data_dir, folder)), L.ACTION_RULE_MATCH_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_payment_reconciliation_stream(spark, data_dir, scratch, folder):
    out = run_in_pieces(spark, data_dir, folder, scratch, J.payment_reconciliation_stream,
                         [("app_payments", ["ts"]), ("provider_payments", ["ts"])])
    assert_matches(out, duck(os.path.join(data_dir, folder)), P.PAYMENT_RECONCILIATION_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_click_landing_stream_ingest(spark, data_dir, scratch, folder):
    out = run_in_pieces(spark, data_dir, folder, scratch, J.click_landing_stream_ingest,
                         [("landing_lines", ["file_name", "line_no"])])
    assert_matches(out, duck(os.path.join(data_dir, folder)), LD.CLICK_CSV_INGEST_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_sensor_topic_ingest(spark, data_dir, scratch, folder):
    out = run_in_pieces(spark, data_dir, folder, scratch, J.sensor_topic_ingest,
                         [("sensor_messages", ["topic_partition", "msg_offset"])])
    assert_same(out, read_table(spark, os.path.join(data_dir, folder), "sensor_messages"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_buffered_click_sink(spark, data_dir, scratch, folder):
    out = run_in_pieces(spark, data_dir, folder, scratch, J.buffered_click_sink, [("page_clicks", ["seq"])])
    assert_same(out, read_table(spark, os.path.join(data_dir, folder), "page_clicks"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_custom_keyed_process_stream(spark, data_dir, scratch, folder):
    # Files land in time order, so no click is behind the watermark.
    out = run_in_pieces(spark, data_dir, folder, scratch, J.custom_keyed_process_stream,
                         [("page_clicks", ["ts", "seq"])])
    clicks = read_table(spark, os.path.join(data_dir, folder), "page_clicks").select("user_name", "ts", "seq")
    batch = keyed_process(clicks, "user_name", "ts", ["seq"], U.ClickTimers, U.PROCESS_SCHEMA)
    last = clicks.agg(F.max("ts")).first()[0]
    # Timers the final watermark has passed have all fired, with the batch operator's values;
    # later ones are still pending in the state store.
    assert_same(out, batch.where(F.col("at_time") <= last))


class _GroupFiles(JsonFolderWriter):
    """Also writes each group's size to its own file, so the test can see group boundaries."""

    def write_group(self, rows):
        with open(f"{self.final}.g{self.groups:06d}", "w") as f:
            f.write(str(len(rows)))
        super().write_group(rows)


def test_buffered_writer_groups(spark, scratch):
    # Python workers cannot import this test module: ship the writer class by value.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    clicks = spark.range(0, 95, numPartitions=3).selectExpr("id AS seq")  # three files, 95 rows
    folder = os.path.join(scratch, "sink")
    write_buffered(spark.readStream.schema("seq long").parquet(_staged(spark, clicks, scratch)),
                   _GroupFiles(folder, 10), os.path.join(scratch, "ckpt"), os.path.join(scratch, "commits"))
    sizes = {}
    for name in sorted(os.listdir(folder)):
        if ".g" in name:
            part, _ = name.rsplit(".g", 1)
            sizes.setdefault(part, []).append(int(open(os.path.join(folder, name)).read()))
    assert sum(sum(v) for v in sizes.values()) == 95
    for groups in sizes.values():
        assert all(g <= 10 for g in groups)
        assert all(g == 10 for g in groups[:-1])
    assert spark.read.json(os.path.join(folder, "part-*.json")).count() == 95


def test_retried_epoch_with_fewer_tasks_keeps_each_row_once(spark, scratch):
    folder, commits = os.path.join(scratch, "sink"), os.path.join(scratch, "commits")
    writer = JsonFolderWriter(folder, 3)
    for parts in (4, 2):
        write_epoch(spark.range(0, 20, numPartitions=parts), 7, writer, commits)
    write_epoch(spark.range(20, 25, numPartitions=1), 8, writer, commits)
    assert sorted(r.id for r in committed_rows(spark, folder, commits, "id long").collect()) == list(range(25))


def test_stream_of_a_missing_table_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        stream_table(spark, scratch, "page_clicks")


@pytest.mark.parametrize("folder", FOLDERS)
def test_sensor_topic_rolling_max_stream(spark, data_dir, scratch, folder):
    out = run_in_pieces(spark, data_dir, folder, scratch, live.sensor_topic_rolling_max_stream,
                         [("sensor_messages", ["publish_ts", "topic_partition", "msg_offset"])])
    source = os.path.join(data_dir, folder)
    assert_same(out, S.sensor_topic_rolling_max(spark, source))
    rejected = spark.read.parquet(os.path.join(scratch, "job", "quarantine", "table"))
    assert out.count() + rejected.count() == read_table(spark, source, "sensor_messages").count()


def _staged(spark, df, scratch):
    path = os.path.join(scratch, "staged-rows")
    df.write.parquet(path)
    return path


@pytest.mark.parametrize("folder", FOLDERS)
def test_tumbling_user_counts_stream(spark, data_dir, scratch, folder):
    # Files land in time order, so Spark's watermark drops nothing.
    out = run_in_pieces(spark, data_dir, folder, scratch, J.tumbling_user_counts_stream,
                         [("page_clicks", ["ts", "seq"])])
    batch = C.tumbling_user_counts(spark, os.path.join(data_dir, folder))
    last = read_table(spark, os.path.join(data_dir, folder), "page_clicks").agg(F.max("ts")).first()[0]
    # Windows the final watermark has passed are written; the last ones stay open in state.
    closed = batch.where(F.col("window_end") <= F.timestamp_millis(F.lit(last)))
    assert_same(out, closed)


@pytest.mark.parametrize("folder", FOLDERS)
def test_payment_window_cogroup_stream(spark, data_dir, scratch, folder):
    out = run_in_pieces(spark, data_dir, folder, scratch, J.payment_window_cogroup_stream,
                         [("app_payments", ["ts"]), ("provider_payments", ["ts"])])
    assert_matches(out, duck(os.path.join(data_dir, folder)), J.PAYMENT_WINDOW_COGROUP_STREAM_SQL)


def _readings(spark, folder, rows):
    schema = "seq long, sensor_id string, ts long, temperature double"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(os.path.join(folder, "sensor_readings.parquet"))


def _highest(spark, folder, root, files_per_batch=None):
    """Running maxima by a job with one state row per sensor."""
    aggs = {"highest": max_of("temperature")}

    def step(batch, state, number):
        before = J.of_keys(state["sensors"], "sensor_id", batch)
        return ({"rows": keyed_scan(batch, ["sensor_id"], ["seq"], aggs, split_on="seq", initial=before)},
                {"sensors": scan_totals(batch, ["sensor_id"], ["seq"], aggs, initial=before)})

    job = microbatch.MicroBatchJob(spark, root, step, ["sensors"], ["rows"], keyed={"sensors": "sensor_id"})
    job.run(stream_table(spark, folder, "sensor_readings", files_per_batch))
    return {r.seq: r.highest for r in job.output("rows", "seq bigint, highest double").collect()}


def test_small_batch_rewrites_only_its_own_keys(spark, scratch):
    root = os.path.join(scratch, "job")
    _readings(spark, scratch, [(i, f"s{i % 50}", i, float(i)) for i in range(200)])
    _highest(spark, scratch, root)
    _readings(spark, scratch, [(200, "s7", 200, 1.0), (201, "new", 201, 2.0)])
    highest = _highest(spark, scratch, root)
    assert len(highest) == 202 and highest[200] == 157.0 and highest[201] == 2.0
    assert spark.read.parquet(f"{root}/state/sensors/v=1").count() == 2


def test_merged_state_replaces_old_changes(spark, scratch, monkeypatch):
    monkeypatch.setattr(microbatch, "MERGE_EVERY", 2)
    root = os.path.join(scratch, "job")
    for i in range(7):
        _readings(spark, scratch, [(i, f"s{i % 3}", i, -float(i))])
    assert _highest(spark, scratch, root, files_per_batch=1) == {i: -float(i % 3) for i in range(7)}
    kept = {name for name in os.listdir(os.path.join(root, "state", "sensors")) if "=" in name}
    assert kept == {"base=3", "base=5", "v=4", "v=5", "v=6"}


def test_login_alert_waits_until_later_events_are_certain(spark, scratch):
    # Made-up logins.
    root, seen = os.path.join(scratch, "job"), []
    for i, part in enumerate([[(0, "ann", 1), (1, "ann", 2), (2, "ann", 3)], [(3, "bob", 3)], [(4, "bob", 4)]]):
        rows = [(seq, user, "10.0.0.1", "fail", ts) for seq, user, ts in part]
        spark.createDataFrame(rows, "seq long, user_id string, ip_address string, event_type string, ts long").coalesce(
            1).write.mode("append").parquet(os.path.join(scratch, "login_events.parquet"))
        seen.append(J.login_alerts_stream(spark, scratch, root=root).count())
    assert seen == [0, 0, 1]


def test_running_maximum_passes_nulls_and_keeps_nan(spark, scratch):
    root, seen = os.path.join(scratch, "job"), {}
    for part in ([(0, "a", 5, None), (1, "a", 6, 2.0), (2, "b", 7, 1.0)], [(3, "a", 8, 1.0), (4, "b", 9, float("nan")), (5, "b", 9, 3.0)]):
        _readings(spark, scratch, part)
        seen = {r.seq: (r.ts, str(r.temperature)) for r in live.rolling_max_temperature_stream(spark, scratch, root=root).collect()}
    assert seen == {0: (5, "None"), 1: (5, "2.0"), 2: (7, "1.0"), 3: (5, "2.0"), 4: (7, "nan"), 5: (7, "nan")}
