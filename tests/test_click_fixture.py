"""The click jobs on a small click log, against results worked out by hand."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tidewater.plans import clicks as C

# A made-up click log in arrival order (user, url, epoch ms).
CLICKS = [("raj", "/news", 1500), ("ana", "/shop/7", 2500), ("raj", "/news", 3000), ("lee", "/help", 4500),
          ("ana", "/shop/9", 6500), ("raj", "/shop/7", 8000), ("raj", "/news", 9500), ("lee", "/help", 12500),
          ("raj", "/about", 13000), ("ana", "/shop/7", 14500)]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    folder = tmp_path_factory.mktemp("clicks")
    pq.write_table(pa.table({"seq": pa.array(range(len(CLICKS)), pa.int64()),
                             "user_name": [c[0] for c in CLICKS], "url": [c[1] for c in CLICKS],
                             "ts": pa.array([c[2] for c in CLICKS], pa.int64())}),
                   folder / "page_clicks.parquet")
    return str(folder)


def _secs(ts):
    return int(ts.timestamp())


def _windows(df, *cols):
    return sorted((_secs(r["window_start"]), _secs(r["window_end"]), *[r[c] for c in cols]) for r in df.collect())


def test_counts_and_top_users(spark, tables):
    assert sorted(map(tuple, C.user_click_counts(spark, tables).collect())) == [("ana", 3), ("lee", 2), ("raj", 5)]
    assert sorted(map(tuple, C.global_top_users(spark, tables).collect())) == [("ana", 3, 2), ("raj", 5, 1)]


def test_tumbling_and_ranked_windows(spark, tables):
    tumbling = [(0, 10, "ana", 2), (0, 10, "lee", 1), (0, 10, "raj", 4), (10, 20, "ana", 1), (10, 20, "lee", 1), (10, 20, "raj", 1)]
    assert _windows(C.tumbling_user_counts(spark, tables), "user_name", "cnt") == tumbling
    top = sorted((_secs(r["window_end"]), r["row_num"], r["user_name"], r["cnt"])
                 for r in C.window_top_users(spark, tables).collect())
    assert top == [(10, 1, "raj", 4), (10, 2, "ana", 2), (20, 1, "ana", 1), (20, 2, "lee", 1)]  # ties go by name


def test_offset_windows_and_hot_urls(spark, tables):
    hot = _windows(C.hot_urls(spark, tables), "rank", "url", "cnt")
    assert hot == [(-5, 5, 1, "/news", 2), (-5, 5, 2, "/help", 1), (5, 15, 1, "/shop/7", 2), (5, 15, 2, "/about", 1)]


def test_hopping_cumulating_and_sliding(spark, tables):
    assert C.hopping_user_counts(spark, tables).count() == 12
    cumulating = _windows(C.cumulating_user_counts(spark, tables), "user_name", "cnt")
    late = [(10, end, user, 1) for end in (15, 20) for user in ("ana", "lee", "raj")]
    assert cumulating == sorted([(0, 5, "raj", 2), (0, 5, "ana", 1), (0, 5, "lee", 1),
                                 (0, 10, "raj", 4), (0, 10, "ana", 2), (0, 10, "lee", 1), *late])
    sliding = _windows(C.sliding_top_users(spark, tables), "rank", "user_name")
    assert sliding == [(-5, 5, 1, "raj"), (-5, 5, 2, "ana"), (0, 10, 1, "raj"), (0, 10, 2, "ana"),
                       (5, 15, 1, "raj"), (5, 15, 2, "ana"), (10, 20, 1, "ana"), (10, 20, 2, "lee")]


def test_per_user_sequences(spark, tables):
    moving = {}
    for r in sorted(C.moving_average_ts(spark, tables).collect(), key=lambda r: r["seq"]):
        moving.setdefault(r["user_name"], []).append(r["avg_ts"])
    assert moving == {"raj": [1500, 2250, 4166, 5500, 8375], "ana": [2500, 4500, 7833], "lee": [4500, 8500]}
    assert [(r["user_name"], r["avg_ts"]) for r in C.every_five_average_ts(spark, tables).collect()] == [("raj", 7000)]
    periodic = sorted(map(tuple, C.periodic_page_views(spark, tables).collect()))
    assert periodic == [("ana", 12500, 2), ("ana", 24500, 3), ("lee", 14500, 2), ("raj", 11500, 4), ("raj", 23000, 5)]


def test_routing_and_filters(spark, tables):
    assert C.click_fanout(spark, tables, "ana", "raj").count() == 13  # one line for ana's clicks, two for raj's
    assert C.click_view_sql(spark, tables, "raj").count() == 5
    routes = {r["seq"]: r["route"] for r in C.click_split_routes(spark, tables, ("ana", "lee")).collect()}
    assert routes == {i: c[0] if c[0] in ("ana", "lee") else "main" for i, c in enumerate(CLICKS)}


def test_history_links_rebuild_each_users_list(spark, tables):
    rows = {r["seq"]: r.asDict() for r in C.click_history(spark, tables).collect()}
    for seq, (user, *_) in enumerate(CLICKS):
        walked = [seq]
        while rows[walked[-1]]["prev_seq"] is not None:
            walked.append(rows[walked[-1]]["prev_seq"])
        assert walked[::-1] == [i for i, c in enumerate(CLICKS[:seq + 1]) if c[0] == user]
        assert (rows[seq]["position"], rows[seq]["history_start_seq"]) == (len(walked), walked[-1])
