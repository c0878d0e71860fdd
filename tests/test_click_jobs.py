"""Click jobs against their reference SQL on the small and odd tables."""

import os

import pandas as pd
import pytest

from tidewater.plans import clicks as C

from oracle import assert_matches, assert_same, duck

CASES = [
    (C.user_click_counts, C.USER_CLICK_COUNTS_SQL),
    (C.global_top_users, C.GLOBAL_TOP_USERS_SQL),
    (C.tumbling_user_counts, C.TUMBLING_USER_COUNTS_SQL),
    (C.window_top_users, C.WINDOW_TOP_USERS_SQL),
    (C.offset_url_counts, C.OFFSET_URL_COUNTS_SQL),
    (C.hot_urls, C.HOT_URLS_SQL),
    (C.hot_urls_report, C.HOT_URLS_REPORT_SQL),
    (C.hopping_user_counts, C.HOPPING_USER_COUNTS_SQL),
    (C.sliding_top_users, C.SLIDING_TOP_USERS_SQL),
    (C.cumulating_user_counts, C.CUMULATING_USER_COUNTS_SQL),
    (C.session_user_counts, C.SESSION_USER_COUNTS_SQL),
    (C.url_window_counts, C.URL_WINDOW_COUNTS_SQL),
    (C.click_view_sql, C.CLICK_VIEW_SQL),
    (C.click_fanout, C.CLICK_FANOUT_SQL),
    (C.click_split_routes, C.CLICK_SPLIT_ROUTES_SQL),
    (C.click_event_time_columns, C.CLICK_EVENT_TIME_COLUMNS_SQL),
    (C.every_five_average_ts, C.EVERY_FIVE_AVERAGE_TS_SQL),
    (C.moving_average_ts, C.MOVING_AVERAGE_TS_SQL),
    (C.previous_click, C.PREVIOUS_CLICK_SQL),
    (C.user_url_running_counts, C.USER_URL_RUNNING_COUNTS_SQL),
    (C.first_url_latest_ts, C.FIRST_URL_LATEST_TS_SQL),
    (C.running_click_count, C.RUNNING_CLICK_COUNT_SQL),
    (C.expiring_previous_click, C.EXPIRING_PREVIOUS_CLICK_SQL),
    (C.user_count_changelog, C.USER_COUNT_CHANGELOG_SQL),
    (C.event_time_timer_firings, C.EVENT_TIME_TIMER_FIRINGS_SQL),
    (C.periodic_page_views, C.PERIODIC_PAGE_VIEWS_SQL),
    (C.click_disorder_audit, C.CLICK_DISORDER_AUDIT_SQL),
    (C.late_click_routing, C.LATE_CLICK_ROUTING_SQL),
    (C.late_tolerant_window_counts, C.LATE_TOLERANT_WINDOW_COUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_click_job(spark, data_dir, folder, job, sql):
    path = os.path.join(data_dir, folder)
    if folder == "odd" and job is C.periodic_page_views:
        # The recursive SQL is too slow on these tables; a plain loop states the same rule.
        expected = spark.createDataFrame(_periodic_by_loop(path), "user_name string, fire_ts long, cnt long")
        assert_same(job(spark, path), expected)
        return
    assert_matches(job(spark, path), duck(path), sql)


def _periodic_by_loop(path, period=10_000):
    """Per user in (ts, seq) order: a click with no open period opens one ending at ts + period."""
    clicks = pd.read_parquet(os.path.join(path, "page_clicks.parquet"))
    clicks = clicks[clicks["user_name"].notna() & clicks["ts"].notna()].sort_values(["user_name", "ts", "seq"])
    out = []
    for user, rows in clicks.groupby("user_name", sort=False):
        times = [int(t) for t in rows["ts"]]
        fire = None
        for t in times:
            if fire is None or t > fire:
                fire = t + period
                out.append((user, fire, sum(1 for x in times if x <= fire)))
    return out
