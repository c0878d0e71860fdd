"""Sensor, payment, login and landing jobs against their reference SQL."""

import os

import pytest

from tidewater.plans import landing as L
from tidewater.plans import logins as G
from tidewater.plans import payments as P
from tidewater.plans import reports as R
from tidewater.plans import sensors as S

from oracle import assert_matches, duck

CASES = [
    (S.rolling_max_temperature, S.ROLLING_MAX_TEMPERATURE_SQL),
    (S.rolling_max_by_temperature, S.ROLLING_MAX_BY_TEMPERATURE_SQL),
    (S.rolling_reduce_sensor, S.ROLLING_REDUCE_SENSOR_SQL),
    (S.sensor_sliding_count_average, S.SENSOR_SLIDING_COUNT_AVERAGE_SQL),
    (S.sensor_tumbling_count_average, S.SENSOR_TUMBLING_COUNT_AVERAGE_SQL),
    (S.sensor_window_apply, S.SENSOR_WINDOW_APPLY_SQL),
    (S.processing_time_sensor_counts, S.PROCESSING_TIME_SENSOR_COUNTS_SQL),
    (S.processing_time_timer_totals, S.PROCESSING_TIME_TIMER_TOTALS_SQL),
    (P.order_click_interval_join, P.ORDER_CLICK_INTERVAL_JOIN_SQL),
    (P.payment_reconciliation, P.PAYMENT_RECONCILIATION_SQL),
    (P.payment_window_join, P.PAYMENT_WINDOW_JOIN_SQL),
    (P.payment_history_join, P.PAYMENT_HISTORY_JOIN_SQL),
    (P.payment_window_cogroup, P.PAYMENT_WINDOW_COGROUP_SQL),
    (P.latest_provider_left_join, P.LATEST_PROVIDER_LEFT_JOIN_SQL),
    (P.payment_co_map, P.PAYMENT_CO_MAP_SQL),
    (G.repeated_login_failures, G.REPEATED_LOGIN_FAILURES_SQL),
    (G.three_consecutive_failures, G.THREE_CONSECUTIVE_FAILURES_SQL),
    (G.login_breach_alerts, G.LOGIN_BREACH_ALERTS_SQL),
    (R.session_conversion_report, R.SESSION_CONVERSION_REPORT_SQL),
    (R.also_viewed_urls, R.ALSO_VIEWED_URLS_SQL),
    (R.click_table_build, R.CLICK_TABLE_BUILD_SQL),
    (R.sensor_hourly_rollup, R.SENSOR_HOURLY_ROLLUP_SQL),
    (G.action_rule_match, G.ACTION_RULE_MATCH_SQL),
    (L.click_csv_ingest, L.CLICK_CSV_INGEST_SQL),
    (L.click_csv_filter_insert, L.CLICK_CSV_FILTER_INSERT_SQL),
    (L.landing_word_count, L.LANDING_WORD_COUNT_SQL),
    (L.line_lengths, L.LINE_LENGTHS_SQL),
    (L.click_union_sources, L.CLICK_UNION_SOURCES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job(spark, data_dir, folder, job, sql):
    path = os.path.join(data_dir, folder)
    assert_matches(job(spark, path), duck(path), sql)
