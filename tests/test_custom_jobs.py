"""User-extension jobs against brute-force results."""

import os
import re

from pyspark.sql import functions as F

from tidewater.operators import custom
from tidewater.operators.custom import map_groups
from tidewater.plans import custom as U

from oracle import assert_matches, duck


def test_scalar_function_matches_python(spark, data_dir):
    path = os.path.join(data_dir, "odd")
    got = {r.seq: r.url_path for r in U.custom_scalar_udf(spark, path).collect()}
    pattern = re.compile(r"[?#].*$")
    rows = duck(path).execute("SELECT seq, url FROM page_clicks").fetchall()
    assert len(got) == len(rows)
    for seq, url in rows:
        want = None if url is None else pattern.sub("", url.strip()).lower()
        assert got[seq] == want


def test_table_function_counts_tokens(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    out = U.custom_table_function(spark, path)
    lines = duck(path).execute("SELECT line FROM landing_lines WHERE starts_with(file_name, 'words/')").fetchall()
    assert out.count() == sum(len(line.split()) for (line,) in lines)
    assert out.where(F.col("token").rlike(r"\s")).count() == 0


def test_custom_aggregate_matches_sql(spark, data_dir):
    path = os.path.join(data_dir, "odd")
    assert_matches(U.custom_aggregate(spark, path), duck(path), U.CUSTOM_AGGREGATE_SQL)


def test_aggregate_passes_on_accumulators_beyond_a_number_of_keys(spark, monkeypatch):
    """One task sees more keys than it may hold, some of them again later."""
    packed = []
    monkeypatch.setattr(custom, "HELD_ACCUMULATORS", 50)
    monkeypatch.setattr(custom, "map_groups", lambda partials, *rest: packed.append(partials.count()) or map_groups(partials, *rest))
    rows = spark.range(0, 30_000, 1, 1).selectExpr("cast(id % 100 as string) as k", "cast(id as double) as temperature")
    out = custom.aggregate_with(rows, ["k"], U.MeanTemperature(), ["temperature"], "k string, readings long, mean_temperature double")
    assert {r.k: (r.readings, r.mean_temperature) for r in out.collect()} == {str(k): (300, k + 14_950.0) for k in range(100)}
    assert packed[0] > 100


def test_keyed_process_click_timers(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    out = U.custom_keyed_process(spark, path)
    assert_matches(out.where("stream = 'clicks'"), duck(path), U.CLICK_TIMERS_SQL)


def test_keyed_process_payments_agree_with_reconciliation(spark, data_dir):
    from tidewater.plans.payments import payment_reconciliation
    path = os.path.join(data_dir, "sf0.001")
    out = U.custom_keyed_process(spark, path).where("stream = 'payments'")
    rec = payment_reconciliation(spark, path)
    missing = {(r.key, r.at_time) for r in out.where("kind = 'provider_missing'").collect()}
    want = {(r.order_id, r.app_ts) for r in rec.where("status = 'provider_missing'").collect()}
    assert missing <= {(r.order_id, r.app_ts) for r in rec.collect()}
    assert want <= missing
