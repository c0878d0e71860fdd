"""Login, payment, order and lateness jobs on small event sets, against results worked out by hand."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tidewater.plans import clicks as C
from tidewater.plans import logins as L
from tidewater.plans import payments as P
from tidewater.sources.tables import SCHEMAS
from tidewater.streaming import live


def _write(folder, name, rows):
    schema = pa.schema([(f.name, {"bigint": pa.int64(), "string": pa.string()}[f.dataType.simpleString()])
                        for f in SCHEMAS[name].fields])
    pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema),
                   folder / f"{name}.parquet")


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    folder = tmp_path_factory.mktemp("events")
    # Made-up events. raj's failures are broken by a success; ana fails four times in a row.
    _write(folder, "login_events", [
        (0, "raj", "198.51.100.7", "fail", 100), (1, "ana", "198.51.100.20", "fail", 250),
        (2, "raj", "198.51.100.7", "fail", 400), (3, "raj", "198.51.100.8", "success", 900),
        (4, "ana", "203.0.113.5", "fail", 1300), (5, "raj", "198.51.100.9", "fail", 1500),
        (6, "lee", "203.0.113.77", "success", 1600), (7, "ana", None, "fail", 2100), (8, "ana", "203.0.113.6", "fail", 2600)])
    _write(folder, "app_payments", [("p-10", "web", 700), ("p-11", "app", 900), ("p-12", "app", 4200)])
    _write(folder, "provider_payments", [("p-12", "third-party", "success", 3600), ("p-11", "bank-card", "failed", 5100)])
    _write(folder, "shop_orders", [("s-1", "ana", 30_000), ("s-2", "raj", 41_000), ("s-3", "lee", 90_000)])
    # ana clicks exactly 5 s before and 10 s after the order, and once 1 ms too early.
    clicks = [("ana", 25_000), ("raj", 36_500), ("ana", 24_999), ("ana", 40_000), ("raj", 51_001),
              ("lee", 80_000), ("raj", 45_000)]
    _write(folder, "page_clicks", [(i, u, f"/item/{i}", t) for i, (u, t) in enumerate(clicks)])
    return folder


def test_login_patterns(spark, tables):
    repeated = L.repeated_login_failures(spark, str(tables)).collect()
    assert len(repeated) == 12  # k failures give k single matches and k - 1 pairs
    pairs = sorted((r["user_id"], r["first_ts"], r["second_ts"]) for r in repeated if r["second_ts"] is not None)
    assert pairs == [("ana", 250, 1300), ("ana", 1300, 2100), ("ana", 2100, 2600), ("raj", 100, 400), ("raj", 400, 1500)]
    runs = sorted(tuple(r) for r in L.three_consecutive_failures(spark, str(tables)).collect())
    assert runs == [("ana", 1, 250, 1300, 2100), ("ana", 4, 1300, 2100, 2600)]


def test_payment_reconciliation(spark, tables):
    out = sorted((r["order_id"], r["status"]) for r in P.payment_reconciliation(spark, str(tables)).collect())
    # p-12's provider record comes before the shop's, so neither has a counterpart.
    assert out == [("p-10", "provider_missing"), ("p-11", "matched"), ("p-12", "app_missing"), ("p-12", "provider_missing")]


def test_order_click_interval_join(spark, tables):
    pairs = sorted((r["user_name"], r["order_ts"], r["click_ts"])
                   for r in P.order_click_interval_join(spark, str(tables)).collect())
    assert pairs == [("ana", 30_000, 25_000), ("ana", 30_000, 40_000), ("raj", 41_000, 36_500), ("raj", 41_000, 45_000)]


def test_order_click_join_stream_in_one_batch(spark, tables, tmp_path):
    # raj's click at 45,000 arrives after lee's at 80,000, so it is late and dropped.
    pairs = sorted((r["user_name"], r["order_ts"], r["click_ts"])
                   for r in live.order_click_join_stream(spark, str(tables), root=str(tmp_path / "job")).collect())
    assert pairs == [("ana", 30_000, 25_000), ("ana", 30_000, 40_000), ("raj", 41_000, 36_500)]


@pytest.fixture(scope="module")
def late_clicks(tmp_path_factory):
    folder = tmp_path_factory.mktemp("late")
    times = [1000, 11999, 2000, 12000, 3000, 14000, 4000]
    _write(folder, "page_clicks", [(i, "u", "./a", t) for i, t in enumerate(times)])
    return str(folder)


def test_late_click_routes(spark, late_clicks):
    routes = [r["route"] for r in sorted(C.late_click_routing(spark, late_clicks).collect(), key=lambda r: r["seq"])]
    assert routes == ["on_time", "on_time", "on_time", "on_time", "late", "on_time", "too_late"]


@pytest.fixture(scope="module")
def edges(tmp_path_factory):
    folder = tmp_path_factory.mktemp("edges")
    # Made-up payments: one answered exactly at the 5 s deadline, one 1 ms past it, one provider-only.
    _write(folder, "app_payments", [("at", "app", 1000), ("past", "app", 1000)])
    _write(folder, "provider_payments", [("at", "p", "success", 6000), ("past", "p", "success", 6001),
                                         ("lonely", "p", "success", 500)])
    # One user: clicks exactly one session gap (15 s) apart, then a longer pause.
    times = [0, 15000, 30000, 46000, 47000, 70000]
    _write(folder, "page_clicks", [(i, "u", "./a", t) for i, t in enumerate(times)])
    return str(folder)


def test_payment_deadlines(spark, edges):
    out = [(r["order_id"], r["app_ts"], r["provider_ts"], r["status"])
           for r in P.payment_reconciliation(spark, edges).collect()]
    assert sorted(out, key=repr) == sorted([("at", 1000, 6000, "matched"), ("lonely", None, 500, "app_missing"),
                                            ("past", None, 6001, "app_missing"),
                                            ("past", 1000, None, "provider_missing")], key=repr)


def test_sessions_and_periods(spark, edges):
    sessions = sorted(int(r["window_start"].timestamp() * 1000) for r in C.session_user_counts(spark, edges).collect())
    counts = sorted(r["cnt"] for r in C.session_user_counts(spark, edges).collect())
    assert sessions == [0, 46000, 70000] and counts == [1, 2, 3]
    periods = sorted((r["fire_ts"], r["cnt"]) for r in C.periodic_page_views(spark, edges).collect())
    # Periods open at 0, 15000 (the first is over at 10000), 30000, 46000 and 70000.
    assert periods == [(10000, 1), (25000, 2), (40000, 3), (56000, 5), (80000, 6)]
