"""Jobs joining orders, clicks and the two payment logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import joins, transforms
from tidewater.session import prepare
from tidewater.sources.tables import read_table

RECONCILE_WAIT_MS = 5_000


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return read_table(prepare(spark), tables, name)


def order_click_pairs(orders: DataFrame, clicks: DataFrame) -> DataFrame:
    """Orders paired with the same user's clicks from 5 s before to 10 s after them."""
    o = orders.select("order_id", "user_name", F.col("ts").alias("order_ts"))
    c = clicks.select("user_name", F.col("seq").alias("click_seq"), "url", F.col("ts").alias("click_ts"))
    pairs = joins.interval_join(o, c, "user_name", "order_ts", "click_ts", -5_000, 10_000)
    return pairs.select("order_id", "user_name", "order_ts", "click_seq", "url", "click_ts")


def order_click_interval_join(spark: SparkSession, tables: str) -> DataFrame:
    return order_click_pairs(_table(spark, tables, "shop_orders"), _table(spark, tables, "page_clicks"))


ORDER_CLICK_INTERVAL_JOIN_SQL = """
SELECT o.order_id, o.user_name, o.ts AS order_ts, c.seq AS click_seq, c.url, c.ts AS click_ts
FROM shop_orders o JOIN page_clicks c ON o.user_name = c.user_name
 AND c.ts BETWEEN o.ts - 5000 AND o.ts + 10000
"""


def reconciliation(app: DataFrame, provider: DataFrame, wait_ms: int = RECONCILE_WAIT_MS) -> DataFrame:
    """Matched pairs and missing-counterpart flags for the two payment logs."""
    a = app.select("order_id", F.col("ts").alias("app_ts"))
    p = provider.select("order_id", F.col("ts").alias("provider_ts"), F.col("status").alias("provider_status"))
    out = joins.reconcile(a, p, "order_id", "app_ts", "provider_ts", wait_ms)
    return out.select("order_id", "app_ts", "provider_ts", "provider_status", "status")


def payment_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    return reconciliation(_table(spark, tables, "app_payments"), _table(spark, tables, "provider_payments"))


PAYMENT_RECONCILIATION_SQL = """
SELECT a.order_id, a.ts AS app_ts, p.ts AS provider_ts, p.status AS provider_status,
       CASE WHEN p.order_id IS NULL THEN 'provider_missing' ELSE 'matched' END AS status
FROM app_payments a LEFT JOIN provider_payments p ON a.order_id = p.order_id AND p.ts BETWEEN a.ts AND a.ts + 5000
UNION ALL
SELECT p.order_id, CAST(NULL AS BIGINT), p.ts, p.status, 'app_missing' FROM provider_payments p
WHERE NOT EXISTS (SELECT 1 FROM app_payments a WHERE a.order_id = p.order_id AND p.ts BETWEEN a.ts AND a.ts + 5000)
"""


def payment_window_join(spark: SparkSession, tables: str) -> DataFrame:
    """App and provider records of the same order in the same 1000-second window."""
    a = _table(spark, tables, "app_payments").select("order_id", F.col("ts").alias("app_ts"))
    p = _table(spark, tables, "provider_payments").select("order_id", F.col("ts").alias("provider_ts"))
    out = joins.window_join(a, p, "order_id", "app_ts", "provider_ts", 1_000_000)
    return out.select("order_id", "window_start", "app_ts", "provider_ts")


PAYMENT_WINDOW_JOIN_SQL = """
SELECT a.order_id, epoch_ms(a.ts - a.ts % 1000000) AS window_start, a.ts AS app_ts, p.ts AS provider_ts
FROM app_payments a JOIN provider_payments p
  ON a.order_id = p.order_id AND a.ts - a.ts % 1000000 = p.ts - p.ts % 1000000
"""


def payment_history_join(spark: SparkSession, tables: str) -> DataFrame:
    """Every app record with every provider record of the same order, with no time bound."""
    a = _table(spark, tables, "app_payments").select("order_id", F.col("ts").alias("app_ts"))
    p = _table(spark, tables, "provider_payments").select(
        "order_id", F.col("ts").alias("provider_ts"), F.col("status").alias("provider_status"))
    return a.join(p, "order_id", "inner").select("order_id", "app_ts", "provider_ts", "provider_status")


PAYMENT_HISTORY_JOIN_SQL = """
SELECT a.order_id, a.ts AS app_ts, p.ts AS provider_ts, p.status AS provider_status
FROM app_payments a JOIN provider_payments p ON a.order_id = p.order_id
"""


def payment_window_cogroup(spark: SparkSession, tables: str) -> DataFrame:
    """Both sides' record times per order and 5-second window; either list may be empty."""
    return joins.window_cogroup(_table(spark, tables, "app_payments"), _table(spark, tables, "provider_payments"),
                                "order_id", "ts", "ts", 5_000, "app_ts", "provider_ts")


PAYMENT_WINDOW_COGROUP_SQL = """
WITH u AS (SELECT order_id, ts, 0 AS side FROM app_payments UNION ALL
           SELECT order_id, ts, 1 FROM provider_payments)
SELECT order_id, epoch_ms(ts - ts % 5000) AS window_start, epoch_ms(ts - ts % 5000 + 5000) AS window_end,
       coalesce(list_sort(list(ts) FILTER (WHERE side = 0)), []) AS app_ts,
       coalesce(list_sort(list(ts) FILTER (WHERE side = 1)), []) AS provider_ts
FROM u GROUP BY 1, 2, 3
"""


def latest_provider_left_join(spark: SparkSession, tables: str) -> DataFrame:
    """Every app record with its order's latest provider report time, or null."""
    a = _table(spark, tables, "app_payments").select("order_id", F.col("ts").alias("app_ts"))
    p = _table(spark, tables, "provider_payments")
    return joins.latest_per_key_left_join(a, p, "order_id", "ts", "max_provider_ts").select(
        "order_id", "app_ts", "max_provider_ts")


LATEST_PROVIDER_LEFT_JOIN_SQL = """
SELECT a.order_id, a.ts AS app_ts, m.mx AS max_provider_ts FROM app_payments a
LEFT JOIN (SELECT order_id, max(ts) AS mx FROM provider_payments GROUP BY order_id) m ON a.order_id = m.order_id
"""


def payment_co_map(spark: SparkSession, tables: str) -> DataFrame:
    """Both payment logs mapped to one stream of text records."""
    a, p = _table(spark, tables, "app_payments"), _table(spark, tables, "provider_payments")
    return transforms.co_map(a, p, transforms.labelled_text("app: ", "order_id", "channel", "ts"),
                             transforms.labelled_text("provider: ", "order_id", "channel", "status", "ts"),
                             "record")


PAYMENT_CO_MAP_SQL = """
SELECT 'app: ' || order_id || ', ' || channel || ', ' || ts AS record FROM app_payments
UNION ALL SELECT 'provider: ' || order_id || ', ' || channel || ', ' || status || ', ' || ts FROM provider_payments
"""
