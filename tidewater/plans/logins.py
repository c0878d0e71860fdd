"""Jobs over login attempts and user actions: failure patterns and rule matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import patterns
from tidewater.operators.scan import keyed_scan, sum_of
from tidewater.session import prepare
from tidewater.sources.tables import read_table

FAILURE, SUCCESS = "fail", "success"


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return read_table(prepare(spark), tables, name)


def repeated_failures(logins: DataFrame) -> DataFrame:
    out = patterns.repeated_events(logins, "user_id", ["ts", "seq"], F.col("event_type") == FAILURE, "seq", "ts")
    return out.select("user_id", "first_seq", "first_ts", "second_seq", "second_ts")


def repeated_login_failures(spark: SparkSession, tables: str) -> DataFrame:
    """Every failure alone, and every failure with the user's next failure."""
    return repeated_failures(_table(spark, tables, "login_events"))


REPEATED_LOGIN_FAILURES_SQL = """
WITH f AS (SELECT user_id, seq, ts, lag(seq) OVER w AS ps, lag(ts) OVER w AS pt
           FROM login_events WHERE event_type = 'fail' WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
SELECT user_id, seq AS first_seq, ts AS first_ts, CAST(NULL AS BIGINT) AS second_seq,
       CAST(NULL AS BIGINT) AS second_ts FROM f
UNION ALL SELECT user_id, ps, pt, seq, ts FROM f WHERE ps IS NOT NULL
"""


def consecutive_failures(logins: DataFrame, n: int = 3) -> DataFrame:
    out = patterns.strict_sequence(logins, "user_id", ["ts", "seq"], F.col("event_type") == FAILURE, n,
                                   "seq", "ts")
    return out.select("user_id", "first_seq", "first_ts", "second_ts", "third_ts")


def three_consecutive_failures(spark: SparkSession, tables: str) -> DataFrame:
    """Three failures next to each other in a user's attempts, by time."""
    return consecutive_failures(_table(spark, tables, "login_events"))


THREE_CONSECUTIVE_FAILURES_SQL = """
SELECT user_id, s2 AS first_seq, t2 AS first_ts, t1 AS second_ts, ts AS third_ts FROM (
  SELECT user_id, seq, ts, event_type,
         lag(event_type, 1) OVER w AS e1, lag(event_type, 2) OVER w AS e2,
         lag(ts, 1) OVER w AS t1, lag(ts, 2) OVER w AS t2, lag(seq, 2) OVER w AS s2
  FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
WHERE event_type = 'fail' AND e1 = 'fail' AND e2 = 'fail'
"""


def breaches(logins: DataFrame, least: int = 3) -> DataFrame:
    """Successes that directly follow at least ``least`` failures of the same user, by time.

    Every row that is no failure ends a run. Counting such rows so far numbers
    the runs, each with the row that ends it, so one aggregation judges runs of any length.
    """
    failed = F.coalesce(F.col("event_type") == FAILURE, F.lit(False))
    runs = keyed_scan(logins, ["user_id"], ["ts", "seq"], {"earlier": sum_of((~failed).cast("long"))},
                      split_on="ts", exclusive=True)
    success = F.col("event_type") == SUCCESS
    judged = runs.groupBy("user_id", F.coalesce("earlier", F.lit(0)).alias("run")).agg(
        F.max(F.when(success, F.col("seq"))).alias("success_seq"), F.max(F.when(success, F.col("ts"))).alias("success_ts"),
        F.count_if(failed).alias("failures"), F.min(F.when(failed, F.col("ts"))).alias("first_failure_ts"),
        F.count_distinct(F.when(failed, F.col("ip_address"))).alias("addresses"))
    return judged.where((F.col("failures") >= least) & F.col("success_seq").isNotNull()).drop("run")


def login_breach_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Logins that succeed right after three or more failures, the sign of a guessed password."""
    return breaches(_table(spark, tables, "login_events"))


LOGIN_BREACH_ALERTS_SQL = """
WITH r AS (SELECT *, coalesce(sum(CASE WHEN event_type = 'fail' THEN 0 ELSE 1 END) OVER (
                PARTITION BY user_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run
           FROM login_events)
SELECT s.user_id, s.seq AS success_seq, s.ts AS success_ts, count(*) AS failures, min(f.ts) AS first_failure_ts,
       count(DISTINCT f.ip_address) AS addresses
FROM r s JOIN r f ON s.user_id = f.user_id AND s.run = f.run AND f.event_type = 'fail'
WHERE s.event_type = 'success' GROUP BY 1, 2, 3 HAVING count(*) >= 3
"""


def matched_rules(actions: DataFrame, rules: DataFrame) -> DataFrame:
    out = patterns.rule_match(actions, rules, "user_id", ["seq"], "action", "ts")
    return out.select("seq", "user_id", "rule_id", "action1", "action2")


def action_rule_match(spark: SparkSession, tables: str) -> DataFrame:
    """Consecutive user actions equal to the pair of the rule in force at the second action."""
    return matched_rules(_table(spark, tables, "user_actions"), _table(spark, tables, "action_rules"))


ACTION_RULE_MATCH_SQL = """
WITH a AS (SELECT seq, user_id, action, ts, lag(action) OVER (PARTITION BY user_id ORDER BY seq) AS prev
           FROM user_actions),
r AS (SELECT *, lead(valid_from) OVER (ORDER BY valid_from, rule_id) AS valid_to FROM action_rules)
SELECT a.seq, a.user_id, r.rule_id, r.action1, r.action2 FROM a JOIN r
  ON a.ts >= r.valid_from AND (r.valid_to IS NULL OR a.ts < r.valid_to)
WHERE a.prev IS NOT NULL AND a.action IS NOT NULL AND a.prev = r.action1 AND a.action = r.action2
"""
