"""Jobs over sensor readings and the sensor topic: rolling maxima, count windows, broker-time windows."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import rolling, timers, transforms, windows
from tidewater.session import prepare, run_folder
from tidewater.sources.kafka import parse_sensor_records
from tidewater.sources.tables import read_table


def _readings(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(prepare(spark), tables, "sensor_readings")


def rolling_max_temperature(spark: SparkSession, tables: str) -> DataFrame:
    """Per reading, the sensor's running maximum temperature; ts is the sensor's first reading's."""
    out = rolling.rolling_max(_readings(spark, tables), "sensor_id", ["seq"], "temperature", keep_first=["ts"])
    return out.select("seq", "sensor_id", "ts", "temperature")


ROLLING_MAX_TEMPERATURE_SQL = """
SELECT seq, sensor_id, first_value(ts) OVER w AS ts,
       max(temperature) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temperature
FROM sensor_readings WINDOW w AS (PARTITION BY sensor_id ORDER BY seq)
"""


def rolling_max_by_temperature(spark: SparkSession, tables: str) -> DataFrame:
    """Per reading, the earliest reading holding the sensor's highest temperature so far."""
    out = rolling.rolling_max_by(_readings(spark, tables), "sensor_id", ["seq"], "temperature", ["seq", "ts"])
    return out.select("seq", "sensor_id", "max_seq", "max_ts", "max_temperature")


ROLLING_MAX_BY_TEMPERATURE_SQL = """
WITH m AS (SELECT *, max(temperature) OVER (PARTITION BY sensor_id ORDER BY seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mt FROM sensor_readings),
b AS (SELECT m.seq, m.sensor_id, m.mt,
             (SELECT min(r.seq) FROM sensor_readings r WHERE r.sensor_id = m.sensor_id AND r.seq <= m.seq
                AND r.temperature = m.mt) AS bs FROM m)
SELECT b.seq, b.sensor_id, b.bs AS max_seq, r.ts AS max_ts, b.mt AS max_temperature
FROM b LEFT JOIN sensor_readings r ON r.seq = b.bs
"""


def rolling_reduce_sensor(spark: SparkSession, tables: str) -> DataFrame:
    """Per reading, the latest arrival's timestamp and the sensor's true maximum temperature so far."""
    out = rolling.rolling_max(_readings(spark, tables).withColumn("max_temperature", F.col("temperature")),
                              "sensor_id", ["seq"], "max_temperature")
    return out.select("seq", "sensor_id", "ts", "max_temperature")


ROLLING_REDUCE_SENSOR_SQL = """
SELECT seq, sensor_id, ts, max(temperature) OVER (PARTITION BY sensor_id ORDER BY seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_temperature FROM sensor_readings
"""


def _with_temperature(spark: SparkSession, tables: str) -> DataFrame:
    return _readings(spark, tables).where(F.col("temperature").isNotNull())


def sensor_sliding_count_average(spark: SparkSession, tables: str) -> DataFrame:
    """On every second reading of a sensor, the mean temperature of its last ten readings."""
    out = rolling.sliding_count_mean(_with_temperature(spark, tables), "sensor_id", ["seq"], "temperature",
                                     10, 2, out="avg_temperature")
    return out.select("sensor_id", "seq", "r", "avg_temperature")


SENSOR_SLIDING_COUNT_AVERAGE_SQL = """
SELECT sensor_id, seq, r, avg_temperature FROM (
  SELECT sensor_id, seq, row_number() OVER w AS r,
         avg(temperature) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS avg_temperature
  FROM sensor_readings WHERE temperature IS NOT NULL WINDOW w AS (PARTITION BY sensor_id ORDER BY seq))
WHERE r % 2 = 0
"""


def sensor_tumbling_count_average(spark: SparkSession, tables: str) -> DataFrame:
    """Mean temperature of each sensor's consecutive complete groups of ten readings."""
    grouped = rolling.count_groups(_with_temperature(spark, tables), "sensor_id", ["seq"], 10)
    return (grouped.groupBy("sensor_id", "group_no")
            .agg(F.count(F.lit(1)).alias("__n"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                 F.avg("temperature").alias("avg_temperature"))
            .where(F.col("__n") == 10)
            .select("sensor_id", "group_no", "first_seq", "last_seq", "avg_temperature"))


SENSOR_TUMBLING_COUNT_AVERAGE_SQL = """
SELECT sensor_id, g + 1 AS group_no, min(seq) AS first_seq, max(seq) AS last_seq, avg(temperature) AS avg_temperature
FROM (SELECT sensor_id, seq, temperature, (row_number() OVER (PARTITION BY sensor_id ORDER BY seq) - 1) // 10 AS g
      FROM sensor_readings WHERE temperature IS NOT NULL)
GROUP BY sensor_id, g HAVING count(*) = 10
"""


WINDOW_SUMMARY_SCHEMA = ("sensor_id string, window_start long, window_end long, readings long, "
                         "min_temperature double, max_temperature double, mean_temperature double")


def summarize_window(pdf: pd.DataFrame) -> dict:
    """An example window function: count and temperature range of one sensor window's readings."""
    temps = pdf["temperature"].to_numpy(dtype=float)
    temps = temps[~np.isnan(temps)]
    return {"sensor_id": pdf["sensor_id"].iat[0], "window_start": int(pdf["window_start"].iat[0]),
            "window_end": int(pdf["window_end"].iat[0]), "readings": len(pdf),
            "min_temperature": float(temps.min()) if len(temps) else None,
            "max_temperature": float(temps.max()) if len(temps) else None,
            "mean_temperature": float(temps.mean()) if len(temps) else None}


def sensor_window_apply(spark: SparkSession, tables: str, fn=summarize_window,
                        schema: str = WINDOW_SUMMARY_SCHEMA) -> DataFrame:
    """Apply ``fn`` to all readings of each sensor and 15-second window at once."""
    return windows.window_apply(_readings(spark, tables), "sensor_id", "ts", 15_000, fn, schema)


SENSOR_WINDOW_APPLY_SQL = """
SELECT sensor_id, ts - ts % 15000 AS window_start, ts - ts % 15000 + 15000 AS window_end, count(*) AS readings,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature) AS mean_temperature
FROM sensor_readings WHERE sensor_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2, 3
"""


def nested_sensor_records(spark: SparkSession, tables: str) -> DataFrame:
    """Each reading wrapped as one record, beside its sensor id for keying on the nested field."""
    return transforms.nest_record(_readings(spark, tables), ["seq", "sensor_id", "ts", "temperature"],
                                  "reading", "sensor_id")


def _messages(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(prepare(spark), tables, "sensor_messages")


def processing_time_sensor_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Records per sensor key in 15-second windows of broker time."""
    msgs = _messages(spark, tables).withColumnRenamed("msg_key", "sensor_id")
    return windows.processing_time_counts(msgs, "sensor_id", "publish_ts", 15_000)


PROCESSING_TIME_SENSOR_COUNTS_SQL = """
SELECT msg_key AS sensor_id, time_bucket(INTERVAL 15 SECOND, publish_ts::TIMESTAMP) AS window_start,
       time_bucket(INTERVAL 15 SECOND, publish_ts::TIMESTAMP) + INTERVAL 15 SECOND AS window_end, count(*) AS cnt
FROM sensor_messages WHERE msg_key IS NOT NULL GROUP BY 1, 2, 3
"""


def processing_time_timer_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Record arrivals, and per key and fire time (broker time + 10 s) the key's records by then."""
    msgs = _messages(spark, tables).withColumnRenamed("msg_key", "sensor_id")
    out = timers.processing_time_totals(msgs, "sensor_id", "publish_ts", 10_000, ["topic_partition", "msg_offset"])
    return out.select("kind", "sensor_id", "at_time", "total")


PROCESSING_TIME_TIMER_TOTALS_SQL = """
WITH m AS (SELECT msg_key AS k, publish_ts::TIMESTAMP AS t FROM sensor_messages WHERE msg_key IS NOT NULL),
f AS (SELECT DISTINCT k, t + INTERVAL 10 SECOND AS ft FROM m)
SELECT 'arrival' AS kind, k AS sensor_id, t AS at_time, CAST(NULL AS BIGINT) AS total FROM m
UNION ALL
SELECT 'timer', f.k, f.ft, (SELECT count(*) FROM m WHERE m.k = f.k AND m.t <= f.ft) FROM f
"""


def sensor_topic_rolling_max(spark: SparkSession, tables: str, rejects: str | None = None) -> DataFrame:
    """Decode and parse the sensor topic, then each sensor's running maximum temperature per record.

    Records whose value does not parse are written to ``rejects`` or a folder of the run.
    """
    parsed = parse_sensor_records(_messages(spark, tables))
    rejects = rejects or f"{run_folder(spark, 'sensor_topic_rolling_max')}/rejects"
    parsed.rejected.write.mode("append").parquet(rejects)
    valid = parsed.valid.withColumn("__at", F.unix_micros("publish_ts"))
    out = rolling.rolling_max(valid.withColumn("max_temperature", F.col("temperature")), "sensor_id",
                              ["__at", "topic_partition", "msg_offset"], "max_temperature")
    return out.select("topic_partition", "msg_offset", "sensor_id", "ts", "max_temperature")
