"""Topic input: Kafka options, record decoding, and parsing sensor values.

A topic's records arrive as ``(topic_partition, msg_offset, msg_key,
msg_value, publish_ts)``. ``kafka_stream`` maps Spark's Kafka source to that
shape; a table or file stream with the same columns can stand in for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.landing import Parsed, sensor_fields, sensor_reason

RECORD_COLUMNS = ["topic_partition", "msg_offset", "msg_key", "msg_value", "publish_ts"]


def kafka_options(servers: str, topics: str, group: str | None = None,
                  starting: str = "earliest") -> dict[str, str]:
    """Source options for ``readStream.format('kafka')``: brokers, topics and where to start."""
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topics, "startingOffsets": starting,
            "failOnDataLoss": "true"}
    if group:
        opts["kafka.group.id"] = group
    return opts


def decode_records(raw: DataFrame) -> DataFrame:
    """Kafka source rows (binary key and value) as text records in the topic shape."""
    return raw.select(F.col("partition").cast("int").alias("topic_partition"),
                      F.col("offset").cast("long").alias("msg_offset"),
                      F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("msg_value"),
                      F.col("timestamp").alias("publish_ts"))


def kafka_stream(spark: SparkSession, servers: str, topics: str, group: str | None = None,
                 starting: str = "earliest") -> DataFrame:
    """The topic as a stream of text records. Needs the Spark Kafka connector on the classpath."""
    reader = spark.readStream.format("kafka")
    for k, v in kafka_options(servers, topics, group, starting).items():
        reader = reader.option(k, v)
    return decode_records(reader.load())


def parse_sensor_records(records: DataFrame) -> Parsed:
    """Parse each record's value as a sensor line; ``rejected`` keeps records that fail, with a reason."""
    f = sensor_fields("msg_value")
    parsed = records.select(*RECORD_COLUMNS, *[c.alias(n) for n, c in f.items()])
    tagged = parsed.withColumn("reason", sensor_reason())
    valid = tagged.where(F.col("reason").isNull()).select(
        "topic_partition", "msg_offset", "publish_ts", "sensor_id", "ts", "temperature")
    return Parsed(valid, tagged.where(F.col("reason").isNotNull()).select(*RECORD_COLUMNS, "reason"))
