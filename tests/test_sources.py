"""Topic records and real text files as inputs."""

import datetime
import os

from tidewater.sources.kafka import decode_records, kafka_options, parse_sensor_records
from tidewater.streaming.live import streaming_word_count


def test_topic_options():
    assert kafka_options("a:1,b:2", "sensor", group="g") == {
        "kafka.bootstrap.servers": "a:1,b:2", "subscribe": "sensor", "startingOffsets": "earliest",
        "failOnDataLoss": "true", "kafka.group.id": "g"}


def test_topic_records_are_decoded_and_parsed(spark):
    at = datetime.datetime(2024, 3, 1)
    raw = spark.createDataFrame(
        [(b"7", b'"7",100,21.5', 0, 4, at), (None, b"no reading", 1, 5, at)],
        "key binary, value binary, partition int, offset long, timestamp timestamp")
    records = decode_records(raw)
    assert [(r.topic_partition, r.msg_offset, r.msg_key, r.msg_value) for r in records.orderBy("msg_offset").collect()] == [
        (0, 4, "7", '"7",100,21.5'), (1, 5, None, "no reading")]
    parsed = parse_sensor_records(records)
    assert [(r.sensor_id, r.ts, r.temperature) for r in parsed.valid.collect()] == [('"7"', 100, 21.5)]
    assert [r.msg_offset for r in parsed.rejected.collect()] == [5]
