"""Sources and sinks that need no broker: Kafka column mapping, value selection, console."""

import tempfile
from datetime import datetime

from userpulse.sources.kafka import distinct_values, kafka_to_feed
from userpulse.streaming.common import to_console


def test_kafka_records_map_to_feed_columns(spark):
    # Rows shaped like the Kafka source's output (binary key and value); made up for the test.
    raw = spark.createDataFrame(
        [(None, bytearray(b"1,10,100,pv,1511658000"), "user-behavior", 3, 42, datetime(2023, 3, 6), 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    feed = kafka_to_feed(raw)
    assert feed.columns == ["kafka_partition", "msg_offset", "msg_time", "topic", "value"]
    row = feed.first()
    assert (row.kafka_partition, row.msg_offset, row.value) == (3, 42, "1,10,100,pv,1511658000")


def test_published_values_are_distinct_messages_verbatim(spark):
    rows = [(0, 1, "a,b"), (0, 1, "a,b"), (0, 2, "a,b"), (1, 1, " x "), (1, 2, None)]
    feed = spark.createDataFrame(rows, "kafka_partition int, msg_offset long, value string")
    assert sorted(r.value for r in distinct_values(feed).collect()) == [" x ", "a,b", "a,b"]


def test_console_sink_prints_a_stream(spark):
    folder = tempfile.mkdtemp(prefix="userpulse-console-")
    spark.createDataFrame([(1, "x")], "id long, v string").write.parquet(f"{folder}/in")
    stream = spark.readStream.schema("id long, v string").parquet(f"{folder}/in")
    query = to_console(stream, f"{folder}/cp")
    try:
        query.processAllAvailable()
        assert query.lastProgress["numInputRows"] == 1
    finally:
        query.stop()
