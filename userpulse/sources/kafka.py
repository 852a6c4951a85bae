"""Kafka topics as behaviour-feed streams, and bulk publishing of lines to a topic.

Both need the ``spark-sql-kafka`` connector on the cluster's classpath. The reader returns the
same columns as the stored ``behavior_feed`` table, so the jobs run unchanged on a live topic or
on a stored copy of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of a behaviour feed, whether read live or from storage.
FEED_COLUMNS = ["kafka_partition", "msg_offset", "msg_time", "topic", "value"]


def kafka_to_feed(raw: DataFrame) -> DataFrame:
    """Map the Kafka source's columns onto the behaviour-feed columns; values are UTF-8 text."""
    return raw.select(
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("bigint").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
        F.col("topic"),
        F.col("value").cast("string").alias("value"),
    )


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = "user-behavior",
    starting_offsets: str = "latest",
    streaming: bool = True,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to ``topic``; a new consumer starts at ``starting_offsets`` ('latest' or 'earliest')."""
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return kafka_to_feed(reader.load())


def distinct_values(feed: DataFrame) -> DataFrame:
    """One value per distinct stored message with a non-null value, text unchanged.

    Stored copies of a message are identical, so the distinct runs over (partition, offset,
    value) as a hash aggregate."""
    return (
        feed.where(F.col("value").isNotNull())
        .select("kafka_partition", "msg_offset", "value")
        .distinct()
        .select("value")
    )


def publish_values(
    values: DataFrame,
    bootstrap_servers: str,
    topic: str,
    value_col: str | Column = "value",
    options: dict[str, str] | None = None,
) -> None:
    """Write each row's value as one unkeyed string message to ``topic``.

    Every executor writes its own partitions, so the publish scales out with the data; message
    order across target partitions is not kept.
    """
    writer = (
        values.select(F.col(value_col) if isinstance(value_col, str) else value_col)
        .toDF("value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
    )
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()
