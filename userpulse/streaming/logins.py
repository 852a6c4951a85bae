"""Continuous login-failure detectors over a login event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from userpulse.functions.parsing import epoch_seconds_to_timestamp
from userpulse.streaming import sequences
from userpulse.streaming.common import write_batch

ALERT_OUTPUT = T.StructType([
    T.StructField("login_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("ip", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
])

PAIR_OUTPUT = T.StructType([
    T.StructField("first_login_id", T.LongType()),
    T.StructField("next_login_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("ip", T.StringType()),
    T.StructField("event_type", T.StringType()),
])


def clean_login_stream(raw: DataFrame) -> DataFrame:
    """Raw login events (epoch seconds) as clean typed events; events without a user or a time
    are left out. Repeated deliveries of one login_id are removed by the detectors' state."""
    return raw.select(
        "login_id", "user_id", "ip", "event_type", epoch_seconds_to_timestamp(F.col("event_time")).alias("event_time")
    ).where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())


def _start(rows: DataFrame, output_path: str, checkpoint_path: str, trigger: dict | None) -> StreamingQuery:
    writer = (
        rows.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(lambda batch, batch_id: write_batch(batch, output_path, batch_id))
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_burst_alerts(
    raw: DataFrame, output_path: str, checkpoint_path: str, trigger: dict | None = None
) -> StreamingQuery:
    """Write burst alerts below ``output_path`` as each burst is flushed."""
    return _start(sequences.burst_alerts_stream(clean_login_stream(raw)), output_path, checkpoint_path, trigger)


def start_failure_pairs(
    raw: DataFrame, output_path: str, checkpoint_path: str, trigger: dict | None = None
) -> StreamingQuery:
    """Write back-to-back failure pairs below ``output_path`` as each pair becomes final."""
    return _start(sequences.consecutive_failures_stream(clean_login_stream(raw)), output_path, checkpoint_path, trigger)
