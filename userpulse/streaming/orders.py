"""Continuous 15-minute payment timeout detection with successes and timeouts in two sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from userpulse.functions.parsing import epoch_seconds_to_timestamp
from userpulse.streaming import sequences
from userpulse.streaming.common import write_batch

OUTCOME_OUTPUT = T.StructType([
    T.StructField("create_event_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("create_time", T.TimestampType()),
    T.StructField("pay_event_id", T.LongType()),
    T.StructField("pay_time", T.TimestampType()),
])


def clean_order_stream(raw: DataFrame) -> DataFrame:
    """Raw order events (epoch seconds) as clean typed events; events without an order or a
    time are left out. Repeated deliveries are removed by the detector's state."""
    return raw.select(
        "order_event_id", "order_id", "event_type", epoch_seconds_to_timestamp(F.col("event_time")).alias("event_time")
    ).where(F.col("order_id").isNotNull() & F.col("event_time").isNotNull())


def start_payment_outcomes(
    raw: DataFrame,
    success_path: str,
    timeout_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Route each micro-batch's outcomes: successes below ``success_path``, timeouts below
    ``timeout_path``. A timeout is written only once its deadline has passed in event time."""
    outcomes = sequences.payment_outcomes_stream(clean_order_stream(raw))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(batch.where(F.col("outcome") == "success"), success_path, batch_id)
            write_batch(batch.where(F.col("outcome") == "timeout"), timeout_path, batch_id)
        finally:
            batch.unpersist()

    writer = (
        outcomes.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(each_batch)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
