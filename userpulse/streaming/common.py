"""Shared pieces of the continuous jobs: watermark-safe filters and idempotent batch sinks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The largest instant Spark can represent, in microseconds; no event time is ever after it.
_END_OF_TIME_US = 9_223_372_036_854_775_807


def after_watermark(predicate: Column, time_col: str) -> Column:
    """``predicate``, written so that the optimizer keeps it above the event-time watermark.

    Spark pushes filters that do not mention the event-time column below ``withWatermark``; then
    only the kept rows would advance the watermark, and windows and deadlines would stall while
    other rows keep arriving. A disjunct on the time column that can never hold pins the filter
    in place without changing which rows pass.
    """
    return predicate | (F.col(time_col) > F.timestamp_micros(F.lit(_END_OF_TIME_US)))


# State lies in RocksDB on local disks, in a bounded share of each executor's memory. Each micro-batch saves
# it as a snapshot: from a log of changes, whoever reads the state would have to apply them all again.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "1000",
}


@contextmanager
def disk_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on disk, whatever the session says: by default it fills
    the executors' heaps. A query takes its settings when it starts, so the session gets its own back."""
    before = {name: spark.conf.get(name, None) for name in DISK_STATE}
    for name, value in DISK_STATE.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def write_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows below ``path`` in their own folder, replacing it if the batch
    is replayed after a failure, so each batch lands exactly once."""
    batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jvm_path)


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows written by ``write_batch`` below ``path``, without the batch folder column."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    full = StructType(list(schema.fields))
    full.add("batch_id", "long")
    return spark.read.schema(full).parquet(path).drop("batch_id")


def landed_before(spark: SparkSession, path: str, schema: StructType, batch_id: int) -> DataFrame:
    """Rows that micro-batches before ``batch_id`` wrote below ``path``. A replayed batch does not
    see its own earlier output."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    full = StructType([*schema.fields]).add("batch_id", "long")
    return spark.read.schema(full).parquet(path).where(F.col("batch_id") < batch_id).drop("batch_id")


def to_console(rows: DataFrame, checkpoint_path: str, output_mode: str = "append", trigger: dict | None = None):
    """Print every result row of a stream as it is emitted (the console sink), untruncated."""
    writer = (
        rows.writeStream.format("console")
        .outputMode(output_mode)
        .option("truncate", "false")
        .option("checkpointLocation", checkpoint_path)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
