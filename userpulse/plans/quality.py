"""Feed monitoring: disorder in the delivery order, and one overview of input quality.

Lateness is measured against delivery order, which is what a streaming job sees: an access-log
line is late when its time is more than the disorder tolerance behind the latest time already
written to its file; a behaviour message is out of order when its time runs backwards within its
topic partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userpulse.functions.timeutil import micros_between, whole_seconds_between
from userpulse.operators import ingest
from userpulse.operators.disorder import high_water
from userpulse.plans import feeds
from userpulse.plans.leaderboards import URL_LATENESS_MICROS, requests_with_high_water
from userpulse.functions.parsing import epoch_seconds_to_timestamp
from userpulse.sources.tables import read_table


def _late_rows(rows: DataFrame, keys: list[str], tolerance_micros: int) -> DataFrame:
    behind = micros_between(F.unix_micros("event_time"), F.unix_micros("high_time"))
    late = rows.where(F.col("high_time").isNotNull() & (behind > tolerance_micros))
    return late.select(
        *keys,
        "event_time",
        "high_time",
        whole_seconds_between(F.col("event_time"), F.col("high_time")).alias("lag_seconds"),
    )


def late_lines(spark: SparkSession, tables_dir: str, tolerance_micros: int = URL_LATENESS_MICROS) -> DataFrame:
    """Parsed access-log lines more than ``tolerance_micros`` behind their file's high-water time."""
    return _late_rows(requests_with_high_water(spark, tables_dir), ["line_id", "source_file"], tolerance_micros)


def late_access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access-log lines more than 10 s behind the latest time already written to their file."""
    return late_lines(spark, tables_dir)


def late_behavior_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Behaviour messages whose event time runs backwards within their topic partition."""
    rows = feeds.behavior(spark, tables_dir, columns=["event_time"])
    marked = high_water(rows, ["kafka_partition"], "msg_offset", "event_time")
    return _late_rows(marked, ["kafka_partition", "msg_offset"], 0)


def _measures(source: str, aggregated: DataFrame, names: list[str]) -> DataFrame:
    pairs = [F.struct(F.lit(n).alias("measure"), F.col(n).cast("bigint").alias("value")) for n in names]
    return aggregated.select(F.lit(source).alias("source"), F.explode(F.array(*pairs)).alias("m")).select(
        "source", "m.measure", "m.value"
    )


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def input_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeats, rejects and lateness of the four raw inputs: one row per (source, measure).

    Each table is scanned for its counts in one aggregation after a single deduplication
    shuffle (copies of a message or event are identical, so they group together); lateness
    counts come from the disorder jobs. All 13 rows are always present.
    """
    feed = read_table(spark, tables_dir, "behavior_feed", ["kafka_partition", "msg_offset", "value"])
    messages = feed.groupBy(*ingest.FEED_KEY, "value").agg(F.count(F.lit(1)).alias("copies"))
    feed_counts = ingest.parse_behavior(messages).agg(
        F.sum("copies").alias("stored_rows"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )

    log = read_table(spark, tables_dir, "access_log", ["line_id", "line"])
    log_counts = ingest.parse_request(log).agg(
        F.count(F.lit(1)).alias("stored_rows"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )

    def event_counts(name: str, id_col: str, key_col: str) -> DataFrame:
        events = read_table(spark, tables_dir, name, [id_col, key_col, "event_time"])
        distinct = events.groupBy(id_col, key_col, "event_time").agg(F.count(F.lit(1)).alias("copies"))
        missing = F.col(key_col).isNull() | epoch_seconds_to_timestamp(F.col("event_time")).isNull()
        return distinct.agg(
            F.sum("copies").alias("stored_rows"),
            F.count(F.lit(1)).alias("events"),
            F.count_if(missing).alias("rejected"),
        )

    parts = [
        _measures("behavior_feed", feed_counts, ["stored_rows", "messages", "rejected"]),
        _measures("behavior_feed", _count(late_behavior_messages(spark, tables_dir), "out_of_order"), ["out_of_order"]),
        _measures("access_log", log_counts, ["stored_rows", "rejected"]),
        _measures("access_log", _count(late_access_lines(spark, tables_dir), "late"), ["late"]),
        _measures("login_events", event_counts("login_events", "login_id", "user_id"), ["stored_rows", "events", "rejected"]),
        _measures(
            "order_events", event_counts("order_events", "order_event_id", "order_id"), ["stored_rows", "events", "rejected"]
        ),
    ]
    summary = reduce(DataFrame.unionByName, parts)
    return summary.select("source", "measure", F.coalesce("value", F.lit(0)).alias("value"))


# ---------------------------------------------------------------------------------------------
# The same results in plain SQL.

LATE_ACCESS_LINES_SQL = feeds.LOG_CTE + """,
marked AS (
  SELECT *, max(event_time) OVER (PARTITION BY source_file ORDER BY line_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_time
  FROM parsed_log
)
SELECT line_id, source_file, event_time, high_time,
       (epoch_us(high_time) - epoch_us(event_time)) // 1000000 AS lag_seconds
FROM marked WHERE epoch_us(event_time) < epoch_us(high_time) - 10000000
"""

LATE_BEHAVIOR_MESSAGES_SQL = feeds.FEED_CTE + """,
marked AS (
  SELECT *, max(event_time) OVER (PARTITION BY kafka_partition ORDER BY msg_offset
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_time
  FROM parsed_feed
)
SELECT kafka_partition, msg_offset, event_time, high_time,
       (epoch_us(high_time) - epoch_us(event_time)) // 1000000 AS lag_seconds
FROM marked WHERE event_time < high_time
"""

INPUT_QUALITY_SUMMARY_SQL = """
WITH fb AS ({feed_rejects}), la AS ({log_rejects}), lb AS ({late_feed}), ll AS ({late_log})
SELECT 'behavior_feed' AS source, 'stored_rows' AS measure, (SELECT count(*) FROM behavior_feed) AS value
UNION ALL SELECT 'behavior_feed', 'messages',
  (SELECT count(*) FROM (SELECT DISTINCT kafka_partition, msg_offset FROM behavior_feed))
UNION ALL SELECT 'behavior_feed', 'rejected', (SELECT count(*) FROM fb)
UNION ALL SELECT 'behavior_feed', 'out_of_order', (SELECT count(*) FROM lb)
UNION ALL SELECT 'access_log', 'stored_rows', (SELECT count(*) FROM access_log)
UNION ALL SELECT 'access_log', 'rejected', (SELECT count(*) FROM la)
UNION ALL SELECT 'access_log', 'late', (SELECT count(*) FROM ll)
UNION ALL SELECT 'login_events', 'stored_rows', (SELECT count(*) FROM login_events)
UNION ALL SELECT 'login_events', 'events', (SELECT count(DISTINCT login_id) FROM login_events)
UNION ALL SELECT 'login_events', 'rejected',
  (SELECT count(DISTINCT login_id) FROM login_events WHERE user_id IS NULL OR event_time IS NULL)
UNION ALL SELECT 'order_events', 'stored_rows', (SELECT count(*) FROM order_events)
UNION ALL SELECT 'order_events', 'events', (SELECT count(DISTINCT order_event_id) FROM order_events)
UNION ALL SELECT 'order_events', 'rejected',
  (SELECT count(DISTINCT order_event_id) FROM order_events WHERE order_id IS NULL OR event_time IS NULL)
""".format(
    feed_rejects=feeds.BEHAVIOR_FEED_REJECTS_SQL,
    log_rejects=feeds.ACCESS_LOG_REJECTS_SQL,
    late_feed=LATE_BEHAVIOR_MESSAGES_SQL,
    late_log=LATE_ACCESS_LINES_SQL,
)
