"""Ingestion jobs: typed tables and quarantines for the four raw inputs.

Each job is ``job(spark, tables_dir) -> DataFrame`` over the raw Parquet tables in
``tables_dir``. The ``*_SQL`` constants state the same results in plain SQL over the raw tables
(registered as views under their table names); the tests run them on DuckDB as an independent
check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from userpulse.operators import ingest
from userpulse.sources.files import read_lines
from userpulse.sources.kafka import distinct_values, publish_values
from userpulse.sources.tables import read_table


def _feed(spark: SparkSession, tables_dir: str, with_arrival: bool = False) -> DataFrame:
    arrival = ["msg_time"] if with_arrival else []
    return read_table(spark, tables_dir, "behavior_feed", ["kafka_partition", "msg_offset", *arrival, "value"])


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "access_log", ["line_id", "source_file", "line"])


def _logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "login_events", ["login_id", *ingest.LOGIN_COLUMNS])


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_events", ["order_event_id", *ingest.ORDER_COLUMNS])


def behavior(
    spark: SparkSession,
    tables_dir: str,
    where: Column | None = None,
    columns: list[str] | None = None,
    repeats: bool = False,
) -> DataFrame:
    """Typed behaviour rows (see ``parse_behavior_feed``), optionally filtered and narrowed to
    ``columns`` before deduplication; the input of the item leaderboards. ``columns`` may name
    the arrival time ``msg_time`` too, and ``repeats`` keeps stored copies."""
    feed = _feed(spark, tables_dir, with_arrival="msg_time" in (columns or []))
    return ingest.behavior_rows(feed, where, columns, repeats)


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed access-log requests (see ``parse_access_log``); the input of the url leaderboards."""
    return ingest.request_rows(_log(spark, tables_dir))


def logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean login events (see ``clean_login_events``); the input of the login detectors."""
    return ingest.clean_logins(_logins(spark, tables_dir))


def orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean order events (see ``clean_order_events``); the input of the order jobs."""
    return ingest.clean_orders(_orders(spark, tables_dir))


def behavior_from_text(spark: SparkSession, path: str) -> DataFrame:
    """Typed behaviour rows from plain CSV text files (one message per line, no header), for
    inputs that never went through the topic. Each line is named by its file and position, so a
    line repeated in the files counts again, as a re-sent message would."""
    lines = read_lines(spark, path).select(
        F.hash(F.input_file_name()).alias("kafka_partition"),
        F.monotonically_increasing_id().alias("msg_offset"),
        F.col("value"),
    )
    return ingest.behavior_rows(lines)


def requests_from_text(spark: SparkSession, path: str) -> DataFrame:
    """Typed access-log requests from plain log files, one request per line."""
    lines = read_lines(spark, path).select(
        F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line")
    )
    return ingest.request_rows(lines)


def behavior_feed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The value of every distinct stored message with a non-null value, malformed or not,
    byte for byte: what a replay publishes to the behaviour topic."""
    return distinct_values(read_table(spark, tables_dir, "behavior_feed", ["kafka_partition", "msg_offset", "value"]))


def publish_behavior_feed(
    spark: SparkSession, tables_dir: str, bootstrap_servers: str, topic: str = "hotitems"
) -> None:
    """Publish every distinct stored message as one unkeyed string message to ``topic``."""
    publish_values(behavior_feed_messages(spark, tables_dir), bootstrap_servers, topic)


def parse_behavior_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Behaviour messages as typed rows, one per distinct message, malformed ones left out."""
    return behavior(spark, tables_dir)


def behavior_feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined behaviour messages with the reason they could not be parsed."""
    return ingest.behavior_rejects(_feed(spark, tables_dir))


def parse_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access-log lines as typed request rows, malformed lines left out."""
    return requests(spark, tables_dir)


def access_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined access-log lines with the reason they could not be parsed."""
    return ingest.request_rejects(_log(spark, tables_dir))


def clean_login_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login events, deduplicated, with user and time present; types kept verbatim."""
    return logins(spark, tables_dir).select("login_id", *ingest.LOGIN_COLUMNS)


def login_event_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login events without a user or a time."""
    return ingest.login_rejects(_logins(spark, tables_dir))


def clean_order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order events, deduplicated, with order and time present; types kept verbatim."""
    return orders(spark, tables_dir).select("order_event_id", *ingest.ORDER_COLUMNS)


def order_event_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order events without an order or a time."""
    return ingest.order_rejects(_orders(spark, tables_dir))


# ---------------------------------------------------------------------------------------------
# The same results in plain SQL. FEED_CTE and LOG_CTE are WITH-clause prefixes shared by the
# queries that read the parsed feed (``parsed_feed``, ``feed_checked``) or the parsed log
# (``parsed_log``, ``log_checked``).

_INT = r"^[\x00-\x20]*[+-]?[0-9]+[\x00-\x20]*$"


def _int_sql(expr: str, dtype: str) -> str:
    return (
        f"CASE WHEN regexp_matches({expr}, '{_INT}') "
        f"THEN TRY_CAST(regexp_extract({expr}, '[+-]?[0-9]+') AS {dtype}) END"
    )


FEED_CTE = f"""
WITH feed_msgs AS (
  SELECT kafka_partition, msg_offset, any_value(value) AS value
  FROM behavior_feed GROUP BY kafka_partition, msg_offset
),
feed_fields AS (
  SELECT kafka_partition, msg_offset, value, string_split(value, ',') AS f FROM feed_msgs
),
feed_typed AS (
  SELECT kafka_partition, msg_offset, value, f,
    {_int_sql('f[1]', 'BIGINT')} AS user_id,
    {_int_sql('f[2]', 'BIGINT')} AS item_id,
    {_int_sql('f[3]', 'INTEGER')} AS category_id,
    f[4] AS behavior,
    {_int_sql('f[5]', 'BIGINT')} AS secs
  FROM feed_fields
),
feed_checked AS (
  SELECT *, CASE
      WHEN value IS NULL THEN 'null_value'
      WHEN len(string_split(rtrim(value, ','), ',')) < 5 THEN 'too_few_fields'
      WHEN user_id IS NULL OR item_id IS NULL OR category_id IS NULL OR secs IS NULL
           OR abs(secs) > 9223372036854 THEN 'bad_integer'
    END AS reason
  FROM feed_typed
),
parsed_feed AS (
  SELECT kafka_partition, msg_offset, user_id, item_id, category_id, behavior,
         make_timestamp(secs * 1000000) AS event_time
  FROM feed_checked WHERE reason IS NULL
)
"""

LOG_CTE = r"""
WITH log_fields AS (
  SELECT line_id, source_file, line, string_split(line, ' ') AS f FROM access_log
),
log_checked AS (
  SELECT *, CASE
      WHEN len(f) < 7 THEN 'too_few_fields'
      WHEN event_time IS NULL THEN 'bad_time'
    END AS reason
  FROM (
    SELECT *, CASE WHEN regexp_matches(f[4], '^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$')
                   THEN try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') END AS event_time
    FROM log_fields
  )
),
parsed_log AS (
  SELECT line_id, source_file, f[1] AS ip, f[2] AS user_id, event_time, f[6] AS method, f[7] AS url
  FROM log_checked WHERE reason IS NULL
)
"""

LOGIN_CTE = """
WITH login_distinct AS (
  SELECT DISTINCT login_id, user_id, ip, event_type, event_time FROM login_events
),
clean_logins AS (
  SELECT login_id, user_id, ip, event_type, make_timestamp(event_time * 1000000) AS event_time
  FROM login_distinct WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
"""

ORDER_CTE = """
WITH order_distinct AS (
  SELECT DISTINCT order_event_id, order_id, event_type, event_time FROM order_events
),
clean_orders AS (
  SELECT order_event_id, order_id, event_type, make_timestamp(event_time * 1000000) AS event_time
  FROM order_distinct WHERE order_id IS NOT NULL AND event_time IS NOT NULL
)
"""

PARSE_BEHAVIOR_FEED_SQL = FEED_CTE + "SELECT * FROM parsed_feed"

BEHAVIOR_FEED_REJECTS_SQL = (
    FEED_CTE + "SELECT kafka_partition, msg_offset, value, reason FROM feed_checked WHERE reason IS NOT NULL"
)

PARSE_ACCESS_LOG_SQL = LOG_CTE + "SELECT line_id, ip, user_id, event_time, method, url FROM parsed_log"

ACCESS_LOG_REJECTS_SQL = (
    LOG_CTE + "SELECT line_id, source_file, line, reason FROM log_checked WHERE reason IS NOT NULL"
)

CLEAN_LOGIN_EVENTS_SQL = LOGIN_CTE + "SELECT * FROM clean_logins"

LOGIN_EVENT_REJECTS_SQL = """
SELECT *, CASE WHEN user_id IS NULL THEN 'null_user_id' ELSE 'null_event_time' END AS reason
FROM (SELECT DISTINCT login_id, user_id, ip, event_type, event_time FROM login_events)
WHERE user_id IS NULL OR event_time IS NULL
"""

CLEAN_ORDER_EVENTS_SQL = ORDER_CTE + "SELECT * FROM clean_orders"

ORDER_EVENT_REJECTS_SQL = """
SELECT *, CASE WHEN order_id IS NULL THEN 'null_order_id' ELSE 'null_event_time' END AS reason
FROM (SELECT DISTINCT order_event_id, order_id, event_type, event_time FROM order_events)
WHERE order_id IS NULL OR event_time IS NULL
"""

BEHAVIOR_FEED_PUBLISH_SQL = """
SELECT value FROM (SELECT DISTINCT kafka_partition, msg_offset, value FROM behavior_feed WHERE value IS NOT NULL)
"""
