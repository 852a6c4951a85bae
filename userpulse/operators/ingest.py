"""Ingestion: raw lines and raw events into typed rows, with a quarantine for what fails.

Parsing takes built-in column expressions only, so it never leaves the JVM, and each field of a row
is parsed once. Every parse step returns the typed columns together
with a ``reason`` column that is null for good records; ``*_rows`` and ``*_rejects`` split on it,
so the good table and the quarantine always partition the input exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from userpulse.functions.parsing import (
    epoch_seconds_to_timestamp,
    has_field,
    nth_field,
    strict_integer,
    strict_log_time,
)
from userpulse.session import spread

# A stored behaviour message is named by its topic partition and offset; stored copies of one
# message share this key and are identical.
FEED_KEY = ["kafka_partition", "msg_offset"]

BEHAVIOR_COLUMNS = ["user_id", "item_id", "category_id", "behavior", "event_time"]
REQUEST_COLUMNS = ["ip", "user_id", "event_time", "method", "url"]



def _parsed_once(rows: DataFrame, fields: Column) -> DataFrame:
    """Add the columns of the struct ``fields`` to ``rows``, each computed once for a row.

    Spark moves later filters down to the scan. Above a plain projection, each of them would parse the
    text again wherever it names a field.
    """
    return rows.select("*", F.inline(F.array(fields)))


# ---------------------------------------------------------------------------------------------
# Behaviour messages: "userId,itemId,categoryId,behavior,epochSeconds", no header or quoting.


def parse_behavior(messages: DataFrame, value_col: str = "value", with_reason: bool = True) -> DataFrame:
    """Add the typed behaviour fields and ``reason`` to each message.

    ``reason`` is the first that applies: ``null_value``, ``too_few_fields`` (fewer than 5
    comma-separated fields, not counting empty ones at the end) or ``bad_integer`` (field 0, 1, 2 or 4 is not an integer of its
    type, or the epoch seconds leave the timestamp range). Extra fields are ignored; the
    behaviour text is kept verbatim. A message is valid exactly when all five typed fields are
    non-null, which is the cheaper test when ``reason`` is not needed.
    """
    value = F.col(value_col)
    texts = F.struct(*(nth_field(value, ",", i).alias(f"_text{i}") for i in range(5)))
    fields = F.struct(
        strict_integer(F.col("_text0")).alias("user_id"),
        strict_integer(F.col("_text1")).alias("item_id"),
        strict_integer(F.col("_text2"), "int").alias("category_id"),
        F.col("_text3").alias("behavior"),
        epoch_seconds_to_timestamp(strict_integer(F.col("_text4"))).alias("event_time"),
    )
    typed = _parsed_once(_parsed_once(messages, texts), fields).drop(*(f"_text{i}" for i in range(5)))
    reason = (
        F.when(value.isNull(), F.lit("null_value"))
        .when(~has_field(F.rtrim(value, F.lit(",")), ",", 4), F.lit("too_few_fields"))
        .when(
            F.col("user_id").isNull()
            | F.col("item_id").isNull()
            | F.col("category_id").isNull()
            | F.col("event_time").isNull(),
            F.lit("bad_integer"),
        )
    )
    if not with_reason:
        return typed
    return typed.withColumn("reason", reason)


def behavior_rows(
    feed: DataFrame, where: Column | None = None, columns: list[str] | None = None, repeats: bool = False
) -> DataFrame:
    """Typed behaviour rows, one per distinct message, malformed messages left out.

    ``where`` filters the valid rows and ``columns`` (default: all typed columns) picks what to
    keep besides the message key; raw columns of ``feed`` such as ``msg_time`` may be kept too.
    Stored copies of a message are identical in every column, so deduplicating on the key
    together with the kept columns is exact; filtering and projecting first means the
    deduplication shuffle carries only the rows and columns a job needs, and keeping every
    column in the grouping key lets Spark use a hash aggregate. Copies are rare, so nothing is combined
    before that shuffle, and its tasks stay small on large inputs. With ``repeats`` the copies stay, which
    saves that shuffle where they change no result.
    """
    parsed = parse_behavior(feed, with_reason=False)
    valid = parsed.where(
        F.col("user_id").isNotNull()
        & F.col("item_id").isNotNull()
        & F.col("category_id").isNotNull()
        & F.col("behavior").isNotNull()
        & F.col("event_time").isNotNull()
    )
    if where is not None:
        valid = valid.where(where)
    kept = valid.select(*FEED_KEY, *(columns or BEHAVIOR_COLUMNS))
    return kept if repeats else spread(kept, *FEED_KEY).distinct()


def behavior_rejects(feed: DataFrame) -> DataFrame:
    """Quarantine: one row per distinct malformed message, value unchanged, with its reason."""
    parsed = parse_behavior(feed.select(*FEED_KEY, "value"))
    return parsed.where(F.col("reason").isNotNull()).select(*FEED_KEY, "value", "reason").distinct()


# ---------------------------------------------------------------------------------------------
# Access-log lines: "ip user - dd/MM/yyyy:HH:mm:ss +0000 METHOD url", single spaces.


def parse_request(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the typed request fields and ``reason`` to each line.

    Fields by position after splitting on every single space: 0 ip, 1 user, 3 time, 5 method,
    6 url, all verbatim; the zone (4) and field 2 are ignored, as are extra fields. ``reason`` is
    ``too_few_fields`` below 7 fields, else ``bad_time`` unless field 3 is a real
    ``dd/MM/yyyy:HH:mm:ss`` time, read as UTC.
    """
    line = F.col(line_col)
    texts = F.struct(*(nth_field(line, " ", i).alias(f"_text{i}") for i in (0, 1, 3, 5, 6)))
    fields = F.struct(
        F.col("_text0").alias("ip"),
        F.col("_text1").alias("user_id"),
        strict_log_time(F.col("_text3")).alias("event_time"),
        F.col("_text5").alias("method"),
        F.col("_text6").alias("url"),
    )
    typed = _parsed_once(_parsed_once(lines, texts), fields).drop(*(f"_text{i}" for i in (0, 1, 3, 5, 6)))
    reason = (
        F.when(line.isNull() | ~has_field(line, " ", 6), F.lit("too_few_fields"))
        .when(F.col("event_time").isNull(), F.lit("bad_time"))
    )
    return typed.withColumn("reason", reason)


def request_rows(access_log: DataFrame) -> DataFrame:
    """Typed request rows, one per line_id; a line shipped twice gives two rows."""
    parsed = parse_request(access_log.select("line_id", "line"))
    return parsed.where(F.col("reason").isNull()).select("line_id", *REQUEST_COLUMNS)


def request_rows_with_file(access_log: DataFrame) -> DataFrame:
    """As ``request_rows``, keeping the source file each line came from."""
    parsed = parse_request(access_log.select("line_id", "source_file", "line"))
    return parsed.where(F.col("reason").isNull()).select("line_id", "source_file", *REQUEST_COLUMNS)


def request_rejects(access_log: DataFrame) -> DataFrame:
    """Quarantine: one row per malformed line with its file, the line unchanged and the reason."""
    parsed = parse_request(access_log.select("line_id", "source_file", "line"))
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "source_file", "line", "reason")


# ---------------------------------------------------------------------------------------------
# Typed event tables (logins, orders): deduplicate by event id, require the key and the time.


def _event_reason(key_col: str) -> F.Column:
    return (
        F.when(F.col(key_col).isNull(), F.lit(f"null_{key_col}"))
        .when(F.col("event_time").isNull(), F.lit("null_event_time"))
        .when(epoch_seconds_to_timestamp(F.col("event_time")).isNull(), F.lit("bad_event_time"))
    )


def clean_events(events: DataFrame, id_col: str, key_col: str, columns: list[str]) -> DataFrame:
    """One row per distinct ``id_col`` with ``key_col`` present and an ``event_time`` that is an
    instant Spark can represent.

    Copies of one event are identical in every column, so a distinct over the id and the kept
    columns is exactly one row per id (and runs as a hash aggregate). The epoch seconds become a
    UTC instant; all other columns are kept verbatim.
    """
    deduped = events.select(id_col, *columns).distinct()
    timed = deduped.withColumn("event_time", epoch_seconds_to_timestamp(F.col("event_time")))
    return timed.where(F.col(key_col).isNotNull() & F.col("event_time").isNotNull())


def event_rejects(events: DataFrame, id_col: str, key_col: str, columns: list[str]) -> DataFrame:
    """Quarantine: one row per distinct event lacking ``key_col`` or a possible ``event_time``,
    unchanged."""
    deduped = events.select(id_col, *columns).distinct()
    return deduped.withColumn("reason", _event_reason(key_col)).where(F.col("reason").isNotNull())


LOGIN_COLUMNS = ["user_id", "ip", "event_type", "event_time"]
ORDER_COLUMNS = ["order_id", "event_type", "event_time"]


def clean_logins(login_events: DataFrame) -> DataFrame:
    """Typed login events: login_id, user_id, ip, event_type (verbatim), event_time."""
    return clean_events(login_events, "login_id", "user_id", LOGIN_COLUMNS)


def login_rejects(login_events: DataFrame) -> DataFrame:
    return event_rejects(login_events, "login_id", "user_id", LOGIN_COLUMNS)


def clean_orders(order_events: DataFrame) -> DataFrame:
    """Typed order events: order_event_id, order_id, event_type (verbatim), event_time."""
    return clean_events(order_events, "order_event_id", "order_id", ORDER_COLUMNS)


def order_rejects(order_events: DataFrame) -> DataFrame:
    return event_rejects(order_events, "order_event_id", "order_id", ORDER_COLUMNS)
