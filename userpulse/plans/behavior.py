"""Behaviour aggregates over the typed behaviour rows: per clock hour and per user and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userpulse.functions.timeutil import hour_start, utc_day
from userpulse.plans import feeds

# The standard behaviour values, compared exactly ('PV' or ' pv' are other values).
BEHAVIORS = ["pv", "cart", "fav", "buy"]


def behavior_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and distinct users per UTC clock hour and exact behaviour value."""
    rows = feeds.behavior(spark, tables_dir, columns=["user_id", "behavior", "event_time"])
    return rows.groupBy(hour_start(F.col("event_time")).alias("hour_start"), "behavior").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("user_id").alias("users")
    )


def user_daily_behavior(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and UTC day: views, carts, favourites, purchases and all valid messages."""
    rows = feeds.behavior(spark, tables_dir, columns=["user_id", "behavior", "event_time"])
    return rows.groupBy("user_id", utc_day(F.col("event_time")).alias("day")).agg(
        *[F.count_if(F.col("behavior") == b).alias(b) for b in BEHAVIORS],
        F.count(F.lit(1)).alias("messages"),
    )


# ---------------------------------------------------------------------------------------------
# The same results in plain SQL.

BEHAVIOR_HOURLY_COUNTS_SQL = feeds.FEED_CTE + """
SELECT make_timestamp((epoch_us(event_time) // 3600000000) * 3600000000) AS hour_start, behavior,
       count(*) AS messages, count(DISTINCT user_id) AS users
FROM parsed_feed GROUP BY 1, 2
"""

USER_DAILY_BEHAVIOR_SQL = feeds.FEED_CTE + """
SELECT user_id, CAST(make_timestamp((epoch_us(event_time) // 86400000000) * 86400000000) AS DATE) AS day,
       count(*) FILTER (WHERE behavior = 'pv') AS pv, count(*) FILTER (WHERE behavior = 'cart') AS cart,
       count(*) FILTER (WHERE behavior = 'fav') AS fav, count(*) FILTER (WHERE behavior = 'buy') AS buy,
       count(*) AS messages
FROM parsed_feed GROUP BY 1, 2
"""
