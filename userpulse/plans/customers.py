"""How the shop's users behave: their visits, the steps to a purchase, and who comes back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from userpulse.functions.timeutil import MICROS_PER_SECOND, floor_to, micros_between, utc_day
from userpulse.plans import feeds

# A visit ends when its user is inactive for this long.
INACTIVITY_MICROS = 1_800 * MICROS_PER_SECOND


def sessions(rows: DataFrame, inactivity_micros: int = INACTIVITY_MICROS) -> DataFrame:
    """Visits of each user in typed behaviour rows; see ``user_sessions``.

    Messages of one user in the same interval of ``inactivity_micros`` always share a visit. So they
    are first combined by interval, before the shuffle, and only the intervals are put in order:
    a user with very many messages has no more of those than anyone active as long.
    """
    slots = rows.groupBy("user_id", floor_to(F.col("event_time"), inactivity_micros).alias("slot"), "item_id").agg(
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("behavior") == "pv").alias("views"),
        F.count_if(F.col("behavior") == "buy").alias("buys"),
    )
    spans = slots.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    by_time = Window.partitionBy("user_id").orderBy("slot")
    pause = micros_between(F.unix_micros(F.lag("last").over(by_time)), F.unix_micros("first"))
    begins = F.when(pause.isNull() | (pause >= inactivity_micros), F.col("first"))
    starts = spans.withColumn("_begins", begins).select(
        "user_id", "slot", F.last("_begins", ignorenulls=True).over(by_time).alias("session_start"))
    return slots.join(starts, ["user_id", "slot"]).groupBy("user_id", "session_start").agg(
        F.max("last").alias("session_end"),
        F.sum("messages").alias("messages"),
        F.count_distinct("item_id").alias("items"),
        F.sum("views").alias("views"),
        F.sum("buys").alias("buys"),
    )


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's visits, separated by 30 minutes or more of inactivity, with their length and what
    happened in them."""
    return sessions(feeds.behavior(spark, tables_dir, columns=["user_id", "item_id", "behavior", "event_time"]))


def visitors(views: DataFrame, size_micros: int, slide_micros: int) -> DataFrame:
    """(window_end, visitors, views) per sliding window of ``views`` (user_id, event_time).

    Views are first combined by user and slide step. A user is then counted in those windows of a step
    that don't hold the user's step before, so that every window gets each user once.
    """
    steps = views.groupBy("user_id", floor_to(F.col("event_time"), slide_micros).alias("step")).agg(
        F.count(F.lit(1)).alias("views"))
    step = F.unix_micros("step")
    before = F.unix_micros(F.lag("step").over(Window.partitionBy("user_id").orderBy("step")))
    n = size_micros // slide_micros
    known = F.greatest(F.lit(0), n - micros_between(before, step) / slide_micros).cast("int")
    spread = steps.select(F.coalesce(known, F.lit(0)).alias("known"), step.alias("at"), "views").select(
        "at", "views", "known", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("i"))
    # Windows that end after the last possible instant have no name.
    end = F.timestamp_micros(F.try_add("at", F.col("i").cast("long") * slide_micros))
    return spread.withColumn("window_end", end).where("window_end is not null").groupBy("window_end").agg(
        F.count_if(F.col("i") > F.col("known")).alias("visitors"), F.sum("views").alias("views"))


def unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every 1-hour window sliding by 5 minutes, how many different users viewed something."""
    views = feeds.behavior(spark, tables_dir, F.col("behavior") == "pv", ["user_id", "event_time"])
    return visitors(views, 3_600 * MICROS_PER_SECOND, 300 * MICROS_PER_SECOND)


def purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: users who viewed, then put something in the cart, then bought.

    Only a user's first view, the first cart after it and the last purchase matter, so repeated
    messages change nothing and the messages are reduced before they are shuffled.
    """
    keys = ["user_id", "category_id"]
    rows = feeds.behavior(
        spark, tables_dir, F.col("behavior").isin("pv", "cart", "buy"), [*keys, "behavior", "event_time"], repeats=True
    ).select(*keys, "behavior", F.struct("event_time", "kafka_partition", "msg_offset").alias("at"))
    ends = rows.groupBy(*keys).agg(
        F.min(F.when(F.col("behavior") == "pv", F.col("at"))).alias("viewed"),
        F.max(F.when(F.col("behavior") == "buy", F.col("at"))).alias("bought"),
    ).where(F.col("viewed").isNotNull())
    carts = rows.where(F.col("behavior") == "cart").join(ends.select(*keys, "viewed"), keys)
    carts = carts.where(F.col("at") > F.col("viewed")).groupBy(*keys).agg(F.min("at").alias("carted"))
    return ends.join(carts, keys, "left").groupBy("category_id").agg(
        F.count(F.lit(1)).alias("viewers"),
        F.count("carted").alias("carters"),
        F.count_if(F.col("bought") > F.col("carted")).alias("buyers"),
    ).withColumn("buy_share", F.col("buyers") / F.col("viewers"))


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day on which users were first seen: how many of them were active so many days later."""
    rows = feeds.behavior(spark, tables_dir, columns=["user_id", "event_time"], repeats=True)
    days = rows.select("user_id", utc_day(F.col("event_time")).alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("user_id"))
    active = days.withColumn("cohort_day", first).groupBy(
        "cohort_day", F.datediff("day", "cohort_day").alias("days_after")).agg(F.count(F.lit(1)).alias("users"))
    # Everybody is active on the first day.
    everybody = F.max(F.when(F.col("days_after") == 0, F.col("users"))).over(Window.partitionBy("cohort_day"))
    return active.withColumn("cohort_users", everybody).withColumn("share", F.col("users") / F.col("cohort_users"))


# ---------------------------------------------------------------------------------------------
# The same results in plain SQL.

USER_SESSIONS_SQL = feeds.FEED_CTE + """,
gaps AS (
  SELECT *, epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)) AS gap
  FROM parsed_feed
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE gap IS NULL OR gap >= 1800000000)
              OVER (PARTITION BY user_id ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS visit
  FROM gaps
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS messages,
       count(DISTINCT item_id) AS items, count(*) FILTER (WHERE behavior = 'pv') AS views,
       count(*) FILTER (WHERE behavior = 'buy') AS buys
FROM numbered GROUP BY user_id, visit
"""

PURCHASE_FUNNEL_SQL = feeds.FEED_CTE + """,
steps AS (
  SELECT user_id, category_id, behavior, row_number() OVER (ORDER BY event_time, kafka_partition, msg_offset) AS pos
  FROM parsed_feed
),
views AS (SELECT user_id, category_id, min(pos) AS pos FROM steps WHERE behavior = 'pv' GROUP BY ALL),
carts AS (
  SELECT s.user_id, s.category_id, min(s.pos) AS pos FROM steps s JOIN views v USING (user_id, category_id)
  WHERE s.behavior = 'cart' AND s.pos > v.pos GROUP BY ALL
),
buys AS (
  SELECT DISTINCT s.user_id, s.category_id FROM steps s JOIN carts c USING (user_id, category_id)
  WHERE s.behavior = 'buy' AND s.pos > c.pos
)
SELECT v.category_id, count(*) AS viewers, count(c.pos) AS carters, count(b.user_id) AS buyers,
       count(b.user_id) / count(*) AS buy_share
FROM views v LEFT JOIN carts c USING (user_id, category_id)
  LEFT JOIN buys b ON b.user_id = v.user_id AND b.category_id = v.category_id
GROUP BY v.category_id
"""

USER_RETENTION_SQL = feeds.FEED_CTE + """,
days AS (SELECT DISTINCT user_id, epoch_us(event_time) // 86400000000 AS day FROM parsed_feed),
cohorts AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS cohort FROM days),
sizes AS (SELECT cohort, count(DISTINCT user_id) AS cohort_users FROM cohorts GROUP BY cohort)
SELECT CAST(make_timestamp(cohort * 86400000000) AS DATE) AS cohort_day, CAST(day - cohort AS INTEGER) AS days_after,
       count(*) AS users, any_value(cohort_users) AS cohort_users, count(*) / any_value(cohort_users) AS share
FROM cohorts JOIN sizes USING (cohort) GROUP BY cohort, day
"""

UNIQUE_VISITORS_SQL = feeds.FEED_CTE + """
SELECT make_timestamp((epoch_us(event_time) // 300000000 + i) * 300000000) AS window_end,
       count(DISTINCT user_id) AS visitors, count(*) AS views
FROM parsed_feed, range(1, 13) t(i) WHERE behavior = 'pv' GROUP BY ALL
"""
