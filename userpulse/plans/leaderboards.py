"""Leaderboard jobs: the most viewed items and most requested urls per sliding window.

Plan shape (batch): Parquet scan (only the needed columns) -> dedupe / parse -> filter ->
where each key's count changes, with a map-side partial sum -> shuffle by key -> running totals, one
row per window and key -> partial top-N per window -> shuffle by window -> final top-N. The report jobs add one more
aggregation on the already window-partitioned top rows, which needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from userpulse.functions.text import REPORT_TIME_FORMAT_MS, utc_text
from userpulse.operators import ingest, reports, windows
from userpulse.operators.sequences import keyed_scan
from userpulse.operators.disorder import arrival_high_water, high_water
from userpulse.plans import feeds
from userpulse.sources.tables import read_table

# Window sizes and slides of the two standard leaderboards, and how many ranks they keep.
ITEM_WINDOW, ITEM_SLIDE = "1 hour", "5 minutes"
URL_WINDOW, URL_SLIDE = "1 minute", "5 seconds"
URL_SIZE_MICROS, URL_SLIDE_MICROS = 60_000_000, 5_000_000
TOP_N = 3

# The url report is printed when its timer fires, 10 s after the window end minus 1 ms.
LEGACY_LABEL_OFFSET_MS = 9_999

# Disorder tolerated by the url leaderboard before a line counts as late.
URL_LATENESS_MICROS = 10_000_000
# After a window's end, event time has to advance so far before its report is printed.
REPORT_DELAY_MICROS = 20_000_000


def _views(spark: SparkSession, tables_dir: str, behavior: str = "pv", key: str = "item_id") -> DataFrame:
    return feeds.behavior(spark, tables_dir, F.col("behavior") == behavior, [key, "event_time"])


def _gets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.requests(spark, tables_dir).where(F.col("method") == "GET")


def hot_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 3 items by page views per 1-hour window sliding by 5 minutes."""
    return windows.leaderboard(_views(spark, tables_dir), "event_time", "item_id", ITEM_WINDOW, ITEM_SLIDE, TOP_N)


def hot_items_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 3 items by page views per 1-day window sliding by 6 hours."""
    return windows.leaderboard(_views(spark, tables_dir), "event_time", "item_id", "1 day", "6 hours", TOP_N)


def hot_items_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 3 items by page views per UTC clock hour."""
    return windows.leaderboard(_views(spark, tables_dir), "event_time", "item_id", "1 hour", None, TOP_N)


def hot_buy_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 3 items by purchases per 1-hour window sliding by 5 minutes."""
    rows = _views(spark, tables_dir, behavior="buy")
    return windows.leaderboard(rows, "event_time", "item_id", ITEM_WINDOW, ITEM_SLIDE, TOP_N, "buy_count")


def hot_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 3 categories by page views per 1-hour window sliding by 5 minutes."""
    rows = _views(spark, tables_dir, key="category_id")
    return windows.leaderboard(rows, "event_time", "category_id", ITEM_WINDOW, ITEM_SLIDE, TOP_N)


def item_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views of every item in every 1-hour window sliding by 5 minutes."""
    return windows.sliding_counts(_views(spark, tables_dir), "event_time", ["item_id"], ITEM_WINDOW, ITEM_SLIDE)


def hot_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 3 urls by GET requests per 1-minute window sliding by 5 seconds."""
    return windows.leaderboard(_gets(spark, tables_dir), "event_time", "url", URL_WINDOW, URL_SLIDE, TOP_N)


def hot_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 3 client IPs by GET requests per 1-minute window sliding by 5 seconds."""
    return windows.leaderboard(
        _gets(spark, tables_dir), "event_time", "ip", URL_WINDOW, URL_SLIDE, TOP_N, "request_count"
    )


def url_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GET requests of every url in every 1-minute window sliding by 5 seconds."""
    return windows.sliding_counts(_gets(spark, tables_dir), "event_time", ["url"], URL_WINDOW, URL_SLIDE)


def hot_users_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 users by page views per UTC clock hour: crawlers and scripted clients stand out."""
    rows = _views(spark, tables_dir, key="user_id")
    return windows.leaderboard(rows, "event_time", "user_id", "1 hour", None, 10)


def hot_items_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hot-items leaderboard of each window as its printed text block."""
    return reports.leaderboard_report(hot_items(spark, tables_dir), "item_id", "view_count", reports.ITEM_LINE)


def hot_urls_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hot-urls leaderboard of each window as its printed text block, labelled by window end."""
    return reports.leaderboard_report(hot_urls(spark, tables_dir), "url", "view_count", reports.URL_LINE)


def hot_urls_report_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``hot_urls_report``, labelled with the report timer: window end plus 9,999 ms."""
    label = utc_text(
        F.col("window_end") + F.expr(f"INTERVAL {LEGACY_LABEL_OFFSET_MS} MILLISECONDS"), REPORT_TIME_FORMAT_MS
    )
    return reports.leaderboard_report(hot_urls(spark, tables_dir), "url", "view_count", reports.URL_LINE, label)


def requests_with_high_water(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed requests with ``high_time``: the latest time of earlier parsed lines of their file."""
    log = read_table(spark, tables_dir, "access_log", ["line_id", "source_file", "line"])
    parsed = ingest.request_rows_with_file(log)
    return high_water(parsed, ["source_file"], "line_id", "event_time")


def _closed_until(lateness_micros: int = 0) -> Column:
    """Windows that end by then had closed when the row arrived: the high-water time of earlier
    arrivals less the tolerated lateness, in microseconds."""
    return F.try_subtract(F.unix_micros("high_time"), F.lit(lateness_micros))


def hot_urls_late_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hot urls where a line too late for an already closed window does not count there.

    A window is closed for a line once the file's high-water time, less the 10 s disorder
    tolerance, has reached the window end; the line still counts in its other windows.
    """
    rows = requests_with_high_water(spark, tables_dir).where(F.col("method") == "GET")
    return windows.leaderboard(
        rows, "event_time", "url", URL_WINDOW, URL_SLIDE, TOP_N, closed_until=_closed_until(URL_LATENESS_MICROS)
    )


def hot_urls_late_losses(
    spark: SparkSession, tables_dir: str, tolerance_micros: int = URL_LATENESS_MICROS
) -> DataFrame:
    """Per log file, how many of its GET requests come too late for some or all of the windows they
    belong to, and how many counts are missing because of that.

    A window is closed once the latest time before the line is ``tolerance_micros`` past its end. The
    ends of a line's windows are one slide apart, so the closed ones are counted, not listed.
    """
    size, slide = URL_SIZE_MICROS, URL_SLIDE_MICROS
    rows = requests_with_high_water(spark, tables_dir).where(F.col("method") == "GET")
    at = F.unix_micros("event_time")
    first_end = at - F.pmod(at, F.lit(slide)) + slide
    behind = F.unix_micros("high_time") - tolerance_micros - first_end
    closed = F.when(behind >= 0, F.least(F.lit(size // slide), F.floor(behind / slide) + 1)).otherwise(0)
    return rows.withColumn("_closed", F.coalesce(closed, F.lit(0))).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("_closed") > 0).alias("late_requests"),
        F.count_if(F.col("_closed") == size // slide).alias("lost_requests"),
        F.sum("_closed").cast("bigint").alias("missed_counts"),
    )


def hot_urls_as_arrived(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hot urls of every log file read on its own in write order: late lines miss the windows that had
    closed, and a report waits for the line that releases it.

    ``report_line_id`` is the file's first parsed line at least ``REPORT_DELAY_MICROS`` after the
    window's end, null if there is none. Only lines that set a new high time can be the first.
    """
    lines = requests_with_high_water(spark, tables_dir)
    counts = windows.sliding_counts(
        lines.where(F.col("method") == "GET"), "event_time", ["source_file", "url"], URL_WINDOW, URL_SLIDE,
        closed_until=_closed_until(URL_LATENESS_MICROS))
    counts = windows.contenders(counts, ["source_file", "window_end"], "view_count", TOP_N)
    top = windows.top_n(counts, ["source_file", "window_end"], [F.col("view_count").desc(), F.col("url")], TOP_N)
    ranked = top.select(
        "source_file", (F.unix_micros("window_end") + REPORT_DELAY_MICROS).alias("_us"), F.lit(0).alias("_kind"),
        F.col("rank").cast("long").alias("line_id"), "window_end", "rank", "url", "view_count")
    highs = lines.where(F.col("high_time").isNull() | (F.col("event_time") > F.col("high_time"))).select(
        "source_file", F.unix_micros("event_time").alias("_us"), F.lit(1).alias("_kind"), "line_id")
    released = keyed_scan(
        ranked.unionByName(highs, allowMissingColumns=True), ["source_file"], "_us", ["_us", "_kind", "line_id"],
        F.when(F.col("_kind") == 1, F.col("line_id")), "min", True, "report_line_id")
    return released.where("_kind = 0").select(
        "source_file", "window_end", "rank", "url", "view_count", "report_line_id")


def hot_items_as_arrived(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hot items as a job with an ascending watermark reports them when messages arrive out of
    order: read in arrival order (msg_time, partition, offset), the watermark trails the latest
    event time read so far by 1 ms, and a message does not count in windows that had already
    closed when it arrived. Every valid message advances the watermark, whatever its behaviour.
    """
    rows = feeds.behavior(spark, tables_dir, columns=["msg_time", "item_id", "behavior", "event_time"])
    arrived = rows.withColumn("_arrival_us", F.unix_micros("msg_time"))
    marked = arrival_high_water(
        arrived, ["_arrival_us", "kafka_partition", "msg_offset"], "_arrival_us", "event_time"
    )
    views = marked.where(F.col("behavior") == "pv")
    return windows.leaderboard(
        views, "event_time", "item_id", ITEM_WINDOW, ITEM_SLIDE, TOP_N, closed_until=_closed_until()
    )


# ---------------------------------------------------------------------------------------------
# The same results in plain SQL. An event at t lies in the windows ending at
# (floor(t / slide) + i) * slide for i = 1 .. size / slide.


def _windows_sql(rows: str, key: str, size_s: int, slide_s: int) -> str:
    slide_us = slide_s * 1_000_000
    return f"""
counted AS (
  SELECT ((epoch_us(event_time) // {slide_us}) + i) * {slide_us} AS end_us, {key}, count(*) AS n
  FROM ({rows}) r, range(1, {size_s // slide_s + 1}) t(i)
  GROUP BY ALL
)"""


def _leaderboard_sql(cte: str, rows: str, key: str, size_s: int, slide_s: int, count_name: str) -> str:
    return (
        cte
        + ","
        + _windows_sql(rows, key, size_s, slide_s)
        + f""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY end_us ORDER BY n DESC, {key}) AS rk FROM counted
)
SELECT make_timestamp(end_us) AS window_end, CAST(rk AS INTEGER) AS rank, {key}, n AS {count_name}
FROM ranked WHERE rk <= {TOP_N}
"""
    )


HOT_URLS_AS_ARRIVED_SQL = feeds.LOG_CTE + f""",
marked AS (
  SELECT *, max(event_time) OVER (PARTITION BY source_file ORDER BY line_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
  FROM parsed_log
),
spread AS (
  SELECT source_file, url, high, ((epoch_us(event_time) // 5000000) + i) * 5000000 AS end_us
  FROM marked, range(1, 13) t(i) WHERE method = 'GET'
),
counted AS (
  SELECT source_file, end_us, url, count(*) AS n FROM spread
  WHERE high IS NULL OR end_us > epoch_us(high) - 10000000 GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_file, end_us ORDER BY n DESC, url) AS rk FROM counted
),
firsts AS (
  SELECT DISTINCT source_file, epoch_us(event_time) AS us,
         min(line_id) OVER (PARTITION BY source_file ORDER BY event_time DESC) AS line_id
  FROM parsed_log
)
SELECT r.source_file, make_timestamp(end_us) AS window_end, CAST(rk AS INTEGER) AS rank, url, n AS view_count,
       f.line_id AS report_line_id
FROM (SELECT *, end_us + 20000000 AS due FROM ranked WHERE rk <= {TOP_N}) r
  ASOF LEFT JOIN firsts f ON r.source_file = f.source_file AND r.due <= f.us
"""

_PV = "SELECT * FROM parsed_feed WHERE behavior = 'pv'"
_GET = "SELECT * FROM parsed_log WHERE method = 'GET'"

HOT_ITEMS_SQL = _leaderboard_sql(feeds.FEED_CTE, _PV, "item_id", 3600, 300, "view_count")
HOT_ITEMS_DAILY_SQL = _leaderboard_sql(feeds.FEED_CTE, _PV, "item_id", 86400, 21600, "view_count")
HOT_ITEMS_HOURLY_SQL = _leaderboard_sql(feeds.FEED_CTE, _PV, "item_id", 3600, 3600, "view_count")
HOT_BUY_ITEMS_SQL = _leaderboard_sql(
    feeds.FEED_CTE, "SELECT * FROM parsed_feed WHERE behavior = 'buy'", "item_id", 3600, 300, "buy_count"
)
HOT_CATEGORIES_SQL = _leaderboard_sql(feeds.FEED_CTE, _PV, "category_id", 3600, 300, "view_count")
HOT_URLS_SQL = _leaderboard_sql(feeds.LOG_CTE, _GET, "url", 60, 5, "view_count")
HOT_IPS_SQL = _leaderboard_sql(feeds.LOG_CTE, _GET, "ip", 60, 5, "request_count")

HOT_USERS_HOURLY_SQL = _leaderboard_sql(feeds.FEED_CTE, _PV, "user_id", 3600, 3600, "view_count").replace(
    f"WHERE rk <= {TOP_N}", "WHERE rk <= 10"
)

ITEM_WINDOW_COUNTS_SQL = (
    feeds.FEED_CTE
    + ","
    + _windows_sql(_PV, "item_id", 3600, 300)
    + """
SELECT make_timestamp(end_us - 3600000000) AS window_start, make_timestamp(end_us) AS window_end,
       item_id, n AS view_count
FROM counted
"""
)

URL_WINDOW_COUNTS_SQL = (
    feeds.LOG_CTE
    + ","
    + _windows_sql(_GET, "url", 60, 5)
    + """
SELECT make_timestamp(end_us - 60000000) AS window_start, make_timestamp(end_us) AS window_end,
       url, n AS view_count
FROM counted
"""
)


def _report_sql(leaderboard_sql: str, key: str, label_sql: str, line_sql: str) -> str:
    return f"""
WITH top AS ({leaderboard_sql})
SELECT window_end,
  '{reports.RULE}' || chr(10) || '{reports.TIME_LABEL}' || {label_sql} || chr(10)
  || string_agg({line_sql}, '' ORDER BY rank) || '{reports.RULE}' || chr(10) || chr(10) AS report
FROM top GROUP BY window_end
"""


HOT_ITEMS_REPORT_SQL = _report_sql(
    HOT_ITEMS_SQL,
    "item_id",
    "strftime(window_end, '%Y-%m-%d %H:%M:%S') || '.0'",
    "'No' || rank || ':  商品 ID=' || item_id || '  浏览量=' || view_count || chr(10)",
)
HOT_URLS_REPORT_SQL = _report_sql(
    HOT_URLS_SQL,
    "url",
    "strftime(window_end, '%Y-%m-%d %H:%M:%S') || '.0'",
    "'No' || rank || ':  URL=' || url || '  流量=' || view_count || chr(10)",
)
HOT_URLS_REPORT_LEGACY_SQL = _report_sql(
    HOT_URLS_SQL,
    "url",
    "strftime(window_end + INTERVAL 9999 MILLISECOND, '%Y-%m-%d %H:%M:%S.%g')",
    "'No' || rank || ':  URL=' || url || '  流量=' || view_count || chr(10)",
)

HOT_URLS_LATE_DROPPED_SQL = (
    feeds.LOG_CTE
    + """,
marked AS (
  SELECT *, max(event_time) OVER (PARTITION BY source_file ORDER BY line_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_time
  FROM parsed_log
),
counted AS (
  SELECT end_us, url, count(*) AS n FROM (
    SELECT ((epoch_us(event_time) // 5000000) + i) * 5000000 AS end_us, url, high_time
    FROM marked, range(1, 13) t(i) WHERE method = 'GET'
  )
  WHERE high_time IS NULL OR end_us > epoch_us(high_time) - 10000000
  GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY end_us ORDER BY n DESC, url) AS rk FROM counted
)
SELECT make_timestamp(end_us) AS window_end, CAST(rk AS INTEGER) AS rank, url, n AS view_count
FROM ranked WHERE rk <= 3
"""
)

HOT_ITEMS_AS_ARRIVED_SQL = (
    feeds.FEED_CTE
    + """,
arrived AS (
  SELECT p.*, m.msg_time FROM parsed_feed p
  JOIN (SELECT DISTINCT kafka_partition, msg_offset, msg_time FROM behavior_feed) m
  USING (kafka_partition, msg_offset)
),
marked AS (
  SELECT *, max(event_time) OVER (ORDER BY msg_time, kafka_partition, msg_offset
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_time
  FROM arrived
),
counted AS (
  SELECT end_us, item_id, count(*) AS n FROM (
    SELECT ((epoch_us(event_time) // 300000000) + i) * 300000000 AS end_us, item_id, high_time
    FROM marked, range(1, 13) t(i) WHERE behavior = 'pv'
  )
  WHERE high_time IS NULL OR end_us > epoch_us(high_time)
  GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY end_us ORDER BY n DESC, item_id) AS rk FROM counted
)
SELECT make_timestamp(end_us) AS window_end, CAST(rk AS INTEGER) AS rank, item_id, n AS view_count
FROM ranked WHERE rk <= 3
"""
)

HOT_URLS_LATE_LOSSES_SQL = feeds.LOG_CTE + """,
marked AS (
  SELECT *, max(event_time) OVER (PARTITION BY source_file ORDER BY line_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_time
  FROM parsed_log
),
missed AS (
  SELECT source_file, line_id,
         count(*) FILTER (WHERE ((epoch_us(event_time) // 5000000) + i) * 5000000 <= epoch_us(high_time) - 10000000) AS n
  FROM marked, range(1, 13) t(i) WHERE method = 'GET' GROUP BY ALL
)
SELECT source_file, count(*) AS requests, count(*) FILTER (WHERE n > 0) AS late_requests,
       count(*) FILTER (WHERE n = 12) AS lost_requests, CAST(sum(n) AS BIGINT) AS missed_counts
FROM missed GROUP BY source_file
"""
