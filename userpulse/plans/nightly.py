"""The nightly batch: all typed tables, quarantines and main results, replaced together.

Every run writes its tables to a folder of its own and names it in a list of finished runs at the very end.
Readers take the latest finished run, so they never see some tables of one run and some of another, and a
run that stops half-way changes nothing for them. Earlier runs stay until their folders are deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userpulse.plans import feeds, leaderboards, logins, quality
from userpulse.session import work_dir
from userpulse.streaming.common import path_exists

Job = Callable[[SparkSession, str], DataFrame]

TABLES: list[Job] = [
    feeds.parse_behavior_feed, feeds.behavior_feed_rejects, feeds.parse_access_log, feeds.access_log_rejects,
    feeds.clean_login_events, feeds.login_event_rejects, feeds.clean_order_events, feeds.order_event_rejects,
    leaderboards.hot_items, leaderboards.hot_urls, logins.login_fail_bursts, logins.consecutive_login_failures,
    quality.input_quality_summary,
]


def _latest_run(spark: SparkSession, folder: str) -> tuple[int, str | None]:
    """The number and folder of the latest finished run."""
    if not path_exists(spark, f"{folder}/finished"):
        return 0, None
    run = spark.read.parquet(f"{folder}/finished").agg(F.max(F.struct("number", "run"))).first()[0]
    return run["number"], run["run"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` as the latest finished run below ``folder`` wrote it."""
    _, run = _latest_run(spark, folder)
    if run is None:
        raise FileNotFoundError(f"no finished run below {folder}")
    return spark.read.parquet(f"{folder}/runs/{run}/{name}")


def replace_tables(spark: SparkSession, tables_dir: str, folder: str, jobs: list[Job]) -> None:
    """Write the result of each job to a table of its name below ``folder``, in place of all tables of
    earlier runs. One run at a time: of several at once, the one with the highest number counts."""
    number, _ = _latest_run(spark, folder)
    run = uuid.uuid4().hex
    for job in jobs:
        job(spark, tables_dir).write.parquet(f"{folder}/runs/{run}/{job.__name__}")
    finished = spark.createDataFrame([(number + 1, run)], "number long, run string")
    finished.coalesce(1).write.mode("append").parquet(f"{folder}/finished")


def nightly_tables(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Replace the nightly tables below ``folder`` (default: the cluster's checkpoint folder) and report
    how many rows each has when it is read back."""
    folder = (folder or f"{work_dir(spark)}/nightly").rstrip("/")
    replace_tables(spark, tables_dir, folder, TABLES)
    counts = [
        read_table(spark, folder, job.__name__).agg(F.count(F.lit(1)).alias("rows_written")).select(
            F.lit(job.__name__).alias("table_name"), "rows_written")
        for job in TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


NIGHTLY_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_written FROM ({sql})" for name, sql in {
        "parse_behavior_feed": feeds.PARSE_BEHAVIOR_FEED_SQL,
        "behavior_feed_rejects": feeds.BEHAVIOR_FEED_REJECTS_SQL,
        "parse_access_log": feeds.PARSE_ACCESS_LOG_SQL,
        "access_log_rejects": feeds.ACCESS_LOG_REJECTS_SQL,
        "clean_login_events": feeds.CLEAN_LOGIN_EVENTS_SQL,
        "login_event_rejects": feeds.LOGIN_EVENT_REJECTS_SQL,
        "clean_order_events": feeds.CLEAN_ORDER_EVENTS_SQL,
        "order_event_rejects": feeds.ORDER_EVENT_REJECTS_SQL,
        "hot_items": leaderboards.HOT_ITEMS_SQL,
        "hot_urls": leaderboards.HOT_URLS_SQL,
        "login_fail_bursts": logins.LOGIN_FAIL_BURSTS_SQL,
        "consecutive_login_failures": logins.CONSECUTIVE_LOGIN_FAILURES_SQL,
        "input_quality_summary": quality.INPUT_QUALITY_SUMMARY_SQL,
    }.items())
