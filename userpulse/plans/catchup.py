"""The hot-items leaderboard kept current by daily runs.

A run reads the messages that arrived on its day only, adds their counts to what earlier runs counted and
ranks the windows that gained something again, open ones included. It writes to a folder of its own, which
a list of finished runs names at the very end: a run that stops half-way leaves the leaderboard as it was,
and a day that is finished isn't counted again.
"""

from __future__ import annotations

import uuid
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from userpulse.functions.timeutil import MICROS_PER_DAY, duration_micros, floor_div, utc_day
from userpulse.operators import windows
from userpulse.plans import feeds, leaderboards
from userpulse.session import work_dir
from userpulse.sources.tables import read_table
from userpulse.streaming.common import path_exists

BOARD = "window_end timestamp, rank int, item_id long, view_count long"
# Views are counted by item and slide step, not by window: a window's count is the sum of its steps. The counts
# lie in this many folders by day, so that a run reads only those of the days it corrects. Stray event times
# can't make more of them.
PARTS = 64
STEPS = "at timestamp, item_id long, view_count long, part int"
SLIDE_MICROS = duration_micros(leaderboards.ITEM_SLIDE)
WINDOW_STEPS = duration_micros(leaderboards.ITEM_WINDOW) // SLIDE_MICROS


def _step(time_col: str) -> Column:
    """The number of the slide step that an instant lies in."""
    return floor_div(F.unix_micros(time_col), SLIDE_MICROS)


def _part(step: Column) -> Column:
    return F.pmod(floor_div(step, MICROS_PER_DAY // SLIDE_MICROS), F.lit(PARTS)).cast("int")


def _finished(spark: SparkSession, folder: str) -> list[tuple[date, str]]:
    """The finished runs, oldest day first: one for each day."""
    if not path_exists(spark, f"{folder}/finished"):
        return []
    rows = spark.read.schema("run_day date, run string").parquet(f"{folder}/finished").orderBy("run_day").collect()
    return [(row["run_day"], f"{folder}/runs/{row['run']}") for row in rows]


def leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """The current leaderboard: every window as the latest run that changed it left it."""
    runs = _finished(spark, folder)
    return spark.read.schema(BOARD).parquet(f"{runs[-1][1]}/leaderboard") if runs else spark.createDataFrame([], BOARD)


def corrections(spark: SparkSession, folder: str) -> DataFrame:
    """What each run published: ``run_day`` and the windows that it added or corrected."""
    boards = [
        spark.read.schema(BOARD).parquet(f"{run}/changed").select(F.lit(day).alias("run_day"), "*")
        for day, run in _finished(spark, folder)
    ]
    return reduce(DataFrame.unionByName, boards, spark.createDataFrame([], f"run_day date, {BOARD}"))


def catch_up(spark: SparkSession, tables_dir: str, day: date, folder: str) -> None:
    """Bring the leaderboard below ``folder`` up to the messages that arrived on ``day`` (UTC).

    Runs follow in the order of their days, one at a time. A day that is finished already changes nothing;
    one before the latest finished day is refused, as later runs are built without it.
    """
    runs = _finished(spark, folder)
    if day in [done for done, _ in runs]:
        return
    if runs and day < runs[-1][0]:
        raise ValueError(f"{day} can't follow {runs[-1][0]}")
    name = uuid.uuid4().hex
    run = f"{folder}/runs/{name}"

    start, end = (F.lit(f"{d} 00:00:00+00:00").cast("timestamp") for d in (day, day + timedelta(days=1)))
    new = (F.col("msg_time") >= start) & (F.col("msg_time") < end) & (F.col("behavior") == "pv")
    views = feeds.behavior(spark, tables_dir, new, ["item_id", "event_time", "msg_time"])
    # ``at`` is one of the instants in the step.
    steps = views.groupBy("item_id", _step("event_time").alias("step")).agg(
        F.min("event_time").alias("at"), F.count(F.lit(1)).alias("view_count"))
    steps.select("at", "item_id", "view_count", _part(F.col("step")).alias("part")).repartition("part", "item_id").write \
        .partitionBy("part").parquet(f"{run}/steps")

    steps = spark.read.schema(STEPS).parquet(f"{run}/steps")
    gained, before = steps.select(_step("at").alias("step")).distinct(), F.col("step") - (WINDOW_STEPS - 1)
    changed = gained.select(F.explode(F.sequence(before, "step")).alias("window")).distinct()
    if runs:
        # All steps that share a window with one that gained something.
        near = gained.select(F.explode(F.sequence(before, F.col("step") + (WINDOW_STEPS - 1))).alias("step")).distinct()
        parts = [row["part"] for row in near.select(_part(F.col("step")).alias("part")).distinct().collect()]
        # Each run's folder is read as a table of its own, as they share no common root.
        earlier = reduce(DataFrame.unionByName, (
            spark.read.schema(STEPS).parquet(f"{old}/steps").where(F.col("part").isin(parts)) for _, old in runs))
        steps = steps.unionByName(
            earlier.withColumn("step", _step("at")).join(near, "step", "left_semi").select(steps.columns))
    total = windows.sliding_counts(
        steps, "at", ["item_id"], leaderboards.ITEM_WINDOW, leaderboards.ITEM_SLIDE, amount=F.col("view_count"))
    total = total.withColumn("window", _step("window_start")).join(changed, "window", "left_semi")
    order = [F.col("view_count").desc(), F.col("item_id").asc()]
    ranked = windows.top_n(total, "window_end", order, leaderboards.TOP_N)
    ranked.select("window_end", "rank", "item_id", "view_count").write.parquet(f"{run}/changed")

    board = spark.read.schema(BOARD).parquet(f"{run}/changed")
    kept = leaderboard(spark, folder).join(board.select("window_end").distinct(), "window_end", "left_anti")
    kept.select(board.columns).unionByName(board).write.parquet(f"{run}/leaderboard")
    spark.createDataFrame([(day, name)], "run_day date, run string").coalesce(1).write.mode("append").parquet(
        f"{folder}/finished")


def hot_items_catch_up(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Run every day of the behaviour feed that isn't finished below ``folder`` (default: a new one in the
    cluster's checkpoint folder), and return what each run published."""
    folder = (folder or f"{work_dir(spark)}/hot-items-{uuid.uuid4().hex}").rstrip("/")
    feed = read_table(spark, tables_dir, "behavior_feed", ["msg_time"])
    for row in feed.select(utc_day(F.col("msg_time")).alias("day")).distinct().orderBy("day").collect():
        catch_up(spark, tables_dir, row["day"], folder)
    return corrections(spark, folder)


HOT_ITEMS_CATCH_UP_SQL = feeds.FEED_CTE + f""",
arrived AS (SELECT DISTINCT kafka_partition, msg_offset, DATE '1970-01-01' + CAST(epoch_us(msg_time) // 86400000000 AS INTEGER) AS run_day
            FROM behavior_feed),
spread AS (
  SELECT run_day, item_id, ((epoch_us(event_time) // 300000000) + i) * 300000000 AS end_us
  FROM parsed_feed JOIN arrived USING (kafka_partition, msg_offset), range(1, 13) t(i) WHERE behavior = 'pv'
),
gained AS (SELECT DISTINCT run_day, end_us FROM spread),
counted AS (
  SELECT g.run_day, end_us, item_id, count(*) AS n
  FROM gained g JOIN spread s USING (end_us) WHERE s.run_day <= g.run_day GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY run_day, end_us ORDER BY n DESC, item_id) AS rk FROM counted)
SELECT run_day, make_timestamp(end_us) AS window_end, CAST(rk AS INTEGER) AS rank, item_id, n AS view_count
FROM ranked WHERE rk <= {leaderboards.TOP_N}
"""
