"""Sliding event-time window counts and per-window top-N rankings.

A row lies in a run of consecutive windows, so it changes a key's count twice: where its first window
begins and after its last one. These changes are summed per key and window, combined before the shuffle, and
a running total over them gives the count of every window. So neither the shuffle nor any task's memory
holds a row once for each of its windows. Most keys of a window are far from its first N. They are left out by
their count, before anything is sorted. The ranking is then a ``row_number`` filtered to the first N.

Windows are half-open ``[start, end)`` and aligned to the epoch, and a window with no row emits
nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from userpulse.functions.timeutil import MAX_MICROS, duration_micros, floor_div
from userpulse.session import spread


def sliding_counts(
    rows: DataFrame,
    time_col: str,
    keys: list[str],
    size: str,
    slide: str | None = None,
    count_name: str = "view_count",
    closed_until: Column | None = None,
    amount: Column | None = None,
) -> DataFrame:
    """Rows per key and window: window_start, window_end, keys..., ``count_name``.

    ``size`` and ``slide`` are durations such as ``'1 hour'`` and ``'5 minutes'``; a missing
    slide gives tumbling windows. Each row counts in every window with start <= t < end, or,
    with ``closed_until`` (microseconds), only in those that end after it; null closes none. It counts
    as one, or as ``amount`` where rows have been counted before.
    """
    size_us = duration_micros(size)
    slide_us = duration_micros(slide) if slide else size_us
    us = F.unix_micros(time_col)

    def last_missed(until: Column) -> Column:
        """The last window that ends at ``until`` or before; windows are numbered by their start."""
        return floor_div(F.coalesce(F.try_subtract(until, F.lit(size_us)), F.lit(-MAX_MICROS)), slide_us)

    first = last_missed(us) + 1
    if closed_until is not None:
        first = F.greatest(first, F.when(closed_until.isNotNull(), last_missed(closed_until) + 1))
    placed = rows.where(us.isNotNull()).select(
        *keys, first.alias("_first"), (floor_div(us, slide_us) + 1).alias("_end"),
        (F.lit(1) if amount is None else amount).alias("_amount"))
    changes = placed.where("_first < _end").select(*keys, F.explode(F.array(
        F.struct(F.col("_first").alias("at"), F.col("_amount").alias("n")),
        F.struct(F.col("_end").alias("at"), (-F.col("_amount")).alias("n")),
    )).alias("_change"))
    summed = changes.groupBy(*keys, F.col("_change.at").alias("_at")).agg(F.sum("_change.n").alias("_n")).where("_n != 0")

    by_time = Window.partitionBy(*keys).orderBy("_at")
    totals = spread(summed, *keys).select(
        *keys, "_at", F.lead("_at").over(by_time).alias("_until"), F.sum("_n").over(by_time).alias(count_name))
    # Between two visits the total is zero, however long that lasts: no list of windows then.
    last = F.when(F.col(count_name) > 0, F.col("_until") - 1)
    windows = totals.select(*keys, count_name, F.explode(F.sequence("_at", last)).alias("_at"))
    start = F.try_multiply("_at", F.lit(slide_us))
    # Windows that begin or end outside all possible instants have no name.
    return windows.select(
        F.timestamp_micros(start).alias("window_start"),
        F.timestamp_micros(F.try_add(start, F.lit(size_us))).alias("window_end"),
        *keys,
        count_name,
    ).where("window_start is not null and window_end is not null")


# So many windows at most get a least count, which bounds what is broadcast.
MOST_CUTS = 1_000_000


def contenders(counts: DataFrame, groups: list[str], count_name: str, n: int) -> DataFrame:
    """``counts`` without the rows that at least ``n`` rows of their group exceed in ``count_name``.

    How many rows of a group have the same count is added up first, which takes no sort of the rows. Groups beyond
    ``MOST_CUTS``, and those in which a count of one may be enough, stay whole.
    """
    alike = counts.groupBy(*groups, count_name).agg(F.count(F.lit(1)).alias("_rows"))
    falling = Window.partitionBy(*groups).orderBy(F.col(count_name).desc())
    reached = alike.select(*groups, count_name, F.sum("_rows").over(falling).alias("_reached")).where(F.col("_reached") >= n)
    cuts = reached.groupBy(*groups).agg(F.max(count_name).alias("_least")).where("_least > 1").limit(MOST_CUTS)
    dealt = counts.join(F.broadcast(cuts), groups, "left")
    return dealt.where(F.col("_least").isNull() | (F.col(count_name) >= F.col("_least"))).select(*counts.columns)


def top_n(
    rows: DataFrame,
    group_col: str | list[str],
    order: list[Column],
    n: int,
    rank_name: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows of each ``group_col`` under ``order``, numbered 1..n.

    Ranks are dense positions (``row_number``): no gaps and no shared ranks, so ``order`` must
    end in a unique tie-break for the result to be deterministic.
    """
    spec = Window.partitionBy(group_col).orderBy(*order)
    ranked = rows.withColumn(rank_name, F.row_number().over(spec))
    return ranked.where(F.col(rank_name) <= n)


def leaderboard(
    rows: DataFrame,
    time_col: str,
    key: str,
    size: str,
    slide: str | None,
    n: int = 3,
    count_name: str = "view_count",
    closed_until: Column | None = None,
) -> DataFrame:
    """Top ``n`` keys per sliding window: window_end, rank, key, ``count_name``.

    Ranked by count descending, then key ascending (strings by code point). ``closed_until``
    is passed to ``sliding_counts``.
    """
    counts = sliding_counts(rows, time_col, [key], size, slide, count_name, closed_until)
    counts = contenders(counts, ["window_end"], count_name, n)
    ranked = top_n(counts, "window_end", [F.col(count_name).desc(), F.col(key).asc()], n)
    return ranked.select("window_end", "rank", key, count_name)
