"""Keyed event sequences: adjacent pairs, followed-by with a deadline, and flush-timer bursts.

All of them reduce to one primitive, ``keyed_scan``: for every row, an aggregate (min or max)
over the rows of the same key that come strictly before it, or strictly after it, in a total
order. Spark's window functions compute such running aggregates in one pass over a sorted
partition, but a plain ``Window.partitionBy(key)`` sends all rows of a key to one task, and one
key (an attacked account, a load-test order, a busy log file) may hold a large share of the data.

So the scan splits only the keys that are too large for one task:

1. a map-side-combined count per key finds the *heavy* keys, those with more than
   ``target_rows`` rows. There are at most (all rows / target_rows) of them, so the list is
   small by construction and is broadcast; ordinary keys stay whole, in one chunk;
2. a heavy key's rows are cut into consecutive ranges of its ordering column at quantiles, which
   a mergeable sketch of the key estimates, so that each holds about ``target_rows`` rows however
   unevenly they are spread;
3. per (key, chunk) one partial aggregate (again combined map-side), and a running aggregate over
   those chunk rows per key gives each chunk the aggregate of all earlier (or later) chunks -- the
   *carry*. A key has one row per chunk here, so even the heaviest key is small;
4. the carry joins its chunk as one extra row that sorts before every real row, and a running
   window over (key, chunk) finishes the scan. The rows are shuffled once, by (key, chunk).

The scan is exact at any distance: a chunk with no match falls back to the carry, however far
away the nearest match is. Running frames that end one row before the current one are evaluated
incrementally by Spark, so the cost is one sort per chunk and O(1) per row.

Order columns must be non-null and unique within a key (deduplicate events first).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from userpulse.functions.timeutil import MAX_MICROS, micros_between
from userpulse.session import saved

# Rows per scan task above which a key is split into ordered chunks.
DEFAULT_TARGET_ROWS = 4_000_000
# Heavy keys are cut at up to so many quantiles, taken from sketches of this size.
QUANTILES = 1024
SKETCH_SIZE = 8192


def _chunked(rows: DataFrame, keys: list[str], split_on: str, target_rows: int) -> DataFrame:
    """Add ``_chunk``: 0 for keys with at most ``target_rows`` rows; for larger keys, the index
    of the ``split_on`` range, each with about ``target_rows`` rows. Only equal values stay together
    in any case.

    A key is cut at up to ``QUANTILES`` quantiles; if it needs more ranges, those between two
    quantiles are equally wide. The broadcast list of heavy keys has at most as many entries as
    ``target_rows`` goes into the number of rows. Without heavy keys, nothing is sketched.
    """
    heavy = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > target_rows)
    sketches = rows.select(*keys, F.col(split_on).cast("bigint").alias("_at")).join(
        F.broadcast(heavy), keys).groupBy(*keys).agg(
        F.kll_sketch_agg_bigint("_at", SKETCH_SIZE).alias("_sketch"),
        F.ceil(F.any_value("_n") / target_rows).alias("_parts"))
    shares = F.expr(f"array({', '.join(f'{i / QUANTILES}D' for i in range(QUANTILES + 1))})")
    cells = F.least("_parts", F.lit(QUANTILES)).cast("int")
    bounds = sketches.withColumn("_all", F.kll_sketch_get_quantile_bigint("_sketch", shares)).select(
        *keys,
        F.transform(F.sequence(F.lit(0), cells), lambda i: F.get("_all", F.floor(i * QUANTILES / cells).cast("int")))
        .alias("_bounds"),
        F.ceil(F.col("_parts") / QUANTILES).alias("_inner"),
    )
    tagged = rows.join(F.broadcast(bounds), keys, "left")
    split, at = F.col("_bounds").isNotNull(), F.col(split_on)
    # A binary search for the last inner bound below the value.
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(QUANTILES.bit_length() - 1))))
    cell = F.aggregate(steps, F.lit(0), lambda found, step: F.when(
        (found + step < F.size("_bounds") - 1) & (F.get("_bounds", found + step) < at), found + step).otherwise(found))
    low, high = (F.get("_bounds", F.col("_cell") + i).cast("double") for i in (0, 1))
    inner = F.floor((at.cast("double") - low) / (high - low + 1) * F.col("_inner"))
    inner = F.greatest(F.lit(0), F.least(F.col("_inner") - 1, inner))
    return tagged.withColumn("_cell", F.when(split, cell)).withColumn(
        "_chunk", F.when(split, F.col("_cell") * F.col("_inner") + inner).otherwise(F.lit(0))
    ).withColumn("_split", split).drop("_bounds", "_inner", "_cell")


def keyed_scan(
    rows: DataFrame,
    keys: list[str],
    split_on: str,
    order: list[str],
    value: Column,
    how: str,
    after: bool,
    out: str,
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """Add ``out``: the ``how`` ('min' or 'max') of ``value`` over the rows of the same keys that
    come strictly after (``after=True``) or strictly before the row in ``order``.

    ``split_on`` is a numeric column that does not decrease along ``order`` within a key (the
    event time in microseconds, or an arrival position); heavy keys are cut along it. Null values
    are ignored and a row with no such rows gets null.
    """
    if how not in ("min", "max"):
        raise ValueError("how must be 'min' or 'max'")
    agg = F.min if how == "min" else F.max
    tagged = _chunked(rows.withColumn("_v", value), keys, split_on, target_rows)

    # Only split keys have other chunks to carry from.
    summary = tagged.where(F.col("_split")).groupBy(*keys, "_chunk").agg(agg("_v").alias("_v"))
    chunk_order = F.col("_chunk").desc() if after else F.col("_chunk").asc()
    across = Window.partitionBy(*keys).orderBy(chunk_order).rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        summary.select(*keys, "_chunk", agg("_v").over(across).alias("_v"))
        .where(F.col("_v").isNotNull())
        .withColumn("_carry", F.lit(True))
    )

    body = tagged.withColumn("_carry", F.lit(False))
    both = body.unionByName(carried, allowMissingColumns=True)
    row_order = [F.col(c).desc() if after else F.col(c).asc() for c in order]
    within = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy(F.col("_carry").desc(), *row_order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    scanned = both.withColumn(out, agg("_v").over(within))
    return scanned.where(~F.col("_carry")).drop("_chunk", "_split", "_v", "_carry")


def _match_struct(order: list[str], fields: list[str], target: Column) -> Column:
    extra = [f for f in fields if f not in order]
    return F.when(target, F.struct(*[F.col(c) for c in order + extra]))


def next_match(
    rows: DataFrame,
    keys: list[str],
    time_us: str,
    order: list[str],
    target: Column,
    fields: list[str],
    out: str,
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """Add struct ``out``: the first row after this one (same keys, in ``order``) where ``target``
    holds, with its ``order`` columns and ``fields``; null if there is none.

    ``time_us`` (event time in microseconds) must be the first ``order`` column.
    """
    value = _match_struct(order, fields, target)
    return keyed_scan(rows, keys, time_us, order, value, "min", True, out, target_rows)


def previous_match(
    rows: DataFrame,
    keys: list[str],
    time_us: str,
    order: list[str],
    target: Column,
    fields: list[str],
    out: str,
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """Add struct ``out``: the last row before this one (same keys, in ``order``) where ``target``
    holds; null if there is none."""
    value = _match_struct(order, fields, target)
    return keyed_scan(rows, keys, time_us, order, value, "max", False, out, target_rows)


def adjacent_pairs(
    events: DataFrame,
    keys: list[str],
    time_col: str,
    id_col: str,
    first: Column,
    second: Column,
    within_micros: int,
    fields: list[str],
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """Each event where ``first`` holds whose very next event of the same keys (by time, then id)
    satisfies ``second`` and is less than ``within_micros`` later. Pairs may overlap.

    Adds struct ``next`` with the second event's ``_us``, ``id_col`` and ``fields``.
    """
    marked = events.withColumn("_us", F.unix_micros(time_col)).withColumn("_second", second)
    scanned = next_match(
        marked, keys, "_us", ["_us", id_col], F.lit(True), fields + ["_second"], "next", target_rows
    )
    hit = first & F.col("next._second") & (micros_between(F.col("_us"), F.col("next._us")) < within_micros)
    return scanned.where(hit).drop("_second")


def first_following(
    events: DataFrame,
    keys: list[str],
    time_col: str,
    id_col: str,
    start: Column,
    follow: Column,
    fields: list[str],
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """For each event where ``start`` holds, the first later event of the same keys where
    ``follow`` holds, skipping all others, at any distance: struct ``next`` (``_us``,
    ``id_col``, ``fields``), null if none. Also adds the start's own ``_us``."""
    marked = events.withColumn("_us", F.unix_micros(time_col)).withColumn("_start", start)
    scanned = next_match(marked, keys, "_us", ["_us", id_col], follow, fields, "next", target_rows)
    return scanned.where(F.col("_start")).drop("_start")


def last_preceding(
    events: DataFrame,
    keys: list[str],
    time_col: str,
    id_col: str,
    start: Column,
    match: Column,
    fields: list[str],
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """For each event where ``start`` holds, the closest earlier event of the same keys where
    ``match`` holds, at any distance: struct ``prev`` (``_us``, ``id_col``, ``fields``) or null.
    Also adds the event's own ``_us``."""
    marked = events.withColumn("_us", F.unix_micros(time_col)).withColumn("_start", start)
    scanned = previous_match(marked, keys, "_us", ["_us", id_col], match, fields, "prev", target_rows)
    return scanned.where(F.col("_start")).drop("_start")


def flush_times(
    failures: DataFrame,
    keys: list[str],
    time_col: str,
    id_col: str,
    within_micros: int,
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """Add ``flush_us`` to each event: ``within`` plus the earliest event time of the same keys in
    ``[t - within, t]`` (bounds included).

    This is when a per-key buffer is emptied if every event sets a flush timer ``within`` after
    itself and every timer empties the whole buffer: events with equal flush time are flushed
    together. Each event is paired with a probe at ``t - within``; the earliest event at or after
    the probe is a forward ``keyed_scan`` over probes and events together.
    """
    us = F.unix_micros(time_col)
    events = failures.select("*", us.alias("_at"), F.lit(1).alias("_kind"))
    probes = failures.select("*", F.coalesce(F.try_subtract(us, F.lit(within_micros)), F.lit(-MAX_MICROS)).alias("_at"), F.lit(0).alias("_kind"))
    both = events.unionByName(probes)
    scanned = keyed_scan(
        both,
        keys,
        "_at",
        ["_at", "_kind", id_col],
        F.when(F.col("_kind") == 1, F.col("_at")),
        "min",
        True,
        "_earliest",
        target_rows,
    )
    return (
        scanned.where(F.col("_kind") == 0)
        .withColumn("flush_us", F.coalesce(F.try_add("_earliest", F.lit(within_micros)), F.lit(MAX_MICROS)))
        .drop("_at", "_kind", "_earliest")
    )


def bursts(
    failures: DataFrame,
    keys: list[str],
    time_col: str,
    id_col: str,
    within_micros: int,
    min_count: int = 2,
    first_fields: list[str] | None = None,
    extra_aggs: list[Column] | None = None,
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """Group events of each key into flush-timer bursts and keep those of ``min_count`` or more.

    One row per burst: ``keys``, ``failures`` (its size), ``first`` (struct of the first event by
    time then id, with ``first_fields``), ``last_time`` and any ``extra_aggs``. A burst spans at
    most ``within``, so the grouping shuffle is spread over (key, flush time) even for a hot key.
    """
    flushed = flush_times(failures, keys, time_col, id_col, within_micros, target_rows)
    first = F.min(F.struct(F.col(time_col), F.col(id_col), *[F.col(f) for f in first_fields or []]))
    grouped = flushed.groupBy(*keys, "flush_us").agg(
        F.count(F.lit(1)).alias("failures"),
        first.alias("first"),
        F.max(time_col).alias("last_time"),
        *(extra_aggs or []),
    )
    return grouped.where(F.col("failures") >= min_count)


def runs(
    events: DataFrame,
    key: str,
    time_col: str,
    id_col: str,
    gap_micros: int,
    out: str,
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """Add ``out``: the ``id_col`` of the first event of the run that the event belongs to.

    A run is a chain of events of one ``key``, each at most ``gap_micros`` after the one before;
    it may last for any time. Events without a key belong to no run and get null. A scan reads its
    input several times, so that the events are stored in the shared folder before each of the two.
    """
    at = ["_us", id_col]
    events = saved(events, "events")
    keyed = events.where(F.col(key).isNotNull()).withColumn("_us", F.unix_micros(time_col))
    linked = keyed_scan(keyed, [key], "_us", at, F.col("_us"), "max", False, "_before", target_rows)
    follows = F.coalesce(micros_between(F.col("_before"), F.col("_us")) <= gap_micros, F.lit(False))
    starts = saved(linked.withColumn("_start", F.when(~follows, F.struct(*at))).drop("_before"), "events")
    found = keyed_scan(starts, [key], "_us", at, F.col("_start"), "max", False, "_earlier", target_rows)
    named = found.withColumn(out, F.coalesce("_start", "_earlier")[id_col]).select(*events.columns, out)
    return named.unionByName(events.where(F.col(key).isNull()), allowMissingColumns=True)
