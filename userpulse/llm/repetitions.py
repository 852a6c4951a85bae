"""Stretches of texts that repeat themselves: the same few words over and over.

A run is a stretch of consecutive words that repeats with some period at least twice and can't be
extended. Any run with period q holds two neighbouring multiples of q, so these are the candidates: for
all periods together a few for each word. How far a candidate's repetition reaches to both sides is
read from a grammar of the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from userpulse.llm.common import joined, slices, words_of
from userpulse.llm.recompression import RunLengthGrammar
from userpulse.session import ship_package

# Runs are at least this many words long.
MIN_WORDS = 12
# Candidates are extended in batches of about this many.
BATCH = 500_000

RUNS = "array<struct<start:long,length:long,period:long>>"
_RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _candidates(sequence: np.ndarray, owner: np.ndarray, longest: int):
    """Batches of (place, period): places that are multiples of the period and hold the same word as
    the place one period later, in the same text. Periods rise."""
    places, periods, waiting = [], [], 0
    for period in range(1, longest // 2 + 1):
        grid = sequence[::period]
        found = np.flatnonzero(grid[:-1] == grid[1:]) * period
        found = found[owner[found] == owner[found + period]]
        if len(found):
            places.append(found)
            periods.append(np.full(len(found), period))
            waiting += len(found)
        if waiting > BATCH:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, waiting = [], [], 0
    if waiting:
        yield np.concatenate(places), np.concatenate(periods)


def runs_of(codes: np.ndarray, bounds: np.ndarray, least: int = MIN_WORDS) -> np.ndarray:
    """The runs in texts of word numbers, one row (text, start, length, period) each, in this order.

    ``bounds`` tells where each text starts and ends in ``codes``. Starts count from the text's first
    word; the period is the smallest one, and a run is at least twice as long.
    """
    n_texts, sizes = len(bounds) - 1, np.diff(bounds)
    if not len(codes) or sizes.max() < max(2, least):
        return np.empty((0, 4), np.int64)
    # A word of its own before each text and at the end: no repetition crosses it.
    marks = int(codes.max()) + 1 + np.arange(n_texts + 1)
    sequence = np.insert(codes.astype(np.int64), bounds, marks)
    owner = np.append(np.repeat(np.arange(n_texts), sizes + 1), n_texts)
    grammar = RunLengthGrammar(sequence)
    known = np.empty((0, 3), np.int64)
    for places, periods in _candidates(sequence, owner, int(sizes.max())):
        after = grammar.common(places, places + periods)
        before = grammar.common(places, places + periods, backward=True)
        start, length = places - before + 1, before + after - 1 + periods
        full = length >= np.maximum(least, 2 * periods)
        known = np.concatenate([known, np.column_stack([start, length, periods])[full]])
        # A repetition shows at all multiples of its period; the smallest came first.
        first = np.unique(known[:, 0] * (len(sequence) + 1) + known[:, 1], return_index=True)[1]
        known = known[np.sort(first)]
    text = owner[known[:, 0]]
    found = np.column_stack([text, known[:, 0] - (bounds[:-1] + np.arange(n_texts))[text] - 1, known[:, 1:]])
    return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]


def repetitions(df: DataFrame, key: str = "doc_id", text: str = "text", least: int = MIN_WORDS) -> DataFrame:
    """(key, n_words, runs, collapsed) of every row of ``df``.

    ``runs`` are the start, length and smallest period of each stretch of at least ``least`` words that
    repeats itself at least twice, by start and then period. ``collapsed`` are the words that are left,
    joined by single spaces, when only the first period of each run stays. Null texts have no words.
    Texts are searched whole; repeated keys and other columns do no harm.
    """
    ship_package(df.sparkSession)

    def search(batches):
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                words, bounds = words_of(texts)
                found = runs_of(words.dictionary_encode().indices.to_numpy(), bounds, least)
                start = bounds[found[:, 0]] + found[:, 1]
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, start + found[:, 3], 1)
                np.add.at(change, start + found[:, 2], -1)
                keep = np.cumsum(change)[:-1] == 0
                ends = np.searchsorted(found[:, 0], np.arange(len(texts) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(texts)), pa.array(np.diff(bounds)),
                    pa.ListArray.from_arrays(
                        pa.array(ends), pa.StructArray.from_arrays(
                            [pa.array(found[:, i]) for i in (1, 2, 3)], fields=list(_RUN_TYPE.value_type))),
                    joined(words.filter(pa.array(keep)), np.concatenate(([0], np.cumsum(keep)))[bounds]),
                ], names=[key, "n_words", "runs", "collapsed"])

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, text).mapInArrow(search, f"`{key}` {kind}, n_words long, runs {RUNS}, collapsed string")


def run_digests(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How often each text of ``df`` repeats itself, its longest run, and digests of all runs and of
    the text without its repetitions."""
    def listed(run: Column) -> Column:
        return F.concat_ws(",", *(run[x].cast("string") for x in ("start", "length", "period")))

    longest = F.array_max(F.transform("runs", lambda x: F.struct(
        x["length"].alias("length"), (-x["start"]).alias("start"), (-x["period"]).alias("period"))))
    done = repetitions(df, key, text).withColumn("longest", longest)
    start, length, period = -F.col("longest.start"), F.col("longest.length"), -F.col("longest.period")
    return done.select(
        key, F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"),
        period.alias("period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda x: F.concat(listed(x), F.lit("\n"))), ""), 256)
        .alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
