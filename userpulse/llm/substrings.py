"""Removal of passages that occur earlier in a collection, found with FM-indexes.

Which texts can share a passage is decided by anchors: of the short word sequences in each window,
the one with the smallest hash. Equal windows have equal anchors, so only the surroundings of
anchors that occur twice are gathered, in shards by anchor. Each shard is indexed, and its texts
are streamed through the index to find every window that occurs earlier.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userpulse.llm.common import documents, hashed, slices, window_hashes, words_of
from userpulse.llm.fmindex import FMIndex
from userpulse.session import saved, ship_package

WINDOW_WORDS = 20
ANCHOR_WORDS = 8
# An index holds about this many words.
SHARD_WORDS = 400_000
# The windows of an anchor with more occurrences than this are dealt out one by one, by content.
COMMON_ANCHOR = 2000

SPAN = "struct<start:int,end:int>"


def _window_anchors(words: pa.Array, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window within a text: where it starts and where its anchor does, as places in
    ``words``, and the anchor's hash."""
    hashes = hashed(words)
    if len(hashes) < WINDOW_WORDS:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    grams = window_hashes(hashes, ANCHOR_WORDS)
    choices = np.lib.stride_tricks.sliding_window_view(grams, WINDOW_WORDS - ANCHOR_WORDS + 1)
    starts = np.arange(len(choices))
    ends = np.repeat(bounds[1:], np.diff(bounds))[: len(choices)]
    starts = starts[starts + WINDOW_WORDS <= ends]
    anchors = starts + choices.argmin(axis=1)[starts]
    return starts, anchors, grams[anchors].view(np.int64)


def _anchors(batches):
    for batch in batches:
        for first, texts in slices(batch.column(1)):
            words, bounds = words_of(texts)
            _, places, anchors = _window_anchors(words, bounds)
            new = np.diff(places, prepend=-1) != 0
            owners = first + np.searchsorted(bounds, places[new], side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owners)), pa.array(anchors[new])], names=["id", "anchor"])


def _joined(words: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Texts of the words between bounds, joined by single spaces."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), words), " ")


def _segments(batches):
    """The words around recurring anchors: one row for each run of windows with one anchor, or for
    each window if the anchor is common."""
    for batch in batches:
        ids, hits = batch.column(0), batch.column(2)
        for first, texts in slices(batch.column(1)):
            words, bounds = words_of(texts)
            starts, places, anchors = _window_anchors(words, bounds)
            # An anchor that recurs for one text does so for all.
            known = hits.slice(first, len(texts)).flatten()
            names = known.field("anchor").to_numpy()
            common = names[known.field("common").to_numpy(zero_copy_only=False)]
            hit = np.isin(anchors, names)
            starts, places, anchors = starts[hit], places[hit], anchors[hit]
            if not len(starts):
                continue
            single = np.isin(anchors, common)
            firsts = np.flatnonzero((np.diff(places, prepend=-1) != 0) | single)
            begins = starts[firsts]
            sizes = starts[np.append(firsts[1:], len(starts)) - 1] + WINDOW_WORDS - begins
            ends = np.concatenate(([0], np.cumsum(sizes)))
            inside = np.repeat(begins - ends[:-1], sizes) + np.arange(ends[-1])
            owners = np.searchsorted(bounds, begins, side="right") - 1
            yield pa.RecordBatch.from_arrays([
                ids.take(pa.array(first + owners)), pa.array(begins - bounds[owners], pa.int32()),
                pa.array(sizes, pa.int32()), pa.array(anchors[firsts], mask=single[firsts]),
                _joined(words.take(pa.array(inside)), ends),
            ], names=["id", "start", "n_words", "anchor", "words"])


def _search(table: pa.Table) -> pa.Table:
    """The spans (id, start, end) of a shard's segments whose windows occur earlier in it."""
    table = table.sort_by([("id", "ascending"), ("start", "ascending")])
    words, bounds = words_of(table["words"].combine_chunks())
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64) + 1
    # A zero after each segment keeps patterns from crossing into the next.
    text = np.insert(codes, bounds[1:], 0)
    sizes = np.diff(bounds)
    begins = bounds[:-1] + np.arange(len(sizes))
    windows = sizes - WINDOW_WORDS + 1
    owners = np.repeat(np.arange(len(sizes)), windows)
    inside = np.arange(len(owners)) - np.repeat(np.cumsum(windows) - windows, windows)
    found = FMIndex(text, WINDOW_WORDS).earlier(text, begins[owners] + inside, WINDOW_WORDS)
    owner = np.searchsorted(begins, found, side="right") - 1
    start = table["start"].to_numpy()[owner] + found - begins[owner]
    new = (np.diff(found, prepend=-2) != 1) | (np.diff(owner, prepend=-1) != 0)
    firsts = np.flatnonzero(new)
    lasts = np.append(firsts[1:], len(found)) - 1
    return pa.table({
        "id": table["id"].to_numpy()[owner[firsts]],
        "start": pa.array(start[firsts], pa.int32()),
        "end": pa.array(start[lasts] + WINDOW_WORDS if len(found) else start, pa.int32()),
    })


def repeated_spans(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, start, end): spans of words that lie in a window of ``WINDOW_WORDS`` which also starts
    earlier, in a text with a smaller key or further up in the same text. Spans may overlap.

    Equal segments are reduced to the first before they are indexed, so a passage that a third of
    all texts share takes one place in one index.
    """
    ship_package(df.sparkSession)
    texts = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    anchors = saved(texts.mapInArrow(_anchors, "id long, anchor long"), "anchors")
    often = anchors.groupBy("anchor").count().where("count > 1")
    hits = anchors.join(often, "anchor").groupBy("id").agg(
        F.collect_set(F.struct("anchor", (F.col("count") > COMMON_ANCHOR).alias("common"))).alias("hits"))
    segments = saved(texts.join(hits, "id").select("id", "text", "hits").mapInArrow(
        _segments, "id long, start int, n_words int, anchor long, words string").withColumns({
            "d1": F.xxhash64("words"), "d2": F.xxhash64("words", F.lit(1)),
            "place": F.col("id").cast("decimal(20,0)") * F.lit(2**32).cast("decimal(11,0)") + F.col("start"),
        }), "segments")
    # Places differ, so the copies of a common passage are dealt to all tasks when they meet the first ones.
    firsts = segments.groupBy("d1", "d2").agg(F.min("place").alias("place")).withColumn("first", F.lit(True))
    marked = saved(segments.join(firsts, ["d1", "d2", "place"], "left").select(
        "id", "start", "n_words", F.coalesce("first", F.lit(False)).alias("first"),
        F.coalesce("anchor", "d1").alias("anchor"), F.when(F.col("first"), F.col("words")).alias("words")), "marked")
    again = marked.where("not first").select("id", "start", (F.col("start") + F.col("n_words")).alias("end"))
    distinct = marked.where("first")
    n_shards = distinct.agg(F.ceil(F.sum("n_words") / SHARD_WORDS)).first()[0] or 1
    shard = F.pmod(F.xxhash64("anchor"), F.lit(n_shards)).alias("shard")
    found = distinct.select("id", "start", "words", shard).groupBy("shard").applyInArrow(
        _search, "id long, start int, end int")
    return again.unionByName(found)


def _kept(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The number of words, that of words inside the spans, and the others, for each text."""
    parts = []
    for first, part in slices(texts):
        words, bounds = words_of(part)
        own = spans.slice(first, len(part))
        owners = np.repeat(np.arange(len(part)), pc.fill_null(pc.list_value_length(own), 0))
        own = own.flatten()
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, bounds[owners] + own.field("start").to_numpy(), 1)
        np.add.at(change, bounds[owners] + own.field("end").to_numpy(), -1)
        keep = np.cumsum(change)[:-1] == 0
        kept = np.concatenate(([0], np.cumsum(keep)))[bounds]
        parts.append(pa.StructArray.from_arrays([
            pa.array(np.diff(bounds)), pa.array(np.diff(bounds) - np.diff(kept)),
            _joined(words.filter(pa.array(keep)), kept)], names=["n_words", "n_removed", "text"]))
    return pa.concat_arrays(parts)


def without_repeats(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with ``n_words``, ``n_removed`` and ``kept_text``: the words outside
    :func:`repeated_spans`, joined by single spaces. Keys are distinct integers. Null texts have
    no words; columns of these names in ``df`` are replaced, all others stay."""
    spans = repeated_spans(df, key, text).groupBy(F.col("id").alias("_id")).agg(
        F.collect_list(F.struct("start", "end")).alias("_spans"))
    kept = F.arrow_udf(_kept, "n_words long, n_removed long, text string")
    return df.join(spans, F.col(key) == F.col("_id"), "left").withColumn(
        "_kept", kept(F.col(text), F.col("_spans"))).withColumns({
            "n_words": F.col("_kept.n_words"), "n_removed": F.col("_kept.n_removed"),
            "kept_text": F.col("_kept.text")}).drop("_id", "_spans", "_kept")


def deduplicated(df: DataFrame, key: str = "doc_id", text: str = "text", size: str = "n_chars") -> DataFrame:
    """``df`` without repeated passages. Texts that have none stay as they are, texts with nothing
    else are left out, and a column ``size`` is brought up to date."""
    done = without_repeats(df, key, text)
    done = done.where("n_removed = 0 or n_removed < n_words").withColumn(
        text, F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col(text)))
    if size in df.columns:
        done = done.withColumn(size, F.length(text).cast(df.schema[size].dataType))
    return done.select(df.columns)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat an earlier passage, and a digest of the others."""
    return without_repeats(documents(spark, tables_dir).select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
