"""Packing of token sequences: shortest pack first, over the histogram of lengths.

Documents are cut into pieces of at most one sequence. Lengths are placed longest first, each
into the packs that are still shortest, working on counts only: the plan depends on the
histogram, which has one entry per length, not on the number of documents. The plan is then
joined back to the pieces by their rank within their length.
"""

from __future__ import annotations

import functools
import heapq
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from userpulse.llm.common import documents, shared_file, slices, strings
from userpulse.session import saved, ship_package

CAPACITY = 2048
END_ID = 1
VOCABULARY_FILE = "word_bpe_49k.json"
# A worker forgets its word table beyond this many words, which bounds its memory.
KNOWN_WORDS = 400_000
# Pieces of one length are ranked in buckets of about this many.
BUCKET_ROWS = 500_000

SLOTS = "slot_length int, first_rank long, end_rank long, first_sequence long, slot_offset long"


def _plainer(texts: pa.Array) -> pa.Array:
    """``texts`` with fewer distinct words but the same tokens: A-Z in lower case, as the
    vocabulary has them, and a full stop or comma at a word's end as a word of its own, as it is
    a token of its own. Some letters join a following accent in one case only, so texts with
    separate accents keep their case."""
    if not pc.any(pc.match_substring_regex(texts, "\\p{M}")).as_py():
        texts = pc.ascii_lower(texts)
    return pc.replace_substring_regex(texts, r"([a-z])([.,])(\s|$)", r"\1 \2\3")


class WordTokenizer:
    """Tokenizes whole texts word by word and remembers the words.

    The vocabulary drops white space and never joins words across it, so a text's ids are those
    of its words one after another.
    """

    def __init__(self, vocabulary: bytes):
        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self._forget()

    def _forget(self) -> None:
        self.index: dict[str, int] = {}
        self.ids = np.empty(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        new = [word for word in words if word not in self.index]
        if len(self.index) + len(new) > KNOWN_WORDS:
            self._forget()
            new = words
        if not new:
            return
        encoded = [x.ids for x in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        self.index.update(zip(new, range(len(self.index), len(self.index) + len(new)), strict=True))
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        flat = np.fromiter(chain.from_iterable(encoded), np.uint32, int(sizes.sum()))
        self.ids = np.concatenate([self.ids, flat])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text starts and ends in it."""
        lists = pc.ascii_split_whitespace(_plainer(texts))
        coded = lists.flatten().dictionary_encode()
        words = strings(coded.dictionary)
        self._learn(words)
        places = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        places = places[coded.indices.to_numpy()] if words else places
        starts, sizes = self.starts[places], self.starts[places + 1] - self.starts[places]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[lists.offsets.to_numpy() - lists.offsets[0].as_py()]


@functools.lru_cache(maxsize=2)
def _tokenizer(vocabulary: bytes) -> WordTokenizer:
    return WordTokenizer(vocabulary)


def token_pieces(df: DataFrame, vocabulary_path: str, key: str = "doc_id", text: str = "text",
                 capacity: int = CAPACITY) -> DataFrame:
    """The token ids of every text and an end id, cut into pieces of at most ``capacity``.

    Returns (key, start, length, doc_tokens, ids), ids being binary little-endian unsigned 32-bit
    integers. A null or empty text is one piece that holds the end id alone.
    """
    spark = df.sparkSession
    ship_package(spark)
    vocabulary = shared_file(spark, vocabulary_path)

    def cut(batches):
        tokenizer = _tokenizer(vocabulary.value)
        for batch in batches:
            keys = batch.column(0)
            for first, texts in slices(batch.column(1)):
                ids, bounds = tokenizer.encode(texts)
                rows = []
                for i in range(len(texts)):
                    own = np.append(ids[bounds[i] : bounds[i + 1]], END_ID).astype("<u4")
                    rows += [(first + i, at, min(capacity, len(own) - at), len(own),
                              own[at : at + capacity].tobytes())
                             for at in range(0, len(own), capacity)]
                owner, start, length, total, data = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(owner)), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(total, pa.int64()),
                     pa.array(data, pa.binary())],
                    names=[key, "start", "length", "doc_tokens", "ids"])

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, text).mapInArrow(
        cut, f"`{key}` {kind}, start long, length long, doc_tokens long, ids binary")


def plan(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Places for pieces, given how many there are of each length.

    Each row (length, first rank, end rank, first sequence, offset) puts a run of pieces of one
    length into a run of sequences that were filled alike. Longest lengths go first, into the
    packs with the most room; new packs are opened only for what fits nowhere.
    """
    slots, packs, n_sequences = [], [], 0  # packs: (-room, first sequence, how many)
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if packs and -packs[0][0] >= length:
                room, first, count = heapq.heappop(packs)
                room = -room
            else:
                room, first, count = capacity, n_sequences, -(-left // (capacity // length))
                n_sequences += count
            used = min(left, count)
            slots.append((length, rank, rank + used, first, capacity - room))
            if room > length:
                heapq.heappush(packs, (length - room, first, used))
            if used < count:
                heapq.heappush(packs, (-room, first + used, count - used))
            rank, left = rank + used, left - used
    return slots


def placed(pieces: DataFrame, order: list[str], capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (with a ``length`` from 1 to ``capacity``) with ``sequence_id`` and ``offset``.

    ``order`` names columns that tell all pieces apart. The table is read twice, so it should be
    a stored one. A length that a third of all pieces share is ranked in buckets, whose sizes are
    added up first. The broadcast plan is bounded by ``capacity``, whatever the table's size.
    """
    spark = pieces.sparkSession
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = spark.createDataFrame(plan(histogram, capacity), SLOTS)
    buckets = max(64, -(-sum(histogram.values()) // BUCKET_ROWS))
    dealt = pieces.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    cell = ["length", "_bucket"]
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(*cell).count().select(
        *cell, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    ranked = dealt.withColumn("_rank", F.row_number().over(Window.partitionBy(*cell).orderBy(*order)))
    ranked = ranked.join(sizes, cell).withColumn("_rank", F.col("_rank") - 1 + F.col("_before"))
    fits = (
        (F.col("length") == F.col("slot_length"))
        & (F.col("_rank") >= F.col("first_rank")) & (F.col("_rank") < F.col("end_rank"))
    )
    return ranked.join(F.broadcast(slots), fits).select(
        *pieces.columns,
        (F.col("first_sequence") + F.col("_rank") - F.col("first_rank")).alias("sequence_id"),
        F.col("slot_offset").alias("offset"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens in sequences of 2048, one row per piece."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    pieces = token_pieces(documents(spark, tables_dir), vocabulary)
    pieces = saved(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return placed(pieces, ["doc_id", "start"])
