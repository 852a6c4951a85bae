"""Helpers that several text operators share."""

from __future__ import annotations

import ctypes

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession


# Texts are handled in slices of about this many characters, so that the arrays made from a
# batch stay small next to a task's memory. Slices change no result.
SLICE_CHARS = 1_000_000


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet")


def shared_file(spark: SparkSession, path: str) -> Broadcast:
    """The bytes of a vocabulary file (at most a few MB) for every executor."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _hand_back_memory() -> None:
    """Return freed memory to the system. Executors keep their Python workers for later stages, and what
    those don't return adds up."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(texts: pa.Array):
    """Consecutive parts of ``texts`` of about ``SLICE_CHARS`` bytes each, nulls as empty."""
    texts = pc.fill_null(texts, "")
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + SLICE_CHARS, side="right")))
        yield start, texts.slice(start, end - start)
        start = end
    _hand_back_memory()


def strings(values: pa.Array) -> list[str]:
    """The Python strings of many short values, faster than one by one."""
    return values.to_numpy(zero_copy_only=False).tolist()


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in one array, and where each text's words start and end in it.

    A word is a run of characters other than space and U+0009 to U+000D.
    """
    lists = pc.ascii_split_whitespace(texts)
    flat = lists.flatten()
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    full = pc.greater(pc.binary_length(flat), 0)
    kept = np.concatenate(([0], np.cumsum(full.to_numpy(zero_copy_only=False))))
    return flat.filter(full), kept[offsets]


def joined(words: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Texts of the words between bounds, joined by single spaces."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), words), " ")


def hashed(words: pa.Array) -> np.ndarray:
    """64-bit hashes of ``words``; each distinct word is hashed once."""
    coded = words.dictionary_encode()
    distinct = np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings(coded.dictionary)), np.uint64, len(coded.dictionary))
    return distinct[coded.indices.to_numpy()] if len(words) else distinct


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive entries (none where there are fewer)."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for i in range(size):
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + count])
    return out
