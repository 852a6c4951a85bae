"""Near-duplicate groups by SimHash fingerprints, found by hashing small balls around them.

Two fingerprints that differ in few bits have a value half-way between them, so both meet if each
emits every value within half that distance. Only what lands on the same value is compared.

Differing bits are spread over three blocks, and two of the blocks hold at most two thirds of them. So
fingerprints first meet on two blocks at a time, where half the distance is a single bit: 129 values each
instead of 2081. Values on which very many fingerprints land are crowded; those fingerprints meet again
on all 64 bits, where few can be so close to one value.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userpulse.llm.common import documents, slices, strings, words_of
from userpulse.operators.graphs import components
from userpulse.session import saved, ship_package

SHINGLE_WORDS = 4
HASH_SEED = 42
# Fingerprints are linked if they differ in at most this many bits.
MAX_DISTANCE = 4
# The bits of the three blocks.
BLOCKS = [range(0, 21), range(21, 42), range(42, 64)]
# So many values lie within half the distance of a fingerprint, and so many fingerprints within half the
# distance of a value. More on one value are crowded.
BALL = 1 + 64 + 64 * 63 // 2
# Shorter runs are compared pair by pair, all at once.
SHORT_RUN = 8

_LOW_BITS = np.uint64(0x0101010101010101)


def _shingles(words: pa.Array, bounds: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The shingles of texts given by their words, and where each text's shingles start and end. Texts
    of fewer words have one."""
    size = SHINGLE_WORDS
    counts = np.diff(bounds)
    short = counts < size
    sizes = np.where(short, counts > 0, counts - size + 1)
    places = np.arange(max(0, len(words) - size + 1))
    ends = np.repeat(bounds[1:], counts)[: len(places)]
    places = pa.array(places[places + size <= ends])
    full = pc.binary_join_element_wise(*(words.slice(i).take(places) for i in range(size)), " ") \
        if len(places) else pa.array([], pa.string())
    if short.any():
        few = np.flatnonzero(short & (counts > 0))
        whole = [" ".join(words.slice(bounds[i], counts[i]).to_pylist()) for i in few]
        # Short texts come last, then all are put in order.
        starts = np.concatenate(([0], np.cumsum(np.where(short, 0, sizes))))
        order = np.insert(np.arange(len(full)), starts[few], len(full) + np.arange(len(few)))
        full = pa.concat_arrays([full, pa.array(whole, full.type)]).take(pa.array(order))
    return full, np.concatenate(([0], np.cumsum(sizes)))


def fingerprints_of(texts: pa.Array) -> np.ndarray:
    """The SimHash of each text's word shingles, A-Z in lower case and repeats included: a bit is set
    if it is in more than half of their hashes. Texts without words have fingerprint 0."""
    shingles, bounds = _shingles(*words_of(pc.ascii_lower(texts)))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, strings(shingles), repeat(HASH_SEED)), np.uint64, len(shingles))
    found = np.zeros(len(texts), np.uint64)
    some = np.flatnonzero(np.diff(bounds))
    if len(some):
        # Eight bits of each hash, one in each byte, are added up at once, for at most 255 hashes.
        cuts = np.union1d(bounds[some], np.arange(0, len(hashes), 255))
        counts = np.stack([np.add.reduceat(hashes >> np.uint64(i) & _LOW_BITS, cuts) for i in range(8)], axis=1)
        counts = counts.astype("<u8").view(np.uint8).reshape(-1, 8, 8).transpose(0, 2, 1).reshape(-1, 64)
        ones = np.add.reduceat(counts, np.searchsorted(cuts, bounds[some]), axis=0, dtype=np.int64)
        majority = 2 * ones > np.diff(bounds)[some, None]
        found[some] = np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel()
    return found


def fingerprinted(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, fingerprint) of every row; fingerprints are 64 bits in a long."""
    ship_package(df.sparkSession)

    def sketch(batches):
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(fingerprints_of(texts).view(np.int64))],
                    names=["id", "fingerprint"])

    return df.select(F.col(key).cast("long").alias("id"), text).mapInArrow(sketch, "id long, fingerprint long")


def _flips(bits: list[int], most: int) -> list[int]:
    """Every choice of up to ``most`` of ``bits``, as 64-bit signed numbers."""
    return [int(np.uint64(sum(1 << bit for bit in chosen)).view(np.int64))
            for n in range(most + 1) for chosen in combinations(bits, n)]


def _ball(prints: DataFrame, kept_bits: list[list[int]], most: int) -> DataFrame:
    """(value, fingerprint): for each choice of kept bits, all values within ``most`` of them."""
    around = [(keep, flip) for bits in kept_bits
              for keep in [int(np.uint64(sum(1 << bit for bit in bits)).view(np.int64))]
              for flip in _flips(bits, most)]
    near = F.explode(F.array(*(F.struct(F.lit(k).cast("long").alias("keep"), F.lit(x).cast("long").alias("flip"))
                               for k, x in around)))
    return prints.select("fingerprint", near.alias("near")).select(
        F.col("fingerprint").bitwiseAND(F.col("near.keep")).bitwiseXOR(F.col("near.flip")).alias("value"), "fingerprint")


def _links_in_runs(values: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all close fingerprints which share a value; ``values`` are sorted."""
    starts = np.flatnonzero(np.diff(values, prepend=~values[:1]))
    sizes = np.diff(starts, append=len(values))
    a, b = [prints[:0]], [prints[:0]]
    short = np.flatnonzero((sizes > 1) & (sizes <= SHORT_RUN))
    for lag in range(1, SHORT_RUN):
        for at in range(SHORT_RUN - lag):
            firsts = starts[short[sizes[short] > at + lag]] + at
            x, y = prints[firsts], prints[firsts + lag]
            close = (np.bitwise_count(x ^ y) <= MAX_DISTANCE) & (x != y)
            a.append(x[close])
            b.append(y[close])
    for run in np.flatnonzero(sizes > SHORT_RUN):
        left = np.unique(prints[starts[run] : starts[run] + sizes[run]])
        while len(left):
            # Everything that a chain of links connects to the first is tied to it.
            reached, left = [left[0]], left[1:]
            while reached and len(left):
                one = reached.pop()
                close = np.bitwise_count(left ^ one) <= MAX_DISTANCE
                a.append(left[close])
                b.append(np.full(int(close.sum()), one))
                reached.extend(left[close])
                left = left[~close]
    return np.concatenate(a), np.concatenate(b)


def _rows(a: np.ndarray, b: np.ndarray | None = None) -> pa.RecordBatch:
    """Links, or fingerprints without one."""
    b = pa.nulls(len(a), pa.int64()) if b is None else pa.array(b.view(np.int64))
    return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), b], names=["a", "b"])


def _met(values: np.ndarray, prints: np.ndarray, crowd: int):
    """What is found among complete runs of sorted values."""
    if len(values):
        starts = np.flatnonzero(np.diff(values, prepend=~values[:1]))
        sizes = np.diff(starts, append=len(values))
        crowded = np.repeat(sizes > crowd, sizes)
        yield _rows(prints[crowded])
        yield _rows(*_links_in_runs(values[~crowded], prints[~crowded]))


def _meet(batches, crowd: int):
    """Links (a, b) between fingerprints, from rows sorted by value. Where more than ``crowd`` share a
    value, they are passed on without a ``b``, so that a task holds no more of a value's rows."""
    values, prints, crowded = np.empty(0, np.int64), np.empty(0, np.uint64), None
    for batch in batches:
        new, more = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
        if crowded is not None:
            same = np.searchsorted(new, crowded, side="right")
            yield _rows(more[:same])
            new, more = new[same:], more[same:]
        if not len(new):
            continue
        crowded = None
        values, prints = np.concatenate([values, new]), np.concatenate([prints, more])
        last = np.searchsorted(values, values[-1])
        yield from _met(values[:last], prints[:last], crowd)
        values, prints = values[last:], prints[last:]
        if len(values) > crowd:
            yield _rows(prints)
            crowded, values, prints = values[0], values[:0], prints[:0]
    yield from _met(values, prints, crowd)


def links(prints: DataFrame, crowd: int = BALL) -> DataFrame:
    """Links (a, b) that connect all of the distinct ``fingerprint`` values which differ in at most
    ``MAX_DISTANCE`` bits. Values on which more than ``crowd`` fingerprints land are crowded."""
    def met(ball: DataFrame, crowd: int) -> DataFrame:
        return saved(ball.repartition("value").sortWithinPartitions("value").mapInArrow(
            lambda batches: _meet(batches, crowd), "a long, b long").distinct(), "met")

    two_blocks = [[bit for block in BLOCKS if block is not other for bit in block] for other in BLOCKS]
    found = met(_ball(prints, two_blocks, MAX_DISTANCE * 2 // 3 // 2), crowd)
    crowded = found.where("b is null").select(F.col("a").alias("fingerprint"))
    found = found.where("b is not null")
    if crowded.isEmpty():
        return found
    return found.unionByName(met(_ball(crowded, [list(range(64))], MAX_DISTANCE // 2), BALL))


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint, component_id) of every row of ``df``, whose integer keys are distinct.

    Documents belong together if a chain of links connects their fingerprints; ``component_id`` is the
    smallest key of the group. Fingerprints are 16 hexadecimal digits. Null and empty texts have
    fingerprint 0, which is linked like any other.
    """
    prints = saved(fingerprinted(df, key, text), "fingerprints")
    firsts = saved(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), "firsts")
    found = components(links(firsts.select("fingerprint"))).withColumnRenamed("id", "fingerprint")
    groups = firsts.join(found, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = groups.join(least, "component").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        F.col("id").alias(key), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the group that it belongs to."""
    return near_duplicates(documents(spark, tables_dir))
