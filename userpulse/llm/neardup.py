"""Near-duplicate groups by a chosen-path set similarity join.

Documents are sets of word shingles. In each of several independent trees, documents branch by
minwise tokens of their sets, which similar documents share: nodes with few documents are compared
exhaustively, larger ones branch on. Comparisons use signatures and only outline groups that may
be alike; within these, links are confirmed on the full sets.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from userpulse.llm.common import documents, hashed, mixed, slices, window_hashes, words_of
from userpulse.operators.graphs import components
from userpulse.session import saved, ship_package

SHINGLE_WORDS = 5
# Linked from this share of common shingles on, in percent.
MIN_SIMILARITY = 75
# A pair at the least similarity misses all of so many trees once in 10 million, where it meets in
# small nodes; more often where most of both texts is a passage that very many documents share.
TREES = 12
SIGNATURE = 128
# Signatures estimate a similarity with a standard error of 0.04. All trees share them, so that a pair
# estimated below this is lost: at the least similarity 3 in 10 billion. Full sets judge the others.
MIN_ESTIMATE = 0.5
# Nodes of up to this many documents are compared exhaustively, in about 0.1 s each.
NODE_DOCUMENTS = 1000
# A larger node in which this share of members is like one of them is a single group.
DENSE_SHARE = 0.9
# Full sets are compared in blocks of about this many documents.
BLOCK_DOCUMENTS = 256
# Documents of a large group that all its blocks have in common.
PIVOTS = 32
# Members of groups are marked in so many bits (8 MB), so that other texts need not be shuffled.
FILTER_BITS = 1 << 26

_FACTORS = mixed(np.arange(1, SIGNATURE + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text: every five consecutive words, A-Z in
    lower case. Fewer words are one shingle; no words give an empty set."""
    words, bounds = words_of(pc.ascii_lower(texts))
    hashes = hashed(words)
    windows = window_hashes(hashes, SHINGLE_WORDS)
    sets = []
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - start >= SHINGLE_WORDS:
            sets.append(np.unique(windows[start : end - SHINGLE_WORDS + 1]))
        else:
            sets.append(window_hashes(hashes[start:end], end - start) if end > start else hashes[:0])
    return sets


def _minima(shingles: np.ndarray) -> np.ndarray:
    least = np.full(SIGNATURE, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 4096):
        part = shingles[at : at + 4096, None] * _FACTORS
        least = np.minimum(least, part.min(axis=0))
    return mixed(least)


def sketched(df: DataFrame, key: str, text: str) -> DataFrame:
    """(id, n_shingles, digest, tokens, signature): a digest of the whole set, its minwise token
    for each tree, and a signature of ``SIGNATURE`` 16-bit minwise values."""
    ship_package(df.sparkSession)

    def sketch(batches):
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                sets = shingle_sets(texts)
                least = [_minima(s) for s in sets]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(texts)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]),
                    pa.array([x[:TREES].view(np.int64) for x in least], pa.list_(pa.int64())),
                    pa.array([x.astype("<u2").tobytes() for x in least]),
                ], names=["id", "n_shingles", "digest", "tokens", "signature"])

    return df.select(F.col(key).cast("long").alias("id"), text).mapInArrow(
        sketch, "id long, n_shingles long, digest binary, tokens array<long>, signature binary")


def _linked(alike, n: int) -> np.ndarray:
    """The first member of each of ``n`` members' component, where ``alike(i, others)`` tells
    which of ``others`` member i is linked to. Members that have been reached aren't compared
    again."""
    root, left = np.arange(n), np.arange(n)
    while len(left):
        first, left = left[0], left[1:]
        reached = [first]
        while reached and len(left):
            near = alike(reached.pop(), left)
            root[left[near]] = first
            reached.extend(left[near])
            left = left[~near]
    return root


def _compare_nodes(batches):
    """Links (a, b) within small nodes (ids, signatures), each group tied to its first member."""
    for batch in batches:
        a, b = [], []
        for ids, signatures in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            table = np.frombuffer(b"".join(signatures), "<u2").reshape(len(ids), SIGNATURE)

            def alike(i, others, table=table):
                return np.count_nonzero(table[others] == table[i], axis=1) >= MIN_ESTIMATE * SIGNATURE

            for i, root in enumerate(_linked(alike, len(ids))):
                if root != i:
                    a.append(ids[i])
                    b.append(ids[root])
        yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _estimate(a: pa.Array, b: pa.Array) -> pa.Array:
    def table(column: pa.Array) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(-1, SIGNATURE)

    return pa.array((table(a) == table(b)).mean(axis=1))


def outlined(sketches: DataFrame) -> DataFrame:
    """Links (a, b) that join every two similar documents into one group, among others.

    ``sketches`` is a stored table with one row per distinct set. A node that is too large for
    exhaustive comparison ties the members that are like one of them to it. If those are nearly all,
    the rest is tied to it as well, to be judged on full sets, and the node is done: even a third of
    all documents need not be told apart further. Otherwise every member goes on to two children, each
    by two more minwise values, so that a similar pair stays together in one child on average,
    however deep the tree.
    """
    signatures = sketches.select("id", "signature")
    nodes = sketches.select("id", F.posexplode("tokens")).select("id", F.xxhash64("pos", "col").alias("node"))
    estimate = F.arrow_udf(_estimate, "double")
    links, level = [], 0
    while True:
        sizes = nodes.groupBy("node").agg(F.count("*").alias("size"), F.min("id").alias("pivot"))
        nodes = saved(nodes.join(sizes.where("size > 1"), "node"), "nodes")
        small = nodes.where(F.col("size") <= NODE_DOCUMENTS).join(signatures, "id")
        links.append(small.groupBy("node").agg(
            F.collect_list("id").alias("ids"), F.collect_list("signature").alias("signatures"))
            .select("ids", "signatures").mapInArrow(_compare_nodes, "a long, b long"))
        large = nodes.where(F.col("size") > NODE_DOCUMENTS)
        if large.isEmpty():
            break
        pivots = signatures.select(F.col("id").alias("pivot"), F.col("signature").alias("_pivot"))
        large = saved(large.join(signatures, "id").join(pivots, "pivot").withColumn(
            "near", estimate("signature", "_pivot") >= MIN_ESTIMATE).drop("_pivot"), "nodes")
        dense = large.groupBy("node").agg(F.avg(F.col("near").cast("int")).alias("share"))
        large = large.join(dense.select("node", (F.col("share") >= DENSE_SHARE).alias("dense")), "node")
        links.append(large.where("(near or dense) and id != pivot").select(
            F.col("id").alias("a"), F.col("pivot").alias("b")))
        level += 1
        # Every node picks its own coordinates.
        picks = [F.pmod(F.xxhash64("node", F.lit(4 * level + i)), F.lit(SIGNATURE)).cast("int") for i in range(4)]
        values = [F.substring("signature", 2 * pick + 1, F.lit(2)) for pick in picks]
        children = F.array(*(F.xxhash64("node", *picks[i : i + 2], *values[i : i + 2]) for i in (0, 2)))
        nodes = large.where("not dense").select("id", F.explode(children).alias("node"))
    found = links[0]
    for more in links[1:]:
        found = found.unionByName(more)
    return found


def _confirm(table: pa.Table) -> pa.Table:
    """Links within one block (id, text), by the full sets of its members."""
    ids = table["id"].to_numpy()
    sets = shingle_sets(pc.fill_null(table["text"], "").combine_chunks())
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    starts = np.concatenate(([0], np.cumsum(sizes)))
    shingles, codes = np.unique(np.concatenate(sets), return_inverse=True)
    marks = np.zeros(len(shingles), np.int64)

    def alike(i: int, others: np.ndarray) -> np.ndarray:
        own = codes[starts[i] : starts[i + 1]]
        marks[own] = 1
        common = np.add.reduceat(marks[codes], starts[:-1])[others]
        marks[own] = 0
        return 100 * common >= MIN_SIMILARITY * (sizes[i] + sizes[others] - common)

    root = _linked(alike, len(ids))
    tied = root != np.arange(len(ids))
    return pa.table({"a": ids[tied], "b": ids[root[tied]]})


def _among(texts: DataFrame, members: DataFrame) -> DataFrame:
    """``texts`` without most of the rows whose id isn't among ``members``; no member is lost."""
    spot = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    part, position = F.floor(spot / 32768), spot % 32768
    marks = members.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(position).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10)
    marked = F.getbit(byte.cast("int"), (position % 8).cast("int")) == 1
    return texts.withColumn("part", part).join(F.broadcast(marks), "part").where(marked).select(texts.columns)


def _links_in_blocks(dealt: DataFrame, texts: DataFrame) -> DataFrame:
    """Confirmed links among members (id, component, block) that share a block."""
    return saved(dealt.join(texts, "id").groupBy("component", "block").applyInArrow(_confirm, "a long, b long"),
                 "confirmed")


def confirmed(groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) that connect all members (id, component) with truly similar sets.

    Groups of any size are dealt into blocks that share some pivots, so that most of a large group
    ends up connected. Members that are not are then compared with every other member, block by
    block: no link is lost, and only the rest pays for it.
    """
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).cast("int").alias("blocks"))
    members = saved(groups.join(sizes, "component"), "members").withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    large = members.where("blocks > 1")
    by_hash = Window.partitionBy("component").orderBy(F.xxhash64("id", F.lit(1)), "id")
    pivots = large.withColumn("_n", F.row_number().over(by_hash)).where(F.col("_n") <= PIVOTS).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    columns = ["id", "component", "block"]
    texts = _among(texts, members)
    links = _links_in_blocks(members.select(columns).unionByName(pivots.select(columns)).distinct(), texts)
    if large.isEmpty():
        return links
    reached = components(links).withColumnRenamed("component", "part")
    # The same components, with every member tied to its first: no path is left to shorten later.
    links = reached.where("id != part").select(F.col("id").alias("a"), F.col("part").alias("b"))
    parts = saved(large.join(reached, "id", "left").withColumn("part", F.coalesce("part", "id")), "parts")
    counts = parts.groupBy("component", "part").count()
    main = counts.groupBy("component").agg(F.max_by("part", F.struct("count", "part")).alias("main"))
    rest = saved(parts.join(main, "component").where("part != main").select("id", "component", "blocks"), "rest")
    if rest.isEmpty():
        return links
    chunks = rest.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).cast("int").alias("chunks"))
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    every_chunk = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    again = rest.join(chunks, "component").withColumn(
        "chunk", F.pmod(F.xxhash64("id", F.lit(2)), F.col("chunks")).cast("int")).withColumn("block", every_block)
    others = large.join(chunks, "component").withColumn("chunk", every_chunk)
    numbered = F.col("chunk") * F.col("blocks") + F.col("block")
    dealt = again.select("id", "component", numbered.alias("block")).unionByName(
        others.select("id", "component", numbered.alias("block"))).distinct()
    return links.unionByName(_links_in_blocks(dealt, texts))


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id, kept) of every row of ``df``, whose integer keys are
    distinct.

    Documents belong together if a chain of links connects them; ``component_id`` is the smallest
    key of the group, and that document is ``kept``. Texts without words are linked with nothing.
    Equal sets are joined first and compared as one.
    """
    sketches = saved(sketched(df, key, text), "sketches")
    some = sketches.where("n_shingles > 0")
    firsts = some.groupBy("digest").agg(F.min("id").alias("first"))
    distinct = saved(some.join(firsts.select(F.col("first").alias("id")), "id", "left_semi")
                     .select("id", "tokens", "signature"), "distinct")
    texts = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    found = components(confirmed(saved(components(outlined(distinct)), "groups"), texts))
    groups = firsts.join(found.withColumnRenamed("id", "first"), "first", "left").select(
        "digest", F.coalesce("component", "first").alias("component_id"))
    joined = some.select("id", "n_shingles", "digest").join(groups, "digest").drop("digest")
    empty = sketches.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return joined.unionByName(empty).withColumn("kept", F.col("id") == F.col("component_id")) \
        .withColumnRenamed("id", key)


def deduplicated(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``df`` that stand for their group; texts without words all stay."""
    kept = near_duplicates(df, key, text).where("kept").select(key)
    return df.join(kept, key, "left_semi").select(df.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(documents(spark, tables_dir))
