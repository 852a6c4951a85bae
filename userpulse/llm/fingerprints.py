"""Paragraph sketches of documents whose difference can be read back.

A text's paragraphs are hashed into a small table of cells, each holding a count, the exclusive or
of the digests and that of their check values: an invertible Bloom lookup table. Subtracting the
tables of two versions leaves the paragraphs that differ; cells with a single one reveal it and
let it be removed elsewhere, until all are known. Everything is built-in SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from userpulse.llm.common import documents

# Lines are paragraphs; longer ones are cut at this many characters.
PARAGRAPH_CHARS = 256
HASHES = 3
PEEL_ROUNDS = 16
# Sizes of table to try, one after the other.
TABLE_FACTORS = (1, 2, 4)
# Neighbours are found within ranges of this many ids.
RANGE_IDS = 1024


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def paragraph_digests(text: Column) -> Column:
    """The distinct 64-bit digests of a text's paragraphs; none for null and empty texts."""
    found = F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(f"[^\\n]{{1,{PARAGRAPH_CHARS}}}"), F.lit(0))
    return F.array_distinct(F.transform(found, lambda paragraph: F.xxhash64(paragraph)))


def _places(digest: Column, third: Column) -> list[Column]:
    """The cells of a digest: one in each third of the table."""
    return [F.pmod(F.xxhash64(digest, F.lit(i)), third).cast("int") + i * third for i in range(HASHES)]


def _added(cells: Column, digests: Column, third: Column, sign: Column | int) -> Column:
    """``cells`` with ``digests`` added (or taken away: exclusive or is its own inverse)."""
    keyed = F.transform(digests, lambda d: F.struct(
        d.alias("d"), F.xxhash64(d, F.lit(HASHES)).alias("check"), F.array(*_places(d, third)).alias("at")))

    def fill(keyed: Column) -> Column:
        return F.transform(cells, lambda cell, i: F.aggregate(
            F.filter(keyed, lambda x: F.get(x["at"], F.floor(i / third).cast("int")) == i), cell,
            lambda c, x: F.struct(
                (c["n"] + sign).alias("n"), c["key"].bitwiseXOR(x["d"]).alias("key"),
                c["check"].bitwiseXOR(x["check"]).alias("check"))))

    return _bound(keyed, fill)


def sketch(digests: Column, third: Column) -> Column:
    """The table of ``3 * third`` cells of a set of digests."""
    empty = F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("key"), F.lit(0).cast("long").alias("check"))
    return _added(F.array_repeat(empty, HASHES * third), digests, third, 1)


def difference(a: Column, b: Column, third: Column) -> Column:
    """The digests that are in one of two tables of equal size only, or null where the tables are
    too small to tell."""
    left = F.zip_with(a, b, lambda x, y: F.struct(
        (x["n"] - y["n"]).alias("n"), x["key"].bitwiseXOR(y["key"]).alias("key"),
        x["check"].bitwiseXOR(y["check"]).alias("check")))

    def peel(state: Column, _: Column) -> Column:
        single = F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (
            F.xxhash64(c["key"], F.lit(HASHES)) == c["check"]))

        def remove(single: Column) -> Column:
            # Counts follow the side a digest came from.
            ours = F.array_distinct(F.transform(F.filter(single, lambda c: c["n"] == 1), lambda c: c["key"]))
            theirs = F.array_distinct(F.transform(F.filter(single, lambda c: c["n"] == -1), lambda c: c["key"]))
            cells = _bound(_added(state["cells"], ours, third, -1), lambda x: _added(x, theirs, third, 1))
            return F.when(F.size(single) == 0, state).otherwise(F.struct(
                cells.alias("cells"), F.concat(state["found"], ours, theirs).alias("found")))

        return _bound(single, remove)

    start = F.struct(left.alias("cells"), F.array().cast("array<bigint>").alias("found"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(PEEL_ROUNDS)), start, peel,
        lambda state: F.when(F.forall(state["cells"], lambda c: (c["n"] == 0) & (c["key"] == 0)), state["found"]))


def thirds(n_digests: Column) -> Column:
    """A third of the cells that a table needs to give back ``n_digests``."""
    return (F.floor(n_digests / 2) + 3).cast("int")


def likeness(a: Column, b: Column) -> Column:
    """Shared paragraphs over all paragraphs of two sets of digests, from their sketches.

    A table that can't be read back is tried again at two and four times the size; should that
    fail as well, the sets themselves are compared. Two empty sets are alike (1).
    """
    def attempt(found: Column, factor: Column) -> Column:
        return F.coalesce(found, _bound(thirds(F.size(a) + F.size(b)) * factor, lambda third: F.array_size(
            difference(sketch(a, third), sketch(b, third), third))))

    tried = F.aggregate(F.array(*map(F.lit, TABLE_FACTORS)), F.lit(None).cast("int"), attempt)
    differing = F.coalesce(tried, F.size(F.array_except(a, b)) + F.size(F.array_except(b, a)))
    total = F.size(a) + F.size(b)
    return F.when(total == 0, 1.0).otherwise(_bound(differing, lambda d: (total - d) / (total + d)))


def fingerprint(digests: Column) -> Column:
    """The sketch of a text at its own size as a string: count, digest and check of each cell."""
    def written(third: Column) -> Column:
        return F.array_join(F.transform(sketch(digests, third), lambda c: F.concat(
            F.hex(c["n"]), F.lit("."), F.hex(c["key"]), F.lit("."), F.hex(c["check"]))), ",")

    return _bound(thirds(F.size(digests)), written)


def with_next_text(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, text, next_text) with the text of the next smaller key; the smallest key gets that of
    the largest. Keys are distinct integers.

    Texts are shuffled once, into ranges of keys. Only the first text of each range is sent to
    the range above it.
    """
    ranged = df.select(key, F.coalesce(text, F.lit("")).alias(text)).withColumn(
        "_range", F.floor(F.col(key) / RANGE_IDS))
    down = Window.partitionBy("_range").orderBy(F.desc(key))
    inside = ranged.withColumn("_next", F.lead(text).over(down))
    tops = df.groupBy(F.floor(F.col(key) / RANGE_IDS).alias("_range")).agg(F.max(key).alias("_top"))
    # One short row per range; ranges without rows are skipped.
    order = Window.orderBy(F.desc("_range"))
    follows = tops.select(
        "_range", F.coalesce(F.lead("_top").over(order), F.first("_top").over(order)).alias("_follower"))
    first_texts = follows.join(
        df.select(F.col(key).alias("_follower"), F.coalesce(text, F.lit("")).alias("_first")), "_follower")
    return inside.join(first_texts.select("_range", "_first"), "_range").select(
        key, text, F.coalesce("_next", "_first").alias("next_text"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, whose second half is replaced by
    the beginning of the next document; and how alike they and the next document are."""
    df = with_next_text(documents(spark, tables_dir))
    half = F.floor(F.length("text") / 2).cast("int")
    df = df.withColumn("edited", F.concat(
        F.substring(F.col("text"), F.lit(1), F.length("text") - half),
        F.substring(F.col("next_text"), F.lit(1), half)))
    df = df.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        paragraph_digests(F.col("text")).alias("own"),
        paragraph_digests(F.col("edited")).alias("changed"),
        paragraph_digests(F.col("next_text")).alias("other"))
    own, changed, other = F.col("own"), F.col("changed"), F.col("other")
    return df.select(
        "doc_id", "n_chars", "edited_sha256", fingerprint(own).alias("fingerprint"),
        fingerprint(changed).alias("edited_fingerprint"), likeness(own, changed).alias("near_edited"),
        likeness(own, other).alias("near_next"))
