"""SimHash groups against all pairs of fingerprints. All texts are made up for the tests."""

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from userpulse.llm import simhash
from userpulse.operators.graphs import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """The smallest key that a chain of close fingerprints leads to."""
    group = {key: key for key in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_groups_of_odd_rows_equal_all_pairs(spark):
    rng = random.Random(3)
    long = [f"w{rng.randrange(500)}" for _ in range(900)]
    texts = [None, "", " \n", "one", "One", "one two three", "É ñ 漢字 ß É ñ", "x" * 9000, " ".join(long)]
    for i in range(12):
        texts.append(" ".join(long[:i * 60] + ["new"] + long[i * 60:]))
    texts += [" ".join(rng.sample(long, 30)) for _ in range(40)] + texts[-3:]
    df = spark.createDataFrame(
        [(3 * i + 5, text, "x", -1) for i, text in enumerate(texts)],
        "doc_id long, text string, fingerprint string, component_id int")
    prints = {3 * i + 5: plain_fingerprint(text) for i, text in enumerate(texts)}
    groups = plain_groups(prints)
    assert {tuple(row) for row in simhash.near_duplicates(df).collect()} == {
        (key, f"{prints[key]:016x}", groups[key]) for key in prints}
    assert len(set(groups.values())) < len(set(prints.values()))
    assert simhash.near_duplicates(df.where("doc_id < 0")).count() == 0


def test_links_connect_all_close_fingerprints(spark):
    # A low bound makes many values crowded, so that their fingerprints meet on all bits.
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(6)] + [0, 2**64 - 1]
    prints = {centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
              for centre in centres for _ in range(60)}
    signed = {int(np.uint64(x).view(np.int64)): x for x in prints}
    df = spark.createDataFrame([(x,) for x in signed], "fingerprint long")
    expected = plain_groups(signed)
    for bound in (simhash.BALL, 12):
        found = components(simhash.links(df, bound)).collect()
        root = {x: x for x in signed} | {row["id"]: row["component"] for row in found}
        assert root == expected


def test_short_texts_are_one_shingle(spark):
    df = spark.createDataFrame([(1, "a B"), (2, "a b"), (3, "c")], "doc_id long, text string")
    found = {row["doc_id"]: row["fingerprint"] for row in simhash.near_duplicates(df).collect()}
    assert found[1] == found[2] == f"{xxhash.xxh64_intdigest(b'a b', 42):016x}"
    spark_hash = spark.range(1).select(F.hex(F.xxhash64(F.lit("c")))).first()[0]
    assert found[3] == spark_hash.lower().rjust(16, "0")
