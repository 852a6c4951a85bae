"""Runs of repeated words against a plain search. All texts are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from userpulse.llm.recompression import RunLengthGrammar
from userpulse.llm.repetitions import repetitions, run_digests, runs_of


def plain_runs(words, least):
    """Every longest stretch that repeats with some period, by comparing all words."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at - start + period >= max(least, 2 * period):
                found.setdefault((start, at - start + period), period)
            at += at == start
    return sorted((start, length, period) for (start, length), period in found.items())


def periodic(rng, letters, length):
    words = [rng.randrange(letters) for _ in range(length)]
    first, period = rng.randrange(length + 1), rng.randint(1, 9)
    return [words[i] if i < first + period else words[first + (i - first) % period] for i in range(length)]


@pytest.mark.parametrize("least", [2, 12])
def test_runs_equal_a_plain_search(least):
    rng = random.Random(7)
    for _ in range(400):
        texts = [periodic(rng, rng.choice([1, 2, 3, 9]), rng.choice([0, 1, 7, 30, 70])) for _ in range(4)]
        bounds = np.cumsum([0, *map(len, texts)])
        found = runs_of(np.array(sum(texts, []), np.int64), bounds, least)
        assert [tuple(x) for x in found.tolist()] == [
            (i, *run) for i, text in enumerate(texts) for run in plain_runs(text, least)]


def test_grammar_tells_how_far_places_agree():
    rng = random.Random(8)
    for letters in (1, 2, 5):
        text = [100, *periodic(rng, letters, 80), 101]
        places = [(a, b) for a in range(len(text)) for b in range(len(text)) if a != b]
        a, b = np.array(places).T
        grammar = RunLengthGrammar(np.array(text))

        def agree(i, j, way):
            count = 0
            while 0 <= min(i, j) and max(i, j) < len(text) and text[i] == text[j]:
                count, i, j = count + 1, i + way, j + way
            return count

        assert grammar.common(a, b).tolist() == [agree(i, j, 1) for i, j in places]
        assert grammar.common(a, b, backward=True).tolist() == [agree(i, j, -1) for i, j in places]


ROWS = [
    (1, "a b c " * 8 + "end", "x", 1), (2, None, "x", 1), (3, "", None, None), (4, " \t\n ", "x", 1),
    (5, "one two three", "x", 1), (6, "Ja ja " * 12, "x", 1), (7, "w " * 30000, "x", 1),
    (8, " ".join(map(str, range(9000))) + " 1 2 1 2", "x", 1), (1, "a b c " * 8 + "end", "x", 1),
]


def test_repetitions_of_odd_rows(spark):
    # Other columns carry the names of results.
    df = spark.createDataFrame(ROWS, "doc_id long, text string, runs string, n_words int")
    done = repetitions(df).collect()
    assert len(done) == len(ROWS)
    rows = {row["doc_id"]: row for row in done}
    for key, text, _, _ in ROWS:
        words = (text or "").replace("\t", " ").replace("\n", " ").split(" ")
        words = [word for word in words if word]
        runs = plain_runs(words, 12) if len(words) < 10000 else [(0, len(words), 1)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert rows[key]["n_words"] == len(words)
        assert [tuple(x) for x in rows[key]["runs"]] == runs
        assert rows[key]["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert repetitions(df.where("doc_id < 0")).count() == 0


def test_digests_name_the_longest_run(spark):
    text = "x y " * 7 + "- " + "p q r " * 5 + "s"
    df = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    first, none = sorted(run_digests(df).collect())
    assert tuple(first)[:6] == (1, 2, 15, 15, 3, 5000)
    assert first["runs_sha256"] == hashlib.sha256(b"0,14,2\n15,15,3\n").hexdigest()
    assert first["collapsed_sha256"] == hashlib.sha256(b"x y - p q r s").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(none) == (2, 0, None, None, None, None, empty, empty)
