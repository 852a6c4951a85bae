"""Collocations against plain counting. All texts are made up for the tests."""

import random
import re
from collections import Counter

from userpulse.llm import phrases
from userpulse.llm.automata import CountTransducer


def test_transducer_gives_back_all_counts():
    rng = random.Random(5)
    for letters in (2, 4, 30):
        counts = {tuple(str(rng.randrange(letters)) for _ in range(rng.randrange(5))): rng.randint(1, 20)
                  for _ in range(300)}
        automaton = CountTransducer(sorted(counts.items()))
        assert dict(automaton.items()) == counts and list(automaton.items()) == sorted(counts.items())
        assert all(automaton.count(words) == count for words, count in counts.items())
        assert automaton.count(("0", "no")) == 0
    more = {("a", "b"): 3, ("a",): 1, ("0",): 4}
    united = CountTransducer.union([automaton, CountTransducer(sorted(more.items()))])
    assert dict(united.items()) == dict(Counter(counts) + Counter(more))
    # Equal continuations are kept once.
    same = CountTransducer([((a, b), 7) for a in "abcdef" for b in "xyz"])
    assert len(same.states) == 3


def plain(rows, least, top):
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        found = counts.setdefault(lang, Counter())
        lower = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in (1, 2, 3):
                found.update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    result = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and p in (q[:2], q[1:]) for q, b in candidates.items()):
                continue
            score, _, left, right = min((10**6 * a * a // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]])
                                        for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), left, right))
        result += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -score)
                   for i, (score, a, p, left, right) in enumerate(sorted(kept)[:top])]
    return sorted(result)


def test_collocations_equal_plain_counting(spark):
    rng = random.Random(6)
    vocabulary = ["new", "York", "city", "É", "漢字", "\x01", "a-b", "the", "the", "of"]
    rows = [(None, "en"), ("", None), ("...", "en"), ("word", "a\tb c"), ("x y " * 400, "a\tb c"), ("ONE two, " * 50, "")]
    for _ in range(120):
        words = rng.choices(vocabulary, k=rng.randrange(60))
        text = "".join(word + rng.choice([" ", " ", "  ", "\t", ". ", "\n", "!?", " "]) for word in words)
        rows.append((text, rng.choice(["en", "en", "en", "fr", None])))
    rows += rows[-5:]
    # Other columns carry the names of results.
    df = spark.createDataFrame([(*row, 1, "x") for row in rows], "text string, lang string, rank int, phrase string")
    for least, top in ((10, 2000), (3, 7)):
        found = phrases.collocations(df, least=least, top=top)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, found.collect())) == plain(rows, least, top)
    assert phrases.collocations(df.where("rank > 1")).count() == 0
