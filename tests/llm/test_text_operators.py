"""The text operators against plain recomputation, on small tables that the tests build.

All texts here, credentials included, are made up for the tests.
"""

import hashlib
import os
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from userpulse.llm import (
    bpe, extraction, fingerprints, hosts, neardup, packing, quality, secrets, substrings, warc,
)
from userpulse.operators import graphs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = [" ".join(f"w{(i * 7919 + j * j * 31 + j) % 997}" for j in range(n)) for i, n in
         enumerate((0, 1, 3, 5, 19, 20, 21, 60, 90, 400, 3000))]
TEXTS = [None, "", " \n\t ", *PROSE, PROSE[7], PROSE[7] + " end", "start " + PROSE[8], PROSE[8].upper(),
         PROSE[9] + "\n" + PROSE[9], PROSE[6] + " " + PROSE[7], "É ñ ß 漢字  " * 40, "x" * 5000]


def rows_of(spark, texts):
    # Columns that carry the operators' own names must do no harm.
    return spark.createDataFrame(
        [(i, text, "host", 7, "other", -1) for i, text in enumerate(texts)],
        "doc_id long, text string, source string, n_words int, anchor string, n_chars long")


@pytest.fixture(scope="module")
def docs(spark):
    return rows_of(spark, TEXTS)


@pytest.fixture(scope="module")
def none(spark):
    return rows_of(spark, []).limit(0)


@pytest.fixture(scope="module")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


def by_key(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def test_bpe_round_trip_equals_the_library(docs, none, tokenizers_dir):
    path = os.path.join(tokenizers_dir, bpe.RANKS_FILE)
    with open(path, "rb") as file:
        encoding = bpe._encoding(file.read())
    done = by_key(bpe.encode_documents(docs, path))
    for i, text in enumerate(TEXTS):
        assert np.frombuffer(done[i]["token_ids"], "<u4").tolist() == encoding.encode_ordinary(text or "")
        assert bytes(done[i]["decoded"]).decode() == (text or "")
    assert bpe.encode_documents(none, path).count() == 0
    assert isinstance(encoding, tiktoken.Encoding)


def test_bpe_parts_keep_all_tokens(tokenizers_dir):
    with open(os.path.join(tokenizers_dir, bpe.RANKS_FILE), "rb") as file:
        encoding = bpe._encoding(file.read())
    text = "it's  a test\n\n of   12 cuts, \t isn't it?  " * 50
    for size in (1, 7, 100):
        parts = list(bpe.parts(text, size))
        assert len(parts) > 10 and "".join(parts) == text
        assert [t for part in parts for t in encoding.encode_ordinary(part)] == encoding.encode_ordinary(text)


def test_packing_covers_every_token_once(docs, none, tokenizers_dir):
    path = os.path.join(tokenizers_dir, packing.VOCABULARY_FILE)
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.token_pieces(docs, path, capacity=64)
    placed = packing.placed(pieces, ["doc_id", "start"], capacity=64).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in placed if r["doc_id"] == i), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert [r["start"] for r in own] == [sum(x["length"] for x in own[:k]) for k in range(len(own))]
    ends = {}
    for row in sorted(placed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(ends.values()) <= 64
    assert packing.placed(packing.token_pieces(none, path), ["doc_id", "start"]).count() == 0


@pytest.mark.parametrize("histogram", [{}, {5: 1}, {100: 1000}, {2048: 3, 1: 5000}, {1500: 10, 600: 7, 548: 30}])
def test_plan_places_all_with_little_padding(histogram):
    slots = packing.plan(histogram)
    fill = {}
    for length, first, end, sequence, offset in sorted(slots, key=lambda s: s[4]):
        for i in range(end - first):
            assert fill.get(sequence + i, 0) == offset
            fill[sequence + i] = offset + length
    assert sum(fill.values()) == sum(n * k for n, k in histogram.items())
    assert all(size <= 2048 for size in fill.values())
    if sum(fill.values()) > 50_000:
        assert sum(fill.values()) > 0.95 * 2048 * len(fill)


def test_components_of_paths_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (5, 4)]
    found = graphs.components(spark.createDataFrame(links, "a long, b long"))
    expected = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}
    assert {r["id"]: r["component"] for r in found.collect()} == expected


def plain_groups(texts):
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}


def test_near_duplicates_equal_all_pairs(docs, none):
    found = by_key(neardup.near_duplicates(docs))
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in found.items()} == plain_groups(TEXTS)
    assert neardup.near_duplicates(none).count() == 0


def test_a_similar_pair_is_found_where_signatures_differ_much(spark):
    # The texts share 6 of 8 shingles, but only 58 % of their signatures.
    words = [f"v1383-{i}" for i in range(12)]
    found = by_key(neardup.near_duplicates(rows_of(spark, [" ".join(words), " ".join(words[:10]), "another text"])))
    assert {i: r["component_id"] for i, r in found.items()} == {0: 0, 1: 0, 2: 2}


def test_near_duplicates_in_large_groups(spark, monkeypatch):
    monkeypatch.setattr(neardup, "NODE_DOCUMENTS", 5)
    monkeypatch.setattr(neardup, "BLOCK_DOCUMENTS", 8)
    monkeypatch.setattr(neardup, "PIVOTS", 2)
    base = PROSE[8].split()
    texts = [" ".join(base[: 90 - i % 20] + [f"edit{i}"] + base[90 - i % 20 :]) for i in range(60)]
    texts += [" ".join(base[k:] + [f"own{k}-{j}" for j in range(k)]) for k in range(0, 60, 4)]
    found = by_key(neardup.near_duplicates(rows_of(spark, texts)))
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in found.items()} == plain_groups(texts)


def test_pairs_are_found_among_many_documents_with_a_common_passage(spark, monkeypatch):
    monkeypatch.setattr(neardup, "NODE_DOCUMENTS", 20)
    texts = []
    for i in range(150):
        own = " ".join(f"d{i}w{j}" for j in range(84)).split()
        texts += [" ".join([PROSE[7], *own[:50]]), " ".join([PROSE[7], *own])]
    found = by_key(neardup.near_duplicates(rows_of(spark, texts)))
    assert {i: r["component_id"] for i, r in found.items()} == {i: i - i % 2 for i in range(300)}


@pytest.mark.parametrize("common", [1, 2000])
def test_repeated_passages_equal_a_set_of_windows(docs, none, monkeypatch, common):
    monkeypatch.setattr(substrings, "COMMON_ANCHOR", common)
    found, seen = by_key(substrings.without_repeats(docs)), set()
    for i, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            gone |= set(range(at, at + 20)) if window in seen else set()
            seen.add(window)
        kept = " ".join(word for at, word in enumerate(words) if at not in gone)
        assert (found[i]["n_words"], found[i]["n_removed"], found[i]["kept_text"]) == (len(words), len(gone), kept)
    assert substrings.without_repeats(none).count() == 0


def test_copies_of_a_passage_do_not_meet_in_one_task(spark):
    spans = substrings.repeated_spans(rows_of(spark, [PROSE[9]] * 30), "doc_id", "text")
    # Copies are told from the first one in a stored step, which deals them out by their places.
    assert "Join" not in spans._jdf.queryExecution().optimizedPlan().toString()
    assert spans.select("id").distinct().count() == 29


def test_host_rules_measures_and_verdicts(spark, none):
    odd = ["a a a a b\n\n a b\na b\n#$ <x>", *TEXTS]
    found = by_key(hosts.judge(rows_of(spark, odd)))
    for i, text in enumerate(odd):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = list(zip(words, words[1:], words[2:], strict=False))
        often = Counter(windows)
        covered = {p for at, w in enumerate(windows) if often[w] > 1 for p in range(at, at + 3)}
        assert (found[i]["n_words"], found[i]["word_chars"], found[i]["n_dup_lines"], found[i]["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
    # Most of these texts are short: their common host is rejected as a whole.
    assert not any(r["kept"] for r in found.values())
    assert hosts.judge(none).count() == 0


def test_quality_scores_on_held_out_rows(spark, none):
    good = [" ".join(PROSE[9].split()[i % 50 :]) + "." for i in range(150)]
    bad = [("SHOUT%d!! " % i) * 80 for i in range(150)]
    docs = rows_of(spark, [*good, *bad, None, ""])
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)] + [(1, None)], "doc_id long, quality int")
    found = by_key(quality.score_documents(docs, labels))
    assert len(found) == 302 and all(0 <= r["score"] <= 1 for r in found.values())
    held = [i for i in range(300) if found[i]["held_out"]]
    assert len(held) > 30 and all(found[i]["predicted"] == int(i < 150) for i in held)
    unlabelled = quality.score_documents(docs, labels.limit(0)).collect()
    assert {r["score"] for r in unlabelled} == {0.5}
    assert quality.score_documents(none, labels).count() == 0


def test_secrets_by_pattern_and_learned_format(spark, none):
    # Invented credentials.
    def value(i):
        return hashlib.sha256(str(i).encode()).hexdigest()[:24]

    texts = [f"the password={value(i)} works" for i in range(200)]
    texts += [f"call {value('bare')} now", "token=short token=api_key:abcdefgh", "AKIA" + "Q7" * 8, None, "",
              "plain words only, see www.example.com/page2 for more"]
    docs = rows_of(spark, texts)
    models = secrets.learn_formats(docs)
    found = {i: [(s["kind"], s["start"], s["end"]) for s in r["secrets"]]
             for i, r in by_key(secrets.with_secrets(docs, models)).items()}
    assert found[0] == [("assign", 4, 37)]
    assert found[200] == [("format", 5, 29)]
    assert found[201] == [] and found[202] == [("access", 0, 20)]
    assert found[203] == found[204] == found[205] == []
    masked = by_key(secrets.redacted(docs))
    assert masked[0]["text"] == "the [secret] works" and masked[0]["n_chars"] == 18
    assert masked[203]["text"] is None and masked[205]["text"] == texts[205]
    assert secrets.redacted(none).count() == 0


def test_rare_formats_are_learned_among_many_others(spark, monkeypatch):
    # Invented credentials: one in many copies, many of one format, few of another.
    monkeypatch.setattr(secrets, "MAX_EXAMPLES", 20)

    def value(i, size):
        return hashlib.sha256(str(i).encode()).hexdigest()[:size]

    texts = [f"password={value('copied', 40)}"] * 300 + [f"password={value(i, 40)}" for i in range(2000)]
    texts += [f"token={value(i, 20).upper()}" for i in range(20)] + [f"call {value('bare', 20).upper()} now"]
    docs = rows_of(spark, texts)
    found = by_key(secrets.with_secrets(docs, secrets.learn_formats(docs)))[len(texts) - 1]["secrets"]
    assert [(s["kind"], s["start"], s["end"]) for s in found] == [("format", 5, 25)]


@pytest.mark.parametrize("sizes", [(12,), (20, 60, 43), (300,), (36, 400, 342)])
def test_unannounced_credentials_of_any_length_are_masked_whole(spark, sizes):
    # Invented credentials: short keys, long ones, and tokens of three parts with dots.
    def value(name):
        digits = "".join(hashlib.sha512(f"{name} {i}".encode()).hexdigest() for i in range(8))
        letters = "".join(chr(97 + int(digits[i : i + 2], 16) % 26) if digits[i] > "4" else digits[i]
                          for i in range(0, len(digits), 2))
        ends = np.cumsum(sizes) % 500
        return ".".join((letters * 2)[end : end + size] for end, size in zip(ends, sizes, strict=True))

    texts = [f"the token={value(i)} works" for i in range(200)]
    bare = [value(f"bare {i}") for i in range(20)]
    texts += [f"call {x} now, or id={x}. Not on 20240131, nor internationalization/getElementById." for x in bare]
    masked = by_key(secrets.redacted(rows_of(spark, texts)))
    whole = "call [secret] now, or id=[secret]. Not on 20240131, nor internationalization/getElementById."
    assert sum(masked[200 + i]["text"] == whole for i in range(20)) >= 18


def test_long_values_are_judged_by_all_their_characters(spark):
    # Invented credentials of 400 characters.
    def value(name):
        return "".join(hashlib.sha512(f"{name} {i}".encode()).hexdigest() for i in range(4))[:400].translate(
            str.maketrans("7a3e1c", "QTWKRN"))

    words = ("plain_words_that_nobody_would_take_for_a_key-" * 9)[:250]
    secret, mixed = value("bare"), value("a")[:75] + words + value("b")[:75]
    docs = rows_of(spark, [f"the token={value(i)} works" for i in range(200)] + [secret, mixed])
    found = by_key(secrets.with_secrets(docs, secrets.learn_formats(docs)))
    assert [(s["start"], s["end"]) for s in found[200]["secrets"]] == [(0, 400)]
    assert found[201]["secrets"] == []


def test_fingerprints_tell_the_exact_difference(docs):
    found = fingerprints.with_next_text(docs).collect()
    following = {r["doc_id"]: r["next_text"] for r in found}
    assert following == {i: TEXTS[i - 1] or "" for i in range(len(TEXTS))}
    from pyspark.sql import functions as F

    sets = fingerprints.with_next_text(docs).select(
        fingerprints.paragraph_digests(F.col("text")).alias("a"), fingerprints.paragraph_digests(F.col("next_text")).alias("b"))
    for row in sets.withColumn("near", fingerprints.likeness(F.col("a"), F.col("b"))).collect():
        a, b = set(row["a"]), set(row["b"])
        assert row["near"] == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)


def test_archives_round_trip(spark, none):
    page = "<p>" + "same page " * 20 + "</p>"
    rows = [(5, "http://a/\r\nx: y", page), (3, None, page), (9, "http://ü/", page), (1, "u", None), (2, "u", "tiny"),
            (4, "u", "tiny"), (6, "u", "漢字" * 100)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr(
        "*", "encode(coalesce(html, ''), 'UTF-8') as payload")
    folder = f"{spark.conf.get('spark.checkpoint.dir')}/archives-{os.getpid()}"
    packages = warc.write_packages(warc.with_revisits(pages, "page_id", "payload"), folder, "page_id", "url", "payload")
    found = by_key(warc.read_packages(packages), "record_id")
    assert {k: (r["record_type"], r["refers_to"]) for k, r in found.items()} == {
        "3": ("response", None), "5": ("revisit", "3"), "9": ("revisit", "3"), "1": ("response", None),
        "2": ("response", None), "4": ("response", None), "6": ("response", None)}
    for key, url, html in rows:
        raw, got = (html or "").encode(), found[str(key)]
        assert (got["url"], got["payload_bytes"], got["payload_digest"]) == (url, len(raw), hashlib.sha256(raw).hexdigest())
        assert got["payload"] is None if got["record_type"] == "revisit" else bytes(got["payload"]) == raw


def test_main_text_leaves_out_all_furniture():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header><p>Site</p></header>
      <nav><ul><li><a href="/a">Menu</a></ul></nav><div class="cookie-notice"><p>We use cookies, dear reader.</div>
      <main><article><h1>Title &amp; more</h1><p>One <b>bo</b>ld
      line.<p>Two<br>lines.<div class="ad">Buy!</div><p>Three.<section id="comments"><p>I liked reading this a lot.
      </section></article></main><aside><p>Related</aside><form><p>Name</form><script>var t="</p>"</script>
      <footer>&copy;</footer></body></html>"""
    assert extraction.main_text(page) == "Title & more One bold line. Two lines. Three."
    assert extraction.main_text("") == "" and extraction.main_text("just text") == "just text"
    assert extraction.main_text("<p>a" * 3000) == " ".join("a" * 3000)


@pytest.mark.parametrize(("attributes", "shown"), [
    ('style="overflow: hidden"', True), ("class='clearfix hidden-print'", True), ('title="a hidden gem"', True),
    ("hidden", False), ('class="a" HIDDEN=""', False), ('style="color: red; display : none"', False)])
def test_main_text_leaves_out_hidden_elements_only(attributes, shown):
    page = f"<div {attributes}><article><p>The whole story.</p></article></div><p>More.</p>"
    assert ("The whole story." in extraction.main_text(page)) == shown


def test_main_text_goes_on_after_a_self_closed_icon():
    page = '<p>one</p><svg class="i"/><p>two</p><svg><path d="M0"/><text>drawn</text></svg><p>three</p>'
    assert extraction.main_text(page) == "one two three"


STORY = "<p>" + "The whole story, told at length. " * 9 + "</p>"
MENU = '<ul class="menu"><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul>'


@pytest.mark.parametrize("page", [
    f'<div class="layout has-sidebar">{MENU}<article>{STORY}</article><div class="sidebar">Aside.</div></div>',
    f'<div id="page" class="with-menu">{MENU}<div>{STORY}</div></div>',
    f'{MENU}<article class="post comments-open">{STORY}</article>',
    f'<article class="post category-social-policy">{STORY}</article>{MENU}',
    f'<main><section id="related-work">{STORY}</section></main>{MENU}',
    f'<form action="./page.aspx">{MENU}<div>{STORY}</div><input type="submit"></form>',
    f'{MENU}<p title="5" tall">{STORY[3:]}',
])
def test_a_word_in_a_wrappers_class_loses_no_article(page):
    assert extraction.main_text(page) == " ".join(STORY[3:-4].split())


def test_comments_stay_out_even_if_they_are_articles(spark):
    comments = "".join(f'<article class="comment"><p>I agree with number {i}.</p></article>' for i in range(40))
    page = f'{MENU}<article>{STORY}</article><section class="comments">{comments}</section>'
    assert extraction.main_text(page) == " ".join(STORY[3:-4].split())
    none = spark.createDataFrame([], "page_id long, html string")
    assert none.select(extraction.extracted(spark, none["html"])).count() == 0


def test_minimum_cut_equals_the_cheapest_of_all_labellings():
    from itertools import product
    from random import Random

    rng = Random(2)
    for _ in range(60):
        n = rng.randrange(1, 8)
        evidence = [rng.choice([-3.0, -1.0, 0.5, 2.0]) + rng.random() for _ in range(n)]
        edges = [(a, b, rng.random() * 2) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.5]

        def cost(labels, evidence=evidence, edges=edges):
            wrong = sum(abs(e) for e, keep in zip(evidence, labels, strict=True) if (e > 0) != keep)
            return wrong + sum(weight for a, b, weight in edges if labels[a] != labels[b])

        found = extraction.content_side(evidence, edges)
        assert cost(found) == pytest.approx(min(cost(x) for x in product([False, True], repeat=n)))
