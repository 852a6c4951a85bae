"""Phrases whose words occur together much more often than by chance.

Phrases are counted by length. Each task counts those of its texts; the sums of all tasks, sorted by phrase,
are built into count transducers, one for each range of phrase prefixes, and those of all lengths are
united. A phrase can only be frequent if all phrases inside it are, so longer ones are left out early where
a filter of fixed size shows that they can't be. To score a phrase, its parts are looked up in the
transducers of their ranges.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from userpulse.llm.automata import CountTransducer
from userpulse.llm.common import documents, hashed, mixed, slices, window_hashes, words_of
from userpulse.session import saved, ship_package

MAX_WORDS = 3
MIN_COUNT = 10
# A phrase is dropped if a longer one has at least this share of its occurrences, in percent.
COVERED = 50
TOP = 2000
NO_LANGUAGE = "und"
# Frequent phrases are marked in so many bits (8 MB).
FILTER_BITS = 1 << 26
# A transducer holds the frequent phrases of about this many bytes of text.
RANGE_BYTES = 16_000_000
# So many look-ups at most are done in one task with one transducer.
LOOKUPS = 200_000

AUTOMATA = "range long, transducer binary"
_BREAKS = r"[.,;:!?\n\x0b\x0c\r]+"


def _keys(language: pa.Array, words: list[pa.Array]) -> pa.Array:
    """Language, tab, and the words with single spaces between them; no word has either."""
    phrase = pc.binary_join_element_wise(*words, " ") if words else pa.array([""] * len(language))
    return pc.binary_join_element_wise(language, phrase, "\t")


def _marked(marks: np.ndarray, grams: np.ndarray) -> np.ndarray:
    places = grams % np.uint64(FILTER_BITS)
    return marks[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1 == 1


def _gram_hashes(language: np.ndarray, words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every ``length`` neighbouring words, each in the language of its first one."""
    grams = window_hashes(words, length)
    return mixed(grams ^ language[: len(grams)])


def counted(df: DataFrame, length: int, marks: np.ndarray | None, text: str, language: str) -> DataFrame:
    """(key, count) of the phrases of ``length`` words in each slice of the texts; of single words, also
    the number of all words of a language, under the empty phrase. ``marks`` are the hashes that the
    phrases inside may have."""
    ship_package(df.sparkSession)
    marks = None if marks is None else df.sparkSession.sparkContext.broadcast(marks)

    def count(batches):
        for batch in batches:
            for first, texts in slices(batch.column(0)):
                names = pc.fill_null(batch.column(1).slice(first, len(texts)), NO_LANGUAGE)
                # A full stop of its own takes the place of all that phrases can't cross.
                pieces = pc.replace_substring_regex(pc.ascii_lower(texts), _BREAKS, " . ")
                words, bounds = words_of(pc.binary_join_element_wise(pieces, ".", " "))
                names, of_text = (x := names.dictionary_encode()).dictionary, x.indices.to_numpy()
                owner = np.repeat(of_text, np.diff(bounds)).astype(np.int64)
                coded = words.dictionary_encode()
                codes = coded.indices.to_numpy().astype(np.int64)
                stops = codes == pc.index(coded.dictionary, ".").as_py()
                n = max(0, len(codes) - length + 1)
                fits = np.ones(n, bool)
                for i in range(length):
                    fits &= ~stops[i : i + n]
                if marks is not None:
                    grams = _gram_hashes(hashed(names)[owner], hashed(words), length - 1)
                    inside = _marked(marks.value, grams)
                    fits &= inside[:n] & inside[1 : n + 1]
                at = np.flatnonzero(fits)
                numbers = owner[at]
                for i in range(length):
                    numbers = np.unique(numbers * len(coded.dictionary) + codes[at + i], return_inverse=True)[1]
                _, where, counts = np.unique(numbers, return_index=True, return_counts=True)
                at = at[where]
                yield pa.RecordBatch.from_arrays([
                    _keys(names.take(pa.array(owner[at])), [words.take(pa.array(at + i)) for i in range(length)]),
                    pa.array(counts)], names=["key", "count"])
                if length == 1:
                    totals = np.bincount(owner[~stops], minlength=len(names))
                    yield pa.RecordBatch.from_arrays([_keys(names, []), pa.array(totals)], names=["key", "count"])

    return df.select(text, language).mapInArrow(count, "key string, count long")


def _range(key: Column, n_ranges: int) -> Column:
    return F.pmod(F.xxhash64(F.substring_index(key, " ", 2)), F.lit(n_ranges))


def _path(key: str) -> tuple[str, ...]:
    """Language and words."""
    language, phrase = key.rsplit("\t", 1)
    return (language, *phrase.split(" ")) if phrase else (language,)


def _build(table: pa.Table) -> pa.Table:
    """The transducer of one range's phrases."""
    counts = sorted(zip(map(_path, table["key"].to_pylist()), table["count"].to_pylist(), strict=True))
    return pa.table({"range": table["range"][:1], "transducer": [pickle.dumps(CountTransducer(counts))]})


def _unite(table: pa.Table) -> pa.Table:
    parts = [pickle.loads(data) for data in table["transducer"].to_pylist()]
    return pa.table({"range": table["range"][:1], "transducer": [pickle.dumps(CountTransducer.union(parts))]})


def transducers(counts: DataFrame, n_ranges: int, least: int) -> DataFrame:
    """(range, transducer) with the phrases that ``counts`` (key, count) name ``least`` times or more.

    Counts are summed before and after the shuffle, so that a transducer gets each phrase once."""
    frequent = counts.groupBy("key").agg(F.sum("count").alias("count")).where(F.col("count") >= least)
    return frequent.withColumn("range", _range(F.col("key"), n_ranges)).groupBy("range").applyInArrow(_build, AUTOMATA)


def _listed(batches):
    for batch in batches:
        for number, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            found = list(pickle.loads(data).items())
            yield pa.RecordBatch.from_pydict({
                "lang": [path[0] for path, _ in found], "phrase": [" ".join(path[1:]) for path, _ in found],
                "count": pa.array([count for _, count in found], pa.int64())})


def _marks(phrases: DataFrame, length: int) -> np.ndarray:
    """The filter of all phrases of ``length`` words. Its size is fixed, whatever their number."""
    def spots(batches):
        for batch in batches:
            languages, phrases = batch.column(0), batch.column(1)
            words, _ = words_of(phrases)
            grams = _gram_hashes(np.repeat(hashed(languages), length), hashed(words), length)[::length]
            yield pa.RecordBatch.from_arrays([pa.array((grams % np.uint64(FILTER_BITS)).astype(np.int64))], ["spot"])

    found = phrases.where(F.size(F.split("phrase", " ")) == length).where("phrase != ''").select("lang", "phrase")
    parts = found.mapInArrow(spots, "spot long").groupBy(F.floor(F.col("spot") / 32768).alias("part")).agg(
        F.bitmap_construct_agg(F.col("spot") % 32768).alias("bits"))
    marks = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in parts.toLocalIterator():
        marks[row["part"] * 4096 : (row["part"] + 1) * 4096] = np.frombuffer(row["bits"], np.uint8)
    return marks


def _look_up(requests: pa.Table, automaton: pa.Table) -> pa.Table:
    found = pickle.loads(automaton["transducer"][0].as_py())
    counts = list(map(found.count, map(_path, requests["part"].to_pylist())))
    return requests.select(["key", "a", "cut", "side", "part"]).append_column("f", pa.array(counts, pa.int64()))


def _part_counts(candidates: DataFrame, automata: DataFrame, n_ranges: int) -> DataFrame:
    """(key, a, cut, side, part, f): how often both parts of every cut of the candidates occur."""
    def part(cut: int, side: int) -> Column:
        words = F.substring_index("phrase", " ", cut)
        if side:
            words = F.substr(F.col("phrase"), F.length(words) + 2)
        return F.struct(F.lit(cut).alias("cut"), F.lit(side).alias("side"),
                        F.concat("lang", F.lit("\t"), words).alias("part"))

    parts = F.array(*(part(cut, side) for cut in range(1, MAX_WORDS) for side in (0, 1)))
    requests = candidates.select(
        F.concat("lang", F.lit("\t"), "phrase").alias("key"), F.col("count").alias("a"),
        F.explode(F.filter(parts, lambda x: x["cut"] < F.col("n_words"))).alias("x"),
    ).select("key", "a", "x.*").withColumn("range", _range(F.col("part"), n_ranges))
    packs = requests.groupBy("range").agg(F.ceil(F.count("*") / LOOKUPS).cast("int").alias("packs"))
    dealt = requests.join(packs, "range").select(
        "key", "a", "cut", "side", "part", F.col("range").alias("asked"),
        F.pmod(F.xxhash64("key"), F.col("packs")).cast("int").alias("pack"))
    copies = automata.join(packs, "range").select(
        F.col("range").alias("held"), "transducer", F.explode(F.sequence(F.lit(0), F.col("packs") - 1)).alias("copy"))
    return dealt.groupBy("asked", "pack").cogroup(copies.groupBy("held", "copy")).applyInArrow(
        _look_up, "key string, a long, cut int, side int, part string, f long")


def collocations(df: DataFrame, text: str = "text", language: str = "lang", least: int = MIN_COUNT,
                 top: int = TOP) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of two or three words per language.

    Of phrases that occur ``least`` times or more (a), each cut into two parts that occur l and r times has
    a score of a million times a * a / (l * r), rounded down; the cut with the lowest counts, the first of
    several. Phrases that a longer one mostly covers are dropped. n is the number of words of the language;
    null texts have none, and null languages count as ``und``. Ties are ordered by a, then phrase.
    """
    size = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n_ranges = -(-size // RANGE_BYTES) + 1
    marks, parts = None, []
    for length in range(1, MAX_WORDS + 1):
        parts.append(saved(transducers(counted(df, length, marks, text, language), n_ranges, least), "transducers"))
        if length < MAX_WORDS:
            marks = _marks(parts[-1].mapInArrow(_listed, "lang string, phrase string, count long"), length)
    automata = parts[0]
    for part in parts[1:]:
        automata = automata.unionByName(part)
    automata = saved(automata.groupBy("range").applyInArrow(_unite, AUTOMATA), "transducers")
    phrases = saved(automata.mapInArrow(_listed, "lang string, phrase string, count long"), "phrases")
    candidates = phrases.withColumn("n_words", F.size(F.split("phrase", " "))).where("n_words > 1")
    counts = saved(_part_counts(candidates, automata, n_ranges), "parts")

    def times(cut: int, side: int) -> Column:
        return F.max(F.when((F.col("cut") == cut) & (F.col("side") == side), F.col("f")))

    cuts = range(1, MAX_WORDS)
    scored = counts.groupBy("key", "a").agg(
        *(times(cut, 0).alias(f"l{cut}") for cut in cuts), *(times(cut, 1).alias(f"r{cut}") for cut in cuts))
    # Up to 10^13 occurrences, the products fit 38 digits.
    score = "cast(a as decimal(13,0)) * cast(a as decimal(13,0)) * 1000000BD " \
            "div (cast(l{0} as decimal(19,0)) * cast(r{0} as decimal(19,0)))"
    lowest = F.array_min(F.filter(F.array(*(
        F.struct(F.expr(score.format(cut)).alias("score"), F.lit(cut).alias("cut"), F.col(f"l{cut}").alias("l"),
                 F.col(f"r{cut}").alias("r")) for cut in cuts)), lambda x: x["l"].isNotNull()))
    covered = counts.where((F.instr("part", " ") > 0) & (100 * F.col("a") >= COVERED * F.col("f"))).select(
        F.col("part").alias("key")).distinct()
    kept = scored.join(covered, "key", "left_anti").withColumn("x", lowest).select(
        F.regexp_extract("key", r"(?s)^(.*)\t", 1).alias("lang"), F.substring_index("key", "\t", -1).alias("phrase"),
        "a", "x.l", "x.r", "x.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    totals = phrases.where("phrase = ''").select("lang", F.col("count").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of every language in the documents whose words belong together most."""
    return collocations(documents(spark, tables_dir))
