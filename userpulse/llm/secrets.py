"""Credentials in texts, by patterns and by learned formats.

Three patterns find credentials that announce themselves. Their values, labelled by pattern, are
examples from which the format of each kind is learned: a prefix tree of the examples, whose
statistically compatible states are merged into a probabilistic automaton. Any other string of a
text that such an automaton finds as likely as its own examples is reported too, unless it consists
of plain words and numbers.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict, deque
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from userpulse.llm.common import documents
from userpulse.session import ship_package

# The least length of an assigned value, and of any string that is held against the formats.
LEAST_CHARS = 8
# Kind, pattern, the group that holds the value, and the value's least length.
PATTERNS = [
    ("assign", re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.I | re.A), 2, LEAST_CHARS),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
]
KINDS = ["assign", "access", "hex", "format"]
SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"
_SPAN_TYPE = pa.list_(pa.struct([
    ("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())]))
# Strings that could be credentials: all that an assigned value can be.
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{%d,}" % LEAST_CHARS)
# Where a string as a whole has no learned format, its parts may: without the dots around it, after
# a name and "=", and between dots.
_PARTS = [re.compile(r"[^.](?:.*[^.])?"), re.compile(r"[^=]+=*"), re.compile(r"[^.]+")]
# Words, also joined as in camelCase, and numbers, with signs between them. No format of character
# classes tells a credential that looks like this from ordinary text.
_WORD = r"(?:[A-Z]?[a-z]+(?:[A-Z][a-z]+)*|[A-Z]+|[0-9]+)"
_ORDINARY = re.compile(rf"{_WORD}?(?:[+/_.=-]{_WORD}?)*")

# Examples of a kind are told apart by which of these they hold and by the power of two below their
# length. Each such group has a format of its own, so that common ones don't crowd out rare ones.
_ALPHABETS = ["[0-9]", "[a-z]", "[g-z]", "[A-Z]", "[G-Z]", "[.]", "[+/_=-]"]
# A format is learned from at most this many distinct values, those with the smallest hashes.
MAX_EXAMPLES = 1000
# Longer values, examples or not, are held against the formats in parts of so many characters.
EXAMPLE_CHARS = 128
# The share of its own examples that an automaton may find too unlikely.
REJECTED_SHARE = 0.02
MERGE_ALPHA = 0.05

_CLASSES = str.maketrans(
    {c: "0" for c in "0123456789"} | {c: "a" for c in "abcdef"} | {c: "z" for c in "ghijklmnopqrstuvwxyz"}
    | {c: "A" for c in "ABCDEF"} | {c: "Z" for c in "GHIJKLMNOPQRSTUVWXYZ"})


@dataclass
class Automaton:
    """A probabilistic deterministic automaton over character classes. State 0 is the start."""

    ends: list[int] = field(default_factory=lambda: [0])
    passes: list[dict[str, int]] = field(default_factory=lambda: [{}])
    moves: list[dict[str, int]] = field(default_factory=lambda: [{}])
    threshold: float = 0.0

    def add(self, value: str) -> None:
        state = 0
        for symbol in value.translate(_CLASSES):
            self.passes[state][symbol] = self.passes[state].get(symbol, 0) + 1
            if symbol not in self.moves[state]:
                self.moves[state][symbol] = len(self.ends)
                self.ends.append(0)
                self.passes.append({})
                self.moves.append({})
            state = self.moves[state][symbol]
        self.ends[state] += 1

    def seen(self, state: int) -> int:
        return self.ends[state] + sum(self.passes[state].values())

    def compatible(self, a: int, b: int) -> bool:
        """Whether the futures of two states differ by no more than chance (Hoeffding bounds)."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.seen(a), self.seen(b)
            bound = math.sqrt(0.5 * math.log(2 / MERGE_ALPHA)) * (n**-0.5 + m**-0.5)
            if abs(self.ends[a] / n - self.ends[b] / m) > bound:
                return False
            for symbol in self.passes[a].keys() | self.passes[b].keys():
                if abs(self.passes[a].get(symbol, 0) / n - self.passes[b].get(symbol, 0) / m) > bound:
                    return False
                if symbol in self.moves[a] and symbol in self.moves[b]:
                    pairs.append((self.moves[a][symbol], self.moves[b][symbol]))
        return True

    def fold(self, into: int, state: int) -> None:
        """Add the counts of ``state`` and all below it to ``into``."""
        pairs = [(into, state)]
        while pairs:
            a, b = pairs.pop()
            self.ends[a] += self.ends[b]
            for symbol, count in self.passes[b].items():
                self.passes[a][symbol] = self.passes[a].get(symbol, 0) + count
                if symbol in self.moves[a]:
                    pairs.append((self.moves[a][symbol], self.moves[b][symbol]))
                else:
                    self.moves[a][symbol] = self.moves[b][symbol]

    def likelihood(self, value: str) -> float:
        """Mean log2 probability per character, end included."""
        state, total = 0, 0.0
        for symbol in value.translate(_CLASSES):
            count = self.passes[state].get(symbol, 0)
            if not count:
                return -math.inf
            total += math.log2(count / self.seen(state))
            state = self.moves[state][symbol]
        if not self.ends[state]:
            return -math.inf
        return (total + math.log2(self.ends[state] / self.seen(state))) / (len(value) + 1)


def learn_format(examples: list[str]) -> Automaton:
    """The automaton of a list of example strings (at least one)."""
    model = Automaton()
    for value in examples:
        model.add(value)
    # States that stay, and the roots of what hangs below them, breadth first.
    settled, waiting = [0], deque((0, symbol) for symbol in sorted(model.moves[0]))
    while waiting:
        parent, symbol = waiting.popleft()
        state = model.moves[parent][symbol]
        if state in settled:
            continue
        for other in settled:
            if model.compatible(other, state):
                model.moves[parent][symbol] = other
                model.fold(other, state)
                waiting = deque((s, x) for s in settled for x in sorted(model.moves[s])
                                if model.moves[s][x] not in settled)
                break
        else:
            settled.append(state)
            waiting.extend((state, x) for x in sorted(model.moves[state]))
    scores = sorted(map(model.likelihood, examples))
    model.threshold = scores[int(REJECTED_SHARE * len(scores))] - 1e-9
    return model


def pattern_spans(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, value) of all pattern matches, by start and then kind."""
    found = [
        (match.start(), i, kind, match.end(), match[group])
        for i, (kind, pattern, group, least) in enumerate(PATTERNS)
        for match in pattern.finditer(text) if len(match[group]) >= least
    ]
    return [(kind, start, end, value) for start, _, kind, end, value in sorted(found)]


def _parts(value: str) -> list[str]:
    """What the formats have to explain of a value: all its characters."""
    last = len(value) - EXAMPLE_CHARS
    return [value[start : start + EXAMPLE_CHARS] for start in [*range(0, last, EXAMPLE_CHARS), max(0, last)]]


def _has_format(value: str, models: dict[tuple[str, str], Automaton]) -> bool:
    """Whether the parts of a value are on average as likely as the examples of their formats."""
    margins = [max(model.likelihood(part) - model.threshold for model in models.values()) for part in _parts(value)]
    return sum(margins) >= 0


def format_spans(text: str, taken: list[tuple[str, int, int, str]],
                 models: dict[tuple[str, str], Automaton]) -> list[tuple[str, int, int, str]]:
    """Strings outside the ``taken`` spans that match a learned format."""
    found = []
    waiting = [(match.start(), match[0], 0) for match in _CANDIDATE.finditer(text)]
    while waiting:
        start, value, level = waiting.pop()
        if len(value) < LEAST_CHARS or _ORDINARY.fullmatch(value):
            continue
        end = start + len(value)
        if not any(s < end and start < e for _, s, e, _ in taken) and _has_format(value, models):
            found.append(("format", start, end, value))
        elif level < len(_PARTS):
            waiting.extend((start + x.start(), x[0], level + 1) for x in _PARTS[level].finditer(value))
    return found


def _spans(spark: SparkSession, text: Column, models: dict[tuple[str, str], Automaton]) -> Column:
    ship_package(spark)

    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        def one(text: str) -> list[dict]:
            found = pattern_spans(text)
            if models:
                found = sorted(found + format_spans(text, found, models),
                               key=lambda x: (x[1], KINDS.index(x[0])))
            return [dict(zip(("kind", "start", "end", "value"), x, strict=True)) for x in found]

        return pa.array([one(t.as_py() or "") for t in texts], _SPAN_TYPE)

    return scan(text)


def learn_formats(df: DataFrame, text: str = "text") -> dict[tuple[str, str], Automaton]:
    """One automaton per kind and group of examples in ``df``; every text is searched for them."""
    found = df.select(F.explode(_spans(df.sparkSession, F.col(text), {})).alias("x")).select("x.*")
    value = F.col("value")
    group = F.concat_ws(" ", *(value.rlike(x).cast("int") for x in _ALPHABETS), F.floor(F.log2(F.length(value))))
    # Spark applies the limit in every task before it brings a group together.
    order = Window.partitionBy("kind", "group").orderBy(F.xxhash64("value"), "value")
    last = F.length(value) - EXAMPLE_CHARS
    starts = F.when(last <= 0, F.array(F.lit(0))).otherwise(F.concat(
        F.sequence(F.lit(0), last - 1, F.lit(EXAMPLE_CHARS)), F.array(last)))
    parts = F.transform(starts, lambda start: F.substring(value, start + 1, F.lit(EXAMPLE_CHARS)))
    rows = found.select("kind", F.explode(parts).alias("value")).distinct() \
        .withColumn("group", group).withColumn("place", F.row_number().over(order)) \
        .where(F.col("place") <= MAX_EXAMPLES).select("kind", "group", "value").collect()
    examples = defaultdict(list)
    for row in rows:
        examples[row["kind"], row["group"]].append(row["value"])
    return {key: learn_format(sorted(values)) for key, values in sorted(examples.items())}


def with_secrets(df: DataFrame, models: dict[tuple[str, str], Automaton], text: str = "text") -> DataFrame:
    """``df`` with ``secrets``: kind, start, end (code points, end exclusive) and value of each
    credential in the whole text, by start. Null and empty texts have none."""
    return df.withColumn("secrets", _spans(df.sparkSession, F.col(text), models))


def redacted(df: DataFrame, text: str = "text", mask: str = "[secret]", size: str = "n_chars") -> DataFrame:
    """``df`` with every credential in its texts replaced by ``mask``; null texts stay null. A
    column ``size`` is brought up to date."""
    models = learn_formats(df, text)
    # Texts without one keep their value; overlapping spans are masked once.
    pieces = F.aggregate(
        "secrets",
        F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
        lambda state, x: F.when(x["end"] <= state["at"], state).otherwise(F.struct(
            F.concat(state["done"],
                     F.substring(F.col(text), state["at"] + 1, F.greatest(x["start"] - state["at"], F.lit(0))),
                     F.lit(mask)).alias("done"),
            x["end"].alias("at"))),
        lambda state: F.concat(state["done"], F.substring(F.col(text), state["at"] + 1, F.length(text))),
    )
    masked = F.when(F.size("secrets") > 0, pieces).otherwise(F.col(text))
    done = with_secrets(df, models, text).withColumn(text, masked)
    if size in df.columns:
        done = done.withColumn(size, F.length(text).cast(df.schema[size].dataType))
    return done.select(df.columns)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many credentials of each kind every document holds, and where."""
    df = documents(spark, tables_dir).select("doc_id", "text")
    found = with_secrets(df, learn_formats(df)).select("doc_id", F.transform(
        "secrets", lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"))
    ).alias("secrets"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda x: x["kind"] != "format")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
