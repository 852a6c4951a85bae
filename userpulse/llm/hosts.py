"""Quality rules with verdicts per host.

Single documents are judged by plain text rules. A host that mostly serves failing documents is
then rejected as a whole: its failure rate is shrunk towards the rate of all hosts with a beta
prior estimated from the hosts themselves, so that a few bad pages don't condemn a small host.
Everything is built-in SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from userpulse.llm.common import documents
from userpulse.session import saved

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# A host is rejected if more than this share of its documents is expected to fail.
MAX_HOST_FAILURE_RATE = 0.5


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """How many of ``words`` lie in a 3-word window that occurs twice or more.

    Windows are sorted as single numbers that hold a hash above and the position below, so that
    equal windows become neighbours: O(n log n) for a text of any length.
    """
    count = F.size(words) - 2

    def keyed(position: Column) -> Column:
        window = [F.get(words, position + i) for i in range(3)]
        value = F.shiftright(F.xxhash64(*window), 1)
        return value - F.pmod(value, count) + position

    def covered(keys: Column) -> Column:
        def repeated(key: Column, i: Column) -> Column:
            def same(other: Column) -> Column:
                return F.coalesce(other - F.pmod(other, count) == key - F.pmod(key, count), F.lit(False))

            return same(F.get(keys, i - 1)) | same(F.get(keys, i + 1))

        spans = F.transform(F.filter(keys, repeated), lambda key: _bound(
            F.pmod(key, count), lambda p: F.array(p, p + 1, p + 2)))
        return F.size(F.array_distinct(F.flatten(spans)))

    keys = F.sort_array(F.transform(F.sequence(F.lit(0), count - 1), keyed))
    return F.when(count >= 2, _bound(keys, covered)).otherwise(0)


def text_measures(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the measures the rules use: n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words and base_failed. Null and empty texts have no words and fail. Columns of these
    names in ``df`` are replaced; all others stay."""
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(body, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    lines = F.filter(F.split(body, "\n"), lambda line: F.translate(line, SPACES, "") != "")
    df = df.withColumns({
        "_words": _bound(words, lambda w: F.struct(
            F.size(w).alias("all"), _repeated_words(w).alias("repeated"))),
        "word_chars": F.length(F.translate(body, SPACES, "")).cast("long"),
        "n_symbols": (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    })
    df = df.withColumns({
        "n_words": F.col("_words.all").cast("long"),
        "n_repeat_words": F.col("_words.repeated").cast("long"),
    }).drop("_words")
    return df.withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
    )


def host_verdicts(measured: DataFrame, host: str = "source",
                  max_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """One row per host: documents, failures, the shrunk failure rate and ``host_failed``.

    The beta prior has the mean and variance of the hosts' own rates (method of moments); equal
    or single rates give a prior worth ``1`` document. Documents without a host form one group.
    """
    hosts = measured.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("n_documents"), F.sum(F.col("base_failed").cast("long")).alias("n_failed")
    )
    rate = F.col("n_failed") / F.col("n_documents")
    # One row, whatever the number of hosts.
    prior = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("var")).first()
    mean, var = prior["mean"] or 0.0, prior["var"] or 0.0
    weight = max(1.0, mean * (1 - mean) / var - 1) if var > 0 else 1.0
    shrunk = (F.col("n_failed") + mean * weight) / (F.col("n_documents") + weight)
    return hosts.withColumn("failure_rate", shrunk).withColumn("host_failed", shrunk > max_rate)


def judge(df: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Measures, rule result and final verdict ``kept`` of every row of ``df``.

    Returns the key, the host and the columns of :func:`text_measures`, ``failure_rate`` and
    ``kept``. The texts are read once; what follows works on the narrow measures. A host with a
    large share of all rows is counted on the map side, and its join is split by Spark.
    """
    measured = saved(
        text_measures(df.select(key, F.col(host).alias("host"), F.col(text).alias("_text")), "_text")
        .drop("_text"), "measures",
    )
    verdicts = host_verdicts(measured, "host").select("host", "failure_rate", "host_failed")
    hosts = verdicts.withColumnRenamed("host", "_host")
    return measured.join(hosts, F.col("host").eqNullSafe(F.col("_host")), "left").withColumn(
        "kept", ~F.col("base_failed") & ~F.col("host_failed")
    ).drop("_host", "host_failed")


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document, with its source as host."""
    return judge(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept",
    )
