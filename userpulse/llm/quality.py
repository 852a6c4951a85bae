"""Quality scores by regularised quadratic discriminant analysis.

Each text becomes a short vector of transformed statistics. Good and bad labelled texts get a
Gaussian each, with its covariance shrunk towards the variances of all texts; the score of a text
compares its log-densities, which come from Mahalanobis distances with Cholesky factors made once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from userpulse.llm.common import documents
from userpulse.session import saved, ship_package

SHRINKAGE = 0.01
THRESHOLD = 0.3
N_STATISTICS = 11

_UPPER = np.array([65 <= b <= 90 for b in range(256)])
_LOWER = np.array([97 <= b <= 122 for b in range(256)])
_DIGIT = np.array([48 <= b <= 57 for b in range(256)])
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>!{}[]\\^~@=+_"))


def _share(part: float, whole: float, usual: float = 0.0, weight: float = 40.0) -> float:
    """The square root of a share, drawn towards its usual value where ``whole`` is small: a few
    odd words in a short text say little."""
    return math.sqrt((part + usual * weight) / (whole + weight))


def text_statistics(text: str) -> list[float]:
    """Length, word shape, character kinds and repetition of a whole text, on scales where clean
    prose is roughly normal. An empty text has the usual values of no words."""
    words, lines = text.split(), [line for line in text.split("\n") if line]
    n, raw = len(words), np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    upper, lower = int(raw[_UPPER].sum()), int(raw[_LOWER].sum())
    return [
        math.log(n + 20),
        math.log((len(text) + 240) / (n + 40)),
        _share(upper, upper + lower, 0.03, 200),
        _share(raw[_SYMBOL].sum(), len(text), weight=200),
        _share(raw[_DIGIT].sum(), len(text), weight=200),
        _share(sum(map(eq, words, words[1:])), n),
        math.log(len(set(words)) + 40) / math.log(n + 41),
        _share(len(lines) - len(set(lines)), len(lines), weight=5),
        math.log((n + 80) / (len(lines) + 1)),
        _share(raw[44] + raw[46], n, 0.15),
        _share(sum(len(word) == 1 and not word.isalnum() for word in words), n),
    ]


def statistics(spark: SparkSession, text: Column) -> Column:
    """The statistics of a text column as an array of doubles; null counts as empty."""
    ship_package(spark)

    @F.arrow_udf("array<double>")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array((text_statistics(t.as_py() or "") for t in texts), pa.list_(pa.float64()))

    return compute(text)


@dataclass(frozen=True)
class Gaussian:
    """A class: log prior plus log normaliser, mean, and inverse Cholesky factor."""

    constant: float
    mean: np.ndarray
    whitener: np.ndarray

    def log_density(self, rows: np.ndarray) -> np.ndarray:
        distance = (rows - self.mean) @ self.whitener.T
        return self.constant - 0.5 * np.einsum("ij,ij->i", distance, distance)


def fit(examples: DataFrame, shrinkage: float = SHRINKAGE) -> dict[int, Gaussian]:
    """The Gaussians of labels 0 and 1 from rows (``label``, ``statistics``), all of them.

    Counts, sums and products are added up by Spark; two short rows reach the driver. A label
    without rows is left out. Rows whose label is null or neither 0 nor 1 are ignored.
    """
    ship_package(examples.sparkSession)

    def moments(batches):
        for batch in batches:
            labels = batch.column(0).to_numpy(zero_copy_only=False)
            rows = np.array(batch.column(1).to_pylist(), float).reshape(len(labels), N_STATISTICS)
            for label in (0, 1):
                own = np.column_stack([np.ones((labels == label).sum()), rows[labels == label]])
                yield pa.RecordBatch.from_pydict({
                    "label": pa.array([label] * (N_STATISTICS + 1) ** 2, pa.int32()),
                    "cell": pa.array(range((N_STATISTICS + 1) ** 2), pa.int32()),
                    "value": (own.T @ own).ravel(),
                })

    labelled = examples.where(F.col("label").isin(0, 1)).select(
        F.col("label").cast("int"), "statistics")
    sums = labelled.mapInArrow(moments, "label int, cell int, value double").groupBy(
        "label", "cell").agg(F.sum("value").alias("value")).collect()
    table = np.zeros((2, (N_STATISTICS + 1) ** 2))
    for row in sums:
        table[row["label"], row["cell"]] = row["value"]
    table = table.reshape(2, N_STATISTICS + 1, N_STATISTICS + 1)
    total = table.sum(axis=0)
    count = max(1.0, total[0, 0])
    overall = np.diag(np.maximum(np.diag(total)[1:] / count - (total[0, 1:] / count) ** 2, 1e-6))
    model = {}
    for label in (0, 1):
        n = table[label, 0, 0]
        if not n:
            continue
        mean = table[label, 0, 1:] / n
        spread = table[label, 1:, 1:] / n - np.outer(mean, mean)
        spread = (1 - shrinkage) * spread + shrinkage * overall
        factor = np.linalg.cholesky(spread)
        constant = math.log(n / table[:, 0, 0].sum()) - np.log(np.diag(factor)).sum()
        model[label] = Gaussian(constant, mean, np.linalg.inv(factor))
    return model


def scored(spark: SparkSession, model: dict[int, Gaussian], values: Column) -> Column:
    """The probability of label 1 for a column of statistics. With only one label known, it is
    certain; with none, 0.5."""
    ship_package(spark)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        if set(model) != {0, 1}:
            return pa.array([float(1 in model) if model else 0.5] * len(column))
        rows = np.array(column.to_pylist(), float).reshape(len(column), N_STATISTICS)
        margin = model[1].log_density(rows) - model[0].log_density(rows)
        return pa.array(1 / (1 + np.exp(-np.clip(margin, -500, 500))))

    return score(values)


def held_out(key: Column) -> Column:
    """Whether a row's label is kept for measuring and never learned from: one in five."""
    return F.crc32(key.cast("string")) % 5 == 0


def learned(known: DataFrame, labels: DataFrame, key: str, label: str) -> dict[int, Gaussian]:
    """The model of stored statistics (key, statistics) and the labels that aren't held out."""
    labels = labels.where(~held_out(F.col(key))).select(F.col(key).alias("key"), F.col(label).alias("label"))
    return fit(known.select(F.col(key).alias("key"), "statistics").join(labels, "key"))


def score_documents(df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                    label: str = "quality") -> DataFrame:
    """(key, held_out, score, predicted) of every row of ``df``. The texts are read once."""
    known = saved(df.select(key, statistics(df.sparkSession, F.col(text)).alias("statistics")), "statistics")
    model = learned(known, labels, key, label)
    score = scored(df.sparkSession, model, F.col("statistics"))
    return known.select(key, held_out(F.col(key)).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))


def accepted(df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
             label: str = "quality") -> DataFrame:
    """The rows of ``df`` whose score reaches the threshold. Texts stay where they are read: their
    statistics are computed again instead of moving the texts to stored ones."""
    spark = df.sparkSession
    model = learned(df.select(key, statistics(spark, F.col(text)).alias("statistics")), labels, key, label)
    return df.where(scored(spark, model, statistics(spark, F.col(text))) >= THRESHOLD)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of every document, learned from the labels table."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    return score_documents(documents(spark, tables_dir), labels)
