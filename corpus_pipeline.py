"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, with their columns;
the last returns pieces of token sequences. ``run`` writes every stage's result to the cluster's
shared folder and hands it to the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from userpulse.llm import neardup, packing, quality, secrets, substrings
from userpulse.llm.common import documents
from userpulse.session import saved


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts. As the first stage, it sets the size of batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return quality.accepted(docs, spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return neardup.deduplicated(docs)


def first_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that occur earlier; those with nothing else are dropped."""
    return substrings.deduplicated(docs)


def no_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their credentials masked."""
    return secrets.redacted(docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of 2048, one row per piece of a document, with the token ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE)
    return packing.placed(saved(packing.token_pieces(docs, vocabulary), "pieces"), ["doc_id", "start"])


# Texts are long, so that Python workers get fewer at a time than Spark gives them by default.
BATCH_ROWS = 2000

STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", one_of_each_group),
    ("repeated passages", first_passages),
    ("secret scans", no_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole table of documents."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
