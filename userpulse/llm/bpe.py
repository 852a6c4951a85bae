"""Byte-level BPE encoding and decoding with a local rank file.

Token ids travel as binary columns of little-endian unsigned 32-bit integers: compact, and ready
for hashing or for writing to training shards.
"""

from __future__ import annotations

import base64
import functools
import os
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from userpulse.llm.common import documents, shared_file
from userpulse.session import ship_package

# The split pattern that belongs to the rank files.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Texts beyond this many characters are encoded in parts.
PART_CHARS = 200_000
# No match of the pattern runs from a character that isn't white space into white space, and
# none looks back: a text may be cut there without changing its tokens.
_SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n])")


@functools.lru_cache(maxsize=4)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    table = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("local", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def parts(text: str, size: int = PART_CHARS):
    """``text`` in parts of about ``size`` characters, cut only where no token can cross."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(encoding: tiktoken.Encoding, text: str) -> bytes:
    return b"".join(
        np.array(encoding.encode_ordinary(part), "<u4").tobytes() for part in parts(text)
    )


def encoded(spark: SparkSession, text: Column, ranks_path: str) -> Column:
    """The token ids of a text column as binary. A null or empty text has none (empty binary);
    the strings of special tokens are ordinary text."""
    ship_package(spark)
    ranks = shared_file(spark, ranks_path)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        encoding = _encoding(ranks.value)
        return pa.array((encode_text(encoding, t.as_py() or "") for t in texts), pa.binary())

    return encode(text)


def decoded(spark: SparkSession, ids: Column, ranks_path: str) -> Column:
    """The raw bytes behind a column of token ids; they need not be valid UTF-8 if the ids were
    cut inside a character. Null ids give empty bytes; an unknown id fails the job."""
    ship_package(spark)
    ranks = shared_file(spark, ranks_path)

    @F.arrow_udf("binary")
    def decode(batch: pa.Array) -> pa.Array:
        encoding = _encoding(ranks.value)
        return pa.array(
            (encoding.decode_bytes(np.frombuffer(x.as_py() or b"", "<u4").tolist())
             for x in batch), pa.binary(),
        )

    return decode(ids)


def encode_documents(df: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """``df`` with ``token_ids``, the ids of its text, and ``decoded``, the bytes they stand for.
    Columns of these names in ``df`` are replaced; all others stay."""
    spark = df.sparkSession
    df = df.withColumn("token_ids", encoded(spark, F.col(text), ranks_path))
    return df.withColumn("decoded", decoded(spark, F.col("token_ids"), ranks_path))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document: token counts, and digests that prove the round trip."""
    ranks_path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    done = encode_documents(documents(spark, tables_dir).select("doc_id", "text"), ranks_path)
    return done.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
