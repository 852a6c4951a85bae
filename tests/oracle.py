"""Compare a Spark result with a SQL statement run on DuckDB over the same Parquet tables.

Timestamps are compared as microseconds since the epoch and dates as days since the epoch, so
instants far outside Python's datetime range compare exactly too.
"""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_TABLES = ["behavior_feed", "access_log", "login_events", "order_events", "gateway_logins"]


def tables_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    types = [str(t).upper() for t in rel.types]
    exprs = []
    for c, t in zip(cols, types):
        if t.startswith("TIMESTAMP"):
            exprs.append(f'epoch_us("{c}") AS "{c}"')
        elif t == "DATE":
            exprs.append(f'date_diff(\'day\', DATE \'1970-01-01\', "{c}") AS "{c}"')
        else:
            exprs.append(f'"{c}"')
    con.execute(f"CREATE TEMP TABLE _r AS {sql}")
    rows = con.execute(f"SELECT {', '.join(exprs)} FROM _r").fetchall()
    return cols, rows


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    exprs = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            exprs.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            exprs.append(F.unix_date(F.col(f.name)).alias(f.name))
        else:
            exprs.append(F.col(f.name))
    return df.columns, [tuple(r) for r in df.select(*exprs).collect()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(df: DataFrame, sql: str, folder: str) -> int:
    """Assert that ``df`` and ``sql`` give the same multiset of rows; returns the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, folder)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    s = sorted((tuple(_norm(v) for v in r) for r in s_rows), key=_key)
    d = sorted((tuple(_norm(v) for v in r) for r in d_rows), key=_key)
    if s != d:
        s_set, d_set = set(s), set(d)
        only_s = [r for r in s if r not in d_set][:5]
        only_d = [r for r in d if r not in s_set][:5]
        raise AssertionError(
            f"{len(s)} spark rows vs {len(d)} sql rows; only spark: {only_s}; only sql: {only_d}"
        )
    return len(s)
