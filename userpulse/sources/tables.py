"""Stored raw tables: one Parquet dataset per table below a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; selecting ``columns`` lets the scan prune the rest."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df
