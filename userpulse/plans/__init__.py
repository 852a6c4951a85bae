"""Batch jobs: each is ``job(spark, tables_dir) -> DataFrame`` over the raw tables."""
