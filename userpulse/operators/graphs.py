"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userpulse.session import saved


def _stars(links: DataFrame) -> DataFrame:
    """Links every node's neighbours to the smallest node among them: first the larger
    neighbours, then the smaller ones. Components stay; paths get shorter."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    least = larger.groupBy("a").agg(F.min("b").alias("m"))
    smaller = larger.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return smaller.unionByName(least.withColumnRenamed("m", "b")).where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every node in ``links`` (two integer columns ``a`` and ``b``); the
    component is its smallest id.

    Each round is written to the shared folder; their number grows with the logarithm of the
    longest path. Hubs are no problem: minima are taken before the shuffle, and Spark splits the
    joins.
    """
    links = saved(links.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, links = state, saved(_stars(links), "links")
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
