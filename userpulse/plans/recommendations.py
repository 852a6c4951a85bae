"""What to offer next: items that the same users buy, and for each user those that fit their interests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userpulse.operators.windows import top_n
from userpulse.plans import feeds

# One user's purchases show no pattern.
MIN_BUYERS = 2
TOP_N = 10
# Larger baskets are paired in blocks of about this many items, so that no task gets all pairs of one.
BLOCK_ITEMS = 1_000


def bought_together(purchases: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """(item_id, related_item_id, buyers) for every ordered pair of items that ``MIN_BUYERS`` users or
    more bought, from distinct (user_id, item_id).

    Only items with enough buyers are paired. The user with the most of them pairs nothing: a pair
    counts only if somebody else bought both items too, so that user is added to the pairs of the
    others. Even a third of all purchases by one user then costs no more than two look-ups a pair.
    """
    common = purchases.groupBy("item_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= MIN_BUYERS)
    bought = purchases.join(common.select("item_id"), "item_id", "left_semi")
    sizes = bought.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    busiest = sizes.agg(F.max_by("user_id", F.struct("_n", "user_id"))).scalar()
    blocks = sizes.select("user_id", F.ceil(F.col("_n") / block_items).cast("int").alias("_blocks"))
    dealt = bought.where(F.col("user_id") != busiest).join(blocks, "user_id").withColumn(
        "_own", F.pmod(F.xxhash64("item_id"), F.col("_blocks")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    left = dealt.select("user_id", "item_id", F.col("_own").alias("_a"), every.alias("_b"))
    right = dealt.select("user_id", F.col("item_id").alias("related_item_id"), every.alias("_a"), F.col("_own").alias("_b"))
    pairs = left.join(right, ["user_id", "_a", "_b"]).where("item_id < related_item_id").groupBy(
        "item_id", "related_item_id").agg(F.count(F.lit(1)).alias("_others"))
    own = bought.where(F.col("user_id") == busiest)
    first = own.select("item_id", F.lit(1).alias("_first"))
    second = own.select(F.col("item_id").alias("related_item_id"), F.lit(1).alias("_second"))
    both = F.coalesce(F.col("_first") * F.col("_second"), F.lit(0))
    counted = pairs.join(first, "item_id", "left").join(second, "related_item_id", "left").select(
        "item_id", "related_item_id", (F.col("_others") + both).alias("buyers")).where(F.col("buyers") >= MIN_BUYERS)
    ways = F.explode(F.array(
        F.struct("item_id", "related_item_id"),
        F.struct(F.col("related_item_id").alias("item_id"), F.col("item_id").alias("related_item_id"))))
    return counted.select(ways.alias("_way"), "buyers").select("_way.*", "buyers")


def _related(purchases: DataFrame) -> DataFrame:
    order = [F.desc("buyers"), F.asc("related_item_id")]
    return top_n(bought_together(purchases), "item_id", order, TOP_N)


def _purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = feeds.behavior(spark, tables_dir, F.col("behavior") == "buy", ["user_id", "item_id"], repeats=True)
    return rows.select("user_id", "item_id").distinct()


def items_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each item the 10 others that most of its buyers bought as well."""
    return _related(_purchases(spark, tables_dir)).select("item_id", "rank", "related_item_id", "buyers")


def recommended_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each user the 10 items that fit best what the user viewed, marked or bought: related items,
    scored by their common buyers, without those that the user has bought."""
    purchases = _purchases(spark, tables_dir)
    related = _related(purchases).select("item_id", "related_item_id", "buyers")
    rows = feeds.behavior(spark, tables_dir, columns=["user_id", "item_id"], repeats=True)
    interests = rows.select("user_id", "item_id").distinct()
    offers = interests.join(related, "item_id").groupBy("user_id", F.col("related_item_id").alias("item_id")).agg(
        F.sum("buyers").alias("score"))
    new = offers.join(purchases, ["user_id", "item_id"], "left_anti")
    return top_n(new, "user_id", [F.desc("score"), F.asc("item_id")], TOP_N).select("user_id", "rank", "item_id", "score")


# ---------------------------------------------------------------------------------------------
# The same results in plain SQL.

_RELATED_CTE = feeds.FEED_CTE + f""",
bought AS (SELECT DISTINCT user_id, item_id FROM parsed_feed WHERE behavior = 'buy'),
pairs AS (
  SELECT a.item_id, b.item_id AS related_item_id, count(*) AS buyers
  FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.item_id <> b.item_id
  GROUP BY ALL HAVING count(*) >= {MIN_BUYERS}
),
related AS (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY buyers DESC, related_item_id) AS rk FROM pairs
  QUALIFY rk <= {TOP_N}
)
"""

ITEMS_BOUGHT_TOGETHER_SQL = _RELATED_CTE + """
SELECT item_id, CAST(rk AS INTEGER) AS rank, related_item_id, buyers FROM related
"""

RECOMMENDED_ITEMS_SQL = _RELATED_CTE + f""",
offers AS (
  SELECT i.user_id, r.related_item_id AS item_id, CAST(sum(r.buyers) AS BIGINT) AS score
  FROM (SELECT DISTINCT user_id, item_id FROM parsed_feed) i JOIN related r USING (item_id)
  WHERE NOT EXISTS (SELECT 1 FROM bought b WHERE b.user_id = i.user_id AND b.item_id = r.related_item_id)
  GROUP BY ALL
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS INTEGER) AS rank,
       item_id, score
FROM offers QUALIFY rank <= {TOP_N}
"""
