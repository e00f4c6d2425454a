"""Items that the same users buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.sources.folders import stored

#: Items of one user that meet in one group of pairs; a user with more has several groups.
CHUNK_ITEMS = 256


def _first_items(rows: DataFrame, count: int, name: str) -> DataFrame:
    """The ``count`` smallest item ids of each user, as an array."""
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy("item_id"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= count).groupBy("user_id").agg(F.array_sort(F.collect_list("item_id")).alias(name))


def items_bought_together(purchases: DataFrame, n: int = 10) -> DataFrame:
    """``item_id, rank, other_item_id, buyers, share``: the ``n`` items that most buyers of an item bought too.

    ``purchases`` holds ``user_id, item_id`` of every purchase.  Ties go to the smaller id;
    ``share`` is the part of the item's buyers.

    Only items with several buyers are paired with each other, in groups of bounded
    size, so that a user with very many items is spread over tasks.  An item with one
    buyer shares that buyer with everything this user bought, so the smallest ids
    decide, both for its own list and for where it appears in other lists.
    """
    bought = purchases.where(F.col("item_id").isNotNull()).select("user_id", "item_id").distinct()
    popularity = stored(bought.groupBy("item_id").agg(F.count("*").alias("item_buyers")), "item-buyers")
    bought = stored(bought.join(popularity, "item_id"), "bought-items")
    single = F.col("item_buyers") == 1
    users = bought.groupBy("user_id").agg(F.count_if(~single).alias("shared_items"))
    users = users.join(_first_items(bought, n + 1, "first_items"), "user_id").join(_first_items(bought.where(single), n, "first_single"), "user_id", "left")
    baskets = bought.join(stored(users, "buyers"), "user_id")

    none = F.array().cast("array<bigint>")
    certain = F.when(single, F.slice(F.array_remove("first_items", F.col("item_id")), 1, n)).otherwise(F.coalesce("first_single", none))
    met_once = baskets.select("item_id", F.explode(certain).alias("other_item_id"), F.lit(1).cast("long").alias("buyers"))

    groups = F.ceil(F.col("shared_items") / CHUNK_ITEMS)
    own, every = F.pmod(F.xxhash64("item_id"), groups), F.explode(F.sequence(F.lit(0).cast("long"), groups - 1))
    shared = baskets.where(~single)
    left = shared.select("user_id", "item_id", own.alias("a"), every.alias("b"))
    right = shared.select("user_id", F.col("item_id").alias("other_item_id"), own.alias("b"), every.alias("a"))
    pairs = left.join(right, ["user_id", "a", "b"]).where(F.col("item_id") < F.col("other_item_id"))
    counted = pairs.groupBy("item_id", "other_item_id").agg(F.count("*").alias("buyers"))
    both_ways = F.array(*(F.struct(F.col(x).alias("item_id"), F.col(y).alias("other_item_id"), "buyers") for x, y in (("item_id", "other_item_id"), ("other_item_id", "item_id"))))

    # An item with several buyers can meet the same single-buyer item only once, as that has one buyer.
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("buyers"), "other_item_id"))
    ranked = counted.select(F.inline(both_ways)).unionByName(met_once).withColumn("rank", rank).where(F.col("rank") <= n)
    return ranked.join(popularity, "item_id").select("item_id", "rank", "other_item_id", "buyers", (F.col("buyers") / F.col("item_buyers")).alias("share"))
