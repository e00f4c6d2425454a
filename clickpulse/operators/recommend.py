"""Items for every shop user: a few candidates each, ranked by a model of what users turn to next."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.operators.affinity import items_bought_together
from clickpulse.operators.behavior import BEHAVIOR_KINDS
from clickpulse.sources.folders import stored

#: Candidates of each user: the latest own items, the most popular ones, and those bought with each purchase.
OWN_ITEMS, POPULAR_ITEMS, TOGETHER_ITEMS = 30, 30, 5
#: Users whose popular items are listed by one task, which bounds its rows however many users there are.
USERS_PER_TASK = 20_000
SIGNS = [*BEHAVIOR_KINDS, "own", "freshness", "share", "popularity", "own_popularity"]


def candidates(events: DataFrame, day: dt.date) -> DataFrame:
    """``user_id, item_id`` and signs of the items that each earlier user may turn to on ``day``, from earlier days alone.

    Every user gets the same popular items, so no user is left without candidates, and
    users are never paired with all items.
    """
    earlier = events.where(F.col("date") < F.lit(day))
    hours = (F.unix_seconds(F.lit(day).cast("timestamp")) - F.unix_seconds(F.max("ts"))) / 3600
    acts = [F.log1p(F.count_if(F.col("behavior") == kind).cast("double")).alias(kind) for kind in BEHAVIOR_KINDS]
    touched = earlier.where(F.col("item_id").isNotNull()).groupBy("user_id", "item_id").agg(*acts, (-F.log1p(hours)).alias("freshness"))
    touched = stored(touched, "touched-items")
    popularity = stored(touched.groupBy("item_id").agg(F.log(F.count("*")).alias("popularity")), "item-popularity")

    latest = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("freshness"), "item_id"))
    own = touched.withColumn("place", latest).where(F.col("place") <= OWN_ITEMS).drop("place").withColumn("own", F.lit(1.0))
    bought = touched.where(F.col("buy") > 0).select("user_id", "item_id")
    together = items_bought_together(bought, TOGETHER_ITEMS).where(F.col("buyers") > 1)
    together = bought.join(together, "item_id").select("user_id", F.col("other_item_id").alias("item_id"), "share")

    every = own.unionByName(together, allowMissingColumns=True)
    signs = [F.coalesce(F.max(c), F.lit(0.0)).alias(c) for c in SIGNS if "popularity" not in c]
    # Popularity tells less about an item that the user has already seen.
    every = every.groupBy("user_id", "item_id").agg(*signs).join(popularity, "item_id").withColumn("own_popularity", F.col("own") * F.col("popularity"))
    every = stored(every, "own-candidates")
    others = popular_items(earlier, every, popularity)
    return every.unionByName(others.select("*", *(F.lit(0.0).alias(c) for c in SIGNS if c != "popularity")))


def popular_items(events: DataFrame, chosen: DataFrame, popularity: DataFrame) -> DataFrame:
    """``user_id, item_id, popularity``: for every user of ``events``, the most popular items that ``chosen`` doesn't hold for them."""
    top = popularity.orderBy(F.desc("popularity"), "item_id").limit(POPULAR_ITEMS).collect()
    held = chosen.where(F.col("item_id").isin([r["item_id"] for r in top])).select("user_id", "item_id")
    users = events.select("user_id").distinct().unionByName(held, allowMissingColumns=True)
    users = stored(users.groupBy("user_id").agg(F.collect_set("item_id").alias("held")), "popular-items-held")
    items = F.array(*(F.struct(F.lit(r["item_id"]).cast("long").alias("item_id"), F.lit(r["popularity"]).alias("popularity")) for r in top))
    items = items.cast("array<struct<item_id: bigint, popularity: double>>")
    # One row a user is little data, which would be left to a single task, but each becomes many rows.
    users = users.repartition(users.count() // USERS_PER_TASK + 1, "user_id")
    return users.select("user_id", F.inline(F.filter(items, lambda item: ~F.array_contains("held", item["item_id"]))))


def recommend_items(events: DataFrame, day: dt.date, n: int = 10) -> DataFrame:
    """``user_id, rank, item_id, score``: the ``n`` items that each user with an earlier event will most likely turn to on ``day``.

    The ranking is learned on the day before: which of that day's candidates users then
    viewed, saved or bought.  Without such examples, popularity ranks.
    """
    before = day - dt.timedelta(days=1)
    turned_to = events.where(F.col("date") == F.lit(before)).select("user_id", "item_id", F.lit(1.0).alias("label")).distinct()
    active = turned_to.select("user_id").distinct()
    examples = candidates(events, before).join(active, "user_id", "left_semi").join(turned_to, ["user_id", "item_id"], "left").na.fill(0.0, ["label"])
    examples, asked = stored(examples, "examples"), candidates(events, day)
    if examples.select("label").distinct().count() < 2:
        scored = asked.withColumn("score", F.col("popularity"))
    else:
        vectors = VectorAssembler(inputCols=SIGNS, outputCol="signs")
        model = LogisticRegression(featuresCol="signs", regParam=1e-5, maxIter=50).fit(vectors.transform(examples))
        likely = vector_to_array(F.col(model.getProbabilityCol())).getItem(1)
        scored = model.transform(vectors.transform(asked)).withColumn("score", F.round(likely, 9))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "item_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= n).select("user_id", "rank", "item_id", "score")
