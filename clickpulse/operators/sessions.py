"""Visits of shop users, and how long they take from seeing an item to buying it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def user_sessions(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """``user_id, session_start, session_end, events, pv, buy``: events cut where a user paused for ``gap_seconds`` or more.

    Two events in the same slot of ``gap_seconds`` are always less than that apart.  So
    events are first added up by user and slot, which leaves a busy user with few
    rows, and only these are put in order.
    """
    slot = F.floor(F.unix_seconds("ts") / gap_seconds)
    counts = [F.count("*").alias("events"), *(F.count_if(F.col("behavior") == kind).alias(kind) for kind in ("pv", "buy"))]
    slots = events.groupBy("user_id", slot.alias("slot")).agg(F.min("ts").alias("first"), F.max("ts").alias("last"), *counts)
    in_order = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_seconds("first") - F.unix_seconds(F.lag("last").over(in_order))
    opened = slots.withColumn("opens", F.when(pause < gap_seconds, 0).otherwise(1))
    numbered = opened.withColumn("session", F.sum("opens").over(in_order))
    return numbered.groupBy("user_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), *(F.sum(c).alias(c) for c in ("events", "pv", "buy"))
    ).drop("session")


def view_to_purchase_times(events: DataFrame) -> DataFrame:
    """``user_id, item_id, first_view, first_buy, seconds`` of every item a user bought.

    ``first_view`` is NULL if the user had not viewed the item by the first purchase.
    """
    first = lambda kind: F.min(F.when(F.col("behavior") == kind, F.col("ts")))
    pairs = events.where(F.col("item_id").isNotNull() & F.col("behavior").isin("pv", "buy")).groupBy("user_id", "item_id")
    times = pairs.agg(first("pv").alias("viewed"), first("buy").alias("first_buy")).where(F.col("first_buy").isNotNull())
    times = times.withColumn("first_view", F.when(F.col("viewed") <= F.col("first_buy"), F.col("viewed")))
    seconds = F.unix_seconds("first_buy") - F.unix_seconds("first_view")
    return times.select("user_id", "item_id", "first_view", "first_buy", seconds.alias("seconds"))
