"""Purchase frequency: repeat buyers, repurchase rate and histograms.

A purchase is one row with behaviour exactly ``'buy'``; repeated rows count
as separate purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions import numbers
from clickpulse.operators.behavior import select_behavior


def purchases_per_user(events: DataFrame) -> DataFrame:
    """``user_id, frequency``: purchases of every buyer."""
    return select_behavior(events, "buy").groupBy("user_id").agg(F.count(F.lit(1)).alias("frequency"))


def repeat_buyers(events: DataFrame, min_purchases: int = 2) -> DataFrame:
    """``user_id, frequency`` for users with at least ``min_purchases`` purchases, most frequent first."""
    return (
        purchases_per_user(events)
        .where(F.col("frequency") >= min_purchases)
        .orderBy(F.desc("frequency"), "user_id")
    )


def repurchase_rate(events: DataFrame) -> DataFrame:
    """One row ``buyers, repeat_buyers, repurchase_rate``; the rate is NULL without buyers."""
    per_user = purchases_per_user(events)
    buyers = F.count(F.lit(1))
    repeat = F.count_if(F.col("frequency") >= 2)
    return per_user.agg(
        buyers.alias("buyers"),
        repeat.alias("repeat_buyers"),
        numbers.safe_ratio(repeat, buyers).alias("repurchase_rate"),
    )


def repeat_frequency_histogram(events: DataFrame, min_purchases: int = 2) -> DataFrame:
    """``frequency, users``: repeat buyers per purchase count, highest count first."""
    return (
        purchases_per_user(events)
        .where(F.col("frequency") >= min_purchases)
        .groupBy("frequency")
        .agg(F.count(F.lit(1)).alias("users"))
        .orderBy(F.desc("frequency"))
    )


def purchase_frequency_histogram(events: DataFrame) -> DataFrame:
    """``frequency, users``: buyers per purchase count, one-time buyers included."""
    return (
        purchases_per_user(events)
        .groupBy("frequency")
        .agg(F.count(F.lit(1)).alias("users"))
        .orderBy("frequency")
    )


def item_sales_histogram(events: DataFrame) -> DataFrame:
    """``purchases, items``: items per number of purchase rows; unsold items are absent."""
    return (
        select_behavior(events, "buy")
        .where(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("purchases"))
        .groupBy("purchases")
        .agg(F.count(F.lit(1)).alias("items"))
        .orderBy("purchases")
    )
