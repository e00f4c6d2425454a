"""Recency/frequency scores and the four customer segments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.operators.behavior import STUDY_LAST, select_behavior

# Segment labels: (R high, F high), (R high, F low), (R low, F high), (R low, F low).
HIGH_VALUE = "high_value_user"
DEEP = "deep_user"
RECALL = "recall_user"
TO_STAY = "tostay_user"


def _recency_score(days: Column, same_day_score: int) -> Column:
    # First match wins: 1 day ago scores 5, then <=3 days 4, <=5 days 3, <=7 days 2, else 1.
    # A purchase on the as-of date itself (0 days) scores ``same_day_score``.
    return (
        F.when(days == 0, F.lit(same_day_score))
        .when(days == 1, F.lit(5))
        .when(days <= 3, F.lit(4))
        .when(days <= 5, F.lit(3))
        .when(days <= 7, F.lit(2))
        .otherwise(F.lit(1))
    )


def _frequency_score(purchases: Column) -> Column:
    # 1-2 purchases score 1, 3-4 score 2, 5-6 score 3, 7-8 score 4, 9 or more 5.
    return (
        F.when(purchases <= 2, F.lit(1))
        .when(purchases <= 4, F.lit(2))
        .when(purchases <= 6, F.lit(3))
        .when(purchases <= 8, F.lit(4))
        .otherwise(F.lit(5))
    )


def buyer_scores(events: DataFrame, as_of: dt.date = STUDY_LAST, same_day_score: int = 4) -> DataFrame:
    """Both scores from one aggregate per buyer.

    Output: ``user_id, last_buy_date, days, r_score, purchases, f_score``.
    """
    per_user = (
        select_behavior(events, "buy")
        .groupBy("user_id")
        .agg(F.max("date").alias("last_buy_date"), F.count(F.lit(1)).alias("purchases"))
    )
    days = F.datediff(F.lit(as_of), F.col("last_buy_date"))
    return per_user.select(
        "user_id",
        "last_buy_date",
        days.alias("days"),
        _recency_score(days, same_day_score).cast("int").alias("r_score"),
        "purchases",
        _frequency_score(F.col("purchases")).cast("int").alias("f_score"),
    )


def recency_scores(events: DataFrame, as_of: dt.date = STUDY_LAST, same_day_score: int = 4) -> DataFrame:
    """``user_id, last_buy_date, days, r_score`` for every buyer."""
    return buyer_scores(events, as_of, same_day_score).select("user_id", "last_buy_date", "days", "r_score")


def frequency_scores(events: DataFrame) -> DataFrame:
    """``user_id, purchases, f_score`` for every buyer."""
    return buyer_scores(events).select("user_id", "purchases", "f_score")


def rf_score_means(events: DataFrame, as_of: dt.date = STUDY_LAST) -> DataFrame:
    """One row ``r_mean, f_mean`` over all buyers; NULL when there are none."""
    scores = buyer_scores(events, as_of)
    return scores.agg(F.avg("r_score").alias("r_mean"), F.avg("f_score").alias("f_mean"))


def _segment(r: Column, f: Column, r_cut: Column, f_cut: Column) -> Column:
    # Strict comparisons: a score equal to its cut has no class (NULL).
    return (
        F.when((r > r_cut) & (f > f_cut), F.lit(HIGH_VALUE))
        .when((r > r_cut) & (f < f_cut), F.lit(DEEP))
        .when((r < r_cut) & (f > f_cut), F.lit(RECALL))
        .when((r < r_cut) & (f < f_cut), F.lit(TO_STAY))
    )


def rf_segments(
    events: DataFrame,
    as_of: dt.date = STUDY_LAST,
    r_cut: float | None = None,
    f_cut: float | None = None,
) -> DataFrame:
    """``user_id, r_score, f_score, user_class`` for every buyer.

    The cuts default to the mean scores, taken by one scalar subquery: Spark
    computes both means once and uses them as values, with no join.
    """
    scores = buyer_scores(events, as_of).select("user_id", "r_score", "f_score")
    means = scores.agg(F.struct(F.avg("r_score").alias("r"), F.avg("f_score").alias("f"))).scalar()
    r_value = F.lit(r_cut) if r_cut is not None else means["r"]
    f_value = F.lit(f_cut) if f_cut is not None else means["f"]
    return scores.select(
        "user_id",
        "r_score",
        "f_score",
        _segment(F.col("r_score"), F.col("f_score"), r_value, f_value).alias("user_class"),
    )


def rf_segment_sizes(events: DataFrame, as_of: dt.date = STUDY_LAST) -> DataFrame:
    """``user_class, users``: buyers per segment (NULL class included), largest first."""
    return (
        rf_segments(events, as_of)
        .groupBy("user_class")
        .agg(F.count(F.lit(1)).alias("users"))
        .orderBy(F.desc("users"), F.asc_nulls_last("user_class"))
    )
