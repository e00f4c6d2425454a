"""First-seen cohorts and day-by-day retention."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions import numbers


def _active_date_sets(events: DataFrame) -> DataFrame:
    """``user_id, dates``: each user's set of active dates (bounded by the period length)."""
    return events.groupBy("user_id").agg(F.collect_set("date").alias("dates"))


def user_activity_days(events: DataFrame) -> DataFrame:
    """``user_id, date, first_day, day_offset`` for every distinct active (user, date).

    One shuffle by user: each task first folds its rows into a set of active
    dates per user (map-side partial aggregation, so a very active user costs
    no more than the number of days), the sets are merged per user, and the
    first day is the set's minimum.  The set is bounded by the number of days
    in the period, never by the user's event count.
    """
    per_user = _active_date_sets(events)
    return per_user.select(
        "user_id",
        F.explode("dates").alias("date"),
        F.array_min("dates").alias("first_day"),
    ).select(
        "user_id",
        "date",
        "first_day",
        F.datediff("date", "first_day").alias("day_offset"),
    )


def retention_counts(events: DataFrame, horizon: int = 8) -> DataFrame:
    """``first_day, day_0 .. day_<horizon>``: users of each cohort active exactly k days after joining.

    Read straight from each user's set of active dates (its minimum is the
    cohort), so no per-day rows are materialised between the two aggregates.
    """
    per_user = _active_date_sets(events).select(F.array_min("dates").alias("first_day"), "dates")
    active_on = [F.array_contains("dates", F.date_add("first_day", k)) for k in range(horizon + 1)]
    return (
        per_user.groupBy("first_day")
        .agg(*[F.count_if(flag).alias(f"day_{k}") for k, flag in enumerate(active_on)])
        .orderBy("first_day")
    )


def retention_rates(events: DataFrame, horizon: int = 8) -> DataFrame:
    """``first_day, new_users, keep_1 .. keep_<horizon>`` with each keep rate in percent, one decimal."""
    counts = retention_counts(events, horizon)
    return counts.select(
        "first_day",
        F.col("day_0").alias("new_users"),
        *[numbers.percent_one_decimal(F.col(f"day_{k}"), F.col("day_0")).alias(f"keep_{k}") for k in range(1, horizon + 1)],
    ).orderBy("first_day")
