"""One profile for each shop user."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.operators.behavior import BEHAVIOR_KINDS, STUDY_LAST
from clickpulse.operators.segments import rf_segments


def user_profiles(events: DataFrame, as_of: dt.date = STUDY_LAST) -> DataFrame:
    """``user_id, first_day, last_day, active_days, pv, cart, fav, buy, top_category, top_hour, user_class`` of every user.

    The top category and hour are those of most events, ties to the lowest; users who never
    bought have no class.  Both sides of the join are grouped by user, so it adds no shuffle.
    """
    counts = {kind: F.count_if(F.col("behavior") == kind).alias(kind) for kind in BEHAVIOR_KINDS}
    activity = events.groupBy("user_id").agg(
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        F.size(F.collect_set("date")).cast("long").alias("active_days"),
        *[counts[kind] for kind in ("pv", "cart", "fav", "buy")],
        F.mode("category_id", True).alias("top_category"),
        F.mode("hour", True).alias("top_hour"),
    )
    return activity.join(rf_segments(events, as_of).select("user_id", "user_class"), "user_id", "left")
