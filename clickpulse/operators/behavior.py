"""Behaviour-event preparation and traffic reports.

``pv`` is the number of rows with behaviour exactly ``'pv'``; ``uv`` the exact
number of distinct users with any behaviour (odd spellings and NULL
included); ``pv_per_user`` is ``pv / uv``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions import numbers, timefmt

# The nine-day study period of the shop data set, inclusive.
STUDY_FIRST = dt.date(2026, 3, 7)
STUDY_LAST = dt.date(2026, 3, 15)
BEHAVIOR_KINDS = ("pv", "fav", "cart", "buy")


def add_calendar(events: DataFrame, tz: str = "UTC", ts_unit: str = "s") -> DataFrame:
    """Turn the epoch ``ts`` into an instant and derive ``date`` and two-digit ``hour`` in zone ``tz``.

    ``ts_unit`` is ``'s'`` for epoch seconds or ``'ms'`` for milliseconds.
    Rows with a NULL ``ts`` keep NULL calendar fields.
    """
    seconds = F.col("ts") if ts_unit == "s" else F.floor(F.col("ts") / 1000)
    instant = F.timestamp_seconds(F.col("ts")) if ts_unit == "s" else F.timestamp_millis(F.col("ts"))
    return events.select(
        "user_id",
        "item_id",
        "category_id",
        "behavior",
        instant.alias("ts"),
        timefmt.local_date(seconds, tz).alias("date"),
        timefmt.local_hour(seconds, tz).alias("hour"),
    )


def clip_dates(events: DataFrame, first: dt.date = STUDY_FIRST, last: dt.date = STUDY_LAST) -> DataFrame:
    """Keep rows whose ``date`` lies in ``[first, last]``; NULL dates are dropped."""
    return events.where(F.col("date").between(F.lit(first), F.lit(last)))


def load_behavior(
    raw: DataFrame,
    tz: str = "UTC",
    first: dt.date = STUDY_FIRST,
    last: dt.date = STUDY_LAST,
) -> DataFrame:
    """Raw behaviour rows (epoch seconds) to typed period rows.

    Output: ``user_id, item_id, category_id, behavior, ts, date, hour``; one row
    per input row whose date falls in the period, repeated rows kept.  The date
    bounds are turned into an epoch-second range first, so the filter reaches
    the Parquet scan as a pushed predicate on ``ts``.
    """
    lo, hi = _period_seconds(first, last, tz)
    in_period = raw.where((F.col("ts") >= F.lit(lo)) & (F.col("ts") < F.lit(hi)))
    return clip_dates(add_calendar(in_period, tz), first, last)


def _period_seconds(first: dt.date, last: dt.date, tz: str) -> tuple[int, int]:
    """A conservative epoch-second range covering the period in any zone (widened by 14 hours)."""
    start = dt.datetime.combine(first, dt.time(), dt.timezone.utc)
    end = dt.datetime.combine(last + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    margin = 0 if tz.upper() in ("UTC", "Z", "GMT") else 14 * 3600
    return int(start.timestamp()) - margin, int(end.timestamp()) + margin


def select_behavior(events: DataFrame, kind: str) -> DataFrame:
    """Keep one behaviour type, compared exactly."""
    return events.where(F.col("behavior") == F.lit(kind))


def _is(kind: str) -> Column:
    return F.col("behavior") == F.lit(kind)


def _traffic(events: DataFrame, keys: list[str]) -> DataFrame:
    """``*keys, pv, uv, pv_per_user`` in two aggregation steps.

    First one row per (keys, user) with that user's page views, then per key
    the sum of views and the number of users (NULL users not counted).  Both
    steps combine map-side before their shuffle, and the plan avoids the
    heavier generic distinct-count rewrite.
    """
    per_user = events.groupBy(*keys, "user_id").agg(F.count_if(_is("pv")).alias("pv"))
    pv = F.sum("pv").cast("long")
    uv = F.count("user_id")
    return per_user.groupBy(*keys).agg(
        pv.alias("pv"),
        uv.alias("uv"),
        numbers.safe_ratio(pv, uv).alias("pv_per_user"),
    )


def traffic_overall(events: DataFrame) -> DataFrame:
    """One row: ``pv, uv, pv_per_user`` over all rows."""
    overall = _traffic(events, [])
    return overall.select(
        F.coalesce("pv", F.lit(0)).alias("pv"), "uv", "pv_per_user"
    )


def traffic_daily(events: DataFrame) -> DataFrame:
    """``date, pv, uv, pv_per_user`` per date, in date order."""
    return _traffic(events, ["date"]).orderBy("date")


def traffic_hourly(events: DataFrame) -> DataFrame:
    """``hour, pv, uv, pv_per_user`` per hour of day, pooled over all dates."""
    return _traffic(events, ["hour"]).orderBy("hour")


def traffic_date_hour(events: DataFrame) -> DataFrame:
    """``date, hour, pv, uv, pv_per_user`` for every hour of every date."""
    return _traffic(events, ["date", "hour"]).orderBy("date", "hour")


def hourly_conversion(events: DataFrame) -> DataFrame:
    """``hour, pv, buy, conversion`` per hour of day, pooled over all dates.

    ``conversion`` is ``buy / pv`` in percent with one decimal, NULL for an hour
    without page views.  Each row counts in the hour of its own time.
    """
    counts = events.groupBy("hour").agg(*[F.count_if(_is(kind)).alias(kind) for kind in ("pv", "buy")])
    return counts.withColumn("conversion", numbers.percent_one_decimal(F.col("buy"), F.col("pv"))).orderBy("hour")


def approx_traffic_daily(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Daily exact ``pv`` and HyperLogLog++ estimate ``uv_est`` of distinct users.

    ``rsd`` is the relative standard deviation of the sketch; the default 1 %
    keeps every estimate well inside a 5 % error band while each group holds
    a fixed-size sketch instead of a set of user ids.
    """
    return (
        events.groupBy("date")
        .agg(
            F.count_if(_is("pv")).alias("pv"),
            F.approx_count_distinct("user_id", rsd).cast("double").alias("uv_est"),
        )
        .orderBy("date")
    )


def _with_previous(daily: DataFrame, window: Window) -> DataFrame:
    out = daily.withColumn("weekday", F.weekday("date"))
    for measure in ("pv", "uv", "pv_per_user"):
        out = out.withColumn(f"prev_{measure}", F.coalesce(F.lag(measure).over(window), F.col(measure)))
    for measure in ("pv", "uv", "pv_per_user"):
        out = out.withColumn(f"{measure}_growth", numbers.growth_percent(F.col(measure), F.col(f"prev_{measure}")))
    return out.select(
        "date",
        "weekday",
        "pv",
        "uv",
        "pv_per_user",
        "prev_pv",
        "prev_uv",
        "prev_pv_per_user",
        "pv_growth",
        "uv_growth",
        "pv_per_user_growth",
    ).orderBy("date")


def growth_day_over_day(events: DataFrame) -> DataFrame:
    """Daily traffic with the change against the previous date present, in percent.

    The window runs over the daily aggregate (one row per date), so its single
    partition holds only as many rows as there are dates.
    """
    daily = _traffic(events, ["date"])
    return _with_previous(daily, Window.orderBy("date"))


def growth_week_over_week(events: DataFrame) -> DataFrame:
    """Daily traffic with the change against the latest earlier date with the same weekday."""
    daily = _traffic(events, ["date"]).withColumn("weekday", F.weekday("date"))
    return _with_previous(daily, Window.partitionBy("weekday").orderBy("date"))


def behavior_event_counts(events: DataFrame) -> DataFrame:
    """``behavior, events``: rows per exact non-NULL behaviour value."""
    return (
        events.where(F.col("behavior").isNotNull())
        .groupBy("behavior")
        .agg(F.count(F.lit(1)).alias("events"))
        .orderBy("behavior")
    )


def behavior_user_counts(events: DataFrame) -> DataFrame:
    """``behavior, users``: distinct users per exact non-NULL behaviour value."""
    return (
        events.where(F.col("behavior").isNotNull())
        .groupBy("behavior")
        .agg(F.count_distinct("user_id").alias("users"))
        .orderBy("behavior")
    )


def profile(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Column profile in one pass: ``column, count, mean, stddev, min, max``.

    Numeric columns get mean and sample standard deviation; all columns get
    count of non-NULL values and min/max as text (strings in code-point
    order).  One aggregate computes every column, then a stack turns the
    single wide row into one row per column.
    """
    columns = columns or raw.columns
    numeric = {f.name for f in raw.schema.fields if f.dataType.typeName() in ("long", "integer", "short", "byte", "double", "float", "decimal")}
    aggs = []
    for name in columns:
        c = F.col(name)
        is_num = name in numeric
        aggs += [
            F.count(c).alias(f"{name}__count"),
            (F.avg(c) if is_num else F.lit(None).cast("double")).alias(f"{name}__mean"),
            (F.stddev_samp(c) if is_num else F.lit(None).cast("double")).alias(f"{name}__stddev"),
            F.min(c).cast("string").alias(f"{name}__min"),
            F.max(c).cast("string").alias(f"{name}__max"),
        ]
    wide = raw.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("column"),
            F.col(f"{name}__count").alias("count"),
            F.col(f"{name}__mean").alias("mean"),
            F.col(f"{name}__stddev").alias("stddev"),
            F.col(f"{name}__min").alias("min"),
            F.col(f"{name}__max").alias("max"),
        )
        for name in columns
    ]
    return wide.select(F.inline(F.array(*rows)))
