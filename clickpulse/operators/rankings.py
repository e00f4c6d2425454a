"""Daily rankings and summaries over cleaned page views.

Top-n per group uses ``row_number() <= n`` over a window partitioned by the
group; Spark turns that shape into a WindowGroupLimit, which keeps only the
best n rows of each group inside every task before the shuffle.  Ties are
broken by the key, ascending, so results are deterministic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def select_content(page_views: DataFrame, day: dt.date | None = None, content_type: str | None = None) -> DataFrame:
    """Rows with a content id (``content_id <> 0``), optionally of one day and one type.

    A day filter on the partition column prunes whole ``day=`` folders.
    """
    out = page_views.where(F.col("content_id") != 0)
    if day is not None:
        out = out.where(F.col("day") == F.lit(day))
    if content_type is not None:
        out = out.where(F.col("content_type") == F.lit(content_type))
    return out


def _top_n(counts: DataFrame, groups: list[str], measure: str, key: str, n: int, with_rank: bool) -> DataFrame:
    window = Window.partitionBy(*groups).orderBy(F.desc(measure), F.asc(key))
    ranked = counts.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= n)
    cols = [*groups, key, measure] + (["rank"] if with_rank else [])
    return ranked.select(*cols).orderBy(*groups, F.desc(measure), F.asc(key))


def top_videos(page_views: DataFrame, day: dt.date | None = None, n: int = 10) -> DataFrame:
    """``day, content_id, views, rank``: the most viewed videos of each day."""
    counts = select_content(page_views, day, "video").groupBy("day", "content_id").agg(F.count(F.lit(1)).alias("views"))
    return _top_n(counts, ["day"], "views", "content_id", n, True)


def top_videos_by_region(page_views: DataFrame, day: dt.date | None = None, n: int = 3) -> DataFrame:
    """``day, region, content_id, views, rank``: the most viewed videos of each region and day."""
    counts = (
        select_content(page_views, day, "video")
        .groupBy("day", "region", "content_id")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    return _top_n(counts, ["day", "region"], "views", "content_id", n, True)


def top_ips(page_views: DataFrame, day: dt.date | None = None, n: int = 10) -> DataFrame:
    """``day, ip, views, rank``: addresses with the most views of identified content, any type."""
    counts = select_content(page_views, day).groupBy("day", "ip").agg(F.count(F.lit(1)).alias("views"))
    return _top_n(counts, ["day"], "views", "ip", n, True)


def top_articles(page_views: DataFrame, day: dt.date | None = None, n: int = 10) -> DataFrame:
    """``day, content_id, views``: the most viewed articles of each day."""
    counts = select_content(page_views, day, "article").groupBy("day", "content_id").agg(F.count(F.lit(1)).alias("views"))
    return _top_n(counts, ["day"], "views", "content_id", n, False)


def top_videos_by_bytes(page_views: DataFrame, day: dt.date | None = None, n: int = 10) -> DataFrame:
    """``day, content_id, bytes``: the videos that served the most bytes each day."""
    sums = select_content(page_views, day, "video").groupBy("day", "content_id").agg(F.sum("bytes").alias("bytes"))
    return _top_n(sums, ["day"], "bytes", "content_id", n, False)


def daily_content_summary(page_views: DataFrame) -> DataFrame:
    """``day, content_type, views, ips, bytes`` for every day and exact content type."""
    return (
        page_views.groupBy("day", "content_type")
        .agg(
            F.count(F.lit(1)).alias("views"),
            F.count_distinct("ip").alias("ips"),
            F.sum("bytes").alias("bytes"),
        )
        .orderBy("day", "content_type")
    )


def region_daily_views(page_views: DataFrame) -> DataFrame:
    """``day, region, views, bytes`` for every day and exact region."""
    return (
        page_views.groupBy("day", "region")
        .agg(F.count(F.lit(1)).alias("views"), F.sum("bytes").alias("bytes"))
        .orderBy("day", "region")
    )


def approx_daily_unique_ips(page_views: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``day, views, unique_ips_est``: exact views and a HyperLogLog++ estimate of distinct addresses."""
    return (
        page_views.groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("views"),
            F.approx_count_distinct("ip", rsd).cast("double").alias("unique_ips_est"),
        )
        .orderBy("day")
    )
