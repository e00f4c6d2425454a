"""Dashboard views over running counters: leaderboards, region chart and map, click figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OTHER_REGION = "其它"  # label of the row that sums all regions outside the top n
GLOBAL_REGION = "全球"  # the "global" pseudo-region left off the map


def video_leaderboard(video_views: DataFrame, n: int = 7) -> DataFrame:
    """``rank, content_id, views``: the ``n`` videos with most views (numeric order), ties by id."""
    top = video_views.orderBy(F.desc("views"), F.asc("content_id")).limit(n)
    # The window ranks the n rows left by the limit.
    order = Window.orderBy(F.desc("views"), F.asc("content_id"))
    return top.select(F.row_number().over(order).alias("rank"), "content_id", "views").orderBy("rank")


def top_regions_with_other(region_views: DataFrame, n: int = 6, other: str = OTHER_REGION) -> DataFrame:
    """``rank, region, views, share``: the top ``n`` regions plus one ``other`` row (rank n+1, 0 if empty).

    ``share`` is the percentage of all views, NULL when there are none.  The
    ranking window runs over one row per region, which the region dimension
    bounds.
    """
    order = Window.orderBy(F.desc("views"), F.asc("region"))
    ranked = region_views.select("region", "views", F.row_number().over(order).alias("rank"))
    top = ranked.where(F.col("rank") <= n).select("rank", "region", "views")
    rest = ranked.agg(F.coalesce(F.sum(F.when(F.col("rank") > n, F.col("views"))), F.lit(0)).cast("long").alias("views"))
    other_row = rest.select(F.lit(n + 1).alias("rank"), F.lit(other).alias("region"), "views")
    rows = top.unionByName(other_row)
    total = F.sum("views").over(Window.partitionBy())
    return rows.select(
        "rank",
        "region",
        "views",
        (F.try_divide(F.col("views").cast("double"), total.cast("double")) * F.lit(100.0)).alias("share"),
    ).orderBy("rank")


def region_map(region_views: DataFrame, exclude: tuple[str, ...] = (GLOBAL_REGION,)) -> DataFrame:
    """``region, views`` of every region whose name, trimmed of characters up to U+0020, is not excluded."""
    trimmed = F.regexp_replace(F.col("region"), r"^[\x00-\x20]+|[\x00-\x20]+$", "")
    return region_views.where(~trimmed.isin(*exclude)).select("region", "views")


def panels(counters: DataFrame, video_views: DataFrame, region_views: DataFrame) -> DataFrame:
    """``panel, rank, label, value, share``: every entry of the dashboard, from one table of counters and the views in it.

    Panels are ``clicks`` (total and latest interval), ``videos``, ``top_regions`` and
    ``map``; ``rank`` is 0 where a panel has no order, and only ``top_regions`` has shares.
    """
    clicks = click_summary(counters).select(
        F.inline(F.array(*[F.struct(F.lit(name).alias("label"), F.col(f"{name}_clicks").alias("value")) for name in ("total", "latest")]))
    )
    no_rank, no_share = F.lit(0).alias("rank"), F.lit(None).cast("double").alias("share")
    entry = lambda rows, panel, rank, label, value, share: rows.select(F.lit(panel).alias("panel"), rank, F.col(label).cast("string").alias("label"), F.col(value).alias("value"), share)
    return (
        entry(clicks, "clicks", no_rank, "label", "value", no_share)
        .unionByName(entry(video_leaderboard(video_views), "videos", "rank", "content_id", "views", no_share))
        .unionByName(entry(top_regions_with_other(region_views), "top_regions", "rank", "region", "views", "share"))
        .unionByName(entry(region_map(region_views), "map", no_rank, "region", "views", no_share))
    )


def click_summary(counters: DataFrame) -> DataFrame:
    """One row ``total_clicks, latest_clicks`` from a counter table (0 and 0 when empty)."""
    return counters.agg(
        F.coalesce(F.max(F.when(F.col("metric") == "total", F.col("value"))), F.lit(0)).cast("long").alias("total_clicks"),
        F.coalesce(F.max(F.when(F.col("metric") == "latest", F.col("value"))), F.lit(0)).cast("long").alias("latest_clicks"),
    )
