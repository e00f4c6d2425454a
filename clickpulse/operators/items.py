"""Per-item behaviour counts, conversion and best-seller rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions import numbers

_ITEM_COLUMNS = ("item_id", "buy", "pv", "fav", "cart", "conversion")


def item_conversion(events: DataFrame) -> DataFrame:
    """``item_id, buy, pv, fav, cart, conversion`` for every item with a row.

    ``conversion`` is ``buy / pv`` in percent with one decimal, NULL for an
    item bought but never viewed.
    """
    counts = (
        events.where(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(*[F.count_if(F.col("behavior") == F.lit(k)).alias(k) for k in ("buy", "pv", "fav", "cart")])
    )
    return counts.withColumn("conversion", numbers.percent_one_decimal(F.col("buy"), F.col("pv")))


def _top_items(events: DataFrame, order_col: str, n: int) -> DataFrame:
    # A global top-n over the per-item aggregate: Spark plans it as
    # TakeOrderedAndProject, a per-partition top-n merged on one task, so only
    # n rows per partition ever leave the executors.
    top = item_conversion(events).orderBy(F.desc(order_col), F.asc("item_id")).limit(n)
    ranked = top.select(
        F.row_number().over(_rank_window(order_col)).alias("rank"),
        *_ITEM_COLUMNS,
    )
    return ranked.orderBy("rank")


def _rank_window(order_col: str) -> Window:
    # Ranks n rows only: the limit before it bounds this single window partition.
    return Window.orderBy(F.desc(order_col), F.asc("item_id"))


def top_items_by_purchases(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-selling items: ``rank, item_id, buy, pv, fav, cart, conversion``; ties by item id."""
    return _top_items(events, "buy", n)


def top_items_by_favorites(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most favoured items, same columns; ties by item id."""
    return _top_items(events, "fav", n)
