"""User-item behaviour counts and the twelve-path conversion funnel.

Paths ignore the order of events: a pair is on a path by which behaviours it
has at all.  Every path requires at least one page view.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.operators.behavior import BEHAVIOR_KINDS

# The twelve funnel paths, in report order: (name, fav, cart, buy) where each
# flag is True (> 0), False (= 0) or None (any).
PATHS = (
    ("pv", None, None, None),
    ("pv_loss", False, False, False),
    ("pv_fav", True, False, None),
    ("pv_cart", False, True, None),
    ("pv_buy", False, False, True),
    ("pv_fav_loss", True, False, False),
    ("pv_cart_loss", False, True, False),
    ("pv_fav_buy", True, False, True),
    ("pv_cart_buy", False, True, True),
    ("pv_fav_cart", True, True, None),
    ("pv_fav_cart_buy", True, True, True),
    ("pv_fav_cart_loss", True, True, False),
)


def _kind_counts() -> list[Column]:
    return [F.count_if(F.col("behavior") == F.lit(k)).alias(k) for k in BEHAVIOR_KINDS]


def _kind_flags() -> list[Column]:
    # 1 when the pair has at least one row of the kind, else 0: the paths
    # need presence only, and a flag is a smaller aggregation buffer than a count.
    return [F.max(F.when(F.col("behavior") == F.lit(k), 1).otherwise(0)).alias(k) for k in BEHAVIOR_KINDS]


def user_item_actions(events: DataFrame) -> DataFrame:
    """``user_id, item_id, pv, fav, cart, buy`` for every (user, item) with a non-NULL item."""
    return events.where(F.col("item_id").isNotNull()).groupBy("user_id", "item_id").agg(*_kind_counts())


def _path_condition(fav: bool | None, cart: bool | None, buy: bool | None) -> Column:
    cond = F.col("pv") > 0
    for name, flag in (("fav", fav), ("cart", cart), ("buy", buy)):
        if flag is True:
            cond = cond & (F.col(name) > 0)
        elif flag is False:
            cond = cond & (F.col(name) == 0)
    return cond


def _path_counts() -> list[Column]:
    return [F.count_if(_path_condition(fav, cart, buy)).alias(name) for name, fav, cart, buy in PATHS]


def _unpivot(wide: DataFrame, keys: list[str]) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(name).alias("path"), F.col(name).alias("pairs")) for name, *_ in PATHS])
    return wide.select(*keys, F.inline(entries))


def path_funnel(events: DataFrame) -> DataFrame:
    """``path, pairs``: user-item pairs on each of the twelve paths (always twelve rows).

    One pass: per (user, item) the presence of each behaviour, then twelve
    conditional counts in a single aggregate, turned into rows.
    """
    pairs = events.where(F.col("item_id").isNotNull()).groupBy("user_id", "item_id").agg(*_kind_flags())
    wide = pairs.agg(*_path_counts())
    return _unpivot(wide, [])


def daily_path_funnel(events: DataFrame) -> DataFrame:
    """``date, path, pairs``: the funnel over (user, item, date) triples, twelve rows per date."""
    triples = (
        events.where(F.col("item_id").isNotNull())
        .groupBy("user_id", "item_id", "date")
        .agg(*_kind_flags())
    )
    wide = triples.groupBy("date").agg(*_path_counts())
    return _unpivot(wide, ["date"]).orderBy("date")
