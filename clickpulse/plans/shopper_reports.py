"""Reports on shop users and what they buy, as end-to-end jobs over a folder of tables.

Each job takes ``(spark, tables_dir)`` and reads the study period of ``behavior_events``.
The ``*_SQL`` constants state the same reports in plain SQL; the tests compare both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators import affinity, profiles, propensity, recommend, sessions
from clickpulse.operators.behavior import STUDY_LAST, select_behavior
from clickpulse.plans.behavior_reports import RF_SEGMENTS_SQL, period_events


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's visits, cut at pauses of half an hour, with what happened in each."""
    return sessions.user_sessions(period_events(spark, tables_dir))


def user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's activity, favourite category, usual hour and segment."""
    return profiles.user_profiles(period_events(spark, tables_dir))


def view_to_purchase_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long users took from first viewing an item to first buying it."""
    return sessions.view_to_purchase_times(period_events(spark, tables_dir))


def items_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every item, the ten others that most of its buyers bought too."""
    return affinity.items_bought_together(select_behavior(period_events(spark, tables_dir), "buy"))


def purchase_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each user is to buy on the last day of the period, and whether they did."""
    return propensity.purchase_propensity(period_events(spark, tables_dir), STUDY_LAST)


def purchase_propensity_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row ``users, buyers, ordered``: how well the scores of the last day told its buyers from the other users."""
    scores = purchase_propensity(spark, tables_dir).persist()
    ordered = F.lit(propensity.ranking_quality(scores)).alias("ordered")
    return scores.agg(F.count("*").alias("users"), F.count_if("bought").alias("buyers")).select("*", ordered)


def recommend_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten items for every user on the day after the study period."""
    return recommend.recommend_items(period_events(spark, tables_dir), STUDY_LAST + dt.timedelta(days=1))


PERIOD_SQL = """period AS (
  SELECT *, to_timestamp(ts)::TIMESTAMP AS t FROM behavior_events
  WHERE ts >= epoch(TIMESTAMP '2026-03-07') AND ts < epoch(TIMESTAMP '2026-03-16'))"""

USER_PROFILES_SQL = f"""
WITH {PERIOD_SQL},
c AS (SELECT user_id, category_id, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category_id) AS place
      FROM period WHERE category_id IS NOT NULL GROUP BY user_id, category_id),
h AS (SELECT user_id, hour, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, hour) AS place
      FROM (SELECT user_id, strftime(t, '%H') AS hour FROM period) GROUP BY user_id, hour),
a AS (SELECT user_id, min(t)::DATE AS first_day, max(t)::DATE AS last_day, count(DISTINCT t::DATE) AS active_days,
             count(*) FILTER (WHERE behavior = 'pv') AS pv, count(*) FILTER (WHERE behavior = 'cart') AS cart,
             count(*) FILTER (WHERE behavior = 'fav') AS fav, count(*) FILTER (WHERE behavior = 'buy') AS buy
      FROM period GROUP BY user_id)
SELECT a.*, c.category_id AS top_category, h.hour AS top_hour, s.user_class
FROM a LEFT JOIN c ON c.user_id = a.user_id AND c.place = 1 LEFT JOIN h ON h.user_id = a.user_id AND h.place = 1
LEFT JOIN ({RF_SEGMENTS_SQL}) s ON s.user_id = a.user_id
"""

USER_SESSIONS_SQL = f"""
WITH {PERIOD_SQL},
p AS (SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS pause FROM period),
s AS (SELECT *, count(*) FILTER (WHERE pause IS NULL OR pause >= 1800) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM p)
SELECT user_id, min(t) AS session_start, max(t) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE behavior = 'pv') AS pv, count(*) FILTER (WHERE behavior = 'buy') AS buy
FROM s GROUP BY user_id, session
"""

VIEW_TO_PURCHASE_TIMES_SQL = f"""
WITH {PERIOD_SQL},
b AS (SELECT user_id, item_id, min(t) AS first_buy FROM period WHERE behavior = 'buy' AND item_id IS NOT NULL GROUP BY ALL),
v AS (SELECT b.*, (SELECT min(t) FROM period p WHERE p.behavior = 'pv' AND p.user_id = b.user_id AND p.item_id = b.item_id
                   AND p.t <= b.first_buy) AS first_view FROM b)
SELECT user_id, item_id, first_view, first_buy, date_diff('second', first_view, first_buy) AS seconds FROM v
"""

ITEMS_BOUGHT_TOGETHER_SQL = f"""
WITH {PERIOD_SQL},
b AS (SELECT DISTINCT user_id, item_id FROM period WHERE behavior = 'buy' AND item_id IS NOT NULL),
c AS (SELECT x.item_id, y.item_id AS other_item_id, count(*) AS buyers FROM b x JOIN b y USING (user_id)
      WHERE x.item_id <> y.item_id GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY item_id ORDER BY buyers DESC, other_item_id) AS INTEGER) AS rank FROM c)
SELECT item_id, rank, other_item_id, buyers, buyers / (SELECT count(*) FROM b WHERE b.item_id = r.item_id) AS share
FROM r WHERE rank <= 10
"""
