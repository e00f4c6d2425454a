"""Behaviour-message reports over the recorded message table ``behavior_msgs``.

These jobs compute, over the whole recorded topic, exactly what the
event-time streaming jobs produce once the topic is consumed: messages are
de-duplicated by offset, each arrival minute gets the watermark of the
minutes before it, and windows drop events that arrive after their end plus
the allowed lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.sources.readers import read_table
from clickpulse.streaming import messages as m


def _msgs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "behavior_msgs")


def parse_behavior_msgs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.parse_behavior_msgs(m.unique_messages(_msgs(spark, tables_dir)))


def sliding_item_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.sliding_item_views(m.events_with_watermark(_msgs(spark, tables_dir)))


def revised_item_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.revised_item_views(m.events_with_watermark(_msgs(spark, tables_dir)))


def late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.late_events(m.events_with_watermark(_msgs(spark, tables_dir)))


def hot_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten items of every sliding window over all valid page views (nothing dropped as late)."""
    return m.rank_windows(m.sliding_item_views(m.events_with_watermark(_msgs(spark, tables_dir))), 10)


def revised_hot_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten items of every window after late events are left out (the live job's final ranking)."""
    return m.rank_windows(m.revised_item_views(m.events_with_watermark(_msgs(spark, tables_dir))), 10)


def purchase_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.purchase_volume(m.events_with_watermark(_msgs(spark, tables_dir)))


# ---------------------------------------------------------------------------
# The same reports in SQL over table ``behavior_msgs``.
# ---------------------------------------------------------------------------

PARSE_BEHAVIOR_MSGS_SQL = r"""
WITH u AS (SELECT DISTINCT ON (msg_offset) msg_offset, received_at, value FROM behavior_msgs),
f AS (SELECT *, string_split(value, ',') AS p FROM u),
c AS (
  SELECT *, coalesce(len(p) = 5
      AND regexp_full_match(p[1], '[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL
      AND regexp_full_match(p[2], '[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
      AND regexp_full_match(p[3], '[0-9]+') AND TRY_CAST(p[3] AS BIGINT) IS NOT NULL
      AND p[4] IN ('pv', 'buy', 'cart', 'fav')
      AND regexp_full_match(p[5], '[0-9]+') AND TRY_CAST(p[5] AS BIGINT) IS NOT NULL, FALSE) AS valid
  FROM f)
SELECT msg_offset, received_at, value, valid,
       CASE WHEN valid THEN CAST(p[1] AS BIGINT) END AS user_id,
       CASE WHEN valid THEN CAST(p[2] AS BIGINT) END AS item_id,
       CASE WHEN valid THEN CAST(p[3] AS BIGINT) END AS category_id,
       CASE WHEN valid THEN p[4] END AS behavior,
       CASE WHEN valid THEN make_timestamp(CAST(p[5] AS BIGINT) * 1000) END AS event_time
FROM c
"""

_EVENTS = f"""parsed AS ({PARSE_BEHAVIOR_MSGS_SQL}),
minutes AS (
  SELECT date_trunc('minute', received_at) AS arrival_minute,
         max(CASE WHEN valid THEN event_time END) AS minute_max
  FROM parsed GROUP BY 1),
marks AS (
  SELECT arrival_minute,
         max(minute_max) OVER (ORDER BY arrival_minute ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
  FROM minutes),
events AS (
  SELECT p.*, m.watermark FROM parsed p
  JOIN marks m ON date_trunc('minute', p.received_at) = m.arrival_minute
  WHERE p.valid),
pv_windows AS (
  SELECT e.*, time_bucket(INTERVAL 1 minute, e.event_time) + INTERVAL (k) minute AS window_end
  FROM events e, range(1, 6) AS r(k)
  WHERE e.behavior = 'pv')"""

SLIDING_ITEM_VIEWS_SQL = f"""
WITH {_EVENTS}
SELECT window_end, item_id, count(*) AS views FROM pv_windows GROUP BY window_end, item_id
"""

REVISED_ITEM_VIEWS_SQL = f"""
WITH {_EVENTS}
SELECT window_end, item_id, count(*) AS views FROM pv_windows
WHERE watermark IS NULL OR watermark < window_end + INTERVAL 1 hour
GROUP BY window_end, item_id
"""

LATE_EVENTS_SQL = f"""
WITH {_EVENTS}
SELECT msg_offset, item_id, event_time, received_at FROM events
WHERE behavior = 'pv' AND watermark IS NOT NULL
  AND time_bucket(INTERVAL 1 minute, event_time) + INTERVAL 5 minute + INTERVAL 1 hour <= watermark
"""

HOT_ITEMS_SQL = f"""
WITH {_EVENTS},
counts AS (SELECT window_end, item_id, count(*) AS views FROM pv_windows GROUP BY window_end, item_id),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY window_end ORDER BY views DESC, item_id) AS INTEGER) AS rank FROM counts)
SELECT window_end, rank, item_id, views FROM ranked WHERE rank <= 10
"""

REVISED_HOT_ITEMS_SQL = f"""
WITH {_EVENTS},
counts AS (SELECT window_end, item_id, count(*) AS views FROM pv_windows
           WHERE watermark IS NULL OR watermark < window_end + INTERVAL 1 hour GROUP BY window_end, item_id),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY window_end ORDER BY views DESC, item_id) AS INTEGER) AS rank FROM counts)
SELECT window_end, rank, item_id, views FROM ranked WHERE rank <= 10
"""

PURCHASE_VOLUME_SQL = f"""
WITH {_EVENTS},
buys AS (SELECT time_bucket(INTERVAL 2 minute, event_time) + INTERVAL 2 minute AS window_end, watermark
         FROM events WHERE behavior = 'buy')
SELECT 'buy' AS behavior, window_end, count(*) AS purchases FROM buys
WHERE watermark IS NULL OR watermark < window_end
GROUP BY window_end
"""

ABANDONED_CARTS_SQL = f"""
WITH {_EVENTS},
c AS (SELECT *, lead(event_time) OVER (PARTITION BY user_id, item_id ORDER BY event_time, msg_offset) AS following FROM events
      WHERE behavior IN ('cart', 'buy') AND (watermark IS NULL OR watermark < event_time + INTERVAL 1 hour))
SELECT msg_offset, user_id, item_id, event_time AS cart_time FROM c
WHERE behavior = 'cart' AND (following IS NULL OR following >= event_time + INTERVAL 1 hour)
  AND event_time + INTERVAL 2 hour <= (SELECT max(event_time) FROM events)
"""

MALFORMED_MSGS_SQL = f"""
WITH parsed AS ({PARSE_BEHAVIOR_MSGS_SQL})
SELECT msg_offset, received_at, value FROM parsed WHERE NOT valid
"""
