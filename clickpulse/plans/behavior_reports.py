"""Behaviour-file reports as end-to-end jobs over a folder of tables.

Each job takes ``(spark, tables_dir)``, scans ``behavior_events`` with an
explicit schema, keeps the nine-day study period (UTC) and returns the report.
The ``*_SQL`` constants state the same reports in plain SQL over the table
``behavior_events``; the test suite runs them on DuckDB to check the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators import behavior, funnel, items, purchases, retention, segments
from clickpulse.sources.readers import read_table


def period_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Study-period rows of ``behavior_events`` with ``ts``, ``date`` and ``hour``."""
    return behavior.load_behavior(read_table(spark, tables_dir, "behavior_events"))


def load_behavior(spark: SparkSession, tables_dir: str) -> DataFrame:
    return period_events(spark, tables_dir)


def profile_behavior(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior.profile(read_table(spark, tables_dir, "behavior_events"))


def traffic_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior.traffic_overall(period_events(spark, tables_dir))


def traffic_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior.traffic_daily(period_events(spark, tables_dir))


def traffic_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior.traffic_hourly(period_events(spark, tables_dir))


def hourly_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior.hourly_conversion(period_events(spark, tables_dir))


def traffic_date_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior.traffic_date_hour(period_events(spark, tables_dir))


def approx_traffic_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior.approx_traffic_daily(period_events(spark, tables_dir))


def growth_day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior.growth_day_over_day(period_events(spark, tables_dir))


def growth_week_over_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior.growth_week_over_week(period_events(spark, tables_dir))


def behavior_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior.behavior_event_counts(period_events(spark, tables_dir))


def behavior_user_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior.behavior_user_counts(period_events(spark, tables_dir))


def user_activity_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.user_activity_days(period_events(spark, tables_dir))


def retention_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.retention_counts(period_events(spark, tables_dir))


def retention_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.retention_rates(period_events(spark, tables_dir))


def repeat_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases.repeat_buyers(period_events(spark, tables_dir))


def repurchase_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases.repurchase_rate(period_events(spark, tables_dir))


def repeat_frequency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases.repeat_frequency_histogram(period_events(spark, tables_dir))


def purchase_frequency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases.purchase_frequency_histogram(period_events(spark, tables_dir))


def item_sales_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases.item_sales_histogram(period_events(spark, tables_dir))


def user_item_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.user_item_actions(period_events(spark, tables_dir))


def path_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.path_funnel(period_events(spark, tables_dir))


def daily_path_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.daily_path_funnel(period_events(spark, tables_dir))


def top_items_by_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items.top_items_by_purchases(period_events(spark, tables_dir))


def top_items_by_favorites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items.top_items_by_favorites(period_events(spark, tables_dir))


def item_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items.item_conversion(period_events(spark, tables_dir))


def recency_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.recency_scores(period_events(spark, tables_dir))


def frequency_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.frequency_scores(period_events(spark, tables_dir))


def rf_score_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.rf_score_means(period_events(spark, tables_dir))


def rf_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.rf_segments(period_events(spark, tables_dir))


def rf_segment_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.rf_segment_sizes(period_events(spark, tables_dir))


# ---------------------------------------------------------------------------
# The same reports in SQL over table ``behavior_events`` (epoch seconds, UTC).
# ---------------------------------------------------------------------------

PERIOD_ROWS_SQL = """
SELECT user_id, item_id, category_id, behavior,
       make_timestamp(ts * 1000000) AS ts,
       CAST(make_timestamp(ts * 1000000) AS DATE) AS date,
       strftime(make_timestamp(ts * 1000000), '%H') AS hour
FROM behavior_events
WHERE ts IS NOT NULL
  AND CAST(make_timestamp(ts * 1000000) AS DATE) BETWEEN DATE '2026-03-07' AND DATE '2026-03-15'
"""

_P = f"period AS ({PERIOD_ROWS_SQL})"

LOAD_BEHAVIOR_SQL = f"WITH {_P} SELECT * FROM period"

TRAFFIC_OVERALL_SQL = f"""
WITH {_P}
SELECT count(*) FILTER (WHERE behavior = 'pv') AS pv,
       count(DISTINCT user_id) AS uv,
       CASE WHEN count(DISTINCT user_id) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE behavior = 'pv') / count(DISTINCT user_id) END AS pv_per_user
FROM period
"""

TRAFFIC_DAILY_SQL = f"""
WITH {_P}
SELECT date, count(*) FILTER (WHERE behavior = 'pv') AS pv, count(DISTINCT user_id) AS uv,
       count(*) FILTER (WHERE behavior = 'pv') / count(DISTINCT user_id) AS pv_per_user
FROM period GROUP BY date ORDER BY date
"""

TRAFFIC_HOURLY_SQL = f"""
WITH {_P}
SELECT hour, count(*) FILTER (WHERE behavior = 'pv') AS pv, count(DISTINCT user_id) AS uv,
       count(*) FILTER (WHERE behavior = 'pv') / count(DISTINCT user_id) AS pv_per_user
FROM period GROUP BY hour ORDER BY hour
"""

HOURLY_CONVERSION_SQL = f"""
WITH {_P}, counts AS (
  SELECT hour, count(*) FILTER (WHERE behavior = 'pv') AS pv, count(*) FILTER (WHERE behavior = 'buy') AS buy
  FROM period GROUP BY hour
)
SELECT hour, pv, buy, CASE WHEN pv > 0 THEN ((2000 * buy + pv) // (2 * pv)) / 10.0::DOUBLE END AS conversion
FROM counts ORDER BY hour
"""

TRAFFIC_DATE_HOUR_SQL = f"""
WITH {_P}
SELECT date, hour, count(*) FILTER (WHERE behavior = 'pv') AS pv, count(DISTINCT user_id) AS uv,
       count(*) FILTER (WHERE behavior = 'pv') / count(DISTINCT user_id) AS pv_per_user
FROM period GROUP BY date, hour ORDER BY date, hour
"""

_GROWTH_SELECT = """
SELECT date, weekday, pv, uv, pv_per_user, prev_pv, prev_uv, prev_pv_per_user,
       CASE WHEN prev_pv = 0 THEN NULL ELSE (pv - prev_pv) / prev_pv * 100 END AS pv_growth,
       CASE WHEN prev_uv = 0 THEN NULL ELSE (uv - prev_uv) / prev_uv * 100 END AS uv_growth,
       CASE WHEN prev_pv_per_user = 0 THEN NULL
            ELSE (pv_per_user - prev_pv_per_user) / prev_pv_per_user * 100 END AS pv_per_user_growth
FROM prev ORDER BY date
"""

GROWTH_DAY_OVER_DAY_SQL = f"""
WITH {_P},
daily AS (
  SELECT date, CAST(isodow(date) - 1 AS INTEGER) AS weekday,
         count(*) FILTER (WHERE behavior = 'pv') AS pv, count(DISTINCT user_id) AS uv,
         count(*) FILTER (WHERE behavior = 'pv') / count(DISTINCT user_id) AS pv_per_user
  FROM period GROUP BY date),
prev AS (
  SELECT *, coalesce(lag(pv) OVER (ORDER BY date), pv) AS prev_pv,
            coalesce(lag(uv) OVER (ORDER BY date), uv) AS prev_uv,
            coalesce(lag(pv_per_user) OVER (ORDER BY date), pv_per_user) AS prev_pv_per_user
  FROM daily)
{_GROWTH_SELECT}
"""

GROWTH_WEEK_OVER_WEEK_SQL = f"""
WITH {_P},
daily AS (
  SELECT date, CAST(isodow(date) - 1 AS INTEGER) AS weekday,
         count(*) FILTER (WHERE behavior = 'pv') AS pv, count(DISTINCT user_id) AS uv,
         count(*) FILTER (WHERE behavior = 'pv') / count(DISTINCT user_id) AS pv_per_user
  FROM period GROUP BY date),
prev AS (
  SELECT *, coalesce(lag(pv) OVER (PARTITION BY weekday ORDER BY date), pv) AS prev_pv,
            coalesce(lag(uv) OVER (PARTITION BY weekday ORDER BY date), uv) AS prev_uv,
            coalesce(lag(pv_per_user) OVER (PARTITION BY weekday ORDER BY date), pv_per_user) AS prev_pv_per_user
  FROM daily)
{_GROWTH_SELECT}
"""

BEHAVIOR_EVENT_COUNTS_SQL = f"""
WITH {_P}
SELECT behavior, count(*) AS events FROM period WHERE behavior IS NOT NULL GROUP BY behavior ORDER BY behavior
"""

BEHAVIOR_USER_COUNTS_SQL = f"""
WITH {_P}
SELECT behavior, count(DISTINCT user_id) AS users FROM period WHERE behavior IS NOT NULL
GROUP BY behavior ORDER BY behavior
"""

_ACTIVITY = f"""{_P},
activity AS (
  SELECT user_id, date, min(date) OVER (PARTITION BY user_id) AS first_day,
         CAST(date - min(date) OVER (PARTITION BY user_id) AS INTEGER) AS day_offset
  FROM (SELECT DISTINCT user_id, date FROM period))"""

USER_ACTIVITY_DAYS_SQL = f"WITH {_ACTIVITY} SELECT * FROM activity"

_RETENTION_COUNTS = f"""{_ACTIVITY},
counts AS (
  SELECT first_day,
         {", ".join(f"count(*) FILTER (WHERE day_offset = {k}) AS day_{k}" for k in range(9))}
  FROM activity GROUP BY first_day)"""

RETENTION_COUNTS_SQL = f"WITH {_RETENTION_COUNTS} SELECT * FROM counts ORDER BY first_day"

RETENTION_RATES_SQL = f"""
WITH {_RETENTION_COUNTS}
SELECT first_day, day_0 AS new_users,
       {", ".join(f"CASE WHEN day_0 = 0 THEN NULL ELSE CAST((2000 * day_{k} + day_0) // (2 * day_0) AS DOUBLE) / 10 END AS keep_{k}" for k in range(1, 9))}
FROM counts ORDER BY first_day
"""

_BUYERS = f"""{_P},
buyers AS (SELECT user_id, count(*) AS frequency FROM period WHERE behavior = 'buy' GROUP BY user_id)"""

REPEAT_BUYERS_SQL = f"WITH {_BUYERS} SELECT user_id, frequency FROM buyers WHERE frequency >= 2 ORDER BY frequency DESC, user_id"

REPURCHASE_RATE_SQL = f"""
WITH {_BUYERS}
SELECT count(*) AS buyers, count(*) FILTER (WHERE frequency >= 2) AS repeat_buyers,
       CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE frequency >= 2) / count(*) END AS repurchase_rate
FROM buyers
"""

REPEAT_FREQUENCY_HISTOGRAM_SQL = f"""
WITH {_BUYERS}
SELECT frequency, count(*) AS users FROM buyers WHERE frequency >= 2 GROUP BY frequency ORDER BY frequency DESC
"""

PURCHASE_FREQUENCY_HISTOGRAM_SQL = f"""
WITH {_BUYERS}
SELECT frequency, count(*) AS users FROM buyers GROUP BY frequency ORDER BY frequency
"""

ITEM_SALES_HISTOGRAM_SQL = f"""
WITH {_P},
sold AS (SELECT item_id, count(*) AS purchases FROM period
         WHERE behavior = 'buy' AND item_id IS NOT NULL GROUP BY item_id)
SELECT purchases, count(*) AS items FROM sold GROUP BY purchases ORDER BY purchases
"""

_PAIRS = f"""{_P},
pairs AS (
  SELECT user_id, item_id,
         count(*) FILTER (WHERE behavior = 'pv') AS pv, count(*) FILTER (WHERE behavior = 'fav') AS fav,
         count(*) FILTER (WHERE behavior = 'cart') AS cart, count(*) FILTER (WHERE behavior = 'buy') AS buy
  FROM period WHERE item_id IS NOT NULL GROUP BY user_id, item_id)"""

USER_ITEM_ACTIONS_SQL = f"WITH {_PAIRS} SELECT * FROM pairs"

_PATH_PREDICATES = [
    ("pv", "TRUE"),
    ("pv_loss", "fav = 0 AND cart = 0 AND buy = 0"),
    ("pv_fav", "fav > 0 AND cart = 0"),
    ("pv_cart", "fav = 0 AND cart > 0"),
    ("pv_buy", "fav = 0 AND cart = 0 AND buy > 0"),
    ("pv_fav_loss", "fav > 0 AND cart = 0 AND buy = 0"),
    ("pv_cart_loss", "fav = 0 AND cart > 0 AND buy = 0"),
    ("pv_fav_buy", "fav > 0 AND cart = 0 AND buy > 0"),
    ("pv_cart_buy", "fav = 0 AND cart > 0 AND buy > 0"),
    ("pv_fav_cart", "fav > 0 AND cart > 0"),
    ("pv_fav_cart_buy", "fav > 0 AND cart > 0 AND buy > 0"),
    ("pv_fav_cart_loss", "fav > 0 AND cart > 0 AND buy = 0"),
]

PATH_FUNNEL_SQL = f"""
WITH {_PAIRS}
{" UNION ALL ".join(f"SELECT '{name}' AS path, count(*) FILTER (WHERE pv > 0 AND {cond}) AS pairs FROM pairs" for name, cond in _PATH_PREDICATES)}
"""

DAILY_PATH_FUNNEL_SQL = f"""
WITH {_P},
triples AS (
  SELECT user_id, item_id, date,
         count(*) FILTER (WHERE behavior = 'pv') AS pv, count(*) FILTER (WHERE behavior = 'fav') AS fav,
         count(*) FILTER (WHERE behavior = 'cart') AS cart, count(*) FILTER (WHERE behavior = 'buy') AS buy
  FROM period WHERE item_id IS NOT NULL GROUP BY user_id, item_id, date)
{" UNION ALL ".join(f"SELECT date, '{name}' AS path, count(*) FILTER (WHERE pv > 0 AND {cond}) AS pairs FROM triples GROUP BY date" for name, cond in _PATH_PREDICATES)}
ORDER BY date
"""

_ITEMS = f"""{_P},
item_counts AS (
  SELECT item_id,
         count(*) FILTER (WHERE behavior = 'buy') AS buy, count(*) FILTER (WHERE behavior = 'pv') AS pv,
         count(*) FILTER (WHERE behavior = 'fav') AS fav, count(*) FILTER (WHERE behavior = 'cart') AS cart
  FROM period WHERE item_id IS NOT NULL GROUP BY item_id),
item_conv AS (
  SELECT *, CASE WHEN pv = 0 THEN NULL ELSE CAST((2000 * buy + pv) // (2 * pv) AS DOUBLE) / 10 END AS conversion
  FROM item_counts)"""

ITEM_CONVERSION_SQL = f"WITH {_ITEMS} SELECT * FROM item_conv"

TOP_ITEMS_BY_PURCHASES_SQL = f"""
WITH {_ITEMS}
SELECT CAST(row_number() OVER (ORDER BY buy DESC, item_id) AS INTEGER) AS rank, item_id, buy, pv, fav, cart, conversion
FROM item_conv ORDER BY buy DESC, item_id LIMIT 10
"""

TOP_ITEMS_BY_FAVORITES_SQL = f"""
WITH {_ITEMS}
SELECT CAST(row_number() OVER (ORDER BY fav DESC, item_id) AS INTEGER) AS rank, item_id, buy, pv, fav, cart, conversion
FROM item_conv ORDER BY fav DESC, item_id LIMIT 10
"""

_SCORES = f"""{_P},
per_buyer AS (
  SELECT user_id, max(date) AS last_buy_date, count(*) AS purchases
  FROM period WHERE behavior = 'buy' GROUP BY user_id),
scores AS (
  SELECT user_id, last_buy_date, CAST(DATE '2026-03-15' - last_buy_date AS INTEGER) AS days,
         CAST(CASE WHEN DATE '2026-03-15' - last_buy_date = 0 THEN 4
                   WHEN DATE '2026-03-15' - last_buy_date = 1 THEN 5
                   WHEN DATE '2026-03-15' - last_buy_date <= 3 THEN 4
                   WHEN DATE '2026-03-15' - last_buy_date <= 5 THEN 3
                   WHEN DATE '2026-03-15' - last_buy_date <= 7 THEN 2 ELSE 1 END AS INTEGER) AS r_score,
         purchases,
         CAST(CASE WHEN purchases <= 2 THEN 1 WHEN purchases <= 4 THEN 2 WHEN purchases <= 6 THEN 3
                   WHEN purchases <= 8 THEN 4 ELSE 5 END AS INTEGER) AS f_score
  FROM per_buyer)"""

RECENCY_SCORES_SQL = f"WITH {_SCORES} SELECT user_id, last_buy_date, days, r_score FROM scores"

FREQUENCY_SCORES_SQL = f"WITH {_SCORES} SELECT user_id, purchases, f_score FROM scores"

RF_SCORE_MEANS_SQL = f"WITH {_SCORES} SELECT avg(r_score) AS r_mean, avg(f_score) AS f_mean FROM scores"

_SEGMENTS = f"""{_SCORES},
cuts AS (SELECT avg(r_score) AS r_cut, avg(f_score) AS f_cut FROM scores),
segments AS (
  SELECT user_id, r_score, f_score,
         CASE WHEN r_score > r_cut AND f_score > f_cut THEN 'high_value_user'
              WHEN r_score > r_cut AND f_score < f_cut THEN 'deep_user'
              WHEN r_score < r_cut AND f_score > f_cut THEN 'recall_user'
              WHEN r_score < r_cut AND f_score < f_cut THEN 'tostay_user' END AS user_class
  FROM scores, cuts)"""

RF_SEGMENTS_SQL = f"WITH {_SEGMENTS} SELECT * FROM segments"

RF_SEGMENT_SIZES_SQL = f"""
WITH {_SEGMENTS}
SELECT user_class, count(*) AS users FROM segments GROUP BY user_class ORDER BY users DESC, user_class NULLS LAST
"""

PROFILE_BEHAVIOR_SQL = """
SELECT 'user_id' AS "column", count(user_id) AS count, avg(user_id) AS mean, stddev_samp(user_id) AS stddev,
       CAST(min(user_id) AS VARCHAR) AS min, CAST(max(user_id) AS VARCHAR) AS max FROM behavior_events
UNION ALL
SELECT 'item_id', count(item_id), avg(item_id), stddev_samp(item_id),
       CAST(min(item_id) AS VARCHAR), CAST(max(item_id) AS VARCHAR) FROM behavior_events
UNION ALL
SELECT 'category_id', count(category_id), avg(category_id), stddev_samp(category_id),
       CAST(min(category_id) AS VARCHAR), CAST(max(category_id) AS VARCHAR) FROM behavior_events
UNION ALL
SELECT 'behavior', count(behavior), NULL, NULL, min(behavior), max(behavior) FROM behavior_events
UNION ALL
SELECT 'ts', count(ts), avg(ts), stddev_samp(ts), CAST(min(ts) AS VARCHAR), CAST(max(ts) AS VARCHAR) FROM behavior_events
"""
