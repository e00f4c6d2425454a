"""Behaviour reports against their SQL statements, on the small tables and on the odd ones.

The odd tables carry NULLs, repeated rows, odd behaviour spellings and wild
timestamps, so they exercise every rule of the period filter.
"""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, duck

from clickpulse.plans import behavior_reports as br

CASES = [
    ("load_behavior", br.load_behavior, br.LOAD_BEHAVIOR_SQL),
    ("profile_behavior", br.profile_behavior, br.PROFILE_BEHAVIOR_SQL),
    ("traffic_overall", br.traffic_overall, br.TRAFFIC_OVERALL_SQL),
    ("traffic_daily", br.traffic_daily, br.TRAFFIC_DAILY_SQL),
    ("traffic_hourly", br.traffic_hourly, br.TRAFFIC_HOURLY_SQL),
    ("hourly_conversion", br.hourly_conversion, br.HOURLY_CONVERSION_SQL),
    ("traffic_date_hour", br.traffic_date_hour, br.TRAFFIC_DATE_HOUR_SQL),
    ("growth_day_over_day", br.growth_day_over_day, br.GROWTH_DAY_OVER_DAY_SQL),
    ("growth_week_over_week", br.growth_week_over_week, br.GROWTH_WEEK_OVER_WEEK_SQL),
    ("behavior_event_counts", br.behavior_event_counts, br.BEHAVIOR_EVENT_COUNTS_SQL),
    ("behavior_user_counts", br.behavior_user_counts, br.BEHAVIOR_USER_COUNTS_SQL),
    ("user_activity_days", br.user_activity_days, br.USER_ACTIVITY_DAYS_SQL),
    ("retention_counts", br.retention_counts, br.RETENTION_COUNTS_SQL),
    ("retention_rates", br.retention_rates, br.RETENTION_RATES_SQL),
    ("repeat_buyers", br.repeat_buyers, br.REPEAT_BUYERS_SQL),
    ("repurchase_rate", br.repurchase_rate, br.REPURCHASE_RATE_SQL),
    ("repeat_frequency_histogram", br.repeat_frequency_histogram, br.REPEAT_FREQUENCY_HISTOGRAM_SQL),
    ("purchase_frequency_histogram", br.purchase_frequency_histogram, br.PURCHASE_FREQUENCY_HISTOGRAM_SQL),
    ("item_sales_histogram", br.item_sales_histogram, br.ITEM_SALES_HISTOGRAM_SQL),
    ("user_item_actions", br.user_item_actions, br.USER_ITEM_ACTIONS_SQL),
    ("path_funnel", br.path_funnel, br.PATH_FUNNEL_SQL),
    ("daily_path_funnel", br.daily_path_funnel, br.DAILY_PATH_FUNNEL_SQL),
    ("item_conversion", br.item_conversion, br.ITEM_CONVERSION_SQL),
    ("top_items_by_purchases", br.top_items_by_purchases, br.TOP_ITEMS_BY_PURCHASES_SQL),
    ("top_items_by_favorites", br.top_items_by_favorites, br.TOP_ITEMS_BY_FAVORITES_SQL),
    ("recency_scores", br.recency_scores, br.RECENCY_SCORES_SQL),
    ("frequency_scores", br.frequency_scores, br.FREQUENCY_SCORES_SQL),
    ("rf_score_means", br.rf_score_means, br.RF_SCORE_MEANS_SQL),
    ("rf_segments", br.rf_segments, br.RF_SEGMENTS_SQL),
    ("rf_segment_sizes", br.rf_segment_sizes, br.RF_SEGMENT_SIZES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_report_matches_sql(spark, small_dir, odd_dir, which, name, job, sql):
    tables = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, tables), duck(tables), sql)


def test_approx_traffic_daily_within_five_percent(spark, small_dir):
    approx = {r["date"]: r for r in br.approx_traffic_daily(spark, small_dir).collect()}
    exact = {r["date"]: r for r in br.traffic_daily(spark, small_dir).collect()}
    assert approx.keys() == exact.keys()
    for day, row in exact.items():
        assert approx[day]["pv"] == row["pv"]
        assert abs(approx[day]["uv_est"] - row["uv"]) <= 0.05 * row["uv"]
