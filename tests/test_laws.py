"""Laws that tie the reports together, and checks on the physical plans."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickpulse.functions.ipv4 import ipv4_to_number
from clickpulse.operators import behavior, funnel, geo, retention
from clickpulse.plans import behavior_reports as br
from clickpulse.plans import log_reports as lr
from clickpulse.plans import message_reports as mr


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_funnel_paths_add_up(spark, tables):
    paths = {r["path"]: r["pairs"] for r in br.path_funnel(spark, tables).collect()}
    assert len(paths) == 12
    assert paths["pv"] == paths["pv_loss"] + paths["pv_fav"] + paths["pv_cart"] + paths["pv_buy"] + paths["pv_fav_cart"]
    assert paths["pv_fav_cart"] == paths["pv_fav_cart_buy"] + paths["pv_fav_cart_loss"]


def test_cohorts_add_up_to_visitors(spark, tables):
    cohorts = br.retention_counts(spark, tables).agg(F.sum("day_0")).first()[0]
    assert cohorts == br.traffic_overall(spark, tables).first()["uv"]


def test_hourly_page_views_add_up_to_daily(spark, tables):
    per_hour = br.traffic_date_hour(spark, tables).groupBy("date").agg(F.sum("pv").alias("pv"))
    daily = {r["date"]: r["pv"] for r in br.traffic_daily(spark, tables).collect()}
    assert {r["date"]: r["pv"] for r in per_hour.collect()} == daily


def test_histograms_add_up_to_buyers(spark, tables):
    rate = br.repurchase_rate(spark, tables).first()
    buyers = br.purchase_frequency_histogram(spark, tables).agg(F.sum("users")).first()[0]
    assert (buyers or 0) == rate["buyers"]
    repeat = br.repeat_frequency_histogram(spark, tables).agg(F.sum("users")).first()[0]
    assert (repeat or 0) == rate["repeat_buyers"]
    sizes = br.rf_segment_sizes(spark, tables).agg(F.sum("users")).first()[0]
    assert (sizes or 0) == rate["buyers"]


def test_sliding_views_are_five_per_page_view(spark, tables):
    events = mr.parse_behavior_msgs(spark, tables).where("valid AND behavior = 'pv'").count()
    assert mr.sliding_item_views(spark, tables).agg(F.sum("views")).first()[0] == 5 * events


def test_geolocation_keeps_rows_and_agrees_with_plain_range_join(spark, tables):
    lines = spark.read.parquet(f"{tables}/access_lines.parquet").select(F.get(F.split("line", " ", -1), 0).alias("ip"))
    dim = lr.ip_dimension(spark, tables)
    located = geo.geolocate(lines, dim)
    assert located.count() == lines.count()
    numbered = lines.distinct().withColumn("n", ipv4_to_number(F.col("ip")))
    plain = numbered.join(dim, (numbered["n"] >= dim["lo"]) & (numbered["n"] <= dim["hi"]), "left").select(
        "ip", F.coalesce("region", F.lit(geo.UNKNOWN_REGION)).alias("region")
    )
    got = sorted(tuple(r) for r in geo.geolocate(lines.distinct(), dim).collect())
    assert got == sorted(tuple(r) for r in plain.collect())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udf_in_any_report(spark, small_dir):
    for job in (br.path_funnel, br.retention_rates, br.rf_segments, lr.clean_page_views, mr.revised_hot_items):
        plan = _plan(job(spark, small_dir))
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_range_lookup_is_a_hash_join(spark, small_dir):
    plan = _plan(lr.clean_page_views(spark, small_dir))
    assert "NestedLoopJoin" not in plan
    assert "HashJoin" in plan


def test_funnel_scans_once(spark, small_dir):
    plan = _plan(br.path_funnel(spark, small_dir))
    assert plan.count("FileScan parquet") == 1


def test_growth_edge_cases(spark):
    # Made-up daily counts: 10, 15, 0, 5 page views on consecutive days.
    rows = []
    for i, n in enumerate([10, 15, 0, 5]):
        day = int(dt.datetime(2026, 3, 7 + i, 12, tzinfo=dt.timezone.utc).timestamp())
        rows += [(1, 1, 1, "pv", day)] * n + [(2, 1, 1, "cart", day)]
    raw = spark.createDataFrame(rows, "user_id long, item_id long, category_id long, behavior string, ts long")
    growth = behavior.growth_day_over_day(behavior.load_behavior(raw)).collect()
    assert [r["pv_growth"] for r in growth] == [0.0, 50.0, -100.0, None]


def test_retention_and_funnel_edge_cases(spark):
    # Made-up users: three join on day one; two of them return on day three.
    base = int(dt.datetime(2026, 3, 7, 1, tzinfo=dt.timezone.utc).timestamp())
    rows = [(u, 1, 1, "pv", base) for u in (1, 2, 3)] + [(u, 1, 1, "pv", base + 2 * 86400) for u in (1, 2)]
    # A purchase before the view of the same item, and a purchase of an item never viewed.
    rows += [(4, 9, 1, "buy", base), (4, 9, 1, "pv", base + 60), (4, 8, 1, "buy", base)]
    raw = spark.createDataFrame(rows, "user_id long, item_id long, category_id long, behavior string, ts long")
    events = behavior.load_behavior(raw)
    rates = retention.retention_rates(events).where(F.col("first_day") == dt.date(2026, 3, 7)).first()
    assert (rates["new_users"], rates["keep_1"], rates["keep_2"]) == (4, 0.0, 50.0)
    paths = {r["path"]: r["pairs"] for r in funnel.path_funnel(events).collect()}
    # Pairs (1,1), (2,1), (3,1) and (4,9) have views; only (4,9) also has a purchase.
    assert paths["pv_buy"] == 1 and paths["pv"] == 4
