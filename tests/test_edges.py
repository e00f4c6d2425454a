"""Small made-up inputs for the boundary rules of the behaviour reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clickpulse.functions import timefmt
from clickpulse.functions.numbers import percent_one_decimal
from clickpulse.operators import behavior, items, purchases, segments

SCHEMA = "user_id long, item_id long, category_id long, behavior string, ts long"
AS_OF = dt.date(2026, 3, 15)


def _at(day: dt.date, hour: int = 12) -> int:
    return int(dt.datetime(day.year, day.month, day.day, hour, tzinfo=dt.timezone.utc).timestamp())


def _events(spark, rows):
    return behavior.load_behavior(spark.createDataFrame(rows, SCHEMA))


def test_percent_rounds_half_up_exactly(spark):
    pairs = [(201, 400), (2, 3), (0, 3), (1, 8), (1, 0), (400, 400), (1, 3)]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(percent_one_decimal(F.col("a"), F.col("b"))).collect()]
    assert got == [50.3, 66.7, 0.0, 12.5, None, 100.0, 33.3]


def test_period_bounds(spark):
    first = int(dt.datetime(2026, 3, 7, tzinfo=dt.timezone.utc).timestamp())
    last = int(dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc).timestamp()) - 1
    rows = [(1, 1, 1, "pv", first), (2, 1, 1, "pv", last), (3, 1, 1, "pv", first - 1), (4, 1, 1, "pv", last + 1),
            (5, 1, 1, "pv", -2134949234), (6, 1, 1, "pv", None)]
    kept = sorted((r["user_id"], str(r["date"]), r["hour"]) for r in _events(spark, rows).collect())
    assert kept == [(1, "2026-03-07", "00"), (2, "2026-03-15", "23")]


def test_repurchase_rate_and_empty(spark):
    rows = [(1, 1, 1, "buy", _at(AS_OF))] + [(2, 1, 1, "buy", _at(AS_OF))] * 2 + [(3, 1, 1, "buy", _at(AS_OF))] * 3
    rate = purchases.repurchase_rate(_events(spark, rows)).first()
    assert (rate["buyers"], rate["repeat_buyers"]) == (3, 2)
    assert abs(rate["repurchase_rate"] - 2 / 3) < 1e-12
    none = purchases.repurchase_rate(_events(spark, [(1, 1, 1, "pv", _at(AS_OF))])).first()
    assert (none["buyers"], none["repeat_buyers"], none["repurchase_rate"]) == (0, 0, None)


def test_recency_and_frequency_tables(spark):
    rows = []
    for days in range(9):
        rows.append((100 + days, 1, 1, "buy", _at(AS_OF - dt.timedelta(days=days))))
    for n in range(1, 10):
        rows += [(200 + n, 1, 1, "buy", _at(dt.date(2026, 3, 10)))] * n
    events = _events(spark, rows)
    recency = {r["user_id"]: r["r_score"] for r in segments.recency_scores(events).collect()}
    assert [recency[100 + d] for d in range(9)] == [4, 5, 4, 4, 3, 3, 2, 2, 1]
    frequency = {r["user_id"]: r["f_score"] for r in segments.frequency_scores(events).collect()}
    assert [frequency[200 + n] for n in range(1, 10)] == [1, 1, 2, 2, 3, 3, 4, 4, 5]


def test_segment_on_the_cut_has_no_class(spark):
    # Two buyers: one bought yesterday (R 5) four times (F 2), one eight days ago (R 1) once (F 1).
    rows = [(1, 1, 1, "buy", _at(AS_OF - dt.timedelta(days=1)))] * 4 + [(2, 1, 1, "buy", _at(AS_OF - dt.timedelta(days=8)))]
    events = _events(spark, rows)
    classes = {r["user_id"]: r["user_class"] for r in segments.rf_segments(events).collect()}
    assert classes == {1: "high_value_user", 2: "tostay_user"}
    on_cut = {r["user_id"]: r["user_class"] for r in segments.rf_segments(events, r_cut=5.0, f_cut=1.5).collect()}
    assert on_cut == {1: None, 2: "tostay_user"}


def test_conversion_without_views_is_null(spark):
    rows = [(1, 7, 1, "buy", _at(AS_OF)), (1, 8, 1, "pv", _at(AS_OF)), (2, 8, 1, "buy", _at(AS_OF))]
    conv = {r["item_id"]: r["conversion"] for r in items.item_conversion(_events(spark, rows)).collect()}
    assert conv == {7: None, 8: 100.0}
    top = items.top_items_by_purchases(_events(spark, rows)).collect()
    assert [(r["rank"], r["item_id"]) for r in top] == [(1, 7), (2, 8)]


def test_unique_visitors_count_any_behaviour(spark):
    rows = [(1, 1, 1, "pv", _at(AS_OF))] * 2 + [(2, 1, 1, "buy", _at(AS_OF)), (3, 1, 1, " pv", _at(AS_OF))]
    row = behavior.traffic_overall(_events(spark, rows)).first()
    assert (row["pv"], row["uv"], row["pv_per_user"]) == (2, 3, 2 / 3)


def test_calendar_fields_agree_across_zone_forms(spark):
    # Made-up instants around midnight and a leap day.
    stamps = [0, 1, 86399, 86400, -1, 1709164800, 1772841599, 1772841600, 2122867355, -2134949234]
    df = spark.createDataFrame([(s,) for s in stamps], "ts long")
    for fixed, named in (("UTC", "Etc/UTC"), ("+08:00", "Asia/Shanghai"), ("-0500", "Etc/GMT+5")):
        rows = df.select(
            timefmt.local_date(F.col("ts"), fixed).alias("d1"),
            timefmt.local_date(F.col("ts"), named).alias("d2"),
            timefmt.local_hour(F.col("ts"), fixed).alias("h1"),
            timefmt.local_hour(F.col("ts"), named).alias("h2"),
        ).collect()
        for r in rows:
            assert (r["d1"], r["h1"]) == (r["d2"], r["h2"])
    utc = df.select(timefmt.local_date(F.col("ts")).alias("d"), timefmt.local_hour(F.col("ts")).alias("h")).collect()
    for s, r in zip(stamps, utc):
        expected = dt.datetime.fromtimestamp(s, dt.timezone.utc)
        assert (r["d"], r["h"]) == (expected.date(), f"{expected.hour:02d}")


def test_hourly_conversion_by_hand(spark):
    """One purchase in eight, one in sixteen, none in five, and an hour with a purchase only."""
    start = 1_772_841_600  # 2026-03-07 00:00 UTC
    rows = []
    for hour, (views, purchases) in enumerate([(8, 1), (16, 1), (5, 0), (0, 1)]):
        rows += [(1, None, 1, kind, start + 3600 * hour) for kind, n in (("pv", views), ("buy", purchases), ("PV", 1)) for _ in range(n)]
    got = [tuple(r) for r in behavior.hourly_conversion(_events(spark, rows)).collect()]
    assert got == [("00", 8, 1, 12.5), ("01", 16, 1, 6.3), ("02", 5, 0, 0.0), ("03", 0, 1, None)]
