"""Sessions, purchase times, items bought together and purchase propensity: hand-worked rows, SQL and plain counts."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest
from conftest import assert_same_rows, duck, rows_of
from pyspark.sql import functions as F

from clickpulse.operators import access_log, affinity, behavior, profiles, propensity, recommend, sessions
from clickpulse.plans import log_reports as lr
from clickpulse.plans import shopper_reports as sr

RAW = "user_id long, item_id long, category_id long, behavior string, ts long"
START = int(dt.datetime(2026, 3, 8, 23, 50, tzinfo=dt.timezone.utc).timestamp())


@pytest.mark.parametrize("job, sql", [
    (sr.user_sessions, sr.USER_SESSIONS_SQL),
    (sr.view_to_purchase_times, sr.VIEW_TO_PURCHASE_TIMES_SQL),
    (sr.items_bought_together, sr.ITEMS_BOUGHT_TOGETHER_SQL),
    (sr.user_profiles, sr.USER_PROFILES_SQL),
    (lr.request_errors_daily, lr.REQUEST_ERRORS_DAILY_SQL),
    (lr.response_times_daily, lr.RESPONSE_TIMES_DAILY_SQL),
])
@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_matches_sql(spark, job, sql, tables, request):
    tables_dir = request.getfixturevalue(tables)
    assert_same_rows(job(spark, tables_dir), duck(tables_dir), sql)


def events(spark, rows):
    return behavior.load_behavior(spark.createDataFrame([(u, i, 1, kind, START + at) for u, i, kind, at in rows], RAW))


def test_sessions_end_after_half_an_hour(spark):
    """Pauses of 29:59 and 30:00, midnight, a repeated row and odd spellings."""
    rows = [(1, 5, "pv", 0), (1, 5, "pv", 0), (1, None, "PV", 1799), (1, 6, "buy", 3598), (1, 6, "pv", 5398), (2, 1, None, 100)]
    got = [(r["user_id"], r["session_start"], r["session_end"], r["events"], r["pv"], r["buy"]) for r in sessions.user_sessions(events(spark, rows)).collect()]
    at = lambda seconds: dt.datetime.fromtimestamp(START + seconds)
    assert sorted(got) == [(1, at(0), at(3598), 4, 2, 1), (1, at(5398), at(5398), 1, 1, 0), (2, at(100), at(100), 1, 0, 0)]


def test_response_times_are_times_of_the_log(spark):
    line = '9.9.9.9 - - [08/Mar/2026:00:00:00 +0800] "GET /a?{0} HTTP/1.1" 500 10 "-" "-" {1}'
    times = ["0.010", "0.900", "0.020", "0.030", "0.5", "-", "1.0000"]
    lines = [(f"l{i}", line.format(i, took)) for i, took in enumerate(times)]
    [row] = access_log.response_times_daily(spark.createDataFrame(lines + lines[:1], "line_id string, line string")).collect()
    assert tuple(row) == (dt.date(2026, 3, 8), "/a", 4, 0.02, 0.9, 0.9, 0.9)


def test_profile_takes_the_lowest_of_equal_categories_and_hours(spark):
    """START is ten minutes before midnight; the user's rows fall on two days and in three categories, one of them unknown."""
    rows = [(1, 1, 7, "pv", START), (1, 1, 3, "buy", START + 900), (1, 1, None, "PV", START), (1, 1, None, None, START + 900), (2, 1, None, "cart", START)]
    got = {r["user_id"]: tuple(r)[1:10] for r in profiles.user_profiles(behavior.load_behavior(spark.createDataFrame(rows, RAW))).collect()}
    first, last = dt.date(2026, 3, 8), dt.date(2026, 3, 9)
    assert got == {1: (first, last, 2, 1, 0, 0, 1, 3, "00"), 2: (first, first, 1, 0, 1, 0, 0, None, "23")}


def test_first_view_counts_up_to_the_purchase(spark):
    """Viewed before, at the same second, only afterwards, and never."""
    rows = [(1, 1, "pv", 50), (1, 1, "pv", 10), (1, 1, "buy", 70), (1, 1, "buy", 60), (1, 2, "pv", 9), (1, 2, "buy", 9), (1, 3, "pv", 8), (1, 3, "buy", 7), (1, 4, "cart", 1), (1, 4, "buy", 2), (1, None, "buy", 2), (1, 5, "pv", 1)]
    got = {r["item_id"]: (r["first_view"] is None, r["seconds"]) for r in sessions.view_to_purchase_times(events(spark, rows)).collect()}
    assert got == {1: (False, 50), 2: (False, 0), 3: (True, None), 4: (True, None)}


def test_items_bought_together_with_a_heavy_user(spark, monkeypatch):
    """A plain count of all pairs, with one user of 10,000 items, most of them shared with nobody."""
    draw = random.Random(4)
    bought = {(0, item) for item in range(10_000)} | {(user, draw.randrange(700) * (1 if user % 2 else 37)) for user in range(1, 150) for _ in range(draw.randrange(1, 12))}
    baskets, buyers, together = defaultdict(set), Counter(), defaultdict(Counter)
    for user, item in bought:
        baskets[user].add(item)
        buyers[item] += 1
    heavy = baskets.pop(0)
    for basket in baskets.values():
        for item in basket:
            together[item].update(basket - {item})
    smallest = sorted(heavy)
    expected = []
    for item in buyers:
        counts = together[item]
        if item in heavy:  # all its items gain one buyer; those seen nowhere else matter only by the smallest ids
            counts = Counter({other: n + (other in heavy) for other, n in counts.items()})
            counts.update({other: 1 for other in smallest[:60] if other != item and other not in counts})
        best = sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:10]
        expected += [(item, rank, other, n, n / buyers[item]) for rank, (other, n) in enumerate(best, 1)]
    monkeypatch.setattr(affinity, "CHUNK_ITEMS", 50)
    rows = [*bought, (3, None), (0, 5)]
    got = affinity.items_bought_together(spark.createDataFrame(rows, "user_id long, item_id long"))
    assert rows_of(tuple(r) for r in got.collect()) == rows_of(expected)


def test_propensity_orders_buyers_and_ignores_the_target_day(spark, small_dir):
    period = sr.period_events(spark, f"{small_dir}/../sf0.01")
    day = behavior.STUDY_LAST
    scores = {r["user_id"]: r for r in propensity.purchase_propensity(period, day).collect()}
    assert all(0 <= r["score"] <= 1 for r in scores.values())
    buyers, others = ([r["score"] for r in scores.values() if r["bought"] is kind] for kind in (True, False))
    ordered = sum((b > o) + (b == o) / 2 for b in buyers for o in others) / (len(buyers) * len(others))
    assert ordered >= 0.7
    assert propensity.ranking_quality(spark.createDataFrame([tuple(r) for r in scores.values()], "user_id long, score double, bought boolean")) == pytest.approx(ordered)
    without = propensity.purchase_propensity(period.where(F.col("date") < F.lit(day)), day).collect()
    assert {r["user_id"]: r["score"] for r in without} == {user: r["score"] for user, r in scores.items()} and not any(r["bought"] for r in without)


def test_propensity_without_examples(spark):
    none = events(spark, [])
    assert propensity.purchase_propensity(none, behavior.STUDY_LAST).collect() == []
    assert [tuple(r) for r in propensity.purchase_propensity(events(spark, [(1, 1, "pv", 0)]), dt.date(2026, 3, 9)).collect()] == [(1, 0.0, False)]


def test_recommendations_beat_the_most_popular_items(spark, small_dir):
    """On a held-out day, more of the ten items are turned to than of the ten most popular ones."""
    day, period = behavior.STUDY_LAST, sr.period_events(spark, f"{small_dir}/../sf0.1").persist()
    turned_to = period.where(F.col("date") == F.lit(day)).select("user_id", "item_id").distinct()
    earlier = period.where(F.col("date") < F.lit(day))
    got = recommend.recommend_items(earlier, day).persist()
    users = earlier.select("user_id").distinct()
    assert got.select("user_id", "item_id").distinct().count() == got.count() == 10 * users.count()
    top = earlier.where("item_id IS NOT NULL").groupBy("item_id").agg(F.count_distinct("user_id").alias("n")).orderBy(F.desc("n")).limit(10)
    popular_hits = turned_to.join(users, "user_id").join(F.broadcast(top), "item_id").count()
    assert got.join(turned_to, ["user_id", "item_id"]).count() > 1.05 * popular_hits


def test_recommendations_without_examples(spark):
    assert recommend.recommend_items(events(spark, []), dt.date(2026, 3, 10)).collect() == []
    got = recommend.recommend_items(events(spark, [(1, 5, "pv", 0), (2, 5, "pv", 1), (2, 6, "PV", 2), (3, None, "pv", 3)]), dt.date(2026, 3, 9))
    assert sorted((r["user_id"], r["rank"], r["item_id"]) for r in got.collect()) == [(u, k, i) for u in (1, 2, 3) for k, i in ((1, 5), (2, 6))]


def test_candidates_of_many_users_are_spread_over_tasks(spark, monkeypatch):
    """Every user gets own and popular items once each, and no task lists the popular items of most users."""
    monkeypatch.setattr(recommend, "USERS_PER_TASK", 20)
    seen = {(user, item) for user in range(400) for item in (user % 40, user % 7)} | {(0, 900), (400, None)}
    users = Counter(item for _, item in seen if item is not None)
    top = sorted(users, key=lambda item: (-users[item], item))[:30]
    got = recommend.candidates(events(spark, [(user, item, "pv", 0) for user, item in seen]), dt.date(2026, 3, 9)).withColumn("task", F.spark_partition_id()).collect()
    expected = {(user, item): (0.0, 0.0) for user in range(401) for item in top} | {pair: (math.log(2), 1.0) for pair in seen if pair[1] is not None}
    assert len(got) == len(expected)
    for r in got:
        views, own = expected[r["user_id"], r["item_id"]]
        popularity = math.log(users[r["item_id"]])
        assert (r["pv"], r["own"], r["popularity"], r["own_popularity"]) == pytest.approx((views, own, popularity, own * popularity))
    assert max(Counter(r["task"] for r in got if not r["own"]).values()) < 400 * 30 / 4
