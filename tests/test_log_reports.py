"""Log cleaning, address dimension and page-view rankings.

Cleaning and geolocation are checked against row-by-row Python versions of
the rules; rankings and summaries against SQL on DuckDB.
"""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
import rowwise
from conftest import assert_same_rows, duck, rows_of

from clickpulse.functions.ipv4 import ipv4_to_number
from clickpulse.functions.referer import classify_referer
from clickpulse.operators import access_log, geo
from clickpulse.plans import log_reports as lr
from pyspark.sql import functions as F


def _table(tables_dir: str, name: str) -> list[tuple]:
    return duckdb.sql(f"SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')").fetchall()


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


@pytest.fixture(scope="module")
def expected_dim(tables):
    ranges = [(r[0], r[1], r[2]) for r in _table(tables, "ip_ranges")]
    names = [(r[0], r[2]) for r in _table(tables, "region_codes")]
    return rowwise.ip_dim(ranges, names)


def test_build_ip_dim_matches_rowwise(spark, tables, expected_dim):
    got = sorted(tuple(r) for r in lr.build_ip_dim(spark, tables).collect())
    assert got == sorted(expected_dim)
    for (lo1, hi1, r1), (lo2, _, r2) in zip(got, got[1:]):
        assert hi1 < lo2
        assert not (hi1 + 1 == lo2 and r1 == r2)


def test_geolocate_addresses_matches_rowwise(spark, tables, expected_dim):
    got = {r["ip"]: r["region"] for r in lr.geolocate_addresses(spark, tables).collect()}
    tokens = {line.split(" ")[0] for _, _, line in _table(tables, "access_lines")}
    assert set(got) == tokens
    for ip in tokens:
        assert got[ip] == rowwise.region_of(ip, expected_dim), ip


def test_rejected_and_clean_lines_match_rowwise(spark, tables, expected_dim, tmp_path):
    lines = {}
    for line_id, _, line in _table(tables, "access_lines"):
        lines[line_id] = line
    expected_rejects, expected_views, dropped = [], [], 0
    for line_id, line in lines.items():
        reason, view = rowwise.parse_line(line)
        if reason == "dropped":
            dropped += 1
        elif reason:
            expected_rejects.append((line_id, line, reason))
        else:
            view["region"] = rowwise.region_of(view["ip"], expected_dim)
            expected_views.append(tuple(view[c] for c in access_log.PAGE_VIEW_COLUMNS))
    got_rejects = sorted(tuple(r) for r in lr.rejected_log_lines(spark, tables).collect())
    assert got_rejects == sorted(expected_rejects)
    got_views = lr.clean_access_log(spark, tables, str(tmp_path / "out"))
    assert rows_of(tuple(r) for r in got_views.collect()) == rows_of(expected_views)
    # Every distinct line is a page view, dropped or rejected.
    assert len(expected_views) + dropped + len(expected_rejects) == len(lines)
    # Written as day partitions, next to the rejected lines of the same pass.
    assert any(p.name.startswith("day=") for p in (tmp_path / "out" / "lines" / "kind=page_view").iterdir())
    written_rejects = spark.read.parquet(str(tmp_path / "out" / "lines" / "kind=rejected")).select("line_id", "line", "reason")
    assert sorted(tuple(r) for r in written_rejects.collect()) == sorted(expected_rejects)


def test_raw_log_top_videos_by_region_over_clean_rows(spark, small_dir, tmp_path):
    views = lr.clean_access_log(spark, small_dir, str(tmp_path / "out"))
    views.createOrReplaceTempView("cleaned_views")
    expected = spark.sql(
        """
        SELECT day, region, content_id, views, rank FROM (
          SELECT *, CAST(row_number() OVER (PARTITION BY day, region ORDER BY views DESC, content_id) AS INT) AS rank
          FROM (SELECT day, region, content_id, count(*) AS views FROM cleaned_views
                WHERE content_type = 'video' AND content_id <> 0 GROUP BY day, region, content_id))
        WHERE rank <= 3
        """
    )
    got = lr.raw_log_top_videos_by_region(spark, small_dir)
    assert rows_of(tuple(r) for r in got.collect()) == rows_of(tuple(r) for r in expected.collect())


def test_classify_referers_matches_sql(spark, tables):
    assert_same_rows(lr.classify_referers(spark, tables), duck(tables), lr.CLASSIFY_REFERERS_SQL)


@pytest.mark.parametrize(
    "referer,ctype,cid",
    [
        ('"http://www.coursehub.example/video/17"', "video", 17),
        ('"http://www.coursehub.example/video/17/0"', "video", 17),
        ('"http://www.coursehub.example/learn/9?from=x"', "learn", 9),
        ('"http://www.coursehub.example/quiz/41"', "quiz", 0),
        ('"http://www.coursehub.example/article/new"', "article", 0),
        ('"http://www.coursehub.example/video//5"', "video", 0),
        ('"http://www.coursehub.example/video/"', "", 0),
        ('"https://www.coursehub.example/video/17"', "", 0),
        ('"http://other.example.org/?u=http://www.coursehub.example/code/3"', "code", 3),
        ('"http://www.coursehub.example/video/00042"', "video", 42),
        ('"http://www.coursehub.example/video/123456789012345678901"', "video", None),
    ],
)
def test_classify_cases(spark, referer, ctype, cid):
    content_type, content_id = classify_referer(F.lit(referer))
    row = spark.range(1).select(content_type.alias("t"), content_id.alias("i")).first()
    assert (row["t"], row["i"]) == (ctype, cid)


@pytest.mark.parametrize(
    "text,number",
    [
        ("0.0.0.0", 0),
        ("255.255.255.255", 2**32 - 1),
        ("11.2.0.9", 11 * 2**24 + 2 * 2**16 + 9),
        ("010.1.1.1", 10 * 2**24 + 2**16 + 2**8 + 1),
        ("1.2.3", None),
        ("1.2.3.999", None),
        ("256.0.0.1", None),
        ("abc", None),
        ("", None),
        ("1.2.3.4 ", None),
        ("1.2.3.4\n", None),
    ],
)
def test_ipv4_numbers(spark, text, number):
    assert spark.range(1).select(ipv4_to_number(F.lit(text)).alias("n")).first()["n"] == number


def test_log_time_and_reject_order(spark):
    # Made-up log lines for the test; tokens follow the access-log layout.
    base = ["11.2.0.9", "-", "-", "[05/Mar/2024:00:30:00", "+0800]", '"GET', "/x", 'HTTP/1.1"', "200", "512", '"h"']
    site = '"http://www.coursehub.example/video/17"'
    lines = {
        1: " ".join(base),  # 11 tokens
        2: " ".join(base[:3] + ["[05/Foo/2024:00:30:00"] + base[4:] + [site]),
        3: " ".join(base[:9] + ["-"] + base[10:] + [site]),
        4: " ".join(base + ['"http://www.coursehub.example/video/123456789012345678901"']),
        5: " ".join(["10.100.0.1"] + base[1:] + [site]),
        6: " ".join(base + ['"-"']),
        7: " ".join(base[:3] + ["[30/Feb/2024:00:30:00"] + base[4:] + [site]),
        8: " ".join(base + [site]),
    }
    df = spark.createDataFrame([(k, None, v) for k, v in lines.items()], "line_id long, received_at timestamp, line string")
    parsed = {r["line_id"]: r for r in access_log.parse_access_log(df).collect()}
    assert [parsed[k]["reason"] for k in range(1, 9)] == ["short", "time", "bytes", "id", "dropped", "dropped", "time", None]
    assert str(parsed[8]["day"]) == "2024-03-05" and parsed[8]["time"] == "00:30:00"
    assert (parsed[8]["content_type"], parsed[8]["content_id"], parsed[8]["bytes"]) == ("video", 17, 512)


RANKING_CASES = [
    ("top_videos", lr.top_videos, lr.TOP_VIDEOS_SQL),
    ("top_videos_by_region", lr.top_videos_by_region, lr.TOP_VIDEOS_BY_REGION_SQL),
    ("top_ips", lr.top_ips, lr.TOP_IPS_SQL),
    ("top_articles", lr.top_articles, lr.TOP_ARTICLES_SQL),
    ("top_videos_by_bytes", lr.top_videos_by_bytes, lr.TOP_VIDEOS_BY_BYTES_SQL),
    ("daily_content_summary", lr.daily_content_summary, lr.DAILY_CONTENT_SUMMARY_SQL),
    ("region_daily_views", lr.region_daily_views, lr.REGION_DAILY_VIEWS_SQL),
]


@pytest.mark.parametrize("name,job,sql", RANKING_CASES, ids=[c[0] for c in RANKING_CASES])
def test_rankings_match_sql(spark, tables, name, job, sql):
    assert_same_rows(job(spark, tables), duck(tables), sql)


def test_approx_daily_unique_ips_within_five_percent(spark, tables):
    exact = dict(
        duck(tables).sql("SELECT day, count(DISTINCT ip) FROM page_views GROUP BY day").fetchall()
    )
    views = dict(duck(tables).sql("SELECT day, count(*) FROM page_views GROUP BY day").fetchall())
    got = lr.approx_daily_unique_ips(spark, tables).collect()
    assert {r["day"] for r in got} == set(exact)
    for r in got:
        assert r["views"] == views[r["day"]]
        assert abs(r["unique_ips_est"] - exact[r["day"]]) <= 0.05 * exact[r["day"]]


def test_dense_bucket_dimension(spark):
    # Made-up ranges: a thousand single addresses crowding one /16, nested in
    # a wide range, plus an overlapping range and a repeated region code.
    ranges = [(f"20.5.{i // 256}.{i % 256}", f"20.5.{i // 256}.{i % 256}", 1 + i % 3) for i in range(0, 2000, 2)]
    ranges += [("20.0.0.0", "20.255.255.255", 9), ("20.5.0.100", "20.6.0.0", 4)]
    names = [("North", 1), ("East", 2), ("West", 3), ("Core", 9), ("Spur", 4), ("Alpha", 4)]
    got = geo.build_ip_dim(
        spark.createDataFrame(ranges, "ip_start string, ip_end string, code int"),
        spark.createDataFrame([(n, "x", c) for n, c in names], "region string, abbr string, code int"),
    )
    assert sorted(tuple(r) for r in got.collect()) == sorted(rowwise.ip_dim(ranges, names))


def test_rejected_reason_counts_match_rowwise(spark, tables):
    expected = {}
    seen = set()
    for line_id, received_at, line in _table(tables, "access_lines"):
        if line_id in seen:
            continue
        seen.add(line_id)
        reason, _ = rowwise.parse_line(line)
        if reason and reason != "dropped":
            key = (received_at.astimezone(dt.timezone.utc).date(), reason)
            expected[key] = expected.get(key, 0) + 1
    got = {(r["date"], r["reason"]): r["lines"] for r in lr.rejected_reason_counts(spark, tables).collect()}
    assert got == expected


def test_lines_are_parsed_once(spark, small_dir):
    """The token split stands in one projection only, and copies are removed without sorting."""
    for job in (lr.rejected_log_lines, lr.cleaning_outcomes, lr.clean_page_views):
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert sum("split(line" in step for step in plan.splitlines()) == 1 and "Sort " not in plan
