"""Log streams: the streamed result equals the batch cleaning, also across restarts, replays and late deliveries."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import duckdb
import pytest
from conftest import rows_of
from pyspark.sql import functions as F

from clickpulse.operators import dashboard
from clickpulse.plans import log_reports as lr
from clickpulse.plans import log_stream_reports as ls
from clickpulse.sources.schemas import ACCESS_LINES
from clickpulse.sources.streams import file_lines, file_table_stream
from clickpulse.streaming import generations, log_stream


@pytest.fixture(scope="module")
def arrivals(odd_dir, tmp_path_factory):
    """The odd line table as five arrival files: lines by id, with every ninth one held back or delivered again in the last."""
    base, table = tmp_path_factory.mktemp("lines"), f"read_parquet('{odd_dir}/access_lines.parquet')"
    deal = f"CREATE TABLE dealt AS SELECT *, ntile(4) OVER (ORDER BY line_id) AS part FROM (SELECT DISTINCT * FROM {table})"
    con = duckdb.connect()
    con.execute(deal)
    held_back, again = "line_id % 9 = 0", "line_id % 9 = 1"
    wanted = [*(f"part = {part} AND NOT {held_back}" for part in range(1, 5)), f"{held_back} OR {again}"]
    for number, where in enumerate(wanted):
        con.execute(f"COPY (SELECT line_id, received_at, line FROM dealt WHERE {where}) TO '{base}/{number}.parquet' (FORMAT PARQUET)")
    return [f"{base}/{number}.parquet" for number in range(len(wanted))]


def _expected_views(spark, tables_dir):
    return lr.clean_page_views(spark, tables_dir)


def _as_records(lines):
    return lines.select(F.lit(0).alias("msg_partition"), F.col("line_id").alias("msg_offset"), "received_at", F.col("line").alias("value"))


def _rows(df):
    return rows_of(tuple(r) for r in df.collect())


def _check(spark, tables, odd_dir):
    """All published tables agree with the batch cleaning."""
    views = _expected_views(spark, odd_dir).persist()
    assert _rows(tables.page_views()) == _rows(views.drop("line_id", "received_at"))
    assert _rows(tables.rejected_lines().select("msg_offset", "line", "reason")) == _rows(lr.rejected_log_lines(spark, odd_dir))
    totals = tables.totals()
    assert _rows(log_stream.region_views(totals)) == _rows(views.groupBy("region").count())
    assert _rows(log_stream.video_views(totals)) == _rows(views.where("content_type = 'video'").groupBy("content_id").count())
    starts = views.groupBy(F.window("received_at", "2 seconds").start.alias("s")).count()
    assert _rows(tables.intervals().select("window_start", "clicks")) == _rows(starts)
    counted = {(r["metric"], r["key"]): r["value"] for r in log_stream.counter_table(totals).collect()}
    assert counted["total", ""] == views.count() and counted["latest", ""] == starts.orderBy(F.desc("s")).first()["count"]
    outcomes = {r["key"]: r["value"] for r in totals.where("metric = 'outcome'").collect()}
    assert outcomes["page_view"] == counted["total", ""] and sum(outcomes.values()) == spark.read.parquet(f"{odd_dir}/access_lines.parquet").distinct().count()


def test_restarts_late_lines_and_generations(spark, odd_dir, arrivals, tmp_path, monkeypatch):
    """Two batches a generation, a restart for each file: the last brings lines that are days late and copies as old."""
    monkeypatch.setattr(generations, "SIZE", 2)
    (tmp_path / "source").mkdir()
    for number, path in enumerate(arrivals):
        os.link(path, tmp_path / "source" / f"{number}.parquet")
        tables = ls.consume(_as_records(file_table_stream(spark, str(tmp_path / "source"), ACCESS_LINES)), lr.ip_lookup(spark, odd_dir), str(tmp_path / "out"))
    assert tables.counters().newest() == 2
    _check(spark, tables, odd_dir)
    # A generation starts with all totals, but with the newest interval alone.
    assert spark.read.parquet(f"{tmp_path}/out/counters/generation=2/batch_id=-1").where("metric = 'interval'").count() == 1


def test_replayed_batch_counts_once(spark, odd_dir, arrivals, tmp_path):
    batches = [_as_records(spark.read.schema(ACCESS_LINES).parquet(path)) for path in arrivals]
    for number, batch in enumerate(batches):
        for _ in range(2):
            log_stream.ingest_batch(batch, number, str(tmp_path), lr.ip_lookup(spark, odd_dir))
    _check(spark, log_stream.LogTables(spark, str(tmp_path)), odd_dir)


def test_text_files(spark, odd_dir, tmp_path):
    """Made-up log lines without ids: equal ones both count, line breaks of any kind end a line, and files are read once."""
    view = '9.9.9.9 - - [07/Mar/2026:10:11:12 +0800] "GET /x HTTP/1.1" 200 17 "h" "http://www.coursehub.example/video/5" - "a"'
    (tmp_path / "logs").mkdir()

    def consume():
        return ls.consume(file_lines(spark, str(tmp_path / "logs"), 1), lr.ip_lookup(spark, odd_dir), str(tmp_path / "out"))

    assert consume().page_views().collect() == []
    (tmp_path / "logs" / "a.log").write_bytes(f"{view}\n{view}\r\nshort\r{view.replace('9.9.9.9', '10.100.0.1')}\n".encode())
    assert consume().page_views().count() == 2
    (tmp_path / "logs" / "b.log").write_bytes(f"\n{view}".encode())
    (tmp_path / "logs" / "c.log").write_bytes(b"")
    tables = consume()
    row = ('"http://www.coursehub.example/video/5"', "video", 5, 17, "9.9.9.9", "未知", "10:11:12", dt.date(2026, 3, 7))
    assert [tuple(r) for r in tables.page_views().collect()] == [row] * 3
    assert sorted(r["line"] for r in tables.rejected_lines().collect()) == ["", "short"]
    assert {r["key"]: r["value"] for r in tables.totals().where("metric = 'outcome'").collect()} == {"page_view": 3, "rejected": 2, "dropped": 1}


def test_new_files_join_the_sessions_run(spark, odd_dir, arrivals, tmp_path):
    for name in ("ip_ranges", "region_codes"):
        shutil.copyfile(f"{odd_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    os.link(arrivals[0], tmp_path / "access_lines.parquet")
    first = ls.run_log_stream(spark, str(tmp_path))
    assert ls.run_log_stream(spark, str(tmp_path)).root == first.root
    assert first.page_views().count() == _expected_views(spark, str(tmp_path)).count()


def test_dashboard_panels(spark, odd_dir):
    rows = ls.dashboard_panels(ls.run_log_stream(spark, odd_dir)).collect()
    by_panel = {name: [tuple(r)[1:] for r in rows if r["panel"] == name] for name in ("clicks", "videos", "top_regions", "map")}
    summary = ls.click_summary(spark, odd_dir).first()
    assert sorted(by_panel["clicks"]) == [(0, "latest", summary["latest_clicks"], None), (0, "total", summary["total_clicks"], None)]
    assert by_panel["videos"] == [(r["rank"], str(r["content_id"]), r["views"], None) for r in ls.video_leaderboard(spark, odd_dir).collect()]
    assert by_panel["top_regions"] == [tuple(r) for r in ls.top_regions_with_other(spark, odd_dir).collect()]
    assert sorted(by_panel["map"]) == sorted((0, r["region"], r["views"], None) for r in ls.region_map(spark, odd_dir).collect())
    assert sum(r[2] for r in by_panel["top_regions"]) == summary["total_clicks"]


def test_dashboard_edges(spark):
    videos = spark.createDataFrame([(1, 9), (2, 100), (3, 9)], "content_id long, views long")
    board = [tuple(r) for r in dashboard.video_leaderboard(videos).collect()]
    assert board == [(1, 2, 100), (2, 1, 9), (3, 3, 9)]
    regions = spark.createDataFrame([("a", 5), ("b", 3), (" 全球 ", 2), ("未知", 1)], "region string, views long")
    chart = [tuple(r)[:3] for r in dashboard.top_regions_with_other(regions).collect()]
    assert chart == [(1, "a", 5), (2, "b", 3), (3, " 全球 ", 2), (4, "未知", 1), (7, "其它", 0)]
    shares = [r["share"] for r in dashboard.top_regions_with_other(regions).collect()]
    assert shares[0] == pytest.approx(5 / 11 * 100) and shares[-1] == 0.0
    mapped = sorted(r["region"] for r in dashboard.region_map(regions).collect())
    assert mapped == ["a", "b", "未知"]
    empty = spark.createDataFrame([], "metric string, key string, value long")
    assert tuple(dashboard.click_summary(empty).first()) == (0, 0)
    no_regions = spark.createDataFrame([], "region string, views long")
    assert [tuple(r) for r in dashboard.top_regions_with_other(no_regions).collect()] == [(7, "其它", 0, None)]


def test_dashboard_views_match_python(spark, small_dir):
    rows = _expected_views(spark, small_dir).collect()
    videos, regions, intervals = {}, {}, {}
    for r in rows:
        regions[r["region"]] = regions.get(r["region"], 0) + 1
        if r["content_type"] == "video":
            videos[r["content_id"]] = videos.get(r["content_id"], 0) + 1
        start = int(r["received_at"].replace(tzinfo=dt.timezone.utc).timestamp()) // 2 * 2
        intervals[start] = intervals.get(start, 0) + 1

    board = [tuple(r) for r in ls.video_leaderboard(spark, small_dir).collect()]
    top = sorted(videos.items(), key=lambda kv: (-kv[1], kv[0]))[:7]
    assert board == [(i + 1, cid, n) for i, (cid, n) in enumerate(top)]

    chart = [tuple(r) for r in ls.top_regions_with_other(spark, small_dir).collect()]
    ordered = sorted(regions.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
    total = sum(regions.values())
    expected = [(i + 1, name, n) for i, (name, n) in enumerate(ordered[:6])] + [(7, "其它", sum(n for _, n in ordered[6:]))]
    assert [c[:3] for c in chart] == expected
    assert all(abs(c[3] - c[2] / total * 100) < 1e-9 for c in chart)

    mapped = {r["region"]: r["views"] for r in ls.region_map(spark, small_dir).collect()}
    blanks = "".join(chr(c) for c in range(33))
    assert mapped == {k: v for k, v in regions.items() if k.strip(blanks) != "全球"}

    got_intervals = {
        int(r["window_start"].replace(tzinfo=dt.timezone.utc).timestamp()): r["clicks"]
        for r in ls.clicks_per_interval(spark, small_dir).collect()
    }
    assert got_intervals == intervals
