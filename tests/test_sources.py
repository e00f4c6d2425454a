"""Sources and sinks by round trip: write a table in the source format, read it back, compare."""

from __future__ import annotations

import datetime as dt

from conftest import rows_of
from pyspark.sql import functions as F

from clickpulse.sources import readers, sinks, streams
from clickpulse.sources.schemas import BEHAVIOR_EVENTS


def test_behavior_csv_round_trip(spark, odd_dir, tmp_path):
    table = readers.read_table(spark, odd_dir, "behavior_events")
    (
        table.write.option("header", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(str(tmp_path / "csv"))
    )
    back = readers.read_behavior_csv(spark, str(tmp_path / "csv"))
    assert back.schema == BEHAVIOR_EVENTS
    assert rows_of(tuple(r) for r in back.collect()) == rows_of(tuple(r) for r in table.collect())


def test_text_log_round_trip(spark, small_dir, tmp_path):
    lines = readers.read_table(spark, small_dir, "access_lines").select("line")
    lines.write.text(str(tmp_path / "log"))
    back = readers.read_access_log(spark, str(tmp_path / "log"))
    assert back.columns == ["line_id", "received_at", "line"]
    assert sorted(r[0] for r in back.select("line").collect()) == sorted(r[0] for r in lines.collect())
    assert back.select("line_id").distinct().count() == back.count()


def test_range_and_region_csv(spark, tmp_path):
    (tmp_path / "ranges.csv").write_text("11.0.0.0,11.199.255.255,3\n12.0.0.0,12.0.0.255,4\n", encoding="utf-8")
    # A region sheet exported with a header; codes come out of the sheet as decimals.
    (tmp_path / "regions.csv").write_text("name,short,code\nAldmere,R03,3.0\n北方,R04,4\n", encoding="utf-8")
    ranges = readers.read_ip_ranges_csv(spark, str(tmp_path / "ranges.csv")).collect()
    assert [tuple(r) for r in ranges] == [("11.0.0.0", "11.199.255.255", 3), ("12.0.0.0", "12.0.0.255", 4)]
    regions = readers.read_regions_csv(spark, str(tmp_path / "regions.csv")).collect()
    assert [(r["region"], r["code"]) for r in regions] == [("Aldmere", 3), ("北方", 4)]


def test_page_views_partitioned_round_trip(spark, small_dir, tmp_path):
    views = readers.read_table(spark, small_dir, "page_views")
    sinks.write_page_views(views, str(tmp_path / "pv"))
    assert all(p.name.startswith("day=") for p in (tmp_path / "pv").iterdir() if p.is_dir())
    back = readers.read_page_views(spark, str(tmp_path / "pv"))
    assert rows_of(tuple(r) for r in back.select(*views.columns).collect()) == rows_of(tuple(r) for r in views.collect())
    one_day = back.where(F.col("day") == dt.date(2026, 3, 9))
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan


def test_file_lines_stream(spark, tmp_path):
    folder = tmp_path / "incoming"
    folder.mkdir()
    # Made-up log lines for the test.
    (folder / "a.log").write_text("first line\nsecond line\n", encoding="utf-8")
    stream = streams.file_lines(spark, str(folder), max_files_per_trigger=1)
    query = (
        stream.writeStream.format("memory")
        .queryName("incoming_lines")
        .option("checkpointLocation", str(tmp_path / "ckpt"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    assert sorted(r[0] for r in spark.sql("SELECT value FROM incoming_lines").collect()) == ["first line", "second line"]


def test_kafka_source_options(spark):
    """The options given to the reader, and the columns made of a topic's rows; no broker is needed."""
    topic = "partition int, offset long, timestamp timestamp, key binary, value binary, topic string"
    given = {}

    class Reader:
        def format(self, name):
            return self.option("format", name)

        def option(self, key, value):
            given[key] = value
            return self

        def load(self):
            return spark.createDataFrame([(2, 7, None, None, bytearray("é 1".encode()), "logs")], topic)

    session = type("Session", (), {"readStream": Reader()})()
    df = streams.kafka_lines(session, "broker:9092", "logs", starting="earliest", options={"maxOffsetsPerTrigger": "5"})
    assert given == {"format": "kafka", "kafka.bootstrap.servers": "broker:9092", "subscribe": "logs", "startingOffsets": "earliest", "maxOffsetsPerTrigger": "5"}
    assert [(c, tuple(df.first())[i]) for i, c in enumerate(df.columns)] == [("msg_partition", 2), ("msg_offset", 7), ("received_at", None), ("value", "é 1")]


def test_gbk_region_sheet(spark, tmp_path):
    # A made-up region sheet saved in GBK, as spreadsheet exports often are.
    (tmp_path / "regions.csv").write_bytes("name,short,code\n北京,BJ,1\n全球,GL,2.0\n".encode("gbk"))
    regions = readers.read_regions_csv(spark, str(tmp_path / "regions.csv"), encoding="GBK").collect()
    assert [(r["region"], r["code"]) for r in regions] == [("北京", 1), ("全球", 2)]
