"""The live log application: one streaming query cleans access-log records and feeds every live figure.

Input is a stream of ``msg_partition, msg_offset, received_at, value``, as a topic
delivers it, or of ``received_at, value`` from text files, whose lines carry no ids
and all count.  Each micro-batch adds to tables below one root:

* ``page_views`` (by ``day``) and ``rejected_lines``, the cleaned log;
* ``counters``: current totals per video and region, of all page views, of the latest
  interval and of every outcome of the cleaning;
* ``intervals``: page views per interval of arrival time;
* ``seen``: the ids of all records, by hour of arrival.

A record that is delivered again is an exact copy, so it has the same hour of arrival
and is found among the ids of that hour, however late it comes.  No state is kept
elsewhere.  A batch that is replayed after a failure writes its own folders anew and
reads only what earlier batches left, so it counts nothing twice.

Counters are published in generations of batches, so neither batches nor readers get
slower as the stream gets older.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.operators import access_log
from clickpulse.operators.geo import AddressLookup, geolocate
from clickpulse.sources.folders import exists, read_folders
from clickpulse.sources.schemas import PAGE_VIEWS
from clickpulse.streaming.generations import Generations, replace_partitions, seen_before

INTERVAL = "2 seconds"

# Metrics of the published counters; a counter table shows the newest interval as the latest.
VIDEO, REGION, TOTAL, INTERVAL_METRIC, LATEST, OUTCOME = "video", "region", "total", "interval", "latest", "outcome"
PAGE_VIEW, DROPPED, REJECTED = "page_view", "dropped", "rejected"

COUNTERS = "metric string, key string, value bigint, batch_id bigint"
INTERVALS = "window_start timestamp, clicks bigint"
REJECTS = "msg_partition int, msg_offset bigint, received_at timestamp, line string, reason string"
SEEN = "msg_partition int, msg_offset bigint, hour bigint, batch_id bigint"


@dataclass(frozen=True)
class LogTables:
    """The tables of one run below its root."""

    spark: SparkSession
    root: str

    def page_views(self) -> DataFrame:
        path = f"{self.root}/page_views"
        if not exists(self.spark, path):
            return self.spark.createDataFrame([], PAGE_VIEWS)
        return self.spark.read.schema(PAGE_VIEWS).parquet(path).select(*access_log.PAGE_VIEW_COLUMNS)

    def rejected_lines(self) -> DataFrame:
        """``msg_partition, msg_offset, received_at, line, reason`` of the lines that can't be cleaned."""
        return self._all("rejected_lines", REJECTS).select("msg_partition", "msg_offset", "received_at", "line", "reason")

    def intervals(self, interval: str = INTERVAL) -> DataFrame:
        """``window_start, window_end, clicks`` of every interval with page views."""
        clicks = self._all("intervals", INTERVALS).groupBy("window_start").agg(F.sum("clicks").alias("clicks"))
        return clicks.select("window_start", (F.col("window_start") + F.expr(f"INTERVAL {interval}")).alias("window_end"), "clicks")

    def totals(self) -> DataFrame:
        """``metric, key, value``: the current total of every counter.

        Totals only grow and are published whole, so the largest is the current one.
        """
        return _largest(self.counters().current())

    def counters(self) -> Generations:
        return Generations(self.spark, f"{self.root}/counters", COUNTERS)

    def _all(self, name: str, schema: str) -> DataFrame:
        path = f"{self.root}/{name}"
        return read_folders(self.spark, schema, [path] if exists(self.spark, path) else [], path)


def clean_records(records: DataFrame) -> DataFrame:
    """Parse records once: ids, arrival hour, page-view fields, ``outcome``, and ``line`` and ``reason`` where rejected.

    Copies within ``records`` are removed; they are exact, so whole rows are compared.
    """
    has_ids = "msg_offset" in records.columns
    ids = [F.col(c) if has_ids else F.lit(None) for c in ("msg_partition", "msg_offset")]
    lines = records.select(ids[0].cast("int").alias("msg_partition"), ids[1].cast("long").alias("msg_offset"), "received_at", F.col("value").alias("line"))
    parsed = access_log.parse_access_log(lines)
    outcome = F.when(F.col("reason").isNull(), PAGE_VIEW).when(F.col("reason") == access_log.DROPPED, DROPPED).otherwise(REJECTED)
    kept = lambda column, kind: F.when(F.col("outcome") == kind, F.col(column)).alias(column)
    rows = parsed.withColumn("outcome", outcome).select(
        "msg_partition",
        "msg_offset",
        "received_at",
        F.floor(F.unix_seconds("received_at") / 3600).cast("long").alias("hour"),
        "outcome",
        *[kept(c, PAGE_VIEW) for c in access_log.PAGE_VIEW_COLUMNS if c != "region"],
        *[kept(c, REJECTED) for c in ("line", "reason")],
    )
    return rows.distinct() if has_ids else rows


def counter_rows(rows: DataFrame, interval: str = INTERVAL) -> DataFrame:
    """One ``(metric, key)`` row for each counter that a cleaned record feeds.

    Every record counts under its outcome.  A page view also counts in the total, under
    its region and in the interval of its arrival (keyed by the start in
    microseconds), and a video (type exactly ``video``, id 0 included) under its id.
    """
    entry = lambda metric, key: F.struct(F.lit(metric).alias("metric"), key.alias("key"))
    start = F.unix_micros(F.window("received_at", interval).start).cast("string")
    view = F.array(entry(TOTAL, F.lit("")), entry(REGION, F.col("region")), entry(INTERVAL_METRIC, start))
    video = F.array(entry(VIDEO, F.col("content_id").cast("string")))
    none = F.slice(view, 1, 0)
    of_view = F.when(F.col("outcome") == PAGE_VIEW, view).otherwise(none)
    of_video = F.when((F.col("outcome") == PAGE_VIEW) & (F.col("content_type") == "video"), video).otherwise(none)
    return rows.select(F.inline(F.concat(F.array(entry(OUTCOME, F.col("outcome"))), of_view, of_video)))


def ingest_batch(batch: DataFrame, batch_id: int, root: str, ip_dim: AddressLookup, interval: str = INTERVAL) -> None:
    """Clean one micro-batch and add it to the tables below ``root``."""
    spark = batch.sparkSession
    rows = parsed = clean_records(batch).persist()
    if "msg_offset" in batch.columns and exists(spark, f"{root}/seen"):
        hours = [r["hour"] for r in parsed.select("hour").distinct().collect()]  # one row for each hour of arrival
        rows = rows.join(seen_before(spark, f"{root}/seen", SEEN, hours, batch_id), ["hour", "msg_partition", "msg_offset"], "left_anti")
    rows = geolocate(rows, ip_dim, "ip", "region").persist()
    try:
        own = F.lit(batch_id).cast("long").alias("batch_id")
        by_day = rows.where(F.col("outcome") == PAGE_VIEW).select(*access_log.PAGE_VIEW_COLUMNS, own)
        replace_partitions(by_day, f"{root}/page_views", "day", "batch_id")
        rejects = rows.where(F.col("outcome") == REJECTED).select("msg_partition", "msg_offset", "received_at", "line", "reason")
        rejects.write.mode("overwrite").parquet(f"{root}/rejected_lines/batch_id={batch_id}")

        added = counter_rows(rows, interval).groupBy("metric", "key").agg(F.count("*").alias("value")).persist()
        starts = added.where(F.col("metric") == INTERVAL_METRIC).select(F.timestamp_micros(F.col("key").cast("long")).alias("window_start"), F.col("value").alias("clicks"))
        starts.write.mode("overwrite").parquet(f"{root}/intervals/batch_id={batch_id}")
        _publish(LogTables(spark, root).counters(), added, batch_id)
        added.unpersist()
        if "msg_offset" in batch.columns:
            ids = rows.select("msg_partition", "msg_offset", "hour", own)
            replace_partitions(ids, f"{root}/seen", "hour", "batch_id")
    finally:
        rows.unpersist()
        parsed.unpersist()


def _largest(counters: DataFrame) -> DataFrame:
    return counters.groupBy("metric", "key").agg(F.max("value").alias("value"))


def _merged(counters: DataFrame) -> DataFrame:
    """The current total of each counter, of intervals only the newest."""
    totals, is_interval = _largest(counters), F.col("metric") == INTERVAL_METRIC
    newest = totals.where(is_interval).agg(F.max(F.col("key").cast("long")).cast("string")).first()[0]
    return totals.where(~is_interval | (F.col("key") == newest))


def _publish(counters: Generations, added: DataFrame, batch_id: int) -> None:
    """Publish the new totals of all counters in ``added``."""
    before = _largest(counters.before(batch_id, _merged)).withColumnRenamed("value", "before")
    total = (F.col("value") + F.coalesce("before", F.lit(0))).alias("value")
    counters.publish(added.join(before, ["metric", "key"], "left").select("metric", "key", total), batch_id)


def start_log_stream(records: DataFrame, ip_dim: AddressLookup, root: str, checkpoint_dir: str, trigger: dict | None = None, interval: str = INTERVAL) -> StreamingQuery:
    """Start the application over a stream of records; its tables go below ``root``.

    ``trigger`` is passed to ``DataStreamWriter.trigger``; by default a batch starts every
    ``interval``.  A restart with the same folders goes on after the last finished batch.
    Errors in a batch stop the query.
    """
    return (
        records.writeStream.foreachBatch(lambda batch, batch_id: ingest_batch(batch, batch_id, root, ip_dim, interval))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"processingTime": interval}))
        .start()
    )


def counter_table(totals: DataFrame) -> DataFrame:
    """``metric, key, value`` with ``video``, ``region``, ``total`` and ``latest`` rows.

    ``latest`` is the count of the most recent interval that holds any page view.
    """
    kept = totals.where(F.col("metric").isin(VIDEO, REGION, TOTAL))
    latest = totals.where(F.col("metric") == INTERVAL_METRIC).agg(F.max_by("value", F.col("key").cast("long")).alias("value"))
    return kept.unionByName(latest.where(F.col("value").isNotNull()).select(F.lit(LATEST).alias("metric"), F.lit("").alias("key"), "value"))


def video_views(totals: DataFrame) -> DataFrame:
    """``content_id, views`` of every video."""
    return totals.where(F.col("metric") == VIDEO).select(F.col("key").cast("long").alias("content_id"), F.col("value").alias("views"))


def region_views(totals: DataFrame) -> DataFrame:
    """``region, views`` of every region."""
    return totals.where(F.col("metric") == REGION).select(F.col("key").alias("region"), F.col("value").alias("views"))
