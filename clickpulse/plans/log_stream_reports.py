"""The live log application over a recorded line table, and the reports read from what it publishes.

The table's files are consumed as a stream (``availableNow``: everything present, then
stop) below the session's checkpoint root.  All reports of a session over the same
table share one run: each starts the stream again from its checkpoint, which reads
only files that came since, and then reads the published tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators import dashboard
from clickpulse.plans.log_reports import ip_lookup
from clickpulse.session import new_run_dir
from clickpulse.sources.schemas import ACCESS_LINES
from clickpulse.sources.streams import file_table_stream
from clickpulse.streaming import log_stream
from clickpulse.streaming.log_stream import LogTables

# Roots of this process's runs, by application, table and state of its files.
_RUNS: dict[tuple, str] = {}


def table_files(tables_dir: str, name: str) -> str:
    """A glob naming the file(s) of one table, usable as a file-stream source path."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def consume(records: DataFrame, ip_dim, root: str) -> LogTables:
    """Run the log application over all records present; return its tables."""
    query = log_stream.start_log_stream(records, ip_dim, root, f"{root}/checkpoint", trigger={"availableNow": True})
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return LogTables(records.sparkSession, root)


def run_log_stream(spark: SparkSession, tables_dir: str) -> LogTables:
    """Consume the line table as a topic of one partition, whose offsets are the line ids."""
    path = table_files(tables_dir, "access_lines")
    files = spark.read.schema(ACCESS_LINES).parquet(path).agg(F.count("*"), F.max("_metadata.file_modification_time")).first()
    root = _RUNS.setdefault((spark.sparkContext.applicationId, path, *files), new_run_dir(spark, "log_stream"))
    lines = file_table_stream(spark, path, ACCESS_LINES)
    records = lines.select(F.lit(0).alias("msg_partition"), F.col("line_id").alias("msg_offset"), "received_at", F.col("line").alias("value"))
    return consume(records, ip_lookup(spark, tables_dir), root)


def clean_log_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-partitioned page views of the continuous cleaning."""
    return run_log_stream(spark, tables_dir).page_views()


def rejected_log_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable lines reported by the continuous cleaning, one per distinct line id."""
    rejected = run_log_stream(spark, tables_dir).rejected_lines()
    return rejected.select(F.col("msg_offset").alias("line_id"), "line", "reason")


def log_stream_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_stream.counter_table(run_log_stream(spark, tables_dir).totals())


def running_video_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_stream.video_views(run_log_stream(spark, tables_dir).totals())


def running_region_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_stream.region_views(run_log_stream(spark, tables_dir).totals())


def clicks_per_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_log_stream(spark, tables_dir).intervals()


def click_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.click_summary(log_stream_counters(spark, tables_dir))


def video_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.video_leaderboard(running_video_views(spark, tables_dir))


def top_regions_with_other(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.top_regions_with_other(running_region_views(spark, tables_dir))


def region_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.region_map(running_region_views(spark, tables_dir))


def dashboard_panels(tables: LogTables) -> DataFrame:
    """Every panel of the live dashboard, from the counters that a run has published."""
    totals = tables.totals()
    return dashboard.panels(log_stream.counter_table(totals), log_stream.video_views(totals), log_stream.region_views(totals))
