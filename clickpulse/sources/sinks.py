"""Batch sinks: partitioned Parquet, relational tables over JDBC and console previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_page_views(page_views: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write page views as Parquet partitioned by ``day``.

    Rows are rebalanced by day first (an adaptive shuffle that also splits a
    day that is much larger than the rest), so each task writes few, evenly
    sized files instead of one file per (task, day) pair.
    """
    (
        page_views.hint("rebalance", F.col("day"))
        .write.mode(mode)
        .partitionBy("day")
        .parquet(path)
    )


def append_page_views(page_views: DataFrame, path: str) -> None:
    """Append page views to a day-partitioned Parquet table."""
    page_views.write.mode("append").partitionBy("day").parquet(path)


def write_report(df: DataFrame, url: str, table: str, mode: str = "overwrite", properties: dict[str, str] | None = None) -> None:
    """Save a report to a relational table through JDBC.

    ``url`` is a JDBC connection URL; the driver class must be on the
    classpath.  Each task writes its partition over its own connection.
    """
    df.write.mode(mode).jdbc(url, table, properties=properties or {})


def preview(df: DataFrame, n: int = 20, truncate: bool = False) -> None:
    """Print the first ``n`` rows of a batch DataFrame."""
    df.show(n, truncate=truncate)


def preview_stream(df: DataFrame, n: int = 20, trigger: dict | None = None, output_mode: str = "append"):
    """Print every micro-batch of a streaming DataFrame to the console; returns the running query."""
    writer = df.writeStream.format("console").option("numRows", str(n)).option("truncate", "false").outputMode(output_mode)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
