"""Streaming sources: message topics and folders of finished files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def kafka_lines(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting: str = "latest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to one topic of string values: ``msg_partition, msg_offset, received_at, value``.

    Needs the Kafka connector on the classpath.  Offsets are tracked by the
    query's checkpoint, not committed to the broker, so a restarted query
    resumes exactly where its last committed batch ended.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("value"),
    )


def file_table_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    max_files_per_trigger: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream the rows of finished files under ``path`` (a folder or a glob), oldest files first.

    Files are picked up once each; appends to a file already read are not
    followed.  ``max_files_per_trigger`` bounds the size of one micro-batch.
    """
    reader = spark.readStream.schema(schema).format(file_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def file_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the lines of finished text files under ``path``: ``received_at, value``.

    Each file is read once.  ``\\n``, ``\\r`` and ``\\r\\n`` end a line; lines carry no ids, and
    ``received_at`` is the time at which their file was finished.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).select(F.col("_metadata.file_modification_time").alias("received_at"), "value")
