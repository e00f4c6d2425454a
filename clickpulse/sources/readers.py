"""Batch scans of the clickstream inputs, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table of the folder with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_behavior_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scan a headerless five-column behaviour CSV (user, item, category, behaviour, epoch seconds).

    Blanks around values are kept, so odd spellings such as ``' pv'`` stay
    distinct from ``'pv'``.
    """
    return (
        spark.read.schema(schemas.BEHAVIOR_EVENTS)
        .option("header", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_access_log(spark: SparkSession, path: str) -> DataFrame:
    """Scan a plain-text access log, one row (``line``) per line, from any Hadoop file system.

    Text files carry no collector id, so every line gets a unique ``line_id``
    and ``received_at`` is the scan time: copies inside a text file count as
    separate lines.  Use a message source when redelivered copies must be
    recognised.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.current_timestamp().alias("received_at"),
        F.col("value").alias("line"),
    )


def read_page_views(spark: SparkSession, path: str) -> DataFrame:
    """Scan cleaned page views, discovering ``day=`` partitions for partition pruning."""
    return spark.read.schema(schemas.PAGE_VIEWS).parquet(path)


def read_ip_ranges_csv(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Scan headerless ``start,end,code`` address-range rows.

    Charsets other than UTF-8/16/32, ISO-8859-1 and US-ASCII (GBK, for one)
    need ``spark.sql.legacy.javaCharsets=true``, which ``build_session`` sets.
    """
    return (
        spark.read.schema(schemas.IP_RANGES)
        .option("header", "false")
        .option("encoding", encoding)
        .csv(path)
    )


def read_regions_csv(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Scan a region sheet exported to CSV: header row, name in column 0, code in column 2.

    The code is read as a number and truncated to an integer, as spreadsheet
    cells often hold ``7.0``.  See :func:`read_ip_ranges_csv` for charsets.
    """
    raw = spark.read.option("header", "true").option("encoding", encoding).csv(path)
    cols = raw.columns
    return raw.select(
        F.col(cols[0]).alias("region"),
        F.col(cols[1]).alias("abbr") if len(cols) > 2 else F.lit(None).cast("string").alias("abbr"),
        F.col(cols[2]).try_cast(T.DoubleType()).cast(T.IntegerType()).alias("code"),
    )
