"""Folders that streams publish batch by batch: which of them exist and which are finished."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.session import new_run_dir


def _hadoop(spark: SparkSession, path: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, path: str) -> bool:
    files, path = _hadoop(spark, path)
    return files.exists(path)


def finished(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching ``pattern`` whose write has completed."""
    files, path = _hadoop(spark, f"{pattern}/_SUCCESS")
    return [str(status.getPath().getParent()) for status in files.globStatus(path) or ()]


def read_folders(spark: SparkSession, schema: str, folders: list[str], root: str) -> DataFrame:
    """The Parquet rows of all ``folders`` below ``root``, whose ``name=value`` parts are columns; no folders give no rows."""
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*folders)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the session's checkpoint folder and read it back.

    What follows starts from files that survive the loss of an executor, and Spark
    knows their size when it plans joins.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
