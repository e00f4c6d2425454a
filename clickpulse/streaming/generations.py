"""Small running tables that a stream publishes batch by batch, at a cost that doesn't grow with its age."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.sources.folders import exists, finished, read_folders

SIZE = 100


@dataclass(frozen=True)
class Generations:
    """A table published in generations of ``SIZE`` batches.

    A generation starts with all rows before it, merged, and goes on with what each of
    its batches adds.  So a batch or a reader needs the newest generation only.  A
    batch that is replayed writes its own folder anew.  ``schema`` ends with ``batch_id``.
    """

    spark: SparkSession
    root: str
    schema: str

    def newest(self) -> int:
        """Found by doubling and halving, as every generation up to the newest has a folder."""
        started = lambda number: exists(self.spark, f"{self._start(number)}/_SUCCESS")
        low, high = 0, 1
        while started(high):
            low, high = high, 2 * high
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if started(middle) else (low, middle)
        return low

    def current(self) -> DataFrame:
        """The rows of the newest generation."""
        return self._rows(self.newest())

    def before(self, batch_id: int, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """What the batches before ``batch_id`` published; the first batch of a generation merges it all into its start."""
        number = batch_id // SIZE
        if number and not exists(self.spark, f"{self._start(number)}/_SUCCESS"):
            merge(self._rows(number - 1)).write.mode("overwrite").parquet(self._start(number))
        return self._rows(number).where(F.col("batch_id") < batch_id)

    def publish(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/generation={batch_id // SIZE}/batch_id={batch_id}")

    def _start(self, number: int) -> str:
        return f"{self.root}/generation={number}/batch_id=-1"

    def _rows(self, number: int) -> DataFrame:
        root = f"{self.root}/generation={number}"
        return read_folders(self.spark, self.schema, finished(self.spark, f"{root}/batch_id=*"), root)


def seen_before(spark: SparkSession, root: str, schema: str, hours: list[int], batch_id: int) -> DataFrame:
    """Ids that batches before ``batch_id`` left below ``root`` for the given hours of arrival; other hours aren't touched."""
    folders = [path for path in (f"{root}/hour={hour}" for hour in hours) if exists(spark, path)]
    return read_folders(spark, schema, folders, root).where(F.col("batch_id") < batch_id).drop("batch_id")


def replace_partitions(rows: DataFrame, path: str, *partitions: str) -> None:
    """Write ``rows`` by partition, the first of which gathers them; a replayed batch replaces its own partitions and no others."""
    gathered = rows.hint("rebalance", F.col(partitions[0]))
    gathered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)
