"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.store import stored


def components(edges: DataFrame) -> DataFrame:
    """``id, component`` of every node of ``edges`` (``a, b``): the smallest id that it reaches.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to the smallest id around it.  The rounds
    grow with the logarithm of the nodes, and the edges never grow in number.
    Smallest neighbours are found by grouping, so a node with many edges sends
    one row for each task.
    """
    towards = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    towards, before = stored(towards, "links"), None
    while True:
        state = towards.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = towards.unionByName(towards.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        up = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("least"))
        down = up.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        towards = stored(down.unionByName(least.withColumnRenamed("least", "b")).distinct(), "links")
    roots = towards.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return towards.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
