"""Exact de-duplication: documents whose texts are equal once white space is deleted.

Rows are grouped by a 128-bit hash of the normalised text; the bytes inside
each group are compared, so texts that only share a hash stay apart.  Of a
group, the row with the most characters stays, then the smallest id.

Null texts count as empty, and all empty texts are copies of each other.  Rows
without an id take part and rank last.  Rows that repeat id and text are copies
too: both are marked as kept by :func:`exact_copies`, which marks by id, and
:func:`without_copies` returns one of them.  An empty table gives an empty
result, and other columns of the input never matter.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.store import stored

#: Copies of one text beyond which its rows are not gathered to learn of their group.
LARGE_GROUP = 10_000
#: Large groups, of about 60 bytes each, that are sent to every task; more are joined by shuffling.
BROADCAST_GROUPS = 1_000_000

WHITE_SPACE = " \t\n\x0b\x0c\r"


def md5_bytes(text: Column) -> Column:
    return F.unhex(F.md5(text))


def normalised(text: Column) -> Column:
    """The text without ASCII white space; null becomes the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _keyed(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """``row, content, key``: whole input rows, normalised texts and their keys.

    The key is the digest; texts that share a digest but differ in bytes get
    their own bytes as key instead.  Copies collapse in the map-side half of
    the comparison, so a large group sends each task's distinct texts only.
    """
    rows = docs.select(F.struct("*").alias("row"), normalised(F.col("text")).alias("content"))
    rows = rows.withColumn("key", digest(F.col("content")))
    texts = rows.select("key", "content").distinct()
    clashing = [r.key for r in texts.groupBy("key").count().where("count > 1").select("key").limit(1).collect()]
    if not clashing:
        return rows
    shared = texts.groupBy("key").count().where("count > 1").select("key", F.lit(True).alias("shared"))
    own = F.when(F.col("shared"), F.encode("content", "UTF-8")).otherwise(F.col("key"))
    return rows.join(shared, "key", "left").select("row", "content", own.alias("key"))


def _marked(rows: DataFrame) -> DataFrame:
    """``doc_id, length, key, sha256`` of each row with its group's ``keep_id, longest, group_size``.

    Rows of large groups stay where they are, and the groups are sent to them.
    """
    prints = stored(
        rows.select(
            F.col("row.doc_id").alias("doc_id"),
            F.coalesce(F.length("row.text"), F.lit(0)).alias("length"),
            "key",
            F.sha2("content", 256).alias("sha256"),
        ),
        "content-digests",
    )
    by_length = prints.groupBy("key", "length").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("rows"))
    groups = by_length.groupBy("key").agg(
        F.max_by("first", "length").alias("keep_id"), F.max("length").alias("longest"), F.sum("rows").alias("group_size")
    )
    groups = stored(groups, "copy-groups")
    large = groups.where(F.col("group_size") > LARGE_GROUP)
    if not 0 < large.count() <= BROADCAST_GROUPS:
        return prints.join(groups, "key")
    others = prints.join(F.broadcast(large.select("key")), "key", "left_anti")
    return prints.join(F.broadcast(large), "key").unionByName(others.join(groups.where(F.col("group_size") <= LARGE_GROUP), "key"))


def _stays() -> Column:
    return F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("length") == F.col("longest"))


def exact_copies(docs: DataFrame, digest: Callable[[Column], Column] = md5_bytes) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs`` (``doc_id, text``)."""
    return _marked(_keyed(docs, digest)).select("doc_id", "keep_id", "group_size", _stays().alias("kept"), F.col("sha256").alias("text_sha256"))


def without_copies(docs: DataFrame, digest: Callable[[Column], Column] = md5_bytes) -> DataFrame:
    """The rows of ``docs`` that stay, one for each distinct text, with all their columns."""
    rows = _keyed(docs, digest)
    marked = _marked(rows)
    same_row = [rows["key"] == F.col("gone.key"), rows["row.doc_id"].eqNullSafe(F.col("gone.doc_id")), F.coalesce(F.length(rows["row.text"]), F.lit(0)) == F.col("gone.length")]
    kept = rows.join(marked.where(~_stays()).select("key", "doc_id", "length").distinct().alias("gone"), same_row, "left_anti")
    repeated = marked.where(_stays()).groupBy("key").count().where("count > 1").select("key")
    if repeated.isEmpty():
        return kept.select("row.*")
    once = kept.join(repeated, "key", "left_semi").groupBy("key").agg(F.first("row").alias("row"))
    return kept.join(repeated, "key", "left_anti").select("row.*").unionByName(once.select("row.*"))
