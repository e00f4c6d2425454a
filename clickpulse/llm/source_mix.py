"""Mixing a corpus from its sources to target weights, in words.

Every document has a fixed random place, the hash of its id.  A source's budget
is met by a threshold on that place: sums of words by source and hash bucket
show the bucket in which the budget ends, and only that bucket is split into
finer ones, level by level.  Nothing is sorted, thresholds nest (a larger budget
keeps all that a smaller one takes), and reruns agree.

Null and empty texts have no words and take none.  A null source is a source of
its own, the last by name.  Rows that repeat an id share its place; where a
budget ends among them, each gives the same part.  Rows without an id share one
place.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.store import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Bits of the hash that one level of buckets resolves, and the number of levels.
LEVEL_BITS, LEVELS = 12, 5
_NO_SOURCE = "is_null"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most_repeats: float) -> DataFrame:
    """``target`` of each row of ``sizes`` (``source, is_null, source_size``), in words.

    Sources by name take the weights in turn and split ``share`` of all words;
    none exceeds ``most_repeats`` times its size, and what it can't take goes to
    the rest by weight.  By the size a source has for each unit of weight, the
    full sources come first, so running sums give the level of all others.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy(_NO_SOURCE, "source")) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    by_need = Window.orderBy(F.col("cap") / F.col("weight"), _NO_SOURCE, "source")
    everything = Window.partitionBy(F.lit(0))
    budget = F.lit(float(share)) * F.sum("source_size").over(everything)
    caps_before = F.coalesce(F.sum("cap").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights_left = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    split = (
        sizes.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(float(most_repeats)))
        .withColumn("budget", budget)
        .withColumn("full", F.col("cap") * weights_left <= F.col("weight") * (F.col("budget") - caps_before))
    )
    taken = F.coalesce(F.sum(F.when(F.col("full"), F.col("cap"))).over(everything), F.lit(0.0))
    open_weights = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("cap")).otherwise((F.col("budget") - taken) * F.col("weight") / open_weights)
    return split.select("source", _NO_SOURCE, "source_size", target.alias("target"))


def _refined(sized: DataFrame, budgets: DataFrame, level: int) -> DataFrame:
    """Split the bucket in which each source's budget ends, and find the finer bucket in which it ends."""
    below = LEVEL_BITS * (LEVELS - level)
    rows, ends = sized.alias("rows"), budgets.alias("ends")
    inside = F.shiftrightunsigned("place", below + LEVEL_BITS) == F.col("prefix")
    histogram = (
        rows.join(ends, F.col("rows.source").eqNullSafe(F.col("ends.source")) & inside)
        .groupBy("ends.source", "rest", F.shiftrightunsigned("place", below).alias("bucket"))
        .agg(F.sum("size").alias("words"))
    )
    running = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
    found = (
        histogram.withColumn("reached", running)
        .where(F.col("reached") > F.col("rest"))
        .groupBy("source")
        .agg(F.min("bucket").alias("bucket"), F.min_by("words", "bucket").alias("words"), F.min("reached").alias("reached"))
        .alias("found")
    )
    none = F.col("bucket").isNull()  # the budget takes all of the outer bucket
    refined = ends.join(found, F.col("ends.source").eqNullSafe(F.col("found.source")), "left").select(
        "ends.source",
        "source_size",
        "target",
        "rounds",
        F.when(none, 0).otherwise(F.col("rest") - F.col("reached") + F.col("words")).cast("long").alias("rest"),
        F.when(none, F.shiftleft(F.col("prefix") + 1, LEVEL_BITS)).otherwise(F.col("bucket")).alias("prefix"),
        F.coalesce("words", F.lit(0)).cast("long").alias("bucket_size"),
    )
    return stored(refined, "source-budgets")


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most_repeats: float = 2) -> DataFrame:
    """``doc_id, source, size, source_size, target, taken`` for every row of ``docs`` (``doc_id, text, source``).

    ``taken`` counts the words that the mix takes of a document, repeats
    included.  All documents of a source repeat equally often; a last, partial
    round takes those below the threshold whole and ends inside one document.
    """
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - LEVEL_BITS * LEVELS)
    size = word_count(F.col("text"))
    sized = stored(docs.select("doc_id", "source", size.alias("size"), place.alias("place")), "document-sizes")
    totals = sized.groupBy("source", F.col("source").isNull().alias(_NO_SOURCE)).agg(F.sum("size").alias("source_size"))
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    budgets = stored(
        source_targets(totals, weights, share, most_repeats)
        .withColumn("rounds", rounds)
        .withColumn("rest", F.round("target").cast("long") - F.col("rounds") * F.col("source_size"))
        .select("source", "source_size", "target", "rounds", "rest", F.lit(0).cast("long").alias("prefix"), F.lit(0).cast("long").alias("bucket_size")),
        "source-budgets",
    )
    for level in range(1, LEVELS + 1):
        budgets = _refined(sized, budgets, level)
    part = F.round(F.col("size") * (F.col("rest") / F.col("bucket_size"))).cast("long")
    last_round = F.when(F.col("place") < F.col("prefix"), F.col("size")).when((F.col("place") == F.col("prefix")) & (F.col("rest") > 0), part)
    return sized.alias("rows").join(budgets.alias("ends"), F.col("rows.source").eqNullSafe(F.col("ends.source"))).select(
        "doc_id",
        "rows.source",
        "size",
        "source_size",
        "target",
        (F.col("rounds") * F.col("size") + F.coalesce(last_round, F.lit(0))).alias("taken"),
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it takes it, with their columns.

    Documents stay whole: the one inside which a source's budget ends counts as taken.
    """
    copies = mix(docs, **options).where("taken > 0").groupBy("doc_id").agg(F.max(F.ceil(F.col("taken") / F.col("size"))).cast("int").alias("copies"))
    rows = docs.select(F.struct("*").alias("row"))
    taken = rows.join(copies, rows["row.doc_id"].eqNullSafe(copies["doc_id"])).where(word_count(F.col("row.text")) > 0)
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
