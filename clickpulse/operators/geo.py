"""Address-range dimension and the address-to-region lookup.

The dimension is a set of disjoint, inclusive ``[lo, hi]`` address intervals
with one region each.  Overlapping source ranges are resolved so that every
address belongs to the widest range that holds it (ties to the lowest name).

Range lookups are turned into equi-joins on the /16 bucket of the address
with a ``between`` residual: Spark has no interval join, and a bare range
predicate would plan a nested loop.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.ipv4 import BUCKET_BITS, bucket_of, ipv4_to_number
from clickpulse.session import ensure_context_checkpoint_dir
from clickpulse.sources.folders import stored

UNKNOWN_REGION = "未知"  # label of an address with no known region

_BUCKET_SPAN = 1 << BUCKET_BITS

# Largest bucketed dimension that is broadcast; beyond it the lookup falls back
# to a shuffled equi-join on the bucket.  Runs are disjoint, so the bucketed
# dimension has at most (number of runs + 65,536) rows.
BROADCAST_MAX_ROWS = 2_000_000


def usable_ranges(ip_ranges: DataFrame, region_codes: DataFrame) -> DataFrame:
    """``lo, hi, region`` of every range with two valid bounds, ``lo <= hi`` and a named code.

    A code with several names takes the lowest name in code-point order.
    """
    names = region_codes.groupBy("code").agg(F.min("region").alias("region"))
    bounds = ip_ranges.select(
        ipv4_to_number(F.col("ip_start")).alias("lo"),
        ipv4_to_number(F.col("ip_end")).alias("hi"),
        "code",
    ).where(F.col("lo").isNotNull() & F.col("hi").isNotNull() & (F.col("lo") <= F.col("hi")))
    return bounds.join(names, "code", "inner").select("lo", "hi", "region")


def _split_by_bucket(ranges: DataFrame, *keep: str) -> DataFrame:
    """One row per (range, /16 bucket it touches), clipped to the bucket."""
    exploded = ranges.select(
        F.explode(F.sequence(bucket_of(F.col("lo")), bucket_of(F.col("hi")))).alias("b"),
        "lo",
        "hi",
        *keep,
    )
    start = F.shiftleft(F.col("b"), BUCKET_BITS)
    return exploded.select(
        "b",
        F.greatest(F.col("lo"), start).alias("piece_lo"),
        F.least(F.col("hi"), start + F.lit(_BUCKET_SPAN - 1)).alias("piece_hi"),
        *keep,
    )


def _merge_adjacent(runs: DataFrame, window: Window) -> DataFrame:
    """Gaps and islands: merge rows ``(lo, hi, region)`` that touch and share a region."""
    prev_hi = F.lag("hi").over(window)
    prev_region = F.lag("region").over(window)
    starts = F.when(prev_hi.isNull() | (prev_hi + 1 != F.col("lo")) | (prev_region != F.col("region")), 1).otherwise(0)
    marked = runs.withColumn("_start", starts)
    island = marked.withColumn("_run", F.sum("_start").over(window.rowsBetween(Window.unboundedPreceding, 0)))
    return island


def cidr_blocks(ranges: DataFrame, *keep: str) -> DataFrame:
    """One row per aligned block (CIDR prefix) of each range: ``len, prefix`` plus the ``keep`` columns.

    The blocks exactly tile the range: at each prefix length ``len`` they are
    the blocks of size 2^(32-len) lying fully inside the range whose parent
    block does not, so there are at most two per length.  Every address of
    a range lies in exactly one of its blocks, and the block holding address
    ``a`` at length ``len`` has ``prefix = a >> (32 - len)``.
    """
    levels = ranges.select(F.explode(F.sequence(F.lit(0), F.lit(32))).alias("len"), "lo", "hi", *keep)
    # First and last block fully inside the range at this length, and at the parent length.
    first = F.expr("shiftright(lo + shiftleft(1L, 32 - len) - 1, 32 - len)")
    last = F.expr("shiftright(hi + 1, 32 - len) - 1")
    parent_first = F.expr("shiftright(lo + shiftleft(1L, 33 - len) - 1, 33 - len)")
    parent_last = F.expr("shiftright(hi + 1, 33 - len) - 1")
    no_parent = (F.col("len") == 0) | (parent_first > parent_last)
    empty = F.array().cast("array<bigint>")
    kept = (
        F.when(first > last, empty)
        .when(no_parent, F.sequence(first, last))
        .otherwise(
            F.concat(
                F.when(first < 2 * parent_first, F.array(first)).otherwise(empty),
                F.when(last > 2 * parent_last + 1, F.array(last)).otherwise(empty),
            )
        )
    )
    return levels.select("len", F.explode(kept).alias("prefix"), *keep)


def _elementary_segments(ranges: DataFrame) -> DataFrame:
    """``b, lo, hi``: the pieces between consecutive range borders, cut at /16 bucket borders.

    Borders are gathered per bucket; a bucket spans 65,536 addresses, so its
    sorted border list has at most 65,537 entries whatever the input size.
    """
    pieces = _split_by_bucket(ranges)
    borders = pieces.select("b", F.col("piece_lo").alias("p")).unionByName(
        pieces.select("b", (F.col("piece_hi") + 1).alias("p"))
    )
    per_bucket = borders.groupBy("b").agg(F.array_sort(F.collect_set("p")).alias("ps"))
    pairs = F.expr("transform(sequence(1, size(ps) - 1), i -> named_struct('lo', ps[i - 1], 'hi', ps[i] - 1))")
    return per_bucket.select("b", F.explode(pairs).alias("s")).select("b", "s.lo", "s.hi")


def build_ip_dim(ip_ranges: DataFrame, region_codes: DataFrame) -> DataFrame:
    """Disjoint intervals ``lo, hi, region``; runs of one region never touch or overlap.

    1. Range borders, cut at /16 bucket borders, split each bucket into
       elementary segments (no range starts or ends inside a segment).
    2. Each segment finds the ranges covering it by an exact equi-join: the
       segment's start, at each prefix length, against the ranges' aligned
       blocks.  The join emits one row per covering range, so its size grows
       with the nesting depth only, however densely ranges crowd one bucket.
    3. Each segment takes the widest covering range (ties to the lowest name).
    4. Touching segments of one region are merged inside each bucket, then the
       few runs touching a bucket border (at most two per bucket, so at most
       131,072 rows) are merged across buckets.
    """
    # The ranges and the runs feed several branches each, so both are computed once.
    ranges = stored(usable_ranges(ip_ranges, region_codes).withColumn("width", F.col("hi") - F.col("lo")), "ip-ranges")
    blocks = cidr_blocks(ranges, "width", "region")
    lengths = blocks.select("len").distinct()  # at most 33 rows
    segments = _elementary_segments(ranges)
    probes = segments.select("b", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(32))).alias("len")).join(
        F.broadcast(lengths), "len"
    )
    probes = probes.withColumn("prefix", F.expr("shiftright(lo, 32 - len)"))
    covering = probes.join(blocks, ["len", "prefix"], "inner").select("b", "lo", "hi", (-F.col("width")).alias("neg_width"), "region")
    winners = covering.groupBy("b", "lo", "hi").agg(F.min(F.struct("neg_width", "region"))["region"].alias("region"))

    in_bucket = _merge_adjacent(winners, Window.partitionBy("b").orderBy("lo"))
    local_runs = in_bucket.groupBy("b", "_run").agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.first("region").alias("region")
    )
    local_runs = stored(local_runs, "ip-runs")
    bucket_start = F.shiftleft(F.col("b"), BUCKET_BITS)
    touches_edge = (F.col("lo") == bucket_start) | (F.col("hi") == bucket_start + F.lit(_BUCKET_SPAN - 1))
    interior = local_runs.where(~touches_edge).select("lo", "hi", "region")
    edge = local_runs.where(touches_edge).select("lo", "hi", "region")
    across = _merge_adjacent(edge, Window.orderBy("lo"))
    merged_edge = across.groupBy("_run").agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.first("region").alias("region")
    ).select("lo", "hi", "region")
    return interior.unionByName(merged_edge)


def bucketed_dim(ip_dim: DataFrame) -> DataFrame:
    """The dimension with one row per (interval, /16 bucket it touches): ``b, lo, hi, region``."""
    return ip_dim.select(
        F.explode(F.sequence(bucket_of(F.col("lo")), bucket_of(F.col("hi")))).alias("b"),
        "lo",
        "hi",
        "region",
    )


@dataclass(frozen=True)
class AddressLookup:
    """A dimension prepared for lookups: written once, bucketed by /16, sized.

    ``table`` holds ``_dim_b, _dim_lo, _dim_hi, _dim_region`` read back from
    the checkpoint folder, so using it never rebuilds the dimension (a
    streaming job would otherwise rebuild it in every micro-batch).
    ``broadcast`` says whether its row count is within the broadcast bound.
    """

    table: DataFrame
    rows: int
    broadcast: bool


def prepare_lookup(ip_dim: DataFrame, max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> AddressLookup:
    """Bucket the dimension by /16, write it to the checkpoint folder and count it.

    The bucketed dimension is broadcast only when its row count is within
    ``max_broadcast_rows``; otherwise lookups are a shuffled equi-join on the
    bucket, which adaptive execution splits if one address is hot.
    """
    table = bucketed_dim(ip_dim).select(
        F.col("b").alias("_dim_b"), F.col("lo").alias("_dim_lo"), F.col("hi").alias("_dim_hi"), F.col("region").alias("_dim_region")
    )
    ensure_context_checkpoint_dir(table.sparkSession)
    table = table.checkpoint(eager=True)
    rows = table.count()
    return AddressLookup(table, rows, rows <= max_broadcast_rows)


def geolocate(
    df: DataFrame,
    ip_dim: DataFrame | AddressLookup,
    ip_col: str = "ip",
    out_col: str = "region",
    unknown: str = UNKNOWN_REGION,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Add ``out_col``: the region of the address in ``ip_col``, or ``unknown``.

    Exactly one output row per input row: the intervals are disjoint, so at
    most one matches.  Invalid addresses never match.  ``ip_dim`` is a
    dimension (prepared here) or an :class:`AddressLookup` prepared once and
    shared; a broadcast lookup is joined in place without a shuffle, so a
    hot address cannot skew it.
    """
    lookup = ip_dim if isinstance(ip_dim, AddressLookup) else prepare_lookup(ip_dim, max_broadcast_rows)
    dim = F.broadcast(lookup.table) if lookup.broadcast else lookup.table
    keyed = df.withColumn("_ip_n", ipv4_to_number(F.col(ip_col))).withColumn("_ip_b", bucket_of(F.col("_ip_n")))
    joined = keyed.join(
        dim,
        (F.col("_ip_b") == F.col("_dim_b")) & F.col("_ip_n").between(F.col("_dim_lo"), F.col("_dim_hi")),
        "left",
    )
    out = joined.withColumn(out_col, F.coalesce(F.col("_dim_region"), F.lit(unknown)))
    return out.drop("_ip_n", "_ip_b", "_dim_b", "_dim_lo", "_dim_hi", "_dim_region")
