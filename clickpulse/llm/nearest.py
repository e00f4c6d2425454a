"""Nearest vectors by multi-index hashing of learned binary codes.

A rotation learned on a bounded sample turns each vector into a 64-bit code whose
Hamming distances follow the distances of the vectors.  A code is split into
four parts, each with its own index.  Two codes within a radius must agree in
one part up to a quarter of it, so probing every part that closely finds every
code within the radius; these are then ranked by their exact distances.  The
radius is learned as well: within it lie ``coverage`` of the true neighbours in
the sample, which lie further apart there than in the full table.

All vectors are indexed, in blocks of bounded size, and every block of queries
meets every block of vectors.  Vectors that are null, zero, or hold null or
non-finite components take no part; the others are compared with those of their own
length, each length with its own codes.  Repeated rows count once.  An empty table gives an empty
result, and other columns don't matter.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.store import stored

BITS, PARTS = 64, 4
PART_BITS = BITS // PARTS
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 4096
FOUND = "query_id long, vec_id long, score double"


@dataclass
class Coder:
    """Turns vectors into codes; ``radius`` is the Hamming distance within which neighbours are looked for."""

    centre: np.ndarray
    directions: np.ndarray
    radius: int

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """One row of ``PARTS`` numbers for each vector."""
        bits = ((vectors - self.centre) @ self.directions > 0).reshape(len(vectors), PARTS, PART_BITS)
        return np.packbits(bits, axis=2).view(">u2")[:, :, 0].astype(np.uint16)


def learn(sample: np.ndarray, neighbours: int, coverage: float, seed: int = 7) -> Coder:
    """Learn principal directions, rotate them so that signs lose the least, and choose the radius."""
    random = np.random.default_rng(seed)
    centre = sample.mean(axis=0)
    shifted = sample - centre
    _, vectors = np.linalg.eigh(shifted.T @ shifted)
    width = sample.shape[1]
    directions = np.empty((width, 0))
    while directions.shape[1] < BITS:  # short vectors get several rotations
        basis = vectors[:, ::-1][:, : min(BITS - directions.shape[1], width)]
        turned = shifted @ basis
        rotation = np.linalg.qr(random.normal(size=(basis.shape[1],) * 2))[0]
        for _ in range(30):
            left, _, right = np.linalg.svd(np.where(turned @ rotation > 0, 1.0, -1.0).T @ turned)
            rotation = (left @ right).T
        directions = np.hstack([directions, basis @ rotation])
    coder = Coder(centre, directions, BITS)
    codes = coder.codes(sample)
    far = []
    for i in random.permutation(len(sample))[:300]:
        distances = ((sample - sample[i]) ** 2).sum(axis=1)
        distances[i] = np.inf
        near = np.argsort(distances)[: min(neighbours, len(sample) - 1)]
        far += np.bitwise_count(codes[near] ^ codes[i]).sum(axis=1).tolist()
    coder.radius = int(np.quantile(far, coverage, method="higher")) if far else BITS
    return coder


class BlockIndex:
    """The vectors of one block, listed by each part of their codes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, coder: Coder):
        self.ids, self.vectors, self.coder = ids, vectors, coder
        self.codes = coder.codes(vectors)
        self.parts = []
        for part in self.codes.T:
            order = np.argsort(part, kind="stable")
            values, first = np.unique(part[order], return_index=True)
            self.parts.append((order, values, first, np.diff(first, append=len(order))))

    def within_radius(self, code: np.ndarray) -> np.ndarray:
        """The places of all vectors whose codes lie within the radius of ``code``."""
        near = np.zeros(len(self.ids), bool)
        for own, (order, values, first, counts) in zip(code, self.parts):
            hits = np.bitwise_count(values ^ own) <= self.coder.radius // PARTS
            near[order[np.repeat(hits, counts)]] = True
        places = np.flatnonzero(near)
        return places[np.bitwise_count(self.codes[places] ^ code).sum(axis=1) <= self.coder.radius]

    def nearest(self, query_id: int, query: np.ndarray, code: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``count`` nearest vectors found, the query's own id left out."""
        places = self.within_radius(code)
        if len(places) <= count:  # too few within the radius: the rest of the block decides
            places = np.arange(len(self.ids))
        places = places[self.ids[places] != query_id]
        distances = np.sqrt(((self.vectors[places] - query) ** 2).sum(axis=1))
        best = np.lexsort((self.ids[places], distances))[:count]
        return self.ids[places[best]], distances[best]


def _usable(vector: Column) -> Column:
    sound = F.forall(vector, lambda x: F.coalesce((x == x) & (F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    return vector.isNotNull() & sound & F.exists(vector, lambda x: x != 0)


def _matrix(table: pa.Table) -> np.ndarray:
    return table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)


def nearest(vectors: DataFrame, is_query: Column, count: int = 10, sample_rows: int = 10_000, coverage: float = 0.98) -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest rows of ``vectors`` (``vec_id, embedding``) to each that ``is_query`` picks.

    ``score`` is the Euclidean distance; ties go to the smaller id.  The codes
    are learned on at most ``sample_rows`` rows, those whose ids hash lowest.
    """
    spark = vectors.sparkSession
    usable = vectors.where(_usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    rows = usable.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), is_query.alias("asks")).distinct()
    rows = stored(rows.withColumn("width", F.size("embedding")), "vectors")
    widths = [r["width"] for r in rows.select("width").distinct().orderBy("width").collect()]
    found = [_found(rows.where(F.col("width") == width).drop("width"), count, sample_rows, coverage) for width in widths]
    every = reduce(DataFrame.unionByName, found, spark.createDataFrame([], FOUND))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return every.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def _found(rows: DataFrame, count: int, sample_rows: int, coverage: float) -> DataFrame:
    """``query_id, vec_id, score``: the nearest vectors that each block holds, of ``rows`` (``vec_id, embedding, asks``) of one length."""
    spark = rows.sparkSession
    coder = learn(_matrix(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("embedding").toArrow()), count, coverage)
    shared = spark.sparkContext.broadcast(coder)
    asked = rows.where("asks")
    blocks, query_blocks = (-(-rows.count() // BLOCK_VECTORS), -(-asked.count() // BLOCK_QUERIES) or 1)

    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        out = []
        if queries.num_rows and block.num_rows:
            index, asked_for = BlockIndex(block["vec_id"].to_numpy(), _matrix(block), shared.value), _matrix(queries)
            for query_id, query, code in zip(queries["vec_id"].to_pylist(), asked_for, shared.value.codes(asked_for)):
                ids, distances = index.nearest(query_id, query, code, count)
                out.append((np.full(len(ids), query_id), ids, distances))
        columns = [np.concatenate(x) for x in zip(*out)] if out else [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    # Each side is dealt into blocks and sent to all blocks of the other.
    place = lambda number: F.pmod(F.xxhash64("vec_id"), F.lit(number)).cast("int")
    every = lambda number: F.explode(F.sequence(F.lit(0), F.lit(number - 1)))
    questions = asked.select("vec_id", "embedding", place(query_blocks).alias("query_block"), every(blocks).alias("block"))
    answers = rows.select("vec_id", "embedding", place(blocks).alias("block"), every(query_blocks).alias("query_block"))
    keys = ("query_block", "block")
    return questions.groupBy(*keys).cogroup(answers.groupBy(*keys)).applyInArrow(search, FOUND)
