"""Groups of near copies: documents linked by a Jaccard similarity of their five-word shingles.

Signatures (see ``shingles``) bring together all pairs that can be similar
enough, and the exact sets of a pair decide.  Not every pair is compared, only as
many as the groups need: each document first meets the one that heads most of
its signatures.  Documents found to be linked form components, and afterwards
only pairs that share a signature across components are compared, all of them,
first by small sketches that rule out most before they become rows.

Documents with equal sets are joined before, and count as one.  Null and empty
texts have no shingles and are linked with nothing.  Rows that share an id are one
document, rows without an id are groups of their own, other columns don't
matter, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.components import components
from clickpulse.llm.shingles import shingle_sets, signatures
from clickpulse.llm.store import stored
from clickpulse.llm.words import mixed, slices

SKETCH_BITS = 2048
#: Documents of one signature that are compared with each other, or with as many more, in one task.
BLOCK = 4096
#: Shingles in this part of all texts say little about likeness.
COMMON_SHARE = 0.0005


def _set_hashes(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(values + np.uint64(1)), dtype=np.uint64)])
    return mixed(sums[first[1:]] - sums[first[:-1]]).view(np.int64)


def _sets(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, head`` of each row; ``head`` is the smallest id with an equal set."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                values, first = shingle_sets(part["text"])
                columns = [part["doc_id"], pa.array(np.diff(first)), pa.array(_set_hashes(values, first))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "content"])

    sets = stored(docs.mapInArrow(measure, "doc_id long, n_shingles long, content long"), "shingle-sets")
    heads = sets.where("n_shingles > 0").groupBy("content", "n_shingles").agg(F.min("doc_id").alias("head"))
    joined = sets.join(heads, ["content", "n_shingles"], "left")
    return stored(joined.select("doc_id", "n_shingles", F.coalesce("head", "doc_id").alias("head")), "shingle-sets")


def _common_shingles(docs: DataFrame, share: float) -> np.ndarray:
    """The shingles that about ``share`` of all texts or more have, in order.

    Tasks report what is frequent among their own texts, so few counts are
    shuffled.  A text of ``n`` shingles adds at most ``n`` to the counts, which bounds the
    list by twice the mean size of a set over ``share``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, texts = np.unique(np.concatenate([np.empty(0, np.uint64), *(shingle_sets(part["text"])[0] for part in slices(batch))]), return_counts=True)
            frequent = texts >= max(4, share * batch.num_rows)
            yield pa.RecordBatch.from_arrays([pa.array(values[frequent].view(np.int64)), pa.array(texts[frequent])], ["shingle", "texts"])

    least = max(8, share * docs.count() / 2)
    found = docs.select("text").mapInArrow(count, "shingle long, texts long").groupBy("shingle").agg(F.sum("texts").alias("texts"))
    return np.sort(found.where(F.col("texts") >= least).select("shingle").toArrow()["shingle"].to_numpy().view(np.uint64))


def _members(docs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``signature, id, size``: the signatures that several different sets have, and one document for each set."""
    common = docs.sparkSession.sparkContext.broadcast(_common_shingles(docs, COMMON_SHARE))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[int] = set()  # equal sets in one batch sign once
            for part in slices(batch):
                values, first = shingle_sets(part["text"])
                hashes = _set_hashes(values, first).tolist()
                new = np.array([not (h in seen or seen.add(h)) for h in hashes], bool)
                signs, owners = signatures(values[np.repeat(new, np.diff(first))], np.concatenate([[0], np.cumsum(np.diff(first) * new)]), percent, common.value)
                yield pa.RecordBatch.from_arrays([pa.array(signs.view(np.int64)), part["doc_id"].take(pa.array(owners))], ["signature", "doc_id"])

    shared = docs.mapInArrow(sign, "signature long, doc_id long").withColumn("owners", F.count(F.lit(1)).over(Window.partitionBy("signature")))
    heads = sets.select("doc_id", F.col("head").alias("id"), F.col("n_shingles").alias("size"))
    return stored(shared.where("owners > 1").join(heads, "doc_id").select("signature", "id", "size").distinct(), "signatures")


def _sketched(texts: DataFrame) -> DataFrame:
    """``texts`` (``id, text``) with a ``sketch``: for each of many buckets, whether an odd number of shingles falls in it.

    Each element that only one of two sets has turns one bit, so two sketches
    never differ in more bits than the sets do in elements.
    """

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                values, first = shingle_sets(part["text"])
                cell = np.repeat(np.arange(part.num_rows), np.diff(first)) * SKETCH_BITS + (values >> np.uint64(9)).astype(np.int64) % SKETCH_BITS
                odd = np.packbits(np.bincount(cell, minlength=part.num_rows * SKETCH_BITS).reshape(-1, SKETCH_BITS) & 1, axis=1)
                yield pa.RecordBatch.from_arrays([part["id"], part["text"], pa.array([row.tobytes() for row in odd], pa.binary())], ["id", "text", "sketch"])

    return texts.mapInArrow(draw, "id long, text string, sketch binary")


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, sorted by ``meeting``, cut only between different ones."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        meetings = batch["meeting"].to_numpy()
        last = int(np.searchsorted(meetings, meetings[-1])) if len(meetings) else 0
        if last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)]).combine_chunks().to_batches()[0]
            held = []
        held.append(batch.slice(last))
    if sum(batch.num_rows for batch in held):
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _possible(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of ``members`` (``signature, id, size, component, blocks``) that may link two components.

    Pairs with a signature in common are compared where they meet, and only those
    whose sketches don't rule out that they are similar enough become rows.  The
    members of a frequent signature are dealt into ``blocks``, and each two blocks meet in a
    task, so no task holds more than two.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_groups(batches):
            meetings, ids, sizes, component, block, alone = (batch[c].to_numpy(zero_copy_only=False) for c in ("meeting", "id", "size", "component", "block", "alone"))
            sketches = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint64).reshape(-1, SKETCH_BITS // 64)
            ends, left, step = np.searchsorted(meetings, meetings, side="right"), np.arange(batch.num_rows), 1
            while len(left := left[left + step < ends[left]]):  # each row meets the one that is ``step`` further on
                right = left + step
                new = (component[left] != component[right]) & (alone[left] | (block[left] != block[right]))
                new &= np.minimum(sizes[left], sizes[right]) * 100 >= np.maximum(sizes[left], sizes[right]) * percent
                a, b = left[new], right[new]
                differ = np.bitwise_count(sketches[a] ^ sketches[b]).sum(axis=1, dtype=np.int64)
                possible = differ * (100 + percent) <= (sizes[a] + sizes[b]) * (100 - percent)
                a, b = ids[a[possible]], ids[b[possible]]
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
                step += 1

    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    placed = members.join(texts.select("id", "sketch"), "id").select("*", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    meeting = F.xxhash64("signature", F.least("block", "other"), F.greatest("block", "other"))
    dealt = placed.select(meeting.alias("meeting"), "id", "size", "component", "block", (F.col("block") == F.col("other")).alias("alone"), "sketch")
    return dealt.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(compare, "a long, b long").distinct()


def _linked(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a, b``) whose sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_a"):
                (left, left_first), (right, right_first) = shingle_sets(part["text_a"]), shingle_sets(part["text_b"])
                row = lambda first: np.repeat(np.arange(part.num_rows, dtype=np.uint64), np.diff(first))
                keys = np.concatenate([mixed(values + mixed(row(first))) for values, first in ((left, left_first), (right, right_first))])
                owners = np.concatenate([row(left_first), row(right_first)]).astype(np.int64)
                order = np.argsort(keys, kind="stable")
                common = np.bincount(owners[order[1:]][keys[order[1:]] == keys[order[:-1]]], minlength=part.num_rows)
                union = np.diff(left_first) + np.diff(right_first) - common
                similar = pa.array(100 * common >= percent * union)
                yield pa.RecordBatch.from_arrays([part["a"].filter(similar), part["b"].filter(similar)], ["a", "b"])

    with_a = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    with_both = with_a.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return stored(with_both.mapInArrow(compare, "a long, b long"), "similar-pairs")


def near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``docs`` (``doc_id, text``).

    Two documents are linked if their sets have ``percent`` of their union in
    common; ``component_id`` is the smallest id that links lead to.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    known = docs.where("doc_id IS NOT NULL")
    sets = _sets(docs)
    members = _members(known, sets.where("doc_id IS NOT NULL").distinct(), percent)
    wanted = members.select(F.col("id").alias("doc_id")).distinct()
    similar = known.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "id")
    texts = stored(_sketched(similar), "similar-texts")
    alike = lambda a, b: (F.col(a) * 100 >= F.col(b) * percent) & (F.col(b) * 100 >= F.col(a) * percent)

    of_signature = Window.partitionBy("signature")
    first = members.withColumn("top", F.min(F.struct("id", "size")).over(of_signature)).where((F.col("top.id") < F.col("id")) & alike("size", "top.size"))
    shared = first.groupBy("id", F.col("top.id").alias("a")).agg(F.count(F.lit(1)).alias("signatures"))
    links = _linked(shared.groupBy(F.col("id").alias("b")).agg(F.max_by("a", "signatures").alias("a")), texts, percent)

    found = components(links)
    labelled = members.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    spans = labelled.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    open_ones = labelled.join(spans.where("low <> high").select("signature", "blocks"), "signature")
    more = _linked(_possible(open_ones, texts, percent), texts, percent)

    found = components(links.unionByName(more)).withColumnRenamed("id", "head")
    return sets.join(found, "head", "left").select("doc_id", "n_shingles", F.coalesce("component", "head").alias("component_id"))


def one_of_each(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` without the documents that have a near copy with a smaller id in their group, all columns kept."""
    dropped = near_copies(docs, percent).where("doc_id <> component_id").select(F.col("doc_id").alias("dropped_id")).distinct()
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(dropped, F.col("row.doc_id") == F.col("dropped_id"), "left_anti").select("row.*")
