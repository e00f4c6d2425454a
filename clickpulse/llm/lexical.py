"""Ranked search of all documents for the terms of many items, by pipelined term partitioning.

Every term has one owner, by weight: the first owner holds the rarest terms, the last
the commonest.  Items travel in bundles, one for each block of documents.  A
bundle carries a sparse accumulator (document and score so far) for each of its
items, visits the owners in turn, and every owner adds what its terms contribute in
that block.  Before it moves on, a bundle drops the documents that can't reach its
best ``count`` any more even with the most that the remaining terms give, so the
result is exact.  The best of all blocks are then ranked for each item.

Scores are whole numbers.  Terms are runs of ASCII letters, digits and characters
beyond ASCII, with A-Z in lower case, compared by 64-bit hashes.  Null texts have no
terms.  Rows of items with equal ids are one item with the terms of all of them; a
null id is an id like any other.  Each row of documents counts in the statistics; rows
that share an id are found as one document with the sum of their scores, and rows
without one are never found.  Other columns never matter, and an empty table gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.recode import LOWER, recoded
from clickpulse.llm.store import stored
from clickpulse.llm.words import slices, split_words, word_hashes

#: The least weight of the terms of each owner; a weight of 3000 is a term in about 5% of all documents.
OWNERS = (3000, 1500, 500, 0)
BLOCK_DOCUMENTS, BUNDLE_ITEMS = 8192, 256
#: Up to this number of terms (8 bytes each), tasks leave out what no item asks for; beyond it, the join does.
SHARED_TERMS = 4_000_000

_TERMS = LOWER.copy()  # ASCII characters other than letters and digits become blanks
_TERMS[[c for c in range(128) if not chr(c).isalnum()]] = 0x20

#: One item in one block: what it still asks for (term, its owner, the most it can give), and the documents found so far.
BUNDLE = "bundle long, block long, item long, terms array<long>, owners array<long>, most array<long>, docs array<long>, scores array<long>"


def postings(texts: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
    """``id, term, times, length``: how often each text (``id, text``) holds each term, and its number of terms.

    One more row for each text that has any terms has a null term.  Only the ``wanted``
    terms (sorted hashes) are listed, if given.
    """
    shared = texts.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, known = split_words(recoded(part["text"], _TERMS)), shared.value
                hashes, rows = word_hashes(words), words.rows
                if known is not None:
                    at = np.searchsorted(known, hashes)
                    held = np.flatnonzero(known[np.minimum(at, len(known) - 1)] == hashes) if len(known) else np.empty(0, np.int64)
                    hashes, rows = hashes[held], rows[held]
                order = np.lexsort((hashes, rows))
                hashes, rows = hashes[order], rows[order]
                first = np.flatnonzero(np.concatenate([[True], (np.diff(hashes) != 0) | (np.diff(rows) != 0)])[: len(hashes)])
                filled = np.flatnonzero(words.counts)
                row, lengths = np.concatenate([rows[first], filled]), words.counts
                times = np.concatenate([np.diff(first, append=len(hashes)), lengths[filled]])
                term = pa.array(np.concatenate([hashes[first].astype(np.int64), np.zeros(len(filled), np.int64)]), mask=np.arange(len(row)) >= len(first))
                yield pa.RecordBatch.from_arrays([part["id"].take(pa.array(row)), term, pa.array(times), pa.array(lengths[row])], ["id", "term", "times", "length"])

    return texts.select(F.col("id").cast("long"), F.col("text").cast("string")).mapInArrow(count, "id long, term long, times long, length long")


def _lists(column: pa.ChunkedArray) -> list[np.ndarray]:
    column = column.combine_chunks()
    return np.split(column.flatten().to_numpy(), np.cumsum(column.value_lengths().to_numpy())[:-1])


def visit(bundle: pa.Table, held: pa.Table, owner: int, count: int) -> pa.Table:
    """Add what an owner's postings in one block (``term, doc, gain``) give to each item of a bundle.

    Only the documents that may still be among the item's best ``count`` stay.
    """
    if not bundle.num_rows:
        return bundle
    order = np.argsort(held["term"].to_numpy(), kind="stable")
    known, docs, gains = (held[c].to_numpy()[order] for c in ("term", "doc", "gain"))
    out = {name: [] for name in ("terms", "owners", "most", "docs", "scores")}
    for terms, owners, most, found, scores in zip(*(_lists(bundle[name]) for name in out)):
        asked, later = terms[owners == owner], owners > owner
        runs = list(map(slice, np.searchsorted(known, asked), np.searchsorted(known, asked, "right")))
        found, place = np.unique(np.concatenate([found, *(docs[r] for r in runs)]), return_inverse=True)
        added = np.concatenate([scores, *(gains[r] for r in runs)])
        scores = np.zeros(len(found), np.int64)
        np.add.at(scores, place, added)
        best = np.lexsort((found, -scores))
        if len(best) > count:
            best = best[scores[best] + most[later].sum() >= scores[best[count - 1]]] if later.any() else best[:count]
        for name, values in zip(out, (terms[later], owners[later], most[later], found[best], scores[best])):
            out[name].append(values)
    lists = {}
    for name, values in out.items():
        edges = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
        lists[name] = pa.ListArray.from_arrays(pa.array(edges), pa.array(np.concatenate(values).astype(np.int64)))
    return pa.table({name: bundle[name] for name in ("bundle", "block", "item")} | lists)


def search(docs: DataFrame, items: DataFrame, count: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``count`` documents (``doc_id, text``) that score highest for each item (``item_id, text``).

    A term that stands in few documents weighs more, and counts for more the more
    often it stands in a document and the shorter that is.  Ties go to the smaller
    ``doc_id``; scores are above 0.
    """
    spark = docs.sparkSession
    asked = stored(postings(items.select(F.col("item_id").alias("id"), "text")).where("term IS NOT NULL").select("id", "term").distinct(), "asked-terms")
    terms, wanted = asked.select("term").distinct(), None
    if terms.count() <= SHARED_TERMS:
        wanted = np.sort(terms.toArrow()["term"].to_numpy().astype(np.uint64))
    held = stored(postings(docs.select(F.col("doc_id").alias("id"), "text"), wanted), "postings")
    texts, words = held.where("term IS NULL").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    if not texts:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")

    blocks, bundles = -(-texts // BLOCK_DOCUMENTS), -(-asked.select("id").distinct().count() // BUNDLE_ITEMS) or 1
    dealt = lambda name, number: F.pmod(F.xxhash64(name), F.lit(number))
    share = F.expr(f"(1000000000L * times) div (1000L * times + 8L * (10L + (90L * length * {texts}L) div {words}L))")
    listed = held.where("term IS NOT NULL").withColumn("share", share)
    # One row for each term that any item asks for: its weight, its owner, the most it gives, and the bundles that ask.
    weight = F.floor(1000 * F.log(F.lit(float(2 * texts + 2)) / (2 * F.col("texts") + 1)))
    owner = F.size(F.filter(F.array(*map(F.lit, OWNERS[:-1])), lambda least: least > F.col("weight"))).cast("long")
    askers = asked.groupBy("term").agg(F.collect_set(dealt("id", bundles)).alias("bundles"))
    known = listed.groupBy("term").agg(F.count("*").alias("texts"), F.max("share").alias("share")).join(askers, "term")
    known = known.withColumn("weight", weight).select("term", "weight", owner.alias("owner"), (F.col("weight") * F.col("share")).alias("most"), "bundles")
    known = stored(known, "term-weights")

    gains = listed.where("id IS NOT NULL").join(known, "term").where("weight > 0")
    gains = gains.select(F.explode("bundles").alias("bundle"), dealt("id", blocks).alias("block"), "owner", "term", F.col("id").alias("doc"), (F.col("weight") * F.col("share")).alias("gain"))
    wishes = asked.join(known, "term").groupBy("id").agg(*(F.collect_list(F.col(c)).alias(c) for c in ("term", "owner", "most")))
    none = F.array().cast("array<long>")
    travelling = wishes.select(
        dealt("id", bundles).alias("bundle"), F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block"),
        F.col("id").alias("item"), F.col("term").alias("terms"), F.col("owner").alias("owners"), "most", none.alias("docs"), none.alias("scores"),
    )
    keys = ("bundle", "block")
    visit_to = lambda number: lambda bundle, postings: visit(bundle, postings, number, count)
    for number in range(len(OWNERS)):
        own = gains.where(F.col("owner") == number).select(*keys, "term", "doc", "gain")
        travelling = travelling.groupBy(*keys).cogroup(own.groupBy(*keys)).applyInArrow(visit_to(number), BUNDLE)
    found = travelling.select(F.col("item").alias("item_id"), F.explode(F.arrays_zip("docs", "scores")).alias("found"))
    found = found.select("item_id", F.col("found.docs").alias("doc_id"), F.col("found.scores").alias("score")).where("score > 0")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("item_id", "rank", "doc_id", "score")
