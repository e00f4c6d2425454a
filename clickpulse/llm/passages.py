"""Removal of passages that occur earlier in the corpus: repeats of ``length`` words or more.

A window is ``length`` consecutive words of one document.  Every word covered by
a window that also starts earlier (smaller id, or further up in the same
document) goes.  Repeats are found with suffix trees that are built in parts:

1. The content of each window picks one anchor in it, the group of words with the
   smallest hash.  Equal windows pick equal anchors, so only windows whose anchor
   occurs twice can repeat.  That leaves about one suffix in seven, and of these
   the repeated ones.
2. The suffixes at these anchors are dealt out by their first words and sorted
   in groups.  Where too many share their first words, the prefix is lengthened to
   the whole window, for each window around the anchor on its own, so a stock
   phrase doesn't gather its documents in one task.  The common prefixes of neighbours are the inner nodes
   of a suffix tree; a second order, by the words before the anchor, extends
   the nodes to the left.  Each node that is deep enough on both sides together
   holds the copies of one window, and all but the earliest are repeats.

Copies that one task sees itself are settled there, so a passage that millions
of documents share sends few rows to the task that owns it.

Null and empty texts have no words.  Rows without an id stay as they are and
don't count as earlier copies.  Repeated rows are one document, as are rows that
share an id, which must have the same text.  Other columns don't matter, and an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.store import stored
from clickpulse.llm.words import gram_hashes, mixed, slices, split_words, word_hashes

#: Words of an anchor: the prefix by which suffixes are dealt out.
ANCHOR = 8
#: Suffixes that are sorted at once.
GROUP_SUFFIXES = 100_000
#: Suffixes with the same anchor beyond which they are dealt out by whole windows.
COMMON_ANCHOR = 10_000
#: Common anchors, of 8 bytes each, that are sent to every task; more are joined by shuffling.
BROADCAST_ANCHORS = 1_000_000


@dataclass
class Anchors:
    """Anchors of a slice, with the run of windows that picked each: ``windows`` of them, from word ``start`` on."""

    hashes: np.ndarray
    grams: np.ndarray
    at: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    rows: np.ndarray
    first: np.ndarray


def anchors(texts: pa.Array, length: int) -> Anchors:
    words = split_words(texts)
    hashes, rows = word_hashes(words), words.rows
    if len(hashes) < length:
        none = np.empty(0, np.int64)
        return Anchors(hashes, none.astype(np.uint64), none, none, none, none, words.first)
    grams = gram_hashes(hashes, ANCHOR)
    starts = np.flatnonzero(rows[: len(rows) - length + 1] == rows[length - 1 :])
    picks = np.empty(len(grams), np.int64)
    for at in range(0, len(grams) - (length - ANCHOR), 1 << 18):
        view = np.lib.stride_tricks.sliding_window_view(grams[at : at + (1 << 18) + length - ANCHOR], length - ANCHOR + 1)
        picks[at : at + len(view)] = at + np.arange(len(view)) + view.argmin(axis=1)
    picked = picks[starts]
    new = np.flatnonzero(np.diff(picked, prepend=-1))
    at = picked[new]
    return Anchors(hashes, grams[at], at, starts[new], np.diff(new, append=len(picked)), rows[at], words.first)


def _first_of_each(keys: np.ndarray) -> np.ndarray:
    """For each key, the place of its first occurrence."""
    _, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
    return first[inverse]


def _repeated_anchors(docs: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """``doc_id, places``: the anchors of each document that occur more than once in the corpus; and ``gram`` of the common ones."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = anchors(part["text"], length)
                ids, place = part["doc_id"].to_numpy(zero_copy_only=False), found.at - found.first[found.rows]
                _, first, inverse, times = np.unique(found.grams, return_index=True, return_inverse=True, return_counts=True)
                known, asks = times[inverse] > 1, first[inverse] == np.arange(len(inverse))
                # One row asks for the anchor elsewhere; its copies here are known to repeat and go with their document.
                grams = np.where(asks, found.grams, mixed(ids.astype(np.uint64))[found.rows])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams.view(np.int64)), pa.array(ids[found.rows]), pa.array(place.astype(np.int32)), pa.array(known), pa.array(np.where(asks, times[inverse], 0))],
                    ["gram", "doc_id", "place", "known", "copies"],
                )

    found = docs.mapInArrow(emit, "gram long, doc_id long, place int, known boolean, copies long")
    same = Window.partitionBy("gram")
    counted = found.withColumns({"times": F.count(F.lit(1)).over(same), "copies": F.sum("copies").over(same)}).where("known OR times > 1")
    common = F.collect_set(F.when(F.col("copies") > COMMON_ANCHOR, F.col("gram"))).alias("common")
    repeated = stored(counted.groupBy("doc_id").agg(F.collect_list("place").alias("places"), common), "repeated-anchors")
    return repeated.select("doc_id", "places"), repeated.select(F.explode("common").alias("gram")).distinct()


def _suffixes(docs: DataFrame, repeated: DataFrame, length: int) -> DataFrame:
    """The suffixes at repeated anchors, with their surroundings.

    ``before`` and ``after`` hold the words on both sides of the anchor's start,
    as 4-byte hashes, the former backwards.  Rows without them are windows that
    are known to repeat.
    """
    reach = length - ANCHOR

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = anchors(part["text"], length)
                place = found.at - found.first[found.rows]
                places = part["places"]
                wanted = np.repeat(np.arange(part.num_rows), pc.list_value_length(places).to_numpy(zero_copy_only=False)) << 32
                keep = np.isin((found.rows << 32) + place, wanted + places.flatten().to_numpy())
                at, start, windows, rows = found.at[keep], found.start[keep], found.windows[keep], found.rows[keep]
                if not len(at):
                    continue
                ids = part["doc_id"].to_numpy()[rows]
                brief = np.concatenate([np.zeros(reach, "<u4"), (found.hashes >> np.uint64(32)).astype("<u4"), np.zeros(length, "<u4")])
                around = np.lib.stride_tricks.sliding_window_view(brief, reach + length)[at]
                # Anchors whose windows have the same words, here: all but the earliest are settled.
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(found.hashes * _odd_powers(len(found.hashes)), dtype=np.uint64)])
                content = (sums[start + windows - 1 + length] - sums[start]) * _odd_powers(len(found.hashes), inverse=True)[start]
                order = np.lexsort((start - found.first[rows], ids))
                content = mixed(content + mixed(found.grams[keep] + ((at - start) * 64 + windows).astype(np.uint64)))[order]
                earliest = order[_first_of_each(content)]
                settled = np.zeros(len(at), bool)
                settled[order] = (ids[earliest] != ids[order]) | (at[earliest] - found.first[rows[earliest]] != at[order] - found.first[rows[order]])
                grams = np.where(settled, mixed(ids.astype(np.uint64)), found.grams[keep])
                sides = [
                    pa.array([None if s else x.tobytes() for s, x in zip(settled, side)], pa.binary())
                    for side in (around[:, :reach][:, ::-1], around[:, reach:])
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams.view(np.int64)), pa.array(ids), pa.array((start - found.first[rows]).astype(np.int32))]
                    + [pa.array(x.astype(np.int32)) for x in (windows, at - start)]
                    + sides,
                    ["gram", "doc_id", "start", "windows", "lead", "before", "after"],
                )

    return docs.join(repeated, "doc_id").mapInArrow(emit, "gram long, doc_id long, start int, windows int, lead int, before binary, after binary")


def _by_window(suffixes: DataFrame, common: DataFrame, length: int) -> DataFrame:
    """``suffixes`` with one row for each window, keyed by all its words, in place of those at ``common`` anchors.

    Of equal windows that one task sees, all but the earliest are settled here.
    """
    number = common.count()
    if not number:
        return suffixes
    reach = length - ANCHOR

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            common = pc.and_(batch["common"].is_valid(), batch["before"].is_valid())
            yield batch.filter(pc.invert(common)).drop_columns(["common"])
            part = batch.filter(common)
            if not part.num_rows:
                continue
            windows, lead = (part[name].to_numpy().astype(np.int64) for name in ("windows", "lead"))
            of = np.repeat(np.arange(part.num_rows), windows)
            step = np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows)
            ids, start, ahead = part["doc_id"].to_numpy()[of], part["start"].to_numpy()[of] + step, lead[of] - step
            before, after = (np.frombuffer(b"".join(part[name].to_pylist()), "<u4").reshape(part.num_rows, -1) for name in ("before", "after"))
            words = np.lib.stride_tricks.sliding_window_view(np.hstack([before[:, ::-1], after]), length, axis=1)[of, reach - ahead]
            keys = mixed((words * _odd_powers(length)).sum(axis=1, dtype=np.uint64) + ahead.astype(np.uint64))
            order = np.lexsort((start, ids))
            earliest = order[_first_of_each(keys[order])]
            settled = np.zeros(len(of), bool)
            settled[order] = (ids[earliest] != ids[order]) | (start[earliest] != start[order])
            keys = np.where(settled, mixed(ids.astype(np.uint64)), keys)
            sides = [pc.if_else(pa.array(settled), pa.scalar(None, pa.binary()), part[name].take(pa.array(of))) for name in ("before", "after")]
            ones = np.ones(len(of), np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(ids)] + [pa.array(x.astype(np.int32)) for x in (start, ones, ahead)] + sides,
                ["gram", "doc_id", "start", "windows", "lead", "before", "after"],
            )

    marks = common.withColumn("common", F.lit(True))
    marked = suffixes.join(F.broadcast(marks) if number <= BROADCAST_ANCHORS else marks, "gram", "left")
    return marked.mapInArrow(emit, suffixes.schema)


_ODD = 0xD1342543DE82EF95


def _odd_powers(count: int, inverse: bool = False) -> np.ndarray:
    table = np.full(count + 1, pow(_ODD, -1, 1 << 64) if inverse else _ODD, np.uint64)
    table[0] = 1
    return np.cumprod(table, dtype=np.uint64)[: count + inverse]


def _sorted_depths(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the rows of ``words``, and how many words each has in common with the one before it."""
    order = np.argsort(np.ascontiguousarray(words.astype(">u4")).view(f"V{words.shape[1] * 4}").ravel(), kind="stable")
    differ = words[order[1:]] != words[order[:-1]]
    return order, np.concatenate([[0], np.where(differ.any(axis=1), differ.argmax(axis=1), words.shape[1])])


def repeated_windows(doc_ids: np.ndarray, start: np.ndarray, windows: np.ndarray, lead: np.ndarray, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix and the start of each window that has an earlier copy among these suffixes.

    ``lead`` is the number of words from a suffix's first window to its anchor.
    A window that starts ``k`` words before the anchor needs ``k`` common words
    there and the rest of its length after it.
    """
    length = after.shape[1]
    (right, right_depth), (left, left_depth) = _sorted_depths(after), _sorted_depths(before)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    right_node, left_node = np.empty(len(start), np.int64), np.empty(len(start), np.int64)
    for k in range(before.shape[1] + 1):
        own = np.flatnonzero((lead >= k) & (lead - windows < k))
        if len(own) < 2:
            continue
        right_node[right], left_node[left] = np.cumsum(right_depth < length - k), np.cumsum(left_depth < k)
        at = start[own] + lead[own] - k
        order = np.lexsort((at, doc_ids[own]))
        first = order[_first_of_each((right_node[own] * (len(start) + 1) + left_node[own])[order])]
        later = (doc_ids[own[first]] != doc_ids[own[order]]) | (at[first] != at[order])
        found.append((own[order[later]], at[order[later]]))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])


def _repeats(suffixes: DataFrame, length: int) -> DataFrame:
    """``doc_id, spans``: of each document, the runs of words covered by repeated windows, as first word and number."""
    reach = length - ANCHOR

    def settle(table: pa.Table) -> pa.RecordBatch:
        column = lambda name: table[name].combine_chunks().to_numpy(zero_copy_only=False)
        known = np.asarray(table["after"].is_null())
        ids, start, windows = column("doc_id"), column("start").astype(np.int64), column("windows").astype(np.int64)
        out = [(ids[known], start[known], windows[known] - 1 + length)]
        if not known.all():
            open_ones = np.flatnonzero(~known)
            side = lambda name, width: np.frombuffer(b"".join(table[name].drop_null().to_pylist()), "<u4").reshape(-1, width)
            lead = column("lead").astype(np.int64)
            of, at = repeated_windows(ids[open_ones], start[open_ones], windows[open_ones], lead[open_ones], side("before", reach), side("after", length))
            order = np.lexsort((at, of))  # windows next to each other join into one run
            of, at = of[order], at[order]
            new = np.flatnonzero((np.diff(of, prepend=-1) != 0) | (np.diff(at, prepend=-9) != 1))
            out.append((ids[open_ones][of[new]], at[new], np.diff(new, append=len(at)) - 1 + length))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["doc_id", "first", "number"])

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= GROUP_SUFFIXES:
                table = pa.Table.from_batches(held)
                grams = table["gram"].to_numpy()
                cut = int(np.searchsorted(grams, grams[-1]))  # the last prefix may go on in the next batch
                if cut:
                    yield settle(table.slice(0, cut))
                    held = table.slice(cut).to_batches()
        if held:
            yield settle(pa.Table.from_batches(held))

    found = suffixes.repartition("gram").sortWithinPartitions("gram").mapInArrow(emit, "doc_id long, first long, number long")
    return found.groupBy("doc_id").agg(F.collect_list(F.struct("first", "number")).alias("spans"))


def without_repeats(docs: DataFrame, length: int = 20) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row of ``docs`` (``doc_id, text``).

    ``kept`` holds the words that stay, joined by single spaces, as UTF-8.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    known = texts.where("doc_id IS NOT NULL")
    repeated, common = _repeated_anchors(known, length)
    spans = stored(_repeats(_by_window(_suffixes(known, repeated, length), common, length), length), "repeated-passages")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                numbers, removed, kept = [], [], []
                for text, runs in zip(part["text"].cast(pa.binary()).to_pylist(), part["spans"].to_pylist()):
                    words = (text or b"").split()
                    numbers.append(len(words))
                    if runs:
                        stays = np.ones(len(words), bool)
                        for run in runs:
                            stays[run["first"] : run["first"] + run["number"]] = False
                        words = [words[i] for i in np.flatnonzero(stays)]
                    removed.append(numbers[-1] - len(words))
                    kept.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(numbers, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
                    ["doc_id", "n_words", "n_removed", "kept"],
                )

    return texts.join(spans, "doc_id", "left").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept binary")
