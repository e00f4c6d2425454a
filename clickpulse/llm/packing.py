"""Packing tokenised documents into as few sequences of a fixed length as possible.

A document longer than a sequence is cut into full pieces and a rest; no other
document is cut.  Pieces are dealt into groups of bounded size, each packed by
one task: best fit by falling length gives a start, then a local search exchanges
pieces between sequences (one for one, two for one, or a plain move) whenever
that raises the sum of squared fills.  Full sequences get fuller and the emptiest
run dry, until the group has the fewest possible or nothing helps.

Null and empty texts are documents of the end token alone.  Repeated rows are
packed once each, rows without an id like any other, and an empty table gives an
empty result.  Other columns don't matter.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickpulse.llm.store import stored
from clickpulse.llm.words import slices, split_words, word_hashes

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Pieces that one task packs. A group wastes less than one sequence, about a thousandth of what it fills.
GROUP_PIECES = 8_000
#: Distinct words whose tokens a worker remembers before it starts anew.
REMEMBERED_WORDS = 400_000


class WordTokens:
    """Token ids of texts by way of their distinct words.

    For tokenizers that lower-case, drop white space, never join characters
    across it, and take letters and marks apart: a text's ids are then those of
    its words and marks in turn.  Runs of letters are encoded many at a time and
    told apart by the suffix of their last token.  Texts that hold one of the
    tokenizer's added tokens, which may span marks, are encoded whole.
    """

    def __init__(self, path: str, suffix: str = "</w>"):
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.closes_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self._reset()

    def _reset(self) -> None:
        self.known, self.first, self.ids = np.empty(0, np.uint64), np.zeros(1, np.int64), np.empty(0, np.uint32)

    def _word_ids(self, words: list[str]) -> list[np.ndarray]:
        plain = [i for i, word in enumerate(words) if word.isalpha()]
        out: list[np.ndarray] = [np.empty(0, np.uint32)] * len(words)
        ids = np.array(self.tokenizer.encode(" ".join(words[i] for i in plain), add_special_tokens=False).ids, np.uint32)
        ends = np.flatnonzero(self.closes_word[ids]) + 1
        if len(ends) == len(plain):
            for i, begin, end in zip(plain, [0, *ends[:-1].tolist()], ends.tolist()):
                out[i] = ids[begin:end]
            rest = [i for i, word in enumerate(words) if not word.isalpha()]
        else:
            rest = list(range(len(words)))
        for i, encoding in zip(rest, self.tokenizer.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)):
            out[i] = np.array(encoding.ids, np.uint32)
        return out

    def _learn(self, words: list[str], hashes: np.ndarray) -> None:
        """Add words, given with their sorted hashes, to those known."""
        if len(self.known) > REMEMBERED_WORDS:
            self._reset()
        new = self._word_ids(words)
        counts = np.concatenate([np.diff(self.first), [len(ids) for ids in new]]).astype(np.int64)
        hashes, ids = np.concatenate([self.known, hashes]), np.concatenate([self.ids, *new])
        order = np.argsort(hashes, kind="stable")
        old_first = np.cumsum(counts) - counts
        self.known, counts = hashes[order], counts[order]
        self.first = np.concatenate([[0], np.cumsum(counts)])
        self.ids = ids[np.repeat(old_first[order] - self.first[:-1], counts) + np.arange(len(ids))]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and the number of the first id of each text."""
        words = split_words(texts, lower=True, cut_marks=True)
        hashes, example, place = np.unique(word_hashes(words), return_index=True, return_inverse=True)
        for known_before in (True, False):  # after a reset, known words are new again
            at = np.minimum(np.searchsorted(self.known, hashes), max(len(self.known) - 1, 0))
            new = self.known[at] != hashes if len(self.known) else np.ones(len(hashes), bool)
            if not new.any():
                break
            if not known_before:
                self._reset()
                new[:] = True
            data = words.data.tobytes()
            self._learn([data[words.starts[i] : words.ends[i]].decode() for i in example[new]], hashes[new])
        at = np.searchsorted(self.known, hashes)[place]
        counts = (self.first[at + 1] - self.first[at]) if len(at) else np.empty(0, np.int64)
        ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
        ids = self.ids[np.repeat(self.first[at] - ends[:-1], counts) + np.arange(ends[-1])] if len(at) else np.empty(0, np.uint32)
        first = ends[words.first]
        whole = np.zeros(len(texts), bool)
        for token in self.added:
            whole |= pc.match_substring(texts, token).fill_null(False).to_numpy(zero_copy_only=False)
        if whole.any():
            own = [ids[begin:end] for begin, end in zip(first[:-1], first[1:])]
            for i in np.flatnonzero(whole):
                own[i] = np.array(self.tokenizer.encode(texts[int(i)].as_py(), add_special_tokens=False).ids, np.uint32)
            ids, first = np.concatenate(own), np.concatenate([[0], np.cumsum([len(x) for x in own])])
        return ids, first


def pieces(docs: DataFrame, tokenizer_path: str, limit: int = 4096, end_id: int = 1) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every document of ``docs`` (``doc_id, text``)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(tokenizer_path)
        end = np.array([end_id], dtype="<u4")
        for batch in batches:
            for part in slices(batch):
                ids, first = tokens.encode(part["text"])
                rows = []
                for doc_id, begin, close in zip(part["doc_id"].to_pylist(), first[:-1].tolist(), first[1:].tolist()):
                    own = np.concatenate([ids[begin:close].astype("<u4"), end])
                    for at in range(0, len(own), limit):
                        piece = own[at : at + limit]
                        rows.append((doc_id, at // limit, at, len(piece), zlib.crc32(piece.tobytes())))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def best_fit(lengths: list[int], limit: int) -> list[list[int]]:
    """Sequences as lists of places in ``lengths``: longest first, each where it leaves the least room."""
    sequences: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(limit + 1)]
    rooms = 0  # bit r is set if a sequence has room r
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fits = rooms >> lengths[i]
        if fits:
            room = lengths[i] + (fits & -fits).bit_length() - 1
            sequence = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, sequence = limit, len(sequences)
            sequences.append([])
        sequences[sequence].append(i)
        by_room[room - lengths[i]].append(sequence)
        rooms |= 1 << (room - lengths[i])
    return sequences


class Shelf:
    """Which sequences offer how many tokens: for each size, the sequences that hold such a part."""

    def __init__(self, limit: int):
        self.by_size: list[set[int]] = [set() for _ in range(limit + 1)]
        self.sizes = 0  # bit n is set if some sequence offers n tokens

    def add(self, sizes: Iterable[int], sequence: int) -> None:
        for size in sizes:
            self.by_size[size].add(sequence)
            self.sizes |= 1 << size

    def drop(self, sizes: Iterable[int], sequence: int) -> None:
        for size in sizes:
            self.by_size[size].discard(sequence)
            if not self.by_size[size]:
                self.sizes &= ~(1 << size)

    def largest_first(self, least: int, most: int) -> Iterator[int]:
        found = (self.sizes >> least) & ((1 << max(most - least + 1, 0)) - 1)
        while found:
            size = found.bit_length() - 1
            yield least + size
            found ^= 1 << size


def _parts(sequence: list[int], lengths: list[int]) -> tuple[dict[int, tuple[int, ...]], dict[int, tuple[int, ...]]]:
    """The pieces and the pairs of pieces of a sequence, one for each size."""
    places: dict[int, list[int]] = {}
    for i in sequence:
        places.setdefault(lengths[i], []).append(i)
    pairs = {2 * size: tuple(own[:2]) for size, own in places.items() if len(own) > 1}
    pairs |= {a + b: (places[a][0], places[b][0]) for a, b in combinations(places, 2)}
    return {size: (own[0],) for size, own in places.items()}, pairs


def improve(sequences: list[list[int]], lengths: list[int], limit: int) -> list[list[int]]:
    """Exchange pieces between sequences with room until the fewest are left or no exchange raises the squared fill.

    Each sequence, the fullest first, looks for the exchange that fills it up
    most: a piece of another sequence moves in, or one piece goes either way, or
    two go one way and one the other.
    """
    held = [list(sequence) for sequence in sequences]
    fills = [sum(lengths[i] for i in sequence) for sequence in held]
    fewest, number = -(-sum(fills) // limit), len(held)
    shelves = Shelf(limit), Shelf(limit)  # pieces, pairs
    under: dict[int, tuple[dict[int, tuple[int, ...]], ...]] = {}

    def enter(sequence: int) -> None:
        if 0 < fills[sequence] < limit:
            under[sequence] = _parts(held[sequence], lengths)
            for shelf, parts in zip(shelves, under[sequence]):
                shelf.add(parts, sequence)

    def leave(sequence: int) -> None:
        for shelf, parts in zip(shelves, under.pop(sequence)):
            shelf.drop(parts, sequence)

    def exchange(target: int) -> tuple[int, int, tuple[int, ...], tuple[int, ...]] | None:
        """The most that ``target`` can gain, the other sequence, and what is taken from it and given back."""
        room, best, found = limit - fills[target], 0, None
        pieces, pairs = under[target]
        for given, back in [(0, ()), *pieces.items(), *pairs.items()]:
            if len(back) == len(held[target]):  # the same as moving the other sequence's rest here
                continue
            for kind in (0, 1) if len(back) == 1 else (0,):
                for size in shelves[kind].largest_first(given + best + 1, min(given + room, limit)):
                    other = min((s for s in shelves[kind].by_size[size] if s != target), key=fills.__getitem__, default=None)
                    if other is not None and fills[other] < fills[target] + size - given:
                        best, found = size - given, (other, under[other][kind][size], back)
                        break
        return found and (best, *found)

    for sequence in range(len(held)):
        enter(sequence)
    changed = True
    while changed and number > fewest:
        changed = False
        for target in sorted(under, key=fills.__getitem__, reverse=True):
            while number > fewest and target in under and (found := exchange(target)):
                gain, other, taken, back = found
                leave(target)
                leave(other)
                held[target] = [i for i in held[target] if i not in back] + list(taken)
                held[other] = [i for i in held[other] if i not in taken] + list(back)
                fills[target] += gain
                fills[other] -= gain
                number -= not held[other]
                enter(target)
                enter(other)
                changed = True
    return [sequence for sequence in held if sequence]


def pack(table: DataFrame, limit: int = 4096) -> DataFrame:
    """``table`` (as from :func:`pieces`) with the ``sequence_id`` and ``offset`` of each piece."""
    held = stored(table, "pieces")
    groups = -(-held.count() // GROUP_PIECES) or 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(held) if (held := list(batches)) else None
        if group is None or not group.num_rows:
            return
        lengths = group["length"].to_pylist()
        sequences = improve(best_fit(lengths, limit), lengths, limit)
        sequence_ids, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for number, sequence in enumerate(sequences):
            at = 0
            for i in sequence:
                sequence_ids[i], offsets[i] = (TaskContext.get().partitionId() << 32) + number, at
                at += lengths[i]
        yield from group.append_column("sequence_id", pa.array(sequence_ids)).append_column("offset", pa.array(offsets)).combine_chunks().to_batches()

    return held.repartition(groups).mapInArrow(place, PIECES + ", sequence_id long, offset long")
