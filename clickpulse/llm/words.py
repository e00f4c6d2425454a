"""Words of whole Arrow string columns and their 64-bit hashes, computed with numpy for all rows at once.

A word is a maximal run of characters other than ASCII white space
(``[^\\x20\\x09-\\x0D]+``).  Every function here is a pure helper that runs
inside Spark tasks; memory is about 40 bytes per byte of the texts in a slice,
so a slice holds ``SLICE_BYTES`` of text, or one longer text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_LETTER = np.array([c < 128 and chr(c).isalpha() for c in range(256)])
_MARK = np.array([32 < c < 127 and not chr(c).isalnum() for c in range(256)])

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_GRAM = np.array([0xD6E8FEB86659FD93], dtype=np.uint64)


@dataclass
class Words:
    """Words of the texts of one slice: byte positions, and the number of the first word of each row."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text each."""
    ends = np.cumsum(np.asarray(pc.binary_length(batch[column]).fill_null(0), dtype=np.int64))
    at = 0
    while at < batch.num_rows:
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield batch.slice(at, to - at)
        at = to


def split_words(texts: pa.Array, lower: bool = False, cut_marks: bool = False) -> Words:
    """The words of each text (null: none).

    ``lower`` turns A-Z into a-z first; ``cut_marks`` also cuts where an ASCII
    punctuation mark follows a letter a-z or A-Z.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, dtype=np.uint8)[offsets[0] : offsets[-1]] if held else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    inside = ~_SPACE[data]
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    if cut_marks:
        cuts = _LETTER[data[:-1]] & _MARK[data[1:]]
        begins[1:] |= cuts
        closes[:-1] |= cuts
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, count: int) -> np.ndarray:
    if len(_powers[base]) < count:
        table = np.full(count, base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = np.cumprod(table, dtype=np.uint64)
    return _powers[base][:count]


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word, from differences of one running polynomial over the slice."""
    size = len(words.data)
    total = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum((words.data + np.uint64(1)) * _powers_of(_BASE, size), out=total[1:])
    return mixed((total[words.ends] - total[words.starts]) * _powers_of(_BASE_INVERSE, size + 1)[words.starts])


def gram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` consecutive words, by the place of the first; rows must be told apart by the caller."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out, span, power, block, taken = np.zeros(count, np.uint64), 1, _GRAM, hashes, 0
    while True:  # blocks of 1, 2, 4, ... words; those of the binary digits of length are joined
        if length & span:
            out = out * power + block[taken : taken + count]
            taken += span
        if taken == length:
            return mixed(out)
        block, power, span = block[:-span] * power + block[span:], power * power, 2 * span
