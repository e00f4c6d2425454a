"""Shingle sets of texts, and signatures that any two sufficiently similar sets share.

A set holds the hashes of the distinct runs of five words of a text, in lower
case; a shorter text is one run.  Signatures follow the partition-and-enumerate
scheme for the Jaccard similarity: sizes fall into bands, so that similar sets
are in the same band or in neighbouring ones.  Hashing deals all possible
elements of a band into partitions, more than the elements in which similar sets
can differ.  So some partitions hold the same elements for both, and the elements
of each partition make one signature.

Partitions with few telling elements say little: many texts share a stock phrase
and nothing else there.  Telling are elements outside a given list of common ones;
any list gives right results.  Similar sets agree in more partitions than one is needed, so
each leaves out its weakest partitions (empty ones, then those without telling
elements, then those with one, and so on), as many levels as it can while it loses
fewer partitions than it surely shares.  Partitions that agree are equally weak, so
one that both sets keep is always left.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

from clickpulse.llm.words import gram_hashes, mixed, split_words, word_hashes

SHINGLE = 5


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text, and the number of the first of each text."""
    words = split_words(texts, lower=True)
    hashes, rows, counts = word_hashes(words), words.rows, words.counts
    grams = gram_hashes(hashes, SHINGLE)
    whole = rows[: len(grams)] == rows[SHINGLE - 1 :] if len(grams) else np.zeros(0, bool)
    owners, values = [rows[: len(grams)][whole]], [grams[whole]]
    for length in range(1, SHINGLE):
        short = np.flatnonzero(counts == length)
        if len(short):
            owners.append(short)
            values.append(gram_hashes(hashes, length)[words.first[short]] + np.uint64(length))
    owner, value = np.concatenate(owners), np.concatenate(values)
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


@lru_cache(maxsize=None)
def band(number: int, percent: int) -> tuple[int, int]:
    """The smallest and largest size of a band: the largest is similar to sets down to the smallest, by size."""
    low = 1 if number == 0 else band(number - 1, percent)[1] + 1
    return low, low * 100 // percent


def band_of(size: int, percent: int) -> int:
    """The band of a set of ``size`` elements."""
    number = 0
    while band(number, percent)[1] < size:
        number += 1
    return number


def most_different(size: int, percent: int) -> int:
    """The most elements in which a set of ``size`` can differ from one with a similarity of ``percent``."""
    return (size + size * 100 // percent) * (100 - percent) // (100 + percent)


def partitions(number: int, percent: int) -> int:
    """The number of partitions of a band: enough for its largest sets, with as many again for two thirds of the differences."""
    return most_different(band(number, percent)[1], percent) * 5 // 3 + 1


def signatures(values: np.ndarray, first: np.ndarray, percent: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The signatures of each set, and their sets; a set has those of its own band and of the next.

    ``common`` lists common elements in order.
    """
    telling = np.ones(len(values))
    if len(common) and len(values):
        telling = (common[np.minimum(np.searchsorted(common, values), len(common) - 1)] != values).astype(float)
    out, owners = [], []
    sizes = np.diff(first)
    for size in np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero(sizes == size)
        places = (first[rows][:, None] + np.arange(size)).ravel()
        held, weight = values[places], telling[places]
        own = band_of(size, percent)
        for number in (own, own + 1):
            count = partitions(number, percent)
            part = (held >> np.uint64(20)) % np.uint64(count)
            cell = np.repeat(np.arange(len(rows)), size) * count + part.astype(np.int64)
            sums = np.zeros(len(rows) * count, np.uint64)
            np.add.at(sums, cell, mixed(held + np.uint64(number)))
            telling_here, all_here = (np.bincount(cell, w, len(rows) * count).reshape(len(rows), count) for w in (weight, None))
            filled = np.where(telling_here > 0, telling_here + 2, np.minimum(all_here, 2))
            least = np.zeros(len(rows), np.int64)
            for t in range(6):
                least[(filled <= t).sum(axis=1) < count - most_different(size, percent)] = t + 1
            used = filled >= least[:, None]
            row, slot = np.nonzero(used)
            out.append(mixed(sums.reshape(len(rows), count)[row, slot] + mixed((np.uint64(number) << np.uint64(32)) + slot.astype(np.uint64))))
            owners.append(rows[row])
    return (np.concatenate(out), np.concatenate(owners)) if out else (np.empty(0, np.uint64), np.empty(0, np.int64))
