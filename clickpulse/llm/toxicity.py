"""Toxicity scores from a factorisation machine over hashed terms.

A linear model adds up the weights of single words; the factor vectors also
weigh pairs of words, such as an insult next to the name of a group.  Terms are
the distinct words of a text without case and edge punctuation and their first
five bytes, which inflected forms share, hashed into a fixed number of slots.

The model learns from at most ``sample_rows`` labelled texts, chosen by hash, and
from the terms that several of them have; every text is scored.  Null and empty
texts have no terms and get the score of the bias alone.  Null labels are left
out of training; without both classes the scores stay at the share of the class
there is.  Rows that repeat count each time, and other columns never matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.words import slices, split_words, word_hashes

SLOTS = 1 << 18
FEWEST = 5
_EDGE = np.ones(256, dtype=bool)  # bytes that belong to a word: letters, digits and all beyond ASCII
_EDGE[[c for c in range(128) if not chr(c).isalnum()]] = False


@dataclass
class Machine:
    """Bias, a weight and a factor vector for each slot."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, slots: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
        """The log-odds of each of ``count`` rows; ``slots`` and ``rows`` hold its distinct terms."""
        share = 1 / np.sqrt(np.maximum(np.bincount(rows, minlength=count), 1))
        linear = np.bincount(rows, self.weights[slots], count)
        pairs = np.zeros(count)
        for k in range(self.factors.shape[1]):
            of = self.factors[slots, k]
            pairs += np.bincount(rows, of, count) ** 2 - np.bincount(rows, of * of, count)
        return self.bias + linear + 0.5 * pairs * share


def terms(texts: pa.Array, slots: int = SLOTS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed terms of each text: slots and their rows."""
    words = split_words(texts, lower=True)
    inner = _EDGE[words.data]
    after = np.concatenate([np.zeros(1, np.int64), np.cumsum(inner)])
    has = after[words.ends] > after[words.starts]
    places = np.flatnonzero(inner)
    rows, starts, ends = words.rows[has], words.starts[has], words.ends[has]
    words.starts, words.ends = places[after[starts]], places[after[ends] - 1] + 1
    hashes = [word_hashes(words)]
    words.ends = np.minimum(words.ends, words.starts + 5)
    hashes.append(word_hashes(words) + np.uint64(1))
    keys = np.unique(np.tile(rows, 2).astype(np.uint64) * np.uint64(slots) + np.concatenate(hashes) % np.uint64(slots))
    return (keys % np.uint64(slots)).astype(np.int64), (keys // np.uint64(slots)).astype(np.int64)


def train(texts: list[str | None], labels: list[int], factors: int = 4, epochs: int = 5, rate: float = 0.1, batch: int = 128, decay: float = 1e-4, seed: int = 7) -> Machine:
    """Fit the machine by AdaGrad on the log loss, in random batches.

    Every term in at least ``FEWEST`` texts takes part, as words that are harmless
    alone may matter next to others; terms clearly more frequent in one class
    start from their log-odds.  Factors of common terms move more slowly, or
    their sum, which is nearly the same in every text, would take the place of
    the pairs; those of rare terms decay faster.
    """
    random = np.random.default_rng(seed)
    target = np.asarray(labels, dtype=np.float64)
    count = len(target)
    positive = (target.sum() + 0.5) / (count + 1)
    model = Machine(float(np.log(positive / (1 - positive))), np.zeros(SLOTS), random.normal(0, 0.01, (SLOTS, factors)))
    if not 0 < target.sum() < count:
        model.factors[:] = 0
        return model
    slots, rows = [], []
    for at in range(0, count, 500):
        s, r = terms(pa.array(texts[at : at + 500], pa.string()))
        slots.append(s.astype(np.int32))
        rows.append((r + at).astype(np.int32))
    slots, rows = np.concatenate(slots), np.concatenate(rows)
    toxic = np.bincount(slots[target[rows] > 0.5], minlength=SLOTS)
    every = np.bincount(slots, minlength=SLOTS)
    expected = every * positive
    telling = (every >= FEWEST) & (np.abs(toxic - expected) >= 4 * np.sqrt(expected * (1 - positive) + 1e-9))
    used = every >= FEWEST
    odds = (toxic + 0.5) / (every - toxic + 0.5) * ((1 - positive) / positive)
    model.weights[telling] = np.log(odds[telling])
    pace = np.minimum(1, np.log(count / np.clip(every, 1, 0.98 * count)) / np.log(50)) ** 3
    fade = 0.1 * decay * np.sqrt(np.maximum(1, count / 50 / np.maximum(every, 1)))
    model.factors *= (used * pace)[:, None]
    slots, rows = slots[used[slots]], rows[used[slots]]
    first = np.searchsorted(rows, np.arange(count + 1))
    seen_w, seen_v = np.full(SLOTS, 1e-2), np.full((SLOTS, factors), 1e-2)
    for _ in range(epochs):
        order = random.permutation(count)
        for at in range(0, count, batch):
            picked = order[at : at + batch]
            sizes = first[picked + 1] - first[picked]
            own = np.repeat(np.arange(len(picked)), sizes)
            here = slots[np.repeat(first[picked] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
            error = 1 / (1 + np.exp(np.minimum(-model.margins(here, own, len(picked)), 500))) - target[picked]
            used, place = np.unique(here, return_inverse=True)
            step = np.bincount(place, error[own]) + decay * len(picked) * model.weights[used]
            share = error / np.sqrt(np.maximum(sizes, 1))
            moves = np.empty((len(used), factors))
            for k in range(factors):
                of = model.factors[here, k]
                moves[:, k] = np.bincount(place, share[own] * (np.bincount(own, of, len(picked))[own] - of))
            moves += len(picked) * fade[used, None] * model.factors[used]
            seen_w[used] += step**2
            seen_v[used] += moves**2
            model.weights[used] -= rate * step / np.sqrt(seen_w[used])
            model.factors[used] -= rate * pace[used, None] * moves / np.sqrt(seen_v[used])
            model.bias -= rate * error.mean()
    return model


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000) -> Machine:
    """Train on ``docs`` (``doc_id, text``) joined with ``labels`` (``doc_id, toxic``), at most ``sample_rows`` of them.

    The rows are those whose ids hash lowest, so the sample doesn't depend on
    how the tables are split.
    """
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic")
    sample = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample_rows))
    table = docs.select("doc_id", "text").join(sample, "doc_id").select("doc_id", "text", "toxic").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return train(table["text"].to_pylist(), table["toxic"].to_pylist())


def scores(docs: DataFrame, model: Machine) -> DataFrame:
    """``doc_id, score`` of every row of ``docs``: the probability that the text is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(Machine(model.bias, model.weights.astype(np.float32), model.factors.astype(np.float32)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                margins = shared.value.margins(*terms(part["text"]), part.num_rows)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(1 / (1 + np.exp(-margins)))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
