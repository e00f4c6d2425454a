"""Text quality without labels: simple rules vote, a label model weighs them, and a hashed scorer learns from it.

Each rule calls a text good or bad or abstains.  Expectation-maximisation over
the counts of all vote patterns estimates how often each rule is right, and
gives every pattern a probability of being good.  A linear scorer over hashed
words, word shapes and the rules' measures learns these probabilities from at most ``sample_rows``
texts, chosen by hash, and scores every text; it also judges texts on which all
rules abstain.

Null and empty texts get no votes and the scorer's bias.  Rows that repeat count
each time, rows without an id are scored like any other, other columns never
matter, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.store import stored
from clickpulse.llm.words import Words, slices, split_words, word_hashes

SLOTS = 1 << 16
GOOD, BAD, ABSTAIN = "g", "b", "-"
#: Name, share below which a text is good, share above which it is bad.
RULES = (
    ("capitals among letters", 0.15, 0.4),
    ("words ending in symbols", 0.01, 0.08),
    ("words ending in exclamation marks", 0.02, 0.15),
    ("words that are a lone mark", 0.01, 0.06),
    ("digits among characters", 0.1, 0.4),
    ("words over 30 bytes", 0.02, 0.2),
    ("words equal to the one before", 0.05, 0.3),
)


def _table(characters: str) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters.encode())] = True
    return out


_UPPER = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTER = _UPPER | _table("abcdefghijklmnopqrstuvwxyz")
_DIGIT = _table("0123456789")
_SYMBOL = _table("#$%&*+<=>@\\^_`{|}~")
_MARK = _SYMBOL | _table("!\"'(),-./:;?[]")
#: Shapes of characters: one letter for capitals, small letters, digits and bytes beyond ASCII each; marks stay.
_SHAPE = np.arange(256, dtype=np.uint8)
for _of, _as in ((_UPPER, "A"), (_LETTER & ~_UPPER, "a"), (_DIGIT, "0"), (np.arange(256) > 127, "e")):
    _SHAPE[_of] = ord(_as)


def _share(flags: np.ndarray, of: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Of each row, the part of ``of`` that is flagged; ``edges`` are the rows' borders."""
    sums = [np.diff(np.concatenate([[0], np.cumsum(x)])[edges]) for x in (flags, of)]
    return sums[0] / np.maximum(sums[1], 1)


def rule_shares(texts: pa.Array, words: Words) -> tuple[np.ndarray, ...]:
    """What each rule measures, for each text; ``words`` are those of ``texts``."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    edges = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    letters, last = _LETTER[words.data], words.data[words.ends - 1]
    word_bytes, every = words.ends - words.starts, np.ones(len(words.starts), bool)
    # Characters of three bytes or more: scripts without blanks between words, or with many bytes in each word.
    wide = np.concatenate([[0], np.cumsum(words.data >= 0xE0)])
    wide = wide[words.ends] > wide[words.starts]
    by_word = lambda flags: _share(flags, every, words.first)
    return (
        _share(_UPPER[words.data], letters, edges),
        by_word(_SYMBOL[last] & (word_bytes > 1)),
        by_word(last == ord("!")),
        by_word(_MARK[last] & (word_bytes == 1)),
        _share(_DIGIT[words.data], np.ones(len(words.data), bool), edges),
        by_word((word_bytes > 30) & ~wide),
        by_word(np.diff(word_hashes(words), prepend=np.uint64(0)) == 0),
    )


def rule_votes(texts: pa.Array) -> list[str]:
    """One character for each rule and text."""
    words = split_words(texts)
    votes = np.full((len(texts), len(RULES)), ABSTAIN)
    for i, ((_, good, bad), share) in enumerate(zip(RULES, rule_shares(texts, words))):
        votes[(share <= good) & (words.counts > 0), i] = GOOD
        votes[share >= bad, i] = BAD
    return ["".join(row) for row in votes]


def label_model(patterns: dict[str, int], rounds: int = 100, accuracy: float = 0.9) -> dict[str, float]:
    """The probability that texts of each vote pattern are good, by expectation-maximisation.

    Rules find different kinds of bad text, so beside the good texts there is one kind
    for each rule, and rules vote independently only within a kind.  How often each
    rule votes how on each kind is estimated, within what makes it that rule's kind:
    it calls at least ``accuracy`` of its kind bad, and at least ``accuracy`` of what it
    calls bad isn't good.  Smoothing keeps every estimate off 0 and 1.
    """
    keys = sorted(patterns)
    if not keys:
        return {}
    counts = np.array([patterns[k] for k in keys], float)
    votes = np.array([[(GOOD + BAD + ABSTAIN).index(v) for v in k] for k in keys])
    bad = votes == 1
    blamed = np.where(bad.any(axis=1, keepdims=True), 0.9 * bad / np.maximum(bad.sum(axis=1, keepdims=True), 1), 0.1 / len(RULES))
    kinds = np.column_stack([1 - blamed.sum(axis=1), blamed])  # good texts first, then the kind of each rule
    for _ in range(rounds):
        mass = counts @ kinds + 1
        odds = np.log(mass) * np.ones_like(kinds)
        for own, rule in enumerate(votes.T, 1):
            seen = np.array([np.bincount(rule, counts * kind, 3) for kind in kinds.T]) + 0.1
            seen /= seen.sum(axis=1, keepdims=True)
            found = max(seen[own, 1], accuracy)
            false_alarms = min(seen[0, 1], (1 - accuracy) / accuracy * found * mass[own] / mass[0])
            for kind, share in ((own, found), (0, false_alarms)):
                seen[kind] *= (1 - share) / (1 - seen[kind, 1])
                seen[kind, 1] = share
            odds += np.log(seen[:, rule]).T
        kinds = np.exp(odds - odds.max(axis=1, keepdims=True))
        kinds /= kinds.sum(axis=1, keepdims=True)
    return dict(zip(keys, kinds[:, 0].tolist()))


@dataclass
class Scorer:
    bias: float
    weights: np.ndarray

    def scores(self, slots: np.ndarray, values: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
        return 1 / (1 + np.exp(-self.bias - np.bincount(rows, values * self.weights[slots], count)))


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed words, hashed shapes of the first and last three bytes of words, and what the rules measure: slots, scaled shares, rows.

    Measures count up to the share that is bad, and have the slots after the hashed ones.
    """
    words = split_words(texts)
    rows, slots = words.rows, [word_hashes(words) % np.uint64(SLOTS // 2)]
    shapes = _SHAPE[words.data]
    for part in ((words.starts, np.minimum(words.starts + 3, words.ends)), (np.maximum(words.ends - 3, words.starts), words.ends)):
        slots.append(np.uint64(SLOTS // 2) + word_hashes(Words(shapes, *part, words.first)) % np.uint64(SLOTS // 2))
    keys, times = np.unique(np.tile(rows, 3).astype(np.uint64) * np.uint64(SLOTS) + np.concatenate(slots), return_counts=True)
    rows = (keys // np.uint64(SLOTS)).astype(np.int64)
    measured = [10 * np.minimum(share / bad, 1) for (_, _, bad), share in zip(RULES, rule_shares(texts, words))]
    return (
        np.concatenate([(keys % np.uint64(SLOTS)).astype(np.int64), np.repeat(SLOTS + np.arange(len(RULES)), len(texts))]),
        np.concatenate([10 * times / np.maximum(words.counts, 1)[rows], *measured]),
        np.concatenate([rows, np.tile(np.arange(len(texts)), len(RULES))]),
    )


def train(texts: list[str | None], good: list[float], epochs: int = 15, rate: float = 0.1, batch: int = 128, seed: int = 7) -> Scorer:
    """Fit the linear scorer to probabilities by AdaGrad on the log loss."""
    target, random = np.asarray(good, float), np.random.default_rng(seed)
    share = (target.sum() + 0.5) / (len(target) + 1)
    model, seen = Scorer(float(np.log(share / (1 - share))), np.zeros(SLOTS + len(RULES))), np.full(SLOTS + len(RULES), 1e-3)
    order = random.permutation(len(target))
    held = [(order[at : at + batch], *features(pa.array([texts[i] for i in order[at : at + batch]], pa.string()))) for at in range(0, len(order), batch)]
    for _ in range(epochs):
        for i in random.permutation(len(held)):
            picked, slots, values, rows = held[i]
            error = model.scores(slots, values, rows, len(picked)) - target[picked]
            used, place = np.unique(slots, return_inverse=True)
            step = np.bincount(place, values * error[rows]) / len(picked) + 1e-5 * model.weights[used]
            seen[used] += step**2
            model.weights[used] -= rate * step / np.sqrt(seen[used])
            model.bias -= rate * error.mean()
    return model


def fit(docs: DataFrame, sample_rows: int = 6000) -> Scorer:
    """Learn a scorer from the votes over all rows of ``docs`` (``doc_id, text``)."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(rule_votes(part["text"]))], ["doc_id", "votes"])

    votes = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(vote, "doc_id long, votes string"), "quality-votes")
    model = label_model({r.votes: r["count"] for r in votes.groupBy("votes").count().collect()})
    sample = votes.where("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id", "votes").limit(sample_rows)
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "text", "votes").toArrow()
    chosen = chosen.sort_by([("doc_id", "ascending"), ("text", "ascending"), ("votes", "ascending")])
    return train(chosen["text"].to_pylist(), [model[v] for v in chosen["votes"].to_pylist()])


def scored(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """All columns of ``docs`` in a struct ``row``, and ``good``, the probability that its text is good."""
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    @F.arrow_udf("double")
    def good(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.array(np.concatenate([np.empty(0), *(shared.value.scores(*features(part["text"]), part.num_rows) for part in slices(batch))]))

    return docs.select(F.struct("*").alias("row"), good("text").alias("good"))


def quality_scores(docs: DataFrame, threshold: float = 0.3, sample_rows: int = 6000) -> DataFrame:
    """``doc_id, good, kept`` for every row of ``docs``: the probability that the text is good, and if it reaches ``threshold``."""
    return scored(docs, fit(docs, sample_rows)).select(F.col("row.doc_id").alias("doc_id"), "good", (F.col("good") >= threshold).alias("kept"))


def good_documents(docs: DataFrame, threshold: float = 0.3, sample_rows: int = 6000) -> DataFrame:
    """The rows of ``docs`` that reach ``threshold``, with all their columns."""
    return scored(docs, fit(docs, sample_rows)).where(F.col("good") >= threshold).select("row.*")
