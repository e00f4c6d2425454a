"""Collocations: phrases whose words stand together far more often than their parts would by chance.

Two passes over the texts find every phrase that occurs at least ``least`` times
in a language, without a table of all phrases:

1. Each task counts its phrases as short fingerprints, dealt by hash to hash
   partitions.  Every hash partition merges these counts into one Misra-Gries
   summary, whose capacity exceeds the partition's mass divided by ``least``.
   Such a summary loses less than ``least`` counts of any phrase, so every frequent
   phrase is among the survivors.
2. The survivors are counted exactly, by their text.

Phrases don't cross the marks ``.,;:!?`` or line ends.  Null texts have no words, a
null language counts as ``und``, rows that repeat count each time, other columns
never matter, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.recode import LOWER, recoded
from clickpulse.llm.store import stored
from clickpulse.llm.words import Words, gram_hashes, slices, split_words, word_hashes

LONGEST = 5
#: Survivors up to this number (8 bytes each) are sent to all tasks; more are joined instead.
SHARED_SURVIVORS = 8_000_000
UNKNOWN = "und"

_MARKED = LOWER.copy()  # marks that end a piece become line ends
_MARKED[[*b".,;:!?", *range(0x0A, 0x0E)]] = 0x0A


def phrase_hashes(part: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """The words of ``part`` (``text, lang``); the hash, first word and length of every phrase of up to ``LONGEST`` words.

    Equal phrases of different languages have different hashes.
    """
    words = split_words(recoded(part["text"], _MARKED))
    hashes, rows = word_hashes(words), words.rows
    lang = part["lang"].fill_null(UNKNOWN).dictionary_encode()
    salts = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little") for x in lang.dictionary.to_pylist()], np.uint64)
    salt = salts[lang.indices.to_numpy()][rows]
    # Rows and pieces only go up, so their sum is equal for two words only if both are.
    piece = np.cumsum(words.data == 0x0A)[words.starts] + rows
    found = []
    for length in range(1, min(LONGEST, len(hashes)) + 1):
        first = np.flatnonzero(piece[length - 1 :] == piece[: len(piece) - length + 1])
        found.append((gram_hashes(hashes, length)[first] ^ salt[first], first, np.full(len(first), length)))
    return words, *(np.concatenate(x) for x in zip(*found, (np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))))


def fingerprints(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The hash partition of each phrase (above) and 32 bits that tell its phrases apart (below)."""
    low = np.uint64(0xFFFFFFFF)
    return ((hashes >> np.uint64(32)) % np.uint64(parts) << np.uint64(32)) | (hashes & low)


class Summary:
    """A mergeable Misra-Gries summary of counted keys.

    ``lost`` is the most that any key's count may have shrunk; it stays below the
    mass of all keys divided by ``capacity``.
    """

    def __init__(self, capacity: int):
        self.capacity, self.lost = capacity, 0
        self.keys, self.counts = np.empty(0, np.uint32), np.empty(0, np.int64)
        self.waiting, self.waiting_rows = [], 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.waiting_rows += len(keys)
        if self.waiting_rows > max(self.capacity, 1 << 18):
            self.merge()

    def merge(self) -> None:
        keys, counts = (np.concatenate(x) for x in zip((self.keys, self.counts), *self.waiting))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.diff(keys, prepend=keys[:1] + np.uint32(1)))
        self.keys, self.counts = keys[first], np.add.reduceat(counts[order], first) if len(first) else counts
        self.waiting, self.waiting_rows = [], 0
        if len(self.keys) > self.capacity:
            cut = np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1]
            held = self.counts > cut
            self.keys, self.counts, self.lost = self.keys[held], self.counts[held] - cut, self.lost + int(cut)

    def reaching(self, least: int) -> np.ndarray:
        """The keys that may have been counted ``least`` times."""
        self.merge()
        return self.keys[self.counts + self.lost >= least]


def survivors(texts: DataFrame, least: int, parts: int) -> DataFrame:
    """``fingerprint``: those of all phrases of ``texts`` (``text, lang``) that may occur ``least`` times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                keys, counts = np.unique(fingerprints(phrase_hashes(part)[1], parts), return_counts=True)
                owner = (keys >> np.uint64(32)).astype(np.int64)
                edges = np.searchsorted(owner, np.arange(parts + 1))
                held = np.flatnonzero(np.diff(edges))
                runs = list(zip(edges[held].tolist(), edges[held + 1].tolist()))
                short, times = keys.astype(np.uint32), counts.astype(np.uint32)
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": pa.array(held, pa.int32()),
                        "mass": pa.array([int(counts[a:b].sum()) for a, b in runs], pa.int64()),
                        "keys": pa.array([short[a:b].tobytes() for a, b in runs], pa.binary()),
                        "counts": pa.array([times[a:b].tobytes() for a, b in runs], pa.binary()),
                    }
                )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(part: int, summary: Summary) -> pa.RecordBatch:
            keys = (np.uint64(part) << np.uint64(32)) | summary.reaching(least).astype(np.uint64)
            return pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64))], ["fingerprint"])

        current, summary = None, None
        for batch in batches:
            for part, mass, keys, counts in zip(*(batch[c].to_pylist() for c in ("part", "mass", "keys", "counts"))):
                if part != current:
                    if summary:
                        yield result(current, summary)
                    current, summary = part, Summary(mass // least + 1)
                summary.add(np.frombuffer(keys, np.uint32), np.frombuffer(counts, np.uint32).astype(np.int64))
        if summary:
            yield result(current, summary)

    counted = texts.mapInArrow(count, "part int, mass long, keys binary, counts binary")
    # The window brings the rows of a hash partition together, with their whole mass on each.
    whole = counted.withColumn("mass", F.sum("mass").over(Window.partitionBy("part")))
    return whole.select("part", "mass", "keys", "counts").mapInArrow(merge, "fingerprint long")


def phrase_counts(texts: DataFrame, least: int, parts: int) -> DataFrame:
    """``lang, phrase, times`` of all phrases that occur ``least`` times; the empty phrase counts all words."""
    spark = texts.sparkSession
    found = stored(survivors(texts, least, parts), "frequent-phrases")
    shared = None
    if found.count() <= SHARED_SURVIVORS:
        keys = found.toArrow()["fingerprint"].to_numpy().astype(np.uint64)
        shared = spark.sparkContext.broadcast(np.sort(keys))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, hashes, first, length = phrase_hashes(part)
                short = fingerprints(hashes, parts)
                if shared is not None:
                    known = shared.value
                    at = np.searchsorted(known, short)
                    held = np.flatnonzero(known[np.minimum(at, len(known) - 1)] == short) if len(known) else []
                    hashes, first, length, short = hashes[held], first[held], length[held], short[held]
                _, one, times = np.unique(hashes, return_index=True, return_counts=True)
                data, rows = words.data.tobytes(), words.rows
                starts, ends = words.starts.tolist(), words.ends.tolist()
                phrases = [b" ".join(data[starts[i] : ends[i]] for i in range(at, at + n)) for at, n in zip(first[one].tolist(), length[one].tolist())]
                langs = part["lang"].fill_null(UNKNOWN)
                yield pa.RecordBatch.from_pydict(
                    {
                        "lang": pa.concat_arrays([langs.take(pa.array(rows[first[one]])), langs]),
                        "phrase": pa.concat_arrays([pa.array(phrases, pa.binary()), pa.array([b""] * len(langs), pa.binary())]).cast(pa.string()),
                        "times": np.concatenate([times, words.counts]),
                        "fingerprint": np.concatenate([short[one].astype(np.int64), np.full(len(langs), -1)]),
                    }
                )

    counted = texts.mapInArrow(count, "lang string, phrase string, times long, fingerprint long")
    if shared is None:
        words = counted.where("phrase = ''")
        counted = counted.where("phrase <> ''").join(found, "fingerprint", "left_semi").unionByName(words)
    return counted.groupBy("lang", "phrase").agg(F.sum("times").alias("times")).where(f"times >= {least} OR phrase = ''")


def collocations(docs: DataFrame, least: int = 100, per_lang: int = 2000, parts: int | None = None) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``per_lang`` most telling phrases of two to five words in each language.

    Of ``n`` words in all, ``a`` is how often the phrase occurs, at least ``least``
    times.  Cut in two, its parts occur ``l`` and ``r`` times, and ``score`` is
    ``floor(1000 * a * n / (l * r))`` for the cut where that is lowest (ties: the
    shorter first part).  A phrase that only occurs inside one longer phrase is left
    out.  ``parts`` is the number of hash partitions.
    """
    spark = docs.sparkSession
    parts = parts or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    counts = stored(phrase_counts(texts, least, parts), "phrase-counts")

    phrases = counts.where("phrase LIKE '% %'").withColumn("words", F.split("phrase", " ", -1)).withColumnRenamed("times", "a")
    joined = lambda start, length: F.concat_ws(" ", F.slice("words", start, length))
    size = F.size("words")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, size).alias("right"))
    for side, times in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("times").alias(times)), ["lang", side])
    totals = stored(counts.where("phrase = ''").select("lang", F.col("times").alias("n")), "language-sizes")
    # Products pass 64 bits; decimals hold them for up to 10^17 words.
    score = F.expr("(CAST(a AS DECIMAL(17,0)) * CAST(n AS DECIMAL(17,0)) * 1000BD) div (CAST(l AS DECIMAL(17,0)) * CAST(r AS DECIMAL(17,0)))")
    scored = cuts.join(totals, "lang").withColumn("score", score)
    best = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("best"))

    # A longer phrase occurs as often as one inside it only if so does every phrase between them.
    longer = phrases.where(size > 2).select("lang", "a", F.explode(F.array(joined(F.lit(1), size - 1), joined(F.lit(2), size - 1))).alias("phrase"))
    inside = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = best.join(inside, ["lang", "phrase"], "left").where("longer IS NULL OR longer < best.a")
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("best.a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_lang)
    return ranked.select("lang", "rank", "phrase", *[f"best.{c}" for c in ("a", "l", "r", "n", "score")])
