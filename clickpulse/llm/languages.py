"""Language identification: whole words first, shorter and shorter pieces of words where they are unknown.

The model holds how often each word and each run of ``LONGEST_PIECE`` down to 1
characters (the blanks around a word included) occurs in each language.  A known
word adds the logarithm of its frequency.  An unknown word backs off to the longest
pieces of which any is known, and adds their mean.  A text belongs to the language
with the highest sum, and its score is that language's probability.

Words are runs of letters and their marks, in lower case.  A text that is null or has
no letter is ``und`` with score 0, as is every text when nothing was learned.  Rows that
repeat count each time, other columns never matter, and an empty table gives an
empty result.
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
from clickpulse.llm.words import Words, gram_hashes, mixed, slices, split_words, word_hashes

LONGEST_PIECE = 5
UNKNOWN = "und"


def letter_words(texts: pa.Array) -> Words:
    """The words of each text, in lower case."""
    return split_words(pc.replace_substring_regex(pc.utf8_lower(texts.cast(pa.large_string())), r"[^\pL\pM]+", " "))


def code_points(words: Words, of: np.ndarray) -> np.ndarray:
    """The characters of the chosen words, with one blank before, between and after them."""
    data = words.data.tobytes()
    chosen = [data[start:end] for start, end in zip(words.starts[of].tolist(), words.ends[of].tolist())]
    return np.frombuffer(b" ".join([b"", *chosen, b""]).decode().encode("utf-32-le"), np.uint32)


def word_pieces(codes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each run of ``length`` characters within one word and the blanks around it, and the number of the word."""
    blank = codes == 0x20
    before = np.concatenate([[0], np.cumsum(blank)])
    first = np.arange(max(len(codes) - length + 1, 0))
    inner = before[first + max(length - 1, 1)] - before[first + 1]
    first = first[(inner == 0) & (before[first + length] - before[first] < length)]
    return gram_hashes(mixed(codes.astype(np.uint64)), length)[first], before[first + 1] - 1


@dataclass
class Terms:
    """Sorted terms of one length; the languages of term ``i``, and what each gains by it, stand from ``first[i]`` to ``first[i + 1]``."""

    keys: np.ndarray
    first: np.ndarray
    langs: np.ndarray
    gains: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Which ``keys`` are known; and for each of their entries, the place in ``keys``, the language and the gain."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), *(np.empty(0, t) for t in (np.int64, np.int64, float))
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = self.keys[at] == keys
        which = np.flatnonzero(known)
        place, entry = _spread(self.first[at[which]], self.first[at[which] + 1])
        return known, which[place], self.langs[entry], self.gains[entry]


def _spread(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of each range, and the place of their range."""
    sizes = ends - starts
    place = np.repeat(np.arange(len(sizes)), sizes)
    return place, np.arange(len(place)) + (starts - np.cumsum(sizes) + sizes)[place]


@dataclass
class Model:
    """``floors`` are logarithms of the frequency of an unseen term, by length (0: whole words) and language; the last row is for no evidence."""

    langs: list[str]
    prior: np.ndarray
    floors: np.ndarray
    terms: list[Terms]

    def sums(self, texts: pa.Array) -> np.ndarray:
        """One row for each text, one column for each language."""
        words, width = letter_words(texts), len(self.langs)
        keys, one, which = np.unique(word_hashes(words), return_index=True, return_inverse=True)
        known, *entries = self.terms[0].find(keys)
        level, found = np.where(known, 0, LONGEST_PIECE + 1), [entries]
        unknown = np.flatnonzero(~known)
        codes = code_points(words, one[unknown])
        for length in range(LONGEST_PIECE, 0, -1):
            pieces, owner = word_pieces(codes, length)
            still = level[unknown[owner]] > LONGEST_PIECE
            pieces, owner = pieces[still], unknown[owner[still]]
            known, piece, lang, gain = self.terms[length].find(pieces)
            times = np.bincount(owner[known], minlength=len(keys))
            level[times > 0] = length
            found.append((owner[piece], lang, gain / times[owner[piece]]))
        word, lang, gain = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(word, kind="stable")
        edges = np.searchsorted(word[order], np.arange(len(keys) + 1))
        token, entry = _spread(edges[which], edges[which + 1])
        gains = np.bincount(words.rows[token] * width + lang[order][entry], gain[order][entry], len(texts) * width)
        levels = np.bincount(words.rows * len(self.floors) + level[which], minlength=len(texts) * len(self.floors))
        return gains.reshape(-1, width) + levels.reshape(-1, len(self.floors)) @ self.floors + self.prior


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, length, term, times`` over all rows of ``docs`` (``text, lang``); length 0 is a whole word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, lang = letter_words(part["text"]), part["lang"].dictionary_encode()
                keys, one, which = np.unique(word_hashes(words), return_index=True, return_inverse=True)
                codes = code_points(words, one)
                terms = [(keys, np.arange(len(keys))), *(word_pieces(codes, n) for n in range(1, LONGEST_PIECE + 1))]
                spoken = lang.indices.to_numpy()[words.rows]
                for number, name in enumerate(lang.dictionary.to_pylist()):
                    times = np.bincount(which[spoken == number], minlength=len(keys))
                    for length, (hashes, owner) in enumerate(terms):
                        used = times[owner] > 0
                        term, place = np.unique(hashes[used], return_inverse=True)
                        columns = [np.full(len(term), length, np.int32), term.astype(np.int64), np.bincount(place, times[owner[used]], len(term)).astype(np.int64)]
                        yield pa.RecordBatch.from_arrays([pa.array([name] * len(term), pa.string()), *map(pa.array, columns)], ["lang", "length", "term", "times"])

    schema = "lang string, length int, term long, times long"
    return docs.select("text", "lang").mapInArrow(count, schema).groupBy("lang", "length", "term").agg(F.sum("times").alias("times"))


def fit(docs: DataFrame, terms: int = 1_000_000, languages: int = 500) -> Model:
    """Learn from all rows of ``docs`` (``text, lang``) that name a language.

    The model keeps the commonest ``languages`` and, shared out evenly among them and
    the lengths, the ``terms`` commonest terms; of equally common ones, all or none.
    """
    counts = stored(term_counts(docs.select(F.col("text").cast("string"), F.col("lang").cast("string")).where("lang IS NOT NULL")), "language-terms")
    totals = counts.groupBy("lang").pivot("length", list(range(LONGEST_PIECE + 1))).agg(F.sum("times")).na.fill(0)
    totals = totals.orderBy(F.desc("0"), "lang").limit(languages).collect()
    langs = sorted(r["lang"] for r in totals)
    total = np.array([r[1:] for r in sorted(totals, key=lambda r: r["lang"])], float).reshape(len(langs), LONGEST_PIECE + 1).T
    each = terms // max((LONGEST_PIECE + 1) * len(langs), 1)
    # How many terms occur how often: a short table, which tells from where on they fit.
    grouped = counts.where(F.col("lang").isin(langs)).groupBy("lang", "length", "times").agg(F.count("*").alias("terms"))
    so_far = F.sum("terms").over(Window.partitionBy("lang", "length").orderBy(F.desc("times")))
    cuts = grouped.withColumn("terms", so_far).where(F.col("terms") <= each).groupBy("lang", "length").agg(F.min("times").alias("least"))
    kept = counts.join(stored(cuts, "commonest-terms"), ["lang", "length"]).where("times >= least").toArrow()

    length, term, times = (kept[c].to_numpy() for c in ("length", "term", "times"))
    lang = np.searchsorted(np.array(langs, object), kept["lang"].to_numpy()) if langs else np.empty(0, np.int64)
    floors, tables = np.zeros((LONGEST_PIECE + 2, len(langs))), []
    for n in range(LONGEST_PIECE + 1):
        picked = np.flatnonzero(length == n)
        picked = picked[np.lexsort((lang[picked], term[picked].astype(np.uint64)))]
        least = np.full(len(langs), np.inf)
        np.minimum.at(least, lang[picked], times[picked] / 2)
        least[np.isinf(least)] = 0.5
        floors[n] = np.log(least / (total[n] + 1)) if langs else 0
        keys, first = np.unique(term[picked].astype(np.uint64), return_index=True)
        tables.append(Terms(keys, np.append(first, len(picked)), lang[picked], np.log(times[picked] / least[lang[picked]])))
    return Model(langs, np.log((total[0] + 1) / (total[0] + 1).sum()) if langs else np.zeros(0), floors, tables)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs`` (``doc_id, text``)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def judged(texts: pa.Array) -> pa.Array:
        names, scores, model = [], [], shared.value
        for part in slices(pa.RecordBatch.from_arrays([texts], ["text"])):
            readable = pc.match_substring_regex(part["text"], r"\pL").fill_null(False).to_numpy(zero_copy_only=False)
            if not model.langs:
                readable[:] = False
            else:
                sums = model.sums(part["text"])
                best = sums.argmax(axis=1)
                chance = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
            names += [model.langs[best[i]] if ok else UNKNOWN for i, ok in enumerate(readable)]
            scores += [float(chance[i]) if ok else 0.0 for i, ok in enumerate(readable)]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return docs.select("doc_id", judged(F.col("text").cast("string")).alias("judged")).select("doc_id", "judged.*")
