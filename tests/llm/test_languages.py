"""Language identification: held-out accuracy, back-off against a plain version, and odd rows, on made-up languages."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from clickpulse.llm import languages

DOCS = "doc_id long, text string, lang string, lang_pred string, score string"
SOUNDS = {"aa": ["ka", "to", "mi", "shé"], "bb": ["ka", "rü", "lo", "ne"], "cc": ["한", "글", "문", "자"]}


def speech(lang, seed, count):
    """Made-up words, many of which occur only once."""
    draw = random.Random(f"{lang}{seed}")
    return " ".join("".join(draw.choices(SOUNDS[lang], k=draw.randrange(1, 5))) for _ in range(count))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, speech(lang, i, 60), lang, "x", "y") for i in range(60) for lang in SOUNDS]
    return languages.fit(spark.createDataFrame(rows + [(900, None, "aa", "", ""), (901, "ka ka", None, "", ""), rows[0]], DOCS))


def test_held_out_texts(spark, model):
    rows = [(i, speech(lang, 1000 + i, 8), lang, "x", "y") for i in range(100) for lang in SOUNDS]
    odd = [(500, None), (501, ""), (502, "12 + 3 ́!"), (503, "ЖЖЖ"), (504, "KA-TO?" * 50_000)]
    docs = spark.createDataFrame(rows + [(*r, None, "", "") for r in odd] + rows[:1], DOCS)
    got = languages.identify(docs, model).collect()
    assert len(got) == len(rows) + len(odd) + 1 and all(0 <= r.score <= 1 for r in got)
    right = [r.lang_pred == lang for r, (_, _, lang, *_) in zip(got, rows)]
    assert np.mean(right) > 0.97
    assert [r.lang_pred for r in got[len(rows) : len(rows) + 3]] == ["und"] * 3 and {r.lang_pred for r in got[len(rows) + 3 : -1]} <= set(SOUNDS)


def test_back_off_equals_a_plain_version(spark):
    """Sums of logarithms, word by word and piece by piece."""
    known = [("kato mi kato shémi", "aa"), ("kato lo rüne", "bb"), ("kato 한글", "cc")]
    model = languages.fit(spark.createDataFrame([(1, t, g, "", "") for t, g in known], DOCS))
    tables = [{g: Counter() for g in model.langs} for _ in range(6)]
    for text, lang in known:
        for word in text.split():
            tables[0][lang][word] += 1
            for n in range(1, 6):
                tables[n][lang].update(p for p in (f" {word} "[i : i + n] for i in range(len(word) + 3 - n)) if p.strip())
    share = lambda n, g, t: math.log((tables[n][g][t] or min(tables[n][g].values(), default=1) / 2) / (tables[n][g].total() + 1))
    words = {g: tables[0][g].total() + 1 for g in model.langs}
    for text in ("kato kato mi", "katomi", "Shé, rü? 글", "zz", "katolo rünemi kk"):
        expected = {g: math.log(words[g] / sum(words.values())) for g in model.langs}
        for word in "".join(c if c.isalpha() else " " for c in text.lower()).split():
            levels = [[word]] + [[p for p in (f" {word} "[i : i + n] for i in range(len(word) + 3 - n)) if p.strip()] for n in range(5, 0, -1)]
            for n, terms in zip((0, 5, 4, 3, 2, 1), levels):
                if hits := [t for t in terms if any(tables[n][g][t] for g in model.langs)]:
                    for g in model.langs:
                        expected[g] += sum(share(n, g, t) for t in hits) / len(hits)
                    break
        assert model.sums(pa.array([text]))[0] == pytest.approx([expected[g] for g in model.langs]), text


def test_nothing_learned(spark):
    empty = spark.createDataFrame([], DOCS)
    model = languages.fit(empty)
    assert languages.identify(empty, model).collect() == []
    assert [tuple(r) for r in languages.identify(spark.createDataFrame([(1, "ka", None, "", "")], DOCS), model).collect()] == [(1, "und", 0.0)]
