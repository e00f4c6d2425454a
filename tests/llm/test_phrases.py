"""Collocations against a plain count of all phrases, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from clickpulse.llm import phrases

DOCS = "doc_id long, text string, lang string, phrase string, times string, a string"


def made_up_texts():
    """Frequent words, set phrases, marks, odd white space, null and empty texts, repeated rows and a null language."""
    draw, texts = random.Random(3), [None, "", " \n", "one", "a a a a a a a a a a a a", "Ü, ü! \x0b İ\tx"]
    for i in range(300):
        words = draw.choices("The cat sat on mat É".split(), k=draw.randrange(1, 40))
        for _ in range(3):
            words.insert(draw.randrange(len(words) + 1), draw.choice(["New York", "ice\t cream van", "as soon as possible now", "x, y"]))
        texts.append(draw.choice([" ", "  ", ". ", "\n"]).join(words))
    rows = [(i, text, [None, "und", "en", "de"][i % 4]) for i, text in enumerate(texts)]
    return rows + rows[20:25] + [(-1, " ".join(draw.choices("the cat sat".split(), k=5000)), "de")]


def expected(rows, least, per_lang):
    times, total = Counter(), Counter()
    for _, text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            times.update((lang or "und", *words[i : i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    frequent = {p: a for p, a in times.items() if a >= least and len(p) > 2}
    inside = {(p[0], *p[i : i + n]) for p, a in frequent.items() for n in range(2, len(p) - 1) for i in range(1, len(p) - n + 1) if times[(p[0], *p[i : i + n])] <= a}
    found = []
    for p, a in frequent.items():
        if p not in inside:
            cuts = [(1000 * a * total[p[0]] // (times[p[:k]] * times[(p[0], *p[k:])]), k) for k in range(2, len(p))]
            score, k = min(cuts)
            found.append((p[0], -score, -a, " ".join(p[1:]).encode(), times[p[:k]], times[(p[0], *p[k:])], total[p[0]]))
    out, rank = [], Counter()
    for lang, score, a, phrase, left, right, n in sorted(found):
        rank[lang] += 1
        if rank[lang] <= per_lang:
            out.append((lang, rank[lang], phrase.decode(), -a, left, right, n, -score))
    return out


@pytest.mark.parametrize("shared", [phrases.SHARED_SURVIVORS, 0])
def test_collocations(spark, shared, monkeypatch):
    monkeypatch.setattr(phrases, "SHARED_SURVIVORS", shared)
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], DOCS).repartition(4)
    got = sorted(tuple(r) for r in phrases.collocations(docs, least=8, per_lang=40).collect())
    assert got == expected(rows, 8, 40) and len({r[0] for r in got}) == 3 and len(got) > 60


def test_summary_keeps_frequent_keys():
    """However the counts are split and merged, no key counted often enough is lost, and the size stays bounded."""
    draw = np.random.default_rng(1)
    seen = np.concatenate([draw.integers(0, 1 << 32, 400_000), np.repeat(np.arange(50), 100)]).astype(np.uint32)
    draw.shuffle(seen)
    summary = phrases.Summary(len(seen) // 100 + 1)
    for part in np.array_split(seen, 70):
        summary.add(*np.unique(part, return_counts=True))
        summary.merge()
        assert len(summary.keys) <= summary.capacity
    assert summary.lost < 100 and set(range(50)) <= set(summary.reaching(100).tolist()) and len(summary.keys) <= summary.capacity


def test_no_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCS)).collect() == []
    assert phrases.collocations(spark.createDataFrame([(1, None, None, "", "", "")], DOCS)).collect() == []
