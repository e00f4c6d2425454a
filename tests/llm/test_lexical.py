"""Ranked search against a plain scoring of every document for every item, on small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from clickpulse.llm import lexical

DOCS = "doc_id long, text string, item_id string, term string, score string"
ITEMS = "item_id long, text string, doc_id string, weight string"
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, count):
    held = {i: Counter(terms(text)) for i, text in docs if terms(text)}
    number, words = len(held), sum(map(Counter.total, held.values()))
    texts = Counter(t for c in held.values() for t in c)
    asked, out = {}, []
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    for item, wanted in asked.items():
        scores = []
        for doc, c in held.items():
            m = 10 + 90 * c.total() * number // words
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * texts[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in wanted if c[t])
            scores += [(-score, doc)] if score > 0 else []
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:count], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("block, bundle, shared", [(8192, 256, 100), (40, 3, 0)])
def test_search(spark, block, bundle, shared, monkeypatch):
    for name, value in (("BLOCK_DOCUMENTS", block), ("BUNDLE_ITEMS", bundle), ("SHARED_TERMS", shared)):
        monkeypatch.setattr(lexical, name, value)
    draw = random.Random(5)
    vocabulary = [a + b for a in "The kä mo 1x".split() for b in "ra ti Lo zu pe".split()]
    weights = [3 ** (-i / 2) for i in range(len(vocabulary))]
    text = lambda n: draw.choice([" ", "-", "\x7f "]).join(draw.choices(vocabulary, weights, k=n))
    docs = [(i, text(draw.randrange(1, 60))) for i in range(300)] + [(900, None), (901, " .,- "), (902, text(20_000)), (903, "rare"), (904, "Rare")]
    items = [(i, text(12)) for i in range(12)] + [(3, text(4)), (50, None), (51, "nothing"), (52, "rare"), (None, vocabulary[9])]
    got = lexical.search(
        spark.createDataFrame([(*d, "x", "y", "z") for d in docs], DOCS).repartition(3),
        spark.createDataFrame([(*i, "x", "y") for i in items + items[:1]], ITEMS),
    )
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected(docs, items, 10)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b", "", "", "")], DOCS), spark.createDataFrame([(1, "a", "", "")], ITEMS)
    assert lexical.search(docs.where("false"), items).collect() == []
    assert lexical.search(docs, items.where("false")).collect() == []
    assert [tuple(r)[:3] for r in lexical.search(docs, items).collect()] == [(1, 1, 1)]
