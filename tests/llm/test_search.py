"""Ranked search against a plain reading of its scores."""

from __future__ import annotations

import math
import random
import re

import pytest

from crashlens.llm import search as module
from crashlens.llm.search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def plain_search(docs, items, k):
    held = [(doc_id, terms(text)) for doc_id, text in docs]
    held = [(doc_id, words) for doc_id, words in held if words]
    n_docs, length = len(held), sum(len(words) for _, words in held)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, words in held:
            m, score = 75 + 25 * len(words) * n_docs // length, 0
            for term in terms(text):
                tf, df = words.count(term), sum(term in other for _, other in held)
                if tf:
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 12 * m))
            if score:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_docs", [8192, 40])
def test_equals_scoring_every_document(spark, monkeypatch, block_docs):
    monkeypatch.setattr(module, "BLOCK_DOCS", block_docs)
    monkeypatch.setattr(module, "BLOCK_ITEMS", 3)
    draw = random.Random(5)
    words = ["the", "The", "of", "É", "é", "x-ray", "a_b", "7up", "漢字", " ", *[f"w{i}" for i in range(40)]]
    weights = [60, 20, 30, *[3] * 7, *[40 / (i + 1) for i in range(40)]]
    text = lambda n: " ".join(draw.choices(words, weights, k=n))
    docs = [(i, text(draw.choice([1, 5, 30, 200]))) for i in range(150)]
    docs += [(i + 1000, docs[3][1]) for i in range(30)] + [(2000, None), (2001, ""), (2002, "... \n")]
    items = [(i, text(12)) for i in range(7)] + [(7, None), (8, "unseen"), (9, "the the of"), (10, docs[3][1])]
    found = search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(items, "item_id long, text string"), k=5)
    assert sorted(map(tuple, found.collect())) == plain_search(docs, items, 5)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", 0), (1, "a b", 0), (None, "a", 0), (2, "c", 0)], "doc_id long, text string, score int")
    items = spark.createDataFrame([(5, "a"), (5, "a")], "item_id long, text string")
    assert [(r.rank, r.doc_id) for r in search(docs, items).orderBy("rank").collect()] == [(1, None), (2, 1), (3, 1)]
    assert search(docs.limit(0), items).collect() == []
    assert search(docs, items.limit(0)).collect() == []
