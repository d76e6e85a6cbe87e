"""Ranked search against scoring every document. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from gamelake.llm import search


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def _brute(docs, items, best):
    counts = [(r[0], Counter(_terms(r[1]))) for r in docs]
    counts = [(i, c) for i, c in counts if c]
    total = sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text, *_ in items:
        scores = []
        for doc, c in counts:
            m = 50 + (50 * c.total() * len(counts)) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holding[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 20 * m))
                for t in set(_terms(text))
                if c[t]
            )
            if score > 0:
                scores.append((-score, doc is None, doc, score))
        rows += [(item, i + 1, x[2], x[3]) for i, x in enumerate(sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:best])]
    return rows


@pytest.mark.parametrize("step, tree, block", [(4096, 2_000_000, 1 << 20), (3, 500, 1 << 20), (20, 2_000_000, 60)])
def test_ranks_equal_scoring_everything(spark, monkeypatch, step, tree, block):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(120)]
    draw = lambda n: " ".join(rng.choices(words, [1 / (i + 1) for i in range(120)], k=n))
    docs = [(i, draw(rng.randrange(1, 60)), i % 3, "x") for i in range(600)]
    docs += [(1000 + i, docs[7][1].upper(), 0, "x") for i in range(70)]  # more equal scores than places
    docs += [(2000, None, 0, "x"), (2001, "", 0, "x"), (2002, "-- !", 0, "x"), (None, docs[3][1], 0, "x"), (2003, "w1 " * 30_000, 0, None), (5, docs[5][1], 2, "x")]
    items = [(i, draw(12), 0) for i in range(12)] + [(20, None, 0), (21, "unseen words", 0), (22, docs[7][1], 0), (23, "w100 w101 É", 0)]
    monkeypatch.setattr(search, "STEP", step)
    monkeypatch.setattr(search, "TREE_COUNTS", tree)
    table = spark.createDataFrame(docs, "doc_id long, text string, item int, score string").repartition(4)
    asked = spark.createDataFrame(items, "item_id long, text string, rank int")
    got = search.ranked_documents(table, asked, best=20, block_bytes=block).collect()
    assert sorted(map(tuple, got), key=str) == sorted(_brute(docs, items, 20), key=str)


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert search.ranked_documents(docs.limit(0), items).count() == 0
    assert search.ranked_documents(docs, items.limit(0)).count() == 0
    assert search.ranked_documents(docs, items).count() == 1
