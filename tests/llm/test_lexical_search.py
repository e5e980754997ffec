"""Ranked search against plain scoring of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from tilth.llm.ball_tree import BallTree, Rows
from tilth.llm.lexical_search import search_documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _plainly(docs, items, top):
    counts = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    n, words = len(counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        asked, scores = set(TERM.findall((text or "").translate(LOWER))), []
        for i, c in counts:
            m = 50 + 50 * sum(c.values()) * n // words
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in asked if c[t])
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


def _searched(spark, docs, items, **settings):
    found = search_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), **settings)
    return sorted((r.item_id, r.rank, r.doc_id, r.score) for r in found.collect())


def test_equals_plain_scoring(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)] + ["É1", "École", "écoLE", "x-y", "the", "The", "a_b"]
    weights = [1 / (i + 1) for i in range(len(words))]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(words, weights, k=n))
    docs = [(i, text(rng.randrange(1, 80))) for i in range(600)]
    docs += [(1000 + i, "the w7 w250 w7") for i in range(90)] + [(2000, None), (2001, ""), (2002, "-- !"), (2003, text(200_000))]
    items = [(i, text(12)) for i in range(9)] + [(20, "w7 w250 w7"), (21, None), (22, "..."), (23, "unseen words")]
    expected = _plainly(docs, items, 50)
    assert _searched(spark, docs, items) == expected
    assert _searched(spark, docs, items, block=4) == expected
    assert _searched(spark, docs, items + [items[0]], top=3) == _plainly(docs, items, 3)


def test_empty_tables(spark):
    assert _searched(spark, [], [(1, "some words")]) == []
    assert _searched(spark, [(1, "some words")], []) == []


def test_the_tree_opens_few_leaves_and_misses_none():
    rng = np.random.default_rng(2)
    topic = rng.integers(0, 40, 4000)
    rows = [np.unique(np.concatenate([t * 10 + rng.integers(0, 10, 8), 400 + rng.integers(0, 5, 3)])) for t in topic]
    cuts, terms = np.cumsum([0] + [len(r) for r in rows]), np.concatenate(rows)
    docs = Rows(cuts, terms, rng.integers(480, 520, len(terms)))
    queries = Rows(np.array([0, 6, 12]), np.array([30, 31, 33, 35, 38, 401, 110, 112, 113, 114, 115, 117]), np.ones(12))
    tree = BallTree(docs, np.ones(405), queries)
    for query in range(2):
        weight = np.zeros(405, np.int64)
        weight[queries.terms[query * 6 : query * 6 + 6]] = 1
        every, best, opened = docs.dot(weight), [], 0
        for members in tree.leaves(query, lambda: best[-1] if len(best) == 10 else 1):
            best = sorted([*best, *docs.take(members).dot(weight).tolist()], reverse=True)[:10]
            opened += len(members)
        assert best == sorted(every.tolist(), reverse=True)[:10]
        assert opened < len(rows)  # of both queries together, half of all
