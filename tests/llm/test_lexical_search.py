"""Ranked search against a plain scoring of every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd

from market_movers.llm import lexical_search
from market_movers.llm.lexical_search import Collection, Index, search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score string, query long, rank long"


def terms(text):
    return [re.sub("[A-Z]+", lambda m: m.group().lower(), w) for w in TERM.findall(text or "")]


def plain_search(docs, items, k):
    counts = [(i, Counter(terms(text))) for i, text in docs]
    total = sum(bool(c) for _, c in counts)
    length = sum(sum(c.values()) for _, c in counts)
    holders = Counter(w for _, c in counts for w in c)
    found = set()
    for item in {i for i, _ in items}:
        wanted = {w for i, text in items if i == item for w in terms(text)}
        scores = []
        for own, held in counts:
            short = 10 + 90 * sum(held.values()) * total // length if length else 0
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holders[w] + 1)))
                        * (10**9 * held[w] // (1000 * held[w] + 8 * short)) for w in wanted if held[w])
            if score and own is not None:
                scores.append((-score, own))
        found |= {(item, rank, own, -score) for rank, (score, own) in enumerate(sorted(scores)[:k], 1)}
    return found


def test_search_equals_plain_scoring(spark, monkeypatch):
    r = random.Random(4)
    words = ["the", "of", "Árbol", "ÁRBOL", "x1", "1", *(f"w{i}" for i in range(60))]

    def text(n):
        return r.choice(" ,_\n").join(r.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    docs = [(i, text(r.randrange(40))) for i in range(400)]
    docs += [(400, None), (401, ""), (402, "..."), (403, "the " * 20000), (None, "w1 w2 w3"), (2**60 + 1, "w50 w51")]
    docs += [(500 + i, "w40 same text") for i in range(30)]     # ties
    items = [(i, text(12)) for i in range(20)] + [(3, "w59"), (21, None), (22, ""), (23, "w40 Same"), (24, "nowhere")]
    rows = spark.createDataFrame([(*d, "x", 1, 2) for d in docs], SCHEMA)
    asked = spark.createDataFrame(items, "item_id long, text string")
    expected = plain_search(docs, items, 10)
    assert {tuple(x) for x in search_documents(rows, asked).collect()} == expected
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 300)     # several passes
    assert {tuple(x) for x in search_documents(rows, asked).collect()} == expected
    assert search_documents(rows.limit(0), asked).count() == 0
    assert search_documents(rows, asked.limit(0)).count() == 0


def test_skipping_changes_no_result(monkeypatch):
    r = np.random.default_rng(3)
    rows = [(i, int(r.integers(5, 60)), np.flatnonzero(r.random(40) < 1 / np.arange(1, 41))) for i in range(3000)]
    table = pd.DataFrame([(i, n, t, r.integers(1, 4, len(t))) for i, n, t in rows],
                         columns=["id", "n", "terms", "counts"]).sample(frac=1, random_state=1)
    holders = Counter(int(t) for _, _, held in rows for t in held)
    collection = Collection(3000, sum(n for _, n, _ in rows), holders)
    query = np.arange(0, 40, 2)
    results = []
    for size in (64, 10_000):
        monkeypatch.setattr(lexical_search, "RANGE_DOCS", size)
        index = Index(table, collection)
        results.append([x.tolist() for x in index.search(query, 10)])
    scores = np.zeros(3000, np.int64)
    for t in query.tolist():
        scores[index.lists[t].docs] += index.lists[t].gains
    best = np.lexsort((np.arange(3000), -scores))[:10]
    assert results == [[best.tolist(), scores[best].tolist()]] * 2
