"""Divergence of sources against sums over plain dictionaries."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from market_movers.llm import source_divergence
from market_movers.llm.source_divergence import SegmentTrees, compare_sources, shares

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_comparison(docs, top_terms):
    counts, holders, found = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in docs:
        words = [re.sub("[A-Z]+", lambda m: m.group().lower(), w) for w in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(words)
        holders[lang or ""].update(set(words))
    for lang, held in holders.items():
        known = {w for w, n in held.items() if n >= 3}
        own = {s: {w: c[w] for w in known} for (x, s), c in counts.items() if x == lang}
        everything = {w: sum(c[w] for c in own.values()) for w in known}

        def share(c):
            return {w: 1 + 10**9 * (n + 1) // (sum(c.values()) + len(known)) for w, n in c.items()}
        q = share(everything)
        for source, c in own.items():
            p = share(c)
            pairs = [(-sum((p[w] - o[w]) ** 2 // o[w] for w in known), s)
                     for s, o in ((s, share(x)) for s, x in own.items() if s != source)]
            terms = [(-((p[w] - q[w]) ** 2 // q[w]), w) for w in known if c[w] and p[w] > q[w]]
            for part, listed in (("pair", sorted(pairs)), ("term", sorted(terms)[:top_terms])):
                found |= {(lang, source, part, item, -v, rank) for rank, (v, item) in enumerate(listed, 1)}
    return found


def test_comparison_equals_plain_sums(spark, monkeypatch):
    r = random.Random(8)
    words = [*(f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(300)), "Él", "él", "ÉL"]
    docs = [(" ".join(r.choices(words, [1 / (i + 1) for i in range(303)], k=r.randrange(30))),
             r.choice(["en", "fr", None]), f"s{r.randrange(9)}") for _ in range(400)]
    docs += [(None, "en", "silent"), ("", None, None), ("once", "es", "a"), (None, "es", "b"), ("1 2", "xx", "only")]
    rows = spark.createDataFrame([(*d, 1, "x") for d in docs],
                                 "text string, lang string, source string, n long, term string")
    expected = plain_comparison(docs, 20)
    assert {tuple(x) for x in compare_sources(rows, top_terms=20).collect()} == expected
    monkeypatch.setattr(source_divergence, "SEGMENT_TERMS", 50)      # many segments and blocks
    monkeypatch.setattr(source_divergence, "BLOCK_SOURCES", 3)
    assert {tuple(x) for x in compare_sources(rows, top_terms=20).collect()} == expected
    assert compare_sources(rows.limit(0)).count() == 0


def test_equal_stretches_share_nodes():
    counts = np.zeros((3, 1000), np.int64)
    counts[0, :8] = counts[1, 8:16] = np.arange(8)
    counts[2] = counts[0]
    trees = SegmentTrees(counts)
    assert trees.roots[0] == trees.roots[2] != trees.roots[1]
    assert sum(map(len, trees.levels)) < 40
    left, right, places = trees.count_pairs(0, 1)
    assert dict(zip(zip(left.tolist(), right.tolist()), places.tolist())) == {
        (0, 0): 986, **{(i, 0): 1 for i in range(1, 8)}, **{(0, i): 1 for i in range(1, 8)}}


def test_shares_are_exact():
    total = 8 * 10**15 + 7
    counts = np.array([0, 1, 12345678901234, total - 1])
    assert shares(counts, total).tolist() == [1 + 10**9 * (int(c) + 1) // total for c in counts]
