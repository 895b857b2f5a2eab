"""Linked and similar symbols, compared with brute force on made-up symbols."""

import random

from market_movers.operators.components import connected_components
from market_movers.plans.identities import security_identities, similar_texts, unlisted_symbol_suggestions
from tests.quote_files import evening, landed, listing


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_texts_misses_no_pair(spark):
    rng = random.Random(3)
    texts = {"".join(rng.choices("ABé𝒳", k=rng.randint(1, 8))) for _ in range(120)}
    left, right = sorted(texts)[::2], sorted(texts)[1::3]
    got = {tuple(r) for r in similar_texts(spark.createDataFrame([(t,) for t in left], "l string"),
                                           spark.createDataFrame([(t,) for t in right], "r string")).collect()}
    assert got == {(a, b) for a in left for b in right if _edits(a, b) <= 2}


def test_components_follow_long_chains(spark):
    rng = random.Random(1)
    names = [f"n{i:03d}" for i in range(200)]
    rng.shuffle(names)
    chain = list(zip(names[:100], names[1:100]))  # one chain of 100
    star = [(names[100], n) for n in names[101:150]]
    edges = chain + star + [(names[150], names[150])] + chain[:5]
    rng.shuffle(edges)
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a string, b string")).collect()}
    assert roots == {**{n: min(names[:100]) for n in names[:100]}, **{n: min(names[100:150]) for n in names[100:150]},
                     names[150]: names[150]}


def test_renamed_symbols_share_a_security(spark):
    lines = landed(spark, [(1, 4, evening(4))], [
        {"delivery": 1, "symbol": s, "isin": i} for s, i in
        [("OLD", "I1"), ("MID", "I1"), ("MID", " i2"), ("NEW", "I2"), ("ALONE", "I3"), ("NONE", None), ("I1", "I4")]])[1]
    rows = {r.symbol: tuple(r)[1:] for r in security_identities(listing(spark, [("new ", "N", "I2")]), lines).collect()}
    assert rows == {"OLD": ("NEW", 3, 2), "MID": ("NEW", 3, 2), "NEW": ("NEW", 3, 2), "ALONE": ("ALONE", 1, 1),
                    "I1": ("I1", 1, 1)}


def test_suggestions_put_shared_isins_first(spark):
    history = spark.createDataFrame([("ACMEX",), ("LISTED",)], "symbol string")
    lines = landed(spark, [(1, 4, evening(4))], [{"delivery": 1, "symbol": "acmex ", "isin": "I9"}])[1]
    names = listing(spark, [("ACME", "Acme", None), ("ACMEXY", "Acme XY", ""), ("FARAWAY", "Far", "i9"),
                            ("LISTED", "L", None), ("OTHER", "O", "I8")])
    rows = [tuple(r) for r in unlisted_symbol_suggestions(history, lines, names).orderBy("rank").collect()]
    assert rows == [("ACMEX", 1, "FARAWAY", "Far", True, _edits("ACMEX", "FARAWAY")), ("ACMEX", 2, "ACME", "Acme", False, 1),
                    ("ACMEX", 3, "ACMEXY", "Acme XY", False, 1)]
