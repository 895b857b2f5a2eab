"""Document operators against plain Python, on texts made up for the tests."""

import hashlib
import random
import re
from itertools import combinations

import pytest

from market_movers.llm import decontamination
from market_movers.llm.decontamination import find_benchmark_passages, hit_words
from market_movers.llm.line_dedup import without_repeated_lines
from market_movers.llm.near_dedup import near_duplicates
from market_movers.llm.source_mix import mix_sources

DOCS = "doc_id long, text string, source string, size string"


def prose(r, n):
    return " ".join(r.choice("abcdefgh") * r.randint(1, 3) + str(r.randint(0, 60)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    r = random.Random(3)
    out = [None, "", "  \t\n", "one", "One", "two words", prose(r, 4000)]
    for _ in range(12):
        base = prose(r, r.choice([12, 40, 90])).split(" ")
        for edits in (0, 0, 1, 1, 2, 4, 9):
            copy = list(base)
            for _ in range(edits):
                copy[r.randrange(len(copy))] = "changed" + str(r.randint(0, 9))
            out.append(" ".join(copy).upper() if edits == 1 else " ".join(copy))
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The column "size" clashes with names that the operators use themselves.
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 7 else None, "x")
                                  for i, t in enumerate(texts)], DOCS)


def shingle_set(text, n):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = [shingle_set(t, 3) for t in texts]
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 85 * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = [low if x == high else x for x in root]
    got = {r.doc_id: r for r in near_duplicates(docs, words=3, percent=85).collect()}
    assert [got[i].component_id for i in range(len(texts))] == root
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_near_duplicates_without_ids_or_rows(spark, docs):
    rows = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (4, "a b c")], "doc_id long, text string")
    got = near_duplicates(rows).collect()
    assert sorted((r.component_id or 0, r.kept) for r in got) == [(0, True), (0, True), (4, True)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_repeated_lines_stay_in_the_last_document(spark):
    common, rare = "A line that many documents share", "a line that only two documents share"
    texts = {1: f"{common}\nshort\n{rare}", 2: f"  {common.upper()}\t\n{common}\nshort", 3: None,
             5: f"x\n{common}", 4: f"{rare}\nshort\n", 6: "\n".join(f"row {i}" for i in range(130))}
    rows = spark.createDataFrame([(k, v, 7) for k, v in texts.items()], "doc_id long, text string, n_lines int")
    got = {r.doc_id: r for r in without_repeated_lines(rows).collect()}
    assert got[1].text == f"short\n{rare}" and (got[1].n_lines, got[1].n_dropped) == (3, 1)
    assert got[2].text == "short" and (got[2].n_lines, got[2].n_dropped) == (3, 2)
    assert got[3].text == "" and got[3].n_lines == 1
    assert all(got[i].text == texts[i] and got[i].n_dropped == 0 for i in (4, 5, 6))
    assert without_repeated_lines(rows.limit(0)).count() == 0


def test_repeated_lines_beyond_the_first_word_of_the_bitmap(spark):
    shared = "this line is long enough to be repeated"
    body = [f"{i} is a line of its own" for i in range(200)]
    rows = spark.createDataFrame(
        [(d, "\n".join(f"{d} {b}" for b in body[:at]) + f"\n{shared}\nend of {d}")
         for d, at in ((1, 63), (2, 64), (3, 190), (4, 1))], "doc_id long, text string")
    got = {r.doc_id: r for r in without_repeated_lines(rows).collect()}
    assert [got[d].n_dropped for d in (1, 2, 3, 4)] == [1, 1, 1, 0]
    assert all(shared not in got[d].text and got[d].text.endswith(f"end of {d}") for d in (1, 2, 3))


def test_mix_reaches_targets_and_repeats(spark):
    r = random.Random(5)
    rows = [(i, "w " * r.randint(1, 60), "big" if i % 2 else ("tiny" if i % 20 == 0 else None), "x")
            for i in range(3000)]
    table = spark.createDataFrame(rows, DOCS)
    got = mix_sources(table).collect()
    sizes = {}
    for row in got:
        sizes.setdefault(row.source, [row.source_size, row.target, 0])[2] += row.taken
        assert row.taken <= 3 * row["size"]
    total = sum(len(t.split()) for _, t, _, _ in rows)
    # In code point order big, tiny, null: weights 1, 2, 3, and tiny stops at three times its size.
    left = total - 3 * sizes["tiny"][0]
    assert sizes["tiny"][1] == 3 * sizes["tiny"][0]
    assert sizes["big"][1] == pytest.approx(left / 4) and sizes[None][1] == pytest.approx(left * 3 / 4)
    assert all(abs(taken - target) <= 60 for _, target, taken in sizes.values())
    again = mix_sources(table.repartition(7)).collect()
    assert sorted((x.doc_id, x.taken) for x in got) == sorted((x.doc_id, x.taken) for x in again)
    assert mix_sources(table.limit(0)).count() == 0


def test_benchmark_windows_equal_brute_force(spark, texts):
    r = random.Random(9)
    items = [("1", prose(r, 30)), ("2", prose(r, 13)), ("3", "short item"), (None, prose(r, 20)),
             ("5", None), ("6", "...")]
    docs = [None, "", "a short, ITEM here; short item", texts[6]]
    for _, text in items[:4]:
        words = text.split()
        docs += [prose(r, 50) + " " + text.upper() + ", " + prose(r, 5), " ".join(words[:12]),
                 " ".join(words[-13:]) + " x " + " ".join(words[-13:])]
    tokens = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower()) for t in docs]
    got = find_benchmark_passages(
        spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
        spark.createDataFrame(items, "item_id string, text string"))
    got = {x.doc_id: x for x in got.withColumn("n_hit", hit_words("spans")).collect()}
    for i, words in enumerate(tokens):
        hit, found = set(), set()
        for item, text in items:
            w = re.findall(r"[a-z0-9]+", (text or "").lower())
            n = min(13, len(w))
            for at in range(len(words) - n + 1 if n else 0):
                if any(words[at:at + n] == w[j:j + n] for j in range(len(w) - n + 1)):
                    hit |= set(range(at, at + n))
                    found |= {item} - {None}
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(words), len(hit), sorted(found))


def test_digest_of_untouched_text_is_that_of_the_text(spark):
    row = without_repeated_lines(spark.createDataFrame([(1, "ü\n\nx")], "doc_id long, text string")).first()
    assert hashlib.sha256(row.text.encode()).hexdigest() == hashlib.sha256("ü\n\nx".encode()).hexdigest()


def test_large_benchmarks_are_searched_part_by_part(spark, monkeypatch):
    # Made-up passages.
    items = spark.createDataFrame([(i, f"passage number{i} here") for i in range(4)], "item_id long, text string")
    docs = items.withColumnRenamed("item_id", "doc_id")
    monkeypatch.setattr(decontamination, "PATTERN_BYTES", 40)
    found = decontamination.find_benchmark_passages(docs, items)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInPandas") == 1
    assert {r.doc_id: r["items"] for r in found.collect()} == {i: [str(i)] for i in range(4)}
