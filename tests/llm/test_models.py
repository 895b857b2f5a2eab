"""Learned operators on held-out rows and small made-up cases."""

import random
import string

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from market_movers.llm import jobs
from market_movers.llm.chat_format import rotate_perspectives
from market_movers.llm.language_id import fit_language_model, identify_languages
from market_movers.llm.secret_scan import (
    CANDIDATE, candidates, fit_network, rule_findings, scan_secrets, scan_text)
from market_movers.llm.toxicity import (
    PRIOR, LexiconTrie, Screen, ToxicityModel, choose_terms, fit_toxicity, score_toxicity)
from market_movers.llm.url_filter import judge_pages
from market_movers.llm.vector_search import (
    BLOCK_QUERIES, CHUNK_VECTORS, BestFound, _flags, _query_blocks, nearest_neighbours,
    plan_comparisons)


def test_language_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    langs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    held = jobs.document_languages(spark, folder).where("held_out").join(langs, "doc_id")
    right = held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.97


def test_signs_are_no_letters(spark):
    docs = spark.createDataFrame([(i, t, "fr") for i, t in enumerate(["un deux trois", "un deux", "deux un"] * 5)],
                                 "doc_id long, text string, lang string")
    odd = ["½ ²", "①", "12 ..", "", None, "x²", "deux ½"]
    rows = spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in identify_languages(rows, fit_language_model(docs)).collect()}
    assert [got[i] for i in range(7)] == ["und"] * 5 + ["fr"] * 2


def test_misspelled_and_quoted_terms():
    screen = Screen(LexiconTrie({"stupid": 7.0, "scum": 7.0}, {"vequ": 5.0}))
    rows = screen.findings(["stupid", "stup1d", "he said \"you stupid man\" and left", "scam", None,
                            "vequance", "stupor"])
    assert [round(x, 1) for x in rows[:, 0]] == [7.0, 5.6, 0, 0, 0, 5.0, 0]
    assert rows[2, 1] == 7.0


def test_secret_rules():
    # Made-up credentials.
    text = 'é Password = "abcdefghijkl" AKIAABCDEFGHIJKLMN token:short 0123456789abcdef0 pasſword=abcdefghijkl'
    found = [(text[a:b], kind) for a, b, kind in rule_findings(text)]
    assert found == [('Password = "abcdefghijkl', "assign"), ("AKIAABCDEFGHIJKLMN", "access"),
                     ("0123456789abcdef0", "hex")]


def test_secret_scan_without_network(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "0" * 40)], "doc_id long, text string")
    assert {r.doc_id: len(r.spans) for r in scan_secrets(rows, None).collect()} == {1: 0, 2: 0, 3: 1}


def test_keys_without_a_telling_word_are_found(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    network = fit_network(docs)
    r = random.Random(5)
    letters = string.ascii_letters + string.digits
    texts = [x.text for x in docs.where("length(text) > 200").orderBy("doc_id").limit(300).collect()]
    hits = alarms = 0
    for text in texts:
        at = text.find(" ", 100) + 1
        key = "".join(r.choices(letters, k=24))         # made-up key
        spans = {(s["start"], s["end"]) for s in scan_text(f"{text[:at]}{key} {text[at:]}", network)
                 if s["kind"] == "model"}
        hits += (at, at + 24) in spans
        alarms += len(spans - {(at, at + 24)})
    assert hits >= 0.85 * 300 and alarms <= 0.02 * 300
    names = ["market-movers-session-ranking", "internationalization", "ThisIsSomeLongClassName", "_" * 24]
    assert not any(scan_text(f"see {name} there", network) for name in names)


def test_candidates_are_the_runs_that_no_rule_covers():
    r = random.Random(9)
    for _ in range(300):
        # Made-up text with overlapping, touching and nested findings.
        text = "".join(r.choice(["token=", "AKIA", "0123456789abcdef", "ABCDEFGHIJKLMNOP", "xyzw", " ", "é", '"', "."])
                       for _ in range(30))
        known = rule_findings(text)
        plain = [m.span() for m in CANDIDATE.finditer(text)
                 if not any(a <= m.start() and m.end() <= b for a, b, _ in known)]
        assert list(candidates(text, known)) == plain


def test_reported_abuse_scores_lower():
    # Made-up sentences.
    model = ToxicityModel(LexiconTrie({"stupid": 7.0, "idiot": 7.0}, {}), PRIOR)
    texts = ["You are stupid.", "I said you are stupid.", "They left. You are stupid",
             "She said he was stupid, and reported him for it.", "> you are stupid\nPlease stop.",
             "Er sagte, sie sei stupid.", 'He called him an "idiot".']
    scores = model.scores(Screen(model.trie).findings(texts))
    assert max(scores[3:]) < 0.5 * min(scores[:3])


def test_result_columns_replace_kept_ones_and_ids_stay_exact(spark):
    rows = spark.createDataFrame([(2**60 + 1, "x", "y", None), (None, "x", "y", "idiot")],
                                 "doc_id long, score string, spans string, text string")
    keep = ("doc_id", "score", "spans", "text")
    toxic = score_toxicity(rows, ToxicityModel(LexiconTrie({"idiot": 7.0}, {}), PRIOR), keep=keep)
    secret = scan_secrets(rows, None, keep=keep)
    assert toxic.columns == ["doc_id", "spans", "text", "score"] and secret.columns == ["doc_id", "score", "text", "spans"]
    assert {r.doc_id for r in toxic.collect()} == {r.doc_id for r in secret.collect()} == {2**60 + 1, None}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert score_toxicity(docs, fit_toxicity(docs, labels)).count() == 0
    assert fit_network(docs) is None and scan_secrets(docs, None).count() == 0
    assert rotate_perspectives(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
    assert judge_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_neighbours_against_brute_force(spark):
    r = np.random.default_rng(1)
    centers = r.standard_normal((20, 16))
    points = centers[r.integers(0, 20, 4000)] + 0.4 * r.standard_normal((4000, 16))
    points[1000:2500] = points[7]     # one vector that very many rows share
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [1.0, None] + [0.0] * 14)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, F.col("vec_id") % 20 == 0).toPandas()
    hits = 0
    for query, found in got.groupby("query_id"):
        near = points @ points[query]
        near[query] = -np.inf
        best = np.lexsort((np.arange(4000), -near.round(9)))[:20]
        assert len(found) == 20 and found["score"].to_numpy() == pytest.approx(near[found["vec_id"]])
        hits += len(set(best) & set(found["vec_id"]))
    assert got["query_id"].nunique() == 200 and hits >= 0.9 * 4000
    few = nearest_neighbours(table.where("vec_id < 5"), F.col("vec_id") == 0)
    assert sorted(x.vec_id for x in few.collect()) == [1, 2, 3, 4]
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_best_of_many_chunks():
    r = np.random.default_rng(2)
    points = r.integers(-2, 3, (2 * CHUNK_VECTORS + 10, 4)).astype(float)     # very many ties
    ids = r.permutation(len(points))
    best = BestFound(5)
    leaves = np.sort(r.integers(0, 6, len(points)))
    best.ask(ids[:5], points[:5], np.ones((5, 6), bool))
    best.ask(ids[5:7], points[5:7], np.ones((2, 6), bool))
    best.offer(ids[:900], points[:900], leaves[:900])
    best.offer(ids[900:], points[900:], leaves[900:])
    for own, found in best.rows().groupby("query_id"):
        near = points @ points[ids == own][0]
        order = [i for i in np.lexsort((ids, -near)) if ids[i] != own][:5]
        assert list(found["id"]) == list(ids[order]) and list(found["score"]) == list(near[order])


def test_queries_are_compared_with_the_leaves_they_visit():
    best = BestFound(2)
    best.ask(np.array([1, 2]), np.eye(2), np.array([[True, False], [False, True]]))
    best.offer(np.array([3, 4, 5]), np.array([[1.0, 9.0], [2.0, 9.0], [9.0, 1.0]]), np.array([0, 0, 1]))
    assert best.compared == 3
    assert best.rows().values.tolist() == [[1, 4, 2.0], [1, 3, 1.0], [2, 5, 1.0]]


def test_clustered_vectors_are_found_among_few(spark):
    r = np.random.default_rng(6)
    centers = r.standard_normal((100, 16))
    points = centers[r.integers(0, 100, 12000)] + 0.2 * r.standard_normal((12000, 16))
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    asks = F.col("vec_id") % 20 == 0
    work = plan_comparisons(table, asks, 20, "vec_id", "embedding", 0.97, 20_000)
    work = work.toPandas().sort_values(["block", "stripe", "leaf"])
    compared = 0
    for _, cell in work.groupby(["block", "stripe"]):
        best, asked = BestFound(20), cell["asked"].to_numpy(bool)
        best.ask(cell["id"][asked].to_numpy(), np.array(list(cell["v"][asked])), _flags(cell["leaves"][asked]))
        best.offer(cell["id"][~asked].to_numpy(), np.array(list(cell["v"][~asked])), cell["leaf"][~asked].to_numpy())
        compared += best.compared
    assert compared < 0.5 * 600 * 12000
    hits = 0
    for query, found in nearest_neighbours(table, asks).toPandas().groupby("query_id"):
        near = points @ points[query]
        near[query] = -np.inf
        hits += len(set(np.argsort(-near)[:20]) & set(found["vec_id"]))
    assert hits >= 0.9 * 600 * 20


def test_query_blocks_are_bounded():
    n = BLOCK_QUERIES
    assert _query_blocks({}) == []
    assert _query_blocks({4: n - 1, 5: 1, 6: 1, 7: 2 * n + 1, 8: 3}) == [
        (4, 0, 1), (5, 0, 1), (6, 1, 1), (7, 2, 3), (8, 5, 1)]


def test_every_speaker_is_the_assistant_once(spark):
    # Made-up chat turns.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|end|>"), (1, 2, "bob", None),
             (1, 2, "bob", None), (1, 3, "ann", "Bye"), (2, 0, "system", "alone"), (None, 1, "ann", "lost")]
    got = rotate_perspectives(spark.createDataFrame(
        turns, "conv_id long, turn long, role string, text string")).collect()
    views = {(r.conv_id, r.perspective): r for r in got}
    assert set(views) == {(1, "ann"), (1, "bob"), (None, "ann")}
    ann = views[1, "ann"]
    assert ann.n_messages == 4 and "<|user bob|>\n<|end|>" in ann.text
    assert [ann.text[s.start:s.end] for s in ann.trained] == ["Hi < |end|><|end|>\n", "Bye<|end|>\n"]


def test_url_rules_and_link_graph(spark):
    to = '<a href="https://bad.net/x">'
    pages = [(1, "http://Sub.Example.NET/en/1?q", None), (2, "https://bad.net/x", None), (3, None, None),
             (4, "no host", ""), (5, "https://example.com/de/", ""), (6, "https://example.com/en/", ""),
             (7, "https://farm.info/a", to * 3), (8, "https://x.org/fr/1#y", "")]
    got = {r.page_id: r for r in judge_pages(spark.createDataFrame(
        pages, "page_id long, url string, html string")).collect()}
    assert (got[1].host, got[1].path, got[1].rule) == ("sub.example.net", "/en/1", "example.net/en/")
    assert [got[i].verdict for i in range(1, 9)] == [
        "allow", "block", "allow", "allow", "block", "allow", "block", "allow"]
    assert got[7].distrust > 0 and got[7].trust == 0


def test_link_farms_are_blocked_whatever_their_number(spark):
    # Made-up hosts: twenty link only to a blocked one, the last to many others as well.
    bad = '<a href="https://bad.net/x">'
    others = "".join(f'<a href="https://site{i}.info/">' for i in range(9))
    pages = [(0, "https://bad.net/x", None), *((i, f"https://farm{i}.info/", bad) for i in range(1, 21)),
             (21, "https://news.info/", bad + others)]
    got = judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r.page_id for r in got.where("verdict = 'allow'").collect()} == {21}


def test_random_words_are_no_misspellings():
    r = random.Random(2)
    screen = Screen(LexiconTrie({"disgusting": 7.0}, {}))
    assert not any(screen.weight("".join(r.choices("etaoin", k=8))) for _ in range(2000))


def test_terms_of_rare_languages_are_learned():
    # Made-up counts: a term of a rare language, a common word, and one seen by chance.
    words = pd.DataFrame({"term": ["idiota", "and", "lamp"], "toxic": [40, 3900, 4], "clean": [0, 3900, 0]})
    assert set(choose_terms(words, words.assign(most=words["toxic"]), 4000, 4000)[0]) == {"idiota"}


def test_letters_swapped_across_the_middle():
    trie = LexiconTrie(dict.fromkeys(["stupid", "idiot", "trash", "clown", "moron"], 7.0), {})
    assert all(trie.near(w) == 7.0 for w in ["stpuid", "iidot", "tarsh", "colwn", "mroon"])


def test_long_quotations():
    # Made-up sentences.
    screen = Screen(LexiconTrie({"stupid": 7.0}, {}))
    far = "and they don't see why anybody should ever have believed it at all"
    rows = screen.findings([f"{a}{far}, stupid man, {far}{b} was said" for a, b in ('""', "“”", "„“", "«»", "''")]
                           + [f'"{far}" stupid man "{far}"', f'"{far} stupid\nman"'])
    assert [(r[0], r[1]) for r in rows] == [(0, 7.0)] * 5 + [(7.0, 0)] * 2


def test_parts_of_long_conversations_keep_their_context(spark):
    # Made-up chat turns; bob speaks only once, and numbers 8 to 99 are missing.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "bob", "Hi"),
             *((1, t, "ann", f"line {t}") for t in (2, 3, 4, 5, 6, 7, 100))]
    got = {(r.part, r.perspective): r for r in rotate_perspectives(spark.createDataFrame(
        turns, "conv_id long, turn long, role string, text string"), turns_per_part=4).collect()}
    assert set(got) == {(part, who) for part in (0, 1, 25) for who in ("ann", "bob")}
    final = got[25, "ann"]
    assert final.text.startswith("<|system|>\nBe kind.<|end|>\n") and "line 7" in final.text
    assert [final.text[s.start:s.end] for s in final.trained] == ["line 100<|end|>\n"]
    assert got[25, "bob"].trained == []
