"""Operators against short plain versions, on random rows made up for the tests."""

import random
import re
from collections import defaultdict
from fractions import Fraction

from market_movers.llm.chat_format import rotate_perspectives
from market_movers.llm.line_dedup import without_repeated_lines
from market_movers.llm.secret_scan import scan_secrets
from market_movers.llm.source_mix import mix_sources
from market_movers.llm.url_filter import judge_pages

BLANK = " \t\n\v\f\r"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_lines_kept(spark):
    r = random.Random(11)
    lines = ["", " ", "short", "É" * 20, "é" * 20, "A" * 19, *(f"{i} a line long enough to count" for i in range(8))]
    docs = {i: "\n".join(r.choice(["", " ", "\t", "\r"]) + r.choice((str, str.upper))(r.choice(lines)) + r.choice(["", "\f "])
                         for _ in range(r.randint(0, 9))) for i in range(40)} | {40: None}
    holders = defaultdict(set)
    for i, text in docs.items():
        for line in (text or "").split("\n"):
            holders[lower(line.strip(BLANK))].add(i)
    expected = {}
    for i, text in docs.items():
        own = (text or "").split("\n")
        keys = [lower(line.strip(BLANK)) for line in own]
        kept = [line for line, k in zip(own, keys) if len(k) < 20 or len(holders[k]) < 3 or i == max(holders[k])]
        expected[i] = (len(own), len(own) - len(kept), "\n".join(kept))
    got = without_repeated_lines(spark.createDataFrame(list(docs.items()), "doc_id long, text string"))
    assert {x.doc_id: (x.n_lines, x.n_dropped, x.text) for x in got.collect()} == expected
    assert sum(x[1] for x in expected.values()) > 30


def test_targets_and_copies(spark):
    r = random.Random(12)
    rows = [(i, "w " * r.randint(0, 40), r.choice(["a", "a", "a", "a", "B", "é", None, "z"])) for i in range(400)]
    size = defaultdict(int)
    for _, text, source in rows:
        size[source] += len(text.split())
    names = sorted((s for s in size if s is not None)) + [None]
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    left, target, open_ = Fraction(sum(size.values())), {}, set(names)
    while True:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > 3 * size[s]}
        if not full:
            break
        for s in full:
            target[s] = 3 * size[s]
        left, open_ = left - sum(target[s] for s in full), open_ - full
    target |= share
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {x.doc_id for x in got} == set(range(400))
    taken = defaultdict(int)
    for x in got:
        assert x.source_size == size[x.source] and abs(x.target - target[x.source]) < 1e-6
        # Each document is taken as often as expected, rounded down or up.
        expected = target[x.source] / size[x.source]
        assert x.taken == x.copies * x["size"] and (x["size"] == 0 or abs(x.copies - expected) < 1)
        taken[x.source] += x.taken
    assert all(abs(taken[s] - target[s]) <= 80 for s in names)


def test_rule_findings(spark):
    # Made-up credentials from a small alphabet of telling pieces.
    r = random.Random(13)
    pieces = ["password", "SECRET", "api_key", "ApiKey", "token", "passwd", '"', "'", " ", "  ", ":", "=", "\n", "é",
              "AKIA", "AKIAABCDEFGHIJKLMN", "0123456789abcdef", "abc", "Zz9/+=._-", "deadbeefdeadbeefdeadbeef"]
    texts = ["".join(r.choices(pieces, k=r.randint(0, 30))) for _ in range(400)]
    either = "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in "password|passwd|secret|token|api_?key")
    rules = [("assign", rf"""({either})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
             ("access", "AKIA[A-Z0-9]+", 0, 18), ("hex", "[0-9a-f]+", 0, 16)]
    got = scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), None)
    found = 0
    for x in got.collect():
        spans = [(m.start(), n, m.end(), kind) for n, (kind, rule, group, least) in enumerate(rules)
                 for m in re.finditer(rule, texts[x.doc_id]) if len(m[group]) >= least]
        assert [(s.start, s.end, s.kind) for s in x.spans] == [(a, b, k) for a, _, b, k in sorted(spans)]
        found += len(spans)
    assert found > 200


def test_every_view_of_a_chat(spark):
    # Made-up chat turns.
    r = random.Random(14)
    turns = {(c, t, r.choice(["system", "ann", "bob", "cy"]), r.choice(["Hi", "", "é𝒳", "No."]))
             for c in range(12) for t in range(r.randint(1, 9))}
    rows = [(*t, "x") for t in turns] * 2
    got = rotate_perspectives(spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string, perspective string")).collect()
    expected = {}
    for conversation in range(12):
        chat = sorted(t[1:] for t in turns if t[0] == conversation)
        for me in {s for _, s, _ in chat} - {"system"}:
            text, own = "", []
            for _, speaker, said in chat:
                text += ("<|assistant|>" if speaker == me else "<|system|>" if speaker == "system" else f"<|user {speaker}|>") + "\n"
                if speaker == me:
                    own.append((len(text), len(text) + len(said) + 8))
                text += f"{said}<|end|>\n"
            expected[conversation, me] = (len(chat), text, own)
    assert {(x.conv_id, x.perspective): (x.n_messages, x.text, [tuple(s) for s in x.trained]) for x in got} == expected


def test_longest_rule(spark):
    r = random.Random(15)
    rules = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block", ("org", "/fr/"): "allow"}
    urls = [r.choice(["http://", "HTTPS://", "", "x://y://"]) + r.choice(["a.", "A.b.", "", "my"])
            + r.choice(["example.net", "Example.COM", "x.org", "org", "net", "example.info"])
            + r.choice(["", "/", "/en/", "/EN/", "/de/x", "/fr/1/", "?/en/", "#/de/"]) for _ in range(300)] + [None]
    got = judge_pages(spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, html string"))
    for x in got.collect():
        host = path = ""
        if urls[x.page_id] and "://" in urls[x.page_id]:
            rest = urls[x.page_id].split("://", 1)[1]
            host = lower(re.split("[/?#]", rest)[0])
            path = re.split("[?#]", rest[len(host):])[0]
        fits = [(len(h + p), h + p, v) for (h, p), v in rules.items()
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits, default=(0, None, None))
        assert (x.host, x.path, x.rule) == (host, path, best[1]), urls[x.page_id]
        assert x.verdict == best[2] or best[2] is None
