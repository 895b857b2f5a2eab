"""Toxicity scores from a fuzzy lexicon and the context of each finding.

The lexicon is learned: words, and stems with many endings, that labelled toxic documents
use and others do not.  It is held as a trie.  A Levenshtein automaton runs along the trie
and so finds misspelled terms without comparing a word with every term.  Each finding is
weighed by where it stands: in quotation marks, in a quoted line of a reply, or after a verb
such as "said" in the same sentence it is reported speech more often than abuse.  A small logistic model turns the findings of a document into a probability.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_movers.llm.judging import Judge, judge_texts
from market_movers.llm.sampling import sample_per_class
from market_movers.operators.joins import join_dimension

# Words may hide letters behind digits and signs, as in "st*pid" or "1diot".
TOKEN = re.compile(r"[^\W_](?:[\w*@$!'-]*[^\W_])?")
# A quotation within one line.  Apostrophes inside words do not end it.
QUOTATION = re.compile(r"""(?<![^\s(:,])(?:"(?=\S)[^"\n]*(?<=\S)"|“(?=\S)[^“”\n]*(?<=\S)”
    |„(?=\S)[^„“”\n]*(?<=\S)[“”]|«[^«»\n]*»|‹[^‹›\n]*›
    |['‘](?=\S)(?:[^'‘’\n]|(?<=\w)['’](?=\w))*(?<=\S)['’](?!\w))""", re.VERBOSE)
# Lines that a reply quotes.
REPLY = re.compile(r"^[ \t]*>.*", re.MULTILINE)
# A sentence that reports what others said, up to the finding; English, German, French and
# Spanish.  Whoever speaks of themselves still speaks.
REPORTED = re.compile(r"""(?<!\bi\s)(?<!\bich\s)(?<!\bje\s)(?<!\byo\s)\b(?:
    said|says|told|tells|called|calls|wrote|writes|claimed|claims|shouted|accused|described
    |sagte|sagt|nannte|nennt|schrieb|schreibt|behauptete|behauptet|beschimpfte
    |dit|disait|appelle|appelait|traite|traitait|écrit|écrivait|prétend|prétendait
    |dijo|dice|llamó|llama|escribió|escribe|afirmó|afirma|insultó)\b[^.!?\n]*\Z""", re.VERBOSE | re.IGNORECASE)
# Characters before a finding in which such a verb counts.
REACH = 80
# Terms shorter than this must be spelled exactly; longer ones may have one error.
FUZZY_LENGTH = 5
REMEMBERED = 300_000
# Toxic documents of the sample that a term must be in.
MIN_DOCS = 3
# Terms expected to pass by chance alone, over the whole lexicon.
CHANCE_TERMS = 0.01
# What the model reads of a document: the weight of its most telling finding outside and
# in reported speech, how many there are outside (as a logarithm), and a constant.
FEATURES = ["direct", "quoted", "amount", "constant"]
# A misspelled term counts so much of the term itself.
MISSPELLED = 0.8
# Prior mean of the features' weights, for documents unlike those in the training sample,
# and how firmly it holds.  Quotations are rare in training data, so theirs hardly moves.
PRIOR = np.array([1.2, 0.3, 1.0, -4.5])
HOLD = np.array([1.0, 100.0, 0.3, 0.2])


class LexiconTrie:
    """Terms by their letters; a stem matches every word that starts with it."""

    def __init__(self, words: dict[str, float], stems: dict[str, float]):
        self.root: dict = {}
        for end, terms in (("word", words), ("stem", stems)):
            for term, weight in terms.items():
                node = self.root
                for letter in term:
                    node = node.setdefault(letter, {})
                node[end] = weight
        # One error leaves one half of a word as it was.
        self.heads = {w[:len(w) // 2] for w in words if len(w) >= FUZZY_LENGTH}
        self.tails = {w[len(w) // 2:] for w in words if len(w) >= FUZZY_LENGTH}
        # Two letters swapped across the middle change both.
        self.swapped = {w[:m - 1] + w[m] + w[m - 1] + w[m + 1:] for w in words
                        if len(w) >= FUZZY_LENGTH for m in [len(w) // 2]}
        self.head_sizes = {len(h) for h in self.heads}
        self.tail_sizes = {len(t) for t in self.tails}
        # Ordinary words that happen to look like a misspelled term.
        self.ordinary: set[str] = set()

    def exact(self, word: str) -> float:
        """Weight of the word, or else of its longest stem; 0 if it has neither."""
        node, weight = self.root, 0.0
        for letter in word:
            node = node.get(letter)
            if node is None:
                return weight
            weight = node.get("stem", weight)
        return node.get("word", weight)

    def near(self, word: str) -> float:
        """Weight of a term one insertion, deletion, change or swap away; 0 if none is."""
        if word in self.ordinary or not (word in self.swapped
                or any(word[:n] in self.heads for n in self.head_sizes)
                or any(word[-n:] in self.tails for n in self.tail_sizes)):
            return 0.0
        first = tuple(range(len(word) + 1))
        stack = [(self.root, first, None, "")]
        while stack:
            node, row, above, last = stack.pop()
            if "word" in node and row[0] >= FUZZY_LENGTH and row[-1] <= 1:
                return node["word"]
            for letter, child in node.items():
                if letter in ("word", "stem"):
                    continue
                state = _step(word, letter, row, above, last)
                if min(state) <= 1:
                    stack.append((child, state, row, letter))
        return 0.0


def _step(word: str, letter: str, row: tuple, above: tuple | None, last: str) -> tuple:
    """The automaton's state after one more letter: errors against each start of ``word``."""
    state = [row[0] + 1]
    for i, own in enumerate(word, 1):
        cost = min(row[i] + 1, state[i - 1] + 1, row[i - 1] + (own != letter))
        if above and i > 1 and own == last and word[i - 2] == letter:
            cost = min(cost, above[i - 2] + 1)
        state.append(cost)
    return tuple(state)


def quotations(text: str) -> tuple[list[int], list[int]]:
    """Where the quotations and quoted lines of ``text`` start and end, in order."""
    starts, ends = [], []
    for start, end in sorted(m.span() for p in (QUOTATION, REPLY) for m in p.finditer(text)):
        if not ends or end > ends[-1]:
            starts.append(start)
            ends.append(end)
    return starts, ends


def is_reported(text: str, start: int) -> bool:
    """Whether the sentence before ``start`` says that somebody else said what follows."""
    return bool(REPORTED.search(text[max(0, start - REACH):start]))


class Screen:
    """Findings among the words of texts; it remembers the words it has met."""

    def __init__(self, trie: LexiconTrie):
        self.trie = trie
        self.known: dict[str, float] = {}

    def weight(self, word: str) -> float:
        """Weight of a term, spelled right or not; 0 for ordinary words."""
        found = self.known.get(word)
        if found is None:
            found = self.trie.exact(word) or MISSPELLED * self.trie.near(word)
            self.known[word] = found
        return found

    def suspicious(self, text: str) -> bool:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        return any([self.weight(w) for w in set(TOKEN.findall(text.lower()))])

    def findings(self, texts) -> np.ndarray:
        """The features of every text, one row each."""
        rows = np.zeros((len(texts), len(FEATURES)))
        for row, text in zip(rows, texts):
            if text and self.suspicious(text):
                starts, ends = quotations(text)
                for m in TOKEN.finditer(text):
                    weight = self.weight(m.group().lower())
                    if weight:
                        before = bisect(starts, m.start())
                        inside = (before > 0 and m.end() <= ends[before - 1]
                                  or is_reported(text, m.start()))
                        row[int(inside)] = max(row[int(inside)], weight)
                        row[2] += not inside
        rows[:, 2] = np.log2(np.maximum(1, rows[:, 2]))
        rows[:, 3] = 1
        return rows


@dataclass
class ToxicityModel:
    trie: LexiconTrie
    weights: np.ndarray

    def scores(self, findings: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-findings @ self.weights))


def choose_terms(words: pd.DataFrame, starts: pd.DataFrame, toxic_docs: int, clean_docs: int,
                 max_ratio: float = 0.1
                 ) -> tuple[dict[str, float], dict[str, float]]:
    """Weights of telling words and stems, from (term, toxic, clean): documents by class.

    ``starts`` also has ``most``, the greatest count of one word in toxic documents.  A term's
    share of clean documents is at most ``max_ratio`` of its share of toxic ones, and it is in
    more toxic documents than chance explains, so terms of a rare language count as well.  Its
    weight is the logarithm of the ratio of the shares.
    A stem is a start of which no single word makes up more than half.
    """
    def weights(t: pd.DataFrame) -> dict[str, float]:
        share = t["toxic"] / max(toxic_docs, 1)
        ratio = (t["clean"] + 1) / (clean_docs + 1) / share
        # Chernoff's bound on the chance of so many toxic ones among the term's documents.
        seen, expected = t["toxic"] + t["clean"], toxic_docs / max(toxic_docs + clean_docs, 1)
        surprise = (t["toxic"] * np.log(t["toxic"] / seen / expected)
                    + t["clean"] * np.log(np.maximum(t["clean"], 1) / seen / (1 - expected)))
        kept = ((t["toxic"] >= MIN_DOCS) & (ratio <= max_ratio)
                & (surprise >= np.log(max(len(t), 1) / CHANCE_TERMS)))
        return dict(zip(t["term"][kept], -np.log(ratio[kept])))

    return weights(words), weights(starts[starts["most"] <= starts["toxic"] / 2])


def _fit_weights(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, held near the prior weights."""
    weights = PRIOR.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-rows @ weights))
        slope = rows.T @ (labels - p) - HOLD * (weights - PRIOR)
        bend = (rows * (p * (1 - p))[:, None]).T @ rows + np.diag(HOLD)
        step = np.linalg.solve(bend, slope)
        weights += np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic",
                 docs_per_class: int = 4000) -> ToxicityModel:
    """Learn from at most about ``docs_per_class`` labelled documents of each class.

    Labels are 0 and 1; rows without one, or without a text, are not used.  With no toxic
    document the lexicon is empty and every text gets the same low score.
    """
    chosen = sample_per_class(labels.select(id_col, label_col), F.col(id_col), label_col,
                              docs_per_class)
    texts = docs.select(id_col, text_col).where(F.col(text_col).isNotNull())
    sample = (join_dimension(texts, chosen, id_col).select(F.col(text_col).alias("text"),
                                           F.col(label_col).cast("int").alias("label")).cache())
    # Copies of a document are no further evidence for its words.  Nearly all share the least
    # hash of two consecutive words.
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    pairs = F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))),
                       lambda a, b: F.xxhash64(a, b))
    single = (sample.select("label", words.alias("words"))
              .select("label", F.array_distinct("words").alias("words"),
                      F.array_min(pairs).alias("origin"))
              .dropDuplicates(["label", "origin"]).cache())
    sizes = {r.label: r.n for r in single.groupBy("label").agg(F.count("*").alias("n")).collect()}
    counts = (single.select("label", F.explode("words").alias("term")).groupBy("term")
              .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).cache())
    starts = (counts.withColumn("size", F.explode(F.sequence(F.lit(3), F.lit(8))))
              .where(F.char_length("term") >= F.col("size"))
              .groupBy(F.substring("term", F.lit(1), F.col("size")).alias("term"))
              .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"),
                   F.max("toxic").alias("most")))
    enough = F.col("toxic") >= MIN_DOCS
    terms = choose_terms(counts.where(enough).toPandas(), starts.where(enough).toPandas(),
                         sizes.get(1, 0), sizes.get(0, 0))
    trie = LexiconTrie(*terms)

    def lookalikes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b[[trie.exact(w) == 0 and trie.near(w) > 0 for w in b["term"]]]
    trie.ordinary = {r.term for r in counts.where("clean > 0").select("term")
                     .mapInPandas(lookalikes, "term string").collect()}
    counts.unpersist()
    single.unpersist()

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        screen = Screen(trie)
        for b in batches:
            yield pd.DataFrame(screen.findings(list(b["text"])), columns=FEATURES).assign(
                label=b["label"].to_numpy())
    fields = ", ".join(f"{name} double" for name in FEATURES)
    table = sample.mapInPandas(rows, f"{fields}, label int").toPandas()
    sample.unpersist()
    return ToxicityModel(trie, _fit_weights(table[FEATURES].to_numpy(float),
                                            table["label"].to_numpy(float)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
                   keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns of every row and its score, the chance that it is labelled toxic.

    Whole texts are searched.  Null and empty texts have no findings and a low score.  A kept
    column named score is replaced.
    """
    def make_judge() -> Judge:
        screen = Screen(model.trie)
        return lambda texts: [model.scores(screen.findings(texts))]
    return judge_texts(docs, text_col, keep, {"score": pa.float64()}, make_judge)
