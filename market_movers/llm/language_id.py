"""Language identification: known words first, character n-grams for the rest.

The model is a table of word frequencies per language.  A word that the table does not
hold is judged by its longest character n-grams that do occur, so spelling decides where
vocabulary cannot.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_movers.llm.judging import Judge, judge_texts
from market_movers.llm.sampling import sample_per_class

UNKNOWN = "und"
LETTERS = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 4
# Words judged so far that a task remembers.
REMEMBERED = 300_000


def words_of(text: str | None) -> list[str]:
    """Lower-case words of ``text``; signs such as ½ or ² alone are numbers, not words."""
    words = LETTERS.findall((text or "").lower())
    return words if not words or text.isascii() else [w for w in words if not w.isnumeric()]


@dataclass
class Frequencies:
    """Log frequency per language of every entry, as one matrix row each."""
    rows: dict[str, int]
    logs: np.ndarray

    @classmethod
    def from_counts(cls, counts: pd.DataFrame, entry: str, languages: list[str]) -> "Frequencies":
        table = (counts.pivot_table(index=entry, columns="lang", values="n", aggfunc="sum",
                                    fill_value=0).reindex(columns=languages, fill_value=0)
                 if len(counts) else pd.DataFrame(columns=languages))
        n = table.to_numpy(np.float64) + 0.5
        logs = np.log(n / n.sum(axis=0)).astype(np.float32)
        return cls({e: i for i, e in enumerate(table.index)}, logs)


@dataclass
class LanguageModel:
    languages: list[str]
    words: Frequencies
    grams: Frequencies

    def judge(self, words: list[str]) -> np.ndarray:
        """Log frequency of each word in every language.

        Unknown words get the mean of their longest n-grams that are known, or nothing.
        """
        out = np.zeros((len(words), len(self.languages)), np.float32)
        known = [self.words.rows.get(w, -1) for w in words]
        at = np.array(known)
        out[at >= 0] = self.words.logs[at[at >= 0]]
        left = [i for i, k in enumerate(known) if k < 0]
        find = self.grams.rows.get
        for n in range(LONGEST_GRAM, 0, -1):
            place, rows, starts, unseen = [], [], [], []
            for i in left:
                w = f"<{words[i]}>"
                found = [r for j in range(len(w) - n + 1) if (r := find(w[j:j + n])) is not None]
                if found:
                    place.append(i)
                    starts.append(len(rows))
                    rows += found
                else:
                    unseen.append(i)
            if place:
                sizes = np.diff(starts + [len(rows)])[:, None]
                out[place] = np.add.reduceat(self.grams.logs[rows], starts, axis=0) / sizes
            left = unseen
        return out


def fit_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", docs_per_language: int = 1500,
                       min_count: int = 3) -> LanguageModel:
    """Learn from at most about ``docs_per_language`` labelled documents of each language.

    Words and n-grams are counted by Spark over the whole texts of the sample; entries
    seen fewer than ``min_count`` times are left to shorter n-grams.  Rows without a text
    or language are not used.  With no labelled row the model knows no language.
    """
    sample = sample_per_class(docs.where(F.col(text_col).isNotNull()), F.col(id_col), lang_col,
                              docs_per_language)
    words = F.explode(F.regexp_extract_all(F.lower(text_col), F.lit(r"\p{L}+"), F.lit(0)))
    counts = (sample.select(F.col(lang_col).alias("lang"), words.alias("word"))
              .groupBy("lang", "word").agg(F.count("*").alias("n")).cache())
    padded = F.concat(F.lit("<"), "word", F.lit(">"))
    spread = counts.select("lang", "n", padded.alias("word"),
                           F.explode(F.sequence(F.lit(1), F.lit(LONGEST_GRAM))).alias("size"))
    grams = (spread.where(F.char_length("word") >= F.col("size"))
             .select("lang", "n", "word", "size",
                     F.explode(F.sequence(F.lit(1), F.char_length("word") - F.col("size") + 1))
                     .alias("at"))
             .groupBy("lang", F.substring("word", F.col("at"), F.col("size")).alias("gram"))
             .agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))
    known = counts.where(F.col("n") >= min_count).toPandas()
    pieces = grams.toPandas()
    counts.unpersist()
    languages = sorted(set(pieces["lang"]))
    return LanguageModel(languages, Frequencies.from_counts(known, "word", languages),
                         Frequencies.from_counts(pieces, "gram", languages))


class Judged:
    """Judgements of the words met so far, as rows of one matrix."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.rows: dict[str, int] = {}
        self.logs = np.zeros((0, len(model.languages)), np.float32)

    def total(self, words: list[str]) -> np.ndarray:
        new = [w for w in set(words) if w not in self.rows]
        if new:
            if len(self.rows) > REMEMBERED:
                self.rows, self.logs = {}, self.logs[:0]
                new = list(set(words))
            first = len(self.rows)
            self.rows.update(zip(new, range(first, first + len(new))))
            if first + len(new) > len(self.logs):
                grown = np.zeros((2 * (first + len(new)), self.logs.shape[1]), np.float32)
                grown[:first] = self.logs[:first]
                self.logs = grown
            self.logs[first:first + len(new)] = self.model.judge(new)
        at = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
        return self.logs[at].sum(axis=0, dtype=np.float64)


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                       keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns of every row with lang_pred and score, the chance of that language.

    All words of the text count.  A text that is null or holds no letter is ``und`` with
    score 0, and so is every text if the model knows no language.  Equal chances go to the
    first language in alphabetical order.  Kept columns named lang_pred or score are replaced.
    """
    def make_judge() -> Judge:
        judged = Judged(model)

        def identify(text: str | None) -> tuple[str, float]:
            words = words_of(text)
            if not words or not model.languages:
                return UNKNOWN, 0.0
            total = judged.total(words)
            chance = np.exp(total - total.max())
            best = int(total.argmax())
            return model.languages[best], float(chance[best] / chance.sum())
        return lambda texts: list(zip(*map(identify, texts))) or [[], []]
    return judge_texts(docs, text_col, keep, {"lang_pred": pa.string(), "score": pa.float64()}, make_judge)
