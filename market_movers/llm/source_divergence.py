"""How far apart the vocabularies of sources are, with exact whole-number shares.

Term counts become segment trees over term ids, cut into segments that tasks share.  In a
segment the trees of all sources are built from one table of nodes, so stretches with the
same counts are one node, however many sources and places hold them.  Two trees are walked
together from the top: each pair of nodes is followed once, with the number of places where
it occurs, and only the distinct pairs of counts that are left at the bottom are priced.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from market_movers.llm.terms import WORDS, terms
from market_movers.operators.joins import join_dimension
from market_movers.session import checkpoint

UNIT = 1_000_000_000
# Different terms that a task counts before it passes its counts on.
HELD_TERMS = 400_000
# Terms of a segment, about, and sources that are compared with as many others in one task.
SEGMENT_TERMS, BLOCK_SOURCES = 4096, 64


def shares(counts: np.ndarray, total: int | np.ndarray) -> np.ndarray:
    """1 + floor(UNIT * (counts + 1) / total), exact for totals up to 9e15."""
    share, rest = np.zeros_like(counts), counts + 1
    for _ in range(3):
        rest = rest * 1000
        share, rest = share * 1000 + rest // total, rest % total
    return share + 1


def prices(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The squared difference of the shares over the second, rounded down."""
    return (p - q) * (p - q) // q


class SegmentTrees:
    """The counts of several groups over the same terms, as trees that share their nodes.

    A node of the lowest level is a count; one above is a pair of nodes below.  ``levels``
    holds the distinct pairs of every level, from the top; ``roots`` the tree of each group.
    """

    def __init__(self, counts: np.ndarray):
        groups, terms_held = counts.shape
        # Places beyond the last term hold -1 and cost nothing.
        size = 1 << max(0, terms_held - 1).bit_length()
        padded = np.full((groups, size), -1, np.int64)
        padded[:, :terms_held] = counts
        self.counts, nodes = np.unique(padded, return_inverse=True)
        nodes = nodes.reshape(groups, size)
        self.levels: list[np.ndarray] = []
        while nodes.shape[1] > 1:
            pairs = (nodes[:, ::2] << 32) | nodes[:, 1::2]
            distinct, nodes = np.unique(pairs, return_inverse=True)
            nodes = nodes.reshape(pairs.shape)
            self.levels.insert(0, np.stack((distinct >> 32, distinct & 0xFFFFFFFF), axis=1))
        self.roots = nodes[:, 0]

    def count_pairs(self, a: int, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct pairs of counts that groups ``a`` and ``b`` have for a term, and how often."""
        left, right = self.roots[[a]], self.roots[[b]]
        places = np.ones(1, np.int64)
        for below in self.levels:
            pairs = ((below[left] << 32) | below[right]).ravel()
            distinct, at = np.unique(pairs, return_inverse=True)
            together = np.zeros(len(distinct), np.int64)
            np.add.at(together, at, np.repeat(places, 2))
            left, right, places = distinct >> 32, distinct & 0xFFFFFFFF, together
        left, right = self.counts[left], self.counts[right]
        held = left >= 0
        return left[held], right[held], places[held]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, n, docs) for all texts of a task, in parts of bounded size."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    held = 0

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (total, docs) in counts.items():
            if total:
                yield pa.record_batch({
                    "lang": pa.repeat(lang, len(total)), "source": pa.repeat(source, len(total)),
                    "term": pa.array(total, pa.binary()).cast(pa.string()),
                    "n": pa.array(total.values(), pa.int64()),
                    "docs": pa.array(map(docs.__getitem__, total), pa.int64())})
    for batch in batches:
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            total, docs = counts.setdefault((lang, source), (Counter(), Counter()))
            words = terms(text, WORDS)
            held -= len(total)
            total.update(words)
            docs.update(set(words))
            held += len(total)
            if held > HELD_TERMS:
                yield from rows()
                counts, held = {}, 0
    yield from rows()


def _compare(key: tuple, rows: pd.DataFrame, top_terms: int) -> pd.DataFrame:
    """Value of every pair of sources in one segment, and each source's best terms there.

    ``key`` names the language, the segment and two blocks of sources.  Sources of different
    blocks are compared, or all of one block if both are the same.  Each source has a row
    without a term, and one for each term that it uses.
    """
    lang, _, low, high = key
    sources = rows[rows["term"].isna()].drop_duplicates("source").reset_index(drop=True)
    used = rows[rows["term"].notna()]
    columns, names = pd.factorize(used["term"], sort=True)
    counts = np.zeros((len(sources) + 1, int(sources["terms"][0])), np.int64)
    counts[pd.Index(sources["source"]).get_indexer(used["source"]), columns] = used["n"]
    counts[-1, columns] = used["all_n"]
    together = counts[-1, :len(names)]
    # Common terms first, so that long stretches of the others are zero in most sources.
    trees = SegmentTrees(counts[:, np.argsort(-counts[-1], kind="stable")])
    name, block, total = (sources[c].tolist() for c in ("source", "block", "total"))
    found = []
    for a in range(len(name)):
        for b in range(a + 1, len(name)):
            if low == high or block[a] != block[b]:
                left, right, places = trees.count_pairs(a, b)
                p, q = shares(left, total[a]), shares(right, total[b])
                found.append((lang, name[a], "pair", name[b], int(prices(p, q) @ places)))
                found.append((lang, name[b], "pair", name[a], int(prices(q, p) @ places)))
        if low == high:
            left, right, _ = trees.count_pairs(a, len(name))
            p, q = shares(left, total[a]), shares(right, int(sources["all_total"][0]))
            value = dict(zip(zip(left.tolist(), right.tolist()), np.where(p > q, prices(p, q), -1).tolist()))
            own = np.flatnonzero(counts[a, :len(names)])
            worth = np.array([value[c] for c in zip(counts[a, own].tolist(), together[own].tolist())], np.int64)
            best = np.argsort(-worth, kind="stable")[:top_terms]
            found += [(lang, name[a], "term", names[own[i]], int(worth[i])) for i in best if worth[i] >= 0]
    return pd.DataFrame(found, columns=["lang", "source", "part", "item", "value"])


def compare_sources(docs: DataFrame, lang_col: str = "lang", source_col: str = "source",
                    text_col: str = "text", min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Rank the other sources of each language, and the telling terms, for every source.

    Returns (lang, source, part, item, value, rank).  Terms in fewer than ``min_docs``
    documents of a language are left out.  A term's share is its count plus one over all
    counts plus one each, in billionths.  Part ``pair`` compares a source with each other
    one of its language: the sum over all terms of the squared difference of the shares over
    the other's share.  Part ``term`` lists the ``top_terms`` terms that a source uses more
    than its language does, by the same measure.  Ranks go by descending value, then item.

    Nulls in any column read as empty, and an empty source or language is one like others.
    Repeated rows count each time.  A source without terms is compared as well; without any
    term in its language all values are 0.  An empty table gives an empty result.
    """
    def filled(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit(""))
    texts = docs.select(filled(lang_col).alias("lang"), filled(source_col).alias("source"),
                        filled(text_col).alias("text"))
    # One shuffle serves the counts of each source and those of its whole language.
    term = W.partitionBy("lang", "term")
    used = checkpoint(
        texts.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
        .repartition("lang", "term")
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .select("lang", "source", "term", "n", F.sum("n").over(term).alias("all_n"),
                F.sum("docs").over(term).alias("docs"), (F.col("source") == F.min("source").over(term)).alias("first"))
        .where(F.col("docs") >= min_docs).drop("docs"))
    sources = _with_totals(texts.select("lang", "source").distinct(), used)
    segment = F.pmod(F.xxhash64("term"), "segments").alias("segment")
    segments = (join_dimension(used.where("first"), sources.select("lang", "segments").distinct(), "lang")
                .groupBy("lang", segment).agg(F.count("*").alias("terms")))
    places = F.explode(F.sequence(F.lit(0).cast("long"), F.col("segments") - 1)).alias("segment")
    heads = (join_dimension(sources.select("*", places), segments, ["lang", "segment"], "left")
             .na.fill(0, ["terms"])
             .withColumns({"term": F.lit(None).cast("string"), "n": F.lit(0), "all_n": F.lit(0)}))
    rows = (join_dimension(used.drop("first"), sources, ["lang", "source"])
            .select("*", segment, F.lit(0).alias("terms")).unionByName(heads))
    partner = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("partner")
    found = (rows.select("*", partner)
             .withColumns({"low": F.least("block", "partner"), "high": F.greatest("block", "partner")})
             .drop("partner", "blocks", "segments").groupBy("lang", "segment", "low", "high")
             .applyInPandas(lambda key, part: _compare(key, part, top_terms),
                            "lang string, source string, part string, item string, value long"))
    # Segments share the terms, so a pair's values add up and each term has one.
    whole = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(W.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return whole.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= top_terms))


def _with_totals(sources: DataFrame, used: DataFrame) -> DataFrame:
    """Every source with the sums its shares divide by, its block, and how its language is cut."""
    langs = used.groupBy("lang").agg(F.count_if("first").alias("v"), F.sum("n").alias("all_n"))
    own = used.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    held = sources.groupBy("lang").agg(F.count("*").alias("sources"))
    for more, on in ((own, ["lang", "source"]), (langs, "lang"), (held, "lang")):
        sources = join_dimension(sources, more, on, "left")
    blocks = F.ceil(F.col("sources") / BLOCK_SOURCES)
    return checkpoint(sources.na.fill(0, ["n", "v", "all_n"]).select(
        "lang", "source", (F.col("n") + F.col("v")).alias("total"),
        (F.col("all_n") + F.col("v")).alias("all_total"), blocks.alias("blocks"),
        F.pmod(F.xxhash64("source"), blocks).alias("block"),
        F.greatest(F.ceil(F.col("v") / SEGMENT_TERMS), F.lit(1)).alias("segments")))
