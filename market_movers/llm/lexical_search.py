"""Ranked full-text search of many queries over all documents, with whole-number scores.

Each task holds the postings of the query terms for a bounded number of documents, ordered
by document.  A query's short lists are summed term by term into accumulators.  These then
act as one more posting list, with their greatest sum as its bound, beside the long lists.
Documents are scored range by range in the order of their ids: only lists that can still
lift a document among the best so far propose documents, and the others are looked up just
for documents that may yet get there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from market_movers.llm.terms import WORDS_AND_NUMBERS, terms
from market_movers.operators.joins import dimension_bytes
from market_movers.session import checkpoint

# Query text that goes to every task at once; more is searched for in several passes.
QUERY_BYTES = 8 << 20
# Postings and documents of one index, and documents that are scored together.
INDEX_POSTINGS, INDEX_DOCS, RANGE_DOCS = 4_000_000, 1 << 17, 8192
# A list is short if it holds at most this share of the documents of an index.
SHORT_SHARE = 1 / 16
# Stands for "all documents" among the term numbers.
DOCUMENTS = -1


@dataclass(frozen=True)
class Collection:
    """Documents with a term, all terms in them, and the documents that hold each term."""
    documents: int
    length: int
    holders: dict[int, int]

    def weight(self, term: int) -> int:
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * self.holders[term] + 1)))


@dataclass
class PostingList:
    """Documents in ascending order, what each gains, and the most that any gains."""
    docs: np.ndarray
    gains: np.ndarray

    def __post_init__(self):
        self.bound = int(self.gains.max()) if len(self.gains) else 0

    def between(self, first: int, last: int) -> slice:
        return slice(*np.searchsorted(self.docs, (first, last)))


class Index:
    """Postings of the query terms in some documents."""

    def __init__(self, rows: pd.DataFrame, collection: Collection):
        rows = rows.sort_values("id", kind="stable")
        self.ids = rows["id"].to_numpy(np.int64)
        sizes = rows["terms"].map(len).to_numpy()
        docs = np.repeat(np.arange(len(rows)), sizes)
        term = np.concatenate([*rows["terms"], np.zeros(0, np.int64)]).astype(np.int64)
        count = np.concatenate([*rows["counts"], np.zeros(0, np.int64)]).astype(np.int64)
        # Long documents need more occurrences for the same gain.
        length = 10 + 90 * rows["n"].to_numpy(np.int64) * collection.documents // max(collection.length, 1)
        share = 1_000_000_000 * count // (1000 * count + 8 * length[docs])
        order = np.argsort(term, kind="stable")
        names, starts = np.unique(term[order], return_index=True)
        self.lists = {
            int(t): PostingList(docs[part], collection.weight(int(t)) * share[part])
            for t, part in zip(names, np.split(order, starts[1:]))}

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of the ``k`` best documents, best first, ties by smaller id."""
        found = [self.lists[t] for t in query.tolist() if t in self.lists]
        limit = SHORT_SHARE * len(self.ids)
        lists = [p for p in found if len(p.docs) > limit]
        short = [p for p in found if len(p.docs) <= limit]
        if short:
            lists.append(_accumulate(short))
        lists.sort(key=lambda p: p.bound)
        reach = np.cumsum([0] + [p.bound for p in lists])
        best, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for first in range(0, len(self.ids), RANGE_DOCS):
            # Later documents must beat the least score, as ties go to smaller ids.
            least = int(scores[-1]) if len(scores) == k else 0
            if reach[-1] <= least:
                break
            docs, sums = _score_range(lists, reach, least, first, first + RANGE_DOCS)
            best, scores = np.concatenate((best, docs)), np.concatenate((scores, sums))
            order = np.lexsort((best, -scores))[:k]
            best, scores = best[order], scores[order]
        return self.ids[best], scores


def _accumulate(lists: list[PostingList]) -> PostingList:
    """The sums of several posting lists as one list."""
    docs = np.concatenate([p.docs for p in lists])
    order = np.argsort(docs, kind="stable")
    docs, starts = np.unique(docs[order], return_index=True)
    gains = np.concatenate([p.gains for p in lists])[order]
    return PostingList(docs, np.add.reduceat(gains, starts))


def _score_range(lists: list[PostingList], reach: np.ndarray, least: int, first: int,
                 last: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents from ``first`` to before ``last`` that score above ``least``.

    ``reach[i]`` is the most that a document can gain from the first ``i`` lists, those with
    the lowest bounds.  Documents that only these hold are never looked at while it is no
    more than ``least``.
    """
    proposing = int(np.searchsorted(reach, least, side="right")) - 1
    sums = np.zeros(last - first, np.int64)
    for p in lists[proposing:]:
        part = p.between(first, last)
        sums[p.docs[part] - first] += p.gains[part]
    docs = np.flatnonzero(sums)
    sums = sums[docs]
    for i in range(proposing - 1, -1, -1):
        able = sums + reach[i + 1] > least
        docs, sums = docs[able], sums[able]
        if not len(docs):
            break
        part = lists[i].between(first, last)
        held = lists[i].docs[part] - first
        if len(held):
            at = np.minimum(np.searchsorted(held, docs), len(held) - 1)
            sums = sums + np.where(held[at] == docs, lists[i].gains[part][at], 0)
    keep = sums > least
    return docs[keep] + first, sums[keep]


def _postings(batches: Iterator[pd.DataFrame], vocabulary: dict[bytes, int]) -> Iterator[pd.DataFrame]:
    """(id, n, terms, counts) of every document that holds a query term.

    A last row without an id sums up the task: n is the number of all terms, and the counts
    are the numbers of documents with each term, under DOCUMENTS that of all with any.
    """
    length = documents = 0
    holders = np.zeros(len(vocabulary), np.int64)
    for batch in batches:
        rows = []
        for own, listed, text in zip(batch["id"], batch["listed"], batch["text"]):
            words = terms(text, WORDS_AND_NUMBERS)
            known = [vocabulary[w] for w in words if w in vocabulary]
            length += len(words)
            documents += bool(words)
            if known:
                found, counts = np.unique(known, return_counts=True)
                holders[found] += 1
                if listed:
                    rows.append((own, len(words), found, counts))
        yield pd.DataFrame(rows, columns=["id", "n", "terms", "counts"])
    held = np.flatnonzero(holders)
    yield pd.DataFrame({"id": [None], "n": [length], "terms": [[DOCUMENTS, *held]],
                        "counts": [[documents, *holders[held]]]})


def _search(batches: Iterator[pd.DataFrame], queries: list[np.ndarray], collection: Collection,
            k: int) -> Iterator[pd.DataFrame]:
    """The best documents of each query in every index that the task builds."""
    def best(parts: list[pd.DataFrame]) -> pd.DataFrame:
        index = Index(pd.concat(parts), collection)
        return pd.DataFrame([(i, *hit) for i, q in enumerate(queries) for hit in zip(*index.search(q, k))],
                            columns=["query", "id", "score"]).astype("int64")
    parts, postings, docs = [], 0, 0
    for batch in batches:
        parts.append(batch)
        postings += int(batch["terms"].map(len).sum())
        docs += len(batch)
        if postings > INDEX_POSTINGS or docs > INDEX_DOCS:
            yield best(parts)
            parts, postings, docs = [], 0, 0
    if docs:
        yield best(parts)


def _search_part(texts: DataFrame, items: list, k: int) -> DataFrame:
    """(query, id, score) of the best documents of every task for (id, texts) of some items."""
    split = [{w for text in item.texts for w in terms(text, WORDS_AND_NUMBERS)} for item in items]
    vocabulary = {w: i for i, w in enumerate(sorted(set().union(*split)))}
    queries = [np.array(sorted(vocabulary[w] for w in words), np.int64) for words in split]
    postings = checkpoint(texts.mapInPandas(
        lambda it: _postings(it, vocabulary), "id long, n long, terms array<int>, counts array<long>"))
    sums = postings.where("id is null")
    length = sums.agg(F.sum("n")).first()[0] or 0
    # One row per query term at most.
    holders = {r.term: r.n for r in sums.select(F.explode(F.arrays_zip("terms", "counts")).alias("e"))
               .groupBy(F.col("e.terms").alias("term")).agg(F.sum("e.counts").alias("n")).collect()}
    collection = Collection(holders.pop(DOCUMENTS, 0), length, holders)
    return postings.where("id is not null").mapInPandas(
        lambda it: _search(it, queries, collection, k), "query long, id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id",
                     text_col: str = "text", item_col: str = "item_id",
                     item_text_col: str = "text") -> DataFrame:
    """The ``k`` documents that match each item best: (item, rank, id, score).

    Terms are runs of letters and digits in the whole text.  A document gains from each
    different term of the item by how often it holds the term, how long it is, and how few
    documents hold it.  Best first, ties by smaller id; documents that share no telling term
    with an item are not listed.

    Null and empty texts have no terms.  Items that share an id count as one.  Documents
    without an id count in the statistics but are not listed; of repeated documents each is
    ranked.  Other columns are ignored.  Items go to every task, about QUERY_BYTES of text at
    a time, with one pass over the documents for each such part.
    """
    own = F.col(id_col).cast("long")
    texts = docs.select(F.coalesce(own, F.lit(0)).alias("id"), own.isNotNull().alias("listed"),
                        F.col(text_col).alias("text"))
    asked = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where(
        "text is not null")
    parts = max(1, -(-dimension_bytes(asked) // QUERY_BYTES))
    item_type = items.schema[item_col].dataType.simpleString()
    spark, found = docs.sparkSession, None
    for part in range(parts):
        some = (asked.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part)
                .groupBy("item").agg(F.collect_set("text").alias("texts")).collect())
        names = F.broadcast(spark.createDataFrame(
            [(i, item.item) for i, item in enumerate(some)], f"query long, item {item_type}"))
        best = _search_part(texts, some, k)
        rank = F.row_number().over(W.partitionBy("query").orderBy(F.desc("score"), "id"))
        best = (best.withColumn("rank", rank).where(F.col("rank") <= k).join(names, "query")
                .select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score"))
        found = best if found is None else found.unionByName(best)
    return found
