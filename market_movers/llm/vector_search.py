"""Nearest neighbours by inner product with a hierarchical k-means tree.

A tree of centroids is fitted on a bounded sample; every vector goes to one leaf.  A query
visits leaves best bin first, from a priority queue of tree nodes.  How many leaves it
visits is found beforehand: visits widen until sample queries find the wanted share of
their true neighbours.  Queries of neighbouring leaves form blocks of bounded size.  Each
vector goes to the blocks that visit its leaf, spread over a fixed number of stripes, and a
task streams the vectors of a block's stripe past its queries, keeping the best so far.  A
query is compared with the vectors of the leaves that it visits itself, not with those that
only others of its block visit.  A leaf that holds very many vectors is spread over several
stripes, and what a task returns depends on its queries alone.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from market_movers.llm.sampling import HASHES
from market_movers.operators.joins import join_dimension
from market_movers.session import checkpoint

BRANCHES = 8
MAX_LEAVES = 4096
ROWS_PER_LEAF = 200
# Queries that a task holds, vectors it compares with them at once, and tasks that share the
# vectors of one block of queries.
BLOCK_QUERIES, CHUNK_VECTORS, STRIPES = 8192, 1000, 16
# Vectors of one leaf that stay in one stripe.
STRIPE_VECTORS = 2000


@dataclass
class Tree:
    """Centroids by node; ``children`` of a leaf is empty.  Node 0 is the root."""
    centroids: np.ndarray
    children: list[list[int]]

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf each vector belongs to, going to the nearest centroid at every level."""
        at = np.zeros(len(vectors), np.int64)
        pending = [(0, np.arange(len(vectors)))]
        while pending:
            node, rows = pending.pop()
            if not self.children[node] or not len(rows):
                at[rows] = node
                continue
            below = np.array(self.children[node])
            nearest = _nearest(vectors[rows], self.centroids[below])
            pending += [(child, rows[nearest == i]) for i, child in enumerate(below)]
        return at

    def leaves_for(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in the order of a best-bin-first search."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            below = self.children[node]
            if not below:
                yield node
            for child, near in zip(below, self.centroids[below] @ query if below else ()):
                heapq.heappush(queue, (-float(near), child))


def _nearest(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids ** 2).sum(axis=1) - 2 * vectors @ centroids.T).argmin(axis=1)


def fit_tree(sample: np.ndarray, leaves: int, seed: int = 5) -> Tree:
    """Split the sample by k-means until there are about ``leaves`` leaves."""
    random = np.random.default_rng(seed)
    centroids, children = [sample.mean(axis=0)], [[]]
    pending = [(-len(sample), 0, np.arange(len(sample)))]
    while pending and len(pending) + BRANCHES - 1 <= max(leaves, BRANCHES):
        size, node, rows = heapq.heappop(pending)
        distinct = np.unique(sample[rows], axis=0)
        if leaves <= 1 or len(distinct) < 2 * BRANCHES:
            if -size <= 2 * BRANCHES:
                break
            continue
        centers = random.permutation(distinct)[:BRANCHES]
        for _ in range(12):
            nearest = _nearest(sample[rows], centers)
            centers = np.array([sample[rows[nearest == i]].mean(axis=0) if (nearest == i).any()
                                else centers[i] for i in range(BRANCHES)])
        nearest = _nearest(sample[rows], centers)
        for i in range(BRANCHES):
            children[node].append(len(centroids))
            heapq.heappush(pending, (-int((nearest == i).sum()), len(centroids), rows[nearest == i]))
            centroids.append(centers[i])
            children.append([])
    return Tree(np.array(centroids), children)


def visits_needed(tree: Tree, sample: np.ndarray, k: int, recall: float, queries: int = 300) -> int:
    """Leaves to visit so that sample queries find ``recall`` of their k nearest."""
    home = tree.leaf_of(sample)
    depths = []
    for row in range(0, len(sample), max(1, len(sample) // queries)):
        near = sample @ sample[row]
        near[row] = -np.inf
        best = np.argsort(-near, kind="stable")[:min(k, len(sample) - 1)]
        place = {leaf: i + 1 for i, leaf in enumerate(tree.leaves_for(sample[row]))}
        depths += [place[leaf] for leaf in home[best]]
    return int(np.quantile(depths, recall, method="higher")) if depths else 1


def _usable(vector: str) -> Column:
    """Finite numbers only, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


class BestFound:
    """The k nearest vectors of each query among those offered so far in leaves it visits."""

    def __init__(self, k: int):
        self.k = k
        self.parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.best: list[tuple[np.ndarray, np.ndarray]] = []
        self.compared = 0

    def ask(self, ids: np.ndarray, points: np.ndarray, visits: np.ndarray) -> None:
        """Add queries; ``visits`` has a row of flags for each, one a leaf."""
        self.parts.append((ids, points, visits))
        self.best += [(np.empty(0, np.int64), np.empty(0))] * len(ids)

    def _queries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if len(self.parts) > 1:
            self.parts = [tuple(map(np.concatenate, zip(*self.parts)))]
        return self.parts[0]

    def offer(self, ids: np.ndarray, points: np.ndarray, leaves: np.ndarray) -> None:
        """Compare vectors, given in the order of their leaves, with the queries."""
        for at in range(0, len(ids) if self.parts else 0, CHUNK_VECTORS):
            part = slice(at, at + CHUNK_VECTORS)
            self._compare(ids[part], points[part], leaves[part])

    def _compare(self, ids: np.ndarray, points: np.ndarray, leaves: np.ndarray) -> None:
        own_ids, asked, visits = self._queries()
        here, starts = np.unique(leaves, return_index=True)
        who = np.flatnonzero(visits[:, here].any(axis=1))
        near = np.full((len(who), len(ids)), -np.inf)
        for leaf, first, last in zip(here, starts, [*starts[1:], len(ids)]):
            rows = np.flatnonzero(visits[who, leaf])
            near[rows, first:last] = asked[who[rows]] @ points[first:last].T
            self.compared += len(rows) * (last - first)
        least = np.array([scores[-1] if len(scores) == self.k else -np.inf
                          for _, scores in map(self.best.__getitem__, who)])
        # The matrix product rounds differently from the final scores; a margin covers that.
        margin = 1e-9 * (1 + np.sqrt((asked[who] ** 2).sum(axis=1) * (points ** 2).sum(axis=1).max()))
        near_enough = (near >= (least - margin)[:, None]) & (near > -np.inf)
        for row in np.flatnonzero(near_enough.any(axis=1)):
            i = who[row]
            keep = np.flatnonzero(near_enough[row])
            if len(keep) > self.k + 1:
                scores = near[row, keep]
                least_kept = np.partition(scores, -self.k - 1)[-self.k - 1]
                keep = keep[scores >= least_kept - margin[row]]
            keep = keep[ids[keep] != own_ids[i]]
            # Row by row, so that equal vectors score equal wherever they are compared.
            exact = (points[keep] * asked[i]).sum(axis=1)
            found = np.concatenate([self.best[i][0], ids[keep]])
            scores = np.concatenate([self.best[i][1], exact])
            order = np.lexsort((found, -scores))[:self.k]
            self.best[i] = found[order], scores[order]

    def rows(self) -> pd.DataFrame:
        ids = self._queries()[0] if self.parts else ()
        found = [(query, i, score) for query, best in zip(ids, self.best) for i, score in zip(*best)]
        return pd.DataFrame(found, columns=["query_id", "id", "score"]).astype(
            {"query_id": "int64", "id": "int64", "score": "float64"})


def _points(vectors: pd.Series) -> np.ndarray:
    return np.array(list(vectors), np.float64).reshape(len(vectors), -1)


def _flags(leaves: pd.Series) -> np.ndarray:
    """One row of flags for each packed set of leaves."""
    return np.unpackbits(np.frombuffer(b"".join(leaves), np.uint8).reshape(len(leaves), -1),
                         axis=1).astype(bool)


def _search(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """Search rows sorted by (block, stripe), the queries of each before its vectors."""
    current, best = None, BestFound(k)
    for batch in batches:
        for cell, rows in batch.groupby(["block", "stripe"]):
            if cell != current:
                yield best.rows()
                current, best = cell, BestFound(k)
            asked = rows["asked"].to_numpy(bool)
            for take, part in ((best.ask, rows[asked]), (best.offer, rows[~asked])):
                if len(part):
                    take(part["id"].to_numpy(), _points(part["v"]),
                         _flags(part["leaves"]) if take == best.ask else part["leaf"].to_numpy())
    yield best.rows()


def _query_blocks(asked: dict[int, int]) -> list[tuple[int, int, int]]:
    """(leaf, first block, blocks) for leaves with the given numbers of queries.

    Leaves with few queries share a block with their neighbours in the tree; a leaf with
    more than a block holds is split.
    """
    placed, block, held = [], 0, 0
    for leaf, n in sorted(asked.items()):
        if held and held + n > BLOCK_QUERIES:
            block, held = block + 1, 0
        parts = max(1, -(-n // BLOCK_QUERIES))
        placed.append((leaf, block, parts))
        block, held = (block + parts, 0) if parts > 1 else (block, held + n)
    return placed


def plan_comparisons(vectors: DataFrame, queries: Column, k: int, id_col: str, vector_col: str,
                     recall: float, sample_rows: int) -> DataFrame:
    """The rows of every block and stripe: its queries with the leaves they visit, and its vectors."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"),
                          F.col(vector_col).cast("array<double>").alias("v"),
                          F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & _usable("v"))
    widths = rows.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width, total = widths or (0, 0)
    rows = rows.where(F.size("v") == width)
    place = F.pmod(F.xxhash64("id", F.lit("tree")), F.lit(HASHES)) / HASHES
    taken = rows.where(place < sample_rows / max(total, 1)).select("v").toPandas()["v"]
    if not len(taken):
        taken = [np.zeros(width)]
    sample = np.array(list(taken), np.float64)
    tree = fit_tree(sample, min(MAX_LEAVES, total // ROWS_PER_LEAF))
    visits = visits_needed(tree, sample, k, recall)

    def place_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b.assign(leaf=tree.leaf_of(_points(b["v"])) if len(b) else [])
    placed = checkpoint(rows.mapInPandas(
        place_rows, "id long, v array<double>, asks boolean, leaf long").distinct())
    # One row per leaf, MAX_LEAVES at most.
    leaves = placed.groupBy("leaf").agg(F.count("*").alias("n"), F.count_if("asks").alias("asked")).collect()
    filled = {r.leaf: r.n for r in leaves}
    spark = placed.sparkSession
    blocks = spark.createDataFrame(
        _query_blocks({r.leaf: r.asked for r in leaves if r.asked}), "leaf long, first long, parts long")
    asked = (placed.where("asks").join(F.broadcast(blocks), "leaf")
             .select("id", "v", (F.col("first") + F.pmod(F.xxhash64("id"), "parts")).alias("block")))

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            visited = np.zeros((len(b), len(tree.children)), bool)
            for row, query in zip(visited, b["v"]):
                seen = 0
                for n, leaf in enumerate(tree.leaves_for(query)):
                    if n >= visits and seen > k:
                        break
                    row[leaf] = leaf in filled
                    seen += filled.get(leaf, 0)
            yield b.assign(leaves=[row.tobytes() for row in np.packbits(visited, axis=1)])
    asked = checkpoint(asked.mapInPandas(visit, "id long, v array<double>, block long, leaves binary"))

    def visited_by_any(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame([(block, leaf) for block, rows in b.groupby("block")["leaves"]
                                for leaf in np.flatnonzero(_flags(rows).any(axis=0))],
                               columns=["block", "leaf"]).astype("int64")
    visited = checkpoint(asked.select("block", "leaves")
                         .mapInPandas(visited_by_any, "block long, leaf long").distinct())
    spread = F.broadcast(spark.createDataFrame(
        [(r.leaf, min(STRIPES, -(-r.n // STRIPE_VECTORS))) for r in leaves], "leaf long, spread long"))
    stripe = F.pmod(F.pmod(F.xxhash64("leaf"), F.lit(STRIPES)) + F.pmod(F.xxhash64("id"), "spread"), F.lit(STRIPES))
    offered = join_dimension(placed.select("id", "v", "leaf").join(spread, "leaf"), visited, "leaf").select(
        "block", stripe.alias("stripe"), F.lit(False).alias("asked"), "id", "v", "leaf",
        F.lit(None).cast("binary").alias("leaves"))
    stripes = F.explode(F.sequence(F.lit(0), F.lit(STRIPES - 1)).cast("array<long>"))
    questions = asked.select("block", stripes.alias("stripe"), F.lit(True).alias("asked"), "id", "v",
                             F.lit(0).cast("long").alias("leaf"), "leaves")
    return questions.unionByName(offered)


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", recall: float = 0.97,
                       sample_rows: int = 20_000) -> DataFrame:
    """The ``k`` rows with the largest inner product for every row where ``queries`` holds.

    Returns (query_id, rank, id, score), nearest first and ties by smaller id; a row is not
    its own neighbour.  Scores are in double precision on the vectors as given.  The tree
    is fitted on about ``sample_rows`` rows; every row is indexed.  ``recall`` is the share
    of true neighbours that sample queries must find.  Queries get all other rows if there
    are at most ``k``.

    Vectors that are null, all zero, or hold a null or non-finite number take no part, nor
    do rows without an id or with another length than most.  Exact repeats of a row count
    once.  An empty table gives an empty result.
    """
    work = plan_comparisons(vectors, queries, k, id_col, vector_col, recall, sample_rows)
    found = (work.repartition("block", "stripe")
             .sortWithinPartitions("block", "stripe", F.desc("asked"), "leaf")
             .mapInPandas(lambda it: _search(it, k), "query_id long, id long, score double"))
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
