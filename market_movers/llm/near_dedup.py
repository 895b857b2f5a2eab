"""Near-duplicate documents by SetSketch registers, banding and exact confirmation.

A document is the set of its distinct word shingles.  Its sketch has one register per
hash function: the least hash of the set, read as an exponential variable and rounded
down on a logarithmic scale.  Registers of a union are the maxima of the registers, and
two sets agree in a register with a probability close to their Jaccard similarity.

1. Documents with equal sets form one class, represented by its least id.
2. Each band of registers is a bucket key.  Every class is compared with the least
   member of the bucket neighbourhood it shares most bands with; this joins most groups
   with one comparison per class.
3. In buckets that still hold classes of several groups, the classes outside the first
   group are compared with all others, in blocks of bounded size, so no link is missed
   because of the shortcut in 2.
4. A comparison first asks the likelihood of the joint registers whether the similarity
   can reach the threshold, then confirms on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_movers.llm.components import connected_components
from market_movers.llm.words import chunks, mix
from market_movers.session import checkpoint

BANDS = 28
ROWS_PER_BAND = 5
REGISTERS = BANDS * ROWS_PER_BAND
# Registers step by factors of SKETCH_BASE; SKETCH_RATE is the rate of the exponential
# variables, so that even sets of one shingle have positive registers.
SKETCH_BASE = 1.001
SKETCH_RATE = 20.0
# How far below the threshold a similarity estimated from the registers may lie before
# the pair is ruled out: five standard deviations of the estimate.
ESTIMATE_MARGIN = 5 * (0.25 / REGISTERS) ** 0.5 * 0.75
# Shingles per side of one block comparison (8 bytes each).
BLOCK_SHINGLES = 400_000

_seeds = np.random.default_rng(20240105)
_FACTORS = _seeds.integers(0, 2**32, (REGISTERS, 1), dtype=np.uint32) | np.uint32(1)
_SHIFTS = _seeds.integers(0, 2**32, (REGISTERS, 1), dtype=np.uint32)
_BAND_FACTORS = _seeds.integers(0, 2**63, ROWS_PER_BAND, dtype=np.uint64) | np.uint64(1)


def shingles(words_of_text: np.ndarray, words: int) -> np.ndarray:
    """Sorted distinct hashes of every run of ``words`` words; a shorter text is one run."""
    n = len(words_of_text)
    if not n:
        return np.empty(0, np.uint64)
    width = min(words, n)
    runs = np.full(n - width + 1, width, np.uint64)
    for i in range(width):
        runs = mix(runs ^ words_of_text[i:n - width + 1 + i])
    runs.sort()
    return runs[np.concatenate(([True], runs[1:] != runs[:-1]))]


def shingle_sets(texts: Iterable[str | None], words: int) -> list[np.ndarray]:
    """The shingle set of every text: words are runs of anything but ASCII white space,
    with A-Z lower-cased."""
    return [shingles(h, words) for chunk in chunks(texts) for h in chunk]


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """The sketches of non-empty sets of hashes, one row each."""
    low = np.full((len(sets), REGISTERS), 2**32 - 1, np.uint32)
    for row, hashes in zip(low, sets):
        top = (hashes >> np.uint64(32)).astype(np.uint32)
        for start in range(0, len(top), 1024):
            part = top[start:start + 1024] * _FACTORS
            part += _SHIFTS
            np.minimum(row, part.min(axis=1), out=row)
    exponential = -np.log1p(-(low + 0.5) / 2**32) / SKETCH_RATE
    return np.clip(1 - np.log(exponential) / np.log(SKETCH_BASE), 0, 65535).astype(np.uint16)


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """One bucket key for each sketch and band."""
    rows = sketches.reshape(-1, BANDS, ROWS_PER_BAND).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), rows.shape[:2])
    for i in range(ROWS_PER_BAND):
        keys = mix(keys + (rows[:, :, i] + np.uint64(1)) * _BAND_FACTORS[i])
    return keys.view(np.int64)


def may_reach(sketch: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray,
              similarity: float) -> np.ndarray:
    """Which of ``others`` may be as similar as ``similarity``, by size and likelihood.

    With known set sizes the chances that a register is equal, greater or smaller are
    linear in the similarity, so the log-likelihood is concave, and its maximum lies
    above a value exactly where its slope there is positive.
    """
    ratio = np.minimum(size, sizes) / np.maximum(size, sizes)
    possible = ratio >= similarity
    at = similarity - ESTIMATE_MARGIN
    equal = (others == sketch).sum(axis=1)
    less = (others < sketch).sum(axis=1)      # registers the first set alone explains
    more = REGISTERS - equal - less
    with np.errstate(divide="ignore"):
        slope = equal / at - less * sizes / (size - at * sizes) - more * size / (sizes - at * size)
    return possible & (slope >= 0)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * shared >= percent * united, on whole sets."""
    both = np.concatenate((a, b))
    both.sort(kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _sketches(batches: Iterator[pd.DataFrame], words: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = shingle_sets(batch["text"], words)
        full = [i for i, s in enumerate(sets) if len(s)]
        digests = np.zeros((len(sets), 2), np.int64)
        bands: list[np.ndarray | None] = [None] * len(sets)
        for i, keys in zip(full, band_keys(registers([sets[i] for i in full]))):
            digests[i] = np.frombuffer(xxhash.xxh3_128_digest(sets[i].tobytes()), np.int64)
            bands[i] = keys
        yield pd.DataFrame({"id": batch["id"], "size": [len(s) for s in sets],
                            "d1": digests[:, 0], "d2": digests[:, 1],
                            "bands": pd.Series(bands, index=batch.index, dtype=object)})


def _profiles(batches: Iterator[pd.DataFrame], words: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = shingle_sets(batch["text"], words)
        yield pd.DataFrame({"id": batch["id"], "size": [len(s) for s in sets],
                            "sketch": [r.tobytes() for r in registers(sets)],
                            "shingles": [s.tobytes() for s in sets]})


def _confirm_pairs(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        keep = []
        for r in batch.itertuples(index=False):
            x, y = np.frombuffer(r.shingles_a, np.uint64), np.frombuffer(r.shingles_b, np.uint64)
            sketch = np.frombuffer(r.sketch_a, np.uint16)
            other = np.frombuffer(r.sketch_b, np.uint16)[None, :]
            keep.append(bool(may_reach(sketch, len(x), other, np.array([len(y)]), percent / 100)[0])
                        and similar(x, y, percent))
        yield batch.loc[keep, ["a", "b"]]


def _confirm_blocks(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    """Links between members of different groups in each block.

    A pair is compared only in the first band that it shares.  Groups that a link joins
    count as one from then on, so each block returns fewer links than it has members.
    """
    for batch in batches:
        found = []
        for band, members in zip(batch["n_band"], batch["members"]):
            group = np.array([m["component"] for m in members])
            ids = [m["id"] for m in members]
            sets = [np.frombuffer(m["shingles"], np.uint64) for m in members]
            sizes = np.array([len(s) for s in sets])
            sketches = np.array([np.frombuffer(m["sketch"], np.uint16) for m in members])
            for i in [i for i, m in enumerate(members) if m["outside"]]:
                others = np.flatnonzero(group != group[i])
                shared = (sketches[others] == sketches[i]).reshape(-1, BANDS, ROWS_PER_BAND)
                others = others[shared.all(axis=2).argmax(axis=1) == band]
                near = may_reach(sketches[i], sizes[i], sketches[others], sizes[others],
                                 percent / 100)
                for j in others[near]:
                    if group[j] != group[i] and similar(sets[i], sets[j], percent):
                        found.append((ids[i], ids[j]))
                        group[group == group[j]] = group[i]
        yield pd.DataFrame(found, columns=["a", "b"]).astype("int64")


def _first_links(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    def side(name: str) -> DataFrame:
        return profiles.select(F.col("id").alias(name), F.col("sketch").alias(f"sketch_{name}"),
                               F.col("shingles").alias(f"shingles_{name}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .mapInPandas(lambda it: _confirm_pairs(it, percent), "a long, b long"))


def _remaining_links(members: DataFrame, profiles: DataFrame, components: DataFrame,
                     percent: int) -> DataFrame:
    """Links between different groups within a bucket that the first links left out."""
    sizes = profiles.select("id", "size")
    known = checkpoint(
        members.join(sizes, "id").join(components, members.id == components.node, "left")
        .select("band", "n_band", "id", "size", F.coalesce("component", "id").alias("component")))
    mixed = (known.groupBy("band")
             .agg(F.min("component").alias("first"), F.max("component").alias("last"),
                  F.sum("size").alias("total"))
             .where(F.col("first") < F.col("last")))
    inside = known.join(mixed, "band").withColumn("outside", F.col("component") != F.col("first"))
    outer = (inside.where("outside").groupBy("band").agg(F.sum("size").alias("outer_total")))

    def parts(column: str):
        return F.ceil(F.col(column) / F.lit(BLOCK_SHINGLES)).cast("int")

    rows = (inside.join(outer, "band")
            .select("band", "n_band", "id", "component", "outside", parts("outer_total").alias("n_outer"),
                    parts("total").alias("n_all")))
    own = F.xxhash64("id")
    # Blocks are (part of the outside members) x (part of all members).
    left = (rows.where("outside")
            .withColumn("i", F.pmod(own, F.col("n_outer")).cast("int"))
            .withColumn("j", F.explode(F.sequence(F.lit(0), F.col("n_all") - 1))))
    right = (rows.withColumn("j", F.pmod(own, F.col("n_all")).cast("int"))
             .withColumn("i", F.explode(F.sequence(F.lit(0), F.col("n_outer") - 1)))
             .withColumn("outside", F.lit(False)))
    placed = (left.unionByName(right)
              .groupBy("band", "n_band", "i", "j", "id", "component")
              .agg(F.max("outside").alias("outside")))
    return (placed.join(profiles.drop("size"), "id")
            .groupBy("band", "n_band", "i", "j")
            .agg(F.collect_list(F.struct("id", "component", "outside", "sketch", "shingles"))
                 .alias("members"))
            .select("n_band", "members")
            .mapInPandas(lambda it: _confirm_blocks(it, percent), "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are at least ``percent`` per cent similar.

    Returns one row per row of ``docs``: id, n_shingles (size of its set), component_id
    (least id reachable over links, its own included) and kept (id = component_id).
    Links are transitive.  A null or empty text, or one of white space only, has an empty
    set and is linked with nothing; so is a row without an id, whose component is null
    and which is kept.  Rows that repeat an id are each judged by their
    own text.  Other columns of ``docs`` are ignored.  An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = checkpoint(texts.mapInPandas(
        lambda it: _sketches(it, words), "id long, size long, d1 long, d2 long, bands array<long>"))
    linkable = sketches.where("size > 0 and id is not null")
    classes = checkpoint(linkable.groupBy("d1", "d2", "size").agg(
        F.min("id").alias("representative"), F.any_value("bands").alias("bands")))
    banded = classes.select(F.col("representative").alias("id"), F.posexplode("bands").alias("n_band", "band"))
    buckets = (banded.groupBy("band").agg(F.count("*").alias("n"), F.min("id").alias("pivot"))
               .where("n > 1").select("band", "pivot"))
    members = checkpoint(banded.join(buckets, "band"))
    wanted = members.select("id").distinct()
    profiles = checkpoint(texts.join(wanted, "id").mapInPandas(
        lambda it: _profiles(it, words), "id long, size long, sketch binary, shingles binary"))

    pairs = (members.where("pivot < id").groupBy("id", "pivot").agg(F.count("*").alias("n"))
             .groupBy("id").agg(F.max(F.struct("n", (-F.col("pivot")).alias("p"))).alias("most"))
             .select(F.col("id").alias("a"), (-F.col("most.p")).alias("b")))
    first = checkpoint(_first_links(pairs, profiles, percent))
    groups = connected_components(first)
    rest = checkpoint(_remaining_links(members, profiles, groups, percent))
    if not rest.isEmpty():
        groups = connected_components(first.union(rest))
    labelled = (classes.join(groups, classes.representative == groups.node, "left")
                .select("d1", "d2", "size",
                        F.coalesce("component", "representative").alias("component")))
    return (sketches.join(labelled, ["d1", "d2", "size"], "left")
            .withColumn("component_id", F.when(F.col("id").isNotNull(),
                                               F.coalesce("component", "id")))
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), "component_id",
                    F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")))
