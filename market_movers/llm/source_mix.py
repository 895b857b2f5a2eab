"""Mixing sources to target weights by systematic sampling.

Every document of a source has the same expected number of copies: the source's target
divided by its size.  The documents of a source are put in order of size, their expected
copies are summed up along that order from one random offset, and a document is taken
once for each whole number its share of the sum crosses.  The order by size spreads the
choice over short and long documents alike, so the words taken differ from the target by
no more than about one long document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from market_movers.llm import ascii
from market_movers.operators.joins import join_dimension
from market_movers.session import checkpoint

WEIGHTS = (1, 2, 3)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: int = 3) -> DataFrame:
    """Targets of sources given as (source_key, source_size), one row per source.

    Sources take ``weights`` in turn, in order of their key, and share the total size by
    weight.  No target exceeds ``max_repeats`` times its source's size; what is cut off is
    shared among the others by weight.  That is one level per unit of weight at which all
    uncapped sources stand: with sources in order of the level at which they reach their
    cap, it is the greatest of the levels found by capping the first few.
    """
    everything = W.orderBy("source_key")
    level_order = W.orderBy("full_at", "source_key").rowsBetween(W.unboundedPreceding, -1)
    whole = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    turn = (F.row_number().over(everything) - 1) % len(weights)
    ranked = (sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn))
              .withColumn("cap", F.col("source_size") * max_repeats)
              .withColumn("full_at", F.col("cap") / F.col("weight")))
    left = (F.sum("source_size").over(whole)
            - F.coalesce(F.sum("cap").over(level_order), F.lit(0)))
    weight_left = (F.sum("weight").over(whole)
                   - F.coalesce(F.sum("weight").over(level_order), F.lit(0)))
    return (ranked.withColumn("level", left / weight_left)
            .withColumn("level", F.max("level").over(whole))
            .select("source_key", "source_size",
                    F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight"))
                    .alias("target")))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", weights: tuple[int, ...] = WEIGHTS,
                max_repeats: int = 3, seed: int = 1) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of ``docs``: id, source, size (words), source_size, target
    (both of its source), copies and taken (words taken, repeats counted).  No document is
    taken more than ``max_repeats`` times.  Sources are in code point order, null last.
    Null and empty texts have size 0; a source of size 0 has target 0 and is not taken.
    Reruns take the same documents: only the size, the id and ``seed`` decide.  Rows alike
    in size and id are interchangeable.  Other columns are ignored.
    """
    key = F.when(F.col(source_col).isNull(), "b").otherwise(F.concat(F.lit("a"), source_col))
    sized = checkpoint(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), key.alias("source_key"),
        ascii.word_count(F.col(text_col)).alias("size")))
    targets = checkpoint(source_targets(
        sized.groupBy("source_key").agg(F.sum("size").alias("source_size")), weights, max_repeats))
    # A row's place is its range partition (high bits) and its position there, so the rank
    # within a source follows from where the source starts in each range.
    placed = checkpoint(
        sized.repartitionByRange("source_key", "size", "id")
        .sortWithinPartitions("source_key", "size", "id")
        .withColumn("place", F.monotonically_increasing_id())
        .withColumn("range", F.shiftright("place", 33)))
    starts = (placed.groupBy("source_key", "range")
              .agg(F.min("place").alias("start"), F.count("*").alias("n")))
    before = W.partitionBy("source_key").orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    starts = checkpoint(
        starts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
        .join(targets, "source_key").drop("n"))
    rank = F.col("before") + F.col("place") - F.col("start")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # A multiple of 1/1024 keeps sums with whole expected copies exact.
    offset = F.pmod(F.xxhash64("source_key", F.lit(seed)), F.lit(1024)) / 1024
    crossed = F.floor((rank + 1) * expected + offset) - F.floor(rank * expected + offset)
    return (join_dimension(placed, starts, ["source_key", "range"])
            .withColumn("copies", F.least(crossed, F.lit(max_repeats)).cast("long"))
            .select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size",
                    "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))
