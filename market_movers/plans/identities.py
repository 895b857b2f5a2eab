"""Which symbols belong together: shared ISINs, and likely master rows of unlisted symbols."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from market_movers.functions import normalise_code
from market_movers.operators.components import connected_components
from market_movers.operators.joins import join_dimension
from market_movers.operators.listing import listed_names, listed_symbols
from market_movers.operators.ranking import rank_within_groups
from market_movers.session import checkpoint
from market_movers.sources import tables


def _codes(df: DataFrame, isin: str | None) -> DataFrame:
    """Distinct (symbol, isin) of a table, normalised; empty ISINs become null."""
    code = normalise_code(isin) if isin else F.lit(None).cast("string")
    return (df.select(normalise_code("symbol").alias("symbol"), F.when(F.length(code) > 0, code).alias("isin"))
            .where(F.length("symbol") > 0).distinct())


def security_identities(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Symbols linked by chains of shared ISINs, under the least listed symbol of each group
    (the least of all if none is listed), with the group's numbers of symbols and ISINs."""
    pairs = checkpoint(_codes(listing, "isin_number").unionByName(_codes(lines, "isin"))
                       .where(F.col("isin").isNotNull()).distinct())
    # One letter ahead keeps a symbol apart from an ISIN written alike.
    edges = pairs.select(F.concat(F.lit("S"), "symbol").alias("a"), F.concat(F.lit("I"), "isin").alias("b"))
    nodes = checkpoint(connected_components(edges).select(
        F.col("node").startswith("S").alias("is_symbol"), F.expr("substr(node, 2)").alias("symbol"), "root"))
    listed = listed_symbols(listing).withColumn("listed", F.lit(True))
    symbol = F.when(F.col("is_symbol"), F.col("symbol"))
    groups = join_dimension(nodes, listed, "symbol", "left").groupBy("root").agg(
        F.coalesce(F.min(F.when(F.col("listed"), symbol)), F.min(symbol)).alias("security"),
        F.count(symbol).alias("symbols"), F.count_if(~F.col("is_symbol")).alias("isins"))
    return (nodes.where("is_symbol").join(groups, "root")
            .select("symbol", "security", "symbols", "isins"))


# --- similar symbols ----------------------------------------------------------------------

def _part_start(size: Column, part: Column, parts: int) -> Column:
    return F.floor(size * part / parts).cast("int")


def similar_texts(left: DataFrame, right: DataFrame, edits: int = 2) -> DataFrame:
    """Pairs (l, r) of ``left.l`` and ``right.r`` at most ``edits`` single-character edits apart.

    A text cut into one part more than the allowed edits keeps at least one part whole, moved
    by at most that many places.  So only texts that share such a part are compared, and both
    sides shuffle by it; no pair is missed.
    """
    parts = edits + 1

    def with_part(df: DataFrame, size: Column) -> DataFrame:
        cut = df.withColumn("size", size).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(edits))))
        start = _part_start(F.col("size"), F.col("part"), parts)
        end = _part_start(F.col("size"), F.col("part") + 1, parts)
        return cut.withColumn("start", start).withColumn("width", end - start)

    pieces = with_part(right, F.length("r")).select("r", "size", "part", F.expr("substr(r, start + 1, width)").alias("piece"))
    sizes = F.explode(F.sequence(F.greatest(F.length("l") - edits, F.lit(1)), F.length("l") + edits))
    shifted = (with_part(left, sizes).withColumn("shift", F.explode(F.sequence(F.lit(-edits), F.lit(edits))))
               .withColumn("start", F.col("start") + F.col("shift"))
               .where((F.col("start") >= 0) & (F.col("start") + F.col("width") <= F.length("l")))
               .select("l", "size", "part", F.expr("substr(l, start + 1, width)").alias("piece")).distinct())
    return (shifted.join(pieces, ["size", "part", "piece"]).select("l", "r").distinct()
            .where(F.levenshtein("l", "r", edits) >= 0))


def unlisted_symbol_suggestions(history: DataFrame, lines: DataFrame, listing: DataFrame, edits: int = 2) -> DataFrame:
    """Listed symbols that each unlisted quoted symbol may stand for, best first.

    A suggestion shares an ISIN with the quoted symbol or differs by at most ``edits``
    characters.  Those with a shared ISIN come first, then the fewest edits.
    """
    quoted = _codes(history, None).unionByName(_codes(lines, "isin"))
    unlisted = checkpoint(join_dimension(quoted, listed_symbols(listing), "symbol", "left_anti").distinct())
    near = similar_texts(unlisted.select(F.col("symbol").alias("l")).distinct(),
                         listed_symbols(listing).select(F.col("symbol").alias("r")), edits)
    same = unlisted.join(_codes(listing, "isin_number").withColumnRenamed("symbol", "suggestion"), "isin")
    pairs = (near.select(F.col("l").alias("symbol"), F.col("r").alias("suggestion"), F.lit(False).alias("same_isin"))
             .unionByName(same.select("symbol", "suggestion", F.lit(True).alias("same_isin")))
             .groupBy("symbol", "suggestion").agg(F.max("same_isin").alias("same_isin"))
             .withColumn("distance", F.levenshtein("symbol", "suggestion")))
    names = listed_names(listing).withColumnRenamed("symbol", "suggestion")
    named = checkpoint(join_dimension(pairs, names, "suggestion"))
    order = [F.col("same_isin").desc(), F.col("distance"), F.col("suggestion")]
    return rank_within_groups(named, ["symbol"], order).select(
        "symbol", "rank", "suggestion", "name", "same_isin", "distance")


def run_security_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    return security_identities(tables.equity_listing(spark, data_dir), tables.bhav_lines(spark, data_dir))


def run_unlisted_symbol_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    return unlisted_symbol_suggestions(tables.price_history(spark, data_dir), tables.bhav_lines(spark, data_dir),
                                       tables.equity_listing(spark, data_dir))
