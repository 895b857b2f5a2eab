"""Patterns in the stored history: price sequences, gainers that recur together, and load sizes
that change level."""

from __future__ import annotations

import math
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from market_movers.functions import ratio_minus_one
from market_movers.operators.cleaning import equity_by_symbol
from market_movers.operators.joins import join_dimension
from market_movers.operators.returns import by_symbol
from market_movers.plans.rankings import daily_top_gainers
from market_movers.session import checkpoint
from market_movers.sources import tables


def price_pattern_matches(history: DataFrame, gap: float = 0.02, falls: int = 3) -> DataFrame:
    """EQ quotes that opened at least ``gap`` above the previous close and were followed by at
    least ``falls`` quotes in a row that closed lower than the one before.

    A quote that does not fall starts a new stretch of its symbol, so the falls after any
    quote are the rest of its stretch.  Matches may overlap: a falling quote can gap up too.
    """
    w = by_symbol()
    previous = F.lag("close_price").over(w)
    rows = equity_by_symbol(history).select("*", previous.alias("previous"),
                                        F.coalesce(F.col("close_price") < previous, F.lit(False)).alias("fell"))
    stretches = rows.withColumn("stretch", F.count_if(~F.col("fell")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    stretch = Window.partitionBy("symbol", "stretch")
    after = F.count("*").over(stretch) - F.row_number().over(stretch.orderBy("trade_date"))
    last = F.max(F.struct("trade_date", "close_price")).over(stretch)
    gapped = (F.col("previous") > 0) & (F.col("open_price") >= F.col("previous") * F.lit(1 + Decimal(str(gap))))
    return (stretches.select("*", after.alias("falls"), last.alias("last"))
            .where(gapped & (F.col("falls") >= falls))
            .select("symbol", F.col("trade_date").alias("start_date"), F.col("last.trade_date").alias("end_date"),
                    F.col("falls").cast("long").alias("falls"), ratio_minus_one("open_price", "previous").alias("gap"),
                    ratio_minus_one("last.close_price", "close_price").alias("change")))


def gainers_seen_together(history: DataFrame, listing: DataFrame, k: int = 25, min_sessions: int = 3,
                          max_size: int = 3) -> DataFrame:
    """Sets of 2 to ``max_size`` symbols that were among the k top gainers of the same session at
    least ``min_sessions`` times.

    ``lift`` compares this with chance: the share of sessions with the whole set over the product
    of its members' shares.  Sets grow by one symbol a step, and only from sets that are
    themselves frequent; a session adds at most as many as its k gainers allow.
    """
    start, end = history.agg(F.min("trade_date"), F.max("trade_date")).first()
    top = checkpoint(daily_top_gainers(history, listing, start, end, k).select("trade_date", "symbol"))
    baskets = top.select("trade_date").distinct().count()
    share = (top.groupBy("symbol").agg(F.count("*").alias("n")).where(F.col("n") >= min_sessions)
             .select("symbol", (F.col("n") / F.lit(float(baskets or 1))).alias("last_share")))
    held = join_dimension(top, share, "symbol").select(
        "trade_date", F.array().cast("array<string>").alias("others"), F.col("symbol").alias("last"), "last_share",
        F.col("last_share").alias("chance"))
    found = []
    for _ in range(2, max_size + 1):
        other = held.select("trade_date", "others", F.col("last").alias("next"), F.col("last_share").alias("next_share"))
        grown = held.join(other, ["trade_date", "others"]).where(F.col("last") < F.col("next")).select(
            "trade_date", F.array_append("others", F.col("last")).alias("others"), F.col("next").alias("last"),
            F.col("next_share").alias("last_share"), (F.col("chance") * F.col("next_share")).alias("chance"))
        frequent = checkpoint(grown.groupBy("others", "last").agg(
            F.count("*").alias("sessions"), F.first("chance").alias("chance")).where(F.col("sessions") >= min_sessions))
        found.append(frequent)
        held = grown.join(frequent.select("others", "last"), ["others", "last"], "left_semi")
    sets = found[0]
    for larger in found[1:]:
        sets = sets.unionByName(larger)
    return sets.select(F.array_append("others", F.col("last")).alias("symbols"), "sessions",
                       (F.col("sessions") / F.lit(float(baskets or 1)) / F.col("chance")).alias("lift"))


# --- level changes ------------------------------------------------------------------------

def level_starts(x: np.ndarray) -> list[int]:
    """Where the periods of the cheapest division of ``x`` start.

    A period costs the squared distance of its values from their mean plus a fixed price: three
    times the noise between neighbours times ln n.  Equal costs go to fewer periods, then to
    earlier starts.  Takes n squared steps for n sessions.
    """
    n = len(x)
    x = np.asarray(x, dtype=float)
    x = x - round(x.mean())
    noise = np.mean(np.diff(x) ** 2) / 2 if n > 1 else 0.0
    price = 3 * noise * math.log(n)
    s1, s2 = np.r_[0, np.cumsum(x)], np.r_[0, np.cumsum(x * x)]
    same = 1e-11 * max(s2[-1], 1.0)  # costs closer than rounding errors are equal
    cost, periods, nxt = np.zeros(n + 1), np.zeros(n + 1, dtype=int), np.zeros(n, dtype=int)
    for i in range(n - 1, -1, -1):
        ends = np.arange(i + 1, n + 1)
        spread = s2[ends] - s2[i] - (s1[ends] - s1[i]) ** 2 / (ends - i)
        total = spread + price + cost[ends]
        cheapest = np.flatnonzero(total <= total.min() + same)
        best = cheapest[np.argmin(periods[ends[cheapest]])]
        cost[i], periods[i], nxt[i] = total[best], periods[ends[best]] + 1, ends[best]
    starts, i = [], 0
    while i < n:
        starts.append(i)
        i = int(nxt[i])
    return starts


def _levels(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("trade_date", ignore_index=True)
    starts = level_starts(pdf["rows"].to_numpy())
    ends = [*starts[1:], len(pdf)]
    return pd.DataFrame({
        "series_group": pdf["series_group"].iloc[0],
        "start_date": [pdf["trade_date"].iloc[s] for s in starts],
        "end_date": [pdf["trade_date"].iloc[e - 1] for e in ends],
        "sessions": [e - s for s, e in zip(starts, ends)],
        "mean_rows": [float(pdf["rows"].iloc[s:e].mean()) for s, e in zip(starts, ends)]})


def load_count_breaks(history: DataFrame) -> DataFrame:
    """Periods of steady load size, for EQ rows and for all others: first and last session,
    number of sessions and mean rows a session.

    Spark counts the rows; each group then has one number per session to divide.
    """
    equity = F.coalesce(F.col("series") == "EQ", F.lit(False))
    counts = history.groupBy("trade_date").agg(F.count_if(equity).alias("EQ"), F.count_if(~equity).alias("other"))
    long = counts.select("trade_date", F.inline(F.array(*[
        F.struct(F.lit(g).alias("series_group"), F.col(g).alias("rows")) for g in ("EQ", "other")])))
    return long.groupBy("series_group").applyInPandas(
        _levels, "series_group string, start_date date, end_date date, sessions long, mean_rows double")


def run_price_pattern_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_pattern_matches(tables.price_history(spark, data_dir))


def run_gainers_seen_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return gainers_seen_together(tables.price_history(spark, data_dir), tables.equity_listing(spark, data_dir))


def run_load_count_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_count_breaks(tables.price_history(spark, data_dir))
