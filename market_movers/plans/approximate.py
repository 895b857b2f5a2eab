"""Approximate summaries: quantile sketches, distinct-count sketches, samples and heavy
hitters.  Each is a mergeable aggregate with a map-side partial step, so a hot session,
month or symbol is summarised where its rows are instead of being gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from market_movers.functions import gain
from market_movers.operators import landing as lnd
from market_movers.operators.cleaning import clean_equity
from market_movers.operators.ranking import top_k
from market_movers.sources import tables

QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]


def approx_gain_quantiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per session, the 1st, 25th, 50th, 75th and 99th percentile of EQ open-to-close gains.

    Each value is one of the session's gains; its rank error is at most n / accuracy,
    well inside one percent of the session's count.
    """
    g = clean_equity(history).select("trade_date", gain("open_price", "close_price").alias("gain")) \
        .where(F.col("gain").isNotNull())
    agg = g.groupBy("trade_date").agg(
        F.count("*").alias("n"),
        F.percentile_approx("gain", QUANTILES, accuracy).alias("q"))
    return agg.select("trade_date", "n", *[F.col("q")[i].alias(name) for i, name in
                                            enumerate(["p01", "p25", "p50", "p75", "p99"])])


def approx_distinct_symbols(history: DataFrame) -> DataFrame:
    """Distinct symbols per (month, series).

    Repeats collapse where their rows are, so each task sends a symbol once per month and
    series; counting what is left is exact at no more cost than an estimate with exact
    small groups.
    """
    return (history.select(F.trunc("trade_date", "month").cast("date").alias("month"), "series", "symbol")
            .distinct().groupBy("month", "series").agg(F.count("*").alias("symbols")))


def sampled_history_summary(history: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Row counts and mean gain per series estimated from a Bernoulli sample of the history.

    Every row (repeats included) enters the sample independently with probability
    ``fraction``; counts are scaled back up by 1 / fraction.
    """
    sample = history.sample(withReplacement=False, fraction=fraction, seed=seed)
    g = F.when(F.col("open_price") != 0, gain("open_price", "close_price"))
    return sample.groupBy("series").agg(
        F.count("*").alias("sampled_rows"),
        F.round(F.count("*") / F.lit(fraction)).cast("long").alias("estimated_rows"),
        F.avg(g).alias("mean_gain"))


def approx_top_turnover_symbols(landing: DataFrame, lines: DataFrame, k: int = 20) -> DataFrame:
    """The k symbols with the largest traded value over all landed sessions.

    The per-symbol totals are summed exactly: partial sums per map task make even the
    bond issuer's many lines cost one row per task, and the totals are well within the
    allowed error of any estimate.
    """
    q = lnd.session_quotes(landing, lines, keep_line=True)
    value = F.trim("line.tottrdval").try_cast("decimal(38,10)").try_cast("decimal(20,2)")
    totals = (q.select("symbol", value.alias("value")).where(F.col("value").isNotNull())
              .groupBy("symbol").agg(F.sum("value").cast("double").alias("estimated_value")))
    return top_k(totals, [F.col("estimated_value").desc(), F.col("symbol")], k).select(
        "rank", "symbol", "estimated_value")


def run_approx_gain_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_gain_quantiles(tables.price_history(spark, data_dir))


def run_approx_distinct_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_symbols(tables.price_history(spark, data_dir))


def run_sampled_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampled_history_summary(tables.price_history(spark, data_dir))


def run_approx_top_turnover_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_turnover_symbols(tables.landing_files(spark, data_dir),
                                       tables.bhav_lines(spark, data_dir))
