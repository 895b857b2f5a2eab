"""Each symbol's current run of gaining sessions, kept by month so that late files are cheap.

``gains`` holds one row per EQ quote, partitioned by session; ``runs`` sums up each symbol's
month: its last quote, its last quote that did not gain, and the gains after that.  Months
combine into a streak, so a file that lands late rewrites its session and that month's
summary, and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from market_movers.sources import history_store
from market_movers.sources.month_tables import in_months, month_of

GAINS = "symbol string, gained boolean, trade_date date"
RUNS = "symbol string, last_date date, last_stop date, run long, run_start date, month date"


def month_runs(gains: DataFrame) -> DataFrame:
    """One row per symbol and month of ``gains``."""
    month = Window.partitionBy("symbol", "month")
    stop = F.max(F.when(~F.col("gained"), F.col("trade_date"))).over(month)
    rows = gains.withColumn("month", month_of()).withColumn("stop", stop)
    counts = F.col("stop").isNull() | (F.col("trade_date") > F.col("stop"))
    return rows.groupBy("symbol", "month").agg(
        F.max("trade_date").alias("last_date"), F.max("stop").alias("last_stop"), F.count_if(counts).alias("run"),
        F.min(F.when(counts, F.col("trade_date"))).alias("run_start")).select(
        "symbol", "last_date", "last_stop", "run", "run_start", "month")


def current_streaks(runs: DataFrame) -> DataFrame:
    """symbol, last_date, streak, streak_start: the gains after each symbol's last stop."""
    stop = F.max("last_stop").over(Window.partitionBy("symbol"))
    counts = F.col("stop").isNull() | (F.col("month") >= month_of("stop"))
    return runs.withColumn("stop", stop).groupBy("symbol").agg(
        F.max("last_date").alias("last_date"), F.coalesce(F.sum(F.when(counts, F.col("run"))), F.lit(0)).alias("streak"),
        F.min(F.when(counts, F.col("run_start"))).alias("streak_start"))


def replace_streak_sessions(spark: SparkSession, quotes: DataFrame, gains_path: str, runs_path: str, dates) -> None:
    """Make the given sessions hold the gains of ``quotes`` and sum up their months again."""
    gains = quotes.where(F.col("series") == "EQ").select(
        "symbol", (F.col("close_price") > F.col("open_price")).alias("gained"), "trade_date")
    history_store.replace_sessions(spark, gains, gains_path, dates, cheap_to_recompute=True)
    months = sorted({d.replace(day=1) for d in dates})
    stored = history_store.read_stored(spark, gains_path, GAINS).where(in_months(months))
    history_store.replace_sessions(spark, month_runs(stored), runs_path, months, partition="month")
