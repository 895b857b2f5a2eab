"""Publishing only sound quote files to the price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from market_movers.functions import normalise_code, session_text
from market_movers.operators import landing as lnd
from market_movers.operators.joins import join_dimension
from market_movers.session import checkpoint, work_dir
from market_movers.sources import history_store, tables


def judged_deliveries(landing: DataFrame, lines: DataFrame, quotes: DataFrame, lookback: int = 5) -> DataFrame:
    """Every delivery of a session file with its line counts and whether it may be published.

    ``wrong_session``: over half of the lines name another session.  ``short``: fewer than half
    the quotes of the best delivery of the ``lookback`` session dates before.  Of a session's
    sound deliveries the latest landed is published.  ``quotes`` are the accepted quotes of all
    deliveries.
    """
    deliveries = lnd.session_deliveries(landing).select("delivery_id", "trade_date", "landed_at")
    elsewhere = ~normalise_code("session_text").eqNullSafe(session_text("trade_date"))
    counted = lnd.lines_of(deliveries, lines).groupBy("delivery_id").agg(
        F.count("*").alias("lines"), F.count_if(elsewhere).alias("elsewhere"))
    accepted = quotes.groupBy("delivery_id").agg(F.count("*").alias("accepted"))
    judged = deliveries.join(counted, "delivery_id", "left").join(accepted, "delivery_id", "left").fillna(
        0, ["lines", "elsewhere", "accepted"])
    judged = checkpoint(judged)
    # One row per session date, so a single window over all of them stays small.
    before = Window.orderBy("trade_date").rowsBetween(-lookback, -1)
    usual = judged.groupBy("trade_date").agg(F.max("accepted").alias("most")).select(
        "trade_date", F.max("most").over(before).alias("usual"))
    flagged = judged.join(usual, "trade_date").withColumns({
        "wrong_session": 2 * F.col("elsewhere") > F.col("lines"),
        "short": F.coalesce(2 * F.col("accepted") < F.col("usual"), F.lit(False))})
    sound = (F.col("accepted") > 0) & ~F.col("wrong_session") & ~F.col("short")
    latest = Window.partitionBy("trade_date", "sound").orderBy(F.col("landed_at").desc(), F.col("delivery_id").desc())
    return flagged.withColumn("sound", sound).select(
        "trade_date", "delivery_id", "lines", "accepted", "wrong_session", "short",
        (F.col("sound") & (F.row_number().over(latest) == 1)).alias("published"))


def gated_session_publication(spark: SparkSession, landing: DataFrame, lines: DataFrame,
                              history_path: str) -> DataFrame:
    """Judge every delivery and make each published session's rows in the history those of its
    latest sound delivery.

    Sessions without one keep what the history holds, and a rerun changes nothing.  Returns
    the judged deliveries.
    """
    deliveries = lnd.session_deliveries(landing)
    quotes = checkpoint(lnd.accepted_quotes(lnd.lines_of(deliveries, lines)))
    judged = checkpoint(judged_deliveries(landing, lines, quotes))
    published = judged.where("published").select("delivery_id")
    dates = [r.trade_date for r in judged.where("published").select("trade_date").collect()]
    rows = join_dimension(quotes, published, "delivery_id", "left_semi").select(*history_store.HISTORY_COLUMNS)
    history_store.replace_sessions(spark, rows, history_path, dates, cheap_to_recompute=True)
    return judged


def run_gated_session_publication(spark: SparkSession, data_dir: str, tables_dir: str | None = None) -> DataFrame:
    root = tables_dir or work_dir(spark, "publication")
    return gated_session_publication(spark, tables.landing_files(spark, data_dir), tables.bhav_lines(spark, data_dir),
                                     f"{root}/history")
