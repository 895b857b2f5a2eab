"""Period gains for many windows at once, from lasting per-month summaries.

Two tables are kept below one folder, both partitioned by month:

* ``quotes``: every clean EQ quote with ``nth``, its place among the symbol's quotes of the month;
* ``totals``: how many such quotes each symbol has in the month.

Adding up the totals of earlier months turns ``nth`` into the number of quotes a symbol has up
to a date.  A symbol was quoted on every session of a window exactly when the number of
sessions without a quote is the same at both ends.  So a window costs one row per symbol,
however long it is, and only the quotes of its first and last session are read.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, bisect_right

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from market_movers.functions import gain
from market_movers.operators.cleaning import clean_equity
from market_movers.operators.joins import join_dimension
from market_movers.operators.listing import listed_names
from market_movers.operators.ranking import gain_order, top_k_per_group
from market_movers.plans.common import as_date
from market_movers.session import checkpoint, work_dir
from market_movers.sources import history_store, tables
from market_movers.sources.month_tables import month_of, refresh_months, stored_sessions

QUOTES = "symbol string, trade_date date, open_price decimal(10,2), close_price decimal(10,2), nth int, month date"
TOTALS = "symbol string, quotes long, month date"
WINDOWS = "start_date date, end_date date, first_session date, last_session date"


def _summaries(history: DataFrame) -> dict[str, DataFrame]:
    clean = checkpoint(clean_equity(history).withColumn("month", month_of()))
    nth = F.row_number().over(Window.partitionBy("symbol", "month").orderBy("trade_date"))
    return {"quotes": clean.select("symbol", "trade_date", "open_price", "close_price", nth.alias("nth"), "month"),
            "totals": clean.groupBy("symbol", "month").agg(F.count("*").alias("quotes"))
                           .select("symbol", "quotes", "month")}


def refresh_period_summaries(spark: SparkSession, history: DataFrame, root: str) -> list[dt.date]:
    """Rewrite the summaries of the months whose sessions changed; returns these months."""
    return refresh_months(spark, history, root, _summaries)


def calendar_month_windows(sessions: list[dt.date]) -> list[tuple[dt.date, dt.date]]:
    """From the first session of each calendar month to the last one of it or any later month."""
    first, last = {}, {}
    for d in sessions:
        first.setdefault((d.year, d.month), d)
        last[d.year, d.month] = d
    return [(first[a], last[b]) for a in first for b in last if a <= b]


def period_gains_any_window(spark: SparkSession, root: str, listing: DataFrame, windows=None,
                            k: int = 25) -> DataFrame:
    """The k best period gains of every window, read from the summaries below ``root``.

    ``windows`` is a list of (start, end); by default every run of whole calendar months.  Rows
    equal those of the period ranking over the same dates with as many sessions as the history
    has there: a symbol needs a clean EQ quote on each.  If a window starts or ends on a day
    without a session, gains are null.
    """
    calendar = stored_sessions(spark, root).select("trade_date")
    # One date per session of the history: a few thousand for decades of trading.
    sessions = sorted(r.trade_date for r in calendar.collect())
    if windows is None:
        windows = calendar_month_windows(sessions)
    asked = []
    for start, end in sorted({(as_date(s), as_date(e)) for s, e in windows}):
        i, j = bisect_left(sessions, start), bisect_right(sessions, end) - 1
        if i <= j:
            asked.append((start, end, sessions[i], sessions[j]))
    ends = sorted({d for w in asked for d in w[2:]})
    months = sorted({d.replace(day=1) for d in ends})
    asked = spark.createDataFrame(asked, WINDOWS)

    earlier = Window.partitionBy("symbol").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    totals = history_store.read_stored(spark, f"{root}/totals", TOTALS).select(
        "symbol", "month", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)).alias("before"))
    places = spark.createDataFrame([(d, i) for i, d in enumerate(sessions)], "trade_date date, place long")
    quotes = (history_store.read_stored(spark, f"{root}/quotes", QUOTES)
              .where(F.col("month").isin(months) & F.col("trade_date").isin(ends)))
    listed = join_dimension(quotes, listed_names(listing), "symbol").join(totals, ["symbol", "month"])
    # Sessions the symbol has missed up to this date; equal at both ends of an unbroken window.
    at_ends = checkpoint(join_dimension(listed, places, "trade_date").select(
        "symbol", "name", "trade_date", "open_price", "close_price",
        (F.col("place") + 1 - F.col("before") - F.col("nth")).alias("missed")))

    opened = join_dimension(
        at_ends.select("symbol", "name", "missed", "open_price", F.col("trade_date").alias("first_session")),
        asked, "first_session")
    closed = at_ends.select("symbol", "missed", "close_price", F.col("trade_date").alias("last_session"))
    exact = ((F.col("start_date") == F.col("first_session")) & (F.col("end_date") == F.col("last_session")))
    gains = opened.join(closed, ["symbol", "missed", "last_session"]).select(
        "start_date", "end_date", "name", "symbol",
        F.when(exact, gain("open_price", "close_price")).alias("gain"))
    return top_k_per_group(gains, ["start_date", "end_date"], gain_order(), k).select(
        "start_date", "end_date", "rank", "name", "symbol", "gain")


def run_period_gains_any_window(spark: SparkSession, data_dir: str, tables_dir: str | None = None) -> DataFrame:
    root = tables_dir or work_dir(spark, "period-summaries")
    refresh_period_summaries(spark, tables.price_history(spark, data_dir), root)
    return period_gains_any_window(spark, root, tables.equity_listing(spark, data_dir))
