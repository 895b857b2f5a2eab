"""Top gainer and loser rankings over the stored price history.

The history holds one row per (symbol, trade_date, series) quote, possibly with repeats.
Every ranking first cleans the rows it needs (repeats collapse, conflicting keys drop),
keeps one series (EQ, ordinary equity, by default), joins the listed names so that
unlisted symbols drop out *before* ranking, and orders by gain descending (or ascending
for losers), nulls last, ties by symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from market_movers.functions import gain
from market_movers.operators.cleaning import clean_equity, clean_history
from market_movers.operators.joins import join_dimension
from market_movers.operators.listing import listed_names, listed_symbols
from market_movers.operators.periods import (
    default_window, latest_session, period_endpoints)
from market_movers.operators.ranking import (
    gain_order, rank_within_groups, top_k, top_k_per_group)
from market_movers.plans.common import as_date, materialise
from market_movers.session import checkpoint, work_dir
from market_movers.sources import reports, tables

EQUITY = "EQ"


# --- one session ------------------------------------------------------------------------

def session_gains(history: DataFrame, session, series: str = EQUITY) -> DataFrame:
    """Clean quotes of one session and series with their gain: symbol, open, close, gain."""
    d = F.lit(as_date(session)).cast("date")
    rows = clean_equity(history.where(F.col("trade_date") == d), series)
    return rows.withColumn("gain", gain("open_price", "close_price"))


def rank_session(history: DataFrame, listing: DataFrame, session=None, k: int = 25,
                 series: str = EQUITY, descending: bool = True) -> DataFrame:
    """Listed symbols of one session ranked by open-to-close gain: rank, name, symbol, gain."""
    if session is None:
        session = latest_session(history)
    named = join_dimension(session_gains(history, session, series), listed_names(listing), "symbol")
    return top_k(named, gain_order(descending), k).select("rank", "name", "symbol", "gain")


def top_gainers_one_session(history, listing, session=None, k=25, series=EQUITY):
    """The k best open-to-close gainers among listed symbols on one session."""
    return rank_session(history, listing, session, k, series, descending=True)


def top_losers_one_session(history, listing, session=None, k=25, series=EQUITY):
    """The k worst open-to-close gainers among listed symbols on one session."""
    return rank_session(history, listing, session, k, series, descending=False)


# --- every session of a window --------------------------------------------------------------

def rank_each_session(history: DataFrame, listing: DataFrame, start=None, end=None,
                      k: int = 25, series: str = EQUITY, descending: bool = True,
                      window_sessions: int = 30) -> DataFrame:
    """Per trade_date in [start, end], listed symbols ranked by gain, ranks 1 to k."""
    if start is None or end is None:
        d_start, d_end = default_window(history, window_sessions)
        start, end = start or d_start, end or d_end
    s, e = F.lit(as_date(start)).cast("date"), F.lit(as_date(end)).cast("date")
    rows = clean_history(history.where(F.col("trade_date").between(s, e)
                                       & (F.col("series") == series)))
    gains = rows.select("symbol", "trade_date", gain("open_price", "close_price").alias("gain"))
    named = join_dimension(gains, listed_names(listing), "symbol")
    ranked = top_k_per_group(named, ["trade_date"], gain_order(descending), k)
    return ranked.select("trade_date", "name", "symbol", "gain", "rank")


def daily_top_gainers(history, listing, start=None, end=None, k=25, series=EQUITY):
    """Per session of the window (default: the 30 latest), the k best gainers."""
    return rank_each_session(history, listing, start, end, k, series, descending=True)


def daily_top_losers(history, listing, start=None, end=None, k=25, series=EQUITY):
    """Per session of the window (default: the 30 latest), the k worst gainers."""
    return rank_each_session(history, listing, start, end, k, series, descending=False)


# --- whole period ---------------------------------------------------------------------------

def resolve_period(history: DataFrame, start, end, sessions: int):
    if start is None or end is None:
        d_start, d_end = default_window(history, sessions)
        start, end = start or d_start, end or d_end
    return as_date(start), as_date(end)


def qualifying_gains(equity_rows: DataFrame, listing: DataFrame, start, end,
                     sessions: int) -> DataFrame:
    """Listed symbols with clean rows on exactly ``sessions`` dates of [start, end], with
    their period gain (open on start to close on end) and name.

    ``equity_rows`` are rows of one series without the series column.  Two aggregations:
    the first (by symbol and date) cleans, the second (by symbol) counts sessions and picks
    the endpoint prices; each has a map-side partial step, so even a symbol holding a
    third of all rows sends only one row per map task to the second shuffle.
    """
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    clean = clean_history(equity_rows.where(F.col("trade_date").between(s, e)),
                          key=["symbol", "trade_date"])
    per_symbol = period_endpoints(clean, start, end).where(F.col("sessions") == sessions)
    return join_dimension(per_symbol, listed_names(listing), "symbol")


def rank_period(history: DataFrame, listing: DataFrame, start=None, end=None,
                sessions: int = 30, k: int = 25, series: str | None = EQUITY,
                descending: bool = True) -> DataFrame:
    """Symbols quoted on every session of the window ranked by period gain, ranks 1 to k.

    With ``series=None`` the input is already one series without a series column (the
    equity-only table).
    """
    start, end = resolve_period(history, start, end, sessions)
    rows = history if series is None else history.where(F.col("series") == series).drop("series")
    gains = qualifying_gains(rows, listing, start, end, sessions)
    return top_k(gains, gain_order(descending), k).select("rank", "name", "symbol", "gain")


def period_top_gainers(history, listing, start=None, end=None, sessions=30, k=25, series=EQUITY):
    """The k best start-open to end-close gains among symbols quoted on every session."""
    return rank_period(history, listing, start, end, sessions, k, series, descending=True)


def period_top_losers(history, listing, start=None, end=None, sessions=30, k=25, series=EQUITY):
    """The k worst start-open to end-close gains among symbols quoted on every session."""
    return rank_period(history, listing, start, end, sessions, k, series, descending=False)


def relative_strength(history: DataFrame, listing: DataFrame, start=None, end=None,
                      sessions: int = 30, series: str = EQUITY) -> DataFrame:
    """Every qualifying symbol's period gain against the mean of all of them, ranked.

    The mean is one aggregate; the ranking is numbered by :func:`rank_within_groups`,
    which splits the symbols across tasks once they are too many for one.  percentile counts the symbols with a strictly smaller relative
    gain: with ranks descending, those are the ones after the last of its ties.
    """
    start, end = resolve_period(history, start, end, sessions)
    rows = history.where(F.col("series") == series).drop("series")
    # One row per qualifying symbol, materialised once for the mean and the ranking.
    gains = checkpoint(qualifying_gains(rows, listing, start, end, sessions)
                       .where(F.col("gain").isNotNull()))
    stats = gains.agg(F.avg("gain").alias("m"), F.count("*").alias("n")).first()
    if not stats.n:
        return gains.select(F.lit(1).cast("long").alias("rank"), "symbol", "gain",
                            F.col("gain").alias("relative"), F.lit(0.0).alias("percentile")).limit(0)
    rel = gains.select("symbol", "gain", (F.col("gain") - F.lit(stats.m)).alias("relative"))
    ranked = rank_within_groups(rel, [], [F.col("relative").desc(), F.col("symbol").asc()],
                                largest_group=stats.n)
    last_of_tie = ranked.groupBy("relative").agg(F.max("rank").alias("_last"))
    pct = (F.lit(stats.n) - F.col("_last")) / F.lit(max(stats.n - 1, 1))
    return ranked.join(last_of_tie, "relative").select(
        "rank", "symbol", "gain", "relative",
        (pct if stats.n > 1 else F.lit(0.0)).cast("double").alias("percentile"))


# --- per series, frequency, rolling windows -------------------------------------------------

def top_gainers_by_series(history: DataFrame, session=None, k: int = 10) -> DataFrame:
    """For one session, the best k gainers within every series, listed or not."""
    if session is None:
        session = latest_session(history)
    d = F.lit(as_date(session)).cast("date")
    rows = clean_history(history.where(F.col("trade_date") == d))
    gains = rows.select("series", "symbol", gain("open_price", "close_price").alias("gain"))
    return top_k_per_group(gains, ["series"], gain_order(True), k).select(
        "series", "rank", "symbol", "gain")


def top_gainer_frequency(history, listing, start=None, end=None, k=25, series=EQUITY) -> DataFrame:
    """How often each listed symbol made the daily top k over the window, and its best rank."""
    daily = daily_top_gainers(history, listing, start, end, k, series)
    return daily.groupBy("symbol").agg(
        F.min("name").alias("name"), F.count("*").alias("days_in_top"),
        F.min("rank").alias("best_rank"), F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"))


def session_index(history: DataFrame) -> DataFrame:
    """(trade_date, idx): the history's distinct sessions numbered from 0 in date order.

    One row per session; the numbering window sees only those rows.
    """
    sessions = history.select("trade_date").distinct()
    return sessions.withColumn("idx", F.row_number().over(Window.orderBy("trade_date")) - 1)


def rolling_period_gainers(history: DataFrame, listing: DataFrame, sessions: int = 30,
                           k: int = 25, series: str = EQUITY) -> DataFrame:
    """Period top gainers for every window of ``sessions`` consecutive sessions.

    Each clean row ending a window sees, through a range frame over the session index,
    how many of the window's sessions the symbol was quoted on and the open on the first
    of them; a symbol qualifies when it was quoted on all of them.  One pass per symbol
    replaces one period query per window.
    """
    idx = session_index(history)
    rows = clean_history(history.where(F.col("series") == series).drop("series"),
                         key=["symbol", "trade_date"])
    rows = join_dimension(rows, idx, "trade_date")
    frame = (Window.partitionBy("symbol").orderBy("idx")
             .rangeBetween(-(sessions - 1), Window.currentRow))
    windows = rows.select(
        "symbol", F.col("trade_date").alias("end_date"), "idx", "close_price",
        F.count("*").over(frame).alias("quoted"),
        F.first("open_price").over(frame).alias("start_open"))
    qualifying = (windows.where((F.col("quoted") == sessions) & (F.col("idx") >= sessions - 1))
                  .select("symbol", "end_date", gain("start_open", "close_price").alias("gain")))
    named = join_dimension(qualifying, listed_names(listing), "symbol")
    return top_k_per_group(named, ["end_date"], gain_order(True), k).select(
        "end_date", "rank", "name", "symbol", "gain")


# --- every quote ----------------------------------------------------------------------------

def intraday_gains(history: DataFrame) -> DataFrame:
    """Gain of every clean quote, all series, with its rank among the session's EQ quotes.

    The session rank covers every EQ quote of a session; :func:`rank_within_groups` uses a
    window per session while sessions are of a size one task can sort, and splits them
    across tasks beyond that.
    """
    rows = clean_history(history).select(
        "symbol", "trade_date", "series", gain("open_price", "close_price").alias("gain"))
    # The stored EQ rows per session bound the clean ones; counting them reads two columns.
    largest = (history.where(F.col("series") == EQUITY).groupBy("trade_date").count()
               .agg(F.max("count").alias("m")).first().m or 0)
    eq = rank_within_groups(rows.where(F.col("series") == EQUITY), ["trade_date"],
                            gain_order(True), rank_col="session_rank", largest_group=largest)
    others = rows.where(F.col("series") != EQUITY).withColumn("session_rank", F.lit(None).cast("long"))
    return eq.select(*others.columns).unionByName(others)


def large_moves(history: DataFrame, listing: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Clean EQ quotes whose open-to-close move is at least ``threshold`` of the open.

    Judged exactly on decimals: abs(close - open) >= threshold * open.
    """
    from decimal import Decimal
    t = F.lit(Decimal(str(threshold)))
    rows = clean_equity(history)
    moved = rows.where((F.col("open_price") != 0)
                       & (F.abs(F.col("close_price") - F.col("open_price")) >= t * F.col("open_price")))
    listed = listed_symbols(listing).withColumn("listed", F.lit(True))
    out = join_dimension(moved, listed, "symbol", how="left")
    g = gain("open_price", "close_price")
    return out.select("symbol", "trade_date", g.alias("gain"),
                      F.when(g > 0, "up").otherwise("down").alias("direction"),
                      F.coalesce("listed", F.lit(False)).alias("listed"))


# --- runs over a data folder ----------------------------------------------------------------

def _inputs(spark: SparkSession, data_dir: str):
    return tables.price_history(spark, data_dir), tables.equity_listing(spark, data_dir)


def run_intraday_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    return intraday_gains(tables.price_history(spark, data_dir))


def run_top_gainers_one_session(spark: SparkSession, data_dir: str, session=None, k: int = 25,
                                report_path: str | None = None) -> DataFrame:
    """Rank one session and write the pipe-delimited report (to a fresh work folder by default)."""
    ranked = materialise(top_gainers_one_session(*_inputs(spark, data_dir), session, k))
    reports.write_one_session_report(ranked, report_path or work_dir(spark, "top-gainers-report"))
    return ranked


def run_top_losers_one_session(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_losers_one_session(*_inputs(spark, data_dir))


def run_daily_top_gainers(spark: SparkSession, data_dir: str, start=None, end=None, k: int = 25,
                          report_path: str | None = None) -> DataFrame:
    ranked = materialise(daily_top_gainers(*_inputs(spark, data_dir), start, end, k))
    reports.write_daily_report(ranked, report_path or work_dir(spark, "daily-gainers-report"))
    return ranked


def run_daily_top_losers(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_top_losers(*_inputs(spark, data_dir))


def run_period_top_gainers(spark: SparkSession, data_dir: str, start=None, end=None,
                           sessions: int = 30, k: int = 25,
                           report_path: str | None = None) -> DataFrame:
    ranked = materialise(period_top_gainers(*_inputs(spark, data_dir), start, end, sessions, k))
    reports.write_period_report(ranked, report_path or work_dir(spark, "period-gainers-report"))
    return ranked


def run_period_top_losers(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_top_losers(*_inputs(spark, data_dir))


def run_relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    return relative_strength(*_inputs(spark, data_dir))


def run_top_gainers_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_gainers_by_series(tables.price_history(spark, data_dir))


def run_top_gainer_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_gainer_frequency(*_inputs(spark, data_dir))


def run_rolling_period_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_period_gainers(*_inputs(spark, data_dir))


def run_large_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return large_moves(*_inputs(spark, data_dir))


def period_top_gainers_pruned(spark: SparkSession, history: DataFrame, listing: DataFrame,
                              equity_path: str, start=None, end=None, sessions: int = 30,
                              k: int = 25) -> DataFrame:
    """The period ranking answered from the equity-only table organised by trade_date.

    The table (distinct EQ rows without the series column) is written partitioned by
    trade_date; the ranking reads it with a date-range filter, so only the window's
    partitions are listed and scanned.  Repeated keys with different prices stay in that
    table and are dropped as conflicting by the ranking, so the rows equal those of
    :func:`period_top_gainers`.
    """
    from market_movers.plans.loads import build_equity_quotes
    from market_movers.sources.history_store import organise_by_date
    start, end = resolve_period(history, start, end, sessions)
    organise_by_date(build_equity_quotes(history), equity_path)
    equity = spark.read.parquet(equity_path).where(
        F.col("trade_date").between(F.lit(start), F.lit(end)))
    return rank_period(equity, listing, start, end, sessions, k, series=None)


def run_period_top_gainers_pruned(spark: SparkSession, data_dir: str, start=None, end=None,
                                  sessions: int = 30, k: int = 25) -> DataFrame:
    out = work_dir(spark, "equity-quotes")
    history, listing = _inputs(spark, data_dir)
    ranked = materialise(period_top_gainers_pruned(
        spark, history, listing, f"{out}/equity_quotes", start, end, sessions, k))
    reports.write_period_report(ranked, f"{out}/report")
    return ranked


# --- calendar periods and liquid symbols ---------------------------------------------------

def calendar_top_gainers(history: DataFrame, listing: DataFrame, unit: str, start_col: str,
                         k: int = 25, series: str = EQUITY) -> DataFrame:
    """The period ranking over every calendar ``unit`` (week or month) of the history.

    A period's sessions are its distinct trade_dates (any series).  A listed symbol
    qualifies when it has clean rows on all of them; its gain runs from the open of the
    first session to the close of the last.  Columns: the period's first day as
    ``start_col``, rank, name, symbol, gain.  The table of periods has one row each and is
    joined behind a size check.
    """
    start = F.trunc("trade_date", unit).alias(start_col)
    periods = (history.select(start, "trade_date").groupBy(start_col)
               .agg(F.count_distinct("trade_date").alias("period_sessions"),
                    F.min("trade_date").alias("first_day"), F.max("trade_date").alias("last_day")))
    rows = clean_history(history.where(F.col("series") == series).drop("series"),
                         key=["symbol", "trade_date"])
    rows = join_dimension(rows.select("*", start), periods, start_col)
    per_period = rows.groupBy("symbol", start_col, "period_sessions").agg(
        F.count("*").alias("quoted"),
        F.max(F.when(F.col("trade_date") == F.col("first_day"), F.col("open_price"))).alias("start_open"),
        F.max(F.when(F.col("trade_date") == F.col("last_day"), F.col("close_price"))).alias("end_close"))
    qualifying = per_period.where(F.col("quoted") == F.col("period_sessions")).select(
        "symbol", start_col, gain("start_open", "end_close").alias("gain"))
    named = join_dimension(qualifying, listed_names(listing), "symbol")
    return top_k_per_group(named, [start_col], gain_order(True), k).select(
        start_col, "rank", "name", "symbol", "gain")


def monthly_top_gainers(history: DataFrame, listing: DataFrame, k: int = 25) -> DataFrame:
    """The period ranking over every calendar month, for month-end reports."""
    return calendar_top_gainers(history, listing, "month", "month", k)


def weekly_top_gainers(history: DataFrame, listing: DataFrame, k: int = 25) -> DataFrame:
    """The period ranking over every week from Monday to Sunday."""
    return calendar_top_gainers(history, listing, "week", "week_start", k)


# Traded value below which a quote is too thin to rank (rupees): one crore.
MIN_TRADED_VALUE = 10_000_000


def liquid_top_gainers(landing: DataFrame, lines: DataFrame, listing: DataFrame, session=None,
                       k: int = 25, min_traded_value: int = MIN_TRADED_VALUE) -> DataFrame:
    """The one-session gainer ranking over landed quotes, keeping only quotes that traded at
    least ``min_traded_value`` rupees, so thinly traded symbols cannot top the list.

    The session defaults to the latest landed session that has lines; quotes are the
    accepted EQ quotes of its delivery in force.  Columns: rank, name, symbol, gain,
    traded_value.
    """
    from decimal import Decimal
    from market_movers.operators import landing as lnd
    from market_movers.plans.loads import latest_landed_session
    d = as_date(session) if session is not None else latest_landed_session(landing, lines)
    quotes = lnd.session_quotes(landing, lines, [d], keep_line=True).where(F.col("series") == EQUITY)
    value = F.trim("line.tottrdval").try_cast("decimal(38,10)").try_cast("decimal(20,2)")
    liquid = (quotes.select("symbol", gain("open_price", "close_price").alias("gain"),
                            value.alias("traded_value"))
              .where(F.col("traded_value") >= F.lit(Decimal(min_traded_value))))
    named = join_dimension(liquid, listed_names(listing), "symbol")
    return top_k(named, gain_order(True), k).select("rank", "name", "symbol", "gain", "traded_value")


def run_monthly_top_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_top_gainers(*_inputs(spark, data_dir))


def run_weekly_top_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_top_gainers(*_inputs(spark, data_dir))


def run_liquid_top_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    return liquid_top_gainers(tables.landing_files(spark, data_dir), tables.bhav_lines(spark, data_dir),
                              tables.equity_listing(spark, data_dir))


def top_gap_ups(history: DataFrame, listing: DataFrame, session=None, k: int = 25) -> DataFrame:
    """Listed EQ symbols that opened furthest above their previous close on one session.

    gap = open / previous close - 1 against the symbol's latest earlier clean EQ row
    (sessions it missed are skipped); null when the previous close is 0, ranked last.
    The previous row is found by an aggregation (latest date before the session per
    symbol) rather than a window over each symbol's whole history.  Columns: rank, name,
    symbol, gap, previous_date.
    """
    from market_movers.functions import ratio_minus_one
    if session is None:
        session = latest_session(history)
    d = F.lit(as_date(session)).cast("date")
    rows = clean_equity(history.where(F.col("trade_date") <= d))
    prev = rows.where(F.col("trade_date") < d).groupBy("symbol").agg(
        F.max(F.struct("trade_date", "close_price")).alias("p"))
    today = rows.where(F.col("trade_date") == d).select("symbol", "open_price")
    moves = today.join(prev, "symbol").select(
        "symbol", ratio_minus_one("open_price", "p.close_price").alias("gap"),
        F.col("p.trade_date").alias("previous_date"))
    named = join_dimension(moves, listed_names(listing), "symbol")
    return top_k(named, gain_order(True, value="gap"), k).select(
        "rank", "name", "symbol", "gap", "previous_date")


def run_top_gap_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_gap_ups(*_inputs(spark, data_dir))
