"""Time-series analytics over the clean equity history and the landed quotes.

All per-symbol work runs in windows partitioned by symbol; after cleaning a symbol has
at most one equity row per session, so no partition grows beyond the number of
sessions, however skewed the raw table is.  Per-session work groups by trade_date with
map-side partial aggregation.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from market_movers.functions import decimal_number, gain, price, ratio_minus_one, whole_number
from market_movers.operators import landing as lnd
from market_movers.operators.cleaning import clean_equity, equity_by_symbol
from market_movers.operators.joins import join_dimension
from market_movers.operators.listing import listed_names
from market_movers.operators.periods import period_endpoints
from market_movers.operators.ranking import gain_order, top_k, top_k_per_group
from market_movers.operators.returns import by_symbol, close_to_close, daily_returns, with_returns
from market_movers.plans.common import as_date
from market_movers.plans.quality import prevclose_mismatch
from market_movers.plans.rankings import resolve_period, session_index
from market_movers.session import checkpoint
from market_movers.sources import tables


def _cents(c):
    return (F.col(c) * 100).cast("double")


# --- returns and breadth ----------------------------------------------------------------

def close_to_close_returns(history: DataFrame) -> DataFrame:
    return close_to_close(history).select(
        "symbol", "trade_date", "previous_date", "previous_close", "close_return", "gap")


def market_breadth(history: DataFrame) -> DataFrame:
    """Per session: EQ symbols that rose, fell or stayed flat from open to close."""
    rows = clean_equity(history)
    up, down = F.col("close_price") > F.col("open_price"), F.col("close_price") < F.col("open_price")
    agg = rows.groupBy("trade_date").agg(
        F.count(F.when(up, 1)).alias("advancers"), F.count(F.when(down, 1)).alias("decliners"),
        F.count(F.when(~up & ~down, 1)).alias("unchanged"))
    return agg.withColumn("ratio", F.try_divide(F.col("advancers").cast("double"),
                                                F.col("decliners").cast("double")))


# --- landed quotes: volume, turnover, average price --------------------------------------

def _landed_with_fields(landing: DataFrame, lines: DataFrame) -> DataFrame:
    q = lnd.session_quotes(landing, lines, keep_line=True)
    return q.select(
        "trade_date", "symbol", "series", "open_price", "close_price",
        whole_number("line.tottrdqty").alias("qty"),
        decimal_number("line.tottrdval").try_cast("decimal(20,2)").alias("value"),
        whole_number("line.totaltrades").alias("trades"))


def volume_leaders(landing: DataFrame, lines: DataFrame, k: int = 10) -> DataFrame:
    """Per landed session, the k EQ symbols with the most shares traded."""
    q = _landed_with_fields(landing, lines).where(
        (F.col("series") == "EQ") & F.col("qty").isNotNull())
    order = [F.col("qty").desc(), F.col("symbol").asc()]
    return top_k_per_group(q, ["trade_date"], order, k).select(
        "trade_date", "rank", "symbol", F.col("qty").alias("traded_qty"))


def session_turnover_by_series(landing: DataFrame, lines: DataFrame) -> DataFrame:
    """Per landed session and series: quotes, and total quantity, value and trades.

    Totals are added up as decimals; one beyond 64 bits is null.
    """
    def total(col):
        return F.coalesce(F.sum(F.col(col).cast("decimal(28,0)")), F.lit(0)).try_cast("bigint")

    q = _landed_with_fields(landing, lines)
    return q.groupBy("trade_date", "series").agg(
        F.count("*").alias("quotes"),
        total("qty").alias("total_qty"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(30,2)").alias("total_value"),
        total("trades").alias("total_trades"))


def average_traded_price(landing: DataFrame, lines: DataFrame) -> DataFrame:
    """Volume-weighted average price of each landed quote and the close's premium over it."""
    q = _landed_with_fields(landing, lines)
    avg = F.try_divide(F.col("value").cast("double"), F.col("qty").cast("double"))
    avg = F.when(F.col("qty") != 0, avg)
    return q.select("trade_date", "symbol", "series", avg.alias("avg_price"),
                    "close_price").select(
        "trade_date", "symbol", "series", "avg_price",
        F.when(F.col("avg_price") != 0,
               F.col("close_price").cast("double") / F.col("avg_price") - 1).alias("close_premium"))


def price_bars(landing: DataFrame, lines: DataFrame) -> DataFrame:
    """Weekly and monthly bars of each EQ symbol: open, high, low, close and traded quantity.

    Highs, lows and quantities that cannot be read are skipped; a bar without any has a
    null high or low and a quantity of 0.  Prices are not adjusted for splits.
    """
    q = lnd.session_quotes(landing, lines, keep_line=True).where(F.col("series") == "EQ").select(
        "symbol", "trade_date", "open_price", "close_price", price("line.high").alias("high"),
        price("line.low").alias("low"), whole_number("line.tottrdqty").alias("qty"),
        F.explode(F.array(F.lit("week"), F.lit("month"))).alias("period"))
    start = F.when(F.col("period") == "week", F.trunc("trade_date", "week")).otherwise(
        F.trunc("trade_date", "month"))
    return q.groupBy("period", start.alias("period_start"), "symbol").agg(
        F.min_by("open_price", "trade_date").alias("open_price"), F.max("high").alias("high_price"),
        F.min("low").alias("low_price"), F.max_by("close_price", "trade_date").alias("close_price"),
        F.coalesce(F.sum(F.col("qty").cast("decimal(28,0)")), F.lit(0)).cast("decimal(38,0)")
        .alias("traded_qty"), F.count("*").alias("sessions"))


# --- moving averages, 52-week range, streaks ----------------------------------------------

def moving_average_close(history: DataFrame) -> DataFrame:
    """20- and 50-session moving averages of each EQ symbol's close, with crossovers."""
    rows = equity_by_symbol(history)
    w = by_symbol()

    def ma(n):
        frame = w.rowsBetween(-(n - 1), Window.currentRow)
        return F.when(F.count("*").over(frame) == n,
                      F.sum(F.col("close_price") * 100).over(frame).cast("double") / (100.0 * n))

    with_ma = rows.select("symbol", "trade_date", "close_price", ma(20).alias("ma20"), ma(50).alias("ma50"))
    with_prev = with_ma.select("*", F.lag("ma20").over(w).alias("_p20"), F.lag("ma50").over(w).alias("_p50"))
    prev20, prev50 = F.col("_p20"), F.col("_p50")
    defined = F.col("ma50").isNotNull() & prev50.isNotNull()
    cross = (F.when(defined & (F.col("ma20") > F.col("ma50")) & (prev20 <= prev50), "up")
             .when(defined & (F.col("ma20") < F.col("ma50")) & (prev20 >= prev50), "down"))
    return with_prev.withColumn("cross", cross).drop("_p20", "_p50")


def week52_high_low(history: DataFrame, as_of=None) -> DataFrame:
    """Each EQ symbol quoted on as_of: its 52-week high and low close and distance from them."""
    rows = equity_by_symbol(history)
    if as_of is None:
        as_of = history.agg(F.max("trade_date").alias("d")).first().d
    a = F.lit(as_date(as_of)).cast("date")
    window = rows.where(F.col("trade_date").between(F.date_sub(a, 364), a))
    agg = window.groupBy("symbol").agg(
        F.max(F.when(F.col("trade_date") == a, F.col("close_price"))).alias("close_price"),
        F.max("close_price").alias("high_close"), F.min("close_price").alias("low_close"))
    return agg.where(F.col("close_price").isNotNull()).select(
        "symbol", "close_price", "high_close", "low_close",
        ratio_minus_one("close_price", "high_close").alias("from_high"),
        ratio_minus_one("close_price", "low_close").alias("from_low"))


def new_highs_count(history: DataFrame) -> DataFrame:
    """Per session: EQ symbols closing strictly above (below) all their closes of the
    previous 364 days."""
    rows = equity_by_symbol(history).withColumn("day", F.unix_date("trade_date"))
    prior = Window.partitionBy("symbol").orderBy("day").rangeBetween(-364, -1)
    flagged = rows.select(
        "trade_date", "close_price",
        F.max("close_price").over(prior).alias("prior_high"),
        F.min("close_price").over(prior).alias("prior_low"))
    return flagged.groupBy("trade_date").agg(
        F.count(F.when(F.col("close_price") > F.col("prior_high"), 1)).alias("new_highs"),
        F.count(F.when(F.col("close_price") < F.col("prior_low"), 1)).alias("new_lows"))


def gain_streaks(history: DataFrame) -> DataFrame:
    """Longest run of consecutive gaining rows per EQ symbol, and the date it ended."""
    rows = equity_by_symbol(history)
    gaining = F.col("close_price") > F.col("open_price")
    w = by_symbol().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = rows.select("symbol", "trade_date", gaining.alias("gaining"),
                       F.sum(F.when(gaining, 0).otherwise(1)).over(w).alias("run_id"))
    # A run starts with the row that ended the one before, so a symbol that never gained has
    # runs of length 0 without an end.
    per_run = runs.groupBy("symbol", "run_id").agg(
        F.count_if("gaining").alias("length"), F.max(F.when(F.col("gaining"), F.col("trade_date"))).alias("end"))
    best = per_run.groupBy("symbol").agg(F.max(F.struct("length", "end")).alias("best"))
    return best.select("symbol", F.col("best.length").alias("longest_streak"), F.col("best.end").alias("streak_end"))


def session_coverage(history: DataFrame, start=None, end=None) -> DataFrame:
    """Per EQ symbol: sessions of the window it was quoted on, and its longest gap."""
    h = history
    if start is not None:
        h = h.where(F.col("trade_date") >= F.lit(as_date(start)))
    if end is not None:
        h = h.where(F.col("trade_date") <= F.lit(as_date(end)))
    idx = session_index(h)
    total = idx.count()
    rows = join_dimension(equity_by_symbol(h).select("symbol", "trade_date"),
                          idx, "trade_date")
    w = by_symbol("idx")
    gaps = rows.select("symbol", (F.col("idx") - F.lag("idx").over(w) - 1).alias("gap"))
    per_symbol = gaps.groupBy("symbol").agg(
        F.count("*").alias("sessions_quoted"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("long").alias("longest_gap"))
    return per_symbol.select(
        "symbol", "sessions_quoted", F.lit(total).cast("long").alias("sessions_total"),
        (F.col("sessions_quoted") / F.lit(float(total))).alias("coverage"), "longest_gap")


def stale_quotes(history: DataFrame, min_sessions: int = 5) -> DataFrame:
    """Runs of at least ``min_sessions`` consecutive rows with the same close."""
    rows = equity_by_symbol(history)
    w = by_symbol()
    changed = F.coalesce(F.col("close_price") != F.lag("close_price").over(w), F.lit(True))
    runs = rows.select("symbol", "trade_date", "close_price", changed.cast("int").alias("chg")) \
        .withColumn("run_id", F.sum("chg").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (runs.groupBy("symbol", "run_id")
            .agg(F.min("trade_date").alias("run_start"), F.max("trade_date").alias("run_end"),
                 F.count("*").alias("sessions"), F.first("close_price").alias("close_price"))
            .where(F.col("sessions") >= min_sessions)
            .select("symbol", "run_start", "run_end", "sessions", "close_price"))


# Series that place a symbol in a trading segment: ordinary (EQ), trade-to-trade (BE, BZ)
# and SME platforms (SM, ST).
SEGMENT_SERIES = ["EQ", "BE", "BZ", "SM", "ST"]


def series_migration(history: DataFrame) -> DataFrame:
    """Symbols whose segment series changes between consecutive defined dates."""
    rows = history.where(F.col("series").isin(SEGMENT_SERIES))
    per_day = (rows.groupBy("symbol", "trade_date")
               .agg(F.min("series").alias("s_lo"), F.max("series").alias("s_hi"))
               .where(F.col("s_lo") == F.col("s_hi")))
    w = by_symbol()
    with_prev = per_day.select(
        "symbol", "trade_date", F.col("s_lo").alias("to_series"),
        F.lag("trade_date").over(w).alias("previous_date"),
        F.lag("s_lo").over(w).alias("from_series"))
    return with_prev.where(F.col("from_series").isNotNull()
                           & (F.col("from_series") != F.col("to_series"))).select(
        "symbol", "trade_date", "previous_date", "from_series", "to_series")


def split_factor(previous_close, prevclose):
    """The whole number, 2 or more, nearest to actual over stated previous close; null unless they
    are within 2% of that multiple.  Decided exactly, on hundredths."""
    actual, stated = (F.col(previous_close) * 100).cast("long"), (F.col(prevclose) * 100).cast("long")
    factor = F.floor(F.try_divide((2 * actual + stated).cast("double"), (2 * stated).cast("double")))
    expected = factor * stated
    return F.when((stated > 0) & (factor >= 2) & (50 * F.abs(actual - expected) <= expected), factor)


def _with_split_factors(quotes: DataFrame) -> DataFrame:
    """EQ ``quotes`` that carry ``prevclose``, with the factor of a split on their session, if any."""
    return (quotes.where(F.col("series") == "EQ")
            .withColumn("previous_close", F.lag("close_price").over(by_symbol()))
            .withColumn("factor", split_factor("previous_close", "prevclose")))


def _quotes_with_prevclose(landing: DataFrame, lines: DataFrame) -> DataFrame:
    return lnd.session_quotes(landing, lines, keep_line=True).withColumn(
        "prevclose", price("line.prevclose")).drop("line", "delivery_id")


def split_adjusted_closes(landing: DataFrame, lines: DataFrame) -> DataFrame:
    """Landed EQ closes back-adjusted for splits detected from the stated previous close."""
    q = _with_split_factors(_quotes_with_prevclose(landing, lines))
    later = by_symbol().rowsBetween(1, Window.unboundedFollowing)
    adj = q.withColumn("adjustment", F.coalesce(F.product("factor").over(later), F.lit(1.0)))
    return adj.select("symbol", "trade_date", F.col("close_price").alias("close"), "adjustment",
                      (F.col("close_price").cast("double") / F.col("adjustment")).alias("adjusted_close"))


def split_events(landing: DataFrame, lines: DataFrame) -> DataFrame:
    """Calendar of stock splits: EQ quotes whose stated previous close is a whole fraction
    (1/2 or less, within 2%) of the actual one.

    ``factor`` is the whole number that :func:`split_adjusted_closes` applies; ``trade_date`` is
    the first session at the new price level.
    """
    moved = prevclose_mismatch(landing, lines).where(F.col("series") == "EQ")
    return (moved.withColumn("factor", split_factor("previous_close", "prevclose"))
            .where(F.col("factor").isNotNull())
            .select("symbol", "trade_date", "previous_date", "factor", "previous_close", "prevclose"))


def adjusted_period_top_gainers(landing: DataFrame, lines: DataFrame, listing: DataFrame,
                                start=None, end=None, sessions: int = 30, k: int = 25) -> DataFrame:
    """The period ranking over landed quotes with splits inside the window undone.

    A listed symbol qualifies when it has EQ quotes on exactly ``sessions`` dates of the
    window.  Its last close is multiplied by the factors of its splits after the first
    session, so a split does not look like a loss.
    """
    quotes = checkpoint(_quotes_with_prevclose(landing, lines))
    start, end = resolve_period(quotes, start, end, sessions)
    per_symbol = (period_endpoints(quotes.where(F.col("series") == "EQ"), start, end)
                  .where(F.col("sessions") == sessions))
    inside = (F.col("trade_date") > F.lit(start)) & (F.col("trade_date") <= F.lit(end))
    factors = (_with_split_factors(quotes).where(inside & F.col("factor").isNotNull()).groupBy("symbol")
               .agg(F.product("factor").cast("long").alias("factor")))
    named = join_dimension(per_symbol, listed_names(listing), "symbol")
    adjusted = (join_dimension(named, factors, "symbol", "left")
                .withColumn("factor", F.coalesce("factor", F.lit(1).cast("long")))
                .withColumn("gain", gain("start_open", F.col("end_close") * F.col("factor"))))
    return top_k(adjusted, gain_order(True), k).select("rank", "name", "symbol", "factor", "gain")


# --- return statistics ------------------------------------------------------------------

def return_volatility(history: DataFrame, start=None, end=None, periods_per_year: int = 250) -> DataFrame:
    """Sample standard deviation of each symbol's daily returns, and annualised."""
    r = daily_returns(history, as_date(start), as_date(end))
    return (r.groupBy("symbol")
            .agg(F.count("*").alias("returns"), F.avg("close_return").alias("mean_return"),
                 F.stddev_samp("close_return").alias("stdev"))
            .where(F.col("returns") >= 2)
            .withColumn("annualised", F.col("stdev") * math.sqrt(periods_per_year)))


def max_drawdown(history: DataFrame, start=None, end=None) -> DataFrame:
    """Largest peak-to-trough fall of each EQ symbol's close over the window."""
    rows = equity_by_symbol(history)
    if start is not None:
        rows = rows.where(F.col("trade_date") >= F.lit(as_date(start)))
    if end is not None:
        rows = rows.where(F.col("trade_date") <= F.lit(as_date(end)))
    running = by_symbol().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The running maximum of (close, -day) is the peak so far and, among equal closes,
    # its earliest date.
    peak = F.max(F.struct(F.col("close_price").alias("p"),
                          (-F.unix_date("trade_date")).alias("neg_day"))).over(running)
    with_peak = rows.select("symbol", "trade_date", "close_price", peak.alias("peak"))
    dd = with_peak.where(F.col("peak.p") != 0).select(
        "symbol", "trade_date",
        F.date_from_unix_date(-F.col("peak.neg_day")).alias("peak_date"),
        F.try_divide((F.col("peak.p") * 100).cast("double") - _cents("close_price"),
                     (F.col("peak.p") * 100).cast("double")).alias("drawdown"))
    best = dd.groupBy("symbol").agg(F.max(F.struct(
        "drawdown", (-F.unix_date("trade_date")).alias("neg_day"), "peak_date")).alias("b"))
    return best.select("symbol", F.col("b.drawdown").alias("max_drawdown"),
                       F.col("b.peak_date").alias("peak_date"),
                       F.date_from_unix_date(-F.col("b.neg_day")).alias("trough_date"))


def equal_weight_market_index(history: DataFrame, base: float = 1000.0) -> DataFrame:
    """Equal-weight index of all EQ symbols' daily returns, one row per session.

    The chaining window sees one row per session.
    """
    daily = with_returns(history).groupBy("trade_date").agg(
        F.count("close_return").alias("members"),
        F.coalesce(F.avg("close_return"), F.lit(0.0)).alias("mean_return"))
    chain = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("index_level", F.lit(base) * F.product(1 + F.col("mean_return")).over(chain))


def return_anomaly_scores(history: DataFrame, lookback: int = 60, threshold: float = 4.0) -> DataFrame:
    """Returns extreme against the symbol's previous ``lookback`` returns."""
    r = daily_returns(history)
    base = by_symbol().rowsBetween(-lookback, -1)
    scored = r.select(
        "symbol", "trade_date", "close_return",
        F.count("*").over(base).alias("n"), F.avg("close_return").over(base).alias("mu"),
        F.stddev_samp("close_return").over(base).alias("sd"))
    scored = scored.where((F.col("n") == lookback) & (F.col("sd") > 0)).withColumn(
        "score", (F.col("close_return") - F.col("mu")) / F.col("sd"))
    return scored.where(F.abs("score") >= threshold).select("symbol", "trade_date", "close_return", "score")


def return_autocorrelation(history: DataFrame, min_pairs: int = 30) -> DataFrame:
    """Lag-one autocorrelation of each EQ symbol's daily returns."""
    r = daily_returns(history)
    pairs = r.select("symbol", F.col("close_return").alias("x"),
                     F.lead("close_return").over(by_symbol()).alias("y")).where(F.col("y").isNotNull())
    agg = pairs.groupBy("symbol").agg(
        F.count("*").alias("pairs"), F.corr("x", "y").alias("c"),
        F.var_samp("x").alias("vx"), F.var_samp("y").alias("vy"))
    return agg.where(F.col("pairs") >= min_pairs).select(
        "symbol", "pairs",
        F.when((F.col("vx") > 0) & (F.col("vy") > 0), F.col("c")).alias("autocorrelation"))


# --- runs over a data folder ----------------------------------------------------------------

def _h(spark, d):
    return tables.price_history(spark, d)


def _l(spark, d):
    return tables.landing_files(spark, d), tables.bhav_lines(spark, d)


def run_close_to_close_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return close_to_close_returns(_h(spark, data_dir))


def run_market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_breadth(_h(spark, data_dir))


def run_volume_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume_leaders(*_l(spark, data_dir))


def run_session_turnover_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_turnover_by_series(*_l(spark, data_dir))


def run_average_traded_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return average_traded_price(*_l(spark, data_dir))


def run_moving_average_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return moving_average_close(_h(spark, data_dir))


def run_week52_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    return week52_high_low(_h(spark, data_dir))


def run_new_highs_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_highs_count(_h(spark, data_dir))


def run_gain_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return gain_streaks(_h(spark, data_dir))


def run_session_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_coverage(_h(spark, data_dir))


def run_stale_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return stale_quotes(_h(spark, data_dir))


def run_series_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_migration(_h(spark, data_dir))


def run_split_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_adjusted_closes(*_l(spark, data_dir))


def run_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_bars(*_l(spark, data_dir))


def run_split_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_events(*_l(spark, data_dir))


def run_adjusted_period_top_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjusted_period_top_gainers(*_l(spark, data_dir), tables.equity_listing(spark, data_dir))


def run_return_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return return_volatility(_h(spark, data_dir))


def run_max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return max_drawdown(_h(spark, data_dir))


def run_equal_weight_market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return equal_weight_market_index(_h(spark, data_dir))


def run_return_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return return_anomaly_scores(_h(spark, data_dir))


def run_return_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    return return_autocorrelation(_h(spark, data_dir))
