"""Per-symbol time series over clean equity history: previous sessions and returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from market_movers.functions import ratio_minus_one
from market_movers.operators.cleaning import equity_by_symbol


def by_symbol(order: str = "trade_date") -> Window:
    """Rows of one symbol in date order.

    After cleaning a symbol has at most one row per session, so a partition holds at
    most one row per session however much of the table the symbol's other series take.
    """
    return Window.partitionBy("symbol").orderBy(order)


def with_returns(history: DataFrame, series: str = "EQ") -> DataFrame:
    """Each clean row with the previous close of its symbol and the returns against it.

    Columns: symbol, trade_date, previous_date, previous_close, open_price, close_price,
    close_return, gap.  Returns are null without a previous row or when its close is 0.
    """
    rows = equity_by_symbol(history, series)
    w = by_symbol()
    with_prev = rows.select(
        "symbol", "trade_date", "open_price", "close_price",
        F.lag("trade_date").over(w).alias("previous_date"),
        F.lag("close_price").over(w).alias("previous_close"))
    return with_prev.select(
        "symbol", "trade_date", "previous_date", "previous_close", "open_price", "close_price",
        ratio_minus_one("close_price", "previous_close").alias("close_return"),
        ratio_minus_one("open_price", "previous_close").alias("gap"))


def close_to_close(history: DataFrame, series: str = "EQ") -> DataFrame:
    """The rows of :func:`with_returns` that have an earlier row of their symbol."""
    return with_returns(history, series).where(F.col("previous_date").isNotNull())


def daily_returns(history: DataFrame, start=None, end=None) -> DataFrame:
    """Non-null close-to-close returns (symbol, trade_date, close_return), optionally in a window."""
    r = close_to_close(history).where(F.col("close_return").isNotNull())
    if start is not None:
        r = r.where(F.col("trade_date") >= F.lit(start).cast("date"))
    if end is not None:
        r = r.where(F.col("trade_date") <= F.lit(end).cast("date"))
    return r.select("symbol", "trade_date", "close_return")
