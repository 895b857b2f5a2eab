"""Clean price history: repeats collapse, conflicting keys drop out."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUOTE_KEY = ["symbol", "trade_date", "series"]
ROWS_A_TASK = 1_000_000


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with equal ``keys`` together, about ROWS_A_TASK rows in a task.

    Groups and windows by these keys, or by more than these, need no further shuffle.  The
    number of tasks grows with the table, so the memory of one task does not.
    """
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / ROWS_A_TASK))
    return rows.repartition(tasks, *keys)


def clean_history(history: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per (symbol, trade_date, series) whose stored copies all agree.

    Rows identical in every column count once; a key whose copies carry different prices
    is conflicting and left out.  One hash aggregation with a map-side partial step does
    both, so repeats never cross the network and no key is ever collected into a list.
    Filters on the input (a date, a window, a series) are pushed into the scan.
    """
    agg = history.groupBy(*(key or QUOTE_KEY)).agg(
        F.min("open_price").alias("open_price"), F.max("open_price").alias("_open_hi"),
        F.min("close_price").alias("close_price"), F.max("close_price").alias("_close_hi"))
    return (agg.where((F.col("open_price") == F.col("_open_hi"))
                      & (F.col("close_price") == F.col("_close_hi")))
            .drop("_open_hi", "_close_hi"))


def clean_equity(history: DataFrame, series: str = "EQ") -> DataFrame:
    """Clean rows of one series (EQ by default): symbol, trade_date, open_price, close_price.

    Repeats collapse before any shuffle, so a symbol whose rows are stored very often sends
    one row per session and task to a later window by symbol.
    """
    return clean_history(history.where(F.col("series") == series)).drop("series")


def equity_by_symbol(history: DataFrame, series: str = "EQ") -> DataFrame:
    """The rows of :func:`clean_equity` with each symbol's rows together, for windows by symbol."""
    return clean_equity(spread(history.where(F.col("series") == series), "symbol"), series)


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row, with their row count (keys, count).

    A uniqueness check for tables without enforced keys; one aggregation with a map-side
    partial step, so a key repeated very often costs one row per task.
    """
    return df.groupBy(*keys).count().where(F.col("count") > 1)
