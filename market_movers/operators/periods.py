"""Session windows and the prices at their two endpoints."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_movers.functions import gain


def latest_sessions(history: DataFrame, n: int) -> list[dt.date]:
    """The n latest distinct trade_dates, newest first (at most n values reach the Spark driver)."""
    rows = (history.select("trade_date").distinct()
            .orderBy(F.col("trade_date").desc()).limit(n).collect())
    return [r.trade_date for r in rows]


def latest_session(history: DataFrame) -> dt.date | None:
    return history.agg(F.max("trade_date").alias("d")).first().d


def default_window(history: DataFrame, sessions: int) -> tuple[dt.date | None, dt.date | None]:
    """(start, end): the window of the ``sessions`` latest trade_dates."""
    dates = latest_sessions(history, sessions)
    if not dates:
        return None, None
    return dates[-1], dates[0]


def period_endpoints(clean_rows: DataFrame, start, end) -> DataFrame:
    """Per symbol: sessions quoted within [start, end], the open on start, the close on end.

    A single aggregation with conditional aggregates replaces the three correlated
    self-lookups; the exact endpoint dates are used, so a missing endpoint leaves a null
    rather than another day's price.  ``clean_rows`` has one row per (symbol, trade_date).
    """
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    rows = clean_rows.where(F.col("trade_date").between(s, e))
    return rows.groupBy("symbol").agg(
        F.count("trade_date").alias("sessions"),
        F.max(F.when(F.col("trade_date") == s, F.col("open_price"))).alias("start_open"),
        F.max(F.when(F.col("trade_date") == e, F.col("close_price"))).alias("end_close"),
    ).withColumn("gain", gain("start_open", "end_close"))
