"""Lasting tables derived from the price history, kept up to date month by month.

A derived table is partitioned by ``month`` (the first day of a calendar month) and each
month depends only on that month's history.  Beside the derived tables, ``sessions`` holds
one row per session with a digest of its stored rows.  A refresh compares these digests with
the history and rewrites only the months of sessions that are new, reloaded or gone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from market_movers.session import checkpoint
from market_movers.sources import history_store

SESSIONS = "trade_date date, digest decimal(38,0), month date"


def month_of(col: str = "trade_date") -> Column:
    return F.trunc(col, "month")


def session_digests(history: DataFrame) -> DataFrame:
    """trade_date, digest, month.  The digest is a sum of row hashes: it ignores the order of
    rows and counts repeats."""
    row = F.xxhash64(*history_store.HISTORY_COLUMNS).cast("decimal(20,0)")
    return (history.groupBy("trade_date").agg(F.sum(row).cast("decimal(38,0)").alias("digest"))
            .withColumn("month", month_of()))


def _next_month(month: dt.date) -> dt.date:
    return (month + dt.timedelta(days=31)).replace(day=1)


def in_months(months: list[dt.date], col: str = "trade_date") -> Column:
    """A filter for the given months as few date ranges, which reaches the scan."""
    ranges: list[list[dt.date]] = []
    for month in sorted(months):
        if ranges and ranges[-1][1] == month:
            ranges[-1][1] = _next_month(month)
        else:
            ranges.append([month, _next_month(month)])
    return reduce(Column.__or__, [(F.col(col) >= F.lit(a)) & (F.col(col) < F.lit(b)) for a, b in ranges],
                  F.lit(False))


def refresh_months(spark: SparkSession, history: DataFrame, root: str,
                   derive: Callable[[DataFrame], dict[str, DataFrame]],
                   layout: dict | None = None) -> list[dt.date]:
    """Bring the derived tables below ``root`` up to date; returns the rewritten months.

    ``derive`` turns history rows of whole months into tables by name, each with a ``month``
    column.  The digests are written last, so an interrupted refresh is repeated in full.
    ``layout`` is passed to the writer of the derived tables.
    """
    now = checkpoint(session_digests(history))
    stored = stored_sessions(spark, root)
    both = now.join(stored.withColumnRenamed("digest", "old"), ["trade_date", "month"], "full_outer")
    changed = both.where(~F.col("digest").eqNullSafe(F.col("old"))).select("month").distinct()
    months = sorted(r.month for r in changed.collect())
    if months:
        for name, table in derive(history.where(in_months(months))).items():
            history_store.replace_sessions(spark, table, f"{root}/{name}", months, partition="month",
                                           **(layout or {}))
        history_store.replace_sessions(spark, now.where(F.col("month").isin(months)), f"{root}/sessions",
                                       months, cheap_to_recompute=True, partition="month")
    return months


def stored_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The sessions the derived tables below ``root`` cover: trade_date, digest, month."""
    return history_store.read_stored(spark, f"{root}/sessions", SESSIONS)
