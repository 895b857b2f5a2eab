"""Helpers shared by the jobs: parameters, result checkpoints and output folders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame


def as_date(value) -> dt.date | None:
    """Accept a date, a datetime or a year-month-day string, padded or not (2024-6-05)."""
    if value is None or isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.datetime):
        return value.date()
    return dt.datetime.strptime(str(value), "%Y-%m-%d").date()


def materialise(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder.

    Used where a result is both written and returned, so it is computed once and a lost
    executor's share is re-read rather than recomputed from the sources.
    """
    from market_movers.session import checkpoint
    return checkpoint(df)
