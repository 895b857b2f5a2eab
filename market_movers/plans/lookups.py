"""The whole history of a few symbols, from a copy organised for such lookups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from market_movers.functions import normalise_code
from market_movers.operators.cleaning import clean_history
from market_movers.plans.rankings import top_gainers_one_session
from market_movers.session import work_dir
from market_movers.sources import history_store, tables
from market_movers.sources.month_tables import month_of, refresh_months

ROWS = ("symbol string, trade_date date, series string, open_price decimal(10,2), "
        "close_price decimal(10,2), month date")
# Rows of a Parquet page.  Files are sorted by symbol, so a lookup reads the few pages of a
# month whose range holds the symbol; small pages keep that share small.
PAGE_ROWS = 500
LAYOUT = {"sort_by": ("symbol", "trade_date"), "options": {"parquet.page.row.count.limit": str(PAGE_ROWS)}}


def refresh_symbol_history(spark: SparkSession, history: DataFrame, root: str) -> list:
    """Keep a clean copy of the history, by month and sorted by symbol; returns the rewritten months."""
    return refresh_months(spark, history, root, lambda rows: {
        "by_symbol": clean_history(rows).withColumn("month", month_of())}, LAYOUT)


def any_of(column: str, values: list[str]) -> Column:
    """``column`` equals one of ``values``, as separate comparisons in a balanced tree.

    Spark passes a long IN list to Parquet only as the range from its least to its greatest
    value, which skips almost nothing; single comparisons each skip pages.
    """
    terms = [F.col(column) == v for v in values] or [F.lit(False)]
    while len(terms) > 1:
        terms = [reduce(Column.__or__, terms[i:i + 2]) for i in range(0, len(terms), 2)]
    return terms[0]


def symbol_history(spark: SparkSession, root: str, symbols) -> DataFrame:
    """Every clean quote of the given symbols on all dates and in all series.

    Symbols are trimmed and upper-cased; unknown ones give no rows.
    """
    given = spark.createDataFrame([(s,) for s in symbols], "symbol string").select(normalise_code("symbol").alias("s"))
    wanted = sorted({r.s for r in given.collect() if r.s is not None})
    return (history_store.read_stored(spark, f"{root}/by_symbol", ROWS).where(any_of("symbol", wanted))
            .select(*history_store.HISTORY_COLUMNS))


def run_symbol_history_lookup(spark: SparkSession, data_dir: str, tables_dir: str | None = None) -> DataFrame:
    history = tables.price_history(spark, data_dir)
    root = tables_dir or work_dir(spark, "symbol-history")
    refresh_symbol_history(spark, history, root)
    top = top_gainers_one_session(history, tables.equity_listing(spark, data_dir))
    return symbol_history(spark, root, [r.symbol for r in top.select("symbol").collect()])
