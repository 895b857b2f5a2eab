"""The securities master: listed symbols with names, and the normalised master rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_movers.functions import (
    is_blank, normalise_code, trimmed, truncated_int)

SYMBOL_MAX = 15
TEXT_MAX = 255


def listed_names(listing: DataFrame) -> DataFrame:
    """(symbol, name) for every listed symbol.

    A symbol is listed when it equals a master symbol trimmed and upper-cased; its name is
    the trimmed company name, the least in code-point order when several rows differ.
    """
    return (listing
            .select(normalise_code("symbol").alias("symbol"),
                    trimmed("name_of_company").alias("name"))
            .where(F.col("symbol").isNotNull() & (F.length("symbol") > 0))
            .groupBy("symbol").agg(F.min("name").alias("name")))


def listed_symbols(listing: DataFrame) -> DataFrame:
    """The distinct normalised master symbols."""
    return (listing.select(normalise_code("symbol").alias("symbol"))
            .where(F.length("symbol") > 0).distinct())


def normalised_master(listing: DataFrame) -> DataFrame:
    """Every master row with normalised fields and the list of rules it breaks.

    Text fields are trimmed (symbol and series also upper-cased); the three numbers are
    read as decimals and truncated toward zero.  ``problems`` holds field_missing,
    symbol_too_long, text_too_long and bad_number as they apply; ``input`` keeps the row
    as delivered, for the reject output.
    """
    texts = {"name": "name_of_company", "series": "series",
             "date_of_listing": "date_of_listing", "isin_number": "isin_number"}
    numbers = ["paid_up_value", "market_lot", "face_value"]
    row = listing.select(
        normalise_code("symbol").alias("symbol"),
        trimmed("name_of_company").alias("name"),
        normalise_code("series").alias("series"),
        trimmed("date_of_listing").alias("date_of_listing"),
        *[truncated_int(n).alias(n) for n in numbers],
        trimmed("isin_number").alias("isin_number"),
        *[is_blank(n).alias(f"_blank_{n}") for n in numbers],
        F.struct(*[F.col(c) for c in listing.columns]).alias("input"),
    )
    missing = F.col("symbol").isNull() | (F.length("symbol") == 0)
    for out in texts:
        missing = missing | F.col(out).isNull() | (F.length(out) == 0)
    for n in numbers:
        missing = missing | F.col(f"_blank_{n}")
    too_long_text = F.lit(False)
    for out in texts:
        too_long_text = too_long_text | (F.coalesce(F.length(out), F.lit(0)) > TEXT_MAX)
    bad_number = F.lit(False)
    for n in numbers:
        bad_number = bad_number | (F.col(n).isNull() & ~F.col(f"_blank_{n}"))
    problems = F.filter(F.array(
        F.when(missing, F.lit("field_missing")),
        F.when(F.coalesce(F.length("symbol"), F.lit(0)) > SYMBOL_MAX, F.lit("symbol_too_long")),
        F.when(too_long_text, F.lit("text_too_long")),
        F.when(bad_number, F.lit("bad_number")),
    ), lambda x: x.isNotNull())
    return row.withColumn("problems", problems).drop(*[f"_blank_{n}" for n in numbers])


MASTER_COLUMNS = ["symbol", "name", "series", "date_of_listing", "paid_up_value",
                  "market_lot", "isin_number", "face_value"]
