"""Price changes computed from exact decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _cents(col) -> Column:
    # A DECIMAL(10,2) price times 100 is a whole number below 2**53, so the double is exact.
    return (_c(col) * 100).cast("double")


def gain(open_price, close_price) -> Column:
    """(close - open) / open as a double, null for a zero open.

    Both operands are exact whole numbers of cents, so the single IEEE division rounds the
    exact fraction correctly and equal fractions (10 -> 11 and 11 -> 12.10) tie exactly.
    """
    return F.try_divide(_cents(close_price) - _cents(open_price), _cents(open_price))


def ratio_minus_one(numerator, denominator) -> Column:
    """numerator / denominator - 1 from exact decimals, null when the denominator is 0."""
    return F.try_divide(_cents(numerator) - _cents(denominator), _cents(denominator))


def ratio(numerator, denominator) -> Column:
    """numerator / denominator from exact decimals as a double, null when the denominator is 0."""
    return F.try_divide(_cents(numerator), _cents(denominator))
