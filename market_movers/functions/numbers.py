"""Parsing numbers written as text, without ever raising on bad input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from market_movers.functions.text import trimmed

# Largest and smallest price a DECIMAL(10,2) column can hold.
PRICE_MIN = 0
PRICE_MAX = "99999999.99"
INT_MIN = -(2 ** 31)
INT_MAX = 2 ** 31 - 1


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_blank(col) -> Column:
    """True when the text is null or empty after trimming."""
    t = trimmed(_c(col))
    return t.isNull() | (F.length(t) == 0)


def decimal_number(col, precision: int = 38, scale: int = 10) -> Column:
    """The text read as a decimal number (spaces allowed), or null when it is not one."""
    return F.trim(_c(col)).try_cast(f"decimal({precision},{scale})")


def price(col) -> Column:
    """A price as DECIMAL(10,2); null when not a number or outside 0 to 99999999.99."""
    value = decimal_number(col)
    in_range = (value >= F.lit(PRICE_MIN)) & (value <= F.lit(PRICE_MAX).cast("decimal(38,10)"))
    return F.when(in_range, value.cast("decimal(10,2)"))


def whole_number(col) -> Column:
    """The text read as a 64-bit whole number (spaces allowed), else null."""
    return F.trim(_c(col)).try_cast("bigint")


def truncated_int(col) -> Column:
    """A decimal number truncated toward zero to a 32-bit integer, else null."""
    value = decimal_number(col)
    truncated = F.when(value >= 0, F.floor(value)).otherwise(F.ceil(value))
    return F.when((truncated >= F.lit(INT_MIN)) & (truncated <= F.lit(INT_MAX)),
                  truncated.cast("int"))
