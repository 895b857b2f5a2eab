"""Text normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Unicode counts as white space, the no-break spaces included.
WHITE_SPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())


def trimmed(col) -> Column:
    """Strip surrounding white space; null stays null."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITE_SPACE))


def normalise_code(col) -> Column:
    """Symbols and series compare trimmed and upper-cased."""
    return F.upper(trimmed(col))
