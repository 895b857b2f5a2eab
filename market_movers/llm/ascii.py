"""Column expressions for text rules that concern ASCII characters only."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tab, line feed, vertical tab, form feed, carriage return and space.
SPACE = "\t\n\x0b\x0c\r "
WORD = r"[^\x20\x09-\x0D]+"


def lower(c: Column) -> Column:
    """``c`` with A-Z lower-cased and every other character as it is."""
    plain = F.octet_length(c) == F.char_length(c)
    return F.when(plain, F.lower(c)).otherwise(
        F.translate(c, string.ascii_uppercase, string.ascii_lowercase))


def word_count(c: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(c, F.lit(WORD)), F.lit(0)).cast("long")
