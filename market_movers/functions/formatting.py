"""Text forms of values for pipe-delimited reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def gain_text(col) -> Column:
    """A gain with at most six decimals, no exponent and no trailing zeros; null prints None."""
    text = F.call_function("format_number", _c(col), F.lit("0.0#####"))
    return F.coalesce(text, F.lit("None"))


def report_line(*fields, trailing_pipe: bool = True) -> Column:
    """Fields joined with pipes, unquoted; nulls print as None."""
    parts = [F.coalesce(_c(f).cast("string"), F.lit("None")) for f in fields]
    line = F.concat_ws("|", *parts)
    return F.concat(line, F.lit("|")) if trailing_pipe else line
