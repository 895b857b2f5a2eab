"""Session dates, quote file names and calendar helpers."""

import re

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper-case English month abbreviations used in quote file names and folders.
MONTH_ABBREVIATIONS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN",
                       "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]

# A daily quote file is named cm<DD><MON><YYYY>bhav.csv.zip, e.g. cm05JAN2024bhav.csv.zip.
SESSION_FILE_PATTERN = (r"^cm([0-9]{2})(" + "|".join(MONTH_ABBREVIATIONS)
                        + r")([0-9]{4})bhav\.csv\.zip$")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def session_date_from_file_name(col) -> Column:
    """The session a quote file names, or null for any other file or an impossible date."""
    name = _c(col)
    day = F.regexp_extract(name, SESSION_FILE_PATTERN, 1)
    month = F.regexp_extract(name, SESSION_FILE_PATTERN, 2)
    year = F.regexp_extract(name, SESSION_FILE_PATTERN, 3)
    return F.when(name.rlike(SESSION_FILE_PATTERN),
                  F.try_to_date(F.concat(day, month, year), "ddMMMyyyy"))


def session_of_file(name: str) -> np.datetime64 | None:
    """:func:`session_date_from_file_name` of one name, outside a query."""
    found = re.match(SESSION_FILE_PATTERN, name)
    try:
        return found and np.datetime64(f"{found[3]}-{MONTH_ABBREVIATIONS.index(found[2]) + 1:02}-{found[1]}")
    except ValueError:
        return None


def _month_abbreviation(d: Column) -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.month(d))


def session_file_name(col) -> Column:
    """The quote file name for a session date: cm<DD><MON><YYYY>bhav.csv.zip."""
    d = _c(col)
    return F.concat(F.lit("cm"), F.date_format(d, "dd"), _month_abbreviation(d),
                    F.date_format(d, "yyyy"), F.lit("bhav.csv.zip"))


def session_folder(col) -> Column:
    """The <YYYY>/<MON> folder a session's file lands in."""
    d = _c(col)
    return F.concat(F.date_format(d, "yyyy"), F.lit("/"), _month_abbreviation(d))


def session_text(col) -> Column:
    """A date written as DD-MON-YYYY with an upper-case month, as quote lines carry it."""
    d = _c(col)
    return F.concat(F.date_format(d, "dd"), F.lit("-"), _month_abbreviation(d),
                    F.lit("-"), F.date_format(d, "yyyy"))


def weekday_name(col) -> Column:
    """English day name, e.g. Saturday."""
    return F.date_format(_c(col), "EEEE")


def utc_date(col) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(col)) / 86400).cast("int"))
