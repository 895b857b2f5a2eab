"""Column expressions shared by the jobs; all are built-in Spark functions."""

from market_movers.functions.text import normalise_code, trimmed
from market_movers.functions.numbers import (
    decimal_number, is_blank, price, truncated_int, whole_number)
from market_movers.functions.dates import (
    MONTH_ABBREVIATIONS, SESSION_FILE_PATTERN, session_date_from_file_name,
    session_file_name, session_folder, session_text, utc_date, weekday_name)
from market_movers.functions.gains import gain, ratio, ratio_minus_one
from market_movers.functions.formatting import gain_text, report_line

__all__ = [
    "normalise_code", "trimmed", "decimal_number", "is_blank", "price", "truncated_int",
    "whole_number", "MONTH_ABBREVIATIONS", "SESSION_FILE_PATTERN",
    "session_date_from_file_name", "session_file_name", "session_folder", "session_text",
    "utc_date", "weekday_name", "gain", "ratio", "ratio_minus_one", "gain_text", "report_line",
]
