"""Versions of re-sent quotes, whole-line quarantine and session reports, on files made up
for these tests."""

import datetime as dt

import pytest

from market_movers.operators.landing import rejected_lines
from market_movers.plans.revisions import quote_version_history
from market_movers.sources.reports import  read_report

FIELDS = ["symbol", "series", "open", "high", "low", "close", "last", "prevclose", "tottrdqty",
          "tottrdval", "session_text", "totaltrades", "isin"]


def _frames(spark, files, quotes):
    landing = spark.createDataFrame(
        [(i, f"cm{day}JAN2024bhav.csv.zip", "2024/JAN", dt.datetime(2024, 1, 10, hour)) for i, day, hour in files],
        "delivery_id long, file_name string, folder string, landed_at timestamp")
    lines = [(d, s, "EQ", o, o, o, c, c, o, "1", "1", "x", "1", None) for d, s, o, c in quotes]
    return landing, spark.createDataFrame(
        lines, "delivery_id long, " + ", ".join(f"{f} string" for f in FIELDS))


def test_versions_end_when_a_quote_changes_or_vanishes(spark):
    landing, lines = _frames(spark, [(1, "04", 1), (2, "04", 2), (3, "04", 3), (4, "04", 4)],
                             [(1, "AA", "1", "2"), (2, "AA", "1", "2"), (4, "AA", "1", "2"),
                              (1, "BB", "1", "2"), (2, "BB", "1", "3")])
    rows = sorted((r.symbol, r.known_from.hour, r.known_to and r.known_to.hour, float(r.close_price))
                  for r in quote_version_history(landing, lines).collect())
    assert rows == [("AA", 1, 3, 2.0), ("AA", 4, None, 2.0), ("BB", 1, 2, 2.0), ("BB", 2, 3, 3.0)]


def test_quarantined_lines_are_whole(spark):
    _, lines = _frames(spark, [(1, "04", 1)], [(1, "AA", "-", "2"), (1, "BB", "1", "2"), (1, "BB", "1", "3"),
                                               (1, "CC", "1", "2")])
    rows = sorted((r.symbol, r.reason, r.line.open, r.line.close) for r in rejected_lines(lines).collect())
    assert rows == [("AA", "price_not_number", "-", "2"), ("BB", "repeated_key", "1", "2"),
                    ("BB", "repeated_key", "1", "3")]
