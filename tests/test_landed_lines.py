"""Landed lines are compared in one pass, without sorting them."""

from market_movers.operators import landing as lnd
from tests.test_plans import _plan


def _lines(spark, *rows):
    """Made-up lines of delivery 1: symbol, close, high and low."""
    fields = ", ".join(f"{c} string" for c in lnd.LINE_FIELDS)
    given = [dict(zip(("symbol", "close", "high", "low"), r), series="EQ", open="10") for r in rows]
    return spark.createDataFrame([(1, *[g.get(c) for c in lnd.LINE_FIELDS]) for g in given],
                                 f"delivery_id long, {fields}")


def test_accepted_and_rejected_lines_are_counted_together(spark):
    lines = _lines(spark, ("AAA", "11", "12", None), ("AAA", "11", None, "12"),  # differ in where the null is
                   ("BBB", "5", "6", "4"), ("BBB", "5", "6", "4"), ("CCC", "x", "1", "1"), ("DDD", "7", None, None))
    assert [tuple(r) for r in lnd.line_counts(lines).collect()] == [(1, 2, 3)]
    assert sorted(r.symbol for r in lnd.accepted_quotes(lines).collect()) == ["BBB", "DDD"]


def test_lines_are_grouped_without_a_sort(spark):
    lines = _lines(spark, ("AAA", "11", "12", "9"))
    for found in (lnd.accepted_quotes(lines), lnd.line_counts(lines)):
        assert "SortAggregate" not in _plan(found)
