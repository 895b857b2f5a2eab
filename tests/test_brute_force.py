"""Core operators against plain-Python answers on random small histories with repeats,
conflicting copies, zero opens and ties."""

import datetime as dt
from decimal import Decimal
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from market_movers.operators.cleaning import clean_history
from market_movers.plans import rankings
from tests.fixture_data import HISTORY_SCHEMA, LISTING_SCHEMA

SYMBOLS = ["AAA", "BBB", "CCC", "DDD", "EEE"]
DATES = [dt.date(2024, 1, d) for d in (2, 3, 4)]
PRICES = [Decimal(p) for p in ("0.00", "1.00", "1.10", "2.00", "2.20", "10.00", "11.00")]

rows_strategy = st.lists(
    st.tuples(st.sampled_from(SYMBOLS), st.sampled_from(DATES), st.sampled_from(["EQ", "BE"]),
              st.sampled_from(PRICES), st.sampled_from(PRICES)),
    min_size=1, max_size=40)


def _clean(rows):
    by_key = {}
    for s, d, se, o, c in rows:
        by_key.setdefault((s, d, se), set()).add((o, c))
    return {k: next(iter(v)) for k, v in by_key.items() if len(v) == 1}


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy)
def test_clean_and_daily_ranking_match_brute_force(spark, rows):
    history = spark.createDataFrame(rows, HISTORY_SCHEMA)
    # Made-up listing: every symbol but EEE.
    listing = spark.createDataFrame(
        [(s, f"{s} Limited", "EQ", "01-JAN-2000", "1", "1", "XX", "1") for s in SYMBOLS[:-1]], LISTING_SCHEMA)
    expected_clean = _clean(rows)
    got_clean = {(r.symbol, r.trade_date, r.series): (r.open_price, r.close_price)
                 for r in clean_history(history).collect()}
    assert got_clean == expected_clean

    got = rankings.daily_top_gainers(history, listing, DATES[0], DATES[-1], k=3).collect()
    expected = []
    for d in DATES:
        cands = []
        for (s, day, se), (o, c) in expected_clean.items():
            if day == d and se == "EQ" and s != "EEE":
                cands.append((s, None if o == 0 else Fraction(c - o) / Fraction(o)))
        cands.sort(key=lambda t: (t[1] is None, -(t[1] or 0), t[0]))
        expected += [(d, s, g, i + 1) for i, (s, g) in enumerate(cands[:3])]
    got_rows = sorted((r.trade_date, r.symbol, r.gain, r.rank) for r in got)
    assert [(d, s, r) for d, s, _, r in got_rows] == [(d, s, r) for d, s, _, r in sorted(expected)]
    for (_, _, g, _), (_, _, e, _) in zip(got_rows, sorted(expected)):
        assert (g is None and e is None) or g == float(e)
