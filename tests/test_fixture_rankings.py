"""Rankings on the hand-made three-session market, against hand-worked answers."""

from decimal import Decimal

import pytest

from market_movers.plans import rankings
from market_movers.sources import reports
from tests.fixture_data import D1, D2, D3, frames


def _pairs(rows):
    return [(r.symbol, None if r.gain is None else round(r.gain, 6)) for r in rows]


@pytest.fixture(scope="module")
def market(spark):
    return frames(spark)


def test_daily_rankings_break_ties_by_symbol_and_rank_null_last(market):
    history, listing = market
    rows = rankings.daily_top_gainers(history, listing, D1, D3, k=25).orderBy("trade_date", "rank").collect()
    by_day = {d: _pairs([r for r in rows if r.trade_date == d]) for d in (D1, D2, D3)}
    assert by_day[D1] == [("AAA", 0.1), ("CCC", 0.0), ("B&B", -0.05), ("DDD", -0.2), ("EEE", None)]
    assert by_day[D2] == [("CCC", 0.5), ("AAA", 0.1), ("B&B", 0.1), ("EEE", 0.0)]
    assert by_day[D3] == [("DDD", 1.0), ("AAA", 0.25), ("B&B", 0.25), ("CCC", 0.02125), ("EEE", -0.5)]
    assert [r.rank for r in rows if r.trade_date == D1] == [1, 2, 3, 4, 5]


def test_equal_fractions_tie_exactly(market):
    history, listing = market
    rows = rankings.daily_top_gainers(history, listing, D2, D2).collect()
    gains = {r.symbol: r.gain for r in rows}
    assert gains["AAA"] == gains["B&B"]


def test_cut_inside_a_tie_keeps_the_lower_symbol(market):
    history, listing = market
    rows = rankings.daily_top_gainers(history, listing, D1, D3, k=2).collect()
    assert sorted((r.trade_date, r.symbol) for r in rows if r.trade_date in (D2, D3)) == [
        (D2, "AAA"), (D2, "CCC"), (D3, "AAA"), (D3, "DDD")]


def test_one_session_equals_that_days_slice(market):
    history, listing = market
    for d in (D1, D2, D3):
        one = rankings.top_gainers_one_session(history, listing, d).collect()
        daily = rankings.daily_top_gainers(history, listing, d, d).orderBy("rank").collect()
        assert [(r.rank, r.symbol, r.gain, r.name) for r in one] == \
            [(r.rank, r.symbol, r.gain, r.name) for r in daily]


def test_unlisted_symbol_drops_before_ranking(market):
    history, listing = market
    one = rankings.top_gainers_one_session(history, listing, D3, k=1).collect()
    assert [r.symbol for r in one] == ["DDD"]


def test_period_ranking(market):
    history, listing = market
    rows = rankings.period_top_gainers(history, listing, D1, D3, sessions=3).collect()
    assert _pairs(rows) == [("CCC", 1.475758), ("AAA", 0.5), ("B&B", 0.25), ("EEE", None)]
    assert rows[0].name == "Gamma Limited"


def test_period_losers(market):
    history, listing = market
    rows = rankings.period_top_losers(history, listing, D1, D3, sessions=3).collect()
    assert [r.symbol for r in rows] == ["B&B", "AAA", "CCC", "EEE"]


def test_period_over_one_session_equals_one_session(market):
    history, listing = market
    period = rankings.period_top_gainers(history, listing, D3, D3, sessions=1).collect()
    one = rankings.top_gainers_one_session(history, listing, D3).collect()
    assert [(r.symbol, r.gain) for r in period] == [(r.symbol, r.gain) for r in one]


def test_pruned_period_equals_period(spark, market, scratch):
    history, listing = market
    pruned = rankings.period_top_gainers_pruned(spark, history, listing, f"{scratch}/eq", D1, D3, 3).collect()
    plain = rankings.period_top_gainers(history, listing, D1, D3, sessions=3).collect()
    assert [tuple(r) for r in pruned] == [tuple(r) for r in plain]


def test_conflicting_repeats_drop_and_identical_repeats_count_once(spark):
    from tests.fixture_data import QUOTES
    quotes = QUOTES + [("AAA", D1, "EQ", "10.00", "11.00"),   # identical copy
                       ("B&B", D1, "EQ", "20.00", "30.00")]   # conflicting copy
    history, listing = frames(spark, quotes)
    rows = rankings.daily_top_gainers(history, listing, D1, D1).collect()
    assert [r.symbol for r in sorted(rows, key=lambda r: r.rank)] == ["AAA", "CCC", "DDD", "EEE"]


def test_listing_symbols_are_trimmed_and_upper_cased(spark):
    from tests.fixture_data import LISTING
    listing_rows = [(" aaa ", "  Alpha Limited ",) + LISTING[0][2:]] + LISTING[1:]
    history, listing = frames(spark, listing=listing_rows)
    one = rankings.top_gainers_one_session(history, listing, D1).collect()
    assert ("AAA", "Alpha Limited") in [(r.symbol, r.name) for r in one]


def test_reports_have_the_three_layouts(spark, market, scratch):
    history, listing = market
    one = rankings.top_gainers_one_session(history, listing, D3)
    reports.write_one_session_report(one, f"{scratch}/one")
    lines = reports.read_report(spark, f"{scratch}/one")
    assert lines[0] == "Rank|Name|Symbol|Gains|"
    assert lines[1] == "1|Delta Limited|DDD|1.0|"
    assert lines[4] == "4|Gamma Limited|CCC|0.02125|"
    daily = rankings.daily_top_gainers(history, listing, D1, D3)
    reports.write_daily_report(daily, f"{scratch}/daily")
    lines = reports.read_report(spark, f"{scratch}/daily")
    assert lines[0] == "Date|Name|Symbol|Gains|Respective Rank|"
    assert lines[1] == "2024-01-04|Alpha Limited|AAA|0.1|1|"
    assert lines[5] == "2024-01-04|Epsilon Limited|EEE|None|5|"
    period = rankings.period_top_gainers(history, listing, D1, D3, sessions=3)
    reports.write_period_report(period, f"{scratch}/period")
    lines = reports.read_report(spark, f"{scratch}/period")
    assert lines[:2] == ["Rank|Name|Symbol|Gains|", "1|Gamma Limited|CCC|1.475758"]
    assert lines[-1] == "4|Epsilon Limited|EEE|None"


def test_large_moves_judged_exactly(spark):
    history, listing = frames(spark, [("AAA", D1, "EQ", "10.00", "11.00"),
                                      ("AAA", D2, "EQ", "10.00", "10.99"),
                                      ("QQQ", D1, "EQ", "10.00", "8.00"),
                                      ("EEE", D1, "EQ", "0.00", "5.00")])
    rows = rankings.large_moves(history, listing, 0.1).collect()
    assert sorted((r.symbol, r.trade_date, r.direction, r.listed) for r in rows) == [
        ("AAA", D1, "up", True), ("QQQ", D1, "down", False)]


def test_gain_is_exact_fraction_of_cents(spark):
    history, listing = frames(spark, [("AAA", D1, "EQ", "16.50", "40.85")])
    g = rankings.intraday_gains(history).first().gain
    assert g == (4085 - 1650) / 1650
    assert Decimal(g).quantize(Decimal("0.000001")) == Decimal("1.475758")
