"""Price bars and the split calendar on quote files made up for these tests."""

import datetime as dt

import pytest

from market_movers.plans.analytics import (
    adjusted_period_top_gainers, price_bars, session_turnover_by_series, split_adjusted_closes, split_events)
from market_movers.plans.common import as_date
from tests.quote_files import evening, landed as quote_files

FIELDS = ["symbol", "series", "open", "high", "low", "close", "last", "prevclose", "tottrdqty",
          "tottrdval", "session_text", "totaltrades", "isin"]


@pytest.fixture()
def landed(spark):
    """Files of Wed 31 Jan, Thu 1 Feb and Fri 2 Feb 2024."""
    files = [(1, "cm31JAN2024bhav.csv.zip", 31), (2, "cm01FEB2024bhav.csv.zip", 32),
             (3, "cm02FEB2024bhav.csv.zip", 33)]
    landing = spark.createDataFrame(
        [(i, name, "2024/X", dt.datetime(2024, 1, 1) + dt.timedelta(days=day)) for i, name, day in files],
        "delivery_id long, file_name string, folder string, landed_at timestamp")

    def line(delivery, symbol, prices, prevclose, qty):
        o, h, low, c = prices
        return (delivery, symbol, "EQ", o, h, low, c, c, prevclose, qty, "1", "x", "1", None)
    rows = [line(1, "AA", ("10", "12", "9", "11"), "10", "5"),
            line(2, "AA", ("11", "-", "8.5", "10"), "11", "900000000000000000"),
            line(3, "AA", ("5", "6", None, "5.5"), "4.95", "x"),
            line(1, "BB", ("30", "30", "30", "30"), "30", "1"),
            line(3, "BB", ("20", "20", "20", "20"), "20", "1")]
    return landing, spark.createDataFrame(
        rows, "delivery_id long, " + ", ".join(f"{f} string" for f in FIELDS))


def test_bars_by_week_and_month(landed):
    rows = {(r.period, str(r.period_start)): list(r[3:])
            for r in price_bars(*landed).where("symbol = 'AA'").collect()}
    assert rows == {
        ("week", "2024-01-29"): [10, 12, 8.5, 5.5, 900000000000000005, 3],
        ("month", "2024-01-01"): [10, 12, 9, 11, 5, 1],
        ("month", "2024-02-01"): [11, 6, 8.5, 5.5, 900000000000000000, 2]}


def test_split_needs_a_whole_factor(landed):
    # AA: 10 / 4.95 is within 2% of 2; BB: 30 / 20 is not near a whole number from 2.
    rows = [(r.symbol, str(r.trade_date), str(r.previous_date), r.factor) for r in split_events(*landed).collect()]
    assert rows == [("AA", "2024-02-02", "2024-02-01", 2)]


def test_split_is_no_loss(spark, landed):
    listing = spark.createDataFrame([("AA", "Double A"), ("BB", "Double B")], "symbol string, name_of_company string")
    ranked = adjusted_period_top_gainers(*landed, listing, sessions=3)
    # From an open of 10 to a close of 5.5 after a split in two.
    assert [tuple(r) for r in ranked.collect()] == [(1, "Double A", "AA", 2, 0.1)]


def test_dates_may_be_unpadded():
    assert as_date("2024-6-05") == as_date("2024-06-05") == dt.date(2024, 6, 5)


def test_both_split_jobs_use_one_factor(spark):
    # 204 to 100 is exactly 2% off a factor of 2; 204.01 is further.
    files = [(1, 4, evening(4)), (2, 5, evening(5))]
    quotes = [{"delivery": 1, "symbol": "AA", "close": "204"}, {"delivery": 2, "symbol": "AA", "prevclose": "100"},
              {"delivery": 1, "symbol": "BB", "close": "204.01"}, {"delivery": 2, "symbol": "BB", "prevclose": "100"}]
    data = quote_files(spark, files, quotes)
    assert [(r.symbol, r.factor) for r in split_events(*data).collect()] == [("AA", 2)]
    first = split_adjusted_closes(*data).where("trade_date = '2024-01-04'").collect()
    assert sorted((r.symbol, r.adjustment, r.adjusted_close) for r in first) == [("AA", 2.0, 102.0), ("BB", 1.0, 204.01)]


def test_turnover_beyond_64_bits_is_null(spark):
    most = str(2 ** 63 - 1)
    quotes = [{"delivery": 1, "symbol": s, "series": series, "tottrdqty": most, "totaltrades": "3"}
              for s, series in (("AA", "EQ"), ("BB", "EQ"), ("AA", "BE"))]
    rows = session_turnover_by_series(*quote_files(spark, [(1, 4, evening(4))], quotes)).collect()
    assert sorted((r.series, r.quotes, r.total_qty, r.total_trades) for r in rows) == [
        ("BE", 1, 2 ** 63 - 1, 3), ("EQ", 2, None, 6)]
