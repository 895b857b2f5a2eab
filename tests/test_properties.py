"""Laws of the rankings on the shared data: row order and partitioning change nothing, and
the one-session, daily and period rankings agree where they overlap."""

from pyspark.sql import functions as F

from market_movers.operators.periods import default_window
from market_movers.plans import rankings
from market_movers.sources import tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_row_order_and_partitioning_change_nothing(spark, small_dir):
    history, listing = tables.price_history(spark, small_dir), tables.equity_listing(spark, small_dir)
    shuffled = history.repartition(7).orderBy(F.rand(11))
    few = history.coalesce(1)
    for make in (rankings.daily_top_gainers, rankings.period_top_gainers, rankings.top_gainers_one_session):
        base = _rows(make(history, listing))
        assert _rows(make(shuffled, listing.orderBy(F.rand(3)))) == base
        assert _rows(make(few, listing)) == base


def test_daily_slices_equal_one_session_rankings(spark, small_dir):
    history, listing = tables.price_history(spark, small_dir), tables.equity_listing(spark, small_dir)
    start, end = default_window(history, 5)
    daily = rankings.daily_top_gainers(history, listing, start, end).collect()
    for d in sorted({r.trade_date for r in daily}):
        one = rankings.top_gainers_one_session(history, listing, d).collect()
        assert [(r.rank, r.symbol, r.gain) for r in one] == sorted(
            (r.rank, r.symbol, r.gain) for r in daily if r.trade_date == d)


def test_period_equals_pruned_on_shared_data(spark, small_dir, scratch):
    history, listing = tables.price_history(spark, small_dir), tables.equity_listing(spark, small_dir)
    plain = rankings.period_top_gainers(history, listing).collect()
    pruned = rankings.period_top_gainers_pruned(spark, history, listing, f"{scratch}/eq").collect()
    assert [tuple(r) for r in plain] == [tuple(r) for r in pruned]
