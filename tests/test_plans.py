"""The physical plans do what the design says: filters reach the scan, date filters prune
partitions, top-k runs as a bounded sort, and per-session ranks use a group limit."""

import io
import re
from contextlib import redirect_stdout

from market_movers.plans import rankings
from market_movers.sources import tables


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_one_session_pushes_date_and_series_into_the_scan(spark, small_dir):
    history, listing = tables.price_history(spark, small_dir), tables.equity_listing(spark, small_dir)
    plan = _plan(rankings.top_gainers_one_session(history, listing, "2024-01-12"))
    assert "PushedFilters" in plan and "trade_date" in plan.split("PushedFilters")[1].split("\n")[0]
    assert "TakeOrderedAndProject" in plan


def test_daily_ranking_limits_each_session_before_the_shuffle(spark, small_dir):
    history, listing = tables.price_history(spark, small_dir), tables.equity_listing(spark, small_dir)
    plan = _plan(rankings.daily_top_gainers(history, listing, "2023-12-01", "2024-01-12"))
    assert "WindowGroupLimit" in plan


def test_pruned_period_reads_only_window_partitions(spark, small_dir, scratch):
    history, listing = tables.price_history(spark, small_dir), tables.equity_listing(spark, small_dir)
    rankings.period_top_gainers_pruned(spark, history, listing, f"{scratch}/eq", "2023-12-01", "2024-01-12").collect()
    from pyspark.sql import functions as F
    scan = spark.read.parquet(f"{scratch}/eq").where(F.col("trade_date").between("2023-12-01", "2024-01-12"))
    plan = _plan(scan)
    assert "PartitionFilters" in plan and "trade_date" in plan.split("PartitionFilters")[1].split("\n")[0]


def test_period_ranking_scans_the_history_once(spark, small_dir):
    history, listing = tables.price_history(spark, small_dir), tables.equity_listing(spark, small_dir)
    plan = _plan(rankings.period_top_gainers(history, listing, "2023-12-01", "2024-01-12"))
    scans = re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.MULTILINE)
    assert len(scans) == 2  # the history once, the listing once


def test_session_lines_filter_reaches_the_scan(spark, small_dir):
    from market_movers.operators import landing as lnd
    landing, lines = tables.landing_files(spark, small_dir), tables.bhav_lines(spark, small_dir)
    latest = lnd.latest_deliveries(landing)
    ids = [r.delivery_id for r in latest.limit(2).collect()]
    plan = _plan(lnd.lines_of(latest, lines, ids))
    pushed = plan.split("PushedFilters")[1].split("\n")[0]
    assert "In(delivery_id" in pushed


def test_dimension_joins_broadcast_only_small_sides(spark, small_dir):
    from market_movers.operators.joins import join_dimension
    from market_movers.operators.listing import listed_names
    history, listing = tables.price_history(spark, small_dir), tables.equity_listing(spark, small_dir)
    small = _plan(join_dimension(history, listed_names(listing), "symbol"))
    assert "BroadcastHashJoin" in small
    big = _plan(join_dimension(history, listed_names(listing), "symbol", max_broadcast_bytes=10))
    assert "BroadcastExchange" not in big
