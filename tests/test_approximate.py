"""Approximate summaries against brute-force answers on the same data."""

import math

from pyspark.sql import functions as F

from market_movers.functions import gain
from market_movers.operators import landing as lnd
from market_movers.operators.cleaning import clean_equity
from market_movers.plans import approximate
from market_movers.sources import tables


def test_gain_quantiles_are_session_gains_within_rank_error(spark, small_dir):
    history = tables.price_history(spark, small_dir)
    got = {r.trade_date: r for r in approximate.approx_gain_quantiles(history).collect()}
    gains = (clean_equity(history).select("trade_date", gain("open_price", "close_price").alias("g"))
             .where(F.col("g").isNotNull()).groupBy("trade_date").agg(F.sort_array(F.collect_list("g")).alias("gs")))
    for r in gains.collect():
        row, gs, n = got[r.trade_date], r.gs, len(r.gs)
        assert row.n == n
        for q, name in zip(approximate.QUANTILES, ["p01", "p25", "p50", "p75", "p99"]):
            v = getattr(row, name)
            assert v in gs
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(gs) if x == v]
            assert min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_distinct_symbols_exact_when_small(spark, data_root):
    history = tables.price_history(spark, f"{data_root}/sf0.01")
    got = {(r.month, r.series): r.symbols for r in approximate.approx_distinct_symbols(history).collect()}
    exact = (history.groupBy(F.trunc("trade_date", "month").cast("date").alias("month"), "series")
             .agg(F.count_distinct("symbol").alias("n")).collect())
    assert len(got) == len(exact)
    for r in exact:
        est = got[(r.month, r.series)]
        assert est == r.n if r.n < 100 else abs(est - r.n) <= 0.05 * r.n


def test_sample_of_everything_is_exact(spark, small_dir):
    history = tables.price_history(spark, small_dir)
    got = {r.series: r for r in approximate.sampled_history_summary(history, fraction=1.0, seed=1).collect()}
    exact = {r.series: r["count"] for r in history.groupBy("series").count().collect()}
    assert {s: r.estimated_rows for s, r in got.items()} == exact
    assert {s: r.sampled_rows for s, r in got.items()} == exact


def test_sample_estimates_scale_up(spark, data_root):
    history = tables.price_history(spark, f"{data_root}/sf0.1")
    got = {r.series: r.estimated_rows for r in approximate.sampled_history_summary(history, 0.01, seed=3).collect()}
    exact = {r.series: r["count"] for r in history.groupBy("series").count().collect()}
    for series, n in exact.items():
        if n >= 100_000:
            assert abs(got[series] - n) <= 0.1 * n


def test_top_turnover_matches_exact_totals(spark, small_dir):
    landing, lines = tables.landing_files(spark, small_dir), tables.bhav_lines(spark, small_dir)
    got = approximate.approx_top_turnover_symbols(landing, lines, k=5).collect()
    q = lnd.session_quotes(landing, lines, keep_line=True)
    totals = (q.select("symbol", F.trim("line.tottrdval").try_cast("decimal(20,2)").alias("v"))
              .groupBy("symbol").agg(F.sum("v").alias("t")).where(F.col("t").isNotNull())
              .orderBy(F.col("t").desc(), "symbol").limit(5).collect())
    assert [(r.symbol, r.estimated_value) for r in got] == [(r.symbol, float(r.t)) for r in totals]
    assert [r.rank for r in got] == [1, 2, 3, 4, 5]
