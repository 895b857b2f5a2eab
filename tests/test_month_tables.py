"""Tables kept month by month: period gains of any window, and lookups by symbol."""

import datetime as dt
import random
from decimal import Decimal

from market_movers.operators.cleaning import clean_history
from market_movers.plans.lookups import refresh_symbol_history, symbol_history
from market_movers.plans.rankings import period_top_gainers
from market_movers.plans.windows import period_gains_any_window, refresh_period_summaries
from tests.fixture_data import HISTORY_SCHEMA
from tests.quote_files import listing


def _history(spark, seed=5):
    """Four months of made-up quotes with gaps, repeats, conflicts and zero opens."""
    rng = random.Random(seed)
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(0, 120, 4)]
    rows = []
    for i in range(12):
        for d in days:
            if rng.random() < 0.03 * (i % 4):
                continue
            row = (f"S{i:02d}", d, "EQ", Decimal(rng.randint(0 if i == 3 else 1, 400)) / 4, Decimal(rng.randint(1, 400)) / 4)
            rows += [row] * rng.choice([1, 1, 2])
            if rng.random() < 0.01:
                rows.append((*row[:4], row[4] + 1))
    rows.append(("BOND", dt.date(2024, 2, 2), "N1", Decimal(1), Decimal(1)))
    return rows, days


def _frame(spark, rows):
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def test_any_window_equals_the_period_ranking(spark, scratch):
    rows, days = _history(spark)
    history, names = _frame(spark, rows), listing(spark, [(f"S{i:02d}", f"Company {i}", None) for i in range(11)])
    assert len(refresh_period_summaries(spark, history, scratch)) == 4
    windows = [(days[0], days[3]), (days[2], days[2]), (days[5], days[20]), (days[0], days[-1]),
               (dt.date(2024, 1, 20), dt.date(2024, 2, 3)), (days[3], days[0]), (days[0], days[3])]
    got = {}
    for r in period_gains_any_window(spark, scratch, names, windows).collect():
        got.setdefault((r.start_date, r.end_date), []).append((r["rank"], r.name, r.symbol, r.gain))
    dates = {r[1] for r in rows}
    for start, end in windows:
        n = sum(start <= d <= end for d in dates)
        expected = [tuple(r) for r in period_top_gainers(history, names, start, end, n).collect()]
        assert sorted(got.get((start, end), [])) == sorted(expected)
    assert len(got) == 5


def test_a_new_session_rewrites_only_its_month(spark, scratch):
    rows, _ = _history(spark)
    refresh_period_summaries(spark, _frame(spark, rows), scratch)
    assert refresh_period_summaries(spark, _frame(spark, rows[::-1]), scratch) == []
    more = rows + [("S01", dt.date(2024, 5, 2), "EQ", Decimal(1), Decimal(2))]
    assert refresh_period_summaries(spark, _frame(spark, more), scratch) == [dt.date(2024, 5, 1)]
    # A month that is taken out of the history leaves the summaries too.
    rest = [r for r in rows if r[1].month != 2]
    changed = refresh_period_summaries(spark, _frame(spark, rest), scratch)
    assert dt.date(2024, 2, 1) in changed and dt.date(2024, 1, 1) not in changed
    names = listing(spark, [("S00", "Company 0", None)])
    ends = period_gains_any_window(spark, scratch, names).select("start_date", "end_date").collect()
    assert all(d.month != 2 for r in ends for d in r)


def test_lookup_returns_every_clean_quote_and_reads_few_rows(spark, scratch):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(20)]
    rows = [(f"S{i:04d}", d, "EQ", Decimal(i + 1), Decimal(2)) for i in range(1000) for d in days]
    rows += [("S0007", days[0], "BE", Decimal(1), Decimal(1)), ("S0008", days[0], "EQ", Decimal(5), Decimal(5))]
    history = _frame(spark, rows)
    refresh_symbol_history(spark, history, scratch)
    wanted = [" s0007", "S0008", "S0008", "S0900", "nothing", None]
    found = symbol_history(spark, scratch, wanted)
    expected = clean_history(history).where("symbol in ('S0007', 'S0008', 'S0900')").select(*found.columns)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))
    assert symbol_history(spark, scratch, []).count() == 0
    # The scan returns whole pages, and only those that may hold a wanted symbol.
    leaf = found._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    found._jdf.queryExecution().executedPlan().executeCollect()
    assert 60 <= leaf.metrics().apply("numOutputRows").value() < len(rows) / 5
