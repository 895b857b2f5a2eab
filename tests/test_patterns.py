"""Price patterns, recurring gainers and load levels on made-up histories."""

import datetime as dt
import itertools
import math
import random
from decimal import Decimal
from fractions import Fraction

from market_movers.plans.patterns import gainers_seen_together, level_starts, load_count_breaks, price_pattern_matches
from tests.fixture_data import HISTORY_SCHEMA
from tests.quote_files import listing

DAY = dt.date(2024, 1, 1)


def _history(spark, quotes):
    return spark.createDataFrame([(s, DAY + dt.timedelta(days=d), "EQ", Decimal(o), Decimal(c)) for s, d, o, c in quotes],
                                 HISTORY_SCHEMA)


def test_matches_may_overlap(spark):
    closes = ["100", "110", "109", "108", "107", "107"]
    opens = ["200", "102", "113", "109", "100", "200"]
    quotes = [("AA", 2 * i, o, c) for i, (o, c) in enumerate(zip(opens, closes))]
    quotes += [("BB", i, "101.99", c) for i, c in enumerate(["100", "100", "99", "98", "97"])]  # gap just too small
    quotes += [("CC", i, "5", c) for i, c in enumerate(["0", "9", "8", "7", "6"])]                # after a close of 0
    got = [(r.symbol, (r.start_date - DAY).days, (r.end_date - DAY).days, r.falls, round(r.gap, 9), round(r.change, 9))
           for r in price_pattern_matches(_history(spark, quotes), falls=2).collect()]
    assert sorted(got) == [("AA", 2, 8, 3, 0.02, round(107 / 110 - 1, 9)), ("AA", 4, 8, 2, round(113 / 110 - 1, 9), round(107 / 109 - 1, 9))]


def test_recurring_sets_equal_brute_force(spark):
    rng = random.Random(2)
    quotes = [(s, d, "100", str(100 + rng.randint(-20, 20))) for s in "ABCDEFGH" for d in range(25) if rng.random() < 0.9]
    names = listing(spark, [(s, s, None) for s in "ABCDEFG"])
    baskets = []
    for d in range(25):
        day = sorted((-int(c), s) for s, day, _, c in quotes if day == d and s != "H")[:4]
        baskets.append({s for _, s in day})
    expected = {}
    for size in (2, 3, 4):
        for items in itertools.combinations("ABCDEFG", size):
            n = sum(set(items) <= b for b in baskets)
            if n >= 3:
                chance = math.prod(sum(i in b for b in baskets) / 25 for i in items)
                expected[items] = (n, round(n / 25 / chance, 9))
    got = {tuple(r.symbols): (r.sessions, round(r.lift, 9))
           for r in gainers_seen_together(_history(spark, quotes), names, k=4, max_size=4).collect()}
    assert got == expected and any(len(i) == 3 for i in got)


def _cheapest(x):
    """Every division, in exact fractions apart from the price of a period."""
    n = len(x)
    noise = Fraction(sum((a - b) ** 2 for a, b in zip(x, x[1:])), 2 * (n - 1)) if n > 1 else Fraction(0)
    price = 3 * noise * Fraction(math.log(n))
    best = None
    for cuts in range(n):
        for inner in itertools.combinations(range(1, n), cuts):
            starts = [0, *inner]
            cost = price * len(starts)
            for s, e in zip(starts, [*inner, n]):
                cost += sum(v * v for v in x[s:e]) - Fraction(sum(x[s:e]) ** 2, e - s)
            if best is None or (cost, len(starts), starts) < best:
                best = (cost, len(starts), starts)
    return best[2]


def test_level_changes_are_the_cheapest_division():
    rng = random.Random(4)
    series = [[7], [5, 5, 5], [1, 9], [0, 0, 0, 0, 50, 50, 50, 50], [0, 0, 0, 9, 9, 9, 0, 0, 0]]
    series += [[rng.choice([10, 11, 12, 40]) for _ in range(rng.randint(2, 9))] for _ in range(60)]
    for x in series:
        assert level_starts(x) == _cheapest(x), x


def test_a_doubled_load_starts_a_period(spark):
    quotes = [(f"S{i}", d, "1", "1") for d in range(40) for i in range(10 + d % 2 + (12 if d >= 25 else 0))]
    rows = sorted(tuple(r) for r in load_count_breaks(_history(spark, quotes)).collect())
    day = [DAY + dt.timedelta(days=d) for d in range(40)]
    assert [(r[0], r[1], r[2], r[3]) for r in rows] == [
        ("EQ", day[0], day[24], 25), ("EQ", day[25], day[39], 15), ("other", day[0], day[39], 40)]
    assert rows[0][4] == 10.48 and rows[2][4] == 0.0
