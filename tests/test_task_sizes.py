"""Work by symbol or by quote key is dealt over more tasks as the stored history grows."""

import datetime as dt
import re
from decimal import Decimal

import pytest

from market_movers.operators import cleaning
from market_movers.plans import analytics, patterns
from tests.fixture_data import HISTORY_SCHEMA
from tests.test_plans import _plan


def shuffles(df) -> list[tuple[str, int]]:
    """Keys and number of tasks of every shuffle that deals rows by a key."""
    found = re.findall(r"hashpartitioning\((.*?), (\d+)\)", _plan(df))
    return sorted({(re.sub(r"#\d+", "", keys), int(tasks)) for keys, tasks in found})


@pytest.fixture()
def history(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "ROWS_A_TASK", 10)
    start = dt.date(2024, 1, 1)
    return spark.createDataFrame([(f"S{i:02d}", start + dt.timedelta(days=d), "EQ", Decimal(5), Decimal(5))
                                  for i in range(30) for d in range(10)], HISTORY_SCHEMA)


def test_price_patterns_shuffle_once_in_small_parts(history):
    assert shuffles(patterns.price_pattern_matches(history)) == [("symbol", 30)]


def test_stale_quotes_shuffle_once_in_small_parts(history):
    found = analytics.stale_quotes(history)
    assert shuffles(found) == [("symbol", 30)]
    assert found.where("sessions = 10").count() == 30
