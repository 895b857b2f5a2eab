"""Rankings as they stood, and which files are published, on files made up for these tests."""

import datetime as dt

from market_movers.plans.publication import gated_session_publication
from market_movers.plans.revisions import top_gainers_as_known
from market_movers.sources import history_store
from tests.quote_files import evening, landed, listing


def test_a_resent_file_changes_only_later_reports(spark):
    names = listing(spark, [("AA", "Double A", None), ("BB", "Double B", None)])
    quotes = [{"delivery": 1, "symbol": "AA", "close": "12"}, {"delivery": 1, "symbol": "BB", "close": "11"},
              {"delivery": 2, "symbol": "BB", "close": "15"}]

    def top(files):
        rows = top_gainers_as_known(*landed(spark, files, quotes), names).collect()
        return {(r.trade_date.day, r.age, r["rank"]): (r.symbol, r.as_of) for r in rows}
    first = top([(1, 4, evening(4))])
    assert {k: v[0] for k, v in first.items()} == {
        (4, age, rank): s for age in (0, 1, 7) for rank, s in ((1, "AA"), (2, "BB"))}
    assert first[4, 1, 1][1] == dt.datetime(2024, 1, 6)
    # Sent again on the sixth at midnight: just too late for the report of age 1.
    again = top([(1, 4, evening(4)), (2, 4, dt.datetime(2024, 1, 6))])
    assert {k: v for k, v in again.items() if k[1] < 7} == {k: v for k, v in first.items() if k[1] < 7}
    assert {k: v[0] for k, v in again.items() if k[1] == 7} == {(4, 7, 1): "BB"}


def test_two_files_of_one_instant_and_a_late_first_file(spark):
    names = listing(spark, [("AA", "Double A", None)])
    files = [(1, 4, evening(5)), (2, 4, evening(5)), (3, 8, evening(20))]
    rows = top_gainers_as_known(*landed(spark, files, [
        {"delivery": 1, "symbol": "AA", "close": "11"}, {"delivery": 2, "symbol": "AA", "close": "12"},
        {"delivery": 3, "symbol": "AA", "close": "13"}]), names).collect()
    assert sorted((r.trade_date.day, r.age, r.gain) for r in rows) == [(4, 1, 0.2), (4, 7, 0.2)]


def test_unsound_deliveries_never_displace_a_good_one(spark, scratch):
    many = [f"S{i}" for i in range(10)]
    files = [(1, 4, evening(4)), (2, 5, evening(5)), (3, 5, evening(6)), (4, 5, evening(7)), (5, 8, evening(8)),
             (6, 9, evening(9))]
    quotes = [{"delivery": d, "symbol": s} for d in (1, 2) for s in many]
    quotes += [{"delivery": 3, "symbol": s, "session_text": "04-JAN-2024"} for s in many]  # the day before
    quotes += [{"delivery": 4, "symbol": s} for s in many[:4]]                              # short
    quotes += [{"delivery": 6, "symbol": s} for s in many[:5]]                              # just long enough
    data = landed(spark, files, quotes)
    judged = {r.delivery_id: r for r in gated_session_publication(spark, *data, scratch).collect()}
    assert {d for d in judged if judged[d].published} == {1, 2, 6}
    assert {d for d in judged if judged[d].wrong_session} == {3}
    assert {d for d in judged if judged[d].short} == {4, 5}
    stored = history_store.read_history(spark, scratch)
    before = sorted(map(tuple, stored.collect()))
    assert len(before) == 25 and {r[1].day for r in before} == {4, 5, 9}
    gated_session_publication(spark, *data, scratch)
    assert sorted(map(tuple, history_store.read_history(spark, scratch).collect())) == before
