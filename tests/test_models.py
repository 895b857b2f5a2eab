"""Return models: every profiled symbol gets a cluster, and the direction classifier is
judged on sessions it did not train on."""

import datetime as dt

from pyspark.sql import functions as F

from market_movers.plans import models
from market_movers.sources import tables


def test_kmeans_assigns_every_profiled_symbol(spark, data_root):
    history = tables.price_history(spark, f"{data_root}/sf0.01")
    out = models.kmeans_return_profiles(history, k=4, sessions=40)
    profiles = models.return_profiles(history, 40)
    rows = out.collect()
    assert len(rows) == profiles.count() > 0
    assert {r.cluster for r in rows} <= set(range(4))
    assert all(r.distance >= 0 for r in rows)
    sizes = {}
    for r in rows:
        sizes[r.cluster] = sizes.get(r.cluster, 0) + 1
    assert all(sizes[r.cluster] == r.cluster_size for r in rows)


def test_direction_model_scores_latest_session_with_holdout_accuracy(spark, data_root):
    history = tables.price_history(spark, f"{data_root}/sf0.01")
    scores, accuracy = models.next_session_direction_model(history, holdout_sessions=20)
    latest = history.agg(F.max("trade_date")).first()[0]
    rows = scores.collect()
    assert rows and all(r.trade_date == latest for r in rows)
    assert all(0.0 <= r.probability_up <= 1.0 and r.prediction in (0, 1) for r in rows)
    assert accuracy is not None


def test_direction_model_learns_a_planted_reversal(spark):
    """Made-up prices: every symbol rises on the session after a fall and falls after a rise."""
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(60)]
    rows = [(f"S{s:02d}", day, "EQ", "100", "103" if (i + s) % 2 else "98")
            for s in range(20) for i, day in enumerate(days) if (s, i) != (3, 30)]
    history = spark.createDataFrame(rows, "symbol string, trade_date date, series string, o string, c string").select(
        "symbol", "trade_date", "series", F.col("o").cast("decimal(10,2)").alias("open_price"),
        F.col("c").cast("decimal(10,2)").alias("close_price"))
    scores, accuracy = models.next_session_direction_model(history, holdout_sessions=10)
    assert accuracy == 1.0
    # The last day has index 59: symbols with an even number rose on it.
    assert {r.symbol: r.prediction for r in scores.collect()} == {f"S{s:02d}": s % 2 for s in range(20)}
    # S03 is not quoted on one session, so the session before has nothing to predict.
    before = models.direction_features(history).where("symbol = 'S03'").collect()
    assert [r.trade_date for r in before if r.label is None] == [days[29], days[59]]
