"""Models over daily returns: k-means return profiles and a next-session direction classifier.

Features are built with windows over the clean equity history; training and scoring use
Spark ML estimators, so both run distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from market_movers.functions import gain
from market_movers.operators.joins import join_dimension
from market_movers.operators.periods import latest_sessions
from market_movers.operators.returns import by_symbol, close_to_close
from market_movers.plans.rankings import session_index
from market_movers.session import checkpoint
from market_movers.sources import tables


def return_profiles(history: DataFrame, sessions: int = 60) -> DataFrame:
    """(symbol, features): each EQ symbol's daily returns over the latest ``sessions``
    sessions as a vector, missing sessions as 0."""
    dates = sorted(latest_sessions(history, sessions))
    r = close_to_close(history).where(F.col("trade_date").isin(dates)).select(
        "symbol", "trade_date", F.coalesce("close_return", F.lit(0.0)).alias("r"))
    # Pivot over the known, bounded list of session dates: one column per session.
    wide = r.groupBy("symbol").pivot("trade_date", dates).agg(F.first("r"))
    cols = [str(d) for d in dates]
    wide = wide.fillna(0.0, subset=cols)
    return VectorAssembler(inputCols=cols, outputCol="features").transform(wide).select("symbol", "features")


def kmeans_return_profiles(history: DataFrame, k: int = 5, sessions: int = 60,
                           max_iter: int = 1000, seed: int = 7) -> DataFrame:
    """Cluster EQ symbols by their standardised daily return profiles.

    K-means iterates until no centre moves more than its tolerance; a fit that has not
    settled after ``max_iter`` rounds is an error.
    Columns: symbol, cluster, distance (to the assigned centre), cluster_size.
    """
    profiles = checkpoint(return_profiles(history, sessions))
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True)
    km = KMeans(k=k, featuresCol="scaled", predictionCol="cluster", maxIter=max_iter, seed=seed, tol=1e-6)
    model = Pipeline(stages=[scaler, km]).fit(profiles)
    if model.stages[-1].summary.numIter >= max_iter:
        raise RuntimeError(f"k-means did not settle in {max_iter} rounds")
    assigned = model.transform(profiles)
    centres = model.stages[-1].clusterCenters()
    spark = history.sparkSession
    centre_df = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centres)],
                                      "cluster int, centre array<double>")
    out = assigned.join(F.broadcast(centre_df), "cluster").select(
        "symbol", "cluster",
        F.sqrt(F.aggregate(F.zip_with(vector_to_array("scaled"), "centre", lambda a, b: (a - b) * (a - b)),
                           F.lit(0.0), lambda acc, x: acc + x)).alias("distance"))
    sizes = out.groupBy("cluster").agg(F.count("*").alias("cluster_size"))
    return out.join(F.broadcast(sizes), "cluster").select("symbol", "cluster", "distance", "cluster_size")


FEATURES = ["ret_0", "ret_1", "ret_2", "gap_0", "intraday_0"]


def direction_features(history: DataFrame) -> DataFrame:
    """Per clean EQ row with two earlier returns: lagged returns, today's gap and intraday
    gain, and the label: 1 when the symbol closes above its open on the next session, null
    when it is not quoted on that session."""
    c = join_dimension(close_to_close(history), session_index(history), "trade_date")
    w = by_symbol()
    rises = (F.col("close_price") > F.col("open_price")).cast("double")
    f = c.select(
        "symbol", "trade_date",
        F.col("close_return").alias("ret_0"),
        F.lag("close_return", 1).over(w).alias("ret_1"),
        F.lag("close_return", 2).over(w).alias("ret_2"),
        F.col("gap").alias("gap_0"),
        gain("open_price", "close_price").alias("intraday_0"),
        F.when(F.lead("idx").over(w) == F.col("idx") + 1, F.lead(rises).over(w)).alias("label"))
    return f.dropna(subset=FEATURES)


def next_session_direction_model(history: DataFrame, holdout_sessions: int = 20, max_iter: int = 500):
    """Train a logistic regression on all but the last ``holdout_sessions`` sessions,
    measure its accuracy on them, and score the latest session.

    The fit goes on until it settles; one that has not after ``max_iter`` rounds is an error.
    Returns (scores, accuracy): scores has symbol, trade_date, probability_up, prediction.
    """
    data = checkpoint(direction_features(history))
    dates = latest_sessions(history, holdout_sessions + 1)
    latest = dates[0]
    cutoff = dates[-1]
    train = data.where((F.col("trade_date") < F.lit(cutoff)) & F.col("label").isNotNull())
    test = data.where((F.col("trade_date") >= F.lit(cutoff)) & F.col("label").isNotNull())
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=0.01)])
    model = pipeline.fit(train)
    if model.stages[-1].summary.totalIterations >= max_iter:
        raise RuntimeError(f"the direction model did not settle in {max_iter} rounds")
    tested = model.transform(test)
    acc_row = tested.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("a")).first()
    accuracy = acc_row.a if acc_row else None
    scores = model.transform(data.where(F.col("trade_date") == F.lit(latest))).select(
        "symbol", "trade_date",
        vector_to_array("probability")[1].alias("probability_up"),
        F.col("prediction").cast("int").alias("prediction"))
    return scores, accuracy


def run_kmeans_return_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return kmeans_return_profiles(tables.price_history(spark, data_dir))


def run_next_session_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    scores, accuracy = next_session_direction_model(tables.price_history(spark, data_dir))
    return scores.withColumn("holdout_accuracy", F.lit(accuracy).cast("double"))
