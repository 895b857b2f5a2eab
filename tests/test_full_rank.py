"""The split ranking numbers rows exactly like a window, with a hot group and ties."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from market_movers.operators.ranking import full_rank, rank_within_groups


def test_full_rank_equals_window_with_a_hot_group(spark):
    # Group 0 holds about a third of the rows; gains repeat so ties are broken by symbol.
    df = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 50).alias("g"),
        F.format_string("S%05d", "id").alias("symbol"),
        ((F.col("id") * 7919) % 101 / 10.0).alias("gain"))
    df = df.unionByName(spark.createDataFrame([(0, "NULLGAIN", None)], "g long, symbol string, gain double"))
    order = [F.col("gain").desc_nulls_last(), F.col("symbol")]
    expected = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    got = full_rank(df, ["g"], order, partitions=16)
    assert got.exceptAll(expected.select(*got.columns)).count() == 0
    assert got.count() == expected.count()
    forced = rank_within_groups(df, ["g"], order, max_group_rows=100)
    assert forced.exceptAll(expected.select(*forced.columns)).count() == 0


def test_full_rank_without_groups(spark):
    df = spark.range(1000).select(F.col("id"), (F.col("id") % 7).alias("v"))
    got = full_rank(df, [], [F.col("v").desc(), F.col("id")], partitions=8)
    expected = df.withColumn("rank", F.row_number().over(Window.orderBy(F.col("v").desc(), "id")))
    assert got.exceptAll(expected.select(*got.columns)).count() == 0


def test_numbering_continues_across_arrow_batches(spark):
    # Small Arrow batches force each partition's groups to span several batches.
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        df = spark.range(500).select((F.col("id") % 3).alias("g"), F.col("id"),
                                     (F.col("id") % 11).alias("v"))
        order = [F.col("v").desc(), F.col("id")]
        got = full_rank(df, ["g"], order, partitions=4)
        expected = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
        assert got.exceptAll(expected.select(*got.columns)).count() == 0
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
