"""Named tables and key checks."""

import datetime as dt

from pyspark.sql import functions as F

from market_movers.operators.cleaning import duplicate_keys
from market_movers.sources import catalog_tables


def test_save_table_replaces_only_touched_partitions(spark, scratch):
    a = spark.createDataFrame([("AAA", dt.date(2024, 1, 4)), ("BBB", dt.date(2024, 1, 5))],
                              "symbol string, trade_date date")
    catalog_tables.save_table(a, "t_sessions", "market_test", partition_by="trade_date",
                              path=f"{scratch}/t")
    b = spark.createDataFrame([("CCC", dt.date(2024, 1, 5))], "symbol string, trade_date date")
    catalog_tables.save_table(b, "t_sessions", "market_test", partition_by="trade_date")
    got = sorted(tuple(r) for r in catalog_tables.scan(spark, "t_sessions", "market_test").collect())
    assert got == [("AAA", dt.date(2024, 1, 4)), ("CCC", dt.date(2024, 1, 5))]
    spark.sql("DROP TABLE market_test.t_sessions")


def test_duplicate_keys(spark):
    df = spark.createDataFrame([("A", 1), ("A", 1), ("B", 1), ("A", 2)], "k string, v int")
    got = {(r.k, r.v): r["count"] for r in duplicate_keys(df, ["k", "v"]).collect()}
    assert got == {("A", 1): 2}
    assert duplicate_keys(df.where(F.col("k") == "B"), ["k"]).count() == 0
