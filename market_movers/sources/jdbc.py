"""Publishing tables to a relational database and reading them back in parallel.

The caller supplies the JDBC URL, driver and credentials; none are stored here.  Writes
go out in batches from every partition at once; reads are split into ranges of a numeric
or date column so that each task fetches one slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               mode: str = "overwrite", batch_size: int = 10_000, num_partitions: int | None = None) -> None:
    """Insert ``df`` into ``table`` with batched statements, one connection per partition."""
    if num_partitions:
        df = df.repartition(num_partitions)
    (df.write.format("jdbc").mode(mode)
     .option("url", url).option("dbtable", table).option("batchsize", batch_size)
     .options(**(properties or {})).save())


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str,
              lower_bound, upper_bound, num_partitions: int,
              properties: dict | None = None) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel range slices of ``partition_column``."""
    return (spark.read.format("jdbc")
            .option("url", url).option("dbtable", table)
            .option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
            .option("numPartitions", num_partitions)
            .options(**(properties or {})).load())


def publish_history(spark: SparkSession, history: DataFrame, rankings: dict[str, DataFrame],
                    url: str, properties: dict | None = None, num_partitions: int = 8) -> dict[str, DataFrame]:
    """Copy the price history and ranking results into the database and read each back
    through a partitioned read (the history by trade_date, rankings by rank)."""
    write_jdbc(history, url, "price_history", properties)
    span = history.agg(F.min("trade_date").alias("a"), F.max("trade_date").alias("b")).first()
    out = {"price_history": read_jdbc(spark, url, "price_history", "trade_date", span.a, span.b,
                                      num_partitions, properties)}
    for name, df in rankings.items():
        write_jdbc(df, url, name, properties)
        hi = df.agg(F.max("rank").alias("m")).first().m or 1
        out[name] = read_jdbc(spark, url, name, "rank", 1, hi, num_partitions, properties)
    return out
