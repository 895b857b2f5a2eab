"""Named tables in the session catalog, for teams that address tables by name.

The namespace is created if absent and the table is replaced as a whole (or, for a
partitioned table, one partition at a time with dynamic overwrite), so reruns are safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def save_table(df: DataFrame, table: str, database: str = "market",
               partition_by: str | None = None, path: str | None = None) -> str:
    """Write ``df`` as ``database.table`` (Parquet), optionally at an external ``path``.

    Returns the qualified name.  With ``partition_by`` an existing table keeps the
    partitions the new rows do not touch.
    """
    spark = df.sparkSession
    ensure_database(spark, database)
    name = f"`{database}`.`{table}`"
    if partition_by and spark.catalog.tableExists(f"{database}.{table}"):
        df.select(*[c for c in df.columns if c != partition_by], partition_by) \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").insertInto(name)
        return name
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return name


def scan(spark: SparkSession, table: str, database: str = "market") -> DataFrame:
    """A stored table by name."""
    return spark.table(f"`{database}`.`{table}`")
