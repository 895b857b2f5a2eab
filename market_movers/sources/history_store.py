"""The stored price history: a Parquet table partitioned by trade_date.

Writes replace whole sessions.  Dynamic partition overwrite replaces exactly the
sessions present in the written rows and leaves every other session as it was, so
loading a session twice leaves the table unchanged.  A session that must become empty
(a re-sent file without lines) has no rows to carry its partition, so it is overwritten
through a static partition insert, which Spark runs by replacing that partition with
nothing.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from market_movers import schemas

HISTORY_COLUMNS = ["symbol", "trade_date", "series", "open_price", "close_price"]


def write_sessions(df: DataFrame, path: str, partition: str = "trade_date", sort_by: tuple = (),
                   options: dict | None = None, gathered: bool = False) -> None:
    """Replace the sessions present in ``df`` in the table at ``path`` (created if absent).

    With ``sort_by`` each file holds its rows in that order, so filters on these columns skip
    pages; ``options`` go to the Parquet writer.  Rows that are ``gathered`` already, each
    session in one task or a few, are written from there without a shuffle.
    """
    rows = df if gathered else df.hint("rebalance", partition)
    if sort_by:
        rows = rows.sortWithinPartitions(partition, *sort_by)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**(options or {}))
     .partitionBy(partition).parquet(path))


def empty_sessions(spark: SparkSession, path: str, schema, dates, partition: str = "trade_date") -> None:
    """Make the given sessions of the table at ``path`` hold no rows."""
    dates = list(dates)
    if not dates:
        return
    name = f"market_movers_sessions_{uuid.uuid4().hex[:12]}"
    data_cols = [f for f in schema.fields if f.name != partition]
    cols_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols)
    spark.sql(f"CREATE TABLE {name} ({cols_ddl}, `{partition}` DATE) USING parquet "
              f"PARTITIONED BY (`{partition}`) LOCATION '{path}'")
    try:
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                            for f in data_cols)
        for d in dates:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{partition}` = DATE'{d}') "
                      f"SELECT {nothing} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def replace_sessions(spark: SparkSession, rows: DataFrame, path: str, sessions,
                     cheap_to_recompute: bool = False, partition: str = "trade_date", **layout) -> dict:
    """Make each of ``sessions`` hold exactly its rows in ``rows``.

    Returns {"rows": rows written, "dates": sessions that received rows}.  The rows are
    checkpointed once, so counting them per session (one small job whose result has a
    row per session) and writing them (one dynamic-overwrite job) do not compute them
    twice (``cheap_to_recompute`` skips that when the rows come from data already
    materialised).  Sessions of ``sessions`` that received no rows are then emptied.
    ``sessions`` is the small list of dates being replaced.  Tables partitioned by another date
    column name it in ``partition``; ``layout`` goes to :func:`write_sessions`.
    """
    from market_movers.session import checkpoint
    sessions = sorted(set(sessions))
    if not cheap_to_recompute:
        rows = checkpoint(rows)
    counts = {r[partition]: r["count"] for r in rows.groupBy(partition).count().collect()}
    if counts:
        write_sessions(rows, path, partition, **layout)
    empty = [d for d in sessions if d not in counts]
    if empty and table_exists(spark, path):
        empty_sessions(spark, path, rows.schema, empty, partition)
    return {"rows": int(sum(counts.values())), "dates": set(counts)}


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a Parquet table, even one whose sessions are all empty."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as e:
        return "UNABLE_TO_INFER_SCHEMA" in str(e)


def read_stored(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path`` read with ``schema``; no rows if nothing was written yet."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The history table at ``path``, read with its declared schema."""
    return read_stored(spark, path, schemas.HISTORY).select(*HISTORY_COLUMNS)


def append_rows(df: DataFrame, path: str) -> None:
    """Append to an audit or quarantine table."""
    df.write.mode("append").parquet(path)


def organise_by_date(df: DataFrame, path: str) -> None:
    """Write ``df`` partitioned by trade_date so date filters read only matching folders.

    Clustering by date first gives few files per session instead of one per task; the
    rebalance lets adaptive execution split a session too large for one task.
    """
    (df.hint("rebalance", "trade_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("trade_date").parquet(path))
