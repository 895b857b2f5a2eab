"""From raw files to the tables the jobs read.

The securities master arrives as a CSV file and daily quotes as zipped CSV files in a
landing folder (``<YYYY>/<MON>/cm<DD><MON><YYYY>bhav.csv.zip``).  This job turns them into
a data folder: ``equity_listing`` (the master's raw rows), ``landing_files`` (one row per
delivered file) and ``bhav_lines`` (the lines of every session archive).  It is
incremental: files already in the manifest are neither listed twice nor unzipped again,
so a daily run reads only the new archives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from market_movers import schemas
from market_movers.functions import SESSION_FILE_PATTERN, session_date_from_file_name
from market_movers.operators.joins import join_dimension
from market_movers.session import checkpoint
from market_movers.sources import files, history_store, tables
from market_movers.sources.quote_archives import QuoteArchives

RAW_LINES = f"{', '.join(f'{c} string' for c in schemas.LINE_FIELDS)}, trade_date date, delivery_id long"


def ingest_landing_folder(spark: SparkSession, landing_root: str, data_dir: str) -> DataFrame:
    """Add the deliveries not yet in ``data_dir`` to its manifest and lines tables.

    Returns the new manifest rows.  Only session archives are unzipped (one task per
    archive); strays are recorded in the manifest and nothing else.
    """
    manifest_path = tables.table_path(data_dir, "landing_files")
    lines_path = tables.table_path(data_dir, "bhav_lines")
    found = files.landed_files(spark, landing_root)
    if history_store.table_exists(spark, manifest_path):
        known = spark.read.parquet(manifest_path).select("delivery_id")
        found = join_dimension(found, known, "delivery_id", how="left_anti")
    # One row per newly landed file, fixed before anything is appended.
    new = checkpoint(found)
    archive_paths = [r.path for r in new.where(F.col("file_name").rlike(SESSION_FILE_PATTERN))
                     .select("path").collect()]
    if archive_paths:
        # Keyed by delivery: a rerun after a stop before the manifest was written replaces
        # the same lines instead of adding them again.
        history_store.write_sessions(files.archive_lines(spark, archive_paths), lines_path,
                                     partition="delivery_id")
    added = new.drop("path")
    added.write.mode("append").parquet(manifest_path)
    return added


def ingest_quote_archives(spark: SparkSession, landing_root: str, lines_path: str) -> DataFrame:
    """Add the lines of new quote archives to the table at ``lines_path`` and return it.

    Archives lie at ``<delivery id>/<YYYY>/<MON>/<file name>`` below ``landing_root``; files
    that name no session are ignored.  Every line is kept as written, stamped with its
    delivery and the session date of the file name.  The table is partitioned by delivery
    and a partition appears whole or not at all, so a rerun adds what is missing and
    repeats nothing.  A corrupt archive fails the job.
    """
    parts = F.split("path", "/")
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(landing_root)
             .select(F.element_at(parts, -4).cast("long").alias("delivery_id"),
                     session_date_from_file_name(F.element_at(parts, -1)).alias("trade_date"), "content")
             .where(F.col("trade_date").isNotNull()))
    stored = history_store.read_stored(spark, lines_path, RAW_LINES).select("delivery_id").distinct()
    new = join_dimension(found, checkpoint(stored), "delivery_id", how="left_anti")
    lines = join_dimension(new.select("delivery_id", "content").mapInArrow(files.unzip_lines, schemas.LINES_RAW),
                           new.select("delivery_id", "trade_date"), "delivery_id")
    history_store.write_sessions(lines, lines_path, partition="delivery_id")
    return (history_store.read_stored(spark, lines_path, RAW_LINES)
            .select("delivery_id", "trade_date", *schemas.LINE_FIELDS))


def follow_quote_archives(spark: SparkSession, landing_root: str, lines_path: str, checkpoint_path: str) -> DataFrame:
    """The table of :func:`ingest_quote_archives`, kept by a stream over the landing folder.

    Each run takes the archives that landed or were sent again since the last one and stops.
    The stream's checkpoint holds what was read, so the table is not searched for it; a batch
    repeated after a stop replaces the partitions of the same deliveries.  An archive sent
    again without any line leaves its earlier lines in place.
    """
    spark.dataSource.register(QuoteArchives)
    delivery = F.substring_index(F.substring_index("path", "/", -4), "/", 1)
    lines = spark.readStream.format("quote_archives").load(landing_root).select(
        delivery.cast("long").alias("delivery_id"), "trade_date", *schemas.LINE_FIELDS)
    query = (lines.where(F.col("trade_date").isNotNull()).writeStream
             .foreachBatch(lambda batch, _: history_store.write_sessions(
                 batch, lines_path, partition="delivery_id", gathered=True))
             .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())
    query.awaitTermination()
    return (history_store.read_stored(spark, lines_path, RAW_LINES)
            .select("delivery_id", "trade_date", *schemas.LINE_FIELDS))


def ingest_master(spark: SparkSession, master_csv: str, data_dir: str) -> DataFrame:
    """Replace ``equity_listing`` in ``data_dir`` with the rows of the master CSV file."""
    path = tables.table_path(data_dir, "equity_listing")
    files.read_securities_csv(spark, master_csv).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
