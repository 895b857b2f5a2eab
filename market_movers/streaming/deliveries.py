"""Following quote file deliveries as they land.

The stream carries the landing manifest: one record per delivered file (delivery_id,
file_name, folder, landed_at).  Each micro-batch is handled by ``foreachBatch``:

1. the batch's records are written to the ``seen`` table, partitioned by batch id, so a
   replayed batch rewrites its own partition and nothing else;
2. the delivery in force for each session (latest landed_at, then larger delivery_id)
   is worked out from everything seen up to this batch and compared with the state
   before it; only sessions whose delivery in force changed are recomputed, so a late
   or re-sent file supersedes whatever arrived before it whatever the batch boundaries;
3. the derived tables kept by the job (price history, per-session top gainers, market
   breadth, load counts, gaining streaks) have exactly those sessions' partitions replaced.

There is no event-time watermark: a re-sent file may land any time after its session
and must still replace it, so no state can be expired by lateness.  The state kept is
the manifest itself, one small row per delivered file.

The stream's checkpoint records which manifest files each batch consumed, and every
write of a batch is keyed by the batch id or by session, so a restart after a stop
neither loses nor repeats a delivery.  The lines of a delivery are looked up by
delivery_id in the lines table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from market_movers import schemas
from market_movers.functions import gain
from market_movers.operators import landing as lnd
from market_movers.operators.joins import join_dimension
from market_movers.operators.listing import listed_names
from market_movers.operators.ranking import gain_order, top_k_per_group
from market_movers.session import checkpoint
from market_movers.sources import history_store
from market_movers.streaming.streaks import RUNS, current_streaks, replace_streak_sessions

OUTPUTS = ("history", "top_gainers", "breadth", "load_counts", "streaks")


def manifest_stream(spark: SparkSession, path_glob: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landing manifest records from Parquet files matching ``path_glob``."""
    reader = spark.readStream.schema(schemas.LANDING)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path_glob).select("delivery_id", "file_name", "folder", "landed_at")


@dataclass
class DeliveryTables:
    """Where a delivery-following job keeps its state and outputs (all below ``root``)."""

    root: str
    outputs: tuple = OUTPUTS
    k: int = 25
    paths: dict = field(init=False)

    def __post_init__(self):
        r = self.root.rstrip("/")
        self.paths = {name: f"{r}/{name}" for name in
                      ("seen", "strays", "quarantine", "checkpoint", "gains") + OUTPUTS}


def _in_force(seen: DataFrame) -> DataFrame:
    order = Window.partitionBy("trade_date").orderBy(F.col("landed_at").desc(), F.col("delivery_id").desc())
    return (seen.where(F.col("trade_date").isNotNull())
            .withColumn("_pos", F.row_number().over(order)).where("_pos = 1")
            .select("trade_date", "delivery_id", "landed_at"))


class DeliveryProcessor:
    """The ``foreachBatch`` handler keeping the derived tables current."""

    def __init__(self, lines: DataFrame | Callable[[], DataFrame], listing: DataFrame | None,
                 tables: DeliveryTables):
        """``lines`` is called in every batch if it is a function.  A table read once does
        not show files written later, so a query that keeps running needs a function."""
        self.open_lines = lines if callable(lines) else lambda: lines
        self.listing = listing
        self.t = tables

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        p = self.t.paths
        named = batch.withColumn("trade_date", lnd.session_date_from_file_name("file_name")) \
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
        if named.isEmpty():
            return
        named.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("batch_id").parquet(p["seen"])
        (named.where(F.col("trade_date").isNull()).drop("trade_date")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(p["strays"]))

        seen = spark.read.parquet(p["seen"]).where(F.col("batch_id") <= batch_id)
        now = _in_force(seen)
        before = _in_force(seen.where(F.col("batch_id") < batch_id))
        changed = (now.join(before.select("trade_date", F.col("delivery_id").alias("old_id")),
                            "trade_date", "left")
                   .where(F.col("old_id").isNull() | (F.col("old_id") != F.col("delivery_id")))
                   .select("trade_date", "delivery_id", "landed_at"))
        changed_rows = changed.select("trade_date", "delivery_id").collect()
        changed_dates = [r.trade_date for r in changed_rows]
        changed_ids = [r.delivery_id for r in changed_rows]
        touched_dates = sorted({r.trade_date for r in named.where(F.col("trade_date").isNotNull())
                                .select("trade_date").distinct().collect()} | set(changed_dates))
        if not touched_dates:
            return

        lines = self.open_lines()
        if "history" in self.t.outputs:
            self._quarantine(named.where(F.col("trade_date").isNotNull()), lines)
        session_lines = lnd.lines_of(changed, lines, changed_ids)
        quotes = lnd.accepted_quotes(session_lines).select(*history_store.HISTORY_COLUMNS)
        # Load counts are taken from the lines themselves.
        if changed_dates and set(self.t.outputs) != {"load_counts"}:
            quotes = checkpoint(quotes)

        if "history" in self.t.outputs and changed_dates:
            history_store.replace_sessions(spark, quotes, p["history"], changed_dates, cheap_to_recompute=True)
        if "top_gainers" in self.t.outputs and changed_dates:
            eq = quotes.where(F.col("series") == "EQ").select(
                "trade_date", "symbol", gain("open_price", "close_price").alias("gain"))
            named_q = join_dimension(eq, listed_names(self.listing), "symbol")
            ranked = top_k_per_group(named_q, ["trade_date"], gain_order(True), self.t.k).select(
                "trade_date", "rank", "name", "symbol", "gain")
            history_store.replace_sessions(spark, ranked, p["top_gainers"], changed_dates)
        if "breadth" in self.t.outputs and changed_dates:
            eq = quotes.where(F.col("series") == "EQ")
            up = F.col("close_price") > F.col("open_price")
            down = F.col("close_price") < F.col("open_price")
            breadth = eq.groupBy("trade_date").agg(
                F.count(F.when(up, 1)).alias("advancers"), F.count(F.when(down, 1)).alias("decliners"),
                F.count(F.when(~up & ~down, 1)).alias("unchanged"))
            history_store.replace_sessions(spark, breadth, p["breadth"], changed_dates)
        if "streaks" in self.t.outputs and changed_dates:
            replace_streak_sessions(spark, quotes, p["gains"], p["streaks"], changed_dates)
        if "load_counts" in self.t.outputs:
            self._load_counts(spark, seen, now, touched_dates, lines)

    def _quarantine(self, deliveries, lines):
        """Keep the rejected lines of every delivery of the batch, superseded ones included.

        The table is partitioned by delivery, so a replayed batch rewrites the same partitions.
        """
        ids = [r.delivery_id for r in deliveries.select("delivery_id").collect()]
        rejected = lnd.rejected_lines(lnd.lines_of(deliveries, lines, ids))
        dated = join_dimension(rejected, deliveries.select("delivery_id", "trade_date"), "delivery_id")
        history_store.write_sessions(dated, self.t.paths["quarantine"], partition="delivery_id")

    def _load_counts(self, spark, seen, now, dates, lines):
        p = self.t.paths
        session_seen = seen.where(F.col("trade_date").isin(dates))
        counts = session_seen.groupBy("trade_date").agg(F.count("*").alias("deliveries"))
        force = now.where(F.col("trade_date").isin(dates))
        force_ids = [r.delivery_id for r in force.select("delivery_id").collect()]
        force_lines = lnd.lines_of(force, lines, force_ids)
        found = lnd.line_counts(force_lines).withColumnRenamed("delivery_id", "latest_delivery_id")
        row = (counts.join(force.select("trade_date", F.col("delivery_id").alias("latest_delivery_id"),
                                        F.col("landed_at").alias("latest_landed_at")), "trade_date")
               .join(found, "latest_delivery_id", "left")
               .select("trade_date", "deliveries", "latest_delivery_id", "latest_landed_at",
                       F.coalesce("accepted", F.lit(0)).cast("long").alias("accepted"),
                       F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected")))
        history_store.replace_sessions(spark, row, p["load_counts"], dates)


def follow_deliveries(manifest: DataFrame, lines: DataFrame | Callable[[], DataFrame], tables: DeliveryTables,
                      listing: DataFrame | None = None, available_now: bool = True,
                      processing_time: str | None = None):
    """Start the delivery-following stream; returns the StreamingQuery.

    ``available_now`` processes everything that has landed and stops (a scheduled run);
    otherwise the query keeps running with the given processing-time trigger.
    """
    processor = DeliveryProcessor(lines, listing, tables)
    writer = (manifest.writeStream.foreachBatch(processor)
              .option("checkpointLocation", tables.paths["checkpoint"]))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def read_output(spark: SparkSession, tables: DeliveryTables, name: str) -> DataFrame:
    """A derived table after the stream has run (empty with its schema if never written)."""
    schema = {
        "history": schemas.HISTORY,
        "top_gainers": "trade_date date, rank long, name string, symbol string, gain double",
        "breadth": "trade_date date, advancers long, decliners long, unchanged long",
        "load_counts": "trade_date date, deliveries long, latest_delivery_id long, "
                       "latest_landed_at timestamp, accepted long, rejected long",
        "streaks": RUNS,
    }[name]
    stored = history_store.read_stored(spark, tables.paths[name], schema)
    return current_streaks(stored) if name == "streaks" else stored


def archive_stream(spark: SparkSession, landing_root: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of manifest records for files landing below ``landing_root``.

    The file source lists new files once each; only their path and modification time
    are selected, so file contents are not read here.
    """
    reader = (spark.readStream.format("binaryFile").option("recursiveFileLookup", True)
              .schema("path string, modificationTime timestamp, length long, content binary"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    parts = F.split("path", "/")
    return reader.load(landing_root).select(
        F.xxhash64("path", "modificationTime").alias("delivery_id"),
        F.element_at(parts, -1).alias("file_name"),
        F.concat_ws("/", F.element_at(parts, -3), F.element_at(parts, -2)).alias("folder"),
        F.col("modificationTime").alias("landed_at"),
        F.col("path"))


class ArchiveProcessor:
    """``foreachBatch`` handler for a stream of landed archives: unzips the batch's
    session archives into the lines table (keyed by delivery, so a replayed batch
    rewrites the same rows), then hands the batch to :class:`DeliveryProcessor`."""

    def __init__(self, listing: DataFrame | None, tables: DeliveryTables):
        self.listing = listing
        self.t = tables
        self.lines_path = f"{tables.root.rstrip('/')}/lines"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        from market_movers.functions import SESSION_FILE_PATTERN
        from market_movers.sources.files import archive_lines
        spark = batch.sparkSession
        paths = [r.path for r in batch.where(F.col("file_name").rlike(SESSION_FILE_PATTERN))
                 .select("path").collect()]
        if paths:
            (archive_lines(spark, paths)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("delivery_id").parquet(self.lines_path))
        lines = (spark.read.schema(schemas.LINES_RAW).parquet(self.lines_path)
                 if history_store.table_exists(spark, self.lines_path)
                 else spark.createDataFrame([], schemas.LINES_RAW))
        DeliveryProcessor(lines, self.listing, self.t)(batch.drop("path"), batch_id)


def follow_landing_folder(spark: SparkSession, landing_root: str, tables: DeliveryTables,
                          listing: DataFrame | None = None, available_now: bool = True,
                          processing_time: str | None = None, max_files_per_trigger: int | None = None):
    """Follow a landing folder of zipped quote files; returns the StreamingQuery."""
    stream = archive_stream(spark, landing_root, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(ArchiveProcessor(listing, tables))
              .option("checkpointLocation", tables.paths["checkpoint"]))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()
