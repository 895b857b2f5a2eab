"""Spark session defaults and the shared work folder used for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for: ANSI arithmetic (errors instead of silent
# overflow); adaptive execution for runtime re-planning, skew splitting and partition
# coalescing; broadcasts decided only on measured sizes (the estimate-based threshold is
# off, the adaptive one acts on the actual size of a finished stage, and the jobs' own
# dimension joins measure sizes first); UTC session time; dynamic partition overwrite so a
# write replaces only the sessions it carries; and checkpoint files removed once the
# data they hold is no longer referenced.
SESSION_DEFAULTS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "market_movers", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package defaults; ``conf`` wins over them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Written tables and lineage cuts go below it so that every executor can read them
    after another one is lost.  A checkpoint folder set on the context is used as well.
    Only a local session with neither gets a fresh folder of its own; a cluster session
    without one is an error, because a machine-local folder would not survive the loss of
    that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="market-movers-"))
        root = spark.sparkContext.getCheckpointDir()
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/market_movers/{purpose}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Cut ``df``'s lineage with a reliable checkpoint in the shared folder.

    The data is written once; later uses read it back instead of recomputing it from the
    sources, and a lost executor's share is re-read from the shared folder.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
