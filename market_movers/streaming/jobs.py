"""Delivery-following jobs over a data folder: the manifest file is the stream source and
the lines and listing tables are looked up by key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from market_movers.session import work_dir
from market_movers.sources import tables
from market_movers.streaming.deliveries import (
    DeliveryTables, follow_deliveries, manifest_stream, read_output)


def run_following(spark: SparkSession, data_dir: str, outputs, root: str | None = None,
                  max_files_per_trigger: int | None = None) -> DeliveryTables:
    """Run the delivery stream over everything landed in ``data_dir`` and wait for it."""
    t = DeliveryTables(root or work_dir(spark, "deliveries"), tuple(outputs))
    manifest = manifest_stream(spark, f"{data_dir.rstrip('/')}/landing_files*.parquet",
                               max_files_per_trigger)
    listing = tables.equity_listing(spark, data_dir) if "top_gainers" in outputs else None
    q = follow_deliveries(manifest, lambda: tables.bhav_lines(spark, data_dir), t, listing)
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return t


def run_stream_quote_arrivals(spark: SparkSession, data_dir: str, tables_dir: str | None = None) -> DataFrame:
    t = run_following(spark, data_dir, ["history"], tables_dir)
    return read_output(spark, t, "history").select(
        "symbol", "trade_date", "series", "open_price", "close_price")


def run_stream_session_top_gainers(spark: SparkSession, data_dir: str, tables_dir: str | None = None) -> DataFrame:
    t = run_following(spark, data_dir, ["top_gainers"], tables_dir)
    return read_output(spark, t, "top_gainers").select(
        "trade_date", F.col("rank").cast("long"), "name", "symbol", "gain")


def run_stream_load_counts(spark: SparkSession, data_dir: str, tables_dir: str | None = None) -> DataFrame:
    t = run_following(spark, data_dir, ["load_counts"], tables_dir)
    return read_output(spark, t, "load_counts").select(
        "trade_date", "deliveries", "latest_delivery_id", "latest_landed_at", "accepted", "rejected")


def run_stream_market_breadth(spark: SparkSession, data_dir: str, tables_dir: str | None = None) -> DataFrame:
    t = run_following(spark, data_dir, ["breadth"], tables_dir)
    return read_output(spark, t, "breadth").select("trade_date", "advancers", "decliners", "unchanged")


def run_stream_gain_streaks(spark: SparkSession, data_dir: str, tables_dir: str | None = None) -> DataFrame:
    return read_output(spark, run_following(spark, data_dir, ["streaks"], tables_dir), "streaks")
