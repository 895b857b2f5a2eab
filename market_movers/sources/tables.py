"""Reading the stored tables of a data folder.

A data folder holds one Parquet dataset per table (``<folder>/<table>.parquet``).  Each
reader names the columns the jobs need, so the scan reads only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored daily prices: symbol, trade_date, series, open_price, close_price."""
    return read_table(spark, data_dir, "price_history").select(
        "symbol", "trade_date", "series", "open_price", "close_price")


def equity_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows of the securities master file."""
    return read_table(spark, data_dir, "equity_listing")


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivered file: delivery_id, file_name, folder, landed_at."""
    return read_table(spark, data_dir, "landing_files").select(
        "delivery_id", "file_name", "folder", "landed_at")


def bhav_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields of every data line of every delivered quote file."""
    return read_table(spark, data_dir, "bhav_lines")
