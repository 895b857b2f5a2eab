"""Bounded, repeatable samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from market_movers.operators.joins import join_dimension

HASHES = 1 << 30


def sample_per_class(rows: DataFrame, key: Column, label_col: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each label, and all rows of labels with fewer.

    A row's place is a hash of ``key``, so reruns take the same rows from any partitioning.
    Rows without a label are left out.
    """
    labelled = rows.where(F.col(label_col).isNotNull())
    share = (labelled.groupBy(label_col).agg(F.count("*").alias("_n"))
             .select(label_col, F.least(F.lit(1.0), per_class / F.col("_n")).alias("_share")))
    place = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(HASHES)) / HASHES
    return join_dimension(labelled, share, label_col).where(place < F.col("_share")).drop("_share")


def remainder(id_col: str, parts: int) -> Column:
    """CRC-32 of the id as text, modulo ``parts``: a fixed fold of each row."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts
