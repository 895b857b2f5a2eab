"""Joining a fact table to a dimension whose size is measured before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest dimension shipped whole to every task, in bytes of column data (string bytes
# plus the width of fixed-size columns).  Larger dimensions are joined by shuffling both
# sides on the key.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


# Bytes a value of each fixed-width type takes in memory.
FIXED_WIDTHS = {T.LongType: 8, T.TimestampType: 8, T.TimestampNTZType: 8, T.DoubleType: 8,
                T.IntegerType: 4, T.DateType: 4, T.FloatType: 4, T.ShortType: 2,
                T.ByteType: 1, T.BooleanType: 1, T.DecimalType: 16}


def _data_bytes(df: DataFrame):
    """An aggregate expression summing the bytes of every row's column values."""
    parts = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(c), F.lit(0)))
        elif type(field.dataType) in FIXED_WIDTHS:
            parts.append(F.lit(FIXED_WIDTHS[type(field.dataType)]))
        else:
            parts.append(F.coalesce(F.octet_length(F.to_json(F.struct(c))), F.lit(0)))
    row = parts[0]
    for p in parts[1:]:
        row = row + p
    return F.sum(row.cast("long"))


def dimension_bytes(dimension: DataFrame) -> int:
    """Measured size of ``dimension``'s column data, in bytes (one aggregation job)."""
    return dimension.agg(_data_bytes(dimension).alias("b")).first().b or 0


def join_dimension(fact: DataFrame, dimension: DataFrame, on, how: str = "inner",
                   max_broadcast_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Join ``fact`` to ``dimension``, broadcasting the dimension only when it is proven small.

    The dimension's data size is measured by a separate aggregation.  Within the bound
    the fact side keeps its partitioning and is never shuffled; beyond it Spark plans a
    shuffled join, where adaptive execution splits skewed keys.
    """
    if dimension_bytes(dimension) <= max_broadcast_bytes:
        dimension = F.broadcast(dimension)
    return fact.join(dimension, on, how)
