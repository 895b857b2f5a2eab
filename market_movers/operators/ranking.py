"""Ordering rows by gain and numbering them: global and per-group top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def gain_order(descending: bool = True, value: str = "gain") -> list[Column]:
    """Gain descending (or ascending), nulls last, ties by symbol in code-point order."""
    g = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    return [g, F.col("symbol").asc()]


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows in ``order``, numbered from 1.

    Plans as a per-partition top-k merged into one k-row partition
    (TakeOrderedAndProject); the numbering window then sees only those k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("long"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows numbered from 1 within each group, keeping ranks 1 to k.

    Filtering directly on row_number lets Spark plan a group limit on both sides of the
    shuffle, so a map task sends at most k rows per group however hot the group is.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k)
            .withColumn(rank_col, F.col(rank_col).cast("long")))


def _local_numbers(group: list[str]):
    """mapInPandas step: number each partition's rows within their group, in arrival order.

    The partition arrives sorted by group and order, so each group is a contiguous run
    and a row's running count within its run is its position among the group's rows in
    this partition.  Each Arrow batch is numbered with a vectorised cumulative count;
    only the run that continues from the previous batch needs that batch's last count
    added.
    """
    def key_at(pdf, i):
        return tuple(None if v != v else v for v in pdf[group].iloc[i].tolist())

    def run(batches):
        last_key, last_count, total = None, 0, 0
        for pdf in batches:
            if pdf.empty:
                continue
            if not group:
                pdf["_local"] = range(total + 1, total + len(pdf) + 1)
                total += len(pdf)
                yield pdf
                continue
            local = (pdf.groupby(group, dropna=False, sort=False).cumcount() + 1).to_numpy()
            first = key_at(pdf, 0)
            if first == last_key:
                # The continuing run is the batch's first run: it ends where the count
                # restarts at 1.
                restarts = (local[1:] == 1).nonzero()[0]
                run_length = int(restarts[0]) + 1 if len(restarts) else len(local)
                local[:run_length] += last_count
            pdf["_local"] = local
            last_key, last_count = key_at(pdf, len(pdf) - 1), int(local[-1])
            yield pdf
    return run


def full_rank(df: DataFrame, group: Sequence[str], order: Sequence[Column], rank_col: str = "rank",
              partitions: int | None = None) -> DataFrame:
    """Number every row from 1 within its group in ``order``, without sending a group to one task.

    A window partitioned by the group would sort each group in a single task, so one
    group holding a third of the rows would stall the job.  Instead the rows are range
    partitioned on (group, order), which splits a large group across many tasks, sorted
    within partitions and checkpointed so the partitions stay fixed.  Each task numbers its
    rows per group; the per-(partition, group) counts, a table of at most partitions plus
    groups rows, give every partition's offset within its group.  ``order`` must make the
    order total (end with a unique key).
    """
    from market_movers.operators.joins import join_dimension
    from market_movers.session import checkpoint
    spark = df.sparkSession
    group = list(group)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = checkpoint(df.repartitionByRange(n, *[F.col(g) for g in group], *order)
                        .sortWithinPartitions(*[F.col(g) for g in group], *order)
                        .withColumn("_pid", F.spark_partition_id()))
    schema = T.StructType(staged.schema.fields + [T.StructField("_local", T.LongType(), False)])
    numbered = staged.mapInPandas(_local_numbers(group), schema)
    counts = staged.groupBy("_pid", *group).agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", *group, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = join_dimension(numbered, offsets, ["_pid", *group])
    return (joined.withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_pid", "_local", "_offset"))


# Largest group, in rows, numbered by one task with a window; above it the ranking is
# split across tasks by full_rank.  A task sorts a few million narrow rows in memory
# comfortably.
WINDOW_MAX_GROUP_ROWS = 2_000_000


def rank_within_groups(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                       rank_col: str = "rank", largest_group: int | None = None,
                       max_group_rows: int = WINDOW_MAX_GROUP_ROWS) -> DataFrame:
    """Number rows from 1 within each group, choosing the plan by the largest group's size.

    The size is measured (one aggregation job) unless the caller already knows it.  Small
    enough groups use a window, which sorts each group in one task; larger ones use
    :func:`full_rank`.
    """
    group = list(group)
    if largest_group is None:
        sizes = df.groupBy(*group).count() if group else df.select(F.count("*").alias("count"))
        largest_group = sizes.agg(F.max("count").alias("m")).first().m or 0
    if largest_group > max_group_rows:
        return full_rank(df, group, order, rank_col).select(*df.columns, rank_col)
    w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("long"))
