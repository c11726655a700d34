"""Top-k slices and exact row numbers over a global order, without funnelling the
data through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchlens.session import checkpoint_root, shuffle_partitions

# Row-number statistics are one row per (range partition, group); they are
# broadcast only while they stay below this many rows.
MAX_BROADCAST_STAT_ROWS = 200_000


def order_by_key(df: DataFrame, key: str) -> DataFrame:
    """A summary listed by ascending key."""
    return df.orderBy(key)


def order_by_measure(df: DataFrame, measure: str, key: str) -> DataFrame:
    """A summary listed by ascending measure, the largest last; ties by ascending key."""
    return df.orderBy(measure, key)


def top_k(df: DataFrame, order: Sequence[Column], k: int, offset: int = 0, rank_col: str = "rank") -> DataFrame:
    """Ranks ``offset + 1 .. offset + k`` of ``df`` under ``order``, numbered from 1.

    ``orderBy().limit()`` becomes a per-partition top-k followed by one small
    merge, so only ``offset + k`` rows per task travel.  ``order`` must end with
    a unique key for the slice to be deterministic.
    """
    head = df.orderBy(*order).limit(offset + k)
    ranked = head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    if offset:
        ranked = ranked.where(F.col(rank_col) > offset)
    return ranked


def row_number_by(
    df: DataFrame,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    name: str = "row_number",
    num_partitions: int | None = None,
) -> DataFrame:
    """Adds the exact 1-based position of each row in ``order_cols`` order, within
    each group of ``group_cols`` (or over the whole table when there are none).

    A plain ``row_number()`` over an unpartitioned window moves every row into a
    single task.  Here the rows are range-partitioned and sorted instead; each
    partition counts its rows per group, the small table of counts gives every
    partition its starting offset, and a row's number is that offset plus its
    position inside the partition.  ``group_cols`` + ``order_cols`` should be
    unique (rows equal on all of them are interchangeable), and the groups few
    (a handful of output files, say), since the count table has one row per
    partition and group.

    Range boundaries are sampled, so two evaluations could cut the data
    differently; the sorted partitions are therefore checkpointed once and both
    the counts and the positions are read from that copy.
    """
    keys = [*group_cols, *order_cols]
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = num_partitions or shuffle_partitions(spark)
    ranged = (
        df.repartitionByRange(n_parts, *keys)
        .sortWithinPartitions(*keys)
        .checkpoint(eager=True)
        .withColumn("_rn_part", F.spark_partition_id())
        .withColumn("_rn_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
    )
    stats = ranged.groupBy("_rn_part", *group_cols).agg(
        F.count(F.lit(1)).alias("_rn_cnt"), F.min("_rn_pos").alias("_rn_first")
    )
    before = Window.partitionBy(*group_cols).orderBy("_rn_part").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_rn_offset", F.coalesce(F.sum("_rn_cnt").over(before), F.lit(0))).drop("_rn_cnt")
    # without groups there is one row per partition; with groups the size is measured
    if not group_cols or _few_rows(stats, MAX_BROADCAST_STAT_ROWS):
        stats = stats.hint("broadcast")
    numbered = ranged.join(stats, on=["_rn_part", *group_cols]).withColumn(
        name, F.col("_rn_offset") + F.col("_rn_pos") - F.col("_rn_first") + 1
    )
    return numbered.drop("_rn_part", "_rn_pos", "_rn_first", "_rn_offset")


def running_total(df: DataFrame, number: str, value: str, name: str, block_rows: int = 100_000) -> DataFrame:
    """Adds the sum of ``value`` over all rows up to this one in the order of ``number``.

    ``number`` counts the rows from 1 without gaps.  They are added up in blocks of
    ``block_rows``; only one sum per block goes through a single task.
    """
    blocks = df.withColumn("_block", F.floor((F.col(number) - 1) / block_rows))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sums = blocks.groupBy("_block").agg(F.sum(value).alias("_sum"))
    sums = sums.select("_block", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_block").orderBy(number).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    added = blocks.withColumn(name, F.sum(value).over(within)).join(sums, "_block")
    return added.withColumn(name, F.col(name) + F.col("_before")).drop("_block", "_before")


def _few_rows(df: DataFrame, limit: int) -> bool:
    return df.limit(limit + 1).count() <= limit
