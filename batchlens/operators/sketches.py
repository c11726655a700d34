"""Bounded-memory frequency sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchlens.session import shuffle_partitions

# Spark's frequent-items sketch tracks at most this many items.
MAX_TRACKED = 1_000_000


def tracked_items(eps: float, k: int) -> int:
    """Items a frequent-items sketch must track for counts within ``eps * N``.

    The sketch's error is at most 3.5 N / M for a map of M slots, of which it
    fills three quarters; 4 / eps slots keep the error under eps N with room to
    spare.  An ``eps`` or ``k`` that needs more slots than there can be is refused.
    """
    width = max(4 * k, math.ceil(4.0 / eps))
    if width > MAX_TRACKED:
        raise ValueError(f"eps={eps} and k={k} need {width} tracked items; at most {MAX_TRACKED} are possible")
    return width


def approx_top(df: DataFrame, key: str, k: int, eps: float) -> DataFrame:
    """``(rank, key, n)``: the k keys with the largest estimated counts.

    One pass with a mergeable frequent-items sketch per task.  The sketches are merged
    in groups and then together, so no task receives one from every input task, and
    memory is fixed by ``eps``, not by the number of keys.  Each
    estimate is within ``eps * N`` of the true count, so a key whose count beats
    the k-th largest by more than ``2 * eps * N`` is always returned.  Ties in
    the estimate go to the smaller key.
    """
    width = tracked_items(eps, k)
    groups = shuffle_partitions(df.sparkSession)
    rows = df.select(key, (F.spark_partition_id() % groups).alias("_group"))
    merged = rows.groupBy("_group").agg(F.expr(f"approx_top_k_accumulate(`{key}`, {width})").alias("_sketch"))
    # grouped, so that no rows give no sketch: an empty merge has no item type
    sketch = merged.groupBy(F.lit(True)).agg(F.expr(f"approx_top_k_combine(_sketch, {width})").alias("_sketch"))
    top = sketch.select(F.expr(f"approx_top_k_estimate(_sketch, {2 * k})").alias("_top")).select(F.explode("_top").alias("_e")).select(
        F.col("_e.item").alias(key), F.col("_e.count").alias("n")
    )
    ranked = top.orderBy(F.desc("n"), F.asc(key)).limit(k)
    return ranked.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), F.asc(key))).cast("int"))
