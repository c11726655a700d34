"""Train/test splits in file order: per-user holdouts and contiguous folds.

File order is an explicit, unique order column (a line number), since a
DataFrame has no row order of its own.  Nothing here numbers rows in a single
task: per-user ranks only need each user's first ``stop`` rows, which Spark
keeps per task before the shuffle, and global positions come from
:func:`batchlens.operators.ranking.row_number_by`.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchlens.functions.numbers import epoch_seconds
from batchlens.operators.ranking import row_number_by
from batchlens.session import checkpoint_root, shuffle_partitions
from batchlens.sources.writers import replace_parts

# Ratings that one task sorts and repeats for all split files.
ROWS_PER_PART = 500_000


def holdout_candidates(df: DataFrame, key: str, order_by: str, start: int = 1, stop: int = 10) -> DataFrame:
    """``(order_by)`` of the rows numbered ``start..stop`` (1-based, inclusive) within their ``key``."""
    ranked = df.select(key, order_by).withColumn(
        "_n", F.row_number().over(Window.partitionBy(key).orderBy(order_by))
    )
    return ranked.where(F.col("_n") <= stop).where(F.col("_n") >= start).select(order_by)


def holdout_split(
    df: DataFrame,
    key: str = "user_id",
    order_by: str = "rating_seq",
    start: int = 1,
    stop: int = 10,
    max_test: int = 0,
    split_col: str = "split",
) -> DataFrame:
    """Every row plus ``split``: ``test`` for a key's rows ``start..stop`` in ``order_by`` order.

    With ``max_test > 0`` only the first ``max_test`` candidates in ``order_by``
    order over all keys become test; the later ones, like all non-candidates,
    are ``train``.  ``order_by`` must be unique.
    """
    test = holdout_candidates(df, key, order_by, start, stop)
    if max_test > 0:
        test = row_number_by(test, [order_by], name="_g").where(F.col("_g") <= max_test).select(order_by)
    marked = df.join(test.withColumn("_test", F.lit(True)), on=order_by, how="left")
    split = F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("train"))
    return marked.withColumn(split_col, split).select(*df.columns, split_col)


def assign_folds(df: DataFrame, order_by: str = "rating_seq", k: int = 5, fold_col: str = "fold") -> DataFrame:
    """Every row plus ``fold`` in 1..k: contiguous blocks of ``order_by`` order.

    Only the order column is numbered, to find the value that ends each fold;
    the rows are then labelled where they are.
    """
    size, larger = divmod(df.count(), k)
    ends = {fold * size + min(fold, larger) for fold in range(1, k)}
    numbered = row_number_by(df.select(order_by), [order_by], name="_position")
    last = {r["_position"]: r[order_by] for r in numbered.where(F.col("_position").isin(sorted(ends))).collect()}
    fold = F.lit(1)
    for i in range(1, k):
        end = i * size + min(i, larger)
        if end in last:
            fold = fold + (F.col(order_by) > F.lit(last[end])).cast("int")
    return df.withColumn(fold_col, fold).select(*df.columns, fold_col)


def kfold_split(folds: DataFrame, k: int = 5, fold_col: str = "fold") -> DataFrame:
    """``(fold, split, *row)``: for each fold f, every row once, ``test`` when in block f.

    Rows are repeated k times with ``explode(sequence(1, k))``, not a cross join.
    """
    rows = [c for c in folds.columns if c != fold_col]
    each = folds.withColumn("_f", F.explode(F.sequence(F.lit(1), F.lit(k))))
    split = F.when(F.col(fold_col) == F.col("_f"), F.lit("test")).otherwise(F.lit("train"))
    return each.select(F.col("_f").cast("int").alias("fold"), split.alias("split"), *rows)


def rating_line(user: str = "user_id", item: str = "item_id", rating: str = "rating", at: str = "rated_at") -> Column:
    """``user TAB item TAB rating TAB unix-seconds``; a whole rating has no decimals, others one."""
    r = F.col(rating)
    shown = F.when(r == F.floor(r), F.floor(r).cast("string")).otherwise(F.format_string("%.1f", r))
    return F.concat_ws("\t", F.col(user).cast("string"), F.col(item).cast("string"), shown,
                       epoch_seconds(at).cast("string"))


def number_lines(rows: DataFrame, k: int = 5, tiebreak: str = "rating_seq") -> DataFrame:
    """``(file, line_no, line)``: lines of each file sorted by user, item (numerically), then bytes.

    ``rows`` has every rating once, with its ``line``, its ``fold`` and its side of both
    holdouts, ``ua`` and ``ub``.  All files have the same order, so the ratings are sorted
    before they are repeated for each file; a line's number is its place among the file's
    lines of its partition, after those of earlier partitions.  Equal lines are
    interchangeable; the unique ``tiebreak`` only lets range partitioning spread a large
    group of copies over several tasks.
    """
    checkpoint_root(rows.sparkSession)
    order = ["user_id", "item_id", "line", tiebreak]
    parts = max(shuffle_partitions(rows.sparkSession), math.ceil(rows.count() / ROWS_PER_PART))
    ordered = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).select("fold", "ua", "ub", "line").checkpoint(eager=True)
    placed = ordered.withColumn("_part", F.spark_partition_id()).withColumn("_place", F.monotonically_increasing_id())

    def file(name: Column, split: str) -> Column:
        return F.coalesce(F.concat(name, F.when(F.col(split) == "test", F.lit(".test")).otherwise(F.lit(".base"))), F.lit(""))

    in_fold = file(F.concat(F.lit("u"), F.col("fold").cast("string")), "split")
    # the holdouts have every rating once, so they go with its first copy
    files = F.when(F.col("fold") == 1, F.array(in_fold, file(F.lit("ua"), "ua"), file(F.lit("ub"), "ub"))).otherwise(F.array(in_fold))
    lines = kfold_split(placed, k).select(F.explode(files).alias("file"), "line", "_part", "_place")
    counts = lines.groupBy("_part", "file").agg(F.count(F.lit(1)).alias("_n")).checkpoint(eager=True)  # a row per partition and file
    earlier = (Window.unboundedPreceding, -1)
    in_part = F.coalesce(F.sum("_n").over(Window.partitionBy("_part").orderBy("file").rowsBetween(*earlier)), F.lit(0))
    in_file = F.coalesce(F.sum("_n").over(Window.partitionBy("file").orderBy("_part").rowsBetween(*earlier)), F.lit(0))
    before = counts.select("_part", "file", (in_file - in_part).alias("_before"))
    at = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    numbered = lines.sortWithinPartitions("file", "_place").withColumn("_at", at).join(F.broadcast(before), ["_part", "file"])
    return numbered.select("file", (F.col("_at") + F.col("_before") + 1).alias("line_no"), "line")


def split_file_lines(ratings: DataFrame, k: int = 5, order_by: str = "rating_seq") -> DataFrame:
    """``(file, line_no, line)`` of the k fold files and the two holdouts, as the dataset ships them.

    ``u1..uk .base/.test`` come from the k-fold sets (base = train); ``ua`` and
    ``ub`` from the holdouts of each user's ratings 1-10 and 11-20.
    """
    rows = assign_folds(ratings, order_by, k)
    for name, (start, stop) in {"ua": (1, 10), "ub": (11, 20)}.items():
        rows = holdout_split(rows, "user_id", order_by, start, stop, split_col=name)
    return number_lines(rows.select("fold", "ua", "ub", "user_id", "item_id", rating_line().alias("line"), order_by), k, order_by)


def write_split_files(numbered: DataFrame, folder: str) -> None:
    """Writes one folder per file (``u1.base`` ...) into ``folder``; its part files, in name order, hold the lines.

    ``numbered`` comes from :func:`number_lines`: its partitions are in order already, and
    every task writes its own part.  The new set is written completely before it takes the
    place of an earlier one, which is kept under ``folder/earlier``.
    """
    staged = f"{folder.rstrip('/')}/.new-{uuid.uuid4().hex}"
    numbered.select("file", "line").write.mode("errorifexists").partitionBy("file").text(staged)
    replace_parts(numbered.sparkSession, staged, folder, "file")
