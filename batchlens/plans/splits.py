"""Evaluation splits of ``ratings_log`` in file order (``rating_seq``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.operators import rating_model
from batchlens.operators import splits as X
from batchlens.operators.reports import fold_errors_report
from batchlens.session import scratch_path
from batchlens.sources.tables import read_table
from batchlens.sources.writers import with_report


def _ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ratings_log")


def write_holdout(split: DataFrame, folder: str) -> DataFrame:
    """Writes the test and train sides as separate outputs (``split=test``, ``split=train``) and reads them back.

    ``folder`` must not exist yet; nothing already there is replaced.
    """
    split.write.mode("errorifexists").partitionBy("split").parquet(folder)
    return split.sparkSession.read.schema(split.schema).parquet(folder).select(*split.columns)


def write_kfold(sets: DataFrame, folder: str) -> DataFrame:
    """Writes each fold's base and test side (``fold=f/split=train|test``) and reads them back.

    ``folder`` must not exist yet; nothing already there is replaced.
    """
    sets.write.mode("errorifexists").partitionBy("fold", "split").parquet(folder)
    return sets.sparkSession.read.schema(sets.schema).parquet(folder).select(*sets.columns)


def _holdout(spark: SparkSession, folder: str, start: int, stop: int, max_test: int, out: str | None, name: str):
    split = X.holdout_split(_ratings(spark, folder), start=start, stop=stop, max_test=max_test)
    return write_holdout(split, out or scratch_path(spark, name))


def holdout_first_ten(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each user's first ten ratings in file order are test, the rest train; both sides written to ``out``."""
    return _holdout(spark, folder, 1, 10, 0, out, "holdout-first-ten")


def holdout_next_ten(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each user's eleventh to twentieth ratings are test, the rest train; both sides written to ``out``."""
    return _holdout(spark, folder, 11, 20, 0, out, "holdout-next-ten")


def holdout_capped(spark: SparkSession, folder: str, max_test: int = 1000, out: str | None = None) -> DataFrame:
    """First-ten holdout with at most ``max_test`` test rows, taken in file order; both sides written to ``out``."""
    return _holdout(spark, folder, 1, 10, max_test, out, "holdout-capped")


def assign_folds(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ratings cut into k contiguous folds in file order."""
    return X.assign_folds(_ratings(spark, folder), "rating_seq", k)


def kfold_split(spark: SparkSession, folder: str, k: int = 5, out: str | None = None) -> DataFrame:
    """k cross-validation sets: each fold tests its own block and trains on the others; written to ``out``."""
    sets = X.kfold_split(X.assign_folds(_ratings(spark, folder), "rating_seq", k), k)
    return write_kfold(sets, out or scratch_path(spark, "kfold"))


def cross_validate_ratings(spark: SparkSession, folder: str, k: int = 5, out: str | None = None) -> DataFrame:
    """How far a rating predictor is from the held-out ratings of each fold, beside the user's mean.

    Text lines, one per fold and one with the mean error, go to ``out``, if given.
    """
    folds = X.assign_folds(_ratings(spark, folder), "rating_seq", k)
    return with_report(rating_model.fold_errors(rating_model.predict_held_out(folds, k)), fold_errors_report, out)


def export_split_files(spark: SparkSession, folder: str, out: str | None = None, k: int = 5) -> DataFrame:
    """Writes the k fold files and both holdouts as sorted tab-separated text into ``out``.

    Returns the written lines as ``(file, line_no, line)``.  A rerun replaces the files; the
    set before is kept under ``out/earlier``.
    """
    numbered = X.split_file_lines(_ratings(spark, folder), k)
    X.write_split_files(numbered, out or scratch_path(spark, "split-files"))
    return numbered


_NUMBERED = """
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating_seq) AS n FROM ratings_log
"""
_COLS = "rating_seq, user_id, item_id, rating, rated_at"
HOLDOUT_FIRST_TEN_SQL = f"""
SELECT {_COLS}, CASE WHEN n BETWEEN 1 AND 10 THEN 'test' ELSE 'train' END AS split FROM ({_NUMBERED})
"""
HOLDOUT_NEXT_TEN_SQL = f"""
SELECT {_COLS}, CASE WHEN n BETWEEN 11 AND 20 THEN 'test' ELSE 'train' END AS split FROM ({_NUMBERED})
"""
HOLDOUT_CAPPED_SQL = f"""
WITH cand AS (SELECT rating_seq, row_number() OVER (ORDER BY rating_seq) AS g FROM ({_NUMBERED}) WHERE n <= 10)
SELECT {_COLS}, CASE WHEN rating_seq IN (SELECT rating_seq FROM cand WHERE g <= 1000) THEN 'test' ELSE 'train' END
  AS split
FROM ratings_log
"""
_FOLDS = f"SELECT {_COLS}, CAST(ntile(5) OVER (ORDER BY rating_seq) AS INTEGER) AS fold FROM ratings_log"
ASSIGN_FOLDS_SQL = _FOLDS
KFOLD_SPLIT_SQL = f"""
SELECT CAST(f.range AS INTEGER) AS fold, CASE WHEN r.fold = f.range THEN 'test' ELSE 'train' END AS split, {_COLS}
FROM ({_FOLDS}) r, range(1, 6) f
"""
_LINE = """
concat_ws(chr(9), CAST(user_id AS VARCHAR), CAST(item_id AS VARCHAR),
          CASE WHEN rating = floor(rating) THEN CAST(CAST(rating AS BIGINT) AS VARCHAR) ELSE printf('%.1f', rating) END,
          CAST(CAST(epoch(rated_at) AS BIGINT) AS VARCHAR))
"""
EXPORT_SPLIT_FILES_SQL = f"""
WITH folds AS ({_FOLDS}),
numbered AS ({_NUMBERED}),
lines AS (
  SELECT 'u' || CAST(f.range AS VARCHAR) || CASE WHEN r.fold = f.range THEN '.test' ELSE '.base' END AS file,
         user_id, item_id, {_LINE} AS line
  FROM folds r, range(1, 6) f
  UNION ALL
  SELECT CASE WHEN n BETWEEN 1 AND 10 THEN 'ua.test' ELSE 'ua.base' END, user_id, item_id, {_LINE} FROM numbered
  UNION ALL
  SELECT CASE WHEN n BETWEEN 11 AND 20 THEN 'ub.test' ELSE 'ub.base' END, user_id, item_id, {_LINE} FROM numbered)
SELECT file, row_number() OVER (PARTITION BY file ORDER BY user_id, item_id, CAST(line AS BLOB)) AS line_no, line
FROM lines
"""
