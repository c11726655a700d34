"""Streaming jobs: each table is read as a stream of its files, the running
summary is upserted into an output table per micro-batch, and the job returns
the output table's current content once everything available has arrived.

``out`` is the folder for the output table and the checkpoint; reusing it
resumes from the saved progress.  By default a new folder under the session's
checkpoint folder is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.session import scratch_path
from batchlens.sources.tables import read_table
from batchlens.streaming import running as R
from batchlens.streaming.sessions import run_sessions
from batchlens.streaming.upsert import UpsertTable


def _run(spark: SparkSession, running: DataFrame, keys: tuple[str, ...], out: str | None, name: str,
         per_batch=None) -> DataFrame:
    base = out or scratch_path(spark, name)
    table = UpsertTable(f"{base}/table", keys)
    R.run_upserts(running, table, f"{base}/checkpoint", per_batch)
    changes = spark.createDataFrame([], running.schema)
    return table.current(spark, (per_batch(changes) if per_batch else changes).schema)


def customer_totals_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Running spend per customer over arriving order lines."""
    orders = R.file_stream(spark, folder, "customer_orders.parquet")
    return _run(spark, R.running_customer_totals(orders), ("customer_id",), out, "customer-totals-stream")


def word_counts_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Running token frequencies over arriving book lines."""
    lines = R.file_stream(spark, folder, "book_lines.parquet")
    return _run(spark, R.running_word_counts(lines), ("word",), out, "word-counts-stream")


def rating_histogram_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Running rating histogram over arriving ratings."""
    ratings = R.file_stream(spark, folder, "ratings_log.parquet")
    return _run(spark, R.running_rating_histogram(ratings), ("rating",), out, "rating-histogram-stream")


def item_popularity_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Running ratings per item with titles; fails on an item missing from the catalogue."""
    ratings = R.file_stream(spark, folder, "ratings_log.parquet")
    naming = R.title_changes(read_table(spark, folder, "item_catalogue"))
    return _run(spark, R.running_item_counts(ratings), ("item_id",), out, "item-popularity-stream", naming)


def station_extremes_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Running per-station extremes over arriving readings, late ones included."""
    obs = R.file_stream(spark, folder, "weather_obs.parquet")
    return _run(spark, R.running_station_extremes(obs), ("station_id",), out, "station-extremes-stream")


def rating_sessions_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each user's rating sessions, kept right while ratings arrive in any order."""
    ratings = R.file_stream(spark, folder, "ratings_log.parquet")
    return run_sessions(ratings, out or scratch_path(spark, "rating-sessions-stream"))
