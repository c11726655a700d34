"""Parquet tables of a data folder, read by name.

Reads are lazy: Catalyst prunes the columns a job does not use and pushes its
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.session import scratch_path

TABLES = (
    "weather_obs",
    "ratings_log",
    "item_catalogue",
    "friend_profiles",
    "customer_orders",
    "book_lines",
    "hero_links",
    "hero_names",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of ``folder``, stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def kept(df: DataFrame, name: str = "kept") -> DataFrame:
    """``df`` computed once and written to the session's shared checkpoint folder.

    For values that change round by round: unlike a checkpoint, what is read back has a
    measured size and none of the conditions that Spark gathered on the way, whose number can
    double with every round.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
