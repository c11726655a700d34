"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from batchlens.session import scratch_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written as Parquet to the shared folder and read back.

    Later steps then read the written copy, which outlives a lost executor, and
    prune its columns.  The files stay in the checkpoint folder.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
