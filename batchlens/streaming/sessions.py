"""Rating sessions kept right while ratings arrive in any order.

A late rating can extend a session or join two.  So the stream keeps the ratings of every
half day, counted per item, and after each batch finds the sessions of the users in it anew.
The output table has one row per user with all the user's sessions: replacing it also
removes the sessions that were joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.operators.sessions import half_days, sessions
from batchlens.streaming.running import run_batches
from batchlens.streaming.upsert import UpsertTable


def _per_user(found: DataFrame) -> DataFrame:
    session = F.struct("started_at", "ended_at", "n_ratings", "n_items")
    return found.groupBy("user_id").agg(F.sort_array(F.collect_list(session)).alias("sessions"))


def run_sessions(ratings: DataFrame, out: str, break_hours: int = 24) -> DataFrame:
    """Brings the session table in ``out`` up to date with the stream ``ratings`` and returns its sessions.

    ``out`` also holds the progress: a later call goes on where this one stopped.
    """
    spark, active = ratings.sparkSession, half_days(ratings)
    days = UpsertTable(f"{out}/half-days", ("user_id", "half_day", "item_id"))
    table = UpsertTable(f"{out}/sessions", ("user_id",))

    def write(changes: DataFrame, batch_id: int) -> None:
        days.write_batch(changes, batch_id)
        users = days.batch(changes.sparkSession, batch_id, changes.schema).select("user_id").distinct()
        known = days.current(changes.sparkSession, changes.schema).join(users, "user_id", "left_semi")
        table.write_batch(_per_user(sessions(known, break_hours)), batch_id)

    run_batches(active, f"{out}/checkpoint", write)
    return current_sessions(spark, out, active)


def current_sessions(spark: SparkSession, out: str, active: DataFrame) -> DataFrame:
    """The sessions in the table in ``out``, which was kept for half days like ``active``."""
    none = spark.createDataFrame([], active.schema)
    return UpsertTable(f"{out}/sessions", ("user_id",)).current(spark, _per_user(sessions(none)).schema).select("user_id", F.inline("sessions"))
