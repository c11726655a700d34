"""Rating sessions: a user's ratings without a long break between them.

Ratings of one user within the same half day always share a session, so they are first
reduced to one row per half day and item.  What is ordered per user then grows with the
days on which the user was active, not with the number of ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A half day takes up to 13 hours where clocks are set back.
SHORTEST_BREAK_HOURS = 13


def half_days(ratings: DataFrame, user: str = "user_id", item: str = "item_id", at: str = "rated_at") -> DataFrame:
    """``(user_id, half_day, item_id, started_at, ended_at, n)``: ratings per user, half day and item."""
    half_day = 2 * F.unix_date(F.to_date(at)) + (F.hour(at) >= 12).cast("int")
    keys = [F.col(user).alias("user_id"), half_day.alias("half_day"), F.col(item).alias("item_id")]
    return ratings.groupBy(*keys).agg(
        F.min(at).alias("started_at"), F.max(at).alias("ended_at"), F.count(F.lit(1)).alias("n")
    )


def sessions(active: DataFrame, break_hours: int = 24) -> DataFrame:
    """``(user_id, started_at, ended_at, n_ratings, n_items)`` from the rows of :func:`half_days`.

    A new session starts after more than ``break_hours`` without a rating.
    """
    if break_hours < SHORTEST_BREAK_HOURS:
        raise ValueError(f"a break takes at least {SHORTEST_BREAK_HOURS} hours")
    stretches = active.groupBy("user_id", "half_day").agg(F.min("started_at").alias("_from"), F.max("ended_at").alias("_to"))
    by_time = Window.partitionBy("user_id").orderBy("half_day")
    rested = F.col("_from") > F.lag("_to").over(by_time) + F.make_dt_interval(hours=F.lit(break_hours))
    starts = stretches.withColumn("_starts", F.coalesce(rested, F.lit(False)).cast("int"))
    numbered = starts.select("user_id", "half_day", F.sum("_starts").over(by_time).alias("_session"))
    return (
        active.join(numbered, ["user_id", "half_day"])
        .groupBy("user_id", "_session")
        .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
             F.sum("n").alias("n_ratings"), F.count_distinct("item_id").alias("n_items"))
        .drop("_session")
    )
