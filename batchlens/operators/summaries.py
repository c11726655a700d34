"""Keyed summaries of ratings, people and purchases.

Every summary is a ``groupBy`` with partial aggregation, so a hot key (one item
or customer holding a large share of the rows) is combined inside each task
before the shuffle and never lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.functions.numbers import exact_decimal, round_half_even_ratio
from batchlens.operators.names import attach_names
from batchlens.operators.ranking import order_by_key, order_by_measure, row_number_by, running_total, top_k
from batchlens.operators.sketches import approx_top


def rating_histogram(ratings: DataFrame, rating: str = "rating") -> DataFrame:
    """``(rating, n)``: rows per rating value, by ascending value."""
    return order_by_key(ratings.groupBy(rating).agg(F.count(F.lit(1)).alias("n")), rating)


def item_rating_histogram(ratings: DataFrame, item: str = "item_id", rating: str = "rating") -> DataFrame:
    """``(item_id, rating, n)``: rows per item and rating value."""
    return ratings.groupBy(item, rating).agg(F.count(F.lit(1)).alias("n"))


def item_counts(ratings: DataFrame, item: str = "item_id") -> DataFrame:
    """``(item_id, n)``: rating rows per item, whatever their value."""
    return ratings.groupBy(item).agg(F.count(F.lit(1)).alias("n"))


def item_popularity(ratings: DataFrame, catalogue: DataFrame, item: str = "item_id", title: str = "title") -> DataFrame:
    """``(item_id, title, n)``, least rated first; fails on an item missing from the catalogue."""
    counts = item_counts(ratings, item)
    named = attach_names(counts, catalogue.select(item, title), item, title, strict=True, what="item")
    return order_by_measure(named.select(item, title, "n"), "n", item)


def most_rated_items(
    ratings: DataFrame, catalogue: DataFrame, k: int = 10, item: str = "item_id", title: str = "title"
) -> DataFrame:
    """``(rank, item_id, title, n)`` of the k most rated items, ties to the smaller id."""
    ranked = top_k(item_counts(ratings, item), [F.desc("n"), F.asc(item)], k)
    named = attach_names(ranked, catalogue.select(item, title), item, title, strict=True, what="item")
    return named.select(F.col("rank").cast("int").alias("rank"), item, title, "n").orderBy("rank")


def mean_friends_by_age(people: DataFrame, age: str = "age", friends: str = "n_friends") -> DataFrame:
    """``(age, avg_friends)``: exact mean friends per age, rounded half to even.

    Rows without an age are left out; the mean is null for an age whose friend
    counts are all null.
    """
    sums = people.where(F.col(age).isNotNull()).groupBy(age).agg(
        F.sum(friends).alias("_sum"), F.count(friends).alias("_cnt")
    )
    return order_by_key(sums.select(age, round_half_even_ratio("_sum", "_cnt").alias("avg_friends")), age)


def top_ages(means: DataFrame, k: int = 10, offset: int = 0, age: str = "age") -> DataFrame:
    """``(rank, age, avg_friends)``: ranks ``offset+1 .. offset+k`` by mean, descending.

    ``offset=1, k=9`` gives ranks 2 to 10, the slice a "drop the leader" listing
    prints.
    """
    ranked = top_k(means.where(F.col("avg_friends").isNotNull()), [F.desc("avg_friends"), F.asc(age)], k, offset)
    return ranked.select(F.col("rank").cast("int").alias("rank"), age, "avg_friends").orderBy("rank")


def customer_totals(purchases: DataFrame, customer: str = "customer_id", amount: str = "amount") -> DataFrame:
    """``(customer_id, total)`` by ascending total, then id.

    Amounts are summed as exact decimals, so the total does not depend on how
    the rows were partitioned, then rounded to cents with halves to even.
    Customer ids are compared as text: ``07`` and ``7`` differ.
    """
    sums = purchases.groupBy(customer).agg(F.sum(exact_decimal(amount)).alias("_sum"))
    totals = sums.select(customer, F.bround("_sum", 2).cast("double").alias("total"))
    return order_by_measure(totals, "total", customer)


def top_spenders(totals: DataFrame, k: int = 10, customer: str = "customer_id") -> DataFrame:
    """``(rank, customer_id, total)`` of the k largest totals, ties by id."""
    ranked = top_k(totals.where(F.col("total").isNotNull()), [F.desc("total"), F.asc(customer)], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), customer, "total").orderBy("rank")


def revenue_concentration(purchases: DataFrame, customer: str = "customer_id", amount: str = "amount") -> DataFrame:
    """``(rank, customer_id, total, share, running_share)``: each customer's share of the revenue.

    Rank 1 spent most; ties go by id.  ``running_share`` is the share of all customers up to
    the rank.  Totals are exact, rounded to cents; customers without any amount are left
    out.  Both shares are null if the revenue is 0.
    """
    sums = purchases.groupBy(customer).agg(F.bround(F.sum(exact_decimal(amount)), 2).alias("_total"))
    spent = sums.where(F.col("_total").isNotNull()).withColumn("_down", -F.col("_total"))
    ranked = row_number_by(spent, ["_down", customer], name="rank")
    revenue = float(ranked.agg(F.sum("_total")).first()[0] or 0)
    whole = F.lit(revenue or None).cast("double")
    added = running_total(ranked, "rank", "_total", "_running")
    total, running = F.col("_total").cast("double"), F.col("_running").cast("double")
    return added.select("rank", customer, total.alias("total"), (total / whole).alias("share"), (running / whole).alias("running_share"))


def approx_most_rated_items(ratings: DataFrame, k: int = 10, eps: float = 0.001, item: str = "item_id") -> DataFrame:
    """``(rank, item_id, n)``: about the k most rated items from one fixed-memory pass.

    Each estimate is within ``eps`` of the row count; see
    :func:`batchlens.operators.sketches.approx_top`.
    """
    return approx_top(ratings.select(item), item, k, eps).select("rank", item, "n").orderBy("rank")


def mean_rating_by_item(
    ratings: DataFrame, catalogue: DataFrame, item: str = "item_id", rating: str = "rating", title: str = "title"
) -> DataFrame:
    """``(item_id, title, n, mean_rating)``: rating rows and their mean per item, most rated first.

    Titles are looked up strictly, as for item popularity.
    """
    stats = ratings.groupBy(item).agg(F.count(F.lit(1)).alias("n"), F.avg(rating).alias("mean_rating"))
    named = attach_names(stats, catalogue.select(item, title), item, title, strict=True, what="item")
    return named.select(item, title, "n", "mean_rating").orderBy(F.desc("n"), item)


def user_activity(ratings: DataFrame, user: str = "user_id", at: str = "rated_at") -> DataFrame:
    """``(user_id, n, n_items, first_rated_at, last_rated_at)``: how much and when each user rated.

    ``n`` counts rows, repeats included, which is what the per-user holdouts
    number; ``n_items`` counts distinct items.
    """
    return ratings.groupBy(user).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("item_id").alias("n_items"),
        F.min(at).alias("first_rated_at"),
        F.max(at).alias("last_rated_at"),
    )
