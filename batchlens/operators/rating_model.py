"""A rating predictor and its cross-validation.

A rating is predicted as the mean rating plus what is usual for the item plus what is
usual for the user.  Both effects are shrunk towards 0 where there are few ratings, so
an unseen user or item has none.

The models of all folds are trained together: every sum over ratings is kept once per
fold, without that fold's own rows.  The ratings are read as they are, not once per fold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ratings at the mean that every item and every user starts with.
ITEM_PRIOR = 5.0
USER_PRIOR = 5.0
# How often item and user effects are fitted in turn.
SWEEPS = 2


def _without(fold: int, value: Column) -> Column:
    """Sum over the rows outside ``fold``."""
    return F.sum(F.when(F.col("fold") != fold, value))


def _effects(rows: DataFrame, key: str, other: str | None, means: list[float | None], prior: float, name: str) -> DataFrame:
    """``(key, name)``: per fold, the shrunk mean of what the mean and the ``other`` effect leave open."""
    folds = range(1, len(means) + 1)

    def left(fold: int) -> Column:
        left = F.col("rating") - F.lit(means[fold - 1])
        return left - F.coalesce(F.col(other)[fold - 1], F.lit(0.0)) if other else left

    sums = rows.groupBy(key).agg(
        *[_without(f, left(f)).alias(f"_s{f}") for f in folds], *[_without(f, F.lit(1)).alias(f"_n{f}") for f in folds]
    )
    each = [F.coalesce(F.col(f"_s{f}") / (F.col(f"_n{f}") + F.lit(prior)), F.lit(0.0)) for f in folds]
    return sums.select(key, F.array(*each).alias(name))


def predict_held_out(
    folds: DataFrame,
    k: int = 5,
    user: str = "user_id",
    item: str = "item_id",
    rating: str = "rating",
    item_prior: float = ITEM_PRIOR,
    user_prior: float = USER_PRIOR,
    sweeps: int = SWEEPS,
) -> DataFrame:
    """``(fold, rating, predicted, baseline)`` per row of ``folds``, each predicted without its own fold.

    ``folds`` are ratings with a ``fold`` from 1 to ``k``.  ``baseline`` is the user's mean
    rating outside the fold, or everyone's if the user has none.  Rows with a null
    rating are left out; where there are no other folds to learn from, both are null.
    """
    rows = folds.select(user, item, F.col(rating).cast("double").alias("rating"), F.col("fold").cast("int").alias("fold")).where("rating is not null")
    totals = rows.groupBy("fold").agg(F.sum("rating").alias("s"), F.count(F.lit(1)).alias("n")).collect()
    means: list[float | None] = []
    for fold in range(1, k + 1):
        n = sum(t["n"] for t in totals if t["fold"] != fold)
        means.append(sum(t["s"] for t in totals if t["fold"] != fold) / n if n else None)
    items = _effects(rows, item, None, means, item_prior, "_item")
    for sweep in range(sweeps):
        if sweep:
            items = _effects(rows.join(users, user), item, "_user", means, item_prior, "_item")
        users = _effects(rows.join(items, item), user, "_item", means, user_prior, "_user")
    own = rows.groupBy(user).agg(F.array(*[_without(f, F.col("rating")) / _without(f, F.lit(1)) for f in range(1, k + 1)]).alias("_own"))
    at = F.col("fold") - 1
    mean = F.array(*[F.lit(m).cast("double") for m in means])[at]
    joined = rows.join(items, item).join(users.join(own, user), user)
    return joined.select("fold", "rating", (mean + F.col("_item")[at] + F.col("_user")[at]).alias("predicted"), F.coalesce(F.col("_own")[at], mean).alias("baseline"))


def fold_errors(predictions: DataFrame) -> DataFrame:
    """``(fold, n_test, model_rmse, baseline_rmse)``: root mean squared errors per fold."""

    def rmse(predicted: str) -> Column:
        return F.sqrt(F.avg((F.col(predicted) - F.col("rating")) ** 2))

    return predictions.groupBy("fold").agg(F.count(F.lit(1)).alias("n_test"), rmse("predicted").alias("model_rmse"), rmse("baseline").alias("baseline_rmse"))
