"""Recommendations and the rating predictor against plain-Python versions."""

import math
import random
from collections import defaultdict

import pytest

from batchlens.operators import rating_model
from batchlens.operators.splits import assign_folds
from batchlens.plans import splits

PAIRS = [(1, 2, 0.98), (1, 3, 0.99), (2, 4, 1.0), (5, 6, 0.975)]


def made_up_ratings(n, users=6, items=7, seed=1):
    """Made-up ratings for the tests, some of one user and item repeated."""
    rng = random.Random(seed)
    return [(i, rng.randrange(users), rng.randrange(1, items + 1), rng.choice([0.5, 2.0, 3.5, 5.0])) for i in range(n)]


def python_predictions(rows, k, prior, sweeps):
    """Per fold: mean, item and user effects fitted in turn on the other folds' rows."""
    out = []
    for fold in range(1, k + 1):
        train = [r for r in rows if r[4] != fold]
        mean = sum(r[3] for r in train) / len(train)

        def effects(by, other, effect):
            sums = defaultdict(lambda: [0.0, 0])
            for r in train:
                sums[r[by]][0] += r[3] - mean - effect.get(r[other], 0.0)
                sums[r[by]][1] += 1
            return {key: s / (n + prior) for key, (s, n) in sums.items()}

        users = {}
        for _ in range(sweeps):
            items = effects(2, 1, users)
            users = effects(1, 2, items)
        own = defaultdict(list)
        for r in train:
            own[r[1]].append(r[3])
        for r in rows:
            if r[4] == fold:
                baseline = sum(own[r[1]]) / len(own[r[1]]) if own[r[1]] else mean
                out.append((fold, r[3], round(mean + items.get(r[2], 0.0) + users.get(r[1], 0.0), 9), round(baseline, 9)))
    return sorted(out)


def test_predictions_and_errors_equal_python(spark):
    ratings = spark.createDataFrame([*made_up_ratings(40), (40, 99, 98, 1.0)], "rating_seq long, user_id long, item_id long, rating double")
    folds = assign_folds(ratings, k=4)
    expected = python_predictions([tuple(r) for r in folds.collect()], 4, prior=2.0, sweeps=2)
    predicted = rating_model.predict_held_out(folds, 4, item_prior=2.0, user_prior=2.0, sweeps=2)
    assert sorted((r.fold, r.rating, round(r.predicted, 9), round(r.baseline, 9)) for r in predicted.collect()) == expected
    for row in rating_model.fold_errors(predicted).collect():
        own = [r for r in expected if r[0] == row.fold]
        assert row.n_test == len(own)
        assert row.model_rmse == pytest.approx(math.sqrt(sum((r[2] - r[1]) ** 2 for r in own) / len(own)))


def test_predictor_beats_the_users_mean_in_every_fold(spark, sf001, tmp_path):
    rows = splits.cross_validate_ratings(spark, sf001, out=str(tmp_path / "report")).collect()
    assert sorted(r.fold for r in rows) == [1, 2, 3, 4, 5]
    assert all(r.model_rmse < r.baseline_rmse for r in rows)
    lines = [line for part in sorted((tmp_path / "report").glob("part-*")) for line in part.read_text().splitlines()]
    assert [line.split(":")[0] for line in lines] == ["fold 1", "fold 2", "fold 3", "fold 4", "fold 5", "mean"]
