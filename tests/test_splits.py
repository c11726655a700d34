import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from batchlens.operators import splits as X
from batchlens.operators.ranking import row_number_by
from batchlens.plans import splits as P
from tests.conftest import assert_matches_sql

JOBS = ["holdout_first_ten", "holdout_next_ten", "holdout_capped", "assign_folds", "kfold_split"]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_duckdb_query(spark, sf001, name):
    expected = assert_matches_sql(getattr(P, name)(spark, sf001), getattr(P, name.upper() + "_SQL"), sf001)
    assert expected


def test_export_matches_duckdb_query_and_writes_fourteen_files(spark, sf0001, tmp_path):
    out = str(tmp_path / "splits")
    lines = P.export_split_files(spark, sf0001, out)
    assert_matches_sql(lines, P.EXPORT_SPLIT_FILES_SQL, sf0001)
    names = sorted(f"{name}.{side}" for name in ("u1", "u2", "u3", "u4", "u5", "ua", "ub") for side in ("base", "test"))

    def written(name):
        parts = sorted(p for p in os.listdir(os.path.join(out, name)) if p.startswith("part-"))
        return [line for p in parts for line in open(os.path.join(out, name, p), encoding="utf-8").read().splitlines()]

    ordered = {name: [r.line for r in lines.where(F.col("file") == name).orderBy("line_no").collect()] for name in names}
    assert sorted(n for n in os.listdir(out) if not n.startswith(".")) == names
    assert {name: written(name) for name in names} == ordered
    P.export_split_files(spark, sf0001, out)
    assert sorted(n for n in os.listdir(out) if not n.startswith(".")) == sorted([*names, "earlier"])
    assert {name: written(name) for name in names} == ordered


@pytest.fixture()
def users(spark):
    rows = [(i + 1, u) for i, u in enumerate(["a", "b", "a", "a", "b", "c"])]
    return spark.createDataFrame(rows, "seq long, user string")


def test_holdout_ranks_two_to_three(users):
    split = X.holdout_split(users, "user", "seq", start=2, stop=3)
    assert [r.seq for r in split.where("split = 'test'").orderBy("seq").collect()] == [3, 4, 5]


def test_holdout_cap_takes_candidates_in_file_order(users):
    split = X.holdout_split(users, "user", "seq", start=2, stop=3, max_test=2)
    assert [r.seq for r in split.where("split = 'test'").orderBy("seq").collect()] == [3, 4]


def test_folds_of_seven_rows(spark):
    rows = spark.createDataFrame([(i,) for i in range(1, 8)], "seq long")
    folds = X.assign_folds(rows, "seq", k=3)
    assert [r.fold for r in folds.orderBy("seq").collect()] == [1, 1, 1, 2, 2, 3, 3]
    sets = X.kfold_split(folds, k=3)
    train = {f: n for f, n in sets.where("split = 'train'").groupBy("fold").count().collect()}
    assert train == {1: 4, 2: 5, 3: 5}


def test_fewer_rows_than_folds(spark):
    rows = spark.createDataFrame([(1,), (2,)], "seq long")
    assert [r.fold for r in X.assign_folds(rows, "seq", k=5).orderBy("seq").collect()] == [1, 2]


def test_distributed_row_numbers_equal_window(spark, sf001):
    ratings = P._ratings(spark, sf001)
    ours = row_number_by(ratings, ["rating_seq"], name="rn", num_partitions=5)
    window = ratings.withColumn("rn", F.row_number().over(Window.orderBy("rating_seq")))
    assert ours.exceptAll(window).count() == 0


def test_holdouts_are_disjoint_and_cover_input(spark, sf001):
    first = P.holdout_first_ten(spark, sf001)
    second = P.holdout_next_ten(spark, sf001)
    t1 = first.where("split = 'test'").select("rating_seq")
    t2 = second.where("split = 'test'").select("rating_seq")
    assert t1.intersect(t2).count() == 0
    assert first.count() == P._ratings(spark, sf001).count()


def test_per_user_rank_is_limited_before_the_shuffle(spark, sf001):
    plan = X.holdout_candidates(P._ratings(spark, sf001), "user_id", "rating_seq")._jdf.queryExecution().executedPlan()
    assert "WindowGroupLimit" in plan.toString()


def test_sides_are_written_as_separate_outputs(spark, sf0001, tmp_path):
    out = str(tmp_path / "ua")
    labelled = P.holdout_first_ten(spark, sf0001, out=out)
    assert sorted(d for d in os.listdir(out) if d.startswith("split=")) == ["split=test", "split=train"]
    test_side = spark.read.parquet(os.path.join(out, "split=test"))
    assert test_side.count() == labelled.where("split = 'test'").count()
    folds = str(tmp_path / "folds")
    P.kfold_split(spark, sf0001, out=folds)
    assert sorted(d for d in os.listdir(folds) if d.startswith("fold=")) == [f"fold={i}" for i in range(1, 6)]


def test_ratings_are_sorted_before_they_are_repeated_for_each_file(spark, sf0001, monkeypatch):
    monkeypatch.setattr(X, "ROWS_PER_PART", 50)
    lines = X.split_file_lines(spark.read.parquet(f"{sf0001}/ratings_log.parquet"))
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "Generate explode" in plan and "rangepartitioning" not in plan
    assert_matches_sql(lines, P.EXPORT_SPLIT_FILES_SQL, sf0001)
