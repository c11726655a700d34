import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from batchlens.operators import summaries as S


def test_histogram_lists_values_in_order(spark):
    ratings = spark.createDataFrame([(5.0,), (3.0,), (5.0,), (1.0,)], "rating double")
    assert [tuple(r) for r in S.rating_histogram(ratings).collect()] == [(1.0, 1), (3.0, 1), (5.0, 2)]


def test_mean_rounds_half_to_even(spark):
    people = spark.createDataFrame(
        [(20, 2), (20, 3), (21, 3), (21, 4), (22, None), (None, 7), (23, 5)], "age long, n_friends long"
    )
    got = [tuple(r) for r in S.mean_friends_by_age(people).collect()]
    assert got == [(20, 2), (21, 4), (22, None), (23, 5)]


def test_top_ages_default_and_leader_dropped(spark):
    means = spark.createDataFrame([(a, a) for a in range(1, 13)], "age long, avg_friends long")
    top = [r.age for r in S.top_ages(means).collect()]
    assert top == list(range(12, 2, -1))
    slice_ = S.top_ages(means, k=9, offset=1).collect()
    assert [r.age for r in slice_] == list(range(11, 2, -1))
    assert [r.rank for r in slice_] == list(range(2, 11))


def test_customer_ids_stay_text_and_sums_are_exact(spark):
    # made-up order lines for the test
    orders = spark.createDataFrame(
        [("7", 0.10), ("7", 0.20), ("07", 5.00), ("9", None), ("8", 2.675), ("8", -1.0)],
        "customer_id string, amount double",
    )
    got = [tuple(r) for r in S.customer_totals(orders).collect()]
    # 0.1 + 0.2 is 0.30000000000000004 as doubles; the exact sum is 0.30
    assert got == [("9", None), ("7", 0.3), ("8", 1.68), ("07", 5.0)]


def test_popularity_fails_on_item_missing_from_catalogue(spark):
    ratings = spark.createDataFrame([Row(item_id=1), Row(item_id=2)])
    # made-up catalogue for the test
    catalogue = spark.createDataFrame([Row(item_id=1, title="Only one")])
    with pytest.raises(Exception, match="no name for item 2"):
        S.item_popularity(ratings, catalogue).collect()


def test_every_job_states_its_purpose():
    from batchlens.__main__ import jobs

    missing = [name for name, fn in jobs().items() if not (fn.__doc__ or "").strip()]
    assert not missing


def test_approximate_top_of_few_or_no_rows(spark):
    rows = spark.range(0, 3000, 1, 40).selectExpr("IF(id % 3 = 0, 7, id) AS item_id")
    top = S.approx_most_rated_items(rows, k=1)
    assert [(r.rank, r.item_id) for r in top.collect()] == [(1, 7)]
    assert S.approx_most_rated_items(rows.where("item_id < 0")).collect() == []
    assert S.approx_most_rated_items(rows.selectExpr("IF(item_id < 0, item_id, NULL) AS item_id")).count() <= 1


def test_revenue_of_nothing_has_no_shares(spark):
    # made-up orders: a purchase and its refund, and a customer without an amount
    orders = spark.createDataFrame([("a", 5.0), ("b", -5.0), ("c", None)], "customer_id string, amount double")
    found = S.revenue_concentration(orders).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(1, "a", 5.0, None, None), (2, "b", -5.0, None, None)]
    assert S.revenue_concentration(orders.limit(0)).count() == 0


def test_running_total_over_many_blocks(spark):
    from batchlens.operators.ranking import running_total

    rows = spark.range(1, 101).withColumnRenamed("id", "n").withColumn("v", F.col("n") * 2)
    assert all(r.s == r.n * (r.n + 1) for r in running_total(rows, "n", "v", "s", block_rows=7).collect())
