from pyspark.sql import functions as F

from batchlens.operators import reports as R
from batchlens.sources.writers import write_lines


def lines(df):
    return [r.value for r in df.collect()]


def test_reports_are_ordered_and_rounded(spark):
    # made-up customers, ages and stations for the test
    totals = spark.createDataFrame([("7", 0.3), ("07", 5.0), ("9", None), ("8", 1234.5)], "customer_id string, total double")
    listed = R.customer_totals_report(totals).orderBy("position").collect()
    assert [r.line for r in listed] == [
        "customer 7: 0.30", "customer 07: 5.00", "customer 8: 1234.50", "customer 9: no amount"]
    assert [r.position for r in listed] == [1, 2, 3, 4]
    means = spark.createDataFrame([(21, 4), (20, 2)], "age long, avg_friends long")
    assert lines(R.mean_friends_report(means)) == ["age 20: 2 friends on average", "age 21: 4 friends on average"]
    hist = spark.createDataFrame([(5.0, 2), (1.0, 1)], "rating double, n long")
    assert lines(R.rating_histogram_report(hist)) == ["1.0: 1 ratings", "5.0: 2 ratings"]


def test_search_reports(spark):
    miss = spark.createDataFrame([(None, 0)], "degrees int, hits bigint")
    hit = spark.createDataFrame([(4, 2)], "degrees int, hits bigint")
    assert lines(R.separation_report(miss)) == ["not reached within 10 rounds"]
    assert lines(R.separation_report(hit)) == ["reached after 4 rounds by 2 edges"]
    progress = spark.createDataFrame([(2, 9), (1, 10)], "round int, records bigint")
    assert lines(R.progress_report(progress)) == ["round 1: 10 records", "round 2: 9 records"]


def test_written_report_keeps_its_order(spark, tmp_path):
    counts = spark.range(0, 3000).select(F.concat(F.lit("W"), F.col("id").cast("string")).alias("word"),
                                         (F.col("id") % 97).alias("n"))
    report = R.word_counts_report(counts)
    write_lines(report, str(tmp_path / "r"))
    parts = sorted((tmp_path / "r").glob("part-*"))
    written = [line for p in parts for line in p.read_text().splitlines()]
    assert written == lines(report)


def test_similar_items_report_lists_best_first(spark):
    # made-up titles for the test
    rows = spark.createDataFrame([(2, "Two", 0.98, 60), (3, "Three", 0.99, 55)],
                                 "item_id long, title string, score double, support long")
    got = [tuple(r) for r in R.similar_items_report(1, "One (1990)", rows).collect()]
    assert got == [
        (1, 1, "One (1990)", None, None, "Items like One (1990)"),
        (2, 3, "Three", 0.99, 55, "Three: similarity 0.99 over 55 shared ratings"),
        (3, 2, "Two", 0.98, 60, "Two: similarity 0.98 over 60 shared ratings"),
    ]
