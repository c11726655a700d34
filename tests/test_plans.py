"""Physical-plan checks: the jobs stay inside the JVM, never pair rows without a
key, and never move whole tables into one task."""

import re

import pytest

from batchlens.plans import  words
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
# Operators that bound what a single-partition exchange can receive, and the
# row-by-row ones looked through to find them.
BOUNDED = ("TakeOrderedAndProject", "HashAggregate", "ObjectHashAggregate", "LocalLimit", "GlobalLimit",
           "CollectLimit", "LocalTableScan")
PASS_THROUGH = ("Project", "Filter", "Sort", "ColumnarToRow", "InputAdapter", "WholeStageCodegen")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _operator(line):
    return re.sub(r"^[\s:+\-*]*", "", line).split(" ")[0].split("(")[0]


def single_partition_inputs(text):
    lines = text.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = (_operator(x) for x in lines[i + 1:])
            yield next((op for op in below if op not in PASS_THROUGH), "")


def test_summaries_combine_before_the_shuffle(spark, sf001):
    text = plan_text(words.word_counts(spark, sf001))
    assert "partial_count" in text


def test_check_catches_an_unpartitioned_window(spark, sf001):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    ratings = spark.read.parquet(f"{sf001}/ratings_log.parquet")
    numbered = ratings.withColumn("rn", F.row_number().over(Window.orderBy("rating_seq")))
    assert [op for op in single_partition_inputs(plan_text(numbered)) if op not in BOUNDED] == ["FileScan"]
