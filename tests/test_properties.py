"""Properties checked against brute-force Python versions and invariants of the jobs."""

import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from batchlens.operators import splits as X
from batchlens.operators import summaries as S
from batchlens.operators import words as T
from batchlens.sources.tables import read_table

# Letters with and without accents, a combining accent, Greek, sharp s, digits,
# superscript two, underscore, apostrophe, punctuation, blanks and a CR.
ALPHABET = "abzAZéÉçÑøß" + "́" + "αβΣς" + "09²_" + "'.,;-!? \t\r"


def brute_force_tokens(line):
    """Upper-case, then cut at every maximal run of characters that are not letters, numbers or '_'."""
    text = line.upper()
    tokens, current = [], []
    in_separator = False
    for ch in text:
        keep = unicodedata.category(ch)[0] in "LN" or ch == "_"
        if keep:
            current.append(ch)
            in_separator = False
        elif not in_separator:
            tokens.append("".join(current))
            current = []
            in_separator = True
    tokens.append("".join(current))
    return tokens


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=8))
def test_tokens_equal_brute_force(spark, lines):
    rows = [(1, i, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "book_id long, line_no long, text string")
    got = {}
    for r in T.tokenize_lines(df).collect():
        got.setdefault(r.line_no, []).append((r.pos, r.word))
    for i, line in enumerate(lines):
        assert [w for _, w in sorted(got[i])] == brute_force_tokens(line)


def test_counts_sum_to_the_input(spark, sf001):
    ratings = read_table(spark, sf001, "ratings_log")
    assert S.rating_histogram(ratings).agg(F.sum("n")).first()[0] == ratings.count()
    assert S.item_counts(ratings).agg(F.sum("n")).first()[0] == ratings.count()
    lines = read_table(spark, sf001, "book_lines")
    n_tokens = T.words(lines).count()
    assert T.word_counts(lines).agg(F.sum("n")).first()[0] == n_tokens


def test_results_survive_repartitioning(spark, sf001):
    orders = read_table(spark, sf001, "customer_orders")
    a = S.customer_totals(orders)
    b = S.customer_totals(orders.repartition(13, "amount"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_folds_are_disjoint_and_cover_the_input(spark, sf001):
    ratings = read_table(spark, sf001, "ratings_log")
    folds = X.assign_folds(ratings, "rating_seq", 5)
    sizes = sorted(r["count"] for r in folds.groupBy("fold").count().collect())
    n = ratings.count()
    assert sum(sizes) == n and sizes[-1] - sizes[0] <= 1
    sets = X.kfold_split(folds, 5)
    tests = sets.where("split = 'test'").select("rating_seq")
    assert tests.count() == n and tests.distinct().count() == n


def test_train_plus_test_is_the_input(spark, sf001):
    ratings = read_table(spark, sf001, "ratings_log")
    split = X.holdout_split(ratings, start=11, stop=20)
    assert split.drop("split").exceptAll(ratings).count() == 0
    assert split.count() == ratings.count()
