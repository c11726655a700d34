import pytest

from batchlens.operators import words as T
from batchlens.plans import words as P
from tests.conftest import assert_matches_sql, duck

JOBS = ["tokenize_lines", "word_counts", "readable_words", "top_words", "word_counts_by_book"]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_duckdb_query(spark, sf001, name):
    expected = assert_matches_sql(getattr(P, name)(spark, sf001), getattr(P, name.upper() + "_SQL"), sf001)
    assert expected


@pytest.fixture()
def small_lines(spark):
    rows = [(1, 1, "Don't stop."), (1, 2, ""), (1, 3, "Straße café é"), (2, 1, "cafe\u0301 x²\r")]
    return spark.createDataFrame(rows, "book_id long, line_no long, text string")


def test_tokens_keep_empty_pieces(spark, small_lines):
    got = [(r.line_no, r.pos, r.word) for r in T.tokenize_lines(small_lines).where("book_id = 1").collect()]
    assert got == [
        (1, 0, "DON"), (1, 1, "T"), (1, 2, "STOP"), (1, 3, ""),
        (2, 0, ""),
        (3, 0, "STRASSE"), (3, 1, "CAFÉ"), (3, 2, "É"),
    ]


def test_combining_marks_and_cr_separate(spark, small_lines):
    got = [r.word for r in T.tokenize_lines(small_lines).where("book_id = 2").orderBy("pos").collect()]
    assert got == ["CAFE", "X²", ""]


def test_readable_words_drop_non_ascii_and_empty(spark, small_lines):
    counts = dict(T.word_counts(small_lines).collect())
    readable = dict(T.readable_words(T.word_counts(small_lines)).collect())
    assert counts[""] == 3
    assert "É" in counts and "É" not in readable and "" not in readable
    assert readable["CAFÉ"] == 1


def test_counts_per_book_sum_to_overall(spark, sf001):
    lines = P._lines(spark, sf001)
    per_book = T.word_counts_by_key(lines).groupBy("word").sum("n")
    overall = T.word_counts(lines)
    assert per_book.exceptAll(overall).count() == 0 and overall.exceptAll(per_book).count() == 0


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = duck(sf001).execute(f"SELECT count(DISTINCT word) FROM ({P._TOKENS})").fetchone()[0]
    estimate = P.approx_distinct_words(spark, sf001).first()["approx_distinct"]
    assert abs(estimate - exact) <= 0.05 * exact


def test_approx_top_words_within_error_bound(spark, sf001):
    eps, k = 0.001, 20
    counts = duck(sf001).execute(f"SELECT word, count(*) FROM ({P._TOKENS}) GROUP BY word").fetchall()
    exact = dict(counts)
    total = sum(exact.values())
    kth = sorted(exact.values(), reverse=True)[k - 1]
    got = {r.word: r.n for r in P.approx_top_words(spark, sf001, k, eps).collect()}
    assert len(got) <= k
    for word, n in got.items():
        assert abs(n - exact[word]) <= eps * total
        assert exact[word] >= kth - 2 * eps * total
    for word, c in exact.items():
        if c > kth + 2 * eps * total:
            assert word in got


def test_readable_words_are_not_sorted(spark, sf001):
    assert "rangepartitioning" not in P.readable_words(spark, sf001)._jdf.queryExecution().executedPlan().toString()
