import math
import re

from batchlens.operators.search import best_books, word_index
from batchlens.plans import words as P
from tests.conftest import assert_matches_sql


def _plain_scores(books, title):
    """The scores of all books that share a word with the title."""
    cut = {b: [w for w in re.split(r"\W+", t.upper()) if w] for b, t in books.items()}
    mean = sum(map(len, cut.values())) / len(cut)
    scores = {}
    for word in {w for w in re.split(r"\W+", title.upper()) if w}:
        having = [b for b in cut if word in cut[b]]
        for b in having:
            n = cut[b].count(word)
            rarity = math.log(1 + (len(cut) - len(having) + 0.5) / (len(having) + 0.5))
            scores[b] = scores.get(b, 0) + rarity * 2.2 * n / (n + 1.2 * (0.25 + 0.75 * len(cut[b]) / mean))
    return scores


def test_titles_find_their_books(spark, sf001):
    assert assert_matches_sql(P.books_for_titles(spark, sf001), P.BOOKS_FOR_TITLES_SQL, sf001)


def test_scores_equal_plain_python(spark, monkeypatch):
    monkeypatch.setattr("batchlens.operators.search.BOOKS_PER_SHARD", 2)  # several shards
    # made-up books and titles for the test
    books = {1: "The sea, the sea", 2: "the hill", 3: "Sea of hills", 4: "...", 5: "The sea, the sea"}
    titles = {7: "The SEA the sea", 8: "Hill?", 9: "unknown", 10: "", 11: None}
    lines = spark.createDataFrame([(b, i, part) for b, t in books.items() for i, part in enumerate(t.split(" "))],
                                  "book_id long, line_no long, text string")
    found = best_books(word_index(lines), spark.createDataFrame(list(titles.items()), "item_id long, title string"), k=3)
    got = {(r.item_id, r["rank"]): (r.book_id, round(r.score, 9)) for r in found.collect()}
    expected = {}
    for item, title in titles.items():
        ranked = sorted(_plain_scores(books, title or "").items(), key=lambda x: (-round(x[1], 6), x[0]))[:3]
        expected |= {(item, i + 1): (b, round(s, 9)) for i, (b, s) in enumerate(ranked)}
    assert got == expected and {i for i, _ in got} == {7, 8}


def test_saved_index_answers_without_the_books(spark, sf0001, tmp_path):
    P.save_book_index(spark, sf0001, str(tmp_path / "index"))
    found = P.books_for_titles_from_index(spark, sf0001, str(tmp_path / "index"))
    assert not any("book_lines" in f for f in found.inputFiles())
    assert found.count() == P.books_for_titles(spark, sf0001).count() > 0


def test_no_books_match_nothing(spark):
    lines = spark.createDataFrame([], "book_id long, line_no long, text string")
    titles = spark.createDataFrame([(1, "Any")], "item_id long, title string")
    assert best_books(word_index(lines), titles).count() == 0
