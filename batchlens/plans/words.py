"""Word-frequency jobs over the ``book_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.operators import words as T
from batchlens.operators.search import best_books, word_index
from batchlens.plans.similarity import save_sorted
from batchlens.session import scratch_path
from batchlens.sources.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "book_lines")


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every token of every book line, with its position in the line."""
    return T.tokenize_lines(_lines(spark, folder))


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of every token, least frequent first."""
    return T.word_counts(_lines(spark, folder))


def readable_words(spark: SparkSession, folder: str) -> DataFrame:
    """Token frequencies of tokens holding at least one ASCII character."""
    return T.readable_words(T.unordered_counts(_lines(spark, folder)))


def top_words(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k most frequent tokens."""
    return T.top_words(T.word_counts(_lines(spark, folder)), k)


def word_counts_by_book(spark: SparkSession, folder: str) -> DataFrame:
    """Token frequencies per book."""
    return T.word_counts_by_key(_lines(spark, folder), "book_id")


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct tokens, in fixed memory."""
    return T.approx_distinct_words(_lines(spark, folder))


def approx_top_words(spark: SparkSession, folder: str, k: int = 20, eps: float = 0.001) -> DataFrame:
    """About the k most frequent tokens, in one fixed-memory pass."""
    return T.approx_top_words(_lines(spark, folder), k, eps)


# DuckDB upper-cases 'ß' to 'ẞ' where full case mapping gives 'SS'; the SQL maps it first.
_TOKENS = r"""
SELECT book_id, line_no, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS pos, unnest(parts) AS word
FROM (SELECT book_id, line_no,
             string_split_regex(upper(replace(text, 'ß', 'ss')), '[^\p{L}\p{N}_]+') AS parts
      FROM book_lines)
"""
TOKENIZE_LINES_SQL = _TOKENS
WORD_COUNTS_SQL = f"SELECT word, CAST(count(*) AS BIGINT) AS n FROM ({_TOKENS}) GROUP BY word ORDER BY n, word"
READABLE_WORDS_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS n FROM ({_TOKENS})
WHERE regexp_matches(word, '[\\x00-\\x7F]') GROUP BY word
"""
TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM (SELECT word, CAST(count(*) AS BIGINT) AS n FROM ({_TOKENS}) GROUP BY word)
ORDER BY n DESC, word LIMIT 20
"""
WORD_COUNTS_BY_BOOK_SQL = f"SELECT book_id, word, CAST(count(*) AS BIGINT) AS n FROM ({_TOKENS}) GROUP BY book_id, word"


def distinctive_words_by_book(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k words that set each book apart from the others."""
    return T.distinctive_words(_lines(spark, folder), k)


DISTINCTIVE_WORDS_BY_BOOK_SQL = f"""
WITH counts AS (SELECT * FROM ({WORD_COUNTS_BY_BOOK_SQL}) WHERE word <> ''),
spread AS (SELECT word, count(*) AS b FROM counts GROUP BY word),
scored AS (
  SELECT book_id, word, n, n * ln((SELECT count(DISTINCT book_id) FROM book_lines)::DOUBLE / b) AS score
  FROM counts JOIN spread USING (word)),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY book_id ORDER BY round(score, 6) DESC, n DESC, word) AS INTEGER) AS rank
  FROM scored WHERE score > 0)
SELECT book_id, rank, word, n, score FROM ranked WHERE rank <= 10
"""


def save_book_index(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Saves the words of all books as a search index in the new folder ``out``."""
    return save_sorted(word_index(_lines(spark, folder)), out, "word", "book_id")


def books_for_titles_from_index(spark: SparkSession, folder: str, index: str, k: int = 10) -> DataFrame:
    """The k books that match each catalogue title best, by the index saved at ``index``; reads no books."""
    return best_books(spark.read.parquet(index), read_table(spark, folder, "item_catalogue"), k)


def books_for_titles(spark: SparkSession, folder: str, k: int = 10, out: str | None = None) -> DataFrame:
    """Saves the search index in ``out``, then finds the k books that match each catalogue title best in it."""
    index = out or scratch_path(spark, "book-index")
    save_book_index(spark, folder, index)
    return books_for_titles_from_index(spark, folder, index, k)


BOOKS_FOR_TITLES_SQL = rf"""
WITH counts AS (SELECT book_id, word, count(*) AS n FROM ({_TOKENS}) WHERE word <> '' GROUP BY ALL),
books AS (
  SELECT book_id, coalesce(sum(n), 0)::DOUBLE AS length
  FROM (SELECT DISTINCT book_id FROM book_lines) LEFT JOIN counts USING (book_id) GROUP BY book_id),
spread AS (SELECT word, count(*) AS b FROM counts GROUP BY word),
asked AS (
  SELECT DISTINCT item_id, title, word
  FROM (SELECT item_id, title,
               unnest(string_split_regex(upper(replace(title, 'ß', 'ss')), '[^\p{{L}}\p{{N}}_]+')) AS word
        FROM item_catalogue)),
scored AS (
  SELECT item_id, title, book_id,
         sum(ln(1 + ((SELECT count(*) FROM books) - b + 0.5) / (b + 0.5)) * 2.2 * n
             / (n + 1.2 * (0.25 + 0.75 * length / (SELECT avg(length) FROM books)))) AS score
  FROM asked JOIN counts USING (word) JOIN spread USING (word) JOIN books USING (book_id)
  GROUP BY item_id, title, book_id),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY item_id ORDER BY round(score, 6) DESC, book_id) AS INTEGER) AS rank
  FROM scored)
SELECT item_id, rank, title, book_id, score FROM ranked WHERE rank <= 10
"""
