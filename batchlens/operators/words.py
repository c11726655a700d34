"""Word tokens and their frequencies.

Lines are upper-cased and cut at runs of characters that are neither letters,
numbers nor ``_`` (see :func:`batchlens.functions.word_tokens`).  Counting is a
``groupBy`` with partial aggregation, so frequent words such as the empty token
are combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchlens.functions.text import has_ascii, word_tokens
from batchlens.operators.ranking import order_by_measure, top_k
from batchlens.operators.sketches import approx_top


def tokenize_lines(lines: DataFrame, text: str = "text", keys: tuple[str, ...] = ("book_id", "line_no")) -> DataFrame:
    """``(*keys, pos, word)``: every token of every line with its 0-based position."""
    return lines.select(*keys, F.posexplode(word_tokens(text)).alias("pos", "word"))


def words(lines: DataFrame, text: str = "text") -> DataFrame:
    """``(word)``: one row per token occurrence."""
    return lines.select(F.explode(word_tokens(text)).alias("word"))


def word_counts(lines: DataFrame, text: str = "text") -> DataFrame:
    """``(word, n)`` over all lines, least frequent first; the empty token is a word."""
    return order_by_measure(unordered_counts(lines, text), "n", "word")


def unordered_counts(lines: DataFrame, text: str = "text") -> DataFrame:
    """``(word, n)`` over all lines in no order, for jobs that go on with the counts."""
    return words(lines, text).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_counts_by_key(lines: DataFrame, key: str = "book_id", text: str = "text") -> DataFrame:
    """``(key, word, n)``: token frequencies per book (or any other key)."""
    tokens = lines.select(key, F.explode(word_tokens(text)).alias("word"))
    return tokens.groupBy(key, "word").agg(F.count(F.lit(1)).alias("n"))


def readable_words(counts: DataFrame) -> DataFrame:
    """Keeps words holding at least one ASCII character, unchanged."""
    return counts.where(has_ascii("word"))


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """``(rank, word, n)``: the k most frequent words, ties in code-point order."""
    ranked = top_k(counts, [F.desc("n"), F.asc("word")], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "word", "n").orderBy("rank")


def approx_distinct_words(lines: DataFrame, text: str = "text", rsd: float = 0.01) -> DataFrame:
    """``(approx_distinct)``: HyperLogLog++ estimate of the number of distinct tokens.

    Fixed memory per task whatever the vocabulary; ``rsd`` is the relative
    standard deviation of the estimate.
    """
    return words(lines, text).agg(F.approx_count_distinct("word", rsd).cast("double").alias("approx_distinct"))


def approx_top_words(lines: DataFrame, k: int = 20, eps: float = 0.001, text: str = "text") -> DataFrame:
    """``(word, n)``: about the k most frequent tokens, counts within ``eps`` of the total."""
    return approx_top(words(lines, text), "word", k, eps).select("word", "n")


def distinctive_words(lines: DataFrame, k: int = 10, key: str = "book_id", text: str = "text") -> DataFrame:
    """``(key, rank, word, n, score)``: each book's k words that set it apart from the others.

    ``score`` is the word's count in the book times the log of all books per book
    that has the word, so words found in every book never count.
    """
    books = lines.agg(F.count_distinct(key)).first()[0]
    counts = word_counts_by_key(lines, key, text).where(F.col("word") != "")
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_books")).where(F.col("_books") < books)
    scored = counts.join(spread, "word").withColumn("score", F.col("n") * F.log(F.lit(books) / F.col("_books")))
    order = Window.partitionBy(key).orderBy(F.desc(F.round("score", 6)), F.desc("n"), F.asc("word"))
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(key, F.col("rank").cast("int").alias("rank"), "word", "n", "score")
