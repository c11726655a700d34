"""Full-text search by a saved word index.

The index holds one row per word and book with the weight (BM25) that the word gives the
book, so a search only adds up weights and never reads the books.  Frequent words stand in
most books, so titles and books meet far more often than there are rows of either: a task
adds up the weights of some titles in one shard of the books and returns only the best.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchlens.functions.text import word_tokens
from batchlens.operators.matching import match
from batchlens.operators.words import word_counts_by_key

BOOKS_PER_SHARD = 10_000

# How soon further occurrences of a word stop counting, and how much a book's length matters.
SATURATION = 1.2
LENGTH_SHARE = 0.75


def _words(text: Column | str) -> Column:
    return F.array_remove(word_tokens(text), "")


def word_index(lines: DataFrame, book: str = "book_id", text: str = "text") -> DataFrame:
    """``(word, shard, book, n, weight)`` for every word of every book.

    A word weighs more in a book the more often it occurs there, the fewer books have it
    and the shorter the book is.  Books without words have no rows, but count as books.
    """
    lengths = lines.groupBy(book).agg(F.coalesce(F.sum(F.size(_words(text))), F.lit(0)).alias("_length"))
    books, mean = lengths.agg(F.count(F.lit(1)), F.avg("_length")).first()
    counts = word_counts_by_key(lines, book, text).where(F.col("word") != "")
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_books"))
    rarity = F.log(1 + (F.lit(books) - F.col("_books") + 0.5) / (F.col("_books") + 0.5))
    length = 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("_length") / F.lit(mean)
    weight = rarity * (SATURATION + 1) * F.col("n") / (F.col("n") + SATURATION * length)
    shard = F.pmod(F.xxhash64(book), F.lit(1 + books // BOOKS_PER_SHARD)).cast("int")
    return counts.join(spread, "word").join(lengths, book).select("word", shard.alias("shard"), book, "n", weight.alias("weight"))


def best_books(index: DataFrame, titles: DataFrame, k: int = 10, item: str = "item_id", title: str = "title",
               book: str = "book_id") -> DataFrame:
    """``(item, rank, title, book, score)``: the k books of ``index`` that match each title best.

    A score adds up the weights of the title's distinct words.  Ties at six decimals go to
    the smaller book id; a title without a known word has no rows.
    """
    shards = 1 + (index.agg(F.max("shard")).first()[0] or 0)
    asked = titles.select(F.col(item).alias("row"), F.explode(F.array_distinct(_words(title))).alias("key"),
                          F.lit(1.0).alias("amount"), F.lit(1).cast("long").alias("n"))
    offers = index.select(F.col("word").alias("key"), F.col(book).alias("candidate"), "weight")
    offers = offers.join(asked.select("key").distinct(), "key", "left_semi")
    scores = match(asked, offers, k, blocks=shards).select(F.col("row").alias(item), F.col("candidate").alias(book), "score")
    order = Window.partitionBy(item).orderBy(F.desc(F.round("score", 6)), F.asc(book))
    best = scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(titles.select(item, title), item).select(item, F.col("rank").cast("int").alias("rank"), title, book, "score")
