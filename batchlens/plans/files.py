"""Jobs that start from text files: each takes the paths of its files or folders.

A malformed rating or catalogue line fails the job; unreadable lines of the graph
files are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.operators import graph as G
from batchlens.operators import reports, summaries, words
from batchlens.plans.similarity import report_similar_items
from batchlens.session import checkpoint_root
from batchlens.sources import text
from batchlens.sources.writers import write_lines, write_listing


def count_words(spark: SparkSession, books: str, out: str | None = None) -> DataFrame:
    """Frequency of every word in UTF-8 text files, least frequent first; a line per word written to ``out``, if given.

    Only a line feed ends a line.
    """
    counts = words.word_counts(text.read_lines(spark, books, line_sep="\n"), "value")
    if out:
        write_lines(reports.word_counts_report(counts), out)
    return counts


def list_item_popularity(
    spark: SparkSession, ratings: str, catalogue: str, layout: str = "tab", sep: str = "|", out: str | None = None
) -> DataFrame:
    """How often each item was rated, by title, least rated first; the lines written to ``out``, if given.

    A rated item that the catalogue lacks fails the job.
    """
    popularity = summaries.item_popularity(text.read_ratings(spark, ratings, layout),
                                           text.read_item_names(spark, catalogue, sep))
    report = reports.item_popularity_report(popularity)
    if out:
        write_listing(report, out, "position")
    return report


def list_similar_items(
    spark: SparkSession, ratings: str, catalogue: str, item_id: int | None = None, k: int = 10,
    min_score: float = 0.97, min_support: int = 50, layout: str = "colon", sep: str = "::", out: str | None = None,
) -> DataFrame:
    """An item's title, then its similar items with score and strength; the lines written to ``out``, if given."""
    checkpoint_root(spark)
    # the default item, the heavy users and the pairs all read the parsed ratings
    rated = text.read_ratings(spark, ratings, layout).checkpoint()
    report = report_similar_items(rated, text.read_item_names(spark, catalogue, sep), item_id, k, min_score, min_support)
    if out:
        write_listing(report, out, "line_no")
    return report


def separation_chain(
    spark: SparkSession, links: str, names: str, start: int | None = None, target: int | None = None,
    max_steps: int = 10, out: str | None = None,
) -> DataFrame:
    """``(step, node_id, name)``: the shortest chain of links from ``start`` to ``target``; no rows without one.

    By default the chain leads from the node with the fewest links, but at least
    one, to the node with the most.  ``out``, if given, gets a line with the number
    of steps and the names.
    """
    checkpoint_root(spark)
    lines = text.read_lines(spark, links).select(F.lit(0).alias("line_no"), F.col("value").alias("line"))
    adjacency = G.parse_adjacency(lines).good.checkpoint()
    if start is None or target is None:
        fewest, most = G.node_degrees(adjacency).where("degree > 0").agg(
            F.min_by("node_id", F.struct("degree", "node_id")),
            F.max_by("node_id", F.struct(F.col("degree"), -F.col("node_id"))),
        ).first()
        start, target = fewest if start is None else start, most if target is None else target
    chain = G.shortest_chain(adjacency, start, target, max_steps)
    steps = spark.createDataFrame(list(enumerate(chain)), "step int, node_id bigint")
    listed = G.node_names(text.read_node_names(spark, names).good.where(F.col("node_id").isin(chain)))
    named = steps.join(listed, "node_id", "left").select("step", "node_id", "name").orderBy("step")
    if out:
        write_lines(reports.chain_report(named), out)
    return named
