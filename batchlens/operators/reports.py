"""Human-readable report lines for the job results.

Each function returns ``(value)`` text lines in reading order, or a listing: a
``line`` per row beside its number and fields.  Written with
:func:`batchlens.sources.writers.write_lines` or ``write_listing``, the lines keep
their order across part files, since Spark writes a sorted DataFrame's partitions
in sequence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchlens.operators.ranking import row_number_by


def _lines(df: DataFrame, line: Column, *order: Column | str) -> DataFrame:
    return df.orderBy(*order).select(line.alias("value"))


def rating_histogram_report(histogram: DataFrame) -> DataFrame:
    """``4.0: 312 ratings``, by ascending rating."""
    return _lines(histogram, F.format_string("%s: %d ratings", F.col("rating").cast("string"), F.col("n")), "rating")


def mean_friends_report(means: DataFrame) -> DataFrame:
    """``age 31: 120 friends on average``, by ascending age."""
    line = F.format_string("age %d: %s friends on average", F.col("age"),
                           F.coalesce(F.col("avg_friends").cast("string"), F.lit("no")))
    return _lines(means, line, "age")


def customer_totals_report(totals: DataFrame) -> DataFrame:
    """``(position, customer_id, total_text, line)``: smallest total first, customers without one last.

    ``line`` reads ``customer 07: 123.40``.
    """
    text = F.col("total").cast("decimal(38,2)").cast("string")
    shown = totals.select("customer_id", "total", F.col("total").isNull().alias("_none"), text.alias("total_text"))
    numbered = row_number_by(shown, ["_none", "total", "customer_id"], name="position")
    line = F.concat(F.lit("customer "), "customer_id", F.lit(": "), F.coalesce("total_text", F.lit("no amount")))
    return numbered.select("position", "customer_id", "total_text", line.alias("line"))


def item_popularity_report(popularity: DataFrame) -> DataFrame:
    """``(position, item_id, title, n, line)``: least rated first; ``line`` reads ``TITLE: 12 ratings``."""
    numbered = row_number_by(popularity, ["n", "item_id"], name="position")
    line = F.format_string("%s: %d ratings", "title", "n")
    return numbered.select("position", "item_id", "title", "n", line.alias("line"))


def station_extremes_report(extremes: DataFrame) -> DataFrame:
    """``(measure, station_id, temp_text, line)``: a line per lowest TMIN and per highest TMAX of a station."""
    each = extremes.selectExpr("station_id", "stack(2, 'TMIN', min_temp_f, 'TMAX', max_temp_f) AS (measure, temp_f)")
    shown = each.where("temp_f IS NOT NULL").withColumn("temp_text", F.format_string("%.2f", "temp_f"))
    return shown.select("measure", "station_id", "temp_text", F.format_string("%s: %sF", "station_id", "temp_text").alias("line"))


def reading_report(reading: DataFrame) -> DataFrame:
    """``S1 on 2020-01-01: 14.00F`` for a single reading."""
    line = F.format_string("%s on %s: %.2fF", F.col("station_id"), F.col("obs_date").cast("string"), F.col("temp_f"))
    return reading.select(line.alias("value"))


def word_counts_report(counts: DataFrame) -> DataFrame:
    """``WORD: 12``, least frequent first."""
    return _lines(counts, F.format_string("%s: %d", F.col("word"), F.col("n")), "n", "word")


def connected_report(node: DataFrame) -> DataFrame:
    """``NAME (id 5): 3 links`` for the most or least connected node."""
    line = F.format_string("%s (id %d): %d links", F.col("name"), F.col("node_id"), F.col("degree"))
    return node.select(line.alias("value"))


def separation_report(result: DataFrame, max_depth: int = 10) -> DataFrame:
    """``reached after 4 rounds by 2 edges`` or ``not reached within 10 rounds``."""
    line = F.when(
        F.col("degrees").isNull(), F.lit(f"not reached within {max_depth} rounds")
    ).otherwise(F.format_string("reached after %d rounds by %d edges", F.col("degrees"), F.col("hits")))
    return result.select(line.alias("value"))


def progress_report(progress: DataFrame) -> DataFrame:
    """``round 1: 10 records``, one line per round."""
    return _lines(progress, F.format_string("round %d: %d records", F.col("round"), F.col("records")), "round")


def fold_errors_report(errors: DataFrame) -> DataFrame:
    """``fold 1: 0.5443 off, 0.6776 by user means``, one line per fold, then the mean over the folds."""
    folds = errors.select("fold", "model_rmse", "baseline_rmse", F.format_string("fold %d", "fold").alias("of"))
    mean = errors.agg(F.lit(None).cast("int").alias("fold"), F.avg("model_rmse").alias("model_rmse"), F.avg("baseline_rmse").alias("baseline_rmse"), F.lit("mean").alias("of"))
    line = F.format_string("%s: %.4f off, %.4f by user means", "of", "model_rmse", "baseline_rmse")
    return _lines(folds.unionByName(mean), line, F.asc_nulls_last("fold"))


def communities_report(groups: DataFrame, modularity: float) -> DataFrame:
    """``12 communities, modularity 0.1136``."""
    return groups.agg(F.format_string("%d communities, modularity %.4f", F.count_distinct("community"), F.lit(modularity)).alias("value"))


def chain_report(chain: DataFrame) -> DataFrame:
    """``3 steps: A > B > C > D`` for a chain of nodes, an unnamed one shown by its id; no line without a chain."""
    shown = F.coalesce("name", F.col("node_id").cast("string"))
    links = chain.agg(F.array_sort(F.collect_list(F.struct("step", shown.alias("name")))).alias("_c")).where(F.size("_c") > 0)
    return links.select(F.format_string("%d steps: %s", F.size("_c") - 1, F.array_join("_c.name", " > ")).alias("value"))


def similar_items_report(item_id: int, title: str, rows: DataFrame) -> DataFrame:
    """``(line_no, item_id, title, score, support, line)``: a heading for the item, then its similar items, best first.

    ``rows`` are the few that :func:`batchlens.operators.similarity.similar_items` returns.
    """
    best = Window.orderBy(F.desc("score"), F.desc("support"), F.asc("item_id"))
    line = F.format_string("%s: similarity %s over %d shared ratings", "title", F.col("score").cast("string"), "support")
    body = rows.select((F.row_number().over(best) + 1).alias("line_no"), "item_id", "title", "score", "support",
                       line.alias("line"))
    heading = rows.sparkSession.createDataFrame(
        [(1, item_id, title, None, None, f"Items like {title}")],
        "line_no int, item_id bigint, title string, score double, support bigint, line string",
    )
    return heading.unionByName(body).orderBy("line_no")
