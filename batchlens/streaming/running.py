"""Running summaries kept up to date as new files of a table arrive.

Each job is a stateful streaming aggregation in update mode: a micro-batch
emits only the keys whose value changed, and those rows are upserted into an
:class:`~batchlens.streaming.upsert.UpsertTable`.  The checkpoint folder holds
the source progress and the aggregation state, so a stopped job resumes where
it left off and no input row is lost or counted twice.  There is no watermark:
rows that arrive late still count, and the state holds one row per key.  For
millions of keys, run the session with the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), which keeps state on disk.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.functions.numbers import exact_decimal, tenths_c_to_f
from batchlens.functions.text import word_tokens
from batchlens.operators.names import attach_names
from batchlens.operators.weather import is_reading
from batchlens.streaming.upsert import UpsertTable


# Files per micro-batch: large enough that a table of many files streams in
# reasonably few batches, small enough that one batch fits a cluster's memory.
FILES_PER_BATCH = 1000


def file_stream(
    spark: SparkSession, folder: str, pattern: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """The Parquet files in ``folder`` (those matching ``pattern``, if given) as a stream.

    A ``pattern`` that names a folder of part files streams those files.

    Each micro-batch takes up to ``files_per_batch`` new files; files that land
    later are picked up by the next run.
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{pattern}") if pattern else None
    if jvm_path and "*" not in pattern:
        files = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        if files.exists(jvm_path) and files.getFileStatus(jvm_path).isDirectory():
            folder, pattern = str(jvm_path), None
    reader, stream = spark.read, spark.readStream
    if pattern:
        reader, stream = reader.option("pathGlobFilter", pattern), stream.option("pathGlobFilter", pattern)
    schema = reader.parquet(folder).schema
    return stream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def run_batches(running: DataFrame, checkpoint: str, write: Callable[[DataFrame, int], None]) -> None:
    """Gives each batch's changes and its number to ``write`` until everything available now is in."""
    query = (
        running.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_upserts(
    running: DataFrame,
    table: UpsertTable,
    checkpoint: str,
    per_batch: Callable[[DataFrame], DataFrame] | None = None,
) -> UpsertTable:
    """Runs ``running`` over everything available now, upserting each batch's changes."""

    def write(changes: DataFrame, batch_id: int) -> None:
        table.write_batch(per_batch(changes) if per_batch else changes, batch_id)

    run_batches(running, checkpoint, write)
    return table


def running_customer_totals(orders: DataFrame) -> DataFrame:
    """``(customer_id, total)``: exact running spend per customer, rounded to cents."""
    sums = orders.groupBy("customer_id").agg(F.sum(exact_decimal("amount")).alias("_sum"))
    return sums.select("customer_id", F.bround("_sum", 2).cast("double").alias("total"))


def running_word_counts(lines: DataFrame, text: str = "text") -> DataFrame:
    """``(word, n)``: running token frequencies."""
    tokens = lines.select(F.explode(word_tokens(text)).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def running_rating_histogram(ratings: DataFrame) -> DataFrame:
    """``(rating, n)``: running rows per rating value."""
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))


def running_item_counts(ratings: DataFrame) -> DataFrame:
    """``(item_id, n)``: running rows per item."""
    return ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))


def title_changes(catalogue: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Per-batch step naming the changed items strictly from a static catalogue."""

    def name(changes: DataFrame) -> DataFrame:
        named = attach_names(changes, catalogue.select("item_id", "title"), "item_id", "title", strict=True,
                             what="item")
        return named.select("item_id", "title", "n")

    return name


def running_station_extremes(obs: DataFrame) -> DataFrame:
    """``(station_id, min_temp_f, max_temp_f)``: running TMIN minimum and TMAX maximum.

    Minimum and maximum ignore repeats, so re-sent rows change nothing.
    """
    low, high = is_reading("TMIN"), is_reading("TMAX")
    temp = tenths_c_to_f("value")
    return obs.where(low | high).groupBy("station_id").agg(
        F.min(F.when(low, temp)).alias("min_temp_f"), F.max(F.when(high, temp)).alias("max_temp_f")
    )
