"""An output table that takes upserts per micro-batch without a table format.

Plain Parquet cannot update rows in place, so each micro-batch's changed rows
are written as their own partition ``_batch=<id>/_attempt=<id>``.  A batch
retried after a failure holds the same rows, so its attempts are identical
and readers take one of them; nothing is ever deleted.  The table's current
content is, for each key, the row of its latest batch; readers get it with
:meth:`UpsertTable.current`.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

_BATCH = (StructField("_batch", LongType()), StructField("_attempt", StringType()))


@dataclass
class UpsertTable:
    path: str
    keys: tuple[str, ...]

    def write_batch(self, changes: DataFrame, batch_id: int) -> None:
        """Stores the changed rows of one micro-batch as a new attempt of that batch."""
        (
            changes.withColumn("_batch", F.lit(batch_id).cast("long"))
            .withColumn("_attempt", F.lit("a" + uuid.uuid4().hex))
            .write.mode("append")
            .partitionBy("_batch", "_attempt")
            .parquet(self.path)
        )

    def batch(self, spark: SparkSession, batch_id: int, schema: StructType) -> DataFrame:
        """The rows that one micro-batch stored, once per attempt; only that batch's files are read."""
        return spark.read.schema(StructType([*schema, *_BATCH])).parquet(self.path).where(F.col("_batch") == batch_id)

    def current(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """One row per key: the values of its latest batch.

        ``schema`` is that of the rows; with it, a table that has no rows yet reads as empty.
        """
        reader = spark.read
        if schema:
            reader = reader.schema(StructType([*schema, *_BATCH]))
        changes = reader.parquet(self.path)
        values = [c for c in changes.columns if c not in self.keys and c not in ("_batch", "_attempt")]
        order = F.struct("_batch", "_attempt")
        latest = changes.groupBy(*self.keys).agg(F.max_by(F.struct(*values), order).alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{v}").alias(v) for v in values])

    def compact(self, spark: SparkSession, path: str) -> "UpsertTable":
        """Writes the current content as one batch of a new table at ``path`` and returns it.

        The change log grows with every micro-batch; a compacted copy holds one
        row per key.  Point the stream's upserts at the new table afterwards.
        """
        fresh = UpsertTable(path, self.keys)
        latest = spark.read.parquet(self.path).agg(F.max("_batch")).first()[0]
        fresh.write_batch(self.current(spark), int(latest if latest is not None else 0))
        return fresh
