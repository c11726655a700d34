"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and works on all that the stage before it
kept.  ``run`` applies them in order to the documents of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.llm import near_duplicates, packing, quality_classifier, quality_rules, queries
from batchlens.llm.scratch import saved
from batchlens.sources.tables import read_table


def drop_by_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    return quality_rules.keep_good(docs)


def drop_by_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier scores under one half go."""
    return quality_classifier.keep_good(docs, queries.quality_model(spark, folder))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return near_duplicates.keep_one_of_each(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The remaining documents as pieces of packed training sequences."""
    return packing.pack_documents(docs, queries.tokenizer_file("byte_bpe_50k.json").read_text())


STAGES = [
    ("quality rules", drop_by_rules),
    ("quality classifier", drop_by_classifier),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies the stages to the folder's documents; every stage's result is written before the next reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
