"""The corpus operators applied to the tables of a folder, each to its whole table."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm import language_id, language_model, licenses, near_duplicates, packing, quality_classifier, quality_rules, sentencepiece_codec, url_filter, warc, whitening
from batchlens.session import scratch_path
from batchlens.sources.tables import read_table

#: Hosts with the start of a path, and what happens to their pages.
URL_RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: Column, folds: int) -> Column:
    """A fixed share of the documents: the CRC-32 of the id's digits modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as pieces of packed training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers).read_text())


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text measures and whether the quality rules keep it."""
    return quality_rules.judge(read_table(spark, folder, "documents"))


def quality_model(spark: SparkSession, folder: str) -> quality_classifier.AdditiveModel:
    """A quality model learned from the labelled documents outside the held-out third."""
    labels = read_table(spark, folder, "labels").where(fold(F.col("doc_id"), 3) != 1)
    return quality_classifier.train(read_table(spark, folder, "documents"), labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score; ``held_out`` marks the third whose labels the model never saw."""
    score = quality_classifier.quality(F.col("text"), quality_model(spark, folder))
    scored = read_table(spark, folder, "documents").select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's near-duplicate group: 85 % of three-word shingles in common."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, percent=85)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, the list entry that decides on it and the verdict."""
    return url_filter.judge(read_table(spark, folder, "pages"), spark.createDataFrame(URL_RULES, "rule string, verdict string"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document states."""
    return licenses.scan(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to WARC archives, reads every record back and describes it."""
    path = scratch_path(spark, "warc")
    warc.write_archives(read_table(spark, folder, "pages"), path)
    records = warc.read_records(warc.index_archives(spark, path))

    def page(name: str) -> Column:
        return F.substring_index(name, ":", -1).try_cast("long")  # null for a page without an id

    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def sentencepiece_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's SentencePiece ids, and the SHA-256 of the text that they decode to."""
    vocabulary = sentencepiece_codec.Vocabulary.load(tokenizer_file("piece_bpe_32k.model", tokenizers).read_bytes())
    docs = read_table(spark, folder, "documents")
    decoded = sentencepiece_codec.decode(sentencepiece_codec.encode(docs, vocabulary), vocabulary)
    return decoded.select("doc_id", F.size("ids").alias("n_ids"), "ids", F.sha2("text", 256).alias("decoded_sha256"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability; ``held_out`` marks the seventh that the model never saw."""
    docs = read_table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 7) == 2
    scores = language_model.score(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def whitened_embeddings(spark: SparkSession, folder: str, components: int = 8) -> DataFrame:
    """Every usable embedding on the corpus's largest components, a row for each.

    Entries are rounded down to whole 1024ths, so that ``deviation``, the squared distance
    from the mean times ``n`` squared, is exact; it is null beyond the range of a long.
    """
    rows = whitening.clean_vectors(read_table(spark, folder, "embeddings").select("vec_id", "embedding"))
    rows = rows.withColumn("embedding", F.transform("embedding", lambda x: F.floor(x * 1024).cast("double")))
    model = whitening.fit(rows, components)
    found = len(model.variances)
    if not found:
        return rows.limit(0).selectExpr("vec_id", "0 AS component", "0L AS n", "0L AS deviation", "0D AS whitened", "0D AS explained", "0D AS identity_error")

    def square(x: Column, total: Column) -> Column:
        away = F.try_subtract(F.try_multiply(F.lit(model.n).cast("long"), x.cast("long")), total)
        return F.try_multiply(away, away)

    sums = F.array(*(F.lit(int(s)).cast("long") for s in model.sums))
    deviation = F.aggregate(F.zip_with("embedding", sums, square), F.lit(0).cast("long"), F.try_add)
    error = whitening.identity_error(rows.select(model.whiten(F.col("embedding"))), found)
    explained = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances))
    placed = rows.select("vec_id", deviation.alias("deviation"), model.whiten(F.col("embedding")).alias("whitened"))
    placed = placed.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return placed.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", explained[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language by its text; ``held_out`` marks the third whose languages the model never saw."""
    docs = read_table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    trees = language_id.train(language_id.training_rows(docs.where(~held_out)))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.identify(F.col("text"), trees).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
