"""Language identification against a plain version of the code lengths; all texts are made up for the tests."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from batchlens.llm import language_id, queries

TRAINING = [("the cat and the dog and the bird", "en"), ("then there was nothing", "en"), ("der Hund und die Katze", "de"), ("über den Dächern", "de"), ("", "de")]


def plain_bits(text, training):
    """Code length of a text under one language, byte by byte and context by context."""
    follows = defaultdict(Counter)
    for own in training:
        raw = b"\n\n\n" + own.encode()
        for i in range(3, len(raw)):
            for n in range(4):
                follows[n, raw[i - n : i]][raw[i]] += 1
    raw, bits = b"\n\n\n" + text.encode(), 0.0
    for i in range(3, len(raw)):
        for n in (3, 2, 1, 0):
            seen = follows.get((n, raw[i - n : i]))
            if seen:
                total = sum(seen.values()) + len(seen)
                if raw[i] in seen:
                    bits += math.log2(total / seen[raw[i]])
                    break
                bits += math.log2(total / len(seen))
        else:
            bits += 8
    return bits


@pytest.fixture(scope="module")
def trees(spark):
    return language_id.train(spark.createDataFrame(TRAINING, "text string, lang string"))


def test_code_lengths_equal_the_plain_version(trees, monkeypatch):
    texts = ["the dog", "", "Hündin über den Katzen", "日本 qqq \x00", "t", "the " * 90]
    expected = [[plain_bits(t, [x for x, lang in TRAINING if lang == own]) for own in trees.languages] for t in texts]
    padded = pa.array([language_id.BEFORE + t for t in texts])
    assert trees.languages == ["de", "en"]
    assert np.allclose(trees.code_lengths(padded), expected)
    assert np.allclose(trees.code_lengths(padded[1:4]), expected[1:4])
    monkeypatch.setattr(language_id, "SLICE", 5)
    assert np.allclose(trees.code_lengths(padded), expected)


def test_every_key_of_a_lookup_is_found():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**32, 5000, dtype=np.uint32))
    lookup = language_id.Lookup.of(keys[::2])
    assert (lookup.find(keys[::2]) == np.arange(len(keys[::2]))).all() and (lookup.find(keys[1::2]) == -1).all()


def test_odd_texts(spark, trees):
    rows = [(1, None, "x"), (2, "", "x"), (3, " 12 !?", "x"), (4, "the bird and the cat", "x"), (4, "the bird and the cat", "x"), (5, "und der Hund " * 50_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string")
    got = [(r.doc_id, r.found.lang, r.found.score) for r in docs.select("doc_id", language_id.identify(F.col("text"), trees).alias("found")).orderBy("doc_id").collect()]
    assert got[:3] == [(i, "und", 0.0) for i in (1, 2, 3)]
    assert [g[:2] for g in got[3:]] == [(4, "en"), (4, "en"), (5, "de")] and all(0.5 < g[2] <= 1 for g in got[3:])
    nothing = language_id.train(spark.createDataFrame([], "text string, lang string"))
    assert {r[0].lang for r in docs.select(language_id.identify(F.col("text"), nothing)).collect()} == {"und"}


def test_training_rows_are_bounded_per_language(spark, monkeypatch):
    monkeypatch.setattr(language_id, "LANGUAGE_ROWS", 3)
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("abc").alias("text"), F.when(F.col("id") < 40, "a").when(F.col("id") < 42, "b").alias("lang"))
    assert dict(language_id.training_rows(docs).groupBy("lang").count().collect()) == {"a": 3, "b": 2}


def test_held_out_documents_get_their_language(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, sf001).where("held_out and lang_pred <> 'und'").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
