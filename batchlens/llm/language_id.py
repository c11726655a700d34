"""Language identification by prediction by partial matching (PPM).

For every language, a tree of byte contexts tells which bytes follow which up to three
bytes.  A byte is coded by its frequency after the longest context; where it was never
seen there, an escape is coded and the context gets one byte shorter, down to any byte at
all.  A text belongs to the language whose frozen statistics give it the shortest code.

All costs are worked out when the model is built.  To score a text, each of its bytes,
together with the three before it, is looked up once; only unseen combinations need a look
at shorter ones.  Code lengths are exact sums over whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bytes of context; with the byte that follows they fill 32 bits.
CONTEXT = 3
# What stands before a text, so that its first bytes have a context too.
BEFORE = "\n" * CONTEXT

# Labelled documents that a model is fitted on: per language, in all, and the longest one, in characters.
LANGUAGE_ROWS = 1_000
TRAINING_ROWS = 20_000
TRAINING_LENGTH = 20_000

# Bytes that are scored at once.
SLICE = 1 << 19


def _grams(raw: np.ndarray) -> np.ndarray:
    """For each byte from the fourth on, a number made of it and the three before it."""
    wide = raw.astype(np.uint32)
    return (wide[:-3] << np.uint32(24)) | (wide[1:-2] << np.uint32(16)) | (wide[2:-1] << np.uint32(8)) | wide[3:]


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an array of strings without nulls, and where each string starts, with the end."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), offsets


@dataclass(frozen=True)
class Lookup:
    """Where a number stands among the ``keys`` of a table with more than half its slots free."""

    keys: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> Lookup:
        """``keys`` are distinct; each takes the first free slot from its own on."""
        size = 1 << max(4, int(4 * len(keys)).bit_length())
        table, rows = np.zeros(size, np.uint32), np.full(size, -1, np.int32)
        waiting, slots = np.arange(len(keys)), cls._slots(keys, size)
        while len(waiting):
            free = rows[slots] < 0
            taken, first = np.unique(slots[free], return_index=True)
            chosen = np.flatnonzero(free)[first]
            table[taken], rows[taken] = keys[waiting[chosen]], waiting[chosen]
            left = np.ones(len(waiting), bool)
            left[chosen] = False
            waiting, slots = waiting[left], (slots[left] + 1) & (size - 1)
        return cls(table, rows)

    @staticmethod
    def _slots(keys: np.ndarray, size: int) -> np.ndarray:
        return ((keys * np.uint32(0x9E3779B1)) >> np.uint32(33 - size.bit_length())).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, or -1."""
        slots = self._slots(keys, len(self.keys))
        found = self.rows[slots]
        open_ = np.flatnonzero((found >= 0) & (self.keys[slots] != keys))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & (len(self.keys) - 1)
            found[open_] = self.rows[slots[open_]]
            open_ = open_[(found[open_] >= 0) & (self.keys[slots[open_]] != keys[open_])]
        return found


@dataclass(frozen=True)
class ContextTrees:
    """The trees of all languages: for each length of context, what bytes after it and escapes from it cost.

    ``costs[n]`` has a row per known combination of ``n`` bytes and the next one, and
    ``escapes[n]`` one per known context, each with the bits for every language.
    """

    languages: list[str]
    combinations: list[Lookup]
    costs: list[np.ndarray]
    contexts: list[Lookup]
    escapes: list[np.ndarray]

    @classmethod
    def grow(cls, languages: list[str], grams: np.ndarray, language: np.ndarray, counts: np.ndarray) -> ContextTrees:
        """Trees from how often each number of :func:`_grams` occurs in a language, given by its place in the list."""
        trees = cls(languages, [], [], [], [])
        before = np.empty(0, np.uint32)
        for length in range(CONTEXT + 1):
            mask = np.uint32((1 << 8 * (length + 1)) - 1)
            keys, at = np.unique(grams & mask, return_inverse=True)
            seen = np.zeros((len(keys), len(languages)))
            np.add.at(seen, (at, language), counts)
            contexts, context = np.unique(keys >> np.uint32(8), return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(languages)))
            np.add.at(total, context, seen)
            np.add.at(kinds, context, seen > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, np.log2((total + kinds) / kinds), 0.0)
                known = np.log2((total + kinds)[context] / seen)
            shorter = trees.costs[-1][np.searchsorted(before, keys & (mask >> np.uint32(8)))] if length else 8.0
            trees.combinations.append(Lookup.of(keys))
            trees.costs.append(np.where(seen > 0, known, escape[context] + shorter))
            trees.contexts.append(Lookup.of(contexts))
            trees.escapes.append(escape)
            before = keys
        return trees

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """What the last byte of each number of :func:`_grams` costs after the others, a row per language."""
        found = self.combinations[CONTEXT].find(grams)
        bits = np.empty((len(self.languages), len(grams)))
        for own, column in zip(bits, self.costs[CONTEXT].T, strict=True):
            np.take(column, found, out=own, mode="wrap")
        left = np.flatnonzero(found < 0)
        bits[:, left] = 0.0
        for length in range(CONTEXT, -1, -1):
            if not len(left):
                return bits
            mask = np.uint32((1 << 8 * (length + 1)) - 1)
            here = grams[left] & mask
            if length < CONTEXT:
                found = self.combinations[length].find(here)
                bits[:, left[found >= 0]] += self.costs[length][found[found >= 0]].T
                left, here = left[found < 0], here[found < 0]
            context = self.contexts[length].find(here >> np.uint32(8))
            bits[:, left[context >= 0]] += self.escapes[length][context[context >= 0]].T
        bits[:, left] += 8.0
        return bits

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """The bits of each text under each language; every text starts with ``BEFORE``, which costs nothing."""
        raw, offsets = _bytes_of(texts)
        starts, ends = offsets[:-1] + CONTEXT, offsets[1:]
        lengths = np.zeros((len(texts), len(self.languages)))
        for start in range(int(offsets[0]) + CONTEXT, int(offsets[-1]), SLICE):
            end = min(start + SLICE, int(offsets[-1]))
            own = np.arange(np.searchsorted(ends, start, side="right"), np.searchsorted(starts, end))
            own = own[ends[own] > starts[own]]
            if len(own):
                bits = self.bits(_grams(raw[start - CONTEXT : end]))
                bounds = np.column_stack([np.maximum(starts[own], start), np.minimum(ends[own], end)]).ravel() - start
                bits = np.hstack([bits, np.zeros((len(bits), 1))])
                lengths[own] += np.add.reduceat(bits, bounds, axis=1)[:, ::2].T
        return lengths


def training_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(text, lang) of the labelled documents that a model learns from.

    Up to LANGUAGE_ROWS of each language and TRAINING_ROWS in all, spread evenly by a hash of
    the id, and none over TRAINING_LENGTH characters.
    """
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    usable = own.where(F.col("lang").isNotNull() & (F.length("text") <= TRAINING_LENGTH))
    order = F.xxhash64(F.col("id").cast("string"), F.length("text"))
    # most rows of a common language are left out before any are ranked
    shares = usable.groupBy("lang").agg((F.lit(2.0 * LANGUAGE_ROWS + 50) / F.count("*")).alias("share"))
    drawn = usable.select("id", "lang", order.alias("order")).join(shares, "lang").where(F.pmod("order", F.lit(1 << 20)) < F.col("share") * (1 << 20))
    ranked = drawn.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("order")))
    chosen = ranked.where(F.col("rank") <= LANGUAGE_ROWS).orderBy("rank", "lang").limit(TRAINING_ROWS).select("id", "lang").distinct()
    return usable.join(F.broadcast(chosen), ["id", "lang"], "left_semi").select("text", "lang")


def train(rows: DataFrame) -> ContextTrees:
    """Context trees from ``rows`` (text, lang) without nulls; all counting takes place in Spark."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.table({"text": batch.column(0), "lang": batch.column(1)})
            for lang in table["lang"].unique().to_pylist():
                texts = table.filter(pa.compute.equal(table["lang"], lang))["text"].combine_chunks()
                raw, offsets = _bytes_of(texts)
                grams = [_grams(raw[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True) if b - a > CONTEXT]
                if grams:
                    keys, counts = np.unique(np.concatenate(grams), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys)), pa.array(keys.astype(np.int64)), pa.array(counts)], ["lang", "gram", "n"])

    texts = rows.select(F.concat(F.lit(BEFORE), "text").alias("text"), "lang")
    counts = texts.mapInArrow(counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(set(counts["lang"]))
    language = np.searchsorted(np.array(languages, object), counts["lang"].to_numpy(object)) if languages else np.empty(0, int)
    return ContextTrees.grow(languages, counts["gram"].to_numpy(np.uint32), language, counts["n"].to_numpy(float))


def identify(text: Column, trees: ContextTrees) -> Column:
    """A struct of the language of a whole text (``lang``) and its probability among those known (``score``).

    ``und`` with score 0 stands for null, for texts without a letter and for a model without languages.
    """
    unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    if not trees.languages:
        return unknown

    @F.arrow_udf("lang string, score double")
    def shortest(texts: pa.Array) -> pa.Array:
        lengths = trees.code_lengths(texts)
        best = lengths.argmin(axis=1)
        score = 1 / np.exp2(np.maximum(lengths.min(axis=1)[:, None] - lengths, -1000)).sum(axis=1)
        return pa.StructArray.from_arrays([pa.array([trees.languages[i] for i in best], pa.string()), pa.array(score)], ["lang", "score"])

    found = shortest(F.concat(F.lit(BEFORE), F.coalesce(text, F.lit(""))))
    return F.when(text.rlike(r"\p{L}"), found).otherwise(unknown)
