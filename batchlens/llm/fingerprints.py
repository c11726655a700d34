"""SimHash fingerprints of whole texts, and a search by Hamming distance.

Every word's 64-bit hash votes on 64 signs with the word's weight, and a fingerprint
has the winning signs.  Texts that share most of their weight share most signs.

The votes are counted in plain sums: bits i and i + 32 of a hash are added together in
one number, as its low and high half, so 32 sums count all 64 bits.  They are combined
before the shuffle, which then carries one row per text.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.llm.quality_rules import words_of

BITS = 64
_HALF = BITS // 2
_LANES = (1 << _HALF) + 1

# Letters beyond this many add no weight.  Short words are mostly grammar and count little.
FULL_WEIGHT_LETTERS = 12


def word_weight(word: Column) -> Column:
    """1 for words of up to three letters, then more by the letter; 0 for null."""
    weight = F.greatest(F.least(F.length(word), F.lit(FULL_WEIGHT_LETTERS)) - 2, F.lit(1))
    return F.when(word.isNull(), 0).otherwise(weight).cast("long")


def fingerprints(texts: DataFrame, keys: Sequence[str], text_col: str = "text") -> DataFrame:
    """(``keys``, fingerprint) for each distinct ``keys`` of ``texts``.

    The fingerprint is a whole number of 64 bits; ``spelled`` writes it out.  Equal
    texts have equal fingerprints, and a text without words (or a null one) has 0.
    Rows that repeat both keys and text count as one.
    """
    words = texts.select(*keys, F.explode_outer(words_of(F.col(text_col))).alias("word")).select(*keys, F.xxhash64("word").alias("hash"), word_weight(F.col("word")).alias("weight"))
    sums = [F.sum(F.shiftrightunsigned("hash", i).bitwiseAND(F.lit(_LANES)) * F.col("weight")).alias(f"votes_{i}") for i in range(_HALF)]
    votes = words.groupBy(*keys).agg(F.sum("weight").alias("total"), *sums)
    fingerprint = F.lit(0).cast("long")
    for i in range(_HALF):
        low, high = F.col(f"votes_{i}").bitwiseAND(F.lit((1 << _HALF) - 1)), F.shiftright(f"votes_{i}", _HALF)
        for bit, won in ((i, low), (i + _HALF, high)):
            mask = 1 << bit if bit < BITS - 1 else -(1 << bit)
            fingerprint = fingerprint.bitwiseOR(F.when(2 * won > F.col("total"), F.lit(mask).cast("long")).otherwise(F.lit(0).cast("long")))
    return votes.select(*keys, fingerprint.alias("fingerprint"))


def spelled(fingerprint: Column) -> Column:
    """A fingerprint as 16 hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits, from 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """(query, fingerprint, distance): all distinct fingerprints within ``radius`` bits of each distinct query.

    Both tables have a column ``fingerprint``.  The bits are dealt into ``blocks``.  At
    most ``radius`` blocks differ, so the others agree in one of the permuted tables,
    each keyed by its own choice of ``blocks - radius`` blocks.  None is missed.
    """
    if not 0 <= radius < blocks <= BITS:
        raise ValueError("there must be more blocks than differing bits")
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in kept) for kept in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]

    def tables(df: DataFrame, name: str) -> DataFrame:
        keyed = F.array(*(F.struct(F.lit(i).alias("permutation"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")).alias("bits")) for i, m in enumerate(signed)))
        return df.select("fingerprint").dropna().distinct().select(F.col("fingerprint").alias(name), F.inline(keyed))

    met = tables(queries, "query").join(tables(fingerprints, "found"), ["permutation", "bits"])
    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("found")))
    return met.where(distance <= radius).select("query", F.col("found").alias("fingerprint"), distance.alias("distance")).distinct()
