"""URL filtering by a Bloom filter cascade: exact membership without a join.

A list entry is a host with the start of a path, such as ``example.com/de/``.  A url can
match few entries: some ends of its host, each with some starts of its path.  These
keys, over all urls of the corpus, are the universe in which the cascade is exact.

The first filter holds the listed keys.  The second holds the keys of the universe that
the first wrongly admits, the third those listed keys that the second wrongly admits,
and so on until a filter admits nothing wrong.  The level at which a key is first
refused then tells for certain whether it is listed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.llm.scratch import saved

#: A cascade goes to every executor.  It takes about 2 bytes a listed key, so 100 MB at this many.
MOST_LISTED = 50_000_000

_BLOCK = 64


@dataclass(frozen=True)
class BloomFilter:
    """``level`` gives each filter of a cascade hash functions of its own: keys that one confuses, the next tells apart."""

    words: np.ndarray
    hashes: int
    level: int

    @staticmethod
    def shifts(hashes: int, level: int) -> list[int]:
        return [(11 * level + 5 * i) % 59 for i in range(hashes)]

    def admits(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        inside = np.ones(len(first), bool)
        for shift in self.shifts(self.hashes, self.level):
            place = (first ^ (second.view(np.uint64) >> np.uint64(shift)).view(np.int64)) % (len(self.words) * _BLOCK)
            inside &= (self.words[place // _BLOCK] >> (place % _BLOCK).astype(np.uint64)) & np.uint64(1) == 1
        return inside


@dataclass(frozen=True)
class Cascade:
    levels: list[BloomFilter]

    def holds(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether keys of the universe, given by two hashes each, are listed."""
        listed, open_ = np.zeros(len(first), bool), np.ones(len(first), bool)
        for depth, level in enumerate(self.levels):
            refused = open_ & ~level.admits(first, second)
            listed[refused] = depth % 2 == 1
            open_ &= ~refused
        listed[open_] = len(self.levels) % 2 == 1
        return listed


def _hashes(key: Column) -> tuple[Column, Column]:
    return F.xxhash64(key), F.xxhash64(key, F.lit(1))


def bloom_filter(keys: DataFrame, count: int, bits_per_key: int, hashes: int, level: int = 0) -> BloomFilter:
    """A filter of ``keys`` (first, second); its words are combined before the shuffle."""
    n_words = max(1, -(-count * bits_per_key // _BLOCK))
    places = [F.pmod(F.col("first").bitwiseXOR(F.shiftrightunsigned("second", s)), F.lit(n_words * _BLOCK)) for s in BloomFilter.shifts(hashes, level)]
    placed = keys.select(F.explode(F.array(*places)).alias("place"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("place") % _BLOCK).cast("int"))
    rows = placed.groupBy(F.floor(F.col("place") / _BLOCK).alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    words = np.zeros(n_words, np.uint64)
    words[rows["word"].to_numpy(dtype=np.int64)] = rows["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    return BloomFilter(words, hashes, level)


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade that is exact for every key in ``listed`` or ``universe``; both have a column ``key``.

    The first filter admits about 1 unlisted key in 50, the others every second one,
    for which one bit and a half a key suffice.
    """

    def hashed(df: DataFrame) -> DataFrame:
        return df.select("key").dropna().distinct().select(*(c.alias(n) for c, n in zip(_hashes(F.col("key")), ("first", "second"), strict=True)))

    inside = saved(hashed(listed), "listed-keys")
    outside = saved(hashed(universe).join(inside, ["first", "second"], "left_anti"), "other-keys")
    count = inside.count()
    if count > MOST_LISTED:
        raise ValueError(f"{count} listed keys make too large a filter to send to every executor; at most {MOST_LISTED}")
    levels: list[BloomFilter] = []
    while count:
        levels.append(bloom_filter(inside, count, *((2, 1) if levels else (9, 6)), len(levels)))
        admits = _admits(levels[-1])
        inside, outside = saved(outside.where(admits("first", "second")), "wrongly-admitted"), inside
        count = inside.count()
    return Cascade(levels)


def _admits(level: BloomFilter):
    @F.pandas_udf("boolean")
    def admits(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(level.admits(first.to_numpy(), second.to_numpy()))

    return admits


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z in lower case, and the path; both empty without ``://`` or for a null url."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def candidate_keys(host: Column, path: Column, shapes: Sequence[tuple[int, int]]) -> Column:
    """The keys under which a url could be listed; a shape is a number of host labels and a length of path."""
    labels = F.size(F.split(host, r"\."))
    keys = [F.when((host != "") & (labels >= n) & (F.length(path) >= length), F.concat(F.substring_index(host, ".", -n), F.substring(path, 1, length))) for n, length in shapes]
    return F.array_compact(F.array(*keys))


def judge(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: page_id, host, path, rule and verdict.

    ``rules`` has ``rule`` (a host, then the start of a path from its ``/`` on) and
    ``verdict``, ``allow`` or ``block``.  A rule fits its host and all subdomains if
    the path starts as the rule's does.  The longest rule that fits decides, and of a
    rule listed with both verdicts, ``block``.  Where none fits, ``rule`` is null and
    the verdict ``otherwise``, since the url is not listed.
    """
    host, path = host_and_path(F.col(url_col).cast("string"))
    pages = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    rule_host = F.substring_index("rule", "/", 1)
    shape = F.struct(F.size(F.split(rule_host, r"\.")).alias("labels"), (F.length("rule") - F.length(rule_host)).alias("length"))
    shapes = [tuple(r["shape"]) for r in rules.select(shape.alias("shape")).distinct().collect()]  # few, whatever the number of rules
    keys = candidate_keys(F.col("host"), F.col("path"), shapes) if shapes else F.array().cast("array<string>")
    universe = pages.select(F.explode(keys).alias("key")).union(rules.select("rule")).distinct()
    cascades = {v: build_cascade(rules.where(F.col("verdict") == v).select(F.col("rule").alias("key")), universe) for v in ("allow", "block")}

    @F.pandas_udf("array<string>")
    def verdicts(first: pd.Series, second: pd.Series) -> pd.Series:
        counts = first.map(len).to_numpy()
        a, b = (np.concatenate([*s, np.empty(0, np.int64)]) for s in (first, second))
        named = np.where(cascades["block"].holds(a, b), "block", np.where(cascades["allow"].holds(a, b), "allow", None))
        return pd.Series([part.tolist() for part in np.split(named, np.cumsum(counts)[:-1])] if len(counts) else [])

    found = pages.withColumn("keys", keys)
    hashes = F.transform("keys", lambda key: _hashes(key)[0]), F.transform("keys", lambda key: _hashes(key)[1])
    listed = F.filter(F.arrays_zip("keys", verdicts(*hashes).alias("verdicts")), lambda x: x["verdicts"].isNotNull())
    best = F.array_max(F.transform(listed, lambda x: F.struct(F.length(x["keys"]).alias("size"), F.length(F.substring_index(x["keys"], "/", 1)).alias("host_size"), x["keys"].alias("rule"), x["verdicts"].alias("verdict"))))
    return found.withColumn("best", best).select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
