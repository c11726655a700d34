"""Stretches of words that repeat with a period, found in a compressed form of the texts.

1. Re-Pair: pairs of neighbouring symbols become one new symbol, the most frequent ones
   first, until every document is a single symbol.  All pairs that don't touch a more
   frequent one are replaced at once.  What repeats, in one document or in several,
   becomes the same symbol.
2. Every repetition crosses the boundary inside the smallest symbol that holds all of it.
   So each symbol is searched once, and only for repetitions across its boundary.
3. The finds are carried to all places where their symbol occurs.  Those that go on
   beyond it there are parts of a longer find and give way to it.

Many documents are handled together with NumPy, inside Spark's tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The shortest repetition, in words.
LEAST_WORDS = 12
# Words that are searched together; a longer document is searched alone.
GROUP_WORDS = 400_000
# Possible periods that are tried at once.
TRIED_TOGETHER = 1 << 21

# Both primes are below 2**31, so that products fit in 64 bits.
_PRIMES = (2_147_483_647, 2_147_483_629)
_BASES = (1_103_515_245, 1_664_525_009)


class _Numbers(dict):
    """Numbers words by first appearance."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


@dataclass(frozen=True)
class Grammar:
    """``left`` and ``right`` symbol of every symbol that isn't a word, its ``length`` in words and one ``place`` in the text.

    Words are the symbols below ``words``; ``rounds`` are the symbols at which each round
    of replacements began, and ``roots`` those that stand for whole documents.
    """

    words: int
    left: np.ndarray
    right: np.ndarray
    length: np.ndarray
    place: np.ndarray
    rounds: list[int]
    roots: np.ndarray


def re_pair(words: np.ndarray, ends: np.ndarray) -> Grammar:
    """The grammar of documents without gaps between them, given by their ``ends``; none is empty."""
    first = count = int(words.max()) + 1 if len(words) else 0
    symbols, places, lengths = words.astype(np.int64), np.arange(len(words)), np.ones(len(words), np.int64)
    last = np.zeros(len(words), bool)
    last[ends - 1] = True
    rules, rounds = [], []
    while not last.all():
        at = np.flatnonzero(~last)
        _, pair, seen = np.unique(symbols[at] * count + symbols[at + 1], return_inverse=True, return_counts=True)
        often = seen[pair]
        if np.count_nonzero(often > 1) * 8 > len(at):  # pairs that occur once wait until few others are left
            often = np.where(often > 1, often, 0)
        rank = np.zeros(len(symbols) + 2, np.int64)
        rank[at + 1] = np.where(often > 0, (often << 32) + ((pair * 2_654_435_761) & 0xFFFFFFFF) + 1, 0)
        # a row of one and the same word gives neighbours of equal rank: every second pair is taken
        starts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
        peak = np.append((rank[starts[:-1]] > rank[starts[:-1] - 1]) & (rank[starts[:-1]] > rank[starts[1:]]), False)
        starts, sizes = starts[peak], np.diff(np.append(starts, len(rank)))[peak]
        sizes = (sizes + 1) // 2
        chosen = np.repeat(starts - 1, sizes) + 2 * (np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes))
        kinds, example, kind = np.unique(pair[np.searchsorted(at, chosen)], return_index=True, return_inverse=True)
        example = chosen[example]
        rounds.append(count)
        lengths[chosen] += lengths[chosen + 1]
        rules.append((symbols[example], symbols[example + 1], lengths[example], places[example]))
        symbols[chosen] = count + kind
        last[chosen] = last[chosen + 1]
        count += len(kinds)
        stay = np.ones(len(symbols), bool)
        stay[chosen + 1] = False
        symbols, places, lengths, last = symbols[stay], places[stay], lengths[stay], last[stay]
    left, right, length, place = (np.concatenate(x) for x in zip(*rules, strict=True)) if rules else np.empty((4, 0), np.int64)
    return Grammar(first, left, right, length, place, rounds, symbols)


class _Stretches:
    """Compares stretches of a text by hashes of all its beginnings, modulo two primes."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.powers, self.sums = [], []
        for prime, base in zip(_PRIMES, _BASES, strict=True):
            powers = np.ones(1, np.int64)
            while len(powers) <= len(words):
                powers = np.append(powers, powers * pow(base, len(powers), prime) % prime)
            self.powers.append(powers)
            mixed = (words + 1) * 48_271 % prime
            self.sums.append(np.append(0, np.cumsum(mixed * powers[: len(words)] % prime)))

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the stretches from ``a`` and from ``b``, which is later, are equal."""
        same = np.ones(len(a), bool)
        for prime, powers, sums in zip(_PRIMES, self.powers, self.sums, strict=True):
            same &= (sums[a + length] - sums[a]) % prime * powers[b - a] % prime == (sums[b + length] - sums[b]) % prime
        return same

    def common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, forwards: bool) -> np.ndarray:
        """How many words, ``most`` at most, agree from ``a`` and ``b`` on, or before them."""
        low, high = np.zeros(len(a), np.int64), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            back = 0 if forwards else middle
            same = self.equal(a - back, b - back, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _crossing(grammar: Grammar, words: np.ndarray, ends: np.ndarray, least: int) -> np.ndarray:
    """Rows (symbol, start inside it, length, period) of repetitions across the boundaries of symbols.

    A repetition of 12 words or more agrees with itself, one period on, in at least 6
    neighbouring places, one of which is at the boundary or a period before it.  So four words that
    begin or end there occur again one period away, and only such distances are tried.
    """
    size = len(words)
    found = np.empty((0, 4), np.int64)
    long = np.flatnonzero(grammar.length >= least)
    if not len(long):
        return found
    mixed = words.astype(np.uint64)
    fours = np.repeat(np.arange(1, len(ends) + 1, dtype=np.uint64), np.diff(np.append(0, ends)))
    for shift in range(4):
        fours = fours * np.uint64(0x9E3779B97F4A7C15) + np.append(mixed[shift:], np.zeros(shift, np.uint64)) + np.uint64(1)
        fours ^= fours >> np.uint64(29)
    order = np.argsort(fours, kind="stable")
    group = np.empty(size, np.int64)
    group[order] = np.cumsum(np.append(0, fours[order][1:] != fours[order][:-1]))
    sorted_places = group[order] * size + order
    start, end = grammar.place[long], grammar.place[long] + grammar.length[long]
    left = grammar.left[long]
    boundary = start + np.where(left < grammar.words, 1, grammar.length[np.maximum(left - grammar.words, 0)])
    stretches = None
    for anchor in (boundary, boundary - 3):
        ok = np.flatnonzero((anchor >= start) & (anchor + 4 <= end))
        key = group[anchor[ok]] * size
        low, high = np.searchsorted(sorted_places, key + start[ok]), np.searchsorted(sorted_places, key + end[ok] - 3)
        some = high - low > 1
        ok, low, high = ok[some], low[some], high[some]
        if len(ok) and stretches is None:
            stretches = _Stretches(words)
        # the nearest occurrences first: their periods explain most of the others
        known = np.zeros((len(start), 2), np.int64)
        here = np.searchsorted(sorted_places, group[anchor[ok]] * size + anchor[ok])
        for nearest in (True, False):
            cuts = np.append(np.flatnonzero(np.diff(np.cumsum(high - low) // TRIED_TOGETHER, prepend=0)), len(ok))
            for a, b in [(0, len(ok))] if nearest else zip(np.append(0, cuts[:-1]), cuts, strict=True):
                if nearest:
                    other = np.concatenate([here - 1, here + 1])
                    which = np.tile(np.arange(len(ok)), 2)
                    inside = (other >= np.tile(low, 2)) & (other < np.tile(high, 2))
                    which, other = which[inside], other[inside]
                else:
                    counts = (high - low)[a:b]
                    which = np.repeat(np.arange(a, b), counts)
                    other = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + low[which]
                    far = np.abs(other - here[which]) > 1
                    which, other = which[far], other[far]
                row = ok[which]
                place = sorted_places[other] % size
                period = np.abs(place - anchor[row])
                at = np.minimum(place, anchor[row])
                agreeing = np.maximum(least - period, period)
                half = agreeing // 2
                after, before = np.minimum(at + half, size - 1), np.maximum(at - half, 0)
                likely = (at + half + period < end[row]) & (words[after] == words[np.minimum(after + period, size - 1)])
                likely |= (at - half >= start[row]) & (words[before] == words[np.minimum(before + period, size - 1)])
                likely &= 2 * period <= end[row] - start[row]
                if not nearest:  # multiples of a known period, inside its repetition, give the same repetition again
                    p, length = known[row].T
                    likely &= (p == 0) | (period > length) | (period % np.maximum(p, 1) != 0)
                row, at, period, agreeing = row[likely], at[likely], period[likely], agreeing[likely]
                if not len(row):
                    continue
                on = stretches.common(at, at + period, end[row] - at - period, forwards=True)
                back = stretches.common(at, at + period, at - start[row], forwards=False)
                real = (on + back >= agreeing) & (at - back < boundary[row]) & (at + period + on > boundary[row])
                row, at, period, on, back = row[real], at[real], period[real], on[real], back[real]
                if nearest:
                    known[row[::-1]] = np.column_stack([period, on + back + period])[::-1]
                found = np.vstack([found, np.column_stack([long[row] + grammar.words, at - back - start[row], on + back + period, period])])
    return found


def repetitions(words: np.ndarray, ends: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """Rows (start, length, period) of all repetitions in documents without gaps between them, by start and period.

    A repetition is a stretch with smallest period q, of at least ``least`` (12 or more) and
    2 * q words, that no neighbouring word of the document extends keeping the period.
    """
    grammar = re_pair(words, ends)
    found = _crossing(grammar, words, ends, least)
    if not len(found):
        return np.empty((0, 3), np.int64)
    found = found[np.argsort(found[:, 0], kind="stable")]
    holds = np.zeros(grammar.words + len(grammar.left), bool)
    holds[found[:, 0]] = True
    for a, b in zip(grammar.rounds, [*grammar.rounds[1:], len(holds)], strict=True):
        holds[a:b] |= holds[grammar.left[a - grammar.words : b - grammar.words]] | holds[grammar.right[a - grammar.words : b - grammar.words]]
    begins = np.append(0, ends[:-1])
    symbols, places, rows = grammar.roots, begins, []
    while True:
        some = holds[symbols]
        symbols, places = symbols[some], places[some]
        if not len(symbols):
            break
        low, high = np.searchsorted(found[:, 0], symbols), np.searchsorted(found[:, 0], symbols, side="right")
        counts = high - low
        own = found[np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)]
        rows.append(np.column_stack([own[:, 1] + np.repeat(places, counts), own[:, 2], own[:, 3]]))
        rule = symbols - grammar.words
        left = grammar.left[rule]
        middle = places + np.where(left < grammar.words, 1, grammar.length[np.maximum(left - grammar.words, 0)])
        symbols, places = np.concatenate([left, grammar.right[rule]]), np.concatenate([places, middle])
    start, length, period = np.concatenate(rows).T
    end = start + length
    document = np.searchsorted(ends, start, side="right")
    longer = (start > begins[document]) & (words[start - 1] == words[start - 1 + period])
    longer |= (end < ends[document]) & (words[np.minimum(end, len(words) - 1)] == words[end - period])
    start, length, period = start[~longer], length[~longer], period[~longer]
    order = np.lexsort([period, length, start])
    start, length, period = start[order], length[order], period[order]
    smallest = np.append(True, (np.diff(start) != 0) | (np.diff(length) != 0))[: len(start)]
    start, length, period = start[smallest], length[smallest], period[smallest]
    order = np.lexsort([period, start])
    return np.column_stack([start, length, period])[order]


def _groups(texts: pa.Array) -> Iterator[tuple[int, list[list[bytes]]]]:
    """The words of neighbouring texts, some together, with the place of the first; null has none."""
    first, held, size = 0, [], 0
    for place, text in enumerate(texts):
        words = (text.as_py() or "").encode(errors="surrogatepass").split()
        if held and size + len(words) > GROUP_WORDS:
            yield first, held
            first, held, size = place, [], 0
        held.append(words)
        size += len(words)
    if held:
        yield first, held


def collapse_repetitions(docs: DataFrame, least: int = LEAST_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, ``runs`` and ``collapsed``.

    ``runs`` are the repetitions of the whole text as (start, length, period), counted in words
    from 0, by start, then period.  ``collapsed`` is the text with only the first period of
    each, words joined by single spaces.  Words are runs of anything but ASCII white space;
    a null or blank text has none and collapses to an empty one.  Repeated rows give a row each.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in _groups(batch.column(1)):
                numbers = _Numbers()
                words = np.fromiter((numbers[word] for text in texts for word in text), np.int64)
                sizes = np.array([len(text) for text in texts])
                ends = np.cumsum(sizes)
                runs = repetitions(words, ends[sizes > 0], least)
                bounds = np.searchsorted(runs[:, 0], np.append(0, ends))
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, runs[:, 0] + runs[:, 2], 1)
                np.add.at(change, runs[:, 0] + runs[:, 1], -1)
                kept = np.cumsum(change) == 0
                out = []
                for text, low, high, end in zip(texts, bounds[:-1], bounds[1:], ends, strict=True):
                    if high > low:
                        text = [text[i] for i in np.flatnonzero(kept[end - len(text) : end])]
                    out.append(b" ".join(text).decode(errors="surrogatepass"))
                own = runs - np.column_stack([np.repeat(ends - sizes, np.diff(bounds)), *np.zeros((2, len(runs)), np.int64)])
                spans = pa.StructArray.from_arrays([pa.array(c) for c in own.T], fields=list(run))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans), pa.array(out, pa.string())], ["doc_id", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(collapsed, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
