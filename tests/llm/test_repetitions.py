"""Repetitions of words against a plain search over all periods; all texts are made up for the tests."""

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from batchlens.llm import repetitions


def plain(words, least=12):
    """(start, length, period) of all repetitions of one document."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def searched(documents):
    sizes = [len(d) for d in documents]
    ends = np.cumsum(sizes)
    got = repetitions.repetitions(np.array([w for d in documents for w in d], np.int64), ends[np.array(sizes) > 0])
    return [[(s - end + size, n, p) for s, n, p in got.tolist() if end - size <= s < end] for size, end in zip(sizes, ends.tolist(), strict=True)]


pieces = st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=9), st.integers(1, 9))
documents = st.lists(st.lists(pieces, max_size=5).map(lambda parts: [w for part, times in parts for w in part * times]), min_size=1, max_size=6)


@settings(max_examples=400, deadline=None)
@example([[0] * 40, [0] * 40, [0] * 12, [0] * 11])
@example([([0] * 30 + [1]) * 6])
@example([[0, 1] * 6, [0, 1] * 5 + [0], []])
@given(documents)
def test_all_repetitions_are_found(docs):
    assert searched(docs) == [plain(d) for d in docs]


def test_long_random_documents_with_repeats():
    rng = np.random.default_rng(5)
    docs = []
    for words in (2, 3, 20, 500):
        parts = [np.tile(rng.integers(0, words, rng.integers(1, 80)), rng.integers(1, 6)) for _ in range(12)]
        docs.append(np.concatenate(parts).tolist())
    assert searched(docs) == [plain(d) for d in docs]


def test_one_word_many_times():
    assert searched([[7] * 200_000, [1, 2] * 50_000]) == [[(0, 200_000, 1)], [(0, 100_000, 2)]]


@pytest.mark.parametrize("group", [3, 400_000])
def test_texts_are_collapsed(spark, monkeypatch, group):
    monkeypatch.setattr(repetitions, "GROUP_WORDS", group)
    rows = [(1, None), (2, ""), (3, " \t"), (4, "one  two\nthree"), (5, "so " + "la di da " * 5 + "end"), (5, "so " + "la di da " * 5 + "end"), (None, "é " * 12)]
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, runs int")
    got = sorted(((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in repetitions.collapse_repetitions(docs).collect()))
    assert got == [(0, [(0, 12, 1)], "é"), (1, [], ""), (2, [], ""), (3, [], ""), (4, [], "one two three"), *[(5, [(1, 15, 3)], "so la di da end")] * 2]
    assert repetitions.collapse_repetitions(docs.limit(0)).collect() == []
