"""Near-duplicate groups and components against plain Python; all texts are made up for the tests."""

import random
from itertools import combinations

import pytest

from batchlens.llm import components, near_duplicates


def plain_components(nodes, links):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


@pytest.mark.parametrize("hub", [1, 1_000])
def test_components_with_hubs(spark, monkeypatch, hub):
    monkeypatch.setattr(components, "HUB_LINKS", hub)
    rng = random.Random(hub)
    links = [(50, i) for i in range(60, 90)] + [(rng.randrange(50), rng.randrange(50)) for _ in range(30)] + [(None, 3), (7, 7)]
    found = dict(components.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert found == plain_components({n for link in real for n in link}, real)


@pytest.mark.parametrize("broadcast", [0, 4_000_000])
def test_groups_equal_all_pairs(spark, monkeypatch, broadcast):
    monkeypatch.setattr(near_duplicates, "BROADCAST_MEETINGS", broadcast)
    rng = random.Random(3)
    texts = []
    for _ in range(12):
        words = [f"w{rng.randrange(80)}" for _ in range(rng.randrange(1, 70))]
        for _ in range(4):
            texts.append(" ".join(words))
            words = [w if rng.random() > 0.02 else "new" for w in words]
    texts += [None, " ", "Two words", "two  WORDS"]

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    sets = [shingles(t) for t in texts]
    links = [(i, j) for i, j in combinations(range(len(sets)), 2) if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    least = plain_components(range(len(texts)), links)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicates(rows, shingle_words=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(s), least[i], least[i] == i) for i, s in enumerate(sets)}
