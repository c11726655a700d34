"""The core algorithms against plain-Python versions written straight from their
definitions, on small random inputs with repeats and odd shapes."""

import math
from collections import defaultdict, deque

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from batchlens.operators import graph as G
from batchlens.operators import splits as X

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_search(lines, start, target, max_depth=10):
    """Distances, then (degrees, hits) and per-round records, straight from the definitions."""
    links = defaultdict(list)
    heads = []
    for toks in lines:
        heads.append(toks[0])
        links[toks[0]].extend(toks[1:])
    dist = {}
    if start in links:
        dist[start] = 0
        queue = deque([start])
        while queue:
            node = queue.popleft()
            if dist[node] == max_depth:
                continue
            for nxt in links.get(node, []):
                if nxt not in dist:
                    dist[nxt] = dist[node] + 1
                    queue.append(nxt)
    rounds = []
    for r in range(1, max_depth + 1):
        frontier = [n for n, d in dist.items() if d == r - 1]
        followed = [x for n in frontier for x in links.get(n, [])]
        hits = sum(1 for x in followed if x == target)
        state = len(lines) if r == 1 else len(set(heads) | {n for n, d in dist.items() if d < r})
        rounds.append((r, len(frontier), len(followed), state + len(followed), hits))
        if hits:
            break
    first = next((row for row in rounds if row[4]), None)
    return dist, (first[0], first[4]) if first else (None, 0), rounds


graphs = st.lists(st.lists(st.integers(0, 9), min_size=1, max_size=6), min_size=1, max_size=12)


@SETTINGS
@given(graphs, st.integers(0, 9), st.integers(0, 9))
def test_search_equals_python(spark, lines, start, target):
    rows = [(i + 1, " ".join(map(str, toks))) for i, toks in enumerate(lines)]
    adjacency = G.parse_adjacency(spark.createDataFrame(rows, "line_no long, line string")).good
    dist, separation, rounds = python_search(lines, start, target)
    search = G.breadth_first_search(adjacency, start)
    assert dict(search.distances.collect()) == dist
    stopping = G.breadth_first_search(adjacency, start, target=target, stop_on_hit=True)
    assert G.separation(stopping) == separation
    assert G.progress_rows(stopping, adjacency) == rounds


def python_cosine(rows):
    by_user = defaultdict(list)
    for u, i, r in rows:
        by_user[u].append((i, r))
    sums = defaultdict(lambda: [0.0, 0.0, 0.0, 0])
    for items in by_user.values():
        for i, ri in items:
            for j, rj in items:
                if i < j:
                    s = sums[(i, j)]
                    s[0] += ri * rj
                    s[1] += ri * ri
                    s[2] += rj * rj
                    s[3] += 1
    out = {}
    for pair, (xy, xx, yy, n) in sums.items():
        den = math.sqrt(xx) * math.sqrt(yy)
        out[pair] = (0.0 if den == 0 else xy / den, n)
    return out


ratings = st.lists(
    st.tuples(st.integers(0, 4), st.integers(0, 6), st.sampled_from([0.0, 0.5, 1.0, 2.5, 4.0, 5.0])),
    min_size=1, max_size=40,
)


def python_holdout(users, start, stop, max_test):
    seen, taken, split = defaultdict(int), 0, []
    for u in users:
        seen[u] += 1
        if (max_test <= 0 or taken < max_test) and start <= seen[u] <= stop:
            taken += 1
            split.append("test")
        else:
            split.append("train")
    return split


@SETTINGS
@given(st.lists(st.integers(0, 3), min_size=1, max_size=30), st.integers(1, 4), st.integers(0, 3),
       st.integers(0, 6))
def test_holdout_equals_python(spark, users, start, width, max_test):
    stop = start + width
    df = spark.createDataFrame([(i + 1, u) for i, u in enumerate(users)], "seq long, user long")
    got = [r.split for r in X.holdout_split(df, "user", "seq", start, stop, max_test).orderBy("seq").collect()]
    assert got == python_holdout(users, start, stop, max_test)
