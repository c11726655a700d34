"""Node measures against plain versions of their definitions."""

from pathlib import Path

import numpy as np
import pytest
from batchlens.operators import graph as G
from batchlens.operators.communities import communities
from batchlens.plans import graph
from tests.conftest import assert_matches_sql

# a lone hub, a chain, a ring with a way out, and lines with repeats, self-links and nodes that head no line
GRAPHS = {
    "star": [[0, *range(1, 9)], *[[i, 0] for i in range(1, 9)]],
    "chain": [[i, i + 1] for i in range(12)],
    "ring": [[0, 1], [1, 2], [2, 0, 7], [7, 8]],
    "mixed": [[1, 2, 2, 3], [2, 2, 1], [1, 4], [5], [6, 1, 9, 9]],
    "alone": [[3]],
}


def adjacency(spark, lines):
    rows = [(i, " ".join(map(str, line))) for i, line in enumerate(lines)]
    return G.parse_adjacency(spark.createDataFrame(rows, "line_no long, line string")).good


def exact_influence(lines):
    nodes = sorted({node for line in lines for node in line})
    links = np.zeros((len(nodes), len(nodes)))
    for head, *others in lines:
        for other in others:
            links[nodes.index(other), nodes.index(head)] += 1
    sums = links.sum(axis=0)
    shares = np.where(sums > 0, links / np.where(sums > 0, sums, 1), 1 / len(nodes))
    solved = np.linalg.solve(np.eye(len(nodes)) - 0.85 * shares, np.full(len(nodes), 0.15 / len(nodes)))
    return dict(zip(nodes, solved, strict=True))


def test_influence_of_the_table(spark, sf001):
    lines = [[int(t) for t in r.line.split()] for r in spark.read.parquet(f"{sf001}/hero_links.parquet").collect()]
    result = graph.node_influence(spark, sf001)
    assert result.columns == ["node_id", "name", "influence"]
    got = {r.node_id: r.influence for r in result.collect()}
    assert got == pytest.approx(exact_influence([line for line in lines if line]), rel=1e-3)


def links_of(lines):
    return {(head, other) for head, *others in lines for other in others if head != other}


def distances(lines):
    links, found = links_of(lines), {}
    for start in {node for line in lines for node in line}:
        seen, step = {start: 0}, 0
        while step < 10:
            step += 1
            new = {b for a, b in links if seen.get(a) == step - 1 and b not in seen}
            seen |= dict.fromkeys(new, step)
        found[start] = [d for node, d in seen.items() if node != start]
    return found


def test_closeness_of_the_table_is_near(spark, sf0001):
    lines = [[int(t) for t in r.line.split()] for r in spark.read.parquet(f"{sf0001}/hero_links.parquet").collect()]
    exact = distances([line for line in lines if line])
    for row in graph.node_closeness(spark, sf0001).collect():
        own = exact[row.node_id]
        assert row.n_reached == pytest.approx(len(own), rel=0.1)
        assert row.mean_distance == (pytest.approx(sum(own) / len(own), rel=0.1) if own else None)


def test_clustering_matches_duckdb_query(spark, sf001):
    assert assert_matches_sql(graph.node_clustering(spark, sf001), graph.NODE_CLUSTERING_SQL, sf001)


def modularity(lines, groups):
    pairs = {tuple(sorted(link)) for link in links_of(lines)}
    ends = [groups[n] for pair in pairs for n in pair]
    return sum(groups[a] == groups[b] for a, b in pairs) / len(pairs) - sum((ends.count(g) / len(ends)) ** 2 for g in set(ends))


def test_communities_of_two_circles(spark):
    lines = [[i, *range(5)] for i in range(5)] + [[i, *range(10, 15)] for i in range(10, 15)] + [[4, 10], [99]]
    found = communities(adjacency(spark, lines))
    groups = dict(found.groups.collect())
    assert groups == {**dict.fromkeys(range(5), 0), **dict.fromkeys(range(10, 15), 10), 99: 99}
    assert found.modularity == pytest.approx(modularity(lines, groups))
    alone = communities(adjacency(spark, [[3], [4, 4]]))
    assert dict(alone.groups.collect()) == {3: 3, 4: 4} and alone.modularity == 0


def test_communities_of_the_table(spark, sf001, tmp_path):
    lines = [[int(t) for t in r.line.split()] for r in spark.read.parquet(f"{sf001}/hero_links.parquet").collect()]
    groups = dict(graph.character_communities(spark, sf001, out=str(tmp_path / "report")).collect())
    assert set(groups) == {node for line in lines for node in line}
    assert modularity([line for line in lines if line], groups) > 0.07
    assert "modularity 0.1" in spark.read.text(str(tmp_path / "report")).first()[0]
