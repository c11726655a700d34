import pytest

from batchlens.operators import graph as G
from batchlens.plans import graph as P
from tests.conftest import assert_matches_sql

JOBS = [
    "parse_adjacency_lines",
    "adjacency_edges",
    "node_degrees",
    "node_degrees_named",
    "degree_distribution",
    "most_connected",
    "least_connected",
    "parse_node_names",
    "node_name_lookup",
    "bfs_distances",
    "reachable_by_distance",
    "degrees_of_separation",
    "bfs_progress",
]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_duckdb_query(spark, sf001, name):
    expected = assert_matches_sql(getattr(P, name)(spark, sf001), getattr(P, name.upper() + "_SQL"), sf001)
    assert expected


LINES = ["1 2", "1 3", "2 4", "3 4", "4 5", "5 1 7 7", "8", "9"]


@pytest.fixture()
def small_graph(spark):
    rows = [(i + 1, line) for i, line in enumerate(LINES)]
    lines = spark.createDataFrame(rows, "line_no long, line string")
    return G.parse_adjacency(lines).good


def test_parsing_ignores_separators_and_quarantines_bad_lines(spark):
    rows = [(1, "1 2 3 "), (2, "1\t2  3"), (3, "   "), (4, "4 x 5"), (5, "7")]
    parsed = G.parse_adjacency(spark.createDataFrame(rows, "line_no long, line string"))
    good = {r.line_no: (r.node_id, r.neighbors) for r in parsed.good.collect()}
    assert good == {1: (1, [2, 3]), 2: (1, [2, 3]), 5: (7, [])}
    assert [tuple(r) for r in parsed.quarantine.collect()] == [(4, "4 x 5")]


def test_edges_skip_blank_lines(spark):
    rows = [(1, "1 2 2"), (2, ""), (3, "  \t "), (4, "3")]
    edges = G.to_edges(G.parse_adjacency(spark.createDataFrame(rows, "line_no long, line string")).good)
    assert sorted(tuple(r) for r in edges.collect()) == [(1, 2), (1, 2)]


def test_degrees_keep_zero_and_skip_neighbour_only_nodes(small_graph):
    degrees = dict(G.node_degrees(small_graph).collect())
    assert degrees == {1: 2, 2: 1, 3: 1, 4: 1, 5: 3, 8: 0, 9: 0}


def test_distances_from_one(small_graph):
    search = G.breadth_first_search(small_graph, 1)
    assert dict(search.distances.collect()) == {1: 0, 2: 1, 3: 1, 4: 2, 5: 3, 7: 4}


@pytest.mark.parametrize(
    "start,target,expected",
    [(1, 4, (2, 2)), (1, 5, (3, 1)), (1, 7, (4, 2)), (1, 1, (4, 1)), (1, 8, (None, 0)), (7, 1, (None, 0))],
)
def test_separation(small_graph, start, target, expected):
    search = G.breadth_first_search(small_graph, start, target=target, stop_on_hit=True)
    assert G.separation(search) == expected


def test_progress_records(small_graph):
    search = G.breadth_first_search(small_graph, 1, target=7, stop_on_hit=True)
    rows = G.progress_rows(search, small_graph)
    assert [r[3] for r in rows] == [10, 9, 8, 10]
    assert [r[4] for r in rows] == [0, 0, 0, 2]


def test_progress_lists_idle_rounds_until_depth(small_graph):
    search = G.breadth_first_search(small_graph, 1, target=8, stop_on_hit=True)
    rows = G.progress_rows(search, small_graph)
    assert len(rows) == 10 and rows[-1][1:3] == (0, 0)


def test_depth_limit_on_a_chain(spark):
    rows = [(i + 1, f"{i} {i + 1}") for i in range(11)]
    chain = G.parse_adjacency(spark.createDataFrame(rows, "line_no long, line string")).good
    found = G.breadth_first_search(chain, 0, target=10, stop_on_hit=True)
    missed = G.breadth_first_search(chain, 0, target=11, stop_on_hit=True)
    assert G.separation(found) == (10, 1) and G.separation(missed) == (None, 0)
    assert G.breadth_first_search(chain, 0).distances.count() == 11


def test_frontier_join_without_broadcast_gives_same_distances(small_graph):
    a = G.breadth_first_search(small_graph, 1).distances
    b = G.breadth_first_search(small_graph, 1, broadcast_frontier_rows=0).distances
    c = G.breadth_first_search(small_graph, 1, broadcast_frontier_rows=0, hub_edges=1).distances
    assert sorted(a.collect()) == sorted(b.collect()) == sorted(c.collect())


def test_salted_hub_search_equals_broadcast_search(spark, sf001):
    adjacency = P._adjacency(spark, sf001)
    start, target = P.search_ends(adjacency)
    plain = G.breadth_first_search(adjacency, start, target=target)
    salted = G.breadth_first_search(adjacency, start, target=target, broadcast_frontier_rows=0, hub_edges=5)
    assert sorted(plain.distances.collect()) == sorted(salted.distances.collect())
    assert plain.rounds == salted.rounds


def test_strict_names_fail_on_missing_node(spark, small_graph):
    # made-up name lines for the test
    lines = spark.createDataFrame([(1, '8 "EIGHT"'), (2, '5 "FIVE" ')], "line_no long, line string")
    names = G.node_names(G.parse_node_names(lines).good)
    degrees = G.node_degrees(small_graph)
    assert G.most_connected(degrees, names).first()["name"] == "FIVE"
    assert G.least_connected(degrees, names).first()["name"] == "EIGHT"
    no_names = G.node_names(G.parse_node_names(lines.where("line_no = 2")).good)
    with pytest.raises(Exception, match="no name for node 8"):
        G.least_connected(degrees, no_names).collect()


def test_names_keep_last_and_first_and_quarantine_malformed(spark):
    # made-up name lines for the test
    rows = [(1, '3 "ALPHA"'), (2, ' 3 "BÉTA/X" '), (3, 'no id "X"'), (4, "4 unquoted"), (5, '4 "D"')]
    parsed = G.parse_node_names(spark.createDataFrame(rows, "line_no long, line string"))
    names = {r.node_id: (r.name, r.first_listed_name, r.n_lines) for r in G.node_names(parsed.good).collect()}
    assert names == {3: ("BÉTA/X", "ALPHA", 2), 4: ("D", "D", 1)}
    assert sorted(r.line_no for r in parsed.quarantine.collect()) == [3, 4]


def test_search_in_an_empty_graph_reaches_nothing(spark, small_graph):
    empty = small_graph.limit(0)
    assert P.search_ends(empty) == (None, None)
    search = G.breadth_first_search(empty, None, target=None, stop_on_hit=True)
    assert search.distances.count() == 0 and G.separation(search) == (None, 0)
