"""Graph jobs over the ``hero_links`` adjacency lines and ``hero_names`` name lines.

Searches that need a start (and target) node take them as arguments; by default
they start from the most connected node and look for the least connected one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.operators import centrality as C
from batchlens.operators import graph as G
from batchlens.operators import reports as R
from batchlens.operators.communities import communities
from batchlens.operators.names import attach_names
from batchlens.session import checkpoint_root
from batchlens.sources.tables import read_table
from batchlens.sources.writers import with_report


def _adjacency(spark: SparkSession, folder: str) -> DataFrame:
    return G.parse_adjacency(read_table(spark, folder, "hero_links")).good


def _name_lines(spark: SparkSession, folder: str) -> DataFrame:
    return G.parse_node_names(read_table(spark, folder, "hero_names")).good


def parse_adjacency_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each good adjacency line as a node and its ordered neighbour list."""
    return _adjacency(spark, folder)


def adjacency_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Adjacency lines holding a token that is not an integer, with their text."""
    return G.parse_adjacency(read_table(spark, folder, "hero_links")).quarantine


def adjacency_edges(spark: SparkSession, folder: str) -> DataFrame:
    """One directed edge per neighbour token."""
    return G.to_edges(_adjacency(spark, folder))


def node_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbour tokens per node, over all its lines."""
    return G.node_degrees(_adjacency(spark, folder))


def node_degrees_named(spark: SparkSession, folder: str) -> DataFrame:
    """Every node's degree with its last listed name (null when it has none)."""
    names = G.node_names(_name_lines(spark, folder))
    return G.named_degrees(G.node_degrees(_adjacency(spark, folder)), names)


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many nodes have each degree."""
    return G.degree_distribution(G.node_degrees(_adjacency(spark, folder)))


def most_connected(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The node with the most links and its last listed name.  A text line goes to ``out``, if given."""
    names = G.node_names(_name_lines(spark, folder))
    return with_report(G.most_connected(G.node_degrees(_adjacency(spark, folder)), names), R.connected_report, out)


def least_connected(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The node with the fewest links and its first listed name.  A text line goes to ``out``, if given."""
    names = G.node_names(_name_lines(spark, folder))
    return with_report(G.least_connected(G.node_degrees(_adjacency(spark, folder)), names), R.connected_report, out)


def parse_node_names(spark: SparkSession, folder: str) -> DataFrame:
    """One row per node id: last and first listed name and the number of name lines."""
    return G.node_names(_name_lines(spark, folder))


def node_names_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Name lines without an integer id or without a quoted name."""
    return G.parse_node_names(read_table(spark, folder, "hero_names")).quarantine


def node_name_lookup(spark: SparkSession, folder: str, node_id: int | None = None) -> DataFrame:
    """Every name line of ``node_id``; by default the id listed on the most name lines."""
    lines = _name_lines(spark, folder)
    if node_id is None:
        counts = lines.groupBy("node_id").count()
        top = counts.orderBy(F.desc("count"), "node_id").first()
        if top is None:
            return lines.limit(0)
        node_id = top["node_id"]
    return G.lookup_name_lines(lines, node_id)


def _parsed_once(spark: SparkSession, folder: str) -> DataFrame:
    """The adjacency lines, parsed and kept for a search that reads them every round."""
    checkpoint_root(spark)
    return _adjacency(spark, folder).checkpoint()


def search_ends(adjacency: DataFrame) -> tuple[int | None, int | None]:
    """Default ``(start, target)``: the most and the least connected node; None in an empty graph."""
    degrees = G.node_degrees(adjacency)
    start, target = degrees.agg(
        F.max_by("node_id", F.struct(F.col("degree"), -F.col("node_id"))),
        F.min_by("node_id", F.struct("degree", "node_id")),
    ).first()
    return start, target


def _separation_search(
    adjacency: DataFrame, start: int | None, target: int | None, max_depth: int
) -> G.Search:
    if start is None or target is None:
        default_start, default_target = search_ends(adjacency)
        start = default_start if start is None else start
        target = default_target if target is None else target
    return G.breadth_first_search(adjacency, start, max_depth, target=target, stop_on_hit=True)


def bfs_distances(spark: SparkSession, folder: str, start: int | None = None, max_depth: int = 10) -> DataFrame:
    """Shortest directed distance from ``start`` to every node within ``max_depth``."""
    adjacency = _parsed_once(spark, folder)
    start = search_ends(adjacency)[0] if start is None else start
    return G.breadth_first_search(adjacency, start, max_depth).distances


def reachable_by_distance(spark: SparkSession, folder: str, start: int | None = None, max_depth: int = 10) -> DataFrame:
    """How many nodes lie at each distance from ``start``."""
    return G.reachable_by_distance(bfs_distances(spark, folder, start, max_depth))


def degrees_of_separation(
    spark: SparkSession, folder: str, start: int | None = None, target: int | None = None, max_depth: int = 10,
    out: str | None = None,
) -> DataFrame:
    """``(degrees, hits)``: rounds needed to reach ``target`` and the edges that reach it then.

    A text line goes to ``out``, if given.
    """
    search = _separation_search(_parsed_once(spark, folder), start, target, max_depth)
    result = spark.createDataFrame([G.separation(search)], "degrees int, hits bigint")
    return with_report(result, lambda found: R.separation_report(found, max_depth), out)


def bfs_progress(
    spark: SparkSession, folder: str, start: int | None = None, target: int | None = None, max_depth: int = 10,
    out: str | None = None,
) -> DataFrame:
    """Per round of the separation search: frontier, edges followed, records and hits.  Text lines go to ``out``, if given."""
    adjacency = _parsed_once(spark, folder)
    search = _separation_search(adjacency, start, target, max_depth)
    rows = G.progress_rows(search, adjacency, max_depth)
    result = spark.createDataFrame(
        rows, "round int, frontier_nodes bigint, edges_followed bigint, records bigint, hits bigint"
    )
    return with_report(result, R.progress_report, out)


def node_influence(spark: SparkSession, folder: str) -> DataFrame:
    """How influential each node is: links from influential nodes weigh more; with its last listed name."""
    names = G.node_names(_name_lines(spark, folder)).select("node_id", "name")
    named = attach_names(C.influence(_adjacency(spark, folder)), names, "node_id", "name", strict=False)
    return named.select("node_id", "name", "influence")


def node_closeness(spark: SparkSession, folder: str) -> DataFrame:
    """About how many nodes each one reaches within ten steps, and in how many steps on average."""
    return C.closeness(_adjacency(spark, folder))


def node_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each node's neighbours are neighbours of each other."""
    return C.clustering(_adjacency(spark, folder))


def character_communities(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Groups of nodes with more links inside than chance would give.  The modularity goes to ``out``, if given."""
    found = communities(_adjacency(spark, folder))
    return with_report(found.groups, lambda groups: R.communities_report(groups, found.modularity), out)


_PARSED = r"""
toks AS (
  SELECT line_no, line, regexp_extract_all(line, '\S+') AS tok FROM hero_links),
typed AS (
  SELECT line_no, line, tok,
         list_transform(tok, lambda t: CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END) AS ids
  FROM toks WHERE len(tok) > 0),
good AS (
  SELECT line_no, ids[1] AS node_id, ids[2:] AS neighbors FROM typed
  WHERE len(list_filter(ids, lambda x: x IS NULL)) = 0),
edges AS (SELECT node_id AS src, unnest(neighbors) AS dst FROM good),
degrees AS (SELECT node_id, CAST(sum(len(neighbors)) AS BIGINT) AS degree FROM good GROUP BY node_id),
name_lines AS (
  SELECT line_no, CASE WHEN regexp_full_match(trim(split_part(line, '"', 1)), '[+-]?[0-9]+')
                       THEN TRY_CAST(trim(split_part(line, '"', 1)) AS BIGINT) END AS node_id,
         CASE WHEN len(string_split(line, '"')) >= 3 THEN string_split(line, '"')[2] END AS name
  FROM hero_names),
good_names AS (SELECT * FROM name_lines WHERE node_id IS NOT NULL AND name IS NOT NULL),
names AS (
  SELECT node_id, arg_max(name, line_no) AS name, arg_min(name, line_no) AS first_listed_name,
         CAST(count(*) AS BIGINT) AS n_lines
  FROM good_names GROUP BY node_id),
ends AS (
  SELECT (SELECT node_id FROM degrees ORDER BY degree DESC, node_id LIMIT 1) AS start,
         (SELECT node_id FROM degrees ORDER BY degree, node_id LIMIT 1) AS target)
"""

PARSE_ADJACENCY_LINES_SQL = f"WITH {_PARSED} SELECT line_no, node_id, neighbors FROM good"
ADJACENCY_EDGES_SQL = f"WITH {_PARSED} SELECT src, dst FROM edges"
NODE_DEGREES_SQL = f"WITH {_PARSED} SELECT node_id, degree FROM degrees"
NODE_DEGREES_NAMED_SQL = f"""WITH {_PARSED}
SELECT d.node_id, n.name, d.degree FROM degrees d LEFT JOIN names n ON d.node_id = n.node_id"""
DEGREE_DISTRIBUTION_SQL = f"""WITH {_PARSED}
SELECT degree, CAST(count(*) AS BIGINT) AS n_nodes FROM degrees GROUP BY degree"""
MOST_CONNECTED_SQL = f"""WITH {_PARSED}
SELECT d.node_id, n.name, d.degree FROM degrees d JOIN names n ON d.node_id = n.node_id
WHERE d.node_id = (SELECT node_id FROM degrees ORDER BY degree DESC, node_id LIMIT 1)"""
LEAST_CONNECTED_SQL = f"""WITH {_PARSED}
SELECT d.node_id, n.first_listed_name AS name, d.degree FROM degrees d JOIN names n ON d.node_id = n.node_id
WHERE d.node_id = (SELECT node_id FROM degrees ORDER BY degree, node_id LIMIT 1)"""
PARSE_NODE_NAMES_SQL = f"WITH {_PARSED} SELECT node_id, name, first_listed_name, n_lines FROM names"
NODE_NAME_LOOKUP_SQL = f"""WITH {_PARSED}
SELECT line_no, node_id, name FROM good_names
WHERE node_id = (SELECT node_id FROM good_names GROUP BY node_id ORDER BY count(*) DESC, node_id LIMIT 1)"""

NODE_CLUSTERING_SQL = f"""WITH {_PARSED},
near AS (SELECT DISTINCT src AS a, dst AS b FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst),
closed AS (
  SELECT x.a AS node_id, CAST(count(*) AS BIGINT) AS triangles
  FROM near x JOIN near y ON x.a = y.a AND x.b < y.b JOIN near z ON z.a = x.b AND z.b = y.b GROUP BY x.a),
degree AS (SELECT a AS node_id, CAST(count(*) AS BIGINT) AS n FROM near GROUP BY a)
SELECT node_id, coalesce(n, 0) AS n_neighbours, coalesce(triangles, 0) AS triangles,
       CASE WHEN n >= 2 THEN coalesce(triangles, 0) / (n * (n - 1) / 2) END AS clustering
FROM (SELECT node_id FROM good UNION SELECT dst FROM edges) LEFT JOIN degree USING (node_id) LEFT JOIN closed USING (node_id)"""

_SEARCH = f"""WITH RECURSIVE {_PARSED},
walk(node_id, distance) AS (
  SELECT start, 0 FROM ends WHERE start IN (SELECT node_id FROM good)
  UNION
  SELECT e.dst, w.distance + 1 FROM walk w JOIN edges e ON e.src = w.node_id WHERE w.distance < 10),
dist AS (SELECT node_id, CAST(min(distance) AS INTEGER) AS distance FROM walk GROUP BY node_id),
hits AS (
  SELECT d.distance + 1 AS round, CAST(count(*) AS BIGINT) AS hits
  FROM dist d JOIN edges e ON e.src = d.node_id, ends
  WHERE e.dst = ends.target AND d.distance < 10 GROUP BY d.distance),
rounds AS (SELECT CAST(range AS INTEGER) AS round FROM range(1, 11)),
per_round AS (
  SELECT r.round,
         CAST((SELECT count(*) FROM dist WHERE distance = r.round - 1) AS BIGINT) AS frontier_nodes,
         CAST((SELECT count(*) FROM dist d JOIN edges e ON e.src = d.node_id WHERE d.distance = r.round - 1) AS BIGINT)
           AS edges_followed,
         CASE WHEN r.round = 1 THEN (SELECT count(*) FROM good)
              ELSE (SELECT count(DISTINCT node_id) FROM good)
                   + (SELECT count(*) FROM dist WHERE distance < r.round AND node_id NOT IN (SELECT node_id FROM good))
         END AS state,
         coalesce((SELECT hits FROM hits h WHERE h.round = r.round), 0) AS hits
  FROM rounds r)
"""
BFS_DISTANCES_SQL = _SEARCH + "SELECT node_id, distance FROM dist"
REACHABLE_BY_DISTANCE_SQL = _SEARCH + "SELECT distance, CAST(count(*) AS BIGINT) AS n_nodes FROM dist GROUP BY distance"
DEGREES_OF_SEPARATION_SQL = _SEARCH + """
SELECT CAST((SELECT min(round) FROM hits) AS INTEGER) AS degrees,
       CAST(coalesce((SELECT hits FROM hits ORDER BY round LIMIT 1), 0) AS BIGINT) AS hits"""
BFS_PROGRESS_SQL = _SEARCH + """
SELECT round, frontier_nodes, edges_followed, CAST(state + edges_followed AS BIGINT) AS records, CAST(hits AS BIGINT) AS hits
FROM per_round WHERE round <= coalesce((SELECT min(round) FROM hits), 10)"""
