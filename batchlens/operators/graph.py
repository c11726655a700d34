"""Adjacency lines, node degrees, node names and breadth-first search.

An adjacency line is a node id followed by the ids it links to.  A node may head
several lines (its links are the union, repeats kept) and nodes that head no
line can still be linked to.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.functions.parsing import all_present, integer_tokens, quoted_name, whitespace_tokens
from batchlens.operators.names import attach_names
from batchlens.operators.ranking import top_k
from batchlens.session import checkpoint_root

# A frontier of at most this many nodes is broadcast to the tasks scanning the
# edges, so the edge table is never shuffled for it.  The count is measured
# each round before the join.
BROADCAST_FRONTIER_ROWS = 2_000_000
# Beyond that, sources with more edges than this are split over several join
# keys, so a hub's edges do not all meet in one task.
HUB_EDGES = 100_000


@dataclass
class Parsed:
    """Rows that parsed, and the lines set aside with their text."""

    good: DataFrame
    quarantine: DataFrame


def parse_adjacency(lines: DataFrame, line: str = "line", line_no: str = "line_no") -> Parsed:
    """``(line_no, node_id, neighbors)`` per non-blank line.

    Lines are cut at runs of whitespace.  A blank line is skipped; a line with a
    token that is not a 64-bit integer goes to the quarantine with its text.
    """
    tokens = whitespace_tokens(line)
    parsed = lines.select(line_no, line, tokens.alias("_tokens")).where(F.size("_tokens") > 0)
    parsed = parsed.withColumn("_ids", integer_tokens(F.col("_tokens")))
    ok = all_present(F.col("_ids"))
    good = parsed.where(ok).select(
        line_no,
        F.get("_ids", 0).alias("node_id"),
        # safe on empty arrays too: Catalyst may evaluate this below the blank-line filter
        F.slice("_ids", F.lit(2), F.greatest(F.size("_ids") - 1, F.lit(0))).alias("neighbors"),
    )
    bad = parsed.where(~ok).select(line_no, line)
    return Parsed(good, bad)


def to_edges(adjacency: DataFrame) -> DataFrame:
    """``(src, dst)``: one directed edge per listed neighbour; repeats and self-links kept."""
    return adjacency.select(F.col("node_id").alias("src"), F.explode("neighbors").alias("dst"))


def node_degrees(adjacency: DataFrame) -> DataFrame:
    """``(node_id, degree)``: neighbour tokens summed over a node's lines.

    A line holding only its id adds 0, so such nodes keep a row of degree 0;
    nodes that only appear as neighbours have no row.
    """
    return adjacency.groupBy("node_id").agg(F.sum(F.size("neighbors")).cast("long").alias("degree"))


def degree_distribution(degrees: DataFrame) -> DataFrame:
    """``(degree, n_nodes)``: how many nodes have each degree."""
    return degrees.groupBy("degree").agg(F.count(F.lit(1)).alias("n_nodes"))


def parse_node_names(lines: DataFrame, line: str = "line", line_no: str = "line_no") -> Parsed:
    """``(line_no, node_id, name)`` per ``ID "NAME"`` line; other lines are quarantined."""
    ident, name = quoted_name(line)
    parsed = lines.select(line_no, line, ident.alias("node_id"), name.alias("name"))
    ok = F.col("node_id").isNotNull() & F.col("name").isNotNull()
    return Parsed(parsed.where(ok).select(line_no, "node_id", "name"), parsed.where(~ok).select(line_no, line))


def node_names(name_lines: DataFrame) -> DataFrame:
    """``(node_id, name, first_listed_name, n_lines)``: the last and first name of each id."""
    return name_lines.groupBy("node_id").agg(
        F.max_by("name", "line_no").alias("name"),
        F.min_by("name", "line_no").alias("first_listed_name"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def lookup_name_lines(name_lines: DataFrame, node_id: int) -> DataFrame:
    """Every name line of one id, as ``(line_no, node_id, name)``."""
    return name_lines.where(F.col("node_id") == F.lit(node_id).cast("long")).select("line_no", "node_id", "name")


def named_degrees(degrees: DataFrame, names: DataFrame) -> DataFrame:
    """``(node_id, name, degree)``; the name is null for an id without a name line."""
    named = attach_names(degrees, names.select("node_id", "name"), "node_id", "name", strict=False)
    return named.select("node_id", "name", "degree")


def most_connected(degrees: DataFrame, names: DataFrame) -> DataFrame:
    """The node of largest degree, ties to the smaller id, named from its last name line.

    Fails when that node has no name line.
    """
    top = top_k(degrees, [F.desc("degree"), F.asc("node_id")], 1).drop("rank")
    named = attach_names(top, names.select("node_id", "name"), "node_id", "name", strict=True, what="node")
    return named.select("node_id", "name", "degree")


def least_connected(degrees: DataFrame, names: DataFrame) -> DataFrame:
    """The node of smallest degree, ties to the smaller id, named from its first name line.

    Fails when that node has no name line.
    """
    low = top_k(degrees, [F.asc("degree"), F.asc("node_id")], 1).drop("rank")
    first = names.select("node_id", F.col("first_listed_name").alias("name"))
    named = attach_names(low, first, "node_id", "name", strict=True, what="node")
    return named.select("node_id", "name", "degree")


@dataclass
class Round:
    """Size of one search round: round r expands the nodes at distance r - 1."""

    round: int
    frontier_nodes: int
    edges_followed: int
    hits: int


@dataclass
class Search:
    """Outcome of a breadth-first search."""

    distances: DataFrame
    rounds: list[Round] = field(default_factory=list)
    seeded: bool = True

    @property
    def first_hit(self) -> Round | None:
        return next((r for r in self.rounds if r.hits > 0), None)


DISTANCE_SCHEMA = "node_id bigint, distance int"


def breadth_first_search(
    adjacency: DataFrame,
    start: int | None,
    max_depth: int = 10,
    target: int | None = None,
    stop_on_hit: bool = False,
    broadcast_frontier_rows: int = BROADCAST_FRONTIER_ROWS,
    hub_edges: int = HUB_EDGES,
) -> Search:
    """Directed, unweighted search from ``start`` over ``adjacency`` rows.

    Each round joins the frontier with the edges, marks the reached nodes as
    seen before or new and checkpoints that table, so the plan stays one round
    deep and a lost executor only recomputes the current round; the round's
    counts come from one aggregate over it.  Every round reads ``adjacency``, so
    pass a saved or checkpointed table.  The loop ends after ``max_depth`` rounds, when a round
    reaches nothing new, or (with ``stop_on_hit``) after the first round whose
    followed edges enter ``target``.  A start that heads no line, or
    None, reaches nothing.  Only per-round counts come back to the driver.
    """
    spark = adjacency.sparkSession
    checkpoint_root(spark)
    if adjacency.where(F.col("node_id") == F.lit(start).cast("long")).isEmpty():
        return Search(spark.createDataFrame([], DISTANCE_SCHEMA), [], seeded=False)
    seed = spark.createDataFrame([(int(start), 0)], DISTANCE_SCHEMA)
    edges = to_edges(adjacency)
    hubs = None
    parts = [seed]
    frontier, frontier_n = seed, 1
    rounds: list[Round] = []
    for depth in range(1, max_depth + 1):
        if frontier_n == 0:
            break
        if frontier_n > broadcast_frontier_rows and hubs is None:
            hubs = _hubs(edges, hub_edges)
        reached = expand_frontier(frontier, edges, broadcast=frontier_n <= broadcast_frontier_rows, hubs=hubs)
        marked = merge_visited(reached, _union(parts)).checkpoint(eager=True)
        hit_expr = F.sum(F.when(F.col("dst") == F.lit(target), F.col("mult"))) if target is not None else F.lit(0)
        total, hits, fresh = marked.agg(
            F.sum("mult"), hit_expr, F.count(F.when(F.col("_seen").isNull(), 1))
        ).first()
        rounds.append(Round(depth, frontier_n, int(total or 0), int(hits or 0)))
        if stop_on_hit and hits:
            break
        frontier = marked.where(F.col("_seen").isNull()).select(
            F.col("dst").alias("node_id"), F.lit(depth).cast("int").alias("distance")
        )
        frontier_n = int(fresh)
        if frontier_n:
            parts.append(frontier)
    return Search(_union(parts), rounds)


def shortest_chain(adjacency: DataFrame, start: int | None, target: int | None, max_steps: int = 10) -> list[int]:
    """The nodes of the shortest directed path from ``start`` to ``target``; empty without one of ``max_steps`` links.

    Of equally short paths, the one with the smallest ids, compared from the start on.
    A search backwards from the target gives each node its distance to it; the path
    then takes the smallest neighbour that is one link nearer, so only one id per
    link comes back to the driver.
    """
    if start is None or target is None:
        return []
    if start == target:
        return [start]
    edges = to_edges(adjacency)
    backwards = edges.select(F.col("dst").alias("node_id"), F.array("src").alias("neighbors"))
    search = breadth_first_search(backwards, target, max_steps, target=start, stop_on_hit=True)
    if search.first_hit is None:
        return []
    chain = [start]
    for left in reversed(range(search.first_hit.round)):
        nearer = search.distances.where(F.col("distance") == left).select(F.col("node_id").alias("dst"))
        nexts = edges.where(F.col("src") == F.lit(chain[-1]).cast("long")).join(nearer, "dst", "left_semi")
        chain.append(nexts.agg(F.min("dst")).first()[0])
    return chain


def expand_frontier(frontier: DataFrame, edges: DataFrame, broadcast: bool = True,
                    hubs: DataFrame | None = None) -> DataFrame:
    """``(dst, mult)``: nodes one edge away from the frontier, with the number of edges reaching each.

    A small frontier is broadcast to the tasks scanning the edges; a large one
    is joined by shuffle, with hub sources salted when ``hubs`` is given.
    """
    if broadcast:
        side = F.broadcast(frontier.select(F.col("node_id").alias("src")))
        followed = edges.join(side, on="src", how="left_semi")
    elif hubs is not None:
        followed = _salted_follow(edges, frontier, hubs)
    else:
        followed = edges.join(frontier.select(F.col("node_id").alias("src")), on="src", how="left_semi")
    return followed.groupBy("dst").agg(F.count(F.lit(1)).alias("mult"))


def merge_visited(reached: DataFrame, visited: DataFrame) -> DataFrame:
    """``(dst, mult, _seen)``: reached nodes marked as visited before (``_seen``) or new (null).

    The new ones become the next frontier at the next distance; a node once
    visited is never reopened, so its first, smallest distance stands.
    """
    seen = visited.select(F.col("node_id").alias("dst"), F.lit(True).alias("_seen"))
    return reached.join(seen, on="dst", how="left")


def _hubs(edges: DataFrame, hub_edges: int) -> DataFrame:
    """``(src, _nb)``: sources with more than ``hub_edges`` edges and their number of salts.

    At most ``edges / hub_edges`` sources qualify, which bounds the broadcast.
    """
    total = edges.count()
    threshold = max(hub_edges, total // 100_000 + 1)
    counts = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_e")).where(F.col("_e") > threshold)
    return F.broadcast(counts.select("src", F.ceil(F.col("_e") / threshold).alias("_nb")))


def _salted_follow(edges: DataFrame, frontier: DataFrame, hubs: DataFrame) -> DataFrame:
    """Edges leaving the frontier, joined on ``(src, salt)``: a hub's edges spread over its salts."""
    salted = edges.join(hubs, on="src", how="left").withColumn(
        "_salt", F.pmod(F.xxhash64("dst"), F.coalesce("_nb", F.lit(1)))
    )
    side = frontier.select(F.col("node_id").alias("src")).join(hubs, on="src", how="left").select(
        "src", F.explode(F.sequence(F.lit(0), F.coalesce("_nb", F.lit(1)) - 1)).alias("_salt")
    )
    return salted.join(side, on=["src", "_salt"], how="left_semi").select("src", "dst")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reachable_by_distance(distances: DataFrame) -> DataFrame:
    """``(distance, n_nodes)``: nodes at each shortest distance."""
    return distances.groupBy("distance").agg(F.count(F.lit(1)).alias("n_nodes"))


def separation(search: Search) -> tuple[int | None, int]:
    """``(degrees, hits)``: first round whose followed edges enter the target, and how many do."""
    hit = search.first_hit
    return (hit.round, hit.hits) if hit else (None, 0)


def progress_rows(search: Search, adjacency: DataFrame, max_depth: int = 10) -> list[tuple[int, int, int, int, int]]:
    """Per round ``(round, frontier_nodes, edges_followed, records, hits)``.

    ``records`` counts the state rows plus the edges followed: the non-blank
    lines in round 1, afterwards the distinct ids that head a line or were
    reached at a distance below the round.  Rounds after the frontier empties
    are idle and still listed, up to the first round with a hit.
    """
    n_lines = adjacency.count()
    heads = adjacency.select("node_id").distinct()
    n_heads = heads.count()
    outside = dict(
        search.distances.join(heads, on="node_id", how="left_anti").groupBy("distance").count().collect()
    ) if search.seeded else {}
    done = {r.round: r for r in search.rounds}
    rows = []
    for r in range(1, max_depth + 1):
        step = done.get(r, Round(r, 0, 0, 0))
        state = n_lines if r == 1 else n_heads + sum(n for d, n in outside.items() if d < r)
        rows.append((r, step.frontier_nodes, step.edges_followed, state + step.edges_followed, step.hits))
        if step.hits > 0:
            break
    return rows
