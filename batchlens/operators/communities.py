"""Communities: groups of nodes with more links inside than chance would give."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.operators.centrality import all_nodes, neighbour_pairs
from batchlens.operators.graph import BROADCAST_FRONTIER_ROWS
from batchlens.sources.tables import kept


@dataclass
class Communities:
    """``groups`` is ``(node_id, community)``, a community being named by its smallest node."""

    groups: DataFrame
    modularity: float


def communities(adjacency: DataFrame, max_rounds: int = 20) -> Communities:
    """Groups found by moving nodes to where they add most to the modularity.

    At first every node is a group of its own.  In each round, half of the nodes, chosen by
    a hash, move to the group of a neighbour if that beats their own: where they have the most
    links beyond what the sizes of both make likely (ties go to the smaller name).  The other half stands still, so that
    neighbours don't swap places.  The rounds end when nothing moves twice in a row, or after ``max_rounds``;
    the best grouping seen is returned.  A node without neighbours stays alone.

    Modularity is the share of neighbour pairs inside groups less what chance would give.
    """
    pairs = neighbour_pairs(adjacency)
    links = kept(pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).toDF("node_id", "other"))
    ends = links.count()
    degrees = links.groupBy("node_id").agg(F.count(F.lit(1)).alias("degree"))
    own = kept(all_nodes(adjacency).join(degrees, "node_id", "left").select("node_id", F.col("node_id").alias("own"), F.coalesce("degree", F.lit(0).cast("long")).alias("degree"), F.lit(0).alias("turn")))
    small = own.count() <= BROADCAST_FRONTIER_ROWS
    best, quality, still = own, 0.0, 0
    for _ in range(max_rounds + 1 if ends else 0):
        groups, sizes = own.select(F.col("node_id").alias("other"), F.col("own").alias("community")), own.groupBy(F.col("own").alias("community")).agg(F.sum("degree").alias("total"))
        near = links.join(F.broadcast(groups) if small else groups, "other").select("node_id", "community", F.lit(1).alias("n"))
        options = near.unionByName(own.select("node_id", F.col("own").alias("community"), F.lit(0).alias("n"))).groupBy("node_id", "community").agg(F.sum("n").alias("n"))
        scored = options.join(F.broadcast(sizes) if small else sizes, "community").join(F.broadcast(own) if small else own, "node_id")
        inside = F.col("community") == F.col("own")
        gain = F.col("n") - F.col("degree") * (F.col("total") - F.when(inside, F.col("degree")).otherwise(0)) / ends
        chosen = scored.groupBy("node_id", "own", "degree", "turn").agg(
            F.max_by("community", F.struct(gain, -F.col("community"))).alias("chosen"),
            F.sum(F.when(inside, F.col("n") / ends - F.col("degree") * F.col("total") / ends / ends)).alias("quality"),
        )
        # the number of the round is a column, so that Spark can use its compiled code again
        turns = F.pmod(F.xxhash64("node_id", F.floor(F.col("turn") / 2)), F.lit(2)) == F.col("turn") % 2
        after = kept(chosen.select("node_id", F.when(turns, F.col("chosen")).otherwise(F.col("own")).alias("own"), "degree", (F.col("turn") + 1).alias("turn"), (turns & (F.col("chosen") != F.col("own"))).alias("moved"), "quality"))
        reached, moved = after.agg(F.sum("quality"), F.count_if("moved")).first()
        if reached > quality:
            best, quality = own, reached
        own, still = after.select("node_id", "own", "degree", "turn"), 0 if moved else still + 1
        if still == 2:
            break
    names = best.groupBy("own").agg(F.min("node_id").alias("community"))
    return Communities(best.join(names, "own").select("node_id", "community"), quality)
