"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.llm.scratch import saved


# A node with more links than this, or with more than a share of all, has its smallest neighbour sent to every task.
HUB_LINKS = 1_000
HUB_SHARE = 100_000


def _with_least(links: DataFrame, total: int) -> DataFrame:
    """``links`` (u, v) with ``m``, the smallest neighbour of u.

    At most HUB_SHARE nodes have so many links that their smallest neighbour is
    broadcast, so no task has to take in all links of a hub.
    """
    least = links.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n"))
    limit = max(HUB_LINKS, total // HUB_SHARE)
    hubs = least.where(F.col("n") > limit).select("u", F.col("m").alias("of_hub"))
    marked = links.join(F.broadcast(hubs), "u", "left")
    others = marked.where("of_hub is null").select("u", "v").join(least.where(F.col("n") <= limit).select("u", "m"), "u")
    return marked.where("of_hub is not null").select("u", "v", F.col("of_hub").alias("m")).unionByName(others)


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every linked node: the smallest node reachable from it.

    Two steps alternate until nothing changes: each node points its larger
    neighbours, then its smaller ones, to the smallest node next to it.  A step is one
    aggregation and one join over the links; no hub's links meet in one place.
    Links with a null end and links of a node to itself count for nothing.
    """
    edges = saved(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct(), "links")
    total = edges.count()
    while True:
        both = _with_least(edges.union(edges.select("v", "u")), 2 * total)
        larger = both.where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        smaller = _with_least(larger, total).select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        after = saved(smaller.distinct(), "links")
        before, total = total, after.count()
        settled = total == before and after.join(edges, ["u", "v"], "left_anti").isEmpty()
        edges = after
        if settled:
            return edges.union(edges.select("v", "v").distinct()).toDF("node", "component")
