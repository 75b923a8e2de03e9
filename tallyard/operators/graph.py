"""Connected components of a large graph, as iterated DataFrame joins.

Nodes are 64-bit ids.  Groups of nodes that share a value (a phone, an
email) are linked through a star: every member points at the group's
smallest node, so a value shared by a million nodes adds a million edges,
not a trillion pairs.

Components are found by alternating two steps on the edges, large-star and small-star (Kiveris
et al., 2014).  Each points the neighbours of a node at the smallest node among them: first the
larger neighbours, then the smaller ones.  Long chains fold up instead of being walked, so the
number of rounds grows with the logarithm of their length.  At the end every edge joins a node to
the smallest node of its component.  The edges are checkpointed every round to cut lineage and
survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.session import checkpoint_dir


def star_edges(membership: DataFrame, node: str, key: str) -> DataFrame:
    """Edges linking every node to the smallest node sharing its key.

    ``membership`` has one row per (node, key) fact; null keys link nothing.
    """
    m = membership.where(F.col(key).isNotNull()).select(node, key).distinct()
    hub = m.groupBy(key).agg(F.min(node).alias("_hub"))
    return m.join(hub, key).select(F.col(node).alias("src"), F.col("_hub").alias("dst"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("least"))
    return (both.join(least, "src").where(F.col("dst") > F.col("src"))
            .select(F.col("dst").alias("src"), F.col("least").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them; edges point downwards."""
    least = edges.groupBy("src").agg(F.min("dst").alias("least"))
    neighbours = (edges.join(least, "src").where(F.col("dst") != F.col("least"))
                  .select(F.col("dst").alias("src"), F.col("least").alias("dst")))
    return neighbours.unionByName(least.withColumnRenamed("least", "dst")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst``.
    Returns ``node``, ``component``.
    """
    checkpoint_dir(nodes.sparkSession)
    stars = (edges.where(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
             .distinct().checkpoint())
    known = None
    while True:
        state = tuple(stars.agg(
            F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())
        if state == known or not state[0]:
            break
        known = state
        stars = _small_star(_large_star(stars)).checkpoint()
    return (nodes.select("node").distinct()
            .join(stars.select(F.col("src").alias("node"), F.col("dst").alias("least")), "node", "left")
            .select("node", F.coalesce("least", "node").alias("component")))
