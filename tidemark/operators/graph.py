"""Connected components of an undirected graph with DataFrame joins.

Uses the alternating Large-Star / Small-Star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014). Each round is one
aggregate (the smallest neighbour of every node) and one join, and the number
of rounds grows with the logarithm of the component size, not its diameter.
At the fixed point every node links straight to the smallest node of its
component. Each round's edges are checkpointed to the shared checkpoint
folder, so lineage stays short and a lost executor recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import scratch_root


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = _both_ways(edges)
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    # Duplicate links are harmless here; the Small-Star step that follows
    # removes them in its own shuffle.
    return (both.join(low, "u").where(F.col("v") > F.col("u"))
                .select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    low = down.groupBy("u").agg(F.min("v").alias("m"))
    linked = down.join(low, "u")
    out = (linked.select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(low.select("u", F.col("m").alias("v"))))
    return out.where(F.col("u") != F.col("v")).distinct()


def _signature(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.xxhash64("u", "v") % F.lit(1 << 40)).alias("h")).first()
    return row["n"], row["h"]


def connected_components(edges: DataFrame, src: str, dst: str, node: str = "node",
                         group: str = "group_id", max_rounds: int = 200) -> DataFrame:
    """(node, smallest node of its component) for every node that has an edge.

    ``edges`` holds undirected links ``src``—``dst``; rows with a NULL end are
    ignored. The loop on the driver only compares a count and a checksum per
    round.
    """
    scratch_root(edges.sparkSession)  # make sure a shared checkpoint folder is set
    e = (edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
              .select(F.col(src).alias("u"), F.col(dst).alias("v")))
    nodes = e.select(F.col("u").alias(node)).unionByName(e.select(F.col("v").alias(node))).distinct()
    current = e.where(F.col("u") != F.col("v")).distinct().checkpoint()
    sig = _signature(current)
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(current)).checkpoint()
        new_sig = _signature(nxt)
        current = nxt
        if new_sig == sig:
            break
        sig = new_sig
    else:
        raise RuntimeError("connected components did not converge")
    # At the fixed point each edge is (node, component minimum) with node > minimum.
    star = current.groupBy("u").agg(F.min("v").alias("_m"))
    return (nodes.join(star, nodes[node] == star["u"], "left")
                 .select(nodes[node], F.coalesce(F.col("_m"), nodes[node]).alias(group)))
