"""Influence in a network: a node counts for more when influential nodes link to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import saved, session_conf


def influence(links: DataFrame, source: str, target: str, weight: str, damping: float = 0.85,
              tolerance: float = 1e-5, rounds: int = 12) -> DataFrame:
    """(node, influence) of every node of a weighted, directed network; the influences sum to 1.

    Each node passes ``damping`` of its influence on, shared by link weight. The
    rest, and what nodes without outgoing links would pass on, goes to all nodes alike.

    What goes to all alike only scales the result. So every node starts with 1,
    each round adds what the last round's additions pass on, and the sum is
    brought to 1 at the end. A round is one join and one aggregate; ``rounds`` of
    them make a job. From one job to the next, additions shrink by a factor that
    stays between its smallest and its largest value, which bounds all that is
    still to come. Jobs end when these bounds differ by no more than
    ``tolerance`` of any node's influence.
    """
    out = links.groupBy(F.col(source).alias("from")).agg(F.sum(weight).alias("_out"))
    shares = (links.select(F.col(source).alias("from"), F.col(target).alias("to"), F.col(weight).alias("_w")).join(out, "from")
                   .select("from", "to", (F.lit(damping) * F.col("_w") / F.col("_out")).alias("share")))
    nodes = shares.select(F.explode(F.array("from", "to")).alias("node")).distinct()
    # A node also hands its own sums on to itself, by a row without a share.
    ways = saved(shares.unionByName(nodes.select(F.col("node").alias("from"), F.col("node").alias("to"), F.lit(None).cast("double").alias("share"))), "ways")
    now = ways.where("share IS NULL").select("from", F.lit(1.0).alias("r"), F.lit(1.0).alias("last"), F.lit(0.0).alias("added"), F.lit(0.0).alias("before"))
    least = damping ** rounds / (1 - damping ** rounds)
    # Deriving filters from a chain of rounds takes far longer than running them. In a
    # small network, so does planning each step anew.
    settings = {"spark.sql.constraintPropagation.enabled": "false"}
    if ways.count() < 500_000:
        settings |= {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "1"}
    with session_conf(links.sparkSession, settings):
        now, to_come = _rounds(now, ways, rounds, tolerance, least)
    full = now.select(F.col("from").alias("node"), (F.col("r") + F.col("added") * to_come).alias("r"))
    return full.select("node", (F.col("r") / full.agg(F.sum("r")).scalar()).alias("influence"))


def _rounds(now: DataFrame, ways: DataFrame, rounds: int, tolerance: float, least: float) -> tuple[DataFrame, float]:
    """The sums when rounds end, and how many times the last job's additions are still to come."""
    while True:
        now = now.select("from", "r", "last", F.lit(0.0).alias("added"), F.col("added").alias("before"))
        for _ in range(rounds):
            passed, own = F.coalesce(F.col("last") * F.col("share"), F.lit(0.0)), F.col("share").isNull()
            kept = lambda c: F.when(own, F.col(c)).otherwise(0.0)
            now = (now.join(ways, "from").groupBy(F.col("to").alias("from"))
                      .agg(F.sum(kept("r") + passed).alias("r"), F.sum(passed).alias("last"),
                           F.sum(kept("added") + passed).alias("added"), F.sum(kept("before")).alias("before")))
        now = saved(now, "influence")
        factor = F.col("added") / F.when(F.col("before") > 0, F.col("before"))
        low, high, largest, total = now.agg(F.min(factor), F.max(factor), F.max(F.col("added") / F.col("r")), F.sum("added")).first()
        if not total or total * least <= tolerance:
            return now, 0.0
        if high is not None and high < 1 and (high / (1 - high) - low / (1 - low)) * largest <= tolerance:
            return now, (high / (1 - high) + low / (1 - low)) / 2
