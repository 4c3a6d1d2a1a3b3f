"""Sharding by vector bin packing: bytes, words and rows balanced together.

Equal texts form a group and stay together. Groups large enough to matter for
the balance are placed one by one; the others are bundled by a hash of their
text. Both kinds are bounded in number by the parameters, so the driver places
them: largest first, each into the shard where the dot product of its size with
the shard's residual capacity is highest. A group larger than a whole shard is
split into as many equal parts as needed, by a hash of doc_id.

Null texts count as empty. An empty table gives an empty table.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import running_total, staged

SIZES = ["size", "words", "rows"]
#: How much each counts in the dot product: bytes decide, the others break near ties.
WEIGHTS = np.array([8.0, 1.0, 1.0])


def place(items: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item; ``items`` has a row of sizes for each, as shares of the whole."""
    chosen = np.zeros(len(items), np.int64)
    residual = np.full((shards, items.shape[1]), 1 / shards)
    for i in np.argsort(-items.max(1), kind="stable"):
        chosen[i] = np.argmax(residual @ (WEIGHTS * items[i]))
        residual[chosen[i]] -= items[i]
    return chosen


def shard(docs: DataFrame, shards: int = 8, grain: int = 512) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0 in each shard).

    ``docs`` has doc_id, group (a hash of the text as a string), size and words.
    A group above 1 / (shards * grain) of all bytes, words or rows is placed on
    its own; there are at most 3 * shards * grain of these, and shards * grain bundles.
    """
    spark = docs.sparkSession
    docs = staged(docs.withColumn("rows", F.lit(1)), "sharding")
    whole = docs.agg(*[F.sum(c).alias(c) for c in SIZES]).first()
    share = [F.col(c) / F.lit(float(whole[c] or 1)) for c in SIZES]
    groups = docs.groupBy("group").agg(*[F.sum(c).alias(c) for c in SIZES]).withColumn("_most", F.greatest(*share))
    alone = F.col("_most") > 1 / (shards * grain)
    groups = staged(groups.select("group", *SIZES, F.when(alone, F.ceil(F.col("_most") * shards)).alias("parts")), "groups")

    bundle = F.pmod(F.xxhash64("group"), F.lit(shards * grain)).cast("string")
    large = F.broadcast(groups.where("parts is not null").select("group", "parts"))
    part = F.concat_ws("/", "group", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
    items = docs.join(large, "group", "left").withColumn("_item", F.coalesce(F.when(F.col("parts").isNotNull(), part), bundle))
    sizes = items.groupBy("_item").agg(*[F.sum(c).alias(c) for c in SIZES]).orderBy("_item").toPandas()
    placed = place(sizes[SIZES].to_numpy(float) / [float(whole[c] or 1) for c in SIZES], shards)
    where = spark.createDataFrame(list(zip(sizes["_item"].tolist(), placed.tolist())), "_item string, shard int")
    sharded = items.join(F.broadcast(where), "_item").drop("_item", "parts", "rows")
    return running_total(sharded, "shard", F.xxhash64("doc_id", "group"), F.lit(1), "slot", ties=["doc_id", "group"])
