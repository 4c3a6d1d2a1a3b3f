"""Histories with two times: when each version was valid, and when that was known.

A version that comes in changes two spans only: its own, which ends where the next
version known by then begins, and that of the version before it, which now
ends where the new one begins. So a history has at most two rows for each version.

In order of their change times, the neighbours of a version are the nearest ones
on either side that had come in by then. Versions are dealt out in that order,
in pieces of equal size, whatever keys they have. A piece finds the neighbours in it
in one pass. Where a key goes on in other pieces, their earliest arrivals tell
which one holds the neighbour, and that one is asked. These are few: late
versions, and the earliest one of a piece.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType, TimestampNTZType

from tidemark.operators.joins import sized
from tidemark.session import saved


def nearest_arrived(groups: np.ndarray, arrived: np.ndarray) -> np.ndarray:
    """For each item, the position of the nearest one before it in its group that arrived no later; -1 if none."""
    found, open_, group = [], [], None
    times = arrived.tolist()
    for i, (own, time) in enumerate(zip(groups.tolist(), times)):
        if own != group:
            open_, group = [], own
        while open_ and times[open_[-1]] > time:
            open_.pop()
        found.append(open_[-1] if open_ else -1)
        open_.append(i)
    return np.array(found, dtype=np.int64)


def _asked(arrived: np.ndarray, alone: np.ndarray, others: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Of the items without a neighbour (``alone``), those that have one in another piece, and the nearest such piece.

    ``others`` holds the pieces on that side, nearest first, with their earliest arrivals.
    """
    if not others:
        return alone[:0], alone[:0]
    earliest = np.minimum.accumulate([time for _, time in others])
    # The first piece with an arrival no later than the item's is where the running minimum gets that low.
    at = np.searchsorted(-earliest, -arrived[alone])
    inside = at < len(others)
    return alone[inside], np.array([piece for piece, _ in others])[at[inside]]


def known_intervals(versions: DataFrame, key: str = "id", time: str = "updated_at", arrival: str = "inserted_at",
                    ties: Sequence[str] = ("value",), pieces: int | None = None) -> DataFrame:
    """When each version was valid, and from when to when that was how things were known.

    A known version is valid from its ``time`` to that of the next version of its
    key known at that moment, in order of ``time``, ``arrival`` and ``ties`` (NULL
    first). Gives the key, the other columns, valid_from, valid_to, known_from and
    known_to; ends are excluded, and NULL where there is none. Versions without a key or
    one of the times are left out, and exact repeats count once. ``pieces``: how many
    the versions are dealt into, by default as many as a shuffle has.
    """
    spark = versions.sparkSession
    pieces = pieces or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c).asc_nulls_first() for c in (key, time, arrival, *ties)]
    complete = versions.where(F.col(key).isNotNull() & F.col(time).isNotNull() & F.col(arrival).isNotNull()).distinct()
    # The numbers follow the order, and their high bits are the piece.
    numbered = complete.repartitionByRange(pieces, *order).sortWithinPartitions(*order).withColumn("_n", F.monotonically_increasing_id())
    placed = saved(numbered.withColumn("_piece", F.shiftright("_n", 33).cast("int")), "versions")
    slim = placed.select("_piece", "_n", F.col(key).alias("_key"), F.col(time).alias("_time"), F.col(arrival).alias("_arrived"))

    # Keys in more than one piece: at most one for each border between pieces.
    parts = slim.groupBy("_key", "_piece").agg(F.min("_arrived").alias("_first"))
    spread = (parts.groupBy("_key").agg(F.collect_list(F.struct("_piece", F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01', _first)"))).alias("parts"))
                   .where(F.size("parts") > 1))
    borders = {r["_key"]: sorted(map(tuple, r["parts"])) for r in spread.collect()}
    shared = spark.sparkContext.broadcast(borders)

    def neighbours(piece: pa.Table) -> pa.Table:
        piece = piece.sort_by("_n").combine_chunks()
        keys, n = piece["_key"].combine_chunks(), piece["_n"].to_numpy()
        own = piece["_piece"][0].as_py()
        begun, arrived = (piece[c].cast(pa.timestamp("us")).cast(pa.int64()).to_numpy() for c in ("_time", "_arrived"))
        groups = np.cumsum(np.r_[0, pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)])
        before = nearest_arrived(groups, arrived)
        after = len(n) - 1 - nearest_arrived(-groups[::-1], arrived[::-1])[::-1]
        after[after == len(n)] = -1
        first, last = (shared.value.get(keys[i].as_py(), []) for i in (0, len(n) - 1))
        left, left_piece = _asked(arrived, np.flatnonzero((before < 0) & (groups == 0)), [p for p in first[::-1] if p[0] < own])
        right, right_piece = _asked(arrived, np.flatnonzero((after < 0) & (groups == groups[-1])), [p for p in last if p[0] > own])
        plain, later = np.setdiff1d(np.arange(len(n)), right), np.flatnonzero(before >= 0)
        moments = lambda values, missing=None: pa.array(values, pa.int64(), mask=missing).cast(pa.timestamp("us"))

        def since(at, version, valid_to, asked=None) -> pa.Table:
            """Spans known from when the items ``at`` came in; another piece is asked for what is None."""
            none = lambda kind: pa.nulls(len(at), kind)
            return pa.table([none(pa.int64()) if version is None else pa.array(n[version]), keys.take(pa.array(at)), moments(arrived[at]),
                             none(pa.timestamp("us")) if valid_to is None else valid_to,
                             none(pa.int32()) if asked is None else pa.array(asked, pa.int32())], names=found.names)

        return pa.concat_tables([
            since(plain, plain, moments(begun[after[plain]], after[plain] < 0)),
            since(later, before[later], moments(begun[later])),  # the version before now ends where this one begins
            since(left, None, moments(begun[left]), left_piece),
            since(right, right, None, right_piece)])

    found = StructType([StructField("_n", LongType()), StructField("_key", versions.schema[key].dataType),
                        StructField("known_from", TimestampNTZType()), StructField("valid_to", TimestampNTZType()),
                        StructField("_asked", IntegerType())])
    spans = slim.groupBy("_piece").applyInArrow(neighbours, found)
    if borders:
        spans = saved(spans, "spans")
        spans = spans.where("_asked IS NULL").unionByName(_answered(spans.where("_asked IS NOT NULL"), slim))

    # Versions that begin at once can follow each other without a change.
    own = Window.partitionBy("_n").orderBy("known_from")
    spans = spans.groupBy("_n", "known_from").agg(F.max("valid_to").alias("valid_to"))
    changed = F.lag("known_from").over(own).isNull() | ~F.lag("valid_to").over(own).eqNullSafe(F.col("valid_to"))
    spans = (spans.withColumn("_changed", changed).where("_changed")
                  .select("_n", "valid_to", "known_from", F.lead("known_from").over(own).alias("known_to")))
    rest = [c for c in versions.columns if c not in (key, time, arrival)]
    return placed.join(spans, "_n").select(key, *rest, F.col(time).alias("valid_from"), "valid_to", "known_from", "known_to")


def _answered(questions: DataFrame, slim: DataFrame) -> DataFrame:
    """Spans whose neighbour lies in another piece: the nearest version there that had come in by then."""
    asked = sized(questions.select(F.col("_asked").alias("_piece"), "_key").distinct())
    there = slim.join(asked, ["_piece", "_key"]).select("_piece", "_key", F.col("_arrived").alias("known_from"), F.struct("_n", "_time").alias("_there"))
    merged = there.unionByName(questions.withColumnRenamed("_asked", "_piece").withColumn("_question", F.lit(True)), allowMissingColumns=True)
    by_then = Window.partitionBy("_piece", "_key").orderBy("known_from").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    merged = merged.withColumns({"_least": F.min("_there").over(by_then), "_most": F.max("_there").over(by_then)}).where("_question")
    return merged.select(F.coalesce("_n", "_most._n").alias("_n"), "_key", "known_from",
                         F.when(F.col("_n").isNull(), F.col("valid_to")).otherwise(F.col("_least._time")).alias("valid_to"),
                         F.lit(None).cast("int").alias("_asked"))
