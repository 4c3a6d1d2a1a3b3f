"""Repair a copy of a source without trusting any cursor: compare checksums, then read only what differs.

The copy is kept in ranges of ids, each a partition of its table. One aggregate a side
gives the number of rows and the sum of their checksums for every slice of a
range, and a range's checksum is the sum of its slices. Ranges that agree are not read again,
and neither are slices of the others that agree. Only ranges that differ are
written. A run that breaks off while it writes leaves ranges that still
differ, which the next run finds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import few_listing_tasks, saved, session_conf
from tidemark.sinks.tables import replace_table, restore_backup

RANGE = "_range"
#: Slices in a range.
SLICES = 64
#: Opening a small file takes about as long as reading this much. Spark's default, eight times as much, makes a task for every few ranges.
OPENING = {"spark.sql.files.openCostInBytes": "512k"}


def _slice(key: str, width: int) -> Column:
    """The slice of a key; NULL keys have one of their own, below all others."""
    return F.coalesce(F.floor(F.col(key) * SLICES / width), F.lit(-(1 << 62))).cast("long")


def _range(key: str, width: int) -> Column:
    return F.floor(_slice(key, width) / SLICES).cast("long")


def save_in_ranges(df: DataFrame, table: str, key: str = "id", width: int = 1_000_000) -> None:
    """Create or replace a copy whose partitions hold ``width`` ids each."""
    with few_listing_tasks(df.sparkSession):
        replace_table(df.withColumn(RANGE, _range(key, width)), table, partition_by=[RANGE])


def _checksums(df: DataFrame, columns: list[str], key: str, width: int, sign: int) -> DataFrame:
    """(slice, rows, checksum), negative for one of two sides, so that equal slices add up to nothing."""
    # A hash passes over NULLs, so which columns are NULL is hashed as well.
    row = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).cast("decimal(38,0)")
    return (df.groupBy(_slice(key, width).alias("slice"))
              .agg((sign * F.count(F.lit(1))).alias("rows"), (sign * F.sum(row)).cast("decimal(38,0)").alias("checksum")))


def differing_slices(source: DataFrame, copy: DataFrame, key: str, width: int) -> DataFrame:
    """(slice, _range) of all slices whose rows differ between two tables with the same columns."""
    columns = source.columns
    both = _checksums(source, columns, key, width, 1).unionByName(_checksums(copy.select(*columns), columns, key, width, -1))
    return (both.groupBy("slice").agg(F.sum("rows").alias("rows"), F.sum("checksum").alias("checksum"))
                .where("rows <> 0 OR checksum <> 0").select("slice", F.floor(F.col("slice") / SLICES).cast("long").alias(RANGE)))


def repair_copy(source: DataFrame, table: str, key: str = "id", width: int = 1_000_000) -> DataFrame:
    """Make a copy saved by :func:`save_in_ranges` equal to ``source``; return what differed.

    One row per key whose rows differed: missing (source rows that the copy
    lacked) and outdated (copy rows that the source lacks). Equal rows are
    counted, so a row that one side has more often differs by the surplus.
    The driver sees the numbers of the differing ranges, no more than the table has partitions.
    """
    spark = source.sparkSession
    with few_listing_tasks(spark), session_conf(spark, OPENING):
        restore_backup(spark, table)
        columns, held = source.columns, spark.table(table)
        slices = saved(differing_slices(source, held, key, width), "slices")
        ranges = [r[0] for r in slices.select(RANGE).distinct().collect()]
        right = saved(source.withColumn(RANGE, _range(key, width)).where(F.col(RANGE).isin(ranges)), "source-ranges")

        def sided(df: DataFrame, name: str) -> DataFrame:
            inside = df.withColumn("slice", _slice(key, width)).join(slices.select("slice"), "slice", "left_semi")
            return inside.select(*columns, *[F.lit(int(name == side)).alias(side) for side in ("_new", "_old")])

        surplus = (sided(right, "_new").unionByName(sided(held.where(F.col(RANGE).isin(ranges)), "_old")).groupBy(*columns)
                   .agg((F.sum("_new") - F.sum("_old")).alias("_more")).where("_more <> 0"))
        differing = saved(surplus.groupBy(key).agg(F.sum(F.greatest("_more", F.lit(0))).alias("missing"),
                                                   F.sum(F.greatest(-F.col("_more"), F.lit(0))).alias("outdated")), "differing")
        if ranges:
            with session_conf(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
                right.select(*held.columns).hint("rebalance", RANGE).write.insertInto(table, overwrite=True)
            filled = {r[0] for r in right.select(RANGE).distinct().collect()}
            for gone in sorted(set(ranges) - filled):  # the source has no rows left there
                spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({RANGE} = {gone})")
        return differing
