"""Profiling and data-quality operators: duplicates, per-key statistics, top-k, quarantine.

All are aggregates with a map-side partial step, so a hot key is reduced in
every task before anything is shuffled. Top-k keeps ties at the boundary
without a global window over all keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_duplicates(df: DataFrame, name: str = "copies") -> DataFrame:
    """Distinct rows occurring two or more times, with their number of copies.

    Grouping compares NULL equal to NULL and strings byte for byte.
    """
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))
              .where(F.col(name) >= 2))


def count_copies(df: DataFrame, name: str = "copies") -> DataFrame:
    """Every distinct row once, with how many times it occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))


def top_k_with_ties(counts: DataFrame, measure: str, k: int, rank: str = "rank") -> DataFrame:
    """Rows whose rank is at most ``k``, rank = 1 + number of rows with a strictly larger measure.

    The k-th largest measure is found with a distributed top-k (a partial
    top-k in every task, merged on the driver: k rows). Every row at or above
    it is kept, so all ties at the boundary appear. Ranks come from the
    histogram of the kept measure values, which has at most k entries.
    """
    kth = counts.select(measure).orderBy(F.col(measure).desc()).limit(k)
    kept = counts.where(F.col(measure) >= kth.agg(F.min(measure)).scalar())
    hist = kept.groupBy(measure).agg(F.count(F.lit(1)).alias("_n"))
    above = Window.orderBy(F.col(measure).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(measure, (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1)
                        .cast("int").alias(rank))
    return kept.join(F.broadcast(ranks), measure)


def split_valid(df: DataFrame, reasons: Sequence[tuple[str, Column]],
                reason: str = "reason") -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, quarantined) by ordered failure tests.

    ``reasons`` lists (reason, failure condition); a row takes the first reason
    whose condition is true. A NULL condition counts as passed. Valid rows are
    returned unchanged; quarantined rows carry the reason column.
    """
    label = F.lit(None).cast("string")
    for name, cond in reversed(list(reasons)):
        label = F.when(F.coalesce(cond, F.lit(False)), F.lit(name)).otherwise(label)
    tagged = df.withColumn(reason, label)
    valid = tagged.where(F.col(reason).isNull()).drop(reason)
    bad = tagged.where(F.col(reason).isNotNull())
    return valid, bad
