"""Per-group top-k and best-n averages that stay balanced when one group is huge.

A window ``rank() OVER (PARTITION BY g ORDER BY m DESC)`` sorts every row of a
group in one task. When the measure takes few distinct values (ratings,
scores, counts) the same answers come from a histogram of (group, measure)
counts, which is an aggregate reduced map-side and whose per-group size is the
number of distinct measure values, not the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.joins import sized


def measure_histogram(df: DataFrame, groups: Sequence[str], measure: str) -> DataFrame:
    """(group, measure value, rows with it, rows with a strictly larger value in the group)."""
    hist = df.groupBy(*groups, measure).agg(F.count(F.lit(1)).alias("_n"))
    above = (Window.partitionBy(*groups).orderBy(F.col(measure).desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    return hist.withColumn("_above", F.coalesce(F.sum("_n").over(above), F.lit(0)))


def top_k_per_group(df: DataFrame, groups: Sequence[str], measure: str, k: int,
                    rank: str = "rank") -> DataFrame:
    """Rows whose rank within their group is at most ``k``, ties at the boundary kept.

    rank = 1 + number of rows in the group with a strictly larger measure.
    Rows with a NULL measure are never ranked.
    """
    scored = df.where(F.col(measure).isNotNull())
    hist = measure_histogram(scored, groups, measure)
    ranks = sized(hist.where(F.col("_above") < k)
                      .select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)],
                              F.col(measure).alias("_m"),
                              (F.col("_above") + 1).cast("int").alias(rank)))
    on = [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(groups)]
    on.append(F.col(measure) == F.col("_m"))
    return scored.join(ranks, on).select(*scored.columns, rank)


def best_n_mean(df: DataFrame, groups: Sequence[str], measure: str, n: int,
                count: str = "players", mean: str = "best_avg") -> DataFrame:
    """Per group: min(n, rows) and the mean of the n largest measure values.

    Which tied row fills the last place does not change the mean, so it is
    computed from the histogram: each value contributes as many copies as
    still fit among the best n.
    """
    hist = measure_histogram(df.where(F.col(measure).isNotNull()), groups, measure)
    take = F.least(F.col("_n"), F.greatest(F.lit(0), F.lit(n) - F.col("_above")))
    return (hist.groupBy(*groups)
                .agg(F.sum(take).alias("_taken"), F.sum(take * F.col(measure)).alias("_sum"))
                .select(*groups, F.col("_taken").cast("bigint").alias(count),
                        (F.col("_sum") / F.col("_taken")).cast("double").alias(mean)))
