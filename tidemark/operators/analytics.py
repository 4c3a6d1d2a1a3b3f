"""Analytic compositions: best members of best groups, averages over a date range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.ordering import Order, first_per_key
from tidemark.operators.marks import at_max, in_date_range


def top_in_top(members: DataFrame, groups: DataFrame, on: Column, member_score: str,
               group_score: str, lookup: DataFrame | None = None,
               lookup_on: Column | None = None) -> DataFrame:
    """Members at the global top member score joined to groups at the global top group score.

    Both maxima are taken first, globally and independently (scalar
    subqueries), then the filtered sides are inner-joined on ``on`` and
    optionally on to ``lookup``. Nothing is deduplicated, so rows multiply when
    a member matches several top group rows; an empty result is valid. Use
    aliased frames and qualified columns in ``on``.
    """
    joined = at_max(members, member_score).join(at_max(groups, group_score), on)
    if lookup is not None:
        joined = joined.join(lookup, lookup_on)
    return joined


def average_by(df: DataFrame, keys: Sequence[str], measure: str, name: str) -> DataFrame:
    """Mean of ``measure`` per group; NULL measures are skipped and a NULL key is its own group."""
    return df.groupBy(*keys).agg(F.avg(measure).alias(name))


def average_in_range(df: DataFrame, date_col: str, lo: str, hi: str, keys: Sequence[str],
                     measure: str, name: str) -> DataFrame:
    """Mean of ``measure`` per group over rows dated in [lo, hi], compared as dates."""
    return average_by(in_date_range(df, date_col, lo, hi), keys, measure, name)


def averages_over_time(df: DataFrame, key: str, day: str, order: Order, group: str, measure: str) -> DataFrame:
    """The size and mean ``measure`` of each group after every day on which anything changed.

    A key's current row is the first under ``order`` of its rows up to that day;
    ``order`` must start with the newest ``day``. Nothing is computed twice: a
    day's new rows are added to the sums of their groups, and the rows that they
    replace are taken back. Groups without members on a day have no row; NULL is a group.
    """
    daily = first_per_key(df.where(F.col(day).isNotNull()), [key, day], order)
    later = Window.partitionBy(key).orderBy(day)
    now = (F.col(group), F.lit(1).cast("long"), F.col(measure).cast("long"), F.col(measure).isNotNull().cast("long"))
    names = (group, "_n", "_sum", "_known")
    entered = F.struct(*[c.alias(n) for c, n in zip(now, names)])
    replaced = F.struct(F.lag(group).over(later).alias(group), *[(-F.lag(c).over(later)).alias(n) for c, n in zip(now[1:], names[1:])])
    steps = (daily.select(day, entered.alias("_in"), replaced.alias("_out"))
                  .select(day, F.explode(F.array("_in", "_out")).alias("_s")).select(day, "_s.*").where("_n IS NOT NULL"))
    changed = steps.groupBy(group, day).agg(*[F.sum(c).alias(c) for c in ("_n", "_sum", "_known")])
    # One row per group and day, also for days on which only others changed: no more than the result has.
    days = df.where(F.col(day).isNotNull()).agg(F.collect_set(day)).scalar()
    every = changed.select(group).distinct().withColumn(day, F.explode(days))
    both = changed.unionByName(every, allowMissingColumns=True).groupBy(group, day).agg(*[F.sum(c).alias(c) for c in ("_n", "_sum", "_known")])
    up_to = Window.partitionBy(group).orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    held = both.select(group, day, *[F.sum(c).over(up_to).alias(c) for c in ("_n", "_sum", "_known")])
    return held.where("_n > 0").select(day, group, F.col("_n").alias("members"), F.try_divide("_sum", "_known").alias("average"))
