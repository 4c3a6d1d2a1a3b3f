"""Approximate aggregates for dashboards over very large tables.

* distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``);
* quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``);
* heavy hitters use Spark's frequent-item summaries (``approx_top_k``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, keys: Sequence, column: str, name: str,
                    rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct ``column`` values per group (relative std. error ``rsd``)."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(column, rsd).alias(name))


def approx_quantiles(df: DataFrame, keys: Sequence, column: str,
                     quantiles: dict[str, float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group; each reported value occurs in the group.

    The rank error is at most ``1 / accuracy`` of the group size.
    """
    probs = list(quantiles.values())
    agg = F.percentile_approx(column, probs, accuracy).alias("_q")
    out = df.groupBy(*keys).agg(agg)
    return out.select(*keys, *[F.col("_q")[i].alias(n) for i, n in enumerate(quantiles)])


def heavy_hitters(df: DataFrame, key: str, support: float = 0.0075,
                  tracked: int = 50_000, name: str = "est") -> DataFrame:
    """Keys whose estimated share of rows exceeds ``support``, with estimated counts.

    NULL keys are not counted. The estimate's error shrinks with the number of
    keys that a summary tracks, to a few parts in ``tracked`` of all rows.
    """
    most = int(1 / support) + 1  # no more keys can have such a share
    rows = df.where(F.col(key).isNotNull())
    top = rows.agg(F.expr(f"approx_top_k(`{key}`, {most}, {tracked})").alias("_top"), F.count(F.lit(1)).alias("_all"))
    return (top.select(F.explode("_top").alias("_t"), "_all").where(F.col("_t.count") > support * F.col("_all"))
               .select(F.col("_t.item").alias(key), F.col("_t.count").alias(name)))
