"""Relational sources read in parallel id ranges.

Spark reads a JDBC table through one connection unless it is told how to
split it. The split is a list of WHERE clauses over a numeric column; the
bounds only set the stride: the first range also takes every value below
the lower bound and NULL, the last range every value above the upper bound,
so no row is lost. The same predicates can split any DataFrame read, which is
how the split itself is tested without a database server.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def range_predicates(column: str, lower: int, upper: int, parts: int) -> list[str]:
    """WHERE clauses that cover every value of ``column`` exactly once, NULL included."""
    if parts <= 1 or upper <= lower:
        return ["1 = 1"]
    stride = max(1, (upper - lower) // parts)
    bounds = [lower + i * stride for i in range(1, parts)]
    preds = [f"{column} < {bounds[0]} OR {column} IS NULL"]
    preds += [f"{column} >= {lo} AND {column} < {hi}" for lo, hi in zip(bounds, bounds[1:])]
    preds.append(f"{column} >= {bounds[-1]}")
    return preds


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict,
              column: str | None = None, lower: int | None = None, upper: int | None = None,
              parts: int = 1) -> DataFrame:
    """Read a database table, split into ``parts`` id ranges when ``column`` is given.

    Credentials travel in ``properties`` and are never logged. Without explicit
    bounds they are read from the source as one min/max query.
    """
    if column is None or parts <= 1:
        return spark.read.jdbc(url, table, properties=properties)
    if lower is None or upper is None:
        bounds = spark.read.jdbc(
            url, f"(SELECT min({column}) AS lo, max({column}) AS hi FROM {table}) b",
            properties=properties).first()
        lower, upper = bounds["lo"], bounds["hi"]
        if lower is None:
            return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, predicates=range_predicates(column, lower, upper, parts),
                           properties=properties)


def read_in_ranges(df: DataFrame, column: str, parts: int,
                   lower: int | None = None, upper: int | None = None) -> DataFrame:
    """Read ``df`` as ``parts`` range-filtered scans, exactly like a split JDBC read.

    Each scan carries its range as a pushed-down filter, so on a source sorted
    or clustered by ``column`` each scan skips the row groups of other ranges.
    """
    if lower is None or upper is None:
        row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
        lower, upper = row["lo"], row["hi"]
    if lower is None:
        return df
    scans = [df.where(p) for p in range_predicates(column, lower, upper, parts)]
    out = scans[0]
    for s in scans[1:]:
        out = out.unionByName(s)
    return out
