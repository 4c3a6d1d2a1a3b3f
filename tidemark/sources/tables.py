"""Catalog tables and SQL over DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table by (qualified) name."""
    return spark.table(name)


def query(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Run SQL that refers to DataFrames as ``{name}`` placeholders.

    The frames are bound for this statement only, so no temporary view is left
    behind in the session.
    """
    return spark.sql(sql, **frames)
