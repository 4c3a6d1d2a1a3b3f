"""Reading the source tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.files import read_parquet
from tidemark.sources.schemas import TABLES


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """``<base_dir>/<name>.parquet`` read with the table's declared schema."""
    return read_parquet(spark, f"{base_dir.rstrip('/')}/{name}.parquet", TABLES.get(name))
