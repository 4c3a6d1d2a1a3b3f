"""Joins with tables that are usually tiny but have no fixed size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import scratch_root

#: Rows of a few numbers each that may be sent to every executor.
SMALL = 100_000


def sized(df: DataFrame, most: int = SMALL) -> DataFrame:
    """``df`` computed once; joins broadcast it if it has at most ``most`` rows.

    Without a known size the planner may shuffle the large side of a join before
    it notices that the other one is tiny.
    """
    scratch_root(df.sparkSession)  # sets a checkpoint folder where there is none
    df = df.checkpoint()
    return F.broadcast(df) if df.count() <= most else df
