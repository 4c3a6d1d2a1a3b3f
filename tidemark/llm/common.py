"""Helpers shared by the operators: words, staged tables, running totals."""

from __future__ import annotations

import mmap
import os
import uuid

import numpy as np
import pyarrow as pa
from pyspark import SparkContext, SparkFiles
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import fresh_dir

#: A word is a longest run of anything but blank, tab, line feed, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """An Arrow batch of Python rows; no rows give an empty batch."""
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared scratch folder and read it back.

    Cuts lineage: what follows reads files that survive a lost executor, and
    several readers don't compute the rows again.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_total(rows: DataFrame, group: str, order: Column, value: Column, name: str,
                  ties: list[str], pieces: int = 512) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows that come before in the same group.

    ``order`` is a 64-bit hash. Its leading bits cut every group into ``pieces``
    ranges: one small table holds each range's sum, and only the rows of one
    range are sorted together, so a group with most of the rows spreads over
    all tasks. ``rows`` is read twice and should be a staged table; ``group``
    must not be null. Rows that agree in ``order`` and ``ties`` are taken in any order.
    """
    keyed = rows.withColumns({"_order": order, "_value": value}).withColumn(
        "_piece", F.floor((F.shiftrightunsigned("_order", 32) * pieces) / F.lit(1 << 32)).cast("int"))
    before = Window.partitionBy(group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (keyed.groupBy(group, "_piece").agg(F.sum("_value").alias("_sum"))
                   .select(group, "_piece", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start")))
    within = (Window.partitionBy(group, "_piece").orderBy("_order", *ties)
                    .rowsBetween(Window.unboundedPreceding, -1))
    return (keyed.join(starts, [group, "_piece"])
                 .withColumn(name, F.col("_start") + F.coalesce(F.sum("_value").over(within), F.lit(0)))
                 .drop("_order", "_value", "_piece", "_start"))


class SharedArrays:
    """Arrays that every task can read, held once on each machine.

    A broadcast value is unpacked anew in each Python worker. These arrays lie in
    a file that Spark sends to each machine, and all workers map it into memory.
    The file goes when the session ends.
    """

    def __init__(self, context: SparkContext, arrays: list[np.ndarray]):
        self.name, self.layout = f"arrays-{uuid.uuid4().hex}", []
        path = os.path.join(SparkFiles.getRootDirectory(), self.name)
        with open(path, "wb") as file:
            for array in arrays:
                self.layout.append((array.dtype.str, array.shape, file.tell()))
                file.write(np.ascontiguousarray(array).tobytes())
                file.write(bytes(-file.tell() % 8))
            file.write(bytes(8))
        context.addFile(path)

    def load(self) -> list[np.ndarray]:
        """The arrays, read-only."""
        with open(SparkFiles.get(self.name), "rb") as file:
            data = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        return [np.frombuffer(data, kind, int(np.prod(shape)), start).reshape(shape) for kind, shape, start in self.layout]
