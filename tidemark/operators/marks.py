"""High-water marks and the filters and stamps of cursor-based loading.

A mark is the largest cursor value already in a target. Reading it is a global
``max`` (a one-row aggregate with a map-side partial step); the only value that
ever reaches the driver is that one row. The mark is then applied as a typed
literal, so the predicate is pushed into the Parquet scan or the JDBC query.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType


def high_water_mark(df: DataFrame, *cursors: str, names: dict | None = None) -> DataFrame:
    """One row holding ``max(cursor)`` for each cursor; NULL when no non-NULL value exists."""
    names = names or {}
    return df.agg(*[F.max(c).alias(names.get(c, f"max_{c}")) for c in cursors])


def read_mark(df: DataFrame, cursor: str):
    """The mark of one cursor as a Python value, or None for an empty target.

    A zone-aware ``TIMESTAMP`` mark is returned as epoch microseconds, so the
    driver's local zone never touches it; :func:`typed_literal` turns it back.
    """
    if isinstance(df.schema[cursor].dataType, TimestampType):
        return df.agg(F.max(F.unix_micros(F.col(cursor))).alias("m")).first()["m"]
    return df.agg(F.max(cursor).alias("m")).first()["m"]


def typed_literal(value, dtype: DataType) -> Column:
    """A literal of exactly ``dtype`` that survives the trip through Python.

    Naive datetimes from a ``TIMESTAMP_NTZ`` column are carried as text and cast
    back; zone-aware timestamps are carried as epoch microseconds, so the
    driver's local zone never shifts the mark.
    """
    if isinstance(dtype, TimestampNTZType):
        return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
    if isinstance(dtype, TimestampType):
        if isinstance(value, int):
            return F.timestamp_micros(F.lit(value))
        if value.tzinfo is None:
            value = value.astimezone()
        micros = int(value.timestamp() * 1_000_000)
        return F.timestamp_micros(F.lit(micros))
    if isinstance(dtype, DateType):
        return F.lit(value.isoformat() if isinstance(value, dt.date) else value).cast("date")
    return F.lit(value).cast(dtype)


def after(df: DataFrame, cursor: str, mark) -> DataFrame:
    """Rows with ``cursor > mark`` (strict); every row when there is no mark."""
    if mark is None:
        return df
    return df.where(F.col(cursor) > typed_literal(mark, df.schema[cursor].dataType))


def since(df: DataFrame, cursor: str, mark) -> DataFrame:
    """Rows with ``cursor >= mark`` (inclusive), to catch new rows sharing the last value."""
    if mark is None:
        return df
    return df.where(F.col(cursor) >= typed_literal(mark, df.schema[cursor].dataType))


def with_file_time(df: DataFrame, name: str = "creation_time") -> DataFrame:
    """Stamp each row with its source file's modification time, in epoch milliseconds.

    ``df`` must come straight from a file scan, so ``_metadata`` is available.
    """
    return df.withColumn(name, F.unix_millis(F.col("_metadata.file_modification_time")))


def with_extract_date(df: DataFrame, run_date, name: str = "extract_date") -> DataFrame:
    """Stamp each row with the caller's run date (not today's date); None stamps NULL."""
    text = run_date.isoformat() if isinstance(run_date, dt.date) else run_date
    return df.withColumn(name, F.to_date(F.lit(text).cast("string")))


def in_date_range(df: DataFrame, column: str, lo: str, hi: str) -> DataFrame:
    """Rows whose date lies in [lo, hi], both days included.

    Compared as dates, so a timestamp later on the last day still counts.
    """
    c = F.col(column)
    if not isinstance(df.schema[column].dataType, DateType):
        c = F.to_date(c)
    return df.where(c.between(F.to_date(F.lit(lo)), F.to_date(F.lit(hi))))


def at_max(df: DataFrame, column: str) -> DataFrame:
    """Rows tied at the table-wide maximum of ``column``.

    The maximum is an uncorrelated scalar subquery: a one-row aggregate that
    Spark evaluates once and broadcasts as a value, never a window over an
    unpartitioned frame.
    """
    return df.where(F.col(column) == df.agg(F.max(column)).scalar())
