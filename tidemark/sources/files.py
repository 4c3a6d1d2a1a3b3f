"""File sources: typed batches, Parquet scans and the landing zone.

A landing zone is one folder whose children are batches: either a folder of
Parquet files written by Spark, or one bare Parquet file. New batches are found
by file modification time with a single recursive scan: the time filter on
``_metadata.file_modification_time`` prunes old files at planning time, so
only new files are opened, and no driver-side loop over the listing is needed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.session import HadoopFS, few_listing_tasks


def typed_batch(spark: SparkSession, rows_or_df, schema: StructType) -> DataFrame:
    """Give a batch a declared schema.

    Literal rows are built with the schema; a DataFrame is conformed to it by
    name (``DataFrame.to``), so columns are reordered and safely up-cast, and a
    missing or uncastable column fails instead of silently changing type.
    """
    if isinstance(rows_or_df, DataFrame):
        return rows_or_df.to(schema)
    return spark.createDataFrame(list(rows_or_df), schema)


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet file or folder, optionally with a declared schema.

    A declared schema also reads files whose integer columns were written
    narrower (int32 read as bigint), where schema merging would fail.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def qualified(spark: SparkSession, path: str) -> str:
    """The URI-escaped absolute path of ``path`` (no scheme or authority)."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toUri().getRawPath().rstrip("/")


def batch_of_file(spark: SparkSession, root: str, file_path: Column) -> Column:
    """The child of ``root`` that holds a file: its batch folder, or the bare file itself.

    ``file_path`` is ``_metadata.file_path`` (a URI); its scheme and authority
    are dropped so the comparison does not depend on how they are spelled.
    """
    raw = F.regexp_extract(file_path, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?(/.*)$", 2)
    rel = F.substring(raw, len(qualified(spark, root)) + 2, 1 << 30)
    return F.substring_index(rel, "/", 1)


def read_landing_zone(spark: SparkSession, root: str, schema: StructType,
                      after_ms: int | None = None, file_time: str | None = "creation_time",
                      batch: str | None = None) -> DataFrame:
    """Scan every file of a landing zone, optionally only files newer than ``after_ms``.

    ``after_ms`` is a strict lower bound on the file modification time in epoch
    milliseconds (None loads everything). ``file_time`` names a column stamped
    with each row's file time; ``batch`` names a column holding the batch
    (the child of ``root`` the row came from). Files and folders whose names
    start with ``_`` or ``.`` are invisible, so batches staged there are never
    read half-written.
    """
    if not HadoopFS(spark, root).exists(root):
        return spark.createDataFrame([], schema).select(
            *schema.names,
            *([F.lit(None).cast("bigint").alias(file_time)] if file_time else []),
            *([F.lit(None).cast("string").alias(batch)] if batch else []))
    with few_listing_tasks(spark):
        df = (spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(root))
    if after_ms is not None:
        df = df.where(F.col("_metadata.file_modification_time") > F.timestamp_millis(F.lit(after_ms)))
    extra = []
    if file_time:
        extra.append(F.unix_millis(F.col("_metadata.file_modification_time")).alias(file_time))
    if batch:
        extra.append(batch_of_file(spark, root, F.col("_metadata.file_path")).alias(batch))
    return df.select(*schema.names, *extra)


def landing_batches(spark: SparkSession, root: str) -> Iterable[str]:
    """Names of the visible batches (children) of a landing zone."""
    fs = HadoopFS(spark, root)
    if not fs.exists(root):
        return []
    names = [p.rsplit("/", 1)[-1] for p, _ in fs.list(root)]
    return sorted(n for n in names if not n.startswith(("_", ".")))
