"""Catalog table sinks: full loads, appends, row overwrites and staged swaps.

Without a transactional table format, Spark cannot MERGE into a Parquet table,
cannot overwrite a table it is reading, and a failed ``overwrite`` can leave no
table at all. A table computed from itself is therefore replaced by a staged
swap: write the new rows to a staging table, rename target to backup, rename
staging to target, drop the backup. Every run first repairs an interrupted
swap (a backup whose target is missing is renamed back), so the sequence is
recoverable (not atomic) for a single writer. Staging and backup tables carry
a per-run tag, and a run drops only the tables it created itself; a leftover
of a crashed run is never dropped, only restored or left for inspection.
Table names are always qualified (``database.table``); the session's current
database is never changed.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import HadoopFS, session_conf

STAGING_SUFFIX = "__staging"
BACKUP_SUFFIX = "__backup"
#: Staging tables whose rows replace those of a table.
REPLACING = f"{STAGING_SUFFIX}_rows_"
#: Properties of a staging table: it is fully written, and its rows are in the target.
COMPLETE = "tidemark.complete"
APPLIED = "tidemark.applied"
#: Property of a staging table whose rows replace those of one partition: column and value.
PARTITION = "tidemark.partition"


def run_tag() -> str:
    """A tag unique to one run that sorts by creation time."""
    return f"{time.time_ns():020d}_{uuid.uuid4().hex[:6]}"


def _tables_with_prefix(spark: SparkSession, db: str, prefix: str) -> list[str]:
    names = [t.name for t in spark.catalog.listTables(db) if t.name.startswith(prefix.lower())]
    return sorted(names)


def _split(table: str) -> tuple[str, str]:
    if "." not in table:
        raise ValueError(f"use a qualified table name (database.table), got {table!r}")
    db, name = table.rsplit(".", 1)
    return db, name


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def _partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def _rename(spark: SparkSession, old: str, new: str) -> None:
    """Rename a table.

    Some catalogs go on listing the partitions under the old name's folder, where
    dropping the table would delete its successor's files. So they are listed anew.
    """
    spark.sql(f"ALTER TABLE {old} RENAME TO {new}")
    if _partition_columns(spark, new):
        spark.sql(f"MSCK REPAIR TABLE {new} SYNC PARTITIONS")


def read_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table)


def _set_leftover_aside(spark: SparkSession, table: str) -> None:
    """Rename the folder that a killed first write of ``table`` has left, if the catalog has no such table."""
    db, name = _split(table)
    if table_exists(spark, table):
        return
    location = f"{spark.catalog.getDatabase(db).locationUri.rstrip('/')}/{name.lower()}"
    fs = HadoopFS(spark, location)
    if fs.exists(location):
        fs.rename(location, f"{location}__leftover_{run_tag()}")


def save_table(df: DataFrame, table: str, properties: dict | None = None) -> None:
    """Create ``table`` from ``df``, or replace it safely when it already exists."""
    replace_table(df, table, properties)


def append_table(df: DataFrame, table: str, new_columns: bool = False) -> None:
    """Append to ``table`` (columns matched by name), creating it on the first call.

    With ``new_columns`` the rows may have columns that the table lacks, which
    are added to it, and lack some that it has. Either side then holds NULL.
    """
    spark = df.sparkSession
    restore_backup(spark, table)
    if not table_exists(spark, table):
        _set_leftover_aside(spark, table)
        df.write.format("parquet").saveAsTable(table)
        return
    held = spark.table(table).schema
    if new_columns:
        added = [f for f in df.schema if f.name not in held.names]
        if added:
            types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
            spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({types})")
            held = spark.table(table).schema
        df = df.withColumns({f.name: F.lit(None).cast(f.dataType) for f in held if f.name not in df.columns})
    df.select(*held.names).write.mode("append").partitionBy(*_partition_columns(spark, table)).saveAsTable(table)


def overwrite_rows(df: DataFrame, table: str, partition: tuple[str, object] | None = None) -> None:
    """Replace every row of an existing table, or of one ``partition`` (column, value), keeping its definition.

    Of ``df``, all rows then go to that partition. The other partitions are neither read nor written.

    ``insertInto`` matches columns by position, so the rows are first put in
    the target's column order by name. They are computed into a staging table
    before the target is touched, so a failed computation leaves it as it was.
    If replacing the rows itself breaks off, the next run on the table finishes it.
    """
    spark = df.sparkSession
    staging = f"{table}{REPLACING}{run_tag()}"
    df.select(*spark.table(table).columns).write.format("parquet").saveAsTable(staging)
    _set_properties(spark, staging, {COMPLETE: "true"} | ({PARTITION: f"{partition[0]}={partition[1]}"} if partition else {}))
    _put_in(spark, staging, table)
    spark.sql(f"DROP TABLE {staging}")


def _put_in(spark: SparkSession, staging: str, table: str) -> None:
    """Replace the rows of ``table``, or of the partition that the staging table is for, by the staged rows."""
    column, _, value = table_properties(spark, staging).get(PARTITION, "").partition("=")
    if not column:
        spark.table(staging).write.insertInto(table, overwrite=True)
        return
    names = ", ".join(f"`{c}`" for c in spark.table(table).columns if c != column)
    quoted = value.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (`{column}` = '{quoted}') SELECT {names} FROM {staging}")


def _finish_overwrite(spark: SparkSession, table: str) -> None:
    """Put in the rows that broken calls of :func:`overwrite_rows` had ready; their staging tables stay, marked as applied."""
    db, name = _split(table)
    ready = [left for left in _tables_with_prefix(spark, db, f"{name}{REPLACING}")
             if (p := table_properties(spark, f"{db}.{left}")).get(COMPLETE) == "true" and APPLIED not in p]
    for left in ready:
        _put_in(spark, f"{db}.{left}", table)
        _set_properties(spark, f"{db}.{left}", {APPLIED: "true"})


def _set_properties(spark: SparkSession, table: str, properties: dict | None) -> None:
    if properties:
        quoted = lambda text: "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
        items = ", ".join(f"{quoted(k)} = {quoted(v)}" for k, v in properties.items())
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({items})")


def table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    """The properties that users and jobs have set on a table."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {table}").collect()
    return {r["key"]: r["value"] for r in rows if not r["key"].startswith(("spark.", "transient_"))}


def table_property(spark: SparkSession, table: str, key: str) -> str | None:
    """A table property's value, or None when the table or property is missing."""
    return table_properties(spark, table).get(key) if table_exists(spark, table) else None


def restore_backup(spark: SparkSession, table: str) -> None:
    """Undo a swap interrupted between its two renames.

    When the target is missing but a backup of it exists, the newest backup is
    renamed back. Rows that were being replaced when a run broke off are put in.
    Nothing is dropped: leftovers of crashed runs stay for inspection.
    """
    db, name = _split(table)
    if table_exists(spark, table):
        _finish_overwrite(spark, table)
        return
    backups = _tables_with_prefix(spark, db, f"{name}{BACKUP_SUFFIX}_")
    if backups:
        _rename(spark, f"{db}.{backups[-1]}", table)


def replace_table(df: DataFrame, table: str, properties: dict | None = None,
                  partition_by: Sequence[str] | None = None) -> None:
    """Replace ``table`` with ``df`` (which may read ``table``) by a staged swap, or create it.

    The new table keeps the old one's partition columns, unless ``partition_by``
    names others, and its properties, updated by ``properties``. Readers never see
    a table that is still being written, not even the first time.
    """
    spark = df.sparkSession
    db, name = _split(table)
    tag = run_tag()
    staging = f"{db}.{name}{STAGING_SUFFIX}_{tag}"
    restore_backup(spark, table)
    if table_exists(spark, table):
        properties = table_properties(spark, table) | (properties or {})
        if partition_by is None:
            partition_by = _partition_columns(spark, table)
    df.write.format("parquet").partitionBy(*(partition_by or [])).saveAsTable(staging)
    _set_properties(spark, staging, properties)
    _swap_in(spark, staging, table, f"{db}.{name}{BACKUP_SUFFIX}_{tag}")


def _swap_in(spark: SparkSession, staging: str, table: str, backup: str) -> None:
    """Put a fully written table in the place of ``table``."""
    if table_exists(spark, table):
        _rename(spark, table, backup)
    else:
        _set_leftover_aside(spark, table)
    _rename(spark, staging, table)
    if table_exists(spark, backup):
        spark.sql(f"DROP TABLE {backup}")


def stage(df: DataFrame, table: str) -> DataFrame:
    """Materialise ``df`` once as a new table named ``table`` and return a reader over it.

    Used to read a live source once per run: later steps may scan the staged
    rows several times and always see the same rows, and the planner sees the
    staged size when it picks a join strategy. Pass a name unique to the run
    (see :func:`run_tag`) and drop the table when the run is done.
    """
    df.write.format("parquet").saveAsTable(table)
    return df.sparkSession.table(table)


BUCKET = "_bucket"


def key_bucket(keys, buckets: int):
    """The hash bucket of a key (NULL keys hash like any value), 0..buckets-1."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def _overwrite_buckets(spark: SparkSession, source: str, table: str) -> None:
    """Replace exactly the partitions present in ``source``; other partitions stay.

    The rows of ``source`` already lie together by bucket, so they are copied without moving them between tasks.
    """
    cols = spark.table(table).columns
    with session_conf(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        spark.table(source).select(*cols).write.insertInto(table, overwrite=True)


def merge_into_buckets(changes: DataFrame, table: str, combine, keys, buckets: int) -> None:
    """Rewrite only the key buckets of ``table`` that ``changes`` touch.

    ``table`` is partitioned by ``_bucket`` (a hash of the keys). The changes
    are cached for the call (an executor loss recomputes them from their
    source); the touched buckets of the target (found by partition pruning) are combined with them by ``combine(current, staged)`` into a
    second staging table, which then replaces exactly those partitions by a
    dynamic partition overwrite. Untouched buckets are never read or written,
    so the cost of a small batch does not grow with the table. Large buckets are
    split over several writing tasks. The driver
    sees only the list of touched bucket numbers (at most ``buckets``).

    The merged staging table is marked complete before any partition of the
    target is replaced and dropped by its own run only afterwards, so a run
    interrupted while replacing partitions is finished by the next call (a
    redo, after which the leftover is marked applied), and a run interrupted
    earlier leaves the target untouched.
    """
    spark = changes.sparkSession
    db, name = _split(table)
    prefix = f"{name}{STAGING_SUFFIX}_merged_"
    for left in _tables_with_prefix(spark, db, prefix):
        done = table_property(spark, f"{db}.{left}", APPLIED) == "true"
        if not done and table_property(spark, f"{db}.{left}", COMPLETE) == "true":
            _overwrite_buckets(spark, f"{db}.{left}", table)
            _set_properties(spark, f"{db}.{left}", {APPLIED: "true"})
    merged_name = f"{db}.{prefix}{run_tag()}"
    staged = changes.withColumn(BUCKET, key_bucket(keys, buckets)).persist()
    try:
        _merge_buckets(spark, staged, table, merged_name, combine, keys, buckets)
    finally:
        staged.unpersist()


def _merge_buckets(spark, staged, table, merged_name, combine, keys, buckets) -> None:
    if not table_exists(spark, table):
        staged.hint("rebalance", BUCKET).write.format("parquet").partitionBy(BUCKET).saveAsTable(table)
        return
    touched = [r[0] for r in staged.select(BUCKET).distinct().collect()]
    if touched:
        current = spark.table(table).where(F.col(BUCKET).isin(touched))
        cols = spark.table(table).columns
        merged = combine(current.drop(BUCKET), staged.drop(BUCKET))
        (merged.withColumn(BUCKET, key_bucket(keys, buckets)).select(*cols)
               .hint("rebalance", BUCKET)
               .write.format("parquet").partitionBy(BUCKET).saveAsTable(merged_name))
        _set_properties(spark, merged_name, {COMPLETE: "true"})
        _overwrite_buckets(spark, merged_name, table)
        spark.sql(f"DROP TABLE IF EXISTS {merged_name}")
