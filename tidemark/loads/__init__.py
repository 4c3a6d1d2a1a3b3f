"""Incremental loads: files by modification time, rows by increasing id, latest versions.

Each loader performs one run against a catalog table and keeps no state of
its own beyond the target: the mark is recomputed from the target every run
(except :func:`load_latest_by_arrival`, which stores its arrival mark with the
table). Every run is one write job, so a failed run leaves target and mark
unchanged, and repeating a run adds nothing.

The ``backfill_*`` functions answer "what would the target hold after daily
runs over this history?" in one set-based Spark job. A mark only grows, so
the mark in force on day D is the largest cursor among rows visible before D;
a row is loaded on its first visible day exactly when it passes that day's
mark. This lets a new table be initialised from years of history without
replaying each day, and lets an audit list what cursor loading missed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.ordering import CHANGE_ORDER, Order, first_per_key, order_key
from tidemark.operators.joins import sized
from tidemark.operators.marks import after, read_mark, since, with_extract_date
from tidemark.operators.versions import latest_per_key, merge, merge_newest, upsert_by_join
from tidemark.sinks.tables import (
    STAGING_SUFFIX, append_table, merge_into_buckets, overwrite_rows, replace_table,
    restore_backup, run_tag, save_table, stage, table_exists, table_property,
)
from tidemark.sources.files import read_landing_zone

DAY_MS = 86_400_000
ARRIVAL_MARK = "tidemark.arrival_mark"


# ---------------------------------------------------------------- one run each

def load_new_files(spark: SparkSession, root: str, table: str, schema: StructType,
                   stamp: str = "creation_time") -> int | None:
    """Append landing-zone files newer than the target's largest ``stamp``; return the old mark.

    No target (or an empty one) means no mark, so everything loads. Files at
    or below the mark are skipped for good, even when they arrive later; use
    :func:`tidemark.streaming.stream_new_files` where late files must load.
    """
    restore_backup(spark, table)
    mark = read_mark(spark.table(table), stamp) if table_exists(spark, table) else None
    new = read_landing_zone(spark, root, schema, after_ms=mark, file_time=stamp)
    append_table(new, table)
    return mark


def load_append_only(source: DataFrame, table: str, run_date, cursor: str = "id",
                     stamp: str = "extract_date"):
    """Append source rows whose ``cursor`` exceeds the target's largest; stamp the run date.

    The first run (no target, or an empty one) copies everything. The mark is
    applied as a literal, so it reaches the source as a pushed-down filter.
    Returns the mark used.
    """
    spark = source.sparkSession
    restore_backup(spark, table)
    mark = read_mark(spark.table(table), cursor) if table_exists(spark, table) else None
    append_table(with_extract_date(after(source, cursor, mark), run_date, stamp), table)
    return mark


def load_latest(source: DataFrame, table: str, keys: Sequence[str] = ("id",),
                cursor: str = "updated_at", order: Order = CHANGE_ORDER,
                strategy: str = "merge", buckets: int = 64,
                update_columns: Sequence[str] | None = None):
    """Load the newest version per key into a current-state table; return the mark used.

    Selects source rows with ``cursor >= mark`` (inclusive, to catch new rows
    sharing the last change time), keeps the newest per key, stages them once,
    and applies them: ``merge`` (anti join + union) or ``join`` (full outer
    join) rebuild the table and publish it by a staged swap, restoring a backup
    left by an interrupted run first; ``buckets`` keeps the table in
    ``buckets`` key-hash partitions and rewrites only the partitions the
    changes touch (read it without the ``_bucket`` column). Each kept row
    replaces the target row of its key in all columns, or only in
    ``update_columns``; new keys are inserted whole. The columns to update must
    include ``cursor``, from which the next run takes its mark.
    """
    if update_columns is not None and cursor not in update_columns:
        raise ValueError(f"the columns to update must include the cursor {cursor!r}")
    spark = source.sparkSession
    restore_backup(spark, table)
    exists = table_exists(spark, table)
    mark = read_mark(spark.table(table), cursor) if exists else None
    staged_name = f"{table}{STAGING_SUFFIX}_changes_{run_tag()}"
    changes = stage(latest_per_key(since(source, cursor, mark), keys, order), staged_name)
    if strategy == "buckets":
        merge_into_buckets(changes, table, lambda current, new: merge(current, new, keys, update_columns),
                           list(keys), buckets)
    elif not exists:
        save_table(changes, table)
    else:
        target = spark.table(table)
        combine = merge if strategy == "merge" else upsert_by_join
        replace_table(combine(target, changes, keys, update_columns), table)
    spark.sql(f"DROP TABLE IF EXISTS {staged_name}")
    return mark


def load_latest_by_arrival(source: DataFrame, table: str, keys: Sequence[str] = ("id",),
                           arrival: str = "inserted_at", order: Order = CHANGE_ORDER):
    """Current-state load whose cursor is arrival time and whose merge compares versions per key.

    The arrival mark (largest arrival among rows already applied) is stored as
    a table property and swapped in together with the rows. Late versions are
    never lost: a change older than the held row is ignored, a newer one wins.
    """
    spark = source.sparkSession
    restore_backup(spark, table)
    exists = table_exists(spark, table)
    text = table_property(spark, table, ARRIVAL_MARK) if exists else None
    adtype = source.schema[arrival].dataType
    selected = source if text is None else source.where(
        F.col(arrival) > F.lit(text).cast(adtype))
    staged_name = f"{table}{STAGING_SUFFIX}_changes_{run_tag()}"
    # The newest row per key, plus the latest arrival among all selected rows of
    # the key, so the new mark covers every applied row from one read.
    newest = first_per_key(selected, list(keys), order, {"_seen": F.max(arrival)})
    staged = stage(newest, staged_name)
    new_mark = staged.agg(F.max("_seen")).first()[0]
    changes = staged.drop("_seen")
    mark_text = text if new_mark is None else new_mark.isoformat(sep=" ")
    props = {ARRIVAL_MARK: mark_text} if mark_text is not None else None
    if not exists:
        save_table(changes, table, props)
    else:
        replace_table(merge_newest(spark.table(table), changes, keys, order), table, props)
    spark.sql(f"DROP TABLE IF EXISTS {staged_name}")
    return text


def reload_current_state(source: DataFrame, table: str, keys: Sequence[str] = ("id",),
                         order: Order = CHANGE_ORDER) -> None:
    """Replace every row of an existing current-state table with the newest version per key.

    The table keeps its name, column order and types; columns are matched by
    name. The source must not be the table itself.
    """
    overwrite_rows(latest_per_key(source, keys, order), table)


# ------------------------------------------------------------ set-based history

def with_day_marks(rows: DataFrame, day: Column, cursor: str) -> DataFrame:
    """Add ``_day`` (the run day of each row) and ``_mark`` (the mark in force that day).

    The mark is the largest cursor among rows of strictly earlier days. There is
    one for each calendar day in the history, however many rows it has.
    """
    dated = rows.withColumn("_day", day)
    days = dated.groupBy(F.col("_day").alias("day")).agg(F.max(cursor).alias("_day_max"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    marks = sized(days.select("day", F.max("_day_max").over(earlier).alias("_mark")))
    return dated.join(marks, dated["_day"] == marks["day"], "left").drop("day")


def backfill_latest(changes: DataFrame, keys: Sequence[str] = ("id",),
                    cursor: str = "updated_at", arrival: str = "inserted_at",
                    order: Order = CHANGE_ORDER, before=None,
                    update_columns: Sequence[str] | None = None) -> DataFrame:
    """The current-state table that daily :func:`load_latest` runs would hold.

    One run per calendar day of ``arrival``; optional ``before`` (a date) keeps
    only runs of earlier days. A row is applied iff on its arrival day there
    was no mark yet or ``cursor >= mark``; the target holds the newest applied
    row per key. Columns outside ``update_columns`` stay as the key's first
    applied day brought them.
    """
    rows = changes if before is None else changes.where(F.to_date(arrival) < F.lit(before).cast("date"))
    marked = with_day_marks(rows, F.to_date(arrival), cursor)
    applied = marked.where(F.col("_mark").isNull() | (F.col(cursor) >= F.col("_mark")))
    kept = [c for c in changes.columns if update_columns is not None and c not in (*keys, *update_columns)]
    if not kept:
        return latest_per_key(applied.select(*changes.columns), keys, order)
    mode, fields = order_key(applied, (("_day", "asc"), *order))
    entered = (F.max if mode == "max" else F.min)(F.struct(*fields, F.struct(*kept).alias("_kept")))
    newest = first_per_key(applied.select(*changes.columns, "_day"), list(keys), order, {"_entered": entered})
    return newest.select(*[F.col(f"_entered._kept.{c}").alias(c) if c in kept else c for c in changes.columns])


def append_history(source: DataFrame, cursor: str = "id", arrival: str = "inserted_at",
                   stamp: str = "extract_date") -> DataFrame:
    """Every source row with the run date that would append it, or NULL if never.

    Daily :func:`load_append_only` runs over ``arrival``: a row is appended on
    its first visible day iff its ``cursor`` exceeds the largest cursor of all
    earlier days (or it is the first day). ``_mark`` holds the mark that applied.
    """
    marked = with_day_marks(source, F.to_date(arrival), cursor)
    loaded = F.col("_mark").isNull() | (F.col(cursor) > F.col("_mark"))
    return marked.withColumn(stamp, F.when(loaded, F.col("_day"))).drop("_day")


def file_load_history(landing: DataFrame, file_time: str = "file_time_ms",
                      arrival: str = "arrival_ms") -> DataFrame:
    """Every landing row with the UTC day whose file load would append it, or NULL if never.

    Daily :func:`load_new_files` runs over the UTC day of ``arrival``: a file
    loads on its arrival day iff its time is strictly above the largest file
    time of all earlier days' arrivals (or on the first day).
    """
    day = F.date_from_unix_date(F.floor(F.col(arrival) / DAY_MS).cast("int"))
    marked = with_day_marks(landing, day, file_time)
    loaded = F.col("_mark").isNull() | (F.col(file_time) > F.col("_mark"))
    return marked.withColumn("_loaded_on", F.when(loaded, F.col("_day"))).drop("_day")
