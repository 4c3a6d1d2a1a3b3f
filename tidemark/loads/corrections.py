"""Loads that put right what cursor loads leave behind: edits, gaps, deletes and small files.

Each one computes the table's new rows from the old ones and publishes them by a
staged swap, so readers see the table before or after a run and a run that
breaks off changes nothing. Repeating a run changes nothing either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.joins import sized
from tidemark.session import few_listing_tasks, saved
from tidemark.sinks.tables import STAGING_SUFFIX, replace_table, restore_backup, run_tag, stage, table_exists


def _same(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> list[Column]:
    return [left[k].eqNullSafe(right[k]) for k in keys]


def load_inserts_and_edits(source: DataFrame, table: str, run_date, key: str = "id",
                           inserted: str = "inserted_at", modified: str = "modified_at",
                           stamp: str = "extract_date") -> None:
    """Bring in the rows of every id inserted or edited since the last run, stamped with ``run_date``.

    The run sees the rows inserted up to the end of ``run_date`` (a date). An id
    is touched on the days on which one of its rows was inserted or edited. All
    rows of the touched ids replace those in the table, so late rows and edits
    in place arrive whatever their id.
    """
    spark = source.sparkSession
    restore_backup(spark, table)
    today = F.lit(run_date).cast("date")
    exists = table_exists(spark, table)
    last = spark.table(table).where(F.col(stamp) < today).agg(F.max(stamp)).first()[0] if exists else None
    fresh = lambda column: (F.to_date(column) <= today) & (F.lit(last is None) | (F.to_date(column) > F.lit(last).cast("date")))
    seen = source.where(F.to_date(inserted) <= today)
    touched = seen.where(fresh(inserted) | fresh(modified)).select(key).distinct()
    rows = seen.join(touched, _same(seen, touched, [key]), "left_semi").withColumn(stamp, today)
    if not exists:
        replace_table(rows, table)
        return
    staged_name = f"{table}{STAGING_SUFFIX}_changes_{run_tag()}"
    changes, held = stage(rows, staged_name), spark.table(table)
    kept = held.join(changes, _same(held, changes, [key]), "left_anti")
    replace_table(kept.unionByName(changes), table)
    spark.sql(f"DROP TABLE {staged_name}")


def backfill_inserts_and_edits(source: DataFrame, before=None, key: str = "id", inserted: str = "inserted_at",
                               modified: str = "modified_at", stamp: str = "extract_date") -> DataFrame:
    """The table that daily :func:`load_inserts_and_edits` runs before the date ``before`` would hold.

    Each row carries the latest day on which a row of its id was touched.
    """
    past = lambda column: F.lit(True) if before is None else F.to_date(column) < F.lit(before).cast("date")
    rows = source.where(past(inserted))
    touched = F.greatest(F.to_date(inserted), F.when(past(modified), F.to_date(modified)))
    days = rows.groupBy(F.col(key).alias("_key")).agg(F.max(touched).alias(stamp))
    return rows.join(days, F.col(key).eqNullSafe(F.col("_key"))).drop("_key")


def reload_dates(source: DataFrame, table: str, first, last, inserted: str = "inserted_at",
                 stamp: str = "extract_date") -> None:
    """Replace the rows of the load dates ``first`` to ``last`` by the source's rows of those days.

    Rows that a cursor had shut out on these dates come in. All other dates stay
    as they were, and so do rows without a load date.
    """
    spark = source.sparkSession
    restore_backup(spark, table)
    inside = lambda day: F.coalesce(day.between(F.lit(first).cast("date"), F.lit(last).cast("date")), F.lit(False))
    held = spark.table(table)
    day = F.to_date(inserted)
    again = source.where(inside(day)).withColumn(stamp, day).select(*held.columns)
    replace_table(held.where(~inside(F.col(stamp))).unionByName(again), table)


def flag_deleted(source: DataFrame, table: str, keys: Sequence[str] = ("id",), flag: str = "deleted") -> None:
    """Set ``flag`` on the rows of a table whose key the source no longer holds, and clear it on others.

    NULL is compared like any other key.
    """
    spark = source.sparkSession
    restore_backup(spark, table)
    held = spark.table(table).drop(flag)
    live = source.select(*[F.col(k).alias(f"_live_{k}") for k in keys]).distinct().withColumn("_live", F.lit(True))
    on = [F.col(k).eqNullSafe(F.col(f"_live_{k}")) for k in keys]
    flagged = held.join(live, on, "left").select(*held.columns, F.col("_live").isNull().alias(flag))
    replace_table(flagged, table)


def compact_by_month(table: str, time_ms: str, spark, file_bytes: int = 128 << 20, month: str = "month") -> None:
    """Rewrite a table into few files of one UTC month each, partitioned by ``month`` (its first day).

    A month gets one file for each full ``file_bytes`` of its data, at least one.
    Its share of the table's bytes follows from its share of the rows.
    """
    restore_backup(spark, table)
    first_day = F.trunc(F.date_from_unix_date(F.floor(F.col(time_ms) / 86_400_000).cast("int")), "month")
    with few_listing_tasks(spark):
        rows = spark.table(table).withColumn(month, first_day)
        # One pass over the small files gives what each holds of each month.
        parts = saved(rows.groupBy(F.col(month).alias("_month"), "_metadata.file_path", "_metadata.file_size")
                          .agg(F.count(F.lit(1)).alias("_rows")), "parts")
        total = parts.select("file_path", "file_size").distinct().agg(F.coalesce(F.sum("file_size"), F.lit(0))).first()[0]
        months = parts.groupBy("_month").agg(F.sum("_rows").alias("_rows"))
        count = parts.agg(F.coalesce(F.sum("_rows"), F.lit(0))).first()[0]
        per_file = max(1.0, file_bytes * count / max(total, 1))  # rows that fill a file
        months = sized(months.select("_month", F.greatest(F.lit(1), F.floor(F.col("_rows") / per_file)).alias("_files")))
        spread = rows.join(months, F.col(month).eqNullSafe(F.col("_month")))
        number = F.pmod(F.xxhash64(*[c for c in rows.columns if c != month]), F.col("_files"))
        compact = spread.withColumn("_file", number).repartition(month, "_file").select(*rows.columns)
        replace_table(compact, table, partition_by=[month])
