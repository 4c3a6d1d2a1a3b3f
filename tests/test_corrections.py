"""Correction loads, kept table definitions and sized joins on small hand-made inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark import loads as L
from tidemark.loads.corrections import (
    backfill_inserts_and_edits, compact_by_month, flag_deleted, load_inserts_and_edits, reload_dates,
)
from tidemark.operators.joins import sized
from tidemark.session import fresh_database, session_conf
from tidemark.sinks.tables import append_table, replace_table, table_property
from tidemark.sources.schemas import CHANGE_LOG

D, T = dt.date, dt.datetime
SOURCE = "id bigint, value string, inserted_at timestamp_ntz, modified_at timestamp_ntz"
# Orders of a made-up shop. Id 2 comes late, 5 is edited on the third day, 7 is there twice.
ORDERS = [(5, "lamp", T(2024, 5, 1, 9), T(2024, 5, 3, 8)), (7, "rug", T(2024, 5, 1, 10), None),
          (7, "rug", T(2024, 5, 2, 10), None), (2, "bowl", T(2024, 5, 2, 11), None), (9, None, T(2024, 5, 3, 7), None)]


@pytest.fixture
def db(spark):
    return fresh_database(spark, "fix")


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_daily_loads_of_inserts_and_edits_equal_the_backfill(spark, db):
    source, target = spark.createDataFrame(ORDERS, SOURCE), f"{db}.orders"
    for day in (1, 2, 3):
        load_inserts_and_edits(source, target, D(2024, 5, day))
        held = rows_of(spark.table(target), "id", "value", "extract_date")
        assert held == rows_of(backfill_inserts_and_edits(source, D(2024, 5, day + 1)), "id", "value", "extract_date")
    assert held == sorted([(2, "bowl", D(2024, 5, 2)), (5, "lamp", D(2024, 5, 3)), (7, "rug", D(2024, 5, 2)),
                           (7, "rug", D(2024, 5, 2)), (9, None, D(2024, 5, 3))], key=str)
    load_inserts_and_edits(source, target, D(2024, 5, 3))
    assert rows_of(spark.table(target), "id", "value", "extract_date") == held


def test_reload_replaces_only_the_dates_asked_for(spark, db):
    source, target = spark.createDataFrame(ORDERS, SOURCE), f"{db}.orders"
    for day in (1, 2, 3):
        L.load_append_only(source.where(F.to_date("inserted_at") <= F.lit(D(2024, 5, day))), target, D(2024, 5, day))
    assert rows_of(spark.table(target), "id") == [(5,), (7,), (9,)]
    for _ in range(2):
        reload_dates(source, target, D(2024, 5, 2), D(2024, 5, 2))
        assert rows_of(spark.table(target), "id", "extract_date") == sorted(
            [(5, D(2024, 5, 1)), (7, D(2024, 5, 1)), (2, D(2024, 5, 2)), (7, D(2024, 5, 2)), (9, D(2024, 5, 3))], key=str)


@pytest.mark.parametrize("strategy", ["merge", "join", "buckets"])
def test_loads_update_only_listed_columns(spark, db, strategy):
    log = spark.createDataFrame([(1, "a", T(2024, 1, 1), T(2024, 1, 1, 5)), (1, None, T(2024, 1, 2), T(2024, 1, 2, 5)),
                                 (3, "c", T(2024, 1, 2), T(2024, 1, 2, 6))], CHANGE_LOG)
    columns, target = ["value", "updated_at"], f"{db}.state"
    L.load_latest(log.where("inserted_at < '2024-01-02'"), target, strategy=strategy, update_columns=columns)
    L.load_latest(log, target, strategy=strategy, update_columns=columns)
    expected = [(1, None, T(2024, 1, 2), T(2024, 1, 1, 5)), (3, "c", T(2024, 1, 2), T(2024, 1, 2, 6))]
    assert rows_of(spark.table(target), *log.columns) == expected
    assert rows_of(L.backfill_latest(log, update_columns=columns), "*") == expected
    with pytest.raises(ValueError):
        L.load_latest(log, target, update_columns=["value"])


def test_deleted_keys_are_flagged_and_come_back(spark, db):
    target = f"{db}.state"
    state = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "id bigint, value string")
    replace_table(state, target)
    flag_deleted(state.where("id = 2 or id is null"), target)
    assert rows_of(spark.table(target), "id", "deleted") == sorted([(1, True), (2, False), (None, False)], key=str)
    flag_deleted(state, target)
    assert spark.table(target).where("deleted").isEmpty()


def test_new_columns_are_added_by_name(spark, db):
    target = f"{db}.grown"
    append_table(spark.createDataFrame([(1, "a")], "id int, value string"), target)
    append_table(spark.createDataFrame([(2.5, 2)], "price double, id int"), target, new_columns=True)
    assert rows_of(spark.table(target), "id", "value", "price") == [(1, "a", None), (2, None, 2.5)]


def test_a_swap_keeps_partitions_and_properties(spark, db):
    target = f"{db}.parted"
    spark.createDataFrame([(1, "x"), (2, "y")], "id int, part string").write.partitionBy("part").saveAsTable(target)
    spark.sql(f"ALTER TABLE {target} SET TBLPROPERTIES ('owner.team' = 'it''s us')".replace("''", "\\'"))
    replace_table(spark.table(target).where("id = 2"), target, {"more": "1"})
    assert [c.name for c in spark.catalog.listColumns(target) if c.isPartition] == ["part"]
    assert (table_property(spark, target, "owner.team"), table_property(spark, target, "more")) == ("it's us", "1")
    append_table(spark.createDataFrame([(3, "z")], "id int, part string"), target)
    assert rows_of(spark.table(target), "id", "part") == [(2, "y"), (3, "z")]


def test_compaction_splits_a_large_month_and_keeps_all_rows(spark, db):
    target, may = f"{db}.landed", 1714521600000
    rows = spark.range(4000).select("id", (F.lit(may) + F.when(F.col("id") < 100, -1).otherwise(F.col("id"))).alias("at"))
    rows.repartition(40).write.saveAsTable(target)
    size = spark.table(target).select("_metadata.file_path", "_metadata.file_size").distinct().agg(F.sum("file_size")).first()[0]
    with session_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):  # such small tasks would be joined
        compact_by_month(target, "at", spark, file_bytes=size // 4)
    files = dict(spark.table(target).groupBy("month").agg(F.count_distinct("_metadata.file_path")).collect())
    assert files.keys() == {D(2024, 4, 1), D(2024, 5, 1)}
    assert files[D(2024, 4, 1)] == 1 and files[D(2024, 5, 1)] in (2, 3)
    assert spark.table(target).drop("month").exceptAll(rows).isEmpty() and spark.table(target).count() == 4000


def test_small_side_of_a_join_is_sent_not_the_large_one(spark):
    large, few = spark.range(1000), spark.range(10)
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan(large.join(sized(few), "id"))
    assert "ResolvedHint" not in sized(few, most=5)._jdf.queryExecution().analyzed().toString()
