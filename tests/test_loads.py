"""Incremental loads on small hand-made inputs: first runs, incremental runs, reruns, failures."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark import loads as L
from tidemark.session import fresh_database, fresh_dir, HadoopFS
from tidemark.sinks import tables
from tidemark.sinks.tables import BACKUP_SUFFIX, STAGING_SUFFIX, overwrite_rows, run_tag
from tidemark.sources.schemas import CHANGE_LOG, ID_VALUE

T = dt.datetime


def _key(t):
    return tuple((v is None, 0 if v is None else v) for v in t)


def rows_of(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_key)


@pytest.fixture
def db(spark):
    return fresh_database(spark, "test")


# Trees of a made-up survey, told in two deliveries. The first supersedes two
# of its own versions; the second starts with a new tree exactly at the mark and
# corrects one tree three times.
BATCH_1 = [(90, "fir", T(2024, 3, 4, 12, 0)), (42, "oak", T(2024, 3, 5, 8, 30)),
           (17, "elm", T(2024, 3, 5, 9, 15)), (17, "elm, old", T(2024, 3, 6, 6, 45)),
           (42, "oak, felled", T(2024, 3, 6, 7, 0))]
BATCH_2 = [(90, "pine", T(2024, 3, 8, 10, 5)), (8, "ash", T(2024, 3, 6, 7, 0)),
           (90, "larch", T(2024, 3, 9, 16, 20)), (17, "elm, gone", T(2024, 3, 7, 11, 0)),
           (90, "spruce", T(2024, 3, 8, 18, 40))]
STATE_1 = [(17, "elm, old"), (42, "oak, felled"), (90, "fir")]
STATE_2 = [(8, "ash"), (17, "elm, gone"), (42, "oak, felled"), (90, "larch")]


def change_df(spark, rows, arrival=T(2024, 3, 10)):
    return spark.createDataFrame([(i, v, u, arrival) for i, v, u in rows], CHANGE_LOG)


@pytest.mark.parametrize("strategy", ["merge", "join", "buckets"])
def test_latest_load_two_runs_and_rerun(spark, db, strategy):
    target = f"{db}.state_{strategy}"
    first = change_df(spark, BATCH_1)
    assert L.load_latest(first, target, strategy=strategy) is None
    assert rows_of(spark.table(target), "id", "value") == STATE_1
    both = first.unionByName(change_df(spark, BATCH_2))
    L.load_latest(both, target, strategy=strategy)
    assert rows_of(spark.table(target), "id", "value") == STATE_2
    L.load_latest(both, target, strategy=strategy)
    assert rows_of(spark.table(target), "id", "value") == STATE_2


@pytest.mark.parametrize("strategy", ["merge", "join", "buckets"])
def test_update_to_null_wins(spark, db, strategy):
    target = f"{db}.nulls_{strategy}"
    L.load_latest(change_df(spark, [(1, "x", T(2023, 1, 1))]), target, strategy=strategy)
    newer = change_df(spark, [(1, "x", T(2023, 1, 1)), (1, None, T(2023, 1, 2))])
    L.load_latest(newer, target, strategy=strategy)
    assert rows_of(spark.table(target), "id", "value") == [(1, None)]


def test_null_key_at_mark_loaded_twice_stays_one_row(spark, db):
    target = f"{db}.nullkey"
    src = change_df(spark, [(None, "n", T(2023, 1, 1)), (1, "a", T(2023, 1, 1))])
    L.load_latest(src, target)
    L.load_latest(src, target)
    assert spark.table(target).where(F.col("id").isNull()).count() == 1


def test_empty_target_means_full_load(spark, db):
    target = f"{db}.empty"
    spark.createDataFrame([], CHANGE_LOG).write.saveAsTable(target)
    L.load_latest(change_df(spark, BATCH_1), target)
    assert spark.table(target).count() == 3


def test_interrupted_swap_is_restored(spark, db):
    target = f"{db}.swap"
    L.load_latest(change_df(spark, BATCH_1), target)
    # Simulate a crash between the two renames: only the backup exists, and the
    # staging table of that run is still there.
    tag = run_tag()
    spark.sql(f"ALTER TABLE {target} RENAME TO {target}{BACKUP_SUFFIX}_{tag}")
    spark.createDataFrame([], CHANGE_LOG).write.saveAsTable(f"{target}{STAGING_SUFFIX}_{tag}")
    L.load_latest(change_df(spark, BATCH_1), target)
    assert rows_of(spark.table(target), "id", "value") == STATE_1
    assert not spark.catalog.tableExists(f"{target}{BACKUP_SUFFIX}_{tag}")
    # Another run's leftover is never dropped.
    assert spark.catalog.tableExists(f"{target}{STAGING_SUFFIX}_{tag}")


def test_merge_equals_join_with_ties(spark, db):
    tied = [(7, "b", T(2023, 1, 1)), (7, "a", T(2023, 1, 1)), (8, None, T(2023, 1, 1))]
    for s in ("merge", "join"):
        L.load_latest(change_df(spark, tied), f"{db}.tie_{s}", strategy=s)
    assert rows_of(spark.table(f"{db}.tie_merge"), "id", "value") == \
        rows_of(spark.table(f"{db}.tie_join"), "id", "value") == [(7, "b"), (8, None)]


def test_append_only_runs(spark, db):
    target = f"{db}.appended"
    day1 = spark.createDataFrame([(1, "a"), (2, "b"), (4, "d")], ID_VALUE)
    L.load_append_only(day1, target, dt.date(2023, 1, 1))
    day2 = spark.createDataFrame([(1, "a-edited"), (2, "b"), (4, "d"), (3, "c"), (5, "e"),
                                  (5, "e2")], ID_VALUE)
    assert L.load_append_only(day2, target, dt.date(2023, 1, 2)) == 4
    got = rows_of(spark.table(target), "id", "extract_date")
    assert got == [(1, dt.date(2023, 1, 1)), (2, dt.date(2023, 1, 1)), (4, dt.date(2023, 1, 1)),
                   (5, dt.date(2023, 1, 2)), (5, dt.date(2023, 1, 2))]
    L.load_append_only(day2, target, dt.date(2023, 1, 3))
    assert spark.table(target).count() == 5


def test_append_only_filter_reaches_the_scan(spark, db, tmp_path):
    path = str(tmp_path / "src")
    spark.range(100).selectExpr("id", "CAST(id AS STRING) AS value").write.parquet(path)
    src = spark.read.parquet(path)
    from tidemark.operators.marks import after
    plan = after(src, "id", 42)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(id), GreaterThan(id,42)]" in plan


def test_empty_landing_root_loads_nothing(spark, db):
    root = fresh_dir(spark, "missing")
    L.load_new_files(spark, root, f"{db}.none", ID_VALUE)
    assert spark.table(f"{db}.none").count() == 0
    assert not HadoopFS(spark, root).exists(root)
    empty = fresh_dir(spark, "empty")
    HadoopFS(spark, empty).mkdirs(empty)
    L.load_new_files(spark, empty, f"{db}.empty_root", ID_VALUE)
    assert spark.table(f"{db}.empty_root").count() == 0


def _days(n):
    return [dt.date(2023, 1, 1) + dt.timedelta(days=i) for i in range(n)]


def _most_tasks(spark, group, action):
    """The number of tasks of the largest stage that ``action`` runs."""
    context = spark.sparkContext
    context.setJobGroup(group, group)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(j).stageIds]
    return max(s.numTasks for s in stages if s is not None)


# A small made-up history over five arrival days: late versions, ties on the
# change time, NULL keys, NULL change times and exact repeats.
HISTORY = [
    (1, "a", T(2023, 1, 1, 1), T(2023, 1, 1, 2)), (2, "b", T(2023, 1, 1, 3), T(2023, 1, 1, 4)),
    (None, "n1", T(2023, 1, 1, 5), T(2023, 1, 1, 6)), (3, "c", None, T(2023, 1, 1, 7)),
    (1, "a2", T(2023, 1, 2, 1), T(2023, 1, 2, 2)), (2, "b-late", T(2023, 1, 1, 0), T(2023, 1, 2, 3)),
    (4, "d", T(2023, 1, 2, 1), T(2023, 1, 2, 5)), (4, "d", T(2023, 1, 2, 1), T(2023, 1, 2, 5)),
    (5, "e", T(2023, 1, 2, 1), T(2023, 1, 3, 1)), (5, "f", T(2023, 1, 2, 1), T(2023, 1, 3, 1)),
    (None, "n2", T(2023, 1, 3, 2), T(2023, 1, 3, 3)), (6, None, T(2023, 1, 3, 4), T(2023, 1, 3, 5)),
    (1, "a-old", T(2022, 12, 31), T(2023, 1, 4, 1)), (2, "b3", T(2023, 1, 4, 2), T(2023, 1, 4, 3)),
    (7, "g", T(2023, 1, 5, 1), T(2023, 1, 5, 2)), (3, "c2", T(2023, 1, 5, 3), T(2023, 1, 5, 4)),
]


@pytest.mark.parametrize("strategy", ["merge", "join", "buckets"])
def test_backfill_equals_daily_runs(spark, db, strategy):
    src = spark.createDataFrame(HISTORY, CHANGE_LOG)
    target = f"{db}.daily_{strategy}"
    for day in _days(5):
        visible = src.where(F.col("inserted_at") < F.lit(day + dt.timedelta(days=1)))
        L.load_latest(visible, target, strategy=strategy)
    daily = rows_of(spark.table(target), "id", "value", "updated_at", "inserted_at")
    backfill = rows_of(L.backfill_latest(src), "id", "value", "updated_at", "inserted_at")
    assert daily == backfill
    # Late versions below the mark are missed by design: 'a-old' never wins and
    # 'b-late' (older than the mark on its arrival day) is never applied.
    assert ("b-late" not in [r[1] for r in daily])


def test_arrival_cursor_load_equals_snapshot(spark, db):
    src = spark.createDataFrame(HISTORY, CHANGE_LOG)
    target = f"{db}.arrival"
    for day in _days(5):
        visible = src.where(F.col("inserted_at") < F.lit(day + dt.timedelta(days=1)))
        L.load_latest_by_arrival(visible, target)
        L.load_latest_by_arrival(visible, target)
    from tidemark.operators.versions import latest_per_key
    assert rows_of(spark.table(target), "id", "value") == rows_of(latest_per_key(src), "id", "value")


def test_append_history_equals_daily_runs(spark, db):
    rows = [(10, "a", T(2023, 1, 1, 1)), (20, "b", T(2023, 1, 1, 2)), (15, "late", T(2023, 1, 2, 1)),
            (30, "c", T(2023, 1, 2, 2)), (30, "c-again", T(2023, 1, 2, 3)), (30, "dup", T(2023, 1, 3, 1)),
            (25, "late2", T(2023, 1, 3, 2)), (40, "d", T(2023, 1, 4, 1))]
    from tidemark.sources.schemas import APPEND_SOURCE
    src = spark.createDataFrame([(i, v, 1.0, t, None) for i, v, t in rows], APPEND_SOURCE)
    target = f"{db}.append_daily"
    for day in _days(4):
        visible = src.where(F.col("inserted_at") < F.lit(day + dt.timedelta(days=1)))
        L.load_append_only(visible, target, day)
    daily = rows_of(spark.table(target), "id", "value", "extract_date")
    history = L.append_history(src).where(F.col("extract_date").isNotNull())
    assert daily == rows_of(history, "id", "value", "extract_date")
    assert [r[1] for r in daily] == ["a", "b", "c", "c-again", "d"]


def test_arrival_mark_covers_every_applied_row(spark, db):
    from tidemark.sinks.tables import table_property
    target = f"{db}.arrival_mark"
    # The last arrival is an old version that loses to the held row.
    src = spark.createDataFrame([(1, "new", T(2023, 1, 2), T(2023, 1, 2, 1)),
                                 (1, "old", T(2023, 1, 1), T(2023, 1, 3))], CHANGE_LOG)
    L.load_latest_by_arrival(src, target)
    assert table_property(spark, target, L.ARRIVAL_MARK) == "2023-01-03 00:00:00"
    assert rows_of(spark.table(target), "id", "value") == [(1, "new")]


def test_zone_aware_timestamp_marks_round_trip(spark, db):
    from tidemark.operators.marks import read_mark, since
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id long, value string").withColumn(
        "ts", F.timestamp_micros(F.when(F.col("id") == 1, F.lit(1_700_000_000_123_456))
                                 .otherwise(F.lit(1_700_000_100_000_000))))
    mark = read_mark(df.where("id = 1"), "ts")
    assert mark == 1_700_000_000_123_456
    assert sorted(r["id"] for r in since(df, "ts", mark).collect()) == [1, 2]


def test_first_load_goes_on_after_a_killed_one(spark, db):
    location = spark.catalog.getDatabase(db).locationUri
    HadoopFS(spark, location).mkdirs(f"{location}/started/_temporary")
    L.load_append_only(spark.createDataFrame([(1, "a")], ID_VALUE), f"{db}.started", dt.date(2024, 1, 1))
    assert spark.table(f"{db}.started").count() == 1


def test_append_only_load_restores_an_interrupted_swap(spark, db):
    target = f"{db}.appended"
    source = spark.createDataFrame([(1, "a"), (2, "b")], ID_VALUE)
    L.load_append_only(source, target, dt.date(2024, 1, 1))
    spark.sql(f"ALTER TABLE {target} RENAME TO {target}{BACKUP_SUFFIX}_{run_tag()}")
    L.load_append_only(source, target, dt.date(2024, 1, 2))
    assert rows_of(spark.table(target), "id", "extract_date") == [(1, dt.date(2024, 1, 1)), (2, dt.date(2024, 1, 1))]


def test_failed_overwrite_keeps_the_rows(spark, db):
    spark.range(2).write.saveAsTable(f"{db}.kept")
    with pytest.raises(Exception, match="no such row"):
        overwrite_rows(spark.range(3).withColumn("id", F.expr("if(id = 2, raise_error('no such row'), id)").cast("long")), f"{db}.kept")
    assert spark.table(f"{db}.kept").count() == 2


def test_rows_being_replaced_when_a_run_breaks_off_are_put_in_by_the_next(spark):
    target = f"{fresh_database(spark, 'replace')}.rows"
    tables.save_table(spark.createDataFrame([(1, "old")], ID_VALUE), target)
    # What such a run leaves: an emptied table, and its rows ready in a staging table.
    ready = f"{target}{tables.REPLACING}{tables.run_tag()}"
    tables.save_table(spark.createDataFrame([(1, "new"), (2, "more")], ID_VALUE), ready, {tables.COMPLETE: "true"})
    spark.table(target).limit(0).write.mode("append").saveAsTable(f"{target}_empty")
    spark.table(f"{target}_empty").write.insertInto(target, overwrite=True)
    for _ in range(2):
        tables.append_table(spark.createDataFrame([(3, "next")], ID_VALUE), target)
    assert sorted(map(tuple, spark.table(target).collect())) == [(1, "new"), (2, "more"), (3, "next"), (3, "next")]
