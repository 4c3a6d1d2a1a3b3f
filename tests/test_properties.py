"""Properties of the loads and plan shapes that must hold for any input."""

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark import loads as L
from tidemark.operators.versions import latest_per_key
from tidemark.plans import blocks, changes, loads, ratings
from tidemark.session import fresh_database
from tidemark.sinks.tables import BACKUP_SUFFIX, STAGING_SUFFIX, run_tag
from tidemark.sources.schemas import CHANGE_LOG

T0 = dt.datetime(2023, 1, 1)

versions = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 4)),
                              st.one_of(st.none(), st.sampled_from(["a", "b", "B", ""])),
                              st.integers(0, 6)), min_size=1, max_size=20)


def _rows(df):
    return sorted(map(tuple, df.select("id", "value", "updated_at").collect()), key=repr)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(versions, st.integers(1, 3))
def test_cursor_ordered_batches_equal_one_load_and_merge_equals_join(spark, rows, cuts):
    data = [(k, v, T0 + dt.timedelta(hours=h), T0) for k, v, h in rows]
    src = spark.createDataFrame(data, CHANGE_LOG)
    db = fresh_database(spark, "prop")
    hours = sorted({h for _, _, h in rows})
    bounds = hours[::max(1, len(hours) // cuts)][1:] + [None]
    for strategy in ("merge", "join", "buckets"):
        target = f"{db}.t_{strategy}"
        for b in bounds:
            part = src if b is None else src.where(F.col("updated_at") < T0 + dt.timedelta(hours=b))
            L.load_latest(part, target, strategy=strategy)
            L.load_latest(part, target, strategy=strategy)
    one = _rows(latest_per_key(src))
    assert _rows(spark.table(f"{db}.t_merge")) == _rows(spark.table(f"{db}.t_join")) == one
    assert _rows(spark.table(f"{db}.t_buckets")) == one
    keys = [r[0] for r in spark.table(f"{db}.t_merge").collect()]
    assert len(keys) == len(set(keys))


def test_leftovers_of_every_swap_step_are_repaired(spark):
    db = fresh_database(spark, "swap")
    src = spark.createDataFrame([(1, "a", T0, T0)], CHANGE_LOG)
    newer = spark.createDataFrame([(1, "a", T0, T0), (1, "b", T0 + dt.timedelta(1), T0)],
                                  CHANGE_LOG)
    target = f"{db}.state"
    L.load_latest(src, target)
    # Crash after writing staging, before the first rename.
    src.write.saveAsTable(f"{target}{STAGING_SUFFIX}_{run_tag()}")
    L.load_latest(newer, target)
    assert [r["value"] for r in spark.table(target).collect()] == ["b"]
    # Crash after both renames, before dropping the backup.
    src.write.saveAsTable(f"{target}{BACKUP_SUFFIX}_{run_tag()}")
    L.load_latest(newer, target)
    assert [r["value"] for r in spark.table(target).collect()] == ["b"]
    # Crash between the renames: the target is gone, its backup is newest.
    spark.sql(f"ALTER TABLE {target} RENAME TO {target}{BACKUP_SUFFIX}_{run_tag()}")
    L.load_latest(newer, target)
    assert [r["value"] for r in spark.table(target).collect()] == ["b"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_have_no_cartesian_product_or_row_python(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    jobs = [changes.current_state_snapshot, changes.rank_versions,
            changes.version_validity_intervals, changes.merge_selected_columns,
            changes.top_changed_ids, loads.missed_latest_versions, loads.missed_append_rows,
            loads.landing_batch_inventory, ratings.top_players_of_top_teams,
            ratings.top_players_same_edition, ratings.squad_strength_by_team,
            ratings.nationality_best_eleven, ratings.top_players_by_position,
            blocks.join_full_upsert, blocks.merge_upsert, blocks.filter_at_global_max]
    for job in jobs:
        plan = _plan(job(spark, base))
        assert "CartesianProduct" not in plan, job.__name__
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_marks_reach_the_parquet_scan(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    plan = _plan(blocks.filter_after_mark(spark, base))
    assert "PushedFilters: [IsNotNull(id), GreaterThan(id," in plan
    plan = _plan(blocks.filter_since_mark(spark, base))
    assert "GreaterThanOrEqual(updated_at," in plan
    plan = _plan(blocks.filter_date_range(spark, base))
    assert "GreaterThanOrEqual(update_date,2015-01-01)" in plan


def test_new_file_scan_skips_old_files(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    df = blocks.scan_new_files(spark, base)
    files = {r[0] for r in df.select(F.input_file_name()).distinct().collect()}
    plan = _plan(df)
    assert "file_modification_time" in plan
    total = spark.read.parquet(os.path.join(base, "landing_rows.parquet")).select("batch").distinct()
    assert 0 < len(files) < total.count() * 4


def test_projection_reads_only_needed_columns(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    plan = _plan(ratings.average_rating_by_position(spark, base))
    assert "ReadSchema: struct<overall:int,club_position:string,update_date:date>" in plan


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.integers(-50, 150)), min_size=1, max_size=30),
       st.integers(0, 40), st.integers(41, 100), st.integers(1, 7))
def test_range_predicates_cover_every_value_once(spark, values, lower, upper, parts):
    from tidemark.sources.jdbc import range_predicates
    df = spark.createDataFrame([(v,) for v in values], "id long")
    tagged = None
    for i, pred in enumerate(range_predicates("id", lower, upper, parts)):
        part = df.where(pred).withColumn("_part", F.lit(i))
        tagged = part if tagged is None else tagged.unionByName(part)
    assert tagged.count() == len(values)
    assert sorted(map(repr, (r[0] for r in tagged.select("id").collect()))) == \
        sorted(map(repr, values))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3)),
                          st.one_of(st.none(), st.sampled_from(["a", "b", "B"])),
                          st.one_of(st.none(), st.integers(0, 90)),
                          st.integers(0, 3)), min_size=1, max_size=30), st.integers(1, 4))
def test_version_ranks_match_a_sort_per_key(spark, rows, parts):
    from tidemark.operators.versions import rank_versions
    data = [(k, v, None if m is None else T0 + dt.timedelta(minutes=37 * m),
             T0 + dt.timedelta(seconds=a)) for k, v, m, a in rows]
    ranked = rank_versions(spark.createDataFrame(data, CHANGE_LOG).repartition(parts)).collect()

    def newest_first(r):
        u, i, v = r[2], r[3], r[1]
        return ((u is not None, u or T0), i, (v is not None, v or ""))

    by_key = {}
    for r in data:
        by_key.setdefault(r[0], []).append(r)
    for k, group in by_key.items():
        expected = sorted(group, key=newest_first, reverse=True)
        got = sorted((r for r in ranked if r["id"] == k), key=lambda r: r["version_rank"])
        assert [r["version_rank"] for r in got] == list(range(1, len(group) + 1))
        assert [tuple(r)[:4] for r in got] == [tuple(r) for r in expected]
