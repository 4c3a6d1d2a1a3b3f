"""Stream jobs on small made-up feeds, checked against brute force, across restarts."""

import datetime as dt

import pandas as pd
from pyspark.sql.types import StructType

from tidemark import streaming as S
from tidemark.operators.timelines import join_sessions
from tidemark.operators.versions import latest_per_key, merge_newest
from tidemark.session import fresh_database, fresh_dir
from tidemark.sources.schemas import CHANGE_LOG

T0 = dt.datetime(2023, 3, 1)


def _changes():
    """Made-up change rows: sessions around the 30-minute gap, a busy key, NULL times."""
    rows = []
    minutes = [0, 10, 39, 69, 100, 130, 500, 529, 560]
    for m in minutes:
        rows.append((1, f"a{m}", T0 + dt.timedelta(minutes=m)))
    for i in range(200):
        rows.append((42, f"h{i}", T0 + dt.timedelta(minutes=7 * i)))
    rows += [(2, "b", T0 + dt.timedelta(hours=5)), (None, "n", T0 + dt.timedelta(hours=6)),
             (3, "no time", None)]
    # Arrival a few minutes after the change, never more than a day late.
    return [(k, v, u, (u or T0) + dt.timedelta(minutes=3)) for k, v, u in rows]


def _feed(spark, rows, folder, steps=3):
    """Write the rows as new files in arrival order, a few steps at a time."""
    ordered = sorted(rows, key=lambda r: r[3])
    size = -(-len(ordered) // steps)
    for i in range(0, len(ordered), size):
        spark.createDataFrame(ordered[i:i + size], CHANGE_LOG).write.parquet(f"{folder}/step_{i}")
        yield i


def _to_py(v):
    return None if pd.isna(v) else (v.to_pydatetime() if hasattr(v, "to_pydatetime") else v)


def _heartbeat(spark, rows, folder):
    last = max(u for _, _, u, _ in rows if u is not None) + dt.timedelta(days=2)
    spark.createDataFrame([(None, None, last, last)], CHANGE_LOG).write.parquet(f"{folder}/beat")


def _brute_sessions(rows, gap=dt.timedelta(minutes=30)):
    by_key = {}
    for k, _, u, _ in rows:
        if u is not None:
            by_key.setdefault(k, []).append(u)
    out = []
    for k, times in by_key.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev > gap:
                out.append((k, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((k, start, prev, n))
    return sorted(out, key=repr)


def test_sessions_match_brute_force_across_restarts(spark):
    # Late changes, made up for the test: one joins two sessions, one comes before all others.
    late = T0 + dt.timedelta(days=40)
    rows = _changes() + [(1, "joins", T0 + dt.timedelta(minutes=515), late), (42, "first", T0 - dt.timedelta(days=9), late)]
    feed, ckpt = fresh_dir(spark, "feed"), fresh_dir(spark, "ckpt")
    target = f"{fresh_database(spark, 'sessions')}.sessions"
    for _ in _feed(spark, rows, feed):
        S.stream_sessions(S.read_feed(spark, feed, CHANGE_LOG), target, ckpt, "id", "updated_at", buckets=4)
    got = sorted((tuple(_to_py(v) for v in r) for r in S.activity_sessions(spark, target).collect()), key=repr)
    assert got == _brute_sessions(rows)


def test_a_retried_micro_batch_counts_its_changes_once(spark):
    rows = _changes()
    feed, target = fresh_dir(spark, "feed"), f"{fresh_database(spark, 'sessions')}.sessions"
    spark.createDataFrame(rows, CHANGE_LOG).write.parquet(feed)
    for _ in range(2):  # a new checkpoint sends the same micro-batch, with the same number, again
        S.stream_sessions(S.read_feed(spark, feed, CHANGE_LOG), target, fresh_dir(spark, "ckpt"), "id", "updated_at", buckets=4)
    got = sorted((tuple(_to_py(v) for v in r) for r in S.activity_sessions(spark, target).collect()), key=repr)
    assert got == _brute_sessions(rows)


def test_joined_sessions_are_joined_again_with_one_exchange(spark):
    span = lambda k, a, b: (k, T0 + dt.timedelta(minutes=a), T0 + dt.timedelta(minutes=b), 1)
    rows = [span(1, 0, 10), span(1, 41, 50), span(1, 20, 30), span(1, 1430, 1450), span(1, 1480, 1490), span(None, 0, 0)]
    parts = spark.createDataFrame(rows, "id long, session_start timestamp_ntz, session_end timestamp_ntz, changes long")
    joined = join_sessions(parts, "id", joined=True)
    assert sorted(map(tuple, joined.collect()), key=repr) == sorted(map(tuple, join_sessions(parts, "id").collect()), key=repr)
    assert joined._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].count("Exchange hashpartitioning") == 1


def test_hourly_counts_are_exact_for_timely_rows(spark):
    rows = _changes()
    feed, ckpt = fresh_dir(spark, "feed"), fresh_dir(spark, "ckpt")
    target = f"{fresh_database(spark, 'hourly')}.hourly"
    for _ in _feed(spark, rows, feed):
        S.stream_to_table(S.hourly_counts(S.read_feed(spark, feed, CHANGE_LOG), "updated_at"),
                          target, ckpt)
    _heartbeat(spark, rows, feed)
    S.stream_to_table(S.hourly_counts(S.read_feed(spark, feed, CHANGE_LOG), "updated_at"),
                      target, ckpt)
    expected = {}
    for _, _, u, _ in rows:
        if u is not None:
            h = u.replace(minute=0, second=0, microsecond=0)
            expected[h] = expected.get(h, 0) + 1
    got = {r["window_start"]: r["changes"] for r in spark.table(target).collect()}
    assert got == expected


def test_stream_upsert_equals_newest_versions(spark):
    rows = _changes() + [(1, "late-old", T0 - dt.timedelta(days=1), T0 + dt.timedelta(hours=20)),
                         (2, "late-new", T0 + dt.timedelta(hours=7), T0 + dt.timedelta(hours=20))]
    feed, ckpt = fresh_dir(spark, "feed"), fresh_dir(spark, "ckpt")
    target = f"{fresh_database(spark, 'upsert')}.state"
    for _ in _feed(spark, rows, feed):
        S.stream_upsert_latest(S.read_feed(spark, feed, CHANGE_LOG), target, ckpt, buckets=4)
    # A restart with nothing new changes nothing.
    S.stream_upsert_latest(S.read_feed(spark, feed, CHANGE_LOG), target, ckpt, buckets=4)
    expected = latest_per_key(spark.createDataFrame(rows, CHANGE_LOG))
    key = ["id", "value", "updated_at", "inserted_at"]
    assert sorted(map(tuple, S.current_state(spark, target).select(*key).collect()), key=repr) == \
        sorted(map(tuple, expected.select(*key).collect()), key=repr)


def test_bucket_merge_redoes_an_interrupted_overwrite(spark):
    from tidemark.sinks import tables as T
    db = fresh_database(spark, "redo")
    target = f"{db}.state"
    combine = merge_newest
    first = spark.createDataFrame([(1, "a", T0, T0), (2, "b", T0, T0)], CHANGE_LOG)
    T.merge_into_buckets(first, target, combine, ["id"], 4)
    # A run that finished its merged table and then died before replacing the
    # target's partitions: its complete staging table is left behind.
    newer = spark.createDataFrame([(1, "a2", T0 + dt.timedelta(1), T0)], CHANGE_LOG)
    merged = combine(spark.table(target).drop(T.BUCKET), newer) \
        .withColumn(T.BUCKET, T.key_bucket(["id"], 4)).where("id = 1")
    left = f"{db}.state{T.STAGING_SUFFIX}_merged_{T.run_tag()}"
    merged.select(*spark.table(target).columns).write.partitionBy(T.BUCKET).saveAsTable(left)
    spark.sql(f"ALTER TABLE {left} SET TBLPROPERTIES ('{T.COMPLETE}' = 'true')")
    # The next run (with no changes of its own) finishes the interrupted one.
    T.merge_into_buckets(spark.createDataFrame([], CHANGE_LOG), target, combine, ["id"], 4)
    got = sorted(map(tuple, S.current_state(spark, target).select("id", "value").collect()))
    assert got == [(1, "a2"), (2, "b")]
    assert T.table_property(spark, left, T.APPLIED) == "true"


def test_matches_equal_brute_force_across_restarts_whichever_stream_is_ahead(spark):
    hours = lambda h: dt.timedelta(hours=h)
    # Made-up rows: a change at each end of the seven days and just outside, repeats, NULL ids, ids that nothing follows.
    first = [(i % 7 or None, f"row {i % 60}", T0 + hours(31 * (i % 60))) for i in range(70)] + [(9, "edge", T0), (10, "alone", T0 + hours(400))]
    second = [(k % 5 or None, f"change {k}", T0 + hours(17 * k)) for k in range(120)] + [(9, w, T0 + hours(168) * n + d) for w, n, d in (
        ("at once", 0, hours(0)), ("before", 0, -dt.timedelta(microseconds=1)), ("last", 1, hours(0)), ("last", 1, hours(0)),
        ("after", 1, dt.timedelta(microseconds=1)))]
    expected = []
    for k, v, t in first:
        found = [(u, w) for j, w, u in second if k is not None and j == k and t <= u <= t + hours(168)]
        expected += [(k, v, t, *f) for f in found or [(None, None)]]
    end = T0 + hours(9999)  # settles the rows still waiting
    schema = "id long, value string, at timestamp_ntz"
    result = "id long, value string, at timestamp_ntz, changed_at timestamp_ntz, new_value string"
    for ahead in ([1, 1, 2], [2, 1, 2, 1]):
        feeds, out, ckpt = {n: fresh_dir(spark, f"feed_{n}") for n in (1, 2)}, fresh_dir(spark, "matches"), fresh_dir(spark, "ckpt")
        left = {1: sorted(first, key=lambda r: r[2]), 2: sorted(second, key=lambda r: r[2])}
        sizes = {n: -(-len(left[n]) // ahead.count(n)) for n in left}
        for n in feeds:
            spark.createDataFrame([], schema).write.parquet(f"{feeds[n]}/none")
        for n in [*ahead, 0]:
            for m in [n] if n else [1, 2]:
                rows = left[m][:sizes[m]] if n else [(None if m == 1 else 0, None, end)]
                left[m] = left[m][sizes[m]:]
                spark.createDataFrame(rows, schema).write.mode("append").parquet(feeds[m])
            S.stream_matches(*[S.read_feed(spark, feeds[m], StructType.fromDDL(schema)) for m in (1, 2)], out, ckpt, "id", "at",
                             {"changed_at": "at", "new_value": "value"})
        got = S.matches(spark, out, StructType.fromDDL(result)).collect()
        assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr), ahead


def test_changes_far_ahead_of_all_inserts_are_read_once_and_not_moved(spark):
    schema = StructType.fromDDL("id long, value string, at timestamp_ntz")
    feeds = [fresh_dir(spark, "feed") for _ in range(2)]
    out, ckpt, ahead = fresh_dir(spark, "matches"), fresh_dir(spark, "ckpt"), 5000
    spark.createDataFrame([(i, "row", T0) for i in range(9)], schema).write.parquet(feeds[0])
    spark.createDataFrame([(i % 9, "change", T0 + dt.timedelta(days=30, minutes=i)) for i in range(ahead)], schema).write.parquet(feeds[1])
    jvm, store = spark._jvm, spark.sparkContext._jsc.sc().statusStore()
    none, quantiles = jvm.java.util.ArrayList(), spark.sparkContext._gateway.new_array(jvm.double, 0)

    def stages():
        listed = store.stageList(none, False, False, quantiles, none)
        return {s.stageId(): s for s in map(listed.apply, range(listed.size()))}

    before = stages()
    S.stream_matches(*[S.read_feed(spark, f, schema) for f in feeds], out, ckpt, "id", "at", {"changed_at": "at"})
    new = [s for n, s in stages().items() if n not in before]
    assert S.matches(spark, out, StructType.fromDDL("id long, value string, at timestamp_ntz, changed_at timestamp_ntz")).count() == 9
    assert ahead <= sum(s.inputRecords() for s in new) < 2 * ahead
    assert sum(s.shuffleWriteRecords() for s in new) < ahead
