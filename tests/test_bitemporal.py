"""Histories that tell what was known when, against the intervals computed from the rows known at each moment."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.operators.bitemporal import known_intervals
from tidemark.operators.timelines import shared_periods
from tidemark.operators.versions import validity_intervals
from tidemark.session import session_conf
from tidemark.sources.schemas import CHANGE_LOG

START = dt.datetime(2024, 1, 1)

T = dt.datetime


def made_up_versions(late, n=400, seed=3):
    """Versions of five ids, the first with a third of them; ``late`` are shares of rows and days that arrivals are behind."""
    random = np.random.default_rng(seed)
    rows = []
    for _ in range(n):
        begun = START + dt.timedelta(hours=int(random.integers(0, 300)))
        behind = int(random.integers(0, 24 * late[1])) if random.random() < late[0] else 0
        rows.append((int(random.choice([1, 1, 2, 3, 4, 5])), random.choice(["a", "b", None]), begun, begun + dt.timedelta(hours=behind)))
    return rows + rows[:20] + [(None, "x", START, START), (6, "x", None, START), (7, "x", START, None)]


@pytest.mark.parametrize("late, pieces", [((0.05, 5), 4), ((0.5, 20), 16), ((1.0, 12), 40), ((0.0, 1), 8)])
def test_history_equals_intervals_of_what_was_known(spark, late, pieces):
    rows = made_up_versions(late)
    log = spark.createDataFrame(rows, "id long, value string, updated_at timestamp_ntz, inserted_at timestamp_ntz").cache()
    history = known_intervals(log, pieces=pieces).collect()
    assert all(r["known_to"] is None or r["known_from"] < r["known_to"] for r in history)
    as_rows = lambda rows: sorted(map(str, rows))
    # The moments include one between arrivals and one after them all.
    moments = sorted({r[3] for r in rows if r[3]})
    for k in [START - dt.timedelta(1), *moments[::max(1, len(moments) // 6)], moments[-1] + dt.timedelta(1)]:
        known = validity_intervals(log.where(F.col("inserted_at") <= F.lit(k))).select("id", "value", "valid_from", "valid_to")
        then = [r[:4] for r in history if r["known_from"] <= k and (r["known_to"] is None or r["known_to"] > k)]
        assert as_rows(tuple(r) for r in known.collect()) == as_rows(then)


def test_arrivals_in_reverse(spark):
    day = lambda n: START + dt.timedelta(n)
    rows = [("k", n, day(n), day(100 - n)) for n in range(50)]
    history = known_intervals(spark.createDataFrame(rows, "id string, value int, updated_at timestamp_ntz, inserted_at timestamp_ntz"), pieces=6)
    assert sorted(tuple(r) for r in history.collect()) == [
        ("k", n, day(n), day(n + 1) if n < 49 else None, day(100 - n), None) for n in range(50)]


def test_nothing_known(spark):
    assert known_intervals(spark.createDataFrame([], "id long, value string, updated_at timestamp_ntz, inserted_at timestamp_ntz")).count() == 0


def test_versions_are_moved_once_to_find_their_intervals(spark):
    log = spark.createDataFrame([(1, "a", T(2024, 1, 1), T(2024, 1, 1))] * 2 + [(1, "b", T(2024, 1, 2), T(2024, 1, 2))], CHANGE_LOG)
    with session_conf(spark, {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = validity_intervals(log)._jdf.queryExecution().executedPlan().toString()
    whole = [line for line in plan.splitlines() if " Exchange hashpartitioning" in line and "inserted_at" in line]
    assert not whole  # by key and hour, not by all columns first
    assert validity_intervals(log).count() == 2


def test_long_and_short_values_are_shared_only_with_themselves(spark):
    long = "x" * 40
    held = spark.createDataFrame([(1, long, T(2024, 1, 1), None), (2, long, T(2024, 1, 3), T(2024, 1, 5)), (3, long + "y", T(2024, 1, 1), None),
                                  (1, "", T(2024, 1, 1), T(2024, 1, 2)), (4, "", T(2024, 1, 1), None), (5, " ", T(2024, 1, 1), None)],
                                 "id long, value string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    got = sorted(map(tuple, shared_periods(held, "id", "value").collect()))
    assert got == [("", T(2024, 1, 1), T(2024, 1, 2), 2, 2), (long, T(2024, 1, 3), T(2024, 1, 5), 2, 2)]


def test_values_with_few_and_many_spans_are_shared_alike(spark):
    random = np.random.default_rng(5)
    held = []  # each holder has one value after the other, sometimes the same again, sometimes none for a while
    for holder in range(12):
        hour = 0
        while hour < 60:
            until = hour + int(random.integers(1, 9))
            value = random.choice(["a", "a", "b", "c" * 20, f"of {holder}", ""])
            held.append((holder, str(value), START + dt.timedelta(hours=hour), START + dt.timedelta(hours=until) if until < 60 else None))
            hour = until + int(random.choice([0, 0, 3]))
    held += [(1, None, START, None), (50, "a", START, START)]
    spans = spark.createDataFrame(held, "id long, value string, valid_from timestamp_ntz, valid_to timestamp_ntz").cache()

    expected = []
    for value in {v for _, v, _, _ in held if v is not None}:
        mine = [(i, f, t or T.max) for i, v, f, t in held if v == value and (t is None or t > f)]
        moments, since = sorted({m for _, f, t in mine for m in (f, t)}), None
        for m in moments:
            there = {i for i, f, t in mine if f <= m < t}
            if len(there) >= 2:
                since, ids, most = (since or m), (ids if since else set()) | there, max(most if since else 0, len(there))
            elif since:
                expected.append((value, since, m if m < T.max else None, len(ids), most))
                since = None
    found = lambda df, whole: sorted(map(str, map(tuple, shared_periods(df, "id", "value", whole=whole).collect())))
    for whole in (1_000_000, 40, 0):
        assert found(spans, whole) == sorted(map(str, expected))
    some_unknown = spans.withColumn("id", F.when(F.col("id") != 3, F.col("id")))
    assert found(some_unknown, 1_000_000) == found(some_unknown, 0)
    # The spans of all values are moved between tasks once.
    plan = shared_periods(spans, "id", "value")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
