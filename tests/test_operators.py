"""Operators against brute force: sketches within their error, components, ranks, plan shapes."""

import datetime as dt
import os

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions.ordering import first_per_key
from tidemark.operators.graph import connected_components
from tidemark.operators.ranking import best_n_mean, top_k_per_group
from tidemark.operators.versions import latest_per_key, rank_versions
from tidemark.plans import changes, ratings
from tidemark.plans.common import table
from tidemark.sources.schemas import CHANGE_LOG, PLAYERS, TEAMS, COACHES


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_approx_distinct_ids_within_error(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    got = changes.approx_distinct_ids_daily(spark, base).toPandas().set_index("day")
    exact = (table(spark, base, "change_log").where("updated_at IS NOT NULL AND id IS NOT NULL")
             .groupBy(F.to_date("updated_at").alias("day"))
             .agg(F.count_distinct("id").alias("ids"), F.count(F.lit(1)).alias("n"))
             .toPandas().set_index("day"))
    both = got.join(exact)
    assert (both["changes"] == both["n"]).all()
    err = (both["approx_ids"] - both["ids"]).abs() / both["ids"]
    assert (err <= 0.10).all() and (err <= 0.05).mean() >= 0.95


def test_heavy_hitters_within_error(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    got = changes.approx_top_changed_ids(spark, base).toPandas().set_index("id")["est"]
    counts = (table(spark, base, "change_log").where("id IS NOT NULL").groupBy("id").count()
              .toPandas().set_index("id")["count"])
    n = counts.sum()
    assert set(counts[counts > 0.01 * n].index) <= set(got.index)
    assert not (set(counts[counts < 0.005 * n].index) & set(got.index))
    for k, est in got.items():
        assert counts[k] - 0.001 * n <= est <= counts[k] + 0.001 * n


def test_rating_quantiles_within_error(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    got = ratings.approx_rating_quantiles(spark, base).toPandas()
    rows = table(spark, base, "players").toPandas()
    rows["position"] = rows["club_position"].str.strip().str.upper()
    rows = rows[rows["position"].notna() & (rows["position"] != "") & rows["overall"].notna()]
    for _, r in got.iterrows():
        vals = rows.loc[rows["position"] == r["position"], "overall"]
        assert r["rows"] == len(vals)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = r[col]
            assert v in set(vals)
            assert (vals < v).sum() <= (q + 0.01) * len(vals)
            assert (vals <= v).sum() >= (q - 0.01) * len(vals)


def test_connected_components_match_union_find(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    moves = ratings.player_transfers(spark, base).toPandas()
    edges = moves.dropna(subset=["from_team_id", "to_team_id"])
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in zip(edges["from_team_id"].astype(int), edges["to_team_id"].astype(int)):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for x in list(parent):
        members.setdefault(find(x), []).append(x)
    expected = {x: min(g) for g in members.values() for x in g}
    got = ratings.transfer_club_groups(spark, base).toPandas()
    assert dict(zip(got["team_id"], got["group_id"])) == expected


def test_connected_components_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)], "a long, b long")
    got = connected_components(edges, "a", "b").toPandas()
    assert len(got) == 201 and set(got["group_id"]) == {0}


def test_rank_versions_law_and_hot_key(spark):
    t0 = dt.datetime(2023, 1, 1)
    # One hot key spread over many hours plus cold keys; made-up values.
    rows = [(42, f"v{i % 7}", t0 + dt.timedelta(minutes=13 * i), t0 + dt.timedelta(minutes=13 * i + 1))
            for i in range(500)]
    rows += [(i, "x", t0, t0) for i in range(20)] + [(None, None, None, t0)] * 3
    df = spark.createDataFrame(rows, CHANGE_LOG)
    ranked = rank_versions(df).toPandas()
    for _, g in ranked.groupby(ranked["id"].fillna(-1)):
        assert sorted(g["version_rank"]) == list(range(1, len(g) + 1))
    hot = ranked[ranked["id"] == 42].sort_values("version_rank")
    assert hot["updated_at"].is_monotonic_decreasing


def test_latest_per_key_is_an_aggregate_not_a_window(spark):
    df = spark.createDataFrame([(1, "a", None, None)], CHANGE_LOG)
    plan = plan_of(latest_per_key(df))
    aggregates = sum(plan.count(a) for a in ("HashAggregate", "SortAggregate"))
    # A partial aggregate before the exchange and a final one after it: a hot
    # key is reduced in every task before anything is shuffled.
    assert aggregates >= 2 and "Exchange" in plan
    assert "Window" not in plan


value_rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3)),
                                st.one_of(st.none(), st.sampled_from(["a", "B", " a", "b"])),
                                st.one_of(st.none(), st.integers(0, 3))), max_size=25)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(value_rows, st.integers(1, 5))
def test_latest_per_key_independent_of_partitioning(spark, rows, parts):
    t0 = dt.datetime(2023, 1, 1)
    data = [(k, v, None if u is None else t0 + dt.timedelta(hours=u), t0) for k, v, u in rows]
    df = spark.createDataFrame(data, CHANGE_LOG)
    a = sorted(map(tuple, latest_per_key(df).collect()), key=repr)
    b = sorted(map(tuple, latest_per_key(df.repartition(parts)).collect()), key=repr)
    assert a == b
    pdf = pd.DataFrame(data, columns=["id", "value", "updated_at", "inserted_at"])
    assert len(a) == pdf["id"].nunique(dropna=False)


def test_top_k_per_group_keeps_ties(spark):
    df = spark.createDataFrame([("g", i, s) for i, s in enumerate([9, 9, 8, 7, 7, 7, 1])] +
                               [(None, 100, 5)], "g string, id long, s int")
    got = {(r["g"], r["id"]): r["rank"] for r in top_k_per_group(df, ["g"], "s", 3).collect()}
    assert got == {("g", 0): 1, ("g", 1): 1, ("g", 2): 3, (None, 100): 1}
    mean = best_n_mean(df, ["g"], "s", 4, count="n", mean="m").where("g = 'g'").first()
    assert mean["n"] == 4 and mean["m"] == (9 + 9 + 8 + 7) / 4


def test_first_per_key_mixed_directions(spark):
    df = spark.createDataFrame([(1, 5, "b"), (1, 5, "a"), (1, 5, None), (1, 4, "a")],
                               "k long, x int, s string")
    best = first_per_key(df, ["k"], (("x", "desc"), ("s", "asc"))).first()
    assert (best["x"], best["s"]) == (5, "a")


def test_rating_questions_on_hand_made_tables(spark, tmp_path):
    players = spark.createDataFrame([
        (1, "p", "P", 95, 95, 20, 1, "ST", "X", 20, 1, dt.date(2020, 1, 1), None, None),
        (2, "q", "Q", 95, 95, 20, 2, "ST", "X", 20, 1, dt.date(2020, 1, 2), None, None),
        (3, "r", "R", 85, 90, 20, 1, "ST", "X", 19, 1, dt.date(2015, 1, 1), None, None),
        (4, "s", "S", 70, 80, 20, None, None, "X", 19, 1, dt.date(2018, 6, 1), None, None),
    ], PLAYERS)
    teams = spark.createDataFrame([
        (1, "North", "L", 90, 0, 0, 0, 7, 19, None), (1, "North", "L", 90, 0, 0, 0, 7, 20, None),
        (2, "South", "L", 80, 0, 0, 0, 8, 20, None)], TEAMS)
    coaches = spark.createDataFrame([(7, "c7", "Coach Seven", None, None),
                                     (8, "c8", "Coach Eight", None, None)], COACHES)
    base = str(tmp_path)
    for name, df in (("players", players), ("teams", teams), ("coaches", coaches)):
        df.write.parquet(f"{base}/{name}.parquet")
    q1 = ratings.top_players_of_top_teams(spark, base).collect()
    assert [(r["player_short_name"], r["team_name"], r["coach_short_name"]) for r in q1] == \
        [("p", "North", "c7")] * 2
    q2 = ratings.top_players_same_edition(spark, base).collect()
    assert [(r["player_short_name"], r["team_edition"]) for r in q2] == [("p", 20)]
    q3 = {r["club_position"]: r["avg_overall"]
          for r in ratings.average_rating_by_position(spark, base).collect()}
    assert q3 == {"ST": 90.0, None: 70.0}


def test_people_city_key_ignores_case_blanks_and_accent_forms(spark, tmp_path):
    import unicodedata
    composed = "Brázö"
    decomposed = unicodedata.normalize("NFD", composed)
    people = spark.createDataFrame(
        [("a", 30, composed), ("b", 40, f"  {decomposed.upper()} "), ("c", 200, "brázö"),
         ("d", None, "   "), ("e", 20, None)], "name string, age int, city string")
    people.write.parquet(f"{tmp_path}/people.parquet")
    got = {r["city_key"]: (r["people"], r["avg_age"])
           for r in ratings.people_by_city(spark, str(tmp_path)).collect()}
    assert got == {"brázö": (3, 35.0), None: (2, 20.0)}


def test_hot_key_is_numbered_by_many_tasks(spark):
    t0 = dt.datetime(2023, 1, 1)
    # A made-up log where one key holds a third of all rows, spread over many hours.
    hot = [(42, f"h{i}", t0 + dt.timedelta(hours=i), t0 + dt.timedelta(hours=i)) for i in range(900)]
    cold = [(i % 300, "c", t0 + dt.timedelta(minutes=i), t0) for i in range(1800)]
    df = spark.createDataFrame(hot + cold, CHANGE_LOG)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = rank_versions(df).withColumn("_task", F.spark_partition_id())
        per_task = ranked.where("id = 42").groupBy("_task").count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(per_task) > 1
    assert max(r["count"] for r in per_task) < 900 * 0.5


def test_validate_people_quarantines_with_reasons(spark, tmp_path):
    from tidemark.plans import loads
    people = spark.createDataFrame(
        [("ann", 30, "X"), ("  ", 20, "Y"), (None, 200, None), ("bob", -1, "Z"), ("cy", 151, None),
         ("dee", None, "W"), ("eve", 0, "V"), ("eve", 0, "V")], "name string, age int, city string")
    people.write.parquet(f"{tmp_path}/people.parquet")
    got = sorted(((r["name"], r["age"], r["reason"])
                  for r in loads.validate_people(spark, str(tmp_path)).collect()), key=repr)
    assert got == sorted([("  ", 20, "bad_name"), (None, 200, "bad_name"), ("bob", -1, "bad_age"),
                          ("cy", 151, "bad_age")], key=repr)
