"""Full extracts set against each other, player seasons loaded by edition, and estimated market values."""

import os
from datetime import date
from unittest.mock import patch

import pytest

from tidemark.loads.extracts import changes_between_extracts
from tidemark.plans import growth, seasons
from tidemark.plans.common import table
from tidemark.session import fresh_database
from tidemark.sinks import tables

DAYS = [date(2024, m, 1) for m in (1, 2, 3, 4, 5)]


def extracts_of(spark, held):
    """Made-up extracts from {day number: {id: value}}."""
    rows = [(DAYS[d], i, v) for d, values in held.items() for i, v in values.items()]
    return spark.createDataFrame(rows, "extract_date date, id long, value string"), spark.createDataFrame([(d,) for d in DAYS], "extract_date date")


def test_changes_lead_from_each_extract_to_the_next(spark):
    # The third extract is empty, id 3 comes back, and NULL is a value and a key like any other.
    held = {0: {1: "a", 2: None, None: "n"}, 1: {1: "b", 2: None, 3: "c"}, 3: {3: "c", 4: ""}, 4: {3: None, 4: ""}}
    changes = changes_between_extracts(*extracts_of(spark, held), ["value"]).collect()
    assert len({(r["extract_date"], r["id"]) for r in changes}) == len(changes)
    state = {}
    for n, day in enumerate(DAYS):
        for r in (r for r in changes if r["extract_date"] == day):
            assert (r["id"] in state) == (r["change"] != "insert") and r["old_value"] == state.get(r["id"])
            if r["change"] == "delete":
                assert r["new_value"] is None
                del state[r["id"]]
            else:
                assert r["change"] == "insert" or r["new_value"] != r["old_value"]
                state[r["id"]] = r["new_value"]
        assert state == held.get(n, {})


def test_no_extracts_no_changes(spark):
    extracts, taken = extracts_of(spark, {})
    assert changes_between_extracts(extracts, taken, ["value"]).count() == 0
    assert changes_between_extracts(extracts, taken.limit(0), ["value"]).count() == 0


@pytest.fixture
def season_table(spark, data_dir):
    sources = [table(spark, os.path.join(data_dir, "odd"), name) for name in ("players", "teams", "coaches")]
    target = f"{fresh_database(spark, 'seasons')}.player_seasons"
    tables.replace_table(seasons.player_seasons(*sources), target, partition_by=["edition"])
    return sources, target


def rows_and_files(spark, target):
    held = spark.table(target)
    return sorted(map(str, held.collect())), {r[0]: r[1] for r in held.select("_metadata.file_path", "edition").distinct().collect()}


def test_loading_an_edition_again_changes_nothing_else(spark, season_table):
    sources, target = season_table
    before, files = rows_and_files(spark, target)
    seasons.reload_edition(*sources, target, 20)
    after, new_files = rows_and_files(spark, target)
    assert after == before
    assert {f for f, e in files.items() if e != 20} == {f for f, e in new_files.items() if e != 20}
    seasons.reload_edition(sources[0].where("edition <> 20"), *sources[1:], target, 20)  # the source has lost the edition
    assert spark.table(target).where("edition = 20").isEmpty()
    assert spark.table(target).count() == sum("edition=20" not in row for row in before)


def test_broken_reload_of_an_edition_is_finished_by_the_next_run(spark, season_table):
    sources, target = season_table
    before, _ = rows_and_files(spark, target)
    with patch.object(tables, "_put_in", side_effect=RuntimeError("lost")), pytest.raises(RuntimeError):
        seasons.reload_edition(sources[0].where("edition <> 20"), *sources[1:], target, 20)
    assert rows_and_files(spark, target)[0] == before
    tables.restore_backup(spark, target)
    assert spark.table(target).where("edition = 20").isEmpty() and spark.table(target).count() == sum("edition=20" not in r for r in before)


def test_estimated_values(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    estimates = growth.estimate_market_values(spark, base).toPandas()
    players = table(spark, base, "players").toPandas()
    assert sorted(estimates["player_id"]) == sorted(players.loc[players["edition"] == players["edition"].max(), "player_id"].unique())
    assert (estimates["estimated_value"] >= 0).all()
    known = estimates[estimates["value_eur"].notna()]
    usual = players.loc[players["edition"] < players["edition"].max(), "value_eur"].median()
    error = (known["estimated_value"] - known["value_eur"]).abs().mean()
    assert error < 0.1 * (usual - known["value_eur"]).abs().mean()


def test_values_are_estimated_from_earlier_editions_alone(spark, data_dir, tmp_path):
    players = table(spark, os.path.join(data_dir, "sf0.001"), "players")
    players.selectExpr("* EXCEPT (value_eur)", "IF(edition = 24, 7, value_eur) AS value_eur").write.parquet(f"{tmp_path}/changed/players.parquet")
    players.where("edition = 24").write.parquet(f"{tmp_path}/newest/players.parquet")
    estimates = lambda base: {r["player_id"]: r["estimated_value"] for r in growth.estimate_market_values(spark, str(base)).collect()}
    assert estimates(f"{tmp_path}/changed") == pytest.approx(estimates(os.path.join(data_dir, "sf0.001")))
    assert set(estimates(f"{tmp_path}/newest").values()) == {0.0}
