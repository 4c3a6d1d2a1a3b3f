"""The table that analyses of players start from: each season of each player with club, league and coach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.ordering import first_per_key
from tidemark.functions.text import position_key, strip_blank
from tidemark.plans.common import table
from tidemark.plans.ratings import LATEST_UPDATE
from tidemark.session import fresh_database
from tidemark.sinks.tables import overwrite_rows, replace_table, restore_backup

#: Which row of a club stands for it in an edition.
CLUB_ROW = (("overall", "desc"), ("coach_id", "asc"), ("team_name", "asc"), ("league_name", "asc"))

COLUMNS = ["player_id", "edition", "short_name", "position", "overall", "club_team_id", "team_name", "league_name",
           "team_overall", "coach_name"]


def player_seasons(players: DataFrame, teams: DataFrame, coaches: DataFrame) -> DataFrame:
    """One row for each player and edition, with the club's row of the same edition and its coach.

    A season without a known club, team row or coach stays, with NULL in their columns.
    """
    ratings = players.select("player_id", "edition", "short_name", *(c for c, _ in LATEST_UPDATE))
    seasons = first_per_key(ratings, ["player_id", "edition"], LATEST_UPDATE, {"_name": F.min("short_name")})
    clubs = first_per_key(teams.select("team_id", "edition", *(c for c, _ in CLUB_ROW)), ["team_id", "edition"], CLUB_ROW)
    names = coaches.groupBy("coach_id").agg(F.min("short_name").alias("coach_name"))
    clubs = clubs.join(names, "coach_id", "left").select(
        F.col("team_id").alias("club_team_id"), "edition", strip_blank(F.col("team_name")).alias("team_name"), "league_name",
        F.col("overall").alias("team_overall"), "coach_name")
    return (seasons.select("player_id", "edition", F.col("_name").alias("short_name"), position_key(F.col("club_position")).alias("position"),
                           "overall", "club_team_id")
                   .join(clubs, ["club_team_id", "edition"], "left").select(*COLUMNS))


def reload_edition(players: DataFrame, teams: DataFrame, coaches: DataFrame, target: str, edition: int) -> None:
    """Load one edition of a player-season table again; the others are neither read nor written."""
    restore_backup(players.sparkSession, target)
    one = F.col("edition") == F.lit(edition)
    overwrite_rows(player_seasons(players.where(one), teams.where(one), coaches), target, ("edition", edition))


def build_player_seasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """The player-season table, kept by edition, after a full load and another load of the newest edition."""
    sources = [table(spark, base_dir, name) for name in ("players", "teams", "coaches")]
    target = f"{fresh_database(spark, 'seasons')}.player_seasons"
    replace_table(player_seasons(*sources).hint("rebalance", "edition"), target, partition_by=["edition"])
    newest = sources[0].agg(F.max("edition")).first()[0]
    if newest is not None:
        reload_edition(*sources, target, newest)
    return spark.table(target).select(*COLUMNS)


BUILD_PLAYER_SEASONS_SQL = """
    WITH latest AS (
      SELECT *, min(short_name) OVER (PARTITION BY player_id, edition) AS least_name FROM players
      QUALIFY row_number() OVER (PARTITION BY player_id, edition ORDER BY update_date DESC NULLS LAST, update_no DESC NULLS LAST,
                                 overall DESC NULLS LAST, club_team_id NULLS LAST, club_position NULLS LAST) = 1),
    clubs AS (
      SELECT * FROM teams QUALIFY row_number() OVER (PARTITION BY team_id, edition
        ORDER BY overall DESC NULLS LAST, coach_id NULLS LAST, team_name NULLS LAST, league_name NULLS LAST) = 1)
    SELECT p.player_id, p.edition, p.least_name AS short_name, upper(trim(p.club_position)) AS position, p.overall, p.club_team_id,
           trim(t.team_name) AS team_name, t.league_name, t.overall AS team_overall, c.short_name AS coach_name
    FROM latest p LEFT JOIN clubs t ON t.team_id = p.club_team_id AND t.edition = p.edition
    LEFT JOIN coaches c ON c.coach_id = t.coach_id"""
