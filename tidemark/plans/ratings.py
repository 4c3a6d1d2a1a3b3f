"""Analytics over player and team ratings.

``players`` holds one row per player, game edition and rating update; most
questions use each player's latest update per edition
(:func:`latest_ratings`). ``teams`` holds team ratings per edition and
``coaches`` one row per coach.

The analytic questions keep their stated semantics: both maxima of the
"top players of top teams" questions are global and independent, taken before
the join, so an empty result is valid and rows multiply across editions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.ordering import first_per_key
from tidemark.functions.text import city_key, position_key
from tidemark.operators.graph import connected_components
from tidemark.operators.analytics import average_in_range, top_in_top
from tidemark.operators.profile import count_copies
from tidemark.operators.ranking import best_n_mean, top_k_per_group
from tidemark.operators.sketches import approx_quantiles
from tidemark.plans.common import table

# Order that picks a player's latest rating update within an edition.
LATEST_UPDATE = (("update_date", "desc"), ("update_no", "desc"), ("overall", "desc"),
                 ("club_team_id", "asc"), ("club_position", "asc"))


def latest_ratings(players: DataFrame, *more: str) -> DataFrame:
    """One row per (player_id, edition): the latest rating update.

    It has the columns that the order compares and those in ``more``, so that no
    others are read.
    """
    columns = ["player_id", "edition", *(c for c, _ in LATEST_UPDATE), *more]
    return first_per_key(players.select(*columns), ["player_id", "edition"], LATEST_UPDATE)


def _players(spark, base_dir):
    return table(spark, base_dir, "players")


def _teams(spark, base_dir):
    return table(spark, base_dir, "teams")


def players_latest_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each player's latest rating update per edition."""
    return latest_ratings(_players(spark, base_dir)).select(
        "player_id", "edition", "update_no", "update_date", "overall", "club_team_id",
        "club_position")


def rating_histogram_by_edition(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many latest-update players hold each overall rating, per edition, and their share."""
    latest = latest_ratings(_players(spark, base_dir)).where(F.col("overall").isNotNull())
    hist = latest.groupBy("edition", "overall").agg(F.count_distinct("player_id").alias("players"))
    per_edition = Window.partitionBy("edition")
    return hist.withColumn("share", F.col("players") / F.sum("players").over(per_edition))


def _team_per_edition(teams: DataFrame, order) -> DataFrame:
    return first_per_key(teams, ["team_id", "edition"], order)


def team_rating_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each team's rating change since its previous rated edition, with coach changes flagged."""
    teams = _team_per_edition(_teams(spark, base_dir), (("overall", "desc"), ("coach_id", "asc")))
    w = Window.partitionBy("team_id").orderBy("edition")
    prev = teams.select(
        "team_id", "edition", "overall",
        F.lag("edition").over(w).alias("prev_edition"),
        F.lag("overall").over(w).alias("_prev_overall"),
        F.lag("coach_id").over(w).alias("_prev_coach"), "coach_id")
    has_prev = F.col("prev_edition").isNotNull()
    return prev.select(
        "team_id", "edition", "overall", "prev_edition",
        (F.col("overall") - F.col("_prev_overall")).cast("int").alias("delta"),
        F.when(has_prev, ~F.col("coach_id").eqNullSafe(F.col("_prev_coach"))).alias("coach_changed"))


def top_players_of_top_teams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-rated players who play for a top-rated team, with that team's coach."""
    p = _players(spark, base_dir).alias("p")
    t = _teams(spark, base_dir).alias("t")
    c = table(spark, base_dir, "coaches").alias("c")
    rows = top_in_top(p, t, F.col("p.club_team_id") == F.col("t.team_id"), "overall", "overall",
                      lookup=c, lookup_on=F.col("t.coach_id") == F.col("c.coach_id"))
    return rows.select(F.col("t.team_name"),
                       F.col("p.short_name").alias("player_short_name"),
                       F.col("p.long_name").alias("player_long_name"),
                       F.col("c.short_name").alias("coach_short_name"),
                       F.col("c.long_name").alias("coach_long_name"),
                       F.col("p.overall").alias("player_overall"),
                       F.col("t.overall").alias("team_overall"))


def top_players_same_edition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-rated players who play for a top-rated team in the same edition."""
    p = _players(spark, base_dir).alias("p")
    t = _teams(spark, base_dir).alias("t")
    on = (F.col("p.club_team_id") == F.col("t.team_id")) & (F.col("p.edition") == F.col("t.edition"))
    return top_in_top(p, t, on, "overall", "overall").select(
        F.col("t.team_name"),
        F.col("p.short_name").alias("player_short_name"),
        F.col("p.long_name").alias("player_long_name"),
        F.col("p.overall").alias("player_overall"),
        F.col("t.overall").alias("team_overall"),
        F.col("p.edition").alias("player_edition"),
        F.col("t.edition").alias("team_edition"))


def average_rating_by_position(spark: SparkSession, base_dir: str,
                               lo: str = "2015-01-01", hi: str = "2020-01-01") -> DataFrame:
    """Mean rating per club position (exactly as stored) over updates dated in [lo, hi]."""
    return average_in_range(_players(spark, base_dir), "update_date", lo, hi,
                            ["club_position"], "overall", "avg_overall")


def top_players_per_edition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per edition, every player holding that edition's highest rating."""
    players = _players(spark, base_dir)
    best = top_k_per_group(players, ["edition"], "overall", 1)
    return best.groupBy("edition", "player_id").agg(
        F.min("short_name").alias("short_name"), F.max("overall").alias("overall"))


def top_players_by_position(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best players per normalised position in the latest edition, ties kept."""
    players = _players(spark, base_dir)
    latest = players.where(F.col("edition") == players.agg(F.max("edition")).scalar())
    names = latest.groupBy("player_id").agg(F.min("short_name").alias("short_name"))
    per_player = (latest.withColumn("position", position_key(F.col("club_position")))
                        .where(F.col("position").isNotNull() & (F.col("position") != ""))
                        .groupBy("position", "player_id")
                        .agg(F.max("overall").alias("best_overall")))
    ranked = top_k_per_group(per_player, ["position"], "best_overall", k)
    return ranked.join(names, "player_id").select(
        "position", "player_id", "short_name", "best_overall", "rank")


def squad_strength_by_team(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per team and edition: squad size, mean and best player rating, and the team rating."""
    teams = (_teams(spark, base_dir).groupBy("team_id", "edition")
             .agg(F.max("overall").alias("team_overall")))
    squads = (latest_ratings(_players(spark, base_dir))
              .where(F.col("club_team_id").isNotNull())
              .groupBy(F.col("club_team_id").alias("team_id"), "edition")
              .agg(F.count(F.lit(1)).alias("squad_size"),
                   F.avg("overall").alias("squad_avg_overall"),
                   F.max("overall").alias("best_player_overall")))
    return (teams.join(squads, ["team_id", "edition"], "left")
                 .select("team_id", "edition", "team_overall",
                         F.coalesce("squad_size", F.lit(0)).alias("squad_size"),
                         "squad_avg_overall", "best_player_overall"))


def coach_team_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every coach, the clubs coached and the span of editions at each."""
    teams = _teams(spark, base_dir)
    coaches = table(spark, base_dir, "coaches").select("coach_id", "short_name")
    return (teams.join(coaches, "coach_id")
                 .groupBy("coach_id", "short_name", "team_id")
                 .agg(F.min("edition").alias("first_edition"),
                      F.max("edition").alias("last_edition"),
                      F.count_distinct("edition").alias("editions"))
                 .select("coach_id", "short_name", "team_id", "first_edition", "last_edition",
                         "editions"))


def _with_previous(latest: DataFrame, *cols: str) -> DataFrame:
    """Add the player's previous edition and that edition's values of ``cols``.

    A player appears in at most one row per edition, so each window partition
    holds one player's editions only.
    """
    w = Window.partitionBy("player_id").orderBy("edition")
    return latest.select("*", F.lag("edition").over(w).alias("prev_edition"),
                         *[F.lag(c).over(w).alias(f"prev_{c}") for c in cols])


def player_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Club changes of each player between consecutive editions the player appears in."""
    latest = _with_previous(latest_ratings(_players(spark, base_dir)), "club_team_id")
    moved = F.col("prev_edition").isNotNull() & ~F.col("club_team_id").eqNullSafe(
        F.col("prev_club_team_id"))
    return latest.where(moved).select(
        "player_id", F.col("prev_edition").alias("from_edition"),
        F.col("edition").alias("to_edition"),
        F.col("prev_club_team_id").alias("from_team_id"),
        F.col("club_team_id").alias("to_team_id"))


def rating_progression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each player's rating per edition and its change since the previous edition."""
    latest = _with_previous(latest_ratings(_players(spark, base_dir)), "overall")
    return latest.select("player_id", "edition", "overall", "prev_edition",
                         (F.col("overall") - F.col("prev_overall")).cast("int").alias("delta"))


def position_rating_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean latest rating per normalised position and edition."""
    latest = latest_ratings(_players(spark, base_dir))
    return (latest.groupBy(position_key(F.col("club_position")).alias("position"), "edition")
                  .agg(F.count(F.lit(1)).alias("players"), F.avg("overall").alias("avg_overall")))


def league_strength(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per league and edition: rated teams, their mean rating and the best team rating."""
    teams = _team_per_edition(_teams(spark, base_dir), (("overall", "desc"), ("league_name", "asc")))
    return teams.groupBy("league_name", "edition").agg(
        F.count_distinct("team_id").alias("teams"),
        F.avg("overall").alias("avg_team_overall"),
        F.max("overall").alias("top_team_overall"))


def nationality_best_eleven(spark: SparkSession, base_dir: str, n: int = 11) -> DataFrame:
    """Per nationality and edition, the mean rating of its ``n`` best players."""
    latest = latest_ratings(_players(spark, base_dir), "nationality").where(F.col("nationality").isNotNull())
    return best_n_mean(latest, ["nationality", "edition"], "overall", n,
                       count="players", mean="best_eleven_avg")


def free_agents_by_edition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per edition, players and how many of them have no club in their latest update."""
    latest = latest_ratings(_players(spark, base_dir))
    return latest.groupBy("edition").agg(
        F.count_distinct("player_id").alias("players"),
        F.count(F.when(F.col("club_team_id").isNull(), 1)).alias("free_agents"))


def orphan_club_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Club ids in player ratings that refer to no rated team."""
    players = _players(spark, base_dir).where(F.col("club_team_id").isNotNull())
    known = _teams(spark, base_dir).select(F.col("team_id").alias("club_team_id")).distinct()
    return (players.join(known, "club_team_id", "left_anti")
                   .groupBy("club_team_id")
                   .agg(F.count(F.lit(1)).alias("player_rows"),
                        F.count_distinct("player_id").alias("players")))


def approx_rating_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate rating quartiles per normalised position over all rating rows."""
    rows = (_players(spark, base_dir)
            .withColumn("position", position_key(F.col("club_position")))
            .where(F.col("position").isNotNull() & (F.col("position") != "")
                   & F.col("overall").isNotNull()))
    quartiles = approx_quantiles(rows, ["position"], "overall",
                                 {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    counts = rows.groupBy("position").agg(F.count("overall").alias("rows"))
    return counts.join(quartiles, "position").select(
        "position", "rows", *[F.col(q).cast("int").alias(q) for q in ("p25", "p50", "p75")])


def transfer_club_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clubs grouped into networks linked by player moves; group_id = smallest club id."""
    moves = player_transfers(spark, base_dir)
    return connected_components(moves, "from_team_id", "to_team_id", node="team_id",
                                group="group_id")


def top_team_per_league(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per league and edition, the team or teams with the highest rating."""
    best = top_k_per_group(_teams(spark, base_dir), ["league_name", "edition"], "overall", 1)
    return best.groupBy("league_name", "edition", "team_id").agg(
        F.min("team_name").alias("team_name"), F.max("overall").alias("overall"))


def player_value_by_club(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total and mean market value of each club's squad per edition."""
    players = _players(spark, base_dir)
    update_keys = ["player_id", "edition", "update_date", "update_no"]
    values = players.groupBy(*update_keys).agg(F.max("value_eur").alias("_value"))
    latest = latest_ratings(players).where(F.col("club_team_id").isNotNull())
    on = [latest[k].eqNullSafe(values[k]) for k in update_keys]
    joined = latest.join(values, on, "left").select(latest["club_team_id"], latest["edition"],
                                                    values["_value"])
    return (joined.groupBy("club_team_id", "edition")
                  .agg(F.count(F.lit(1)).alias("players"),
                       F.count("_value").alias("valued"),
                       F.sum("_value").alias("total_value"))
                  .withColumn("avg_value", F.col("total_value") / F.col("valued")))


def dedupe_player_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct player-rating row once, with its number of copies."""
    return count_copies(_players(spark, base_dir))


def people_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """People and mean valid age per city, blanks and letter case not distinguishing cities."""
    people = table(spark, base_dir, "people")
    valid_age = F.when(F.col("age").between(0, 150), F.col("age"))
    return people.groupBy(city_key(F.col("city")).alias("city_key")).agg(
        F.count(F.lit(1)).alias("people"), F.avg(valid_age).alias("avg_age"))


# Expected-result SQL (DuckDB dialect, source tables as views of the same names) that
# states what each job returns; the tests compare the jobs with it.
LATEST_ROWS_SQL = """
    SELECT * FROM players QUALIFY row_number() OVER (
      PARTITION BY player_id, edition
      ORDER BY update_date DESC NULLS LAST, update_no DESC NULLS LAST, overall DESC NULLS LAST,
               club_team_id ASC NULLS LAST, club_position ASC NULLS LAST) = 1"""

PLAYERS_LATEST_UPDATE_SQL = f"""
    SELECT player_id, edition, update_no, update_date, overall, club_team_id, club_position
    FROM ({LATEST_ROWS_SQL})"""

RATING_HISTOGRAM_BY_EDITION_SQL = f"""
    SELECT edition, overall, count(DISTINCT player_id) AS players,
           count(DISTINCT player_id) / sum(count(DISTINCT player_id)) OVER (PARTITION BY edition) AS share
    FROM ({LATEST_ROWS_SQL}) WHERE overall IS NOT NULL GROUP BY edition, overall"""

TEAM_RATING_CHANGES_SQL = """
    WITH t AS (SELECT * FROM teams QUALIFY row_number() OVER (PARTITION BY team_id, edition
               ORDER BY overall DESC NULLS LAST, coach_id ASC NULLS LAST) = 1)
    SELECT team_id, edition, overall, lag(edition) OVER w AS prev_edition,
           CAST(overall - lag(overall) OVER w AS INT) AS delta,
           CASE WHEN lag(edition) OVER w IS NULL THEN NULL
                ELSE coach_id IS DISTINCT FROM lag(coach_id) OVER w END AS coach_changed
    FROM t WINDOW w AS (PARTITION BY team_id ORDER BY edition)"""

TOP_PLAYERS_SAME_EDITION_SQL = """
    SELECT t.team_name, p.short_name AS player_short_name, p.long_name AS player_long_name,
           p.overall AS player_overall, t.overall AS team_overall,
           p.edition AS player_edition, t.edition AS team_edition
    FROM players p JOIN teams t ON p.club_team_id = t.team_id AND p.edition = t.edition
    WHERE p.overall = (SELECT max(overall) FROM players)
      AND t.overall = (SELECT max(overall) FROM teams)"""

AVERAGE_RATING_BY_POSITION_SQL = """
    SELECT club_position, avg(overall) AS avg_overall FROM players
    WHERE update_date BETWEEN DATE '2015-01-01' AND DATE '2020-01-01' GROUP BY club_position"""

TOP_PLAYERS_PER_EDITION_SQL = """
    SELECT edition, player_id, min(short_name) AS short_name, max(overall) AS overall
    FROM players p WHERE overall = (SELECT max(overall) FROM players q WHERE q.edition = p.edition)
    GROUP BY edition, player_id"""

TOP_PLAYERS_BY_POSITION_SQL = """
    WITH e AS (SELECT * FROM players WHERE edition = (SELECT max(edition) FROM players)),
    b AS (SELECT upper(trim(club_position)) AS position, player_id, max(overall) AS best_overall
          FROM e WHERE club_position IS NOT NULL AND trim(club_position) <> ''
          GROUP BY 1, 2),
    r AS (SELECT *, CAST(rank() OVER (PARTITION BY position ORDER BY best_overall DESC) AS INT) AS rk
          FROM b)
    SELECT position, player_id, (SELECT min(short_name) FROM e WHERE e.player_id = r.player_id)
           AS short_name, best_overall, rk AS "rank"
    FROM r WHERE rk <= 10"""

SQUAD_STRENGTH_BY_TEAM_SQL = f"""
    WITH t AS (SELECT team_id, edition, max(overall) AS team_overall FROM teams GROUP BY 1, 2),
    l AS ({LATEST_ROWS_SQL})
    SELECT t.team_id, t.edition, t.team_overall, count(l.player_id) AS squad_size,
           avg(l.overall) AS squad_avg_overall, max(l.overall) AS best_player_overall
    FROM t LEFT JOIN l ON l.club_team_id = t.team_id AND l.edition = t.edition
    GROUP BY 1, 2, 3"""

COACH_TEAM_HISTORY_SQL = """
    SELECT c.coach_id, c.short_name, t.team_id, min(t.edition) AS first_edition,
           max(t.edition) AS last_edition, count(DISTINCT t.edition) AS editions
    FROM teams t JOIN coaches c ON t.coach_id = c.coach_id GROUP BY 1, 2, 3"""

PLAYER_TRANSFERS_SQL = f"""
    SELECT * FROM (
      SELECT player_id, lag(edition) OVER w AS from_edition, edition AS to_edition,
             lag(club_team_id) OVER w AS from_team_id, club_team_id AS to_team_id
      FROM ({LATEST_ROWS_SQL}) WINDOW w AS (PARTITION BY player_id ORDER BY edition))
    WHERE from_edition IS NOT NULL AND from_team_id IS DISTINCT FROM to_team_id"""

RATING_PROGRESSION_SQL = f"""
    SELECT player_id, edition, overall, lag(edition) OVER w AS prev_edition,
           CAST(overall - lag(overall) OVER w AS INT) AS delta
    FROM ({LATEST_ROWS_SQL}) WINDOW w AS (PARTITION BY player_id ORDER BY edition)"""

POSITION_RATING_TREND_SQL = f"""
    SELECT upper(trim(club_position)) AS position, edition, count(*) AS players,
           avg(overall) AS avg_overall
    FROM ({LATEST_ROWS_SQL}) GROUP BY 1, 2"""

LEAGUE_STRENGTH_SQL = """
    WITH t AS (SELECT * FROM teams QUALIFY row_number() OVER (PARTITION BY team_id, edition
               ORDER BY overall DESC NULLS LAST, league_name ASC NULLS LAST) = 1)
    SELECT league_name, edition, count(DISTINCT team_id) AS teams,
           avg(overall) AS avg_team_overall, max(overall) AS top_team_overall
    FROM t GROUP BY 1, 2"""

NATIONALITY_BEST_ELEVEN_SQL = f"""
    SELECT nationality, edition, count(*) AS players, avg(overall) AS best_eleven_avg FROM (
      SELECT nationality, edition, overall, row_number() OVER (
               PARTITION BY nationality, edition ORDER BY overall DESC) AS rn
      FROM ({LATEST_ROWS_SQL}) WHERE nationality IS NOT NULL AND overall IS NOT NULL)
    WHERE rn <= 11 GROUP BY 1, 2"""

FREE_AGENTS_BY_EDITION_SQL = f"""
    SELECT edition, count(DISTINCT player_id) AS players,
           count(*) FILTER (WHERE club_team_id IS NULL) AS free_agents
    FROM ({LATEST_ROWS_SQL}) GROUP BY 1"""

ORPHAN_CLUB_REFERENCES_SQL = """
    SELECT club_team_id, count(*) AS player_rows, count(DISTINCT player_id) AS players
    FROM players WHERE club_team_id IS NOT NULL
      AND club_team_id NOT IN (SELECT team_id FROM teams WHERE team_id IS NOT NULL)
    GROUP BY 1"""

TOP_TEAM_PER_LEAGUE_SQL = """
    SELECT league_name, edition, team_id, min(team_name) AS team_name, max(overall) AS overall
    FROM teams t WHERE overall = (SELECT max(overall) FROM teams u
      WHERE u.league_name IS NOT DISTINCT FROM t.league_name AND u.edition = t.edition)
    GROUP BY 1, 2, 3"""

PLAYER_VALUE_BY_CLUB_SQL = f"""
    WITH v AS (SELECT player_id, edition, update_date, update_no, max(value_eur) AS value_eur
               FROM players GROUP BY ALL),
    l AS (SELECT l.club_team_id, l.edition, v.value_eur FROM ({LATEST_ROWS_SQL}) l
          LEFT JOIN v ON l.player_id = v.player_id AND l.edition = v.edition
           AND l.update_date IS NOT DISTINCT FROM v.update_date
           AND l.update_no IS NOT DISTINCT FROM v.update_no
          WHERE l.club_team_id IS NOT NULL)
    SELECT club_team_id, edition, count(*) AS players, count(value_eur) AS valued,
           CAST(sum(value_eur) AS BIGINT) AS total_value, sum(value_eur) / count(value_eur) AS avg_value
    FROM l GROUP BY 1, 2"""

DEDUPE_PLAYER_RATINGS_SQL = """
    SELECT *, count(*) AS copies FROM players GROUP BY ALL"""

PEOPLE_BY_CITY_SQL = """
    SELECT nullif(lower(trim(nfc_normalize(city))), '') AS city_key, count(*) AS people,
           avg(CASE WHEN age BETWEEN 0 AND 150 THEN age END) AS avg_age
    FROM people GROUP BY 1"""
