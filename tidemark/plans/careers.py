"""Jobs over players' careers: seasons, moves between clubs, paths through leagues, averages over time."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.ordering import first_per_key
from tidemark.operators.analytics import averages_over_time
from tidemark.operators.influence import influence
from tidemark.plans.common import table
from tidemark.plans.ratings import LATEST_ROWS_SQL, latest_ratings, player_transfers
from tidemark.session import saved

#: Which of a player's rows up to a date is the current one.
CURRENT_ROW = (("update_date", "desc"), ("edition", "desc"), ("update_no", "desc"), ("overall", "desc"),
               ("club_team_id", "asc"), ("club_position", "asc"))


def position_average_over_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many players hold each position, and their mean rating, after every rating update."""
    players = table(spark, base_dir, "players").select("player_id", *(c for c, _ in CURRENT_ROW))
    averages = averages_over_time(players, "player_id", "update_date", CURRENT_ROW, "club_position", "overall")
    return averages.select(F.col("update_date").alias("day"), "club_position", F.col("members").alias("players"),
                           F.col("average").alias("avg_overall"))


def club_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clubs by their influence in the transfer network, with the number of moves to and from each."""
    moves = (player_transfers(spark, base_dir).where("from_team_id IS NOT NULL AND to_team_id IS NOT NULL")
             .groupBy("from_team_id", "to_team_id").agg(F.count(F.lit(1)).alias("moves")))
    moves = saved(moves, "moves")
    ranks = influence(moves, "from_team_id", "to_team_id", "moves")
    count = lambda end, name: moves.groupBy(F.col(end).alias("node")).agg(F.sum("moves").alias(name))
    return (ranks.join(count("to_team_id", "moves_in"), "node", "left").join(count("from_team_id", "moves_out"), "node", "left")
                 .select(F.col("node").alias("team_id"), "influence", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("moves_in", "moves_out")]))


def frequent_career_paths(spark: SparkSession, base_dir: str, share: float = 0.001, least: int = 2) -> DataFrame:
    """The sequences of leagues that the careers of many players follow, with or without others between.

    A path counts if at least ``least`` players and the given ``share`` of all players follow it.
    """
    leagues = first_per_key(table(spark, base_dir, "teams").where("league_name IS NOT NULL").select("team_id", "edition", "league_name"),
                            ["team_id"], (("edition", "desc"), ("league_name", "asc"))).select("team_id", "league_name")
    latest = latest_ratings(table(spark, base_dir, "players"))
    seasons = latest.join(leagues, latest["club_team_id"] == leagues["team_id"])
    stay = F.col("league_name") == F.lag("league_name").over(Window.partitionBy("player_id").orderBy("edition"))
    steps = seasons.select("player_id", "edition", "league_name", F.coalesce(stay, F.lit(False)).alias("_stay")).where("NOT _stay")
    careers = (steps.groupBy("player_id").agg(F.sort_array(F.collect_list(F.struct("edition", "league_name"))).alias("_steps"))
                    .where(F.size("_steps") > 1)
                    .select(F.transform("_steps.league_name", lambda league: F.array(league)).alias("sequence")))
    careers = saved(careers, "careers")
    count, longest = careers.agg(F.count(F.lit(1)), F.max(F.size("sequence"))).first()
    if not count:
        return spark.createDataFrame([], "path array<string>, players long")
    players = table(spark, base_dir, "players").agg(F.count_distinct("player_id")).first()[0]
    needed = max(least, share * players)
    found = PrefixSpan(minSupport=min(1.0, max(0.0, (needed - 0.5) / count)), maxPatternLength=longest).findFrequentSequentialPatterns(careers)
    return (found.where((F.size("sequence") > 1) & (F.col("freq") >= needed))
                 .select(F.flatten("sequence").alias("path"), F.col("freq").alias("players")))


POSITION_AVERAGE_OVER_TIME_SQL = """
    WITH days AS (SELECT DISTINCT update_date AS day FROM players),
    held AS (SELECT d.day, p.* FROM days d JOIN (SELECT DISTINCT player_id, update_date, edition, update_no, overall, club_team_id,
                                                 club_position FROM players) p ON p.update_date <= d.day
             QUALIFY row_number() OVER (PARTITION BY d.day, player_id ORDER BY update_date DESC, edition DESC, update_no DESC NULLS LAST,
                     overall DESC NULLS LAST, club_team_id NULLS LAST, club_position NULLS LAST) = 1)
    SELECT day, club_position, count(*) AS players, avg(overall) AS avg_overall FROM held GROUP BY ALL"""

FREQUENT_CAREER_PATHS_SQL = f"""
    WITH RECURSIVE leagues AS (
      SELECT team_id, league_name FROM teams WHERE league_name IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY edition DESC, league_name) = 1),
    seasons AS (SELECT player_id, edition, league_name, lag(league_name) OVER (PARTITION BY player_id ORDER BY edition) AS was
                FROM ({LATEST_ROWS_SQL}) p JOIN leagues ON club_team_id = team_id),
    steps AS (SELECT * FROM seasons WHERE was IS DISTINCT FROM league_name),
    followed AS (SELECT player_id, edition, [league_name] AS path FROM steps
                 UNION SELECT f.player_id, s.edition, list_append(f.path, s.league_name)
                 FROM followed f JOIN steps s ON s.player_id = f.player_id AND s.edition > f.edition)
    SELECT path, count(DISTINCT player_id) AS players FROM followed WHERE len(path) > 1 GROUP BY path
    HAVING count(DISTINCT player_id) >= greatest(2, 0.001 * (SELECT count(DISTINCT player_id) FROM players))"""
