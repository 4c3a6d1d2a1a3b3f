"""How ratings develop, and what players are worth: growth under each coach, forecasts, estimates of values."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.ordering import first_per_key
from tidemark.operators.joins import sized
from tidemark.plans.common import table
from tidemark.plans.ratings import LATEST_UPDATE

FEATURES = ["above_mean", "above_mean_short", "last_overall", "gap", "age_gap", "age_square_gap"]


def _by_edition(players: DataFrame, **more) -> DataFrame:
    """Each player's latest update per edition, with aggregates over all updates of the edition."""
    columns = ["player_id", "edition", *(c for c, _ in LATEST_UPDATE)]
    return first_per_key(players.select(*columns, "age"), ["player_id", "edition"], LATEST_UPDATE, more)


def coach_player_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per coach: how ratings changed in the seasons under them, and how they usually change at those ages."""
    before = Window.partitionBy("player_id").orderBy("edition")
    rated = _by_edition(table(spark, base_dir, "players"), oldest=F.max("age"))
    seasons = (rated.withColumn("change", F.col("overall") - F.lag("overall").over(before))
                    .where(F.col("change").isNotNull()))
    ages = sized(seasons.groupBy(F.col("oldest").alias("_age")).agg(F.avg("change").alias("usual")))
    coached = first_per_key(table(spark, base_dir, "teams").select("team_id", "edition", "overall", "coach_id"),
                            ["team_id", "edition"], (("overall", "desc"), ("coach_id", "asc")))
    coached = coached.select(F.col("team_id").alias("club_team_id"), "edition", "coach_id").where("coach_id IS NOT NULL")
    growth = (seasons.join(coached, ["club_team_id", "edition"])
                     .join(ages, F.col("oldest").eqNullSafe(F.col("_age")))
                     .groupBy("coach_id")
                     .agg(F.count_distinct("player_id").alias("players"), F.count(F.lit(1)).alias("seasons"),
                          F.avg("change").alias("avg_change"), F.avg("usual").alias("avg_usual_change")))
    return (table(spark, base_dir, "coaches").select("coach_id", "short_name").join(growth, "coach_id")
            .select("coach_id", "short_name", "players", "seasons", "avg_change", "avg_usual_change"))


def forecast_player_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast each known player's rating in the newest edition from earlier editions.

    Ratings swing around a player's own level and drift with age. A linear
    regression learns both from all earlier changes between editions. Of the
    newest edition only its number and its players' ids are used.
    """
    players = table(spark, base_dir, "players")
    newest = players.agg(F.max("edition")).first()[0]
    rated = _by_edition(players.where(F.col("edition") < F.lit(newest)), _sum=F.sum("overall"), _n=F.count("overall"))
    asked = players.where(F.col("edition") == F.lit(newest)).select("player_id", "edition").distinct()
    # One row for each player and edition; a player has few editions.
    order = Window.partitionBy("player_id").orderBy("edition")
    past = order.rowsBetween(Window.unboundedPreceding, -1)
    last = lambda column: F.lag(column).over(order)
    steps = (rated.unionByName(asked, allowMissingColumns=True)
                  .select("player_id", "edition", "overall", last("overall").alias("last_overall"), last("age").alias("_age"),
                          (F.col("edition") - last("edition")).alias("gap"),
                          F.sum("_n").over(past).alias("_n"), (F.sum("_sum").over(past) / F.sum("_n").over(past)).alias("_mean"))
                  .where("last_overall IS NOT NULL"))
    age = F.coalesce("_age", F.lit(25))
    steps = steps.withColumns({
        "above_mean": F.col("last_overall") - F.col("_mean"),
        "above_mean_short": (F.col("last_overall") - F.col("_mean")) / F.col("_n"),
        "age_gap": age * F.col("gap"), "age_square_gap": age * age * F.col("gap"),
        "change": (F.col("overall") - F.col("last_overall")).cast("double")})
    steps = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(steps)
    known, wanted = steps.where(F.col("edition") < F.lit(newest)), steps.where(F.col("edition") == F.lit(newest))
    if known.isEmpty():
        return wanted.select("player_id", "last_overall", F.col("last_overall").cast("double").alias("predicted_overall"))
    model = LinearRegression(labelCol="change", regParam=0.01, solver="normal").fit(known)
    return model.transform(wanted).select(
        "player_id", "last_overall", (F.col("last_overall") + F.nanvl("prediction", F.lit(0.0))).alias("predicted_overall"))


def values_by_edition(players: DataFrame) -> DataFrame:
    """Each player's latest update per edition with the largest value given for that update."""
    update = ["player_id", "edition", "update_date", "update_no"]
    columns = [*update, *(c for c, _ in LATEST_UPDATE if c not in update), "potential", "age"]
    newest, ties = LATEST_UPDATE[:2], LATEST_UPDATE[2:]
    updates = first_per_key(players.select(*columns, "value_eur"), update, ties, {"_value": F.max("value_eur")})
    return first_per_key(updates.drop("value_eur").withColumnRenamed("_value", "value_eur"), ["player_id", "edition"], newest)


def estimate_market_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each player of the newest edition should be worth, next to the value given for them.

    Values grow by a factor, not by a sum, with each point of rating. So a linear
    regression learns their logarithm from rating, room to improve and age in all
    earlier editions. Values of 0 are not learned from. No value of the newest
    edition is used, and no estimate exceeds the largest value learned from.
    """
    players = table(spark, base_dir, "players")
    newest = players.agg(F.max("edition")).first()[0]
    rated = values_by_edition(players)
    asked = rated.where(F.col("edition") == F.lit(newest))
    learned = rated.where((F.col("edition") < F.lit(newest)) & (F.col("value_eur") > 0))
    known, rating, room, age, most = learned.agg(F.count(F.lit(1)), F.avg("overall"), F.avg(F.col("potential") - F.col("overall")),
                                                 F.avg("age"), F.max("value_eur")).first()
    if not known:
        return asked.select("player_id", "value_eur", F.lit(0.0).alias("estimated_value"))
    usual = lambda column, value: F.coalesce(column.cast("double"), F.lit(value or 0.0))

    def described(rows: DataFrame) -> DataFrame:
        rows = rows.withColumns({"_rating": usual(F.col("overall"), rating), "_age": usual(F.col("age"), age),
                                 "_room": usual(F.col("potential") - F.col("overall"), room)})
        rows = rows.withColumns({"_rating_square": F.col("_rating") ** 2, "_age_square": F.col("_age") ** 2})
        return VectorAssembler(inputCols=["_rating", "_rating_square", "_room", "_age", "_age_square"], outputCol="features").transform(rows)

    model = LinearRegression(labelCol="_log", regParam=1e-6, solver="normal").fit(described(learned).withColumn("_log", F.log("value_eur")))
    value = F.exp(F.least("prediction", F.log(F.lit(float(most)))))
    return model.transform(described(asked)).select("player_id", "value_eur", F.nanvl(value, F.lit(0.0)).alias("estimated_value"))


COACH_PLAYER_GROWTH_SQL = """
    WITH latest AS (
        SELECT *, max(age) OVER (PARTITION BY player_id, edition) AS oldest FROM players
        QUALIFY row_number() OVER (PARTITION BY player_id, edition ORDER BY update_date DESC NULLS LAST,
            update_no DESC NULLS LAST, overall DESC NULLS LAST, club_team_id NULLS LAST, club_position NULLS LAST) = 1),
    changes AS (
        SELECT *, overall - lag(overall) OVER (PARTITION BY player_id ORDER BY edition) AS change FROM latest),
    seasons AS (
        SELECT *, avg(change) OVER (PARTITION BY oldest) AS usual FROM changes WHERE change IS NOT NULL),
    coached AS (
        SELECT team_id, edition, coach_id FROM teams
        QUALIFY row_number() OVER (PARTITION BY team_id, edition
                                   ORDER BY overall DESC NULLS LAST, coach_id NULLS LAST) = 1)
    SELECT c.coach_id, any_value(c.short_name) AS short_name, count(DISTINCT player_id) AS players,
           count(*) AS seasons, avg(change) AS avg_change, avg(usual) AS avg_usual_change
    FROM seasons s JOIN coached t ON s.club_team_id = t.team_id AND s.edition = t.edition
    JOIN coaches c ON c.coach_id = t.coach_id GROUP BY c.coach_id"""
