"""The library's building blocks, each run once over the source tables.

Every function exercises one source, sink, filter, join, aggregate or window
of the library on real tables and returns what it produced (sinks return what
they wrote, read back from storage), so each block can be checked on its own.
Marks and bounds are derived from the data, never fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import marks as M
from tidemark.operators.analytics import average_by
from tidemark.operators import versions as V
from tidemark.plans.common import table
from tidemark.plans.loads import build_landing_zone
from tidemark.session import fresh_database, fresh_dir
from tidemark.sinks.files import append_dataset, land_batch
from tidemark.sinks.tables import (
    append_table, overwrite_rows, replace_table, save_table,
)
from tidemark.sources.files import read_landing_zone, read_parquet, typed_batch
from tidemark.sources.jdbc import read_in_ranges
from tidemark.sources.schemas import ID_VALUE, PEOPLE, PLAYERS
from tidemark.sources.tables import query

# The arrival instant splitting the change log into an earlier and a later batch.
SPLIT = "2024-01-01 00:00:00"


def _file_time_midpoint(rows: DataFrame) -> int:
    r = rows.agg(F.min("file_time_ms").alias("lo"), F.max("file_time_ms").alias("hi")).first()
    return None if r["lo"] is None else r["lo"] + (r["hi"] - r["lo"]) // 2


def typed_people(spark: SparkSession, base_dir: str) -> DataFrame:
    """The people rows conformed to the declared people schema."""
    return typed_batch(spark, table(spark, base_dir, "people"), PEOPLE)


def scan_players(spark: SparkSession, base_dir: str) -> DataFrame:
    """The players table read with its declared schema."""
    return read_parquet(spark, f"{base_dir.rstrip('/')}/players.parquet", PLAYERS)


def scan_new_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landing-zone rows of files modified after the midpoint of all file times."""
    rows = table(spark, base_dir, "landing_rows")
    root = build_landing_zone(spark, base_dir)
    return read_landing_zone(spark, root, ID_VALUE, after_ms=_file_time_midpoint(rows))


def ranged_source_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """The append-only source read as four id ranges between its smallest and largest id."""
    return read_in_ranges(table(spark, base_dir, "append_source"), "id", 4)


def table_view_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coaches saved as a catalog table, then queried with SQL bound to that table."""
    db = fresh_database(spark, "views")
    save_table(table(spark, base_dir, "coaches"), f"{db}.coaches")
    return query(spark, "SELECT coach_id, short_name, nationality FROM {c}",
                 c=spark.table(f"{db}.coaches"))


def people_batch_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """People written as one named batch and read back."""
    root = fresh_dir(spark, "batches")
    land_batch(typed_people(spark, base_dir), root, "people_batch")
    return read_parquet(spark, f"{root}/people_batch", PEOPLE)


def dataset_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landing rows of directory batches, then of bare files, appended to one dataset."""
    rows = table(spark, base_dir, "landing_rows")
    root = fresh_dir(spark, "dataset")
    append_dataset(rows.where(~F.col("batch").endswith(".parquet")).select("id", "value"), root)
    append_dataset(rows.where(F.col("batch").endswith(".parquet")).select("id", "value"), root)
    return read_parquet(spark, root, ID_VALUE)


def table_full_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Teams saved as a table twice; the second save replaces the first."""
    target = f"{fresh_database(spark, 'full')}.teams"
    teams = table(spark, base_dir, "teams")
    save_table(teams, target)
    save_table(teams, target)
    return spark.table(target)


def table_create_or_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """The change log appended in two arrival batches: the first creates the table."""
    cl = table(spark, base_dir, "change_log")
    target = f"{fresh_database(spark, 'append')}.changes"
    cut = F.lit(SPLIT).cast("timestamp_ntz")
    append_table(cl.where(F.col("inserted_at") < cut), target)
    append_table(cl.where(F.col("inserted_at") >= cut), target)
    return spark.table(target)


def table_insert_overwrite(spark: SparkSession, base_dir: str) -> DataFrame:
    """A table of the earlier change batch whose rows are replaced by the later batch."""
    cl = table(spark, base_dir, "change_log")
    target = f"{fresh_database(spark, 'overwrite')}.changes"
    cut = F.lit(SPLIT).cast("timestamp_ntz")
    save_table(cl.where(F.col("inserted_at") < cut), target)
    overwrite_rows(cl.where(F.col("inserted_at") >= cut), target)
    return spark.table(target)


def table_staged_swap(spark: SparkSession, base_dir: str) -> DataFrame:
    """A coaches table replaced by a result computed from itself (coaches with a birth date)."""
    target = f"{fresh_database(spark, 'swap')}.coaches"
    save_table(table(spark, base_dir, "coaches"), target)
    replace_table(spark.table(target).where(F.col("date_of_birth").isNotNull()), target)
    return spark.table(target)


def project_rename(spark: SparkSession, base_dir: str) -> DataFrame:
    """Players projected and renamed."""
    return table(spark, base_dir, "players").select(
        F.col("player_id").alias("id"), F.col("short_name").alias("name"),
        F.col("club_position").alias("position"))


def stamp_file_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed row stamped with its file's modification time and its batch."""
    root = build_landing_zone(spark, base_dir)
    return read_landing_zone(spark, root, ID_VALUE, batch="batch")


def stamp_extract_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append-source ids stamped with a run date."""
    src = table(spark, base_dir, "append_source").select("id")
    return M.with_extract_date(src, "2024-07-01")


def filter_after_mark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append-source rows with an id strictly above the largest id that arrived in 2023."""
    src = table(spark, base_dir, "append_source")
    mark = M.read_mark(src.where(F.col("inserted_at") < F.lit("2024-01-01").cast("timestamp_ntz")),
                       "id")
    return M.after(src, "id", mark).select("id", "value")


def filter_since_mark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change rows at or after the largest change time that arrived before the split."""
    cl = table(spark, base_dir, "change_log")
    mark = M.read_mark(cl.where(F.col("inserted_at") < F.lit(SPLIT).cast("timestamp_ntz")),
                       "updated_at")
    return M.since(cl, "updated_at", mark)


def filter_date_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating rows updated between 2015-01-01 and 2020-01-01, both days included."""
    players = table(spark, base_dir, "players").select("player_id", "update_date")
    return M.in_date_range(players, "update_date", "2015-01-01", "2020-01-01")


def filter_at_global_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating rows tied at the highest overall rating."""
    players = table(spark, base_dir, "players").select("player_id", "club_team_id", "overall")
    return M.at_max(players, "overall")


def join_inner_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rating row with each edition row of its club and that row's coach."""
    p = table(spark, base_dir, "players").alias("p")
    t = table(spark, base_dir, "teams").alias("t")
    c = table(spark, base_dir, "coaches").alias("c")
    return (p.join(t, F.col("p.club_team_id") == F.col("t.team_id"))
             .join(c, F.col("t.coach_id") == F.col("c.coach_id"))
             .select(F.col("p.player_id"), F.col("t.team_id"),
                     F.col("c.short_name").alias("coach")))


def join_composite_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating rows joined to their club's rating of the same edition."""
    p = table(spark, base_dir, "players").alias("p")
    t = table(spark, base_dir, "teams").alias("t")
    on = (F.col("p.club_team_id") == F.col("t.team_id")) & (F.col("p.edition") == F.col("t.edition"))
    return p.join(t, on).select(F.col("p.player_id"), F.col("t.team_id"), F.col("p.edition"),
                                F.col("t.overall").alias("team_overall"))


def _state_and_changes(spark, base_dir):
    cl = table(spark, base_dir, "change_log")
    target = V.as_of(cl, SPLIT)
    later = cl.where(F.col("inserted_at") >= F.lit(SPLIT).cast("timestamp_ntz"))
    return target, V.latest_per_key(later)


def join_full_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The state at the split upserted with the newest later change per id, by full outer join."""
    target, changes = _state_and_changes(spark, base_dir)
    return V.upsert_by_join(target, changes)


def merge_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same upsert as :func:`join_full_upsert`, by anti join and union."""
    target, changes = _state_and_changes(spark, base_dir)
    return V.merge(target, changes)


def high_water_mark(spark: SparkSession, base_dir: str) -> DataFrame:
    """The change log's marks: largest change time and largest arrival time."""
    return M.high_water_mark(table(spark, base_dir, "change_log"), "updated_at", "inserted_at")


def grouped_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean overall rating per club position over all rating rows."""
    return average_by(table(spark, base_dir, "players"), ["club_position"], "overall",
                      "avg_overall")


_ORDER_SQL = "updated_at DESC NULLS LAST, inserted_at DESC, value DESC NULLS LAST"
_STATE_SQL = f"""
    t AS (SELECT * FROM change_log WHERE inserted_at < TIMESTAMP '{SPLIT}'
          QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_ORDER_SQL}) = 1),
    c AS (SELECT * FROM change_log WHERE inserted_at >= TIMESTAMP '{SPLIT}'
          QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_ORDER_SQL}) = 1)"""

# Expected-result SQL (DuckDB dialect, source tables as views of the same names).
TYPED_PEOPLE_SQL = "SELECT name, age, city FROM people"
SCAN_PLAYERS_SQL = "SELECT * FROM players"
SCAN_NEW_FILES_SQL = """
    SELECT id, value, file_time_ms AS creation_time FROM landing_rows
    WHERE file_time_ms > (SELECT min(file_time_ms) + (max(file_time_ms) - min(file_time_ms)) // 2
                          FROM landing_rows)"""
RANGED_SOURCE_READ_SQL = "SELECT * FROM append_source"
TABLE_VIEW_SCAN_SQL = "SELECT coach_id, short_name, nationality FROM coaches"
PEOPLE_BATCH_WRITE_SQL = "SELECT name, age, city FROM people"
DATASET_APPEND_SQL = "SELECT id, value FROM landing_rows"
TABLE_FULL_LOAD_SQL = "SELECT * FROM teams"
TABLE_CREATE_OR_APPEND_SQL = "SELECT * FROM change_log"
TABLE_INSERT_OVERWRITE_SQL = f"SELECT * FROM change_log WHERE inserted_at >= TIMESTAMP '{SPLIT}'"
TABLE_STAGED_SWAP_SQL = "SELECT * FROM coaches WHERE date_of_birth IS NOT NULL"
PROJECT_RENAME_SQL = "SELECT player_id AS id, short_name AS name, club_position AS position FROM players"
STAMP_FILE_TIME_SQL = "SELECT id, value, file_time_ms AS creation_time, batch FROM landing_rows"
STAMP_EXTRACT_DATE_SQL = "SELECT id, DATE '2024-07-01' AS extract_date FROM append_source"
FILTER_AFTER_MARK_SQL = """
    SELECT id, value FROM append_source
    WHERE id > (SELECT max(id) FROM append_source WHERE inserted_at < TIMESTAMP '2024-01-01')"""
FILTER_SINCE_MARK_SQL = f"""
    SELECT * FROM change_log WHERE updated_at >=
      (SELECT max(updated_at) FROM change_log WHERE inserted_at < TIMESTAMP '{SPLIT}')"""
FILTER_DATE_RANGE_SQL = """
    SELECT player_id, update_date FROM players
    WHERE update_date BETWEEN DATE '2015-01-01' AND DATE '2020-01-01'"""
FILTER_AT_GLOBAL_MAX_SQL = """
    SELECT player_id, club_team_id, overall FROM players
    WHERE overall = (SELECT max(overall) FROM players)"""
JOIN_INNER_CHAIN_SQL = """
    SELECT p.player_id, t.team_id, c.short_name AS coach
    FROM players p JOIN teams t ON p.club_team_id = t.team_id JOIN coaches c ON t.coach_id = c.coach_id"""
JOIN_COMPOSITE_KEY_SQL = """
    SELECT p.player_id, t.team_id, p.edition, t.overall AS team_overall
    FROM players p JOIN teams t ON p.club_team_id = t.team_id AND p.edition = t.edition"""
JOIN_FULL_UPSERT_SQL = f"""
    WITH {_STATE_SQL}
    SELECT * FROM c
    UNION ALL SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.id IS NOT DISTINCT FROM t.id)"""
MERGE_UPSERT_SQL = JOIN_FULL_UPSERT_SQL
HIGH_WATER_MARK_SQL = """
    SELECT max(updated_at) AS max_updated_at, max(inserted_at) AS max_inserted_at FROM change_log"""
GROUPED_AVERAGE_SQL = "SELECT club_position, avg(overall) AS avg_overall FROM players GROUP BY 1"
