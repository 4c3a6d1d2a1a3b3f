"""Jobs over the versioned change log: current state, history, activity and quality.

Each function takes a session and the folder holding the source tables and
returns a DataFrame; nothing is collected. Versions are ordered newest first
by change time (``updated_at``, NULL lowest), then arrival (``inserted_at``),
then payload (``value`` in byte order, NULL lowest).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import versions as V
from tidemark.operators.profile import exact_duplicates, split_valid, top_k_with_ties
from tidemark.operators.sketches import heavy_hitters
from tidemark.plans.common import table
from tidemark.session import fresh_database
from tidemark.sinks.tables import save_table

# The instant used for point-in-time questions and for the merge example: the
# source's state at the start of 2024.
AS_OF = "2024-01-01 00:00:00"


def load_marks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The high-water marks incremental loads of the three ingestion sources start from.

    Each mark is a one-row aggregate evaluated as a scalar subquery; the
    aggregates read only the cursor column of each table.
    """
    cl = table(spark, base_dir, "change_log")
    ap = table(spark, base_dir, "append_source")
    lr = table(spark, base_dir, "landing_rows")
    return spark.range(1).select(
        cl.agg(F.max("updated_at")).scalar().alias("max_updated_at"),
        cl.agg(F.max("inserted_at")).scalar().alias("max_inserted_at"),
        ap.agg(F.max("id")).scalar().alias("max_append_id"),
        lr.agg(F.max("file_time_ms")).scalar().alias("max_file_time_ms"))


def current_state_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest version of every id over the whole change log."""
    return V.latest_per_key(table(spark, base_dir, "change_log"))


def rank_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every change-log row with its version number per id, 1 = newest."""
    return V.rank_versions(table(spark, base_dir, "change_log"))


def point_in_time_state(spark: SparkSession, base_dir: str, instant: str = AS_OF) -> DataFrame:
    """Every id's state as the source knew it at ``instant`` (as-of on arrival time)."""
    return V.as_of(table(spark, base_dir, "change_log"), instant)


def version_validity_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity intervals per id: each version is valid until the next one."""
    return V.validity_intervals(table(spark, base_dir, "change_log"))


def merge_selected_columns(spark: SparkSession, base_dir: str, instant: str = AS_OF) -> DataFrame:
    """Merge changes arriving from ``instant`` on into the state at ``instant``.

    Matched ids take only the new value (the target keeps its change time);
    new ids are inserted whole; nothing is deleted.
    """
    cl = table(spark, base_dir, "change_log")
    cols = ["id", "value", "updated_at"]
    target = V.as_of(cl, instant).select(*cols)
    arriving = cl.where(F.col("inserted_at") >= F.lit(instant).cast("timestamp_ntz"))
    changes = V.latest_per_key(arriving).select(*cols)
    return V.upsert_by_join(target, changes, ["id"], update_columns=["value"])


def late_arrival_daily(spark: SparkSession, base_dir: str, late_after: str = "1 hour") -> DataFrame:
    """Per arrival day: rows, rows arriving later than ``late_after``, and the worst delay."""
    cl = table(spark, base_dir, "change_log")
    lag = F.timestamp_diff("SECOND", F.col("updated_at"), F.col("inserted_at"))
    late = F.col("inserted_at") > F.col("updated_at") + F.expr(f"INTERVAL {late_after}")
    return (cl.groupBy(F.to_date("inserted_at").alias("day"))
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.count(F.when(late, 1)).alias("late_rows"),
                   F.max(lag).cast("bigint").alias("max_lag_seconds")))


def quarantine_invalid_changes(spark: SparkSession, base_dir: str,
                               database: str | None = None) -> DataFrame:
    """Write valid change rows to a clean table and the rest to a quarantine; return the quarantine.

    A row is valid with a non-NULL id and change time. The reason is 'null_id' or
    else 'null_updated_at'. Each table is written by its own scan of the log.
    """
    cl = table(spark, base_dir, "change_log")
    valid, bad = split_valid(cl, [("null_id", F.col("id").isNull()),
                                  ("null_updated_at", F.col("updated_at").isNull())])
    db = database or fresh_database(spark, "changes_quality")
    save_table(valid, f"{db}.changes_clean")
    save_table(bad, f"{db}.changes_quarantine")
    return spark.table(f"{db}.changes_quarantine")


def exact_duplicate_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change-log rows delivered more than once, with their number of copies."""
    return exact_duplicates(table(spark, base_dir, "change_log"))


def key_version_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per id: number of versions, distinct values, and the span of change times."""
    cl = table(spark, base_dir, "change_log")
    return cl.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("value").alias("distinct_values"),
        F.min("updated_at").alias("first_updated_at"),
        F.max("updated_at").alias("last_updated_at"))


def top_changed_ids(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` ids with the most versions, all ties at rank ``k`` included."""
    cl = table(spark, base_dir, "change_log").where(F.col("id").isNotNull())
    counts = cl.groupBy("id").agg(F.count(F.lit(1)).alias("versions"))
    return top_k_with_ties(counts, "versions", k).select("id", "versions", "rank")


def change_activity_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per calendar day of change time: changes and distinct ids changed."""
    cl = table(spark, base_dir, "change_log").where(F.col("updated_at").isNotNull())
    return cl.groupBy(F.to_date("updated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct("id").alias("ids"))


def approx_distinct_ids_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day of change time: exact changes and an approximate count of distinct ids."""
    cl = (table(spark, base_dir, "change_log")
          .where(F.col("updated_at").isNotNull() & F.col("id").isNotNull())
          .withColumn("day", F.to_date("updated_at")))
    return cl.groupBy("day").agg(
        F.count(F.lit(1)).alias("changes"),
        F.approx_count_distinct("id", 0.01).alias("approx_ids"))


def approx_top_changed_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heavy-hitter ids (more than about 1% of rows) with approximate counts, in one pass."""
    return heavy_hitters(table(spark, base_dir, "change_log"), "id", support=0.0075, name="est")



# Expected-result SQL (DuckDB dialect, source tables as views of the same names) that
# states what each job returns; the tests compare the jobs with it.
_ORDER_SQL = "updated_at DESC NULLS LAST, inserted_at DESC, value DESC NULLS LAST"

LOAD_MARKS_SQL = """
    SELECT (SELECT max(updated_at) FROM change_log) AS max_updated_at,
           (SELECT max(inserted_at) FROM change_log) AS max_inserted_at,
           (SELECT max(id) FROM append_source) AS max_append_id,
           (SELECT max(file_time_ms) FROM landing_rows) AS max_file_time_ms"""

CURRENT_STATE_SNAPSHOT_SQL = f"""
    SELECT id, value, updated_at, inserted_at FROM change_log
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_ORDER_SQL}) = 1"""

RANK_VERSIONS_SQL = f"""
    SELECT *, CAST(row_number() OVER (PARTITION BY id ORDER BY {_ORDER_SQL}) AS INT) AS version_rank
    FROM change_log"""

POINT_IN_TIME_STATE_SQL = f"""
    SELECT * FROM change_log WHERE inserted_at < TIMESTAMP '2024-01-01 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_ORDER_SQL}) = 1"""

VERSION_VALIDITY_INTERVALS_SQL = """
    SELECT id, value, inserted_at, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to,
           lead(updated_at) OVER w IS NULL AS is_current
    FROM (SELECT DISTINCT * FROM change_log WHERE id IS NOT NULL AND updated_at IS NOT NULL)
    WINDOW w AS (PARTITION BY id ORDER BY updated_at, inserted_at, value NULLS FIRST)"""

MERGE_SELECTED_COLUMNS_SQL = f"""
    WITH t AS (SELECT id, value, updated_at FROM change_log
               WHERE inserted_at < TIMESTAMP '2024-01-01 00:00:00'
               QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_ORDER_SQL}) = 1),
    c AS (SELECT id, value, updated_at, true AS hit FROM change_log
          WHERE inserted_at >= TIMESTAMP '2024-01-01 00:00:00'
          QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_ORDER_SQL}) = 1)
    SELECT t.id, CASE WHEN c.hit THEN c.value ELSE t.value END AS value, t.updated_at
    FROM t LEFT JOIN c ON t.id IS NOT DISTINCT FROM c.id
    UNION ALL
    SELECT id, value, updated_at FROM c
    WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.id IS NOT DISTINCT FROM c.id)"""

LATE_ARRIVAL_DAILY_SQL = """
    SELECT CAST(inserted_at AS DATE) AS "day", count(*) AS "rows",
           count(*) FILTER (WHERE inserted_at > updated_at + INTERVAL 1 HOUR) AS late_rows,
           max(date_diff('second', updated_at, inserted_at)) AS max_lag_seconds
    FROM change_log GROUP BY 1"""

QUARANTINE_INVALID_CHANGES_SQL = """
    SELECT *, CASE WHEN id IS NULL THEN 'null_id' ELSE 'null_updated_at' END AS reason
    FROM change_log WHERE id IS NULL OR updated_at IS NULL"""

EXACT_DUPLICATE_VERSIONS_SQL = """
    SELECT id, value, updated_at, inserted_at, count(*) AS copies FROM change_log
    GROUP BY ALL HAVING count(*) >= 2"""

KEY_VERSION_STATS_SQL = """
    SELECT id, count(*) AS versions, count(DISTINCT value) AS distinct_values,
           min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at
    FROM change_log GROUP BY id"""

TOP_CHANGED_IDS_SQL = """
    SELECT id, versions, CAST(rk AS INT) AS "rank" FROM (
      SELECT id, count(*) AS versions, rank() OVER (ORDER BY count(*) DESC) AS rk
      FROM change_log WHERE id IS NOT NULL GROUP BY id)
    WHERE rk <= 20"""

CHANGE_ACTIVITY_DAILY_SQL = """
    SELECT CAST(updated_at AS DATE) AS "day", count(*) AS changes, count(DISTINCT id) AS ids
    FROM change_log WHERE updated_at IS NOT NULL GROUP BY 1"""
