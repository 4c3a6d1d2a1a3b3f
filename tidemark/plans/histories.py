"""Jobs that set the histories of the sources against each other: versions in force, shared values, volume.

Each function takes a session and the folder holding the source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import timelines as T
from tidemark.operators.bitemporal import known_intervals
from tidemark.operators.levels import level_shifts
from tidemark.operators.versions import validity_intervals
from tidemark.plans.common import table


def rows_with_version_in_force(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row of the append-only source with the version of its id that was in force when it was inserted."""
    return T.as_of_join(table(spark, base_dir, "append_source").select("id", "value", "amount", "inserted_at"),
                        table(spark, base_dir, "change_log"), "id", "inserted_at", "updated_at", ["inserted_at", "value"],
                        {"version_value": "value", "version_updated_at": "updated_at"})


def bitemporal_change_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each version of an id was valid, and when that was known, so that past reports can be made again."""
    return known_intervals(table(spark, base_dir, "change_log"))


def shared_value_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods in which several ids held the same value at once, for values that should belong to one id at a time."""
    return T.shared_periods(validity_intervals(table(spark, base_dir, "change_log")), "id", "value")


def arrival_level_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lasting shifts in how many rows a day each ingestion source delivers, which broken or changed feeds show."""
    utc_day = F.date_from_unix_date(F.floor(F.col("arrival_ms") / 86_400_000).cast("int"))
    days = None
    for name, day in (("change_log", F.to_date("inserted_at")), ("append_source", F.to_date("inserted_at")), ("landing_rows", utc_day)):
        counted = (table(spark, base_dir, name).groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("rows"))
                   .select(F.lit(name).alias("source"), "day", "rows"))
        days = counted if days is None else days.unionByName(counted)
    return level_shifts(days, "source", "day", "rows")


ROWS_WITH_VERSION_IN_FORCE_SQL = """
    WITH numbered AS (SELECT *, row_number() OVER () AS n FROM append_source)
    SELECT a.id, a.value, a.amount, a.inserted_at, c.value AS version_value, c.updated_at AS version_updated_at
    FROM numbered a LEFT JOIN change_log c ON c.id = a.id AND c.updated_at <= a.inserted_at
    QUALIFY row_number() OVER (PARTITION BY a.n ORDER BY c.updated_at DESC NULLS LAST, c.inserted_at DESC NULLS LAST,
                               c.value DESC NULLS LAST) = 1"""

BITEMPORAL_CHANGE_HISTORY_SQL = """
    WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at, inserted_at, value NULLS FIRST) AS n
                      FROM (SELECT DISTINCT * FROM change_log WHERE id IS NOT NULL AND updated_at IS NOT NULL)),
    moments AS (SELECT DISTINCT id AS of, inserted_at AS k FROM numbered),
    known AS (SELECT id, n, updated_at, k, lead(updated_at) OVER (PARTITION BY id, k ORDER BY n) AS valid_to
              FROM numbered JOIN moments ON of = id AND inserted_at <= k),
    spans AS (SELECT * FROM known WINDOW w AS (PARTITION BY id, n ORDER BY k)
              QUALIFY lag(k) OVER w IS NULL OR lag(valid_to) OVER w IS DISTINCT FROM valid_to)
    SELECT s.id, v.value, s.updated_at AS valid_from, s.valid_to, s.k AS known_from,
           lead(s.k) OVER (PARTITION BY s.id, s.n ORDER BY s.k) AS known_to
    FROM spans s JOIN numbered v ON v.id = s.id AND v.n = s.n"""

SHARED_VALUE_PERIODS_SQL = """
    WITH held AS (
      SELECT * FROM (
        SELECT id, value, updated_at AS f, coalesce(lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at, inserted_at,
               value NULLS FIRST), TIMESTAMP '9999-12-31') AS t
        FROM (SELECT DISTINCT * FROM change_log WHERE id IS NOT NULL AND updated_at IS NOT NULL))
      WHERE value IS NOT NULL AND t > f),
    steps AS (SELECT value, moment, sum(step) AS step
              FROM (SELECT value, f AS moment, 1 AS step FROM held UNION ALL SELECT value, t, -1 FROM held) GROUP BY ALL),
    counted AS (SELECT *, sum(step) OVER (PARTITION BY value ORDER BY moment) AS n FROM steps),
    numbered AS (SELECT *, sum(CAST(n >= 2 AND n - step < 2 AS INT)) OVER (PARTITION BY value ORDER BY moment) AS period
                 FROM counted WHERE n >= 2 OR n - step >= 2),
    periods AS (SELECT value, period, min(moment) AS f, max(moment) AS t, max(n) AS most FROM numbered GROUP BY ALL)
    SELECT p.value, p.f AS shared_from, CASE WHEN p.t < TIMESTAMP '9999-12-31' THEN p.t END AS shared_to,
           count(DISTINCT h.id) AS ids, CAST(p.most AS BIGINT) AS most_at_once
    FROM periods p JOIN held h ON h.value = p.value AND h.f < p.t AND h.t > p.f
    GROUP BY p.value, p.f, p.t, p.most"""
