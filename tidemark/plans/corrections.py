"""Daily loads that also bring edits, late rows and chosen columns, and the reload of past dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import loads as L
from tidemark.loads.corrections import backfill_inserts_and_edits, reload_dates
from tidemark.loads.corrections import load_inserts_and_edits as load_run
from tidemark.plans import loads as daily
from tidemark.plans.common import table
from tidemark.session import fresh_database
from tidemark.sinks.tables import save_table

UPDATED = ("value", "updated_at")


def load_latest_update_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current state after daily loads that update only value and change time of known ids.

    ``inserted_at`` stays that of the version with which the id came in.
    """
    log = table(spark, base_dir, "change_log")
    target = f"{fresh_database(spark, 'latest')}.current_state"
    last = log.agg(F.max(F.to_date("inserted_at"))).first()[0]
    save_table(L.backfill_latest(log, before=last, update_columns=UPDATED), target)
    L.load_latest(log, target, update_columns=UPDATED)
    return spark.table(target)


def load_inserts_and_edits(spark: SparkSession, base_dir: str) -> DataFrame:
    """History table after daily loads of the ids inserted or edited since the last run."""
    source = table(spark, base_dir, "append_source")
    target = f"{fresh_database(spark, 'edits')}.append_history"
    last = source.agg(F.max(F.greatest(F.to_date("inserted_at"), F.to_date("modified_at")))).first()[0]
    save_table(backfill_inserts_and_edits(source, before=last), target)
    load_run(source, target, last)
    return spark.table(target)


def backfill_extract_dates(spark: SparkSession, base_dir: str, first: str = "2024-01-01",
                           last: str = "2024-06-30") -> DataFrame:
    """The append-only history with the load dates ``first`` to ``last`` loaded again from the source."""
    target = f"{fresh_database(spark, 'append')}.append_history"
    save_table(daily.load_append_only(spark, base_dir), target)
    reload_dates(table(spark, base_dir, "append_source"), target, first, last)
    return spark.table(target)


LOAD_LATEST_UPDATE_COLUMNS_SQL = """
    WITH d AS (SELECT *, CAST(inserted_at AS DATE) AS day FROM change_log),
    m AS (SELECT day, max(max(updated_at)) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING
                                                  AND 1 PRECEDING) AS mark
          FROM d GROUP BY day)
    SELECT id, value, updated_at,
           first_value(inserted_at) OVER (PARTITION BY id ORDER BY day, updated_at DESC NULLS LAST,
                                          inserted_at DESC, value DESC NULLS LAST) AS inserted_at
    FROM d JOIN m USING (day) WHERE m.mark IS NULL OR d.updated_at >= m.mark
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
                               d.inserted_at DESC, value DESC NULLS LAST) = 1"""

LOAD_INSERTS_AND_EDITS_SQL = """
    SELECT *, max(greatest(CAST(inserted_at AS DATE), CAST(modified_at AS DATE)))
              OVER (PARTITION BY id) AS extract_date
    FROM append_source"""

BACKFILL_EXTRACT_DATES_SQL = """
    WITH d AS (SELECT *, CAST(inserted_at AS DATE) AS day FROM append_source),
    m AS (SELECT day, max(max(id)) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING
                                          AND 1 PRECEDING) AS mark
          FROM d GROUP BY day)
    SELECT id, value, amount, inserted_at, modified_at, day AS extract_date FROM d JOIN m USING (day)
    WHERE mark IS NULL OR id > mark OR day BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'"""
