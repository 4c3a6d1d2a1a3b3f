"""Ingestion jobs: landing batches, incremental loads, and audits of what cursor loads miss.

Each job writes real files and catalog tables under the session's scratch
area (a fresh landing root or database per call) and returns the result read
back from storage. Daily cursor loads over a long history are initialised by
a set-based backfill of every day but the last, then the last day runs
through the real loader (mark read from the target, filter, stage, merge,
swap), which yields exactly the table the daily runs would have left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType, StringType

from tidemark import loads as L
from tidemark.functions.ordering import first_per_key
from tidemark.operators.profile import split_valid
from tidemark.operators.versions import latest_per_key, merge
from tidemark.plans.common import table
from tidemark.session import fresh_database, fresh_dir
from tidemark.sinks.files import append_dataset, land_batch, land_batches
from tidemark.sinks.tables import merge_into_buckets, save_table
from tidemark.sources.files import read_landing_zone, read_parquet, typed_batch
from tidemark.sources.jdbc import read_in_ranges
from tidemark.sources.schemas import ID_VALUE, PEOPLE, RATING_TABLES

DAY_MS = L.DAY_MS

# Key-hash buckets of a bucketed current-state table.
BUCKETS = 16


def build_landing_zone(spark: SparkSession, base_dir: str, root: str | None = None) -> str:
    """Land every batch of ``landing_rows`` under a fresh root, with its file time; return the root."""
    root = root or fresh_dir(spark, "landing")
    rows = table(spark, base_dir, "landing_rows").select("batch", "file_time_ms", "id", "value")
    land_batches(rows, root, "batch", "file_time_ms")
    return root


def _refuses_existing(df: DataFrame, root: str, name: str) -> None:
    try:
        land_batch(df, root, name)
    except FileExistsError:
        return
    raise AssertionError(f"landing an existing batch {name!r} was not refused")


def land_id_value_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land every landing batch as a named, typed Parquet batch and read the root back."""
    root = build_landing_zone(spark, base_dir)
    one = table(spark, base_dir, "landing_rows").select("batch").limit(1).first()
    if one is not None:
        _refuses_existing(spark.createDataFrame([], ID_VALUE), root, one["batch"])
    return read_landing_zone(spark, root, ID_VALUE, file_time=None, batch="batch").select(
        "batch", "id", "value")


def land_people_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the people rows as one typed batch named 'people' and read it back."""
    root = fresh_dir(spark, "people")
    people = typed_batch(spark, table(spark, base_dir, "people"), PEOPLE)
    land_batch(people, root, "people")
    _refuses_existing(people, root, "people")
    return read_parquet(spark, f"{root}/people", PEOPLE)


def append_to_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append directory-batch rows (narrow id where it fits), then bare-file rows, and read back."""
    rows = table(spark, base_dir, "landing_rows")
    root = fresh_dir(spark, "dataset")
    narrow_batch = F.coalesce(F.col("batch").startswith("batch_"), F.lit(False))
    first = rows.where(narrow_batch).select("id", "value")
    bounds = first.agg(F.min("id").alias("lo"), F.max("id").alias("hi")).first()
    fits = bounds["lo"] is None or (-(1 << 31) <= bounds["lo"] and bounds["hi"] < (1 << 31))
    narrow = StructType([StructField("id", IntegerType() if fits else LongType(), True),
                         StructField("value", StringType(), True)])
    append_dataset(first.select(F.col("id").cast(narrow["id"].dataType), "value"), root)
    later = rows.where(~narrow_batch).select("id", "value")
    append_dataset(later, root)
    return read_parquet(spark, root, ID_VALUE)


def _last_day(df: DataFrame, day) -> object:
    return df.agg(F.max(day)).first()[0]


def load_new_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """History table after daily file-time cursor loads of the landing zone."""
    rows = table(spark, base_dir, "landing_rows")
    root = build_landing_zone(spark, base_dir)
    target = f"{fresh_database(spark, 'files')}.landed_history"
    arrival_day = F.date_from_unix_date(F.floor(F.col("arrival_ms") / DAY_MS).cast("int"))
    last = _last_day(rows, arrival_day)
    history = L.file_load_history(rows)
    earlier = history.where(F.col("_loaded_on") < F.lit(last))
    backfill = earlier.select("id", "value", F.col("file_time_ms").alias("creation_time"))
    save_table(backfill, target)
    L.load_new_files(spark, root, target, ID_VALUE)
    return spark.table(target)


def load_append_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """History table after daily id-cursor loads of the append-only source."""
    src = table(spark, base_dir, "append_source")
    target = f"{fresh_database(spark, 'append')}.append_history"
    last = _last_day(src, F.to_date("inserted_at"))
    history = L.append_history(src)
    earlier = history.where(F.col("extract_date") < F.lit(last)).drop("_mark")
    save_table(earlier, target)
    L.load_append_only(src, target, last)
    return spark.table(target)


def _load_latest(spark: SparkSession, base_dir: str, strategy: str) -> DataFrame:
    cl = table(spark, base_dir, "change_log")
    target = f"{fresh_database(spark, 'latest')}.current_state"
    last = _last_day(cl, F.to_date("inserted_at"))
    backfill = L.backfill_latest(cl, before=last)
    if strategy == "buckets":
        merge_into_buckets(backfill, target, lambda current, new: merge(current, new), ["id"],
                           BUCKETS)
    else:
        save_table(backfill, target)
    L.load_latest(cl, target, strategy=strategy, buckets=BUCKETS)
    return spark.table(target).select(*cl.columns)


def load_latest_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current-state table after daily cursor loads applied by merge."""
    return _load_latest(spark, base_dir, "merge")


def load_latest_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current-state table after daily cursor loads applied by full outer join and swap."""
    return _load_latest(spark, base_dir, "join")


def load_latest_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily current-state load kept in key-hash buckets, rewriting only touched buckets.

    Same result as :func:`load_latest_merge`; the table layout lets a run on a
    very large table rewrite only the buckets its changes fall into.
    """
    return _load_latest(spark, base_dir, "buckets")


def load_latest_by_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current-state table after daily arrival-cursor loads with per-key version merges."""
    cl = table(spark, base_dir, "change_log")
    target = f"{fresh_database(spark, 'arrival')}.current_state"
    last = _last_day(cl, F.to_date("inserted_at"))
    earlier = cl.where(F.to_date("inserted_at") < F.lit(last))
    L.load_latest_by_arrival(earlier, target)
    L.load_latest_by_arrival(cl, target)
    return spark.table(target)


def missed_latest_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids whose cursor-loaded current row differs from the true newest version."""
    cl = table(spark, base_dir, "change_log")
    loaded = L.backfill_latest(cl).withColumn("_present", F.lit(True)).alias("l")
    truth = latest_per_key(cl).alias("t")
    same = (F.col("l._present").isNotNull()
            & F.col("t.value").eqNullSafe(F.col("l.value"))
            & F.col("t.updated_at").eqNullSafe(F.col("l.updated_at"))
            & F.col("t.inserted_at").eqNullSafe(F.col("l.inserted_at")))
    joined = truth.join(loaded, F.col("t.id").eqNullSafe(F.col("l.id")), "left")
    return joined.where(~same).select(
        F.col("t.id").alias("id"), F.col("l.value").alias("loaded_value"),
        F.col("l.updated_at").alias("loaded_updated_at"),
        F.col("t.value").alias("true_value"), F.col("t.updated_at").alias("true_updated_at"))


def load_mark_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrival day: the mark of the daily latest-version load, rows seen, applied and missed.

    A row is applied on its arrival day when there is no mark yet or its change
    time is at or after the mark; otherwise that load never sees it.
    """
    cl = table(spark, base_dir, "change_log")
    marked = L.with_day_marks(cl, F.to_date("inserted_at"), "updated_at")
    applied = F.col("_mark").isNull() | (F.col("updated_at") >= F.col("_mark"))
    return (marked.groupBy(F.col("_day").alias("day"))
                  .agg(F.max("_mark").alias("mark"), F.count(F.lit(1)).alias("rows"),
                       F.count(F.when(applied, 1)).alias("applied"),
                       F.count(F.when(~F.coalesce(applied, F.lit(False)), 1)).alias("missed")))


def missed_append_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source rows the daily id-cursor load never copies, with the mark that excluded them."""
    history = L.append_history(table(spark, base_dir, "append_source"))
    return history.where(F.col("extract_date").isNull()).select(
        "id", "value", "inserted_at", F.col("_mark").alias("mark"))


def missed_landing_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landing batches the daily file-time cursor load never loads, with the excluding mark."""
    history = L.file_load_history(table(spark, base_dir, "landing_rows"))
    return (history.where(F.col("_loaded_on").isNull())
                   .groupBy("batch")
                   .agg(F.max("file_time_ms").alias("file_time_ms"),
                        F.max("arrival_ms").alias("arrival_ms"),
                        F.count(F.lit(1)).alias("rows"),
                        F.max("_mark").alias("mark_ms")))


def append_rows_by_extract_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per load date of the append-only history: rows loaded and their id range."""
    loaded = load_append_only(spark, base_dir)
    return loaded.groupBy("extract_date").agg(
        F.count(F.lit(1)).alias("rows"), F.min("id").alias("min_id"), F.max("id").alias("max_id"))


def parallel_source_read(spark: SparkSession, base_dir: str, parts: int = 8) -> DataFrame:
    """The append-only source read as ``parts`` id ranges, every row exactly once.

    The range bounds come from the 5th and 95th id percentiles, as a sample
    would give them, so ids outside the bounds (and NULL ids) must still be
    read by the first and last ranges.
    """
    src = table(spark, base_dir, "append_source")
    q = src.agg(F.percentile_approx("id", [0.05, 0.95], 1000).alias("q")).first()["q"]
    if q is None:
        return src
    return read_in_ranges(src, "id", parts, lower=int(q[0]), upper=int(q[1]))


def landing_batch_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landing batch: times, size, id coverage, kind, and whether it arrived late.

    A batch is late when a batch that arrived strictly earlier carries a
    strictly larger file time. The running maximum is taken first per UTC day
    of arrival and then within each day, so no single task orders every batch.
    """
    rows = table(spark, base_dir, "landing_rows")
    batches = rows.groupBy("batch").agg(
        F.max("file_time_ms").alias("file_time_ms"), F.max("arrival_ms").alias("arrival_ms"),
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("id").isNull(), 1)).alias("null_ids"),
        F.count_distinct("id").alias("distinct_ids"))
    day = F.floor(F.col("arrival_ms") / DAY_MS)
    by_arrival = (batches.groupBy(day.alias("_day"), "arrival_ms")
                  .agg(F.max("file_time_ms").alias("_ft")))
    days = by_arrival.groupBy("_day").agg(F.max("_ft").alias("_day_ft"))
    before_day = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("_day", F.max("_day_ft").over(before_day).alias("_prior_days"))
    within = Window.partitionBy("_day").orderBy("arrival_ms").rowsBetween(
        Window.unboundedPreceding, -1)
    prior = (by_arrival.join(days, "_day")
             .select("arrival_ms", F.greatest(F.max("_ft").over(within), F.col("_prior_days"))
                     .alias("_prior")))
    return (batches.join(prior, "arrival_ms")
                   .select("batch", "file_time_ms", "arrival_ms", "rows", "null_ids",
                           "distinct_ids", F.col("batch").endswith(".parquet").alias("bare"),
                           F.coalesce(F.col("_prior") > F.col("file_time_ms"), F.lit(False))
                           .alias("late")))


def dedupe_landed_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current record per id from the landed history, taken from the newest file."""
    rows = table(spark, base_dir, "landing_rows").where(F.col("id").isNotNull())
    history = rows.select("id", "value", F.col("file_time_ms").alias("creation_time"),
                          "arrival_ms", "batch")
    order = (("creation_time", "desc"), ("arrival_ms", "desc"), ("batch", "desc"), ("value", "desc"))
    return first_per_key(history, ["id"], order).select("id", "value", "creation_time", "batch")


def validate_people(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land valid people rows as a batch and quarantine the rest with a reason."""
    people = typed_batch(spark, table(spark, base_dir, "people"), PEOPLE)
    bad_name = F.col("name").isNull() | (F.trim(F.col("name")) == "")
    bad_age = F.col("age").isNotNull() & ~F.col("age").between(0, 150)
    valid, bad = split_valid(people, [("bad_name", bad_name), ("bad_age", bad_age)])
    root = fresh_dir(spark, "people")
    land_batch(valid, root, "people_valid")
    db = fresh_database(spark, "people")
    save_table(bad, f"{db}.people_quarantine")
    return spark.table(f"{db}.people_quarantine")


def load_rating_tables(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Save players, teams and coaches as catalog tables with declared schemas; count rows."""
    db = database or fresh_database(spark, "ratings")
    counts = []
    for name, schema in RATING_TABLES.items():
        save_table(read_parquet(spark, f"{base_dir.rstrip('/')}/{name}.parquet", schema),
                   f"{db}.{name}")
        counts.append(spark.table(f"{db}.{name}").agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table_name"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out



# Expected-result SQL (DuckDB dialect, source tables as views of the same names) that
# states what each job returns; the tests compare the jobs with it. For the
# daily cursor loads, the mark in force on a day is the largest cursor among
# rows of strictly earlier days.
_CHANGE_ORDER_SQL = "updated_at DESC NULLS LAST, inserted_at DESC, value DESC NULLS LAST"

LAND_ID_VALUE_BATCHES_SQL = "SELECT batch, id, value FROM landing_rows"

LAND_PEOPLE_BATCH_SQL = "SELECT name, age, city FROM people"

APPEND_TO_DATASET_SQL = "SELECT id, value FROM landing_rows"

_FILE_LOADS_SQL = """
    WITH b AS (SELECT *, floor(arrival_ms / 86400000) AS day FROM landing_rows),
    m AS (SELECT day, max(max(file_time_ms)) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING
                                                    AND 1 PRECEDING) AS mark
          FROM b GROUP BY day)
    SELECT b.*, m.mark, m.mark IS NULL OR b.file_time_ms > m.mark AS loaded FROM b JOIN m USING (day)"""

LOAD_NEW_FILES_SQL = f"""
    SELECT id, value, file_time_ms AS creation_time FROM ({_FILE_LOADS_SQL}) WHERE loaded"""

MISSED_LANDING_FILES_SQL = f"""
    SELECT batch, max(file_time_ms) AS file_time_ms, max(arrival_ms) AS arrival_ms,
           count(*) AS "rows", max(mark) AS mark_ms
    FROM ({_FILE_LOADS_SQL}) WHERE NOT loaded GROUP BY batch"""

_APPEND_LOADS_SQL = """
    WITH d AS (SELECT *, CAST(inserted_at AS DATE) AS day FROM append_source),
    m AS (SELECT day, max(max(id)) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING
                                          AND 1 PRECEDING) AS mark
          FROM d GROUP BY day)
    SELECT d.*, m.mark, m.mark IS NULL OR d.id > m.mark AS loaded FROM d JOIN m USING (day)"""

LOAD_APPEND_ONLY_SQL = f"""
    SELECT id, value, amount, inserted_at, modified_at, day AS extract_date
    FROM ({_APPEND_LOADS_SQL}) WHERE loaded"""

MISSED_APPEND_ROWS_SQL = f"""
    SELECT id, value, inserted_at, mark FROM ({_APPEND_LOADS_SQL}) WHERE NOT loaded"""

APPEND_ROWS_BY_EXTRACT_DATE_SQL = f"""
    SELECT extract_date, count(*) AS "rows", min(id) AS min_id, max(id) AS max_id
    FROM ({LOAD_APPEND_ONLY_SQL}) GROUP BY 1"""

_CURRENT_STATE_SQL = f"""
    SELECT id, value, updated_at, inserted_at FROM change_log
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_CHANGE_ORDER_SQL}) = 1"""

LOAD_LATEST_MERGE_SQL = f"""
    WITH d AS (SELECT *, CAST(inserted_at AS DATE) AS day FROM change_log),
    m AS (SELECT day, max(max(updated_at)) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING
                                                  AND 1 PRECEDING) AS mark
          FROM d GROUP BY day)
    SELECT id, value, updated_at, inserted_at FROM d JOIN m USING (day)
    WHERE m.mark IS NULL OR d.updated_at >= m.mark
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_CHANGE_ORDER_SQL}) = 1"""

LOAD_LATEST_JOIN_SQL = LOAD_LATEST_MERGE_SQL

LOAD_LATEST_BUCKETS_SQL = LOAD_LATEST_MERGE_SQL

LOAD_LATEST_BY_ARRIVAL_SQL = _CURRENT_STATE_SQL

MISSED_LATEST_VERSIONS_SQL = f"""
    SELECT t.id, l.value AS loaded_value, l.updated_at AS loaded_updated_at,
           t.value AS true_value, t.updated_at AS true_updated_at
    FROM ({_CURRENT_STATE_SQL}) t LEFT JOIN ({LOAD_LATEST_MERGE_SQL}) l
      ON t.id IS NOT DISTINCT FROM l.id
    WHERE l.updated_at IS NULL AND l.inserted_at IS NULL
       OR t.value IS DISTINCT FROM l.value OR t.updated_at IS DISTINCT FROM l.updated_at
       OR t.inserted_at IS DISTINCT FROM l.inserted_at"""

LOAD_MARK_HISTORY_SQL = """
    WITH d AS (SELECT *, CAST(inserted_at AS DATE) AS day FROM change_log),
    m AS (SELECT day, max(max(updated_at)) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING
                                                  AND 1 PRECEDING) AS mark
          FROM d GROUP BY day)
    SELECT day, max(mark) AS mark, count(*) AS "rows",
           count(*) FILTER (WHERE mark IS NULL OR updated_at >= mark) AS applied,
           count(*) FILTER (WHERE NOT (mark IS NULL OR coalesce(updated_at >= mark, false)))
             AS missed
    FROM d JOIN m USING (day) GROUP BY day"""

PARALLEL_SOURCE_READ_SQL = "SELECT * FROM append_source"

LANDING_BATCH_INVENTORY_SQL = """
    WITH b AS (SELECT batch, max(file_time_ms) AS file_time_ms, max(arrival_ms) AS arrival_ms,
                      count(*) AS "rows", count(*) FILTER (WHERE id IS NULL) AS null_ids,
                      count(DISTINCT id) AS distinct_ids
               FROM landing_rows GROUP BY batch)
    SELECT b.*, batch LIKE '%.parquet' AS bare,
           EXISTS (SELECT 1 FROM b e WHERE e.arrival_ms < b.arrival_ms
                   AND e.file_time_ms > b.file_time_ms) AS late
    FROM b"""

DEDUPE_LANDED_HISTORY_SQL = """
    SELECT id, value, file_time_ms AS creation_time, batch FROM landing_rows WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_time_ms DESC, arrival_ms DESC,
                               batch DESC, value DESC NULLS LAST) = 1"""

VALIDATE_PEOPLE_SQL = """
    SELECT name, age, city,
           CASE WHEN name IS NULL OR trim(name) = '' THEN 'bad_name' ELSE 'bad_age' END AS reason
    FROM people
    WHERE name IS NULL OR trim(name) = '' OR (age IS NOT NULL AND age NOT BETWEEN 0 AND 150)"""

LOAD_RATING_TABLES_SQL = """
    SELECT 'players' AS table_name, count(*) AS "rows" FROM players
    UNION ALL SELECT 'teams', count(*) FROM teams
    UNION ALL SELECT 'coaches', count(*) FROM coaches"""
