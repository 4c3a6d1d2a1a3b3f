"""Structured Streaming jobs: file-stream loads, stream upserts, windowed counts, sessions.

Every job takes a streaming DataFrame or a landing root, a target, and a
checkpoint folder, and runs with ``trigger(availableNow=True)``: it processes
everything available, commits, and stops. Run it on a schedule or switch the
trigger to ``processingTime`` for a continuous job; restarts resume from the
checkpoint. Sinks are exactly-once: table sinks through Spark's commit log,
``foreachBatch`` sinks by writing each micro-batch idempotently (a retried
batch overwrites its own output or re-applies an idempotent merge).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.ordering import CHANGE_ORDER, Order
from tidemark.functions.time import instant_to_ntz, ntz_micros, ntz_to_instant
from tidemark.operators.timelines import join_sessions, sessions
from tidemark.operators.versions import latest_per_key, merge_newest
from tidemark.session import HadoopFS, few_listing_tasks, session_conf
from tidemark.sources.files import batch_of_file
from tidemark.sinks.tables import BUCKET, key_bucket, merge_into_buckets

# The file source passes over files older than this relative to the newest file
# it has seen. Copied and unpacked files can carry any time since 1970, so the
# limit lies beyond that; its cost is the size of the seen-files log.
MAX_FILE_AGE = "100000d"


def _run(stream: DataFrame, writer, checkpoint: str, table: str | None = None, confs: dict | None = None) -> None:
    """Start a query that takes everything available, into ``table`` if given, and wait until it is done."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    with few_listing_tasks(stream.sparkSession):
        with session_conf(stream.sparkSession, confs or {}):
            query = writer.toTable(table) if table else writer.start()
        query.awaitTermination()


def read_file_stream(spark: SparkSession, root: str, schema: StructType,
                     file_time: str | None = "creation_time", batch: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A landing zone as a stream of files, each file read once, tracked by path.

    ``file_time`` stamps each row with its file's modification time (epoch ms);
    ``batch`` names a column holding the batch (child of the root) of the file.
    """
    HadoopFS(spark, root).mkdirs(root)  # nothing may have landed yet
    df = read_feed(spark, root, schema, max_files_per_trigger)
    extra = []
    if file_time:
        extra.append(F.unix_millis(F.col("_metadata.file_modification_time")).alias(file_time))
    if batch:
        extra.append(batch_of_file(spark, root, F.col("_metadata.file_path")).alias(batch))
    return df.select(*schema.names, *extra)


def read_feed(spark: SparkSession, folder: str, schema: StructType,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files (in any sub-folders) as a stream, each file read once."""
    reader = (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
              .option("maxFileAge", MAX_FILE_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    with few_listing_tasks(spark):
        return reader.parquet(folder)


def stream_to_table(stream: DataFrame, table: str, checkpoint: str,
                    confs: dict | None = None) -> None:
    """Append a stream to a catalog table, exactly once across restarts; wait until done.

    ``confs`` are session settings the query is started with; a started query
    keeps its own copy of the session, so they are restored right after start.
    """
    _run(stream, stream.writeStream.outputMode("append"), checkpoint, table, confs)


def stream_new_files(spark: SparkSession, root: str, table: str, schema: StructType,
                     checkpoint: str, stamp: str = "creation_time") -> None:
    """Load every landing-zone file exactly once, whatever its modification time.

    Files are tracked by path in the checkpoint, so a late file with an old or
    equal time still loads and a restart never loads a file twice. The target
    must not be shared with :func:`tidemark.loads.load_new_files`, because a
    streaming sink keeps its own log of committed files.
    """
    stream_to_table(read_file_stream(spark, root, schema, file_time=stamp), table, checkpoint)


def _micro_batch_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Overwriting this micro-batch's own folder makes a retried batch idempotent.
        batch.write.mode("overwrite").parquet(f"{path}/micro_batch={batch_id}")
    return write


def read_micro_batch_output(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows written by :func:`_micro_batch_writer`, without the micro-batch column."""
    HadoopFS(spark, path).mkdirs(path)  # no micro-batch may have come yet
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def stream_validate(stream: DataFrame, clean_path: str, quarantine_path: str,
                    checkpoint: str, is_valid) -> None:
    """Route each record to a clean or a quarantine folder, each micro-batch exactly once."""
    write_clean = _micro_batch_writer(clean_path)
    write_bad = _micro_batch_writer(quarantine_path)

    def route(batch: DataFrame, batch_id: int) -> None:
        ok = F.coalesce(is_valid, F.lit(False))
        batch = batch.persist()  # opens each file once for both folders
        try:
            write_clean(batch.where(ok), batch_id)
            write_bad(batch.where(~ok), batch_id)
        finally:
            batch.unpersist()

    _run(stream, stream.writeStream.foreachBatch(route), checkpoint)


def stream_upsert_latest(stream: DataFrame, table: str, checkpoint: str,
                         keys: Sequence[str] = ("id",), order: Order = CHANGE_ORDER,
                         buckets: int = 16) -> None:
    """Keep a current-state table up to date from a change stream, by per-key version order.

    Each micro-batch is reduced to its newest row per key and merged with the
    target so the newer version wins; an older late version never replaces a
    newer one. The target is partitioned into ``buckets`` key-hash buckets and
    a micro-batch rewrites only the buckets it touches; size ``buckets`` so a
    bucket holds on the order of a gigabyte (it is fixed when the table is
    created). The merge is
    idempotent, so a retried micro-batch is harmless. Read the table through
    :func:`current_state` to drop the bucket column.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        changes = latest_per_key(batch, keys, order)
        merge_into_buckets(changes, table,
                           lambda current, staged: merge_newest(current, staged, keys, order),
                           list(keys), buckets)

    _run(stream, stream.writeStream.foreachBatch(upsert), checkpoint)


def current_state(spark: SparkSession, table: str) -> DataFrame:
    """A bucketed current-state table without its bucket column."""
    return spark.table(table).drop(BUCKET)


def hourly_counts(stream: DataFrame, time_col: str, lateness: str = "1 day",
                  size: str = "1 hour") -> DataFrame:
    """Rows per clock window of ``time_col``; a window is emitted once ``lateness`` has passed.

    ``time_col`` is a wall-clock (``TIMESTAMP_NTZ``) column; windows are
    aligned to the clock, whatever the session time zone.
    """
    event = ntz_to_instant(F.col(time_col))
    w = F.window(F.col("_event"), size)
    return (stream.where(F.col(time_col).isNotNull())
                  .withColumn("_event", event)
                  .withWatermark("_event", lateness)
                  .groupBy(w.alias("w")).agg(F.count(F.lit(1)).alias("changes"))
                  .select(instant_to_ntz(F.col("w.start")).alias("window_start"),
                          instant_to_ntz(F.col("w.end")).alias("window_end"), "changes"))


APPLIED_BATCH = "_applied"


def stream_sessions(stream: DataFrame, table: str, checkpoint: str, key: str, time_col: str,
                    gap: str = "30 minutes", buckets: int = 16) -> None:
    """Keep a table of activity sessions: per key, changes that follow each other within ``gap``.

    A late change counts however late it arrives: it extends a session, joins two
    or opens one, as if it had come in time. The table is the state, cut into key-hash
    buckets of which a micro-batch rewrites those it touches. Each bucket's rows carry the number of the last micro-batch
    applied to it, so a retried micro-batch counts once. Read the table through :func:`activity_sessions`.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        def combine(held: DataFrame, new: DataFrame) -> DataFrame:
            done = (held.where(F.col(APPLIED_BATCH) >= batch_id).select(key_bucket([key], buckets).alias("_b")).distinct())
            fresh = new.withColumn("_b", key_bucket([key], buckets)).join(done, "_b", "left_anti")
            parts = [df.select(key, "session_start", "session_end", "changes") for df in (held, fresh)]
            return join_sessions(parts[0].unionByName(parts[1]), key, gap, joined=True).withColumn(APPLIED_BATCH, F.lit(batch_id).cast("long"))

        new = sessions(batch, key, time_col, gap).withColumn(APPLIED_BATCH, F.lit(batch_id).cast("long"))
        merge_into_buckets(new, table, combine, [key], buckets)

    _run(stream, stream.writeStream.foreachBatch(apply), checkpoint)


def activity_sessions(spark: SparkSession, table: str) -> DataFrame:
    """The sessions of all changes so far, from a table kept by :func:`stream_sessions`."""
    return spark.table(table).drop(BUCKET, APPLIED_BATCH)


def stream_matches(first: DataFrame, second: DataFrame, path: str, checkpoint: str, key: str, time_col: str, take: dict[str, str],
                   within: timedelta = timedelta(days=7), lateness: timedelta = timedelta(hours=1)) -> None:
    """Match rows of one stream with each row of another that has the same key and comes within a span of time after it.

    ``take`` maps new column names to columns of the second stream. A row that
    nothing follows comes once, with NULLs, when its time is over in the second stream; NULL keys match nothing.
    Each stream may be up to ``lateness`` out of order. Read the result by :func:`matches`.

    Each micro-batch is matched together with the rows that may still match, which the one before has written
    under ``path``, so a retried one gives the same again. A run leaves its last two sets of such rows there.
    """
    spark = first.sparkSession
    span, slack = (t // timedelta(microseconds=1) for t in (within, lateness))
    tagged = [F.col(key).alias("_key"), ntz_micros(F.col(time_col)).alias("_at")]
    starts = first.select(F.struct(*first.columns).alias("_row"), *tagged)
    followers = (second.where(F.col(key).isNotNull() & F.col(time_col).isNotNull())
                       .select(F.struct(*[F.col(c).alias(n) for n, c in take.items()]).alias("_next"), *tagged))
    write, keep, kept = _micro_batch_writer(f"{path}/matches"), _micro_batch_writer(f"{path}/waiting"), []

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumns({"_followed": F.lit(False), "_new": F.lit(True)})
        if batch_id:
            held = batch.sparkSession.read.schema(rows.schema).parquet(f"{path}/waiting/micro_batch={batch_id - 1}")
            rows = rows.unionByName(held.withColumn("_new", F.lit(False)))
        # Time is cut into pieces as long as the span, so a row's span lies in its own piece and the next.
        # The rows are read several times. They are kept on disk, as many may be waiting.
        rows = rows.withColumn("_piece", F.col("_at") - F.pmod("_at", F.lit(span))).persist(StorageLevel.DISK_ONLY)
        try:
            match(rows, batch.columns, batch_id)
        finally:
            rows.unpersist()
        kept.append(f"{path}/waiting/micro_batch={batch_id}")
        if len(kept) > 2:
            HadoopFS(spark, path).delete(kept.pop(0))

    def match(rows: DataFrame, columns: Sequence[str], batch_id: int) -> None:
        left, right = rows.where("_row IS NOT NULL").drop("_next"), rows.where("_next IS NOT NULL").drop("_row", "_followed")
        at_first, at_second = (F.when(F.col(c).isNotNull(), F.col("_at")) for c in ("_row", "_next"))
        oldest, *ends = rows.agg(F.min(at_first), F.max(at_first), F.max(at_second)).first()
        # Nothing older than this is still to come.
        from_first, from_second = (F.lit(None if end is None else end - slack).cast("long") for end in ends)
        # One stream may be far ahead of the other. Only these can follow a row that is here already.
        near_enough = right.where(F.col("_at").between(F.lit(oldest), F.lit(None if oldest is None else ends[0] + span)))

        # A row is followed if the last follower in its piece or the first one in the next is in its span.
        near = (near_enough.withColumn("_back", F.explode(F.array(F.lit(0), F.lit(span))))
                     .groupBy("_key", (F.col("_piece") - F.col("_back")).alias("_piece"))
                     .agg(F.max(F.when(F.col("_back") == 0, F.col("_at"))).alias("_last"),
                          F.min(F.when(F.col("_back") > 0, F.col("_at"))).alias("_first")))
        followed = F.col("_followed") | F.coalesce(F.col("_last") >= F.col("_at"), F.lit(False)) | F.coalesce(
            F.col("_first") <= F.col("_at") + span, F.lit(False))
        over = F.when(F.col("_at").isNull(), True).otherwise(F.coalesce(F.col("_at") + span < from_second, F.lit(False)))
        marked = (left.join(near, ["_key", "_piece"], "left").withColumns({"_followed": followed, "_over": over})
                      .drop("_last", "_first").persist())
        try:
            pairs = (marked.where("_followed").withColumn("_piece", F.explode(F.array("_piece", F.col("_piece") + span)))
                           .join(near_enough.select("_key", "_piece", "_next", F.col("_at").alias("_then"), F.col("_new").alias("_new_next")),
                                 ["_key", "_piece"])
                           .where((F.col("_new") | F.col("_new_next")) & F.col("_then").between(F.col("_at"), F.col("_at") + span)))
            alone = marked.where("_over AND NOT _followed")
            write(pairs.select("_row", "_next").unionByName(alone.select("_row"), allowMissingColumns=True).select("_row.*", "_next.*"), batch_id)
            # The newest rows of either stream stay, as they tell how far it has come. Those reported as alone match no more.
            waiting = marked.where(~F.col("_over") | (F.col("_at") >= from_first) | from_first.isNull()).withColumns(
                {"_key": F.when(~F.col("_over"), F.col("_key")), "_followed": F.col("_followed") | F.col("_over")})
            recent = right.where(F.coalesce(F.col("_at") >= F.least(from_first, from_second), F.lit(True)) | from_first.isNull())
            keep(waiting.unionByName(recent, allowMissingColumns=True).select(*columns, F.coalesce("_followed", F.lit(False)).alias("_followed")),
                 batch_id)
        finally:
            marked.unpersist()

    both = starts.unionByName(followers, allowMissingColumns=True)
    _run(both, both.writeStream.foreachBatch(apply), checkpoint)


def matches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The matches and the rows without one so far, from :func:`stream_matches`."""
    return read_micro_batch_output(spark, f"{path}/matches", schema)


def unique_rows(stream: DataFrame, time_col: str, long_text: Sequence[str] = (), remember: str = "1 day") -> DataFrame:
    """Each different row of a stream once, forgetting rows more than ``remember`` older than the newest.

    ``time_col`` must not be late by more than that. Of ``long_text`` columns, only a checksum is remembered.
    """
    short = [c for c in stream.columns if c not in (*long_text, time_col)]
    marked = stream.withColumns({"_at": ntz_to_instant(F.col(time_col)), **{f"_sum_{c}": F.sha2(F.col(c), 256) for c in long_text}})
    return (marked.withWatermark("_at", remember).dropDuplicates([*short, "_at", *[f"_sum_{c}" for c in long_text]])
                  .select(*stream.columns))


def stream_batch_summaries(stream: DataFrame, path: str, checkpoint: str,
                           keys: Sequence, measures: Sequence) -> None:
    """Write a per-micro-batch aggregate to ``path``, each micro-batch exactly once."""
    write = _micro_batch_writer(path)

    def summarise(batch: DataFrame, batch_id: int) -> None:
        write(batch.groupBy(*keys).agg(*measures), batch_id)

    _run(stream, stream.writeStream.foreachBatch(summarise), checkpoint)


HOUR_MS = 3_600_000


def stream_arrival_counts(stream: DataFrame, arrivals: DataFrame, path: str,
                          checkpoint: str, keys: Sequence[str] = ("batch", "file_time_ms"),
                          arrival: str = "arrival_ms") -> None:
    """Record, per micro-batch, the rows landed per (arrival hour, batch).

    ``stream`` carries each file's batch and file time; ``arrivals`` maps them
    (``keys``) to the time the file became visible, one row per file group,
    joined as a static side. Late files count in the hour they arrived, not by
    their file time.
    """
    hour = (F.floor(F.col(arrival) / HOUR_MS) * HOUR_MS).cast("bigint").alias("hour_start")
    stream_batch_summaries(stream.join(arrivals, list(keys)), path, checkpoint,
                           [hour, F.col(keys[0])], [F.count(F.lit(1)).alias("rows")])


def arrival_counts(spark: SparkSession, path: str) -> DataFrame:
    """Per arrival hour: distinct batches and rows, from :func:`stream_arrival_counts` output."""
    parts = read_micro_batch_output(spark, path, StructType.fromDDL("hour_start long, batch string, rows long"))
    return parts.groupBy("hour_start").agg(F.count_distinct("batch").alias("batches"),
                                           F.sum("rows").alias("rows"))
