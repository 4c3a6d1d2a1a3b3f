"""Operators over versioned data: one row per key, version numbering, history.

A change log holds several versions per key and its key popularity is skewed:
one key may hold a large share of all rows. The operators here therefore
avoid putting all rows of a key into one task:

* choosing the newest version is an aggregate of an ordering struct
  (:func:`tidemark.functions.ordering.first_per_key`), reduced map-side;
* numbering versions and linking each version to the next one split every key
  by the clock hour of its change time, so a hot key is sorted in many small
  pieces, and only per-hour counts travel between the pieces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.ordering import CHANGE_ORDER, Order, first_per_key, sort_columns
from tidemark.functions.time import ntz_micros

# Sentinel for the "no change time" bucket: below every real bucket number, so
# rows without a change time sort as the oldest versions.
_NO_TIME = -(1 << 62)

# Bucket widths in microseconds of wall-clock time.
_BUCKET_MICROS = {"minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def latest_per_key(df: DataFrame, keys: Sequence[str] = ("id",),
                   order: Order = CHANGE_ORDER) -> DataFrame:
    """Reduce a change log to exactly one newest row per key (NULL key is one key)."""
    return first_per_key(df, list(keys), order)


def as_of(df: DataFrame, instant: str, arrival: str = "inserted_at",
          keys: Sequence[str] = ("id",), order: Order = CHANGE_ORDER) -> DataFrame:
    """The state of every key as the source knew it just before ``instant``.

    Only rows that had arrived (``arrival < instant``) count; keys with no such
    row are absent.
    """
    seen = df.where(F.col(arrival) < F.lit(instant).cast(df.schema[arrival].dataType))
    return latest_per_key(seen, keys, order)


def _split_key(df: DataFrame, key: str, time_col: str, granularity: str) -> DataFrame:
    """Add non-NULL surrogate columns for (key, time bucket).

    ``_kn``/``_kv`` stand for the key with NULL as its own value, ``_b`` for the
    bucket. Plain non-NULL columns let the join and the window that follow share
    one hash partitioning, so the big side is shuffled once.
    """
    kdt = df.schema[key].dataType
    size = _BUCKET_MICROS[granularity]
    bucket = F.floor(ntz_micros(F.col(time_col).cast("timestamp_ntz")) / F.lit(size))
    return (df.withColumn("_kn", F.col(key).isNull())
              .withColumn("_kv", F.coalesce(F.col(key), F.lit(0).cast(kdt)))
              .withColumn("_b", F.coalesce(bucket, F.lit(_NO_TIME))))


def rank_versions(df: DataFrame, key: str = "id", order: Order = CHANGE_ORDER,
                  name: str = "version_rank", granularity: str = "hour") -> DataFrame:
    """Number the versions of each key 1, 2, 3 … newest first, without gaps.

    ``order`` must start with the change-time column in descending order.
    Rank = (versions of the key in later time buckets) + (row number within the
    bucket). The per-bucket counts are an aggregate whose per-key size is the
    number of distinct hours, so even a key holding a third of the data is
    numbered by many tasks.
    """
    time_col, direction = order[0]
    if direction != "desc":
        raise ValueError("rank_versions numbers newest first; order must start descending")
    cols = df.columns
    b = _split_key(df, key, time_col, granularity)
    counts = b.groupBy("_kn", "_kv", "_b").agg(F.count(F.lit(1)).alias("_n"))
    earlier = (Window.partitionBy("_kn", "_kv").orderBy(F.col("_b").desc())
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_kn", "_kv", "_b",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_kn", "_kv", "_b").orderBy(*sort_columns(order))
    return (b.join(offsets, ["_kn", "_kv", "_b"])
             .withColumn(name, (F.col("_off") + F.row_number().over(within)).cast("int"))
             .select(*cols, name))


def validity_intervals(df: DataFrame, key: str = "id", time_col: str = "updated_at",
                       order: Order = (("updated_at", "asc"), ("inserted_at", "asc"),
                                       ("value", "asc")),
                       granularity: str = "hour") -> DataFrame:
    """Turn versions into validity intervals: each version is valid until the next.

    Rows with a NULL key or NULL change time are left out and exact repeats
    count once. ``valid_to`` is the next version's change time (NULL for the
    last, which is the current one). The next version is found inside the
    same hour bucket by ``lead``; the last version of a bucket takes the first
    change time of the key's next non-empty bucket.
    """
    clean = df.where(F.col(key).isNotNull() & F.col(time_col).isNotNull())
    # Repeats meet where their versions are put in order, so the rows are moved once.
    b = _split_key(clean, key, time_col, granularity).repartition("_kn", "_kv", "_b").distinct()
    firsts = b.groupBy("_kn", "_kv", "_b").agg(F.min(time_col).alias("_first"))
    nxt = Window.partitionBy("_kn", "_kv").orderBy("_b")
    bounds = firsts.select("_kn", "_kv", "_b", F.lead("_first").over(nxt).alias("_next_bucket"))
    asc = [F.col(c).asc_nulls_first() for c, _ in order]
    within = Window.partitionBy("_kn", "_kv", "_b").orderBy(*asc)
    valid_to = F.coalesce(F.lead(time_col).over(within), F.col("_next_bucket"))
    rest = [c for c in clean.columns if c not in (key, time_col)]
    return (b.join(bounds, ["_kn", "_kv", "_b"])
             .withColumn("valid_to", valid_to)
             .select(key, *rest, F.col(time_col).alias("valid_from"), "valid_to",
                     F.col("valid_to").isNull().alias("is_current")))


def _null_safe_on(left: str, right: str, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
        cond = c if cond is None else cond & c
    return cond


def merge(target: DataFrame, changes: DataFrame, keys: Sequence[str] = ("id",),
          update_columns: Sequence[str] | None = None) -> DataFrame:
    """MERGE semantics: update matched keys, insert new keys, never delete.

    ``changes`` must hold at most one row per key (see :func:`latest_per_key`).
    Keys match NULL-safely, so a NULL key is matched instead of re-inserted.

    With ``update_columns=None`` every column of a matched row is replaced,
    NULLs included: the target minus the changed keys (an anti join, which
    broadcasts the changes when the planner finds them small, leaving the
    target unshuffled) plus the changes. Otherwise only the listed columns are
    replaced on a match and new keys are inserted whole.
    """
    keys = list(keys)
    cols = target.columns
    t, c = target.alias("t"), changes.select(*cols).alias("c")
    on = _null_safe_on("t", "c", keys)
    if update_columns is None:
        return t.join(c, on, "left_anti").select(*cols).unionByName(changes.select(*cols))
    # Every target row meets its change, so one join does for updates and inserts.
    return upsert_by_join(target, changes, keys, update_columns)


def upsert_by_join(target: DataFrame, changes: DataFrame, keys: Sequence[str] = ("id",),
                   update_columns: Sequence[str] | None = None) -> DataFrame:
    """The same result as :func:`merge`, by one full outer join that reads each side once.

    Presence flags pick the side: for a key present in the changes the updated
    columns come from the change row, even a NULL; otherwise the target row is
    kept. (Per-column ``coalesce`` would lose an update to NULL.)
    """
    keys = list(keys)
    cols = target.columns
    t = target.withColumn("_held", F.lit(True)).alias("t")
    c = changes.select(*cols).withColumn("_hit", F.lit(True)).alias("c")
    joined = t.join(c, _null_safe_on("t", "c", keys), "full_outer")
    hit, new = F.col("c._hit").isNotNull(), F.col("t._held").isNull()
    updated = cols if update_columns is None else update_columns
    return joined.select(*[
        F.when(hit if x in updated else new, F.col(f"c.{x}")).otherwise(F.col(f"t.{x}")).alias(x)
        for x in cols])


def merge_newest(target: DataFrame, changes: DataFrame, keys: Sequence[str] = ("id",),
                 order: Order = CHANGE_ORDER) -> DataFrame:
    """Per-key version merge: keep whichever of the target row and the changes is newest.

    Unlike a cursor merge, a late change that is older than the held version
    never replaces it, and a late change that is newer always does.
    """
    return latest_per_key(target.unionByName(changes.select(*target.columns)), keys, order)
