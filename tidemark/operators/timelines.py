"""Operators over events in time: running values, the version in force, sessions, shared periods.

Each one looks at all earlier events of a key, and one key may hold a third of
all events. A running value is therefore taken in two steps: over the hours
before, from one row per key and hour, and over the earlier events of the same
hour. No task sorts more than an hour of one key's events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import ntz_micros
from tidemark.session import saved

_HOUR = 3_600_000_000
#: A key with up to so many spans of time is put in order by one task, in far less memory than a task has anyway.
WHOLE = 50_000


def _hour_of(time: str) -> Column:
    return F.coalesce(F.floor(ntz_micros(F.col(time)) / _HOUR), F.lit(-(1 << 62)))


def running(events: DataFrame, keys: Sequence[str], time: str, name: str, value: Column, how: str = "max",
            ties: Sequence[Column | str] = (), inclusive: bool = True, whole: bool = False) -> DataFrame:
    """Add ``name``: the ``max`` or ``sum`` of ``value`` over the events of the same keys up to each one.

    Events are in order of ``time`` (a wall-clock timestamp, null first), then
    ``ties``. Without ``inclusive`` an event's own value does not count. The keys
    must not be null. Null values are passed over; before the first value the result is null.
    Events already dealt out by the keys and an ``_hour`` of :func:`_hour_of` are not moved again.

    ``whole`` says that no key has many events. Each key is then put in order in one piece, which is
    cheaper, and with ``inclusive`` events of the same time count together.
    """
    total = {"max": F.max, "sum": F.sum}[how]
    if whole:
        order = Window.partitionBy(*keys).orderBy(F.col(time).asc_nulls_first(), *ties)
        return events.withColumn(name, total(value).over(order if inclusive else order.rowsBetween(Window.unboundedPreceding, -1)))
    hour = F.col("_hour") if "_hour" in events.columns else _hour_of(time)
    cut = events.withColumns({"_hour": hour, "_value": value})
    earlier = Window.partitionBy(*keys).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = cut.groupBy(*keys, "_hour").agg(total("_value").alias("_total"))
    before = hours.select(*keys, "_hour", total("_total").over(earlier).alias("_before"))
    within = (Window.partitionBy(*keys, "_hour").orderBy(F.col(time).asc_nulls_first(), *ties)
                    .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    here = total("_value").over(within)
    joined = cut.join(before, [*keys, "_hour"]).withColumn("_here", here)
    both = F.greatest("_here", "_before") if how == "max" else F.coalesce(F.col("_here") + F.col("_before"), "_here", "_before")
    return joined.withColumn(name, both).select(*events.columns, name)


def as_of_join(rows: DataFrame, versions: DataFrame, key: str, time: str, version_time: str,
               order: Sequence[str], take: dict[str, str]) -> DataFrame:
    """Every row with the version of its key that was in force at the row's time.

    That is the version with the largest ``version_time`` at or before the row's
    ``time``, then the largest values of the ``order`` columns, NULL lowest.
    ``take`` maps new column names to columns of the version; they are NULL
    where no version was in force yet. Versions without a key or time are never
    in force. Both tables are merged in order of time, so no pairs are made.
    """
    version = F.struct(F.col(version_time), *order, F.struct(*[F.col(c).alias(n) for n, c in take.items()]).alias("_take"))
    known = versions.where(F.col(key).isNotNull() & F.col(version_time).isNotNull())
    merged = (rows.select(F.struct(*rows.columns).alias("_row"), F.col(key).alias("_key"), F.col(time).alias("_time"))
                  .unionByName(known.select(F.col(key).alias("_key"), F.col(version_time).alias("_time"), version.alias("_version")),
                               allowMissingColumns=True))
    keyed = merged.withColumns({"_none": F.col("_key").isNull(),
                                "_key": F.coalesce("_key", F.lit(0).cast(rows.schema[key].dataType))})
    found = running(keyed, ["_none", "_key"], "_time", "_found", F.col("_version"), ties=[F.col("_row").isNotNull()])
    return found.where("_row IS NOT NULL").select("_row.*", *[F.col(f"_found._take.{n}").alias(n) for n in take])


def _joined_runs(parts: DataFrame, keys: Sequence[str], gap: str) -> DataFrame:
    """Parts of the same keys joined where one starts within ``gap`` of the end of those before it."""
    order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    until = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("session_start") > until + F.expr(f"INTERVAL {gap}"), F.lit(True)).cast("int")
    return (parts.withColumn("_opens", opens)
                 .withColumn("_run", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
                 .groupBy(*keys, "_run")
                 .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                      F.sum("changes").alias("changes")).drop("_run"))


def join_sessions(parts: DataFrame, key: str, gap: str = "30 minutes", joined: bool = False) -> DataFrame:
    """Sessions from parts of sessions (key, session_start, session_end, changes), whatever rows each part covers.

    Parts that lie at most ``gap`` apart belong together. They are joined within
    each day first. What is left of a key is at most one row per ``gap`` of
    time, however many events it has.

    ``joined`` says that the parts are a few sets of sessions that are joined already. A key
    then has few parts for each ``gap`` of time anyway, and the rows are moved only once.
    """
    if joined:
        return _joined_runs(parts, [key], gap)
    days = parts.withColumn("_day", F.to_date("session_start"))
    return _joined_runs(_joined_runs(days, [key, "_day"], gap).drop("_day"), [key], gap)


def sessions(events: DataFrame, key: str, time: str, gap: str = "30 minutes") -> DataFrame:
    """Per key, the spans of events that follow each other within ``gap``: session_start, session_end, changes.

    Events without a time are left out; NULL is a key like any other.
    """
    moments = events.where(F.col(time).isNotNull()).groupBy(key, time).agg(F.count(F.lit(1)).alias("changes"))
    return join_sessions(moments.select(key, F.col(time).alias("session_start"), F.col(time).alias("session_end"), "changes"), key, gap)


def shared_periods(held: DataFrame, holder: str, value: str, start: str = "valid_from", end: str = "valid_to",
                   whole: int = WHOLE) -> DataFrame:
    """The longest unbroken periods in which at least two holders have the same value at every moment.

    ``held`` says from when up to when (excluded; NULL: without end) a holder has a
    value; the spans of one holder don't overlap. Gives value, shared_from,
    shared_to, ids (different holders in the period) and most_at_once.

    Arrivals and departures are added up along the time of each value, so no two
    holders are ever paired. A holder is counted in the period it arrives in,
    unless it has been there since the period began. Values with more than ``whole`` spans are cut by the hour.
    """
    # Short values stand for themselves, longer ones are told apart by 16 bytes.
    text = F.col("_value").cast("string")
    short_key = F.when(F.octet_length(text) < 16, text.cast("binary")).otherwise(F.unhex(F.md5(text)))
    spans = saved(held.where(F.col(value).isNotNull() & (F.col(end).isNull() | (F.col(end) > F.col(start)))).select(
        F.col(value).alias("_value"), F.col(holder).alias("_holder"), F.col(start).alias("_at"), F.col(end).alias("_end")), "held")
    spans = spans.withColumn("_v", short_key)
    common = (spans.groupBy("_v").agg(F.min("_holder").alias("_one"), F.max("_holder").alias("_other"), F.first("_value").alias("_value"),
                                      F.count(F.lit(1)).alias("_spans"))
                   .where("_one <> _other").select("_v", "_value", "_spans"))
    common = saved(common, "common")
    spans = spans.drop("_value").withColumn("_until", F.coalesce("_end", F.expr("TIMESTAMP_NTZ'9999-12-31 00:00:00'")))
    few, many = (common.where(which).select("_v") for which in (F.col("_spans") <= whole, F.col("_spans") > whole))
    periods = _periods_of_whole_values(spans.join(few, "_v", "left_semi"))
    if not many.isEmpty():
        periods = periods.unionByName(_periods_by_hour(saved(spans.join(many, "_v", "left_semi"), "spans")))
    return periods.join(common, "_v").select(F.col("_value").alias(value), F.col("_from").alias("shared_from"), "shared_to", "ids", "most_at_once")


def _opened() -> Column:
    return F.when((F.col("_n") >= 2) & (F.col("_n_before") < 2), F.col("_at"))


def _newcomer() -> Column:
    """Whether an arrival's holder has not been in the period before."""
    return (F.col("_at") > F.col("_from")) & (F.col("_left_before").isNull() | (F.col("_left_before") <= F.col("_from")))


def _periods_of_whole_values(spans: DataFrame) -> DataFrame:
    """(_v, _from, shared_to, ids, most_at_once) of values with few spans each, which are moved only once."""
    arrivals = running(spans.repartition("_v"), ["_v", "_holder"], "_at", "_left_before", F.col("_until"), inclusive=False, whole=True)
    # Like spans cut by the hour, those without a holder count as present but never as newcomers.
    left = F.when(F.col("_holder").isNull(), F.col("_until")).otherwise(F.col("_left_before")).alias("_left_before")
    steps = (arrivals.select("_v", left, F.stack(F.lit(2), F.col("_at"), F.lit(1), F.col("_end"), F.lit(-1)).alias("_at", "_step"))
                     .where("_step = 1 OR _at IS NOT NULL"))
    counted = (running(steps, ["_v"], "_at", "_n", F.col("_step"), how="sum", whole=True)
               .withColumn("_n_before", F.col("_n") - F.sum("_step").over(Window.partitionBy("_v", "_at"))).where("_n >= 2 OR _n_before >= 2"))
    periods = running(counted, ["_v"], "_at", "_from", _opened(), whole=True)
    new = F.count(F.when((F.col("_step") == 1) & (F.col("_n") >= 2) & _newcomer(), 1))
    return periods.groupBy("_v", "_from").agg(
        F.max(F.when(F.col("_n") < 2, F.col("_at"))).alias("shared_to"), F.max("_n").alias("most_at_once"),
        (F.max(F.when(F.col("_at") == F.col("_from"), F.col("_n"))) + new).alias("ids"))


def _periods_by_hour(spans: DataFrame) -> DataFrame:
    """The same as :func:`_periods_of_whole_values`, for values with any number of spans."""
    stays = (spans.select("_v", "_holder", "_at", "_until", _hour_of("_at").alias("_hour"))
                  .repartition("_v", "_holder", "_hour")
                  .groupBy("_v", "_holder", "_hour", "_at").agg(F.max("_until").alias("_until")))
    arrivals = running(stays, ["_v", "_holder"], "_at", "_left_before", F.col("_until"), inclusive=False).select("_v", "_at", "_left_before")
    steps = (spans.select("_v", "_at", F.lit(1).alias("_step"))
                  .unionByName(spans.where("_end IS NOT NULL").select("_v", F.col("_end").alias("_at"), F.lit(-1).alias("_step")))
                  .withColumn("_hour", _hour_of("_at")).repartition("_v", "_hour")
                  .groupBy("_v", "_hour", "_at").agg(F.sum("_step").alias("_step")))
    counted = saved(running(steps, ["_v"], "_at", "_n", F.col("_step"), how="sum").drop("_hour")
                    .select("_v", "_at", "_n", (F.col("_n") - F.col("_step")).alias("_n_before")).where("_n >= 2 OR _n_before >= 2"), "counted")
    periods = running(counted, ["_v"], "_at", "_from", _opened())
    joined = periods.where("_n >= 2").select("_v", "_at", "_from").join(arrivals, ["_v", "_at"]).where(_newcomer())
    newcomers = joined.groupBy("_v", "_from").agg(F.count(F.lit(1)).alias("_new"))
    return (periods.groupBy("_v", "_from")
                   .agg(F.max(F.when(F.col("_n") < 2, F.col("_at"))).alias("shared_to"), F.max("_n").alias("most_at_once"),
                        F.max(F.when(F.col("_at") == F.col("_from"), F.col("_n"))).alias("_at_first"))
                   .join(newcomers, ["_v", "_from"], "left")
                   .select("_v", "_from", "shared_to", "most_at_once", (F.col("_at_first") + F.coalesce("_new", F.lit(0))).alias("ids")))
