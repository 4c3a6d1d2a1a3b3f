"""Changes of a source that has no change time: successive full extracts set against each other.

Extracts are kept in one table, partitioned by their date. Comparing them
needs each key's own rows only, at most one for each extract.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.joins import sized


def changes_between_extracts(extracts: DataFrame, taken: DataFrame, columns: Sequence[str], key: str = "id",
                             date: str = "extract_date") -> DataFrame:
    """Inserts, updates and deletes that lead from each extract to the next, the first one from nothing.

    ``extracts`` has one row for each date and key; ``taken`` lists the dates of
    all extracts, so that one without rows deletes everything. A key that
    comes back after a gap is inserted again. Gives the date, the key, ``change``
    ('insert', 'update' or 'delete') and, for each of ``columns``, its old and new
    value, NULL on the side without the key. NULL equals NULL. NULL is a key like any other.
    """
    steps = taken.select(date).distinct()
    alone = Window.orderBy(date)  # one row for each extract
    steps = sized(steps.select(date, F.lag(date).over(alone).alias("_before"), F.lead(date).over(alone).alias("_after")))
    own = Window.partitionBy(key).orderBy(date)
    row = F.struct(*columns)
    held = (extracts.join(steps, date)
                    .select(key, date, "_before", "_after", row.alias("_row"), F.lag(date).over(own).alias("_last"),
                            F.lag(row).over(own).alias("_old"), F.lead(date).over(own).alias("_next")))
    nothing = F.lit(None).cast(held.schema["_row"].dataType)
    event = lambda when, change, old, new: F.struct(when.alias(date), F.lit(change).alias("change"), old.alias("_from"), new.alias("_to"))
    stayed = F.col("_last").eqNullSafe(F.col("_before")) & F.col("_before").isNotNull()
    came = F.when(~stayed, event(F.col(date), "insert", nothing, F.col("_row"))).when(
        ~F.col("_old").eqNullSafe(F.col("_row")), event(F.col(date), "update", F.col("_old"), F.col("_row")))
    went = F.when(F.col("_after").isNotNull() & ~F.col("_after").eqNullSafe(F.col("_next")),
                  event(F.col("_after"), "delete", F.col("_row"), nothing))
    found = held.select(key, F.explode(F.array_compact(F.array(came, went))).alias("_event"))
    return found.select(f"_event.{date}", key, "_event.change",
                        *[F.col(f"_event.{side}.{c}").alias(f"{name}_{c}") for c in columns for side, name in (("_from", "old"), ("_to", "new"))])
