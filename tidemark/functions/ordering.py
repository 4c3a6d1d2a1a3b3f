"""Version orderings expressed as comparable structs.

Choosing "the newest row per key" with a window and ``row_number`` sends every
row of a key to one task, so one hot key can hold a third of the data in a
single sort. Encoding the ordering as a struct and taking ``max``/``min`` of it
per key turns the choice into an aggregate with a map-side partial step:
each task reduces its share of a hot key to one row before the shuffle.

Spark compares structs field by field and treats NULL as smaller than any
value, which is exactly "NULL lowest" for a descending choice. For ascending
choices with NULLs last each field is preceded by an ``isnull`` flag.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

# An ordering is a list of (column name, "desc" | "asc"); NULLs always rank last
# (for "desc" that means NULL is the lowest value).
Order = Sequence[tuple[str, str]]

# The change-log version order: newest change time, then latest arrival, then
# the largest payload in byte order.
CHANGE_ORDER: Order = (("updated_at", "desc"), ("inserted_at", "desc"), ("value", "desc"))


def _negatable(dtype) -> bool:
    return isinstance(dtype, (NumericType, DateType, TimestampType, TimestampNTZType))


def _negate(col: Column, dtype) -> Column:
    if isinstance(dtype, DateType):
        return -F.unix_date(col)
    if isinstance(dtype, TimestampNTZType):
        return -F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col)
    if isinstance(dtype, TimestampType):
        return -F.unix_micros(col)
    return -col


def order_key(df: DataFrame, order: Order) -> tuple[str, list[Column]]:
    """Struct fields whose ``max`` (mode "max") or ``min`` (mode "min") is the first row."""
    types = {f.name: f.dataType for f in df.schema.fields}
    asc_strings = [c for c, d in order if d == "asc" and not _negatable(types[c])]
    desc_strings = [c for c, d in order if d == "desc" and not _negatable(types[c])]
    if not asc_strings:
        fields = []
        for i, (c, d) in enumerate(order):
            expr = F.col(c) if d == "desc" else _negate(F.col(c), types[c])
            if d == "asc":
                # NULL last for ascending means NULL is the worst: flag non-NULLs first.
                fields.append(F.col(c).isNotNull().alias(f"_o{i}n"))
            fields.append(expr.alias(f"_o{i}"))
        return "max", fields
    if not desc_strings:
        fields = []
        for i, (c, d) in enumerate(order):
            fields.append(F.col(c).isNull().alias(f"_o{i}n"))
            expr = F.col(c) if d == "asc" else _negate(F.col(c), types[c])
            fields.append(expr.alias(f"_o{i}"))
        return "min", fields
    raise ValueError("an ordering may not mix ascending and descending string columns")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Order,
                  extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per key: the first row under ``order``, all columns copied.

    NULL keys form one group each, as in GROUP BY. Rows that tie on the whole
    ordering and differ elsewhere are resolved by the remaining columns, so the
    result does not depend on row order or partitioning. ``extra`` maps names to
    further aggregates over all rows of the key, computed in the same pass.
    """
    mode, fields = order_key(df, order)
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*fields, F.struct(*[F.col(c) for c in rest]).alias("_row"))
    agg = F.max(packed) if mode == "max" else F.min(packed)
    extra = extra or {}
    names = list(extra)
    return (df.groupBy(*keys).agg(agg.alias("_best"), *[c.alias(n) for n, c in extra.items()])
              .select(*keys, *[F.col(f"_best._row.{c}").alias(c) for c in rest], *names)
              .select(*df.columns, *names))


def sort_columns(order: Order) -> list[Column]:
    """Sort expressions for ``order`` (NULLs last), for windows and sorts."""
    return [F.col(c).desc_nulls_last() if d == "desc" else F.col(c).asc_nulls_last()
            for c, d in order]
