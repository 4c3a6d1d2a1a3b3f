"""Zone-free conversions between wall-clock timestamps and instants.

Change times are ``TIMESTAMP_NTZ`` (no zone). Event-time watermarks need a
``TIMESTAMP``; reading the wall clock as UTC gives a monotonic, zone-free
mapping, so window boundaries do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def ntz_micros(col: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a wall-clock timestamp."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), col)


def ntz_to_instant(col: Column) -> Column:
    """The ``TIMESTAMP`` whose UTC wall clock equals ``col``."""
    return F.timestamp_micros(ntz_micros(col))


def instant_to_ntz(col: Column) -> Column:
    """The UTC wall clock of a ``TIMESTAMP``, as ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col), F.expr(_EPOCH))
