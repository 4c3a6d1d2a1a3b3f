"""Column functions for cleaning free-text keys."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, Unicode-aware.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_blank(col: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def position_key(col: Column) -> Column:
    """A club position as a grouping key: trimmed and upper-cased; NULL stays NULL."""
    return F.upper(strip_blank(col))


def nfc(col: Column) -> Column:
    """Unicode NFC normal form, so composed and decomposed accents compare equal.

    Spark has no built-in Unicode normalisation; this vectorised (Arrow-batched)
    helper is applied to one short column. The function is defined inline so it
    travels to the executors by value.
    """
    def normalise(s: pd.Series) -> pd.Series:
        return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)
    return F.pandas_udf(normalise, "string")(col)


def city_key(col: Column) -> Column:
    """A city as a grouping key: NFC, trimmed, lower-cased; NULL when nothing is left."""
    cleaned = F.lower(strip_blank(nfc(col)))
    return F.when(cleaned == "", F.lit(None)).otherwise(cleaned)
