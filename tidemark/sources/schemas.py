"""Declared schemas of the ingestion sources and rating tables. Every column is nullable."""

from pyspark.sql.types import (
    DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)


def _schema(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# One landed record: the payload of a landing-zone batch.
ID_VALUE = _schema(("id", LongType()), ("value", StringType()))

# Versioned source: several versions per id, cursor updated_at, arrival inserted_at.
CHANGE_LOG = _schema(("id", LongType()), ("value", StringType()),
                     ("updated_at", TimestampNTZType()), ("inserted_at", TimestampNTZType()))

# Append-only source whose cursor is an increasing id.
APPEND_SOURCE = _schema(("id", LongType()), ("value", StringType()), ("amount", DoubleType()),
                        ("inserted_at", TimestampNTZType()), ("modified_at", TimestampNTZType()))

# The landing zone's records with the file they sit in.
LANDING_ROWS = _schema(("batch", StringType()), ("file_time_ms", LongType()),
                       ("arrival_ms", LongType()), ("id", LongType()), ("value", StringType()))

PEOPLE = _schema(("name", StringType()), ("age", IntegerType()), ("city", StringType()))

PLAYERS = _schema(
    ("player_id", LongType()), ("short_name", StringType()), ("long_name", StringType()),
    ("overall", IntegerType()), ("potential", IntegerType()), ("age", IntegerType()),
    ("club_team_id", LongType()), ("club_position", StringType()),
    ("nationality", StringType()), ("edition", IntegerType()), ("update_no", IntegerType()),
    ("update_date", DateType()), ("value_eur", LongType()), ("player_traits", StringType()))

TEAMS = _schema(
    ("team_id", LongType()), ("team_name", StringType()), ("league_name", StringType()),
    ("overall", IntegerType()), ("attack", IntegerType()), ("midfield", IntegerType()),
    ("defence", IntegerType()), ("coach_id", LongType()), ("edition", IntegerType()),
    ("update_date", DateType()))

COACHES = _schema(
    ("coach_id", LongType()), ("short_name", StringType()), ("long_name", StringType()),
    ("nationality", StringType()), ("date_of_birth", DateType()))

RATING_TABLES = {"players": PLAYERS, "teams": TEAMS, "coaches": COACHES}

TABLES = {"change_log": CHANGE_LOG, "append_source": APPEND_SOURCE,
          "landing_rows": LANDING_ROWS, "people": PEOPLE, **RATING_TABLES}
