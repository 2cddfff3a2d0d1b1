"""Declared schemas of the raw input tables.

Reading under a declared schema keeps the types stable whatever the files
say, and lets ingest reject files whose own schema differs.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


HOUSEHOLDS = _schema(
    ("household_id", LongType()),
    ("home_location_id", StringType()),
    ("joined_on", DateType()),
    ("time_zone", StringType()),
)

PREPARATIONS = _schema(
    ("id", LongType()),
    ("household_id", LongType()),
    ("prepared_at", TimestampNTZType()),
    ("synced_at", TimestampNTZType()),
    ("cylinder_id", LongType()),
    ("flavor_id", LongType()),
    ("ml", DoubleType()),
    ("bottles_prepared", DoubleType()),
    ("shots_light", IntegerType()),
    ("shots_medium", IntegerType()),
    ("shots_strong", IntegerType()),
    ("note", StringType()),
)

LEGACY_CONSUMPTION = _schema(
    ("id", LongType()),
    ("household_id", LongType()),
    ("event_date", StringType()),
    ("cylinder_id", LongType()),
    ("flavor_id", LongType()),
    ("ml", DoubleType()),
    ("bottles_prepared", StringType()),
    ("intensity", StringType()),
)

CYLINDERS = _schema(
    ("id", LongType()),
    ("household_id", LongType()),
    ("label", StringType()),
    ("price", DoubleType()),
    ("purchased_on", DateType()),
    ("opened_on", DateType()),
    ("closed_on", DateType()),
)

FLAVORS = _schema(
    ("id", LongType()),
    ("household_id", LongType()),
    ("flavor_name", StringType()),
    ("brand", StringType()),
    ("cost", DoubleType()),
    ("ml", DoubleType()),
    ("purchase_date", StringType()),
    ("always_available", BooleanType()),
)

MARKET_BENCHMARKS = _schema(
    ("id", LongType()),
    ("segment", StringType()),
    ("brand", StringType()),
    ("year", IntegerType()),
    ("price", DoubleType()),
)

EQUIPMENT = _schema(
    ("id", LongType()),
    ("household_id", LongType()),
    ("model", StringType()),
    ("price", DoubleType()),
    ("resale", DoubleType()),
    ("cylinder_resale", DoubleType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
)

GAME_SESSIONS = _schema(
    ("id", StringType()),
    ("played_at", TimestampNTZType()),
    ("location_id", StringType()),
    ("game_id", StringType()),
    ("players", IntegerType()),
)

GAMES = _schema(
    ("id", StringType()),
    ("name", StringType()),
)

SCHEMAS: dict[str, StructType] = {
    "households": HOUSEHOLDS,
    "preparations": PREPARATIONS,
    "legacy_consumption": LEGACY_CONSUMPTION,
    "cylinders": CYLINDERS,
    "flavors": FLAVORS,
    "market_benchmarks": MARKET_BENCHMARKS,
    "equipment": EQUIPMENT,
    "game_sessions": GAME_SESSIONS,
    "games": GAMES,
}
