"""Pours made around board-game sessions held at the pouring household's home.

The interval join is an equi-join on (location, time bucket) plus an exact
residual test.  Buckets are twice the window wide, every pour falls in one
bucket and every session is copied to the at most two buckets its window
touches, so no pair is produced twice and no nested-loop join is planned.
A bucket holds one home's pours over a few hours, which bounds the work per
join key no matter how large a household is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fizzledger.functions import epoch_micros, is_exact_noon
from fizzledger.operators.events import distinct_pours

DEFAULT_WINDOW_HOURS = 2
_MICROS_PER_HOUR = 3_600_000_000
_MIN_BUCKET_MICROS = 1_000_000


def real_time_pours(preparations: DataFrame) -> DataFrame:
    """Distinct pours, without the exact-noon migration placeholders."""
    pours = distinct_pours(preparations, "household_id", "prepared_at", "bottles_prepared")
    return pours.where(~is_exact_noon(F.col("prepared_at"))).select(
        "id", "household_id", "prepared_at", "bottles_prepared"
    )


def _window_micros(window_hours: float) -> int:
    return int(round(window_hours * _MICROS_PER_HOUR))


def _bucket_width(window_micros: int) -> int:
    return max(2 * window_micros, _MIN_BUCKET_MICROS)


def _floor_div(value: Column, width: int) -> Column:
    return F.floor(value / F.lit(width)).cast("long")


def home_sessions(sessions: DataFrame, games: DataFrame) -> DataFrame:
    """Distinct sessions with a location and a known game, with the game's name."""
    named = games.select(F.col("id").alias("game_id"), F.col("name").alias("game_name"))
    return (
        sessions.select("id", "played_at", "location_id", "game_id")
        .dropDuplicates(["id"])
        .where(F.col("location_id").isNotNull())
        .join(named, "game_id", "inner")
        .select(F.col("id").alias("session_id"), "played_at", "location_id", "game_id", "game_name")
    )


def homes(households: DataFrame) -> DataFrame:
    return households.where(F.col("home_location_id").isNotNull()).select(
        "household_id", F.col("home_location_id").alias("location_id")
    )


def session_matches(
    pours: DataFrame,
    households: DataFrame,
    sessions: DataFrame,
    window_hours: float = DEFAULT_WINDOW_HOURS,
) -> DataFrame:
    """Pairs of (pour, home session) within ``window_hours``, both bounds inclusive.

    ``pours`` are real-time pours, ``sessions`` come from :func:`home_sessions`.
    """
    window = _window_micros(window_hours)
    width = _bucket_width(window)
    at_home = pours.join(homes(households), "household_id", "inner")
    pour_side = at_home.withColumn("_t", epoch_micros(F.col("prepared_at"))).withColumn(
        "_bucket", _floor_div(F.col("_t"), width)
    )
    session_side = (
        sessions.withColumn("_s", epoch_micros(F.col("played_at")))
        .withColumn(
            "_bucket",
            F.explode(
                F.sequence(
                    _floor_div(F.col("_s") - F.lit(window), width),
                    _floor_div(F.col("_s") + F.lit(window), width),
                )
            ),
        )
    )
    joined = pour_side.join(session_side, ["location_id", "_bucket"], "inner")
    return joined.where(F.abs(F.col("_t") - F.col("_s")) <= F.lit(window)).select(
        "household_id",
        F.col("id").alias("preparation_id"),
        "prepared_at",
        "bottles_prepared",
        "session_id",
        "played_at",
        "game_id",
        "game_name",
    )


def home_session_pours(matches: DataFrame) -> DataFrame:
    return matches.select(
        "household_id", "preparation_id", "prepared_at", "bottles_prepared",
        "session_id", "played_at", "game_name",
    )


def _hosted(sessions: DataFrame, households: DataFrame) -> DataFrame:
    return sessions.join(homes(households), "location_id", "inner").withColumn("_s", epoch_micros(F.col("played_at")))


def _sessions_with_pours(hosted: DataFrame, pours: DataFrame, window: int) -> DataFrame:
    """Household and session id of hosted sessions with a pour of the household within the window.

    A semi-join on household and time bucket, so no pair of pour and session is produced.
    """
    width = _bucket_width(window)
    touched = F.sequence(
        _floor_div(F.col("_s") - F.lit(window), width), _floor_div(F.col("_s") + F.lit(window), width)
    )
    time = epoch_micros(F.col("prepared_at"))
    times = pours.select(
        F.col("household_id").alias("_household"), time.alias("_t"), _floor_div(time, width).alias("_pour_bucket")
    )
    near = (
        (F.col("household_id") == F.col("_household"))
        & (F.col("_bucket") == F.col("_pour_bucket"))
        & (F.abs(F.col("_t") - F.col("_s")) <= F.lit(window))
    )
    bucketed = hosted.select("household_id", "session_id", "_s", F.explode(touched).alias("_bucket"))
    return bucketed.join(times, near, "left_semi").select("household_id", "session_id").distinct()


def sessions_without_pours(
    pours: DataFrame,
    households: DataFrame,
    sessions: DataFrame,
    window_hours: float = DEFAULT_WINDOW_HOURS,
) -> DataFrame:
    """Home sessions of a household with no real-time pour of it within the window."""
    hosted = _hosted(sessions, households)
    seen = _sessions_with_pours(hosted, pours, _window_micros(window_hours))
    return hosted.join(seen, ["household_id", "session_id"], "left_anti").select(
        "household_id", "session_id", "played_at", "game_name"
    )


def _covered_time(hosted: DataFrame, window: int, *keys: str) -> DataFrame:
    """The time near any session of a key, as an end (``_from``) and a start (``_until``) of time buckets.

    Buckets are as long as a session's window, so a window covers the end of one
    and the start of the next, and all windows of a key in a bucket come down to
    two times.
    """
    width = 2 * window
    opens, closes = F.col("_s") - F.lit(window), F.col("_s") + F.lit(window)
    nothing = F.lit(None).cast("long")
    halves = F.array(
        F.struct(_floor_div(opens, width).alias("_bucket"), opens.alias("_from"), nothing.alias("_until")),
        F.struct(_floor_div(closes, width).alias("_bucket"), nothing.alias("_from"), closes.alias("_until")),
    )
    return (
        hosted.select(*keys, F.explode(halves).alias("_half"))
        .groupBy(*keys, "_half._bucket")
        .agg(F.min("_half._from").alias("_from"), F.max("_half._until").alias("_until"))
    )


def _timed(pours: DataFrame, width: int) -> DataFrame:
    return pours.withColumn("_t", epoch_micros(F.col("prepared_at"))).withColumn("_bucket", _floor_div(F.col("_t"), width))


def game_usage(pours: DataFrame, households: DataFrame, sessions: DataFrame) -> DataFrame:
    """Sessions, distinct nearby pours and their liters per household and game.

    A game's sessions in a time bucket come down to two times, so a pour meets
    each game at most once.
    """
    window = _window_micros(DEFAULT_WINDOW_HOURS)
    hosted = _hosted(sessions, households)
    covered = _covered_time(hosted, window, "household_id", "game_id")
    timed = _timed(pours, 2 * window)
    near = (F.col("_t") >= F.col("_from")) | (F.col("_t") <= F.col("_until"))
    per_pour = timed.join(covered, ["household_id", "_bucket"], "inner").where(near)
    used = per_pour.groupBy("household_id", "game_id").agg(
        F.count(F.lit(1)).cast("long").alias("pours"),
        F.sum(F.coalesce("bottles_prepared", F.lit(0.0))).alias("liters"),
    )
    played = (
        hosted.join(_sessions_with_pours(hosted, pours, window), ["household_id", "session_id"], "left_semi")
        .groupBy("household_id", "game_id")
        .agg(
            F.first("game_name", ignorenulls=True).alias("game_name"),
            F.countDistinct("session_id").cast("long").alias("sessions"),
        )
    )
    return played.join(used, ["household_id", "game_id"], "inner").select(
        "household_id", "game_id", "game_name", "sessions", "pours", "liters"
    )


def _clock_hour(micros: Column) -> Column:
    return F.pmod(_floor_div(micros, _MICROS_PER_HOUR), F.lit(24)).cast("int")


def _time_in_clock_hour(until: Column, hour: Column) -> Column:
    """Microseconds of a clock hour of the day between the epoch and ``until``."""
    day = 24 * _MICROS_PER_HOUR
    begun = F.pmod(until, F.lit(day)) - hour * F.lit(_MICROS_PER_HOUR)
    return _floor_div(until, day) * F.lit(_MICROS_PER_HOUR) + F.least(
        F.greatest(begun, F.lit(0)), F.lit(_MICROS_PER_HOUR)
    )


def game_night_uplift(
    pours: DataFrame,
    households: DataFrame,
    sessions: DataFrame,
    window_hours: float = DEFAULT_WINDOW_HOURS,
) -> DataFrame:
    """Pours near home sessions against those to expect there from the household's other time.

    Only the time between a household's first and last pour counts.  Each clock
    hour of the day is compared with itself, since sessions are held in the
    evening, when more is poured anyway.  A household without any near time has
    no row.
    """
    from fizzledger.sources.store import materialize

    window = _window_micros(window_hours)
    if window <= 0:
        raise ValueError("window_hours must be above zero")
    width = 2 * window
    covered = _covered_time(_hosted(sessions, households), window, "household_id")
    near = F.coalesce(F.col("_t") >= F.col("_from"), F.lit(False)) | F.coalesce(F.col("_t") <= F.col("_until"), F.lit(False))
    # At most 24 rows per household; read for its first and last pour and for its other pours.
    by_hour = materialize(
        _timed(pours.select("household_id", "prepared_at"), width)
        .join(covered, ["household_id", "_bucket"], "left")
        .groupBy("household_id", _clock_hour(F.col("_t")).alias("_hour"))
        .agg(
            F.count(F.when(near, 1)).alias("near_pours"), F.count(F.when(~near, 1)).alias("_other_pours"),
            F.min("_t").alias("_first"), F.max("_t").alias("_last"),
        )
    )
    observed = by_hour.groupBy("household_id").agg(
        F.sum("near_pours").alias("near_pours"), F.min("_first").alias("_first"), F.max("_last").alias("_last")
    )

    # The covered parts of a bucket, cut to the observed time and then at full hours.
    begin, end = F.col("_bucket") * F.lit(width), (F.col("_bucket") + 1) * F.lit(width)
    whole = F.col("_until") >= F.col("_from")
    parts = F.when(whole, F.array(F.struct(begin.alias("a"), end.alias("b")))).otherwise(F.array(
        F.struct(begin.alias("a"), F.coalesce("_until", begin).alias("b")),
        F.struct(F.coalesce("_from", end).alias("a"), end.alias("b")),
    ))
    near_parts = (
        covered.select("household_id", F.explode(parts).alias("_part"))
        .join(observed, "household_id")
        .select(
            "household_id", F.greatest("_part.a", "_first").alias("_a"), F.least("_part.b", "_last").alias("_b")
        )
        .where("_a < _b")
    )
    hours = F.sequence(_floor_div(F.col("_a"), _MICROS_PER_HOUR), _floor_div(F.col("_b") - 1, _MICROS_PER_HOUR))
    hour_begin = F.col("_h") * F.lit(_MICROS_PER_HOUR)
    near_time = (
        near_parts.select("household_id", "_a", "_b", F.explode(hours).alias("_h"))
        .groupBy("household_id", F.pmod("_h", F.lit(24)).cast("int").alias("_hour"))
        .agg(F.sum(
            F.least(F.col("_b"), hour_begin + F.lit(_MICROS_PER_HOUR)) - F.greatest(F.col("_a"), hour_begin)
        ).alias("_near"))
    )

    in_hour = _time_in_clock_hour(F.col("_last"), F.col("_hour")) - _time_in_clock_hour(F.col("_first"), F.col("_hour"))
    compared = (
        near_time.join(by_hour.select("household_id", "_hour", "_other_pours"), ["household_id", "_hour"], "left")
        .join(observed, "household_id")
        .withColumn("_other", in_hour - F.col("_near"))
    )
    expected = F.col("_near") * F.coalesce("_other_pours", F.lit(0)) / F.when(F.col("_other") > 0, F.col("_other"))
    return (
        compared.groupBy("household_id", "near_pours")
        .agg(
            (F.sum("_near") / F.lit(float(_MICROS_PER_HOUR))).alias("near_hours"),
            F.when(F.min("_other") > 0, F.sum(expected)).alias("expected_pours"),
        )
        .select(
            "household_id", "near_hours", "near_pours", "expected_pours",
            F.try_divide("near_pours", "expected_pours").alias("uplift"),
        )
    )


# Reference SQL (DuckDB dialect), used by the tests.
REAL_TIME_POURS_SQL = """
SELECT DISTINCT id, household_id, prepared_at, bottles_prepared FROM preparations
WHERE prepared_at <> CAST(CAST(prepared_at AS DATE) AS TIMESTAMP) + INTERVAL 12 HOUR
"""

HOME_SESSION_POURS_SQL = (
    "WITH pours AS (" + REAL_TIME_POURS_SQL + "),\n"
    "sessions AS (SELECT DISTINCT id, played_at, location_id, game_id FROM game_sessions)\n"
    "SELECT p.household_id, p.id AS preparation_id, p.prepared_at, p.bottles_prepared, s.id AS session_id, "
    "s.played_at, g.name AS game_name FROM pours p JOIN households h ON h.household_id = p.household_id "
    "JOIN sessions s ON s.location_id = h.home_location_id "
    "AND p.prepared_at BETWEEN s.played_at - INTERVAL 2 HOUR AND s.played_at + INTERVAL 2 HOUR "
    "JOIN games g ON g.id = s.game_id ORDER BY p.prepared_at"
)
