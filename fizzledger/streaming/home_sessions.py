"""Pours near home board-game sessions, matched as both logs arrive.

Pours and sessions are read as two file streams unioned into one query, so
each micro-batch sees the new rows of both.  A row is late when it is more than
35 days older than the latest row before it in its file; a pour or session is
ignored while all its rows are late.  Every batch commits the newly accepted rows, then the matches that
involve at least one new row: new pours against all sessions so far, and
earlier pours against new sessions, so each pair is emitted exactly once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from fizzledger.functions import is_exact_noon
from fizzledger.operators import proximity
from fizzledger.sources.store import VersionedTable, scoped_root
from fizzledger.sources.tables import read_table
from fizzledger.streaming.common import (
    LAYOUT,
    DEFAULT_LATENESS_DAYS,
    PLACE_COLUMNS,
    batch_key,
    ntz_literal,
    flag_late,
    table_stream,
)

STATE_SCHEMA = StructType(
    [
        StructField("kind", StringType()),
        StructField("batch", StringType()),
        StructField("key", StringType()),
        StructField("household_id", LongType()),
        StructField("ts", TimestampNTZType()),
        StructField("bottles_prepared", DoubleType()),
        StructField("location_id", StringType()),
        StructField("game_id", StringType()),
    ]
)
MATCH_COLUMNS = [
    "household_id", "preparation_id", "prepared_at", "bottles_prepared", "session_id", "played_at", "game_name",
]
MATCH_SCHEMA = StructType(
    [
        StructField("household_id", LongType()),
        StructField("preparation_id", LongType()),
        StructField("prepared_at", TimestampNTZType()),
        StructField("bottles_prepared", DoubleType()),
        StructField("session_id", StringType()),
        StructField("played_at", TimestampNTZType()),
        StructField("game_name", StringType()),
    ]
)


def _union_stream(spark: SparkSession, source_dir: str, max_files: int | None) -> DataFrame:
    pours = table_stream(spark, source_dir, "preparations", max_files).select(
        F.lit("pour").alias("_kind"), F.col("id").cast("string").alias("key"), "household_id",
        F.col("prepared_at").alias("ts"), "bottles_prepared",
        F.lit(None).cast("string").alias("location_id"), F.lit(None).cast("string").alias("game_id"),
        *PLACE_COLUMNS,
    )
    sessions = table_stream(spark, source_dir, "game_sessions", max_files).select(
        F.lit("session").alias("_kind"), F.col("id").alias("key"), F.lit(None).cast("long").alias("household_id"),
        F.col("played_at").alias("ts"), F.lit(None).cast("double").alias("bottles_prepared"),
        "location_id", "game_id", *PLACE_COLUMNS,
    )
    return pours.unionByName(sessions)


def _state_delta(batch: DataFrame, prior: DataFrame, b: str, lateness_days: int) -> DataFrame:
    """Pours and sessions with an on-time row that were not accepted before.

    Rows of one id share its time, so only accepted ones no older than the
    batch's first time are looked up (Parquet statistics skip the rest).
    """
    parts = []
    for kind in ("pour", "session"):
        rows = batch.where(F.col("_kind") == kind).drop("_kind")
        first_ts = rows.agg(F.min("ts")).first()[0]
        known = prior.where((F.col("kind") == kind) & (F.col("ts") >= ntz_literal(first_ts))).select("key")
        accepted = flag_late(rows, "ts", lateness_days).where(~F.col("_late")).dropDuplicates(["key"])
        parts.append(accepted.join(known, "key", "left_anti").select(
            F.lit(kind).alias("kind"), F.lit(b).alias("batch"), "key", "household_id", "ts",
            "bottles_prepared", "location_id", "game_id",
        ))
    return parts[0].unionByName(parts[1])


def _new_matches(state: DataFrame, b: str, households: DataFrame, games: DataFrame, window_hours: float) -> DataFrame:
    """Pairs involving at least one row accepted in batch ``b``.

    A pair's two times are at most the window apart, so older state is read
    only from the new rows' earliest time minus the window.
    """
    slack = dt.timedelta(hours=window_hours)
    firsts = {
        r["kind"]: r["first"]
        for r in state.where(F.col("batch") == b)
        .groupBy("kind")
        .agg(F.min("ts").alias("first"))
        .collect()
    }

    def since(first):
        return ntz_literal(first - slack if first is not None else None)

    pours = state.where(F.col("kind") == "pour").select(
        "batch", F.col("key").cast("long").alias("id"), "household_id",
        F.col("ts").alias("prepared_at"), "bottles_prepared",
    ).where(~is_exact_noon(F.col("prepared_at")))
    sessions = state.where(F.col("kind") == "session").select(
        "batch", F.col("key").alias("id"), F.col("ts").alias("played_at"), "location_id", "game_id",
    )

    def named(df: DataFrame) -> DataFrame:
        return proximity.home_sessions(df.drop("batch"), games)

    new_p = pours.where(F.col("batch") == b)
    old_p = pours.where((F.col("batch") < b) & (F.col("prepared_at") >= since(firsts.get("session"))))
    new_s = sessions.where(F.col("batch") == b)
    upto_s = sessions.where((F.col("batch") <= b) & (F.col("played_at") >= since(firsts.get("pour"))))
    fresh = proximity.session_matches(new_p.drop("batch"), households, named(upto_s), window_hours).unionByName(
        proximity.session_matches(old_p.drop("batch"), households, named(new_s), window_hours)
    )
    return proximity.home_session_pours(fresh)


def run_home_session_stream(
    spark: SparkSession,
    source_dir: str,
    root: str,
    checkpoint_dir: str,
    lateness_days: int = DEFAULT_LATENESS_DAYS,
    max_files_per_trigger: int | None = None,
    window_hours: float = proximity.DEFAULT_WINDOW_HOURS,
) -> None:
    state = VersionedTable(spark, f"{root}/state")
    matches = VersionedTable(spark, f"{root}/matches")
    households = read_table(spark, source_dir, "households")
    games = read_table(spark, source_dir, "games")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        b = batch_key(spark, epoch_id, state, matches)
        if not state.has_batch(b):
            prior = state.read_merged(STATE_SCHEMA).where(F.col("batch") < b)
            state.append_batch(_state_delta(batch, prior, b, lateness_days), b)
        if not matches.has_batch(b):
            current = state.read_merged(STATE_SCHEMA).where(F.col("batch") <= b)
            matches.append_batch(_new_matches(current, b, households, games, window_hours), b)

    query = (
        _union_stream(spark, source_dir, max_files_per_trigger)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_matches(spark: SparkSession, root: str) -> DataFrame:
    return VersionedTable(spark, f"{root}/matches").read_merged(MATCH_SCHEMA).select(*MATCH_COLUMNS)


def home_session_pours_stream(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    root = f"{scoped_root(spark, source_dir, output_dir)}/stream/home_session_pours-{LAYOUT}"
    run_home_session_stream(spark, source_dir, root, f"{root}/_checkpoint")
    return read_matches(spark, root)
