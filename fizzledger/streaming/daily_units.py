"""Daily liters and pour counts per household from the preparation stream.

A row is late when it was poured more than 35 days before the latest pour above
it in its file; a pour is left out while all its rows are late.  Each micro-batch
commits one state delta (ids seen, daily increments, stream progress) and then
writes the days that are settled: those that ended more than the allowed lateness
before the latest pour.  If another file adds to a settled day, the day is written
again, and its latest row counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from fizzledger.sources.store import VersionedTable, scoped_root
from fizzledger.streaming.common import (
    LAYOUT,
    ntz_literal,
    DEFAULT_LATENESS_DAYS,
    PLACE_COLUMNS,
    batch_key,
    flag_late,
    table_stream,
)

STATE_SCHEMA = StructType(
    [
        StructField("kind", StringType()),
        StructField("batch", StringType()),
        StructField("id", LongType()),
        StructField("household_id", LongType()),
        StructField("day", DateType()),
        StructField("pours", LongType()),
        StructField("liters", DoubleType()),
        StructField("ts", TimestampNTZType()),
    ]
)
DAILY_COLUMNS = ["household_id", "day", "pours", "liters"]
#: Before any pour.
EPOCH = dt.date(1900, 1, 1)
SETTLED_SCHEMA = StructType([f for f in STATE_SCHEMA.fields if f.name in ("batch", *DAILY_COLUMNS)])


def _progress(state: DataFrame):
    return state.where(F.col("kind") == "progress").agg(F.max("ts")).first()[0]


def _state_delta(batch: DataFrame, prior: DataFrame, b: str, lateness_days: int) -> DataFrame:
    rows = batch.select("id", "household_id", "prepared_at", "bottles_prepared", *PLACE_COLUMNS)
    first_ts, last_ts = rows.agg(F.min("prepared_at"), F.max("prepared_at")).first()
    # Copies of a pour share its time, so only counted ids from the batch's first
    # time on need be looked up (Parquet statistics skip the rest).
    counted_before = prior.where((F.col("kind") == "seen") & (F.col("ts") >= ntz_literal(first_ts))).select("id")
    on_time = flag_late(rows, "prepared_at", lateness_days).where(~F.col("_late"))
    firsts = on_time.dropDuplicates(["id"]).join(counted_before, "id", "left_anti")
    seen = firsts.select(
        F.lit("seen").alias("kind"), F.lit(b).alias("batch"), "id", "household_id",
        F.lit(None).cast("date").alias("day"), F.lit(None).cast("long").alias("pours"),
        F.lit(None).cast("double").alias("liters"), F.col("prepared_at").alias("ts"),
    )
    daily = (
        firsts.groupBy("household_id", F.col("prepared_at").cast("date").alias("day"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("pours"),
            F.sum(F.coalesce("bottles_prepared", F.lit(0.0))).alias("liters"),
        )
        .select(
            F.lit("daily").alias("kind"), F.lit(b).alias("batch"), F.lit(None).cast("long").alias("id"),
            "household_id", "day", "pours", "liters", F.lit(None).cast("timestamp_ntz").alias("ts"),
        )
    )
    progress = rows.sparkSession.range(1).select(
        F.lit("progress").alias("kind"), F.lit(b).alias("batch"), F.lit(None).cast("long").alias("id"),
        F.lit(None).cast("long").alias("household_id"), F.lit(None).cast("date").alias("day"),
        F.lit(None).cast("long").alias("pours"), F.lit(None).cast("double").alias("liters"),
        ntz_literal(last_ts).alias("ts"),
    )
    return seen.unionByName(daily).unionByName(progress)


def daily_totals(state: DataFrame) -> DataFrame:
    return (
        state.where(F.col("kind") == "daily")
        .groupBy("household_id", "day")
        .agg(F.sum("pours").cast("long").alias("pours"), F.sum("liters").alias("liters"))
    )


def _settled_through(state: DataFrame, lateness_days: int) -> dt.date:
    """Days before this one are settled."""
    latest = _progress(state)
    return EPOCH if latest is None else (latest - dt.timedelta(days=lateness_days)).date()


def _newly_settled(state: DataFrame, b: str, lateness_days: int) -> DataFrame:
    """Totals of the days that batch ``b`` settled, and of settled days that it added to."""
    before = _settled_through(state.where(F.col("batch") < b), lateness_days)
    through = _settled_through(state.where(F.col("batch") <= b), lateness_days)
    added = state.where((F.col("batch") == b) & (F.col("kind") == "daily") & (F.col("day") < F.lit(through)))
    first_added = added.agg(F.min("day")).first()[0] or before
    # Days before both cannot have changed.
    recent = state.where((F.col("batch") <= b) & (F.col("day") >= F.lit(min(before, first_added))) & (F.col("day") < F.lit(through)))
    keys = added.select("household_id", "day", F.lit(True).alias("_added")).distinct()
    changed = daily_totals(recent).join(keys, ["household_id", "day"], "left").where(
        F.col("_added") | (F.col("day") >= F.lit(before))
    )
    return changed.select(F.lit(b).alias("batch"), *DAILY_COLUMNS)


def run_daily_units_stream(
    spark: SparkSession,
    source_dir: str,
    root: str,
    checkpoint_dir: str,
    lateness_days: int = DEFAULT_LATENESS_DAYS,
    max_files_per_trigger: int | None = None,
) -> None:
    state = VersionedTable(spark, f"{root}/state")
    emitted = VersionedTable(spark, f"{root}/daily_units")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        b = batch_key(spark, epoch_id, state, emitted)
        if not state.has_batch(b):
            prior = state.read_merged(STATE_SCHEMA).where(F.col("batch") < b)
            state.append_batch(_state_delta(batch, prior, b, lateness_days), b)
        if not emitted.has_batch(b):
            emitted.append_batch(_newly_settled(state.read_merged(STATE_SCHEMA), b, lateness_days), b)

    stream = table_stream(spark, source_dir, "preparations", max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_settled_days(spark: SparkSession, root: str) -> DataFrame:
    """Settled days as corrected last."""
    written = VersionedTable(spark, f"{root}/daily_units").read_merged(SETTLED_SCHEMA)
    latest = F.max_by(F.struct("pours", "liters"), "batch").alias("latest")
    return written.groupBy("household_id", "day").agg(latest).select("household_id", "day", "latest.*")


def read_daily_units(spark: SparkSession, root: str, lateness_days: int = DEFAULT_LATENESS_DAYS) -> DataFrame:
    """Every day with a counted pour: the settled ones, and those that are still open."""
    state = VersionedTable(spark, f"{root}/state").read_merged(STATE_SCHEMA)
    still_open = daily_totals(state.where(F.col("day") >= F.lit(_settled_through(state, lateness_days))))
    return read_settled_days(spark, root).unionByName(still_open)


def daily_units_stream(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    root = f"{scoped_root(spark, source_dir, output_dir)}/stream/daily_units-{LAYOUT}"
    run_daily_units_stream(spark, source_dir, root, f"{root}/_checkpoint")
    return read_daily_units(spark, root)
