"""When and how households pour: gaps, sittings, hourly profile, shot mix,
active households and pour-size quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fizzledger.functions import epoch_micros, month_start
from fizzledger.operators.events import distinct_pours
from fizzledger.operators.sequences import previous_row, running_max, with_chunks
from fizzledger.sources.store import materialize

DEFAULT_SITTING_GAP_MINUTES = 30
_MICROS_PER_SECOND = 1_000_000


def _with_previous(real_time: DataFrame) -> DataFrame:
    # The chunked lag reads its input several times; the input is a deduplicated scan.
    pours = with_chunks(
        materialize(real_time),
        partition_cols=["household_id"],
        span=month_start(F.col("prepared_at")),
        moment=F.floor(epoch_micros(F.col("prepared_at")) / F.lit(60 * _MICROS_PER_SECOND)),
        output="_run",
    )
    return previous_row(
        pours,
        partition_cols=["household_id"],
        order_cols=["prepared_at", "id"],
        chunk=F.col("_run"),
        value_cols=["id", "prepared_at"],
    )


def pour_gaps(real_time: DataFrame) -> DataFrame:
    """Seconds since the household's previous real-time pour."""
    gap = (epoch_micros(F.col("prepared_at")) - epoch_micros(F.col("previous_prepared_at"))) / F.lit(
        float(_MICROS_PER_SECOND)
    )
    return _with_previous(real_time).select(
        "household_id", "id", "prepared_at", "previous_id", gap.alias("gap_seconds")
    )


def pour_sittings(real_time: DataFrame, gap_minutes: float = DEFAULT_SITTING_GAP_MINUTES) -> DataFrame:
    """Sittings: runs of pours with no silence longer than ``gap_minutes``."""
    limit = int(round(gap_minutes * 60 * _MICROS_PER_SECOND))
    gap = epoch_micros(F.col("prepared_at")) - epoch_micros(F.col("previous_prepared_at"))
    starts = _with_previous(real_time).withColumn(
        "_starts", F.col("previous_id").isNull() | (gap > F.lit(limit))
    )
    tagged = running_max(
        materialize(starts),
        partition_cols=["household_id"],
        order_cols=["prepared_at", "id"],
        chunk=F.col("_run"),
        value=F.when(F.col("_starts"), F.col("prepared_at")),
        output="started_at",
    )
    return tagged.groupBy("household_id", "started_at").agg(
        F.max("prepared_at").alias("ended_at"),
        F.count(F.lit(1)).cast("long").alias("pours"),
        F.sum(F.coalesce("bottles_prepared", F.lit(0.0))).alias("liters"),
    )


def weekday_hour_profile(real_time: DataFrame) -> DataFrame:
    """Pours and liters per weekday (1 = Monday) and hour of day."""
    return real_time.groupBy(
        "household_id",
        (F.weekday("prepared_at") + 1).cast("int").alias("weekday"),
        F.hour("prepared_at").cast("int").alias("hour"),
    ).agg(
        F.count(F.lit(1)).cast("long").alias("pours"),
        F.sum(F.coalesce("bottles_prepared", F.lit(0.0))).alias("liters"),
    )


def intensity_mix_monthly(preparations: DataFrame) -> DataFrame:
    pours = distinct_pours(
        preparations, "household_id", "prepared_at", "shots_light", "shots_medium", "shots_strong"
    )

    def shots(c: str):
        return F.sum(F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(0))).cast("long")

    return pours.groupBy("household_id", month_start(F.col("prepared_at")).alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("pours"),
        shots("shots_light").alias("light"),
        shots("shots_medium").alias("medium"),
        shots("shots_strong").alias("strong"),
    )


def active_households_monthly(real_time: DataFrame) -> DataFrame:
    """Exact distinct households per month, as a two-level aggregate."""
    per_household = real_time.groupBy(month_start(F.col("prepared_at")).alias("month"), "household_id").agg(
        F.count(F.lit(1)).alias("_pours")
    )
    return per_household.groupBy("month").agg(
        F.count(F.lit(1)).cast("long").alias("households"),
        F.sum("_pours").cast("long").alias("pours"),
    )


def active_households_approx(real_time: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct households per month; pours stay exact.

    The sketch is merged map-side, so the shuffle carries one small sketch per
    month and task instead of one row per household.
    """
    return real_time.groupBy(month_start(F.col("prepared_at")).alias("month")).agg(
        F.approx_count_distinct("household_id", rsd=relative_sd).cast("double").alias("households_estimate"),
        F.count(F.lit(1)).cast("long").alias("pours"),
    )


def pour_size_quantiles_approx(preparations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of liters per pour (rank error 1/accuracy)."""
    pours = distinct_pours(preparations, "household_id", "prepared_at", "bottles_prepared").where(
        F.col("bottles_prepared").isNotNull()
    )
    q = F.percentile_approx("bottles_prepared", [0.5, 0.9], accuracy)
    grouped = pours.groupBy("household_id", F.year("prepared_at").alias("year")).agg(
        F.count(F.lit(1)).cast("long").alias("pours"), q.alias("_q")
    )
    return grouped.select(
        "household_id", "year", "pours", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


# Reference SQL (DuckDB dialect), used by the tests.
_REAL_TIME = """(SELECT DISTINCT id, household_id, prepared_at, bottles_prepared FROM preparations
WHERE prepared_at <> CAST(CAST(prepared_at AS DATE) AS TIMESTAMP) + INTERVAL 12 HOUR)"""

POUR_GAPS_SQL = (
    "SELECT household_id, id, prepared_at, "
    "lag(id) OVER w AS previous_id, "
    "epoch_us(prepared_at - lag(prepared_at) OVER w) / 1e6 AS gap_seconds FROM " + _REAL_TIME
    + " WINDOW w AS (PARTITION BY household_id ORDER BY prepared_at, id)"
)

WEEKDAY_HOUR_PROFILE_SQL = (
    "SELECT household_id, CAST(isodow(prepared_at) AS INTEGER) AS weekday, CAST(hour(prepared_at) AS INTEGER) AS hour, "
    "CAST(count(*) AS BIGINT) AS pours, sum(coalesce(bottles_prepared, 0.0)) AS liters FROM " + _REAL_TIME
    + " GROUP BY ALL"
)

ACTIVE_HOUSEHOLDS_MONTHLY_SQL = (
    "SELECT CAST(date_trunc('month', prepared_at) AS DATE) AS month, "
    "CAST(count(DISTINCT household_id) AS BIGINT) AS households, CAST(count(*) AS BIGINT) AS pours FROM "
    + _REAL_TIME + " GROUP BY ALL"
)

INTENSITY_MIX_MONTHLY_SQL = """
SELECT household_id, CAST(date_trunc('month', prepared_at) AS DATE) AS month, CAST(count(*) AS BIGINT) AS pours,
       CAST(sum(greatest(coalesce(shots_light, 0), 0)) AS BIGINT) AS light,
       CAST(sum(greatest(coalesce(shots_medium, 0), 0)) AS BIGINT) AS medium,
       CAST(sum(greatest(coalesce(shots_strong, 0), 0)) AS BIGINT) AS strong
FROM (SELECT DISTINCT id, household_id, prepared_at, shots_light, shots_medium, shots_strong FROM preparations)
GROUP BY ALL
"""

POUR_SITTINGS_SQL = (
    "WITH g AS (SELECT *, lag(prepared_at) OVER (PARTITION BY household_id ORDER BY prepared_at, id) AS prev "
    "FROM " + _REAL_TIME + "),\n"
    "s AS (SELECT *, sum(CASE WHEN prev IS NULL OR prepared_at - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END) "
    "OVER (PARTITION BY household_id ORDER BY prepared_at, id) AS sitting FROM g)\n"
    "SELECT household_id, min(prepared_at) AS started_at, max(prepared_at) AS ended_at, "
    "CAST(count(*) AS BIGINT) AS pours, sum(coalesce(bottles_prepared, 0.0)) AS liters "
    "FROM s GROUP BY household_id, sitting"
)
