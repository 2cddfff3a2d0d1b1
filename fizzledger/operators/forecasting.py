"""Forecasts and usage profiles built from the ledger.

All series are per household and monthly or daily, so every window here is
bounded by the calendar span of one household, never by event volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fizzledger.functions import month_start

# Months of history a household needs before M, and the window they are counted in.
MIN_ACTIVE_MONTHS = 6
HISTORY_MONTHS = 12

# Candidate predictors of a month's liters from earlier months only.
_CANDIDATES = ["previous_month", "mean_3", "mean_6", "mean_12", "same_month_last_year", "blend_3_seasonal"]


def last_complete_month(ledger: DataFrame):
    """First day of the last calendar month fully covered by the ledger (a scalar)."""
    last = ledger.agg(F.max("event_date").alias("d")).select(
        F.when(F.col("d") == F.last_day("d"), F.trunc("d", "month"))
        .otherwise(F.add_months(F.trunc("d", "month"), -1))
        .alias("m")
    )
    return last.first()["m"]


def _monthly_liters(ledger: DataFrame) -> DataFrame:
    """Liters per household and month, with the last day of the month that has events."""
    return ledger.groupBy("household_id", month_start(F.col("event_date")).alias("month")).agg(
        F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"), F.max("event_date").alias("event_date")
    )


def _monthly_grid(monthly: DataFrame, through) -> DataFrame:
    first = monthly.groupBy("household_id").agg(F.min("month").alias("_first"))
    grid = first.where(F.col("_first") <= F.lit(through)).select(
        "household_id",
        F.explode(F.sequence("_first", F.lit(through), F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    return grid.join(monthly, ["household_id", "month"], "left").select(
        "household_id", "month", F.coalesce("units", F.lit(0).cast("long")).alias("units")
    )


def _candidates(series: DataFrame) -> DataFrame:
    w = Window.partitionBy("household_id").orderBy("month")

    def mean_of(k: int) -> Column:
        return F.avg("units").over(w.rowsBetween(-k, -1))

    lag12 = F.lag("units", 12).over(w)
    values = {
        "previous_month": F.lag("units", 1).over(w),
        "mean_3": mean_of(3),
        "mean_6": mean_of(6),
        "mean_12": mean_of(12),
        "same_month_last_year": lag12,
        "blend_3_seasonal": (mean_of(3) + F.coalesce(lag12, mean_of(3))) / 2,
    }
    return series.select(
        "household_id", "month", "units",
        F.array(*[F.coalesce(values[n].cast("double"), F.lit(0.0)) for n in _CANDIDATES]).alias("_cands"),
    )


def monthly_usage_forecast(ledger: DataFrame) -> DataFrame:
    """Forecast each active household's liters for the last complete month M.

    The predictor is chosen among simple candidates (previous month, recent
    means, same month last year, a blend) by its absolute error over the
    twelve months before M, each predicted from the months before it, summed
    over the active households.  Only months before M are used to choose and
    to predict.
    """
    from fizzledger.sources.store import materialize

    # Few rows, read several times: written once so that the ledger is worked out once.
    monthly = materialize(_monthly_liters(ledger))
    m = last_complete_month(monthly)
    if m is None:
        return ledger.sparkSession.createDataFrame(
            [], "household_id bigint, month date, predicted_units double, actual_units bigint"
        )
    series = materialize(_candidates(_monthly_grid(monthly, m)))
    start = F.add_months(F.lit(m), -HISTORY_MONTHS)
    history = series.where((F.col("month") >= start) & (F.col("month") < F.lit(m)))

    active = history.groupBy("household_id").agg(
        F.count(F.when(F.col("units") > 0, 1)).alias("_active")
    ).where(F.col("_active") >= MIN_ACTIVE_MONTHS)

    # One predictor for the whole fleet, the one with the least absolute error
    # summed over every household's backtest months; a per-household choice
    # from twelve noisy months overfits.
    pooled = (
        history.join(active, "household_id", "left_semi")
        .select("units", F.posexplode("_cands").alias("_idx", "_pred"))
        .groupBy("_idx")
        .agg(F.sum(F.abs(F.col("_pred") - F.col("units"))).alias("_err"))
    )
    best = pooled.agg(F.min_by("_idx", F.struct("_err", "_idx"))).first()[0]
    best = 0 if best is None else int(best)
    target = series.where(F.col("month") == F.lit(m)).join(active, "household_id", "inner")
    return target.select(
        "household_id",
        "month",
        F.greatest(F.col("_cands")[best], F.lit(0.0)).alias("predicted_units"),
        F.col("units").alias("actual_units"),
    )


def cylinder_depletion_forecast(spans: DataFrame, ledger: DataFrame, recent_days: int = 90) -> DataFrame:
    """When each household's cylinder in use will run empty.

    The cylinder in use is the household's most recently started one.  Its
    expected capacity is the median liters of the household's earlier
    (finished) cylinders, or of all finished cylinders of the fleet when the
    household has none.  The pace is the household's liters per day over its
    last ``recent_days`` days of events.  The forecast day is the last pour
    day plus the remaining liters at that pace.
    """
    from fizzledger.sources.store import materialize

    spans = materialize(spans)
    # Liters per day are all that the pace needs, and far fewer rows than the pours.
    daily = materialize(ledger.groupBy("household_id", "event_date").agg(F.sum("units").alias("units")))
    latest = spans.groupBy("household_id").agg(
        F.max_by(F.struct("cylinder_id", "container", "first_use", "last_use", "liters"),
                 F.struct("first_use", "cylinder_id")).alias("_cur")
    ).select("household_id", "_cur.*")
    finished = spans.join(latest.select("household_id", F.col("cylinder_id").alias("_cur_id")), "household_id").where(
        F.col("cylinder_id") != F.col("_cur_id")
    )
    capacity = finished.groupBy("household_id").agg(
        F.percentile_approx("liters", 0.5).alias("_capacity")
    )
    fleet = finished.agg(F.percentile_approx("liters", 0.5)).first()[0]

    last_day = daily.groupBy("household_id").agg(F.max("event_date").alias("_last"))
    recent = (
        daily.join(last_day, "household_id")
        .where(F.col("event_date") > F.date_sub("_last", recent_days))
        .groupBy("household_id")
        .agg(F.sum("units").alias("_recent_liters"))
    )
    rate = F.col("_recent_liters") / F.lit(float(recent_days))
    expected = F.coalesce(F.col("_capacity"), F.lit(fleet).cast("double"))
    remaining = F.greatest(expected - F.col("liters"), F.lit(0.0))
    days_left = F.try_divide(remaining, rate)
    return (
        latest.join(capacity, "household_id", "left")
        .join(recent, "household_id", "left")
        .select(
            "household_id", "cylinder_id", "container", "first_use", "last_use",
            F.col("liters").alias("liters_used"),
            expected.alias("expected_capacity"),
            rate.alias("liters_per_day"),
            remaining.alias("remaining_liters"),
            days_left.alias("days_left"),
            F.date_add("last_use", F.ceil(days_left).cast("int")).alias("predicted_empty_on"),
        )
    )


# Time-of-day bands of a pour, by hour: night 0-5, morning 6-11, afternoon 12-17, evening 18-23.
_DAY_PARTS = ["night", "morning", "afternoon", "evening"]
_SEASONS = ["invierno", "primavera", "verano", "otono"]


def household_usage_features(ledger: DataFrame, real_time: DataFrame) -> DataFrame:
    from fizzledger.functions import season_of

    per_event = ledger.select(
        "household_id", "units", "additive_id", month_start(F.col("event_date")).alias("month"),
        season_of(F.col("event_date")).alias("season"),
    )
    volume = per_event.groupBy("household_id").agg(
        F.sum("units").alias("_units"),
        F.countDistinct("month").alias("_months"),
        F.count(F.lit(1)).alias("_events"),
        F.count(F.when(F.col("additive_id") != 0, 1)).alias("_flavored"),
        *[F.sum(F.when(F.col("season") == s, F.col("units")).otherwise(0)).alias(f"_s_{s}") for s in _SEASONS],
    )
    part = (F.hour("prepared_at") / 6).cast("int")
    times = real_time.groupBy("household_id").agg(
        F.count(F.lit(1)).alias("_pours"),
        *[F.count(F.when(part == i, 1)).alias(f"_t_{name}") for i, name in enumerate(_DAY_PARTS)],
    )
    units = F.col("_units").cast("double")
    features = volume.join(times, "household_id", "left").select(
        "household_id",
        F.log1p(F.try_divide(units, F.col("_months").cast("double"))).alias("log_liters_per_month"),
        F.try_divide(F.col("_flavored").cast("double"), F.col("_events").cast("double")).alias("flavored_share"),
        *[F.try_divide(F.col(f"_s_{s}").cast("double"), units).alias(f"share_{s}") for s in _SEASONS],
        *[
            F.try_divide(F.col(f"_t_{n}").cast("double"), F.col("_pours").cast("double")).alias(f"share_{n}")
            for n in _DAY_PARTS
        ],
    )
    return features.na.fill(0.0)


def household_usage_clusters(features: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """K-means usage profiles on standardized features (Lloyd iterations run on Spark ML)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    inputs = [c for c in features.columns if c != "household_id"]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed, maxIter=max_iter),
        ]
    )
    model = pipeline.fit(features)
    return model.transform(features).select("household_id", F.col("cluster").cast("int").alias("cluster"), *inputs)
