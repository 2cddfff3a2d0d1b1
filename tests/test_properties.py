"""Laws the queries must keep on the sf0.01 tables and on small built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fizzledger import jobs
from fizzledger.operators import cylinders, events
from tests.fixtures import ROWS, write_tables


def test_allocation_sums_to_price(spark, sf01):
    alloc = jobs.cylinder_cost_by_year(spark, sf01)
    per = alloc.groupBy("household_id", "container").agg(
        F.sum("allocated_cost").alias("a"), F.first("price").alias("p"), F.first("total_units").alias("t")
    )
    bad = per.where((F.col("t") > 0) & (F.abs(F.col("a") - F.col("p")) > 1e-6)).count()
    assert bad == 0
    diff = alloc.where(F.col("total_units") > 0).where(
        F.abs(F.col("unit_cost") - F.col("price") / F.col("total_units")) > 1e-9
    )
    assert diff.count() == 0


def test_ledger_keeps_every_dated_event(spark, sf01):
    dated = jobs.clean_events(spark, sf01).where("event_date IS NOT NULL").count()
    assert jobs.event_savings(spark, sf01).count() == dated


def test_breakdowns_sum_to_totals(spark, sf01):
    total = jobs.overall_summary(spark, sf01).first()
    for frame in (
        jobs.household_summary(spark, sf01),
        jobs.yearly_breakdown(spark, sf01),
        jobs.season_breakdown(spark, sf01),
        jobs.weekday_breakdown(spark, sf01),
        jobs.climate_breakdown(spark, sf01),
    ):
        s = frame.agg(F.sum("units").alias("u"), F.sum("savings").alias("s")).first()
        assert s.u == total.units
        assert s.s == pytest.approx(total.savings, rel=1e-9)


def test_report_cube_levels_roll_up(spark, sf01):
    cube = jobs.report_cube(spark, sf01)
    by_level = cube.groupBy("level").agg(F.sum("units").alias("u")).orderBy("level").collect()
    assert len({r.u for r in by_level}) == 1
    yearly = jobs.yearly_breakdown(spark, sf01).select("household_id", "year", "units", "savings")
    level1 = cube.where("level = 1").select("household_id", "year", "units", "savings")
    assert level1.exceptAll(yearly).count() == 0 and yearly.exceptAll(level1).count() == 0


def test_event_ids_are_dense_and_partition_independent(spark, sf01):
    clean = jobs.clean_events(spark, sf01)
    a = events.assign_event_ids(clean, rows_per_bucket=64)
    b = events.assign_event_ids(clean.repartition(3), rows_per_bucket=1 << 20)
    stats = a.groupBy("household_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("event_id").alias("lo"), F.max("event_id").alias("hi"),
        F.countDistinct("event_id").alias("d"),
    )
    assert stats.where("lo <> 1 OR hi <> n OR d <> n").count() == 0
    key = ["household_id", "event_id", "source", "source_id"]
    assert a.select(*key).exceptAll(b.select(*key)).count() == 0


def test_duplicate_labels_fail(spark, tmp_path):
    rows = dict(ROWS)
    rows["cylinders"] = ROWS["cylinders"] + [(6, 1, "c2 ", 10.0, dt.date(2026, 1, 1), None, None)]
    folder = write_tables(spark, str(tmp_path), rows)
    with pytest.raises(PySparkException, match="C2"):
        jobs.cylinder_cost_by_year(spark, folder).collect()


def test_approximate_counts_are_close(spark, sf01):
    exact = jobs.active_households_monthly(spark, sf01)
    approx = jobs.active_households_approx(spark, sf01)
    joined = exact.join(approx, "month").collect()
    assert len(joined) == exact.count() == approx.count()
    for r in joined:
        assert r.pours == approx.where(F.col("month") == r.month).first().pours
        assert abs(r.households_estimate - r.households) <= max(1.0, 0.05 * r.households)


def test_quantiles_rank_tolerance(spark, sf01):
    q = jobs.pour_size_quantiles_approx(spark, sf01).collect()
    pours = (
        spark.read.parquet(f"{sf01}/preparations.parquet")
        .dropDuplicates(["id"]).where("bottles_prepared IS NOT NULL")
        .select("household_id", F.year("prepared_at").alias("year"), "bottles_prepared")
        .toPandas()
    )
    groups = {k: sorted(v) for k, v in pours.groupby(["household_id", "year"]).bottles_prepared}
    for r in q:
        values = groups[(r.household_id, r.year)]
        n = len(values)
        assert r.pours == n
        tol = max(1, 0.01 * n)
        for p, target in ((r.p50, 0.5 * n), (r.p90, 0.9 * n)):
            lo = sum(v < p for v in values) + 1
            hi = sum(v <= p for v in values)
            assert lo - tol <= target <= hi + tol


def test_sessions_partition_into_matched_and_unmatched(spark, sf01):
    matched = jobs.home_session_pours(spark, sf01).select("household_id", "session_id").distinct()
    missed = jobs.sessions_without_pours(spark, sf01).select("household_id", "session_id")
    assert matched.join(missed, ["household_id", "session_id"]).count() == 0
    both = matched.unionByName(missed).count()
    sessions = spark.read.parquet(f"{sf01}/game_sessions.parquet").dropDuplicates(["id"])
    homes = spark.read.parquet(f"{sf01}/households.parquet").where("home_location_id IS NOT NULL")
    games = spark.read.parquet(f"{sf01}/games.parquet").select(F.col("id").alias("game_id"))
    hosted = sessions.join(games, "game_id").join(homes, sessions.location_id == homes.home_location_id).count()
    assert both == hosted


def test_usage_spans_and_refills(spark, sf01):
    spans = jobs.cylinder_usage_spans(spark, sf01)
    assert spans.where("days_in_use < 1 OR first_use > last_use").count() == 0
    refills = jobs.refill_intervals(spark, sf01)
    firsts = refills.where("previous_cylinder_id IS NULL").groupBy("household_id").count()
    assert firsts.where("count <> 1").count() == 0
    assert refills.where("days_since_previous < 0").count() == 0


def test_pour_sittings_cover_all_pours(spark, sf01):
    sittings = jobs.pour_sittings(spark, sf01)
    total = sittings.agg(F.sum("pours")).first()[0]
    assert total == jobs.real_time_pours(spark, sf01).count()
    assert sittings.where("ended_at < started_at").count() == 0


def test_forecast_and_profiles_shape(spark, sf01):
    f = jobs.monthly_usage_forecast(spark, sf01)
    assert f.where("predicted_units < 0").count() == 0
    assert f.select("month").distinct().count() == 1
    d = jobs.cylinder_depletion_forecast(spark, sf01)
    assert d.count() == d.select("household_id").distinct().count()
    assert d.where("predicted_empty_on < last_use").count() == 0
    c = jobs.household_usage_clusters(spark, sf01)
    assert c.count() == c.select("household_id").distinct().count()


def test_unused_cylinders_have_no_costs(spark, sf01):
    unused = jobs.unused_cylinders(spark, sf01).select("cylinder_id")
    spans = jobs.cylinder_usage_spans(spark, sf01).select("cylinder_id")
    assert unused.join(spans, "cylinder_id").count() == 0


def test_cylinder_prices_fail_on_duplicate_label_rows(spark):
    df = spark.createDataFrame(
        [(1, 7, " c9", 1.0), (2, 7, "C9\t", 2.0), (3, 8, "C9", 3.0)], "id long, household_id long, label string, price double"
    )
    with pytest.raises(PySparkException, match="household 7"):
        cylinders.cylinder_prices(df).collect()


def test_households_are_independent(spark, sf01):
    """A household's ledger rows are the same whether it is costed alone or with the fleet."""
    from fizzledger.book import Book
    from fizzledger.sources import Sources

    sources = Sources(spark, sf01)
    some = sources.households.select("household_id").orderBy("household_id").limit(5)
    alone = Book(sources.restricted(some)).ledger
    full = jobs.event_savings(spark, sf01)
    together = full.join(some, "household_id", "left_semi").select(*full.columns)
    assert alone.count() > 0
    assert alone.exceptAll(together).count() == 0 and together.exceptAll(alone).count() == 0


def test_results_do_not_depend_on_shuffle_partitions(spark, sf01):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        three = jobs.event_savings(spark, sf01).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        seventeen = jobs.event_savings(spark, sf01).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)

    def key(r):
        return tuple("" if v is None else str(v) for v in r)

    a, b = sorted(three, key=key), sorted(seventeen, key=key)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            assert u == v or (isinstance(u, float) and abs(u - v) <= 1e-9 * max(1.0, abs(u)))


def test_depletion_forecast_beats_median_duration_on_held_out_dates(spark, sf01):
    """Forecast from data up to a cutoff; compare with the day each cylinder really ran out."""
    from fizzledger.book import Book
    from fizzledger.operators import cylinders, forecasting

    book = Book.open(spark, sf01)
    cut = F.lit("2026-06-30").cast("date")
    dated = book.dated_events
    full = cylinders.cylinder_usage_spans(dated, book.cylinder_prices)
    before = cylinders.cylinder_usage_spans(dated.where(F.col("event_date") <= cut), book.cylinder_prices)
    predicted = forecasting.cylinder_depletion_forecast(before, book.ledger.where(F.col("event_date") <= cut))
    truth = full.select("cylinder_id", F.col("last_use").alias("actual"), F.col("first_use").alias("started"))
    usual = before.groupBy("household_id").agg(F.percentile_approx("days_in_use", 0.5).alias("usual_days"))
    scored = (
        predicted.join(truth, "cylinder_id")
        .where(F.col("actual") > cut)
        .join(usual, "household_id", "left")
        .withColumn("baseline", F.date_add("started", F.col("usual_days") - 1))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(F.abs(F.datediff("predicted_empty_on", "actual"))).alias("model"),
            F.avg(F.abs(F.datediff("baseline", "actual"))).alias("baseline"),
        )
        .first()
    )
    assert scored.n >= 20
    assert scored.model < scored.baseline


def test_usage_clusters_are_stable_and_separate(spark, sf01):
    import numpy as np

    first = jobs.household_usage_clusters(spark, sf01).toPandas().sort_values("household_id")
    again = jobs.household_usage_clusters(spark, sf01).toPandas().sort_values("household_id")
    assert list(first.cluster) == list(again.cluster)
    features = first.drop(columns=["household_id", "cluster"]).to_numpy()
    z = (features - features.mean(axis=0)) / np.where(features.std(axis=0) > 0, features.std(axis=0), 1)
    total = ((z - z.mean(axis=0)) ** 2).sum()
    within = sum(((z[first.cluster == c] - z[first.cluster == c].mean(axis=0)) ** 2).sum() for c in set(first.cluster))
    assert first.cluster.nunique() > 1
    assert within < 0.8 * total
