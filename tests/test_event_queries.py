"""Cleaning, costing and audit queries over the hand-worked household of tests/fixtures.py."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fizzledger import jobs
from fizzledger.operators import events, forecasting
from fizzledger.sources import ingest, store
from fizzledger.sources.schemas import SCHEMAS
from fizzledger.sources.tables import SchemaMismatch
from tests.fixtures import ROWS, write_tables

D, T = dt.date, dt.datetime


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("events")))


def rows(df, *cols):
    values = [tuple(round(r[c], 6) if isinstance(r[c], float) else r[c] for c in cols) for r in df.collect()]
    return sorted(values, key=lambda row: [(v is None, v) for v in row])


def test_pours_without_a_known_cylinder_drop_out_of_both_logs(spark, folder):
    assert rows(jobs.legacy_events(spark, folder), "source_id") == [(1,), (2,), (3,), (4,), (6,), (7,)]
    assert rows(jobs.current_events(spark, folder), "source_id") == [(1,), (2,), (3,), (4,)]
    assert jobs.unify_events(spark, folder).count() == 10


def test_market_rows_are_normalized_but_not_merged(spark, folder):
    got = rows(jobs.clean_market(spark, folder), "segment", "year", "price")
    assert got == [("basic", 2025, 16.0), ("basic", 2026, 20.0), ("basic", 2026, 22.0), ("basic", 2026, 99.0),
                   ("premium", 2025, 30.0), ("premium", 2025, 34.0), ("premium", 2026, 36.0)]


def test_only_purchases_flagged_false_are_tracked(spark, folder):
    assert rows(jobs.tracked_purchases(spark, folder), "id") == [(1,), (3,)]


def test_syrup_and_total_cost_of_events(spark, folder):
    syrup = rows(jobs.event_additive_cost(spark, folder), "source", "source_id", "unit_price", "additive_cost")
    assert ("current", 1, 0.3, 12.0) in syrup and ("current", 3, 0.2, 5.0) in syrup and ("legacy", 1, 0.0, 0.0) in syrup
    total = rows(jobs.event_total_cost(spark, folder), "source", "source_id", "total_cost", "total_unit_cost")
    assert ("current", 1, 62.0, 12.4) in total and ("current", 3, 5.0, None) in total


def test_buying_a_flavor_again_reprices_its_earlier_pours(spark, folder):
    # Syrup 1 cost 0.2 per ml; the same flavor was bought again at 0.3 as syrup 3.
    plain = {r[:2]: r[2:] for r in rows(jobs.event_savings(spark, folder), "source", "source_id", "additive_cost", "savings")}
    again = {r[:2]: r[2:] for r in rows(jobs.repurchase_priced_ledger(spark, folder), "source", "source_id", "additive_cost", "savings")}
    assert plain["legacy", 2] == (10.0, 38.0) and again["legacy", 2] == (15.0, 33.0)
    assert again["current", 3] == (7.5, None)
    assert {k for k in plain if plain[k] != again[k]} == {("legacy", 2), ("current", 3)}


def test_price_history_names_the_purchase_before(spark, folder):
    got = rows(jobs.flavor_price_history(spark, folder), "id", "previous_id", "change")
    assert got == [(1, None, None), (3, 1, 0.1)]


def test_market_price_changes(spark, folder):
    changes = [r.asDict() for r in jobs.market_price_changes(spark, folder).collect()]
    assert sorted(c["year"] for c in changes)[-1] == 2026
    assert any(2.0 in c.values() for c in changes if c["year"] == 2026)


def test_event_ids_are_dense_and_follow_the_dates(spark, folder):
    key = ["source", "source_id"]
    ids = jobs.assign_event_ids(spark, folder).select(*key, "event_id")
    got = rows(ids.join(jobs.clean_events(spark, folder).select(*key, "event_date"), key), "event_id", "event_date")
    dates = [d for _, d in got if d is not None]
    assert [i for i, _ in got] == list(range(1, len(got) + 1)) and dates == sorted(dates)


def test_ingest_fails_if_one_file_lacks_a_column(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "tables"), {"preparations": ROWS["preparations"]})
    path = os.path.join(folder, "preparations.parquet")
    spark.read.parquet(path).drop("note").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="note"):
        ingest.preparations_ingest(spark, folder, str(tmp_path / "out"))
    assert not os.path.exists(tmp_path / "out")


def largest_task(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture()
def many_pours(spark):
    """4000 pours from 400 cylinders, every tenth sent twice."""
    sent = spark.range(4400).withColumn("id", F.col("id") % 4000)
    values = {"household_id": F.col("id") % 400 % 7, "prepared_at": F.lit("2026-05-01 10:00:00"), "cylinder_id": F.col("id") % 400}
    return sent.select(*[
        values.get(f.name, F.col("id") if f.name == "id" else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in SCHEMAS["preparations"]
    ])


def test_ledger_pours_are_shared_among_tasks_by_their_number(spark, monkeypatch, many_pours):
    monkeypatch.setattr(events, "TASK_ROWS", 100, raising=False)
    cylinders = spark.range(400).select("id", F.concat(F.lit("C"), "id").alias("label"))
    legacy = spark.createDataFrame([], SCHEMAS["legacy_consumption"])
    got = events.ledger_events(legacy, many_pours, cylinders)
    assert got.count() == 4000
    assert largest_task(got) < 400


def test_distinct_pours_are_shared_among_tasks_by_their_number(monkeypatch, many_pours):
    monkeypatch.setattr(events, "TASK_ROWS", 100, raising=False)
    got = events.distinct_pours(many_pours, "household_id")
    assert got.count() == 4000
    assert largest_task(got) < 400


def test_depletion_forecast_keeps_liters_per_day(spark, sf001, monkeypatch):
    kept = []
    materialize = store.materialize
    monkeypatch.setattr(store, "materialize", lambda df: kept.append(materialize(df)) or kept[-1])
    jobs.cylinder_depletion_forecast(spark, sf001)
    daily = next(df for df in kept if "event_date" in df.columns)
    assert daily.count() == daily.select("household_id", "event_date").distinct().count() > 0


def test_pours_are_not_sorted_to_meet_many_cylinders(spark, monkeypatch, many_pours):
    monkeypatch.setattr(events, "MANY_CYLINDERS", 100, raising=False)
    monkeypatch.setattr(events, "TASK_ROWS", 100)
    broadcast = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(broadcast)
    spark.conf.set(broadcast, "-1")
    try:
        cylinders = spark.range(400).select("id", F.concat(F.lit("C"), "id").alias("label"))
        legacy = spark.createDataFrame([], SCHEMAS["legacy_consumption"])
        got = events.ledger_events(legacy, many_pours, cylinders)
        assert got.count() == 4000
        plan = got._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(broadcast, before)
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_forecast_works_the_ledger_out_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def liters(month):
        read.add(1)
        return month

    pours = spark.range(24, numPartitions=2).withColumn("event_date", F.expr("add_months(DATE'2024-01-31', int(id))"))
    ledger = pours.select(F.lit(1).cast("long").alias("household_id"), "event_date", liters("id").alias("units"))
    got = forecasting.monthly_usage_forecast(ledger)
    assert [(r["month"], r["actual_units"]) for r in got.collect()] == [(D(2025, 12, 1), 23)]
    assert read.value == 24
