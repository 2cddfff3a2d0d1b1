"""Queries that account for raw rows, money and earlier reports, on made-up rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fizzledger import jobs
from fizzledger.book import Book
from fizzledger.operators import cylinders
from fizzledger.sources import Sources
from fizzledger.sources.schemas import SCHEMAS
from tests.fixtures import ROWS, write_tables

D, T = dt.date, dt.datetime


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("tables") / "small"))


def test_no_payment_is_lost(spark, sf001):
    totals = {r["household_id"]: r for r in jobs.household_cash_flow(spark, sf001).groupBy("household_id").agg(
        *[F.sum(c).alias(c) for c in ("machines", "recovered", "refills", "syrup")]
    ).collect()}
    s = Sources(spark, sf001)
    wanted = {
        "machines": s.equipment.groupBy("household_id").agg(F.sum("price")),
        "recovered": s.equipment.na.fill(0.0).groupBy("household_id").agg(F.sum(F.col("resale") + F.col("cylinder_resale"))),
        "refills": s.cylinders.groupBy("household_id").agg(F.sum("price")),
        "syrup": s.flavors.where("always_available = false").groupBy("household_id").agg(F.sum("cost")),
    }
    for name, sums in wanted.items():
        for household, amount in sums.collect():
            assert totals[household][name] == pytest.approx(amount or 0.0), (name, household)


def test_cash_flow_of_one_household(spark, small):
    got = {r["year"]: r for r in jobs.household_cash_flow(spark, small).collect()}
    # The untracked syrup (always available, or not known to be) costs nothing here.
    assert got[2025]["machines"] == 600 and got[2025]["refills"] == 300 and got[2025]["syrup"] == 100
    assert got[2026]["machines"] == 500 and got[2026]["recovered"] == 156 and got[2026]["syrup"] == 150
    assert got[2030]["machines"] == 80 and got[2027]["bottled_value"] == 0
    running = 0.0
    for year in sorted(got):
        row = got[year]
        running += row["bottled_value"] + row["recovered"] - row["machines"] - row["refills"] - row["syrup"]
        assert row["balance_to_date"] == pytest.approx(running)


def test_stages_of_cylinders_and_pours_outside_their_dates(spark):
    def table(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    filled = [
        (1, 1, "C1", 9.0, D(2025, 1, 1), D(2025, 1, 11), D(2025, 2, 10)),
        (2, 1, "C2", 9.0, D(2025, 1, 1), D(2025, 2, 10), None),
        (3, 1, "C3", 9.0, D(2025, 3, 1), D(2025, 2, 27), None),
        (4, 1, "C4", 9.0, D(2025, 3, 1), None, None),
        (5, 2, "C1", 9.0, D(2025, 1, 1), None, D(2025, 5, 1)),
    ]

    def pour(i, cylinder, day):
        when = day and T(day.year, day.month, day.day, 9)
        return (i, 1, when, when or T(2026, 1, 1), cylinder, None, None, 1.0, 0, 0, 0, None)

    pours = [
        pour(1, 1, D(2025, 1, 10)), pour(1, 1, D(2025, 1, 10)), pour(2, 1, D(2025, 1, 11)), pour(3, 1, D(2025, 2, 11)),
        pour(4, 3, D(2025, 9, 1)), pour(5, 4, D(2025, 3, 2)), pour(6, 5, D(2020, 1, 1)), pour(7, 5, D(2025, 5, 2)), pour(8, None, D(2025, 1, 1)),
    ]
    by_hand = [(1, 1, "10/2/25", 1, None, None, "1", "-"), (1, 1, "10/2/25", 1, None, None, "1", "-"), (2, 1, "31/2/25", 1, None, None, "1", "-")]
    found = cylinders.cylinder_lifecycle(table("cylinders", filled), spark.createDataFrame(
        pours, "id long, household_id long, prepared_at timestamp_ntz, synced_at timestamp_ntz, cylinder_id long, flavor_id long, "
        "ml double, bottles_prepared double, shots_light int, shots_medium int, shots_strong int, note string"
    ), table("legacy_consumption", by_hand))
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, 1, "closed", 10, 30, 5, 2), (2, 1, "unclosed", 40, None, 0, 0), (3, 1, "open", -2, None, 1, 0),
        (4, 1, "stocked", None, None, 1, 1), (5, 2, "closed", None, None, 2, 1),
    ]


class Earlier(Sources):
    """The tables without pours that arrived since some time."""

    def __init__(self, spark, source_dir, before):
        super().__init__(spark, source_dir)
        self.before = before

    def table(self, name):
        df = super().table(name)
        return df.where(F.col("synced_at") < F.lit(str(self.before)).cast("timestamp_ntz")) if name == "preparations" else df


def yearly(ledger, side):
    return ledger.groupBy("household_id", "year").agg(
        F.count(F.lit(1)).alias(f"events_{side}"), F.sum("units").alias(f"units_{side}"),
        F.sum("base_cost").alias(f"base_cost_{side}"), F.coalesce(F.sum("savings"), F.lit(0.0)).alias(f"savings_{side}"),
    )


@pytest.mark.parametrize("reported_at", [T(2026, 1, 1), T(2026, 11, 15, 8)])
def test_restatement_equals_two_ledgers(spark, sf001, reported_at):
    found = jobs.report_restatement(spark, sf001, reported_at)
    now = yearly(jobs.event_savings(spark, sf001), "now").where(F.col("year") < reported_at.year)
    then = yearly(Book(Earlier(spark, sf001, reported_at)).ledger, "then")
    wanted = {(r["household_id"], r["year"]): r for r in now.join(then, ["household_id", "year"], "left").na.fill(0).collect()}
    rows = found.collect()
    assert len(rows) == len(wanted) > 0
    for row in rows:
        other = wanted[row["household_id"], row["year"]]
        for column in found.columns:
            assert row[column] == pytest.approx(other[column], abs=1e-6), (column, row, other)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("bottles_prepared") and plan.count("synced_at") and sum("Relation" in line and "synced_at" in line for line in plan.splitlines()) == 1


def test_late_pours_restate_an_earlier_year(spark, scratch_dir):
    """A pour of December that arrives in February spreads the refill over more liters."""
    rows = dict(ROWS)
    rows["preparations"] = [
        (1, 1, T(2025, 12, 1, 9), T(2025, 12, 1, 9), 2, None, None, 5.0, 0, 0, 0, None),
        (2, 1, T(2025, 12, 2, 9), T(2026, 2, 1, 9), 2, None, None, 10.0, 0, 0, 0, None),
    ]
    rows["legacy_consumption"] = []
    folder = write_tables(spark, os.path.join(scratch_dir, "tables"), rows)
    (row,) = jobs.report_restatement(spark, folder).collect()
    assert (row["events_then"], row["events_now"], row["units_then"], row["units_now"]) == (1, 2, 5, 15)
    assert row["base_cost_then"] == row["base_cost_now"] == pytest.approx(300.0)
    assert row["savings_now"] - row["savings_then"] == pytest.approx(10 * 24.0)
