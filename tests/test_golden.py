"""The hand-worked household of tests/fixtures.py through every report."""

from __future__ import annotations

import datetime as dt

import pytest

from fizzledger import jobs
from tests.fixtures import write_tables

D = dt.date


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def approx_rows(df, *cols):
    return [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows(df, *cols)]


def test_market_price_is_a_mean_of_pair_means(spark, folder):
    assert rows(jobs.market_price_by_year(spark, folder), "year", "market_price") == [(2025, 24.0), (2026, 26.0)]


def test_cylinder_cost_by_year(spark, folder):
    got = approx_rows(
        jobs.cylinder_cost_by_year(spark, folder),
        "container", "year", "year_units", "total_units", "allocated_cost", "unit_cost",
    )
    assert got == [
        ("C1", 2025, 4.0, 4.0, 0.0, 0.0),
        ("C2", 2025, 10.0, 30.0, 100.0, 10.0),
        ("C2", 2026, 20.0, 30.0, 200.0, 10.0),
        ("C3", 2026, 1.0, 1.0, 0.0, 0.0),
        ("C5", 2026, 3.0, 4.0, 90.0, 30.0),
        ("C5", 2027, 1.0, 4.0, 30.0, 30.0),
    ]


def test_ledger(spark, folder):
    got = approx_rows(
        jobs.event_savings(spark, folder),
        "source", "source_id", "event_date", "units", "base_cost", "additive_cost", "market_price", "savings",
    )
    assert got == [
        ("current", 1, D(2026, 7, 19), 5, 50.0, 12.0, 26.0, 68.0),
        ("current", 2, D(2026, 10, 31), 3, 90.0, 0.0, 26.0, -12.0),
        ("current", 3, D(2026, 11, 1), 0, 0.0, 5.0, 26.0, None),
        ("current", 4, D(2027, 1, 2), 1, 30.0, 0.0, None, None),
        ("legacy", 1, D(2025, 8, 17), 2, 0.0, 0.0, 24.0, 48.0),
        ("legacy", 2, D(2025, 8, 18), 2, 0.0, 10.0, 24.0, 38.0),
        ("legacy", 3, D(2025, 12, 31), 10, 100.0, 0.0, 24.0, 140.0),
        ("legacy", 4, D(2026, 1, 1), 15, 150.0, 0.0, 26.0, 240.0),
        ("legacy", 6, D(2026, 5, 1), 1, 0.0, 0.0, 26.0, 26.0),
    ]


def test_overall_summary(spark, folder):
    assert rows(jobs.overall_summary(spark, folder), "units", "savings") == [(39, 548.0)]


def test_yearly_breakdown(spark, folder):
    got = rows(jobs.yearly_breakdown(spark, folder), "year", "units", "savings", "market_price")
    assert got == [(2025, 14, 226.0, 24.0), (2026, 24, 322.0, 26.0), (2027, 1, 0.0, None)]


def test_flavor_breakdown(spark, folder):
    got = approx_rows(
        jobs.flavor_breakdown(spark, folder), "additive_id", "name", "units", "additive_qty", "additive_cost", "events"
    )
    assert got == [
        (0, "natural", 16, 0.0, 0.0, 4),
        (1, "cola", 2, 75.0, 15.0, 2),
        (2, "lemon", 15, 20.0, 0.0, 1),
        (3, "cola", 5, 40.0, 12.0, 1),
        (4, "tonic", 1, 30.0, 0.0, 1),
    ]


def test_calendar_breakdowns(spark, folder):
    assert rows(jobs.season_breakdown(spark, folder), "season", "units", "savings") == [
        ("invierno", 26, 380.0), ("otono", 3, -12.0), ("primavera", 1, 26.0), ("verano", 9, 154.0),
    ]
    assert rows(jobs.climate_breakdown(spark, folder), "climate", "units", "savings") == [
        ("lluvias", 13, 168.0), ("seca", 26, 380.0),
    ]
    assert rows(jobs.weekday_breakdown(spark, folder), "weekday", "units", "savings") == [
        ("domingo", 7, 116.0), ("jueves", 15, 240.0), ("lunes", 2, 38.0),
        ("miercoles", 10, 140.0), ("sabado", 4, -12.0), ("viernes", 1, 26.0),
    ]


def test_equipment_roi_and_payback(spark, folder):
    got = approx_rows(jobs.equipment_roi(spark, folder), "equipment_id", "investment", "savings", "roi", "roi_achieved")
    assert got == [(1, 444.0, 444.0, 0.0, True), (2, 500.0, 56.0, -444.0, False), (3, 80.0, 0.0, -80.0, False)]
    pay = rows(jobs.payback_dates(spark, folder), "equipment_id", "payback_date", "days_to_payback")
    assert pay == [(1, D(2026, 5, 1), 256), (2, None, None), (3, None, None)]


def test_home_session_pours(spark, folder):
    got = jobs.home_session_pours(spark, folder).collect()
    assert [(r.preparation_id, r.session_id, r.game_name) for r in got] == [
        (2, "s2", "Chess"), (5, "s2", "Chess"), (5, "s3", "Go"),
    ]
    missed = rows(jobs.sessions_without_pours(spark, folder), "session_id")
    assert missed == [("s1",)]


def test_quarantine_and_orphans(spark, folder):
    orphans = rows(jobs.orphan_pours(spark, folder), "source", "source_id", "reason")
    assert orphans == [("current", 5, "unknown cylinder"), ("legacy", 5, "no cylinder")]
    undated = jobs.clean_events(spark, folder).where("event_date IS NULL").collect()
    assert [(r.source, r.source_id) for r in undated] == [("legacy", 7)]


def test_latest_price_rules(spark, folder):
    assert rows(jobs.latest_unit_price(spark, folder), "additive_id", "unit_price") == [(1, 0.2), (3, 0.3)]
    assert rows(jobs.latest_price_by_name(spark, folder), "name", "unit_price") == [("cola", 0.3)]
    asof = rows(jobs.as_of_flavor_cost(spark, folder), "source", "source_id", "unit_price")
    # Event legacy 2 (2025-08-18) predates every cola purchase; current 3 (2026-11-01) sees the March one.
    assert asof == [("current", 1, 0.3), ("current", 3, 0.3), ("legacy", 2, None), ("legacy", 4, None),
                    ("legacy", 6, None)]


def test_model_payback_summary(spark, folder):
    got = rows(jobs.model_payback_summary(spark, folder), "model", "machines", "paid_back", "median_days_to_payback")
    assert got == [("current", 1, 0, None), ("previous", 1, 1, 256), ("spare", 1, 0, None)]


def test_yearly_cost_breakdown(spark, folder):
    got = approx_rows(
        jobs.yearly_cost_breakdown(spark, folder),
        "year", "units", "gas_cost", "syrup_cost", "market_value", "savings",
    )
    # 2026: liters 24 of which 23 priced at 26 (the zero-liter pour adds syrup only).
    assert got == [
        (2025, 14, 100.0, 10.0, 336.0, 226.0),
        (2026, 24, 290.0, 17.0, 624.0, 322.0),
        (2027, 1, 30.0, 0.0, 0.0, 0.0),
    ]
