"""Audits, rankings and game-session reports on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from fizzledger import jobs
from fizzledger.operators import  proximity, reports
from fizzledger.sources.schemas import SCHEMAS
from tests.fixtures import write_tables

D, T = dt.date, dt.datetime


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("audits")))


def rows(df, *cols):
    return sorted(tuple(round(r[c], 6) if isinstance(r[c], float) else r[c] for c in cols) for r in df.collect())


def test_flavor_variety_counts_names_rather_than_ids(spark, folder):
    got = rows(jobs.flavor_variety(spark, folder), "household_id", "year", "flavors", "events")
    assert got == [(1, 2025, 1, 1), (1, 2026, 3, 4)]


def test_savings_ranking_breaks_ties_by_household(spark):
    summary = spark.createDataFrame([(4, 5.0), (2, 9.0), (3, 5.0), (1, -1.0)], "household_id long, savings double")
    top = reports.household_savings_top(summary, 3)
    assert rows(top, "rank", "household_id", "savings") == [(1, 2, 9.0), (2, 3, 5.0), (3, 4, 5.0)]


def test_late_syncs_count_each_pour_once(spark, folder):
    got = rows(jobs.late_sync_audit(spark, folder), "household_id", "pours", "late_pours", "late_share", "max_lag_hours")
    assert got == [(1, 5, 1, 0.2, 464.999722)]


def test_game_usage(spark, folder):
    got = rows(jobs.game_usage(spark, folder), "game_id", "game_name", "sessions", "pours", "liters")
    assert got == [("g1", "Chess", 1, 2, 10.0), ("g2", "Go", 1, 1, 7.0)]


def test_game_usage_and_missed_sessions_agree_with_all_pairs(spark):
    # Sessions of two games every 50 minutes with pours at, just inside and just outside the two hours.
    start = T(2026, 1, 1)
    played = [(f"s{i}", start + dt.timedelta(minutes=50 * i + 1500 * (i // 4)), "L0", f"g{i % 2}", 2) for i in range(24)]
    second = dt.timedelta(seconds=1)
    moments = [s[1] + sign * (dt.timedelta(hours=2) + off) for s in played[::3] for sign in (-1, 1) for off in (-second, 0 * second, second)]
    pours = spark.createDataFrame(
        [(i, 1, at, float(i % 3) or None) for i, at in enumerate(moments)],
        "id long, household_id long, prepared_at timestamp_ntz, bottles_prepared double",
    )
    households = spark.createDataFrame([(1, "L0", None, None), (2, "L1", None, None)], SCHEMAS["households"])
    games = spark.createDataFrame([("g0", "Chess"), ("g1", None)], SCHEMAS["games"])
    sessions = proximity.home_sessions(spark.createDataFrame(played, SCHEMAS["game_sessions"]), games)

    pairs = [(p, s) for p in pours.collect() for s in played if abs(p["prepared_at"] - s[1]) <= dt.timedelta(hours=2)]
    expected = []
    for game in ("g0", "g1"):
        near = {p["id"]: p["bottles_prepared"] or 0.0 for p, s in pairs if s[3] == game}
        expected.append((game, len({s[0] for _, s in pairs if s[3] == game}), len(near), sum(near.values())))
    usage = proximity.game_usage(pours, households, sessions)
    assert rows(usage, "game_id", "sessions", "pours", "liters") == expected
    missed = proximity.sessions_without_pours(pours, households, sessions)
    assert {r["session_id"] for r in missed.collect()} == {s[0] for s in played} - {s[0] for _, s in pairs}


@pytest.fixture()
def no_broadcast(spark):
    """Plans as they are for tables too large to send to every task."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    yield
    spark.conf.set(setting, before)


def joined_after_totals(df):
    """Whether the innermost join takes its left rows from an aggregate."""
    lines = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    last = max(i for i, line in enumerate(lines) if "Join " in line)
    return ":- Aggregate" in lines[last + 1]


def test_flavor_variety_counts_pours_before_they_meet_the_names(spark, no_broadcast):
    ledger = spark.range(100).selectExpr("1L AS household_id", "2026 AS year", "id % 3 AS additive_id")
    catalog = spark.createDataFrame([(0, "natural"), (1, "cola"), (2, "cola")], "additive_id long, name string")
    found = reports.flavor_variety(ledger, catalog)
    assert rows(found, "household_id", "year", "flavors", "events") == [(1, 2026, 1, 66)]
    assert joined_after_totals(found)
