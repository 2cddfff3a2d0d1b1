"""Links between tables, merged flavor names, the migrated log and pours near game nights."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest

from fizzledger import jobs
from fizzledger.operators import proximity
from fizzledger.plans.flavor_names import flavor_master, merged_flavor_table
from fizzledger.plans.legacy_migration import legacy_migration, migration_table, numbered
from fizzledger.plans.link_check import link_audit, link_table
from fizzledger.sources import Sources
from fizzledger.sources.schemas import SCHEMAS
from fizzledger.sources.store import scoped_root
from tests.compare import rows_of
from tests.fixtures import ROWS, write_tables

D, T = dt.date, dt.datetime
HOUR = dt.timedelta(hours=1)


def tables_with(spark, tmp_path, **changed):
    return write_tables(spark, str(tmp_path / "tables"), {**ROWS, **changed})


def test_links_are_classed_and_foreign_rows_handed_over(spark, tmp_path, scratch_dir):
    source = tables_with(
        spark, tmp_path,
        cylinders=[*ROWS["cylinders"], (6, 2, "C1", 10.0, D(2026, 1, 1), None, None)],
        preparations=[*ROWS["preparations"], *[
            (9, 1, T(2026, 3, 1, 8), T(2026, 3, 1, 9), 6, 4, None, 1.0, 0, 0, 0, None)
        ] * 2],
        equipment=[],
    )
    found = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in link_audit(spark, source, scratch_dir).collect()}
    assert len(found) == 10
    # Pours 1 to 5 and 9: one names an unknown cylinder, one that of household 2.
    assert found["preparations", "cylinder_id"] == (6, 0, 1, 1, 4)
    assert found["preparations", "flavor_id"] == (6, 3, 0, 0, 3)
    # Household 2 is in no households row.
    assert found["cylinders", "household_id"] == (6, 0, 1, 0, 5)
    assert found["equipment", "household_id"] == (0, 0, 0, 0, 0)
    foreign = link_table(spark, scoped_root(spark, source, scratch_dir)).read(name="foreign_rows").collect()
    assert [tuple(r)[:6] for r in foreign] == [("preparations", "cylinder_id", 9, 1, 6, 2)]
    assert json.loads(foreign[0]["row"])["bottles_prepared"] == 1.0


def test_every_link_adds_up(spark, sf001, scratch_dir):
    assert link_audit(spark, sf001, scratch_dir).where("rows <> missing + unknown + foreign + good").isEmpty()


def test_spellings_of_a_flavor_are_one(spark, tmp_path, scratch_dir):
    names = [" LIMÓN", "limon", "Limón", None, None, "Agua  de  Jamaica ", "agua de jamaica"]
    source = tables_with(spark, tmp_path, flavors=[
        (i, i % 2 + 1, name, None, 10.0, 100.0, "1/1/26", i != 2 and i == 7) for i, name in enumerate(names, 1)
    ])
    rows = {r["flavor"]: r for r in flavor_master(spark, source, scratch_dir).collect()}
    assert set(rows) == {"limon", None, "agua de jamaica"}
    lemon = rows["limon"]
    assert (lemon["spellings"], lemon["purchases"], lemon["households"], lemon["spent"]) == (3, 3, 2, 30.0)
    assert (rows[None]["spellings"], rows[None]["purchases"]) == (0, 2)
    # An always available syrup costs nothing.
    assert rows["agua de jamaica"]["spent"] == 10.0
    # Syrups 1 to 3 are in legacy pours 2 and 4 and in current pours 1 and 3.
    assert (lemon["events"], lemon["units"], lemon["additive_qty"]) == (4, 22, 135.0)
    merged = merged_flavor_table(spark, scoped_root(spark, source, scratch_dir)).read()
    assert merged.where("flavor = 'limon'").count() == 3


def costs(spark, source):
    columns = [c for c in jobs.event_savings(spark, source).columns if c not in ("source", "source_id")]
    return rows_of(jobs.event_savings(spark, source), columns)


@pytest.mark.parametrize("tables", ["small", "sf001"])
def test_migration_keeps_costs_and_real_times(spark, tmp_path, scratch_dir, sf001, tables):
    source = sf001 if tables == "sf001" else tables_with(
        # A repeated row and an id used twice.
        spark, tmp_path, legacy_consumption=[*ROWS["legacy_consumption"], ROWS["legacy_consumption"][0],
                                             (1, 1, "2/2/26", 2, None, None, "x", None)],
    )
    migrated = legacy_migration(spark, source, scratch_dir)
    written = migration_table(spark, scoped_root(spark, source, scratch_dir))
    pours = written.read(name="preparations")
    before = Sources(spark, source)
    assert written.read(name="quarantine").count() + migrated.count() == before.legacy_consumption.count()
    assert migrated.select("id").distinct().count() == migrated.count()
    assert migrated.join(before.preparations, "id", "left_semi").isEmpty()
    assert migrated.where("synced_at is null or synced_at < prepared_at").isEmpty()

    after = str(tmp_path / "after")
    for name in SCHEMAS:
        rows = before.table(name)
        rows = pours if name == "preparations" else rows.limit(0) if name == "legacy_consumption" else rows
        rows.write.parquet(f"{after}/{name}.parquet")
    old, new = costs(spark, source), costs(spark, after)
    assert len(old) == len(new)
    for a, b in zip(old, new):
        assert list(a) == [pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in b]
    real = [jobs.real_time_pours(spark, s) for s in (source, after)]
    assert rows_of(real[0], real[0].columns) == rows_of(real[1], real[1].columns)


def test_numbers_do_not_depend_on_the_order_of_rows(spark):
    rows = spark.range(1000).selectExpr("id % 37 as a", "id as b")
    for shuffled in (rows.repartition(7), rows.orderBy("b").coalesce(1)):
        found = [(r["a"], r["b"], r["n"]) for r in numbered(shuffled, ["a", "b"], "n").collect()]
        assert sorted(found) == [(a, b, n) for n, (a, b) in enumerate(sorted((i % 37, i) for i in range(1000)))]


def plain_uplift(pours: list[dt.datetime], sessions: list[dt.datetime], window: dt.timedelta):
    """Near hours, near pours and expected pours, from merged windows cut at full hours."""
    first, last = min(pours), max(pours)
    windows: list[list[dt.datetime]] = []
    for start in sorted(sessions):
        if windows and start - window <= windows[-1][1]:
            windows[-1][1] = start + window
        else:
            windows.append([start - window, start + window])

    def by_clock_hour(spans):
        found = defaultdict(float)
        for a, b in spans:
            a, b = max(a, first), min(b, last)
            while a < b:
                cut = min(b, a.replace(minute=0, second=0, microsecond=0) + HOUR)
                found[a.hour] += (cut - a) / HOUR
                a = cut
        return found

    near, observed = by_clock_hour(windows), by_clock_hour([(first, last)])
    is_near = [any(a <= p <= b for a, b in windows) for p in pours]
    others = defaultdict(int)
    for pour, inside in zip(pours, is_near):
        others[pour.hour] += not inside
    rest = {h: observed[h] - near[h] for h in near}
    expected = None if any(r < 1e-9 for r in rest.values()) else sum(near[h] * others[h] / rest[h] for h in near)
    return sum(near.values()), sum(is_near), expected


@pytest.mark.parametrize("window_hours", [2, 0.75])
def test_uplift_matches_merged_windows(spark, sf001, window_hours):
    s = Sources(spark, sf001)
    pours, sessions = defaultdict(list), defaultdict(list)
    for r in jobs.real_time_pours(spark, sf001).collect():
        pours[r["household_id"]].append(r["prepared_at"])
    hosted = proximity.home_sessions(s.game_sessions, s.games).join(proximity.homes(s.households), "location_id")
    for r in hosted.collect():
        sessions[r["household_id"]].append(r["played_at"])
    window = dt.timedelta(hours=window_hours)
    wanted = {h: plain_uplift(pours[h], sessions[h], window) for h in pours if h in sessions}
    wanted = {h: w for h, w in wanted.items() if w[0] > 0}
    found = {r["household_id"]: r for r in jobs.game_night_uplift(spark, sf001, window_hours).collect()}
    assert wanted and set(found) == set(wanted)
    for household, (hours, near, expected) in wanted.items():
        row = found[household]
        assert (row["near_hours"], row["near_pours"]) == (pytest.approx(hours), near)
        assert row["expected_pours"] == (None if expected is None else pytest.approx(expected))
        assert row["uplift"] == (pytest.approx(near / expected) if expected else None)


def test_uplift_counts_the_pours_of_home_sessions(spark, sf001):
    matched = jobs.home_session_pours(spark, sf001).select("household_id", "preparation_id").distinct()
    distinct = {r["household_id"]: r["count"] for r in matched.groupBy("household_id").count().collect()}
    assert distinct
    for r in jobs.game_night_uplift(spark, sf001).collect():
        assert r["near_pours"] == distinct.get(r["household_id"], 0)


def test_uplift_of_touching_windows_and_of_time_without_comparison(spark):
    # Made-up pours: the second one lies exactly where two windows meet.
    pours = spark.createDataFrame(
        [(1, T(2026, 1, 1, 18)), (1, T(2026, 1, 1, 20)), (1, T(2026, 1, 1, 23))], "household_id long, prepared_at timestamp_ntz"
    )
    households = spark.createDataFrame([(1, "L")], "household_id long, home_location_id string")
    sessions = spark.createDataFrame(
        [("a", T(2026, 1, 1, 18), "L", "g"), ("b", T(2026, 1, 1, 22), "L", "g")],
        "session_id string, played_at timestamp_ntz, location_id string, game_id string",
    )
    found = proximity.game_night_uplift(pours, households, sessions).collect()
    assert [tuple(r) for r in found] == [(1, 5.0, 3, None, None)]
