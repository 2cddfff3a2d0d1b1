"""Streaming jobs over files that arrive one by one, with a stop and restart.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fizzledger import jobs
from fizzledger.sources.schemas import SCHEMAS
from fizzledger.sources.store import VersionedTable
from fizzledger.streaming.daily_units import STATE_SCHEMA, read_daily_units, read_settled_days, run_daily_units_stream
from fizzledger.streaming.home_sessions import read_matches, run_home_session_stream
from fizzledger.streaming.preparations import read_preparations_target, run_preparations_stream
from tests.fixtures import ROWS, write_tables

T = dt.datetime

ARROW_PREPARATIONS = pa.schema(
    [
        ("id", pa.int64()), ("household_id", pa.int64()), ("prepared_at", pa.timestamp("us")),
        ("synced_at", pa.timestamp("us")), ("cylinder_id", pa.int64()), ("flavor_id", pa.int64()),
        ("ml", pa.float64()), ("bottles_prepared", pa.float64()), ("shots_light", pa.int32()),
        ("shots_medium", pa.int32()), ("shots_strong", pa.int32()), ("note", pa.string()),
    ]
)


def pour(i, when, liters=1.0, household=1):
    return (i, household, when, when, 1, None, None, liters, 0, 0, 0, None)


def write_arrival(folder: str, index: int, rows) -> None:
    """Write one arriving file; modification times follow arrival order."""
    os.makedirs(folder, exist_ok=True)
    cols = list(zip(*rows))
    table = pa.table({f.name: pa.array(c, f.type) for f, c in zip(ARROW_PREPARATIONS, cols)})
    path = os.path.join(folder, f"part-{index:03d}.parquet")
    pq.write_table(table, path)
    stamp = 1_700_000_000 + index * 60
    os.utime(path, (stamp, stamp))


FILES = [
    [pour(1, T(2026, 3, 1, 10)), pour(2, T(2026, 4, 20, 9), 2.0)],
    # 3 and 1 are more than 35 days before 4, which stands above them: both rows are late.
    [pour(4, T(2026, 4, 16, 8), 1.5), pour(3, T(2026, 3, 10, 8)), pour(1, T(2026, 3, 1, 10))],
    [pour(5, T(2026, 4, 21, 7), None), pour(2, T(2026, 4, 20, 9), 2.0), pour(6, T(2026, 4, 21, 8), 3.0)],
    # 3 is on time here and counts after all; 7 adds to a day that other files have settled.
    [pour(7, T(2026, 3, 1, 12), 4.0), pour(3, T(2026, 3, 10, 8))],
]
DAYS = [
    (1, dt.date(2026, 3, 1), 2, 5.0),
    (1, dt.date(2026, 3, 10), 1, 1.0),
    (1, dt.date(2026, 4, 16), 1, 1.5),
    (1, dt.date(2026, 4, 20), 1, 2.0),
    (1, dt.date(2026, 4, 21), 2, 3.0),
]


@pytest.mark.parametrize("order, at_once", [((0, 1, 2, 3), 1), ((3, 1, 0, 2), 2), ((1, 3, 2, 0), None)])
def test_daily_units_do_not_depend_on_order_batches_and_restarts(spark, scratch_dir, order, at_once):
    source, root, ckpt = (os.path.join(scratch_dir, x) for x in ("tables", "out", "ckpt"))
    prep = os.path.join(source, "preparations.parquet")
    for index, file in enumerate(order):
        write_arrival(prep, index, FILES[file])
        if index in (1, 3):
            run_daily_units_stream(spark, source, root, ckpt, max_files_per_trigger=at_once)
    assert sorted(tuple(r) for r in read_daily_units(spark, root).collect()) == DAYS


def test_a_settled_day_is_corrected_when_another_file_adds_to_it(spark, scratch_dir):
    source, root, ckpt = (os.path.join(scratch_dir, x) for x in ("tables", "out", "ckpt"))
    prep = os.path.join(source, "preparations.parquet")
    write_arrival(prep, 0, FILES[0])
    run_daily_units_stream(spark, source, root, ckpt)
    assert [tuple(r) for r in read_settled_days(spark, root).collect()] == [(1, dt.date(2026, 3, 1), 1, 1.0)]
    write_arrival(prep, 1, FILES[3])
    run_daily_units_stream(spark, source, root, ckpt)
    assert sorted(tuple(r) for r in read_settled_days(spark, root).collect()) == DAYS[:2]
    VersionedTable(spark, f"{root}/state").compact(STATE_SCHEMA)
    write_arrival(prep, 2, FILES[2])
    run_daily_units_stream(spark, source, root, ckpt)
    assert sorted(tuple(r) for r in read_daily_units(spark, root).collect()) == [*DAYS[:2], *DAYS[3:]]


def test_preparations_stream_ingest_deduplicates_across_restarts(spark, scratch_dir):
    source = os.path.join(scratch_dir, "tables")
    prep = os.path.join(source, "preparations.parquet")
    target = os.path.join(scratch_dir, "target")
    ckpt = os.path.join(scratch_dir, "ckpt")
    write_arrival(prep, 0, FILES[0])
    run_preparations_stream(spark, source, target, ckpt, max_files_per_trigger=1)
    write_arrival(prep, 1, FILES[1])
    write_arrival(prep, 2, FILES[2])
    run_preparations_stream(spark, source, target, ckpt, max_files_per_trigger=1)
    run_preparations_stream(spark, source, target, ckpt, max_files_per_trigger=1)
    ids = sorted(r.id for r in read_preparations_target(spark, target).collect())
    assert ids == [1, 2, 3, 4, 5, 6]


class Stopped(Exception):
    """Stands for a stop of the process between the target's commit and the stream's."""


def stop_after_commit(monkeypatch):
    append = VersionedTable.append_batch

    def append_and_stop(self, df, batch):
        append(self, df, batch)
        raise Stopped(batch)

    monkeypatch.setattr(VersionedTable, "append_batch", append_and_stop)


@pytest.mark.parametrize("run, read", [
    (run_preparations_stream, lambda spark, root: [r.id for r in read_preparations_target(spark, root).collect()]),
    (run_daily_units_stream, lambda spark, root: [r.pours for r in read_daily_units(spark, root).collect()]),
])
def test_a_stop_between_the_two_commits_loses_and_repeats_nothing(spark, scratch_dir, monkeypatch, run, read):
    source, target, ckpt = (os.path.join(scratch_dir, x) for x in ("tables", "target", "ckpt"))
    for i, rows in enumerate(FILES):
        write_arrival(os.path.join(source, "preparations.parquet"), i, rows)
    with monkeypatch.context() as patch:
        stop_after_commit(patch)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            run(spark, source, target, ckpt, max_files_per_trigger=1)
    run(spark, source, target, ckpt, max_files_per_trigger=1)
    whole = os.path.join(scratch_dir, "whole")
    run(spark, source, whole, whole + "-ckpt", max_files_per_trigger=1)
    assert sorted(read(spark, target)) == sorted(read(spark, whole))


def test_a_new_checkpoint_does_not_take_up_an_old_target(spark, scratch_dir):
    source, target = os.path.join(scratch_dir, "tables"), os.path.join(scratch_dir, "target")
    write_arrival(os.path.join(source, "preparations.parquet"), 0, FILES[0])
    run_preparations_stream(spark, source, target, os.path.join(scratch_dir, "first"))
    with pytest.raises(StreamingQueryException, match="another stream checkpoint"):
        run_preparations_stream(spark, source, target, os.path.join(scratch_dir, "second"))


def test_home_session_stream_matches_batch_without_late_pours(spark, scratch_dir):
    source = write_tables(spark, os.path.join(scratch_dir, "tables"))
    root = os.path.join(scratch_dir, "out")
    run_home_session_stream(spark, source, root, os.path.join(scratch_dir, "ckpt"))
    got = sorted((r.preparation_id, r.session_id) for r in read_matches(spark, root).collect())
    batch = sorted((r.preparation_id, r.session_id) for r in jobs.home_session_pours(spark, source).collect())
    # Pour 5 arrives after a pour of 2027-01-02 and is more than 35 days older: late.
    assert batch == [(2, "s2"), (5, "s2"), (5, "s3")]
    assert got == [(2, "s2")]


@pytest.mark.parametrize("order, at_once", [((0, 1, 2), 1), ((2, 1, 0), None)])
def test_session_matches_do_not_depend_on_the_order_of_files(spark, scratch_dir, order, at_once):
    files = [
        [pour(1, T(2026, 10, 31, 18)), pour(9, T(2026, 12, 30, 9))],
        # 2 is late here, below 8, and on time in the last file.
        [pour(8, T(2026, 12, 30, 8)), pour(2, T(2026, 10, 31, 19)), pour(1, T(2026, 10, 31, 18))],
        [pour(2, T(2026, 10, 31, 19)), pour(7, T(2026, 12, 30, 7)), pour(3, T(2026, 10, 31, 21))],
    ]
    tables = {name: rows for name, rows in ROWS.items() if name != "preparations"}
    source = write_tables(spark, os.path.join(scratch_dir, "tables"), tables)
    root, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    for index, file in enumerate(order):
        write_arrival(os.path.join(source, "preparations.parquet"), index, files[file])
        if index:
            run_home_session_stream(spark, source, root, ckpt, max_files_per_trigger=at_once)
    # Pour 3 stands below a pour of December in its only file.
    got = sorted((r.preparation_id, r.session_id) for r in read_matches(spark, root).collect())
    assert got == [(1, "s2"), (2, "s2")]


def test_fixture_schema_is_declared():
    assert [f.name for f in SCHEMAS["preparations"].fields] == [f.name for f in ARROW_PREPARATIONS]
    assert len(ROWS["preparations"]) == 6


def _late_flags(pdf, ts_col, days=35):
    """Brute force: a row is late when it is more than `days` before the max of earlier rows."""
    import pandas as pd

    running = pdf[ts_col].cummax().shift(1)
    return pdf[ts_col] < running - pd.Timedelta(days=days)


def test_daily_units_stream_matches_brute_force(spark, sf01, scratch_dir):
    from fizzledger.streaming.daily_units import daily_units_stream

    got = sorted(tuple(r) for r in daily_units_stream(spark, sf01, scratch_dir).collect())
    pdf = spark.read.parquet(f"{sf01}/preparations.parquet").select(
        "id", "household_id", "prepared_at", "bottles_prepared", "_metadata.row_index"
    ).toPandas().sort_values("row_index")
    pdf["late"] = _late_flags(pdf, "prepared_at")
    first = pdf.drop_duplicates("id", keep="first")
    counted = first[~first["late"]]
    want = (
        counted.assign(day=counted.prepared_at.dt.date, liters=counted.bottles_prepared.fillna(0.0))
        .groupby(["household_id", "day"])
        .agg(pours=("id", "size"), liters=("liters", "sum"))
        .reset_index()
    )
    want = sorted((int(r.household_id), r.day, int(r.pours), float(r.liters)) for r in want.itertuples())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:3] == w[:3] and abs(g[3] - w[3]) < 1e-9


def test_home_session_stream_matches_brute_force(spark, sf01, scratch_dir):
    from fizzledger.streaming.home_sessions import home_session_pours_stream

    got = {(r.preparation_id, r.session_id) for r in home_session_pours_stream(spark, sf01, scratch_dir).collect()}
    pours = spark.read.parquet(f"{sf01}/preparations.parquet").select("id", "prepared_at", "_metadata.row_index")
    pdf = pours.toPandas().sort_values("row_index")
    sessions = spark.read.parquet(f"{sf01}/game_sessions.parquet").select("id", "played_at", "_metadata.row_index")
    sdf = sessions.toPandas().sort_values("row_index")
    batch = jobs.home_session_pours(spark, sf01).select("preparation_id", "session_id").collect()
    # A pour (or session) whose first copy is on time counts; copies arrive later and are only later still.
    first_pours = pdf.drop_duplicates("id", keep="first")
    late_first = set(first_pours[_late_flags(pdf, "prepared_at").loc[first_pours.index]].id)
    first_sessions = sdf.drop_duplicates("id", keep="first")
    late_first_s = set(first_sessions[_late_flags(sdf, "played_at").loc[first_sessions.index]].id)
    want = {(r.preparation_id, r.session_id) for r in batch
            if r.preparation_id not in late_first and r.session_id not in late_first_s}
    assert got == want
