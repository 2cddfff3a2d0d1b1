"""Written outputs: ledger build, full report, ingest quarantine and upserts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fizzledger import jobs
from fizzledger.book import Book
from fizzledger.plans.ledger_build import build, input_fingerprints, ledger_build, ledger_folders, ledger_table, read_ledger
from fizzledger.plans.ledger_refresh import ledger_refresh
from fizzledger.sources import ingest
from fizzledger.sources.store import VersionedTable, scoped_root
from fizzledger.sources.schemas import SCHEMAS
from fizzledger.sources.tables import SchemaMismatch, read_table
from tests.compare import assert_same_rows
from tests.fixtures import ROWS, write_tables


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ledger_build_writes_and_rebuilds_identically(spark, sf001, scratch_dir):
    first = ledger_build(spark, sf001, scratch_dir)
    second = ledger_build(spark, sf001, scratch_dir)
    assert same(first, jobs.event_savings(spark, sf001))
    assert same(first, second)
    table = ledger_table(spark, scoped_root(spark, sf001, scratch_dir))
    assert len([c for c in table.commits() if c["kind"] == "snapshot"]) == 2
    # One folder per household group and year on disk, all of the latest version.
    folders = ledger_folders(table)
    assert {f.version for f in folders} == {table.latest_version()}
    assert len(folders) == len({(f.household_group, f.year) for f in folders}) > 1


def test_uncommitted_version_is_invisible(spark, sf001, scratch_dir):
    root = scoped_root(spark, sf001, scratch_dir)
    ledger_build(spark, sf001, scratch_dir)
    table = ledger_table(spark, root)
    before = table.latest_version()
    # A write that never reaches its commit (a crash after the data) is ignored.
    table.write_version(spark.range(3).withColumn("year", F.lit(1)), partition_by=["year"])
    assert table.latest_version() == before
    assert read_ledger(spark, root).count() == jobs.event_savings(spark, sf001).count()


def test_ledger_refresh_equals_rebuild(spark, scratch_dir):
    before = dict(ROWS)
    before["preparations"] = ROWS["preparations"][:3]
    before["flavors"] = ROWS["flavors"][:2]
    old = write_tables(spark, os.path.join(scratch_dir, "before"), before)
    now = write_tables(spark, os.path.join(scratch_dir, "now"))
    root = os.path.join(scratch_dir, "ledger")
    build(Book.open(spark, old), root)
    refreshed = ledger_refresh(spark, now, root)
    assert same(refreshed, jobs.event_savings(spark, now))


def with_rows_added(spark, source: str, folder: str, table: str, row: dict) -> str:
    """The tables of ``source`` with a copy of one row of ``table`` added, changed by ``row``."""
    for name in SCHEMAS:
        df = read_table(spark, source, name)
        if name == table:
            df = df.unionByName(df.orderBy("id").limit(1).withColumns({c: F.expr(e) for c, e in row.items()}))
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_a_refresh_writes_only_what_changed(spark, sf001, scratch_dir):
    root = os.path.join(scratch_dir, "out")
    table = f"{root}/ledger"
    build(Book.open(spark, sf001), root)
    first = set(ledger_folders(VersionedTable(spark, table)))

    # A new pour of one household: the folders of its group are written again.
    poured = with_rows_added(spark, sf001, f"{scratch_dir}/poured", "preparations", {"id": "-1L", "bottles_prepared": "7D"})
    assert_same_rows(ledger_refresh(spark, poured, root), jobs.event_savings(spark, poured).toPandas())
    second = set(ledger_folders(VersionedTable(spark, table)))
    assert len({f.household_group for f in second - first}) == 1
    assert {f.household_group for f in first & second} == {f.household_group for f in first} - {
        f.household_group for f in second - first
    }

    # A new price of one year: only that year's folders are.
    priced = with_rows_added(spark, poured, f"{scratch_dir}/priced", "market_benchmarks", {"id": "-1L", "price": "99D"})
    assert_same_rows(ledger_refresh(spark, priced, root), jobs.event_savings(spark, priced).toPandas())
    third = set(ledger_folders(VersionedTable(spark, table)))
    assert len({f.year for f in third - second}) == 1

    # Nothing new: nothing is written.
    ledger_refresh(spark, priced, root)
    assert set(ledger_folders(VersionedTable(spark, table))) == third


def test_an_empty_ledger_can_be_written_and_refreshed(spark, scratch_dir):
    empty = {**ROWS, "preparations": [], "legacy_consumption": []}
    root = os.path.join(scratch_dir, "out")
    build(Book.open(spark, write_tables(spark, os.path.join(scratch_dir, "empty"), empty)), root)
    assert read_ledger(spark, root).isEmpty()
    now = write_tables(spark, os.path.join(scratch_dir, "now"))
    assert same(ledger_refresh(spark, now, root), jobs.event_savings(spark, now))


def test_preparations_ingest_quarantines_with_reason(spark, scratch_dir):
    rows = dict(ROWS)
    bad = list(ROWS["preparations"])
    # Made-up faulty rows: synced before prepared, and a negative volume.
    bad.append((10, 1, ROWS["preparations"][0][2], ROWS["preparations"][0][2].replace(hour=1), 2, None, None, 1.0, 0, 0, 0, None))
    bad.append((11, 1, ROWS["preparations"][0][2], ROWS["preparations"][0][3], 2, None, None, -1.0, 0, 0, 0, None))
    rows["preparations"] = bad
    folder = write_tables(spark, os.path.join(scratch_dir, "tables"), rows)
    accepted = ingest.preparations_ingest(spark, folder, scratch_dir)
    assert sorted(r.id for r in accepted.collect()) == [1, 2, 3, 4, 5]
    quarantine = VersionedTable(spark, f"{scoped_root(spark, folder, scratch_dir)}/preparations_quarantine").read()
    assert sorted((r.id, r.failed_check) for r in quarantine.collect()) == [
        (10, "prepared_before_synced"), (11, "bottles_not_negative"),
    ]


def test_preparations_ingest_rejects_other_schema(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "tables")
    spark.range(3).write.parquet(os.path.join(folder, "preparations.parquet"))
    with pytest.raises(SchemaMismatch):
        ingest.preparations_ingest(spark, folder, scratch_dir)


def test_legacy_ingest_splits_rows(spark, sf001, scratch_dir):
    typed = ingest.legacy_ingest(spark, sf001, scratch_dir)
    raw = spark.read.parquet(f"{sf001}/legacy_consumption.parquet").count()
    quarantine = VersionedTable(spark, f"{scoped_root(spark, sf001, scratch_dir)}/legacy_quarantine").read()
    assert typed.count() + quarantine.count() == raw
    assert typed.where("event_date IS NULL").count() == 0


def test_upsert_is_idempotent(spark, scratch_dir):
    target = VersionedTable(spark, os.path.join(scratch_dir, "target"))
    df = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "id long, v string")
    assert ingest.upsert_batch(target, df, "000001")
    assert not ingest.upsert_batch(target, df, "000001")
    ingest.upsert_batch(target, spark.createDataFrame([(2, "b"), (3, "c")], "id long, v string"), "000002")
    got = sorted(tuple(r) for r in target.read_merged(df.schema).collect())
    assert got == [(1, "a"), (2, "b"), (3, "c")]
    target.compact(df.schema)
    assert sorted(tuple(r) for r in target.read_merged(df.schema).collect()) == got


def test_reports_over_a_written_ledger(spark, sf001, scratch_dir):
    from fizzledger.book import Book
    from fizzledger.operators import reports

    ledger_build(spark, sf001, scratch_dir)
    book = Book.over_written_ledger(spark, sf001, scoped_root(spark, sf001, scratch_dir))
    assert same(reports.yearly_breakdown(book.ledger), jobs.yearly_breakdown(spark, sf001))


def test_a_refresh_takes_fingerprints_once(spark, sf001, scratch_dir, monkeypatch):
    root = os.path.join(scratch_dir, "out")
    build(Book.open(spark, sf001), root)
    poured = with_rows_added(spark, sf001, f"{scratch_dir}/poured", "preparations", {"id": "-1L", "bottles_prepared": "7D"})
    taken = []

    def counted(sources):
        taken.append(sources)
        return input_fingerprints(sources)

    for plan in ("ledger_build", "ledger_refresh"):
        monkeypatch.setattr(f"fizzledger.plans.{plan}.input_fingerprints", counted)
    ledger_refresh(spark, poured, root)
    assert len(taken) == 1
