"""Build the costed ledger and write it as a committed table in folders per household group and year.

A new pour reprices its whole cylinder and a new purchase every event of its
syrup, so the ledger is rebuilt (or refreshed per household, see
``ledger_refresh``), never appended to.  Each build writes one version holding
the ledger, a fingerprint of the inputs per household and the yearly market
prices, and commits it in one step.  A version names the folders that make up
its ledger, and those may lie in earlier versions, so that a refresh writes only
the folders it changes.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fizzledger.book import Book
from fizzledger.functions import parse_legacy_date
from fizzledger.operators.ledger import LEDGER_COLUMNS
from fizzledger.sources import Sources
from fizzledger.sources.store import VersionedTable, new_version, reorder, scoped_root

#: Household groups of a new ledger.  A fleet whose folders hold many files each is better off with more.
HOUSEHOLD_GROUPS = 16

LEDGER_SCHEMA = (
    "source string, source_id long, household_id long, event_date date, container string, additive_id long, "
    "additive_qty double, units long, base_cost double, additive_cost double, total_cost double, "
    "total_unit_cost double, market_price double, unit_savings double, savings double, "
    "version string, household_group int, year int"
)
FOLDER_SCHEMA = "version string, household_group int, year int, groups int"


class Folder(NamedTuple):
    """Where a version's ledger keeps the rows of one household group (of ``groups``) and year."""

    version: str
    household_group: int
    year: int
    groups: int


# Per-household inputs of the ledger, fingerprinted so a refresh can tell
# which households gained rows.
# Only columns that the ledger depends on count.
FINGERPRINTED = {
    "preparations": ("id", "prepared_at", "cylinder_id", "flavor_id", "ml", "bottles_prepared"),
    "legacy_consumption": ("id", "event_date", "cylinder_id", "flavor_id", "ml", "bottles_prepared"),
    "cylinders": ("id", "label", "price"),
    "flavors": ("id", "cost", "ml", "purchase_date", "always_available"),
}


def input_fingerprints(sources: Sources) -> DataFrame:
    """Rows and two hash aggregates of every input row, per table and household."""
    parts = []
    for name, columns in FINGERPRINTED.items():
        df = sources.table(name)
        row_hash = F.xxhash64(*columns)
        parts.append(
            df.groupBy("household_id").agg(
                F.count(F.lit(1)).alias("rows"),
                F.bit_xor(row_hash).alias("hash_xor"),
                F.sum(row_hash.cast("decimal(20,0)")).cast("decimal(38,0)").alias("hash_sum"),
            ).select(F.lit(name).alias("table_name"), "household_id", "rows", "hash_xor", "hash_sum")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def undated_raw_rows(sources: Sources) -> DataFrame:
    """Raw legacy rows with a known cylinder whose date cannot be read.

    Current-machine pours always carry a timestamp, so only the hand-typed
    log can produce undated events.  Orphan pours are not quarantined: they
    are reported by the orphan audit.
    """
    known = sources.cylinders.select(F.col("id").alias("cylinder_id"))
    legacy = sources.legacy_consumption
    return (
        legacy.join(known, "cylinder_id", "left_semi")
        .where(parse_legacy_date(F.col("event_date")).isNull())
        .select(
            F.lit("legacy").alias("source"),
            F.col("id").alias("source_id"),
            "household_id",
            F.col("event_date").alias("event_date_text"),
            "cylinder_id",
            "flavor_id",
            "ml",
            "bottles_prepared",
            "intensity",
        )
    )


def ledger_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, f"{root}/ledger")


def household_group(household: Column, groups: int) -> Column:
    return F.pmod(F.xxhash64(household), F.lit(groups)).cast("int")


def ledger_folders(table: VersionedTable, version: str | None = None) -> list[Folder]:
    """The folders of a version's ledger, one per household group and year at most."""
    return [Folder(*row) for row in table.read(version, "folders").collect()]


def read_folders(table: VersionedTable, folders: list[Folder]) -> DataFrame:
    """The ledger rows in these folders."""
    if not folders:
        return reorder(table.spark.createDataFrame([], LEDGER_SCHEMA), LEDGER_COLUMNS)
    rows = f"{table.path}/rows"
    paths = [f"{rows}/version={f.version}/household_group={f.household_group}/year={f.year}" for f in folders]
    found = table.spark.read.schema(LEDGER_SCHEMA).option("basePath", rows).parquet(*paths)
    return reorder(found, LEDGER_COLUMNS)


def write_folders(table: VersionedTable, version: str, ledger: DataFrame, groups: int) -> list[Folder]:
    """Write ledger rows into new folders of ``version``.

    Rows are gathered by folder first, or every task would add a small file to
    every folder; Spark splits the rows of a large folder among several tasks.
    """
    path = f"{table.path}/rows/version={version}"
    keys = ["household_group", "year"]
    grouped = ledger.select(*LEDGER_COLUMNS, household_group(F.col("household_id"), groups).alias("household_group"))
    grouped.hint("rebalance", *[F.col(k) for k in keys]).write.partitionBy(*keys).parquet(path)
    written = table.spark.read.schema(LEDGER_SCHEMA).parquet(path).select(*keys).distinct()
    return [Folder(version, *row, groups) for row in written.collect()]


def write_ledger(
    spark: SparkSession,
    root: str,
    ledger: DataFrame,
    sources: Sources,
    market: DataFrame,
    kept: list[Folder] | None = None,
    groups: int = HOUSEHOLD_GROUPS,
    fingerprints: DataFrame | None = None,
) -> str:
    """Write ledger, quarantine, fingerprints and market prices as one version, then commit it.

    The new ledger is ``ledger`` and the rows in the ``kept`` folders of earlier
    versions.  Readers find the quarantine of a ledger version as its
    ``quarantine`` part.  ``fingerprints`` are those of ``sources``, if already known.
    """
    table = ledger_table(spark, root)
    version = new_version()
    folders = (kept or []) + write_folders(table, version, ledger, groups)
    table.write_version(spark.createDataFrame(folders, FOLDER_SCHEMA).coalesce(1), version=version, name="folders")
    table.write_version(undated_raw_rows(sources), version=version, name="quarantine")
    if fingerprints is None:
        fingerprints = input_fingerprints(sources)
    table.write_version(fingerprints, version=version, name="fingerprints")
    table.write_version(market, version=version, name="market")
    table.commit(version)
    return version


def read_ledger(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    table = ledger_table(spark, root)
    folders = ledger_folders(table, version)
    versions = {f.version for f in folders}
    if len(versions) == 1:
        # All of one version, as after a build: one path to list in place of one per folder.
        rows = f"{table.path}/rows"
        found = spark.read.schema(LEDGER_SCHEMA).option("basePath", rows).parquet(f"{rows}/version={versions.pop()}")
        return reorder(found, LEDGER_COLUMNS)
    return read_folders(table, folders)


def build(book: Book, root: str, groups: int = HOUSEHOLD_GROUPS) -> str:
    """Write a new committed ledger version (with its quarantine); returns the version."""
    return write_ledger(book.spark, root, book.ledger, book.sources, book.market_by_year, groups=groups)


def ledger_build(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build, write and return the ledger (rows of ``event_savings``)."""
    root = scoped_root(spark, source_dir, output_dir)
    version = build(Book.open(spark, source_dir), root)
    return read_ledger(spark, root, version)
