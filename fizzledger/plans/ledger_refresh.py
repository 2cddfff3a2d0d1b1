"""Bring a written ledger up to date after the input tables gained rows.

The result equals a rebuild.  Only households whose inputs changed, or whose
events point at a cylinder or syrup of such a household, are recomputed.  Only
the folders of their household groups, and those of years whose market price
changed, are written again; in them, the other households' rows are copied,
with the market columns re-derived for such years.  All other folders stay part
of the ledger as they are.  The new version is committed in one step like a
build.  Without any change nothing is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fizzledger.book import Book
from fizzledger.operators.ledger import LEDGER_COLUMNS
from fizzledger.plans.ledger_build import (
    HOUSEHOLD_GROUPS,
    household_group,
    input_fingerprints,
    ledger_folders,
    ledger_table,
    read_folders,
    read_ledger,
    write_ledger,
)
from fizzledger.sources import Sources
from fizzledger.sources.store import materialize, scoped_root


def changed_households(old_fp: DataFrame, new_fp: DataFrame) -> DataFrame:
    keys = ["table_name", "household_id"]
    o = old_fp.select(*keys, *[F.col(c).alias("old_" + c) for c in ("rows", "hash_xor", "hash_sum")])
    same = (
        F.col("rows").eqNullSafe(F.col("old_rows"))
        & F.col("hash_xor").eqNullSafe(F.col("old_hash_xor"))
        & F.col("hash_sum").eqNullSafe(F.col("old_hash_sum"))
    )
    return new_fp.join(o, keys, "full_outer").where(~same).select("household_id").distinct()


def affected_households(sources: Sources, changed: DataFrame) -> DataFrame:
    """Changed households plus those whose pours use a cylinder or syrup of a changed one."""
    cyl = sources.cylinders.join(changed, "household_id", "left_semi").select(F.col("id").alias("cylinder_id"))
    syr = sources.flavors.join(changed, "household_id", "left_semi").select(F.col("id").alias("flavor_id"))
    pours = sources.preparations.select("household_id", "cylinder_id", "flavor_id").unionByName(
        sources.legacy_consumption.select("household_id", "cylinder_id", "flavor_id")
    )
    # Only households not known to be affected matter, and what they use, not how often.
    others = pours.join(changed, "household_id", "left_anti")
    via_cylinder = others.select("household_id", "cylinder_id").distinct().join(cyl, "cylinder_id", "left_semi").select("household_id")
    via_syrup = others.select("household_id", "flavor_id").distinct().join(syr, "flavor_id", "left_semi").select("household_id")
    return changed.unionByName(via_cylinder).unionByName(via_syrup).distinct()


def changed_years(old_market: DataFrame, new_market: DataFrame) -> DataFrame:
    o = old_market.select("year", F.col("market_price").alias("old_price"))
    joined = new_market.join(o, "year", "full_outer")
    return joined.where(~F.col("market_price").eqNullSafe(F.col("old_price"))).select(
        "year", F.col("market_price").alias("new_price")
    )


def refresh(spark: SparkSession, source_dir: str, root: str) -> str:
    """Commit a refreshed ledger version under ``root``; returns the version."""
    table = ledger_table(spark, root)
    previous = table.latest_version()
    book = Book.open(spark, source_dir)
    if previous is None:
        return write_ledger(spark, root, book.ledger, book.sources, book.market_by_year)

    # One row per table and household, worked out from all input rows: compared here and written below.
    fingerprints = materialize(input_fingerprints(book.sources))
    changed = materialize(changed_households(table.read(previous, "fingerprints"), fingerprints))
    affected = materialize(affected_households(book.sources, changed))
    years = changed_years(table.read(previous, "market"), book.market_by_year)

    if affected.isEmpty() and years.isEmpty():
        return previous

    folders = ledger_folders(table, previous)
    groups = folders[0].groups if folders else HOUSEHOLD_GROUPS
    touched = affected.select(household_group(F.col("household_id"), groups)).distinct()
    # At most one row per group, and one per calendar year.
    touched_groups, touched_years = ({row[0] for row in df.collect()} for df in (touched, years.select("year")))
    stale = [f for f in folders if f.household_group in touched_groups or f.year in touched_years]

    recomputed = Book(book.sources.restricted(affected)).ledger
    kept = read_folders(table, stale).join(affected, "household_id", "left_anti")
    # One row per calendar year at most, so the broadcast is bounded.
    repriced = kept.join(F.broadcast(years.withColumn("_year_changed", F.lit(True))), "year", "left")
    market_price = F.when(F.col("_year_changed"), F.col("new_price")).otherwise(F.col("market_price"))
    unit_savings = market_price - F.col("total_unit_cost")
    kept = repriced.select(
        *[c for c in LEDGER_COLUMNS if c not in ("market_price", "unit_savings", "savings")],
        market_price.alias("market_price"),
        unit_savings.alias("unit_savings"),
        (unit_savings * F.col("units")).alias("savings"),
    ).select(*LEDGER_COLUMNS)
    return write_ledger(
        spark, root, kept.unionByName(recomputed), book.sources, book.market_by_year,
        kept=[f for f in folders if f not in stale], groups=groups, fingerprints=fingerprints,
    )


def ledger_refresh(spark: SparkSession, source_dir: str, ledger_root: str) -> DataFrame:
    """Refresh the ledger written under ``ledger_root`` and return the whole new ledger."""
    version = refresh(spark, source_dir, ledger_root)
    return read_ledger(spark, ledger_root, version)


def ledger_refresh_for(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Refresh the ledger that ``ledger_build`` wrote for ``source_dir``."""
    return ledger_refresh(spark, source_dir, scoped_root(spark, source_dir, output_dir))
