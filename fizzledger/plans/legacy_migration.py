"""Move the hand-kept log into the layout of the current pours, so that the old table can be retired."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fizzledger.functions import coerce_plain_number, decode_intensity, parse_legacy_date
from fizzledger.sources import Sources
from fizzledger.sources.schemas import LEGACY_CONSUMPTION, PREPARATIONS
from fizzledger.sources.store import VersionedTable, materialize, new_version, reorder, scoped_root

POUR_COLUMNS = [f.name for f in PREPARATIONS.fields]
MIGRATED_COLUMNS = ["legacy_id", *POUR_COLUMNS]

# monotonically_increasing_id keeps the partition above this bit and the row's place in it below.
_PLACE_BITS = 33


def numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add a number from 0 that follows ``order``, whatever the order and partitioning of the input.

    Rows are sorted in ranges, and each range starts after the rows of those
    before it; only the table of range sizes, one row per partition, meets in
    one task.  Rows equal in ``order`` are interchangeable.
    """
    placed = materialize(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    ).withColumn("_range", F.shiftright("_at", _PLACE_BITS))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_size")).select(
        "_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start")
    )
    place = F.col("_at").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    return placed.join(F.broadcast(starts), "_range").withColumn(name, F.col("_start") + place).drop(
        "_at", "_range", "_start"
    )


def migrated_pours(legacy: DataFrame, preparations: DataFrame) -> DataFrame:
    """Every legacy row with a readable date as a pour with a new id above all ids of ``preparations``.

    The time is exactly noon, which stands for an unknown time of day.
    """
    columns = [f.name for f in LEGACY_CONSUMPTION.fields]
    dated = legacy.select(*columns).where(parse_legacy_date(F.col("event_date")).isNotNull())
    order = ["household_id", "id", *[c for c in columns if c not in ("household_id", "id")]]
    highest = preparations.agg(F.greatest(F.coalesce(F.max("id"), F.lit(0)), F.lit(0)).alias("_highest"))
    noon = parse_legacy_date(F.col("event_date")).cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(12))
    shots = decode_intensity(F.col("intensity"))
    # One row, so this is no cross join of tables.
    return numbered(dated, order, "_number").join(F.broadcast(highest)).select(
        F.col("id").alias("legacy_id"),
        (F.col("_highest") + 1 + F.col("_number")).alias("id"),
        "household_id",
        noon.alias("prepared_at"),
        noon.alias("synced_at"),
        "cylinder_id", "flavor_id", "ml",
        coerce_plain_number(F.col("bottles_prepared")).alias("bottles_prepared"),
        shots["n_light"].alias("shots_light"),
        shots["n_medium"].alias("shots_medium"),
        shots["n_strong"].alias("shots_strong"),
        F.lit(None).cast("string").alias("note"),
    )


def migration_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, f"{root}/legacy_migration")


def legacy_migration(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write and return the migrated rows.

    The same version holds ``preparations``, the whole pour table with these rows
    added, and ``quarantine``, the legacy rows as typed whose date can't be read.
    """
    sources = Sources(spark, source_dir)
    table = migration_table(spark, scoped_root(spark, source_dir, output_dir))
    version = table.write_version(migrated_pours(sources.legacy_consumption, sources.preparations))
    migrated = reorder(table.read(version), MIGRATED_COLUMNS)
    table.write_version(
        sources.preparations.unionByName(migrated.select(*POUR_COLUMNS)), version=version, name="preparations"
    )
    undated = sources.legacy_consumption.where(parse_legacy_date(F.col("event_date")).isNull())
    table.write_version(undated, version=version, name="quarantine")
    table.commit(version)
    return migrated
