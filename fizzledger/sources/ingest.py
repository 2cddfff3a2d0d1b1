"""Typed ingest of the raw logs, with failing rows set aside and a reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fizzledger.functions import coerce_plain_number, decode_intensity, parse_legacy_date
from fizzledger.operators.flavors import typed_purchases
from fizzledger.sources.schemas import PREPARATIONS
from fizzledger.sources.store import VersionedTable, reorder, scoped_root
from fizzledger.sources.tables import check_schema, read_table, table_path

# Row checks of a preparation, in the order they are tested; a failing row is
# quarantined under the name of the first check it fails.
PREPARATION_CHECKS: list[tuple[str, str]] = [
    ("household_id_present", "household_id IS NOT NULL"),
    ("prepared_at_present", "prepared_at IS NOT NULL"),
    ("synced_at_present", "synced_at IS NOT NULL"),
    ("prepared_before_synced", "prepared_at <= synced_at"),
    ("bottles_not_negative", "bottles_prepared IS NULL OR bottles_prepared >= 0"),
    ("ml_not_negative", "ml IS NULL OR ml >= 0"),
    ("shots_light_not_negative", "shots_light IS NULL OR shots_light >= 0"),
    ("shots_medium_not_negative", "shots_medium IS NULL OR shots_medium >= 0"),
    ("shots_strong_not_negative", "shots_strong IS NULL OR shots_strong >= 0"),
]

PREPARATION_COLUMNS = [f.name for f in PREPARATIONS.fields]


def first_failed_check(checks: list[tuple[str, str]]) -> Column:
    """Name of the first check a row fails, NULL when it passes all."""
    result = F.lit(None).cast("string")
    for name, condition in reversed(checks):
        passed = F.coalesce(F.expr(condition), F.lit(False))
        result = F.when(~passed, F.lit(name)).otherwise(result)
    return result


def validate_preparations(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined): one row per id each, quarantined rows with their failed check."""
    checked = raw.withColumn("failed_check", first_failed_check(PREPARATION_CHECKS))
    accepted = checked.where(F.col("failed_check").isNull()).select(*PREPARATION_COLUMNS).dropDuplicates(["id"])
    quarantined = checked.where(F.col("failed_check").isNotNull()).dropDuplicates(["id"])
    return accepted, quarantined


def preparations_ingest(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate raw preparation files and write accepted rows and the quarantine.

    Fails before reading any row when the files' schema differs from the
    declared one.  A rerun writes new versions with the same content.
    """
    check_schema(spark, table_path(source_dir, "preparations"), PREPARATIONS)
    accepted, quarantined = validate_preparations(read_table(spark, source_dir, "preparations"))
    root = scoped_root(spark, source_dir, output_dir)
    VersionedTable(spark, f"{root}/preparations_quarantine").replace(quarantined)
    table = VersionedTable(spark, f"{root}/preparations")
    table.replace(accepted)
    return reorder(table.read(), PREPARATION_COLUMNS)


LEGACY_TYPED_COLUMNS = [
    "id", "household_id", "event_date", "cylinder_id", "flavor_id", "ml", "units",
    "n_light", "n_medium", "n_strong",
]


def type_legacy(legacy: DataFrame) -> DataFrame:
    """Legacy rows with parsed date and units and decoded shots, raw texts kept alongside."""
    shots = decode_intensity(F.col("intensity"))
    return legacy.select(
        "id", "household_id",
        parse_legacy_date(F.col("event_date")).alias("parsed_date"),
        "cylinder_id", "flavor_id", "ml",
        coerce_plain_number(F.col("bottles_prepared")).alias("units"),
        shots["n_light"].alias("n_light"),
        shots["n_medium"].alias("n_medium"),
        shots["n_strong"].alias("n_strong"),
        F.col("event_date").alias("event_date_text"),
        F.col("bottles_prepared").alias("units_text"),
        "intensity",
    )


def legacy_ingest(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Type the legacy log; rows whose date cannot be read go to a quarantine with their raw text."""
    typed = type_legacy(read_table(spark, source_dir, "legacy_consumption"))
    good = typed.where(F.col("parsed_date").isNotNull()).withColumnRenamed("parsed_date", "event_date")
    bad = typed.where(F.col("parsed_date").isNull()).select(
        "id", "household_id", "event_date_text", "cylinder_id", "flavor_id", "ml", "units_text", "intensity",
        F.lit("unreadable date").alias("reason"),
    )
    root = scoped_root(spark, source_dir, output_dir)
    VersionedTable(spark, f"{root}/legacy_quarantine").replace(bad)
    table = VersionedTable(spark, f"{root}/legacy_typed")
    table.replace(good.select(*LEGACY_TYPED_COLUMNS))
    return reorder(table.read(), LEGACY_TYPED_COLUMNS)


PURCHASE_COLUMNS = [
    "id", "household_id", "name", "brand", "cost", "ml", "purchase_date", "unit_price", "tracked",
]


def flavor_purchases_ingest(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Type the syrup purchase history and write it as a table."""
    typed = typed_purchases(read_table(spark, source_dir, "flavors"))
    table = VersionedTable(spark, f"{scoped_root(spark, source_dir, output_dir)}/flavor_purchases")
    table.replace(typed)
    return reorder(table.read(), PURCHASE_COLUMNS)


def upsert_batch(target: VersionedTable, batch: DataFrame, batch_id: str, key: str = "id") -> bool:
    """Merge one batch into ``target`` by ``key``: keys already present are left alone.

    The delta (rows of new keys, one per key) is committed atomically under
    ``batch_id``; replaying a committed batch, or one whose keys all exist,
    changes nothing.  Work per batch is the batch plus the key column of the
    target, not a rewrite of the target.
    """
    if target.has_batch(batch_id):
        return False
    present = target.read_merged(batch.schema).select(key)
    fresh = batch.dropDuplicates([key]).join(present, key, "left_anti")
    return target.append_batch(fresh, batch_id)
