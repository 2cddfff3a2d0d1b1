"""Syrup purchases: typing, catalog and the price per ml that costs each pour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fizzledger.functions import merged_name, normalize_name, parse_purchase_date
from fizzledger.operators.sequences import previous_row

# Catalog member standing for plain water.
PLAIN_WATER_ID = 0
PLAIN_WATER_NAME = "natural"


def tracked_purchases(flavors: DataFrame) -> DataFrame:
    """Purchases whose always-available flag is exactly false, as stored."""
    return flavors.where(F.col("always_available") == F.lit(False)).select(
        "id", "household_id", "flavor_name", "brand", "cost", "ml", "purchase_date"
    )


def typed_purchases(flavors: DataFrame) -> DataFrame:
    """Every purchase typed: normalized name, day-first date, price per ml, tracked flag."""
    return flavors.select(
        "id",
        "household_id",
        normalize_name(F.col("flavor_name")).alias("name"),
        "brand",
        "cost",
        "ml",
        parse_purchase_date(F.col("purchase_date")).alias("purchase_date"),
        # try_divide gives NULL for a zero bottle size instead of an infinite price.
        F.try_divide(F.col("cost"), F.col("ml")).alias("unit_price"),
        F.coalesce(F.col("always_available") == F.lit(False), F.lit(False)).alias("tracked"),
    )


def purchase_unit_prices(flavors: DataFrame) -> DataFrame:
    """Tracked purchases with their date and price per ml."""
    return typed_purchases(flavors).where("tracked").select(
        "id", "household_id", "name", "purchase_date", "unit_price"
    )


def _latest_price():
    # Latest date wins, an undated purchase counts as latest, the higher price breaks ties.
    key = F.struct(F.col("purchase_date").isNull(), F.col("purchase_date"), F.col("unit_price"))
    return F.max_by("unit_price", key)


def latest_unit_price(unit_prices: DataFrame) -> DataFrame:
    """Most recent known price per ml of each syrup id; it prices all events of that id."""
    return (
        unit_prices.where(F.col("unit_price").isNotNull())
        .groupBy(F.col("id").alias("additive_id"))
        .agg(_latest_price().alias("unit_price"))
    )


def latest_price_by_name(unit_prices: DataFrame) -> DataFrame:
    """Most recent known price per ml per household and normalized flavor name."""
    return (
        unit_prices.where(F.col("name").isNotNull() & F.col("unit_price").isNotNull())
        .groupBy("household_id", "name")
        .agg(_latest_price().alias("unit_price"))
    )


def repurchase_prices(catalog: DataFrame, by_name: DataFrame) -> DataFrame:
    """Price per ml of each syrup id by its household and name, so that a repurchase reprices earlier bottles."""
    return catalog.where("additive_id <> 0").join(by_name, ["household_id", "name"]).select("additive_id", "unit_price")


def flavor_catalog(flavors: DataFrame) -> DataFrame:
    """Every syrup row with its normalized name, plus member 0 for plain water."""
    rows = flavors.select(
        F.col("id").alias("additive_id"),
        "household_id",
        normalize_name(F.col("flavor_name")).alias("name"),
    )
    plain = flavors.sparkSession.range(1).select(
        F.lit(PLAIN_WATER_ID).cast("long").alias("additive_id"),
        F.lit(None).cast("long").alias("household_id"),
        F.lit(PLAIN_WATER_NAME).alias("name"),
    )
    return rows.unionByName(plain)


def flavor_price_history(unit_prices: DataFrame) -> DataFrame:
    """Each priced purchase beside the previous purchase of the same flavor and household."""
    priced = unit_prices.where(
        F.col("name").isNotNull() & F.col("purchase_date").isNotNull() & F.col("unit_price").isNotNull()
    ).select("id", "household_id", "name", "purchase_date", "unit_price")
    ordered = previous_row(
        priced,
        partition_cols=["household_id", "name"],
        order_cols=["purchase_date", "id"],
        chunk=F.year("purchase_date"),
        value_cols=["id", "unit_price"],
    )
    return ordered.select(
        "id", "household_id", "name", "purchase_date", "unit_price",
        "previous_id", "previous_unit_price",
        (F.col("unit_price") - F.col("previous_unit_price")).alias("change"),
    )


def merged_flavors(flavors: DataFrame) -> DataFrame:
    """Every syrup row with the one name that all spellings of its flavor share."""
    return flavors.select(
        "id", "household_id", "flavor_name", merged_name(F.col("flavor_name")).alias("flavor"),
        F.when(F.col("always_available") == F.lit(False), F.col("cost")).alias("tracked_cost"),
    )


def flavor_master(merged: DataFrame, events: DataFrame) -> DataFrame:
    """Purchases, spending and pours per flavor over all households.

    ``events`` are ledger events.  They are totalled per syrup id before they
    meet the names, so a popular flavor is no hot key.
    """
    poured = events.groupBy(F.col("additive_id").alias("id")).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.col("units").cast("long")).alias("units"),
        F.sum("additive_qty").alias("additive_qty"),
    )

    def total(column: str, name: str):
        return F.coalesce(F.sum(column), F.lit(0)).alias(name)

    return merged.join(poured, "id", "left").groupBy("flavor").agg(
        F.countDistinct("flavor_name").alias("spellings"),
        F.count(F.lit(1)).alias("purchases"),
        F.countDistinct("household_id").alias("households"),
        total("tracked_cost", "spent"),
        total("events", "events"),
        total("units", "units"),
        total("additive_qty", "additive_qty"),
    )


# Reference SQL (DuckDB dialect), used by the tests.
_PURCHASE_DATE_SQL = r"""CASE
  WHEN regexp_matches(purchase_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN try_cast(printf('%04d-%02d-%02d',
       CAST(split_part(purchase_date, '/', 3) AS INTEGER), CAST(split_part(purchase_date, '/', 2) AS INTEGER),
       CAST(split_part(purchase_date, '/', 1) AS INTEGER)) AS DATE)
  WHEN regexp_matches(purchase_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$') THEN try_cast(printf('%04d-%02d-%02d',
       CAST(split_part(purchase_date, '/', 3) AS INTEGER)
         + CASE WHEN CAST(split_part(purchase_date, '/', 3) AS INTEGER) >= 69 THEN 1900 ELSE 2000 END,
       CAST(split_part(purchase_date, '/', 2) AS INTEGER), CAST(split_part(purchase_date, '/', 1) AS INTEGER)) AS DATE)
  WHEN regexp_matches(purchase_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_cast(purchase_date AS DATE)
END"""

PURCHASE_UNIT_PRICES_SQL = (
    "SELECT id, household_id, lower(regexp_replace(flavor_name, '^\\s+|\\s+$', '', 'g')) AS name, "
    + _PURCHASE_DATE_SQL
    + " AS purchase_date, CASE WHEN ml <> 0 THEN cost / ml END AS unit_price "
    "FROM flavors WHERE always_available = false"
)

LATEST_UNIT_PRICE_SQL = (
    "SELECT id AS additive_id, unit_price FROM (SELECT *, row_number() OVER (PARTITION BY id "
    "ORDER BY purchase_date IS NULL DESC, purchase_date DESC, unit_price DESC) AS rn FROM ("
    + PURCHASE_UNIT_PRICES_SQL
    + ") WHERE unit_price IS NOT NULL) WHERE rn = 1"
)

FLAVOR_CATALOG_SQL = (
    "SELECT id AS additive_id, household_id, lower(regexp_replace(flavor_name, '^\\s+|\\s+$', '', 'g')) AS name "
    "FROM flavors UNION ALL SELECT 0, NULL, 'natural'"
)
