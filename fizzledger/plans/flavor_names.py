"""Bring the spellings of each syrup flavor together across households."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fizzledger.book import Book
from fizzledger.operators import flavors
from fizzledger.operators.ledger import LEDGER_CTE_SQL
from fizzledger.sources.store import VersionedTable, scoped_root


def merged_flavor_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, f"{root}/merged_flavors")


def flavor_master(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the merged flavor of every syrup id for other reports; return the totals per flavor."""
    book = Book.open(spark, source_dir)
    table = merged_flavor_table(spark, scoped_root(spark, source_dir, output_dir))
    version = table.replace(flavors.merged_flavors(book.sources.flavors))
    return flavors.flavor_master(table.read(version), book.ledger_events)


# Reference SQL (DuckDB dialect), used by the tests.
FLAVOR_MASTER_SQL = LEDGER_CTE_SQL + r""", named AS (
  SELECT *, regexp_replace(trim(lower(strip_accents(flavor_name)), E' \t\n\r'), '\s+', ' ', 'g') AS flavor FROM flavors),
poured AS (
  SELECT additive_id AS id, count(*) AS events, sum(units) AS units, sum(additive_qty) AS additive_qty
  FROM ledger GROUP BY additive_id)
SELECT flavor, count(DISTINCT flavor_name) AS spellings, count(*) AS purchases,
       count(DISTINCT household_id) AS households,
       coalesce(sum(cost) FILTER (WHERE always_available = false), 0.0) AS spent,
       CAST(coalesce(sum(events), 0) AS BIGINT) AS events, CAST(coalesce(sum(units), 0) AS BIGINT) AS units,
       coalesce(sum(additive_qty), 0.0) AS additive_qty
FROM named LEFT JOIN poured USING (id) GROUP BY flavor
"""
