"""Check every link between the tables, and hand over the pours costed with another household's things."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fizzledger.operators import links
from fizzledger.sources import Sources
from fizzledger.sources.store import VersionedTable, materialize, new_version, scoped_root


def link_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, f"{root}/links")


def link_audit(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write and return the rows of each link by class; pours with a foreign link are the part ``foreign_rows``."""
    sources = Sources(spark, source_dir)
    table = link_table(spark, scoped_root(spark, source_dir, output_dir))
    classed = materialize(links.classed_links(sources))
    version = new_version()
    table.write_version(links.foreign_rows(sources, classed), version=version, name="foreign_rows")
    table.write_version(links.link_audit(classed), version=version)
    table.commit(version)
    return table.read(version)
