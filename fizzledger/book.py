"""The derived tables of one source folder, built lazily and shared.

Each attribute is a lazy DataFrame; nothing runs until an action.  Reports
built from one ``Book`` share the same plan fragments, so a job that needs
several of them (see ``plans``) can write the ledger once and read it back
instead of recomputing it per report.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fizzledger.operators import cylinders, events, flavors, ledger, market
from fizzledger.operators.proximity import real_time_pours
from fizzledger.sources import Sources


class Book:
    def __init__(self, sources: Sources, ledger: DataFrame | None = None):
        self.sources = sources
        if ledger is not None:
            # A ledger already written by the ledger build: reports then scan it
            # instead of recomputing the costing from the raw tables.
            self.__dict__["ledger"] = ledger

    @classmethod
    def open(cls, spark: SparkSession, source_dir: str) -> "Book":
        return cls(Sources(spark, source_dir))

    @classmethod
    def over_written_ledger(cls, spark: SparkSession, source_dir: str, ledger_root: str) -> "Book":
        """Reports over the latest committed ledger under ``ledger_root``."""
        from fizzledger.plans.ledger_build import read_ledger

        return cls(Sources(spark, source_dir), read_ledger(spark, ledger_root))

    @property
    def spark(self) -> SparkSession:
        return self.sources.spark

    @cached_property
    def legacy_events(self) -> DataFrame:
        return events.legacy_events(self.sources.legacy_consumption, self.sources.cylinders)

    @cached_property
    def current_events(self) -> DataFrame:
        return events.current_events(self.sources.preparations, self.sources.cylinders)

    @cached_property
    def clean_events(self) -> DataFrame:
        return events.clean_events(self.legacy_events, self.current_events)

    @cached_property
    def dated_events(self) -> DataFrame:
        return ledger.dated_events(self.clean_events)

    @cached_property
    def ledger_events(self) -> DataFrame:
        return events.ledger_events(
            self.sources.legacy_consumption, self.sources.preparations, self.sources.cylinders
        )

    @cached_property
    def cylinder_prices(self) -> DataFrame:
        return cylinders.cylinder_prices(self.sources.cylinders)

    @cached_property
    def unit_prices(self) -> DataFrame:
        return flavors.purchase_unit_prices(self.sources.flavors)

    @cached_property
    def latest_prices(self) -> DataFrame:
        return flavors.latest_unit_price(self.unit_prices)

    @cached_property
    def catalog(self) -> DataFrame:
        return flavors.flavor_catalog(self.sources.flavors)

    @cached_property
    def market_by_year(self) -> DataFrame:
        return market.market_price_by_year(self.sources.market_benchmarks)

    @cached_property
    def costed(self) -> DataFrame:
        return ledger.costed_events(
            self.ledger_events, self.cylinder_prices, self.latest_prices, self.market_by_year
        )

    @cached_property
    def ledger(self) -> DataFrame:
        return ledger.event_savings(self.costed)

    @cached_property
    def real_time_pours(self) -> DataFrame:
        return real_time_pours(self.sources.preparations)
