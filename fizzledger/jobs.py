"""One function per report or job, each taking ``(spark, source_dir)``.

``source_dir`` holds the raw tables as ``<name>.parquet``.  Every function
returns a DataFrame.  Most are lazy; jobs that checkpoint a frame feeding
several branches run that part at once, and jobs that also write (ingest, ledger build, full
report) take their output folder from the session, see ``fizzledger.store``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fizzledger.book import Book
from fizzledger.sources.store import VersionedTable, scoped_root
from fizzledger.functions import (
    coerce_plain_number,
    decode_intensity,
    encode_intensity,
    parse_legacy_date,
)
from fizzledger.operators import (
    audits,
    cylinders,
    equipment,
    events,
    flavors,
    habits,
    ledger,
    market,
    payments,
    proximity,
    reports,
)


# Events and cleaning


def legacy_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return Book.open(spark, source_dir).legacy_events


def current_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return Book.open(spark, source_dir).current_events


def unify_events(spark: SparkSession, source_dir: str) -> DataFrame:
    b = Book.open(spark, source_dir)
    return events.unify_events(b.legacy_events, b.current_events)


def clean_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return Book.open(spark, source_dir).clean_events


def repurchase_priced_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ledger with syrup priced per flavor name: buying a flavor again reprices all its pours."""
    b = Book.open(spark, source_dir)
    prices = flavors.repurchase_prices(b.catalog, flavors.latest_price_by_name(b.unit_prices))
    return ledger.event_savings(ledger.costed_events(b.ledger_events, b.cylinder_prices, prices, b.market_by_year))


def assign_event_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return events.assign_event_ids(Book.open(spark, source_dir).clean_events)


def duplicate_id_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Book.open(spark, source_dir).sources
    return events.duplicate_id_audit(s.legacy_consumption, s.preparations)


def legacy_date_parsing(spark: SparkSession, source_dir: str) -> DataFrame:
    legacy = Book.open(spark, source_dir).sources.legacy_consumption
    return legacy.select(
        "id", "household_id", F.col("event_date").alias("event_date_text"),
        parse_legacy_date(F.col("event_date")).alias("event_date"),
    )


def legacy_unit_coercion(spark: SparkSession, source_dir: str) -> DataFrame:
    legacy = Book.open(spark, source_dir).sources.legacy_consumption
    return legacy.select(
        "id", "household_id", F.col("bottles_prepared").alias("units_text"),
        coerce_plain_number(F.col("bottles_prepared")).alias("units"),
    )


def encode_intensity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    pours = events.distinct_pours(
        Book.open(spark, source_dir).sources.preparations, "shots_light", "shots_medium", "shots_strong"
    )
    return pours.select(
        "id", encode_intensity(F.col("shots_light"), F.col("shots_medium"), F.col("shots_strong")).alias("intensity")
    )


def decode_intensity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    legacy = Book.open(spark, source_dir).sources.legacy_consumption
    shots = decode_intensity(F.col("intensity"))
    return legacy.select(
        "id", "household_id", "intensity",
        shots["n_light"].alias("n_light"), shots["n_medium"].alias("n_medium"), shots["n_strong"].alias("n_strong"),
    )


def calendar_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.calendar_labels(Book.open(spark, source_dir).clean_events)


# Cylinders


def cylinder_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    return Book.open(spark, source_dir).cylinder_prices


def cylinder_cost_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    b = Book.open(spark, source_dir)
    return cylinders.cylinder_cost_by_year(b.dated_events, b.cylinder_prices)


def cylinder_usage_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    b = Book.open(spark, source_dir)
    return cylinders.cylinder_usage_spans(b.dated_events, b.cylinder_prices)


def cylinder_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Book.open(spark, source_dir).sources
    return cylinders.cylinder_lifecycle(s.cylinders, s.preparations, s.legacy_consumption)


def refill_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    b = Book.open(spark, source_dir)
    return cylinders.refill_intervals(cylinders.cylinder_usage_spans(b.dated_events, b.cylinder_prices))


def unused_cylinders(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Book.open(spark, source_dir).sources
    return cylinders.unused_cylinders(s.cylinders, s.preparations, s.legacy_consumption)


# Syrups


def tracked_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    return flavors.tracked_purchases(Book.open(spark, source_dir).sources.flavors)


def purchase_unit_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    return Book.open(spark, source_dir).unit_prices


def latest_unit_price(spark: SparkSession, source_dir: str) -> DataFrame:
    return Book.open(spark, source_dir).latest_prices


def latest_price_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    return flavors.latest_price_by_name(Book.open(spark, source_dir).unit_prices)


def flavor_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return Book.open(spark, source_dir).catalog


def flavor_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return flavors.flavor_price_history(Book.open(spark, source_dir).unit_prices)


# Market


def clean_market(spark: SparkSession, source_dir: str) -> DataFrame:
    return market.clean_market(Book.open(spark, source_dir).sources.market_benchmarks)


def market_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    return market.market_pivot(Book.open(spark, source_dir).sources.market_benchmarks)


def market_price_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return Book.open(spark, source_dir).market_by_year


def market_price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return market.market_price_changes(Book.open(spark, source_dir).market_by_year)


# Ledger


def event_base_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledger.event_base_cost(Book.open(spark, source_dir).costed)


def event_additive_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledger.event_additive_cost(Book.open(spark, source_dir).costed)


def event_total_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledger.event_total_cost(Book.open(spark, source_dir).costed)


def event_savings(spark: SparkSession, source_dir: str) -> DataFrame:
    return Book.open(spark, source_dir).ledger


def as_of_flavor_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    b = Book.open(spark, source_dir)
    return ledger.as_of_flavor_cost(b.ledger, b.catalog, b.unit_prices)


# Reports


def overall_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.overall_summary(Book.open(spark, source_dir).ledger)


def household_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.household_summary(Book.open(spark, source_dir).ledger)


def household_savings_top(spark: SparkSession, source_dir: str, k: int = 100) -> DataFrame:
    return reports.household_savings_top(reports.household_summary(Book.open(spark, source_dir).ledger), k)


def yearly_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.yearly_breakdown(Book.open(spark, source_dir).ledger)


def flavor_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    b = Book.open(spark, source_dir)
    return reports.flavor_breakdown(b.ledger, b.catalog)


def season_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.season_breakdown(Book.open(spark, source_dir).ledger)


def climate_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.climate_breakdown(Book.open(spark, source_dir).ledger)


def weekday_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.weekday_breakdown(Book.open(spark, source_dir).ledger)


def report_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_cube(Book.open(spark, source_dir).ledger)


def yearly_cost_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.yearly_cost_breakdown(Book.open(spark, source_dir).ledger)


def monthly_savings_running(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_savings_running(Book.open(spark, source_dir).ledger)


def cost_per_liter_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.cost_per_liter_monthly(Book.open(spark, source_dir).ledger)


def flavor_variety(spark: SparkSession, source_dir: str) -> DataFrame:
    b = Book.open(spark, source_dir)
    return reports.flavor_variety(b.ledger, b.catalog)


def unpriced_years(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.unpriced_years(Book.open(spark, source_dir).ledger)


def unpriced_flavor_pours(spark: SparkSession, source_dir: str) -> DataFrame:
    b = Book.open(spark, source_dir)
    return audits.unpriced_flavor_pours(b.ledger, b.sources.flavors, b.latest_prices)


def report_restatement(
    spark: SparkSession, source_dir: str, reported_at: dt.datetime = dt.datetime(2026, 1, 1)
) -> DataFrame:
    """How the yearly figures reported at ``reported_at`` have changed since."""
    b = Book.open(spark, source_dir)
    s = b.sources
    arrivals = events.ledger_events(s.legacy_consumption, s.preparations, s.cylinders, carried=("synced_at",))
    return ledger.report_restatement(arrivals, b.cylinder_prices, b.latest_prices, b.market_by_year, reported_at)


def household_cash_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    b = Book.open(spark, source_dir)
    purchases = flavors.typed_purchases(b.sources.flavors).where("tracked")
    entries = payments.account_entries(
        b.sources.equipment, b.sources.cylinders, purchases, b.ledger_events, b.market_by_year
    )
    return payments.household_cash_flow(entries)


# Equipment


def equipment_register(spark: SparkSession, source_dir: str) -> DataFrame:
    return equipment.equipment_register(Book.open(spark, source_dir).sources.equipment)


def equipment_period_savings(spark: SparkSession, source_dir: str) -> DataFrame:
    b = Book.open(spark, source_dir)
    return equipment.equipment_period_savings(equipment.equipment_register(b.sources.equipment), b.ledger)


def equipment_roi(spark: SparkSession, source_dir: str) -> DataFrame:
    b = Book.open(spark, source_dir)
    register = equipment.equipment_register(b.sources.equipment)
    return equipment.equipment_roi(register, equipment.equipment_period_savings(register, b.ledger))


def payback_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    b = Book.open(spark, source_dir)
    return equipment.payback_dates(equipment.equipment_register(b.sources.equipment), b.ledger)


def model_payback_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    b = Book.open(spark, source_dir)
    register = equipment.equipment_register(b.sources.equipment)
    roi = equipment.equipment_roi(register, equipment.equipment_period_savings(register, b.ledger))
    payback = equipment.payback_dates(register, b.ledger)
    return equipment.model_payback_summary(b.sources.equipment, roi, payback)


def equipment_period_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return equipment.equipment_period_audit(Book.open(spark, source_dir).sources.equipment)


# Pours and game sessions


def real_time_pours(spark: SparkSession, source_dir: str) -> DataFrame:
    return Book.open(spark, source_dir).real_time_pours


def _matches(b: Book, window_hours: float) -> DataFrame:
    sessions = proximity.home_sessions(b.sources.game_sessions, b.sources.games)
    return proximity.session_matches(b.real_time_pours, b.sources.households, sessions, window_hours)


_MATCH_ORDER = ("prepared_at", "preparation_id", "session_id")


def home_session_pours(
    spark: SparkSession, source_dir: str, window_hours: float = proximity.DEFAULT_WINDOW_HOURS
) -> DataFrame:
    """Pours near home game sessions, in time order (not written)."""
    b = Book.open(spark, source_dir)
    return proximity.home_session_pours(_matches(b, window_hours)).orderBy(*_MATCH_ORDER)


def home_session_pours_written(
    spark: SparkSession,
    source_dir: str,
    window_hours: float = proximity.DEFAULT_WINDOW_HOURS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the matches ordered by pour time as a committed table and return them.

    The global sort range-partitions by time, so the written files are in
    time order file by file.
    """
    table = VersionedTable(spark, f"{scoped_root(spark, source_dir, output_dir)}/home_session_pours")
    version = table.replace(home_session_pours(spark, source_dir, window_hours))
    return table.read(version).orderBy(*_MATCH_ORDER)


def sessions_without_pours(
    spark: SparkSession, source_dir: str, window_hours: float = proximity.DEFAULT_WINDOW_HOURS
) -> DataFrame:
    b = Book.open(spark, source_dir)
    sessions = proximity.home_sessions(b.sources.game_sessions, b.sources.games)
    return proximity.sessions_without_pours(b.real_time_pours, b.sources.households, sessions, window_hours)


def game_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    b = Book.open(spark, source_dir)
    sessions = proximity.home_sessions(b.sources.game_sessions, b.sources.games)
    return proximity.game_usage(b.real_time_pours, b.sources.households, sessions)


def game_night_uplift(
    spark: SparkSession, source_dir: str, window_hours: float = proximity.DEFAULT_WINDOW_HOURS
) -> DataFrame:
    b = Book.open(spark, source_dir)
    sessions = proximity.home_sessions(b.sources.game_sessions, b.sources.games)
    return proximity.game_night_uplift(b.real_time_pours, b.sources.households, sessions, window_hours)


# Audits and habits


def orphan_pours(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Book.open(spark, source_dir).sources
    return audits.orphan_pours(s.legacy_consumption, s.preparations, s.cylinders)


def noon_placeholder_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.noon_placeholder_audit(Book.open(spark, source_dir).sources.preparations)


def late_sync_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.late_sync_audit(Book.open(spark, source_dir).sources.preparations)


def era_overlap_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Book.open(spark, source_dir).sources
    return audits.era_overlap_audit(s.legacy_consumption, s.preparations)


def legacy_repeat_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.legacy_repeat_rows(Book.open(spark, source_dir).sources.legacy_consumption)


def pour_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return habits.pour_gaps(Book.open(spark, source_dir).real_time_pours)


def pour_sittings(
    spark: SparkSession, source_dir: str, gap_minutes: float = habits.DEFAULT_SITTING_GAP_MINUTES
) -> DataFrame:
    return habits.pour_sittings(Book.open(spark, source_dir).real_time_pours, gap_minutes)


def weekday_hour_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return habits.weekday_hour_profile(Book.open(spark, source_dir).real_time_pours)


def intensity_mix_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return habits.intensity_mix_monthly(Book.open(spark, source_dir).sources.preparations)


def active_households_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return habits.active_households_monthly(Book.open(spark, source_dir).real_time_pours)


def active_households_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return habits.active_households_approx(Book.open(spark, source_dir).real_time_pours)


def pour_size_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return habits.pour_size_quantiles_approx(Book.open(spark, source_dir).sources.preparations)


# Forecasts and profiles


def monthly_usage_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    from fizzledger.operators.forecasting import monthly_usage_forecast as forecast

    return forecast(Book.open(spark, source_dir).ledger)


def cylinder_depletion_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    from fizzledger.operators.forecasting import cylinder_depletion_forecast as forecast

    b = Book.open(spark, source_dir)
    spans = cylinders.cylinder_usage_spans(b.dated_events, b.cylinder_prices)
    return forecast(spans, b.ledger)


def household_usage_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    from fizzledger.operators.forecasting import household_usage_clusters as clusters
    from fizzledger.operators.forecasting import household_usage_features

    b = Book.open(spark, source_dir)
    return clusters(household_usage_features(b.ledger, b.real_time_pours))
