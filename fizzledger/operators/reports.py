"""Breakdowns and summaries of the ledger.

Every report is a grouped aggregate with partial (map-side) aggregation, so a
household holding a large share of the events costs one pre-aggregated row
per task, not a hot shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fizzledger.functions import climate_of, month_start, season_of, weekday_name_of


def _units() -> Column:
    return F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units")


def _savings() -> Column:
    # NULL savings (no market price, zero liters) add nothing; an empty sum is 0.
    return F.coalesce(F.sum("savings"), F.lit(0.0)).alias("savings")


def overall_summary(ledger: DataFrame) -> DataFrame:
    return ledger.agg(_units(), _savings())


def household_summary(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("household_id").agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        _units(),
        F.coalesce(F.sum("base_cost"), F.lit(0.0)).alias("base_cost"),
        F.coalesce(F.sum("additive_cost"), F.lit(0.0)).alias("additive_cost"),
        _savings(),
    )


def household_savings_top(summary: DataFrame, k: int = 100) -> DataFrame:
    """The k households that saved most, ties by household id.

    ``orderBy().limit()`` plans as a per-partition top-k merged once; the
    numbering window then sees at most k rows.
    """
    top = summary.orderBy(F.desc("savings"), F.asc("household_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("savings"), F.asc("household_id")))
    return top.select(rank.cast("int").alias("rank"), "household_id", "savings")


def yearly_breakdown(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("household_id", "year").agg(
        _units(), _savings(), F.avg("market_price").alias("market_price")
    )


def flavor_breakdown(ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    per_flavor = ledger.groupBy("household_id", "additive_id").agg(
        _units(),
        F.coalesce(F.sum("additive_qty"), F.lit(0.0)).alias("additive_qty"),
        F.coalesce(F.sum("additive_cost"), F.lit(0.0)).alias("additive_cost"),
        F.count(F.lit(1)).cast("long").alias("events"),
    )
    names = catalog.select("additive_id", "name")
    return per_flavor.join(names, "additive_id", "left").select(
        "household_id", "additive_id", "name", "units", "additive_qty", "additive_cost", "events"
    )


def _by_label(ledger: DataFrame, label: Column, name: str) -> DataFrame:
    return ledger.groupBy("household_id", label.alias(name)).agg(_units(), _savings())


def season_breakdown(ledger: DataFrame) -> DataFrame:
    return _by_label(ledger, season_of(F.col("event_date")), "season")


def climate_breakdown(ledger: DataFrame) -> DataFrame:
    return _by_label(ledger, climate_of(F.col("event_date")), "climate")


def weekday_breakdown(ledger: DataFrame) -> DataFrame:
    return _by_label(ledger, weekday_name_of(F.col("event_date")), "weekday")


def calendar_labels(clean: DataFrame) -> DataFrame:
    d = F.col("event_date")
    return clean.select(
        "source", "source_id", "household_id", "event_date",
        F.month(d).alias("month"),
        season_of(d).alias("season"),
        climate_of(d).alias("climate"),
        weekday_name_of(d).alias("weekday"),
    )


def report_cube(ledger: DataFrame) -> DataFrame:
    """Household x year x season rolled up to household x year and household, one pass."""
    labelled = ledger.select(
        "household_id", "year", season_of(F.col("event_date")).alias("season"), "units", "savings"
    )
    rolled = labelled.rollup("household_id", "year", "season").agg(
        _units(), _savings(), F.grouping_id().alias("_gid")
    )
    level = (
        F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2)
    )
    return rolled.where(F.col("_gid") != 7).select(
        "household_id", level.cast("int").alias("level"), "year", "season", "units", "savings"
    )


def monthly_savings_running(ledger: DataFrame) -> DataFrame:
    """Monthly liters and savings with a running total; months without events filled with 0.

    The month grid and running window are per household and bounded by the
    calendar span, not by event counts.
    """
    from fizzledger.sources.store import materialize

    # Small (one row per household and month) and read twice: written once
    # so the ledger behind it is computed once.
    monthly = materialize(
        ledger.groupBy("household_id", month_start(F.col("event_date")).alias("month")).agg(
            _units().alias("month_units"), _savings().alias("month_savings")
        )
    )
    bounds = monthly.groupBy("household_id").agg(F.min("month").alias("_lo"), F.max("month").alias("_hi"))
    grid = bounds.select(
        "household_id",
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    filled = grid.join(monthly, ["household_id", "month"], "left").select(
        "household_id",
        "month",
        F.coalesce("month_units", F.lit(0).cast("long")).alias("month_units"),
        F.coalesce("month_savings", F.lit(0.0)).alias("month_savings"),
    )
    running = (
        Window.partitionBy("household_id")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return filled.withColumn("cumulative_savings", F.sum("month_savings").over(running))


def cost_per_liter_monthly(ledger: DataFrame) -> DataFrame:
    monthly = ledger.groupBy("household_id", month_start(F.col("event_date")).alias("month")).agg(
        _units(), F.coalesce(F.sum("total_cost"), F.lit(0.0)).alias("total_cost")
    )
    return monthly.withColumn(
        "cost_per_liter", F.try_divide(F.col("total_cost"), F.col("units").cast("double"))
    )


def flavor_variety(ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct normalized syrup names used per household and year.

    Pours are counted per syrup id before they meet the names, so only those counts are shuffled.
    """
    names = catalog.where((F.col("additive_id") != F.lit(0)) & F.col("name").isNotNull()).select(
        "additive_id", "name"
    )
    used = ledger.groupBy("household_id", "year", "additive_id").agg(F.count(F.lit(1)).alias("events"))
    return used.join(names, "additive_id", "inner").groupBy("household_id", "year").agg(
        F.countDistinct("name").cast("long").alias("flavors"),
        F.sum("events").cast("long").alias("events"),
    )


def unpriced_years(ledger: DataFrame) -> DataFrame:
    """Years with events but no market price: liters count, savings do not."""
    return ledger.where(F.col("market_price").isNull()).groupBy("year").agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        _units(),
        F.countDistinct("household_id").cast("long").alias("households"),
    )


# Reference SQL (DuckDB dialect), used by the tests.
def _sql() -> dict[str, str]:
    from fizzledger.operators.ledger import LEDGER_CTE_SQL

    units = "CAST(coalesce(sum(units), 0) AS BIGINT) AS units"
    savings = "coalesce(sum(savings), 0.0) AS savings"
    season = (
        "CASE WHEN month(event_date) IN (12, 1, 2) THEN 'invierno' WHEN month(event_date) IN (3, 4, 5) "
        "THEN 'primavera' WHEN month(event_date) IN (6, 7, 8) THEN 'verano' ELSE 'otono' END"
    )
    climate = "CASE WHEN month(event_date) BETWEEN 5 AND 10 THEN 'lluvias' ELSE 'seca' END"
    weekday = (
        "['lunes', 'martes', 'miercoles', 'jueves', 'viernes', 'sabado', 'domingo']"
        "[CAST(isodow(event_date) AS INTEGER)]"
    )
    return {
        "overall_summary": LEDGER_CTE_SQL + f"SELECT {units}, {savings} FROM ledger",
        "household_summary": LEDGER_CTE_SQL + (
            f"SELECT household_id, CAST(count(*) AS BIGINT) AS events, {units}, "
            "coalesce(sum(base_cost), 0.0) AS base_cost, coalesce(sum(additive_cost), 0.0) AS additive_cost, "
            f"{savings} FROM ledger GROUP BY household_id"
        ),
        "yearly_breakdown": LEDGER_CTE_SQL + (
            f"SELECT household_id, year, {units}, {savings}, avg(market_price) AS market_price "
            "FROM ledger GROUP BY household_id, year"
        ),
        "season_breakdown": LEDGER_CTE_SQL + (
            f"SELECT household_id, {season} AS season, {units}, {savings} FROM ledger GROUP BY ALL"
        ),
        "climate_breakdown": LEDGER_CTE_SQL + (
            f"SELECT household_id, {climate} AS climate, {units}, {savings} FROM ledger GROUP BY ALL"
        ),
        "weekday_breakdown": LEDGER_CTE_SQL + (
            f"SELECT household_id, {weekday} AS weekday, {units}, {savings} FROM ledger GROUP BY ALL"
        ),
        "flavor_breakdown": LEDGER_CTE_SQL + (
            ", catalog AS (SELECT id AS additive_id, lower(regexp_replace(flavor_name, '^\\s+|\\s+$', '', 'g')) AS name "
            "FROM flavors UNION ALL SELECT 0, 'natural')\n"
            f"SELECT l.household_id, l.additive_id, c.name, {units}, coalesce(sum(additive_qty), 0.0) AS additive_qty, "
            "coalesce(sum(additive_cost), 0.0) AS additive_cost, CAST(count(*) AS BIGINT) AS events "
            "FROM ledger l LEFT JOIN catalog c ON c.additive_id = l.additive_id "
            "GROUP BY l.household_id, l.additive_id, c.name"
        ),
        "cost_per_liter_monthly": LEDGER_CTE_SQL + (
            "SELECT household_id, CAST(date_trunc('month', event_date) AS DATE) AS month, "
            f"{units}, coalesce(sum(total_cost), 0.0) AS total_cost, "
            "CASE WHEN sum(units) <> 0 THEN coalesce(sum(total_cost), 0.0) / sum(units) END AS cost_per_liter "
            "FROM ledger GROUP BY ALL"
        ),
        "monthly_savings_running": LEDGER_CTE_SQL + (
            ", monthly AS (SELECT household_id, CAST(date_trunc('month', event_date) AS DATE) AS month, "
            "sum(units) AS u, sum(savings) AS s FROM ledger GROUP BY ALL),\n"
            "grid AS (SELECT household_id, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) "
            "AS DATE) AS month FROM monthly GROUP BY household_id)\n"
            "SELECT g.household_id, g.month, CAST(coalesce(m.u, 0) AS BIGINT) AS month_units, "
            "coalesce(m.s, 0.0) AS month_savings, sum(coalesce(m.s, 0.0)) OVER (PARTITION BY g.household_id "
            "ORDER BY g.month) AS cumulative_savings FROM grid g LEFT JOIN monthly m USING (household_id, month)"
        ),
        "unpriced_years": LEDGER_CTE_SQL + (
            f"SELECT year, CAST(count(*) AS BIGINT) AS events, {units}, "
            "CAST(count(DISTINCT household_id) AS BIGINT) AS households FROM ledger "
            "WHERE market_price IS NULL GROUP BY year"
        ),
        "yearly_cost_breakdown": LEDGER_CTE_SQL + (
            f"SELECT household_id, year, CAST(count(*) AS BIGINT) AS events, {units}, "
            "coalesce(sum(base_cost), 0.0) AS gas_cost, coalesce(sum(additive_cost), 0.0) AS syrup_cost, "
            "coalesce(sum(base_cost), 0.0) + coalesce(sum(additive_cost), 0.0) AS total_cost, "
            "CASE WHEN sum(units) <> 0 THEN (coalesce(sum(base_cost), 0.0) + coalesce(sum(additive_cost), 0.0)) "
            "/ sum(units) END AS cost_per_liter, "
            "coalesce(sum(market_price * units), 0.0) AS market_value, "
            f"{savings} FROM ledger GROUP BY household_id, year"
        ),
        "report_cube": LEDGER_CTE_SQL + (
            f", s AS (SELECT household_id, year, {season} AS season, units, savings FROM ledger)\n"
            f"SELECT household_id, 0 AS level, year, season, {units}, {savings} FROM s GROUP BY household_id, year, season "
            f"UNION ALL SELECT household_id, 1, year, NULL, {units}, {savings} FROM s GROUP BY household_id, year "
            f"UNION ALL SELECT household_id, 2, NULL, NULL, {units}, {savings} FROM s GROUP BY household_id"
        ),
    }


_REPORT_SQL = _sql()
OVERALL_SUMMARY_SQL = _REPORT_SQL["overall_summary"]
HOUSEHOLD_SUMMARY_SQL = _REPORT_SQL["household_summary"]
YEARLY_BREAKDOWN_SQL = _REPORT_SQL["yearly_breakdown"]
SEASON_BREAKDOWN_SQL = _REPORT_SQL["season_breakdown"]
CLIMATE_BREAKDOWN_SQL = _REPORT_SQL["climate_breakdown"]
WEEKDAY_BREAKDOWN_SQL = _REPORT_SQL["weekday_breakdown"]
FLAVOR_BREAKDOWN_SQL = _REPORT_SQL["flavor_breakdown"]
COST_PER_LITER_MONTHLY_SQL = _REPORT_SQL["cost_per_liter_monthly"]
MONTHLY_SAVINGS_RUNNING_SQL = _REPORT_SQL["monthly_savings_running"]
UNPRICED_YEARS_SQL = _REPORT_SQL["unpriced_years"]
REPORT_CUBE_SQL = _REPORT_SQL["report_cube"]
YEARLY_COST_BREAKDOWN_SQL = _REPORT_SQL["yearly_cost_breakdown"]


def yearly_cost_breakdown(ledger: DataFrame) -> DataFrame:
    """What each household's liters cost per year, gas against syrup, beside
    what the same liters would have cost as bottled water."""
    priced = F.col("market_price").isNotNull()
    yearly = ledger.groupBy("household_id", "year").agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        _units(),
        F.coalesce(F.sum("base_cost"), F.lit(0.0)).alias("gas_cost"),
        F.coalesce(F.sum("additive_cost"), F.lit(0.0)).alias("syrup_cost"),
        F.coalesce(F.sum(F.when(priced, F.col("market_price") * F.col("units"))), F.lit(0.0)).alias("market_value"),
        _savings(),
    )
    total = F.col("gas_cost") + F.col("syrup_cost")
    return yearly.select(
        "household_id", "year", "events", "units", "gas_cost", "syrup_cost",
        total.alias("total_cost"),
        F.try_divide(total, F.col("units").cast("double")).alias("cost_per_liter"),
        "market_value", "savings",
    )

