"""CO2 cylinder refills: prices, yearly cost allocation and usage spans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fizzledger.functions import month_start, normalize_key, parse_legacy_date
from fizzledger.operators.sequences import previous_row


def cylinder_prices(cylinders: DataFrame) -> DataFrame:
    """Normalized label and price (NULL as 0) of every cylinder.

    Prices are looked up by household and normalized label, so two cylinders
    of one household with the same label would multiply events.  The job
    fails instead, naming the household and label.  The check is carried by
    the ``container`` column, which every consumer joins on.
    """
    labelled = cylinders.select(
        F.col("id").alias("cylinder_id"),
        "household_id",
        normalize_key(F.col("label")).alias("_container"),
        F.coalesce("price", F.lit(0.0)).alias("price"),
    )
    same_label = F.count(F.lit(1)).over(Window.partitionBy("household_id", "_container"))
    message = F.concat(
        F.lit("duplicate cylinder label after normalization: household "),
        F.col("household_id").cast("string"),
        F.lit(", container "),
        F.col("_container"),
    )
    checked = F.when(same_label > 1, F.raise_error(message)).otherwise(F.col("_container"))
    return labelled.select("cylinder_id", "household_id", checked.alias("container"), "price")


def cylinder_cost_by_year(dated_events: DataFrame, prices: DataFrame) -> DataFrame:
    """Each cylinder's price spread over calendar years by share of liters.

    ``dated_events`` are clean events with an event date.  unit_cost equals
    price / total_units in every year; a zero divisor gives NULL.
    """
    per_year = dated_events.groupBy("household_id", "container", "year").agg(
        F.sum("units").alias("year_units")
    )
    total = F.sum("year_units").over(Window.partitionBy("household_id", "container"))
    per_year = per_year.withColumn("total_units", total)
    priced = per_year.join(
        prices.select("household_id", "container", "price"), ["household_id", "container"], "left"
    ).withColumn("price", F.coalesce("price", F.lit(0.0)))
    share = F.try_divide(F.col("year_units"), F.col("total_units"))
    return priced.select(
        "household_id", "container", "year", "year_units", "total_units",
        share.alias("share"),
        "price",
    ).withColumn("allocated_cost", F.col("price") * F.col("share")).withColumn(
        "unit_cost", F.try_divide(F.col("allocated_cost"), F.col("year_units"))
    )


def cylinder_usage_spans(dated_events: DataFrame, prices: DataFrame) -> DataFrame:
    """First and last day poured from, days in use, liters and events per cylinder."""
    usage = dated_events.groupBy("household_id", "container").agg(
        F.min("event_date").alias("first_use"),
        F.max("event_date").alias("last_use"),
        F.sum("units").alias("liters"),
        F.count(F.lit(1)).alias("events"),
    )
    return prices.join(usage, ["household_id", "container"], "inner").select(
        "cylinder_id", "household_id", "container", "first_use", "last_use",
        (F.datediff("last_use", "first_use") + 1).cast("int").alias("days_in_use"),
        "liters",
        F.col("events").cast("long").alias("events"),
        "price",
    )


def refill_intervals(spans: DataFrame) -> DataFrame:
    """Days between a household starting one cylinder and starting the next."""
    from fizzledger.sources.store import materialize

    ordered = previous_row(
        materialize(spans.select("household_id", "cylinder_id", "first_use")),
        partition_cols=["household_id"],
        order_cols=["first_use", "cylinder_id"],
        chunk=month_start(F.col("first_use")),
        value_cols=["cylinder_id", "first_use"],
    )
    return ordered.select(
        "household_id",
        "cylinder_id",
        "first_use",
        F.col("previous_cylinder_id"),
        F.datediff("first_use", "previous_first_use").cast("int").alias("days_since_previous"),
    )


def unused_cylinders(cylinders: DataFrame, preparations: DataFrame, legacy: DataFrame) -> DataFrame:
    """Cylinders no pour of either log points at; they are never charged to a year."""
    used = (
        preparations.select(F.col("cylinder_id").alias("id"))
        .unionByName(legacy.select(F.col("cylinder_id").alias("id")))
        .where(F.col("id").isNotNull())
        .distinct()
    )
    return cylinders.join(used, "id", "left_anti").select(
        F.col("id").alias("cylinder_id"), "household_id", "label", "price", "purchased_on"
    )


def cylinder_lifecycle(cylinders: DataFrame, preparations: DataFrame, legacy: DataFrame) -> DataFrame:
    """Every cylinder's stage and days in each, and how many of its pours its hand-kept dates leave out.

    A cylinder is ``closed``, ``stocked`` (never opened), ``unclosed`` (a later one
    has been opened since) or ``open``.  A pour lies outside if it is dated before
    the opening or after the closing, or if the cylinder was never opened.  Pours
    are counted by cylinder and day before they meet the dates.
    """
    dated = preparations.select("cylinder_id", F.col("prepared_at").cast("date").alias("day"), "id").where(
        "cylinder_id is not null and day is not null"
    )
    # A cylinder lasts for some dozens of pours, so its rows can meet in one task.
    current = dated.repartition("cylinder_id").dropDuplicates(["cylinder_id", "day", "id"]).select("cylinder_id", "day")
    by_hand = legacy.select("cylinder_id", parse_legacy_date(F.col("event_date")).alias("day")).where(
        "cylinder_id is not null and day is not null"
    )
    days = current.unionByName(by_hand).groupBy("cylinder_id", "day").agg(F.count(F.lit(1)).alias("poured"))

    newest = cylinders.groupBy("household_id").agg(F.max("opened_on").alias("newest_opened_on"))
    stage = (
        F.when(F.col("closed_on").isNotNull(), "closed")
        .when(F.col("opened_on").isNull(), "stocked")
        .when(F.col("newest_opened_on") > F.col("opened_on"), "unclosed")
        .otherwise("open")
    )
    staged = cylinders.join(newest, "household_id", "left").select(
        F.col("id").alias("cylinder_id"), "household_id", stage.alias("stage"), "opened_on", "closed_on",
        F.datediff("opened_on", "purchased_on").alias("days_stocked"), F.datediff("closed_on", "opened_on").alias("days_open"),
    )
    outside = F.coalesce(
        (F.col("stage") == "stocked") | F.coalesce(F.col("day") < F.col("opened_on"), F.lit(False))
        | (F.col("day") > F.col("closed_on")), F.lit(False)
    )
    return staged.join(days, "cylinder_id", "left").groupBy(
        "cylinder_id", "household_id", "stage", "days_stocked", "days_open"
    ).agg(
        F.coalesce(F.sum("poured"), F.lit(0)).alias("pours"),
        F.coalesce(F.sum(F.when(outside, F.col("poured"))), F.lit(0)).alias("pours_outside"),
    )


# Reference SQL (DuckDB dialect), used by the tests.
CYLINDER_PRICES_SQL = r"""
SELECT id AS cylinder_id, household_id,
       upper(regexp_replace(label, '^\s+|\s+$', '', 'g')) AS container,
       coalesce(price, 0.0) AS price
FROM cylinders
"""

UNUSED_CYLINDERS_SQL = """
SELECT id AS cylinder_id, household_id, label, price, purchased_on FROM cylinders
WHERE id NOT IN (SELECT cylinder_id FROM preparations WHERE cylinder_id IS NOT NULL
                 UNION SELECT cylinder_id FROM legacy_consumption WHERE cylinder_id IS NOT NULL)
"""


def _cost_by_year_cte() -> str:
    from fizzledger.operators.events import CLEAN_EVENTS_CTE_SQL

    return CLEAN_EVENTS_CTE_SQL + (
        ", cy AS (SELECT household_id, container, year, sum(units) AS year_units "
        "FROM dated_events GROUP BY household_id, container, year),\n"
        "cyt AS (SELECT *, sum(year_units) OVER (PARTITION BY household_id, container) AS total_units FROM cy),\n"
        "prices AS (" + CYLINDER_PRICES_SQL + "),\n"
        "cost_by_year AS (SELECT cyt.household_id, cyt.container, cyt.year, year_units, total_units, "
        "CASE WHEN total_units <> 0 THEN year_units / total_units END AS share, "
        "coalesce(p.price, 0.0) AS price, "
        "coalesce(p.price, 0.0) * CASE WHEN total_units <> 0 THEN year_units / total_units END AS allocated_cost, "
        "CASE WHEN year_units <> 0 THEN coalesce(p.price, 0.0) * "
        "CASE WHEN total_units <> 0 THEN year_units / total_units END / year_units END AS unit_cost "
        "FROM cyt LEFT JOIN prices p ON p.household_id = cyt.household_id AND p.container = cyt.container)\n"
    )


COST_BY_YEAR_CTE_SQL = _cost_by_year_cte()
CYLINDER_COST_BY_YEAR_SQL = COST_BY_YEAR_CTE_SQL + "SELECT * FROM cost_by_year"


def _lifecycle_sql() -> str:
    from fizzledger.operators.events import legacy_date_sql

    return (
        "WITH pours AS (SELECT DISTINCT 0 AS log, id, cylinder_id, CAST(prepared_at AS DATE) AS day FROM preparations "
        "UNION ALL SELECT 1, id, cylinder_id, " + legacy_date_sql("event_date") + " FROM legacy_consumption),\n"
        "staged AS (SELECT *, CASE WHEN closed_on IS NOT NULL THEN 'closed' WHEN opened_on IS NULL THEN 'stocked' "
        "WHEN EXISTS (SELECT 1 FROM cylinders o WHERE o.household_id = c.household_id AND o.opened_on > c.opened_on) "
        "THEN 'unclosed' ELSE 'open' END AS stage FROM cylinders c)\n"
        "SELECT s.id AS cylinder_id, s.household_id, stage, CAST(opened_on - purchased_on AS INTEGER) AS days_stocked, "
        "CAST(closed_on - opened_on AS INTEGER) AS days_open, count(day) AS pours, "
        "count(day) FILTER (WHERE stage = 'stocked' OR day < opened_on OR day > closed_on) AS pours_outside "
        "FROM staged s LEFT JOIN pours p ON p.cylinder_id = s.id GROUP BY ALL"
    )


CYLINDER_LIFECYCLE_SQL = _lifecycle_sql()
