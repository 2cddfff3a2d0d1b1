"""The costed event ledger: gas cost, syrup cost and savings per dated pour.

Plan shape: dated events meet their cylinder price on (household, container),
and the yearly allocation is two window sums over that same partitioning, so
no aggregate has to be joined back to the events.  Syrup prices join on the
additive id; the yearly market price table has one row per calendar year and
is broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fizzledger.operators.sequences import running_max, with_chunks

LEDGER_COLUMNS = [
    "source", "source_id", "household_id", "event_date", "year", "container",
    "additive_id", "additive_qty", "units", "base_cost", "additive_cost", "total_cost",
    "total_unit_cost", "market_price", "unit_savings", "savings",
]


def dated_events(clean: DataFrame) -> DataFrame:
    """Clean events that have a readable date; only these are costed."""
    return clean.where(F.col("event_date").isNotNull())


def undated_events(clean: DataFrame) -> DataFrame:
    """Clean events whose date could not be read."""
    return clean.where(F.col("event_date").isNull())


def gas_cost_per_liter(units: Column) -> Column:
    """A cylinder-year's share of ``price`` per liter, 0 without liters.

    The price is spread over the cylinder's years by their share of ``units``.
    Rows whose ``units`` are NULL don't take part.
    """
    year_units = F.sum(units).over(Window.partitionBy("household_id", "container", "year"))
    total_units = F.sum(units).over(Window.partitionBy("household_id", "container"))
    allocated = F.coalesce(F.col("price"), F.lit(0.0)) * F.try_divide(year_units, total_units)
    return F.coalesce(F.try_divide(allocated, year_units), F.lit(0.0))


def with_syrup_cost(events: DataFrame, latest_prices: DataFrame) -> DataFrame:
    """Add ``unit_price`` and ``additive_cost``.

    Plain water (id 0) is over half of all events and has no price.  It gets
    spread negative keys, which match nothing, so that it is no hot join key.
    """
    spread = F.when(F.col("additive_id") == 0, -1 - F.pmod(F.xxhash64("source_id", "household_id"), F.lit(1 << 30)))
    priced = events.withColumn("_syrup", F.coalesce(spread, "additive_id")).join(
        latest_prices.select(F.col("additive_id").alias("_syrup"), F.col("unit_price").alias("_latest")), "_syrup", "left"
    ).withColumn("unit_price", F.coalesce("_latest", F.lit(0.0)))
    return priced.withColumn("additive_cost", F.col("additive_qty") * F.col("unit_price")).drop("_syrup", "_latest")


def costed_events(
    events: DataFrame, prices: DataFrame, latest_prices: DataFrame, market_by_year: DataFrame
) -> DataFrame:
    """Every dated event with all cost columns, plus unit_cost and unit_price.

    ``events`` are dated clean events (see ``events.ledger_events``, which
    arrives already partitioned for the allocation windows).  units is
    truncated toward zero after the gas cost is computed and before anything
    else uses it.  A zero-liter event has NULL cost per liter and so NULL
    savings, even when its syrup cost something.
    """
    events = dated_events(events).select(
        "source", "source_id", "household_id", "event_date", "year", "container",
        "additive_id", "additive_qty", "units",
    )
    priced = events.join(
        prices.select("household_id", "container", "price"), ["household_id", "container"], "left"
    )
    unit_cost = gas_cost_per_liter(F.col("units"))
    gas = priced.select(
        *[c for c in events.columns if c != "units"],
        unit_cost.alias("unit_cost"),
        (unit_cost * F.col("units")).alias("base_cost"),
        F.col("units").cast("long").alias("units"),
    )
    totals = with_syrup_cost(gas, latest_prices).withColumn(
        "total_cost", F.col("base_cost") + F.col("additive_cost")
    ).withColumn("total_unit_cost", F.try_divide(F.col("total_cost"), F.col("units").cast("double")))
    compared = totals.join(F.broadcast(market_by_year), "year", "left")
    unit_savings = F.col("market_price") - F.col("total_unit_cost")
    return compared.select(
        *LEDGER_COLUMNS[:-2],
        unit_savings.alias("unit_savings"),
        (unit_savings * F.col("units")).alias("savings"),
        "unit_cost",
        "unit_price",
    )


def report_restatement(
    events: DataFrame, prices: DataFrame, latest_prices: DataFrame, market_by_year: DataFrame, reported_at: dt.datetime
) -> DataFrame:
    """Yearly figures as reported at some time beside those of now, for the years before it.

    ``events`` are ledger events that carry ``synced_at``.  Pours that reached the
    server since ``reported_at`` were no part of the report then, so a cylinder in
    use at that time had fewer liters and each cost more.  Both ledgers are worked
    out in one pass: each cylinder's liters are summed over all its pours, and over
    those that had arrived.
    """
    arrived = F.coalesce(F.col("synced_at") < F.lit(str(reported_at)).cast("timestamp_ntz"), F.lit(True))
    priced = events.join(
        prices.select("household_id", "container", "price"), ["household_id", "container"], "left"
    ).withColumn("arrived", arrived)
    sides = {"then": F.when(F.col("arrived"), F.col("units")), "now": F.col("units")}
    gas = priced.select(
        "source_id", "household_id", "year", "additive_id", "additive_qty", "arrived",
        F.col("units").cast("long").alias("units"),
        *[(gas_cost_per_liter(units) * units).alias(f"base_cost_{side}") for side, units in sides.items()],
    ).where(F.col("year") < reported_at.year)
    costed = with_syrup_cost(gas, latest_prices).join(F.broadcast(market_by_year), "year", "left")

    def total(column: Column, name: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).alias(name)

    measures = {"events": [], "units": [], "base_cost": [], "savings": []}
    for side in sides:
        counted = F.lit(True) if side == "now" else F.col("arrived")
        base_cost = F.col(f"base_cost_{side}")
        unit_cost = F.try_divide(base_cost + F.col("additive_cost"), F.col("units").cast("double"))
        savings = (F.col("market_price") - unit_cost) * F.col("units")
        measures["events"].append(F.count_if(counted).alias(f"events_{side}"))
        measures["units"].append(total(F.when(counted, F.col("units")), f"units_{side}"))
        measures["base_cost"].append(total(F.when(counted, base_cost), f"base_cost_{side}"))
        measures["savings"].append(total(F.when(counted, savings), f"savings_{side}"))
    return costed.groupBy("household_id", "year").agg(*[column for pair in measures.values() for column in pair])


def event_savings(costed: DataFrame) -> DataFrame:
    """The ledger in its published column order."""
    return costed.select(*LEDGER_COLUMNS)


def event_base_cost(costed: DataFrame) -> DataFrame:
    return costed.select(
        "source", "source_id", "household_id", "event_date", "year", "container",
        "units", "unit_cost", "base_cost",
    )


def event_additive_cost(costed: DataFrame) -> DataFrame:
    return costed.select(
        "source", "source_id", "household_id", "additive_id", "additive_qty", "unit_price", "additive_cost"
    )


def event_total_cost(costed: DataFrame) -> DataFrame:
    return costed.select(
        "source", "source_id", "household_id", "units", "base_cost", "additive_cost",
        "total_cost", "total_unit_cost",
    )


def as_of_flavor_cost(ledger: DataFrame, catalog: DataFrame, unit_prices: DataFrame) -> DataFrame:
    """Syrup cost of each flavored event at the latest purchase on or before its date.

    Purchases and events of one household and flavor are merged into one
    date-ordered stream (purchases first on equal dates) and each event takes
    the running maximum of (purchase date, price).  The stream is split by
    year so a heavy flavor never lands in one task.
    """
    names = catalog.where(
        (F.col("additive_id") != F.lit(0)) & F.col("name").isNotNull() & F.col("household_id").isNotNull()
    ).select("additive_id", "name")
    events = ledger.join(names, "additive_id", "inner").select(
        "source", "source_id", "household_id", "event_date", "name", "additive_qty",
        F.col("event_date").alias("_date"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("struct<purchase_date:date,unit_price:double>").alias("_offer"),
    )
    offers = unit_prices.where(
        F.col("name").isNotNull() & F.col("purchase_date").isNotNull() & F.col("unit_price").isNotNull()
    ).select(
        "household_id", "name",
        F.col("purchase_date").alias("_date"),
        F.lit(0).alias("_kind"),
        F.struct("purchase_date", "unit_price").alias("_offer"),
    )
    from fizzledger.sources.store import materialize

    # The chunked running maximum reads its input several times; the events come from the ledger.
    stream = with_chunks(
        materialize(events.unionByName(offers, allowMissingColumns=True)),
        partition_cols=["household_id", "name"],
        span=F.year("_date"),
        moment=F.col("_date"),
        output="_run",
    )
    best = running_max(
        stream,
        partition_cols=["household_id", "name"],
        order_cols=["_date", "_kind"],
        chunk=F.col("_run"),
        value=F.col("_offer"),
        output="_best",
    )
    price = F.col("_best")["unit_price"]
    return best.where(F.col("_kind") == 1).select(
        "source", "source_id", "household_id", "event_date", "name", "additive_qty",
        price.alias("unit_price"),
        (F.col("additive_qty") * price).alias("asof_cost"),
    )


# Reference SQL (DuckDB dialect), used by the tests.
def _ledger_cte() -> str:
    from fizzledger.operators.cylinders import COST_BY_YEAR_CTE_SQL
    from fizzledger.operators.flavors import LATEST_UNIT_PRICE_SQL
    from fizzledger.operators.market import MARKET_PRICE_BY_YEAR_SQL

    return COST_BY_YEAR_CTE_SQL + (
        ", latest AS (" + LATEST_UNIT_PRICE_SQL + "),\n"
        "market AS (" + MARKET_PRICE_BY_YEAR_SQL + "),\n"
        "costed AS (SELECT e.source, e.source_id, e.household_id, e.event_date, e.year, e.container, "
        "e.additive_id, e.additive_qty, CAST(trunc(e.units) AS BIGINT) AS units, "
        "coalesce(r.unit_cost, 0.0) AS unit_cost, coalesce(r.unit_cost, 0.0) * e.units AS base_cost, "
        "coalesce(lp.unit_price, 0.0) AS unit_price, e.additive_qty * coalesce(lp.unit_price, 0.0) AS additive_cost, "
        "m.market_price "
        "FROM dated_events e "
        "LEFT JOIN cost_by_year r ON r.household_id = e.household_id AND r.container = e.container AND r.year = e.year "
        "LEFT JOIN latest lp ON lp.additive_id = e.additive_id "
        "LEFT JOIN market m ON m.year = e.year),\n"
        "totals AS (SELECT *, base_cost + additive_cost AS total_cost, "
        "CASE WHEN units <> 0 THEN (base_cost + additive_cost) / units END AS total_unit_cost FROM costed),\n"
        "ledger AS (SELECT source, source_id, household_id, event_date, year, container, additive_id, additive_qty, "
        "units, base_cost, additive_cost, total_cost, total_unit_cost, market_price, "
        "market_price - total_unit_cost AS unit_savings, (market_price - total_unit_cost) * units AS savings, "
        "unit_cost, unit_price FROM totals)\n"
    )


LEDGER_CTE_SQL = _ledger_cte()

EVENT_SAVINGS_SQL = LEDGER_CTE_SQL + "SELECT " + ", ".join(LEDGER_COLUMNS) + " FROM ledger"

EVENT_BASE_COST_SQL = LEDGER_CTE_SQL + (
    "SELECT source, source_id, household_id, event_date, year, container, units, unit_cost, base_cost FROM ledger"
)
