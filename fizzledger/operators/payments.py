"""What each household really paid, set against the price of its water bought bottled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAID = ("machines", "refills", "syrup")
GAINED = ("bottled_value", "recovered")


def _entries(df: DataFrame, date: Column, **amounts: Column) -> DataFrame:
    """Dated entries of the account: the year and the amounts given, NULL counted as 0."""
    columns = [F.coalesce(amounts.get(name, F.lit(0.0)), F.lit(0.0)).alias(name) for name in (*PAID, *GAINED)]
    return df.select("household_id", F.year(date).alias("year"), *columns)


def account_entries(
    equipment: DataFrame, cylinders: DataFrame, tracked_purchases: DataFrame, events: DataFrame, market_by_year: DataFrame
) -> DataFrame:
    """Every payment, sale and bottle saved, from five tables, as entries of one account."""
    # Liters are whole numbers everywhere after the gas cost.
    liters = events.groupBy("household_id", "year").agg(F.sum(F.col("units").cast("long")).alias("units"))
    saved = liters.join(F.broadcast(market_by_year), "year", "left").select(
        "household_id", F.make_date("year", F.lit(1), F.lit(1)).alias("date"), (F.col("units") * F.col("market_price")).alias("value")
    )
    resold = F.coalesce("resale", F.lit(0.0)) + F.coalesce("cylinder_resale", F.lit(0.0))
    parts = [
        _entries(equipment, F.col("start_date"), machines=F.col("price")),
        _entries(equipment, F.coalesce("end_date", "start_date"), recovered=resold),
        _entries(cylinders, F.col("purchased_on"), refills=F.col("price")),
        _entries(tracked_purchases, F.col("purchase_date"), syrup=F.col("cost")),
        _entries(saved, F.col("date"), bottled_value=F.col("value")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def household_cash_flow(entries: DataFrame) -> DataFrame:
    """Money paid and value gained per household and year, with the balance so far.

    Unlike the ledger, which charges a refill to the liters made from it, this
    counts whatever was bought, used or not.  Purchases without a date stand in a
    NULL year, which comes first.
    """
    yearly = entries.groupBy("household_id", "year").agg(*[F.sum(name).alias(name) for name in (*PAID, *GAINED)])
    balance = F.expr(" + ".join(GAINED) + " - " + " - ".join(PAID))
    so_far = Window.partitionBy("household_id").orderBy(F.col("year").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return yearly.withColumn("balance", balance).select(
        "household_id", "year", "machines", "recovered", "refills", "syrup", "bottled_value", "balance",
        F.sum("balance").over(so_far).alias("balance_to_date"),
    )


def _cash_flow_sql() -> str:
    from fizzledger.operators.flavors import PURCHASE_UNIT_PRICES_SQL
    from fizzledger.operators.ledger import LEDGER_CTE_SQL

    zeros = {name: "0.0" for name in ("machines", "recovered", "refills", "syrup", "bottled_value")}

    def part(year: str, name: str, amount: str, source: str) -> str:
        amounts = zeros | {name: f"coalesce({amount}, 0.0)"}
        return f"SELECT household_id, {year} AS year, " + ", ".join(f"{v} AS {k}" for k, v in amounts.items()) + f" FROM {source}"

    parts = " UNION ALL ".join([
        part("year(start_date)", "machines", "price", "equipment"),
        part("year(coalesce(end_date, start_date))", "recovered", "coalesce(resale, 0) + coalesce(cylinder_resale, 0)", "equipment"),
        part("year(purchased_on)", "refills", "price", "cylinders"),
        part("year(purchase_date)", "syrup", "cost", "(SELECT u.*, cost FROM dated_purchases u JOIN flavors f USING (id))"),
        part("year", "bottled_value", "units * market_price", "ledger"),
    ])
    return LEDGER_CTE_SQL + (
        f", dated_purchases AS ({PURCHASE_UNIT_PRICES_SQL}), entries AS ({parts}),\n"
        "yearly AS (SELECT household_id, CAST(year AS INTEGER) AS year, sum(machines) AS machines, sum(recovered) AS recovered, "
        "sum(refills) AS refills, sum(syrup) AS syrup, sum(bottled_value) AS bottled_value, "
        "sum(bottled_value) + sum(recovered) - sum(machines) - sum(refills) - sum(syrup) AS balance "
        "FROM entries GROUP BY ALL)\n"
        "SELECT *, sum(balance) OVER (PARTITION BY household_id ORDER BY year NULLS FIRST) AS balance_to_date FROM yearly"
    )


# Reference SQL (DuckDB dialect), used by the tests.
HOUSEHOLD_CASH_FLOW_SQL = _cash_flow_sql()
