"""Bottled sparkling water market prices, the yardstick for savings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fizzledger.functions import normalize_name

DEFAULT_YEARS = tuple(range(2019, 2027))


def clean_market(market: DataFrame) -> DataFrame:
    """Benchmark rows with segment and brand stripped and lower-cased; nothing merged."""
    return market.select(
        "id",
        normalize_name(F.col("segment")).alias("segment"),
        normalize_name(F.col("brand")).alias("brand"),
        "year",
        "price",
    )


def _keyed(market: DataFrame) -> DataFrame:
    return market.where(
        F.col("segment").isNotNull() & F.col("brand").isNotNull() & F.col("year").isNotNull()
    )


def market_pivot(market: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Mean price per raw (segment, brand), one column ``yNNNN`` per year.

    Passing the year list avoids the extra job Spark runs to find pivot values.
    """
    years = list(years)
    wide = _keyed(market).groupBy("segment", "brand").pivot("year", years).agg(F.avg("price"))
    return wide.select(
        "segment", "brand", *[F.col(str(y)).cast("double").alias(f"y{y}") for y in years]
    )


def market_price_by_year(market: DataFrame) -> DataFrame:
    """Unweighted mean over raw (segment, brand) pairs of each pair's mean price.

    Keys are not normalized first, matching the pivot they come from.
    """
    pair_means = (
        _keyed(market)
        .groupBy("year", "segment", "brand")
        .agg(F.avg("price").alias("pair_mean"))
        .where(F.col("pair_mean").isNotNull())
    )
    return pair_means.groupBy("year").agg(F.avg("pair_mean").alias("market_price"))


def market_price_changes(by_year: DataFrame) -> DataFrame:
    """Change from each benchmark year to the next one present.

    One row per year, so the single-partition window is bounded by the
    number of calendar years.
    """
    w = Window.orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_price = F.lag("market_price").over(w)
    return by_year.select(
        "year",
        "market_price",
        prev_year.alias("previous_year"),
        (F.col("market_price") - prev_price).alias("change"),
        F.try_divide(F.col("market_price") - prev_price, prev_price).alias("pct_change"),
    )


# Reference SQL (DuckDB dialect), used by the tests.
MARKET_PRICE_BY_YEAR_SQL = """
SELECT year, avg(pair_mean) AS market_price FROM (
  SELECT year, segment, brand, avg(price) AS pair_mean FROM market_benchmarks
  WHERE segment IS NOT NULL AND brand IS NOT NULL AND year IS NOT NULL
  GROUP BY year, segment, brand HAVING avg(price) IS NOT NULL)
GROUP BY year
"""

MARKET_PIVOT_SQL = (
    "SELECT segment, brand, "
    + ", ".join(
        f"avg(CASE WHEN year = {y} THEN price END) AS y{y}" for y in DEFAULT_YEARS
    )
    + " FROM market_benchmarks WHERE segment IS NOT NULL AND brand IS NOT NULL AND year IS NOT NULL"
    " GROUP BY segment, brand"
)
