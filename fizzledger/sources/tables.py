"""Access to the raw tables of one source folder."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fizzledger.functions import normalize_column_names
from fizzledger.sources.schemas import SCHEMAS

FOOTERS_AT_ONCE = 16


class SchemaMismatch(ValueError):
    """A file's own schema differs from the declared one."""


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet`` (a file or a folder of files) under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


def check_schema(spark: SparkSession, path: str, declared: StructType) -> None:
    """Fail unless every file at ``path`` carries exactly the declared columns and types.

    Only file footers are read, several at a time.  Nullability is not compared:
    Parquet writers mark columns nullable or not at will.
    """
    wanted = {f.name: f.dataType for f in declared.fields}

    def check(file: str) -> None:
        found = {f.name: f.dataType for f in spark.read.parquet(file).schema.fields}
        if found != wanted:
            missing = sorted(set(wanted) - set(found))
            extra = sorted(set(found) - set(wanted))
            retyped = sorted(n for n in set(found) & set(wanted) if found[n] != wanted[n])
            raise SchemaMismatch(
                f"{file}: schema differs from the declared one "
                f"(missing {missing}, unexpected {extra}, other types {retyped})"
            )

    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        list(pool.map(check, spark.read.schema(declared).parquet(path).inputFiles()))


def conform(df: DataFrame, declared: StructType) -> DataFrame:
    """Select the declared columns and cast them to the declared types.

    Column names are matched after stripping and lower-casing, as exports
    from other systems often differ in case or padding; extra columns are
    dropped and a missing one fails the read.
    """
    named = normalize_column_names(df)
    missing = [f.name for f in declared.fields if f.name not in named.columns]
    if missing:
        raise SchemaMismatch(f"missing columns {missing}; found {sorted(df.columns)}")
    return named.select(*[named[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])


class Sources:
    """The raw tables of one folder, read lazily under their declared schemas."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    def restricted(self, households: DataFrame) -> "Sources":
        """The same tables with both pour logs limited to the given households."""
        return _RestrictedSources(self, households)

    @property
    def households(self) -> DataFrame:
        return self.table("households")

    @property
    def preparations(self) -> DataFrame:
        return self.table("preparations")

    @property
    def legacy_consumption(self) -> DataFrame:
        return self.table("legacy_consumption")

    @property
    def cylinders(self) -> DataFrame:
        return self.table("cylinders")

    @property
    def flavors(self) -> DataFrame:
        return self.table("flavors")

    @property
    def market_benchmarks(self) -> DataFrame:
        return self.table("market_benchmarks")

    @property
    def equipment(self) -> DataFrame:
        return self.table("equipment")

    @property
    def game_sessions(self) -> DataFrame:
        return self.table("game_sessions")

    @property
    def games(self) -> DataFrame:
        return self.table("games")


class _RestrictedSources(Sources):
    _POUR_LOGS = ("preparations", "legacy_consumption")

    def __init__(self, base: Sources, households: DataFrame):
        super().__init__(base.spark, base.source_dir)
        self._base = base
        self._households = households.select("household_id")

    def table(self, name: str) -> DataFrame:
        df = self._base.table(name)
        if name in self._POUR_LOGS:
            # A join on a named column moves it first; keep the declared order.
            df = df.join(self._households, "household_id", "left_semi").select(*df.columns)
        return df


class JdbcSources(Sources):
    """The raw tables read from a relational database instead of Parquet.

    ``partitioning`` maps a table to ``(column, lower_bound, upper_bound,
    num_partitions)`` so its read is split into parallel range queries on a
    numeric column (for example the serial id); other tables are read in one
    query.  Each table is conformed to its declared schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: dict[str, str] | None = None,
        table_names: dict[str, str] | None = None,
        partitioning: dict[str, tuple[str, int, int, int]] | None = None,
    ):
        super().__init__(spark, url)
        self.url = url
        self.properties = {"preferTimestampNTZ": "true", **(properties or {})}
        self.table_names = dict(table_names or {})
        self.partitioning = dict(partitioning or {})

    def table(self, name: str) -> DataFrame:
        options = {}
        if name in self.partitioning:
            column, lower, upper, parts = self.partitioning[name]
            options = {"column": column, "lowerBound": lower, "upperBound": upper, "numPartitions": parts}
        raw = self.spark.read.jdbc(
            self.url, self.table_names.get(name, name), properties=self.properties, **options
        )
        return conform(raw, SCHEMAS[name])
