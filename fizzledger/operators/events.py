"""The two pour logs and their typed, normalized union."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fizzledger.functions import (
    coerce_plain_number,
    decode_intensity,
    encode_intensity,
    normalize_key,
    parse_legacy_date,
)
from fizzledger.operators.sequences import with_chunks

#: Ids are counted in blocks of this many to place the borders of buckets.
ID_BLOCK = 1024
#: About as many pours meet in a task that drops copies or allocates costs.
TASK_ROWS = 500_000
#: Labels of more cylinders than this meet the pours in hash tables.
MANY_CYLINDERS = 100_000
LEGACY = "legacy"
CURRENT = "current"

CLEAN_EVENT_COLUMNS = [
    "source", "source_id", "household_id", "event_date", "year", "container",
    "additive_id", "additive_qty", "units", "intensity", "n_light", "n_medium", "n_strong",
]


def tasks_for(*logs: DataFrame) -> int | None:
    """How many tasks share the rows of ``logs``, or None where they are few enough to leave it to Spark.

    Spark merges shuffled partitions by their compressed size, and pours compress
    so well that a task then needs twenty times that in memory.  Counting the rows
    of a Parquet table reads no more than its footers.
    """
    rows = sum(log.count() for log in logs)
    if rows <= TASK_ROWS:
        return None
    return max(logs[0].sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))


def dealt_out(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    return df.repartition(tasks, *keys) if tasks else df.repartition(*keys)


def distinct_pours(preparations: DataFrame, *columns: str) -> DataFrame:
    """One row per preparations id.  Rows sharing an id are re-sent copies with
    every column equal, so projecting first and keeping any copy is exact.

    Copies are few, so many rows are dealt out by id as they are: looking for copies
    before that would hold a whole file split in memory and find next to none.
    """
    cols = list(dict.fromkeys(["id", *columns]))
    pours = preparations.select(*cols)
    tasks = tasks_for(preparations)
    return (dealt_out(pours, tasks, "id") if tasks else pours).dropDuplicates(["id"])


def _labels(cylinders: DataFrame) -> DataFrame:
    """The label of every cylinder id, to be joined to pours.

    Where there are too many to send to every task, Spark would sort the pours to
    meet them, millions in a task.  A task then keeps its share of the labels in a
    hash table instead, and the pours pass by it.
    """
    labels = cylinders.select(F.col("id").alias("cylinder_id"), F.col("label").alias("container"))
    return labels.hint("shuffle_hash") if cylinders.count() > MANY_CYLINDERS else labels


def legacy_events(legacy: DataFrame, cylinders: DataFrame) -> DataFrame:
    """Legacy pours with a known cylinder, its label as stored, texts unparsed."""
    return legacy.join(_labels(cylinders), "cylinder_id", "inner").select(
        F.col("id").alias("source_id"),
        "household_id",
        F.col("event_date").alias("event_date_text"),
        "container",
        F.coalesce("flavor_id", F.lit(0).cast("long")).alias("additive_id"),
        F.coalesce("ml", F.lit(0.0)).alias("additive_qty"),
        F.col("bottles_prepared").alias("units_text"),
        "intensity",
    )


def current_events(
    preparations: DataFrame, cylinders: DataFrame, deduplicate: bool = True, carried: tuple[str, ...] = ()
) -> DataFrame:
    """Distinct current-machine pours with a known cylinder, cut to a date.

    With ``deduplicate=False`` re-sent copies are kept, for callers that
    remove them later inside a partitioning they need anyway.  ``carried``
    names further columns to keep.
    """
    cols = [
        "id", "household_id", "prepared_at", "cylinder_id", "flavor_id", "ml",
        "bottles_prepared", "shots_light", "shots_medium", "shots_strong", *carried,
    ]
    pours = distinct_pours(preparations, *cols) if deduplicate else preparations.select(*cols)
    return pours.join(_labels(cylinders), "cylinder_id", "inner").select(
        F.col("id").alias("source_id"),
        "household_id",
        F.col("prepared_at").cast("date").alias("event_date"),
        "container",
        F.coalesce("flavor_id", F.lit(0).cast("long")).alias("additive_id"),
        F.coalesce("ml", F.lit(0.0)).alias("additive_qty"),
        F.col("bottles_prepared").alias("units"),
        F.col("shots_light").alias("n_light"),
        F.col("shots_medium").alias("n_medium"),
        F.col("shots_strong").alias("n_strong"),
        *carried,
    )


def unify_events(legacy_ev: DataFrame, current_ev: DataFrame) -> DataFrame:
    """Bag union of both logs on their shared columns, tagged by source."""
    shared = ["source_id", "household_id", "container", "additive_id", "additive_qty"]
    return (
        legacy_ev.select(F.lit(LEGACY).alias("source"), *shared)
        .unionByName(current_ev.select(F.lit(CURRENT).alias("source"), *shared))
    )


def _legacy_clean(legacy_ev: DataFrame) -> DataFrame:
    return legacy_ev.select(
        F.lit(LEGACY).alias("source"),
        "source_id",
        "household_id",
        parse_legacy_date(F.col("event_date_text")).alias("event_date"),
        normalize_key(F.col("container")).alias("container"),
        "additive_id",
        "additive_qty",
        coerce_plain_number(F.col("units_text")).alias("units"),
        F.col("intensity"),
    )


def _current_clean(current_ev: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    return current_ev.select(
        F.lit(CURRENT).alias("source"),
        "source_id",
        "household_id",
        "event_date",
        normalize_key(F.col("container")).alias("container"),
        "additive_id",
        "additive_qty",
        F.coalesce("units", F.lit(0.0)).alias("units"),
        encode_intensity(F.col("n_light"), F.col("n_medium"), F.col("n_strong")).alias("intensity"),
        *carried,
    )


def clean_events(legacy_ev: DataFrame, current_ev: DataFrame) -> DataFrame:
    """The typed event fact: parsed dates and units, normalized container, decoded shots."""
    shots = decode_intensity(F.col("intensity"))
    return _legacy_clean(legacy_ev).unionByName(_current_clean(current_ev)).select(
        "source", "source_id", "household_id", "event_date",
        F.year("event_date").alias("year"),
        "container", "additive_id", "additive_qty", "units", "intensity",
        shots["n_light"].alias("n_light"),
        shots["n_medium"].alias("n_medium"),
        shots["n_strong"].alias("n_strong"),
    )


LEDGER_EVENT_COLUMNS = [
    "source", "source_id", "household_id", "event_date", "year", "container",
    "additive_id", "additive_qty", "units",
]


def ledger_events(
    legacy: DataFrame, preparations: DataFrame, cylinders: DataFrame, carried: tuple[str, ...] = ()
) -> DataFrame:
    """Dated clean events with the ledger's columns, hash-partitioned by (household, container).

    The same rows as dated :func:`clean_events`.  Both logs are shuffled once,
    straight into the partitioning the cost allocation windows need, and the
    current log's re-sent copies (equal in every column, so equal in
    household and container too) are dropped inside it, which saves the
    separate shuffle on the id.  Columns of the current log named in
    ``carried`` are kept; legacy rows have NULL there.
    """
    keys = ["household_id", "container"]
    tasks = tasks_for(legacy, preparations)

    def dated(df: DataFrame, *more: str) -> DataFrame:
        return df.where(F.col("event_date").isNotNull()).select(
            *LEDGER_EVENT_COLUMNS[:4], F.year("event_date").alias("year"), *LEDGER_EVENT_COLUMNS[5:], *more
        )

    legacy_part = dealt_out(dated(_legacy_clean(legacy_events(legacy, cylinders))), tasks, *keys)
    # The source tag is added after the deduplication so the aggregate only
    # carries fixed-width columns and plans as a hash aggregate.
    current = dated(_current_clean(current_events(preparations, cylinders, False, carried), carried), *carried)
    current_part = (
        dealt_out(current.drop("source"), tasks, *keys)
        .dropDuplicates([*keys, "source_id"])
        .withColumn("source", F.lit(CURRENT))
    )
    return legacy_part.unionByName(current_part, allowMissingColumns=bool(carried))


def with_id_buckets(events: DataFrame, rows_per_bucket: int) -> DataFrame:
    """Add ``_rank`` (0 for the legacy log) and ``_bucket``, which follow the order of ids in a household.

    A log of a household with more than ``rows_per_bucket`` rows is cut between
    blocks of ids by their row counts, so that clustered ids make no large bucket.
    """
    ranked = events.withColumn("_rank", F.when(F.col("source") == LEGACY, 0).otherwise(1))
    blocks = F.floor(F.col("source_id") / ID_BLOCK)
    return with_chunks(ranked, ["household_id", "_rank"], F.lit(0), blocks, "_bucket", rows_per_bucket)


def assign_event_ids(events: DataFrame, rows_per_bucket: int = 1 << 20) -> DataFrame:
    """Dense ids 1..N per household: legacy first, then source id, then every other column.

    A household-wide ``row_number`` would sort a whole household in one task.
    Instead rows are numbered inside buckets of about ``rows_per_bucket`` rows, and
    each bucket's offset is a running total over the small table of bucket sizes.
    Bucket order follows source id order, so the numbering equals the
    household-wide one.
    """
    from fizzledger.sources.store import materialize

    # Read several times below (bucket borders, numbering, bucket sizes): write it once.
    keyed = with_id_buckets(materialize(events), rows_per_bucket)
    order = [F.col(c).asc_nulls_first() for c in ["_rank", "source_id", *CLEAN_EVENT_COLUMNS[3:]]]
    numbered = keyed.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("household_id", "_rank", "_bucket").orderBy(*order))
    )

    sizes = keyed.groupBy("household_id", "_rank", "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = (
        Window.partitionBy("household_id")
        .orderBy("_rank", "_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = sizes.select(
        "household_id", "_rank", "_bucket",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
    )
    return numbered.join(offsets, ["household_id", "_rank", "_bucket"], "inner").select(
        "household_id",
        (F.col("_offset") + F.col("_rn")).cast("long").alias("event_id"),
        "source",
        "source_id",
    )


def duplicate_id_audit(legacy: DataFrame, preparations: DataFrame) -> DataFrame:
    """Rows, distinct ids (NULL as one value) and surplus rows per source and household."""
    ids = legacy.select(F.lit(LEGACY).alias("source"), "household_id", "id").unionByName(
        preparations.select(F.lit(CURRENT).alias("source"), "household_id", "id")
    )
    per_id = ids.groupBy("source", "household_id", "id").agg(F.count(F.lit(1)).alias("_copies"))
    return per_id.groupBy("source", "household_id").agg(
        F.sum("_copies").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_ids"),
    ).withColumn("surplus", F.col("rows") - F.col("distinct_ids"))


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests as an
# independent statement of what these operators return.


def _strip_sql(expr: str) -> str:
    return "regexp_replace(" + expr + r", '^\s+|\s+$', '', 'g')"


_LEGACY_DATE_RE = "'^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$'"


def legacy_date_sql(expr: str) -> str:
    def part(i: int) -> str:
        return "CAST(regexp_extract(" + expr + ", " + _LEGACY_DATE_RE + ", " + str(i) + ") AS INTEGER)"

    year = "(CASE WHEN " + part(3) + " >= 69 THEN 1900 ELSE 2000 END + " + part(3) + ")"
    return (
        "CASE WHEN regexp_matches(" + expr + ", " + _LEGACY_DATE_RE + ") THEN "
        "try_cast(printf('%04d-%02d-%02d', " + year + ", " + part(2) + ", " + part(1) + ") AS DATE) END"
    )


def plain_number_sql(expr: str) -> str:
    s = _strip_sql(expr)
    return (
        "CASE WHEN regexp_matches(" + s + r", '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') "
        "THEN CAST(" + s + " AS DOUBLE) ELSE 0.0 END"
    )


def _decode_sql(expr: str, token: str) -> str:
    return (
        "CAST(list_count(list_filter(list_transform(string_split(coalesce(" + expr + ", ''), ','), "
        "lambda x: upper(" + _strip_sql("x") + ")), lambda x: x = '" + token + "')) AS INTEGER)"
    )


LEGACY_DATE_PARSING_SQL = (
    "SELECT id, household_id, event_date AS event_date_text, "
    + legacy_date_sql("event_date")
    + " AS event_date FROM legacy_consumption"
)

LEGACY_UNIT_COERCION_SQL = (
    "SELECT id, household_id, bottles_prepared AS units_text, "
    + plain_number_sql("bottles_prepared")
    + " AS units FROM legacy_consumption"
)

DECODE_INTENSITY_SQL = (
    "SELECT id, household_id, intensity, "
    + _decode_sql("intensity", "L") + " AS n_light, "
    + _decode_sql("intensity", "M") + " AS n_medium, "
    + _decode_sql("intensity", "S") + " AS n_strong FROM legacy_consumption"
)

ENCODE_INTENSITY_SQL = """
SELECT id,
       CASE WHEN tokens = '' THEN '-' ELSE tokens END AS intensity
FROM (
  SELECT DISTINCT id,
         array_to_string(list_concat(
           list_transform(range(greatest(coalesce(shots_light, 0), 0)), lambda i: 'L'),
           list_transform(range(greatest(coalesce(shots_medium, 0), 0)), lambda i: 'M'),
           list_transform(range(greatest(coalesce(shots_strong, 0), 0)), lambda i: 'S')), ',') AS tokens
  FROM preparations)
"""

DUPLICATE_ID_AUDIT_SQL = """
SELECT source, household_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_ids,
       CAST(count(*) - count(DISTINCT id) - max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS surplus
FROM (SELECT 'legacy' AS source, household_id, id FROM legacy_consumption
      UNION ALL SELECT 'current', household_id, id FROM preparations)
GROUP BY source, household_id
"""

# Dated and undated clean events of both logs, before any costing.
CLEAN_EVENTS_CTE_SQL = (
    "WITH labels AS (SELECT id AS cylinder_id, label FROM cylinders),\n"
    "legacy_part AS (SELECT 'legacy' AS source, l.id AS source_id, l.household_id, "
    + legacy_date_sql("l.event_date") + " AS event_date, upper(" + _strip_sql("c.label") + ") AS container, "
    "coalesce(l.flavor_id, 0) AS additive_id, coalesce(l.ml, 0.0) AS additive_qty, "
    + plain_number_sql("l.bottles_prepared") + " AS units, l.intensity "
    "FROM legacy_consumption l JOIN labels c ON l.cylinder_id = c.cylinder_id),\n"
    "current_pours AS (SELECT DISTINCT ON (id) * FROM preparations),\n"
    "current_part AS (SELECT 'current' AS source, p.id AS source_id, p.household_id, "
    "CAST(p.prepared_at AS DATE) AS event_date, upper(" + _strip_sql("c.label") + ") AS container, "
    "coalesce(p.flavor_id, 0) AS additive_id, coalesce(p.ml, 0.0) AS additive_qty, "
    "coalesce(p.bottles_prepared, 0.0) AS units, "
    "CASE WHEN greatest(coalesce(p.shots_light, 0), 0) + greatest(coalesce(p.shots_medium, 0), 0) "
    "+ greatest(coalesce(p.shots_strong, 0), 0) = 0 THEN '-' ELSE array_to_string(list_concat("
    "list_transform(range(greatest(coalesce(p.shots_light, 0), 0)), lambda i: 'L'), "
    "list_transform(range(greatest(coalesce(p.shots_medium, 0), 0)), lambda i: 'M'), "
    "list_transform(range(greatest(coalesce(p.shots_strong, 0), 0)), lambda i: 'S')), ',') END AS intensity "
    "FROM current_pours p JOIN labels c ON p.cylinder_id = c.cylinder_id),\n"
    "clean_events AS (SELECT source, source_id, household_id, event_date, "
    "CAST(year(event_date) AS INTEGER) AS year, container, additive_id, additive_qty, units, intensity, "
    + _decode_sql("intensity", "L") + " AS n_light, "
    + _decode_sql("intensity", "M") + " AS n_medium, "
    + _decode_sql("intensity", "S") + " AS n_strong "
    "FROM (SELECT * FROM legacy_part UNION ALL SELECT * FROM current_part)),\n"
    "dated_events AS (SELECT * FROM clean_events WHERE event_date IS NOT NULL)\n"
)

CLEAN_EVENTS_SQL = CLEAN_EVENTS_CTE_SQL + "SELECT * FROM clean_events"
