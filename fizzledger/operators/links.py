"""Links between the raw tables: do ids name existing rows, and rows of the same household?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fizzledger.sources import Sources

#: (table, linking column, table it points to)
LINKS = [
    ("preparations", "cylinder_id", "cylinders"),
    ("preparations", "flavor_id", "flavors"),
    ("preparations", "household_id", "households"),
    ("legacy_consumption", "cylinder_id", "cylinders"),
    ("legacy_consumption", "flavor_id", "flavors"),
    ("legacy_consumption", "household_id", "households"),
    ("cylinders", "household_id", "households"),
    ("flavors", "household_id", "households"),
    ("equipment", "household_id", "households"),
    ("game_sessions", "game_id", "games"),
]
#: Tables whose rows belong to a household, so that a link can name another one's.
OWNED = ("cylinders", "flavors")
#: Tables where rows that share an id are re-sent copies.
RESENT = ("preparations", "game_sessions")

_PAIR = ["table_name", "column_name", "linked_id", "household_id"]


def _linking_rows(sources: Sources, name: str) -> DataFrame:
    rows = sources.table(name)
    return rows.dropDuplicates(["id"]) if name in RESENT else rows


def _household(rows: DataFrame) -> Column:
    return F.col("household_id") if "household_id" in rows.columns else F.lit(None).cast("long")


def _links_of(name: str, targets: tuple[str, ...]) -> Column:
    """The links of one row as structs, ids as text since games have text ids."""
    return F.explode(F.array(*[
        F.struct(
            F.lit(column).alias("column_name"), F.lit(target).alias("target"), F.col(column).cast("string").alias("linked_id")
        )
        for table, column, target in LINKS
        if table == name and target in targets
    ]))


def classed_links(sources: Sources) -> DataFrame:
    """Rows per link, linked id and linking household, with the class they fall into.

    Rows are counted before the join, so a cylinder, syrup or missing id that many
    rows name is one row in it.
    """
    every_target = tuple({target for _, _, target in LINKS})
    counted = None
    for name in dict.fromkeys(table for table, _, _ in LINKS):
        rows = _linking_rows(sources, name)
        part = (
            rows.select(_household(rows).alias("household_id"), _links_of(name, every_target).alias("_link"))
            .groupBy("household_id", "_link.column_name", "_link.target", "_link.linked_id")
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("table_name", F.lit(name))
        )
        counted = part if counted is None else counted.unionByName(part)

    known = None
    for target in every_target:
        rows = sources.table(target)
        key = "household_id" if target == "households" else "id"
        owner = F.col("household_id") if target in OWNED else F.lit(None).cast("long")
        part = rows.select(
            F.lit(target).alias("target"), F.col(key).cast("string").alias("linked_id"), owner.alias("owner_id")
        ).withColumn("_known", F.lit(True))
        known = part if known is None else known.unionByName(part)

    foreign = F.col("target").isin(*OWNED) & ~F.col("owner_id").eqNullSafe(F.col("household_id"))
    link_class = (
        F.when(F.col("linked_id").isNull(), "missing")
        .when(F.col("_known").isNull(), "unknown")
        .when(foreign, "foreign")
        .otherwise("good")
    )
    return counted.join(known, ["target", "linked_id"], "left").select(
        *_PAIR, "owner_id", "rows", link_class.alias("link_class")
    )


def link_audit(classed: DataFrame) -> DataFrame:
    """Rows of each link by class; a link of an empty table has zeros."""
    links = classed.sparkSession.createDataFrame(
        [(table, column) for table, column, _ in LINKS], "table_name string, column_name string"
    )

    def counted(of_class: Column) -> Column:
        return F.coalesce(F.sum(F.when(of_class, F.col("rows"))), F.lit(0)).cast("long")

    per_link = classed.groupBy("table_name", "column_name").agg(
        counted(F.lit(True)).alias("rows"),
        *[counted(F.col("link_class") == name).alias(name) for name in ("missing", "unknown", "foreign", "good")],
    )
    return links.join(per_link, ["table_name", "column_name"], "left").na.fill(0)


def foreign_rows(sources: Sources, classed: DataFrame) -> DataFrame:
    """Pours that name another household's cylinder or syrup: the link, its owner and the whole row as JSON."""
    pairs = classed.where(F.col("link_class") == "foreign").select(*_PAIR, "owner_id")
    found = None
    for name in ("preparations", "legacy_consumption"):
        rows = _linking_rows(sources, name)
        part = (
            rows.select("household_id", F.struct(*rows.columns).alias("_row"), _links_of(name, OWNED).alias("_link"))
            .select("household_id", "_row", "_link.column_name", "_link.linked_id", F.lit(name).alias("table_name"))
            .join(pairs, _PAIR)
            .select(
                "table_name", "column_name", F.col("_row.id").alias("id"), "household_id",
                F.col("linked_id").cast("long").alias("linked_id"), "owner_id", F.to_json("_row").alias("row"),
            )
        )
        found = part if found is None else found.unionByName(part)
    return found


# Reference SQL (DuckDB dialect), used by the tests.
def _link_sql(table: str, column: str, target: str) -> str:
    rows = f"(SELECT DISTINCT ON (id) * FROM {table})" if table in RESENT else table
    key = "household_id" if target == "households" else "id"
    foreign = "t.household_id IS DISTINCT FROM r.household_id" if target in OWNED else "false"
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows, "
        f"count(*) FILTER (WHERE r.{column} IS NULL) AS missing, "
        f"count(*) FILTER (WHERE r.{column} IS NOT NULL AND t.{key} IS NULL) AS unknown, "
        f"count(*) FILTER (WHERE t.{key} IS NOT NULL AND {foreign}) AS foreign, "
        f"count(*) FILTER (WHERE t.{key} IS NOT NULL AND NOT ({foreign})) AS good "
        f"FROM {rows} r LEFT JOIN {target} t ON r.{column} = t.{key}"
    )


LINK_AUDIT_SQL = "\nUNION ALL ".join(_link_sql(*link) for link in LINKS)
