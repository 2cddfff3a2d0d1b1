"""Chunked windows against plain ones where one household holds nearly all rows (made up for the test)."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from fizzledger.operators import events
from fizzledger.operators.sequences import previous_row, running_max, with_chunks

MOST = 50


def test_a_dominant_household_is_cut_into_bounded_chunks(spark):
    rows = spark.range(2000).select(
        F.when(F.col("id") % 20 == 0, F.col("id") % 7).otherwise(99).alias("household_id"), "id",
        F.floor(F.pmod(F.xxhash64("id"), F.lit(3000)) / 2).alias("at"),
    )
    chunked = with_chunks(rows, ["household_id"], F.floor(F.col("at") / 1000), F.floor(F.col("at") / 4), "run", MOST)
    sizes = chunked.groupBy("household_id", "run").count()
    assert chunked.count() == 2000 and sizes.agg(F.max("count")).first()[0] < 2 * MOST
    assert sizes.where("household_id <> 99 and run._part > 0").isEmpty()

    order = Window.partitionBy("household_id").orderBy("at", "id")
    plain = rows.select("id", F.lag("id").over(order).alias("previous_id"), F.max("id").over(order).alias("top"))
    before = previous_row(chunked, ["household_id"], ["at", "id"], F.col("run"), ["id"])
    top = running_max(chunked, ["household_id"], ["at", "id"], F.col("run"), F.col("id"), "top").select("id", "top")
    found = before.select("id", "previous_id").join(top, "id")
    assert found.exceptAll(plain).isEmpty() and found.count() == 2000


def test_clustered_ids_of_a_large_household_make_no_large_bucket(spark):
    """Most ids of household 1 lie close together, far from its first ones."""
    ids = [1, 2, 3, *range(10**9, 10**9 + 20_000), *[10**12] * 5, None]
    rows = [("current", i, 1) for i in ids] + [("legacy", 7, 1), ("legacy", 7, 2)]
    empty = {c: F.lit(None).cast("string") for c in events.CLEAN_EVENT_COLUMNS[3:]}
    frame = spark.createDataFrame(rows, "source string, source_id long, household_id long").withColumns(empty)
    buckets = events.with_id_buckets(frame, 3000).groupBy("household_id", "_rank", "_bucket").count()
    assert 6 < buckets.count() < 12 and buckets.agg({"count": "max"}).first()[0] < 2 * 3000
    numbered = sorted((r["household_id"], r["event_id"], r["source"], r["source_id"]) for r in events.assign_event_ids(frame, 3000).collect())
    wanted = [("legacy", 7), *(("current", i) for i in [None, *ids[:-1]])]
    assert numbered == [*((1, k, *row) for k, row in enumerate(wanted, 1)), (2, 1, "legacy", 7)]
